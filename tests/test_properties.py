"""Laws checked on many generated inputs, each batch evaluated in one Spark job."""

import datetime as dt
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrolens.functions import fold_text, parse_day_first_date, parse_decimal_comma, parse_grouped_number
from macrolens.operators import releases
from macrolens.sources import catalog

SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
ASCII_SPACE = " \t\n\r\x0b\x0c"


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def _py_decimal_comma(text):
    if text is None:
        return None
    t = text.strip(ASCII_SPACE).replace(",", ".")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def _py_grouped(text):
    if text is None or text.strip(ASCII_SPACE) in ("...", "-", "X"):
        return None
    t = text.strip(ASCII_SPACE).replace(".", "").replace(",", ".")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def _py_day_first(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


number_text = st.one_of(
    st.from_regex(r"-?[0-9]{1,6}([.,][0-9]{1,4})?", fullmatch=True),
    st.from_regex(r"-?[0-9]{1,3}(\.[0-9]{3}){0,2},[0-9]{1,3}", fullmatch=True),
    st.from_regex(r"\s?[0-9٠-٩]{1,3}\s?", fullmatch=True),
    st.sampled_from(["", " ", "...", "-", "X", "n/d", "NaN", "1d", "1e5", None, " 4,5 "]),
)
date_text = st.one_of(
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 32), st.integers(0, 13), st.integers(1900, 2100)),
    st.sampled_from(["", "2012-01-01", "1/2/12", " 1/2/2012", None]),
)


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=60))
def test_number_parsers_match_their_definition(spark, values):
    assert _apply(spark, values, parse_decimal_comma) == [_py_decimal_comma(v) for v in values]
    assert _apply(spark, values, parse_grouped_number) == [_py_grouped(v) for v in values]


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=60))
def test_day_first_parser_matches_its_definition(spark, values):
    assert _apply(spark, values, parse_day_first_date) == [_py_day_first(v) for v in values]


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=40))
def test_fold_matches_unicode_definition_and_is_idempotent(spark, values):
    def py_fold(t):
        return "".join(ch for ch in unicodedata.normalize("NFKD", t) if ord(ch) < 128).lower()

    once = _apply(spark, values, fold_text)
    assert once == [py_fold(v) for v in values]
    assert _apply(spark, once, fold_text) == once


@SETTINGS
@given(st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)), st.integers(0, 9000))
def test_blocks_tile_the_range(spark, start, span):
    end = start + dt.timedelta(days=span)
    cat = spark.createDataFrame([("s", "BCB")], "series_id string, source string")
    blocks = sorted(catalog.date_range_blocks(cat, end, start).collect(), key=lambda r: r.block_no)
    assert blocks[0].block_start == start and blocks[-1].block_end == end
    for a, b in zip(blocks, blocks[1:]):
        assert b.block_start == a.block_end + dt.timedelta(days=1)
    for b in blocks:
        assert b.block_start <= b.block_end and (b.block_end - b.block_start).days <= 5 * 366


release = st.tuples(
    st.integers(0, 2), st.integers(0, 23), st.integers(0, 400), st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False))
)


@SETTINGS
@given(st.lists(release, min_size=1, max_size=30), st.lists(release, min_size=1, max_size=10))
def test_later_releases_never_change_earlier_asof_rows(spark, early, late):
    base = dt.date(2020, 1, 1)
    schema = "release_id bigint, series_id string, ref_period date, release_date date, value double"

    def rows_of(items, offset, first_id):
        out = []
        for i, (s, p, lag, v) in enumerate(items):
            period = dt.date(2018 + p // 12, p % 12 + 1, 1)
            out.append((first_id + i, f"s{s}", period, base + dt.timedelta(days=offset + lag), v))
        return out

    early_rows = rows_of(early, 0, 0)
    cutoff = max(r[3] for r in early_rows)
    late_rows = rows_of(late, (cutoff - base).days + 1, 1000)
    start, end = dt.date(2019, 1, 1), dt.date(2023, 1, 1)
    a = {(r.series_id, r.asof_date): tuple(r) for r in releases.point_in_time_join(spark.createDataFrame(early_rows, schema), start, end).collect()}
    b = {(r.series_id, r.asof_date): tuple(r) for r in releases.point_in_time_join(spark.createDataFrame(early_rows + late_rows, schema), start, end).collect()}
    for key, row in a.items():
        if key[1] <= cutoff:
            assert b[key] == row
