import datetime as dt

from pyspark.sql import functions as F

from macrolens.functions import (
    fold_text,
    parse_day_first_date,
    parse_decimal_comma,
    parse_decimal_point,
    parse_grouped_number,
    period_code_to_date,
)


def _values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_day_first_dates(spark):
    got = _values(spark, ["01/02/2012", "1/2/2012", "31/02/2012", "", None, " 1/2/2012", "1/2/12", "00/01/2012"], parse_day_first_date)
    assert got == [dt.date(2012, 2, 1), dt.date(2012, 2, 1), None, None, None, None, None, None]


def test_decimal_comma(spark):
    got = _values(spark, ["4,5", "97.326", "-0,02", "1.234,56", "1d", "", "-", "n/d", "NaN", None, " 7 "], parse_decimal_comma)
    assert got == [4.5, 97.326, -0.02, None, None, None, None, None, None, None, 7.0]


def test_grouped_numbers(spark):
    got = _values(spark, ["66.574,88", "1.234.567,891", "-1,5", "...", "-", "X", None, "abc"], parse_grouped_number)
    assert got == [66574.88, 1234567.891, -1.5, None, None, None, None, None]


def test_decimal_point_keeps_dot(spark):
    got = _values(spark, ["99.41", "...", "..", "-", "X", " 100.60 ", "1,5"], parse_decimal_point)
    assert got == [99.41, None, None, None, None, 100.6, None]


def test_fold_text(spark):
    got = _values(spark, ["1º Mês", "Straße", "œuf", "ﬁm", "  Diária ", None], fold_text)
    assert got == ["1o mes", "strae", "uf", "fim", "  diaria ", None]


def test_fold_is_idempotent_and_ascii(spark):
    texts = ["Ação Ñandú", "ÉLAN", "naïve café", "Ｆｕｌｌ"]
    once = _values(spark, texts, fold_text)
    twice = _values(spark, once, fold_text)
    assert once == twice
    assert all(t.isascii() for t in once)


def test_period_codes(spark):
    df = spark.createDataFrame(
        [("199602", "trimestral"), ("199602", "mensal"), ("199613", "mensal"), ("199605", "trimestral"), ("1996", "mensal")],
        "code string, freq string",
    )
    got = [r[0] for r in df.select(period_code_to_date("code", "freq")).collect()]
    assert got == [dt.date(1996, 4, 1), dt.date(1996, 2, 1), None, None, None]
