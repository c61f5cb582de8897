"""Landed API responses: validation and the two response shapes.

Central-bank (BCB) responses are JSON arrays of ``{"data", "valor"}``
objects; statistics-office (IBGE) responses are arrays of flat string maps
whose element 0 maps short keys to column labels. Both are parsed by
Spark's JSON functions inside the JVM; bodies are never sent to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.parsing import strip_space

# Reasons a response is quarantined, in the order they are checked.
HTTP_ERROR = "http_error"
BLANK_BODY = "blank_body"
NOT_JSON_ARRAY = "not_json_array"
DETAIL_CHARS = 500

PAYLOAD_COLUMNS = [
    "response_id", "series_id", "source", "block_no", "http_status", "body", "fetched_at",
]


def _is_single_json_array(trimmed):
    # json_array_length ignores text after the first value, so the body is
    # also wrapped as the first element of two arrays of different length.
    # Trailing text breaks the wrapped parse, and a body that closes the
    # wrapper itself cannot give both expected lengths.
    n = F.json_array_length(trimmed)
    two = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit(",0]")))
    three = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit(",0,0]")))
    return n.isNotNull() & (two == 2) & (three == 3), n


def validate_payloads(payloads: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Accept or reject each response, with the first failing check.

    Adds ``accepted``, ``reason``, ``detail`` (start of a non-JSON body) and
    ``n_elements`` (array length of an accepted body) to the payload columns,
    plus ``json_body``, the trimmed body that later scans parse. Copies of
    a response (rows repeated with one ``response_id``) are kept: bodies are read
    where they lie, and callers drop copies from the narrow rows they derive.
    ``also`` names further payload columns to carry along.
    """
    df = payloads.select(*[c for c in PAYLOAD_COLUMNS if c in payloads.columns], *also)
    trimmed = strip_space(F.col("body"))
    df = df.withColumn("json_body", trimmed)
    valid, n = _is_single_json_array(F.col("json_body"))
    reason = (
        F.when(F.col("http_status") >= 400, F.lit(HTTP_ERROR))
        .when(F.coalesce(F.col("body"), F.lit("")).rlike(r"^\s*$"), F.lit(BLANK_BODY))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(NOT_JSON_ARRAY))
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn(
            "detail",
            F.when(
                F.col("reason") == NOT_JSON_ARRAY,
                F.substring(F.translate(F.col("json_body"), "\r\n", "  "), 1, DETAIL_CHARS),
            ),
        )
        .withColumn("n_elements", F.when(F.col("accepted"), n).cast("int"))
    )


def payload_validation(payloads: DataFrame) -> DataFrame:
    """One row per response: accepted, reason, detail and element count."""
    return validate_payloads(payloads).select(
        "response_id", "series_id", "source", "accepted", "reason", "detail", "n_elements"
    ).distinct()


def _observations(responses: DataFrame, keys: list[str]) -> DataFrame:
    """``pos``, ``data`` and ``valor`` of every element of validated responses, beside ``keys``.

    A response without elements has one row with a null ``pos``. A body is read
    in one pass if all its elements are objects with both fields. Others are
    cut into elements first, so that an odd one leaves the rest alone.
    """
    objects = F.when(F.col("accepted"), F.from_json("json_body", "array<struct<data:string,valor:string>>"))
    parsed = responses.select(*dict.fromkeys([*keys, "accepted", "n_elements"]), "json_body", objects.alias("objects"))

    def is_odd(o):
        # Numbers that are not finite come with quotes.
        return o["data"].isNull() | o["valor"].isNull() | o["data"].startswith('"') | o["valor"].startswith('"')

    regular = F.coalesce((F.size("objects") == F.col("n_elements")) & ~F.exists("objects", is_odd), F.lit(False))
    nothing = F.lit(None).cast("string")
    whole = F.transform("objects", lambda o: F.struct(o["data"].alias("data"), o["valor"].alias("valor"), nothing.alias("text")))
    texts = F.from_json(F.when(F.col("accepted"), F.col("json_body")), "array<string>")
    cut = F.transform(texts, lambda t: F.struct(nothing.alias("data"), nothing.alias("valor"), t.alias("text")))
    elements = parsed.select(*keys, F.posexplode_outer(F.when(regular, whole).otherwise(cut)).alias("pos", "element"))
    # As a generator, json_tuple is not derived again by filters pushed below it.
    read = elements.select(*keys, "pos", "element", F.json_tuple("element.text", "data", "valor").alias("_data", "_valor"))
    return read.select(*keys, "pos", F.coalesce("element.data", "_data").alias("data"), F.coalesce("element.valor", "_valor").alias("valor"))


def series_payload_scan(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per element of every accepted BCB response.

    ``pos`` is the element's 0-based index; ``data`` and ``valor`` are the
    element's fields as text (null when missing or when the element is not
    an object). ``distinct=False`` keeps the elements of copied responses, for
    callers whose aggregates ignore them.
    """
    # Rejected responses have no elements; a filter on them would validate each body again.
    scan = observation_responses(payloads).filter("pos is not null").select("response_id", "series_id", "block_no", "pos", "data", "valor")
    return scan.distinct() if distinct else scan


def observation_responses(payloads: DataFrame) -> DataFrame:
    """Every BCB response with its elements: what cleaning and status reports need, from one pass over the bodies.

    One row per element as in ``series_payload_scan``, beside ``accepted`` and
    ``n_elements`` of its response; a response without elements has one row with
    a null ``pos``. Store it when several results derive from it.
    """
    responses = validate_payloads(payloads.filter(F.col("source") == "BCB"))
    return _observations(responses, ["response_id", "series_id", "block_no", "accepted", "n_elements"])


def labelled_responses(payloads: DataFrame) -> DataFrame:
    """Every IBGE response with its labelled cells, from one pass over the bodies.

    Cells are those of ``labelled_payload_scan``, of all accepted responses; a
    response or element without cells has one row with a null ``column_name``.
    Elements that are no objects have no cells and leave the others alone.
    Store it when several results derive from it.
    """
    responses = validate_payloads(payloads.filter(F.col("source") == "IBGE"))
    known = ["series_id", "response_id", "accepted", "n_elements"]
    tables = responses.select(*known, F.when(F.col("n_elements") >= 2, F.from_json("json_body", "array<string>")).alias("elements"))
    no_labels = F.create_map().cast("map<string,string>")
    header = F.coalesce(F.from_json(F.get("elements", F.lit(0)), "map<string,string>"), no_labels)
    header_keys = F.array_distinct(F.map_keys(F.col("header")))  # a body may repeat a key
    values = F.map_values(F.col("header"))

    def label_for(k):
        label = F.coalesce(F.try_element_at(F.col("header"), k), k)
        shared = F.size(F.filter(values, lambda v: v.eqNullSafe(label))) > 1
        return F.when(shared, F.concat(label, F.lit(" "), k)).otherwise(label)

    # Header metadata is computed in its own projection before the explode,
    # so generated rows carry the small label map, not the parsed array.
    with_header = tables.select(*known, "elements", header.alias("header")).select(
        *known, header_keys.alias("header_keys"), F.map_from_arrays(header_keys, F.transform(header_keys, label_for)).alias("labels"), "elements"
    )
    rows = with_header.select(*known, "header_keys", "labels", F.posexplode_outer("elements").alias("row_no", "element"))
    rows = rows.select(*known, "header_keys", "labels", "row_no", F.when(F.col("row_no") > 0, F.from_json("element", "map<string,string>")).alias("row"))
    hk, key = F.col("header_keys"), F.col("key")
    cells = rows.select(
        *known, "header_keys", "labels", "row_no",
        F.filter(F.map_keys("row"), lambda k: ~F.array_contains(hk, k)).alias("absent_keys"), F.explode_outer("row").alias("key", "cell"),
    )
    idx = F.array_position(hk, key)
    column_pos = F.when(idx > 0, idx - 1).otherwise(F.size(hk) + F.array_position(F.col("absent_keys"), key) - 1)
    return cells.select(
        *known, F.col("row_no").cast("int").alias("row_no"), column_pos.cast("int").alias("column_pos"),
        F.coalesce(F.try_element_at(F.col("labels"), key), key).alias("column_name"), "cell",
    )


def latest_tables(responses: DataFrame) -> DataFrame:
    """Per IBGE series, id and element count of the accepted response with the largest ``response_id``."""
    latest = F.max(F.struct("response_id", "n_elements")).alias("latest")
    return responses.filter("accepted").groupBy("series_id").agg(latest).select("series_id", "latest.*")


def latest_cells(responses: DataFrame) -> DataFrame:
    """The cells of each series' latest accepted response, from ``labelled_responses``."""
    cells = responses.filter(F.col("column_name").isNotNull()).select("series_id", "response_id", "row_no", "column_pos", "column_name", "cell")
    # Cells are joined, as choosing among bodies would shuffle them.
    return cells.join(latest_tables(responses).select("series_id", "response_id"), ["series_id", "response_id"]).distinct()


def labelled_payload_scan(payloads: DataFrame) -> DataFrame:
    """Labelled cells of the latest accepted response of each IBGE series.

    Element 0 maps keys to labels; elements 1.. are rows. ``column_name`` is
    the key's label (or the key when unmapped); keys sharing a label become
    ``label key``. ``column_pos`` is the key's 0-based position in element 0;
    keys absent from it follow, in the row's order.
    """
    return latest_cells(labelled_responses(payloads))


def arrival_order(scan: DataFrame) -> DataFrame:
    """Add ``arrival``: 1-based rank of (response_id, pos) within each series.

    Offsets are computed on one row per response (a narrow table), then each
    element's arrival is its response's offset plus its position, so no
    window runs over the element rows themselves.
    """
    sizes = scan.groupBy("series_id", "response_id").agg(
        F.max("pos").alias("_last_pos")
    )
    w = Window.partitionBy("series_id").orderBy("response_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "response_id",
        F.coalesce(F.sum(F.col("_last_pos") + 1).over(w), F.lit(0)).alias("_offset"),
    )
    return scan.join(offsets, "response_id").withColumn(
        "arrival", (F.col("_offset") + F.col("pos") + 1).cast("long")
    ).drop("_offset")


# Check SQL (DuckDB dialect) over a ``payloads`` view: validation of
# every distinct response with DuckDB's own JSON parser.
PAYLOAD_VALIDATION_SQL = r"""
WITH d AS (SELECT DISTINCT ON (response_id) * FROM payloads),
t AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS tb FROM d),
r AS (
  SELECT *, CASE
    WHEN http_status >= 400 THEN 'http_error'
    WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'blank_body'
    WHEN CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END THEN NULL
    ELSE 'not_json_array' END AS reason
  FROM t)
SELECT response_id, series_id, source, reason IS NULL AS accepted, reason,
       CASE WHEN reason = 'not_json_array' THEN substr(translate(tb, chr(13) || chr(10), '  '), 1, 500) END AS detail,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(tb) AS INTEGER) END AS n_elements
FROM r
"""

# Labelled cells of the latest accepted IBGE response per series.
LABELLED_SCAN_SQL = r"""
WITH d AS (SELECT DISTINCT ON (response_id) * FROM payloads WHERE source = 'IBGE'),
t AS (SELECT *, regexp_replace(body, '^\s+|\s+$', '', 'g') AS tb FROM d),
v AS (SELECT * FROM t WHERE http_status < 400 AND NOT regexp_full_match(coalesce(body, ''), '\s*')
        AND CASE WHEN json_valid(tb) THEN json_type(tb) = 'ARRAY' ELSE false END),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY response_id DESC) = 1),
lists AS (SELECT series_id, response_id, json_extract(tb, '$[*]') AS l FROM latest WHERE json_array_length(tb) >= 2),
hdr AS (SELECT series_id, response_id, l, l[1] AS h, json_keys(l[1]) AS hk FROM lists),
hkeys AS (SELECT series_id, unnest(hk) AS k, generate_subscripts(hk, 1) - 1 AS kpos, h FROM hdr),
hlab AS (SELECT series_id, k, kpos, coalesce(json_extract_string(h, '$."' || k || '"'), k) AS lab FROM hkeys),
vals AS (SELECT series_id, json_extract_string(h, '$."' || unnest(hk) || '"') AS val FROM hdr),
hname AS (SELECT hlab.series_id, hlab.k, hlab.kpos,
                 CASE WHEN (SELECT count(*) FROM vals WHERE vals.series_id = hlab.series_id AND vals.val = hlab.lab) > 1
                      THEN hlab.lab || ' ' || hlab.k ELSE hlab.lab END AS name
          FROM hlab),
rws AS (SELECT series_id, response_id, hk, unnest(l[2:]) AS e, generate_subscripts(l[2:], 1) AS row_no FROM hdr),
rkeys AS (SELECT series_id, response_id, hk, row_no, e, json_keys(e) AS rk FROM rws),
cells AS (SELECT series_id, response_id, hk, row_no, e, unnest(rk) AS k, generate_subscripts(rk, 1) AS kidx, rk FROM rkeys),
placed AS (SELECT c.*, list_position(hk, k) AS hpos,
                  len(hk) + len(list_filter(rk[1:kidx], lambda x: NOT list_contains(hk, x))) - 1 AS apos
           FROM cells c)
SELECT p.series_id, p.response_id, CAST(p.row_no AS INTEGER) AS row_no,
       CAST(CASE WHEN p.hpos IS NOT NULL AND p.hpos > 0 THEN p.hpos - 1 ELSE p.apos END AS INTEGER) AS column_pos,
       coalesce(hn.name, p.k) AS column_name,
       json_extract_string(p.e, '$."' || p.k || '"') AS cell
FROM placed p LEFT JOIN hname hn ON hn.series_id = p.series_id AND hn.k = p.k
"""
