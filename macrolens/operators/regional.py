"""Regional output: parsing, roll-ups to states and regions, growth and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.parsing import parse_grouped_number
from macrolens.functions.text import fold_label

UNKNOWN = "unknown"


def parse_regional_output(output: DataFrame) -> DataFrame:
    """One row per (municipality, year, sector) with the parsed figure."""
    # Rows equal in (municipality, year, sector) are copies of each other.
    distinct = output.select(
        "municipality_code", "state_id", "municipality_name", "year", "sector", "value_text"
    ).distinct()
    return distinct.withColumn("value", parse_grouped_number("value_text"))


def dimension_rollup(parsed: DataFrame, states: DataFrame) -> DataFrame:
    """Totals per year by state, region and country, with subtotals.

    States missing from the dimension are grouped under region and state
    ``unknown``. ``rollup`` computes all levels in one aggregation.
    """
    dim = states.select("state_id", F.col("abbrev").alias("state"), "region")
    facts = parsed.select("state_id", "year", "value").join(dim, "state_id", "left").select(
        "year",
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        F.coalesce("state", F.lit(UNKNOWN)).alias("state"),
        "value",
    )
    rolled = facts.rollup("year", "region", "state").agg(
        F.sum("value").alias("total_value"),
        F.count("value").alias("n_values"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, F.lit("state")).when(F.col("_g") == 1, F.lit("region")).when(
        F.col("_g") == 3, F.lit("total")
    )
    return rolled.filter(F.col("_g") < 7).select(
        F.col("year").cast("int").alias("year"),
        level.alias("level"),
        "region",
        "state",
        "total_value",
        "n_values",
    )


def _known_state(parsed: DataFrame, states: DataFrame) -> DataFrame:
    dim = states.select("state_id", F.col("abbrev").alias("state"), "region")
    return parsed.withColumn("sector", fold_label("sector")).join(dim, "state_id")


def regional_growth(parsed: DataFrame, states: DataFrame) -> DataFrame:
    """Year-on-year growth of output per state and sector."""
    totals = _known_state(parsed, states).groupBy("state", "sector", "year").agg(
        F.sum("value").alias("total")
    )
    w = Window.partitionBy("state", "sector").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.lag("total").over(w)
    growth = F.when(
        prev_year == F.col("year") - 1,
        F.lit(100.0) * (F.try_divide(F.col("total"), F.when(prev != 0, prev)) - 1),
    )
    return totals.select("state", "sector", F.col("year").cast("int").alias("year"), "total", growth.alias("growth_pct"))


def regional_sector_share(parsed: DataFrame, states: DataFrame) -> DataFrame:
    """Each sector's share of its region's output per year."""
    sums = _known_state(parsed, states).groupBy("region", "year", "sector").agg(
        F.sum("value").alias("value_sum")
    )
    region_total = F.sum("value_sum").over(Window.partitionBy("region", "year"))
    return sums.select(
        "region",
        F.col("year").cast("int").alias("year"),
        "sector",
        "value_sum",
        F.try_divide(F.col("value_sum"), F.when(region_total != 0, region_total)).alias("share"),
    )


# Check SQL (DuckDB dialect) over ``regional_output`` and ``state_units`` views.
_PARSED_OUTPUT_SQL = r"""
SELECT *, CASE
  WHEN regexp_replace(value_text, '^\s+|\s+$', '', 'g') IN ('...', '-', 'X') THEN NULL
  WHEN regexp_full_match(replace(replace(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.'), '-?\d+(\.\d+)?')
    THEN CAST(replace(replace(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.') AS DOUBLE)
  END AS value
FROM (SELECT DISTINCT ON (municipality_code, year, sector) * FROM regional_output)
"""

DIMENSION_ROLLUP_SQL = f"""
WITH p AS ({_PARSED_OUTPUT_SQL}),
f AS (SELECT p.year, coalesce(s.region, 'unknown') AS region, coalesce(s.abbrev, 'unknown') AS state, p.value
      FROM p LEFT JOIN state_units s ON p.state_id = s.state_id)
SELECT CAST(year AS INTEGER) AS year,
       CASE grouping(region, state) WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, state, sum(value) AS total_value, count(value) AS n_values
FROM f GROUP BY GROUPING SETS ((year, region, state), (year, region), (year))
"""

REGIONAL_GROWTH_SQL = f"""
WITH p AS ({_PARSED_OUTPUT_SQL}),
t AS (SELECT s.abbrev AS state, lower(strip_accents(regexp_replace(p.sector, '^\\s+|\\s+$', '', 'g'))) AS sector, p.year, sum(p.value) AS total
      FROM p JOIN state_units s ON p.state_id = s.state_id GROUP BY 1, 2, 3),
g AS (SELECT *, lag(year) OVER w AS py, lag(total) OVER w AS pt FROM t WINDOW w AS (PARTITION BY state, sector ORDER BY year))
SELECT state, sector, CAST(year AS INTEGER) AS year, total,
       CASE WHEN py = year - 1 AND pt <> 0 THEN 100.0 * (total / pt - 1) END AS growth_pct
FROM g
"""

REGIONAL_SHARE_SQL = f"""
WITH p AS ({_PARSED_OUTPUT_SQL}),
t AS (SELECT s.region, p.year, lower(strip_accents(regexp_replace(p.sector, '^\\s+|\\s+$', '', 'g'))) AS sector, sum(p.value) AS value_sum
      FROM p JOIN state_units s ON p.state_id = s.state_id GROUP BY 1, 2, 3)
SELECT region, CAST(year AS INTEGER) AS year, sector, value_sum,
       CASE WHEN sum(value_sum) OVER (PARTITION BY region, year) <> 0
            THEN value_sum / sum(value_sum) OVER (PARTITION BY region, year) END AS share
FROM t
"""

PARSE_GROUPED_NUMBERS_SQL = f"""
SELECT municipality_code, year, sector, value_text, value FROM ({_PARSED_OUTPUT_SQL})
"""
