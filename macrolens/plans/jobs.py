"""Jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame, with the parameters a
full run uses. Jobs that publish tables write them under
``macrolens.session.output_dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.functions.text import fold_text as _fold
from macrolens.operators import cleaning, selection
from macrolens.operators import integrated as integrated_ops
from macrolens.operators import models as model_ops
from macrolens.operators import quality as quality_ops
from macrolens.operators import regional as regional_ops
from macrolens.operators import releases as release_ops
from macrolens.operators import resilience as resilience_ops
from macrolens.operators import sectors as sector_ops
from macrolens.operators import timeseries as ts_ops
from macrolens.operators import trades as trade_ops
from macrolens.plans import ingest as ingest_ops
from macrolens.plans.storage import replace_table, stored
from macrolens.session import new_run_dir, shared_dir
from macrolens.session import output_dir as _output_dir
from macrolens.sources import catalog as catalog_ops
from macrolens.sources import files as file_ops
from macrolens.sources import payloads as payload_ops
from macrolens.sources import workbook as workbook_ops
from macrolens.streaming import jobs as stream_ops
from macrolens.tables import read_table

# End of the requested range in a full run.
RUN_END = dt.date(2026, 6, 30)
# Catalog name of the benchmark index.
BENCHMARK_SERIES = "ibovespa"


def _payloads(spark, data_dir):
    return read_table(spark, data_dir, "payloads")


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "series_catalog")


def _cells(spark, data_dir):
    """Labelled cells, stored: column choices and row selections read them several times."""
    return stored(payload_ops.latest_cells(stored(payload_ops.labelled_responses(_payloads(spark, data_dir)), "table-responses")), "table-cells")


# -- catalog -----------------------------------------------------------------

def catalog_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag catalog rows that the ingestion cannot use."""
    return catalog_ops.catalog_validation(_catalog(spark, data_dir))


def date_range_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year request blocks from 2012-01-01 to the run end, per BCB series."""
    return catalog_ops.date_range_blocks(_catalog(spark, data_dir), RUN_END)


def request_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API request of a full run."""
    return catalog_ops.request_manifest(_catalog(spark, data_dir), RUN_END)


# -- payloads ------------------------------------------------------------------

def series_payload_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every accepted central-bank response."""
    return payload_ops.series_payload_scan(_payloads(spark, data_dir))


def labelled_payload_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled cells of the latest accepted statistics-table response per series."""
    return payload_ops.latest_cells(stored(payload_ops.labelled_responses(_payloads(spark, data_dir)), "table-responses"))


def parse_day_first_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-first date text of every central-bank observation, parsed."""
    scan = payload_ops.series_payload_scan(_payloads(spark, data_dir))
    return cleaning.parse_observations(scan).select("response_id", "pos", "data", "obs_date")


def parse_decimal_comma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation value text, parsed with a decimal comma or point."""
    scan = payload_ops.series_payload_scan(_payloads(spark, data_dir))
    return cleaning.parse_observations(scan).select("response_id", "pos", "valor", "value")


def drop_invalid_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose date parsed."""
    return cleaning.clean_observations(_payloads(spark, data_dir)).select(
        "response_id", "series_id", "pos", "obs_date", "value"
    )


def union_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted blocks of each series with an explicit arrival order."""
    scan = payload_ops.series_payload_scan(_payloads(spark, data_dir))
    return payload_ops.arrival_order(scan).select(
        "series_id", "response_id", "pos", "arrival", "data", "valor"
    )


def dedup_keep_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per series and date: the last arrival."""
    return cleaning.dedup_keep_last(cleaning.clean_observations(_payloads(spark, data_dir)))


def sort_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated series ordered and numbered from zero."""
    rows = cleaning.dedup_keep_last(cleaning.clean_observations(_payloads(spark, data_dir)))
    return cleaning.sort_series(rows)


def clean_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cleaning of every central-bank series that did not fail."""
    return _clean(spark, data_dir)


# -- statistics tables -----------------------------------------------------------

def search_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of raw statistics tables matching the inflation patterns."""
    return selection.search_rows(_cells(spark, data_dir))


def project_value_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value column label and value text of every table row."""
    return selection.project_value_column(_cells(spark, data_dir))


def project_period_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period column label and period text of every table row."""
    return selection.project_period_column(_cells(spark, data_dir))


def select_inflation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and twelve-month inflation rows of the consumer price table."""
    return selection.select_indicators(_cells(spark, data_dir), series=["ipca"])


def select_unemployment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployment-rate rows of the labour force table."""
    return selection.select_indicators(_cells(spark, data_dir), series=["desemprego"])


def select_passthrough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the other statistics tables, with the numeric value."""
    return selection.select_indicators(
        _cells(spark, data_dir), exclude=list(selection.SELECTION_RULES)
    )


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing cells of every raw statistics table."""
    return selection.table_profile(_cells(spark, data_dir))


def period_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period start dates of raw statistics table rows."""
    return selection.period_to_date(_cells(spark, data_dir), _catalog(spark, data_dir))


# -- trades and sectors ------------------------------------------------------------


def _clean_trades(spark, data_dir):
    return trade_ops.clean_trades(read_table(spark, data_dir, "trades"))


def _tickers(spark, data_dir):
    return read_table(spark, data_dir, "tickers")


def clean_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective trades without repeats, cancel records or cancelled trades."""
    return _clean_trades(spark, data_dir)


def ticker_daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of every ticker from effective trades."""
    return trade_ops.ticker_daily_bars(_clean_trades(spark, data_dir))


def daily_vwap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price and traded value per ticker and day."""
    return trade_ops.daily_vwap(_clean_trades(spark, data_dir))


def ticker_monthly_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end price, trade count and volume of every ticker."""
    return trade_ops.ticker_monthly_prices(_clean_trades(spark, data_dir))


def late_trade_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late trade records per trade month, with a one-day allowance."""
    return trade_ops.late_trade_report(read_table(spark, data_dir, "trades"))


def top_tickers_by_turnover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most traded tickers by value in each month."""
    return trade_ops.top_tickers_by_turnover(trade_ops.daily_vwap(_clean_trades(spark, data_dir)))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per ticker and month."""
    return trade_ops.approx_price_quantiles(_clean_trades(spark, data_dir))


def sector_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly equal-weight sector returns and chained levels."""
    prices = trade_ops.ticker_monthly_prices(_clean_trades(spark, data_dir))
    return sector_ops.sector_index(prices, _tickers(spark, data_dir))


def sector_turnover_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded value and active tickers per sector and month."""
    vwap = trade_ops.daily_vwap(_clean_trades(spark, data_dir))
    return sector_ops.sector_turnover_monthly(vwap, _tickers(spark, data_dir))


def approx_distinct_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers traded per sector and month."""
    return sector_ops.approx_distinct_tickers(_clean_trades(spark, data_dir), _tickers(spark, data_dir))


def rolling_sector_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month rolling volatility of sector returns."""
    return sector_ops.rolling_sector_volatility(sector_index_job(spark, data_dir))


def sector_return_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlation of sector monthly returns."""
    names = sector_ops.sector_names(_tickers(spark, data_dir))
    return sector_ops.sector_return_correlation(_index(spark, data_dir), names)


# -- landed files --------------------------------------------------------------------


def _landed(spark, data_dir):
    return read_table(spark, data_dir, "landed_files")


def file_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files landed directly in each source folder."""
    return file_ops.file_manifest(_landed(spark, data_dir))


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the landed comma-separated BCB and IBGE files."""
    return file_ops.csv_scan(_landed(spark, data_dir))


def csv_dialect_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separator, encoding, header and size of each exchange CSV."""
    return file_ops.csv_dialect_scan(_landed(spark, data_dir))


def workbook_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first sheet of every landed workbook."""
    return workbook_ops.workbook_scan(_landed(spark, data_dir))


def market_export_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly observations of every exchange CSV export, damaged ones included."""
    return file_ops.market_export_scan(_landed(spark, data_dir))


# -- quality reports, time series, releases, regional output ---------------------------


WIDE_INDEX_FILE = "/landing/ibge/indice_precos_wide.csv"


def unpivot_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide price-index file as one row per date and measure."""
    return file_ops.unpivot_indicators(_landed(spark, data_dir), WIDE_INDEX_FILE)


def reconcile_vintages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier exported series against freshly cleaned ones."""
    old = ts_ops.previous_vintage(file_ops.csv_scan(_landed(spark, data_dir)))
    return ts_ops.reconcile_vintages(old, _clean(spark, data_dir))


def _clean(spark, data_dir):
    return cleaning.clean_responses(stored(payload_ops.observation_responses(_payloads(spark, data_dir)), "series-responses"))


def resample_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per clean series and month."""
    return ts_ops.resample_monthly(_clean(spark, data_dir))


def monthly_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monthly series on one calendar with gaps of up to three months filled."""
    return ts_ops.monthly_panel(_materialize(spark, ts_ops.resample_monthly(_clean(spark, data_dir))))


def _monthly_rows(spark, data_dir):
    return ts_ops.monthly_series_rows(_clean(spark, data_dir), _catalog(spark, data_dir))


def horizon_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes over 1, 3, 6 and 12 months of every monthly series."""
    return ts_ops.horizon_change(_monthly_rows(spark, data_dir))


def year_to_date_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change since the previous December of every monthly series."""
    return ts_ops.year_to_date_change(_monthly_rows(spark, data_dir))


def series_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without a usable value inside each clean series' span."""
    return ts_ops.series_gap_report(ts_ops.resample_monthly(_clean(spark, data_dir)))


def _releases(spark, data_dir):
    return release_ops.distinct_releases(read_table(spark, data_dir, "releases"))


def first_release_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First print of every period of every series."""
    return release_ops.first_release_series(_releases(spark, data_dir))


def revision_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move between first and latest publication of every period."""
    return release_ops.revision_summary(_releases(spark, data_dir))


def release_lag_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication lag statistics per series."""
    first = release_ops.first_release_series(_releases(spark, data_dir))
    return release_ops.release_lag_stats(first, _catalog(spark, data_dir))


def point_in_time_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value known at the start of every month from 2003-01 to 2026-07."""
    return release_ops.point_in_time_join(_releases(spark, data_dir))


def _regional(spark, data_dir):
    return regional_ops.parse_regional_output(read_table(spark, data_dir, "regional_output"))


def _states(spark, data_dir):
    return read_table(spark, data_dir, "state_units")


def parse_grouped_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional output figures parsed from grouped-number text."""
    return _regional(spark, data_dir).select("municipality_code", "year", "sector", "value_text", "value")


def dimension_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal output rolled up to states, regions and the country per year."""
    return regional_ops.dimension_rollup(_regional(spark, data_dir), _states(spark, data_dir))


def regional_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year output growth per state and sector."""
    return regional_ops.regional_growth(_regional(spark, data_dir), _states(spark, data_dir))


def regional_sector_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector shares of regional output per year."""
    return regional_ops.regional_sector_share(_regional(spark, data_dir), _states(spark, data_dir))


def fold_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded form of every distinct name and label of the dimension tables."""
    tickers = _tickers(spark, data_dir)
    output = read_table(spark, data_dir, "regional_output")
    states = _states(spark, data_dir)
    texts = (
        tickers.select(F.col("company_name").alias("text"))
        .unionByName(tickers.select(F.col("sector").alias("text")))
        .unionByName(tickers.select(F.col("subsector").alias("text")))
        .unionByName(output.select(F.col("municipality_name").alias("text")))
        .unionByName(output.select(F.col("sector").alias("text")))
        .unionByName(states.select(F.col("name").alias("text")))
        .unionByName(states.select(F.col("region").alias("text")))
    )
    distinct = texts.filter(F.col("text").isNotNull()).distinct()
    return distinct.select("text", _fold("text").alias("folded"))


# -- resilience -------------------------------------------------------------------------

def _benchmark(spark, data_dir):
    return resilience_ops.benchmark_levels(file_ops.market_export_scan(_landed(spark, data_dir)))


def _index(spark, data_dir):
    """The sector index, checkpointed: it is small (sectors x months) and read
    several times by the resilience jobs."""
    return _materialize(spark, sector_index_job(spark, data_dir))


def _materialize(spark, df):
    """Write a small, reused intermediate to the shared checkpoint folder and
    cut its lineage, so later scans and scalar subqueries do not recompute it."""
    shared_dir(spark)
    return df.checkpoint(eager=True)


def _scenarios(spark, data_dir):
    return read_table(spark, data_dir, "scenarios")


def sector_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and drawdown of every sector index."""
    return resilience_ops.sector_drawdown(_index(spark, data_dir))


def stress_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark stress episodes at a 10% drawdown threshold."""
    return resilience_ops.stress_periods(_benchmark(spark, data_dir))


def benchmark_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and drawdown of the benchmark."""
    return resilience_ops.benchmark_drawdown(_benchmark(spark, data_dir))


def tag_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector months tagged with every scenario they overlap."""
    return resilience_ops.tag_scenarios(_index(spark, data_dir), _scenarios(spark, data_dir))


def _risk_return(spark, data_dir):
    index = _index(spark, data_dir)
    tagged = resilience_ops.tag_scenarios(index, _scenarios(spark, data_dir))
    return resilience_ops.sector_risk_return(tagged, index, _benchmark(spark, data_dir))


def sector_risk_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and return of every sector in every scenario."""
    return _risk_return(spark, data_dir)


def resilience_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resilience rank of sectors within each scenario."""
    return resilience_ops.resilience_ranking(_risk_return(spark, data_dir))


def sector_resilience_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sectors held up best in the benchmark's stress months."""
    episodes = resilience_ops.stress_periods(_benchmark(spark, data_dir))
    return resilience_ops.sector_resilience_ranking(_index(spark, data_dir), episodes)


def top_sectors_per_scenario_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most resilient sectors of every scenario."""
    ranking = resilience_ops.resilience_ranking(_risk_return(spark, data_dir))
    return resilience_ops.top_sectors_per_scenario(ranking, _scenarios(spark, data_dir))


def scenario_benchmark_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound return and worst drawdown of the benchmark per scenario."""
    drawdowns = resilience_ops.benchmark_drawdown(_benchmark(spark, data_dir))
    return resilience_ops.scenario_benchmark_summary(drawdowns, _scenarios(spark, data_dir))


def point_in_time_feature_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector next-month returns beside the macro values known at each month start."""
    return model_ops.feature_panel(_index(spark, data_dir), _releases(spark, data_dir))


def benchmark_relative_drawdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown of every sector relative to the benchmark."""
    return resilience_ops.benchmark_relative_drawdown(_index(spark, data_dir), _benchmark(spark, data_dir))


def resilience_persistence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether resilient sectors held up again in later scenarios."""
    metrics = _materialize(spark, _risk_return(spark, data_dir))
    return resilience_ops.resilience_persistence(resilience_ops.resilience_ranking(metrics), metrics, _scenarios(spark, data_dir))


def sector_recovery_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months every sector needed to recover from every scenario."""
    return resilience_ops.sector_recovery_time(_index(spark, data_dir), _scenarios(spark, data_dir))


def sector_macro_sensitivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sector returns follow macro news, inside and outside stress."""
    episodes = resilience_ops.stress_periods(_benchmark(spark, data_dir))
    return model_ops.sector_macro_sensitivity(_index(spark, data_dir), _releases(spark, data_dir), episodes)


def release_calendar_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods published later than their series' usual lag."""
    first = release_ops.first_release_series(_releases(spark, data_dir))
    return release_ops.release_calendar_check(first, _catalog(spark, data_dir))


def retry_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to make again after a run."""
    payloads, catalog = _payloads(spark, data_dir), _catalog(spark, data_dir)
    responses = payload_ops.validate_payloads(payloads, ("block_start", "block_end"))
    return catalog_ops.retry_manifest(responses, catalog, ingest_ops.failed_tables(payloads, catalog), RUN_END)


# -- publishing runs ----------------------------------------------------------------------


# Responses fetched from this instant on form the incremental batch.
INCREMENTAL_CUTOFF = dt.datetime(2026, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _out(spark, job, data_dir):
    """Stable output folder of a job for one input folder, so reruns replace it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{_output_dir(spark, job)}/{tag}"


def ingest_bcb_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean central-bank series and report each series' outcome."""
    out = _out(spark, "ingest_bcb_series", data_dir)
    return ingest_ops.ingest_bcb_series(_payloads(spark, data_dir), _catalog(spark, data_dir), out)


def ingest_sidra_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one raw labelled table per statistics series and report the outcome."""
    out = _out(spark, "ingest_sidra_tables", data_dir)
    return ingest_ops.ingest_sidra_tables(_payloads(spark, data_dir), _catalog(spark, data_dir), out, f"{out}/_staging")


def publish_sidra_selections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-series selection tables and return the selected rows."""
    out = _out(spark, "select_sidra_indicators", data_dir)
    return ingest_ops.select_sidra_indicators(_payloads(spark, data_dir), out, f"{out}/_staging")


def ingest_market_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly observations of every exchange export."""
    out = _out(spark, "ingest_market_exports", data_dir)
    return ingest_ops.ingest_market_exports(_landed(spark, data_dir), out)


def publish_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exchange file inventory and return it."""
    out = _out(spark, "b3_inventory_report", data_dir)
    return ingest_ops.write_inventory(_catalog(spark, data_dir), _landed(spark, data_dir), out)


def publish_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the coverage report, ordered by source and file name, and return it."""
    out = _out(spark, "coverage_audit", data_dir)
    return ingest_ops.write_coverage(_landed(spark, data_dir), out)


def quarantine_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected responses and return the validation of every response."""
    out = _out(spark, "payload_validation", data_dir)
    payloads = _payloads(spark, data_dir)
    ingest_ops.quarantine_rejected(payloads, f"{out}/quarantine")
    return payload_ops.payload_validation(payloads)


def ingestion_run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status line per catalogued API series."""
    return ingest_ops.ingestion_run_summary(_payloads(spark, data_dir), _catalog(spark, data_dir))


def export_series_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every clean series as a CSV file and count the lines written."""
    out = _out(spark, "export_series_csv", data_dir)
    return ingest_ops.export_series_csv(_clean(spark, data_dir), out)


def full_refresh_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every ingestion step and report one line per API series."""
    out = _out(spark, "full_refresh_run", data_dir)
    return ingest_ops.full_refresh_run(
        _payloads(spark, data_dir), _catalog(spark, data_dir), _landed(spark, data_dir), out, f"{out}/_staging"
    )


def incremental_series_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge responses landed after the cutoff into stored clean series."""
    state = _out(spark, "incremental_series_refresh", data_dir)
    return ingest_ops.incremental_series_refresh(spark, _payloads(spark, data_dir), state, INCREMENTAL_CUTOFF)


def _nth_smallest(ids: DataFrame, n: int) -> int | None:
    """The ``n``-th smallest (from 1) of distinct numbers, from counts of ever smaller ranges."""
    column = ids.columns[0]
    low, high = ids.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        width = (high - low) // 1_000 + 1
        ranges = ids.filter(F.col(column).between(low, high)).groupBy(F.floor((F.col(column) - low) / width).alias("at")).count().orderBy("at").collect()
        for r in ranges:
            if n <= r["count"]:
                low, high = low + r["at"] * width, min(high, low + (r["at"] + 1) * width - 1)
                break
            n -= r["count"]
    return low


def repeated_refresh_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all API series with the older half of the responses, then with all, and report what the second run changed."""
    payloads, catalog = _payloads(spark, data_dir), _catalog(spark, data_dir)
    ids = payloads.select("response_id").distinct()
    last = _nth_smallest(ids, (ids.count() + 1) // 2)
    # A store of its own, as the first run must not see an earlier call's tables.
    store = new_run_dir(spark, "refreshed-series")
    ingest_ops.refresh_tables(payloads.filter(F.col("response_id") <= F.lit(last)), catalog, store)
    return ingest_ops.refresh_changes(payloads, catalog, store)


def integrated_monthly_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every catalogued series of all sources at monthly frequency as one table."""
    landed = _landed(spark, data_dir)
    exports = stored(file_ops.market_export_observations(landed), "market-exports")
    rows = integrated_ops.integrated_monthly_dataset(
        _catalog(spark, data_dir), _clean(spark, data_dir), _cells(spark, data_dir), exports, _benchmark(spark, data_dir), BENCHMARK_SERIES
    )
    out = _out(spark, "integrated_monthly_dataset", data_dir)
    replace_table(rows, f"{out}/dataset")
    return spark.read.schema(rows.schema).parquet(f"{out}/dataset")


# -- streaming ----------------------------------------------------------------------------


def _stream_dirs(spark, job, data_dir):
    """State and checkpoint of a stream; they stay, so that a later call goes on where the last one stopped."""
    run = _out(spark, job, data_dir)
    return f"{run}/state", f"{run}/checkpoint"


def stream_payload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean series kept current by a stream of landed responses."""
    state, ckpt = _stream_dirs(spark, "stream_payload_ingest", data_dir)
    source = stream_ops.file_stream(spark, os.path.join(data_dir, "payloads.parquet"))
    return stream_ops.stream_payload_ingest(spark, source, state, ckpt)


def stream_trade_daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars kept current by the trade feed, late records included."""
    state, ckpt = _stream_dirs(spark, "stream_trade_daily_bars", data_dir)
    source = stream_ops.file_stream(spark, os.path.join(data_dir, "trades.parquet"))
    return stream_ops.stream_trade_daily_bars(spark, source, state, ckpt)


def stream_release_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known value of every series kept current by the release feed."""
    state, ckpt = _stream_dirs(spark, "stream_release_asof", data_dir)
    source = stream_ops.file_stream(spark, os.path.join(data_dir, "releases.parquet"))
    return stream_ops.stream_release_asof(spark, source, state, ckpt)


def stream_file_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage report kept current as files land."""
    state, ckpt = _stream_dirs(spark, "stream_file_coverage", data_dir)
    source = stream_ops.file_stream(spark, os.path.join(data_dir, "landed_files.parquet"))
    return stream_ops.stream_file_coverage(spark, source, state, ckpt)


# -- models --------------------------------------------------------------------------------


def resilience_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of next-month sector excess return from point-in-time macro values."""
    return model_ops.resilience_model(_index(spark, data_dir), _releases(spark, data_dir), _benchmark(spark, data_dir))


def stress_month_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that next month is a benchmark stress month."""
    return model_ops.stress_month_classifier(_releases(spark, data_dir), _benchmark(spark, data_dir))


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month refit of the sector model with out-of-sample predictions and ranks."""
    return model_ops.walk_forward_backtest(_index(spark, data_dir), _releases(spark, data_dir))
