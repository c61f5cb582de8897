"""Jobs compared with independent DuckDB formulations on the shared tables."""

import math
import os

import duckdb
import pytest

from macrolens.operators import cleaning, models, quality, regional, releases, resilience, sectors, selection, timeseries, trades
from macrolens.plans import ingest
from macrolens.sources import catalog, files, payloads
from macrolens.tables import read_table

TABLES = ["payloads", "series_catalog", "trades", "tickers", "releases", "regional_output", "state_units", "landed_files", "scenarios"]


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def _assert_same(got, want, key):
    idx = range(key) if isinstance(key, int) else key
    g = {tuple(r[i] for i in idx): tuple(r) for r in got}
    w = {tuple(r[i] for i in idx): tuple(r) for r in want}
    assert len(g) == len(got) and len(w) == len(want), "keys are not unique"
    missing, extra = w.keys() - g.keys(), g.keys() - w.keys()
    assert not missing and not extra, (sorted(missing, key=repr)[:5], sorted(extra, key=repr)[:5])
    bad = [(g[k], w[k]) for k in g if not all(_close(x, y) for x, y in zip(g[k], w[k]))]
    assert not bad, bad[:5]


def _jobs():
    def t(spark, d, name):
        return read_table(spark, d, name)

    def clean(s, d):
        return cleaning.clean_series(t(s, d, "payloads"))

    def monthly_rows(s, d):
        return timeseries.monthly_series_rows(clean(s, d), t(s, d, "series_catalog"))

    def bench(s, d):
        return resilience.benchmark_levels(files.market_export_scan(t(s, d, "landed_files")))

    def effective(s, d):
        return trades.clean_trades(t(s, d, "trades"))

    def cells(s, d):
        return payloads.labelled_payload_scan(t(s, d, "payloads"))

    def index(s, d):
        return sectors.sector_index(trades.ticker_monthly_prices(effective(s, d)), t(s, d, "tickers"))

    def risk(s, d):
        idx = index(s, d)
        return resilience.sector_risk_return(resilience.tag_scenarios(idx, t(s, d, "scenarios")), idx, bench(s, d))

    def scan(s, d):
        return payloads.series_payload_scan(t(s, d, "payloads"))

    def observations(s, d):
        return cleaning.clean_observations(t(s, d, "payloads"))

    return {
        "point_in_time_feature_panel": (lambda s, d: models.feature_panel(index(s, d), releases.distinct_releases(t(s, d, "releases"))),
                                        models.feature_panel_sql(), 3),
        "sector_return_correlation": (lambda s, d: sectors.sector_return_correlation(index(s, d), sectors.sector_names(t(s, d, "tickers"))),
                                      sectors.SECTOR_CORRELATION_SQL, 2),
        "reconcile_vintages": (lambda s, d: timeseries.reconcile_vintages(timeseries.previous_vintage(files.csv_scan(t(s, d, "landed_files"))), clean(s, d)),
                               timeseries.RECONCILE_VINTAGES_SQL, 2),
        "unpivot_indicators": (lambda s, d: files.unpivot_indicators(t(s, d, "landed_files"), "/landing/ibge/indice_precos_wide.csv"),
                               files.UNPIVOT_INDICATORS_SQL, 2),
        "latest_known": (lambda s, d: releases.latest_known(releases.distinct_releases(t(s, d, "releases"))), releases.LATEST_KNOWN_SQL, 1),
        "parse_grouped_numbers": (lambda s, d: regional.parse_regional_output(t(s, d, "regional_output")).select(
            "municipality_code", "year", "sector", "value_text", "value"), regional.PARSE_GROUPED_NUMBERS_SQL, 3),
        "top_sectors_per_scenario": (lambda s, d: resilience.top_sectors_per_scenario(resilience.resilience_ranking(risk(s, d)), t(s, d, "scenarios")),
                                     resilience.TOP_SECTORS_PER_SCENARIO_SQL, (0, 2)),
        "sector_turnover_monthly": (lambda s, d: sectors.sector_turnover_monthly(trades.daily_vwap(effective(s, d)), t(s, d, "tickers")),
                                    sectors.SECTOR_TURNOVER_SQL, 2),
        "rolling_sector_volatility": (lambda s, d: sectors.rolling_sector_volatility(index(s, d)), sectors.ROLLING_VOLATILITY_SQL, 2),
        "bcb_status": (lambda s, d: ingest.bcb_status(payloads.observation_responses(t(s, d, "payloads")), t(s, d, "series_catalog"),
                                                     clean(s, d)).drop("error_reason"), ingest.INGEST_BCB_SERIES_SQL, 1),
        "ibge_status": (lambda s, d: ingest.ibge_status(payloads.labelled_responses(t(s, d, "payloads")), t(s, d, "series_catalog"), cells(s, d)).drop("error_reason"),
                        ingest.INGEST_SIDRA_TABLES_SQL, 1),
        "ingestion_run_summary": (lambda s, d: ingest.ingestion_run_summary(t(s, d, "payloads"), t(s, d, "series_catalog")),
                                  ingest.INGESTION_RUN_SUMMARY_SQL, 1),
        "series_payload_scan": (scan, cleaning.SERIES_PAYLOAD_SCAN_SQL, (0, 3)),
        "union_blocks": (lambda s, d: payloads.arrival_order(scan(s, d)).select("series_id", "response_id", "pos", "arrival", "data", "valor"),
                         cleaning.UNION_BLOCKS_SQL, (1, 2)),
        "parse_day_first_dates": (lambda s, d: cleaning.parse_observations(scan(s, d)).select("response_id", "pos", "data", "obs_date"),
                                  cleaning.PARSE_DAY_FIRST_SQL, 2),
        "parse_decimal_comma": (lambda s, d: cleaning.parse_observations(scan(s, d)).select("response_id", "pos", "valor", "value"),
                                cleaning.PARSE_DECIMAL_COMMA_SQL, 2),
        "drop_invalid_dates": (lambda s, d: observations(s, d).select("response_id", "series_id", "pos", "obs_date", "value"),
                               cleaning.DROP_INVALID_DATES_SQL, (0, 2)),
        "dedup_keep_last": (lambda s, d: cleaning.dedup_keep_last(observations(s, d)), cleaning.DEDUP_KEEP_LAST_SQL, 2),
        "sort_series": (lambda s, d: cleaning.sort_series(cleaning.dedup_keep_last(observations(s, d))), cleaning.SORT_SERIES_SQL, 2),
        "project_value_column": (lambda s, d: selection.project_value_column(cells(s, d)), selection.PROJECT_VALUE_SQL, 2),
        "project_period_column": (lambda s, d: selection.project_period_column(cells(s, d)), selection.PROJECT_PERIOD_SQL, 2),
        "search_rows": (lambda s, d: selection.search_rows(cells(s, d)), selection.SEARCH_ROWS_SQL, 2),
        "request_manifest": (lambda s, d: catalog.request_manifest(t(s, d, "series_catalog"), __import__("datetime").date(2026, 6, 30)),
                             catalog.REQUEST_MANIFEST_SQL, 3),
        "monthly_panel": (lambda s, d: timeseries.monthly_panel(timeseries.resample_monthly(clean(s, d))), timeseries.MONTHLY_PANEL_SQL, 2),
        "sector_drawdown": (lambda s, d: resilience.sector_drawdown(index(s, d)), resilience.SECTOR_DRAWDOWN_SQL, 2),
        "tag_scenarios": (lambda s, d: resilience.tag_scenarios(index(s, d), t(s, d, "scenarios")), resilience.TAG_SCENARIOS_SQL, 3),
        "sector_risk_return": (risk, resilience.SECTOR_RISK_RETURN_SQL, 2),
        "resilience_ranking": (lambda s, d: resilience.resilience_ranking(risk(s, d)), resilience.RESILIENCE_RANKING_SQL, 2),
        "sector_resilience_ranking": (
            lambda s, d: resilience.sector_resilience_ranking(index(s, d), resilience.stress_periods(bench(s, d))),
            resilience.SECTOR_RESILIENCE_RANKING_SQL, 1),
        "scenario_benchmark_summary": (
            lambda s, d: resilience.scenario_benchmark_summary(resilience.benchmark_drawdown(bench(s, d)), t(s, d, "scenarios")),
            resilience.SCENARIO_BENCHMARK_SQL, 1),
        "labelled_payload_scan": (cells, payloads.LABELLED_SCAN_SQL, (0, 2, 4)),
        "select_sidra_indicators": (lambda s, d: selection.select_indicators(cells(s, d)), selection.SELECT_INDICATORS_SQL, 2),
        "table_profile": (lambda s, d: selection.table_profile(cells(s, d)), selection.TABLE_PROFILE_SQL, 1),
        "ticker_daily_bars": (lambda s, d: trades.ticker_daily_bars(effective(s, d)), trades.TICKER_DAILY_BARS_SQL, 2),
        "top_tickers_by_turnover": (lambda s, d: trades.top_tickers_by_turnover(trades.daily_vwap(effective(s, d))), trades.TOP_TICKERS_BY_TURNOVER_SQL, 2),
        "horizon_change": (lambda s, d: timeseries.horizon_change(monthly_rows(s, d)), timeseries.HORIZON_CHANGE_SQL, 3),
        "year_to_date_change": (lambda s, d: timeseries.year_to_date_change(monthly_rows(s, d)), timeseries.YEAR_TO_DATE_SQL, 2),
        "resample_monthly": (lambda s, d: timeseries.resample_monthly(clean(s, d)), timeseries.RESAMPLE_MONTHLY_SQL, 2),
        "series_gap_report": (lambda s, d: timeseries.series_gap_report(timeseries.resample_monthly(clean(s, d))), timeseries.SERIES_GAP_SQL, 1),
        "catalog_validation": (lambda s, d: catalog.catalog_validation(t(s, d, "series_catalog")), catalog.CATALOG_VALIDATION_SQL, 1),
        "date_range_blocks": (lambda s, d: catalog.date_range_blocks(t(s, d, "series_catalog"), __import__("datetime").date(2026, 6, 30)), catalog.DATE_RANGE_BLOCKS_SQL, 2),
        "b3_inventory_report": (lambda s, d: quality.b3_inventory(t(s, d, "series_catalog"), t(s, d, "landed_files")), quality.B3_INVENTORY_SQL, 1),
        "file_manifest": (lambda s, d: files.file_manifest(t(s, d, "landed_files")).select("source", "file_name", "path", "length"), files.FILE_MANIFEST_SQL, 3),
        "stress_periods": (lambda s, d: resilience.stress_periods(bench(s, d)), resilience.STRESS_PERIODS_SQL, 1),
        "benchmark_drawdown": (lambda s, d: resilience.benchmark_drawdown(bench(s, d)), resilience.BENCHMARK_DRAWDOWN_SQL, 1),
        "payload_validation": (lambda s, d: payloads.payload_validation(t(s, d, "payloads")), payloads.PAYLOAD_VALIDATION_SQL, 1),
        "clean_series": (lambda s, d: cleaning.clean_series(t(s, d, "payloads")), cleaning.CLEAN_SERIES_SQL, 2),
        "sector_index": (
            lambda s, d: sectors.sector_index(trades.ticker_monthly_prices(trades.clean_trades(t(s, d, "trades"))), t(s, d, "tickers")),
            sectors.SECTOR_INDEX_SQL, 2),
        "point_in_time_join": (lambda s, d: releases.point_in_time_join(releases.distinct_releases(t(s, d, "releases"))), releases.POINT_IN_TIME_SQL, 2),
        "release_lag_stats": (
            lambda s, d: releases.release_lag_stats(releases.first_release_series(releases.distinct_releases(t(s, d, "releases"))), t(s, d, "series_catalog")),
            releases.RELEASE_LAG_SQL, 1),
        "dimension_rollup": (
            lambda s, d: regional.dimension_rollup(regional.parse_regional_output(t(s, d, "regional_output")), t(s, d, "state_units")),
            regional.DIMENSION_ROLLUP_SQL, 4),
        "regional_growth": (
            lambda s, d: regional.regional_growth(regional.parse_regional_output(t(s, d, "regional_output")), t(s, d, "state_units")),
            regional.REGIONAL_GROWTH_SQL, 3),
        "regional_sector_share": (
            lambda s, d: regional.regional_sector_share(regional.parse_regional_output(t(s, d, "regional_output")), t(s, d, "state_units")),
            regional.REGIONAL_SHARE_SQL, 3),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(_jobs()))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.normpath(os.path.join(data_root, folder))
    fn, sql, key_len = _jobs()[name]
    got = [tuple(r) for r in fn(spark, data_dir).collect()]
    _assert_same(got, _duck(data_dir, sql), key_len)
