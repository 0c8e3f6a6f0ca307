"""Physical plans: pruned and pushed scans, broadcast lookups, no Python in the hot path."""

import os
import re

import pytest

from monthline.operators import dealing
from monthline.plans import analytics, dashboard, inputs, ingest, quality, upkeep
from monthline.sources import landing
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_ingest_prunes_columns_and_stays_in_jvm(spark, tables):
    df = inputs.prices(spark, tables)
    df.collect()
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("open" not in line and "volume" not in line for line in scan)
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_filters_reach_parquet(spark, tables):
    df = ingest.daily_price_scan(spark, tables, ["^BRD"], "2024-01-01", "2024-02-01")
    plan = plan_of(df)
    assert "PushedFilters" in plan and "In(ticker" in plan.replace("EqualTo(ticker", "In(ticker")
    assert "trade_date" in plan.split("PushedFilters")[1]


def test_catalog_lookup_is_broadcast(spark, tables):
    plan = plan_of(inputs.sectors(spark, tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_dashboard_reports_have_no_python(spark, tables):
    for df in (dashboard.correlation_snapshot(spark, tables, "2025-01-01", "2026-11-01"),
               dashboard.sector_jobs_correlation(spark, tables, "2025-01-01", "2026-11-01"),
               dashboard.momentum_kpi(spark, tables, "2025-01-01", "2026-11-01")):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_window_bounds_reach_the_stored_table_scan(spark, tables, tmp_path):
    prices = inputs.prices(spark, tables)
    path = str(tmp_path / "equities_monthly")
    prices.write.parquet(path)
    stored = spark.read.parquet(path)
    from monthline.operators.rollups import monthly_price_rollup
    plan = plan_of(monthly_price_rollup(stored, "2025-01-01", "2025-12-31"))
    assert "PushedFilters" in plan and "period_date" in plan.split("PushedFilters")[1].split("]")[0]


def test_response_bodies_are_parsed_once(spark, tables):
    for df in (inputs.rate(spark, tables), inputs.sectors(spark, tables), dashboard.default_window(spark, tables),
               dashboard.table_month_bounds(spark, tables)):
        assert plan_of(df).count("from_json(") == 1


def test_quotes_are_scanned_once_for_both_keys(spark, tables):
    assert plan_of(quality.duplicate_key_count(spark, tables)).count("quote_landings.parquet") == 1


def test_returns_are_not_shuffled_by_month(spark, tables):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (analytics.rate_change_correlation, analytics.lead_lag_correlation):
            assert "SortMergeJoin" not in plan_of(job(spark, tables)).split("BroadcastExchange")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reports_ingest_prices_once(spark, tables, monkeypatch):
    built, build = [], inputs.prices
    monkeypatch.setattr(inputs, "prices", lambda *args: built.append(args) or build(*args))
    report = dashboard.correlation_snapshot(spark, tables)
    assert len(built) == 1 and "quote_landings" not in plan_of(report)


def tasks_of_dealt_rows(df) -> list[int]:
    return [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan_of(df))]


def test_close_history_gets_more_tasks_for_more_rows(spark, tables, monkeypatch):
    quotes = landing.quotes(spark, tables)
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    assert tasks_of_dealt_rows(upkeep.close_versions(quotes)) == [-(-quotes.count() // 1000)] * 2


def test_duplicate_counts_get_more_tasks_for_more_rows(spark, tables, monkeypatch):
    quotes, stored = landing.quotes(spark, tables).count(), landing.price_store(spark, tables).count()
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    assert sorted(tasks_of_dealt_rows(quality.duplicate_key_count(spark, tables))) == [-(-stored // 100), -(-quotes // 100)]


def test_order_check_gets_more_tasks_for_more_rows(spark, tables, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 1000)
    assert tasks_of_dealt_rows(quality.monotonic_check(spark, tables)) == [-(-landing.quotes(spark, tables).count() // 1000)]
