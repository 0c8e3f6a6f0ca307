"""Reports without reference SQL: checked against brute force, exact counts or their parts."""

import math
import os
import tempfile

import duckdb
import pytest

from monthline.plans import analytics, dashboard, inputs, ingest, quality
from monthline.sources import landing
from tests.compare import TABLES, duckdb_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_within_five_percent(spark, tables):
    got = {r.measure: r.estimate for r in quality.approx_distinct_keys(spark, tables).collect()}
    _, exact = duckdb_rows(tables, """
        SELECT count(DISTINCT ticker), count(DISTINCT (ticker, trade_date)) FROM quote_landings""")
    series = ingest.flatten_series(spark, tables).select("series_id").distinct().count()
    for name, want in (("tickers", exact[0][0]), ("ticker_days", exact[0][1]), ("series", series)):
        assert abs(got[name] - want) <= 0.05 * want, (name, got[name], want)


def test_approx_quantiles_rank_bounds(spark, tables):
    returns = inputs.prices(spark, tables).where("monthly_return IS NOT NULL")
    values = {}
    for r in returns.collect():
        values.setdefault(r.ticker, []).append(r.monthly_return)
    for row in analytics.approx_return_quantiles(spark, tables).collect():
        xs = sorted(values[row.ticker])
        n = len(xs)
        assert row.n == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert v in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def signed_pct(x):
    return f"{round(x * 100 + 0.0, 1):+.1f}%"


def test_kpi_labels_follow_hiding_rules(spark, tables):
    labels = {r.ticker: r for r in dashboard.kpi_labels(spark, tables).collect()}
    mom = {r.ticker: r for r in dashboard.momentum_kpi(spark, tables).collect()}
    jobs = {r.ticker: r.corr for r in dashboard.sector_jobs_correlation(spark, tables).collect()}
    [kpi] = dashboard.rate_kpi(spark, tables).collect()
    assert set(labels) == set(mom)
    for t, m in mom.items():
        lab = labels[t]
        assert lab.rate_label == f"{round(kpi.latest, 1):.1f}%"
        assert lab.momentum_label == ("—" if m.r1 is None else signed_pct(m.r1))
        if m.r3 is None or m.r12 is None:
            assert lab.momentum_detail == "—"
        else:
            want = f"3m {signed_pct(m.r3)} · 12m {signed_pct(m.r12)}"
            if t in jobs:
                want += " · corr —" if jobs[t] is None else f" · corr {round(jobs[t], 2):+.2f}"
            assert lab.momentum_detail == want
        assert lab.rate_detail.endswith("pp YoY") or kpi.yoy_pp is None


def test_fund_scorecard_combines_its_parts(spark, tables):
    card = {r.ticker: r for r in dashboard.fund_scorecard(spark, tables).collect()}
    funds = {r.ticker for r in landing.funds(spark, tables).collect()}
    assert set(card) == funds
    mom = {r.ticker: r for r in dashboard.momentum_kpi(spark, tables).collect()}
    snap = {r.ticker: r for r in dashboard.correlation_snapshot(spark, tables).collect()}
    jobs = {r.ticker: r for r in dashboard.sector_jobs_correlation(spark, tables).collect()}
    for t, row in card.items():
        assert row.r1 == (mom[t].r1 if t in mom else None)
        assert row.corr_etf_unemp == (snap[t].corr_etf_unemp if t in snap else None)
        assert (row.sector_name, row.n, row.corr) == (jobs[t].sector_name, jobs[t].n, jobs[t].corr)


def test_table_shape(spark, tables):
    got = {r.table: r for r in quality.table_shape(spark, tables).collect()}
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        n = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchone()[0]
        assert got[t].rows == n and got[t].column_names == landing.SCHEMAS[t].fieldNames()
        assert got[t].columns == len(landing.SCHEMAS[t].fields)


def test_series_response_scan_keeps_requested_series_and_years(spark, tables):
    scan = ingest.series_response_scan(spark, tables, ["LFR00000001"], 2005, 2010).collect()
    assert scan and all(r.series_id == "LFR00000001" for r in scan)
    assert all(2005 <= int(o.year) <= 2010 for r in scan for o in r.data)
    flat = ingest.flatten_series(spark, tables).where("series_id = 'LFR00000001'")
    assert len(scan) <= flat.select("response_id", "series_index").distinct().count() + \
        ingest.response_status_gate(spark, tables).where("reason = 'status'").count()


def test_monotonic_check_flags_decreases(spark):
    import datetime as dt
    rows = [(1, dt.datetime(2027, 1, 1), "A", dt.date(2020, 1, d), None, None, None, 1.0, None) for d in (1, 3, 2)]
    df = spark.createDataFrame(rows, landing.QUOTE_LANDINGS).coalesce(1)
    folder = tempfile.mkdtemp(prefix="mono-")
    df.write.parquet(os.path.join(folder, "quote_landings.parquet"))
    [row] = quality.monotonic_check(spark, folder).collect()
    assert row.monotonic is False and row.decreases == 1


def test_rolling_correlation_n_counts_pairs(spark, tables):
    rows = analytics.rolling_rate_correlation(spark, tables, span=3, min_pairs=3).collect()
    assert all(r.n <= 3 for r in rows)
    assert all(r.corr is None for r in rows if r.n < 3)


def test_reports_read_stored_tables(spark, sf0001):
    prices, rate, sectors = (build(spark, sf0001) for build in (inputs.prices, inputs.rate, inputs.sectors))
    stored = dashboard.Monthly.of_stored(spark, sf0001, prices, rate, sectors)
    expected = dashboard.fund_scorecard(spark, sf0001).orderBy("ticker").collect()
    assert dashboard.fund_scorecard(spark, sf0001, tables=stored).orderBy("ticker").collect() == expected
    few = dashboard.Monthly.of_stored(spark, sf0001, prices.where("period_date < '2026-01-01'"), rate, sectors)
    assert dashboard.fund_scorecard(spark, sf0001, tables=few).orderBy("ticker").collect() != expected


def test_stored_report_is_repeatable(spark, sf0001, tmp_path):
    first = dashboard.stored_dashboard_report(spark, sf0001, root=str(tmp_path)).orderBy("ticker").collect()
    again = dashboard.stored_dashboard_report(spark, sf0001, root=str(tmp_path)).orderBy("ticker").collect()
    assert first == again and len(first) == spark.read.parquet(f"{sf0001}/funds.parquet").count()
