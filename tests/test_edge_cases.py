"""Hand-computed cases: dirty responses, resampling, momentum, deltas, correlation, overlap."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from monthline.functions.columns import pearson
from monthline.operators.prices import monthly_prices, period_return, resample_month_last
from monthline.operators.relational import resolve_preferred_ticker
from monthline.operators.rollups import common_overlap, month_bounds
from monthline.operators.series import rate_table, sector_table
from monthline.operators.timeseries import calendar_offset_delta, missing_months, trailing_compound
from monthline.plans.dashboard import momentum_of, rate_kpi_of, rebase_to_first
from monthline.sources import landing
from monthline.sources.responses import status_report

D = dt.date
TS = dt.datetime


def responses_df(spark, bodies):
    rows = [(i + 1, TS(2027, 1, 1, 12, i), 2020, 2020, ["X1"], b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, landing.STAT_RESPONSES)


# A made-up response for the test, with repeated, missing, annual and quarterly observations.
DIRTY = {"status": "REQUEST_SUCCEEDED", "Results": {"series": [{"seriesID": "X1", "data": [
    {"year": "2020", "period": "M03", "value": "4.4"},
    {"year": "2020", "period": "M02", "value": "3.5"},
    {"year": "2020", "period": "M02", "value": "3.5"},
    {"year": "2020", "period": "M01", "value": "-"},
    {"year": "2020", "period": "M13", "value": "8.1"},
    {"year": "2020", "period": "Q01", "value": "9.9"}]}]}}


def test_dirty_response_gives_two_months(spark):
    df = responses_df(spark, [json.dumps(DIRTY)])
    got = sorted((r.period_date, r.unemployment_rate) for r in rate_table(df, "X1").collect())
    assert got == [(D(2020, 2, 1), 3.5), (D(2020, 3, 1), 4.4)]


def test_unknown_code_is_its_own_name(spark):
    df = responses_df(spark, [json.dumps(DIRTY)])
    catalog = spark.createDataFrame([("Y9", "Other")], landing.SERIES_CATALOG)
    names = {r.sector_name for r in sector_table(df, catalog, headline="NONE").collect()}
    assert names == {"X1"}


def test_gate_reasons(spark):
    # Made-up bodies for the test, deliberately truncated, empty or of the wrong shape.
    bodies = [json.dumps(DIRTY), json.dumps({**DIRTY, "status": "request_succeeded"}),
              json.dumps({"Results": {}}), '{"status":"REQUEST_SUCCEEDED","Res', "",
              json.dumps({"status": "REQUEST_SUCCEEDED", "Results": {"series": []}}), "[1, 2]"]
    got = {r.response_id: (r.accepted, r.reason) for r in status_report(responses_df(spark, bodies)).collect()}
    assert got == {1: (True, None), 2: (False, "status"), 3: (False, "status"), 4: (False, "malformed"),
                   5: (False, "malformed"), 6: (True, None), 7: (False, "malformed")}


def test_rejected_responses_give_no_values(spark):
    bad = json.dumps({**DIRTY, "status": "REQUEST_NOT_PROCESSED"})
    assert rate_table(responses_df(spark, [bad]), "X1").count() == 0


def test_newest_response_wins_and_larger_value_breaks_ties(spark):
    def body(values):
        return json.dumps({"status": "REQUEST_SUCCEEDED", "Results": {"series": [{"seriesID": "X1", "data": [
            {"year": "2020", "period": "M01", "value": v} for v in values]}]}})
    df = responses_df(spark, [body(["1.0"]), body(["2.0", "2.5"]), body(["-"])])
    [row] = rate_table(df, "X1").collect()
    assert row.unemployment_rate == 2.5 and row.fetched_at == TS(2027, 1, 1, 12, 1)


def quotes_df(spark, rows, fetch_id=1, fetched_at=TS(2027, 1, 1)):
    full = [(fetch_id, fetched_at, t, d, None, None, None, c, None) for t, d, c in rows]
    return spark.createDataFrame(full, landing.QUOTE_LANDINGS)


CASE2 = [("AAA", D(2020, 1, 30), 105.0), ("AAA", D(2020, 1, 31), 100.0), ("AAA", D(2020, 2, 27), 110.0),
         ("AAA", D(2020, 2, 28), None), ("AAA", D(2020, 4, 30), 99.0), ("AAA", D(2020, 5, 15), 108.9),
         ("BBB", D(2020, 1, 31), None), ("BBB", D(2020, 2, 28), 50.0), ("BBB", D(2020, 3, 31), 55.0)]


def test_resample_and_returns(spark):
    rows = monthly_prices(quotes_df(spark, CASE2 + [("BBB", D(2020, 3, 30), float("nan"))])).collect()
    got = sorted((r.ticker, r.period_date, r.adj_close, None if r.monthly_return is None
                  else round(r.monthly_return, 9)) for r in rows)
    assert got == [("AAA", D(2020, 1, 31), 100.0, None), ("AAA", D(2020, 2, 29), 110.0, 0.1),
                   ("AAA", D(2020, 4, 30), 99.0, -0.1), ("AAA", D(2020, 5, 31), 108.9, 0.1),
                   ("BBB", D(2020, 2, 29), 50.0, None), ("BBB", D(2020, 3, 31), 55.0, 0.1)]


def test_zero_close_is_usable_and_gives_null_return(spark):
    rows = [("Z", D(2020, 1, 31), 0.0), ("Z", D(2020, 2, 28), 5.0)]
    got = sorted((r.period_date, r.monthly_return) for r in monthly_prices(quotes_df(spark, rows)).collect())
    assert got == [(D(2020, 1, 31), None), (D(2020, 2, 29), None)]


def test_newest_fetch_wins_including_its_null_return(spark):
    old = quotes_df(spark, [("A", D(2020, 1, 31), 10.0), ("A", D(2020, 2, 28), 11.0)], 1, TS(2027, 1, 1))
    new = quotes_df(spark, [("A", D(2020, 2, 28), 12.0)], 2, TS(2027, 1, 2))
    got = {r.period_date: (r.adj_close, r.monthly_return) for r in monthly_prices(old.unionByName(new)).collect()}
    assert got[D(2020, 2, 29)] == (12.0, None)
    assert got[D(2020, 1, 31)] == (10.0, None)


def test_repeated_rows_count_once(spark):
    rows = CASE2[:2]
    once = monthly_prices(quotes_df(spark, rows)).collect()
    twice = monthly_prices(quotes_df(spark, rows + rows)).collect()
    assert once == twice


def aaa_monthly(spark):
    prices = monthly_prices(quotes_df(spark, CASE2)).where("ticker = 'AAA'")
    return prices


@pytest.mark.parametrize("start,end,r1,r3,rebased", [
    (D(2020, 1, 1), D(2020, 5, 31), 0.10, 0.089, [100, 110, 99, 108.9]),
    (D(2020, 2, 1), D(2020, 5, 31), 0.10, 0.089, [100, 90, 99]),
    (D(2020, 1, 1), D(2020, 5, 1), -0.10, None, [100, 110, 99]),
])
def test_momentum_and_rebase_bounds(spark, start, end, r1, r3, rebased):
    prices = aaa_monthly(spark)
    [m] = momentum_of(prices, start, end).collect()
    assert round(m.r1, 9) == r1
    assert (m.r3 is None) if r3 is None else round(m.r3, 9) == r3
    assert m.r12 is None
    window = prices.where(F.col("period_date").between(start, end))
    got = [round(r.indexed, 9) for r in
           rebase_to_first(window, ["ticker"], "period_date", "adj_close").orderBy("period_date").collect()]
    assert got == rebased


def test_whole_month_bounds_keep_the_last_price_month(spark):
    from monthline.operators.timeseries import whole_month_bounds
    start, end = whole_month_bounds(D(2020, 1, 1), D(2020, 5, 1))
    assert (start, end) == (D(2020, 1, 1), D(2020, 5, 31))
    prices = aaa_monthly(spark)
    [m] = momentum_of(prices, start, end).collect()
    assert round(m.r1, 9) == 0.1 and round(m.r3, 9) == 0.089
    window = prices.where(F.col("period_date").between(start, end))
    got = [round(r.indexed, 9) for r in
           rebase_to_first(window, ["ticker"], "period_date", "adj_close").orderBy("period_date").collect()]
    assert got == [100, 110, 99, 108.9]


def test_compound_of_minus_one_is_exactly_minus_one(spark):
    df = spark.createDataFrame([("T", D(2020, m, 1), r) for m, r in [(1, 0.5), (2, -1.0), (3, 0.2)]],
                               "ticker string, period_date date, monthly_return double")
    got = [r.compound for r in trailing_compound(df, ["ticker"], "period_date", "monthly_return", 3)
           .orderBy("period_date").collect()]
    assert got == [None, None, -1.0]
    assert {r.compound for r in trailing_compound(df, ["ticker"], "period_date", "monthly_return", 0).collect()} == {None}


@pytest.mark.parametrize("rows,latest,mom,yoy", [
    ([(D(2008, 10, 1), 6.5), (D(2009, 9, 1), 9.8), (D(2009, 10, 1), 10.0)], 10.0, 0.2, 3.5),
    ([(D(2018, 12, 1), 3.9), (D(2019, 11, 1), 3.6), (D(2019, 12, 1), 3.6)], 3.6, 0.0, -0.3),
    ([(D(2018, 12, 1), 3.9), (D(2019, 12, 1), 3.6)], 3.6, None, -0.3),
])
def test_calendar_deltas(spark, rows, latest, mom, yoy):
    rate = spark.createDataFrame(rows, "period_date date, unemployment_rate double")
    [k] = rate_kpi_of(rate, None, None).collect()
    assert k.latest == latest
    assert (k.mom_pp is None) if mom is None else round(k.mom_pp, 9) == mom
    assert round(k.yoy_pp, 9) == yoy


def test_rate_kpi_without_rows_has_no_row(spark):
    rate = spark.createDataFrame([(D(2019, 12, 1), 3.6)], "period_date date, unemployment_rate double")
    assert rate_kpi_of(rate, D(2020, 1, 1), D(2020, 12, 1)).count() == 0


def test_offset_delta_never_uses_a_neighbour(spark):
    df = spark.createDataFrame([("S", D(2020, 1, 1), 1.0), ("S", D(2020, 3, 1), 4.0)],
                               "series_id string, period_date date, value double")
    out = calendar_offset_delta(df, ["series_id"], "period_date", "value", {1: "d1"})
    assert {r.d1 for r in out.collect()} == {None}


@pytest.mark.parametrize("pairs,min_pairs,expected", [
    ([(1, 2), (2, None), (3, 5), (4, 4), (None, 9)], 3, 11 / 14),
    ([(1, 2), (2, None), (3, 5), (4, 4), (None, 9)], 2, 11 / 14),
    ([(1, 2), (2, 5)], 3, None),
    ([(1, 2), (2, 5)], 2, 1.0),
    ([(1, 2)], 2, None),
    ([(1, 2), (1, 3), (1, 5)], 2, None),
])
def test_guarded_correlation(spark, pairs, min_pairs, expected):
    from monthline.functions.columns import pearson
    df = spark.createDataFrame([(None if x is None else float(x), None if y is None else float(y)) for x, y in pairs],
                               "x double, y double")
    [row] = df.agg(pearson("x", "y", min_pairs).alias("c")).collect()
    assert (row.c is None) if expected is None else abs(row.c - expected) < 1e-9


def test_overlap(spark):
    prices = spark.createDataFrame([(D(2020, 1, 31),), (D(2020, 5, 31),)], "period_date date")
    rate = spark.createDataFrame([(D(2020, 2, 1),), (D(2020, 6, 1),)], "period_date date")
    sectors = spark.createDataFrame([(D(2019, 12, 1),), (D(2020, 4, 1),)], "period_date date")
    bounds = month_bounds(prices, "p").unionByName(month_bounds(rate, "r")).unionByName(month_bounds(sectors, "s"))
    [row] = common_overlap(bounds).collect()
    assert (row.start_month, row.end_month) == (D(2020, 2, 1), D(2020, 4, 1))
    empty = spark.createDataFrame([], "period_date date")
    [row] = common_overlap(bounds.unionByName(month_bounds(empty, "e"))).collect()
    assert (row.start_month, row.end_month) == (None, None)
    late = spark.createDataFrame([(D(2021, 1, 1),)], "period_date date")
    [row] = common_overlap(month_bounds(prices, "p").unionByName(month_bounds(late, "l"))).collect()
    assert (row.start_month, row.end_month) == (None, None)


def test_missing_months_only_inside_span(spark):
    df = spark.createDataFrame([("A", D(2020, 1, 31)), ("A", D(2020, 4, 30)), ("B", D(2020, 1, 1))],
                               "k string, period_date date")
    got = sorted((r.k, r.missing_month) for r in missing_months(df, ["k"], "period_date").collect())
    assert got == [("A", D(2020, 2, 1)), ("A", D(2020, 3, 1))]


def test_resample_skips_null_last_day(spark):
    rows = [("A", D(2020, 3, 30), 7.0), ("A", D(2020, 3, 31), None)]
    [r] = resample_month_last(quotes_df(spark, rows)).collect()
    assert (r.last_trade_date, r.adj_close, r.period_date) == (D(2020, 3, 30), 7.0, D(2020, 3, 31))


def test_period_return_spans_gaps_within_fetch(spark):
    rows = [("A", D(2020, 1, 31), 10.0), ("A", D(2020, 3, 31), 15.0)]
    got = [r.monthly_return for r in period_return(resample_month_last(quotes_df(spark, rows)))
           .orderBy("period_date").collect()]
    assert got[0] is None and abs(got[1] - 0.5) < 1e-12


def test_preferred_ticker_has_prices(spark):
    prices = spark.createDataFrame([("A",), ("B",), ("B",)], "ticker string")
    candidates = spark.createDataFrame([(1, "^X"), (2, "B"), (3, "A"), (0, None)], "rank int, ticker string")
    assert resolve_preferred_ticker(candidates, prices) == "B"
    with pytest.raises(RuntimeError):
        resolve_preferred_ticker(candidates.where("ticker = '^X'"), prices)


@pytest.mark.parametrize("value", [0.1, 1 / 3, 3.7, 1e6 + 0.1])
def test_a_constant_side_has_no_correlation(spark, value):
    df = spark.range(0, 997, 1, 7).select(F.lit(value).alias("x"), (F.col("id") * 0.37).alias("y"))
    assert df.agg(pearson("x", "y").alias("c")).first().c is None


@pytest.mark.parametrize("body, reason", [
    ('{"status":"REQUEST_SUCCEEDED"} more', "malformed"), ('{"status":"REQUEST_SUCCEEDED"}{}', "malformed"),
    ('{"status":"REQUEST_SUCCEEDED"},{}', "malformed"), ("{'status':'REQUEST_SUCCEEDED'}", "malformed"),
    ('{"status":"REQUEST_SUCCEEDED","x":NaN}', "malformed"), ('[{"status":"REQUEST_SUCCEEDED"}]', "malformed"),
    ("", "malformed"), (None, "malformed"), ('{"status":"REQUEST_SUCCEEDED","Results":[]}', None),
    ('{"status":"REQUEST_SUCCEEDED","Results":"none"}', None), ('{"status":"FAILED","Results":[]}', "status"), ("{}", "status")])
def test_bodies_are_judged_apart_from_their_content(spark, body, reason):
    # Made-up bodies for the test, most of them broken on purpose.
    [row] = status_report(responses_df(spark, [body])).collect()
    assert (row.reason, row.accepted) == (reason, reason is None)


def test_no_overlap_means_an_empty_default_window(spark, tmp_path):
    from monthline.plans import dashboard
    folder = str(tmp_path / "tables")
    quotes = spark.createDataFrame([(1, TS(2027, 1, 1), "^BRD", D(2020, 1, 31), None, None, None, 5.0, None)],
                                   landing.QUOTE_LANDINGS)
    quotes.write.parquet(f"{folder}/quote_landings.parquet")
    # Made-up response for the test: a rate for 2010 only, so no month overlaps the prices.
    body = json.dumps({"status": "REQUEST_SUCCEEDED", "Results": {"series": [
        {"seriesID": "LFR00000001", "data": [{"year": "2010", "period": "M01", "value": "9.0"}]}]}})
    responses_df(spark, [body]).write.parquet(f"{folder}/stat_responses.parquet")
    spark.createDataFrame([], landing.SERIES_CATALOG).write.parquet(f"{folder}/series_catalog.parquet")
    [w] = dashboard.default_window(spark, folder).collect()
    assert (w.start_month, w.end_month) == (None, None)
    assert dashboard.rate_kpi(spark, folder).count() == 0
    assert dashboard.momentum_kpi(spark, folder).count() == 0
    assert {r.input: r.rows for r in dashboard.nonempty_check(spark, folder).collect()} == {
        "unemployment": 0, "equities": 0, "sector employment": 0}
