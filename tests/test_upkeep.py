"""Request plans, stored close versions and reports on published figures, on small rows made up for the tests."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from monthline.plans import releases, upkeep
from monthline.sources import landing

UTC = dt.timezone.utc


def landed(spark, **tables) -> str:
    """A folder with the given tables."""
    folder = tempfile.mkdtemp(prefix="landed-")
    schemas = landing.SCHEMAS | {"stat_releases": landing.STAT_RELEASES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def body(series: dict[str, list[tuple]], status: str = "REQUEST_SUCCEEDED") -> str:
    """A made-up response; observations are (year, month, value, footnote code)."""
    return json.dumps({"status": status, "Results": {"series": [
        {"seriesID": k, "data": [{"year": str(y), "period": f"M{m:02d}", "value": v, "footnotes": [{"code": c}]}
                                 for y, m, v, c in rows]} for k, rows in series.items()]}})


def plan(spark, rows, catalog=(), **years) -> dict[str, list[tuple[int, int]]]:
    out = {}
    folder = landed(spark, stat_responses=rows, series_catalog=list(catalog))
    for r in upkeep.statistics_request_plan(spark, folder, **years).collect():
        out.setdefault(r.series_id, []).append((r.start_year, r.end_year))
    return {k: sorted(v) for k, v in out.items()}


def test_only_open_years_are_requested(spark):
    at = dt.datetime(2026, 5, 1, tzinfo=UTC)
    rows = [
        # The API answers 2000 to 2019 of this one and drops the rest.
        (1, at, 2000, 2026, ["A", None], body({"A": [(2010, 1, "1.0", "P")]})),
        # A later response has the final value, and a new preliminary one.
        (2, at + dt.timedelta(days=1), 2010, 2012, ["A"], body({"A": [(2010, 1, "1.1", ""), (2012, 2, "3.0", "P")]})),
        (3, at, 2020, 2026, ["A"], body({}, "REQUEST_FAILED")),
        (4, at, 2022, 2023, ["A"], body({})),
        (5, at, 2009, 2005, ["B"], body({})),
    ]
    got = plan(spark, rows, [("C", "Made-up sector")])
    assert got == {"A": [(2012, 2012), (2020, 2021), (2024, 2026)],
                   **{k: [(2000, 2019), (2020, 2026)] for k in ("B", "C", upkeep.HEADLINE_SERIES)}}
    assert plan(spark, rows, from_year=2010, to_year=2011)["A"] == [(2011, 2011)]


def test_a_first_plan_before_anything_has_landed(spark):
    assert plan(spark, []) == {}
    assert plan(spark, [], from_year=1980, to_year=2020) == {upkeep.HEADLINE_SERIES: [(1980, 1999), (2000, 2019), (2020, 2020)]}


def test_close_versions_give_back_every_night(spark):
    pick, start = random.Random(5), dt.datetime(2026, 1, 1, 20)
    rows = []
    for fetch in range(60):
        # Several fetches a night, some at the same instant, landing in any order.
        at = start + dt.timedelta(days=fetch // 5, hours=pick.randrange(3))
        for day in range(4):
            if pick.random() < 0.8:
                row = (fetch, at, "X", dt.date(2025, 12, 1 + day), pick.choice([1.0, 1.0, 1.0, 2.0, 0.0, None, float("nan")]))
                rows += [row] * pick.choice([1, 2])
    pick.shuffle(rows)
    quotes = spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp, ticker string, trade_date date, close double")
    versions = upkeep.close_versions(quotes).cache()
    usable = [r for r in rows if r[4] is not None and r[4] == r[4]]
    for at in sorted({r[1] for r in rows})[::3] + [start - dt.timedelta(days=1)]:
        want = {}
        for fetch, when, _, day, close in sorted(r for r in usable if r[1] <= at):
            if (when, fetch) >= want.get(day, ((start - dt.timedelta(days=9), 0), 0))[0]:
                want[day] = ((when, fetch), close)
        known = upkeep.closes_known_at(versions, at).collect()
        assert sorted((r.trade_date, r.close) for r in known) == sorted((d, c) for d, (_, c) in want.items())
    ordered = versions.orderBy("trade_date", "valid_from").collect()
    for a, b in zip(ordered, ordered[1:]):
        assert a.trade_date != b.trade_date or (a.close != b.close and a.valid_to == b.valid_from)


def test_reaction_spans_a_closed_market(spark):
    day = lambda n: dt.date(2026, 3, n)
    quote = lambda fetch, ticker, n, close: (fetch, dt.datetime(2026, 4, fetch), ticker, day(n), None, None, None, close, None)
    quotes = [quote(1, "X", 2, 50.0), quote(1, "X", 3, 99.0),
              # The newest fetch has no close on the release's day and the one before it.
              quote(2, "X", 2, 100.0), quote(2, "X", 5, None), quote(2, "X", 6, float("nan")), quote(2, "X", 9, 110.0),
              quote(2, "X", 10, 110.0), quote(2, "X", 10, 110.0), quote(1, "EMPTY", 2, None)]
    rates = [(2026, 1, "4.0", ""), (2026, 2, "4.5", "")]
    folder = landed(spark, quote_landings=quotes, stat_responses=[
        (1, dt.datetime(2026, 4, 1), 2026, 2026, ["LFR00000001"], body({"LFR00000001": rates}))],
        stat_releases=[(dt.date(2026, 2, 1), dt.datetime(2026, 3, 6, 13, 30)), (dt.date(2026, 1, 1), dt.datetime(2026, 3, 6, 13, 30)),
                       (dt.date(2026, 3, 1), None), (dt.date(2025, 12, 1), dt.datetime(2026, 3, 10))])
    got = {r.ticker: tuple(r)[1:] for r in releases.release_reaction_report(spark, folder).collect()}
    assert got == {"X": (1, None, pytest.approx(0.1), pytest.approx(0.05)), "EMPTY": (0, None, None, None)}


def test_rotation_knows_nothing_of_the_month_it_trades(spark, sf0001):
    """Changed prices from a month on, and later employment figures, leave that month's pick as it was."""
    cut = dt.date(2026, 6, 1)
    want = {(r.universe_id, r.ym): r for r in releases.jobs_rotation_backtest(spark, sf0001).collect()}
    signal = next(r.signal_month for (_, ym), r in want.items() if ym == cut)
    folder = tempfile.mkdtemp(prefix="landed-")
    for name in ("series_catalog", "funds", "index_candidates", "stat_releases", "quote_landings", "stat_responses"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "quote_landings":
            rows = rows.withColumn("close", F.when(F.col("trade_date") < F.lit(cut), F.col("close")).otherwise(
                F.col("close") * (1 + F.dayofmonth("trade_date") % 7)))
        if name == "stat_responses":
            after_april = r'("year": ?"2026", ?"period": ?)"M(0[5-9]|1[0-2])"'
            rows = rows.withColumn("body", F.regexp_replace("body", after_april, '$1"none"'))
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = {(r.universe_id, r.ym): r for r in releases.jobs_rotation_backtest(spark, folder).collect()}
    assert signal == dt.date(2026, 4, 1) and len(got) == len(want)
    picks = [(got[k].ticker, want[k].ticker) for k in want if k[1] <= cut]
    assert any(t for _, t in picks) and all(a == b for a, b in picks)
    assert any(got[k].fund_return != want[k].fund_return for k in want if k[1] == cut)
