"""Figures before and after the newest fetches equal those of landings that hold only such rows."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from monthline.plans import dashboard
from monthline.plans.changes import FIGURES, scorecard_change_report

LANDED = ["quote_landings", "stat_responses"]


def near(a, b) -> bool:
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def scorecard(spark, tables, cut) -> dict:
    """The dashboard's figures from a copy of the folder that holds only rows fetched before ``cut``."""
    folder = tempfile.mkdtemp(prefix="landed-before-")
    for name in [*LANDED, "series_catalog", "funds", "index_candidates"]:
        rows = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        rows = rows.where(F.col("fetched_at") < F.lit(cut)) if name in LANDED else rows
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return {r.ticker: r for r in dashboard.fund_scorecard(spark, folder).collect()}


@pytest.mark.parametrize("days_back", [0, 30])
def test_each_side_equals_a_landing_of_its_own(spark, sf001, days_back):
    latest = max(spark.read.parquet(os.path.join(sf001, f"{n}.parquet")).agg(F.max("fetched_at")).first()[0] for n in LANDED)
    cut = latest.replace(hour=0, minute=0, second=0, microsecond=0) - dt.timedelta(days=days_back)
    before, after = scorecard(spark, sf001, cut), {r.ticker: r for r in dashboard.fund_scorecard(spark, sf001).collect()}
    report = scorecard_change_report(spark, sf001, cut if days_back else None).collect()
    assert sorted(r.ticker for r in report) == sorted(after)
    for r in report:
        for figure in FIGURES:
            assert near(r[f"{figure}_before"], before[r.ticker][figure])
            assert near(r[f"{figure}_after"], after[r.ticker][figure])
    assert not days_back or any(not near(r.r1_before, r.r1_after) for r in report)


@pytest.mark.parametrize("cut, same", [(dt.datetime(2100, 1, 1), True), (dt.datetime(1990, 1, 1), False)])
def test_a_cut_outside_the_landing(spark, sf0001, cut, same):
    report = scorecard_change_report(spark, sf0001, cut).collect()
    assert report and any(r.r12_after is not None for r in report)
    for r in report:
        for figure in FIGURES:
            assert near(r[f"{figure}_before"], r[f"{figure}_after"] if same else None)


def test_rounded_text_equals_exact_rounding(spark):
    import random

    from monthline.functions.columns import rounded_text
    pick = random.Random(2)
    values = [0.25, 0.15, 0.35, 0.05, -0.04, -0.0, 0.0, 2.5, 0.125, 0.375, 99.95, 1e9 + 0.05, -0.25, None]
    values += [pick.choice([-1, 1]) * round(pick.uniform(0, 200), pick.randrange(1, 5)) for _ in range(3000)]
    values += [math.nextafter(v, pick.choice([-9e9, 9e9])) for v in values[:-1] if v is not None]
    df = spark.createDataFrame([(v,) for v in values], "x double").select(
        "x", rounded_text("x", 1).alias("one"), rounded_text("x", 2, signed=True).alias("two"))
    for x, one, two in df.collect():
        assert (one, two) == ((None, None) if x is None else (f"{x:.1f}", f"{x:+.2f}")), x


def test_a_window_that_starts_inside_a_month_leaves_it_out(spark, sf0001):
    tables = dashboard.Monthly(spark, sf0001)
    # A year into the window, as the first month has no return.
    first = tables.window()[0] + dt.timedelta(days=366)
    first = first.replace(day=1)
    of = lambda start: {tuple(r) for r in dashboard.correlation_snapshot(spark, sf0001, start, tables=tables).collect()}
    following = (first + dt.timedelta(days=31)).replace(day=1)
    assert of(first + dt.timedelta(days=14)) == of(following) != of(first)
