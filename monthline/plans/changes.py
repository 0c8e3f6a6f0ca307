"""How the newest fetches changed the dashboard's figures.

Both states of the landing, before and after an instant, come from one pass over
it: every month's aggregate picks its newest row twice, among the rows fetched
before the instant and among all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.operators.prices import MONTHLY_PRICE_COLUMNS, monthly_prices_by_fetch
from monthline.operators.series import SERIES_VALUE_COLUMNS
from monthline.plans import inputs
from monthline.plans.dashboard import DEFAULT_SECTOR, Monthly, fund_scorecard_of
from monthline.sources import landing
from monthline.sources.responses import usable_observations

FIGURES = ["r1", "r3", "r12", "corr", "corr_spx_unemp", "corr_etf_unemp"]
DAY_MICROS = 86_400_000_000


def newest_day(spark: SparkSession, tables_dir: str) -> Column:
    """00:00 UTC of the day of the latest fetch of quotes or statistics."""
    fetched = (landing.quotes(spark, tables_dir).select("fetched_at")
               .unionByName(landing.responses(spark, tables_dir).select("fetched_at")))
    latest = fetched.agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
    return F.timestamp_micros(F.lit(latest // DAY_MICROS * DAY_MICROS))


def newest_before_and_after(rows: DataFrame, keys: list[str], order: list[str], values: list[str], cut: Column) -> DataFrame:
    """Per key the newest row's ``values`` among those fetched before ``cut``, if any, and among all."""
    row, rank, known = F.struct(*values), F.struct(*order, *values), F.col("fetched_at") < cut
    return rows.groupBy(*keys).agg(F.max_by(F.when(known, row), F.when(known, rank)).alias("before"),
                                   F.max_by(row, rank).alias("after"))


def scorecard_change_report(spark: SparkSession, tables_dir: str, cut: dt.datetime | str | None = None, start=None, end=None,
                            default_sector: str = DEFAULT_SECTOR) -> DataFrame:
    """Every fund's dashboard figures from what was fetched before ``cut``, and from everything.

    ``cut`` is by default the start of the newest fetch's day (UTC). Each side
    uses the window that its own tables share, unless ``start`` and ``end`` are
    given. A side without prices of the index has no rate correlations.
    """
    at = newest_day(spark, tables_dir) if cut is None else F.lit(cut).cast("timestamp")
    prices = inputs.materialize(spark, newest_before_and_after(
        monthly_prices_by_fetch(landing.quotes(spark, tables_dir)), ["ticker", "period_date"], ["fetched_at", "fetch_id"],
        ["adj_close", "monthly_return", "fetched_at", "fetch_id"], at))
    values = inputs.materialize(spark, newest_before_and_after(
        usable_observations(landing.responses(spark, tables_dir)), ["series_id", "period_date"], ["fetched_at", "response_id"],
        ["value", "fetched_at", "response_id"], at))
    report = landing.funds(spark, tables_dir).select("ticker")
    for side in ("before", "after"):
        side_of = lambda df, keys, columns: df.where(F.col(side).isNotNull()).select(
            *[F.col(c if c in keys else f"{side}.{c}").alias(c) for c in columns])
        newest = side_of(values, ["series_id", "period_date"], SERIES_VALUE_COLUMNS)
        tables = Monthly.of_stored(spark, tables_dir, side_of(prices, ["ticker", "period_date"], MONTHLY_PRICE_COLUMNS),
                                   inputs.rate_of(newest), inputs.sectors_of(spark, tables_dir, newest))
        figures = fund_scorecard_of(tables, inputs.find_index_ticker(spark, tables_dir, tables.prices),
                                    *tables.window(start, end), default_sector)
        report = report.join(figures.select("ticker", *[F.col(c).alias(f"{c}_{side}") for c in FIGURES]), "ticker", "left")
    return report.select("ticker", *[f"{c}_{side}" for c in FIGURES for side in ("before", "after")])
