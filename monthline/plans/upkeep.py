"""Upkeep of the landed feeds: what to request next, and closes stored once per change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.functions.columns import HEADLINE_SERIES, utc_year
from monthline.operators.dealing import deal_by_key
from monthline.operators.prices import usable_quotes
from monthline.plans import inputs
from monthline.plans.quality import preliminary_values
from monthline.session import run_dir
from monthline.sources import landing
from monthline.sources import responses as resp
from monthline.sources.tables import write_and_read

#: The API drops every year beyond this many from the first one requested.
YEARS_PER_REQUEST = 20


def settled_years(accepted: DataFrame) -> DataFrame:
    """``series_id`` and ``year`` that an accepted response answered, with data or without, and that no longer change."""
    last = F.least("end_year", F.col("start_year") + (YEARS_PER_REQUEST - 1))
    answered = (accepted.where("start_year <= end_year")
                .select(F.explode("series_requested").alias("series_id"), F.sequence("start_year", last).alias("years"))
                .select("series_id", F.explode("years").alias("year")).distinct())
    changing = preliminary_values(resp.usable_of(accepted)).where("still_preliminary").select(
        "series_id", F.year("period_date").alias("year"))
    return answered.join(changing, ["series_id", "year"], "left_anti")


def statistics_request_plan(spark: SparkSession, tables_dir: str, from_year: int = 2000, to_year: int | None = None) -> DataFrame:
    """The next requests to the statistics API: ``series_id``, ``start_year`` and ``end_year``, both inclusive.

    Asks for the years from ``from_year`` to ``to_year`` that no accepted
    response has answered or that still hold a preliminary value, and always for
    ``to_year``, by default the year of the newest fetch. Neighbouring years share
    a request, up to the API's limit. Before anything has landed, ``to_year`` must
    be given, else there are no requests.
    """
    landed = landing.responses(spark, tables_dir)
    if to_year is None:
        to_year = landed.agg(F.max(utc_year("fetched_at"))).first()[0] or from_year - 1
    ids = (landing.catalog(spark, tables_dir).select(F.col("sector_code").alias("series_id"))
           .unionByName(landed.select(F.explode("series_requested").alias("series_id")))
           .unionByName(spark.range(1).select(F.lit(HEADLINE_SERIES).alias("series_id"))))
    years = F.array(*[F.lit(y) for y in range(from_year, to_year + 1)]).cast("array<int>")
    wanted = ids.where("series_id is not null").distinct().select("series_id", F.explode(years).alias("year"))
    # Answered years and preliminary values both come from the accepted bodies: parse them once.
    accepted = inputs.materialize(spark, resp.accepted(landed, resp.NOTED_OBSERVATION).drop("body"))
    due = wanted.join(settled_years(accepted).where(F.col("year") != to_year), ["series_id", "year"], "left_anti")
    # Consecutive years keep their distance from their rank.
    runs = due.withColumn("run", F.col("year") - F.row_number().over(Window.partitionBy("series_id").orderBy("year")))
    since = F.col("year") - F.min("year").over(Window.partitionBy("series_id", "run"))
    return (runs.withColumn("part", F.floor(since / YEARS_PER_REQUEST)).groupBy("series_id", "run", "part")
            .agg(F.min("year").alias("start_year"), F.max("year").alias("end_year"))
            .select("series_id", "start_year", "end_year"))


def changed_closes(closes: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose close differs from the one fetched before it within ``keys``, and each first row."""
    before = F.lag("close").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return closes.withColumn("before", before).where(~F.col("close").eqNullSafe(F.col("before"))).drop("before")


def close_versions(quotes: DataFrame) -> DataFrame:
    """Each ticker and day's closes with the time each held: from ``valid_from`` until before ``valid_to``.

    Fetches without a usable close for the day change nothing; of fetches taken
    at the same instant the one with the greatest id counts. ``valid_to`` is NULL
    for the close that still holds.
    """
    day = ["ticker", "trade_date"]
    # The market index comes with every fetch. Repeats within a night go first, so
    # that a day's window holds about one row a night, however many fetches there are.
    night = [*day, "night"]
    rows = quotes.count()
    nightly = usable_quotes(quotes).select("fetch_id", "fetched_at", *day, "close", F.to_date("fetched_at").alias("night"))
    closes = (deal_by_key(nightly, night, rows).groupBy(*night, F.col("fetched_at").alias("valid_from"))
              .agg(F.max_by("close", "fetch_id").alias("close")))
    changes = changed_closes(deal_by_key(changed_closes(closes, night), day, rows), day)
    until = F.lead("valid_from").over(Window.partitionBy(*day).orderBy("valid_from"))
    return changes.select(*day, "close", "valid_from", until.alias("valid_to"))


def closes_known_at(versions: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """``ticker``, ``trade_date`` and ``close`` as the fetches taken by ``instant`` gave them."""
    at = instant if isinstance(instant, Column) else F.lit(instant)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "ticker", "trade_date", "close")


def quote_history_compaction(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the landed closes as one row per change instead of one per nightly refetch, and return the table.

    ``closes_known_at`` reads from it what was known on any past night.
    """
    versions = close_versions(landing.quotes(spark, tables_dir))
    return write_and_read(spark, versions, path or run_dir(spark, "close_versions"), ["ticker", "trade_date", "valid_from"])
