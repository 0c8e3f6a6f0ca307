"""Builders of the three monthly tables from the landed tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.functions.columns import HEADLINE_SERIES, month_start
from monthline.operators.prices import monthly_prices, usable_quotes
from monthline.operators.relational import preferred_ticker
from monthline.operators.rollups import TABLE_NAMES, month_bounds
from monthline.operators.series import rate_from_values, rate_table, sector_table, sectors_from_values, series_values
from monthline.session import work_dir
from monthline.sources import landing
from monthline.sources.responses import usable_observations


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored monthly prices: period_date, ticker, adj_close, monthly_return, fetched_at."""
    return monthly_prices(landing.quotes(spark, tables_dir))


def rate(spark: SparkSession, tables_dir: str, series_id: str = HEADLINE_SERIES) -> DataFrame:
    """Headline rate table: period_date, unemployment_rate, fetched_at."""
    return rate_table(landing.responses(spark, tables_dir), series_id)


def sectors(spark: SparkSession, tables_dir: str, headline: str = HEADLINE_SERIES) -> DataFrame:
    """Sector table: period_date, sector_code, sector_name, employment_thousands, fetched_at."""
    return sector_table(landing.responses(spark, tables_dir), landing.catalog(spark, tables_dir), headline)


def statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning value of every statistics series and month (one parse of all bodies)."""
    return series_values(landing.responses(spark, tables_dir))


def rate_of(values: DataFrame, series_id: str = HEADLINE_SERIES) -> DataFrame:
    return rate_from_values(values, series_id)


def sectors_of(spark: SparkSession, tables_dir: str, values: DataFrame, headline: str = HEADLINE_SERIES) -> DataFrame:
    return sectors_from_values(values, landing.catalog(spark, tables_dir), headline)


def landed_month_bounds(spark: SparkSession, tables_dir: str, headline: str = HEADLINE_SERIES) -> DataFrame:
    """First and last month of each stored table, straight from the landed rows.

    A month is in the price table exactly when some fetch has a usable close
    in it, and in the rate or sector table exactly when an accepted response
    has a usable observation for it, so plain min/max aggregates over the
    landed rows give the same bounds without building the tables: no
    shuffle for prices, one parse for the statistics.
    """
    quotes = usable_quotes(landing.quotes(spark, tables_dir)).select(F.col("trade_date").alias("period_date"))
    is_rate, day = F.col("series_id") == F.lit(headline), F.col("period_date")
    ends = usable_observations(landing.responses(spark, tables_dir)).agg(
        F.min(F.when(is_rate, day)).alias("rate_first"), F.max(F.when(is_rate, day)).alias("rate_last"),
        F.min(F.when(~is_rate, day)).alias("sector_first"), F.max(F.when(~is_rate, day)).alias("sector_last"))
    rows = [F.struct(F.lit(name).alias("table"), month_start(f"{kind}_first").alias("first_month"),
                     month_start(f"{kind}_last").alias("last_month"))
            for name, kind in zip(TABLE_NAMES[1:], ("rate", "sector"))]
    return month_bounds(quotes, TABLE_NAMES[0]).unionByName(ends.select(F.inline(F.array(*rows))))


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where one monthly table feeds several parts of a plan, so the landed
    data is scanned and reduced only once.
    """
    work_dir(spark)
    return df.checkpoint(eager=True)


def find_index_ticker(spark: SparkSession, tables_dir: str, prices: DataFrame) -> str | None:
    """The lowest-ranked index candidate that has a row in ``prices``, if any."""
    return preferred_ticker(landing.index_candidates(spark, tables_dir), prices)


def resolve_index_ticker(spark: SparkSession, tables_dir: str, prices: DataFrame | None = None) -> str:
    """The lowest-ranked index candidate that has any price; fails when none has.

    Looks into ``prices`` if given, else into the landed quotes.
    """
    if prices is None:
        prices = usable_quotes(landing.quotes(spark, tables_dir))
    ticker = find_index_ticker(spark, tables_dir, prices)
    if ticker is None:
        raise RuntimeError("no market-index candidate has price data")
    return ticker
