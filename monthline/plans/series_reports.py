"""Per-series reports over the stored monthly tables: deltas, growth, rebasing, slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.functions.columns import month_start
from monthline.operators import rollups
from monthline.operators.timeseries import (calendar_offset_delta, filter_window, global_rank, head_n,
                                            previous_growth, rebase_to_first, tail_n, trailing_compound)
from monthline.plans import inputs


def statistics_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and sector series as one long table: series_id, period_date, value.

    The rate series and the sector series together are every series in the
    accepted responses, so one parse and one newest-wins aggregate give both.
    """
    return inputs.statistics(spark, tables_dir).select("series_id", "period_date", "value")


def calendar_offset_delta_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of every statistics series from exactly 1 and 12 calendar months earlier."""
    df = statistics_values(spark, tables_dir)
    return calendar_offset_delta(df, ["series_id"], "period_date", "value",
                                 {1: "delta_1m", 12: "delta_12m"}).select(
        "series_id", "period_date", "value", "delta_1m", "delta_12m")


def employment_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year growth of every employment series against exactly 12 months earlier."""
    df = inputs.sectors(spark, tables_dir)
    return calendar_offset_delta(df, ["sector_code"], "period_date", "employment_thousands",
                                 {12: "yoy_growth"}, kind="growth").select(
        "sector_code", "sector_name", "period_date", "employment_thousands", "yoy_growth")


def level_growth(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Month-on-month employment growth computed after the window filter."""
    df = filter_window(inputs.sectors(spark, tables_dir), start, end)
    return previous_growth(df, ["sector_code"], "period_date", "employment_thousands",
                           "emp_pct_change").select(
        "sector_code", "period_date", "employment_thousands", "emp_pct_change")


def trailing_compound_return(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Compounded return over the last N non-null monthly returns, per ticker and month."""
    df = inputs.prices(spark, tables_dir).where(F.col("monthly_return").isNotNull())
    return trailing_compound(df, ["ticker"], "period_date", "monthly_return", n).select(
        "ticker", "period_date", "monthly_return", "compound")


def rebase_to_100(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Every ticker's month-end price rebased to 100 at its first month in the window."""
    df = filter_window(inputs.prices(spark, tables_dir), start, end)
    return rebase_to_first(df, ["ticker"], "period_date", "adj_close").select(
        "ticker", "period_date", "adj_close", "indexed")


def monthly_mean(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Mean unemployment rate per month over a window."""
    return rollups.monthly_mean(inputs.rate(spark, tables_dir), start, end)


def monthly_price_rollup(spark: SparkSession, tables_dir: str, start=None, end=None,
                         tickers: list[str] | None = None) -> DataFrame:
    """Max month-end price and mean return per month and ticker."""
    return rollups.monthly_price_rollup(inputs.prices(spark, tables_dir), start, end, tickers)


def monthly_sector_mean(spark: SparkSession, tables_dir: str, start=None, end=None,
                        sector_name: str | None = None) -> DataFrame:
    """Mean employment per month and sector name, across codes sharing the name."""
    return rollups.monthly_sector_mean(inputs.sectors(spark, tables_dir), start, end, sector_name)


def latest_observation(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Latest month and its value for every statistics series and ticker in a window."""
    prices = inputs.prices(spark, tables_dir).select(
        F.col("ticker").alias("series_id"), "period_date", F.col("adj_close").alias("value"))
    df = filter_window(statistics_values(spark, tables_dir).unionByName(prices), start, end)
    return (df.groupBy("series_id")
            .agg(F.max_by(F.struct("period_date", "value"), "period_date").alias("_l"))
            .select("series_id", month_start("_l.period_date").alias("ym"), F.col("_l.value").alias("value")))


def series_head(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """First N rows of every ticker's monthly price series."""
    return head_n(inputs.prices(spark, tables_dir), ["ticker"], "period_date", n).select(
        "ticker", F.col("rank").cast("int"), "period_date", "adj_close", "monthly_return")


def series_tail(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Last N non-null monthly returns of every ticker, rank 1 the latest."""
    df = inputs.prices(spark, tables_dir).where(F.col("monthly_return").isNotNull())
    return tail_n(df, ["ticker"], "period_date", n).select(
        "ticker", F.col("rank").cast("int"), "period_date", "monthly_return")


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers of the stored monthly prices with their rank in binary order.

    The rank is computed over range partitions of the ticker list, so no one
    task ranks every ticker.
    """
    tickers = inputs.prices(spark, tables_dir).select("ticker").distinct()
    return global_rank(tickers, "ticker").select("ticker", "position")
