"""Monthly roll-ups and window bounds used by the dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.columns import month_start
from monthline.operators.timeseries import filter_window

# Names of the three stored monthly tables.
TABLE_NAMES = ("equities_monthly", "unemployment_headline", "employment_sector")


def monthly_mean(rate: DataFrame, start=None, end=None, value_col: str = "unemployment_rate") -> DataFrame:
    """Mean rate per month (ym, the first day) over an inclusive window."""
    return (filter_window(rate, start, end)
            .groupBy(month_start("period_date").alias("ym"))
            .agg(F.avg(value_col).alias(value_col)))


def monthly_price_rollup(prices: DataFrame, start=None, end=None, tickers=None) -> DataFrame:
    """Max stored month-end price and mean non-null return per (ym, ticker)."""
    df = filter_window(prices, start, end)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return (df.groupBy(month_start("period_date").alias("ym"), "ticker")
            .agg(F.max("adj_close").alias("adj_close"), F.avg("monthly_return").alias("monthly_return")))


def monthly_sector_mean(sectors: DataFrame, start=None, end=None, sector_name: str | None = None) -> DataFrame:
    """Mean employment per (ym, sector_name), merging codes that share a name."""
    df = filter_window(sectors, start, end)
    if sector_name is not None:
        df = df.where(F.col("sector_name") == F.lit(sector_name))
    return (df.groupBy(month_start("period_date").alias("ym"), "sector_name")
            .agg(F.avg("employment_thousands").alias("employment_thousands")))


def month_bounds(df: DataFrame, name: str, date_col: str = "period_date") -> DataFrame:
    """One row: table name, first and last month of a table (NULLs when empty)."""
    return df.agg(month_start(F.min(date_col)).alias("first_month"),
                  month_start(F.max(date_col)).alias("last_month")).select(
        F.lit(name).alias("table"), "first_month", "last_month")


def common_overlap(bounds: DataFrame) -> DataFrame:
    """Latest first month and earliest last month; NULLs if a table is empty or they cross."""
    agg = bounds.agg(F.max("first_month").alias("s"), F.min("last_month").alias("e"),
                     F.count_if(F.col("first_month").isNull()).alias("empty"))
    ok = (F.col("empty") == 0) & (F.col("s") <= F.col("e"))
    return agg.select(F.when(ok, F.col("s")).alias("start_month"), F.when(ok, F.col("e")).alias("end_month"))
