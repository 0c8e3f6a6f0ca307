"""Daily quotes to month-end prices and returns, per fetch, newest fetch winning.

Plan shape: a partial+final aggregate per (fetch, ticker, month) shrinks daily
rows about twentyfold before the only window (previous month within a fetch),
then a second aggregate per (ticker, month) keeps the newest fetch's row.
The market index recurs in every fetch, but both keys include the month or
the fetch, so no single task ever holds one ticker's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.columns import growth, struct_max_by, usable


def usable_quotes(quotes: DataFrame, price_col: str = "close") -> DataFrame:
    return quotes.where(usable(price_col))


def resample_month_last(quotes: DataFrame, keys=("fetch_id", "ticker"), date_col: str = "trade_date",
                        price_col: str = "close") -> DataFrame:
    """Last usable price per key and calendar month, labelled with the month's last day.

    Output: keys, fetched_at (newest in the fetch), period_date, last_trade_date,
    adj_close. A NULL or NaN on the final trading day falls back to the latest
    earlier usable day; exact repeated rows count once.
    """
    keys = list(keys)
    # Within one fetch a ticker and day carry one row content (repeats are
    # exact copies), so the latest date alone picks the close. A primitive
    # ordering keeps the aggregate hash-based, with map-side partial results.
    agg = [F.max(date_col).alias("last_trade_date"),
           F.max_by(price_col, date_col).alias("adj_close")]
    if "fetched_at" in quotes.columns and "fetched_at" not in keys:
        agg.append(F.max("fetched_at").alias("fetched_at"))
    return (usable_quotes(quotes, price_col)
            .groupBy(*keys, F.last_day(date_col).alias("period_date"))
            .agg(*agg))


def period_return(monthly: DataFrame, keys=("fetch_id", "ticker"), date_col: str = "period_date",
                  value_col: str = "adj_close", out_col: str = "monthly_return") -> DataFrame:
    """value / previous available value within the key, minus 1; first row NULL."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    return (monthly.withColumn("_prev", F.lag(value_col).over(w))
            .withColumn(out_col, growth(F.col(value_col), F.col("_prev"))).drop("_prev"))


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the values of the row with the greatest ``order`` tuple."""
    picked = struct_max_by(values, order).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def monthly_prices_by_fetch(quotes: DataFrame) -> DataFrame:
    """Month-end close and return of every ticker within every fetch."""
    return period_return(resample_month_last(quotes))


MONTHLY_PRICE_COLUMNS = ["period_date", "ticker", "adj_close", "monthly_return", "fetched_at"]


def monthly_prices(quotes: DataFrame, keep_fetch_id: bool = False) -> DataFrame:
    """The stored monthly price table: newest fetch wins per (ticker, period_date).

    Its NULL return wins too. ``keep_fetch_id`` also returns the winning fetch_id.
    """
    by_fetch = monthly_prices_by_fetch(quotes)
    values = ["adj_close", "monthly_return", "fetched_at", "fetch_id"]
    out = newest_per_key(by_fetch, ["ticker", "period_date"], ["fetched_at", "fetch_id"], values)
    cols = MONTHLY_PRICE_COLUMNS + (["fetch_id"] if keep_fetch_id else [])
    return out.select(*cols)
