"""Ingest jobs: landed responses and quotes to the three stored monthly tables.

Each job reads with declared schemas, gates every response before using any
observation, sends rejected responses to a quarantine with their reason and
writes its keyed table into a run folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monthline.functions.columns import HEADLINE_SERIES, month_start, usable
from monthline.operators.prices import (monthly_prices, period_return, resample_month_last)
from monthline.operators.series import rate_table, sector_table
from monthline.session import run_dir
from monthline.sources import landing, responses as resp
from monthline.sources.tables import save_report, save_table, write_and_read


def response_status_gate(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Accept or reject every landed response with its reason; quarantine rejects."""
    raw = landing.responses(spark, tables_dir)
    save_table(resp.rejected(raw), quarantine_path or run_dir(spark, "quarantine"))
    return resp.status_report(raw)


def series_response_scan(spark: SparkSession, tables_dir: str, series_ids: list[str] | None = None,
                         start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Requested series of every parseable response, observations in the year range (open unless given)."""
    return resp.scan(landing.responses(spark, tables_dir), series_ids, start_year, end_year)


def flatten_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per observation of every series in every accepted response."""
    return (resp.flatten(resp.accepted(landing.responses(spark, tables_dir)))
            .select("response_id", "series_index", "obs_index", "series_id", "year", "period", "value"))


def ingest_rate_series(spark: SparkSession, tables_dir: str, series_id: str = HEADLINE_SERIES,
                       out_dir: str | None = None) -> DataFrame:
    """Clean monthly headline rate, newest accepted response winning per month."""
    out = out_dir or run_dir(spark, "unemployment_headline")
    raw = landing.responses(spark, tables_dir)
    save_table(resp.rejected(raw), f"{out}/quarantine")
    return write_and_read(spark, rate_table(raw, series_id), f"{out}/table", ["period_date"])


def ingest_sector_levels(spark: SparkSession, tables_dir: str, headline: str = HEADLINE_SERIES,
                         out_dir: str | None = None) -> DataFrame:
    """Clean, labelled employment per sector series and month."""
    out = out_dir or run_dir(spark, "employment_sector")
    raw = landing.responses(spark, tables_dir)
    save_table(resp.rejected(raw), f"{out}/quarantine")
    table = sector_table(raw, landing.catalog(spark, tables_dir), headline)
    return write_and_read(spark, table, f"{out}/table", ["sector_code", "period_date"])


def ingest_monthly_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month-end closes and returns per ticker within each fetch, newest fetch winning.

    Counts landed rows and rows dropped for a missing close while the table
    is written, with no extra pass over the quotes.
    """
    out = out_dir or run_dir(spark, "equities_monthly")
    counts = Observation("quote_rows")
    quotes = landing.quotes(spark, tables_dir).observe(
        counts, F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~usable("close")).alias("rows_dropped_missing_close"))
    result = write_and_read(spark, monthly_prices(quotes), f"{out}/table", ["ticker", "period_date"])
    save_report(spark, dict(counts.get), f"{out}/report")
    return result


def resample_month_last_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch's last usable close per ticker and calendar month."""
    return resample_month_last(landing.quotes(spark, tables_dir)).select(
        "fetch_id", "ticker", "period_date", "last_trade_date", "adj_close")


def period_return_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly return of every ticker within every fetch."""
    monthly = resample_month_last(landing.quotes(spark, tables_dir))
    return period_return(monthly).select("fetch_id", "ticker", "period_date", "adj_close", "monthly_return")


def daily_price_scan(spark: SparkSession, tables_dir: str, tickers: list[str] | None = None,
                     start=None, end=None) -> DataFrame:
    """Landed daily quotes for a ticker list and [start, end), rows untouched.

    ``tickers=None`` reads every ticker; either date bound may be open. The
    filters are literals on raw columns, so they are pushed into the scan.
    """
    df = landing.quotes(spark, tables_dir)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("trade_date") < F.lit(end).cast("date"))
    return df.select("fetch_id", "fetched_at", "ticker", "trade_date", "close")


def ingest_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, dropped by reason, and kept, per landed fetch and accepted response."""
    q = landing.quotes(spark, tables_dir)
    quotes = (q.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~usable("close")).alias("dropped_missing"),
        F.count_distinct(F.when(usable("close"), F.struct("ticker", month_start("trade_date")))).alias("rows_kept"))
        .select(F.lit("quotes").alias("source"), F.col("fetch_id").alias("batch_id"), "rows_read",
                "dropped_missing", F.lit(0).cast("long").alias("dropped_invalid"), "rows_kept"))
    gated = resp.accepted(landing.responses(spark, tables_dir))
    obs = resp.classify_observations(resp.flatten(gated))
    per_obs = (obs.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if("missing").alias("dropped_missing"),
        F.count_if("invalid").alias("dropped_invalid"),
        F.count_distinct(F.when(~F.col("invalid") & ~F.col("missing"),
                                F.struct("series_id", "period_date", "number"))).alias("rows_kept")))
    # Accepted responses without observations still get a row of zeros.
    answered = gated.select("response_id").join(per_obs, "response_id", "left")
    responses = answered.select(
        F.lit("responses").alias("source"), F.col("response_id").alias("batch_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("rows_read", "dropped_missing", "dropped_invalid", "rows_kept")])
    return quotes.unionByName(responses)
