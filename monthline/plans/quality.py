"""Data-quality reports on landed and stored tables, each returned as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthline.functions.columns import FOUR_DIGIT_YEAR, HEADLINE_SERIES, month_index, month_start, usable, utc_year
from monthline.operators.dealing import deal_by_key
from monthline.operators.prices import resample_month_last
from monthline.operators.timeseries import missing_months
from monthline.plans import inputs
from monthline.operators.rollups import TABLE_NAMES
from monthline.sources import landing, responses as resp

# Tolerance of the approximate distinct counts (relative standard deviation).
APPROX_RSD = 0.01


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column names of every landed and stored table."""
    out = None
    for name in landing.SCHEMAS:
        # The files' own schema, so that an added or missing column shows.
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys and rows beyond the first per key, for landed quotes and the stored price table.

    NULL keys count as equal. All fetches of a day meet in one task, so one scan
    and one shuffle serve both keys of the quotes.
    """
    landed, stored = landing.quotes(spark, tables_dir), landing.price_store(spark, tables_dir)
    day, month = ["ticker", "trade_date"], ["ticker", "period_date"]
    per_fetch = deal_by_key(landed.select("fetch_id", *day), day, landed.count()).groupBy("fetch_id", *day).agg(
        F.count(F.lit(1)).alias("rows"))
    per_day = per_fetch.groupBy(*day).agg(F.count(F.lit(1)).alias("fetches"), F.sum("rows").alias("rows"))
    quotes = per_day.agg(F.count(F.lit(1)).alias("days"), F.sum("fetches").alias("fetches"), F.sum("rows").alias("rows"))
    per_month = deal_by_key(stored.select(*month), month, stored.count()).groupBy(*month).agg(F.count(F.lit(1)).alias("rows"))
    store = per_month.agg(F.count(F.lit(1)).alias("months"), F.sum("rows").alias("rows"))

    def check(name: str, keys: str):
        number = F.coalesce(F.col(keys), F.lit(0)).cast("long")
        return F.struct(F.lit(name).alias("check"), number.alias("keys"),
                        (F.coalesce("rows", F.lit(0)) - number).cast("long").alias("duplicates"))

    return quotes.select(F.inline(F.array(
        check("quote_landings:ticker,trade_date", "days"),
        check("quote_landings:fetch_id,ticker,trade_date", "fetches")))).unionByName(
        store.select(F.inline(F.array(check("price_month_store:ticker,period_date", "months")))))


def null_count_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing returns per ticker and in total; exactly one, in the first month, is expected."""
    p = inputs.prices(spark, tables_dir)
    per = p.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("monthly_return").isNull()).alias("null_returns"),
        F.min_by(F.col("monthly_return").isNull(), "period_date").alias("first_month_null"))
    per = per.withColumn("as_expected", (F.col("null_returns") == 1) & F.col("first_month_null"))
    total = per.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                    F.coalesce(F.sum("null_returns"), F.lit(0)).alias("null_returns")).select(
        F.lit(None).cast("string").alias("ticker"), "rows", "null_returns",
        F.lit(None).cast("boolean").alias("first_month_null"), F.lit(None).cast("boolean").alias("as_expected"))
    return per.select("ticker", "rows", "null_returns", "first_month_null", "as_expected").unionByName(
        total.select(F.col("ticker"), F.col("rows").cast("long"), F.col("null_returns").cast("long"),
                     "first_month_null", "as_expected"))


def monotonic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch and ticker: whether trade dates never decrease in landing order.

    Landing order is the order of rows in the landed files: the file, then
    the row's index inside it, read from the file metadata so it does not
    depend on how files are split into tasks.
    """
    landed = landing.quotes(spark, tables_dir)
    q = landed.select("fetch_id", "ticker", "trade_date", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_pos"))
    w = Window.partitionBy("fetch_id", "ticker").orderBy("_file", "_pos")
    steps = deal_by_key(q, ["fetch_id", "ticker"], landed.count()).withColumn("_prev", F.lag("trade_date").over(w))
    return steps.groupBy("fetch_id", "ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("trade_date") < F.col("_prev")).alias("decreases"),
        F.bool_and(F.coalesce(F.col("trade_date") >= F.col("_prev"), F.lit(True))).alias("monotonic"))


def _three_tables(spark, tables_dir):
    prices = inputs.prices(spark, tables_dir).select(F.lit(TABLE_NAMES[0]).alias("table"),
                                                      F.col("ticker").alias("series_key"), "period_date")
    rate = inputs.rate(spark, tables_dir).select(F.lit(TABLE_NAMES[1]).alias("table"),
                                                  F.lit(HEADLINE_SERIES).alias("series_key"), "period_date")
    sectors = inputs.sectors(spark, tables_dir).select(F.lit(TABLE_NAMES[2]).alias("table"),
                                                        F.col("sector_code").alias("series_key"), "period_date")
    return prices.unionByName(rate).unionByName(sectors)


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date and row count per series and per table (series_key NULL)."""
    rows = _three_tables(spark, tables_dir)
    cube = rows.rollup("table", "series_key").agg(
        F.min("period_date").alias("first_date"), F.max("period_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g"))
    # Keep the per-series rows and the per-table totals; drop the grand total.
    return cube.where((F.col("_g") <= 1) & F.col("table").isNotNull()).select(
        "table", "series_key", "first_date", "last_date", "rows")


def coverage_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month missing inside each series' own span in the three monthly tables."""
    rows = _three_tables(spark, tables_dir)
    return missing_months(rows, ["table", "series_key"], "period_date").select(
        F.col("table").alias("source"), F.col("series_key").alias("series_id"), "missing_month")


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the stored monthly prices."""
    p = inputs.prices(spark, tables_dir)
    per_key = p.groupBy("ticker", "period_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("monthly_return").isNull()).alias("_nulls"))
    per_ticker = per_key.groupBy("ticker").agg(
        F.sum("_n").alias("_rows"), F.sum("_nulls").alias("_nulls"), F.sum(F.col("_n") - 1).alias("_dups"),
        F.min("period_date").alias("_first"), F.max("period_date").alias("_last"))
    return per_ticker.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("n_tickers"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
        F.coalesce(F.sum("_dups"), F.lit(0)).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_returns"),
        F.count_if(F.col("_nulls") != 1).alias("tickers_not_one_null"),
        F.coalesce(F.bool_and(F.col("_dups") == 0), F.lit(True)).alias("dates_ordered"))


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct tickers, ticker-days and accepted statistics series."""
    q = landing.quotes(spark, tables_dir)
    counts = q.agg(F.approx_count_distinct("ticker", rsd).alias("tickers"),
                   F.approx_count_distinct(F.struct("ticker", "trade_date"), rsd).alias("ticker_days"))
    series = resp.series_entries(resp.accepted(landing.responses(spark, tables_dir))).agg(
        F.approx_count_distinct("series_id", rsd).alias("series"))
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("estimate")) for c in counts.columns])
    return (counts.select(F.inline(rows))
            .unionByName(series.select(F.lit("series").alias("measure"), F.col("series").alias("estimate"))))


def series_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statistics series and month, how the published value moved across responses."""
    obs = resp.usable_observations(landing.responses(spark, tables_dir))
    per_response = obs.groupBy("series_id", "period_date", "response_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("value").alias("value"), F.min("value").alias("low"))
    order = F.struct("fetched_at", "response_id")
    return per_response.groupBy("series_id", "period_date").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("latest_value"),
        F.min("low").alias("min_value"), F.max("value").alias("max_value")).withColumn(
        "revised", F.col("min_value") != F.col("max_value"))


def price_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and month, how the month-end close moved across the fetches that gave it."""
    monthly = resample_month_last(landing.quotes(spark, tables_dir))
    order = F.struct("fetched_at", "fetch_id")
    # The resample gives one row per (fetch, ticker, month), so counting rows counts fetches.
    return monthly.groupBy("ticker", "period_date").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min_by("adj_close", order).alias("first_close"),
        F.max_by("adj_close", order).alias("latest_close"),
        F.min("adj_close").alias("min_close"), F.max("adj_close").alias("max_close")).withColumn(
        "revised", F.col("min_close") != F.col("max_close"))


def truncated_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted responses whose years stop short of the requested range."""
    gated = resp.accepted(landing.responses(spark, tables_dir))
    flat = resp.flatten(gated).where(F.col("year").rlike(FOUR_DIGIT_YEAR))
    years = flat.groupBy("response_id").agg(F.min(F.col("year").try_cast("int")).alias("first_year"),
                                            F.max(F.col("year").try_cast("int")).alias("last_year"))
    base = gated.select("response_id", "start_year", "end_year", "fetched_at").join(years, "response_id", "left")
    limit = F.least(F.col("end_year"), utc_year("fetched_at")) - F.lit(1)
    return base.select("response_id", "start_year", "end_year", "first_year", "last_year",
                       (F.col("last_year").isNull() | (F.col("last_year") < limit)).alias("truncated"))


def sector_fund_mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund sector names that the catalogue lacks, with its names that differ from them only by case.

    Such a fund finds no employment figures, so its correlation stays empty.
    """
    names = landing.catalog(spark, tables_dir).select(F.col("sector_name").alias("catalogue_name")).distinct()
    used = landing.funds(spark, tables_dir).where("sector_name is not null").groupBy("sector_name").agg(
        F.count(F.lit(1)).alias("n_funds"))
    missing = used.join(names, F.col("sector_name") == F.col("catalogue_name"), "left_anti")
    return missing.join(names, F.lower("sector_name") == F.lower("catalogue_name"), "left").select(
        "sector_name", "catalogue_name", "n_funds")


def stale_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers and statistics series whose latest month lies before the newest one of their source.

    A series that landed without any usable month is listed with NULLs.
    """
    day = F.when(usable("close"), F.col("trade_date"))
    tickers = landing.quotes(spark, tables_dir).groupBy(F.col("ticker").alias("series_id")).agg(F.max(day).alias("last"))
    entries = resp.series_entries(resp.accepted(landing.responses(spark, tables_dir))).where("series_id is not null")
    observations = resp.classify_observations(entries.select("series_id", F.explode_outer("data").alias("seen")).select(
        "series_id", "seen.year", "seen.period", "seen.value"))
    series = observations.groupBy("series_id").agg(F.max(F.when(F.col("number").isNotNull(), F.col("period_date"))).alias("last"))
    latest = tickers.withColumn("source", F.lit("quote_landings")).unionByName(
        series.withColumn("source", F.lit("stat_responses"))).select("source", "series_id", month_start("last").alias("latest_month"))
    latest = inputs.materialize(spark, latest)
    newest = latest.groupBy("source").agg(F.max("latest_month").alias("newest_month"))  # two rows
    behind = month_index("newest_month") - month_index("latest_month")
    return latest.join(F.broadcast(newest), "source").where("latest_month is null or latest_month < newest_month").select(
        "source", "series_id", "latest_month", "newest_month", behind.cast("int").alias("months_behind"))


def preliminary_value_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of every series once published as preliminary, and how far the newest value lies from the first."""
    return preliminary_values(resp.usable_observations(landing.responses(spark, tables_dir), with_footnotes=True))


def preliminary_values(observations: DataFrame) -> DataFrame:
    """The same from usable observations with their footnotes."""
    noted = F.coalesce(F.exists("footnotes", lambda f: f["code"] == "P"), F.lit(False))
    given = (observations.groupBy("series_id", "period_date", "fetched_at", "response_id")
             .agg(F.max("value").alias("value"), F.bool_or(noted).alias("preliminary")))
    order = F.struct("fetched_at", "response_id")
    # A response without a preliminary value has no place in the first order.
    months = given.groupBy("series_id", "period_date").agg(
        F.min_by("value", F.when(F.col("preliminary"), order)).alias("first_preliminary"),
        F.max_by(F.struct("value", "preliminary"), order).alias("latest"), F.bool_or("preliminary").alias("noted"))
    return months.where("noted").select(
        "series_id", "period_date", "first_preliminary", F.col("latest.value").alias("latest_value"),
        F.col("latest.preliminary").alias("still_preliminary"),
        (F.col("latest.value") - F.col("first_preliminary")).alias("revision"))
