"""Per landed fetch: restated trading days and changed closes, kept as fetches land.

Fetches land out of their fetched_at order, so whether a day is new or a
restatement depends on fetches that may land later. Each micro-batch appends to
two logs (``sources/batch_log``): every usable (fetch, ticker, day, close), and
the number of landed rows of each fetch. The report ranks the days when it is
asked for.

The index is in every fetch, so one of its days has as many rows as there are
fetches. Days are therefore ranked night by night first: only the first row of
a night needs the close of an earlier night, and the second ranking sees one row
for each night.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.functions.columns import month_start, usable, utc_month_start
from monthline.session import work_dir
from monthline.sources.batch_log import BatchLog
from monthline.sources.landing import QUOTE_LANDINGS
from monthline.streaming.common import landing_stream, run_available

DAYS = T.StructType([QUOTE_LANDINGS[c] for c in ("fetch_id", "fetched_at", "ticker", "trade_date", "close")])
ROWS = T.StructType([QUOTE_LANDINGS["fetch_id"], T.StructField("rows", T.LongType())])
COUNT_COLUMNS = ["new_days", "restated_days", "changed_days", "closed_month_days"]


def day_rows(quotes: DataFrame) -> DataFrame:
    return (quotes.where(usable("close"))
            .select("fetch_id", "fetched_at", "ticker", "trade_date", "close").distinct())


def fetch_rows(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))


def distinct_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAYS.fieldNames()).agg(F.min("batch_id").alias("batch_id"))


def total_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("fetch_id").agg(F.sum("rows").alias("rows"), F.max("batch_id").alias("batch_id"))


def day_counts(days: DataFrame) -> DataFrame:
    """Per fetch: days that it gives first, restates, changes, and that lie in closed months."""
    order = ["fetched_at", "fetch_id"]
    night = Window.partitionBy("ticker", "trade_date", "night")
    ranked = (days.withColumn("night", F.to_date("fetched_at")).repartition("ticker", "trade_date", "night")
              .withColumn("before", F.lag("close").over(night.orderBy(*order)))
              .withColumn("place", F.row_number().over(night.orderBy(*order)))
              .withColumn("last_close", F.max_by("close", F.struct(*order)).over(night)))
    nights = Window.partitionBy("ticker", "trade_date").orderBy("night")
    firsts = ranked.where("place = 1").withColumn("before", F.lag("last_close").over(nights))
    # Usable closes are never null, so a null before means that no earlier fetch gave the day.
    return firsts.unionByName(ranked.where("place > 1")).groupBy("fetch_id").agg(
        F.count_if(F.col("before").isNull()).alias("new_days"),
        F.count_if(F.col("before").isNotNull()).alias("restated_days"),
        F.count_if(F.col("close") != F.col("before")).alias("changed_days"),
        F.count_if(month_start("trade_date") < utc_month_start("fetched_at")).alias("closed_month_days"))


class LateArrivals:
    def __init__(self, spark: SparkSession, root: str, compact_after: int = 32):
        self.root = root.rstrip("/")
        self.days = BatchLog(spark, f"{self.root}/days", DAYS, distinct_days, ["ticker", "trade_date"], compact_after)
        self.rows = BatchLog(spark, f"{self.root}/rows", ROWS, total_rows, ["fetch_id"], compact_after)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.append(fetch_rows(batch), batch_id)
        self.days.append(day_rows(batch), batch_id)

    def result(self) -> DataFrame:
        """The counts of every landed fetch; zeros for one without a usable close."""
        counted = self.rows.read().join(day_counts(self.days.read()), "fetch_id", "left")
        return counted.select("fetch_id", "rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS])


def late_arrivals(spark: SparkSession, landing_path: str, root: str,
                  max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Run the stream over everything landed so far; return the per-fetch report."""
    work_dir(spark)
    job = LateArrivals(spark, root)
    stream = landing_stream(spark, landing_path, QUOTE_LANDINGS, max_files_per_trigger, file_glob)
    run_available(stream, f"{job.root}/_checkpoint", job.apply)
    return job.result()
