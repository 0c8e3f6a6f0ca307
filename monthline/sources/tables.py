"""Writing and re-reading keyed Parquet tables and small job reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, path: str, sort_keys: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at a path owned by the calling job.

    Sorting within partitions by the key keeps Parquet min/max statistics
    tight, so later key filters skip row groups.
    """
    out = df.sortWithinPartitions(*sort_keys) if sort_keys else df
    out.write.mode("overwrite").parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   sort_keys: list[str] | None = None) -> DataFrame:
    """Write a table, then return it read back with the written schema."""
    save_table(df, path, sort_keys)
    return spark.read.schema(df.schema).parquet(path)


def save_report(spark: SparkSession, values: dict, path: str) -> None:
    """Store a one-row report of a job (row counts and the like) as JSON."""
    row = spark.range(0, 1, 1, 1).select(*[F.lit(v).alias(k) for k, v in values.items()])
    row.write.mode("overwrite").json(path)
