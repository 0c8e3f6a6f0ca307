"""Intermediate tables in the shared work folder, so that a lost executor costs one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthline.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read back: computed once, with no lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
