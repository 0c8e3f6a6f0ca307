"""Rows dealt over tasks by key, for steps that sort or group nearly every row."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def deal_by_key(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df``, of at most ``rows`` rows, with equal ``keys`` in one task and about ``ROWS_PER_TASK`` rows in each.

    Adaptive execution sizes tasks by their compressed bytes. Landed rows
    compress so well that a task may get many millions of them, too many for its memory.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
