"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[pa.Table, np.ndarray]:
    """About ``rows_per_class`` whole documents of each class (0 and 1), and their labels.

    A hash of ``doc_id`` picks them, so the sample is the same at every run.
    Rows without id or label are left out; an id with both labels counts as 1.
    """
    known = labels.where(f"doc_id is not null and {label} in (0, 1)").groupBy("doc_id").agg(F.max(label).alias("class"))
    totals = {r["class"]: r["n"] for r in known.groupBy("class").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(label)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("class") == 1, rows_per_class / totals.get(1, 1)).otherwise(rows_per_class / totals.get(0, 1))
    # The sample size bounds what is broadcast and collected.
    picked = known.where(place < share).withColumnRenamed("doc_id", "picked_id")
    found = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id")).drop("picked_id").toArrow()
    found = found.sort_by([("doc_id", "ascending")])
    return found.drop_columns("class"), found["class"].to_numpy().astype(np.float64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
