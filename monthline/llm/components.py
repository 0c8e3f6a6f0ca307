"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, for all linked nodes but the roots.

    ``links`` has two long columns ``a`` and ``b``. Each pass ties the larger
    neighbours of every node to its smallest one, then the smaller ones, which
    keeps at most one row per link and needs about as many passes as the
    longest path has digits (in base two). A node with very many links is
    joined like any skewed key, never gathered.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root")
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        links = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        links = links.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))))
        links = stored(links.select("col.*").where("node != root").distinct(), "links")
