"""Correlation and regression aggregates over aligned monthly pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.columns import pearson


def pair_stats(pairs: DataFrame, keys: list[str], x: str, y: str, min_pairs: int) -> DataFrame:
    """n (pairs with both sides non-null) and guarded Pearson correlation per key."""
    return pairs.groupBy(*keys).agg(
        F.regr_count(y, x).cast("long").alias("n"), pearson(x, y, min_pairs).alias("corr"))


def ols_fit(pairs: DataFrame, keys: list[str], x: str, y: str, min_pairs: int = 3) -> DataFrame:
    """Least-squares intercept and slope of y on x per key; NULL below min_pairs or constant x."""
    n = F.regr_count(y, x)
    ok = (n >= min_pairs) & (F.regr_sxx(y, x) > 0)
    return pairs.groupBy(*keys).agg(
        n.cast("long").alias("n_pairs"),
        F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
        F.when(ok, F.regr_slope(y, x)).alias("slope"))
