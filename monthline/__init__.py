"""Monthly market and labour-statistics series on Spark.

The package turns landed statistics-API responses and daily price downloads
into clean keyed monthly tables, keeps them current with idempotent upserts
and streamed refreshes, and computes returns, momentum, calendar deltas,
rebased indices, correlations and data-quality reports for every series at
once with built-in DataFrame operations.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
