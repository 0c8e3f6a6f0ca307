"""Order-dependent operators on keyed monthly series.

Every window is partitioned by the series key, so each task sees whole
series; a monthly series holds at most one row per calendar month, which
bounds the rows one window partition can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.columns import finite_or_null, growth, month_index, month_start


def _bound(value):
    return None if value is None else F.lit(value).cast("date")


def filter_window(df: DataFrame, start=None, end=None, date_col: str = "period_date") -> DataFrame:
    """Inclusive date range on the stored date column (either bound optional).

    Bounds are literals on the raw column, so Parquet sources get them as
    pushed filters.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= _bound(start))
    if end is not None:
        cond = cond & (F.col(date_col) <= _bound(end))
    return df if start is None and end is None else df.where(cond)


def whole_month_bounds(start=None, end=None):
    """Widen a window to whole months: the first day of the start month, the last of the end month.

    The stored price date is the month's last day while rate and sector dates
    are its first day, so a window ending on a first day drops the last price
    month; widened bounds keep it.
    """
    import datetime as dt
    import calendar

    def as_date(v):
        return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))

    lo = None if start is None else as_date(start).replace(day=1)
    if end is None:
        hi = None
    else:
        e = as_date(end)
        hi = e.replace(day=calendar.monthrange(e.year, e.month)[1])
    return lo, hi


def value_months_before(keys: list[str], date_col: str, value_col: str, months: int) -> Column:
    """The same series' value exactly ``months`` calendar months earlier, else NULL.

    A range frame on the month number looks up one exact month, so gaps give
    NULL instead of a longer span.
    """
    w = (Window.partitionBy(*keys).orderBy(month_index(date_col))
         .rangeBetween(-months, -months))
    return F.first(value_col).over(w)


def calendar_offset_delta(df: DataFrame, keys: list[str], date_col: str, value_col: str,
                          offsets: dict[int, str], kind: str = "difference") -> DataFrame:
    """Add, per offset, value minus (or over) the value exactly N months earlier.

    ``kind='difference'`` gives value - earlier; ``kind='growth'`` gives
    value / earlier - 1 (NULL for a zero divisor). All offsets share one
    window partitioning, hence one shuffle.
    """
    out = df
    for months in offsets:
        out = out.withColumn(f"_earlier_{months}", value_months_before(keys, date_col, value_col, months))
    for months, name in offsets.items():
        earlier = F.col(f"_earlier_{months}")
        expr = (F.col(value_col) - earlier) if kind == "difference" else growth(F.col(value_col), earlier)
        out = out.withColumn(name, expr)
    return out.drop(*[f"_earlier_{m}" for m in offsets])


def previous_growth(df: DataFrame, keys: list[str], date_col: str, value_col: str,
                    out: str) -> DataFrame:
    """value / previous available row's value - 1 within the key (gaps spanned)."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    return (df.withColumn("_prev", F.lag(value_col).over(w))
            .withColumn(out, growth(F.col(value_col), F.col("_prev"))).drop("_prev"))


def trailing_compound(df: DataFrame, keys: list[str], date_col: str, return_col: str,
                      n: int, out: str = "compound") -> DataFrame:
    """Product of (1 + r) over the current row and the n-1 before it, minus 1.

    NULL with fewer than n rows so far or n <= 0. Uses a product, not
    exp(sum(log)), so a -100% return gives exactly -1.
    """
    if n <= 0:
        return df.withColumn(out, F.lit(None).cast("double"))
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-(n - 1), 0)
    framed = (df.withColumn("_prod", F.product(F.lit(1.0) + F.col(return_col)).over(w))
              .withColumn("_n", F.count(return_col).over(w)))
    value = F.col("_prod") - F.lit(1.0)
    return framed.withColumn(out, F.when(F.col("_n") >= n, finite_or_null(value))).drop("_prod", "_n")


def rebase_to_first(df: DataFrame, keys: list[str], date_col: str, value_col: str,
                    out: str = "indexed") -> DataFrame:
    """value / the key's first value (by date) * 100; NULL when that first value is 0."""
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    with_first = df.withColumn("_first", F.first(value_col).over(w))
    value = finite_or_null(F.try_divide(F.col(value_col), F.col("_first")) * F.lit(100.0))
    return with_first.withColumn(out, value).drop("_first")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], out: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def head_n(df: DataFrame, keys: list[str], date_col: str, n: int, out: str = "rank") -> DataFrame:
    """First n rows per key by date, with rank 1..n (Spark plans a group limit)."""
    return rank_within(df, keys, [F.col(date_col).asc()], out).where(F.col(out) <= n)


def tail_n(df: DataFrame, keys: list[str], date_col: str, n: int, out: str = "rank") -> DataFrame:
    """Last n rows per key by date, rank 1 being the latest."""
    return rank_within(df, keys, [F.col(date_col).desc()], out).where(F.col(out) <= n)


def missing_months(df: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Calendar months absent inside each series' own span.

    Emits only the missing months: each row looks back at the previous present
    month and expands the gap between them, so the cost follows the gaps, not
    the span.
    """
    months = df.select(*keys, month_start(date_col).alias("_m")).distinct()
    w = Window.partitionBy(*keys).orderBy("_m")
    gaps = (months.withColumn("_prev", F.lag("_m").over(w))
            .where(F.col("_prev").isNotNull() & (F.add_months("_prev", 1) < F.col("_m"))))
    seq = F.sequence(F.add_months("_prev", 1), F.add_months("_m", -1), F.expr("INTERVAL 1 MONTH"))
    return gaps.select(*keys, F.explode(seq).alias("missing_month"))


def global_rank(df: DataFrame, order_col: str, out: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based rank of every row in ascending ``order_col`` without a one-task window.

    Rows are range-partitioned by the order column, ranked inside each range,
    and shifted by the row counts of the ranges before it (one small row per
    range), so no single task holds the whole table.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, order_col).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_pid", "_local", "_offset"))
