"""Compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from monthline.plans.sql import reference_sql

TABLES = ["quote_landings", "stat_responses", "series_catalog", "funds", "index_candidates", "price_month_store"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # The calendar of releases is kept beside the landed and stored tables.
    for t in [*TABLES, "stat_releases"]:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return ("nonfinite",)
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        # A DuckDB struct, in field order, like a Spark Row.
        return tuple(_norm(x, digits) for x in v.values())
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_matches(df, tables_dir: str, name: str, digits: int = 6):
    """The Spark DataFrame equals the reference SQL's rows, as a multiset."""
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(want)} expected\n"
                             f"missing: {missing}\nextra: {extra}")
