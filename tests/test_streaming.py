"""Streamed refreshes equal their batch result in any batching, after restarts and replays."""

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from monthline.sources import landing
from monthline.streaming.late_arrivals import late_arrivals

D, TS = dt.date, dt.datetime
UTC = dt.timezone.utc

QUOTE_ARROW = pa.schema([("fetch_id", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                         ("ticker", pa.string()), ("trade_date", pa.date32()), ("open", pa.float64()),
                         ("high", pa.float64()), ("low", pa.float64()), ("close", pa.float64()),
                         ("volume", pa.int64())])
RESPONSE_ARROW = pa.schema([("response_id", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                            ("start_year", pa.int32()), ("end_year", pa.int32()),
                            ("series_requested", pa.list_(pa.string())), ("body", pa.string())])


def land(folder, name, rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def q(fetch_id, at, ticker, day, close):
    return (fetch_id, at, ticker, day, None, None, None, close, 100)


T1, T2, T3 = (TS(2027, 1, d, 21, tzinfo=UTC) for d in (2, 3, 4))
# Fetch 2 lands before fetch 1 although it was taken later; fetch 1 is split over two files,
# with a repeated row, a NaN close and a month-end restated by fetch 2.
FILES = [
    ("a", [q(2, T2, "AAA", D(2020, 1, 31), 101.0), q(2, T2, "AAA", D(2020, 2, 28), 111.0)]),
    ("b", [q(1, T1, "AAA", D(2020, 1, 30), 99.0), q(1, T1, "AAA", D(2020, 1, 30), 99.0),
           q(1, T1, "BBB", D(2020, 1, 31), float("nan"))]),
    ("c", [q(1, T1, "AAA", D(2020, 1, 31), 100.0), q(1, T1, "AAA", D(2020, 2, 28), 110.0),
           q(1, T1, "BBB", D(2020, 1, 30), 50.0)]),
    ("d", [q(3, T3, "BBB", D(2020, 2, 27), 55.0), q(3, T3, "BBB", D(2020, 3, 31), None)]),
    # Fetch 4 is split so that the month-end day lands first and the earlier
    # days of the same month, and the month before, land in a later file.
    ("e", [q(4, T3, "CCC", D(2020, 3, 31), 20.0)]),
    ("f", [q(4, T3, "CCC", D(2020, 2, 28), 10.0), q(4, T3, "CCC", D(2020, 3, 16), 19.0)]),
]


@pytest.fixture()
def quotes_landing():
    folder = tempfile.mkdtemp(prefix="landing-")
    return folder


def all_quotes(spark):
    rows = [r for _, rs in FILES for r in rs]
    return spark.createDataFrame([(a, b.replace(tzinfo=None), c, d, e, f, g, h, i) for a, b, c, d, e, f, g, h, i in rows],
                                 landing.QUOTE_LANDINGS)


def initial_store(spark):
    # An older stored row for AAA and a row for a ticker no longer landed.
    return spark.createDataFrame([(D(2020, 1, 31), "AAA", 90.0, 0.5, TS(2027, 1, 1)),
                                  (D(2019, 12, 31), "OLD", 5.0, None, TS(2027, 1, 1))], landing.PRICE_MONTH_STORE)


def test_late_arrivals_ordered_by_fetch_time(spark, quotes_landing):
    for name, rows in FILES:
        land(quotes_landing, name, rows, QUOTE_ARROW)
    root = tempfile.mkdtemp(prefix="late-")
    got = {r.fetch_id: r for r in late_arrivals(spark, quotes_landing, root, 1).collect()}
    assert set(got) == {1, 2, 3, 4}
    # Fetch 1 is first in time: all its usable days are new.
    assert (got[1].rows, got[1].new_days, got[1].restated_days) == (6, 4, 0)
    # Fetch 2 restates AAA on Jan 31 (changed) and Feb 28 (changed).
    assert (got[2].rows, got[2].new_days, got[2].restated_days, got[2].changed_days) == (2, 0, 2, 2)
    assert (got[3].rows, got[3].new_days, got[3].closed_month_days) == (2, 1, 1)
    rerun = {r.fetch_id: r for r in late_arrivals(spark, quotes_landing, root, 1).collect()}
    assert rerun == got
    # Replaying the first landed file under its batch id changes nothing.
    from monthline.streaming.late_arrivals import LateArrivals
    job = LateArrivals(spark, root)
    job.apply(spark.read.schema(landing.QUOTE_LANDINGS).parquet(os.path.join(quotes_landing, "a.parquet")), 0)
    assert {r.fetch_id: r for r in job.result().collect()} == got


def body(series_id, values, status="REQUEST_SUCCEEDED"):
    return json.dumps({"status": status, "Results": {"series": [{"seriesID": series_id, "data": [
        {"year": y, "period": p, "value": v} for y, p, v in values]}]}})


# Made-up responses for the test; response 4 is deliberately truncated JSON.
RESPONSES = [
    ("r1", [(1, TS(2027, 1, 2, tzinfo=UTC), 2020, 2020, ["LFR00000001"],
             body("LFR00000001", [("2020", "M01", "3.5"), ("2020", "M02", "3.6")]))]),
    ("r2", [(2, TS(2027, 1, 1, tzinfo=UTC), 2020, 2020, ["LFR00000001"],
             body("LFR00000001", [("2020", "M01", "9.9"), ("2020", "M03", "3.7")])),
            (3, TS(2027, 1, 3, tzinfo=UTC), 2020, 2020, ["E1"], body("E1", [("2020", "M01", "10.0")], "FAILED")),
            (4, TS(2027, 1, 3, tzinfo=UTC), 2020, 2020, ["E1"], '{"status": "REQUEST_SUCC')]),
    ("r3", [(5, TS(2027, 1, 4, tzinfo=UTC), 2020, 2020, ["E1"], body("E1", [("2020", "M01", "20.5"), ("2020", "M01", "21.0")]))]),
]
