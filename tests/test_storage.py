"""Upsert laws, versioned tables, CSV hand-offs, wide panels and the JDBC merge."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.functions.columns import number_text
from monthline.sources.handoff import read_csv_by_header, read_rate_handoff, write_csv
from monthline.sources.landing import STAT_RESPONSES
from monthline.sources.panels import wide_to_long

D, TS = dt.date, dt.datetime
TARGET_SCHEMA = "k int, a int, b string"


def target(spark):
    return spark.createDataFrame([(1, 10, "x"), (2, 20, "y")], TARGET_SCHEMA)


def test_rate_handoff_by_header(spark):
    # Made-up hand-off files for the test, with junk rate text and columns in any order.
    folder = tempfile.mkdtemp(prefix="handoff-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("note,unemployment_rate,period_date\nx,3.5,2020-01-01\n\"y, z\",-,2020-02-01\nq,NaN,2020-03-01\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("period_date,value\n2020-04-01,4.25\n2020-05-01,n/a\n2020-06-01,-1\n2020-07-01, 3.0\n")
    with open(os.path.join(folder, "c.csv"), "w") as fh:
        fh.write("value,period_date,unemployment_rate\n9.9,2020-08-01,5.0\n")
    got = sorted((r.period_date, r.unemployment_rate) for r in read_rate_handoff(spark, folder).collect())
    assert got == [(D(2020, 1, 1), 3.5), (D(2020, 4, 1), 4.25), (D(2020, 6, 1), -1.0), (D(2020, 8, 1), 5.0)]
    assert read_rate_handoff(spark, os.path.join(folder, "missing")).count() == 0


def test_wide_panel_to_long(spark):
    panel = spark.createDataFrame(
        [(1, D(2020, 1, 2), (1.0, None), (0.5, 0.6), (10, 20)),
         (1, D(2020, 1, 2), (1.0, None), (0.5, 0.6), (10, 20)),
         (1, D(2020, 1, 3), (float("nan"), 3.0), (0.5, 0.6), (10, 20))],
        "fetch_id bigint, trade_date date, Close struct<AAA:double,`^B`:double>, "
        "Open struct<AAA:double,`^B`:double>, Volume struct<AAA:bigint,`^B`:bigint>")
    got = sorted(tuple(r) for r in wide_to_long(panel, ["fetch_id", "trade_date"]).collect())
    assert got == [(1, D(2020, 1, 2), "AAA", 1.0), (1, D(2020, 1, 3), "^B", 3.0)]
    names = spark.createDataFrame([(1, D(2020, 1, 2), (1.0, 2.0, 3.0))],
                                  "fetch_id bigint, trade_date date, Close struct<`BRK.B`:double,ABC:double,abc:double>")
    assert sorted(r.ticker for r in wide_to_long(names, ["fetch_id", "trade_date"]).collect()) == ["ABC", "BRK.B", "abc"]
    flat = spark.createDataFrame([(1, D(2020, 1, 2), 5.0, 4.0, 7)],
                                 "fetch_id bigint, trade_date date, Close double, Open double, Volume bigint")
    assert [tuple(r) for r in wide_to_long(flat, ["fetch_id", "trade_date"], ticker="ONE").collect()] == \
        [(1, D(2020, 1, 2), "ONE", 5.0)]


def test_panels_of_different_tickers_in_one_table(spark):
    panel = spark.createDataFrame(
        [(1, D(2020, 1, 2), ["AAA", "^B"], (1.0, 2.0)), (1, D(2020, 1, 3), ["AAA", "^B"], (None, 3.0)),
         (2, D(2020, 1, 2), ["^B", "ZZZ"], (float("nan"), 4.0)), (3, D(2020, 1, 2), ["ONE"], (5.0, None))],
        "fetch_id bigint, trade_date date, tickers array<string>, Close struct<c0:double,c1:double>")
    got = sorted(tuple(r) for r in wide_to_long(panel, ["fetch_id", "trade_date"], header="tickers").collect())
    assert got == [(1, D(2020, 1, 2), "AAA", 1.0), (1, D(2020, 1, 2), "^B", 2.0), (1, D(2020, 1, 3), "^B", 3.0),
                   (2, D(2020, 1, 2), "ZZZ", 4.0), (3, D(2020, 1, 2), "ONE", 5.0)]


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url():
    return f"jdbc:derby:memory:t_{uuid.uuid4().hex[:10]};create=true"


HANDOFF = T.StructType([T.StructField("period_date", T.StringType()), T.StructField("ticker", T.StringType()),
                        T.StructField("note", T.StringType())])


def test_handoff_text_comes_back_as_written(spark):
    # Deliberately awkward text: empty, blank, like a header, with quotes, commas and line breaks.
    rows = [("period_date", "ticker", "note"), ("", None, " a "), (None, "", 'say "x, y"'), ("2020-01-31", "A", "two\nlines")]
    for part in (rows, rows[:3]):
        path = f"{tempfile.mkdtemp(prefix='handoff-')}/text.csv"
        write_csv(spark.createDataFrame(part, HANDOFF).repartition(2), path)
        got = read_csv_by_header(spark, path, ["note", "period_date", "ticker", "absent"]).collect()
        assert {(r.period_date, r.ticker, r.note) for r in got} == set(part) and len(got) == len(part)
        assert all(r.absent is None for r in got)


def test_a_large_handoff_file_is_read_by_several_tasks(spark):
    path = f"{tempfile.mkdtemp(prefix='handoff-')}/large.csv"
    write_csv(spark.range(60_000).select(F.col("id").cast("string").alias("period_date"), F.lit("A").alias("ticker")).coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = read_csv_by_header(spark, path, ["period_date"])
        tasks = rows.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 4 and rows.distinct().count() == rows.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_printed_numbers_count_as_measures(spark):
    texts = {"12d": None, "3f": None, "4.5E-4": 4.5e-4, " 7.25 ": 7.25, "NaN": None, "Infinity": None, "1e400": None, "-.5": -0.5,
             "0x10": None, "": None, "1,000": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number_text("t").alias("n")).collect()
    assert {r.t: r.n for r in got} == texts


def test_whole_json_objects_are_accepted(spark):
    from monthline.sources.responses import status_report
    # Made-up bodies: a repeated key is allowed, anything but one standard JSON object isn't.
    ok = '{"status":"REQUEST_SUCCEEDED","Results":{"series":[]}}'
    bodies = {ok: None, ok.replace('{"s', '{"a":1,"a":2,"s'): None, f" {ok}\n": None, ok + ok: "malformed", ok + ",": "malformed",
              f"[{ok}]": "malformed", ok[:-1]: "malformed", "": "malformed", ok + "x": "malformed", ok.replace('"', "'"): "malformed",
              '{"status":NaN}': "malformed", "{}": "status", ok.replace("SUCC", "succ"): "status", ok + "],[": "malformed"}
    rows = [(i, None, 2020, 2021, [], b) for i, b in enumerate(bodies)]
    got = status_report(spark.createDataFrame(rows, STAT_RESPONSES)).collect()
    assert {r.response_id: r.reason for r in got} == dict(enumerate(bodies.values()))
