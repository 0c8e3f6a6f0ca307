"""Declared schemas of the landed and stored tables, and their readers.

Tables are read with the schema declared here, never inferred, so a drifting
file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTE_LANDINGS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

STAT_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("end_year", T.IntegerType()),
    T.StructField("series_requested", T.ArrayType(T.StringType())),
    T.StructField("body", T.StringType()),
])

SERIES_CATALOG = T.StructType([
    T.StructField("sector_code", T.StringType()),
    T.StructField("sector_name", T.StringType()),
])

FUNDS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("universe_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("sector_name", T.StringType()),
])

INDEX_CANDIDATES = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("ticker", T.StringType()),
])

# When each month's unemployment figures came out.
STAT_RELEASES = T.StructType([
    T.StructField("reference_month", T.DateType()),
    T.StructField("released_at", T.TimestampType()),
])

# Stored month-end prices; the key is (ticker, period_date).
PRICE_MONTH_STORE = T.StructType([
    T.StructField("period_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("monthly_return", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCHEMAS = {
    "quote_landings": QUOTE_LANDINGS,
    "stat_responses": STAT_RESPONSES,
    "series_catalog": SERIES_CATALOG,
    "funds": FUNDS,
    "index_candidates": INDEX_CANDIDATES,
    "price_month_store": PRICE_MONTH_STORE,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed or stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_landings")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_responses")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog")


def funds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "funds")


def index_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_candidates")


def releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of releases, kept beside the landed tables and not one of them."""
    return spark.read.schema(STAT_RELEASES).parquet(table_path(tables_dir, "stat_releases"))


def price_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_month_store")
