"""Headered CSV hand-off files: write, and read back by column name.

Files may come from different writers, with columns in any order, an alias
for the measure column and extra columns. A first pass over the lines finds
each file's header, its first line, and whether any field holds a line break.
Files of one layout are then read together by Spark's CSV source, which splits
large files unless a field spans lines.
"""

from __future__ import annotations

import csv

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.functions.columns import plain_number

# Text keeps its blanks, quotes and line breaks.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# Stands for a missing field while reading, so that an empty text stays one; no file holds it.
NO_TEXT = "\x00"
# Instants are written with microseconds and an offset so they read back unchanged.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV hand-off, replacing whatever is at ``path``.

    Every part file starts with one header line and has no index column.
    """
    (df.write.mode("overwrite").option("header", True).options(**CSV_TEXT)
     .option("timestampFormat", TIMESTAMP_FORMAT).option("dateFormat", DATE_FORMAT)
     .csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` by header name, with declared types."""
    text = read_csv_by_header(spark, path, schema.fieldNames())
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.to_timestamp(c, TIMESTAMP_FORMAT).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.to_date(c, DATE_FORMAT).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(c.try_cast("double").alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return text.select(*cols)


def file_layouts(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files under ``path`` by their header line and whether a field spans lines; none if it is missing."""
    try:
        lines = spark.read.option("recursiveFileLookup", True).text(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return {}
        raise
    # Ids rise with the lines of a block, and the header opens the first block.
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.select(F.col("_metadata.file_path").alias("file"), "value", place.alias("place"), quotes.alias("quotes"))
    found = files.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.bool_or(F.col("quotes") % 2 == 1).alias("spans"))
    layouts: dict[tuple[str, bool], list[str]] = {}
    for r in found.groupBy("header", "spans").agg(F.collect_list("file").alias("files")).collect():
        layouts[r.header, r.spans] = r.files
    return layouts


#: Where a row stands: its file's name, the block of the file, and its turn in the block.
PLACE = "file string, block long, line long"


def read_csv_by_header(spark: SparkSession, path: str, names: list[str], presence: bool = False,
                       places: bool = False) -> DataFrame:
    """Text of the wanted columns of every headered CSV file under ``path``.

    A wanted name absent from a file's header gives NULL; with ``presence`` a
    boolean ``_has_<name>`` column says whether the row's file names it. Nothing
    between two commas is NULL, and quotes around nothing an empty text. A
    missing path gives no rows. ``places`` adds ``_place``, by which rows sort as
    they stand in the files.
    """
    flags = [f"_has_{n}" for n in names] if presence else []
    rows = spark.createDataFrame([], T.StructType([*[T.StructField(n, T.StringType()) for n in names],
                                                   *[T.StructField(n, T.BooleanType()) for n in flags],
                                                   *([T.StructField("_place", T.StructType.fromDDL(PLACE))] if places else [])]))
    for (header, spans), files in sorted(file_layouts(spark, path).items()):
        columns = next(csv.reader([header.removeprefix("\ufeff")]))
        place = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("line"))
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(columns))])
        # The header line is skipped by its place, so a row that looks like it is kept.
        part = (spark.read.schema(schema).option("header", True).options(**CSV_TEXT, nullValue=NO_TEXT)
                .option("multiLine", spans).csv(files))
        wanted = [F.col(f"c{columns.index(n)}") if n in columns else F.lit(None).cast("string") for n in names]
        rows = rows.unionByName(part.select(*[c.alias(n) for c, n in zip(wanted, names)],
                                            *[F.lit(f[5:] in columns).alias(f) for f in flags],
                                            *([place.alias("_place")] if places else [])))
    return rows


def with_positions(rows: DataFrame) -> DataFrame:
    """``position`` instead of ``_place``: each row's number across all files in order of their names, from 1.

    Rows are counted in each block of a file, and a block starts after all before
    it, so no task sees more than one block and one number for each of them.
    """
    block = [F.col("_place.file").alias("_file"), F.col("_place.block").alias("_block")]
    sizes = rows.groupBy(*block).agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_file", "_block", (F.sum("_rows").over(Window.orderBy("_file", "_block")) - F.col("_rows")).alias("_before"))
    turn = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_place.line"))
    return (rows.select("*", *block).withColumn("_turn", turn).join(before, ["_file", "_block"])
            .withColumn("position", F.col("_before") + F.col("_turn")).drop("_file", "_block", "_place", "_turn", "_before"))


RATE_HANDOFF = T.StructType([
    T.StructField("period_date", T.DateType()),
    T.StructField("unemployment_rate", T.DoubleType()),
])


def read_rate_handoff(spark: SparkSession, path: str) -> DataFrame:
    """Rate hand-off by header: ``unemployment_rate``, else its alias ``value``.

    The rate counts only as plain decimal text; rows without one are dropped.
    A missing path gives no rows and no error.
    """
    text = read_csv_by_header(spark, path, ["period_date", "unemployment_rate", "value"], presence=True)
    # A file whose header names unemployment_rate uses it even when value is also there.
    rate_text = F.when(F.col("_has_unemployment_rate"), F.col("unemployment_rate")).otherwise(F.col("value"))
    return (text.select(F.to_date("period_date", DATE_FORMAT).alias("period_date"),
                        plain_number(rate_text).alias("unemployment_rate"))
            .where(F.col("unemployment_rate").isNotNull()))
