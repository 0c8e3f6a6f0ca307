"""Wide price panels from a downloader to long rows of closes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.functions.columns import usable


def wide_to_long(panel: DataFrame, ids: list[str], field: str = "Close", ticker: str | None = None,
                 header: str | None = None) -> DataFrame:
    """One row per id values and ticker with a usable cell of ``field``.

    ``field`` is a struct column holding one field per ticker; only it is
    used, so the other price fields never turn into tickers. A panel of one
    ticker may have ``field`` as a flat numeric column; then ``ticker`` names
    it. Panels of different tickers may share a table whose fields are only
    places: then ``header`` names the array column that says which tickers a
    row's fields hold, in order. Empty (NULL or NaN) cells are dropped, and a panel row landed twice
    gives one row.
    """
    dtype = panel.schema[field].dataType
    if isinstance(dtype, T.StructType):
        # Fields are renamed by position: a ticker may hold a dot or differ from another only by case.
        places = T.StructType([T.StructField(f"c{i}", T.DoubleType()) for i in range(len(dtype))])
        named = [] if header is None else [F.col(header).alias("header")]
        cells = panel.select(*ids, *named, F.col(f"`{field}`").cast(places).alias("cells"))
        names = [F.lit(f.name) if header is None else F.get("header", F.lit(i)) for i, f in enumerate(dtype.fields)]
        long = cells.select(*ids, F.inline(F.array(*[
            F.struct(name.alias("ticker"), F.col(f"cells.c{i}").alias("close")) for i, name in enumerate(names)])))
    else:
        if ticker is None:
            raise ValueError("a flat panel needs the ticker it holds")
        long = panel.select(*ids, F.lit(ticker).alias("ticker"), F.col(field).cast("double").alias("close"))
    return long.where(usable("close")).dropDuplicates([*ids, "ticker"])
