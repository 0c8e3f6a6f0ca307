"""Removal of lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by hash, document and position, so
that each task streams whole stretches of equal lines and passes on only those
after the first document. A hash held by a large part of the corpus spreads
over several partitions; where a stretch crosses a border, the first documents
on both sides are compared afterwards. What returns to a document is a
compressed bitmap of the lines it keeps, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from monthline.llm.storage import stored
from monthline.llm.text_arrays import LOWER, TextSlice, byte_class, segment_hashes, text_key, text_slices

#: Bytes stripped at both ends of a line.
BLANK = byte_class((0x09, 0x0D), (0x20, 0x20))
#: The id that rows without one share: they count as one document, after all others.
NO_ID = (1 << 63) - 1

HASHED = "high long, low long, doc_id long, text_key long, line int"
#: ``open`` rows wait for a comparison across partitions; ``last`` rows only take part in it.
STREAMED = f"{HASHED}, kind string"


def line_keys(part: TextSlice, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, line number and two hashes of every line whose key has ``min_chars`` code points."""
    data = LOWER[part.data]
    # A line ends at each newline and at the end of each row.
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(part.offsets, breaks, "right") - 1
    ends = np.concatenate([breaks, part.offsets[1:]])
    order = np.argsort(ends + np.concatenate([row, np.arange(part.rows)]), kind="stable")
    rows = np.concatenate([row, np.arange(part.rows)])[order]
    ends = ends[order]
    first = np.concatenate([[True], rows[1:] != rows[:-1]])
    starts = np.where(first, part.offsets[rows], np.concatenate([[0], ends[:-1] + 1]))
    line = np.arange(len(rows)) - np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))
    # Strip: the first and the last byte of each line that isn't blank.
    solid = np.flatnonzero(~BLANK[data])
    begin, stop = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = np.flatnonzero(stop > begin)
    starts, ends = solid[begin[full]], solid[stop[full] - 1] + 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[ends] - points[starts] >= min_chars
    full, starts, ends = full[long], starts[long], ends[long]
    return rows[full], line[full], segment_hashes(data, starts, ends, 1), segment_hashes(data, starts, ends, 2)


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line that is long enough to be compared."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text_key"].to_numpy()
            for part in text_slices(batch["text"]):
                row, line, high, low = line_keys(part, min_chars)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(ids[part.first + row]),
                     pa.array(keys[part.first + row]), pa.array(line.astype(np.int32))],
                    ["high", "low", "doc_id", "text_key", "line"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text",
                       text_key().alias("text_key")).mapInArrow(work, HASHED)


def stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines after the first document of their stretch, from rows sorted by hash, document and position.

    The first stretch may have begun in another partition, and the last may go
    on in one: they add the rows that settle it.
    """
    names = ["high", "low", "doc_id", "text_key", "line", "kind"]

    def rows(columns: list[np.ndarray], kind: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([kind] * len(columns[0]), pa.string())], names)

    key, first_doc, begun = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.columns]
        high, low, doc = columns[:3]
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = key != (high[0], low[0])
        stretch = np.cumsum(new)
        firsts = np.concatenate([[first_doc], doc[new]])[stretch]
        repeat, opening = doc != firsts, begun + stretch == 1
        yield rows([c[repeat] for c in columns], "repeat")
        yield rows([c[~repeat & opening] for c in columns], "open")
        key, first_doc, begun = (high[-1], low[-1]), firsts[-1], begun + int(stretch[-1])
    if key is not None:
        last = [np.array([x], np.int64) for x in (*key, first_doc, 0)]
        yield rows([*last, np.zeros(1, np.int32)], "last")


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id``, ``text_key`` and ``line`` of every line that a document with a smaller id holds too."""
    keys = ["high", "low", "doc_id", "text_key", "line"]
    ordered = hash_lines(docs, min_chars).repartitionByRange(*keys).sortWithinPartitions(*keys)
    streamed = stored(ordered.mapInArrow(stream_repeats, STREAMED), "repeated-lines")
    # At most one stretch for each border between partitions.
    border = streamed.where("kind != 'repeat'")
    first = border.groupBy("high", "low").agg(F.min("doc_id").alias("first_doc"))
    late = border.where("kind = 'open'").join(first, ["high", "low"]).where("doc_id > first_doc")
    return streamed.where("kind = 'repeat'").select(*keys[2:]).unionByName(late.select(*keys[2:]))


@F.pandas_udf(BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bits, one for each line as far as the last one dropped: 1 where it stays."""

    def bitmap(lines: np.ndarray) -> bytes:
        keep = np.ones(-(-(max(lines) + 1) // 8) * 8, np.uint8)
        keep[lines] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(bitmap)


@F.pandas_udf(StringType())
def kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    """The lines whose bit is set, and those past the end of the bitmap, joined again."""

    def cut(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return None
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:len(lines)]
        return "\n".join([lines[i] for i in np.flatnonzero(keep)] + lines[len(keep):])

    return pd.Series([cut(t, b) for t, b in zip(texts, bitmaps)], dtype=object)


def line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_dropped`` and ``keep`` (a bitmap) of each document that loses lines."""
    return (repeated_lines(docs, min_chars).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
            .select("doc_id", "text_key", F.size("lines").alias("n_dropped"), keep_bitmap("lines").alias("keep")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds too.

    Lines are compared without blanks at both ends and without the case of
    A-Z; those under ``min_chars`` code points always stay. A line that recurs
    within its first document stays there. Returns ``doc`` (the row of ``docs``
    as a struct), ``kept`` (its text; null stays null) and ``n_dropped``.
    Documents that share an id count as one, as do all without an id, which
    come last.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text_key().alias("text_key"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"))
    joined = rows.join(line_bitmaps(docs, min_chars), ["doc_id", "text_key"], "left")
    text, keep = F.col("doc.text"), F.col("keep")
    return joined.select("doc", F.when(keep.isNull(), text)
                         .otherwise(kept_lines(F.when(keep.isNotNull(), text), keep)).alias("kept"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
