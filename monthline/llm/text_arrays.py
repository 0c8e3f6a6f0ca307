"""Whole text columns as NumPy byte arrays, with vectorised word bounds and hashes.

The operators here work on UTF-8 bytes: Arrow already stores a text column as
one byte buffer with offsets, so a batch needs no Python string per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 19


class TextSlice(NamedTuple):
    """Consecutive rows of a batch: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text array into slices of about ``max_bytes``; a row is never cut, null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
        first = end


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def runs(part: TextSlice, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes where ``wanted`` is true; no run crosses rows."""
    begins, stops = wanted.copy(), wanted.copy()
    begins[1:] &= ~wanted[:-1]
    stops[:-1] &= ~wanted[1:]
    full = part.offsets[:-1][np.diff(part.offsets) > 0]
    begins[full] = wanted[full]
    last = np.concatenate([full[1:], part.offsets[-1:]]) - 1 if len(full) else full
    stops[last] = wanted[last]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def rows_of(part: TextSlice, positions: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(part.offsets, positions, "right") - 1


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)


#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes at any place.

    Polynomial in an odd base modulo 2**64 over random byte values, from one
    running sum: the inverse of the base shifts each segment to the origin.
    """
    bits = max(SLICE_BYTES.bit_length(), len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(seed)[data] * _powers(BASE, bits)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), bits)[starts] + (ends - starts).astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that any bits can serve as a bucket."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def text_key() -> Column:
    """With ``doc_id``, tells rows of ``documents`` apart; rows equal in both are copies treated alike."""
    return F.xxhash64(F.col("text"))


def with_results(docs: DataFrame, compute: Callable[[pa.RecordBatch], list], fields: list[StructField],
                 keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns of ``docs`` followed by the columns that ``compute`` makes of each batch.

    ``compute`` sees every column of ``docs``. A kept column named like a result gives way to it.
    """
    made = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in made]
    schema = StructType([docs.schema[c] for c in keep] + fields)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch[c] for c in keep] + [pa.array(x) for x in compute(batch)],
                                                 schema.names)

    return docs.mapInArrow(work, schema)


def keep_where(docs: DataFrame, wanted: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for which ``wanted`` gives true, with all their columns."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(wanted(batch), pa.bool_()))

    return docs.mapInArrow(work, docs.schema)
