"""Benchmark passages in training documents, found with suffix arrays.

Each batch of documents is a shard with a suffix array over its words: the
positions where a test suffix could begin, in the order of the words that
follow. Every suffix of the benchmark is looked up by binary search. Matches
that continue each other merge into the longest verbatim ones. Documents never
move: the benchmark goes to them, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from monthline.llm.storage import stored
from monthline.llm.text_arrays import LOWER, byte_class, keep_where, runs, segment_hashes, text_slices, with_results

#: Digits, letters (lower-cased before) and every byte beyond ASCII.
WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Benchmark characters sent to the executors at once; a larger benchmark takes several rounds.
BLOCK_CHARS = 1 << 24
#: Size of the table that tells which word pairs can begin a test suffix.
PAIR_BITS = 20

MATCH = StructType([StructField("item_id", StringType()), StructField("start", IntegerType()),
                    StructField("n_words", IntegerType())])


class Suffixes(NamedTuple):
    """The benchmark's suffixes of one window length, cut to that length."""

    windows: np.ndarray
    item: np.ndarray
    place: np.ndarray
    pairs: np.ndarray


class TestItems(NamedTuple):
    item_ids: list[str]
    by_length: list[Suffixes]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each row's words begin (with the end)."""
    hashes, counts = [], []
    for part in text_slices(texts):
        data = LOWER[part.data]
        starts, ends = runs(part, WORD[data])
        hashes.append(segment_hashes(data, starts, ends))
        counts.append(np.diff(np.searchsorted(starts, part.offsets)))
    return np.concatenate(hashes), np.concatenate([[0], *counts]).cumsum()


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint64(3) + second) >> np.uint64(64 - PAIR_BITS)


def test_items(item_ids: list[str], texts: list[str | None], window: int) -> TestItems:
    """Every run of ``window`` words of each item; an item with fewer words is one run."""
    words, offsets = word_hashes(pa.array(texts, pa.string()))
    by_length = []
    for length in range(1, window + 1):
        places, items = [], []
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b - a == length or (length == window and b - a > window):
                places.append(np.arange(a, b - length + 1))
                items.append(np.full(b - a - length + 1, k))
        if places:
            place = np.concatenate(places)
            windows = words[place[:, None] + np.arange(length)]
            pairs = np.zeros(1 << PAIR_BITS, bool)
            pairs[pair_slots(windows[:, 0], windows[:, min(1, length - 1)])] = True
            by_length.append(Suffixes(windows, np.concatenate(items), place, pairs))
    return TestItems(item_ids, by_length)


def bound(column: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of each wanted value in its own sorted stretch of ``column``."""
    while (inside := low < high).any():
        middle = (low + high) // 2
        found = column[np.minimum(middle, len(column) - 1)]
        right = inside & (found <= wanted if after else found < wanted)
        low = np.where(right, middle + 1, low)
        high = np.where(inside & ~right, middle, high)
    return low


def look_up(words: np.ndarray, ends: np.ndarray, tests: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` where test suffixes occur, and which. ``ends``: where the row of a word ends."""
    length = tests.windows.shape[1]
    following = words if length == 1 else np.append(words[1:], words[-1:])
    array = np.flatnonzero(tests.pairs[pair_slots(words, following)] & (np.arange(len(words)) + length <= ends))
    array = array[np.lexsort([words[array + k] for k in reversed(range(length))])]
    suffix = np.arange(len(tests.windows))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(array))
    for k in range(length):
        column, wanted = words[array + k], tests.windows[suffix, k]
        low, high = bound(column, wanted, low, high, False), bound(column, wanted, low, high, True)
        suffix, low, high = (x[low < high] for x in (suffix, low, high))
    size = high - low
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return array[np.repeat(low, size) + within], np.repeat(suffix, size)


def longest_matches(texts: pa.Array, tests: TestItems) -> tuple[np.ndarray, dict[int, list[tuple[str, int, int]]]]:
    """Word counts of all rows, and by row its longest verbatim matches: item, first word, words."""
    words, offsets = word_hashes(texts)
    counts, found = np.diff(offsets), {}
    if not len(words):
        return counts, found
    row_of = np.repeat(np.arange(len(counts)), counts)
    for suffixes in tests.by_length:
        at, which = look_up(words, offsets[row_of + 1], suffixes)
        # Windows that follow each other in the document and in the item are parts of one match.
        item, shift = suffixes.item[which], at - suffixes.place[which]
        order = np.lexsort([at, shift, item, row_of[at]])
        at, item, shift = at[order], item[order], shift[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(row_of[at]) != 0)
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(at))) + suffixes.windows.shape[1] - 1
        for a, i, n in zip(at[first].tolist(), item[first].tolist(), size.tolist()):
            row = int(row_of[a])
            found.setdefault(row, []).append((tests.item_ids[i], a - int(offsets[row]), n))
    return counts, found


def item_blocks(benchmark: DataFrame, window: int) -> Iterator[TestItems]:
    """The benchmark (``item_id``, ``text``) in blocks of bounded size, one at least; a missing id counts as empty."""
    rows, chars, sent = [], 0, 0
    for r in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        rows.append(r)
        chars += len(r[1] or "")
        if chars >= BLOCK_CHARS:
            yield test_items(*map(list, zip(*rows)), window)
            rows, chars, sent = [], 0, sent + 1
    if rows:
        yield test_items(*map(list, zip(*rows)), window)
    elif not sent:
        yield TestItems([], [])


def in_rounds(docs: DataFrame, benchmark: DataFrame, window: int, step: Callable[[DataFrame, Broadcast], DataFrame]) -> DataFrame:
    """``docs`` after ``step`` with each block of the benchmark.

    A result is written before the next block is sent, so no task ever holds two.
    """
    tests = None
    for block in item_blocks(benchmark, window):
        if tests is not None:
            docs = stored(docs, "benchmark-round")
            tests.destroy()
        tests = docs.sparkSession.sparkContext.broadcast(block)
        docs = step(docs, tests)
    return docs


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``n_words`` and ``matches`` of every document.

    ``matches`` lists verbatim passages of at least ``window`` words (or whole
    shorter items) shared with a benchmark item. Null and empty texts have no
    words; an empty benchmark gives empty lists.
    """
    fields = [StructField("n_words", IntegerType()), StructField("matches", ArrayType(MATCH))]
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())]))
    found = docs.select(*{*keep, "text"}).withColumn("matches", F.array().cast(fields[1].dataType))

    def add_matches(found: DataFrame, tests: Broadcast) -> DataFrame:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            counts, new = longest_matches(batch["text"], tests.value)
            names = MATCH.names
            lists = [old + [dict(zip(names, m)) for m in new.get(i, ())] for i, old in enumerate(batch["matches"].to_pylist())]
            return [counts.astype(np.int32), pa.array(lists, kind)]

        return with_results(found, compute, fields, tuple(dict.fromkeys((*keep, "text"))))

    return in_rounds(found, benchmark, window, add_matches).select(*keep, "n_words", "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no passage with the benchmark, unchanged."""
    def drop(docs: DataFrame, tests: Broadcast) -> DataFrame:
        def clean(batch: pa.RecordBatch) -> np.ndarray:
            wanted = np.ones(batch.num_rows, bool)
            wanted[list(longest_matches(batch["text"], tests.value)[1])] = False
            return wanted

        return keep_where(docs, clean)

    return in_rounds(docs, benchmark, window, drop)
