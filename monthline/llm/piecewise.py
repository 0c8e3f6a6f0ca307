"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of seven bytes ends a chunk wherever its low bits are zero, so
chunks follow the content and an edit changes only those around it. Each chunk
gives one letter. The number of bits (the level) fits the length of the text;
a fingerprint holds the letters at that level and all higher ones that leave
enough to compare, so texts of any two lengths meet at a level, by edit
distance. As each level has about half the letters of the one below, all
together have about twice those of the first.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.llm.storage import stored
from monthline.llm.text_arrays import mix

WINDOW = 7
LONGEST = 64
LETTERS = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)
#: Letters in a row that two fingerprints must share to count as alike at all.
COMMON = 4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: bytes) -> str:
    """``level:letters:letters of the next level:...``; the level is the lowest with at most 64 chunks.

    The first two levels are always there, others while they have ``COMMON`` letters.
    """
    if not text:
        return "0::"
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    rolled = data + np.uint64(1)
    for k in range(1, WINDOW):
        rolled[k:] += (data[:-k] + np.uint64(1)) * np.uint64(pow(int(MULTIPLIER), k, 1 << 64))
    rolled = mix(rolled)
    level = max(0, len(data).bit_length() - 7)
    while np.count_nonzero(rolled & np.uint64((1 << level) - 1) == 0) >= LONGEST:
        level += 1
    while level and np.count_nonzero(rolled & np.uint64((1 << level - 1) - 1) == 0) < LONGEST:
        level -= 1
    return ":".join([str(level), *letters(rolled, level)])


def letters(rolled: np.ndarray, level: int) -> list[str]:
    """By level from ``level`` up, one letter for each chunk, from all the rolling hashes in it.

    The rest after the last trigger is a chunk.
    """
    ends = np.flatnonzero(rolled[:-1] & np.uint64((1 << level) - 1) == 0)
    triggers = rolled[ends]
    sums = np.add.reduceat(rolled * MULTIPLIER ^ rolled >> np.uint64(32), np.concatenate([[0], ends + 1]))
    found = []
    while len(found) < 2 or len(sums) >= COMMON:
        found.append(LETTERS[(mix(sums) >> np.uint64(58)).astype(np.int64)].tobytes().decode())
        # Chunks of the next level are whole chunks of this one put together.
        level += 1
        ends = np.flatnonzero(triggers & np.uint64((1 << level) - 1) == 0)
        triggers, sums = triggers[ends], np.add.reduceat(sums, np.concatenate([[0], ends + 1]))
    return found


def likeness(left: Column, right: Column) -> Column:
    """How much of two fingerprints agrees (0 to 1): one less their edit distance by length, at the lowest level both hold.

    No such level, or no four letters in a row in common, gives 0.
    """
    part = lambda x, k: F.split_part(x, F.lit(":"), k if isinstance(k, Column) else F.lit(k))

    def compare(a: Column, b: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(a) - COMMON + 1))
        shared = F.exists(starts, lambda i: F.contains(b, F.substr(a, i, F.lit(COMMON))))
        return F.when(shared, 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).otherwise(0.0)

    step = part(left, 1).cast("int") - part(right, 1).cast("int")
    lowest = compare(part(left, F.greatest(2 - step, F.lit(2))), part(right, F.greatest(2 + step, F.lit(2))))
    return (F.when(left == right, 1.0).when((left == "0::") | (right == "0::"), 0.0)
            .when(step == 0, F.greatest(lowest, compare(part(left, 3), part(right, 3)))).otherwise(lowest))


def spliced(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "next_fingerprint string")


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Each document beside its successor by descending ``doc_id`` (the first follows the last; no id comes last).

    Returns the columns of ``COMPARED``: its fingerprint, that of the text
    spliced with its successor, and the successor's. Null texts count as
    empty; rows that share an id follow each other by a hash of their text.
    """
    schema = f"{COMPARED}, head string, tail string, part int"

    def row(doc_id: int | None, text: str, own: str, following: str, other: str) -> dict:
        edited = spliced(text, following).encode()
        return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited).hexdigest(),
                "fingerprint": own, "edited_fingerprint": fingerprint(edited), "next_fingerprint": other}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in target]
        previous, head, part = None, None, None
        for batch in batches:
            done = []
            for doc_id, text, part in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part"))):
                own = fingerprint(text.encode())
                if previous:
                    done.append(row(*previous, text, own))
                else:
                    head = text
                previous = doc_id, text, own
            yield pa.RecordBatch.from_pylist(done, target)
        if previous:
            # The last document waits for the first one of the next partition.
            last = {"doc_id": previous[0], "head": head, "tail": previous[1], "part": part}
            yield pa.RecordBatch.from_pylist([{n: last.get(n) for n in names}], target)

    kinds = {"long": pa.int64(), "string": pa.string(), "int": pa.int32()}
    target = pa.schema([(n, kinds[k]) for n, k in map(str.split, schema.split(", "))])
    # Sampled keys reach the driver, so they hold a hash of the text instead of the text.
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text").asc()]
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order, "text").withColumn("part", F.spark_partition_id())
    found = stored(ordered.mapInArrow(work, schema), "neighbours")
    # One row for each partition: its last document meets the first of the next, and the very last the very first.
    ends, around = found.where("part is not null"), Window.orderBy("part")
    first = F.first("head").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    joints = ends.select("doc_id", F.col("tail").alias("text"), F.coalesce(F.lead("head").over(around), first).alias("following"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [row(i, text, fingerprint(text.encode()), other, fingerprint(other.encode()))
                    for i, text, other in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_pylist(done, pa.schema([f for f in target if f.name not in ("head", "tail", "part")]))

    return found.where("part is null").drop("head", "tail", "part").unionByName(joints.mapInArrow(close, COMPARED))
