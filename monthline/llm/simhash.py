"""Near-duplicates by SimHash: fingerprints that differ in few bits.

A fingerprint is embedded as the bit counts of its thirty-two two-bit segments.
The Manhattan distance of two embeddings never exceeds the number of differing
bits, so a range join on the grid of embeddings finds every fingerprint that
can have a partner. Those are then compared exactly, through the codes a bit
or two away that close fingerprints share. Every step makes a fixed number of
rows for each fingerprint, however many of them lie close together.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from monthline.llm.components import connected_components
from monthline.llm.storage import stored
from monthline.llm.text_arrays import LOWER, text_key, text_slices, with_results

SEGMENTS = 32
HASH_SEED = 42
#: Bits of a byte, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int) -> int:
    """Each bit is the majority over the hashes of all shingles, repeats included; 0 without a word."""
    found = text.split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``fingerprint`` (a long) of every text, over ``words`` lower-cased words at a time."""
    lower = LOWER.tobytes()

    def compute(batch: pa.RecordBatch) -> list[np.ndarray]:
        made = [fingerprint(bytes(part.data[a:b]).translate(lower), words) for part in text_slices(batch["text"])
                for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())]
        return [np.array(made, np.uint64).view(np.int64)]

    return with_results(docs, compute, [StructField("fingerprint", LongType())], keep)


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def embedding(code: Column) -> tuple[Column, Column]:
    """Bit counts of the two-bit segments as hexadecimal digits of two longs, sixteen each."""
    one = F.lit(0x1111111111111111)
    bit = [F.shiftrightunsigned(code, k).bitwiseAND(one) for k in range(4)]
    return bit[0] + bit[1], bit[2] + bit[3]


def grid_steps(radius: int) -> list[tuple[int, int]]:
    """What to add to an embedding to reach each point within a Manhattan distance (6 at most)."""
    steps = {(0, 0)}
    for _ in range(radius):
        steps |= {(a + sign * (k < 16) * (1 << 4 * (k % 16)), b + sign * (k >= 16) * (1 << 4 * (k % 16)))
                  for a, b in steps for k in range(SEGMENTS) for sign in (1, -1)}
    return sorted(steps)


def with_partner(codes: DataFrame, max_bits: int) -> DataFrame:
    """The codes whose embedding lies within ``max_bits`` of another code's.

    Two such points have a grid point halfway, so both reach the same cell.
    Cells are named by a hash: a clash only lets a code through to the exact step.
    """
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in grid_steps(-(-max_bits // 2))])
    placed = codes.select("code", *(c.alias(n) for c, n in zip(embedding(F.col("code")), ("first", "second"))))
    cells = placed.select("code", "first", "second", F.explode(steps).alias("step")).select(
        "code", F.xxhash64(F.col("first") + F.col("step.a"), F.col("second") + F.col("step.b")).alias("cell"))
    # Dealt by cell once, for the count and for the join.
    cells = cells.repartition("cell")
    shared = cells.groupBy("cell").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("least != most")
    return cells.join(shared, "cell", "left_semi").select("code").distinct()


def close_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join exactly the codes differing in at most ``max_bits`` bits into components.

    Codes at most ``max_bits`` apart share a code halfway; all that meet there
    are linked to one of them that is within the smaller half.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = lambda n: [signed(sum(1 << b for b in bits)) for bits in combinations(range(64), n)]
    flips = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(n <= near).alias("near")) for n in range(far + 1) for m in masks(n)])
    halfway = codes.select("code", F.explode(flips).alias("flip")).select(
        "code", F.col("code").bitwiseXOR(F.col("flip.mask")).alias("halfway"), "flip.near")
    centres = halfway.groupBy("halfway").agg(F.min(F.when(F.col("near"), F.col("code"))).alias("centre"),
                                             F.min("code").alias("least"), F.max("code").alias("most"))
    centres = centres.where("least != most and centre is not null").select("halfway", "centre")
    return halfway.join(centres, "halfway").where("code != centre").select(F.col("code").alias("a"), F.col("centre").alias("b"))


def near_duplicate_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``prints`` (with ``doc_id`` and ``fingerprint``) and two columns for its group.

    ``group`` is one fingerprint of the group and ``component_id`` the smallest
    ``doc_id`` in it (null if no row of the group has an id).
    """
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id"))
    codes = stored(codes, "fingerprints")
    close = stored(with_partner(codes.select("code"), max_bits), "close-fingerprints")
    roots = connected_components(close_links(close, max_bits))
    codes = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("group"))
    groups = codes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = codes.join(groups, "group").select(F.col("code").alias("fingerprint"), "group", "component_id")
    return prints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, unchanged: the one with the smallest id.

    A group without any id keeps one row. Copies that share id and text count
    as one document.
    """
    prints = fingerprints(docs.select("doc_id", "text", text_key().alias("text_key")), words, ("doc_id", "text_key"))
    grouped = near_duplicate_groups(stored(prints, "document-fingerprints"), max_bits)
    chosen = grouped.where("doc_id <=> component_id").groupBy("group").agg(
        F.first("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", text_key().alias("text_key"))
    found = rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["doc_id"]) & (rows["text_key"] == chosen["text_key"])).select(
        rows["doc_id"], rows["text_key"], chosen["group"], "doc")
    copy = F.row_number().over(Window.partitionBy(rows["doc_id"], rows["text_key"]).orderBy(F.lit(0)))
    return found.withColumn("copy", copy).where("copy = 1").select("doc.*")
