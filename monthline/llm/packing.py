"""Packing of tokenised documents into sequences of one length, with little padding.

Documents are cut at every multiple of the sequence length. Only the histogram
of piece lengths reaches the driver, which packs it: lengths are placed longest
first, each into the shortest packs that still have room, many equal packs at
a time. The resulting patterns are joined back to the pieces by their rank
within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from monthline.llm.storage import stored
from monthline.llm.text_arrays import text_slices, with_results
from monthline.llm.tokenization import tokenizer

Pattern = tuple[int, ...]


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Patterns of piece lengths (each at most ``size`` in sum) and how many sequences follow each.

    The work depends on the number of lengths, not on the number of pieces.
    """
    by_room: dict[int, Counter[Pattern]] = defaultdict(Counter)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                # No pack has room: new ones, filled with as many pieces of this length as fit.
                each = min(left, size // length)
                by_room[size - each * length][(length,) * each] += left // each
                left %= each
                continue
            pattern = min(by_room[room])
            available = by_room[room].pop(pattern)
            each = min(left, room // length)
            used = min(available, left // each)
            by_room[room - each * length][(*pattern, *(length,) * each)] += used
            if available > used:
                by_room[room][pattern] += available - used
            left -= used * each
    return sorted((pattern, n) for packs in by_room.values() for pattern, n in packs.items())


def pattern_slots(patterns: list[tuple[Pattern, int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in each pattern: length, ranks taken (first and end), first sequence and offset."""
    slots, taken, sequence = [], Counter(), 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + n, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return slots


def token_pieces(docs: DataFrame, definition: str, size: int, end_id: int) -> DataFrame:
    """Every document's ids and a closing ``end_id``, cut at the multiples of ``size``: one row for each piece.

    Null and empty texts give one piece with the closing id alone.
    """
    names = ["start", "length", "ids_crc32", "doc_tokens"]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder, pieces = tokenizer(definition), []
        for part in text_slices(batch["text"]):
            ids, offsets = encoder.encode_rows(part)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = (offsets + np.arange(len(offsets))).tolist()
            pieces += [[dict(zip(names, (a - begin, min(size, end - a), zlib.crc32(ids[a:min(a + size, end)]), end - begin)))
                        for a in range(begin, end, size)] for begin, end in zip(offsets[:-1], offsets[1:])]
        return [pa.array(pieces, pa.list_(pa.struct([(n, pa.int64()) for n in names])))]

    field = StructField("pieces", ArrayType(StructType([StructField(n, LongType()) for n in names])))
    return with_results(docs.select("doc_id", "text"), compute, [field], ("doc_id",)).selectExpr("doc_id", "inline(pieces)")


def pack_documents(docs: DataFrame, definition: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Where every piece of every document lies: ``sequence_id`` and ``offset`` beside the columns of ``token_pieces``.

    ``definition`` is the content of a ``tokenizers`` JSON file. Pieces of one
    length are ranked by document; many of one length are ranked in parts.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, definition, size, end_id), "token-pieces")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = stored(counts.select("length", "part", "n", before.alias("before")), "piece-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(pattern_slots(pack_histogram(histogram, size)),
                                  "length long, first_rank long, end_rank long, first_sequence long, offset long")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = pieces.withColumn("within", within).join(counts.drop("n"), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within"))
    # The slots follow from the histogram of at most ``size`` lengths, so they are few at any scale.
    return ranked.join(F.broadcast(slots), "length").where("rank >= first_rank and rank < end_rank").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
