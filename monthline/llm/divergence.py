"""How far the word frequencies of each source lie from those of its language and of the other sources.

Python tasks count words: one translate table lowers A-Z and blanks everything
else in ASCII, and a counter for each document gives its distinct words. A task
adds these up before anything is shuffled. Shares of words are then compared in
blocks of a language's words, each block with all of its sources, so a pair of
sources costs one number for each block and not one for each word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.llm.storage import stored

#: Lowers A-Z; every other ASCII byte but a-z separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Distinct words that a task adds up before it hands them on.
HELD_WORDS = 1 << 19
#: Words of a language that are compared in one block.
BLOCK_WORDS = 1024
COUNTS = "lang string, source string, term string, n long, docs long"
DISTANCES = "lang string, source string, part string, item string, value long"


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, source and word of a task: its occurrences and its documents.

    A row without a word stands for the documents themselves, so that sources without words are kept.
    """
    held, size = defaultdict(lambda: defaultdict(lambda: [0, 0])), 0

    def rows() -> pa.RecordBatch:
        flat = [(lang, source, word, *n) for (lang, source), words in held.items() for word, n in words.items()]
        lang, source, word, n, docs = zip(*flat)
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(source), pa.array(word, pa.binary()).cast(pa.string()),
                                           pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            words = held[lang, source]
            size -= len(words)
            words[None][1] += 1
            for word, n in Counter(text.as_py().translate(WORD_BYTES).split()).items():
                sums = words[word]
                sums[0] += n
                sums[1] += 1
            size += len(words)
            if size >= HELD_WORDS:
                yield rows()
                held.clear()
                size = 0
    if held:
        yield rows()


def shares(n: np.ndarray, total: np.ndarray, words: int) -> np.ndarray:
    """Smoothed shares of words in parts of a billion, rounded down, plus one.

    Divides three digits at a time, so that counts of up to nine quadrillion give exact shares.
    """
    rest, whole = n + 2, total + 2 * words
    parts = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        parts = parts * 1000 + digits
    return parts + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over the sum, rounded down; shares of up to a billion parts leave room in 64 bits."""
    return (p - q) ** 2 // (p + q)


def block_distances(counts: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """What one block of words adds to the distance of each pair of sources, and its most overused words."""
    groups = groups.sort_by("source")
    lang, sources = groups["lang"][0].as_py(), groups["source"].to_pylist()
    words = np.array(sorted(set(counts["term"].to_pylist()), key=str.encode), object)
    place = {w: i for i, w in enumerate(words)}
    n = np.zeros((len(sources), len(words)), np.int64)
    row = {s: i for i, s in enumerate(sources)}
    n[[row[s] for s in counts["source"].to_pylist()], [place[w] for w in counts["term"].to_pylist()]] = counts["n"].to_numpy()
    totals, kept = groups["total"].to_numpy(), groups["words"][0].as_py()
    if not kept:
        p, q = np.zeros((len(sources), 0), np.int64), np.zeros(0, np.int64)
    else:
        p, q = shares(n, totals[:, None], kept), shares(n.sum(axis=0), totals.sum(), kept)
    out = []
    for i, source in enumerate(sources):
        from_others = distance(p[i], p).sum(axis=1).tolist()
        out += [(lang, source, "pair", other, value) for k, (other, value) in enumerate(zip(sources, from_others)) if k != i]
        over = np.flatnonzero((n[i] > 0) & (p[i] > q))
        value = distance(p[i, over], q[over])
        # The words are in order, and a stable sort keeps that order among equal values.
        best = np.argsort(-value, kind="stable")[:top]
        out += [(lang, source, "term", word, v) for word, v in zip(words[over[best]], value[best].tolist())]
    names = ["lang", "source", "part", "item", "value"]
    types = [pa.string()] * 4 + [pa.int64()]
    return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """For each ``lang`` and ``source``: its distance from every other source, and the words it overuses most.

    A word is a run of letters or of characters beyond ASCII, with A-Z lowered.
    Words count that stand in ``min_docs`` documents of a language or more. Each
    has a smoothed share p of a source's words, in parts of a billion. ``part``
    'pair' ranks the other sources by the sum of (p-q)^2/(p+q) over all words, q
    being theirs; ``part`` 'term' ranks the ``top`` words whose share lies furthest
    above their share in the whole language. Null texts and names are empty
    ones. A source without words still has its pairs; no documents give no rows.
    """
    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    alike = Window.partitionBy("lang", "term")
    # Dealt by word once: the sums and both windows need no other shuffle.
    counts = (plain.mapInArrow(word_counts, COUNTS).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .withColumn("in_docs", F.sum("docs").over(alike))
              .withColumn("is_first", F.col("term").isNotNull() & (F.row_number().over(alike.orderBy("source")) == 1))
              .where(F.col("term").isNull() | (F.col("in_docs") >= min_docs)))
    counts = stored(counts.select("lang", "source", "term", "n", "is_first"), "source-words")
    language = Window.partitionBy("lang")
    groups = stored(counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("is_first").alias("words"))
                    .withColumn("words", F.sum("words").over(language))
                    .withColumn("blocks", F.ceil((F.col("words") + 1) / BLOCK_WORDS).cast("int")), "source-sizes")
    sizes = groups.groupBy("lang").agg(F.first("blocks").alias("blocks"))
    words = (counts.where("term is not null").join(sizes, "lang")
             .select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "n"))
    present = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total", "words")
    found = (words.groupBy("lang", "block").cogroup(present.groupBy("lang", "block"))
             .applyInArrow(lambda left, right: block_distances(left, right, top), DISTANCES))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
