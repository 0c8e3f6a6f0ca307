"""The operators applied to the tables in one folder, each over all rows and whole texts."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthline.llm import (contamination, divergence, language, lines, merge_tokens, packing, piecewise, quality, repeats,
                           simhash, toxicity)
from monthline.llm.storage import stored
from monthline.llm.text_arrays import with_results


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k") -> str:
    """A tokenizer in ``folder``, by default the byte-level BPE in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8") as file:
        return file.read()


def fold(parts: int) -> Column:
    """A fixed part of the documents by id, so that scores can be judged on rows not learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    model = language.fit(docs.where("not held_out"))
    return language.identify_languages(docs, model, ("doc_id", "held_out"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's line count, how many lines it loses to earlier documents, and a digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    text = F.coalesce("doc.text", F.lit(""))
    return lines.drop_repeated_lines(docs).select(
        "doc.doc_id", F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"), "n_dropped",
        F.sha2(F.coalesce("kept", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id that near-duplicate steps of two bits lead to."""
    prints = stored(simhash.fingerprints(documents(spark, tables_dir).select("doc_id", "text")), "document-fingerprints")
    return simhash.near_duplicate_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and a digest of the items they come from."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.benchmark_matches(documents(spark, tables_dir), benchmark)
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["n_words"]).alias("b"))))
    # Spans in order: each adds what lies past the furthest end so far.
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda sum, s: F.struct(
        (sum["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], sum["end"]))).alias("n"),
        F.greatest(sum["end"], s["b"]).alias("end")), lambda sum: sum["n"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"), "matches")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_definition())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, learned from two thirds of the labels."""
    held_out, labels = fold(3) == 1, spark.read.parquet(f"{tables_dir}/labels.parquet")
    docs = documents(spark, tables_dir).select("doc_id", "text", "n_chars", held_out.alias("held_out"))
    model = quality.fit(docs, labels.where(~held_out), ("n_chars",))
    return quality.score_quality(docs, model, ("doc_id", "held_out")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    held_out, labels = fold(5) == 0, spark.read.parquet(f"{tables_dir}/labels.parquet")
    docs = documents(spark, tables_dir).select("doc_id", "text", held_out.alias("held_out"))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model, ("doc_id", "held_out")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def piecewise_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How like each document's fingerprint is to that of the same text half replaced, and to the next document's."""
    found = piecewise.compare_neighbours(documents(spark, tables_dir))
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        piecewise.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        piecewise.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that recur anywhere go, and a digest of the rest."""
    return repeats.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source lie from those of the others, and which it overuses."""
    return divergence.source_divergence(documents(spark, tables_dir)).select("lang", "source", "part", "item", "value", "rank")


def word_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word-piece tokens, with digests of the ids and of the text they stand for."""
    definition = tokenizer_definition(name="word_bpe_49k")

    def round_trip(batch: pa.RecordBatch) -> list:
        found = []
        # Both ways in one task, some rows at a time: only lengths and digests leave it.
        for first in range(0, batch.num_rows, 256):
            ids = merge_tokens.encode_texts(batch["text"].slice(first, 256), definition)
            data, bounds = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
            found += [(b - a, hashlib.sha256(data[a:b]).hexdigest(), hashlib.sha256(text.as_py().encode()).hexdigest())
                      for a, b, text in zip(bounds, bounds[1:], merge_tokens.decode_ids(ids, definition))]
        return [*zip(*found)]

    fields = [T.StructField("n_tokens", T.LongType()), *[T.StructField(c, T.StringType()) for c in ("ids_sha256", "decoded_sha256")]]
    return with_results(documents(spark, tables_dir).select("doc_id", "text"), round_trip, fields, ("doc_id",))
