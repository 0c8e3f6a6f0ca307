"""From raw documents to packed training sequences, one stored table after each stage.

Documents whose language can't be told go first, then lines that an earlier
document holds, all but one of each group of near-duplicates, and documents
that share passages with the benchmark. The last stage packs what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm import contamination, language, lines, packing, queries, simhash
from monthline.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return language.keep_identified(docs, language.fit(docs))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that one with a smaller id holds; ``n_chars``, if there, follows the text."""
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return lines.drop_repeated_lines(docs).select(
        *[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_definition())


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", clean_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
