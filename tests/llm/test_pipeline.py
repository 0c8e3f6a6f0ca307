"""The whole pipeline and every table-wide query on a small folder of made-up documents."""

import hashlib
import tempfile
import zlib

import pytest

import corpus_pipeline
from monthline.llm import queries
from tests.llm.samples import passage

LEAKED = passage(900, 30)


def texts() -> dict[int, tuple]:
    """Documents by id with their language: copies, a shared line, a benchmark passage, one without letters."""
    table = {i: (passage(i, 150, lang), lang) for i, lang in enumerate(["en", "de"] * 30)}
    line = "This made-up line stands in two documents."
    table |= {100: (table[4][0], "en"), 101: (table[4][0], None), 102: (f"{passage(102, 120)}\n{LEAKED}", "en"),
              103: ("123 456 !!", "en"), 104: (f"{line}\n{passage(104, 120)}", "en"), 105: (f"{line}\n{passage(105, 120)}", "en"),
              106: (None, "en")}
    return table


def written(spark, *more_columns: str) -> str:
    """The tables in a new folder."""
    path, table = tempfile.mkdtemp(prefix="corpus-"), texts()
    documents = [(i, text, lang, f"made-up-{i % 3}") for i, (text, lang) in table.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").selectExpr("*", *more_columns).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", LEAKED), ("q2", passage(901, 30))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, i // 2 % 2) for i in table], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def folder(spark):
    return written(spark, "length(text) AS n_chars")


def test_stages_keep_what_they_should(spark):
    # The documents have no n_chars here.
    placed = {r.doc_id for r in corpus_pipeline.run(spark, written(spark)).collect()}
    # Gone: texts without letters and the one with the benchmark's passage. Copies
    # lose their only line to the first of them; one empty text stands for both.
    assert placed == set(texts()) - {101, 102, 103, 106}


def test_lines_follow_the_columns_there_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    kept = {r.doc_id: r.text for r in corpus_pipeline.new_lines(spark, docs, folder).collect()}
    assert kept[104] == texts()[104][0] and kept[105] == texts()[105][0].split("\n")[1]
    counted = corpus_pipeline.new_lines(spark, docs.selectExpr("*", "length(text) AS n_chars"), folder).collect()
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in counted)


def part(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.mark.parametrize("query, parts, held_out", [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0),
                                                    (queries.language_predictions, 4, 2)])
def test_scores_hold_out_their_part(spark, folder, query, parts, held_out):
    got = query(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts())
    assert all(r.held_out == (part(r.doc_id, parts) == held_out) and 0 <= r.score <= 1 for r in got)


def test_benchmark_words_are_counted_once(spark, folder):
    got = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert (got[102].n_words, got[102].n_hit, got[102].n_items, got[102].contaminated) == (150, 30, 1, True)
    assert got[102].items_sha256 == hashlib.sha256(b"q1").hexdigest()
    assert [i for i, r in got.items() if r.contaminated] == [102] and got[106].n_words == 0


def test_texts_edited_by_their_successor(spark, folder):
    order = sorted(texts(), reverse=True)
    got = {r.doc_id: r for r in queries.piecewise_fingerprints(spark, folder).collect()}
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other = texts()[doc_id][0] or "", texts()[following][0] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert got[doc_id].n_chars == len(text) and got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[4].fingerprint == got[100].fingerprint == got[101].fingerprint
    assert got[101].near_next == 1.0 and got[4].near_edited > got[4].near_next


def test_digests_of_lines_and_strings(spark, folder):
    lines = {r.doc_id: r for r in queries.repeated_line_removal(spark, folder).collect()}
    assert (lines[105].n_lines, lines[105].n_dropped) == (2, 1) and lines[104].n_dropped == 0
    assert lines[105].kept_sha256 == hashlib.sha256(texts()[105][0].split("\n")[1].encode()).hexdigest()
    strings = {r.doc_id: r for r in queries.repeated_string_removal(spark, folder).collect()}
    assert strings[100].n_removed == strings[100].n_bytes == strings[4].n_removed and strings[0].n_removed == 0
