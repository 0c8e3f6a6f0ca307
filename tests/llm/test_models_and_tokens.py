"""Classifiers on held-out made-up texts; token counts and packing against the tokenizer itself."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from monthline.llm import edit_counts, language, packing, piecewise, quality, toxicity
from monthline.llm.queries import tokenizer_definition
from tests.llm.samples import SCHEMA, documents, passage, rows


@pytest.fixture(scope="module")
def encode():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_languages_are_told_apart(spark):
    labelled = spark.createDataFrame([(i, passage(i, 80, lang), lang) for i in range(40) for lang in ("en", "de")],
                                     "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(documents(spark).where("doc_id is not null"), language.fit(labelled)).collect()}
    assert {i: got[i].lang_pred for i in (0, 1, 2, 3, 16, 6, 8, 14, 15)} == {
        0: "und", 1: "und", 2: "und", 3: "und", 16: "und", 6: "en", 8: "en", 14: "de", 15: "de"}
    assert all(0 <= r.score <= 1 for r in got.values())
    untaught = language.identify_languages(documents(spark), language.fit(labelled.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_texts_without_ids_are_sampled_like_others(spark):
    # German texts never have an id, English ones half of the time; one text stands in many rows.
    table = [(i if lang == "en" and i % 2 else None, passage(i, 20, lang), lang) for i in range(600) for lang in ("en", "de")]
    labelled = spark.createDataFrame(table + [(None, passage(0, 20), "en")] * 3000, "doc_id long, text string, lang string")
    model = language.fit(labelled, sample_rows=16)
    assert model.languages == ["de", "en"]
    learned = 2 ** model.phrase_bits / len(passage(0, 20))
    assert (learned > 4).all() and (learned < 48).all()


def test_languages_are_learned_past_shared_headers(spark):
    # Every text opens with a long header in the other language.
    headers = {"en": passage(900, 200, "de"), "de": passage(900, 200, "en")}
    labelled = spark.createDataFrame([(headers[lang] + "\n" + passage(i, 1500, lang), lang) for i in range(30) for lang in headers],
                                     "text string, lang string")
    unseen = spark.createDataFrame([(passage(i, 80, lang), lang) for i in range(50, 60) for lang in headers], "text string, lang string")
    got = language.identify_languages(unseen, language.fit(labelled), ("lang",)).collect()
    assert len(got) == 20 and all(r.lang_pred == r.lang for r in got)


@pytest.mark.parametrize("module, label, marked", [(toxicity, "toxic", " you dreadful nuisance"), (quality, "quality", "")])
def test_classifiers_hold_on_unseen_texts(spark, module, label, marked):
    # Made up for the test: one class has an insult in its texts, or the other is all shouted.
    text = lambda i: passage(i) + marked if i % 2 else (passage(i) if marked else passage(i).upper().replace(" ", "!! "))
    table = spark.createDataFrame([(i, text(i), i % 2) for i in range(400)], f"doc_id long, text string, {label} int")
    model = module.fit(table.where("doc_id < 300"), table.where("doc_id < 300"))
    score = toxicity.score_toxicity if module is toxicity else quality.score_quality
    held = score(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in held) >= 97
    odd = score(documents(spark), model).collect()
    assert len(odd) == len(rows()) and all(0 <= r.score <= 1 for r in odd)
    unlabelled = module.fit(table, table.limit(0))
    assert len(score(documents(spark), unlabelled).collect()) == len(rows())


def test_interactions_equal_the_sum_over_pairs():
    random = np.random.default_rng(1)
    weights = random.normal(size=((1 << quality.WORD_BITS) + 2, quality.RANK + 1))
    bucket, value, dense = np.array([3, 9, 11]), np.array([0.5, 1.5, -1.0]), np.array([[2.0, -0.5]])
    at, x = np.append(bucket, [len(weights) - 2, len(weights) - 1]), np.append(value, dense)
    want = weights[at, 0] @ x + sum(x[i] * x[j] * weights[at[i], 1:] @ weights[at[j], 1:] for i in range(5) for j in range(i))
    assert np.isclose(quality.interactions(np.zeros(3, int), bucket, value, dense, weights)[0][0], want)


def test_sequences_hold_every_token_once(spark, encode):
    got = packing.pack_documents(documents(spark), tokenizer_definition(), 64).collect()
    want = [(i, a, zlib.crc32(np.array(ids[a:a + 64], np.uint32)), len(ids)) for i, t, *_ in rows()
            for ids in [[*encode(t), 0]] for a in range(0, len(ids), 64)]
    assert sorted(((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in got), key=repr) == sorted(want, key=repr)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and sorted(filled) == list(range(len(filled)))


def test_edited_counts_equal_whole_counts(spark, encode):
    docs = documents(spark).where("doc_id is not null")
    # Made-up edits: at borders, past the end, overlapping, with white space and a special token.
    edits = [(i, start, removed, text) for i in range(17) for start, removed, text in
             ((0, 1, " "), (250, 30, None), (256, 0, "\n\n "), (260, 3, " y"), (1000, 99, " end"), (255, 4, "<|endoftext|>"))]
    table = spark.createDataFrame(edits, "doc_id long, start int, removed int, inserted string")
    leaves = edit_counts.leaf_counts(docs, tokenizer_definition())
    got = {r.doc_id: (r.n_tokens, r.edited_tokens) for r in edit_counts.count_after_edits(docs, leaves, table, tokenizer_definition()).collect()}
    for i, text, *_ in rows()[:17]:
        edited = text or ""
        limit = len(edited)
        for _, start, removed, inserted in sorted((e for e in edits if e[0] == i), key=lambda e: (*e[1:3], e[3] or ""), reverse=True):
            start = min(start, limit)
            edited = edited[:start] + (inserted or "") + edited[min(start + removed, limit):]
            limit = start
        assert got[i] == (len(encode(text)), len(encode(edited))), i


def test_neighbours_are_spliced_and_compared(spark):
    docs = documents(spark).dropDuplicates(["doc_id"]).where("doc_id is not null")
    found = piecewise.compare_neighbours(docs).withColumn("near", piecewise.likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
    got = {r.doc_id: r for r in found.collect()}
    ordered = sorted(((i, t or "") for i, t, *_ in rows()[:17]), reverse=True)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        assert got[i].fingerprint == piecewise.fingerprint(text.encode()) and 0 <= got[i].near <= 1
    assert got[6].fingerprint == got[7].fingerprint
    assert 0.3 < got[8].near < 0.7


def test_fingerprints_some_levels_apart_are_compared(spark):
    # Three quarters of the chunks go with the second half, and nearly nothing follows.
    text = passage(1, 300)
    text += "x" * len(text)
    text += passage(2, 2000)[:len(text)]
    prints = [piecewise.fingerprint(t.encode()) for t in (text, piecewise.spliced(text, "end"), passage(3, 300))]
    levels = [int(p.split(":")[0]) for p in prints]
    assert levels[0] >= levels[1] + 2 and levels[0] >= levels[2] + 2
    near = spark.createDataFrame([prints], "a string, b string, c string").select(*[
        piecewise.likeness(F.col(x), F.col(y)) for x, y in ("ab", "ba", "ac", "ca")]).first()
    assert near[0] == near[1] > 0.1 and near[2] == near[3] == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none, tokenizer_definition()).collect() == piecewise.compare_neighbours(none).collect() == []
    edits = spark.createDataFrame([], "doc_id long, start int, removed int, inserted string")
    leaves = edit_counts.leaf_counts(none, tokenizer_definition())
    assert edit_counts.count_after_edits(none, leaves, edits, tokenizer_definition()).collect() == []
