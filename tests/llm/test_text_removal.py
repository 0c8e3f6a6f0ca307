"""Line, passage and near-duplicate removal against plain searches over small made-up documents."""

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from monthline.llm import contamination, lines, repeats, simhash
from tests.llm.samples import SCHEMA, documents, passage, rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LAST = 1 << 63


def by_id(pairs):
    return sorted(pairs, key=repr)


def test_lines_of_earlier_documents_go(spark):
    holders = defaultdict(set)
    key = lambda x: x.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    ident = lambda i: LAST if i is None else i
    for i, text, *_ in rows():
        for x in (text or "").split("\n"):
            holders[key(x)].add(ident(i))
    want = [(i, None if text is None else "\n".join(
        x for x in text.split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == ident(i))) for i, text, *_ in rows()]
    got = lines.drop_repeated_lines(documents(spark)).select("doc.doc_id", "kept", "doc.matches")
    assert by_id((r.doc_id, r.kept) for r in got.collect()) == by_id(want)


def test_a_line_in_every_partition_stays_once(spark):
    docs = spark.createDataFrame([(i, "one very common line\nown line number %d" % i) for i in range(3000)], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in lines.drop_repeated_lines(docs.repartition(7)).select("doc.doc_id", "kept").collect()}
    assert kept[0].startswith("one very") and all(kept[i] == "own line number %d" % i for i in range(1, 3000))


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_strings_go(spark, length):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows()]
    places = defaultdict(int)
    for _, t in texts:
        for k in range(len(t) - length + 1):
            places[t[k:k + length]] += 1
    want = []
    for i, t in texts:
        gone = set()
        for k in range(len(t) - length + 1):
            if places[t[k:k + length]] > 1:
                gone.update(range(k, k + length))
        spans = sum(k - 1 not in gone for k in gone)
        want.append((i, bytes(b for k, b in enumerate(t) if k not in gone), len(t), len(gone), spans))
    got = [(r[0], bytes(r[1]), *r[2:]) for r in repeats.remove_repeats(documents(spark), length).collect()]
    assert by_id(got) == by_id(want)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_follow_the_majority(spark):
    got = simhash.fingerprints(documents(spark)).collect()
    assert by_id((r.doc_id, r.fingerprint % 2**64) for r in got) == by_id((i, plain_fingerprint(t or "")) for i, t, *_ in rows())


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_close_fingerprints_form_groups(spark, bits):
    start = 0x0123456789ABCDEF
    codes = [start, start ^ 3, start ^ 15, start ^ 1 << 63, start ^ 7 << 20, 0, 1 << 40, 0b111, 2**64 - 1, start]
    group = list(range(len(codes)))
    for _ in codes:
        for a, x in enumerate(codes):
            for b, y in enumerate(codes):
                if (x ^ y).bit_count() <= bits:
                    group[a] = min(group[a], group[b])
    prints = spark.createDataFrame([(i, simhash.signed(c)) for i, c in enumerate(codes)], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(prints, bits).collect()}
    assert got == dict(enumerate(group))


def test_one_document_of_each_group_stays(spark):
    kept = simhash.drop_near_duplicates(documents(spark))
    prints = {plain_fingerprint(t or "") for _, t, *_ in rows()}
    assert kept.columns == documents(spark).columns
    assert len(kept.collect()) == len(prints)


@pytest.mark.parametrize("block_chars", [contamination.BLOCK_CHARS, 150])
def test_benchmark_passages_are_found(spark, monkeypatch, block_chars):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block_chars)
    items = [(1, passage(1)[30:200]), (2, "The Cat sat"), (3, None), (4, ""), (None, passage(6)), (1, passage(1)[30:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    want = []
    for i, text, *_ in rows():
        found, hit, ids = words(text), set(), set()
        for item, t in items:
            w = words(t)
            n = min(10, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
            for k in range(len(found) - n + 1 if w else 0):
                if tuple(found[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids.add("" if item is None else str(item))
        want.append((i, len(found), len(hit), sorted(ids)))
    got = []
    for r in contamination.benchmark_matches(documents(spark), benchmark).collect():
        hit = {k for m in r.matches for k in range(m.start, m.start + m.n_words)}
        got.append((r.doc_id, r.n_words, len(hit), sorted({m.item_id for m in r.matches})))
    assert by_id(got) == by_id(want)
    clean = contamination.drop_contaminated(documents(spark), benchmark)
    assert clean.count() == sum(not w[2] for w in want) and clean.columns == documents(spark).columns


@pytest.mark.parametrize("n", [30, 255, 256, 257, 485, 486, 487, 3000])
def test_triggers_of_long_texts_are_found_in_stretches(monkeypatch, n):
    monkeypatch.setattr(repeats, "PLACE_BITS", 8)
    triggers = np.random.default_rng(n).integers(0, 40, n, np.uint64) << np.uint64(8)
    want = [k + int(np.argmin(triggers[k:k + 27])) for k in range(n - 26)]
    assert repeats.least_triggers(triggers, 27).tolist() == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert lines.drop_repeated_lines(none).collect() == repeats.remove_repeats(none).collect() == []
    assert simhash.drop_near_duplicates(none).collect() == contamination.drop_contaminated(none, benchmark).collect() == []
    assert contamination.drop_contaminated(documents(spark), benchmark).count() == len(rows())
