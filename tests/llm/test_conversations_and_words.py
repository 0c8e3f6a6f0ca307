"""Conversation trees, word divergence and merge tokens against plain Python on made-up rows."""

import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from monthline.llm import divergence, merge_tokens, prefix_tree
from monthline.llm.queries import tokenizer_definition
from tests.llm.samples import documents, passage, rows

TURNS = "conv_id long, turn int, role string, text string, node string"


def made_up_turns() -> list[tuple]:
    """Invented chat turns: common beginnings, copies, one long chat, empty and null fields."""
    pick, out = random.Random(5), []
    for conv in range(60):
        size = 400 if conv == 7 else pick.randrange(1, 7)
        out += [(conv, t, "user" if t % 2 == 0 else "assistant", f"é{pick.randrange(2)}" * t, "x") for t in range(size)]
    out += [(conv, t, "user", "same words", "x") for conv in range(100, 160) for t in range(3)]
    return [*out, (200, None, None, None, None), (200, 0, "user", "after the null turn", None), (None, 1, "user", "no id", None)]


def expected_tree(table: list[tuple], turnless: list[int]) -> tuple[Counter, Counter]:
    """Each node's figures, and how many conversations end at each depth."""
    chats = defaultdict(list) | {c: [] for c in turnless}
    for conv, turn, role, text, _ in table:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in chats.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(list), {}, {}
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[b] for b in below) or 1
        again = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = again + sum(saved[b] for b in below)
    nodes = Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p])
                    for p, m in members.items())
    return nodes, Counter(len(turns) for turns in chats.values())


@pytest.mark.parametrize("partitions", [1, 40])
def test_tree_equals_brute_force_at_any_number_of_shards(spark, partitions):
    table, before = made_up_turns(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        turns = spark.createDataFrame(table, TURNS).repartition(3)
        tree = prefix_tree.prefix_tree(turns, spark.createDataFrame([(300,), (None,), (7,)], "conv_id long"))
        got = tree.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()
        ends = tree.ends.join(tree.nodes.drop("conv_id"), "node").groupBy("depth").count().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    nodes, depths = expected_tree(table, [300])
    assert Counter(map(tuple, got)) == nodes
    assert {r.depth: r["count"] for r in ends} == depths


def test_no_conversations_give_no_nodes(spark):
    tree = prefix_tree.prefix_tree(spark.createDataFrame([], TURNS))
    assert tree.nodes.count() == tree.ends.count() == prefix_tree.member_digests(tree.ends).count() == 0


def test_member_digests_join_ids_in_order(spark):
    import hashlib
    ids = [*range(30_000, 0, -1)]
    ends = spark.createDataFrame([(i, b"common") for i in ids] + [(7, b"rare")], "conv_id long, node binary").repartition(5)
    got = {bytes(r.node): r.ends_sha256 for r in prefix_tree.member_digests(ends).collect()}
    assert got == {b"common": hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest(),
                   b"rare": hashlib.sha256(b"7").hexdigest()}


def expected_divergence(table, min_docs, top):
    """Every pair of sources and every overused word, in exact integers."""
    documents_with, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in table:
        words = "".join(c.lower() if "A" <= c <= "Z" else c if c > "\x7f" or "a" <= c <= "z" else " " for c in text).split(" ")
        words = [w for w in words if w]
        documents_with[lang].update(set(words))
        counts[lang, source].update(words)
    out, far = set(), lambda p, q: (p - q) ** 2 // (p + q)
    for lang, found in documents_with.items():
        kept = [w for w, n in found.items() if n >= min_docs]
        groups = {s: c for (at, s), c in counts.items() if at == lang}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for w in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pairs = sorted((-sum(far(p[w], q[w]) for w in kept), o.encode()) for o, q in shares.items() if o != s)
            over = sorted((-far(p[w], whole[w]), w.encode()) for w in kept if groups[s][w] and p[w] > whole[w])
            for part, ranked in (("pair", pairs), ("term", over[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_divergence_equals_brute_force(spark, monkeypatch):
    table = [(r[2], r[3], r[1]) for r in rows()] + [("en", f"s{i % 4}", passage(i, 30) + " ÉÀ x\xa0y " * (i % 3)) for i in range(80)]
    table += [("fr", "only", "mot"), ("xx", "a", None), ("xx", "b", "1 2 3")]
    docs = spark.createDataFrame([(*r, 1) for r in table], "lang string, source string, text string, term int").repartition(4)
    want = expected_divergence([tuple(v or "" for v in r) for r in table], 3, 5)
    for words in (1024, 7):
        monkeypatch.setattr(divergence, "BLOCK_WORDS", words)
        got = divergence.source_divergence(docs, min_docs=3, top=5).select("lang", "source", "part", "item", "value", "rank").collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pieces():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_merge_tokens_equal_the_library(spark, pieces):
    definition = tokenizer_definition(name="word_bpe_49k")
    pick = random.Random(3)
    # Deliberately odd text: special tokens, wide blanks, control and combining characters.
    parts = [*"abcXYZ's  \t\n\x0b\x1c\x85\xa0 　é¹½Σİß!?-_", "<|endoftext|>", "<|startoftext|>", "é", "̈", "日本", "😀", "I'll"]
    odd = ["".join(pick.choice(parts) for _ in range(pick.randrange(40))) for _ in range(2000)] + ["ab" * 5000]
    docs = documents(spark).unionByName(spark.createDataFrame([(t,) for t in odd], "text string"), allowMissingColumns=True)
    got = merge_tokens.decode(merge_tokens.encode(docs, definition), definition).collect()
    assert len(got) == len(rows()) + len(odd)
    for r in got:
        ids = pieces.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, pieces.decode(ids, skip_special_tokens=False))


def test_a_tokenizer_that_keeps_blanks_is_refused():
    with pytest.raises(ValueError):
        merge_tokens.WordIds(tokenizer_definition())
