"""Token counts that follow edits without encoding whole texts again.

Each document keeps a tree over its pre-tokens: leaves are stretches of text
that begin where the tokenizer always splits, with their characters and tokens,
and every inner node holds the sums below it. An edit finds its leaves through
the sums, encodes only those (and a neighbour whose border it touches), and
corrects the sums on the way up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField

from monthline.llm.text_arrays import text_key, text_slices, with_results
from monthline.llm.tokenization import SegmentTokenizer, tokenizer

#: Characters in a leaf, at least.
LEAF_CHARS = 256
#: A leaf border depends on this many characters on each side of it.
CONTEXT = 2


class CountTree:
    """Sums of characters and tokens: node ``i`` covers nodes ``2i`` and ``2i + 1``; node 1 is the whole text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        self.chars, self.tokens = ([0] * self.leaves + list(x) + [0] * (self.leaves - len(x)) for x in (chars, tokens))
        for node in range(self.leaves - 1, 0, -1):
            self.add_up(node)

    def add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one with text for the end), and where it begins."""
        node, begin = 1, 0
        at = min(at, self.chars[1] - 1) if self.chars[1] else 0
        while node < self.leaves:
            node *= 2
            if at - begin >= self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node, begin

    def put(self, first: int, last: int, chars: int, tokens: int) -> None:
        """The first of some leaves takes over the text of all; sums above them follow."""
        for leaf in range(first, last + 1):
            self.chars[leaf], self.tokens[leaf] = (chars, tokens) if leaf == first else (0, 0)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.add_up(node)


def apply_edits(text: str, tree: CountTree, edits: list[dict], encoder: SegmentTokenizer) -> int:
    """Bring ``tree`` up to date with the edited text; returns the characters encoded.

    Edits (``start``, ``removed``, ``inserted``) refer to the text before any of
    them and are applied from the last to the first. Positions past the end
    count as the end; of two that overlap, the earlier one removes less.
    """
    encoded, limit = 0, len(text)
    for edit in sorted(edits, key=lambda e: (e["start"], e["removed"], e["inserted"] or ""), reverse=True):
        start = min(max(edit["start"], 0), limit)
        end = min(start + max(edit["removed"], 0), limit)
        inserted, limit = edit["inserted"] or "", start
        first, begin = tree.find(start)
        while begin and start - begin < CONTEXT:
            first, begin = tree.find(begin - 1)
        last, stop = tree.find(max(end, start + 1) - 1)
        stop += tree.chars[last]
        while stop < len(text) and stop - end < CONTEXT:
            last, stop = tree.find(stop)
            stop += tree.chars[last]
        region = text[begin:start] + inserted + text[end:stop]
        text = text[:start] + inserted + text[end:]
        if encoder.reaches_across(region):
            first, last, region = tree.leaves, 2 * tree.leaves - 1, text
        tree.put(first, last, len(region), len(encoder.encode_text(region.encode())))
        encoded += len(region)
    return encoded


def leaf_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``text_key`` and the leaves of each document: ``leaf_chars`` and ``leaf_tokens``."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder, chars, tokens = tokenizer(definition), [], []
        for part in text_slices(batch["text"]):
            starts, whole = encoder.segments(part)
            _, counts = encoder.encode_segments(part.data, starts, np.append(starts[1:], len(part.data)), whole)
            points = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
            bounds = np.searchsorted(starts, part.offsets)
            at = points[starts]
            for a, b, end in zip(bounds[:-1], bounds[1:], points[part.offsets[1:]]):
                # A leaf begins with the first segment in each stretch of LEAF_CHARS characters.
                block = (at[a:b] - at[a:a + 1]) // LEAF_CHARS
                begins = np.flatnonzero(np.diff(block, prepend=-1))
                chars.append(np.diff(np.append(at[a:b][begins], end)) if b > a else [])
                tokens.append(np.add.reduceat(counts[a:b], begins) if b > a else [])
        return [pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))]

    fields = [StructField(n, ArrayType(IntegerType())) for n in ("leaf_chars", "leaf_tokens")]
    return with_results(docs.select("doc_id", text_key().alias("text_key"), "text"), compute, fields, ("doc_id", "text_key"))


def count_after_edits(docs: DataFrame, leaves: DataFrame, edits: DataFrame, definition: str) -> DataFrame:
    """``n_tokens`` before and ``edited_tokens`` after the edits of each document, and ``encoded_chars`` for them.

    ``leaves`` comes from ``leaf_counts``; ``edits`` has ``doc_id``, ``start``,
    ``removed`` (characters) and ``inserted``, and applies to every row with
    that id. Documents without edits keep their count. Null texts are empty.
    """
    lists = edits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "removed", "inserted")).alias("edits"))
    known = leaves.dropDuplicates(["doc_id", "text_key"]).join(lists, "doc_id", "left")
    rows = docs.select("doc_id", "text", text_key().alias("text_key"))
    joined = rows.join(known, rows["doc_id"].eqNullSafe(known["doc_id"]) & (rows["text_key"] == known["text_key"]))
    joined = joined.select(rows["doc_id"], "text", "leaf_chars", "leaf_tokens", "edits")

    def compute(batch: pa.RecordBatch) -> list[np.ndarray]:
        encoder, out = tokenizer(definition), []
        for text, chars, tokens, found in zip(*(batch[c].to_pylist() for c in ("text", "leaf_chars", "leaf_tokens", "edits"))):
            tree = CountTree(chars, tokens)
            before = tree.tokens[1]
            encoded = apply_edits(text or "", tree, found or [], encoder)
            out.append((before, tree.tokens[1], encoded))
        return [*np.array(out, np.int64).T]

    fields = [StructField(n, LongType()) for n in ("n_tokens", "edited_tokens", "encoded_chars")]
    return with_results(joined, compute, fields, ("doc_id",))
