"""Token ids of texts by byte-pair merges, and the text that a list of ids stands for.

For tokenizers that drop white space: what lies between two ASCII blanks is
then encoded on its own, once for each worker, and remembered. The pairs of
neighbouring tokens in a word are the leaves of a segment tree of merge ranks.
Its root tells the leftmost pair of the lowest rank, and a merge changes three
leaves, so a word of n bytes takes n log n steps however long it is. The trees
of short words grow side by side in one array and merge together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from monthline.llm.text_arrays import with_results

#: Bytes of words and ids that a worker remembers, and what each word takes besides; beyond them it starts anew.
REMEMBERED_BYTES, ENTRY_BYTES = 80 << 20, 160
#: Rank of two tokens that no merge joins.
NEVER = 1 << 30
#: Words of more letters merge one by one.
SHORT = 32
#: How most tokenizers split a word of printable ASCII without an apostrophe; others are asked each time.
PRINTABLE, PIECES = re.compile(r"[!-&(-~]+"), re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")


class PairRanks:
    """A segment tree over the ranks of neighbouring pairs: each node holds the lowest rank below it."""

    def __init__(self, ranks: list[int]):
        self.leaves = 1 << max(len(ranks) - 1, 0).bit_length()
        self.lowest = [NEVER] * self.leaves + ranks + [NEVER] * (self.leaves - len(ranks))
        for i in range(self.leaves - 1, 0, -1):
            self.lowest[i] = min(self.lowest[2 * i], self.lowest[2 * i + 1])

    def leftmost_lowest(self) -> int:
        """The first place of the lowest rank of all."""
        node, rank = 1, self.lowest[1]
        while node < self.leaves:
            node *= 2
            if self.lowest[node] != rank:
                node += 1
        return node - self.leaves

    def update(self, place: int, rank: int) -> None:
        node = place + self.leaves
        self.lowest[node] = rank
        while node > 1:
            node //= 2
            lowest = min(self.lowest[2 * node], self.lowest[2 * node + 1])
            if self.lowest[node] == lowest:
                break
            self.lowest[node] = lowest


def merge_pairs(tokens: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """``tokens`` after all merges: each time the leftmost pair of the lowest rank becomes ``merged[rank]``."""
    if len(tokens) < 2:
        return tokens
    tokens, end = list(tokens), len(tokens)
    pairs = PairRanks([ranks.get(pair, NEVER) for pair in zip(tokens, tokens[1:])])
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    while pairs.lowest[1] != NEVER:
        left = pairs.leftmost_lowest()
        right = after[left]
        tokens[left], tokens[right] = merged[pairs.lowest[1]], -1
        after[left] = after[right]
        if after[left] < end:
            before[after[left]] = left
            pairs.update(left, ranks.get((tokens[left], tokens[after[left]]), NEVER))
        else:
            pairs.update(left, NEVER)
        if right < end - 1:
            pairs.update(right, NEVER)
        if before[left] >= 0:
            pairs.update(before[left], ranks.get((tokens[before[left]], tokens[left]), NEVER))
    return [t for t in tokens if t >= 0]


class MergeRanks:
    """The merges of a vocabulary, looked up for many pairs of token ids at once."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.table, self.results = {pair: rank for rank, pair in enumerate(pairs)}, merged
        keys = np.array([a << 32 | b for a, b in pairs] + [1 << 62])
        self.order = np.argsort(keys)
        self.keys, self.order = keys[self.order], self.order.astype(np.int32)
        self.merged = np.array([*merged, -1], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], np.int32(NEVER))

    def merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """All merges of many words at once: one word a row, -1 past its end and where a merge took a token.

        The number of columns is a power of two. Each row has a tree like ``PairRanks``.
        """
        count, width = tokens.shape
        tokens = np.column_stack([tokens, np.full(count, -1, np.int32)])
        lowest = np.full((count, 2 * width), NEVER, np.int32)
        lowest[:, width:] = self.ranks(tokens[:, :-1], tokens[:, 1:])
        level = width // 2
        while level:
            lowest[:, level:2 * level] = np.minimum(lowest[:, 2 * level:4 * level:2], lowest[:, 2 * level + 1:4 * level:2])
            level //= 2
        after, before = np.tile(np.arange(1, width + 2, dtype=np.int32), (count, 1)), np.tile(np.arange(-1, width, dtype=np.int32), (count, 1))
        rows = np.arange(count)
        while True:
            rows = rows[lowest[rows, 1] != NEVER]
            if not len(rows):
                return tokens[:, :-1]
            rank, node = lowest[rows, 1], np.ones(len(rows), np.int64)
            for _ in range(width.bit_length() - 1):
                node *= 2
                node += lowest[rows, node] != rank
            left = node - width
            right, first = after[rows, left], before[rows, left]
            last = after[rows, right]
            tokens[rows, left], tokens[rows, right] = self.merged[rank], -1
            after[rows, left], before[rows, last] = last, left
            # Before the first token lies column -1, which never holds one; nor does the last leaf hold a pair.
            places = np.stack([left, right, np.where(first < 0, width - 1, first)]) + width
            lowest[rows, places[0]] = self.ranks(tokens[rows, left], tokens[rows, last])
            lowest[rows, places[1]] = NEVER
            lowest[rows, places[2]] = self.ranks(tokens[rows, first], tokens[rows, left])
            for _ in range(width.bit_length() - 1):
                places //= 2
                lowest[rows, places] = np.minimum(lowest[rows, 2 * places], lowest[rows, 2 * places + 1])


class WordIds(dict):
    """The ids of words as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        whole, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.normalize = whole.normalizer.normalize_str if whole.normalizer else str
        self.split = whole.pre_tokenizer.pre_tokenize_str
        if [w for w, _ in self.split("a b")] != ["a", "b"]:
            raise ValueError("the tokenizer must drop white space between words")
        model, self.special = parts["model"], {t["content"]: t["id"] for t in parts["added_tokens"]}
        vocabulary, word_end = model["vocab"], model["end_of_word_suffix"] or ""
        markers = "|".join(map(re.escape, self.special)) or r"(?!)"
        self.markers, self.unusual = re.compile(markers), re.compile(rf"\s|{markers}")
        # A letter stands for a byte; the last one of a word has an id of its own.
        letters = [c for c in vocabulary if len(c) == 1]
        self.letters, self.last_letters = np.full((2, max(map(ord, letters)) + 1), -1, np.int32)
        for c in letters:
            self.letters[ord(c)], self.last_letters[ord(c)] = vocabulary[c], vocabulary[c + word_end]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = MergeRanks([(vocabulary[a], vocabulary[b]) for a, b in pairs], [vocabulary[a + b] for a, b in pairs])
        probe = "".join(a + b for a in map(chr, range(33, 127)) for b in "aZ0." if "'" not in a)
        self.splits_plainly = [p for p, _ in self.split(self.normalize(probe))] == PIECES.findall(probe.lower())
        self.remembered = 0

    def piece_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """One place for each letter of all pieces, with the ids after all merges or -1; and the pieces' lengths."""
        sizes = np.array([*map(len, pieces)], np.int64)
        ends = np.cumsum(sizes)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        ids = self.letters[codes]
        ids[ends - 1] = self.last_letters[codes[ends - 1]]
        width, shorter = 2, 1
        while width <= SHORT:
            chosen = np.flatnonzero((sizes > shorter) & (sizes <= width))
            places = (ends - sizes)[chosen, None] + np.arange(width)
            inside = np.arange(width) < sizes[chosen, None]
            found = self.merges.merge_rows(np.where(inside, ids[np.minimum(places, len(ids) - 1)], -1))
            ids[places[inside]] = found[inside]
            width, shorter = 2 * width, width
        for i in np.flatnonzero(sizes > SHORT).tolist():
            found = merge_pairs(ids[ends[i] - sizes[i]:ends[i]].tolist(), self.merges.table, self.merges.results)
            ids[ends[i] - sizes[i]:ends[i]] = found + [-1] * (int(sizes[i]) - len(found))
        return ids, sizes

    def unusual_ids(self, text: str) -> list[int]:
        """Ids of a word that holds special tokens or blanks beyond ASCII."""
        ids, begin = [], 0
        for marker in [*self.markers.finditer(text), None]:
            part = text[begin:marker.start() if marker else len(text)]
            pieces = [p for p, _ in self.split(self.normalize(part))] if part else []
            if pieces:
                found = self.piece_ids(pieces)[0]
                ids += found[found >= 0].tolist()
            if marker:
                ids.append(self.special[marker.group()])
                begin = marker.end()
        return ids

    def remember(self, word: bytes, ids: bytes) -> None:
        self[word] = ids
        self.remembered += len(word) + len(ids) + ENTRY_BYTES

    def remember_pieces(self, words: list[str], pieces: list[str], owners: np.ndarray) -> None:
        """Encode words given as pieces in order, each with the place of its word."""
        if not pieces:
            return
        ids, sizes = self.piece_ids(pieces)
        owners = np.repeat(owners, sizes)[ids >= 0]
        ends = 4 * np.cumsum(np.bincount(owners, minlength=len(words)))
        data, begin = ids[ids >= 0].astype("<u4").tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.remember(word.encode(), data[begin:end])
            begin = end

    def learn(self, words: list[bytes]) -> None:
        """Encode words not met before."""
        plain, others = [], []
        for word in words:
            text = word.decode()
            if self.unusual.search(text):
                self.remember(word, np.array(self.unusual_ids(text), "<u4").tobytes())
            else:
                (plain if self.splits_plainly and PRINTABLE.fullmatch(text) else others).append(text)
        pieces = [PIECES.findall(t.lower()) for t in plain]
        self.remember_pieces(plain, [p for found in pieces for p in found], np.repeat(np.arange(len(plain)), [*map(len, pieces)]))
        # The others are split in one text, with a blank between two.
        text = self.normalize(" ".join(others))
        found = self.split(text) if others else []
        blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" "))
        self.remember_pieces(others, [p for p, _ in found], np.searchsorted(blanks, [start for _, (start, _) in found]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of whole texts."""
        if self.remembered > REMEMBERED_BYTES:
            self.clear()
            self.remembered = 0
        # Blanks are those of ASCII; wider ones stay inside a word, where the tokenizer drops them.
        words = [t.split() for t in texts]
        self.learn([w for w in set().union(*words) if w not in self])
        return [b"".join([self[w] for w in part]) for part in words]


def portions(texts: list[bytes], max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in order, about ``max_bytes`` at a time; a text is never cut."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= max_bytes:
            yield part
            part, size = [], 0
    yield part


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One table of words for each Python worker."""
    return WordIds(definition)


@lru_cache(maxsize=2)
def token_texts(definition: str) -> dict[int, bytes]:
    """The text of each token id, special ones included."""
    parts = json.loads(definition)
    return {i: t.encode() for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"].encode() for t in parts["added_tokens"]}


def encode_texts(texts: pa.Array, definition: str) -> pa.ListArray:
    """The token ids of each whole text; none for null."""
    words, texts = word_ids(definition), [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    found = [ids for part in portions(texts) for ids in words.encode(part)]
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))


def decode_ids(ids: pa.ListArray, definition: str) -> pa.Array:
    """The tokens that each list of ids names, joined by spaces."""
    tokens, bounds = token_texts(definition), ids.offsets.to_pylist()
    data = ids.values.to_numpy(zero_copy_only=False)
    texts = (b" ".join([tokens[i] for i in data[a:b].tolist() if i in tokens]) for a, b in zip(bounds, bounds[1:]))
    return pa.array(texts, pa.binary()).cast(pa.string())


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole ``text``, as ``tokenizers`` gives without special tokens of its own.

    ``definition`` is the content of a ``tokenizers`` JSON file whose split drops
    white space. The text of a special token in a document becomes that token. A
    null or blank text has no ids; a column ``ids`` of ``docs`` gives way.
    """
    return with_results(docs, lambda batch: [encode_texts(batch["text"], definition)],
                        [T.StructField("ids", T.ArrayType(T.IntegerType()))], docs.columns)


def decode(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``decoded``: the tokens that ``ids`` name, joined by spaces, special ones included.

    Ids that the vocabulary lacks are left out; null ids give an empty text.
    """
    return with_results(docs, lambda batch: [decode_ids(batch["ids"], definition)],
                        [T.StructField("decoded", T.StringType())], docs.columns)
