"""Token ids of whole texts with a byte-level BPE tokenizer, each distinct word encoded once.

A text falls into segments that the tokenizer never joins: a word with the
space before it, or white space. They are hashed as byte ranges, and only
segments not met before are encoded; all others take their ids from a table.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from monthline.llm.text_arrays import TextSlice, byte_class, segment_hashes

#: How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ids kept for segments met before; beyond them the table starts anew.
REMEMBERED_IDS = 1 << 22
SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
#: First bytes of white space beyond ASCII; a text that holds any is one segment.
WIDE_SPACE = ["\x85", "\xa0", " ", *map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ", "　"]
WIDE_LEAD = np.isin(np.arange(256), [w.encode()[0] for w in WIDE_SPACE])


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(c): b for c, b in zip([*shown, *range(256, 256 + len(hidden))], [*shown, *hidden])}


def space_bounds(part: TextSlice) -> np.ndarray:
    """Where segments start: the first and the last blank of a run, and what follows unless the last is a space.

    A word takes one space before it; a run at the end of a text stays whole.
    """
    space = SPACE[part.data]
    row_start = np.zeros(len(space) + 1, bool)
    row_start[part.offsets] = True
    before = np.concatenate([[False], space[:-1]]) & ~row_start[:-1]
    after = np.concatenate([space[1:], [True]]) | row_start[1:]
    starts = row_start[:-1] | space & (~before | ~after)
    starts[1:] |= before[1:] & ~space[1:] & (part.data[:-1] != 0x20)
    return starts


class SegmentTokenizer:
    """Gives the ids that ``tokenizers`` gives with ``add_special_tokens=False``.

    ``definition`` is the content of a ``tokenizers`` JSON file with a byte-level BPE model.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        model = json.loads(definition)
        self.special = [t["content"].encode() for t in model["added_tokens"]]
        alphabet, special = byte_alphabet(), {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, k)): v for k, v in model["model"]["vocab"].items() if k not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [*map(len, ranks)]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def whole_rows(self, part: TextSlice) -> np.ndarray:
        """Rows with a special token's text or white space beyond ASCII."""
        data = part.data.tobytes()
        found = [*np.flatnonzero(WIDE_LEAD[part.data]).tolist()] if WIDE_LEAD[part.data].any() else []
        wide = tuple(w.encode() for w in WIDE_SPACE)
        found = [p for p in found if data.startswith(wide, p)]
        for token in self.special:
            at = data.find(token)
            while at >= 0:
                found.append(at)
                at = data.find(token, at + 1)
        return np.unique(np.searchsorted(part.offsets, found, "right") - 1)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and their number for each: encoded in one text, where a newline comes before each."""
        sizes = ends - starts + 1
        begins = np.cumsum(sizes) - sizes
        joined = data[np.repeat(starts - 1 - begins, sizes) + np.arange(sizes.sum())]
        joined[begins] = 10
        ids = np.array(self.encoding.encode_ordinary(joined.tobytes().decode()), np.int64)
        at = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        newlines = np.searchsorted(at, begins)
        return np.delete(ids, newlines).astype(np.uint32), np.diff(np.append(newlines, len(ids))) - 1

    def reaches_across(self, text: str) -> bool:
        """Whether a special token's text or wide white space may join what lies on both sides of a border."""
        return any(w in text for w in WIDE_SPACE) or any(t.decode() in text for t in self.special)

    def encode_text(self, text: bytes) -> list[int]:
        if any(s in text for s in self.special):
            return self.whole.encode(text.decode(), add_special_tokens=False).ids
        return self.encoding.encode_ordinary(text.decode())

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, whole: np.ndarray) -> None:
        """Encode segments not met before and remember their ids."""
        blanks = np.concatenate([[0], np.cumsum(SPACE[data])])
        alone = whole | SPACE[data[ends - 1]] | (blanks[ends] > blanks[starts + 1])
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        if not alone.all():
            found = self.encode_words(data, starts[~alone], ends[~alone])
            ids.append(found[0])
            counts.append(found[1])
        for a, b in zip(starts[alone].tolist(), ends[alone].tolist()):
            ids.append(np.array(self.encode_text(data[a:b].tobytes()), np.uint32))
            counts.append(np.array([len(ids[-1])]))
        counts = np.concatenate(counts)
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *ids])
        self.hashes = np.concatenate([self.hashes, hashes[~alone], hashes[alone]])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes = self.hashes[order]
        self.begins, self.counts = np.append(self.begins, begins)[order], np.append(self.counts, counts)[order]

    def segments(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Where the segments of all rows start (an empty row has none), and which are whole texts."""
        starts, rows = space_bounds(part), self.whole_rows(part)
        for row in rows.tolist():
            starts[part.offsets[row] + 1:part.offsets[row + 1]] = False
        starts = np.flatnonzero(starts)
        return starts, np.isin(starts, part.offsets[rows])

    def encode_segments(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                        whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments in order, and their number for each."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        distinct, first, which = np.unique(segment_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED_IDS:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        if not known.all():
            new = first[~known]
            self.learn(data, starts[new], ends[new], distinct[~known], whole[new])
            at = np.searchsorted(self.hashes, distinct)
        begins, counts = self.begins[at][which], self.counts[at][which]
        total = np.cumsum(counts)
        return self.ids[np.repeat(begins - total + counts, counts) + np.arange(total[-1])], counts

    def encode_rows(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in order, and where each row's ids begin (with the end)."""
        starts, whole = self.segments(part)
        ids, counts = self.encode_segments(part.data, starts, np.append(starts[1:], len(part.data)), whole)
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, part.offsets)]


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> SegmentTokenizer:
    """One tokenizer for each Python worker, with what it remembers."""
    return SegmentTokenizer(definition)
