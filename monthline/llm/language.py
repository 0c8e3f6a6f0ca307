"""Language identification by cross-parsing labelled text.

For each language a suffix automaton holds every substring of a sample of
labelled text. A document is read greedily: the longest match with the sample
is one phrase, and the next phrase starts where it fails. Text needs the
fewest phrases against its own language. Phrase counts are normalised by the
sample's size (a phrase costs the bits of a pointer into it).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from monthline.llm.text_arrays import keep_where, text_slices, with_results

UNDETERMINED = "und"
#: Phrases end at every this many letters, so that long texts are parsed as many short ones side by side.
BLOCK = 512
#: Classes of characters: no letter, end of block, a letter in no sample, then the samples' letters.
GAP, END, RARE = 0, 1, 2
#: Rounds without success before the table of moves grows.
TRIES = 50


@dataclass(frozen=True)
class LanguageModel:
    """The automata of all languages in one sparse table.

    A state is a place in the table. Its move on a character class is at
    ``state + class``, and there only if ``owner`` names the state; else the
    phrase ends and ``restart[language, class]`` begins the next one.
    """

    languages: list[str]
    letters: str
    owner: np.ndarray
    target: np.ndarray
    roots: np.ndarray
    restart: np.ndarray
    phrase_bits: np.ndarray


@lru_cache(maxsize=2)
def character_classes(letters: str) -> np.ndarray:
    """The class of every code point: upper case counts as lower case."""
    known = np.frombuffer(bytes(chr(i).isalpha() for i in range(0x110000)), np.uint8)
    table = known.astype(np.min_scalar_type(len(letters) + 3)) * RARE
    for k, letter in enumerate(letters):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                table[ord(form)] = k + 3
    return table


def encode(text: str, classes: np.ndarray) -> np.ndarray:
    """Character classes of a text; a run of characters that aren't letters counts as one."""
    codes = classes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return codes[(codes != GAP) | (np.concatenate([[1], codes[:-1]]) != GAP)]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton that reads every substring of ``codes``."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[state] = q
        last = state
    return moves


def place_states(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place for each state such that no two moves share a slot; also the slots' owners and targets.

    States with many moves choose first, all of similar size at once and at
    random. Where none finds room in many tries the table grows. It has about two slots a move.
    """
    sizes = np.array([len(m) for m in moves])
    first = np.cumsum(sizes) - sizes
    letters = np.fromiter((c for m in moves for c in m), np.int64, sizes.sum())
    targets = np.fromiter((t for m in moves for t in m.values()), np.int64, sizes.sum())
    room, random = 2 * max(len(letters), len(moves)), np.random.default_rng(0)
    place, taken = np.full(len(moves), -1), np.zeros(room, bool)
    owner = np.full(room + width, -1)
    target = np.zeros(room + width, np.int64)
    rank = np.ceil(np.log2(sizes + 1))
    for size in np.unique(rank)[::-1]:
        waiting, misses = np.flatnonzero(rank == size), 0
        while len(waiting):
            tried = random.integers(0, room, len(waiting))
            which = np.repeat(np.arange(len(waiting)), sizes[waiting])
            move = np.arange(len(which)) - np.repeat(np.cumsum(sizes[waiting]) - sizes[waiting], sizes[waiting]) + first[waiting][which]
            slot = tried[which] + letters[move]
            # Of several states that want a slot or a place, one gets it.
            claims = np.zeros(len(owner), np.int64)
            claims[slot] = which
            refused = np.bincount(which, (owner[slot] >= 0) | (claims[slot] != which), len(waiting)) > 0
            claims[tried] = np.arange(len(waiting))
            refused |= taken[tried] | (claims[tried] != np.arange(len(waiting)))
            misses = misses + 1 if refused.all() else 0
            if misses == TRIES:
                # Past the end every slot is free for one state.
                tried[0], refused[0], misses = len(owner), False, 0
                slot = tried[which] + letters[move]
                room = len(owner) + 1
                owner, target = (np.concatenate([x, np.full(width + 1, fill)]) for x, fill in ((owner, -1), (target, 0)))
                taken = np.concatenate([taken, np.zeros(room - len(taken), bool)])
            kept = ~refused[which]
            owner[slot[kept]], target[slot[kept]] = tried[which[kept]], targets[move[kept]]
            taken[tried[~refused]] = True
            place[waiting[~refused]] = tried[~refused]
            waiting = waiting[refused]
    return place, owner, np.where(owner >= 0, place[target], 0)


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """One automaton for each language, over its sample texts."""
    samples = {k: v for k, v in sorted(samples.items()) if any(map(str.isalpha, "".join(v)))}
    letters = "".join(sorted({c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()}))
    classes, width = character_classes(letters), len(letters) + 3
    owners, targets, roots, restarts, bits, offset = [], [], [], [], [], 0
    for texts in samples.values():
        codes = encode(" ".join(texts), classes)
        moves = suffix_automaton(codes.tolist())
        place, owner, target = place_states(moves, width)
        restart = np.full(width, place[0])
        restart[list(moves[0])] = place[list(moves[0].values())]
        owners.append(np.where(owner >= 0, owner + offset, -1))
        targets.append(target + offset)
        roots.append(place[0] + offset)
        restarts.append(restart + offset)
        bits.append(np.log2(len(codes) + 1))
        offset += len(owner)
    kind = np.int32 if offset < 2**31 else np.int64
    joined = lambda parts: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return LanguageModel(list(samples), letters, joined(owners), joined(targets), np.array(roots, kind),
                         joined(restarts).reshape(-1, width), np.array(bits))


def count_phrases(codes: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each row needs in each language."""
    blocks = -(-np.diff(offsets) // BLOCK)
    rows = np.repeat(np.arange(len(blocks)), blocks)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = offsets[rows] + within * BLOCK
    at = starts[None, :] + np.arange(BLOCK)[:, None]
    read = np.where(at < offsets[rows + 1][None, :], codes[np.minimum(at, len(codes) - 1)], END).astype(model.owner.dtype)
    state = np.repeat(model.roots[:, None], len(rows), 1)
    phrases = np.ones(state.shape, model.owner.dtype)
    for column in read:
        at = state + column
        goes_on = model.owner.take(at) == state
        state = np.where(goes_on, model.target.take(at), model.restart.take(column, 1))
        phrases += ~goes_on & (column != END)
    return np.stack([np.bincount(rows, p, len(blocks)) for p in phrases], 1)


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and how far it leads (0 to 1); ``und`` and 0 without a letter."""
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if not model.languages:
        return languages, scores
    classes = character_classes(model.letters)
    for part in text_slices(texts):
        rows = [encode(bytes(part.data[a:b]).decode("utf-8", "replace"), classes)
                for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())]
        read = np.array([i for i, r in enumerate(rows) if r.any()], np.int64)
        if not len(read):
            continue
        codes = np.concatenate([rows[i] for i in read])
        offsets = np.concatenate([[0], np.cumsum([len(rows[i]) for i in read])])
        cost = count_phrases(codes, offsets, model) * model.phrase_bits
        best = cost.argmin(1)
        languages[part.first + read] = np.array(model.languages, object)[best]
        ranked = np.sort(cost, 1)
        scores[part.first + read] = 1 - ranked[:, 0] / ranked[:, 1] if ranked.shape[1] > 1 else 1.0
    return languages, scores


def fit(labelled: DataFrame, sample_rows: int = 64, sample_chars: int = 1000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample of ``labelled``.

    About ``sample_rows`` different texts of each language, picked by a hash of
    the text, give ``sample_chars`` characters each; ids play no part, and
    copies count once. The characters begin anywhere in the text, as many
    texts open with the same header. Rows without text or language are left out.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    totals = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not totals:
        return build_model({})
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, sample_rows / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    piece = F.substr("text", start, F.lit(sample_chars)).alias("text")
    picked = rows.where(place < share[F.col("lang")]).select("lang", piece).distinct()
    samples = defaultdict(list)
    for r in sorted(picked.collect()):
        samples[r.lang].append(r.text)
    return build_model(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document with ``lang_pred`` and ``score``.

    Null, empty and letterless texts give ``und`` and 0, as every text does
    when nothing was learned. Of languages that tie, the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_results(docs.select(*{*keep, "text"}), lambda batch: [*predict(batch["text"], shared.value)],
                        [StructField("lang_pred", StringType()), StructField("score", DoubleType())], keep)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in a language that the model can tell, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_where(docs, lambda batch: predict(batch["text"], shared.value)[0] != UNDETERMINED)
