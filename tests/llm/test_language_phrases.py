"""Phrase counts against a plain greedy search, over made-up words of many alphabets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from monthline.llm import language


def words(pick: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(pick.choices(letters, k=pick.randrange(1, 9))) for _ in range(n))


def phrases(text: str, sample: str) -> int:
    """Each phrase is the longest stretch that the sample holds."""
    count, phrase = 1, ""
    for c in text:
        if phrase + c in sample:
            phrase += c
        else:
            count, phrase = count + 1, c if c in sample else ""
    return count


@pytest.mark.parametrize("n_letters", [2, 30, 900])
def test_phrases_equal_a_plain_search(n_letters):
    pick = random.Random(n_letters)
    alphabets = ["".join(chr(start + i) for i in range(n_letters)) for start in (0x4E00, 0x4E00 + n_letters // 2, 0xAC00)]
    samples = {f"language {k}": [words(pick, a, 150), words(pick, a, 150)] for k, a in enumerate(alphabets)}
    model = language.build_model(samples)
    texts = [words(pick, a, 20) for a in alphabets for _ in range(4)] + [words(pick, "".join(alphabets) + "xyz", 20)]
    codes = [language.encode(t, language.character_classes(model.letters)) for t in texts]
    got = language.count_phrases(np.concatenate(codes), np.cumsum([0, *map(len, codes)]), model)
    assert max(map(len, texts)) < language.BLOCK
    assert got.tolist() == [[phrases(t, " ".join(s)) for s in samples.values()] for t in texts]


def test_many_languages_stay_small_and_apart():
    """Sixty languages with letters of their own: every one is told by them, and the model grows with the samples alone."""
    pick = random.Random(3)
    alphabets = ["".join(chr(0x4E00 + 40 * k + i) for i in range(40)) for k in range(60)]
    samples = {f"{k:02d}": [words(pick, a, 400)] for k, a in enumerate(alphabets)}
    model = language.build_model(samples)
    found, scores = language.predict(pa.array([words(pick, a, 15) for a in alphabets]), model)
    assert found.tolist() == sorted(samples) and scores.min() > 0
    letters = sum(len(t) for texts in samples.values() for t in texts)
    # An automaton has at most three moves a letter, and the table two slots a move beside a row of all classes.
    assert len(model.owner) < 2 * 3 * letters + 2 * model.restart.size
