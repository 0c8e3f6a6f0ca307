"""Small made-up documents with everything that real tables hold at some place."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, matches int"
WORDS = {"en": "the cat sat on a mat and then it ran into our garden with the other cats".split(),
         "de": "der Hund lief über die Straße und dann bellte er sehr laut für seine Freunde".split()}


def passage(seed: int, words: int = 60, lang: str = "en") -> str:
    """Invented prose: the same seed gives the same text."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "s", "ing", str(pick.randrange(99))]) for _ in range(words))


def rows() -> list[tuple]:
    """Null ids and texts, empty and blank texts, copies, repeated rows, shared lines and passages, one long text."""
    shared, line = passage(1), "This line stands in Several documents."
    texts = [None, "", " ", "\n\n", "a", "A\tb\r\n  c ", passage(2), passage(2), passage(3, 4000), shared,
             f"{passage(4)}\n{line}\n{shared}", f"{line}  \n{passage(5)}\n{line.upper()}", f"{shared}\n{passage(6)} é ü — <|endoftext|> x",
             "x" * 900, passage(7, 80, "de"), passage(8, 80, "de") + "  zwei Leerzeichen", "... 123 !!"]
    out = [(i, t, "de" if i in (14, 15) else "en", "made-up", len(t or ""), "other", i) for i, t in enumerate(texts)]
    return [*out, out[9], (None, shared, None, None, None, None, None), (None, None, None, None, None, None, None)]


def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)
