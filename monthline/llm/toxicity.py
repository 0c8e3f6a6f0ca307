"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Only n-grams that tell the classes apart carry a weight, so a long text is
judged by the few it holds of those, each counted once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from monthline.llm.labelled import labelled_sample, sigmoid
from monthline.llm.text_arrays import TextSlice, mix, text_slices, with_results

ORDERS = range(3, 8)
BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each n-gram bucket, most of them zero."""

    weights: np.ndarray
    bias: float


@lru_cache(maxsize=1)
def lower_case() -> np.ndarray:
    """The lower-case form of each code point, where that is one code point."""
    forms = (chr(i).lower() for i in range(0x110000))
    return np.fromiter((ord(f) if len(f) == 1 else i for i, f in enumerate(forms)), np.uint32, 0x110000)


def ngrams(part: TextSlice, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of row and n-gram bucket, sorted; with ``wanted``, only buckets where it is true."""
    codes = lower_case()[np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)].astype(np.uint64)
    chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.offsets]
    row = np.repeat(np.arange(part.rows), np.diff(chars))
    end = chars[row + 1]
    hashed, pairs = codes, []
    for n in range(2, max(ORDERS) + 1):
        if len(codes) < n:
            break
        hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
        if n in ORDERS:
            bucket = (mix(hashed) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            inside = np.arange(n, len(codes) + 1) <= end[:len(bucket)]
            if wanted is not None:
                inside &= wanted[bucket]
            at = np.flatnonzero(inside)
            pairs.append(row[at] << BUCKET_BITS | bucket[at])
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return pairs >> BUCKET_BITS, pairs & BUCKETS - 1


def all_ngrams(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    found = [(part.first + row, bucket) for part in text_slices(texts) for row, bucket in [ngrams(part, wanted)]]
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (np.zeros(0, int),) * 2


def fit_texts(texts: pa.Array, toxic: np.ndarray, features: int = 6000, steps: int = 200, penalty: float = 1e-3) -> ToxicityModel:
    """Log-count ratios of the most telling n-grams, then logistic regression on them."""
    weights, positive = np.zeros(BUCKETS, np.float32), toxic.sum()
    if not 0 < positive < len(toxic):
        # With one class there is nothing to tell apart.
        return ToxicityModel(weights, 4.0 * (2 * bool(positive) - 1))
    in_toxic, in_all = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for part in text_slices(texts):
        row, bucket = ngrams(part)
        in_toxic += np.bincount(bucket, toxic[part.first + row], BUCKETS)
        in_all += np.bincount(bucket, minlength=BUCKETS)
    p, q = (in_toxic + 1) / (positive + 2), (in_all - in_toxic + 1) / (len(toxic) - positive + 2)
    ratio = np.log(p / q)
    telling = np.abs(p - q) / np.sqrt(p * (1 - p) / positive + q * (1 - q) / (len(toxic) - positive))
    chosen = np.sort(np.argsort(-telling, kind="stable")[:features])
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    row, bucket = all_ngrams(texts, column >= 0)
    column, scale = column[bucket], ratio[chosen]
    w, b = np.zeros(len(chosen)), 0.0
    balance = np.where(toxic == 1, 0.5 / positive, 0.5 / (len(toxic) - positive))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        off = (sigmoid(np.bincount(row, (w * scale)[column], len(toxic)) + b) - toxic) * balance
        slope = np.append(np.bincount(column, off[row], len(w)) * scale + penalty * w, off.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    weights[chosen] = w * scale
    return ToxicityModel(weights, float(b))


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> ToxicityModel:
    """Learn from ``text`` and ``labels.toxic``, on about ``rows_per_class`` documents of each class."""
    rows, toxic = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows_per_class)
    return fit_texts(rows["text"], toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``score``, the likelihood (0 to 1) that a text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[np.ndarray]:
        weights = shared.value.weights
        row, bucket = all_ngrams(batch["text"], weights != 0)
        return [sigmoid(np.bincount(row, weights[bucket], batch.num_rows) + shared.value.bias)]

    return with_results(docs, compute, [StructField("score", DoubleType())], keep)
