"""Text quality by a factorisation machine.

Its inputs are hashed words, statistics of a text's structure and numeric
metadata columns. Each input has a weight and a short vector, and every pair
of inputs interacts by the product of their vectors. All pairs are summed in
linear time: half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from monthline.llm.labelled import labelled_sample, sigmoid
from monthline.llm.text_arrays import LOWER, TextSlice, byte_class, runs, segment_hashes, text_slices, with_results

WORD_BITS = 16
RANK = 8
SPACE = byte_class((0x09, 0x0D), (0x20, 0x20))
#: Kinds of bytes whose share of a text is a statistic.
KINDS = {"upper": byte_class((0x41, 0x5A)), "digit": byte_class((0x30, 0x39)), "blank": SPACE,
         "newline": byte_class((0x0A, 0x0A)), "wide": byte_class((0x80, 0xFF)), "stop": byte_class((0x2C, 0x2C), (0x2E, 0x2E)),
         "mark": byte_class((0x21, 0x2B), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))}
STATISTICS = [*KINDS, "size", "word_size", "distinct_words", "repeated_words", "top_word"]


@dataclass(frozen=True)
class QualityModel:
    """``weights[i]`` holds the weight of input ``i``, then its vector; statistics come after the words."""

    bias: float
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]


def describe(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value (of unit length by row) of its words, and the statistics of each row."""
    starts, ends = runs(part, ~SPACE[part.data])
    sizes, words = np.diff(part.offsets), np.diff(np.searchsorted(starts, part.offsets))
    row = np.repeat(np.arange(part.rows), words)
    hashed = segment_hashes(LOWER[part.data], starts, ends)
    repeated = np.append(hashed[1:] == hashed[:-1], False) & (np.append(row[1:], -1) == row)
    pair, count = np.unique(row << WORD_BITS | (hashed >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    row_of_pair, bucket = pair >> WORD_BITS, pair & (1 << WORD_BITS) - 1
    value = np.log1p(count)
    value /= np.sqrt(np.bincount(row_of_pair, value**2, part.rows))[row_of_pair]
    most = np.zeros(part.rows)
    np.maximum.at(most, row_of_pair, count)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[part.data])])[part.offsets]) / np.maximum(sizes, 1)
    per_word = lambda x: x / np.maximum(words, 1)
    statistics = np.stack([*map(share, KINDS.values()), np.log1p(sizes), np.log1p(per_word(sizes)),
                           per_word(np.bincount(row_of_pair, minlength=part.rows)),
                           per_word(np.bincount(row, repeated, part.rows)), per_word(most)], 1)
    return row_of_pair, bucket, value, statistics


def inputs(batch: pa.RecordBatch | pa.Table, metadata: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The inputs of all rows; a missing or negative metadata value counts as zero, others by their logarithm."""
    rows, buckets, values, statistics = [], [], [], [np.zeros((0, len(STATISTICS)))]
    for part in text_slices(batch["text"]):
        row, bucket, value, found = describe(part)
        rows.append(part.first + row)
        buckets.append(bucket)
        values.append(value)
        statistics.append(found)
    extra = [np.log1p(np.nan_to_num(np.maximum(np.asarray(batch[c]).astype(float), 0))) for c in metadata]
    joined = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
    return joined(rows, np.int64), joined(buckets, np.int64), joined(values, float), np.column_stack([np.concatenate(statistics), *extra])


def interactions(row: np.ndarray, bucket: np.ndarray, value: np.ndarray, dense: np.ndarray,
                 weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output for each row without the bias, and the summed vectors."""
    words = 1 << WORD_BITS
    begins = np.searchsorted(row, np.arange(len(dense) + 1))
    terms = np.concatenate([weights[bucket] * value[:, None], np.zeros((1, weights.shape[1]))])
    full = np.diff(begins) > 0
    sums = np.where(full[:, None], np.add.reduceat(terms, begins[:-1]), 0) + dense @ weights[words:]
    squares = np.where(full, np.add.reduceat((terms[:, 1:]**2).sum(1), begins[:-1]), 0) + dense**2 @ (weights[words:, 1:]**2).sum(1)
    return sums[:, 0] + 0.5 * ((sums[:, 1:]**2).sum(1) - squares), sums[:, 1:]


def fit_rows(table: pa.Table, good: np.ndarray, metadata: tuple[str, ...] = (), passes: int = 12, batch_rows: int = 128,
             penalty: float = 1e-4, seed: int = 7) -> QualityModel:
    """Gradient steps over small batches, with both classes weighing the same."""
    row, bucket, value, dense = inputs(table, metadata)
    centre, spread = (dense.mean(0), dense.std(0) + 1e-6) if len(dense) else (np.zeros(dense.shape[1]), np.ones(dense.shape[1]))
    random, words = np.random.default_rng(seed), 1 << WORD_BITS
    weights = np.column_stack([np.zeros(words + dense.shape[1]), random.normal(0, 0.02, (words + dense.shape[1], RANK))])
    positive = good.sum()
    if not 0 < positive < len(good):
        return QualityModel(4.0 * (2 * bool(positive) - 1), weights * 0, centre, spread, metadata)
    dense = np.clip((dense - centre) / spread, -4, 4)
    begins, bias, scale = np.searchsorted(row, np.arange(len(good) + 1)), 0.0, np.full(weights.shape, 1e-8)
    balance = np.where(good == 1, 0.5 / positive, 0.5 / (len(good) - positive)) * len(good)
    for _ in range(passes):
        order = random.permutation(len(good))
        for chosen in np.array_split(order, max(1, len(order) // batch_rows)):
            sizes = begins[chosen + 1] - begins[chosen]
            at = np.repeat(begins[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            r, k, x, d = np.repeat(np.arange(len(chosen)), sizes), bucket[at], value[at], dense[chosen]
            output, sums = interactions(r, k, x, d, weights)
            off = (sigmoid(output + bias) - good[chosen]) * balance[chosen] / len(chosen)
            inner = off[r, None] * np.column_stack([x, x[:, None] * sums[r] - x[:, None]**2 * weights[k, 1:]])
            used, place = np.unique(k, return_inverse=True)
            slope = np.stack([np.bincount(place, c, len(used)) for c in inner.T], 1)
            outer = np.column_stack([d.T @ off, d.T @ (off[:, None] * sums) - (d**2).T @ off[:, None] * weights[words:, 1:]])
            used, slope = np.append(used, np.arange(words, len(weights))), np.concatenate([slope, outer])
            slope += penalty * weights[used]
            scale[used] += slope**2
            weights[used] -= 0.05 * slope / np.sqrt(scale[used])
            bias -= 0.05 * off.sum()
    return QualityModel(float(bias), weights.astype(np.float32), centre, spread, metadata)


def fit(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), rows_per_class: int = 2000) -> QualityModel:
    """Learn from ``text``, the ``metadata`` columns and ``labels.quality`` of about ``rows_per_class`` documents each."""
    return fit_rows(*labelled_sample(docs.select("doc_id", "text", *metadata), labels, "quality", rows_per_class), metadata)


def likelihood(batch: pa.RecordBatch | pa.Table, model: QualityModel) -> np.ndarray:
    row, bucket, value, dense = inputs(batch, model.metadata)
    dense = np.clip((dense - model.centre) / model.spread, -4, 4)
    return sigmoid(interactions(row, bucket, value, dense, model.weights)[0] + model.bias)


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``score``, the likelihood (0 to 1) that a text is good; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_results(docs, lambda batch: [likelihood(batch, shared.value)], [StructField("score", DoubleType())], keep)
