"""Text quality from histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.buffers import Piece, SpanHashes, byte_set, pieces, words
from newsflow.llm.contexts import sum_by_document
from newsflow.llm.tables import fold, labelled_sample
from newsflow.sources.tables import load_table

#: At most about this many labelled documents are read to learn the model.
SAMPLE_ROWS = 10_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 80, 4, 64, 0.1, 2.0

SPACES = byte_set((0x09, 0x0D), (0x20, 0x20))
_LINE_ENDS = byte_set((0x0A, 0x0A))
#: Byte classes whose shares of a text are statistics.
CLASSES = {
    "upper": byte_set((0x41, 0x5A)),
    "lower": byte_set((0x61, 0x7A)),
    "digit": byte_set((0x30, 0x39)),
    "stop": byte_set((0x2E, 0x2E), (0x2C, 0x2C)),
    "mark": byte_set((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "space": SPACES,
    "other": byte_set((0x80, 0xFF)),
}
STATISTICS = ["bytes", *CLASSES, "words", "word_bytes", "distinct_words", "line_words", "distinct_lines"]


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of different hashes of each document."""
    return np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])], float)


def statistics(piece: Piece) -> np.ndarray:
    """The ``STATISTICS`` of every document of a piece; all 0 for an empty text."""
    size = np.diff(piece.offsets)
    hashes = SpanHashes(piece.data)
    terms, lines = words(piece, SPACES), words(piece, _LINE_ENDS)
    n_terms, n_lines = np.diff(terms.bounds), np.diff(lines.bounds)
    columns = [np.log1p(size)]
    columns += [sum_by_document(flags[piece.data], piece.offsets) / np.maximum(size, 1) for flags in CLASSES.values()]
    columns += [np.log1p(n_terms), size / np.maximum(n_terms, 1)]
    columns += [distinct(hashes.of(terms.starts, terms.ends), terms.bounds) / np.maximum(n_terms, 1)]
    columns += [n_terms / np.maximum(n_lines, 1)]
    columns += [distinct(hashes.of(lines.starts, lines.ends), lines.bounds) / np.maximum(n_lines, 1)]
    return np.stack(columns, 1)


class Trees(NamedTuple):
    """Complete trees of one depth as arrays: node ``k`` is followed by ``2k + 1`` and ``2k + 2``."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1; all rows walk down each tree together."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; splits are searched on histograms of binned statistics."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column, "left") for edge, column in zip(edges, rows.T)], 1)
    width, inner = rows.shape[1], 2**DEPTH - 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    features, thresholds, values = [], [], []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, n = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            sums = [
                np.bincount(cell.ravel(), np.repeat(x, width), n * width * BINS).reshape(n, width, BINS).cumsum(2)
                for x in (gradient, weight)
            ]
            (g, w), (all_g, all_w) = sums, (x[:, :, -1:] for x in sums)
            gain = g**2 / (w + 1) + (all_g - g) ** 2 / (all_w - w + 1) - all_g**2 / (all_w + 1)
            gain = np.where((w < LEAST_WEIGHT) | (all_w - w < LEAST_WEIGHT), 0, gain).reshape(n, -1)
            for k, best in enumerate(gain.argmax(1)):
                column, place = divmod(int(best), BINS)
                if gain[k, best] > 1e-6 and place < len(edges[column]):
                    feature[first + k], threshold[first + k] = column, edges[column][place]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Trees(start, np.array(features), np.array(thresholds), np.array(values))


def learn_quality(docs: DataFrame, labels: DataFrame, training) -> Trees:
    """Trees learned from a bounded sample of the labelled documents that ``training`` selects."""
    sample = labelled_sample(docs, labels, "quality", training, SAMPLE_ROWS).toArrow()
    if not len(sample):
        raise ValueError("no labelled documents to learn from")
    rows = np.concatenate([statistics(piece) for piece in pieces(sample["text"].combine_chunks())])
    return fit_trees(rows, sample["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; null texts are scored like empty ones.

    Only ``text`` is used.  Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(statistics(piece)) for piece in pieces(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.select("doc_id", score("text").alias("score"))


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from learning.

    Good documents are the rule, so a score of 0.3 is enough to keep one.
    """
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = score_quality(docs, learn_quality(docs, labels, ~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
