"""Counts of short symbol sequences in documents, the statistics behind the n-gram models.

Texts are read as UTF-8 bytes with A-Z folded to a-z.  The most frequent bytes of the
training text become the symbols of a shared vocabulary, all other bytes one symbol, so a
model of fixed order has a fixed number of cells however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.buffers import Piece, pieces

_FOLD = np.arange(256)
_FOLD[65:91] += 32


def learn_vocabulary(texts: DataFrame, symbols: int) -> np.ndarray:
    """Symbol of every byte value: the ``symbols - 1`` most frequent bytes get 1, 2, ...; the rest 0."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for piece in pieces(batch.column(0)):
                total += np.bincount(piece.data, minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], ["byte", "n"])

    rows = texts.select("text").mapInArrow(histogram, "byte int, n long").groupBy("byte").agg(F.sum("n")).collect()
    counts = np.zeros(256, np.int64)
    for byte, n in rows:
        counts[_FOLD[byte]] += n
    frequent = np.argsort(-counts, kind="stable")[: symbols - 1]
    table = np.zeros(256, np.int64)
    table[frequent] = np.where(counts[frequent] > 0, np.arange(1, len(frequent) + 1), 0)
    return table[_FOLD]


def cells(piece: Piece, vocabulary: np.ndarray, symbols: int, order: int) -> np.ndarray:
    """For each byte, the index of (its ``order`` preceding symbols, its symbol) in a dense table.

    Places before the start of a document hold symbol 0.
    """
    codes = vocabulary[piece.data].astype(np.int32)
    index = codes.copy()
    starts = piece.offsets[:-1]
    for back in range(1, order + 1):
        before = np.zeros_like(codes)
        before[back:] = codes[:-back]
        for place in range(back):
            at = starts + place
            before[at[at < piece.offsets[1:]]] = 0
        index += before * np.int32(symbols**back)
    return index


def count_cells(texts: DataFrame, vocabulary: np.ndarray, symbols: int, order: int) -> dict[str, np.ndarray]:
    """Counts of every cell for each value of ``texts.model``, over all rows of ``(model, text)``.

    Each task sends its non-zero cells once; the result is bounded by models times cells.
    """
    size = symbols ** (order + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for model in batch.column("model").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("model"), model))
                total = totals.setdefault(model, np.zeros(size, np.int64))
                for piece in pieces(own.column("text"), 8 << 20):
                    total += np.bincount(cells(piece, vocabulary, symbols, order), minlength=size)
        for model, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([model] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                ["model", "cell", "n"],
            )

    found = texts.select("model", "text").mapInArrow(count, "model string, cell int, n long")
    rows = found.groupBy("model", "cell").agg(F.sum("n").alias("n")).toArrow()
    counts = {}
    for model in rows["model"].unique().to_pylist():
        own = rows.filter(pa.compute.equal(rows["model"], model))
        counts[model] = np.zeros(size, np.int64)
        counts[model][own["cell"].to_numpy()] = own["n"].to_numpy()
    return counts


def sum_by_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each document; 0 for an empty one."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
