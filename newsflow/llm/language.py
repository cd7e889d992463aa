"""Language identification by prediction by partial matching (PPM).

One byte-context model per language is learned from labelled documents.  A text is
assigned to the language whose frozen model would encode it in the fewest bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.buffers import pieces
from newsflow.llm.contexts import cells, count_cells, learn_vocabulary, sum_by_document
from newsflow.llm.tables import fold
from newsflow.sources.tables import load_table

#: Distinct symbols of the context trees, and the longest context.
SYMBOLS, ORDER = 64, 2
UNDETERMINED = "und"


def code_lengths(counts: np.ndarray, symbols: int, order: int) -> np.ndarray:
    """Bits that PPM needs for each (context, symbol), as a table over all longest contexts.

    A context of total count n with q distinct symbols gives a seen symbol count/(n+q) and
    the escape to the next shorter context q/(n+q).  Symbols seen in a longer context are
    excluded from the shorter ones; after the empty context the remaining symbols are
    equally likely.
    """
    bits = np.zeros((symbols**order, symbols))
    open_ = np.ones(bits.shape, bool)
    level = counts.reshape(-1, symbols)
    for length in range(order, -1, -1):
        repeated = np.tile(level, (symbols ** (order - length), 1)) * open_
        total, distinct = repeated.sum(1, keepdims=True), (repeated > 0).sum(1, keepdims=True)
        hit = repeated > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            here, escape = -np.log2(repeated / (total + distinct)), -np.log2(distinct / (total + distinct))
        bits = np.where(hit, bits + here, np.where(open_ & (total > 0), bits + escape, bits))
        open_ &= ~hit
        if length:
            level = level.reshape(symbols, -1, symbols).sum(0)
    left = np.maximum(open_.sum(1, keepdims=True), 1)
    return np.where(open_, bits + np.log2(left), bits).reshape(-1).astype(np.float32)


class LanguageModels:
    """Context trees of several languages, compiled to one table of code lengths each."""

    def __init__(self, vocabulary: np.ndarray, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.vocabulary = vocabulary
        self.bits = np.stack([code_lengths(counts[x], SYMBOLS, ORDER) for x in self.languages], 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the shortest code's language and its share of probability, per text."""
        best, score = [], []
        for piece in pieces(texts):
            bits = self.bits[cells(piece, self.vocabulary, SYMBOLS, ORDER)]
            totals = np.stack([sum_by_document(bits[:, k], piece.offsets) for k in range(len(self.languages))], 1)
            best.append(totals.argmin(1))
            over = np.minimum(totals - totals.min(1, keepdims=True), 1000.0)
            score.append(1 / np.exp2(-over).sum(1))
        return np.concatenate(best), np.concatenate(score)


def fit_languages(texts: DataFrame) -> LanguageModels:
    """Learn one model per value of ``lang`` from all rows of ``(text, lang)`` that have both."""
    known = texts.where("lang is not null and text is not null").select(F.col("lang").alias("model"), "text")
    vocabulary = learn_vocabulary(known, SYMBOLS)
    counts = count_cells(known, vocabulary, SYMBOLS, ORDER)
    if not counts:
        raise ValueError("no text with a known language to learn from")
    return LanguageModels(vocabulary, counts)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    Texts that are null or have no letter get ``und`` and score 0.  Only the text is used.
    Repeated rows and null ids are scored like any other row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not len(texts):
            return pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))
        best, score = model.predict(texts)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", letters.alias("letters"), predict("text").alias("found"))
    return found.select(
        "doc_id",
        F.when(F.col("letters"), F.col("found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
    )


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    models = fit_languages(docs.where(~held_out))
    return identify_language(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
