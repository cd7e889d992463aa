"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.session import checkpoint_root, scratch_path

#: A join side is sent whole to every task only up to this many bytes.
BROADCAST_BYTES = 32 << 20


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared checkpoint folder.

    Its columns are packed, so many rows of hashes and numbers take a fraction of a checkpoint's disk.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a checkpointed frame of fixed-width rows for broadcast if it fits ``max_bytes``.

    Beyond the bound the frame comes back unmarked and Spark shuffles both sides.
    """
    return F.broadcast(df) if df.count() * row_bytes <= max_bytes else df


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document, from its id alone."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, max_rows: int) -> DataFrame:
    """``(text, label)`` of at most about ``max_rows`` labelled documents, chosen by a hash of their id.

    The choice is made on the labels before any text is read and is the same on every run.
    Rows without an id or a label take no part; of repeated ids the highest label counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & training)
    known = checkpointed(known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    share = max_rows / max(known.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    chosen = known.where(draw < share) if share < 1 else known
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
