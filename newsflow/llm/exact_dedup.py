"""Exact duplicate documents by progressive refinement.

Texts of a length that occurs once are unique; of the others, those whose beginning occurs
once are unique too.  Only the rest is read in full and grouped by a digest.  What moves
between machines are lengths and hashes, never texts.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from newsflow.llm.tables import broadcast_within, checkpointed
from newsflow.sources.tables import load_table

#: Characters of a text that the second step looks at.
BEGINNING = 64


@arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""
    whole = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([hashlib.sha256((text or b"").lower()).hexdigest() for text in whole], pa.string())


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(text_sha256, keep_id, group_size, keepers)`` for every text that more than one row has.

    ``keep_id`` is the largest ``doc_id`` of the group (null if none has one) and ``keepers``
    the number of rows with that id.  Texts are equal when they differ in A-Z case only.
    """
    text = F.coalesce("text", F.lit(""))
    begins = F.translate(F.substring(text, 1, BEGINNING), string.ascii_uppercase, string.ascii_lowercase)
    sized = docs.select("doc_id", "text", F.octet_length(text).alias("length"))
    lengths = checkpointed(sized.groupBy("length").count().where("count > 1").select("length"))
    headed = sized.join(broadcast_within(lengths, 16), "length", "left_semi")
    headed = headed.withColumn("head", F.xxhash64(begins))
    heads = checkpointed(headed.groupBy("length", "head").count().where("count > 1").select("length", "head"))
    alike = headed.join(broadcast_within(heads, 24), ["length", "head"], "left_semi")
    rows = alike.select("doc_id", text_digest("text").alias("text_sha256")).groupBy("text_sha256", "doc_id").count()
    groups = rows.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "count")).alias("keep"), F.sum("count").alias("group_size")
    )
    return checkpointed(
        groups.where("group_size > 1").select(
            "text_sha256", F.col("keep.doc_id").alias("keep_id"), "group_size", F.col("keep.count").alias("keepers")
        )
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Of equal texts the row with the largest ``doc_id`` is kept; null texts equal empty ones.
    Rows that repeat both text and id share their group's answer.
    """
    rows = docs.select("doc_id", text_digest("text").alias("text_sha256"))
    found = rows.join(duplicate_groups(docs), "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row for each text, the one with the largest ``doc_id``.

    All columns stay as they are.  Of rows that repeat both text and id, any one is kept.
    """
    groups = duplicate_groups(docs)
    rows = docs.select(F.struct("*").alias("row"), text_digest("text").alias("text_sha256"))
    found = rows.join(broadcast_within(groups, 128), "text_sha256", "left")
    kept = found.where("group_size is null or row.doc_id <=> keep_id")
    if not groups.where("keepers > 1").isEmpty():
        once = kept.where("keepers > 1").dropDuplicates(["text_sha256"])
        kept = kept.where("keepers is null or keepers = 1").unionByName(once)
    return kept.select("row.*")


def run_exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(load_table(spark, sf_dir, "documents"))
