"""Curation of the alias dictionary: curated edits and stop-word pruning.

Edits and stop words are small curated lists; they are joined to the dictionary with
anti-joins (broadcast when their size is checked small), so the dictionary itself is
streamed once and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.operators.common import broadcast_if_small
from newsflow.operators.linking import dictionary

_TRIM_WS = r"^\s+|\s+$"


def stop_word_set(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Stop words trimmed of surrounding white space, lower-cased, blanks dropped, deduplicated."""
    w = F.lower(F.regexp_replace(F.col(col), _TRIM_WS, ""))
    return stop_words.select(w.alias("stop")).where(F.col("stop").isNotNull() & (F.col("stop") != "")).distinct()


def prune_aliases(aliases: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove entries whose alias (as stored) or lower-cased ticker is a stop word."""
    d = dictionary(aliases)
    stop = broadcast_if_small(stop_word_set(stop_words))
    d = d.join(stop, d["alias"] == stop["stop"], "left_anti")
    d = d.join(stop, F.lower(d["ticker"]) == stop["stop"], "left_anti")
    return d.select("alias", "ticker", "alias_rank")


def _normalised_edits(edits: DataFrame) -> DataFrame:
    return edits.select(
        "edit_id", F.lower(F.regexp_replace(F.col("action"), _TRIM_WS, "")).alias("action"), "alias", "ticker"
    )


def patch_aliases(aliases: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply curated removals, then additions, to the dictionary.

    A removal with a ticker deletes the rows equal in alias and ticker; one without a
    ticker deletes every row of that alias.  An addition appends a pair that is not
    present after the removals, once, ranked after all original rows in edit order.
    Original rows keep ``alias_rank = alias_pos``; repeated edits act once.
    """
    d = dictionary(aliases)
    e = _normalised_edits(edits)
    removals = e.where(F.col("action") == "remove")
    drop_alias = broadcast_if_small(removals.where(F.col("ticker").isNull()).select(F.col("alias").alias("_a")).distinct())
    drop_pair = broadcast_if_small(
        removals.where(F.col("ticker").isNotNull()).select(F.col("alias").alias("_a"), F.col("ticker").alias("_t")).distinct()
    )
    kept = d.join(drop_alias, d["alias"] == drop_alias["_a"], "left_anti")
    kept = kept.join(drop_pair, (kept["alias"] == drop_pair["_a"]) & (kept["ticker"] == drop_pair["_t"]), "left_anti")

    adds = (
        e.where((F.col("action") == "add") & F.col("alias").isNotNull() & F.col("ticker").isNotNull())
        .groupBy("alias", "ticker").agg(F.min("edit_id").alias("edit_id"))
    )
    present = kept.select(F.col("alias").alias("_a"), F.col("ticker").alias("_t")).distinct()
    adds = adds.join(present, (adds["alias"] == present["_a"]) & (adds["ticker"] == present["_t"]), "left_anti")
    # One number travels to the driver: the largest original rank.
    top = d.agg(F.max("alias_rank")).first()[0]
    top = int(top) if top is not None else 0
    # The curated list is small and fixed, so numbering it in one ordered pass is cheap.
    ranked = adds.select(
        "alias", "ticker",
        (F.lit(top) + F.row_number().over(Window.orderBy("edit_id"))).cast("bigint").alias("alias_rank"),
    )
    return kept.select("alias", "ticker", "alias_rank").unionByName(ranked)


def curate_aliases(aliases: DataFrame, edits: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The curated dictionary: curated edits applied, then stop-word aliases and tickers dropped."""
    return prune_aliases(patch_aliases(aliases, edits), stop_words)
