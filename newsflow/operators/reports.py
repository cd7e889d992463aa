"""Text reports of linking results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_report_lines(matches: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """One line per article with a match: its ``(alias,TICKER)`` pairs in dictionary order.

    Pairs are joined by single spaces; a repeated dictionary row gives its pair twice.
    With ``terms`` (``news_id, terms``) each line is prefixed by the article's candidate
    terms joined by `` | `` and a tab.  Output ``news_id, line``.
    """
    pairs = matches.groupBy("news_id").agg(
        F.sort_array(F.collect_list(F.struct("alias_rank", "alias", "ticker"))).alias("_m")
    )
    text = F.array_join(
        F.transform("_m", lambda m: F.concat(F.lit("("), m["alias"], F.lit(","), m["ticker"], F.lit(")"))), " "
    )
    lines = pairs.select("news_id", text.alias("line"))
    if terms is not None:
        lines = lines.join(terms.select("news_id", "terms"), "news_id", "inner").select(
            "news_id", F.concat(F.array_join("terms", " | "), F.lit("\t"), F.col("line")).alias("line")
        )
    return lines
