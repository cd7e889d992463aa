"""Linking articles to companies through the alias dictionary.

Matching explodes each article's distinct candidate terms and hash-joins them to the
dictionary, instead of testing every alias against every article: the cost grows with
the number of terms, not terms x aliases.  The dictionary is a dimension table; it is
broadcast when its size is checked to be small, otherwise the join shuffles on the
term, where adaptive execution splits a hot term (a company named in many titles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import (
    keyword_pieces,
    keyword_tokens,
    ngrams,
    remove_stop_words,
    tokenize,
    unwrap_keyword_list,
)
from newsflow.operators.common import broadcast_if_small


def dictionary(aliases: DataFrame) -> DataFrame:
    """The alias dictionary as ``(alias, ticker, alias_rank)``.

    Accepts the stored table (``alias_pos``) or an already ranked one (``alias_rank``).
    Without any order column, rows are ranked by ``(alias, ticker)``.
    """
    if "alias_rank" in aliases.columns:
        return aliases.select("alias", "ticker", F.col("alias_rank").cast("bigint").alias("alias_rank"))
    if "alias_pos" in aliases.columns:
        return aliases.select("alias", "ticker", F.col("alias_pos").cast("bigint").alias("alias_rank"))
    from pyspark.sql import Window

    w = Window.orderBy("alias", "ticker")
    return aliases.select("alias", "ticker", F.row_number().over(w).cast("bigint").alias("alias_rank"))


def with_candidate_terms(news: DataFrame, title_col: str = "news_title", keywords_col: str = "keywords") -> DataFrame:
    """Add ``terms``: cleaned title tokens, their 2/3/4-grams, then the raw keyword pieces.

    A missing title contributes no tokens; the keywords still count.  The cleaned
    tokens are computed in their own projection so the n-gram expressions reuse them
    instead of re-tokenising the title.
    """
    title = F.col(title_col)
    staged = news.withColumns({
        "_cleaned": F.when(title.isNull(), F.array().cast("array<string>")).otherwise(remove_stop_words(tokenize(title))),
        "_kw": keyword_pieces(unwrap_keyword_list(F.col(keywords_col))),
    })
    c = F.col("_cleaned")
    terms = F.concat(c, ngrams(c, 2), ngrams(c, 3), ngrams(c, 4), F.col("_kw"))
    return staged.withColumn("terms", terms).drop("_cleaned", "_kw")


def match_aliases(
    news: DataFrame,
    aliases: DataFrame,
    carry: tuple[str, ...] = ("news_title",),
    title_col: str = "news_title",
    keywords_col: str = "keywords",
) -> DataFrame:
    """Pair each article with every dictionary row whose alias equals one of its terms.

    Exact, case-sensitive equality.  A term repeated in one article counts once; a
    dictionary row repeated in the dictionary matches twice.  Articles without a match
    give no rows.  Output: ``news_id``, the ``carry`` columns, ``alias``, ``ticker``,
    ``alias_rank``.
    """
    dict_df = dictionary(aliases).where(F.col("alias").isNotNull())
    terms = with_candidate_terms(
        news.where(F.col(keywords_col).isNotNull()).select("news_id", *dict.fromkeys((*carry, title_col, keywords_col))),
        title_col, keywords_col,
    )
    exploded = terms.select("news_id", *carry, F.explode(F.array_distinct("terms")).alias("term"))
    matched = exploded.join(broadcast_if_small(dict_df), F.col("term") == F.col("alias"), "inner")
    return matched.select("news_id", *carry, "alias", "ticker", "alias_rank")


def resolve_unique_ticker(matches: DataFrame, count: str = "rows", carry: tuple[str, ...] = ()) -> DataFrame:
    """Keep articles linked to exactly one company and give that ticker.

    ``count="rows"`` keeps an article with exactly one matching dictionary row (two
    aliases of one company drop it); ``count="tickers"`` keeps one with exactly one
    distinct ticker.  One aggregation keyed by ``news_id`` with map-side partial counts.
    """
    if count not in ("rows", "tickers"):
        raise ValueError("count must be 'rows' or 'tickers'")
    # collect_set keeps the per-article ticker set (a handful of values) in a hash-based
    # object aggregate; string min/max would force a sort-based aggregate.
    aggs = [F.count(F.lit(1)).alias("_n"), F.collect_set("ticker").alias("_t")]
    aggs += [F.first(c).alias(c) for c in carry]
    g = matches.groupBy("news_id").agg(*aggs)
    keep = (F.col("_n") == 1) if count == "rows" else (F.size("_t") == 1)
    return g.where(keep).select("news_id", F.element_at("_t", 1).alias("ticker"), *carry)


def resolve_first_ticker(matches: DataFrame) -> DataFrame:
    """Link each article with any match to its first match in dictionary order."""
    g = matches.groupBy("news_id").agg(
        F.array_min(F.collect_list(F.struct("alias_rank", "ticker", "alias"))).alias("m")
    )
    return g.select("news_id", "m.ticker", "m.alias", "m.alias_rank")


def match_keyword_aliases(news: DataFrame, aliases: DataFrame) -> DataFrame:
    """Prototype linking on keyword tokens only; articles without a match keep ``[]``.

    Output ``news_id, keywords, tickers`` with tickers sorted ascending, repeats kept.
    """
    dict_df = dictionary(aliases).where(F.col("alias").isNotNull()).select("alias", "ticker")
    base = news.where(F.col("keywords").isNotNull()).select("news_id", "keywords")
    toks = base.select("news_id", "keywords", F.explode_outer(F.array_distinct(keyword_tokens("keywords"))).alias("tok"))
    joined = toks.join(broadcast_if_small(dict_df), F.col("tok") == F.col("alias"), "left")
    g = joined.groupBy("news_id").agg(
        F.first("keywords").alias("keywords"),
        F.array_sort(F.collect_list("ticker")).alias("tickers"),
    )
    return g


def enrich_ticker_info(df: DataFrame, info: DataFrame) -> DataFrame:
    """Attach sector, category and industry group; tickers absent from the taxonomy drop."""
    info_cols = info.select("ticker", "sector", "category", "industry_group")
    return df.join(broadcast_if_small(info_cols), "ticker", "inner")
