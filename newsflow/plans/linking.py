"""Jobs that link articles to companies and report on the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.linking import (
    enrich_ticker_info,
    match_aliases,
    match_keyword_aliases,
    resolve_first_ticker,
    resolve_unique_ticker,
    with_candidate_terms,
)
from newsflow.operators.reports import match_report_lines
from newsflow.operators.stats import ticker_day_matrix, ticker_mention_counts
from newsflow.plans.labeling import linkable_articles, linked_events
from newsflow.plans import sql_parts
from newsflow.session import scratch_path
from newsflow.sources.sinks import write_text_lines
from newsflow.sources.tables import load_table


def _news_and_aliases(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return linkable_articles(load_table(spark, root, "articles")), load_table(spark, root, "aliases")


def run_match_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Every (article, dictionary row) pair whose alias equals one of the article's terms."""
    news, aliases = _news_and_aliases(spark, root)
    return match_aliases(news, aliases, carry=("news_title",))


def run_match_keyword_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Prototype linking on keyword tokens only, one row per article."""
    news, aliases = _news_and_aliases(spark, root)
    return match_keyword_aliases(news, aliases)


def run_resolve_unique_ticker(spark: SparkSession, root: str, count: str = "rows") -> DataFrame:
    """Articles linked to exactly one company, with its ticker."""
    news, aliases = _news_and_aliases(spark, root)
    return resolve_unique_ticker(match_aliases(news, aliases, carry=()), count=count)


def run_resolve_first_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Each article with any match, linked to its first match in dictionary order."""
    news, aliases = _news_and_aliases(spark, root)
    return resolve_first_ticker(match_aliases(news, aliases, carry=()))


def run_enrich_ticker_info(spark: SparkSession, root: str) -> DataFrame:
    """Singly-linked articles with the sector, category and group of their company."""
    news, aliases = _news_and_aliases(spark, root)
    resolved = resolve_unique_ticker(match_aliases(news, aliases, carry=()))
    return enrich_ticker_info(resolved, load_table(spark, root, "ticker_info")).select(
        "news_id", "ticker", "sector", "category", "industry_group"
    )


def run_ticker_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tickers ranked by their number of alias matches."""
    news, aliases = _news_and_aliases(spark, root)
    return ticker_mention_counts(match_aliases(news, aliases, carry=()))


def run_ticker_day_matrix(spark: SparkSession, root: str, tickers: list[str] | None = None) -> DataFrame:
    """Singly-linked article counts per day for the busiest tickers, every cell present."""
    news, aliases = _news_and_aliases(spark, root)
    return ticker_day_matrix(linked_events(news, aliases), tickers)


def report_lines(news: DataFrame, aliases: DataFrame, detail: bool = False) -> DataFrame:
    """``(news_id, line)`` match-report lines for the given parsed articles."""
    matches = match_aliases(news, aliases, carry=())
    terms = with_candidate_terms(news.select("news_id", "news_title", "keywords")) if detail else None
    return match_report_lines(matches, terms)


def run_matched_ticker_report(spark: SparkSession, root: str, day: str = "2023-03-17", detail: bool = False,
                              out: str | None = None) -> DataFrame:
    """Write the match report of one day's articles as plain text: one line per article with a match."""
    path = out or scratch_path(spark, "day-match-report")
    news, aliases = _news_and_aliases(spark, root)
    news = news.where(F.to_date("news_ts") == F.lit(day).cast("date"))
    write_text_lines(report_lines(news, aliases, detail), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def run_match_report_lines(spark: SparkSession, root: str, detail: bool = False) -> DataFrame:
    """The match report over all articles."""
    news, aliases = _news_and_aliases(spark, root)
    return report_lines(news, aliases, detail).select("line")


# DuckDB statements of what the jobs above return, over views named after the tables.
_MATCHED = sql_parts.with_ctes(sql_parts.NEWS_CTE, sql_parts.MATCHES_CTE)
_RESOLVED = sql_parts.with_ctes(sql_parts.NEWS_CTE, sql_parts.MATCHES_CTE, sql_parts.EVENTS_CTE)

ALIAS_MATCHES_SQL = _MATCHED + """
SELECT news_id, news_title, alias, ticker, alias_rank FROM matches
"""

KEYWORD_ALIAS_MATCHES_SQL = sql_parts.with_ctes(sql_parts.NEWS_CTE) + f"""
, toks AS (SELECT news_id, keywords,
                  unnest(list_distinct({sql_parts.split_trailing("replace(lower(keywords), ',', ' ')", ' ')})) AS tok
           FROM news),
hits AS (SELECT t.news_id, d.ticker FROM toks t JOIN aliases d ON d.alias = t.tok)
SELECT n.news_id, n.keywords,
       coalesce((SELECT list_sort(list(h.ticker)) FROM hits h WHERE h.news_id = n.news_id), []::VARCHAR[]) AS tickers
FROM news n
"""

UNIQUE_TICKERS_SQL = _RESOLVED + """
SELECT news_id, ticker FROM resolved
"""

FIRST_TICKERS_SQL = _MATCHED + """
SELECT news_id, arg_min(ticker, alias_rank) AS ticker, arg_min(alias, alias_rank) AS alias,
       min(alias_rank) AS alias_rank
FROM matches GROUP BY news_id
"""

ENRICHED_LINKS_SQL = _RESOLVED + """
SELECT r.news_id, r.ticker, ti.sector, ti.category, ti.industry_group
FROM resolved r JOIN ticker_info ti ON ti.ticker = r.ticker
"""

MENTION_COUNTS_SQL = _MATCHED + """
SELECT ticker, count(*)::BIGINT AS n, (row_number() OVER (ORDER BY count(*) DESC, ticker))::INTEGER AS rank
FROM matches GROUP BY ticker
"""

TICKER_DAY_COUNTS_SQL = _RESOLVED + """
, top AS (SELECT ticker FROM events GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 10),
days AS (SELECT DISTINCT CAST(news_ts AS DATE) AS day FROM events)
SELECT d.day, t.ticker, (SELECT count(*) FROM events e WHERE e.ticker = t.ticker AND CAST(e.news_ts AS DATE) = d.day)::BIGINT AS n
FROM days d, top t
"""

DAY_MATCH_REPORT_SQL = _MATCHED + """
SELECT string_agg('(' || alias || ',' || ticker || ')', ' ' ORDER BY alias_rank) AS line
FROM matches WHERE CAST(news_ts AS DATE) = DATE '2023-03-17'
GROUP BY news_id
"""
