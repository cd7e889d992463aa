"""Jobs over the raw article table: cleaning, time parsing and term derivation.

Each ``run_*`` function takes a session and the folder holding the tables and returns
the job's DataFrame without acting on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.encoding import HORIZONS
from newsflow.functions.text import (
    candidate_terms,
    keyword_tokens,
    ngrams,
    remove_stop_words,
    scrub_text,
    tokenize,
)
from newsflow.functions.times import add_minutes, parse_news_time
from newsflow.operators.cleaning import (
    CLEAN_NEWS_SCHEMA,
    clean_news,
    conform_news,
    drop_corrupt,
    drop_incomplete,
    filter_trading_hours,
    union_news,
)
from newsflow.operators.stats import vocabulary_size
from newsflow.plans import sql_parts
from newsflow.session import scratch_path
from newsflow.sources.sinks import write_json
from newsflow.sources.tables import load_table


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "articles")


def run_clean_news(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append clean articles inside trading hours (10:00 to 15:59) to the clean news table.

    Returns the table at ``out`` (JSON lines), by default a new one.
    """
    path = out or scratch_path(spark, "clean-news")
    write_json(clean_news(_articles(spark, root)), path, "append")
    return spark.read.schema(CLEAN_NEWS_SCHEMA).json(path)


def run_drop_incomplete(spark: SparkSession, root: str, col: str = "keywords") -> DataFrame:
    """Article records whose ``col`` is not null, all columns unchanged."""
    return drop_incomplete(_articles(spark, root), col)


def run_conform_news(spark: SparkSession, root: str) -> DataFrame:
    """Parsed article records bound to the clean schema, with ids."""
    return conform_news(_articles(spark, root))


def run_filter_trading_hours(spark: SparkSession, root: str, start: int = 10, end: int = 16) -> DataFrame:
    """Parsed articles published within ``[start, end)`` o'clock."""
    df = drop_corrupt(_articles(spark, root)).select(
        "file_name", parse_news_time("news_time").alias("news_ts"), "news_title", "url"
    )
    return filter_trading_hours(df, "news_ts", start, end)


def run_parse_news_time(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed record's time text and its timestamp (null when unparsable)."""
    return drop_corrupt(_articles(spark, root)).select("news_time", parse_news_time("news_time").alias("news_ts"))


def run_add_horizons(spark: SparkSession, root: str, minutes: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Article times shifted by each reaction horizon."""
    news = conform_news(_articles(spark, root))
    return news.select("news_id", "news_ts", *[add_minutes("news_ts", m).alias(f"after_{m}m") for m in minutes])


def _titled(spark: SparkSession, root: str) -> DataFrame:
    return _articles(spark, root).where(F.col("news_title").isNotNull())


def run_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens: lower-cased, split on each white-space character."""
    return _titled(spark, root).select("news_title", tokenize("news_title").alias("tokens"))


def run_remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens with English stop words removed."""
    df = _titled(spark, root).select("news_title", tokenize("news_title").alias("tokens"))
    return df.select("news_title", "tokens", remove_stop_words("tokens").alias("cleaned"))


def run_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """2-, 3- and 4-grams of the cleaned title tokens."""
    df = _titled(spark, root).select("news_title", remove_stop_words(tokenize("news_title")).alias("c"))
    return df.select("news_title", *[ngrams("c", n).alias(f"ngrams_{n}") for n in (2, 3, 4)])


def run_candidate_terms(spark: SparkSession, root: str) -> DataFrame:
    """The match terms of every parsed article with a title and keywords."""
    df = drop_corrupt(_articles(spark, root)).where(
        F.col("news_title").isNotNull() & F.col("keywords").isNotNull()
    )
    return df.select("news_title", "keywords", candidate_terms("news_title", "keywords").alias("terms"))


def run_keyword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Prototype keyword tokens of every record with keywords."""
    df = _articles(spark, root).where(F.col("keywords").isNotNull())
    return df.select("keywords", keyword_tokens("keywords").alias("tokens"))


def run_scrub_text(spark: SparkSession, root: str) -> DataFrame:
    """Content with newlines, tabs, carriage returns and double quotes replaced by spaces."""
    df = _articles(spark, root).where(F.col("content").isNotNull())
    return df.select("content", scrub_text("content").alias("scrubbed"))


def run_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-stop-word content tokens."""
    return vocabulary_size(_articles(spark, root), "content")


def publisher_sets(articles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three publisher article sets with their own column sets, split by file name."""
    ok = drop_corrupt(articles)
    backfill = ok.where(F.col("file_name").startswith("wire/backfill/")).select(
        "news_time", "news_title", "keywords", "sector", "content", "url")
    live = ok.where(F.col("file_name").startswith("wire/live/")).select(
        "news_time", "news_title", "content", "source", "keywords")
    journal = ok.where(F.col("file_name").startswith("journal/")).select(
        "news_time", "news_title", "content", "url", "keywords")
    return backfill, live, journal


def run_union_news(spark: SparkSession, root: str) -> DataFrame:
    """The publisher sets concatenated by column name, missing columns null."""
    u = union_news(*publisher_sets(_articles(spark, root)))
    return u.select("news_time", "news_title", "content", "keywords", "sector", "url", "source")


# DuckDB statements of what the jobs above return, over views named after the tables.
CLEAN_NEWS_SQL = f"""
WITH t AS (SELECT {sql_parts.news_ts('news_time')} AS news_ts, news_title, keywords, content, url, source
           FROM articles WHERE corrupt_record IS NULL AND keywords IS NOT NULL)
SELECT * FROM t WHERE news_ts IS NOT NULL AND hour(news_ts) >= 10 AND hour(news_ts) < 16
"""

INCOMPLETE_DROPPED_SQL = "SELECT * FROM articles WHERE keywords IS NOT NULL"

CONFORMED_NEWS_SQL = f"""
WITH r AS (SELECT (row_number() OVER () - 1)::BIGINT AS news_id, * FROM articles)
SELECT news_id, {sql_parts.news_ts('news_time')} AS news_ts, news_title, keywords, content, url, source
FROM r WHERE corrupt_record IS NULL
"""

TRADING_HOURS_SQL = f"""
WITH t AS (SELECT file_name, {sql_parts.news_ts('news_time')} AS news_ts, news_title, url
           FROM articles WHERE corrupt_record IS NULL)
SELECT * FROM t WHERE news_ts IS NOT NULL AND hour(news_ts) >= 10 AND hour(news_ts) < 16
"""

NEWS_TIMES_SQL = f"""
SELECT news_time, {sql_parts.news_ts('news_time')} AS news_ts FROM articles WHERE corrupt_record IS NULL
"""

HORIZON_TIMES_SQL = f"""
WITH r AS (SELECT (row_number() OVER () - 1)::BIGINT AS news_id, * FROM articles),
c AS (SELECT news_id, {sql_parts.news_ts('news_time')} AS news_ts FROM r WHERE corrupt_record IS NULL)
SELECT news_id, news_ts, news_ts + INTERVAL 7 MINUTE AS after_7m, news_ts + INTERVAL 15 MINUTE AS after_15m,
       news_ts + INTERVAL 30 MINUTE AS after_30m, news_ts + INTERVAL 60 MINUTE AS after_60m
FROM c
"""

TITLE_TOKENS_SQL = f"""
SELECT news_title, {sql_parts.tokens('news_title')} AS tokens FROM articles WHERE news_title IS NOT NULL
"""

CLEANED_TITLE_TOKENS_SQL = f"""
WITH t AS (SELECT news_title, {sql_parts.tokens('news_title')} AS tokens FROM articles WHERE news_title IS NOT NULL)
SELECT news_title, tokens, {sql_parts.cleaned('tokens')} AS cleaned FROM t
"""

TITLE_NGRAMS_SQL = f"""
WITH t AS (SELECT news_title, {sql_parts.cleaned(sql_parts.tokens('news_title'))} AS c
           FROM articles WHERE news_title IS NOT NULL)
SELECT news_title, {sql_parts.ngrams('c', 2)} AS ngrams_2, {sql_parts.ngrams('c', 3)} AS ngrams_3,
       {sql_parts.ngrams('c', 4)} AS ngrams_4
FROM t
"""

CANDIDATE_TERMS_SQL = f"""
SELECT news_title, keywords, {sql_parts.terms('news_title', 'keywords')} AS terms
FROM articles WHERE corrupt_record IS NULL AND news_title IS NOT NULL AND keywords IS NOT NULL
"""

KEYWORD_TOKENS_SQL = f"""
SELECT keywords, {sql_parts.split_trailing("replace(lower(keywords), ',', ' ')", ' ')} AS tokens
FROM articles WHERE keywords IS NOT NULL
"""

SCRUBBED_TEXT_SQL = """
SELECT content, translate(content, chr(10) || chr(9) || chr(13) || '"', '    ') AS scrubbed
FROM articles WHERE content IS NOT NULL
"""

VOCABULARY_SIZE_SQL = f"""
WITH t AS (SELECT unnest({sql_parts.cleaned(sql_parts.tokens('content'))}) AS tok FROM articles WHERE content IS NOT NULL)
SELECT count(DISTINCT tok)::BIGINT AS vocabulary FROM t
"""

UNION_NEWS_SQL = """
SELECT news_time, news_title, content, keywords,
       CASE WHEN file_name LIKE 'wire/backfill/%' THEN sector END AS sector,
       CASE WHEN file_name LIKE 'wire/backfill/%' OR file_name LIKE 'journal/%' THEN url END AS url,
       CASE WHEN file_name LIKE 'wire/live/%' THEN source END AS source
FROM articles
WHERE corrupt_record IS NULL
  AND (file_name LIKE 'wire/backfill/%' OR file_name LIKE 'wire/live/%' OR file_name LIKE 'journal/%')
"""
