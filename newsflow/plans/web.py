"""Jobs over fetched pages and feed polls: archive backfills and the live poll.

The latest successful fetch of each linked url is chosen first; only these pages are parsed,
once per job, and their fields are kept in the checkpoint folder.  Joining links to pages and
splitting accepted from rejected articles are keyed DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.times import parse_byline_time, parse_wire_time, to_zone_wall_clock
from newsflow.operators.common import broadcast_if_small
from newsflow.operators.extract import (
    JOURNAL,
    WIRE,
    body_articles,
    extract_archive_links,
    extract_body_articles,
    extract_meta_articles,
    filter_article_urls,
    meta_articles,
    page_links,
    parsed_pages,
    reject_pages,
    reject_reason,
)
from newsflow.operators.feeds import explode_feed, filter_recent, take_while_recent
from newsflow.session import checkpoint_root, scratch_path
from newsflow.sources.sinks import write_json, write_news_batches
from newsflow.sources.tables import load_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "fetched_pages")


def _polls(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "feed_polls")


def latest_fetches(pages: DataFrame, links: DataFrame) -> DataFrame:
    """The latest successful fetch of each url in ``links`` (ties by the larger page id).

    The choice reads urls, times and ids only.  A running maximum per url means that a page
    fetched very many times never gathers its fetches in one place.
    """
    fetched = pages.where("status = 200").select("url", "fetched_at", "page_id")
    latest = fetched.join(links.select("url").distinct(), "url", "left_semi").groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("latest")
    )
    chosen = latest.select("latest.page_id").checkpoint()
    return pages.join(broadcast_if_small(chosen), "page_id", "left_semi")


def archive_day(url: F.Column, publisher_path: str) -> F.Column:
    """The ``YYYYMMDD`` date of an archive index url."""
    d = F.regexp_extract(url, publisher_path.replace("/", r"\/") + r".*?(\d{8})(?:\.html)?$", 1)
    return F.when(d != "", F.try_to_date(d, "yyyyMMdd"))


# Archive index url templates of the two publishers; {day} is filled with the date.
ARCHIVE_TEMPLATES = {
    "wire": ("https://wire.example.com/resources/archive/us/{day}.html", "yyyyMMdd"),
    "journal": ("https://journal.example.net/news/archive/{day}", "yyyyMMdd"),
}


def archive_calendar(days: DataFrame, start_col: str, end_col: str, template: str, date_format: str) -> DataFrame:
    """One archive url per day in ``[start, end)`` for each row of ``days``.

    The days are generated with ``sequence`` and ``explode`` next to the data, so long
    ranges never pass through the driver; an empty range gives no rows.
    """
    start, end = F.col(start_col), F.col(end_col)
    seq = F.when(start < end, F.sequence(start, F.date_sub(end, 1), F.expr("INTERVAL 1 DAY")))
    exploded = days.select(F.explode(seq).alias("day"))
    head, tail = template.split("{day}")
    return exploded.select("day", F.concat(F.lit(head), F.date_format("day", date_format), F.lit(tail)).alias("url"))


def run_archive_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Archive urls of every day from the first to the last archive day seen, per publisher."""
    pages = _pages(spark, root)
    parts = []
    for profile, pub in (("wire", WIRE), ("journal", JOURNAL)):
        idx = pages.where(F.col("url").contains(pub.archive_path)).select(
            archive_day(F.col("url"), pub.archive_path).alias("d")
        )
        bounds = idx.agg(F.min("d").alias("start"), F.date_add(F.max("d"), 1).alias("end"))
        template, fmt = ARCHIVE_TEMPLATES[profile]
        parts.append(archive_calendar(bounds, "start", "end", template, fmt).select(
            F.lit(profile).alias("publisher"), "day", "url"))
    return parts[0].unionByName(parts[1])


def archive_links(pages: DataFrame, profile: str) -> DataFrame:
    """Links of archive index pages with the page's archive day: ``archive_day, pos, url``."""
    pub = WIRE if profile == "wire" else JOURNAL
    links = page_links(pages, profile)
    if profile == "wire":
        links = filter_article_urls(links)
    return links.select(
        archive_day(F.col("url"), pub.archive_path).alias("archive_day"), "page_id", "pos", F.col("href").alias("url")
    )


def wire_archive_backfill(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wire articles listed in archive pages, and the links that gave none.

    Returns ``(articles, failures)``: one article row per kept link occurrence whose
    latest successful fetch yields all five fields, and ``archive_day, url, reason``
    for links with no fetched page or a failed extraction.
    """
    checkpoint_root(pages.sparkSession)
    links = archive_links(pages.where(F.col("url").rlike(r"/resources/archive/.*\d{8}\.html$")), "wire").checkpoint()
    fetched = parsed_pages(latest_fetches(pages, links)).checkpoint()
    arts = meta_articles(fetched).select(
        "url", parse_wire_time("news_time").alias("news_time"), "news_title", "keywords", "sector", "content"
    )
    articles = links.join(arts, "url", "inner").select(
        "archive_day", "url", "news_time", "news_title", "keywords", "sector", "content"
    )
    status = links.join(fetched.select("url", F.lit(True).alias("_fetched")), "url", "left") \
        .join(arts.select("url", F.lit(True).alias("_ok")), "url", "left")
    failures = status.where(F.col("_ok").isNull()).select(
        "archive_day", "url",
        F.when(F.col("_fetched").isNull(), F.lit("no_page")).otherwise(F.lit("extraction_failed")).alias("reason"),
    )
    return articles, failures


def journal_archive_backfill(pages: DataFrame, separator: str = "") -> DataFrame:
    """Journal articles listed in archive pages, each accepted or given a rejection reason."""
    checkpoint_root(pages.sparkSession)
    links = archive_links(pages.where(F.col("url").rlike(r"/news/archive/\d{8}$")), "journal").checkpoint()
    arts = body_articles(parsed_pages(latest_fetches(pages, links), separator).checkpoint())
    judged = arts.select(
        "url", parse_byline_time("time_text").alias("news_time"), "news_title", "keywords", "content",
        reject_reason().alias("_reason"), F.lit(True).alias("_found"),
    )
    joined = links.join(judged, "url", "left")
    reason = F.when(F.col("_found").isNull(), F.lit("no_page")).otherwise(F.col("_reason"))
    accepted = reason.isNull()
    return joined.select(
        "archive_day", "url",
        *[F.when(accepted, F.col(c)).alias(c) for c in ("news_time", "news_title", "keywords", "content")],
        reason.alias("reject_reason"),
    )


def live_news_poll(polls: DataFrame, pages: DataFrame, minutes: int = 15) -> DataFrame:
    """Fresh feed items of each poll joined to their fetched pages and extracted.

    Items are read in feed order up to the first stale one.  Wire pages are read by
    their meta tags, journal pages by their body and must pass the acceptance rules;
    failures are dropped.  ``poll_minute`` is the poll time on the Eastern wall clock.
    """
    checkpoint_root(pages.sparkSession)
    items = take_while_recent(explode_feed(polls), minutes).where(F.col("url").isNotNull()).checkpoint()
    fetched = parsed_pages(latest_fetches(pages, items)).checkpoint()
    wire = meta_articles(fetched.where(F.try_parse_url("url", F.lit("HOST")) == WIRE.host)).select(
        "url", parse_wire_time("news_time").alias("news_time"), "news_title", "content", "keywords",
        F.lit(True).alias("_wire"),
    )
    journal = body_articles(fetched.where(F.try_parse_url("url", F.lit("HOST")) == JOURNAL.host)).where(
        reject_reason().isNull()
    ).select(
        "url", parse_byline_time("time_text").alias("news_time"), "news_title", "content", "keywords",
        F.lit(False).alias("_wire"),
    )
    arts = wire.unionByName(journal)
    out = items.join(arts, "url", "inner")
    minute = F.date_trunc("minute", to_zone_wall_clock("polled_at", "America/New_York")).cast("timestamp_ntz")
    return out.select(
        minute.alias("poll_minute"), "source", "news_time", "news_title", "content", "keywords",
        F.when(F.col("_wire"), F.lit(None).cast("string")).otherwise(F.col("url")).alias("url"),
    )


def run_extract_archive_links(spark: SparkSession, root: str, profile: str = "wire") -> DataFrame:
    """Links of fetched archive index pages, in document order."""
    return extract_archive_links(_pages(spark, root), profile)


def run_filter_article_urls(spark: SparkSession, root: str) -> DataFrame:
    """Wire archive links without picture, video and lifestyle pages."""
    return filter_article_urls(extract_archive_links(_pages(spark, root), "wire"))


def run_extract_meta_articles(spark: SparkSession, root: str) -> DataFrame:
    """Fields of fetched wire article pages."""
    return extract_meta_articles(_pages(spark, root))


def run_extract_body_articles(spark: SparkSession, root: str) -> DataFrame:
    """Fields of fetched journal article pages."""
    return extract_body_articles(_pages(spark, root))


def run_reject_pages(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance verdict of every extracted journal page."""
    return reject_pages(extract_body_articles(_pages(spark, root)))


def run_parse_wire_time(spark: SparkSession, root: str, tz: str | None = None) -> DataFrame:
    """Wire revision stamps as Eastern minutes."""
    m = extract_meta_articles(_pages(spark, root))
    return m.select("page_id", "news_time", parse_wire_time("news_time", tz).alias("news_ts"))


def run_parse_byline_time(spark: SparkSession, root: str) -> DataFrame:
    """Journal bylines as wall-clock times."""
    b = extract_body_articles(_pages(spark, root))
    return b.select("page_id", "time_text", parse_byline_time("time_text").alias("news_ts"))


WIRE_SCHEMA = ("archive_day date, url string, news_time timestamp_ntz, news_title string, keywords string, "
               "sector string, content string")
JOURNAL_SCHEMA = ("archive_day date, url string, news_time timestamp_ntz, news_title string, keywords string, "
                  "content string, reject_reason string")
POLL_SCHEMA = ("poll_minute timestamp_ntz, source string, news_time timestamp_ntz, news_title string, content string, "
               "keywords string, url string")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Articles written in batch folders, without the folder value."""
    return spark.read.schema(schema + ", batch string").json(path).drop("batch")


def _write_wire_backfill(spark: SparkSession, root: str, out: str | None) -> str:
    """Write ``articles`` (a folder per archive day) and ``failures`` below ``out``."""
    path = out or scratch_path(spark, "wire-backfill")
    articles, failures = wire_archive_backfill(_pages(spark, root))
    write_news_batches(articles, f"{path}/articles", "day", "archive_day", mode="errorifexists")
    write_json(failures, f"{path}/failures", "append")
    return path


def run_wire_archive_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the wire articles listed in the fetched archive pages by day, and the failed links beside them."""
    return read_batches(spark, f"{_write_wire_backfill(spark, root, out)}/articles", WIRE_SCHEMA)


def run_wire_backfill_failures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The same job's links that gave no article: no successful fetch, or a failed extraction."""
    path = _write_wire_backfill(spark, root, out)
    return spark.read.schema("archive_day date, url string, reason string").json(f"{path}/failures")


def run_journal_archive_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write journal articles by archive day, and rejected links with their reason to a quarantine folder.

    Returns both: every archive link with its article or a rejection reason.
    """
    path = out or scratch_path(spark, "journal-backfill")
    rows = journal_archive_backfill(_pages(spark, root))
    accepted = rows.where("reject_reason IS NULL")
    write_news_batches(accepted, f"{path}/articles", "day", "archive_day", mode="errorifexists")
    write_json(rows.where("reject_reason IS NOT NULL"), f"{path}/quarantine", "append")
    quarantine = spark.read.schema(JOURNAL_SCHEMA).json(f"{path}/quarantine")
    return read_batches(spark, f"{path}/articles", JOURNAL_SCHEMA).unionByName(quarantine)


def run_live_news_poll(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fresh feed items, extracted from their fetched pages, into one folder per poll minute."""
    path = out or scratch_path(spark, "live-news")
    write_news_batches(live_news_poll(_polls(spark, root), _pages(spark, root)), path, "minute", "poll_minute")
    return read_batches(spark, path, POLL_SCHEMA)


def run_explode_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed items of every poll."""
    return explode_feed(_polls(spark, root))


def run_filter_recent(spark: SparkSession, root: str, minutes: int = 15) -> DataFrame:
    """Feed items published at most ``minutes`` before their poll."""
    return filter_recent(explode_feed(_polls(spark, root)), minutes)


def run_take_while_recent(spark: SparkSession, root: str, minutes: int = 15) -> DataFrame:
    """Feed items read in order up to the first stale one."""
    return take_while_recent(explode_feed(_polls(spark, root)), minutes)


# DuckDB statements of what the feed jobs above return, over views named after the tables.
FEED_ITEMS_SQL = r"""
WITH j AS (
  SELECT poll_id, source, polled_at, payload FROM feed_polls
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND coalesce(json_extract_string(payload, '$.status'), '') <> 'error'
    AND json_type(json_extract(payload, '$.articles')) = 'ARRAY'
),
items AS (
  SELECT poll_id, source, polled_at, payload,
         unnest(range(CAST(json_array_length(payload, '$.articles') AS BIGINT))) AS pos
  FROM j
),
parsed AS (
  SELECT poll_id, source, polled_at, pos::INTEGER AS pos,
         json_extract_string(payload, '$.articles[' || pos || '].url') AS url,
         json_extract_string(payload, '$.articles[' || pos || '].publishedAt') AS stamp
  FROM items
)
SELECT poll_id, source, polled_at, pos, url,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
            THEN try_strptime(stamp || '+0000', '%Y-%m-%dT%H:%M:%SZ%z') END AS published_at
FROM parsed
"""

FRESH_FEED_ITEMS_SQL = f"""
WITH items AS ({FEED_ITEMS_SQL})
SELECT * FROM items WHERE published_at IS NOT NULL AND published_at >= polled_at - INTERVAL 15 MINUTE
"""

LEADING_FRESH_ITEMS_SQL = f"""
WITH items AS ({FEED_ITEMS_SQL}),
stops AS (
  SELECT poll_id, min(pos) AS stop FROM items
  WHERE published_at IS NULL OR published_at < polled_at - INTERVAL 15 MINUTE
  GROUP BY poll_id
)
SELECT i.* FROM items i LEFT JOIN stops s ON s.poll_id = i.poll_id
WHERE s.stop IS NULL OR i.pos < s.stop
"""
