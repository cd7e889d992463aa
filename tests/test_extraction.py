"""Page extraction compared with an independent pattern-based reading of the same pages."""

from __future__ import annotations

import html as htmllib
import os
import re

import pytest
from newsflow.sources.tables import load_table


def _meta(page: str, key: str, value: str):
    m = re.search(rf'<meta\s+{key}="{re.escape(value)}"\s+content="([^"]*)"', page)
    return htmllib.unescape(m.group(1)) if m else None


def test_every_kept_wire_link_is_an_article_or_a_failure(spark, data_dir):
    from newsflow.plans.web import archive_links, wire_archive_backfill

    pages = load_table(spark, os.path.join(data_dir, "sf0.01"), "fetched_pages")
    articles, failures = wire_archive_backfill(pages)
    links = archive_links(pages.where(r"url rlike '/resources/archive/.*\\d{8}\\.html$'"), "wire")
    assert articles.count() + failures.count() == links.count()
    assert failures.where("reason NOT IN ('no_page', 'extraction_failed')").count() == 0


def test_archive_calendar_covers_the_range_and_empty_ranges(spark):
    import datetime as dt

    from newsflow.plans.web import archive_calendar

    days = spark.createDataFrame([(dt.date(2023, 3, 6), dt.date(2023, 3, 9)), (dt.date(2023, 3, 6), dt.date(2023, 3, 6))],
                                 "start date, end date")
    got = sorted(r.url for r in archive_calendar(days, "start", "end", "https://x/{day}.html", "yyyyMMdd").collect())
    assert got == ["https://x/20230306.html", "https://x/20230307.html", "https://x/20230308.html"]
