"""What the jobs write, read back from their folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from newsflow.plans import articles, linking, models, taxonomy, web
from newsflow.session import scratch_path


def folders(path: str) -> set[str]:
    path = path.removeprefix("file:")
    return {x.partition("=")[2] for x in os.listdir(path) if x.startswith("batch=")}


def test_clean_news_is_appended(spark, small):
    path = scratch_path(spark, "test")
    once = articles.run_clean_news(spark, small, path).count()
    assert once > 0
    assert articles.run_clean_news(spark, small, path).count() == 2 * once


def test_backfills_write_a_folder_per_archive_day(spark, data_dir):
    root, path = os.path.join(data_dir, "sf0.1"), scratch_path(spark, "test")
    wire = web.run_wire_archive_backfill(spark, root, f"{path}/wire")
    days = {str(r.archive_day) for r in wire.select("archive_day").distinct().collect()}
    assert days and folders(f"{path}/wire/articles") == days
    assert spark.read.json(f"{path}/wire/failures").count() > 0
    journal = web.run_journal_archive_backfill(spark, root, f"{path}/journal")
    accepted = journal.where("reject_reason IS NULL")
    assert folders(f"{path}/journal/articles") == {str(r.archive_day) for r in accepted.collect()}
    assert spark.read.json(f"{path}/journal/quarantine").count() == journal.count() - accepted.count() > 0


def test_live_news_has_a_folder_per_poll_minute(spark, data_dir):
    path = scratch_path(spark, "test")
    found = web.run_live_news_poll(spark, os.path.join(data_dir, "sf0.1"), path).collect()
    assert found and folders(path) == {r.poll_minute.strftime("%Y-%m-%dT%H%M") for r in found}


def test_features_dictionary_and_report_are_tables_and_text(spark, small):
    path = scratch_path(spark, "test")
    rows = models.run_tfidf_features(spark, small, f"{path}/features").collect()
    assert rows and spark.read.parquet(f"{path}/features").count() == len(rows)
    assert all(r.features.size == 80_000 and (r.features.values != 0).all() for r in rows)
    curated = taxonomy.run_alias_curation(spark, small, f"{path}/aliases")
    assert spark.read.parquet(f"{path}/aliases").count() == curated.count() > 0
    report = linking.run_matched_ticker_report(spark, small, out=f"{path}/report")
    assert spark.read.text(f"{path}/report").count() == report.where(F.col("line").startswith("(")).count() > 0
