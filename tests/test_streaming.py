"""Streaming jobs on small landing folders built here, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

from newsflow.session import local_path, scratch_path
from newsflow.streaming.feeds import first_sightings_batch, run_feed_sightings
from newsflow.streaming.scoring import PREDICTION_SCHEMA, read_article_stream, start_scoring


def _land(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(local_path(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def _article(t: str, title: str, kw: str | None = "k") -> str:
    return json.dumps({"news_time": t, "news_title": title, "content": "body", "keywords": kw, "url": None,
                       "source": "wire-live"})


def _poll(poll_id: int, at: dt.datetime, items: list[tuple[str, dt.datetime]]) -> str:
    arts = [{"url": u, "publishedAt": p.strftime("%Y-%m-%dT%H:%M:%SZ")} for u, p in items]
    return json.dumps({"poll_id": poll_id, "source": "s", "polled_at": at.strftime("%Y-%m-%dT%H:%M:%SZ"),
                       "payload": json.dumps({"status": "ok", "articles": arts})})


def test_first_sighting_survives_a_restart_and_late_repeats(spark):
    src, sink, ckpt = (scratch_path(spark, n) for n in ("polls", "sightings", "ckpt"))
    t0 = dt.datetime(2023, 3, 7, 12, 0)
    _land(src, "w1/p1.json", [_poll(1, t0, [("u1", t0 - dt.timedelta(minutes=1)), ("u2", t0)])])
    run_feed_sightings(spark, src, sink, ckpt)
    later = t0 + dt.timedelta(minutes=5)
    _land(src, "w2/p2.json", [_poll(2, later, [("u1", t0 - dt.timedelta(minutes=1)), ("u3", later)])])
    # Made-up reuse of an old url three weeks later.
    weeks = t0 + dt.timedelta(days=21)
    _land(src, "w3/p3.json", [_poll(3, weeks, [("u1", weeks)])])
    got = run_feed_sightings(spark, src, sink, ckpt)
    rows = sorted((r.url, r.first_polled_at.replace(tzinfo=None)) for r in got.collect())
    assert [u for u, _ in rows] == ["u1", "u2", "u3"]
    polls = spark.read.schema("poll_id bigint, source string, polled_at timestamp, payload string") \
        .option("recursiveFileLookup", "true").json(src)
    assert sorted(r.url for r in first_sightings_batch(polls).collect()) == ["u1", "u2", "u3"]


def test_first_sighting_tells_the_repeated_autumn_hour_apart(spark):
    src, sink, ckpt = (scratch_path(spark, n) for n in ("polls", "sightings", "ckpt"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [dt.datetime(2023, 11, 5, 5, 30), dt.datetime(2023, 11, 5, 6, 30)]
        _land(src, "p.json", [_poll(i, at, [(f"u{i}", at)]) for i, at in enumerate(times)])
        got = run_feed_sightings(spark, src, sink, ckpt).selectExpr("url", "unix_seconds(first_polled_at) AS at")
        want = {f"u{i}": int(at.replace(tzinfo=dt.timezone.utc).timestamp()) for i, at in enumerate(times)}
        assert {r.url: r["at"] for r in got.collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_scoring_neither_loses_nor_repeats_articles(spark):
    src, sink = scratch_path(spark, "articles"), scratch_path(spark, "predictions")
    first, second = scratch_path(spark, "ckpt"), scratch_path(spark, "ckpt")
    aliases = spark.createDataFrame([("Acme", "ACM", 1), ("Bolt", "BLT", 2), ("Gone", "GON", 3)],
                                    "alias string, ticker string, alias_pos int")
    info = spark.createDataFrame([("ACM", "Services", None, None), ("BLT", None, None, None)],
                                 "ticker string, sector string, category string, industry_group string")
    day = dt.date(2023, 4, 3)

    def land(*articles):
        schema = "news_time string, news_title string, content string, keywords string, url string"
        spark.createDataFrame(list(articles), schema).coalesce(1).write.mode("append").parquet(src)

    def score(progress):
        stream = read_article_stream(spark, src, max_files_per_trigger=1)
        start_scoring(stream, aliases, info, None, day, sink, progress).awaitTermination()
        rows = spark.read.schema(PREDICTION_SCHEMA).parquet(sink).collect()
        assert all(r.prediction is None for r in rows)  # there is no model here
        return sorted((r.url, r.ticker) for r in rows)

    land(("2023-04-03 10:00", "News", None, "Acme", "a"), ("2023-04-03 10:00", "News", None, "Acme", "a"),
         ("2023-04-02 10:00", "News", "old", "Acme", "b"), ("2023-04-03 10:00", "News", "two", "Acme,Bolt", "c"),
         ("2023-04-03 10:00", "News", "not in the taxonomy", "Gone", "d"), (None, None, None, None, None))
    assert score(first) == [("a", "ACM"), ("a", "ACM")]
    # Without a record of its progress the stream repeats its first batch, as after a failure.
    assert score(second) == [("a", "ACM"), ("a", "ACM")]
    land(("2023-04-04 23:00", "News", "x", "Bolt", "e"))
    assert score(first) == [("a", "ACM"), ("a", "ACM"), ("e", "BLT")]
    assert score(first) == [("a", "ACM"), ("a", "ACM"), ("e", "BLT")]
