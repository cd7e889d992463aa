"""Operators on small hand-built tables, including odd rows, checked against brute force."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsflow.operators.cleaning import clean_news, conform_news
from newsflow.operators.common import ROWS_PER_TASK
from newsflow.operators.dictionary import patch_aliases, prune_aliases
from newsflow.operators.features import hashing_tf, tf_idf, with_tokens
from newsflow.operators.linking import match_aliases, resolve_first_ticker, resolve_unique_ticker
from newsflow.operators.prices import align_horizons, forward_fill_bars, interpolate_bars, price_points
from newsflow.operators.stats import decile_midpoints

T = dt.datetime


def news(spark, rows):
    return spark.createDataFrame(rows, "news_id bigint, news_ts timestamp_ntz, news_title string, keywords string")


def dictionary(spark, rows):
    return spark.createDataFrame(rows, "alias_pos bigint, alias string, ticker string")


def test_punctuation_blocks_a_match_and_repeats_count_once(spark):
    n = news(spark, [(1, None, "Acme, rivals fall", ""), (2, None, "Acme sues Acme", "")])
    d = dictionary(spark, [(1, "acme", "ACM")])
    got = sorted(tuple(r) for r in match_aliases(n, d, carry=()).collect())
    assert got == [(2, "acme", "ACM", 1)]


def test_alias_with_stop_word_cannot_match_a_title(spark):
    n = news(spark, [(1, None, "Bank of Zed", "Oil, gas")])
    d = dictionary(spark, [(1, "bank of zed", "BZ"), (2, "bank zed", "BZ2"), (3, " gas", "GAS")])
    got = sorted(r["ticker"] for r in match_aliases(n, d, carry=()).collect())
    assert got == ["BZ2", "GAS"]


def test_unique_resolution_counts_rows_or_tickers(spark):
    n = news(spark, [(1, None, "Zed Corp zed", "")])
    d = dictionary(spark, [(1, "zed", "Z"), (2, "zed corp", "Z"), (3, "nothing", "N")])
    m = match_aliases(n, d, carry=())
    assert resolve_unique_ticker(m).count() == 0
    assert [tuple(r) for r in resolve_unique_ticker(m, count="tickers").collect()] == [(1, "Z")]


def test_repeated_dictionary_row_matches_twice(spark):
    n = news(spark, [(1, None, "Zed", "")])
    d = dictionary(spark, [(1, "zed", "Z"), (2, "zed", "Z")])
    assert match_aliases(n, d, carry=()).count() == 2
    assert resolve_unique_ticker(match_aliases(n, d, carry=())).count() == 0


def test_first_ticker_follows_dictionary_order(spark):
    n = news(spark, [(1, None, "Five then Two", "")])
    d = dictionary(spark, [(5, "five", "F"), (2, "two", "W")])
    assert [tuple(r) for r in resolve_first_ticker(match_aliases(n, d, carry=())).collect()] == [(1, "W", "two", 2)]


def test_conform_ids_are_unique_for_equal_rows(spark):
    raw = spark.createDataFrame(
        [("f", "2023-03-07 10:00", "t", "c", "k", None, None, None, None)] * 3
        + [("f", None, None, None, None, None, None, None, "]")],
        "file_name string, news_time string, news_title string, content string, keywords string, sector string, "
        "url string, source string, corrupt_record string",
    )
    ids = [r["news_id"] for r in conform_news(raw).collect()]
    assert len(ids) == 3 and len(set(ids)) == 3


def test_clean_news_hours_and_keywords(spark):
    rows = [
        ("2023-03-07 09:59", "k"), ("2023-03-07 10:00", "k"), ("2023-03-07 15:59", "k"),
        ("2023-03-07 16:00", "k"), (None, "k"), ("2023-03-11 11:00", "k"), ("2023-03-07 11:00", None),
        ("2023-03-07 11:00", ""),
    ]
    raw = spark.createDataFrame([(t, "title", "body", k, None, None) for t, k in rows],
                                "news_time string, news_title string, content string, keywords string, url string, "
                                "source string")
    got = sorted((r.news_ts, r.keywords) for r in clean_news(raw).collect())
    assert got == [(T(2023, 3, 7, 10, 0), "k"), (T(2023, 3, 7, 11, 0), ""), (T(2023, 3, 7, 15, 59), "k"),
                   (T(2023, 3, 11, 11, 0), "k")]


BAR_SCHEMA = ("ticker_symbol string, stock_day string, stock_time string, open_p double, high_p double, "
              "low_p double, close_p double, volume_p bigint")


def test_price_points_drop_ambiguous_and_keep_exact_repeats(spark):
    bars = spark.createDataFrame([
        ("A", "2023-03-07", "10:00:00", 1.0, 1.0, 1.0, 1.0, 5),
        ("A", "2023-03-07", "10:00:00", 1.0, 1.0, 1.0, 1.0, 5),
        ("A", "2023-03-07", "10:01:00", 1.0, 1.0, 1.0, 1.0, 5),
        ("A", "2023-03-07", "10:01:00", 2.0, 1.0, 1.0, 1.0, 5),
        ("A", "2023-03-07", "10:02:00", 1.0, 1.0, 1.0, 1.0, None),
        ("A", "2023-03-07", "10:02:00", 1.0, 1.0, 1.0, 1.0, 7),
        ("A", "2023-03-07", "10:03:00", 1.0, 1.0, 1.0, None, 7),
        ("a", "2023-03-07", "9:31", 4.0, 4.0, 4.0, 4.0, 1),
    ], BAR_SCHEMA)
    got = sorted(tuple(r) for r in price_points(bars).collect())
    assert got == [("A", T(2023, 3, 7, 10, 0), 1.0, 5), ("a", T(2023, 3, 7, 9, 31), 4.0, 1)]


def points(spark, rows):
    return spark.createDataFrame(rows, "ticker string, bar_ts timestamp_ntz, price double, volume bigint")


def test_forward_fill_and_interpolation_inside_a_day(spark):
    p = points(spark, [("A", T(2023, 3, 7, 10, 0), 10.0, 1), ("A", T(2023, 3, 7, 10, 3), 13.0, 2),
                       ("A", T(2023, 3, 8, 9, 0), 20.0, 3)])
    ff = sorted(tuple(r) for r in forward_fill_bars(p).collect())
    assert ff == [
        ("A", T(2023, 3, 7, 10, 0), 10.0, 1, False), ("A", T(2023, 3, 7, 10, 1), 10.0, 0, True),
        ("A", T(2023, 3, 7, 10, 2), 10.0, 0, True), ("A", T(2023, 3, 7, 10, 3), 13.0, 2, False),
        ("A", T(2023, 3, 8, 9, 0), 20.0, 3, False),
    ]
    lin = sorted(r["price"] for r in interpolate_bars(p).where(F.to_date("bar_ts") == "2023-03-07").collect())
    assert lin == [10.0, 11.0, 12.0, 13.0]


def test_align_needs_every_horizon_of_the_same_event(spark):
    long = spark.createDataFrame(
        [(1, "A", h, T(2023, 3, 7, 10, 0) + dt.timedelta(minutes=h), 100.0 + h, 10) for h in (0, 7, 15, 30, 60)]
        + [(2, "A", h, T(2023, 3, 7, 11, 0) + dt.timedelta(minutes=h), 1.0, 1) for h in (0, 15, 30, 60)],
        "news_id bigint, ticker string, horizon_min int, bar_ts timestamp_ntz, price double, volume bigint",
    )
    got = align_horizons(long).collect()
    assert [r.news_id for r in got] == [1]
    assert (got[0].price_cur, got[0].price_7m, got[0].price_60m) == (100.0, 107.0, 160.0)


def test_decile_midpoints_match_brute_force(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 26)], "x double").repartition(4)
    got = sorted((r.k, r.value) for r in decile_midpoints(df, "x").collect())
    assert [v for _, v in got] == [2.0, 4.0, 6.0, 8.0, 10.0, 12.0, 14.0, 16.0, 18.0, 20.0]
    few = spark.createDataFrame([(3.0,), (1.0,), (2.0,)], "x double")
    assert {r.value for r in decile_midpoints(few, "x").collect()} == {1.0}


def test_patch_and_prune_aliases(spark):
    d = dictionary(spark, [(1, "acme", "ACM"), (2, "united", "U1"), (3, "united", "U2"), (4, "acme", "ACM"),
                           (7, "zed", "THE")])
    edits = spark.createDataFrame(
        [(1, "remove", "united", None), (2, " Remove", "acme", "XXX"), (3, "add", "acme", "ACM"),
         (4, "add", "new co", "NEW"), (5, "add", "new co", "NEW"), (6, "remove", "ghost", "G")],
        "edit_id bigint, action string, alias string, ticker string",
    )
    patched = sorted(tuple(r) for r in patch_aliases(d, edits).collect())
    assert patched == [("acme", "ACM", 1), ("acme", "ACM", 4), ("new co", "NEW", 8), ("zed", "THE", 7)]
    stop = spark.createDataFrame([("The",), ("  ",), ("acme ",)], "word string")
    pruned = sorted(tuple(r) for r in prune_aliases(d, stop).collect())
    assert pruned == [("united", "U1", 2), ("united", "U2", 3)]


def test_hashed_counts_sum_to_token_count_and_common_terms_weigh_zero(spark):
    df = spark.createDataFrame([("a b b",), ("a c",), ("a",)], "content string")
    tf = hashing_tf(with_tokens(df))
    for r in tf.collect():
        assert sum(r.tf.values) == len(r.content.split(" "))
    weighted = tf_idf(tf).collect()
    from pyspark.ml.feature import HashingTF

    a_bucket = HashingTF(numFeatures=80_000).indexOf("a")
    assert all(r.tfidf[a_bucket] == 0.0 for r in weighted)


def test_flagship_plan_has_no_cartesian_or_python(spark, small):
    from newsflow.plans.prices import run_build_labeled_dataset

    import contextlib
    import io

    df = run_build_labeled_dataset(spark, small)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_row_ids_are_unique_and_stable_across_files(spark):
    from newsflow.operators.cleaning import with_row_id
    from newsflow.session import scratch_path

    path = scratch_path(spark, "ids")
    df = spark.createDataFrame([(i % 3, f"r{i}") for i in range(40)], "k int, v string")
    df.repartition(4).write.parquet(path)
    first = {r.v: r.news_id for r in with_row_id(spark.read.parquet(path)).collect()}
    again = {r.v: r.news_id for r in with_row_id(spark.read.parquet(path).where("k >= 0")).collect()}
    assert len(set(first.values())) == 40
    assert first == again


@pytest.mark.parametrize("fill", [forward_fill_bars, interpolate_bars])
def test_points_under_a_minute_apart_are_not_filled_between(spark, fill):
    rows = [("A", "2023-03-07 10:00:00", 1.0, 5), ("A", "2023-03-07 10:00:30", 2.0, 5), ("A", "2023-03-07 10:02:30", 4.0, 5)]
    points = spark.createDataFrame(rows, "ticker string, bar_ts string, price double, volume long")
    filled = fill(points.withColumn("bar_ts", F.col("bar_ts").cast("timestamp_ntz"))).orderBy("bar_ts").collect()
    assert [r.bar_ts.strftime("%H:%M:%S") for r in filled] == ["10:00:00", "10:00:30", "10:01:00", "10:02:30"]
    assert [r.is_filled for r in filled] == [False, False, True, False]


@pytest.mark.parametrize("fill", [forward_fill_bars, interpolate_bars])
def test_every_minute_between_points_off_the_minute_has_a_row(spark, fill):
    rows = [("A", f"2023-03-07 10:0{at}", float(i), 5) for i, at in enumerate(("0:00", "1:30", "3:00"))]
    points = spark.createDataFrame(rows, "ticker string, bar_ts string, price double, volume long")
    filled = fill(points.withColumn("bar_ts", F.col("bar_ts").cast("timestamp_ntz"))).orderBy("bar_ts").collect()
    assert [r.bar_ts.strftime("%M:%S") for r in filled] == ["00:00", "01:30", "02:00", "03:00"]
    assert filled[2].price == pytest.approx(1.0 if fill is forward_fill_bars else 1 + 1 / 3)


def test_large_tables_are_dealt_to_more_tasks_than_a_shuffle_has(spark):
    day = dt.datetime(2023, 3, 7, 10, 0)
    points = spark.createDataFrame(
        [(f"T{t}", day + dt.timedelta(minutes=3 * m), float(m), 1) for t in range(20) for m in range(3)],
        "ticker string, bar_ts timestamp_ntz, price double, volume bigint")
    few, many = forward_fill_bars(points), forward_fill_bars(points, rows=20 * ROWS_PER_TASK)
    assert few.rdd.getNumPartitions() <= 8 and many.rdd.getNumPartitions() == 20
    assert sorted(few.collect()) == sorted(many.collect())
