"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsflow.functions import default_stop_words
from newsflow.functions.encoding import average_price, label_return, one_hot_category, one_hot_sector, relative_return
from newsflow.functions.text import candidate_terms, keyword_tokens, ngrams, remove_stop_words, scrub_text, tokenize
from newsflow.functions.times import (
    add_minutes,
    bar_timestamp,
    parse_byline_time,
    parse_news_time,
    parse_us_time,
    parse_wire_time,
)


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_stop_list_is_sparks_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(default_stop_words()) == StopWordsRemover.loadDefaultStopWords("english")


@pytest.mark.parametrize("text,tokens", [
    (" A  b, C  ", ["", "a", "", "b,", "c"]),
    ("", [""]),
    ("   ", []),
    ("a\tb\nc\x0bd\x0ce\rf", ["a", "b", "c", "d", "e", "f"]),
    ("a b", ["a b"]),
    ("ÉCOLE Ünion", ["école", "ünion"]),
    (None, None),
])
def test_tokenize(spark, text, tokens):
    assert one(spark, tokenize("x"), text) == tokens


def test_tokenize_matches_the_ml_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    titles = [" A  b, C  ", "Sterkel's shares\tUP", "x", "What's News: a  b"]
    df = spark.createDataFrame([(t,) for t in titles], "x string")
    got = [r["r"] for r in df.select(tokenize("x").alias("r")).collect()]
    want = [r["t"] for r in Tokenizer(inputCol="x", outputCol="t").transform(df).collect()]
    assert got == want


def test_remove_stop_words_keeps_order_repeats_and_empty(spark):
    toks = ["the", "", "bank", "The", "of", "bank", "the,"]
    got = one(spark, remove_stop_words(F.col("x")), toks, "x array<string>")
    assert got == ["", "bank", "bank", "the,"]


def test_ngrams_short_and_with_empty_tokens(spark):
    assert one(spark, ngrams(F.col("x"), 2), ["a", "", "b"], "x array<string>") == ["a ", " b"]
    assert one(spark, ngrams(F.col("x"), 4), ["a", "b"], "x array<string>") == []


def test_candidate_terms_example(spark):
    df = spark.createDataFrame([("Bank of Zed", "Oil, gas")], "t string, k string")
    assert df.select(candidate_terms("t", "k")).first()[0] == ["bank", "zed", "bank zed", "Oil", " gas"]


def test_candidate_terms_unwraps_json_keyword_lists(spark):
    df = spark.createDataFrame([("Acme", '["Acme Corp, Deals", "x"]'), ("Acme", ""), ("Acme", "a,,")],
                               "t string, k string")
    got = [r[0] for r in df.select(candidate_terms("t", "k")).collect()]
    assert got == [["acme", "Acme Corp", " Deals", "x"], ["acme", ""], ["acme", "a"]]


def test_keyword_tokens(spark):
    assert one(spark, keyword_tokens("x"), "Oil, Gas,") == ["oil", "", "gas"]
    assert one(spark, keyword_tokens("x"), "") == [""]


def test_scrub_text_keeps_length(spark):
    s = 'a\n"b"\tc\r “d”'
    got = one(spark, scrub_text("x"), s)
    assert got == "a  b  c  “d”" and len(got) == len(s)


@pytest.mark.parametrize("text,want", [
    ("2023-03-07 14:05", dt.datetime(2023, 3, 7, 14, 5)),
    ("2023-03-07T14:05:09", dt.datetime(2023, 3, 7, 14, 5, 9)),
    (" 2023-3-7 9:5 ", dt.datetime(2023, 3, 7, 9, 5)),
    ("2023-03-07", dt.datetime(2023, 3, 7)),
    ("Updated March 7, 2023 1:05 p.m. ET", None),
    ("", None),
    ("2023-02-30 10:00", None),
    (None, None),
])
def test_parse_news_time(spark, text, want):
    assert one(spark, parse_news_time("x"), text) == want


def test_parse_news_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, parse_news_time("x"), "2023-03-12 02:30") == dt.datetime(2023, 3, 12, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_bar_timestamp(spark):
    df = spark.createDataFrame([("2023-03-07", "9:31"), ("2023-03-07", None), ("2023-03-07", "10:05:00"),
                                ("2023-03-07", "25:00")], "d string, t string")
    got = [r[0] for r in df.select(bar_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2023, 3, 7, 9, 31), None, dt.datetime(2023, 3, 7, 10, 5), None]


def test_parse_us_time(spark):
    assert one(spark, parse_us_time("x"), "3/7/2023 9:31:00") == dt.datetime(2023, 3, 7, 9, 31)
    assert one(spark, parse_us_time("x"), "03/07/2023 9:31") is None


def test_parse_wire_time_fixed_offset_and_zone(spark):
    stamp = "Tue Jan 17 14:03:55 UTC 2017"
    assert one(spark, parse_wire_time("x"), stamp) == dt.datetime(2017, 1, 17, 10, 3)
    assert one(spark, parse_wire_time("x", "America/New_York"), stamp) == dt.datetime(2017, 1, 17, 9, 3)
    assert one(spark, parse_wire_time("x"), "") is None


@pytest.mark.parametrize("text,want", [
    ("Updated July 3, 2017 12:05 a.m. ET", dt.datetime(2017, 7, 3, 0, 5)),
    ("Updated March 7, 2023 12:05 p.m. ET", dt.datetime(2023, 3, 7, 12, 5)),
    ("Sept. 5, 2023 1:05 p.m.", dt.datetime(2023, 9, 5, 13, 5)),
    ("Mar 5, 2023 1:05 a.m. ET", dt.datetime(2023, 3, 5, 1, 5)),
    ("MARCH 5, 2023 1:05 a.m. ET", None),
    (None, None),
])
def test_parse_byline_time(spark, text, want):
    assert one(spark, parse_byline_time("x"), text) == want


def test_add_minutes_crosses_days(spark):
    got = one(spark, add_minutes(F.col("x"), 60), dt.datetime(2023, 3, 7, 23, 30), "x timestamp_ntz")
    assert got == dt.datetime(2023, 3, 8, 0, 30)


def test_average_price_and_null(spark):
    df = spark.createDataFrame([(10.0, 12.0, 9.0, 11.0), (10.0, None, 9.0, 11.0)], "o double, h double, l double, c double")
    assert [r[0] for r in df.select(average_price("o", "h", "l", "c")).collect()] == [10.5, None]


def test_return_labels_around_the_threshold(spark):
    df = spark.createDataFrame([(100.0, 101.0), (100.0, 100.5), (100.0, 99.0), (100.0, 98.9), (0.0, 5.0)],
                               "b double, p double")
    got = [r[0] for r in df.select(label_return(relative_return("p", "b"))).collect()]
    assert got == [3.0, 2.0, 2.0, 1.0, None]


def test_label_of_nan_is_null(spark):
    assert one(spark, label_return(F.col("x")), float("nan"), "x double") is None


def test_one_hots(spark):
    df = spark.createDataFrame([("Technology",), ("technology",), (None,), ("Financial ",)], "x string")
    rows = [r[0] for r in df.select(one_hot_sector("x")).collect()]
    assert [r.index(1.0) for r in rows] == [7, 9, 9, 9]
    assert all(len(r) == 10 and sum(r) == 1.0 for r in rows)
    cat = one(spark, one_hot_category("x"), "Wholesale")
    assert len(cat) == 32 and cat[30] == 1.0 and sum(cat) == 1.0
