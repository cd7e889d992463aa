"""Model jobs on a planted signal built here: each label has its own words."""

from __future__ import annotations

import random
import time

import pytest
from newsflow.plans import models as model_jobs
from newsflow.plans.models import _input_signature, tree_predictions
from newsflow.session import scratch_path
from newsflow.sources.tables import table_path

WORDS = {1.0: ["slump", "plunge", "cut"], 2.0: ["steady", "holds", "flat"], 3.0: ["soars", "beats", "jumps"]}


def planted(spark, n: int = 240):
    rnd = random.Random(7)
    filler = ["market", "shares", "said", "quarter", "analysts", "growth"]
    rows = []
    for i in range(n):
        label = [1.0, 2.0, 3.0][i % 3]
        text = " ".join(rnd.choice(filler) for _ in range(12)) + " " + " ".join(rnd.sample(WORDS[label], 2))
        one_hot = [0.0] * 10
        one_hot[i % 10] = 1.0
        cat = [0.0] * 32
        cat[31] = 1.0
        rows.append((i, text, one_hot, cat, label))
    return spark.createDataFrame(
        rows, "news_id bigint, content string, sector_features array<double>, category_features array<double>, "
              "label_7m double")


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_trees_find_a_few_telling_words_among_all_features(spark, kind):
    pred = tree_predictions(planted(spark), kind, "label_7m").toPandas()
    share = pred["label"].value_counts(normalize=True).max()
    assert (pred["label"] == pred["prediction"]).mean() > share + 0.2


def test_a_saved_model_is_not_found_again_after_its_inputs_change(spark):
    root = scratch_path(spark, "inputs")
    for name in ("articles", "aliases", "bars", "ticker_info"):
        spark.range(3).write.parquet(table_path(root, name))
    before = _input_signature(spark, root)
    assert _input_signature(spark, root) == before
    spark.range(1).write.mode("append").parquet(table_path(root, "bars"))
    assert _input_signature(spark, root) != before


def test_horizons_are_tuned_one_after_another_and_ranked(spark, monkeypatch):
    running, accuracy = [], {"label_7m": 0.5, "label_15m": 0.7, "label_30m": 0.5, "label_60m": 0.4}

    def train(spark, root, label_col, labelled):
        running.append(label_col)
        time.sleep(0.2)
        assert running[-1] == label_col
        return spark.createDataFrame([("accuracy", accuracy[label_col]), ("test_rows", 9.0)], "metric string, value double")

    monkeypatch.setattr(model_jobs, "labelled_examples", lambda spark, root: None)
    monkeypatch.setattr(model_jobs, "train_and_evaluate", train)
    got = model_jobs.run_compare_horizons(spark, "unused").orderBy("rank").collect()
    assert [(r.horizon_min, r.accuracy, r.test_rows) for r in got] == [(15, 0.7, 9), (7, 0.5, 9), (30, 0.5, 9), (60, 0.4, 9)]
