"""Feature vectors and their principal components on small rows made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import PCA, VectorIndexer
from pyspark.ml.linalg import Vectors
from newsflow.operators.features import (
    assemble_features,
    distinct_value_rows,
    feature_indexer,
    reduce_pca,
    varying_features,
    vector_weights,
)


def vectors(spark, rows: np.ndarray):
    sparse = [Vectors.dense(r) if i % 5 == 0 else Vectors.sparse(len(r), {j: x for j, x in enumerate(r) if x}) for i, r in enumerate(rows)]
    return spark.createDataFrame([(i, v) for i, v in enumerate(sparse)], ["id", "tfidf"]).repartition(3)


def test_components_equal_those_of_the_exact_method(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(200, 6)) * [9, 7, 5, 3, 2, 1]) @ rng.normal(size=(6, 40)) * (rng.random((200, 40)) < 0.7)
    rows[7] = 0
    table = vectors(spark, rows)
    exact = PCA(k=5, inputCol="tfidf", outputCol="pca").fit(table).transform(table)
    wanted = np.array([r.pca.toArray() for r in exact.orderBy("id").collect()])
    found = np.array([r.pca.toArray() for r in reduce_pca(table, 5).orderBy("id").collect()])
    assert np.abs(np.abs(found) - np.abs(wanted)).max() < 1e-2 * np.abs(wanted).max()


def test_more_components_than_features_and_no_rows(spark):
    table = vectors(spark, np.eye(3))
    assert reduce_pca(table, 3).count() == 3 and reduce_pca(table.limit(0), 3).count() == 0
    with pytest.raises(ValueError):
        reduce_pca(table, 4)


def test_features_with_one_value_do_not_vary(spark):
    assert varying_features(vectors(spark, np.array([[1.0, 0, 2, 5], [1, 0, 3, 0]])), "tfidf") == [2, 3]


def test_categories_are_learned_from_a_few_rows_with_all_values(spark):
    rng = np.random.default_rng(4)
    rows = rng.integers(-1, 3, (40, 12)) * (rng.random((40, 12)) < 0.5) * 1.5
    rows[:, 0], rows[:, 1], rows[:, 2], rows[:, 3] = 0, 2, np.arange(40) % 2 + 1, np.arange(40) % 3 + 1
    rows[:, 4], rows[:, 5] = np.arange(40) == 9, -(np.arange(40) % 2)
    table = vectors(spark, rows)
    assert distinct_value_rows(table, "tfidf", 3).count() == 3
    for most in (2, 3):
        exact = VectorIndexer(inputCol="tfidf", outputCol="indexed", maxCategories=most).fit(table)
        found = feature_indexer(table, "tfidf", max_categories=most)
        maps = [{k: dict(v) for k, v in model.categoryMaps.items()} for model in (found, exact)]
        assert found.numFeatures == 12 and maps[0] == maps[1] and {0, 1, 2, 4, 5} <= set(maps[0])


def test_assembled_features_are_weights_then_sector_then_category(spark):
    row = (Vectors.sparse(80_000, {3: 1.5}), [0.0] * 9 + [1.0], [1.0] + [0.0] * 31)
    table = spark.createDataFrame([row], ["tfidf", "sector_features", "category_features"])
    found = assemble_features(table).select("features", vector_weights("features").alias("weights")).first()
    assert found.features.size == len(found.weights) == 80_042
    assert {i: x for i, x in enumerate(found.weights) if x} == {3: 1.5, 80_009: 1.0, 80_010: 1.0}
