"""Centroid clustering against a comparison of every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from newsflow.llm import centroids


def brute_force(ids, rows, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centres = rows[first]
    for turn in range(rounds + 1):
        distances = ((rows[:, None] - centres) ** 2).sum(2)
        number = distances.argmin(1)
        if turn < rounds:
            means = [rows[number == k].sum(0) // max((number == k).sum(), 1) for k in range(len(centres))]
            centres = np.array([m if (number == k).any() else c for k, (m, c) in enumerate(zip(means, centres))])
    least = distances.min(1)
    return {
        (i, k, d, least[number == k].sum(), least.sum(), tuple(centres[k])) for i, k, d in zip(ids, number.tolist(), least.tolist())
    }


def test_equals_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 4)), 1)
    vectors[50:90] = vectors[0]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [1.0, float("inf"), 0.0, 0.0], [1e300] * 4]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "y") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    found = centroids.cluster_vectors(table, clusters=7, dimensions=4, scale=10.0, rounds=3)
    got = {(*tuple(r)[:-1], tuple(r.centroid)) for r in found.collect()}
    assert got == brute_force(list(range(300)), np.floor(vectors * 10.0).astype(int), 7, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, clusters=5, dimensions=2).collect()
    assert len(found) == 3 and {r.distance for r in found} == {0}
    assert centroids.cluster_vectors(table.limit(0), dimensions=2).count() == 0


def test_search_looks_at_every_centroid_that_may_be_nearest():
    rng = np.random.default_rng(4)
    rows, centres = rng.integers(-50, 50, (500, 8)), rng.integers(-50, 50, (30, 8))
    centres[7] = centres[3]
    distances = ((rows[:, None] - centres) ** 2).sum(2)
    number, distance = centroids.Search(centres).nearest(rows)
    assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()
