"""Clusters of vectors around centroids, with exact integer arithmetic.

The nearest centroid is found by equal-average equal-variance search: centroids are sorted
by the mean of their components and scanned outwards from the vector's own mean.  The
difference of the means, and that of the deviations from them, bound the distance from
below, so most centroids are rejected without looking at their components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from newsflow.llm.tables import checkpointed
from newsflow.sources.tables import load_table

#: Vectors compared at a time.
SLICE = 4096


def largest_component(dimensions: int) -> int:
    """Integers below this keep every squared distance, times the dimensions, within 62 bits."""
    return (1 << 30) // dimensions


def integers(vectors: pa.Array, dimensions: int, scale: float) -> list[bytes | None]:
    """Each vector's ``floor(scale * x)`` as 32-bit integers; None for a vector that can't be used."""
    sizes = np.array(vectors.value_lengths().fill_null(0), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    fits = np.abs(values) < largest_component(dimensions)
    good = (sizes == dimensions) & (np.bincount(owner[~fits], minlength=len(sizes)) == 0)
    packed = iter(values[good[owner]].astype("<i4").reshape(-1, dimensions))
    return [next(packed).tobytes() if use else None for use in good]


class Search:
    """Nearest of the given centroids (one per row, integers)."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(1)
        self.order = np.argsort(sums, kind="stable")
        self.centroids, self.sums = centroids[self.order], sums[self.order]
        self.deviations = self.deviation(self.centroids, self.sums)

    @staticmethod
    def deviation(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Length of what is left of each row without its mean."""
        size = rows.shape[1]
        return np.sqrt((size * (rows * rows).sum(1) - sums * sums) / size)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one of equals) and squared distance of each row."""
        size, last = rows.shape[1], len(self.sums) - 1
        sums = rows.sum(1)
        deviations = self.deviation(rows, sums)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        number = np.full(len(rows), len(self.sums))
        distance = np.full(len(rows), np.iinfo(np.int64).max // size)
        open_ = np.arange(len(rows))
        while len(open_):
            down = np.where(below[open_] >= 0, sums[open_] - self.sums[below[open_]], np.iinfo(np.int64).max)
            up = np.where(above[open_] <= last, self.sums[np.minimum(above[open_], last)] - sums[open_], np.iinfo(np.int64).max)
            gap, lower = np.minimum(down, up), down <= up
            going = gap < 1 << 31
            going[going] = gap[going] ** 2 <= distance[open_[going]] * size  # else all that follow are farther, too
            open_, gap, lower = open_[going], gap[going], lower[going]
            at = np.where(lower, below[open_], above[open_])
            below[open_] -= lower
            above[open_] += ~lower
            least = gap.astype(float) ** 2 / size + (deviations[open_] - self.deviations[at]) ** 2
            likely = least * (1 - 1e-12) <= distance[open_] + 0.5
            who, at = open_[likely], at[likely]
            exact = rows[who] - self.centroids[at]
            exact = (exact * exact).sum(1)
            better = (exact < distance[who]) | ((exact == distance[who]) & (self.order[at] < number[who]))
            number[who[better]], distance[who[better]] = self.order[at[better]], exact[better]
        return number, distance


def unpacked(vectors: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), SLICE):
        packed = b"".join(vectors.slice(start, SLICE).to_pylist())
        yield np.frombuffer(packed, "<i4").reshape(-1, dimensions).astype(np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floored mean of the vectors nearest to it; one without vectors stays.

    Every task adds up its own vectors, and only sums reach the driver.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(Search(centroids))
    clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            for rows in unpacked(batch["vector"], dimensions):
                number, _ = shared.value.nearest(rows)
                np.add.at(sums, number, rows)
                counts += np.bincount(number, minlength=clusters)
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "count", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, count long, sums array<long>")
    parts = parts.select("cluster", "count", F.posexplode("sums").alias("place", "total"))
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("count").alias("n")).collect():
        moved[row["cluster"], row["place"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(
    table: DataFrame, clusters: int = 40, dimensions: int = 64, scale: float = 256.0, rounds: int = 5, seed: int = 2
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable vector.

    Components count as ``floor(scale * x)``.  Vectors (``embedding``) are left out if they are
    null, of another size, or have a null, infinite, undefined or huge component (see
    ``largest_component``).  The vectors that come first by a hash of ``seed`` and ``vec_id``
    are the first centroids; vectors without an id can't be, and fewer vectors give fewer
    clusters.  ``distance`` is squared; its sums are ``cluster_inertia`` and ``inertia``.
    """

    @arrow_udf(BinaryType())
    def pack(vectors: pa.Array) -> pa.Array:
        return pa.array(integers(vectors, dimensions, scale), pa.binary())

    vectors = checkpointed(table.select("vec_id", pack("embedding").alias("vector")).where("vector is not null"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(draw, "vector").limit(clusters).select("vector").collect()
    packed = b"".join(bytes(row["vector"]) for row in first)
    centroids = np.frombuffer(packed, "<i4").reshape(-1, dimensions).astype(np.int64)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(vectors, centroids)
    shared = table.sparkSession.sparkContext.broadcast(Search(centroids))

    @arrow_udf("struct<cluster: int, distance: long>")
    def assign(packed: pa.Array) -> pa.Array:
        found = [shared.value.nearest(rows) for rows in unpacked(packed, dimensions)]
        columns = [np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in (0, 1)]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1])], ["cluster", "distance"])

    usable = vectors if len(centroids) else vectors.limit(0)
    found = checkpointed(usable.select("vec_id", assign("vector").alias("found")).select("vec_id", "found.*"))
    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    whole = sum(inertia.values())
    about = [(number, own, whole, centroids[number].tolist()) for number, own in inertia.items()]
    about = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def run_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stored embeddings in 40 clusters, each with a digest of its centroid."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    found = cluster_vectors(load_table(spark, sf_dir, "embeddings"))
    return found.withColumn("centroid_sha256", digest).drop("centroid")
