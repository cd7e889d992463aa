"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents that agree in a band of their MinHash signatures are candidates.  Their
signatures are compared batch by batch, and a pair is dropped as soon as it is improbable
that it is similar enough.  Pairs that survive are verified on their full shingle sets.

To keep large groups of copies cheap, a band's members are first compared with one of them
only.  Where that leaves a bucket in one connected group nothing is left to find; in the
other buckets all members of different groups are compared, in blocks of bounded size.  There
the most similar pairs are verified first, and pairs that a link has connected meanwhile not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from newsflow.llm.buffers import SpanHashes, mix, pieces, words
from newsflow.llm.components import connected_components
from newsflow.llm.quality import SPACES
from newsflow.llm.tables import broadcast_within, checkpointed
from newsflow.sources.tables import load_table

#: Least share of common shingles, in percent.
SIMILAR = 80
#: Signature length; its first values form the bands.  Two documents at the threshold share
#: no band with probability (1 - 0.8 ** 4) ** 20 = 0.00003.
HASHES, BANDS, BAND_ROWS = 256, 20, 4
#: Hashes compared at a time, and the posterior probability of similarity below which a pair is dropped.
BATCH, MISS = 32, 0.001
#: Members of a bucket, and 64-bit shingles of them, that are compared in one go.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 21

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words; one run if it has fewer."""
    for piece in pieces(texts):
        found = words(piece, SPACES)
        hashes = SpanHashes(piece.data).of(found.starts, found.ends)
        for low, high in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
            own = hashes[low:high]
            runs = np.zeros(max(len(own) - width + 1, min(len(own), 1)), np.uint64)
            for place in range(min(width, len(own))):
                runs += own[place : place + len(runs)] * _PLACES[place]
            yield np.unique(mix(runs))


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    return b"".join(int(mix(shingles + _PLACES[k]).sum(dtype=np.uint64)).to_bytes(8, "big") for k in (8, 9))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each hash function over a non-empty set."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024] * _FACTORS[:, None]).min(1), out=least)
    return least


def least_matches() -> np.ndarray:
    """For each number of batches compared, the matches below which similarity is improbable.

    One byte of each hash is compared, so values match with probability s + (1 - s) / 256
    at similarity s; all similarities are equally likely beforehand.
    """
    s = np.linspace(0.0005, 0.9995, 1000)
    match = s + (1 - s) / 256
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        matches = np.arange(n + 1)[:, None]
        likely = matches * np.log(match) + (n - matches) * np.log1p(-match)
        likely = np.exp(likely - likely.max(1, keepdims=True))
        similar = likely[:, s >= SIMILAR / 100].sum(1) / likely.sum(1)
        needed.append(int(np.argmax(similar >= MISS)))
    return np.array(needed)


_NEEDED = least_matches()


def survivors(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs ``left[i], right[j]`` may still be similar after all batches, and their matching hashes."""
    open_, matches = np.arange(len(i)), np.zeros(len(i), np.int64)
    for batch, needed in enumerate(_NEEDED):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (left[i[open_], part] == right[j[open_], part]).sum(1)
        going = matches >= needed
        open_, matches = open_[going], matches[going]
    return open_, matches


def as_matrix(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, HASHES)


def sizes_fit(a, b):
    """Whether sets of these sizes can be similar: they share the smaller one at most."""
    return 100 * np.minimum(a, b) >= SIMILAR * np.maximum(a, b)


@arrow_udf(BooleanType())
def may_be_similar(a: pa.Array, b: pa.Array, a_size: pa.Array, b_size: pa.Array) -> pa.Array:
    result, fit = np.zeros(len(a), bool), np.flatnonzero(sizes_fit(a_size.to_numpy(), b_size.to_numpy()))
    result[fit[survivors(as_matrix(a.to_pylist()), as_matrix(b.to_pylist()), fit, fit)[0]]] = True
    return pa.array(result)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, node, bands, signature)``: ``node`` identifies the shingle set."""

    @arrow_udf("struct<n_shingles: long, node: binary, bands: array<long>, signature: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, nodes, bands, signatures = [], [], [], []
        for shingles in shingle_sets(texts, width):
            sizes.append(len(shingles))
            if not len(shingles):
                nodes.append(None), bands.append(None), signatures.append(None)
                continue
            values = signature(shingles)
            rows = values[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * _PLACES[:BAND_ROWS]
            keys = mix(rows.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            nodes.append(set_key(shingles))
            bands.append(keys.view(np.int64))
            signatures.append(values.astype(np.uint8).tobytes())
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
        arrays = [pa.array(x, kind) for x, kind in zip((sizes, nodes, bands, signatures), kinds)]
        return pa.StructArray.from_arrays(arrays, ["n_shingles", "node", "bands", "signature"])

    return docs.select("doc_id", sketch("text").alias("sketch")).select("doc_id", "sketch.*")


def full_sets(nodes: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)`` of the distinct ``nodes``: the sorted 64-bit shingles, packed."""

    @arrow_udf("struct<node: binary, shingles: binary>")
    def full_set(texts: pa.Array) -> pa.Array:
        found = [(set_key(shingles), shingles.tobytes()) for shingles in shingle_sets(texts, width)]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], ["node", "shingles"])

    ids = checkpointed(classes.join(nodes, "node", "left_semi").select("doc_id").distinct())
    texts = docs.select("doc_id", "text").join(broadcast_within(ids, 16), "doc_id", "left_semi")
    return checkpointed(texts.select(full_set("text").alias("set")).select("set.*").dropDuplicates(["node"]))


def similar(a: bytes, b: bytes) -> bool:
    """Whether two packed sets are similar enough."""
    both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILAR * (len(both) - common)


@arrow_udf(BooleanType())
def are_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similar(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full shingle sets are similar enough."""
    pairs = checkpointed(pairs)
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = full_sets(nodes, classes, docs, width)
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    return checkpointed(pairs.where(are_similar("a_set", "b_set")).select("a", "b"))


def links_across_groups(members: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all groups with similar members of one bucket.

    ``members`` holds ``bucket, hub, size, weight, node, root, bands, signature, n_shingles,
    shingles``; ``weight`` counts the shingles of a bucket.  Pairs with the hub are known
    already.  A large bucket is split into blocks, and each pair of blocks is a unit of work;
    small buckets are gathered into units of similar size.  A pair that shares several bands
    comes from the first of them only.
    """
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("weight") / BLOCK_SHINGLES))
    own = F.pmod(F.xxhash64("node"), blocks)
    split = members.withColumns({"part": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    split = split.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    total = members.agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles")).first()
    units = max(8, total["rows"] // (4 * BLOCK), (total["shingles"] or 0) // BLOCK_SHINGLES)
    small = F.pmod(F.xxhash64("bucket"), F.lit(units))
    unit = F.when(blocks <= 1, small).otherwise(F.xxhash64("bucket", "low", "high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        signatures, bands = as_matrix(rows["signature"]), np.stack(rows["bands"].to_list())
        group, nodes, sets = pd.factorize(rows["root"])[0], rows["node"].to_numpy(), rows["shingles"].to_numpy()
        sizes, hub, part = rows["n_shingles"].to_numpy(), (rows["node"] == rows["hub"]).to_numpy(), rows["part"].to_numpy()
        above = list(range(len(rows)))  # of each group, one that it is connected with

        def top(at: int) -> int:
            while above[at] != at:
                above[at] = at = above[above[at]]
            return at

        links = []
        for (bucket, low, high), places in rows.groupby(["bucket", "low", "high"]).indices.items():
            places = places[~hub[places]]
            left, right = places[part[places] == low], places[part[places] == high]
            for start in range(0, len(left), 256):
                own = left[start : start + 256]
                i, j = np.nonzero((group[own, None] != group[right]) & sizes_fit(sizes[own, None], sizes[right]))
                i, j = own[i], right[j]
                once = i < j if low == high else slice(None)
                i, j = i[once], j[once]
                keep, matches = survivors(signatures, signatures, i, j)
                i, j = i[keep], j[keep]
                first = bands[i, (bands[i] == bands[j]).argmax(1)] == bucket
                order = np.argsort(-matches[first], kind="stable")
                for a, b in zip(i[first][order].tolist(), j[first][order].tolist()):
                    a_top, b_top = top(group[a]), top(group[b])
                    if a_top != b_top and similar(sets[a], sets[b]):
                        above[a_top] = b_top
                        links.append((nodes[a], nodes[b]))
        return pd.DataFrame(links, columns=["a", "b"])

    return split.withColumn("unit", unit).groupBy("unit").applyInPandas(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents whose sets of ``width``-word shingles are at least ``SIMILAR`` percent alike are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links, and that row is
    kept.  Texts without words, null or empty, have no shingles and are linked with nothing.
    Rows that repeat an id share its answer.  A text that only rows without an id have is linked
    with nothing but its equals, and their ``component_id`` is null.
    """
    sketches = checkpointed(sketch_documents(docs, width))
    classes = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(x).alias(x) for x in ("n_shingles", "bands", "signature"))
    )
    classes = checkpointed(classes)
    in_bands = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = F.min("node").alias("hub"), F.count("*").alias("size"), F.sum("n_shingles").alias("weight")
    buckets = in_bands.groupBy("bucket").agg(*sizes).where("size > 1")
    members = checkpointed(in_bands.drop("n_shingles").join(buckets, "bucket"))

    stars = members.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    for side in "ab":
        own = [F.col(x).alias(f"{side}_{x}") for x in ("signature", "n_shingles")]
        stars = stars.join(classes.select(F.col("node").alias(side), *own), side)
    likely = may_be_similar("a_signature", "b_signature", "a_n_shingles", "b_n_shingles")
    links = verified(stars.where(likely).select("a", "b"), classes, docs, width)
    roots = connected_components(links)

    grouped = members.where("size > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = checkpointed(grouped)
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_ = checkpointed(grouped.join(mixed.select("bucket"), "bucket", "left_semi"))
    sets = full_sets(open_.select("node").distinct(), classes, docs, width)
    more = checkpointed(links_across_groups(open_.join(classes.drop("doc_id").join(sets, "node"), "node")))
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    named = classes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = checkpointed(named)
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    names = named.join(least, "root").select("node", "component_id")
    found = sketches.select("doc_id", "n_shingles", "node").join(names, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates.

    All columns stay as they are.  Rows without an id are kept; rows that repeat an id stay
    or go together.
    """
    dropped = near_duplicates(docs, width).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(broadcast_within(checkpointed(dropped), 16), "doc_id", "left_anti").select(docs.columns)


def run_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents, on four-word shingles."""
    return near_duplicates(load_table(spark, sf_dir, "documents"), width=4)
