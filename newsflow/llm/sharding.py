"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  Linked documents start group after group over all
shards, large groups scattered, and move, round by round, to the shard where most of their group
is, as far as that shard has room.  Documents without links then fill the remaining room, so the numbers of documents in
any two shards differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import broadcast_within, checkpointed
from newsflow.sources.tables import load_table

SHARDS = 24
#: Rows that are numbered in one window, and the group size above which a group is spread over windows.
WINDOW_ROWS, LARGE_GROUP = 20_000, 1000


def numbered(rows: DataFrame, key: str, total: int) -> DataFrame:
    """Add ``number``, counting the rows of each ``key`` from 0 without gaps, in order of ``spread``.

    Rows are numbered in buckets of ``spread``, and the sizes of the buckets before are
    added, so no window holds all rows of a key.
    """
    buckets = total // WINDOW_ROWS + 1
    rows = rows.withColumn("bucket", F.pmod("spread", F.lit(buckets)))
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(key, "bucket").count()
    offsets = sizes.select(key, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(key, "bucket").orderBy("spread", "row")) - 1
    joined = rows.withColumn("inside", inside).join(broadcast_within(checkpointed(offsets), 32), [key, "bucket"])
    return joined.withColumn("number", F.col("inside") + F.col("offset")).drop("bucket", "inside", "offset")


def pick(values: list[int], index) -> F.Column:
    """The value at a 0-based index."""
    return F.element_at(F.array(*map(F.lit, values)), (index + 1).cast("int"))


def range_of(ends: list[int]) -> F.Column:
    """Which of the consecutive ranges with these ends holds ``number``."""
    return sum(((F.col("number") >= end).cast("int") for end in ends[:-1]), F.lit(0))


def loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def propagate(linked: DataFrame, capacity: list[int], total: int) -> DataFrame:
    """Move the rows of ``linked`` (``row, group, spread, shard``) towards their groups within the capacity.

    Rounds go on as long as they lower the number of shards that groups are cut over.
    """
    best = None
    while True:
        room = [most - load for most, load in zip(capacity, loads(linked, len(capacity)))]
        votes = linked.groupBy("group", "shard").agg(F.count("*").alias("votes"))
        split = votes.groupBy("group").agg(F.count("*").alias("shards")).where("shards > 1").select("group")
        votes = checkpointed(votes.join(split, "group", "left_semi"))
        cut = votes.count()
        if not cut or best is not None and cut >= best:
            break
        best = cut
        rank = F.struct("votes", F.xxhash64("group", "shard"), "shard")
        open_votes = votes.where(pick(room, F.col("shard")) > 0)
        targets = open_votes.groupBy("group").agg(F.max(rank).alias("best"))
        moves = votes.join(targets, "group").where(rank < F.col("best"))
        moves = moves.select("group", "shard", F.col("best.shard").alias("target"))
        wanted = numbered(linked.join(moves, ["group", "shard"]), "target", total)
        moved = checkpointed(wanted.where(F.col("number") < pick(room, F.col("target"))).select("row", "target"))
        if moved.isEmpty():
            break
        linked = linked.join(moved, "row", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target")
        linked = checkpointed(linked)
    return linked


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the length of the text in UTF-8 plus 8, and ``slot`` numbers the rows of a
    shard from 0.  Null texts equal empty ones.  Every row gets its own slot, also if it
    repeats another or has no id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("group"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = checkpointed(rows)
    total = rows.count()
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]

    groups = rows.groupBy("group").agg(F.count("*").alias("copies")).where("copies > 1")
    linked = rows.select("row", "group").join(groups, "group")
    spread = F.when(F.col("copies") > LARGE_GROUP, F.xxhash64("row")).otherwise(F.xxhash64("group"))
    linked = linked.select("row", "group", spread.alias("spread"), F.lit(0).alias("all"))
    linked = checkpointed(linked)
    count = linked.count()
    ends = [count // shards * (shard + 1) + min(shard + 1, count % shards) for shard in range(shards)]
    start = numbered(linked, "all", total).withColumn("shard", range_of(ends))
    linked = propagate(checkpointed(start.select("row", "group", "spread", "shard")), capacity, total)

    alone = rows.select("row").join(linked.select("row"), "row", "left_anti")
    alone = numbered(alone.select("row", F.xxhash64("row").alias("spread"), F.lit(0).alias("all")), "all", total)
    filled, ends = 0, []
    for most, load in zip(capacity, loads(linked, shards)):
        filled += most - load
        ends.append(filled)
    placed = linked.select("row", "shard").union(alone.select("row", range_of(ends).alias("shard")))
    placed = numbered(checkpointed(placed).withColumn("spread", F.xxhash64("row")), "shard", total)
    found = rows.join(placed.select("row", "shard", F.col("number").cast("long").alias("slot")), "row")
    return found.select("doc_id", "size", "text_crc32", "shard", "slot")


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts are at most one apart."""
    placed = assign_shards(load_table(spark, sf_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
