"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size in bytes a join side may have to be shipped whole to every task.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its rows hold at most ``max_bytes``.

    ``df`` has flat columns; a text counts its bytes and every value 16 more.  Beyond the
    bound the frame is returned unmarked, so the join falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast at run time).
    """
    width = F.lit(16 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
    size = df.agg(F.sum(width.cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


# Rows that one task aggregates or sorts at a time, about a quarter of a gigabyte of short rows.
ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, *keys: str, rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``keys`` if the session's shuffles have too few partitions for it.

    Their number is fixed, so without this the memory of one task grows with the table.
    """
    partitions = -(-rows // rows_per_task)
    if partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(partitions, *keys)


def with_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add each row's 0-based position in the frame's current order, without one-task sorting.

    Rows are numbered inside each partition, and the sizes of the partitions before
    it (one small count per partition, read by the driver) are added.  Run it on a
    frame whose partitions and order are deterministic, such as a file scan or a
    checkpointed sort.
    """
    tagged = df.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    sizes = {r["_part"]: r["n"] for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for p in sorted(sizes):
        offsets[p] = running
        running += sizes[p]
    if not offsets:
        return tagged.withColumn(name, F.lit(None).cast("bigint")).drop("_part", "_mid")
    off = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.withColumn(name, (F.element_at(off, F.col("_part")) + local).cast("bigint")).drop("_part", "_mid")
