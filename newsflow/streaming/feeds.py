"""Streaming feed polls: keep each fresh feed item once per source, at its first sighting.

Polls arrive in poll-time order.  Items are exploded from each payload, filtered for
freshness, and grouped by ``(source, url)`` in a stateful operator: the first batch
that holds a key emits its earliest sighting (earliest poll, then lower position,
then lower poll id) and remembers the key; later sightings emit nothing, however
much later they come (feeds reuse urls weeks apart).  The state is one flag per key,
so it grows with the number of distinct urls only; large deployments should run it
on the RocksDB state store.  Progress and state live in the checkpoint, so a
restarted query neither loses nor repeats items.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsflow.operators.feeds import explode_feed, filter_recent

POLL_SCHEMA = "poll_id bigint, source string, polled_at timestamp, payload string"
SIGHTING_SCHEMA = "source string, url string, published_at timestamp, first_polled_at timestamp"
# The same inside the stateful step: times as microseconds, since pandas keeps them as local
# times and so can't tell the two hours apart that a clock change repeats.
STATE_OUTPUT_SCHEMA = "source string, url string, published_at bigint, first_polled_at bigint"


def read_poll_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed poll responses stored as JSON lines, read as they land, with a declared schema."""
    reader = spark.readStream.schema(POLL_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(source_dir)


def _first_sighting(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    parts = [b for b in batches if not b.empty]
    if state.exists or not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    first = rows.sort_values(["polled_at", "pos", "poll_id"], kind="mergesort").iloc[0]
    yield pd.DataFrame([{
        "source": key[0], "url": key[1],
        "published_at": first["published_at"], "first_polled_at": first["polled_at"],
    }])
    state.update((True,))


def first_sightings(polls: DataFrame, minutes: int = 15) -> DataFrame:
    """``source, url, published_at, first_polled_at`` for each fresh item, once per source."""
    items = filter_recent(explode_feed(polls), minutes).where(F.col("url").isNotNull())
    times = [F.unix_micros(c).alias(c) for c in ("published_at", "polled_at")]
    found = items.select("source", "url", *times, "pos", "poll_id").groupBy("source", "url").applyInPandasWithState(
        _first_sighting,
        outputStructType=STATE_OUTPUT_SCHEMA,
        stateStructType="seen boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    times = [F.timestamp_micros(c).alias(c) for c in ("published_at", "first_polled_at")]
    return found.select("source", "url", *times)


def start_feed_sightings(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    minutes: int = 15,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the first-sighting stream into an append-only Parquet table."""
    stream = first_sightings(read_poll_stream(spark, source_dir, max_files_per_trigger), minutes)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def run_feed_sightings(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Consume every landed poll file, then return the sightings table as it now stands."""
    start_feed_sightings(spark, source_dir, sink_dir, checkpoint_dir, **kw).awaitTermination()
    return spark.read.schema(SIGHTING_SCHEMA).parquet(sink_dir)


def first_sightings_batch(polls: DataFrame, minutes: int = 15) -> DataFrame:
    """The same result computed over a bounded table (for backfills and checks)."""
    items = filter_recent(explode_feed(polls), minutes).where(F.col("url").isNotNull())
    g = items.groupBy("source", "url").agg(
        F.min(F.struct("polled_at", "pos", "poll_id", "published_at")).alias("f")
    )
    return g.select("source", "url", F.col("f.published_at").alias("published_at"),
                    F.col("f.polled_at").alias("first_polled_at"))
