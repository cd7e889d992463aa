"""Cleaning of raw article records: null filters, schema binding, ids and trading hours.

None of these steps shuffles: they are projections and filters that Catalyst pushes
towards the scan (the null tests become Parquet filters).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.times import parse_news_time

# Columns of a clean article, in order.
CLEAN_COLUMNS = ("news_ts", "news_title", "keywords", "content", "url", "source")

# The clean news table as a reader declares it.
CLEAN_NEWS_SCHEMA = "news_ts timestamp_ntz, news_title string, keywords string, content string, url string, source string"

# Raw article columns, in the order the readers return them.
RAW_COLUMNS = (
    "file_name", "news_time", "news_title", "content", "keywords", "sector", "url", "source", "corrupt_record",
)


def drop_incomplete(df: DataFrame, col: str = "keywords") -> DataFrame:
    """Keep rows whose ``col`` is not null; empty and blank strings pass."""
    return df.where(F.col(col).isNotNull())


def drop_corrupt(df: DataFrame, corrupt_col: str = "corrupt_record") -> DataFrame:
    """Set aside rows the JSON reader could not parse (bracket lines, truncated lines)."""
    if corrupt_col not in df.columns:
        return df
    return df.where(F.col(corrupt_col).isNull())


def with_row_id(df: DataFrame, name: str = "news_id") -> DataFrame:
    """Add a 64-bit id unique across rows, equal rows included, without shuffling the rows.

    For a file scan the id is the row's position inside its file, plus the file's ordinal
    in the sorted input file list shifted left by 36 bits when there are several files.  It
    is the same on every run and for every split of the files, so recomputing a lost
    partition gives the same ids.  Parquet knows the positions; for text formats the rows of
    each split are counted first.  Frames that do not come from files fall back to
    ``monotonically_increasing_id``.
    """
    try:
        placed = df.select("*", _file_path().alias("_path"), F.col("_metadata.row_index").alias("_ri"))
    except AnalysisException:
        try:
            placed = _with_position_in_file(df)
        except AnalysisException:
            return df.withColumn(name, F.monotonically_increasing_id())
    files = sorted({_normal_path(p) for p in df.inputFiles()})
    if len(files) <= 1:
        return placed.withColumn(name, F.col("_ri")).drop("_path", "_ri")
    # One row per input file: the file list the driver already holds for planning.
    ordinals = df.sparkSession.createDataFrame([(p, i) for i, p in enumerate(files)], "_path string, _ord bigint")
    joined = placed.join(F.broadcast(ordinals), "_path", "left")
    return joined.withColumn(name, F.shiftleft(F.col("_ord"), 36) + F.col("_ri")).drop("_path", "_ri", "_ord")


def _with_position_in_file(df: DataFrame) -> DataFrame:
    """Add ``_path`` and ``_ri``, the position in its file, to rows read from splittable text files.

    A task numbers its rows in reading order; the numbers of a split start anew from the count
    of rows in the splits before it.  There is one such offset per split, not per row.
    """
    numbered = df.select(
        "*", _file_path().alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_number"),
    )
    splits = numbered.groupBy("_path", "_start").agg(F.min("_number").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_path").orderBy("_start")) - F.col("_rows")
    splits = splits.select("_path", "_start", (before - F.col("_first")).alias("_shift"))
    placed = numbered.join(F.broadcast(splits), ["_path", "_start"])
    return placed.withColumn("_ri", F.col("_number") + F.col("_shift")).drop("_start", "_number", "_shift")


def _file_path() -> Column:
    return F.regexp_replace("_metadata.file_path", "^file:/+", "/")


def _normal_path(p: str) -> str:
    if p.startswith("file:"):
        p = "/" + p[len("file:"):].lstrip("/")
    return p


def conform_news(raw: DataFrame, not_null: tuple[str, ...] = ()) -> DataFrame:
    """Bind raw article records to the clean article schema and give each an id.

    Drops corrupt lines and the publisher's section tag, types the time (unparsable
    times become null) and adds ``news_id`` (see :func:`with_row_id`).  ``not_null``
    adds null filters; they, like the corrupt-line filter, reach the scan.
    """
    df = drop_corrupt(with_row_id(raw))
    for c in not_null:
        df = df.where(F.col(c).isNotNull())
    return df.select(
        "news_id",
        parse_news_time("news_time").alias("news_ts"),
        *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
          for c in ("news_title", "keywords", "content", "url", "source")],
    )


def filter_trading_hours(df: DataFrame, ts_col: str = "news_ts", start: int = 10, end: int = 16) -> DataFrame:
    """Keep rows whose hour lies in ``[start, end)``; null times drop; no weekday test."""
    h = F.hour(F.col(ts_col))
    return df.where(F.col(ts_col).isNotNull() & (h >= start) & (h < end))


def clean_news(raw: DataFrame, start: int = 10, end: int = 16) -> DataFrame:
    """Raw article records to clean, time-stamped articles inside trading hours.

    A row survives when it parsed, has keywords (an empty string passes), has a
    parsable time and was published in ``[start, end)`` o'clock.  Text fields are copied
    byte for byte and the section tag is dropped.  No shuffle.
    """
    df = drop_incomplete(drop_corrupt(raw), "keywords")
    df = df.select(
        parse_news_time("news_time").alias("news_ts"),
        *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS[1:]],
    )
    return filter_trading_hours(df, "news_ts", start, end)


def union_news(*sources: DataFrame) -> DataFrame:
    """Concatenate publisher article sets whose columns differ, by name, keeping repeats."""
    if not sources:
        raise ValueError("union_news needs at least one input")
    out = sources[0]
    for s in sources[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out
