"""Writers: JSON lines, headerless CSV, plain-text reports and batch folders.

Writes are distributed (one file per task) except where a single file is the point;
``write_json_single`` shuffles into one task only for the final write, so the work
that produced the rows stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json(df: DataFrame, path: str, mode: str = "append") -> None:
    """JSON lines; ``append`` adds files (cleaned news), ``overwrite`` replaces (labelled sets)."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    df.write.mode(mode).json(path)


def write_json_single(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Export a small result as exactly one JSON-lines data file in ``path``.

    An empty or missing path is an error raised before any work is done.
    """
    if not path or not str(path).strip():
        raise ValueError("write_json_single needs a non-empty output path")
    df.repartition(1).write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV; nulls are written as empty fields."""
    df.write.mode(mode).option("header", "false").csv(path)


def write_text_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """One text line per row of the string column ``col``."""
    df.select(col).write.mode(mode).text(path)


def batch_key(by: str = "day", ts_col: str = "news_ts") -> F.Column:
    """The output folder value of a row: its day (``yyyy-MM-dd``) or minute (``yyyy-MM-dd'T'HHmm``)."""
    if by == "day":
        return F.date_format(F.col(ts_col), "yyyy-MM-dd")
    if by == "minute":
        return F.date_format(F.col(ts_col), "yyyy-MM-dd'T'HHmm")
    raise ValueError("by must be 'day' or 'minute'")


def write_news_batches(df: DataFrame, path: str, by: str = "day", ts_col: str = "news_ts", mode: str = "append") -> None:
    """Write articles as JSON lines into one folder per day or per minute (``batch=<value>``).

    Rows are gathered by batch before writing, so a folder holds few files; adaptive
    execution splits a batch that holds a large share of the rows over several tasks.
    """
    batches = df.withColumn("batch", batch_key(by, ts_col)).hint("rebalance", F.col("batch"))
    batches.write.mode(mode).partitionBy("batch").json(path)


# Stored field names of a labelled example (the flagship's columns renamed).
LABELED_STORED_NAMES = {
    "content": "content", "ticker": "tickers", "sector": "sector", "category": "category",
    "sector_features": "sector_features", "category_features": "category_features",
    "label_7m": "label_7m", "label_15m": "label_15m", "label_30m": "label_30m", "label_60m": "label_60m",
    "news_ts": "news_datetime",
}


def stored_labeled_examples(df: DataFrame) -> DataFrame:
    """Labelled examples under their stored field names."""
    return df.select(*[F.col(k).alias(v) for k, v in LABELED_STORED_NAMES.items()])


def write_labeled_examples(df: DataFrame, path: str, single_file: str | None = None) -> None:
    """Replace the labelled-example set at ``path`` (JSON lines, stored field names).

    The same rows also replace what ``single_file`` holds, as exactly one data file, when
    that folder is given.  An empty path is an error raised before anything is written.
    """
    if not path.strip() or (single_file is not None and not single_file.strip()):
        raise ValueError("labelled examples need non-empty output paths")
    stored = stored_labeled_examples(df)
    write_json(stored, path, "overwrite")
    if single_file is not None:
        write_json_single(stored, single_file, "overwrite")
