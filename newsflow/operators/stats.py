"""Aggregates and reports: taxonomy summaries, mention counts, heat-map cells, deciles.

Every aggregate here is a keyed ``groupBy`` with map-side partial aggregation, so a
hot key (one company named in a third of all articles) is combined before the
shuffle.  Order-dependent outputs (ranks, deciles) work on already-aggregated,
bounded tables, or use a distributed range sort with per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import default_stop_words, tokenize


def count_by(info: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of ``col``, compared exactly."""
    return info.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def tickers_missing_sector(info: DataFrame) -> DataFrame:
    """Taxonomy tickers whose sector is null (empty or odd values are present, not missing)."""
    return info.where(F.col("sector").isNull()).select("ticker")


def taxonomy_cardinality(info: DataFrame) -> DataFrame:
    """Distinct non-null sectors, categories and industry groups."""
    return info.agg(
        F.count_distinct("sector").alias("n_sectors"),
        F.count_distinct("category").alias("n_categories"),
        F.count_distinct("industry_group").alias("n_groups"),
    )


def taxonomy_stats(info: DataFrame) -> DataFrame:
    """One table of ``(kind, name, n)`` summarising the taxonomy."""
    sectors = count_by(info, "sector").select(F.lit("sector").alias("kind"), F.col("sector").alias("name"), "n")
    cats = count_by(info, "category").select(F.lit("category").alias("kind"), F.col("category").alias("name"), "n")
    missing = tickers_missing_sector(info).select(
        F.lit("missing_sector").alias("kind"), F.col("ticker").alias("name"), F.lit(1).cast("bigint").alias("n")
    )
    card = taxonomy_cardinality(info)
    distinct = card.select(
        F.lit("distinct").alias("kind"),
        F.explode(F.array(
            F.struct(F.lit("sector").alias("name"), F.col("n_sectors").alias("n")),
            F.struct(F.lit("category").alias("name"), F.col("n_categories").alias("n")),
            F.struct(F.lit("industry_group").alias("name"), F.col("n_groups").alias("n")),
        )).alias("s"),
    ).select("kind", "s.name", "s.n")
    return sectors.unionByName(cats).unionByName(missing).unionByName(distinct)


def ticker_mention_counts(matches: DataFrame) -> DataFrame:
    """Match rows per ticker, ranked by count descending then ticker.

    The ranking window runs over the aggregated table, one row per ticker, whose size
    is bounded by the dictionary, not by the number of articles.
    """
    g = matches.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc("ticker"))
    return g.select("ticker", "n", F.row_number().over(w).cast("int").alias("rank"))


def ticker_day_matrix(events: DataFrame, tickers: list[str] | None = None, top: int = 10) -> DataFrame:
    """Article counts per (day, ticker), every cell present (0 when none).

    ``tickers`` defaults to the ``top`` tickers with most events (ties by ticker).  The
    grid is built by exploding the short ticker list on each event day, not by a cross
    join, and the counts are a keyed aggregation.
    """
    ev = events.where(F.col("news_ts").isNotNull()).select("ticker", F.to_date("news_ts").alias("day"))
    if tickers is None:
        ranked = ev.groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("ticker")).limit(top)
        tickers = [r["ticker"] for r in ranked.collect()]
    if not tickers:
        return ev.select("day", "ticker", F.lit(0).cast("bigint").alias("n")).limit(0)
    days = ev.select("day").distinct()
    grid = days.select("day", F.explode(F.array(*[F.lit(t) for t in tickers])).alias("ticker"))
    counts = ev.where(F.col("ticker").isin(*tickers)).groupBy("day", "ticker").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["day", "ticker"], "left").select(
        "day", "ticker", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def vocabulary_size(articles: DataFrame, col: str = "content") -> DataFrame:
    """Distinct non-stop-word tokens over all non-null texts (the empty token counts)."""
    stop = sorted({w.lower() for w in default_stop_words()})
    toks = articles.where(F.col(col).isNotNull()).select(F.explode(F.array_distinct(tokenize(col))).alias("tok"))
    kept = toks.where(~F.lower("tok").isin(*stop))
    return kept.agg(F.count_distinct("tok").cast("bigint").alias("vocabulary"))


def decile_midpoints(df: DataFrame, col: str) -> DataFrame:
    """The middle element of each of ten equal-count buckets of the sorted non-null values.

    With ``w = n div 10`` the value at 0-based position ``k*w + w div 2`` for k = 0..9;
    when n < 10 every value is the minimum; no rows when n = 0.  The sort is a
    distributed range sort; each row's global position is its position inside its
    sorted partition plus the sizes of the partitions before it (one number per
    partition travels to the driver).
    """
    from newsflow.session import checkpoint_root

    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    checkpoint_root(df.sparkSession)
    # Materialise the sorted values once (reliable checkpoint) so the partition sizes
    # and the positions are read from the same sorted data.
    ordered = vals.orderBy("v").select(
        "v", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint()
    counts = {r["_p"]: r["n"] for r in ordered.groupBy("_p").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    if n == 0:
        return vals.select(F.lit(0).alias("k"), F.col("v").alias("value")).limit(0)
    w = n // 10
    targets = {k: (k * w + w // 2) for k in range(10)}
    offsets, running = {}, 0
    for p in sorted(counts):
        offsets[p] = running
        running += counts[p]
    off_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.col("_id") - F.shiftleft(F.col("_p").cast("bigint"), 33)
    pos = F.element_at(off_map, F.col("_p")) + local
    positions = sorted(set(targets.values()))
    picked = ordered.select(pos.alias("_pos"), "v").where(F.col("_pos").isin(*positions))
    ks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(t).cast("bigint").alias("t")) for k, t in targets.items()])
    return picked.select("v", F.explode(ks).alias("kt")).where(F.col("kt.t") == F.col("_pos")) \
        .select(F.col("kt.k").cast("int").alias("k"), F.col("v").alias("value"))


def fit_price_trend(panel: DataFrame, by: str | None = None, horizons: tuple[int, ...] = (7, 15, 30, 60)) -> DataFrame:
    """Least-squares slope and intercept of price change on minutes elapsed after each article.

    One point per event and horizon; one row per group with at least two distinct
    elapsed times.  ``regr_slope`` / ``regr_intercept`` are algebraic aggregates with
    partial results, so a dominant ticker does not skew the work.
    """
    pts = panel.select(
        (F.col(by) if by else F.lit("all")).alias("grp"),
        F.explode(F.array(*[
            F.struct(F.lit(float(h)).alias("x"), (F.col(f"price_{h}m") - F.col("price_cur")).alias("y"))
            for h in horizons
        ])).alias("p"),
    ).select("grp", "p.x", "p.y").where(F.col("y").isNotNull() & ~F.isnan("y"))
    g = pts.groupBy("grp").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("_lo"), F.max("x").alias("_hi"),
    )
    return g.where(F.col("_lo") < F.col("_hi")).select("grp", "slope", "intercept", F.col("n").cast("bigint").alias("n"))


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows under an explicit ascending, nulls-first order (a top-k)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def best_params(cv_metrics: DataFrame) -> DataFrame:
    """The grid point with the highest mean metric; the smallest ``grid_pos`` wins ties."""
    return cv_metrics.orderBy(F.desc("mean_metric"), F.asc("grid_pos")).limit(1)
