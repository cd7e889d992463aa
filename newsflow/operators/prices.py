"""Minute bars to price points, exact horizon lookups and gap filling.

Price points are keyed by ``(ticker, bar_ts)``.  Every lookup is an equi-join on that
pair, so a busy ticker spreads over its minutes instead of piling into one task, and the
aggregation that removes repeated bars already leaves the points hash-partitioned on
the join key.  Horizon lookups explode each event into its target minutes and join
once, then fold the horizons back into one row per event with a keyed aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.encoding import HORIZONS, average_price, relative_return
from newsflow.functions.times import add_minutes, bar_timestamp
from newsflow.operators.common import broadcast_if_small, dealt_by

BAR_VALUE_COLUMNS = ("open_p", "high_p", "low_p", "close_p", "volume_p")


def with_bar_ts(bars: DataFrame) -> DataFrame:
    """Add ``bar_ts`` built from the bar's day and time strings."""
    return bars.withColumn("bar_ts", bar_timestamp("stock_day", "stock_time"))


def bar_prices(bars: DataFrame) -> DataFrame:
    """One price per bars row: mean of open, high, low and close; volume passed through."""
    return bars.select(
        "ticker_symbol", "stock_day", "stock_time",
        average_price("open_p", "high_p", "low_p", "close_p").alias("price"),
        "volume_p",
    )


def usable_bar() -> F.Column:
    """Whether a bar has a parsable time and four prices."""
    return F.greatest(*[F.col(c).isNull() for c in ("bar_ts", *BAR_VALUE_COLUMNS[:4])]) == F.lit(False)


def minute_points(usable: DataFrame, same_text: bool) -> DataFrame:
    """``(ticker, bar_ts, price, volume, agree)`` per ticker and time of usable bars.

    ``agree`` tells whether all bars of the key hold the same values (and, with
    ``same_text``, write the time alike).  The test compares the smallest and largest value
    of each column, which aggregates map-side, so a heavily repeated key never gathers its
    rows in one place.
    """
    # The time text is compared through a 64-bit hash, so the aggregation keeps fixed-width
    # buffers and runs as a hash aggregate.
    names = [*BAR_VALUE_COLUMNS, *(["_t"] if same_text else [])]
    g = usable.withColumn("_t", F.xxhash64("stock_time")).groupBy(F.col("ticker_symbol").alias("ticker"), "bar_ts").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min(c).alias(f"lo_{c}") for c in names], *[F.max(c).alias(f"hi_{c}") for c in names],
        *[F.count(c).alias(f"nn_{c}") for c in names],
    )
    # min and max skip nulls, so a column must also be null in all rows or in none.
    same = F.lit(True)
    for c in names:
        all_or_none = (F.col(f"nn_{c}") == 0) | (F.col(f"nn_{c}") == F.col("_n"))
        same = same & F.col(f"lo_{c}").eqNullSafe(F.col(f"hi_{c}")) & all_or_none
    return g.select(
        "ticker", "bar_ts",
        average_price("lo_open_p", "lo_high_p", "lo_low_p", "lo_close_p").alias("price"),
        F.col("lo_volume_p").cast("bigint").alias("volume"), same.alias("agree"),
    )


def price_points(bars: DataFrame, rows: int = 0) -> DataFrame:
    """Usable price points ``(ticker, bar_ts, price, volume)``.

    Bars need a parsable time and four prices.  Exact repeats count once; a
    ``(ticker, minute)`` holding two different rows is ambiguous and yields no point.
    ``rows``, the number of bars where it is known, keeps the tasks of a large table small.
    """
    usable = dealt_by(with_bar_ts(bars).where(usable_bar()), "ticker_symbol", "bar_ts", rows=rows)
    return minute_points(usable, same_text=True).where("agree").drop("agree")


def clean_prices(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The price table ``(ticker, bar_ts, price, volume)`` and the bars set aside, with a ``reason``.

    A bar is set aside for a time that doesn't parse (``bad_time``), a missing price
    (``no_price``) or because bars of its ticker and time differ in a value (``conflict``).
    """
    dated = with_bar_ts(bars)
    usable = dated.where(usable_bar())
    points = minute_points(usable, same_text=False)
    faulty = dated.where(~usable_bar()).withColumn(
        "reason", F.when(F.col("bar_ts").isNull(), F.lit("bad_time")).otherwise(F.lit("no_price"))
    )
    disputed = points.where("NOT agree").select(F.col("ticker").alias("ticker_symbol"), "bar_ts")
    conflicts = usable.join(disputed, ["ticker_symbol", "bar_ts"], "left_semi").withColumn("reason", F.lit("conflict"))
    return points.where("agree").drop("agree"), faulty.unionByName(conflicts).drop("bar_ts")


def events_with_time(resolved: DataFrame) -> DataFrame:
    """Events that have a publication time (``news_ts`` not null)."""
    return resolved.where(F.col("news_ts").isNotNull())


def price_at_event(events: DataFrame, points: DataFrame) -> DataFrame:
    """Price and volume of the event's ticker at exactly its publication time."""
    p = points.select("ticker", F.col("bar_ts").alias("news_ts"), F.col("price").alias("price_cur"),
                      F.col("volume").alias("volume_cur"))
    return events_with_time(events).select("news_id", "ticker", "news_ts").join(p, ["ticker", "news_ts"], "inner") \
        .select("news_id", "ticker", "news_ts", "price_cur", "volume_cur")


def horizon_targets(events: DataFrame, horizons: tuple[int, ...] = (0, *HORIZONS)) -> DataFrame:
    """One row per event and horizon with the target minute ``news_ts + h``."""
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    return events_with_time(events).select(
        "news_id", "ticker", "news_ts", F.explode(hs).alias("horizon_min")
    ).withColumn("bar_ts", add_minutes("news_ts", F.col("horizon_min")))


def price_at_horizons(events: DataFrame, points: DataFrame, horizons: tuple[int, ...] = (0, *HORIZONS)) -> DataFrame:
    """Price and volume at exactly ``news_ts + h`` for each horizon; a missing bar gives no row."""
    t = horizon_targets(events, horizons)
    return t.join(points, ["ticker", "bar_ts"], "inner").select(
        "news_id", "ticker", F.col("horizon_min").cast("int").alias("horizon_min"), "bar_ts", "price", "volume"
    )


def align_horizons(long: DataFrame, horizons: tuple[int, ...] = HORIZONS, carry: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per event holding the base price and every horizon, only when all exist.

    Output ``news_id, ticker, news_ts``, then ``price_cur, volume_cur`` and
    ``price_h, volume_h`` for each horizon.
    Each value comes from the same event's rows (the key is ``news_id``), never from
    another article.
    """
    all_h = (0, *horizons)
    present = [F.max(F.when(F.col("horizon_min") == h, F.lit(1)).otherwise(F.lit(0))) for h in all_h]
    aggs = [sum(present[1:], present[0]).alias("_nh")]
    for h in all_h:
        name = "cur" if h == 0 else f"{h}m"
        aggs.append(F.max(F.when(F.col("horizon_min") == h, F.col("price"))).alias(f"price_{name}"))
        aggs.append(F.max(F.when(F.col("horizon_min") == h, F.col("volume"))).alias(f"volume_{name}"))
    # The base lookup's minute is the publication time itself.
    aggs.append(F.max(F.when(F.col("horizon_min") == 0, F.col("bar_ts"))).alias("news_ts"))
    aggs += [F.first(c).alias(c) for c in carry]
    g = long.where(F.col("horizon_min").isin(*all_h)).groupBy("news_id", "ticker").agg(*aggs)
    cols = ["news_id", "ticker", "news_ts", *carry]
    for h in all_h:
        name = "cur" if h == 0 else f"{h}m"
        cols += [f"price_{name}", f"volume_{name}"]
    return g.where(F.col("_nh") == len(all_h)).select(*cols)


def with_returns(wide: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Add ``return_h = (price_h - price_cur) / price_cur`` (null when price_cur is 0)."""
    return wide.withColumns({f"return_{h}m": relative_return(f"price_{h}m", "price_cur") for h in horizons})


def join_news_bars(events: DataFrame, points: DataFrame) -> DataFrame:
    """Pair each event with every price point of its ticker, whatever the times.

    Events are few beside price points: sent whole to every task, they leave the points of a busy
    ticker spread over all tasks.  ``events`` is read twice and should be materialised.
    """
    e = broadcast_if_small(events_with_time(events).select("news_id", "ticker", "news_ts"))
    return e.join(points.select("ticker", "bar_ts", "price"), "ticker", "inner") \
        .select("news_id", "ticker", "news_ts", "bar_ts", "price")


def _ticker_day_runs(points: DataFrame, rows: int) -> DataFrame:
    """Each point with the time and price of the next point of the same ticker and date."""
    w = Window.partitionBy("ticker", "_day").orderBy("bar_ts")
    return (
        dealt_by(points.withColumn("_day", F.to_date("bar_ts")), "ticker", "_day", rows=rows)
        .withColumn("_next_ts", F.lead("bar_ts").over(w))
        .withColumn("_next_price", F.lead("price").over(w))
    )


def _fill(points: DataFrame, interpolate: bool, rows: int) -> DataFrame:
    runs = _ticker_day_runs(points, rows)
    # Full minutes after this point's own up to, not including, that of the next point of the day.
    minute, next_minute = (F.timestamp_add("SECOND", -F.second(ts), F.col(ts)) for ts in ("bar_ts", "_next_ts"))
    last = F.greatest(F.timestamp_diff("MINUTE", minute, next_minute) - 1, F.lit(0))
    steps = F.when(F.col("_next_ts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), last.cast("int")))
    exploded = runs.select("ticker", "bar_ts", "price", "volume", "_next_price", "_next_ts",
                           F.explode(steps).alias("_k"))
    observed = F.col("_k") == 0
    at = F.when(observed, F.col("bar_ts")).otherwise(add_minutes(minute, F.col("_k")))
    exploded = exploded.withColumn("_at", at)
    if interpolate:
        gone, gap = (F.timestamp_diff("SECOND", F.col("bar_ts"), F.col(end)) for end in ("_at", "_next_ts"))
        filled_price = F.col("price") + (F.col("_next_price") - F.col("price")) * gone / F.nullif(gap, F.lit(0))
    else:
        filled_price = F.col("price")
    return exploded.select(
        "ticker",
        F.col("_at").alias("bar_ts"),
        F.when(observed, F.col("price")).otherwise(filled_price).alias("price"),
        F.when(observed, F.col("volume")).otherwise(F.lit(0).cast("bigint")).alias("volume"),
        (~observed).alias("is_filled"),
    )


def forward_fill_bars(points: DataFrame, rows: int = 0) -> DataFrame:
    """Give every quiet minute of a ticker-day the latest earlier price.

    Rows run from the day's first to its last point; filled minutes get volume 0 and
    ``is_filled``.  Nothing carries across dates.  The window is partitioned by ticker
    and date, so one partition holds at most one day of minutes.  ``rows``, the number of
    points where it is known, keeps the tasks of a large table small.
    """
    return _fill(points, interpolate=False, rows=rows)


def interpolate_bars(points: DataFrame, rows: int = 0) -> DataFrame:
    """Fill quiet minutes of a ticker-day on the line between the neighbouring prices."""
    return _fill(points, interpolate=True, rows=rows)


def bars_for_events(bars: DataFrame, events: DataFrame, horizons: tuple[int, ...] = (0, *HORIZONS),
                    by: str = "minute") -> DataFrame:
    """Only the raw bars at a minute, or on a day (``by="day"``), that some event's horizon falls on.

    Articles touch few of all minutes, so this semi-join comes before any bar is shuffled.
    ``events`` is read twice and should be materialised.
    """
    def key(ts: str) -> F.Column:
        return F.to_date(ts) if by == "day" else F.col(ts)

    wanted = horizon_targets(events, horizons).select(F.col("ticker").alias("ticker_symbol"), key("bar_ts").alias("_at"))
    dated = with_bar_ts(bars).withColumn("_at", key("bar_ts"))
    return dated.join(broadcast_if_small(wanted.distinct()), ["ticker_symbol", "_at"], "left_semi").select(bars.columns)
