"""Jobs over minute bars and the per-article price lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.encoding import HORIZONS, label_return
from newsflow.functions.times import bar_timestamp, parse_us_time, us_date_text
from newsflow.operators.linking import match_aliases
from newsflow.operators.prices import (
    align_horizons,
    bar_prices,
    bars_for_events,
    clean_prices,
    forward_fill_bars,
    interpolate_bars,
    join_news_bars,
    price_at_event,
    price_at_horizons,
    price_points,
    with_returns,
)
from newsflow.operators.stats import decile_midpoints, fit_price_trend, preview
from newsflow.plans.labeling import build_labeled_dataset, linkable_articles, linked_events, news_event_panel
from newsflow.plans import sql_parts
from newsflow.session import checkpoint_root, scratch_path
from newsflow.sources.sinks import write_labeled_examples
from newsflow.sources.tables import load_table

BAR_COLUMNS = ("ticker_symbol", "stock_day", "stock_time", "open_p", "high_p", "low_p", "close_p", "volume_p")


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "bars")


def _events(spark: SparkSession, root: str) -> DataFrame:
    news = linkable_articles(load_table(spark, root, "articles"))
    return linked_events(news, load_table(spark, root, "aliases"))


def _points_for(spark: SparkSession, root: str, events: DataFrame,
                horizons: tuple[int, ...] = (0, *HORIZONS)) -> tuple[DataFrame, DataFrame]:
    """The events, computed once, and the price points of only those minutes that they look at."""
    checkpoint_root(spark)
    events = events.checkpoint()
    return events, price_points(bars_for_events(_bars(spark, root), events, horizons))


def run_average_price(spark: SparkSession, root: str) -> DataFrame:
    """One price per bar: the mean of open, high, low and close."""
    return bar_prices(_bars(spark, root))


def run_bar_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's day and time strings as one timestamp."""
    return _bars(spark, root).select(
        "ticker_symbol", "stock_day", "stock_time", bar_timestamp("stock_day", "stock_time").alias("bar_ts")
    )


def run_parse_us_time(spark: SparkSession, root: str) -> DataFrame:
    """Bars' day and time rewritten as US-style text and parsed back."""
    text = F.concat(us_date_text("stock_day"), F.lit(" "), F.col("stock_time"))
    return _bars(spark, root).select(text.alias("text")).select("text", parse_us_time("text").alias("ts"))


def select_day_closes(bars: DataFrame, day: str) -> DataFrame:
    """Ticker, date, time and close of every bar of one day (exact day text)."""
    return bars.where(F.col("stock_day") == F.lit(day)).select("ticker_symbol", "stock_day", "stock_time", "close_p")


def run_select_day_closes(spark: SparkSession, root: str, day: str = "2023-03-17") -> DataFrame:
    """Closing prices of one day's bars, repeats kept."""
    return select_day_closes(_bars(spark, root), day)


def day_closes_export_rows(bars: DataFrame, day: str | None) -> DataFrame:
    """Export rows ``ticker, date, time, close`` for one day, or every day when ``day`` is None."""
    df = bars if day is None else bars.where(F.col("stock_day") == F.lit(day))
    return df.select(
        F.col("ticker_symbol").alias("ticker"), F.col("stock_day").alias("date"),
        F.col("stock_time").alias("time"), F.col("close_p").alias("close"),
    )


def run_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` bars in full column order."""
    return preview(_bars(spark, root), n, list(BAR_COLUMNS))


def run_clean_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the price table, and the unusable bars with their reason beside it (``prices``, ``set_aside``)."""
    path = out or scratch_path(spark, "clean-prices")
    prices, aside = clean_prices(_bars(spark, root))
    prices.write.parquet(f"{path}/prices")
    aside.write.parquet(f"{path}/set_aside")
    return spark.read.parquet(f"{path}/prices")


def run_price_at_event(spark: SparkSession, root: str) -> DataFrame:
    """Price and volume of each singly-linked article's ticker at its publication minute."""
    return price_at_event(*_points_for(spark, root, _events(spark, root), (0,)))


def run_price_for_any_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Price at publication for every distinct ticker each article matches."""
    news = linkable_articles(load_table(spark, root, "articles"))
    matches = match_aliases(news, load_table(spark, root, "aliases"), carry=("news_ts",))
    events = matches.select("news_id", "ticker", "news_ts").distinct()
    found = price_at_event(*_points_for(spark, root, events, (0,)))
    return found.select("news_id", "ticker", "news_ts", "price_cur")


def run_price_at_horizons(spark: SparkSession, root: str, horizons: tuple[int, ...] = (0, *HORIZONS)) -> DataFrame:
    """Price and volume at each horizon found, one row per event and horizon."""
    return price_at_horizons(*_points_for(spark, root, _events(spark, root), horizons), horizons)


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    return align_horizons(price_at_horizons(*_points_for(spark, root, _events(spark, root))), HORIZONS)


def run_align_horizons(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per event with every horizon's price and volume."""
    cols = ["news_id", "ticker", "price_cur", "volume_cur"]
    for h in HORIZONS:
        cols += [f"price_{h}m", f"volume_{h}m"]
    return _aligned(spark, root).select(*cols)


def run_relative_return(spark: SparkSession, root: str) -> DataFrame:
    """Relative price change from publication to each horizon."""
    return with_returns(_aligned(spark, root)).select("news_id", *[f"return_{h}m" for h in HORIZONS])


def run_label_return(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Down / flat / up labels of each horizon's return."""
    r = with_returns(_aligned(spark, root))
    return r.select("news_id", *[label_return(f"return_{h}m", threshold).alias(f"label_{h}m") for h in HORIZONS])


def run_join_news_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every singly-linked article paired with every price point of its ticker."""
    checkpoint_root(spark)
    bars = _bars(spark, root)
    return join_news_bars(_events(spark, root).checkpoint(), price_points(bars, bars.count()))


def run_forward_fill_bars(spark: SparkSession, root: str) -> DataFrame:
    """Price points with quiet minutes of each ticker-day filled by the last price."""
    bars = _bars(spark, root)
    rows = bars.count()
    return forward_fill_bars(price_points(bars, rows), rows)


def run_interpolate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Price points with quiet minutes of each ticker-day interpolated linearly."""
    bars = _bars(spark, root)
    rows = bars.count()
    return interpolate_bars(price_points(bars, rows), rows)


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return news_event_panel(
        load_table(spark, root, "articles"), load_table(spark, root, "aliases"), _bars(spark, root)
    )


def run_news_event_panel(spark: SparkSession, root: str) -> DataFrame:
    """Price, volume and return of each singly-linked article at publication and each horizon."""
    return _panel(spark, root)


def run_decile_midpoints(spark: SparkSession, root: str, col: str = "return_7m") -> DataFrame:
    """Ten representative 7-minute returns of the event panel."""
    return decile_midpoints(_panel(spark, root), col)


def run_fit_price_trend(spark: SparkSession, root: str, by: str | None = None) -> DataFrame:
    """Least-squares trend of price change on minutes elapsed, overall or per ticker."""
    return fit_price_trend(_panel(spark, root), by)


def _write_labelled(spark: SparkSession, root: str, out: str | None, single_file: str | None, fill: bool) -> DataFrame:
    t = {n: load_table(spark, root, n) for n in ("articles", "aliases", "bars", "ticker_info")}
    labelled = build_labeled_dataset(t["articles"], t["aliases"], t["bars"], t["ticker_info"], fill=fill)
    write_labeled_examples(labelled, scratch_path(spark, "labelled") if out is None else out, single_file)
    return labelled


def run_build_labeled_dataset(spark: SparkSession, root: str, out: str | None = None,
                              single_file: str | None = None) -> DataFrame:
    """Labelled examples from exact minute lookups.

    They replace the JSON lines at ``out`` (by default a new folder) and, when
    ``single_file`` names a folder, the one data file there.
    """
    return _write_labelled(spark, root, out, single_file, fill=False)


def run_build_labeled_dataset_filled(spark: SparkSession, root: str, out: str | None = None,
                                     single_file: str | None = None) -> DataFrame:
    """Labelled examples from forward-filled bars, written like those from exact lookups."""
    return _write_labelled(spark, root, out, single_file, fill=True)


# DuckDB statements of what the jobs above return, over views named after the tables.
CLEAN_PRICES_SQL = f"""
WITH b AS (SELECT *, {sql_parts.bar_ts('stock_day', 'stock_time')} AS bar_ts FROM bars),
d AS (SELECT DISTINCT ticker_symbol AS ticker, bar_ts, open_p, high_p, low_p, close_p, volume_p FROM b
      WHERE bar_ts IS NOT NULL AND open_p + high_p + low_p + close_p IS NOT NULL)
SELECT ticker, bar_ts, any_value((open_p + high_p + low_p + close_p) / 4) AS price, any_value(volume_p)::BIGINT AS volume
FROM d GROUP BY ticker, bar_ts HAVING count(*) = 1
"""

_LINKED = sql_parts.with_ctes(sql_parts.NEWS_CTE, sql_parts.MATCHES_CTE, sql_parts.EVENTS_CTE, sql_parts.POINTS_CTE)
_WIDE = sql_parts.with_ctes(
    sql_parts.NEWS_CTE, sql_parts.MATCHES_CTE, sql_parts.EVENTS_CTE, sql_parts.POINTS_CTE, sql_parts.WIDE_CTE
)

LABELED_DATASET_SQL = _WIDE + f"""
, labelled AS (
  SELECT w.*, ti.sector, ti.category, {sql_parts.RETURNS} FROM wide w JOIN ticker_info ti ON ti.ticker = w.ticker
)
SELECT l.news_id, l.news_ts, n.news_title, n.content, l.ticker, l.sector, l.category,
       price_cur, price_7m, price_15m, price_30m, price_60m,
       return_7m, return_15m, return_30m, return_60m,
       {sql_parts.label('return_7m')} AS label_7m, {sql_parts.label('return_15m')} AS label_15m,
       {sql_parts.label('return_30m')} AS label_30m, {sql_parts.label('return_60m')} AS label_60m,
       {sql_parts.one_hot_sector('l.sector')} AS sector_features,
       {sql_parts.one_hot_category('l.category')} AS category_features
FROM labelled l JOIN news n ON n.news_id = l.news_id
"""

EVENT_PANEL_SQL = _WIDE + f"""
SELECT news_id, news_ts, ticker, price_cur, volume_cur, price_7m, volume_7m, price_15m, volume_15m,
       price_30m, volume_30m, price_60m, volume_60m, {sql_parts.RETURNS}
FROM wide
"""

ALIGNED_HORIZONS_SQL = _WIDE + """
SELECT news_id, ticker, price_cur, volume_cur, price_7m, volume_7m, price_15m, volume_15m,
       price_30m, volume_30m, price_60m, volume_60m
FROM wide
"""

RELATIVE_RETURNS_SQL = _WIDE + f"""
SELECT news_id, {sql_parts.RETURNS} FROM wide
"""

RETURN_LABELS_SQL = _WIDE + f"""
, r AS (SELECT news_id, {sql_parts.RETURNS} FROM wide)
SELECT news_id, {sql_parts.label('return_7m')} AS label_7m, {sql_parts.label('return_15m')} AS label_15m,
       {sql_parts.label('return_30m')} AS label_30m, {sql_parts.label('return_60m')} AS label_60m
FROM r
"""

PRICE_AT_EVENT_SQL = _LINKED + """
SELECT e.news_id, e.ticker, e.news_ts, p.price AS price_cur, p.volume AS volume_cur
FROM events e JOIN points p ON p.ticker = e.ticker AND p.bar_ts = e.news_ts
"""

PRICE_FOR_ANY_TICKER_SQL = _LINKED + """
, any_events AS (SELECT DISTINCT news_id, ticker, news_ts FROM matches WHERE news_ts IS NOT NULL)
SELECT e.news_id, e.ticker, e.news_ts, p.price AS price_cur
FROM any_events e JOIN points p ON p.ticker = e.ticker AND p.bar_ts = e.news_ts
"""

PRICE_AT_HORIZONS_SQL = _LINKED + """
, targets AS (
  SELECT news_id, ticker, h::INTEGER AS horizon_min, news_ts + h * INTERVAL 1 MINUTE AS bar_ts
  FROM events, (SELECT unnest([0, 7, 15, 30, 60]) AS h)
)
SELECT t.news_id, t.ticker, t.horizon_min, t.bar_ts, p.price, p.volume
FROM targets t JOIN points p ON p.ticker = t.ticker AND p.bar_ts = t.bar_ts
"""

NEWS_BARS_PAIRS_SQL = _LINKED + """
SELECT e.news_id, e.ticker, e.news_ts, p.bar_ts, p.price FROM events e JOIN points p ON p.ticker = e.ticker
"""

AVERAGE_PRICE_SQL = """
SELECT ticker_symbol, stock_day, stock_time, (open_p + high_p + low_p + close_p) / 4 AS price, volume_p FROM bars
"""

BAR_TIMESTAMP_SQL = f"""
SELECT ticker_symbol, stock_day, stock_time, {sql_parts.bar_ts('stock_day', 'stock_time')} AS bar_ts FROM bars
"""

US_TIMES_SQL = r"""
WITH t AS (
  SELECT CASE WHEN regexp_full_match(stock_day, '\d{4}-\d{2}-\d{2}')
              THEN substr(stock_day, 6, 2) || '/' || substr(stock_day, 9, 2) || '/' || substr(stock_day, 1, 4) END
         || ' ' || stock_time AS text
  FROM bars
)
SELECT text,
       CASE WHEN regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}')
            THEN try_strptime(text, '%m/%d/%Y %H:%M:%S') END AS ts
FROM t
"""

DAY_CLOSES_SQL = """
SELECT ticker_symbol, stock_day, stock_time, close_p FROM bars WHERE stock_day = '2023-03-17'
"""

BARS_PREVIEW_SQL = """
SELECT * FROM bars
ORDER BY ticker_symbol NULLS FIRST, stock_day NULLS FIRST, stock_time NULLS FIRST, open_p NULLS FIRST,
         high_p NULLS FIRST, low_p NULLS FIRST, close_p NULLS FIRST, volume_p NULLS FIRST
LIMIT 10
"""

_FILL_CTE = """
, runs AS (
  SELECT ticker, bar_ts, price, volume,
         lead(bar_ts) OVER (PARTITION BY ticker, CAST(bar_ts AS DATE) ORDER BY bar_ts) AS next_ts,
         lead(price) OVER (PARTITION BY ticker, CAST(bar_ts AS DATE) ORDER BY bar_ts) AS next_price
  FROM points
),
steps AS (
  SELECT *, unnest(CASE WHEN next_ts IS NULL THEN [0]
                        ELSE range(0, CAST(date_diff('minute', bar_ts, next_ts) AS BIGINT)) END) AS k
  FROM runs
)"""

FORWARD_FILLED_BARS_SQL = sql_parts.with_ctes(sql_parts.POINTS_CTE) + _FILL_CTE + """
SELECT ticker, bar_ts + k * INTERVAL 1 MINUTE AS bar_ts, price,
       CASE WHEN k = 0 THEN volume ELSE 0 END::BIGINT AS volume, k <> 0 AS is_filled
FROM steps
"""

INTERPOLATED_BARS_SQL = sql_parts.with_ctes(sql_parts.POINTS_CTE) + _FILL_CTE + """
SELECT ticker, bar_ts + k * INTERVAL 1 MINUTE AS bar_ts,
       CASE WHEN k = 0 THEN price
            ELSE price + (next_price - price) * k / date_diff('minute', bar_ts, next_ts) END AS price,
       CASE WHEN k = 0 THEN volume ELSE 0 END::BIGINT AS volume, k <> 0 AS is_filled
FROM steps
"""

DECILE_MIDPOINTS_SQL = _WIDE + f"""
, v AS (SELECT {sql_parts.ret('price_7m', 'price_cur')} AS x FROM wide),
s AS (SELECT x, (row_number() OVER (ORDER BY x) - 1) AS pos FROM v WHERE x IS NOT NULL),
n AS (SELECT count(*) AS n FROM s),
ks AS (SELECT unnest(range(10)) AS k)
SELECT k::INTEGER AS k, x AS value
FROM ks, n, s
WHERE n.n > 0 AND s.pos = k * (n.n // 10) + (n.n // 10) // 2
"""

PRICE_TREND_SQL = _WIDE + """
, pts AS (
  SELECT 'all' AS grp, h::DOUBLE AS x,
         CASE h WHEN 7 THEN price_7m WHEN 15 THEN price_15m WHEN 30 THEN price_30m ELSE price_60m END - price_cur AS y
  FROM wide, (SELECT unnest([7, 15, 30, 60]) AS h)
)
SELECT grp, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*)::BIGINT AS n
FROM pts WHERE y IS NOT NULL AND NOT isnan(y)
GROUP BY grp HAVING min(x) < max(x)
"""

LABELED_DATASET_FILLED_SQL = sql_parts.with_ctes(
    sql_parts.NEWS_CTE, sql_parts.MATCHES_CTE, sql_parts.EVENTS_CTE,
    sql_parts.POINTS_CTE.replace("points AS (", "raw_points AS ("),
) + _FILL_CTE.replace("FROM points", "FROM raw_points") + """
, points AS (SELECT ticker, bar_ts + k * INTERVAL 1 MINUTE AS bar_ts, price, volume FROM steps)
,""" + sql_parts.WIDE_CTE + LABELED_DATASET_SQL[LABELED_DATASET_SQL.index(", labelled AS"):]
