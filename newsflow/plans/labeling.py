"""Articles to labelled examples: the main job of the pipeline.

For each article that names exactly one company, look up that company's price at
publication and 7, 15, 30 and 60 minutes later, turn the relative changes into
down / flat / up labels and attach the company's sector and category one-hots.

Plan shape (one pass over each input):

* articles: scan -> null filters -> id -> candidate terms -> explode distinct terms
* join terms to the alias dictionary (broadcast when its size is checked small)
* aggregate matches per article (map-side partial counts) -> one ticker per article,
  kept in the checkpoint folder: a few short columns per linked article
* bars: scan -> parse minute -> keep the minutes (or, when filling, days) that some article
  looks up -> aggregate per (ticker, minute) to drop repeats
* explode five target minutes per event and equi-join on (ticker, minute)
* aggregate per event back to one wide row, enrich with the taxonomy (broadcast)
* finally attach title and content, reading the text of labelled articles only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsflow.functions.encoding import HORIZONS, label_return, one_hot_category, one_hot_sector
from newsflow.operators.cleaning import conform_news
from newsflow.operators.common import broadcast_if_small
from newsflow.operators.linking import enrich_ticker_info, match_aliases, resolve_unique_ticker
from newsflow.operators.prices import (
    align_horizons,
    bars_for_events,
    forward_fill_bars,
    price_at_horizons,
    price_points,
    with_returns,
)
from newsflow.session import checkpoint_root

LABELED_COLUMNS = (
    "news_id", "news_ts", "news_title", "content", "ticker", "sector", "category",
    "price_cur", "price_7m", "price_15m", "price_30m", "price_60m",
    "return_7m", "return_15m", "return_30m", "return_60m",
    "label_7m", "label_15m", "label_30m", "label_60m",
    "sector_features", "category_features",
)

PANEL_COLUMNS = (
    "news_id", "news_ts", "ticker", "price_cur", "volume_cur",
    "price_7m", "volume_7m", "price_15m", "volume_15m", "price_30m", "volume_30m", "price_60m", "volume_60m",
    "return_7m", "return_15m", "return_30m", "return_60m",
)


def linkable_articles(articles: DataFrame) -> DataFrame:
    """Parsed article records that have keywords, with ``news_id`` and ``news_ts``."""
    return conform_news(articles, not_null=("keywords",))


def linked_events(news: DataFrame, aliases: DataFrame, count: str = "rows") -> DataFrame:
    """``(news_id, ticker, news_ts)`` for every article linked to exactly one company."""
    matches = match_aliases(news, aliases, carry=("news_ts",))
    return resolve_unique_ticker(matches, count=count, carry=("news_ts",))


def event_prices(events: DataFrame, bars: DataFrame, fill: bool = False) -> DataFrame:
    """Wide per-event prices and volumes at 0/7/15/30/60 minutes plus returns.

    With ``fill`` the bars of the ticker-days that events look at are forward-filled
    first, so a quiet minute carries the last price of that day.
    """
    checkpoint_root(events.sparkSession)
    events = events.checkpoint()
    points = price_points(bars_for_events(bars, events, by="day" if fill else "minute"))
    if fill:
        points = forward_fill_bars(points).drop("is_filled")
    long = price_at_horizons(events, points)
    wide = align_horizons(long, HORIZONS)
    return with_returns(wide, HORIZONS)


def news_event_panel(articles: DataFrame, aliases: DataFrame, bars: DataFrame) -> DataFrame:
    """Price, volume and return of each singly-linked article at publication and each horizon."""
    events = linked_events(linkable_articles(articles), aliases)
    return event_prices(events, bars).select(*PANEL_COLUMNS)


def labelled_events(
    articles: DataFrame,
    aliases: DataFrame,
    bars: DataFrame,
    ticker_info: DataFrame,
    fill: bool = False,
    threshold: float = 0.01,
) -> DataFrame:
    """Prices, returns, labels and sector of every qualifying article, without its text.

    An article qualifies when it parsed, has keywords and a time, matches exactly one
    dictionary row, has a price point at all five minutes and its ticker is in the
    taxonomy.  No trading-hours filter is applied here.
    """
    events = linked_events(linkable_articles(articles), aliases)
    enriched = enrich_ticker_info(event_prices(events, bars, fill=fill), ticker_info)
    return enriched.withColumns({f"label_{h}m": label_return(f"return_{h}m", threshold) for h in HORIZONS})


def build_labeled_dataset(
    articles: DataFrame,
    aliases: DataFrame,
    bars: DataFrame,
    ticker_info: DataFrame,
    fill: bool = False,
    threshold: float = 0.01,
) -> DataFrame:
    """Labelled examples: one row per article that :func:`labelled_events` keeps, duplicates kept."""
    labelled = labelled_events(articles, aliases, bars, ticker_info, fill, threshold).checkpoint()
    text = linkable_articles(articles).select("news_id", "news_title", "content")
    return text.join(broadcast_if_small(labelled), "news_id", "inner").withColumns({
        "sector_features": one_hot_sector("sector"),
        "category_features": one_hot_category("category"),
    }).select(*LABELED_COLUMNS)
