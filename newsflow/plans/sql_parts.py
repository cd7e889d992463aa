"""DuckDB SQL fragments that state, independently of Spark, what the jobs compute.

The jobs' SQL statements (``*_SQL`` constants beside each job) are built from these
pieces and run in DuckDB over views named after the tables; tests compare them with
the Spark results.  They describe results, they are not used to compute them.
"""

from __future__ import annotations

from newsflow.functions.encoding import CATEGORY_NAMES, SECTOR_NAMES
from newsflow.functions.text import ENGLISH_STOP_WORDS

WS = r"[ \t\n\x0B\f\r]"


def _list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


STOP_LIST = _list(ENGLISH_STOP_WORDS)


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def news_ts(x: str) -> str:
    t = trimmed(x)
    pat = r"\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?)?"
    return f"(CASE WHEN regexp_full_match({t}, '{pat}') THEN try_cast(replace({t}, 'T', ' ') AS TIMESTAMP) END)"


def bar_ts(d: str, t: str) -> str:
    padded = f"(CASE WHEN length(split_part({t}, ':', 1)) = 1 THEN '0' || {t} ELSE {t} END)"
    return (
        rf"(CASE WHEN regexp_full_match({d}, '\d{{4}}-\d{{2}}-\d{{2}}') AND regexp_full_match({t}, '\d{{1,2}}:\d{{2}}(:\d{{2}})?') "
        f"THEN try_cast({d} || ' ' || {padded} AS TIMESTAMP) END)"
    )


def split_trailing(x: str, delim_class: str) -> str:
    stripped = f"regexp_replace({x}, '{delim_class}+$', '')"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} <> '' AND {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{delim_class}') END)"
    )


def tokens(x: str) -> str:
    return split_trailing(f"lower({x})", WS)


def cleaned(toks: str) -> str:
    return f"list_filter({toks}, lambda t: NOT list_contains({STOP_LIST}, lower(t)))"


def ngrams(c: str, n: int) -> str:
    return (
        f"(CASE WHEN len({c}) >= {n} THEN list_transform(range(0, len({c}) - {n} + 1), "
        f"lambda i: array_to_string({c}[i + 1:i + {n}], ' ')) ELSE []::VARCHAR[] END)"
    )


def unwrap_keywords(k: str) -> str:
    return (
        f"(CASE WHEN ltrim({k}) LIKE '[%' AND json_valid({k}) AND json_type({k}) = 'ARRAY' "
        f"THEN array_to_string(from_json({k}, '[\"VARCHAR\"]'), ',') ELSE {k} END)"
    )


def keyword_pieces(k: str) -> str:
    return split_trailing(unwrap_keywords(k), ",")


def terms(title: str, kw: str) -> str:
    c = cleaned(tokens(title))
    body = f"list_concat(list_concat(list_concat(list_concat({c}, {ngrams(c, 2)}), {ngrams(c, 3)}), {ngrams(c, 4)}), {keyword_pieces(kw)})"
    return f"(CASE WHEN {title} IS NULL THEN {keyword_pieces(kw)} ELSE {body} END)"


def one_hot(x: str, names) -> str:
    return (
        f"list_transform(range({len(names) + 1}), lambda i: CASE WHEN i = coalesce(list_position({_list(names)}, {x}) - 1, "
        f"{len(names)}) THEN 1.0 ELSE 0.0 END::DOUBLE)"
    )


def one_hot_sector(x: str) -> str:
    return one_hot(x, SECTOR_NAMES)


def one_hot_category(x: str) -> str:
    return one_hot(x, CATEGORY_NAMES)


def ret(later: str, base: str) -> str:
    return f"(CASE WHEN {base} = 0 OR {base} IS NULL OR {later} IS NULL THEN NULL ELSE ({later} - {base}) / {base} END)"


def label(r: str, t: float = 0.01) -> str:
    return (
        f"(CASE WHEN {r} IS NULL OR isnan({r}) THEN NULL WHEN {r} >= {t} THEN 3.0 "
        f"WHEN {r} >= -{t} THEN 2.0 ELSE 1.0 END)::DOUBLE"
    )


# Parsed articles with keywords, their row id and publication time.
NEWS_CTE = f"""
news_rows AS (SELECT (row_number() OVER () - 1)::BIGINT AS news_id, * FROM articles),
news AS (
  SELECT news_id, {news_ts('news_time')} AS news_ts, news_title, keywords, content, url, source
  FROM news_rows WHERE corrupt_record IS NULL AND keywords IS NOT NULL
)"""

# Every (article, dictionary row) pair whose alias is one of the article's terms.
MATCHES_CTE = f"""
news_terms AS (SELECT news_id, news_ts, news_title, unnest(list_distinct({terms('news_title', 'keywords')})) AS term FROM news),
matches AS (
  SELECT t.news_id, t.news_ts, t.news_title, d.alias, d.ticker, d.alias_pos::BIGINT AS alias_rank
  FROM news_terms t JOIN aliases d ON t.term = d.alias
)"""

# Articles with exactly one matching dictionary row.
EVENTS_CTE = """
resolved AS (
  SELECT news_id, min(ticker) AS ticker, any_value(news_ts) AS news_ts FROM matches
  GROUP BY news_id HAVING count(*) = 1
),
events AS (SELECT * FROM resolved WHERE news_ts IS NOT NULL)"""

# Unambiguous price points per (ticker, minute).
POINTS_CTE = f"""
bars_ts AS (SELECT *, {bar_ts('stock_day', 'stock_time')} AS bar_ts FROM bars),
points AS (
  SELECT ticker_symbol AS ticker, bar_ts,
         (any_value(open_p) + any_value(high_p) + any_value(low_p) + any_value(close_p)) / 4 AS price,
         any_value(volume_p)::BIGINT AS volume
  FROM bars_ts
  WHERE bar_ts IS NOT NULL AND open_p IS NOT NULL AND high_p IS NOT NULL AND low_p IS NOT NULL AND close_p IS NOT NULL
  GROUP BY ticker_symbol, bar_ts
  HAVING count(DISTINCT {{'d': stock_day, 't': stock_time, 'o': open_p, 'h': high_p, 'l': low_p, 'c': close_p, 'v': volume_p}}) = 1
)"""

# Events with a price point at publication and at each horizon.
WIDE_CTE = """
wide AS (
  SELECT e.news_id, e.ticker, e.news_ts,
         p0.price AS price_cur, p0.volume AS volume_cur,
         p7.price AS price_7m, p7.volume AS volume_7m,
         p15.price AS price_15m, p15.volume AS volume_15m,
         p30.price AS price_30m, p30.volume AS volume_30m,
         p60.price AS price_60m, p60.volume AS volume_60m
  FROM events e
  JOIN points p0 ON p0.ticker = e.ticker AND p0.bar_ts = e.news_ts
  JOIN points p7 ON p7.ticker = e.ticker AND p7.bar_ts = e.news_ts + INTERVAL 7 MINUTE
  JOIN points p15 ON p15.ticker = e.ticker AND p15.bar_ts = e.news_ts + INTERVAL 15 MINUTE
  JOIN points p30 ON p30.ticker = e.ticker AND p30.bar_ts = e.news_ts + INTERVAL 30 MINUTE
  JOIN points p60 ON p60.ticker = e.ticker AND p60.bar_ts = e.news_ts + INTERVAL 60 MINUTE
)"""

RETURNS = ", ".join(f"{ret(f'price_{h}m', 'price_cur')} AS return_{h}m" for h in (7, 15, 30, 60))


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
