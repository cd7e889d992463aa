"""Column -> Column expressions: text, time and numeric encodings."""

from newsflow.functions.encoding import (
    CATEGORY_NAMES,
    HORIZONS,
    SECTOR_NAMES,
    average_price,
    label_return,
    one_hot,
    one_hot_category,
    one_hot_sector,
    relative_return,
)
from newsflow.functions.text import (
    candidate_terms,
    default_stop_words,
    keyword_pieces,
    keyword_tokens,
    ngrams,
    remove_stop_words,
    scrub_text,
    tokenize,
    unwrap_keyword_list,
)
from newsflow.functions.times import (
    add_minutes,
    bar_timestamp,
    parse_byline_time,
    parse_news_time,
    parse_us_time,
    parse_wire_time,
    to_zone_wall_clock,
    us_date_text,
    utc_wall_clock,
)

__all__ = [
    "CATEGORY_NAMES", "HORIZONS", "SECTOR_NAMES", "add_minutes", "average_price", "bar_timestamp",
    "candidate_terms", "default_stop_words", "keyword_pieces", "keyword_tokens", "label_return", "ngrams",
    "one_hot", "one_hot_category", "one_hot_sector", "parse_byline_time", "parse_news_time", "parse_us_time",
    "parse_wire_time", "relative_return", "remove_stop_words", "scrub_text", "to_zone_wall_clock", "tokenize",
    "unwrap_keyword_list", "us_date_text", "utc_wall_clock",
]
