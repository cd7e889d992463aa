"""Text expressions used to turn titles, keywords and content into match terms and tokens.

All of them are native Column expressions, so they run inside whole-stage code
generation (or the interpreted higher-order-function path) on the JVM, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters a tokenizer splits on: space, tab, newline, vertical tab,
# form feed and carriage return (Java's ``\s`` class, not other Unicode spaces).
_WS_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column, delimiter_regex: str) -> Column:
    """Split ``text`` on a one-character delimiter class, removing trailing empty pieces.

    Leading and inner empty pieces stay.  An empty input gives ``[""]``; an input made
    only of delimiters gives ``[]``.  A null input gives null.
    """
    stripped = F.regexp_replace(text, f"{delimiter_regex}+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter_regex, -1))
    )


def tokenize(text: Column | str) -> Column:
    """Lower-case and split on every single white-space character; punctuation stays.

    ``" A  b, C  "`` gives ``["", "a", "", "b,", "c"]``.
    """
    return split_dropping_trailing(F.lower(_col(text)), _WS_CLASS)


# Spark's built-in English stop-word list (``StopWordsRemover.loadDefaultStopWords("english")``),
# 181 words in its own order; titles are cleaned with it, not with a caller's list.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)


def default_stop_words() -> tuple[str, ...]:
    """The English stop words removed from titles."""
    return ENGLISH_STOP_WORDS


def remove_stop_words(tokens: Column | str, words: list[str] | tuple[str, ...] | None = None) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order, repeats and ``""`` stay."""
    stop = sorted({w.lower() for w in (words if words is not None else default_stop_words())})
    # A long literal IN list is planned as a hash-set lookup, not a scan of the list.
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(*stop))


def ngrams(tokens: Column | str, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space; empty when too short."""
    t = _col(tokens)
    grams = F.transform(
        F.sequence(F.lit(0), F.size(t) - F.lit(n)),
        lambda i: F.array_join(F.slice(t, i + F.lit(1), F.lit(n)), " "),
    )
    return F.when(F.size(t) >= F.lit(n), grams).otherwise(F.array().cast("array<string>"))


def unwrap_keyword_list(keywords: Column | str) -> Column:
    """Replace a keywords value holding a JSON array of strings by its elements joined with ','."""
    k = _col(keywords)
    parsed = F.when(F.ltrim(k).startswith("["), F.from_json(k, "array<string>"))
    return F.coalesce(F.array_join(parsed, ","), k)


def keyword_pieces(keywords: Column | str) -> Column:
    """Keywords split on ',' with trailing empty pieces dropped; pieces are not trimmed."""
    return split_dropping_trailing(_col(keywords), ",")


def candidate_terms(title: Column | str, keywords: Column | str) -> Column:
    """The terms an article is matched on.

    Cleaned title tokens, then their 2-, 3- and 4-grams, then the raw comma-split
    keywords (JSON-list keywords unwrapped first).  Repeats are kept, in that order.
    """
    cleaned = remove_stop_words(tokenize(title))
    return F.concat(
        cleaned,
        ngrams(cleaned, 2),
        ngrams(cleaned, 3),
        ngrams(cleaned, 4),
        keyword_pieces(unwrap_keyword_list(keywords)),
    )


def keyword_tokens(keywords: Column | str) -> Column:
    """Prototype keyword tokens: lower-case, commas to spaces, split on single spaces."""
    return split_dropping_trailing(F.translate(F.lower(_col(keywords)), ",", " "), " ")


def scrub_text(text: Column | str) -> Column:
    """Replace each newline, tab, carriage return and double quote with one space."""
    return F.translate(_col(text), '\n\t\r"', "    ")
