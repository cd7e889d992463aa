"""Benchmark decontamination by Wu-Manber multi-pattern search.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern.  Documents are
searched for all patterns at once: a shift table over byte blocks skips positions where no
pattern can begin, a bucket of patterns is chosen by the hash of the last block, and the
bytes are compared directly before an occurrence counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.buffers import Piece, Words, byte_set, pieces, words
from newsflow.sources.tables import load_table

WINDOW = 10
#: Words are runs of ASCII letters, digits and non-ASCII bytes; everything else separates them.
BREAKS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: The benchmark is sent to every task and must not be larger than this.
BENCHMARK_BYTES = 64 << 20
BLOCK, HASH_BITS, LANE = 8, 20, 2048
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_line(piece: Piece) -> tuple[np.ndarray, np.ndarray, Words]:
    """The lower-cased words of a piece, one space before and after each, and where each begins.

    Two spaces lie between documents, so no run of words matches across them.
    """
    found = words(piece, BREAKS)
    lengths = found.ends - found.starts
    row = np.repeat(np.arange(piece.rows), np.diff(found.bounds))
    begins = np.cumsum(lengths + 1) - lengths + row
    line = np.full(int(lengths.sum()) + len(lengths) + piece.rows + 1, 32, np.uint8)
    source = np.flatnonzero(~BREAKS[piece.data])
    line[source + np.repeat(begins - found.starts, lengths)] = _LOWER[piece.data[source]]
    return line, begins, found


def blocks(line: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes at each position."""
    value = np.zeros(len(at), np.uint64)
    for k in range(width):
        value = (value << np.uint64(8)) | line[at + k]
    return (value * _SPREAD) >> np.uint64(64 - HASH_BITS)


class Shifts(NamedTuple):
    """Search tables for patterns of similar length, all at least ``least`` bytes long."""

    least: int
    width: int
    shift: np.ndarray
    suffixes: np.ndarray
    members: list[bytes]


def shift_tables(patterns: list[bytes]) -> list[Shifts]:
    """One set of tables per power of two of the pattern length, so short patterns don't slow long ones."""
    groups: dict[int, list[bytes]] = {}
    for pattern in patterns:
        groups.setdefault(len(pattern).bit_length(), []).append(pattern)
    tables = []
    for members in groups.values():
        least = min(map(len, members))
        width = min(BLOCK, least)
        heads = np.frombuffer(b"".join(x[:least] for x in members), np.uint8)
        shift = np.full(1 << HASH_BITS, least - width + 1, np.int64)
        first = np.arange(len(members)) * least
        for place in range(least - width + 1):
            suffixes = blocks(heads, first + place, width)
            np.minimum.at(shift, suffixes, least - width - place)
        order = np.argsort(suffixes, kind="stable")
        tables.append(Shifts(least, width, shift, suffixes[order], [members[i] for i in order]))
    return tables


def occurrences(line: np.ndarray, tables: Shifts) -> list[tuple[int, bytes]]:
    """All (position, pattern) occurrences in a line; many stretches of it are searched side by side."""
    last = len(line) - tables.least
    if last < 0:
        return []
    at = np.arange(0, last + 1, LANE)
    end = np.minimum(at + LANE, last + 1)
    found = []
    while len(at):
        suffix = blocks(line, at + tables.least - tables.width, tables.width)
        step = tables.shift[suffix]
        hit = step == 0
        if hit.any():
            low = np.searchsorted(tables.suffixes, suffix[hit], "left")
            high = np.searchsorted(tables.suffixes, suffix[hit], "right")
            for place, i, j in zip(at[hit].tolist(), low.tolist(), high.tolist()):
                for pattern in tables.members[i:j]:
                    if line[place : place + len(pattern)].tobytes() == pattern:
                        found.append((place, pattern))
        at = at + np.maximum(step, 1)
        going = at < end
        at, end = at[going], end[going]
    return found


class Benchmark:
    """The windows of all items, and which items hold each."""

    def __init__(self, items: pa.Table, window: int = WINDOW):
        self.owners: dict[bytes, set[str]] = {}
        names = items["item_id"].cast(pa.string()).to_pylist()
        for piece in pieces(items["text"].combine_chunks()):
            line, begins, found = word_line(piece)
            ends = begins + (found.ends - found.starts) + 1
            for row in range(piece.rows):
                name, low, high = names[piece.first_row + row], found.bounds[row], found.bounds[row + 1]
                for first in range(low, max(high - window, low) + 1 if high > low else low):
                    text = line[begins[first] - 1 : ends[min(first + window, high) - 1]].tobytes()
                    self.owners.setdefault(text, set()).update([] if name is None else [name])
        self.tables = shift_tables(list(self.owners))

    def search(self, piece: Piece) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Words, words inside an occurrence, and items found, for each document of a piece."""
        line, begins, found = word_line(piece)
        edges = np.zeros(len(begins) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(piece.rows)]
        hits = [hit for tables in self.tables for hit in occurrences(line, tables)]
        if hits:
            first = np.searchsorted(begins, [place + 1 for place, _ in hits])
            np.add.at(edges, first, 1)
            np.add.at(edges, first + [pattern.count(b" ") - 1 for _, pattern in hits], -1)
            for row, (_, pattern) in zip(np.searchsorted(found.bounds, first, "right") - 1, hits):
                items[row] |= self.owners[pattern]
        inside = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
        return np.diff(found.bounds), np.diff(inside[found.bounds]), items


def load_benchmark(benchmark: DataFrame, window: int = WINDOW) -> Benchmark:
    """Read the benchmark items (``item_id``, ``text``) whole; fails if they exceed ``BENCHMARK_BYTES``."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; search it in parts of {BENCHMARK_BYTES}")
    return Benchmark(items.toArrow(), window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window of ``window`` words; an
    item with fewer words is one window.  ``items`` lists the items that have such a
    window, sorted.  Null and empty texts have no words; items without words and an empty
    benchmark match nothing; items without an id count as hits but are not listed.
    """
    search = contamination_of(benchmark, window)
    return docs.select("doc_id", search("text").alias("found")).select("doc_id", "found.*")


def contamination_of(benchmark: DataFrame, window: int = WINDOW):
    """Column function from a text to its ``n_words``, ``n_hit`` and ``items``."""
    shared = benchmark.sparkSession.sparkContext.broadcast(load_benchmark(benchmark, window))

    @arrow_udf("struct<n_words: long, n_hit: long, items: array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        n_words, n_hit, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for piece in pieces(texts, 4 << 20):
            total, hit, own = shared.value.search(piece)
            n_words.append(total)
            n_hit.append(hit)
            items += [sorted(x) for x in own]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_hit)), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "n_hit", "items"],
        )

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns, in which no window of the benchmark occurs."""
    return docs.where(contamination_of(benchmark, window)("text")["n_hit"] == 0)


def run_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_contamination(load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
