"""Training sequences with a controlled mixture of sources.

Documents wait in one queue for each source.  The token stream is filled window by window by
deficit round-robin: every window gives each queue its share of tokens, whole tokens are
served, and the fraction that can't be is carried into the next window.  Sequences are
consecutive pieces of the stream, so only the very last one can need padding.

What a queue was served before any window follows from its total alone.  Tasks therefore
place their own documents without waiting for each other, and no text or token is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Mapping
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import broadcast_within, checkpointed
from newsflow.sources.tables import load_table

#: Sources with a queue of their own, the most frequent ones; all others share one queue.
QUEUES = 1000
#: Tokens of a sequence, and sequences of a window.
SEQUENCE, WINDOW = 1024, 64
#: How the vocabulary's text is split before merging, and the string that stands for its special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Characters encoded at a time, and a place between words where every text can be cut without changing its tokens.
PART, BETWEEN_WORDS = 1 << 20, re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
#: Bytes of tokens in one batch of results.
BATCH_BYTES = 8 << 20


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file (one base64 token and its id per line); the special token has the next free id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def token_ids(text: str, tokenizer: tiktoken.Encoding, end: int) -> np.ndarray:
    """Ids of a whole text and the id that ends it."""
    found, start = [], 0
    while start < len(text):
        cut = BETWEEN_WORDS.search(text, start + PART)
        stop = cut.start() if cut else len(text)
        found.append(tokenizer.encode_to_numpy(text[start:stop], allowed_special="all"))
        start = stop
    return np.concatenate([*found, [end]]).astype("<u4")


class Phase(NamedTuple):
    """Windows during which the same queues are served: the tokens each queue gives and has given before."""

    windows: int
    tokens: list[int]
    before: list[int]


def plan_phases(totals: list[int], shares: list[float], window: int) -> list[Phase]:
    """Phases that empty all queues; a phase ends when a queue runs dry, and the others go on by their shares.

    Queues without a share wait until all others are empty.
    """
    phases, left = [], list(totals)
    while any(left):
        weights = [share if n else 0.0 for share, n in zip(shares, left)]
        if not any(weights):
            weights = [float(n) for n in left]
        length = min(n / weight for n, weight in zip(left, weights) if weight)
        tokens = [min(n, int(weight * length + 0.5)) for n, weight in zip(left, weights)]
        dry = min((i for i, weight in enumerate(weights) if weight), key=lambda i: left[i] / weights[i])
        tokens[dry] = left[dry]
        before = [total - n for total, n in zip(totals, left)]
        phases.append(Phase(max(1, round(sum(tokens) / window)), tokens, before))
        left = [n - own for n, own in zip(left, tokens)]
    return phases


class Mixture:
    """Where in the stream each token of each queue goes."""

    def __init__(self, phases: list[Phase]):
        self.phases = phases
        self.starts = [sum(phase.before) for phase in phases]
        self.bounds = lru_cache(maxsize=1024)(self._bounds)

    def _bounds(self, number: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that the queues before and after each one, by order, have given when it gets its turn in the window."""
        phase = self.phases[number]
        whole, deficit = np.divmod(np.array(phase.tokens, np.int64), phase.windows)
        now, then = (whole * k + deficit * k // phase.windows for k in (window, window + 1))
        return np.cumsum(then) - then + now.sum() - np.cumsum(now), then

    def spans(self, queue: int, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """``(start, stop, place)`` of the pieces that the queue's tokens ``start`` to ``stop`` are cut into."""
        for number, (windows, tokens, before) in enumerate(self.phases):
            own, first = tokens[queue], before[queue]
            at, end = max(start - first, 0), min(stop - first, own)
            while at < end:
                others, then = self.bounds(number, ((at + 1) * windows - 1) // own)
                cut = min(end, int(then[queue]))
                yield first + at, first + cut, self.starts[number] + int(others[queue]) + at
                at = cut


def with_queues(docs: DataFrame) -> tuple[DataFrame, list[str | None]]:
    """``docs`` with the number of each row's ``queue``, and the source of each queue (the last one is shared)."""
    source = F.col("source").cast("string")
    top = docs.groupBy(source.alias("source")).count().orderBy(F.desc("count"), "source").limit(QUEUES).collect()
    names = [row["source"] for row in top]
    table = docs.sparkSession.createDataFrame(list(enumerate(names)), "queue int, name string")
    joined = docs.select("doc_id", "text", source.alias("source")).join(
        F.broadcast(table), F.col("source").eqNullSafe(F.col("name")), "left"
    )
    return joined.select("doc_id", "text", F.coalesce("queue", F.lit(len(names))).alias("queue")), [*names, None]


def tokenized(docs: DataFrame, ranks: bytes, end: int) -> DataFrame:
    """``(task, queue, doc_id, before, ids)``: each text's tokens, and those before it of its queue in its task."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, served = encoding(shared.value), TaskContext.get().partitionId(), {}
        for batch in batches:
            begin, size, ids, before = 0, 0, [], []
            for row, (text, queue) in enumerate(zip(batch["text"], batch["queue"].to_pylist())):
                own = token_ids(text.as_py() or "", tokenizer, end)
                ids.append(own.tobytes())
                before.append(served.get(queue, 0))
                served[queue] = before[-1] + len(own)
                size += own.nbytes
                if size > BATCH_BYTES or row == batch.num_rows - 1:
                    rows = batch.slice(begin, len(ids))
                    columns = [pa.repeat(pa.scalar(task, pa.int32()), len(ids)), rows["queue"], rows["doc_id"]]
                    columns += [pa.array(before, pa.int64()), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["task", "queue", "doc_id", "before", "ids"])
                    begin, size, ids, before = row + 1, 0, [], []

    return docs.mapInArrow(encode, f"task int, queue int, doc_id {kind}, before long, ids binary")


def pack_documents(
    docs: DataFrame, ranks_file: str, shares: Mapping[str, float] | None = None, end: int = 0, length: int = SEQUENCE
) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` for every piece of every document.

    A document is its tokens and ``end``; null texts are empty ones, and every row counts, also
    one that repeats another or has no id.  ``start`` counts the document's tokens before the
    piece, ``offset`` those before it in its sequence, and ``ids`` holds the piece as
    little-endian unsigned 32-bit integers.  Sequences hold ``length`` tokens, the last one
    maybe fewer.

    ``shares`` are the proportions of the ``source`` values, by default those of all tokens, so
    that every window looks like the whole.  When a source runs dry the others share its part;
    sources without a share come last.  Documents without a source form one of their own.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    queued, names = with_queues(docs)
    tokens = checkpointed(tokenized(queued, ranks, end))
    size = F.octet_length("ids") / 4
    parts = checkpointed(tokens.groupBy("queue", "task").agg(F.sum(size).cast("long").alias("tokens")))
    totals = dict.fromkeys(range(len(names)), 0)
    totals |= {row["queue"]: row["tokens"] for row in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    totals = list(totals.values())
    wanted = totals if shares is None else [shares.get(name, 0.0) for name in names]
    phases = plan_phases(totals, [float(x) for x in wanted], length * WINDOW)
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = checkpointed(parts.select("queue", "task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tasks_before")))
    placed = tokens.join(broadcast_within(parts, 32), ["queue", "task"])
    placed = placed.select("doc_id", "queue", (F.col("before") + F.col("tasks_before")).alias("place"), "ids")

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    arrow = [pa.int64()] * 5 + [pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(phases)
        for batch in batches:
            owner, pieces, size = [], [], 0
            for row, (queue, place, ids) in enumerate(zip(*(batch[x].to_pylist() for x in ("queue", "place", "ids")))):
                n = len(ids) // 4
                for start, stop, at in mixture.spans(queue, place, place + n):
                    while start < stop:
                        part = min(stop - start, length - at % length)
                        first = start - place
                        pieces.append((first, part, n, at // length, at % length, ids[4 * first : 4 * (first + part)]))
                        owner.append(row)
                        start, at = start + part, at + part
                size += len(ids)
                if size > BATCH_BYTES or row == batch.num_rows - 1:
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*pieces), arrow)]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner)), *columns], names)
                    owner, pieces, size = [], [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.mapInArrow(cut, schema)


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, each piece with a checksum of its tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(load_table(spark, sf_dir, "documents"), ranks)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
