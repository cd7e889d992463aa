"""Packed sequences: exact round trip to the tokenizers library, and the mixture in every window."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsflow.llm import packing

LONG = "Some words, and 12 more\n\n " * 60_000


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["word"] * int(n)), "abc"[int(i % 7 > 3) + int(i % 7 > 5)], 0) for i, n in enumerate(rng.integers(1, 900, 300))]
    rows += [(1000, LONG, "a", 0), (1001, None, "b", 0), (1002, "", None, 0), (None, "no id <|endoftext|> é", "c", 0), (5, "again", "a", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length int").repartition(5)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("shares", [None, {"a": 0.2, "b": 0.8}])
def test_every_token_lies_in_one_sequence(docs, ranks, shares, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "WINDOW", 4)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, ranks, shares, length=128).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert piece.length * 4 == len(piece.ids) and piece.length > 0
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        documents[piece.doc_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for number, own in sequences.items():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] == 128 or number == len(sequences) - 1
    for row in docs.where("doc_id is null or doc_id <> 5").collect():
        own = sorted(documents[row.doc_id], key=lambda piece: piece.start)
        wanted = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert [piece.start for piece in own] == [0, *np.cumsum([piece.length for piece in own])[:-1]]
        assert np.frombuffer(b"".join(piece.ids for piece in own), "<u4").tolist() == wanted
        assert {piece.doc_tokens for piece in own} == {len(wanted)}


def served(phases: list[packing.Phase], totals: list[int]) -> list[tuple[int, int, int]]:
    """``(place, length, queue)`` of all pieces, in order."""
    mixture = packing.Mixture(phases)
    return sorted((at, stop - start, queue) for queue, n in enumerate(totals) for start, stop, at in mixture.spans(queue, 0, n))


def test_every_window_has_the_mixture():
    totals = [70_001, 20_003, 9, 0]
    pieces = served(packing.plan_phases(totals, [float(n) for n in totals], 1000), totals)
    assert [at for at, _, _ in pieces] == np.r_[0, np.cumsum([n for _, n, _ in pieces])[:-1]].tolist()
    by_queue = Counter((queue, length) for _, length, queue in pieces)
    assert {queue: {n for q, n in by_queue if q == queue} for queue in range(3)} == {0: {777, 778}, 1: {222, 223}, 2: {1}}


def test_wanted_shares_hold_until_a_source_runs_dry():
    phases = packing.plan_phases([1000, 9000, 500], [0.5, 0.5, 0.0], 100)
    assert [phase.tokens for phase in phases] == [[1000, 1000, 0], [0, 8000, 0], [0, 0, 500]]


def test_no_documents(docs, ranks):
    assert packing.pack_documents(docs.limit(0), ranks).count() == 0
