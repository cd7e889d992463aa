"""Corpus operators on small made-up rows, against brute force where there is one."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsflow.llm import bpe, decontaminate, exact_dedup, language, near_dedup, sharding, toxicity
from newsflow.llm.buffers import PIECE_BYTES
from newsflow.llm.lexicon import Lexicon

SCHEMA = "doc_id long, text string, row string, label int"
LONG = " ".join(f"word{i}" for i in range(3000))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, an empty and a long text, repeated rows, and columns with clashing names."""
    near = " ".join(f"term{i}" for i in range(60))
    rows = [
        (1, "Same text here", "a", 0),
        (2, "same TEXT here", "b", 1),
        (2, "same TEXT here", "b", 1),
        (3, None, None, None),
        (4, "", "c", 0),
        (5, LONG, "d", 0),
        (6, near, "e", 0),
        (7, near + " more", "f", 0),
        (None, "no id at all", "g", 0),
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def test_exact_copies_keep_the_largest_id(docs):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)} <= found
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 4, 5, 6, 7]


def test_near_copies_form_one_group(docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert found[7].component_id == 6 and not found[7].kept and found[6].kept
    assert found[3].n_shingles == found[4].n_shingles == 0 and found[3].kept and found[4].kept
    assert found[5].n_shingles == 2996


def test_shards_differ_by_one_row_at_most(docs):
    rows = sharding.assign_shards(docs, 4).collect()
    slots = {shard: sorted(r.slot for r in rows if r.shard == shard) for shard in range(4)}
    assert sorted(map(len, slots.values())) == [2, 2, 2, 3]
    assert all(own == list(range(len(own))) for own in slots.values())


@pytest.mark.parametrize("copies", [2, 5, 100])
def test_groups_that_fit_into_shards_stay_together(spark, copies):
    rows = [(i, f"text {i // copies}") for i in range(500 if copies > 2 else 480)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 24 if copies < 100 else 5)
    groups = {}
    for r in found.collect():
        groups.setdefault(r.text_crc32, set()).add(r.shard)
    cut = sum(len(shards) > 1 for shards in groups.values())
    assert cut == 0 if copies != 5 else cut <= 23  # 20 or 21 rows a shard can't always end with a group of five


def test_windows_and_short_items_are_found(spark, docs):
    items = [(1, "word5 word6, word7 WORD8 word9 word10 word11 word12 word13 word14 word15"), (2, "text"), (3, None), (4, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs, benchmark).collect()}
    assert found[5] == (3000, 11, ["1"]) and found[1] == (3, 1, ["2"]) and found[3] == found[4] == (0, 0, [])


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        merges = bpe.Merges(json.load(file))
    encoder = bpe.Encoder(merges, Lexicon.build(merges.frequent_words()))
    texts = ["It's 12 Wörter <|endoftext|> ΣΑΣ İ", "", None, "a" * 500 + "!?" * 90, LONG]
    library = Tokenizer.from_file(path)
    for text, (ids, decoded) in zip(texts, encoder.encode(texts)):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert decoded == library.decode(wanted, skip_special_tokens=False)


def test_every_row_is_encoded(docs):
    found = bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == docs.count() and rows[3].n_tokens == rows[4].n_tokens == 0
    assert rows[1].decoded == "same</w> text</w> here</w>"
    assert len(rows[5].ids) == 4 * rows[5].n_tokens


def test_code_lengths_sum_to_one():
    counts = np.random.default_rng(0).integers(0, 3, 5**3)
    shares = np.exp2(-language.code_lengths(counts, 5, 2).reshape(-1, 5)).sum(1)
    assert (shares <= 1.0001).all() and (shares > 0.5).all()


def test_toxicity_without_labels_or_documents(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    tagger = toxicity.learn_toxicity(docs, labels, F.lit(True))
    scores = {r.score for r in toxicity.tag_toxicity(docs, tagger).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.5
    left = toxicity.drop_toxic(docs, tagger)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert toxicity.tag_toxicity(docs.limit(0), tagger).count() == 0


def test_tagger_finds_planted_words():
    texts = [f"plain words number {i % 7} {'rotten ' * (i % 4 == 0)}and so on" for i in range(200)]
    labels = [int(i % 4 == 0) for i in range(200)]
    tagger = toxicity.fit_tagger(pa.table({"text": texts, "label": labels}))
    assert tagger.document[1] > 0 and len(tagger.known) > 0


def test_toxicity_features_are_made_for_small_pieces(spark, monkeypatch):
    # Made-up words; "nasty" stands for a toxic one.
    texts = [f"word{i} " * 40 + ("nasty nasty" if i % 4 == 0 else "fine") for i in range(400)]
    tagger = toxicity.fit_tagger(pa.table({"text": texts, "label": [int(i % 4 == 0) for i in range(400)]}))
    tag = toxicity.toxicity_of(spark, tagger).func
    column, sizes, features = pa.array([*texts, None, ""] * 20), [], toxicity.token_features
    monkeypatch.setattr(toxicity, "token_features", lambda piece: sizes.append(len(piece.data)) or features(piece))
    together = tag(column).to_pylist()
    assert len(sizes) > 1 and max(sizes) <= PIECE_BYTES
    assert together[0]["score"] > 0.5 > together[1]["score"]
    assert [texts[0][s["start"] : s["end"]] for s in together[0]["spans"]] == ["nasty", "nasty"]
    monkeypatch.setattr(toxicity, "TAGGED_BYTES", 1)
    alone = tag(column).to_pylist()
    assert [x["spans"] for x in alone] == [x["spans"] for x in together]
    assert np.allclose([x["score"] for x in alone], [x["score"] for x in together])
