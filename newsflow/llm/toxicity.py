"""Toxic spans and document scores from a linear-chain conditional random field (CRF).

Labelled documents say which texts are toxic, not which words.  Words and word beginnings
that occur in toxic documents far beyond chance tag the tokens of the training texts; the
CRF learned from these tags then gives every token of a text its probability of being
toxic, from its own spelling and from its neighbours' tags (forward-backward marginals).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from newsflow.llm.buffers import Piece, SpanHashes, Words, mix, pieces, words
from newsflow.llm.decontaminate import BREAKS
from newsflow.llm.tables import fold, labelled_sample
from newsflow.sources.tables import load_table

#: At most about this many labelled documents are read to learn the model.
SAMPLE_ROWS = 8000
#: A token is described by its whole spelling and by its first bytes, if they occur in so many documents.
BEGINNINGS, LEAST_DOCUMENTS = (4, 5, 6), 3
#: Natural log of the odds against chance that make a spelling a toxic one in training.
EVIDENCE = 12.0
#: Bytes of text tagged at a time: their documents advance together, as many steps as the longest has tokens.
#: Features take many times the memory of their text and are made for smaller pieces.
TAGGED_BYTES = 8 << 20
#: Links between tokens that are weighed at a time in learning.
LINKS = 1 << 18
SEGMENT, STEPS, RATE, PENALTY = 200, 80, 0.5, 0.02


def token_features(piece: Piece) -> tuple[np.ndarray, Words]:
    """Hashes of the features of every token of a piece, one column per kind of feature."""
    found = words(piece, BREAKS)
    hashes = SpanHashes(piece.data)
    columns = [hashes.of(found.starts, found.ends)]
    columns += [hashes.of(found.starts, np.minimum(found.ends, found.starts + n)) for n in BEGINNINGS]
    return np.stack([mix(column + np.uint64(k)) for k, column in enumerate(columns)], 1), found


def places_in(known: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens have features in ``known`` (sorted, not empty), and where those stand in it.

    A token comes once for each such feature.  Most features are ruled out by a table of their first bits.
    """
    maybe = np.zeros(1 << 20, bool)
    maybe[known >> np.uint64(44)] = True
    token, column = np.nonzero(maybe[features >> np.uint64(44)])
    wanted = features[token, column]
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    same = known[place] == wanted
    return token[same], place[same]


class Chain:
    """Sequences laid side by side, longest first, so that one step advances all of them."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[order]
        self.lengths = lengths[order]
        longest = int(self.lengths[0]) if len(lengths) else 0
        self.active = np.searchsorted(-self.lengths, -np.arange(longest), "left")

    def odds(self, emission: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of tag 1 to tag 0 at each token, from the tokens up to it and from those after it."""
        (stay, enter), (leave, go_on) = links
        before, after = np.empty_like(emission), np.ones_like(emission)
        value = np.ones(0)
        for step, n in enumerate(self.active):
            at = self.starts[:n] + step
            value = value[:n]
            value = emission[at] * ((enter + value * go_on) / (stay + value * leave) if step else enter / stay)
            value = np.clip(value, 1e-30, 1e30)
            before[at] = value
        value = np.zeros(0)
        for step in range(len(self.active) - 1, 0, -1):
            n = self.active[step]
            value = np.concatenate([value, np.ones(n - len(value))])
            at = self.starts[:n] + step
            ahead = emission[at] * value
            value = np.clip((leave + go_on * ahead) / (stay + enter * ahead), 1e-30, 1e30)
            after[at - 1] = value
        return before, after


class ToxicTagger:
    """CRF weights by feature; features that are not in ``known`` (sorted) weigh nothing."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, bias: float, links: np.ndarray):
        self.known, self.weights, self.bias, self.links = known, weights, bias, links
        self.document = np.zeros(4)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[known >> np.uint64(44)] = True

    def emission(self, features: np.ndarray) -> np.ndarray:
        """Odds of tag 1 that each token's own features give."""
        total = np.full(len(features), self.bias)
        for column in features.T:
            at = np.flatnonzero(self.maybe[column >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.known, column[at]), len(self.known) - 1)
            total[at] += np.where(self.known[place] == column[at], self.weights[place], 0)
        return np.exp(np.clip(total, -30, 30))

    def marginals(self, emission: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of tag 1 for every token of the sequences."""
        before, after = Chain(lengths).odds(emission, self.links)
        return 1 / (1 + 1 / (before * after))

    def aggregate(self, chance: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What the document score is made of: highest and summed probability, and text length."""
        highest, starts = np.full(len(lengths), 1e-6), np.cumsum(lengths) - lengths
        if len(chance):
            highest[lengths > 0] = np.maximum.reduceat(chance, starts[lengths > 0])
        highest = np.clip(highest, 1e-6, 1 - 1e-6)
        total = np.diff(np.r_[0, np.cumsum(chance)][np.r_[starts, len(chance)]])
        return np.stack([np.ones(len(lengths)), np.log(highest / (1 - highest)), np.log(total + 0.01), np.log1p(lengths)], 1)

    def scores(self, chance: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.aggregate(chance, lengths) @ self.document, -30, 30)))

    def fit_documents(self, chance: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression (Newton steps, small ridge) of document labels on the marginals."""
        rows, ridge = self.aggregate(chance, lengths), 0.1 * np.eye(4)
        for _ in range(30):
            score = self.scores(chance, lengths)
            slope = rows.T @ (labels - score) - ridge @ self.document
            self.document = self.document + np.linalg.solve(rows.T @ (rows * (score * (1 - score))[:, None]) + ridge, slope)

    @classmethod
    def fit(cls, known: np.ndarray, token: np.ndarray, place: np.ndarray, lengths: np.ndarray, tags: np.ndarray) -> ToxicTagger:
        """Maximise the likelihood of the tags, with adaptive gradient steps on all sequences.

        ``known`` are the features that any tagged token has; the others only ever speak
        against a tag, which the bias does for them.  ``token`` has the feature ``known[place]``.
        """
        size = len(known)
        weights, bias, scores = np.zeros(size), -4.0, np.zeros((2, 2))
        slope, slope_bias, slope_links = np.full(size, 1e-8), 1e-8, np.full((2, 2), 1e-8)
        chain = Chain(lengths)
        inner = np.ones(len(tags), bool)
        inner[np.cumsum(lengths) - 1] = False
        linked = np.flatnonzero(inner).astype(np.int32)
        seen = np.bincount(2 * tags[linked] + tags[linked + 1], minlength=4).reshape(2, 2)
        for _ in range(STEPS):
            links = np.exp(scores)
            emission = np.exp(np.clip(bias + np.bincount(token, weights[place], len(tags)), -30, 30))
            before, after = chain.odds(emission, links)
            error = tags - 1 / (1 + 1 / (before * after))
            gradient = np.bincount(place, error[token], size) - PENALTY * weights
            emission *= after
            (stay, enter), (leave, go_on) = links
            expected = np.zeros(4)
            for start in range(0, len(linked), LINKS):
                at = linked[start : start + LINKS]
                behind, ahead = before[at], emission[at + 1]
                every = 1 / (stay + enter * ahead + behind * (leave + go_on * ahead))
                expected += [every.sum(), every @ ahead, every @ behind, (every * behind) @ ahead]
            wanted = seen - links * expected.reshape(2, 2)
            slope += gradient**2
            slope_bias += error.sum() ** 2
            slope_links += wanted**2
            weights = weights + RATE * gradient / np.sqrt(slope)
            bias += RATE * error.sum() / np.sqrt(slope_bias)
            scores = scores + RATE * wanted / np.sqrt(slope_links)
        return cls(known, weights, float(bias), np.exp(scores))


def fit_tagger(sample: pa.Table) -> ToxicTagger:
    """Learn the tagger from whole labelled texts (``text``, ``label`` 0 or 1).

    Without both toxic and clean documents, or without words that tell them apart, no word is
    toxic and every text gets about the same score, the share of toxic documents.  The texts
    are read several times, as the features of all tokens take many times their memory.
    """
    labels = sample["label"].to_numpy()
    texts = sample["text"].combine_chunks()

    def read() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Features of the tokens, tokens of each document and labels, piece by piece."""
        for piece in pieces(texts):
            features, found = token_features(piece)
            yield features, np.diff(found.bounds), labels[piece.first_row : piece.first_row + piece.rows]

    marks = toxic_features(read, labels.mean()) if len(labels) and labels.any() else np.zeros(0, np.uint64)
    tags, sizes, known = [np.zeros(0, bool)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for features, own, label in read():
        tags.append(np.zeros(len(features), bool))
        if len(marks):
            tags[-1][places_in(marks, features)[0]] = True
        tags[-1] &= np.repeat(label == 1, own)
        sizes.append(own)
        known.append(np.unique(features[tags[-1]]))
    tags, sizes, known = np.concatenate(tags).astype(np.int8), np.concatenate(sizes), np.unique(np.concatenate(known))
    if not tags.any():
        tagger = ToxicTagger(np.zeros(1, np.uint64), np.zeros(1), -4.0, np.ones((2, 2)))
        share = (labels.sum() + 0.5) / (len(labels) + 1.5)
        tagger.document[0] = np.log(share / (1 - share))
        return tagger
    cuts = np.concatenate([np.r_[np.full(k // SEGMENT, SEGMENT), k % SEGMENT] for k in sizes])
    found, before = [], 0
    for features, _, _ in read():
        token, place = places_in(known, features)
        found.append((token + before, place))
        before += len(features)
    token, place = (np.concatenate(x) for x in zip(*found))
    tagger = ToxicTagger.fit(known, token, place, cuts[cuts > 0], tags)
    emission = np.exp(np.clip(tagger.bias + np.bincount(token, tagger.weights[place], len(tags)), -30, 30))
    tagger.fit_documents(tagger.marginals(emission, sizes), sizes, labels)
    return tagger


def toxic_features(read: Callable[[], Iterator[tuple]], share: float) -> np.ndarray:
    """Features that toxic documents have far beyond chance; ``share`` of all documents are toxic."""
    marked = [np.zeros(0, np.uint64)]
    for features, sizes, labels in read():
        ends = np.cumsum(sizes)
        marked += [np.unique(features[ends[i] - sizes[i] : ends[i]]) for i in np.flatnonzero(labels == 1)]
    candidates, toxic = np.unique(np.concatenate(marked), return_counts=True)
    candidates, toxic = candidates[toxic > 1], toxic[toxic > 1]  # one document is never evidence enough
    if not len(candidates):
        return candidates
    n = np.zeros(len(candidates), np.int64)
    for features, sizes, _ in read():
        token, place = places_in(candidates, features)
        document = np.repeat(np.arange(len(sizes)), sizes)[token]
        n += np.bincount(np.unique(document * len(n) + place) % len(n), minlength=len(n))
    often = n >= LEAST_DOCUMENTS
    return candidates[often][beyond_chance(toxic[often], n[often], share)]


def beyond_chance(toxic: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Whether so many of a feature's ``n`` documents are toxic that it can't be chance."""
    part = toxic / n
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = np.where(part > 0, toxic * np.log(part / share), 0)
        evidence += np.where(part < 1, (n - toxic) * np.log((1 - part) / (1 - share)), 0)
    return (evidence > EVIDENCE) & (part > 0.5)


def tag_toxicity(docs: DataFrame, tagger: ToxicTagger, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, spans)`` for every row of ``docs``.

    ``score`` is the probability that the document is toxic, from the probabilities of its
    tokens; texts without tokens, null or empty, all get the same low score.  ``spans`` lists the tokens of at least ``threshold`` as character offsets
    ``start`` (inclusive) and ``end`` (exclusive).  Only ``text`` is used.
    """
    return docs.select("doc_id", toxicity_of(docs.sparkSession, tagger, threshold)("text").alias("found")).select(
        "doc_id", "found.*"
    )


def toxicity_of(spark: SparkSession, tagger: ToxicTagger, threshold: float = 0.5):
    """Column function from a text to its ``score`` and ``spans``."""
    shared = spark.sparkContext.broadcast(tagger)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(span))])

    def read_piece(piece: Piece, model: ToxicTagger) -> tuple[np.ndarray, ...]:
        """Odds of each token by itself, where it starts and ends in its text, and the texts' numbers of tokens."""
        features, found = token_features(piece)
        lengths = np.diff(found.bounds)
        characters = np.r_[0, np.cumsum((piece.data & 0xC0) != 0x80, dtype=np.int32)]
        origin = np.repeat(characters[piece.offsets[:-1]], lengths)
        return model.emission(features), characters[found.starts + 1] - 1 - origin, characters[found.ends] - origin, lengths

    def tag_pieces(read: list[tuple[np.ndarray, ...]], model: ToxicTagger) -> pa.Array:
        emission, starts, ends, lengths = (np.concatenate(x) for x in zip(*read))
        chance = model.marginals(emission, lengths)
        hits = np.flatnonzero(chance >= threshold)
        flat = pa.StructArray.from_arrays([pa.array(x[hits], pa.int32()) for x in (starts, ends)], fields=list(span))
        spans = pa.ListArray.from_arrays(np.searchsorted(hits, np.r_[0, np.cumsum(lengths)]).astype(np.int32), flat)
        return pa.StructArray.from_arrays([pa.array(model.scores(chance, lengths)), spans], fields=list(kind))

    @arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def tag(texts: pa.Array) -> pa.Array:
        found, read, size = [pa.array([], kind)], [], 0
        for piece in pieces(texts):
            if read and size + len(piece.data) > TAGGED_BYTES:
                found.append(tag_pieces(read, shared.value))
                read, size = [], 0
            read.append(read_piece(piece, shared.value))
            size += len(piece.data)
        return pa.concat_arrays([*found, tag_pieces(read, shared.value)] if read else found)

    return tag


def drop_toxic(docs: DataFrame, tagger: ToxicTagger, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    return docs.where(toxicity_of(docs.sparkSession, tagger)("text")["score"] < threshold)


def learn_toxicity(docs: DataFrame, labels: DataFrame, training) -> ToxicTagger:
    """The tagger learned from a bounded sample of the labelled documents that ``training`` selects."""
    return fit_tagger(labelled_sample(docs, labels, "toxic", training, SAMPLE_ROWS).toArrow())


def run_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs, labels = load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    found = tag_toxicity(docs, learn_toxicity(docs, labels, ~held_out))
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )
