"""Byte-pair encoding and decoding with a public tokenizer file.

Frequent words are looked up in a memory-mapped transducer (:mod:`newsflow.llm.lexicon`);
every other word is merged exactly by the tokenizer's merge ranks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import tempfile
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from newsflow.llm.lexicon import Lexicon
from newsflow.sources.tables import load_table

#: Runs of letters, contractions, single digits, runs of other characters; white space is dropped.
SPLIT = regex.compile(r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: The same for lower-case ASCII text, which the standard module splits faster.
SPLIT_ASCII = re.compile(r"[a-z]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\t-\r a-z0-9]+")
WORD_END = "</w>"
#: Words whose encoding a process keeps at hand, and documents encoded at a time.
RECENT_WORDS, SLICE = 300_000, 256
#: Words of more bytes are merged with a heap, whose cost doesn't grow with the square of the length.
LONG_WORD = 64
_NO_MERGE = 1 << 62


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes take the characters
    from U+0100 on in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


class Merges:
    """Vocabulary and merge ranks of a tokenizer file, and exact merging of words."""

    def __init__(self, file: dict):
        vocabulary = file["model"]["vocab"]
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in file["model"]["merges"])
        #: Merge of two ids as rank * 2**32 + merged id, by left id * 2**32 + right id.
        self.ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(pairs)
        }
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.merged = np.array([self.ranks[pair] for pair in self.pairs.tolist()], np.int64)
        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], np.int64)
        self.final = np.array([vocabulary[x + WORD_END] for x in letters], np.int64)
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.tokens = {i: token for token, i in (vocabulary | self.special).items()}
        self.byte_of = {letter: byte for byte, letter in enumerate(letters)}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each has.

        In each word the lowest-ranked neighbours are merged, leftmost first, until none can
        be merged.  All words take their next merge together.
        """
        lengths = np.array([len(word) for word in words], np.int64)
        text, word = np.frombuffer(b"".join(words), np.uint8), np.repeat(np.arange(len(words)), lengths)
        ids = self.inner[text]
        last = np.cumsum(lengths) - 1
        ids[last] = self.final[text[last]]
        parts = []
        for long in np.flatnonzero(lengths > LONG_WORD):
            parts.append((np.array(self._merge_long(ids[word == long].tolist())), long))
        short = lengths[word] <= LONG_WORD
        ids, word = ids[short], word[short]
        done = [(x, np.full(len(x), long)) for x, long in parts]
        best = self._merge_of(ids, word, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(best, starts), np.diff(np.r_[starts, len(ids)]))
            over = lowest == _NO_MERGE
            done.append((ids[over], word[over]))
            ids, word, best, lowest = ids[~over], word[~over], best[~over], lowest[~over]
            at = np.flatnonzero(best == lowest)
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
            ids[at] = best[at] & 0xFFFFFFFF
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, word, best = ids[keep], word[keep], best[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            best[changed] = self._merge_of(ids, word, changed)
        ids, word = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*done)) or ((), ())))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _merge_of(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge of the ids at ``at`` and after it, if they belong to one word and have one."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[found] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.merged[found], _NO_MERGE)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one word, with the possible ones in a heap and removed ids marked by -1."""
        rank, size = self.ranks.get, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(best, i, i + 1, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (best := rank(a << 32 | b)) is not None]
        heapq.heapify(waiting)
        while waiting:
            best, left, right, a, b = heapq.heappop(waiting)
            if ids[left] != a or after[left] != right or ids[right] != b:
                continue
            ids[left], ids[right] = best & 0xFFFFFFFF, -1
            after[left] = follower = after[right]
            if follower < size:
                before[follower] = left
            for i, j in ((before[left], left), (left, follower)):
                if i >= 0 and j < size and (best := rank(ids[i] << 32 | ids[j])) is not None:
                    heapq.heappush(waiting, (best, i, j, ids[i], ids[j]))
        return [i for i in ids if i >= 0]

    def frequent_words(self) -> dict[bytes, list[int]]:
        """The words that training merged into one token, with their ids."""
        words = (token[: -len(WORD_END)] for token in self.tokens.values() if token.endswith(WORD_END))
        spelled = (bytes(self.byte_of[letter] for letter in word) for word in words)
        known = [word for word in spelled if word and 0 not in word]
        ids, sizes = self.encode(known)
        return dict(zip(known, (x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1]))))


class Encoder:
    """Encodes whole texts to ids; one is kept per process."""

    _open: dict[tuple[str, ...], Encoder] = {}

    def __init__(self, merges: Merges, lexicon: Lexicon):
        self.merges, self.lexicon = merges, lexicon
        self.recent: dict[str, tuple[bytes, str]] = {}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True))) + ")")

    @classmethod
    def shared(cls, names: tuple[str, ...]) -> Encoder:
        if names not in cls._open:
            tokenizer, *lexicon = (SparkFiles.get(name) for name in names)
            with open(tokenizer, encoding="utf-8") as file:
                cls._open[names] = cls(Merges(json.load(file)), Lexicon.open(lexicon))
        return cls._open[names]

    def words(self, text: str) -> list[str]:
        """Normalised words; special tokens stay as they are, marked by a leading space."""
        parts = self.specials.split(text) if self.merges.special else [text]
        found: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(" " + part)
            elif part:
                if part.isascii():
                    found += SPLIT_ASCII.findall(part.lower())
                else:
                    found += SPLIT.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Add the encodings of words to the recent ones."""
        new = [word for word in words if word not in self.recent]
        numbers = self.lexicon.lookup([word.encode() for word in new]).tolist()
        unseen = []
        for word, number in zip(new, numbers):
            if word[0] == " ":
                self._keep(word, np.array([self.merges.special[word[1:]]]))
            elif number >= 0:
                self._keep(word, self.lexicon.ids_of(number))
            else:
                unseen.append(word)
        ids, sizes = self.merges.encode([word.encode() for word in unseen])
        packed, tokens = ids.astype("<u4").tobytes(), [self.merges.tokens[i] for i in ids.tolist()]
        end = 0
        for word, size in zip(unseen, sizes.tolist()):
            start, end = end, end + size
            self.recent[word] = (packed[4 * start : 4 * end], " ".join(tokens[start:end]))

    def _keep(self, word: str, ids: np.ndarray) -> None:
        self.recent[word] = (ids.astype("<u4").tobytes(), " ".join([self.merges.tokens[i] for i in ids.tolist()]))

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, str]]:
        """Ids of each text as little-endian 32-bit integers, and the text they decode to."""
        split = [self.words(text or "") for text in texts]
        if len(self.recent) > RECENT_WORDS:
            self.recent.clear()
        self.learn(set().union(*split))
        results = []
        for words in split:
            ids, decoded = zip(*map(self.recent.__getitem__, words)) if words else ((), ())
            results.append((b"".join(ids), " ".join(decoded)))
        return results


def ship_encoder(spark: SparkSession, tokenizer_path: str) -> tuple[str, ...]:
    """Compile the lexicon and send it with the tokenizer file to every executor; returns the file names."""
    with open(tokenizer_path, "rb") as file:
        raw = file.read()
    key = hashlib.sha256(raw).hexdigest()[:16]
    merges = Merges(json.loads(raw))
    folder = tempfile.mkdtemp(prefix="lexicon-")
    names = []
    for path in Lexicon.build(merges.frequent_words()).save(folder):
        names.append(f"{key}-{os.path.basename(path)}")
        os.rename(path, os.path.join(folder, names[-1]))
    with open(os.path.join(folder, f"{key}.json"), "wb") as file:
        file.write(raw)
    names.insert(0, f"{key}.json")
    sent = {os.path.basename(url) for url in spark.sparkContext.listFiles}
    for name in names:
        if name not in sent:
            spark.sparkContext.addFile(os.path.join(folder, name))
    return tuple(names)


def encode_documents(docs: DataFrame, tokenizer_path: str, hashes: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value; ``decoded`` is
    the text they decode to.  With ``hashes`` both come as hexadecimal SHA-256 instead
    (``ids_sha256``, ``decoded_sha256``).  A null text is encoded like an empty one, to no
    ids.  Special tokens in a text are encoded as such; none are added.
    """
    files = ship_encoder(docs.sparkSession, tokenizer_path)
    fields = {"ids_sha256": "string", "decoded_sha256": "string"} if hashes else {"ids": "binary", "decoded": "string"}
    names = ["doc_id", "n_tokens", *fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.shared(files)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                ids, decoded = zip(*encoder.encode(rows["text"].to_pylist()))
                sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
                if hashes:
                    ids = [hashlib.sha256(x).hexdigest() for x in ids]
                    decoded = [hashlib.sha256(x.encode()).hexdigest() for x in decoded]
                columns = [pa.array(ids, pa.string() if hashes else pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], sizes, *columns], names)
        encoder.recent.clear()  # the process may serve other work next

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("n_tokens", LongType())])
    schema = StructType(schema.fields + StructType.fromDDL(", ".join(f"{x} {kind}" for x, kind in fields.items())).fields)
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def run_bpe(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded with the word-level tokenizer of ``$TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(load_table(spark, sf_dir, "documents"), path, hashes=True)
