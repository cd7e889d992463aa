"""Spelling variants: rare words one edit away from a frequent one.

Two words one edit apart share at least one of any two disjoint bigrams of either word.
So every word chooses two disjoint rare bigrams, its pivots, and is compared only with words
that have one of them, at a fitting position, among their own rarest bigrams.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.tables import checkpointed

#: Letters a word is made of: ASCII and the Latin-1 letters with accents.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bigrams whose frequency every task knows; all others count as rarer than these.
KNOWN_BIGRAMS = 100_000
#: Among so many of a word's rarest bigrams there are always two disjoint ones.
RAREST = 3
#: Words from this length on are looked up by half as many letters at either end: one edit leaves one end as it is.
LONG = 64


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters in the texts, A-Z lower-cased; none for a null text."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER)).alias("word"))


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The two places at least two apart whose bigrams are rarest together; ``places`` ascend.

    Dynamic programming over the places: the cheapest single place that is far enough behind
    extends to the cheapest pair that ends here.
    """
    pair, single, behind = (float("inf"), 0, 0), (float("inf"), 0), 0
    for place, own in zip(places, cost):
        while places[behind] <= place - 2:
            single = min(single, (cost[behind], places[behind]))
            behind += 1
        pair = min(pair, (single[0] + own, single[1], place))
    return pair[1:]


def odd_letters(word: str) -> int:
    """One bit for each letter, set if the word has it an odd number of times; an edit changes at most two bits."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def shared_parts(word: str, place: int) -> list[str]:
    """What ``word`` may share with a word one edit away that has the bigram at ``place``, too.

    The edit lies before or behind the bigram, so everything on the other side is shared.  Of
    four letters or more on the edit's own side, the two nearest to the bigram or the two at
    the word's end are shared as well.  If two such words differ in one edit elsewhere, at
    least one part of both is equal.
    """
    parts = []
    for side, text, at in ((">", word, place), ("<", word[::-1], len(word) - 2 - place)):
        own, rest = text[: at + 2], text[at + 2 :]
        if len(rest) <= 4:
            parts.append(side + own)
        if len(rest) >= 4:
            parts += [f"{side}{own}+{rest[:2]}", f"{side}{own}-{rest[-2:]}"]
    return parts


def rare_bigrams(words: DataFrame) -> DataFrame:
    """``(word, n, letters, last, pivot, parts)``: a row for each of the rarest bigrams of each word.

    ``last`` is the rank of the most frequent one among them; every bigram of the word up to
    that rank has a row.  ``pivot`` marks the two chosen ones; ``parts`` is what pairs are looked up by.
    """
    letters = F.split("word", "")
    grams = F.arrays_zip(letters.alias("a"), F.slice(letters, 2, F.char_length("word")).alias("b"))
    counts = words.select(F.explode(grams).alias("g")).where("g.b is not null").groupBy(F.concat("g.a", "g.b").alias("gram"))
    top = counts.count().orderBy(F.desc("count"), "gram").limit(KNOWN_BIGRAMS).collect()
    known = {row["gram"]: (rank, row["count"]) for rank, row in enumerate(reversed(top))}
    shared = words.sparkSession.sparkContext.broadcast(known)
    names = ["word", "n", "letters", "last", "pivot", "parts"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                if len(word) >= LONG:
                    rows.append((word, n, odd_letters(word), 0, True, ["^" + word[: LONG // 2], "$" + word[-LONG // 2 :]]))
                if len(word) > LONG + 1:
                    continue
                own = [frequency.get(word[i : i + 2], (-1, 0)) for i in range(len(word) - 1)]
                last = sorted(own)[:RAREST][-1][0]
                places = [i for i, (rank, _) in enumerate(own) if rank <= last]
                chosen = pivots(places, [own[i][1] for i in places])
                about = word, n, odd_letters(word), last
                rows += [(*about, i in chosen, shared_parts(word, i)) for i in places]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.list_(pa.string())]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    schema = "word string, n long, letters long, last int, pivot boolean, parts array<string>"
    return words.select("word", "n").mapInArrow(choose, schema)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other, other_n)`` for all words one inserted, deleted or replaced letter apart, both ways.

    ``words`` has distinct ``word`` of at least four letters and its count ``n``.
    """
    parts = checkpointed(rare_bigrams(words)).withColumn("part", F.explode("parts")).withColumn("part", F.xxhash64("part"))
    columns = ["word", "n", "letters", "last"]
    wanted = parts.where("pivot").select("part", *(F.col(x).alias(f"a_{x}") for x in columns))
    listed = parts.select("part", *(F.col(x).alias(f"b_{x}") for x in columns))
    likely = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2
    near = likely & (F.col("a_last") <= F.col("b_last")) & (F.levenshtein("a_word", "b_word", 1) == 1)
    pairs = wanted.join(listed, "part").where(near)
    forth = pairs.select(F.col("a_word").alias("word"), F.col("b_word").alias("other"), F.col("b_n").alias("other_n"))
    back = pairs.select(F.col("b_word").alias("word"), F.col("a_word").alias("other"), F.col("a_n").alias("other_n"))
    return forth.union(back).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` from word to word ends.

    Each round doubles the steps taken, and a form is at least twice as frequent as its word,
    so a handful of rounds reach every end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = checkpointed(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")))


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, lead: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word that is long and frequent enough.

    ``words`` has one row for each occurrence of a ``word``; nulls don't count.  ``n`` is the
    number of occurrences and ``n_near`` that of different words one edit away.  The most
    frequent of these (of equal ones the first in code-point order) is the word's ``form``, if
    it occurs ``lead`` times as often; ``root`` is where following the forms ends, the word
    itself without a form.  ``least_length`` must be 4 or more, so that a word has two
    disjoint bigrams whatever the edit; ``lead`` must be over 1.
    """
    if least_length < 4 or lead <= 1:
        raise ValueError("words need at least 4 letters, and a form must be more frequent than its word")
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = checkpointed(counted.where(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = counted.join(near, "word", "left")
    leads = -F.col("best.less") >= F.col("n") * lead
    found = checkpointed(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("best.other")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
