"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from newsflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def brute_force(words: list[str], least_length: int, least_count: int) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= least_length and k >= least_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(others, key=lambda x: (-n[x], x)) for w, others in near.items() if others}
    forms = {w: form for w, form in best.items() if n[form] >= 2 * n[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n[w], len(near[w]), n.get(forms.get(w))) for w in n}


@pytest.mark.parametrize("letters", ["ab", "abcdefé"])
def test_equals_brute_force(spark, letters):
    rng = np.random.default_rng(len(letters))
    words = ["".join(rng.choice(list(letters), rng.integers(3, 11))) for _ in range(400)]
    for _ in range(2):
        for word in words[:400]:
            at = rng.integers(len(word))
            words.append(word[:at] + rng.choice(["", letters[0], letters[1] + word[at]]) + word[at + 1 :])
    words += [words[i] for i in (400 * rng.random(1500) ** 3).astype(int)]
    long = ["x" * 63, "x" * 64, "x" * 65, "x" * 66, "x" * 40 + "y" + "x" * 25, "x" * 9000, "x" * 9001]
    words += long * 2
    table = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string")
    found = spelling.spelling_variants(table, least_length=4, least_count=2)
    assert {tuple(r) for r in found.collect()} == brute_force(words, 4, 2)


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Don't STOP, Élan été-x1y", 0), (2, None, 0), (None, "", 0), (None, "a", 0)]
    found = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string, word int"))
    assert [r.word for r in found.where("doc_id = 1").collect()] == ["don", "t", "stop", "Élan", "été", "x", "y"]
    assert found.count() == 8


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_pivots_are_the_rarest_disjoint_pair():
    assert spelling.pivots([0, 1, 2, 5], [1, 1, 9, 4]) == (0, 5)
    assert spelling.pivots([0, 1, 2], [7, 1, 8]) == (0, 2)
