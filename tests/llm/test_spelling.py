"""Spelling variants against all pairs of words."""

import random
from collections import Counter

import numpy as np
import pytest

from jobtrail.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and b[i + 1 :] == (a[i + 1 :] if len(a) == len(b) else a[i:])


def plain(words, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters,ratio", [("ab", 2), ("abcdefgé日\U0001f600", 5)])
def test_all_pairs(spark, letters, ratio):
    rng = random.Random(len(letters))
    words = [None, "", "x" * 1_000_000, "x" * 999_999, "x" * 999_999]
    for size in range(98, 105):  # around the length from which words are compared in another way
        words += ["z" * size, "z" * 40 + "y" + "z" * (size - 41), "y" + "z" * (size - 2) + "y"]
    for _ in range(150):
        word = "".join(rng.choices(letters, k=rng.randint(1, 8)))
        at = rng.randrange(len(word))
        words += [word] * rng.choice([1, 2, 3, 40]) + [word[:at] + word[at + 1 :]] * rng.choice([0, 1, 5])
    for i, n in enumerate([1, 2, 5, 12, 30, 70, 200]):  # one form leads to the next
        words += ["q" * 5 + "r" * i] * n
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = spelling.variant_groups(rows, min_length=2, min_count=1, ratio=ratio).collect()
    assert {tuple(r) for r in got} == plain(words, 2, 1, ratio) and len(got) == len(set(got))


def test_no_words(spark):
    out = spelling.variant_groups(spark.createDataFrame([], "word string"))
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"] and out.collect() == []


def test_neighbourhood_holds_every_single_edit():
    rng = random.Random(8)
    own = lambda letters: spelling.neighbourhood(np.array(letters, np.uint64), 3)
    code = lambda letters: sum(int(x) * pow(spelling.PLACE, i, 2**64) for i, x in enumerate(letters)) % 2**64
    for size in range(7):
        word = [rng.randint(1, 3) for _ in range(size)]
        cuts = [(word[:i], word[i:]) for i in range(size + 1)]
        edits = [word] + [a + b[1:] for a, b in cuts if b]
        edits += [a + [s] + rest for a, b in cuts for s in (1, 2, 3) for rest in (b, b[1:])]
        assert {int(x) for x in own(word)} == {code(e) for e in edits}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger, ärger x1ÉĀy"), (2, None), (3, "")], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.words_of(docs).collect()]
    assert got == [(1, w) for w in ("Ärger", "ärger", "x", "É", "y")]
