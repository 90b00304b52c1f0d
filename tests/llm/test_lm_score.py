import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from jobtrail.llm import lm_score


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def speech(n, seed):
    """Made-up sentences in two vocabularies with a fixed word order."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        a = rng.choice("xq")
        out.append(" ".join(f"{a}{k}{a}{rng.randrange(30)}" for _ in range(rng.randint(1, 25)) for k in "abc"))
    return out


def test_counts_are_exact_and_context_helps(spark):
    train = speech(4000, 1) + [None, "Été ÉTÉ A a", "w" * 100]
    new = [*speech(60, 2), None, "", " \n", "never seen before été", "xa " * 60_000, "w" * 100]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(new)], "doc_id long, text string, score int")
    table = spark.createDataFrame([(t,) for t in train], "text string").repartition(3)
    got = lm_score.score_documents(docs, table, frequent=120, alone=4, groups=12)
    assert got.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    c = Counter(w for t in train for w in tokens(t))
    total = sum(c.values())
    rows = {r.doc_id: r for r in got.collect()}
    for i, t in enumerate(new):
        want = [math.log10((c[w] + 0.5) / (total + 0.5 * (len(c) + 1))) for w in tokens(t)]
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(want), sum(c[w] > 0 for w in tokens(t)), total)
        assert math.isclose(r.base_score, sum(want), rel_tol=1e-9) and r.score < 0
    gain = [(rows[i].score - rows[i].base_score) / rows[i].n_tokens for i in range(60)]
    assert np.mean(gain) > 0.1


def test_probabilities_of_the_next_token_sum_to_one(spark):
    train = spark.createDataFrame([("a b a c",), ("b a",)], "text string")
    words = ["a", "b", "c", "unseen"]
    docs = spark.createDataFrame([(w,) for w in words] + [("",)], "text string").selectExpr("text", "text word")
    got = {r.word: r for r in lm_score.score_documents(docs, train, frequent=2, alone=1, groups=4).collect()}
    assert len(got) == 5 and all(r.score < 0 for r in got.values())


def test_context_tells_words_of_one_class_apart(spark):
    rng = random.Random(3)
    pairs = [(f"a{i}", f"b{i}") for i in range(40)]
    train = spark.createDataFrame([(" ".join(" ".join(rng.choice(pairs)) for _ in range(50)),) for _ in range(800)], "text string")
    docs = spark.createDataFrame([("right", "a3 b3 a17 b17"), ("wrong", "a3 b17 a17 b3")], "word string, text string")
    got = {r.word: r for r in lm_score.score_documents(docs, train.coalesce(1), alone=0, groups=2).collect()}
    assert math.isclose(got["right"].base_score, got["wrong"].base_score)
    assert got["right"].score > got["wrong"].score + 1


def test_chances_of_all_words_after_the_same_two_sum_to_one():
    rng = np.random.default_rng(4)
    count = np.sort(rng.integers(1, 1000, 1500))[::-1]
    group = np.append([1, 2], rng.choice([3, 4, 4, 4, 4, 4, 4, 4, 4], 1498))
    group[100:110] = 5
    words = lm_score.Vocabulary({b"%d" % i: i for i in range(1500)}, count, group, 6, int(count.sum()) + 50, 1600)
    weights = [rng.normal(size=s).astype(np.float32) for s in ((lm_score.ROWS, 6), (lm_score.BRANCH_ROWS, lm_score.WIDTH))]
    ids = np.stack([np.full(1501, 7), np.full(1501, 900), np.arange(1501)], axis=1).ravel()  # 1500: any other word
    logs = lm_score._log_chances(words, weights, ids, np.arange(2, len(ids), 3))
    assert math.isclose((10**logs).sum(), 1, rel_tol=1e-4)


def test_chances_do_not_depend_on_how_many_tokens_are_taken_at_once():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(40, 6)).astype(np.float32)
    rows, start = rng.integers(0, 40, (3, 1100)), rng.normal(size=(1100, 6)).astype(np.float32)
    for first in (start, start[0]):
        x = np.exp(weights[rows].sum(axis=0) + first)
        assert np.allclose(lm_score._softmax(weights, rows, first), x / x.sum(axis=1, keepdims=True), atol=1e-6)


def test_chances_are_exact_for_very_large_and_very_small_weights():
    rng = np.random.default_rng(6)
    rows, weights = rng.integers(0, 40, (3, 700)), rng.normal(size=(40, 6)).astype(np.float32)
    for more in (0, 200, -200):
        start = np.where(np.arange(700)[:, None] % 9 == 0, np.float32(more), np.float32(0)) + np.zeros(6, np.float32)
        x = np.exp(weights[rows].sum(axis=0))
        assert np.allclose(lm_score._softmax(weights, rows, start), x / x.sum(axis=1, keepdims=True), atol=1e-4)


def test_words_are_spelled_out_only_where_they_are_looked_up():
    words = lm_score.Vocabulary({b"a": 0}, np.array([3]), np.array([1]), 2, 5, 3)
    texts = pd.Series(["a rare a", None])
    (ids, at, owner, rare), = lm_score._encoded(texts, words)
    (same, *_, none), = lm_score._encoded(texts, words, spell=False)
    assert rare == [(0, ["rare", "\n"]), (1, ["\n"])] and none == [] and (same == ids).all()


def test_sums_of_steps():
    rng = np.random.default_rng(5)
    rows, miss = rng.zipf(1.5, (3, 400)) % 50, rng.random((400, 4)).astype(np.float32)
    want = np.zeros((50, 4))
    np.add.at(want, rows.ravel(), np.tile(miss, (3, 1)))
    row, times, got = lm_score._sums(rows, miss)
    assert np.allclose(got, want[row], rtol=1e-4) and (times == np.bincount(rows.ravel())[row]).all() and times.sum() == 1200


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm_score.score_documents(some, none).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert lm_score.score_documents(none, some).count() == 0
