import random

import numpy as np

from jobtrail.llm import language_id

WORDS = {"en": "the with thing they shown her", "fr": "été où leçon beau leurs qui", "de": "über schön nicht ich groß wer"}


def texts(n, seed):
    rng = random.Random(seed)
    return [(" ".join(rng.choices(WORDS[lang].split(), k=rng.randint(3, 60))), lang) for lang in WORDS for _ in range(n)]


def test_held_out_accuracy_and_odd_rows(spark):
    rows = texts(60, 1) + [(None, "en"), ("123", "de"), ("the", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), trainers=2)
    assert model.labels == ["de", "en", "fr"] and (model.weights == 0).mean() > 0.5
    new = [(t, i, k) for i, (t, k) in enumerate(texts(20, 2))] + [
        (None, 100, "?"), ("", 101, "?"), ("12 %% !", 102, "?"), ("été où " * 300_000, 103, "fr"), ("é", 104, "fr"),
    ]
    got = language_id.identify(spark.createDataFrame(new, "text string, score long, want string"), model)
    assert got.columns == ["text", "score", "want", "lang_pred"]
    got = got.collect()
    assert [(r.lang_pred, r.score) for r in got if r.want == "?"] == [("und", 0.0)] * 3
    rest = [r for r in got if r.want != "?"]
    assert np.mean([r.lang_pred == r.want for r in rest]) > 0.97
    assert all(0 < r.score <= 1 for r in rest)
    assert language_id.identify(spark.createDataFrame([], "text string"), model).count() == 0


def test_nothing_to_learn_from(spark):
    model = language_id.train(spark.createDataFrame([("12", "en")], "text string, lang string"))
    assert model.labels == []
    row = language_id.identify(spark.createDataFrame([("text",)], "text string"), model).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_long_and_short_texts_have_the_same_features():
    short = language_id.ngram_features("Ab1 é" * 20)
    assert (language_id.ngram_features("Ab1 é" * 100)[:20] == short[:20]).all()
    assert len(language_id.ngram_features("")) == 0 and len(language_id.ngram_features("a")) == 1


def test_blocks_hold_every_ngram_once():
    text = "".join(random.Random(2).choices("abcDEF \u0130\u03a3\U0001F600", k=5000))
    for block in (1, 2, 7, 5000, 6000):
        blocks = np.concatenate(list(language_id.ngram_blocks(text, block=block)))
        assert np.array_equal(np.sort(blocks), np.sort(language_id.ngram_features(text)))
    assert not list(language_id.ngram_blocks(""))


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    rows = [("the same words", "en")] * 300 + [(f"other words {i}", "en") for i in range(20)] + [("des mots", "fr")]
    stored, staged = {}, language_id.staged
    monkeypatch.setattr(language_id, "staged", lambda df, name: stored.setdefault(name, staged(df, name)))
    language_id.train(spark.createDataFrame(rows, "text string, lang string"), rounds=1, trainers=1)
    assert stored["language-sample"].count() == 22
