"""Predict the language of texts from their letters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import replace_columns, staged

UNKNOWN = "und"
#: Hashed character n-grams fall into so many features.
FEATURES = 1 << 15


@cache
def _letters() -> np.ndarray:
    """Every code point's own number if it is a letter, else that of a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def _hashed_ngrams(text: str, longest: int, starts: int) -> np.ndarray:
    chars = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    code, out = np.zeros(len(chars), np.uint32), []
    for n in range(min(longest, len(chars))):
        code = code[: len(chars) - n] * np.uint32(1_000_003) + chars[n:] + np.uint32(1)
        out.append((code[:starts] * np.uint32(0x9E3779B1)) >> np.uint32(17))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def ngram_blocks(text: str, longest: int = 3, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """Hashed feature of every character n-gram of 1 to ``longest`` characters, by the block of the text in
    which it starts. Letters are lower-cased; every other character counts as a space."""
    text = text.lower()
    for at in range(0, len(text), block):
        yield _hashed_ngrams(text[at : at + block + longest - 1], longest, block)


def ngram_features(text: str, longest: int = 3) -> np.ndarray:
    """The features of ``ngram_blocks`` in one array."""
    return _hashed_ngrams(text.lower(), longest, len(text) * 3)


@dataclass
class LanguageModel:
    """``weights`` has a row per feature (inverse document frequency included) and a column
    per label; ``temperature`` softens or sharpens the probabilities."""

    labels: list[str]
    weights: np.ndarray
    temperature: float = 1.0
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def logits(self, text: str, block: int = 1 << 20) -> np.ndarray:
        total, n = np.zeros(len(self.labels)), 0
        for found in ngram_blocks(text, block=block):
            total += np.bincount(found, minlength=FEATURES) @ self.weights
            n += len(found)
        return total / max(n, 1) + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all training texts each feature occurs, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(FEATURES + 1, np.int64), 0
        for rows in batches:
            for text in rows["text"]:
                seen = [np.unique(found) for found in ngram_blocks(text)]
                found[seen[0] if len(seen) == 1 else np.unique(np.concatenate(seen))] += 1
                n += 1
        found[FEATURES] = n
        some = np.flatnonzero(found)
        yield pd.DataFrame({"feature": some, "n": found[some]})

    rows = docs.select("text").mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = np.zeros(FEATURES + 1, np.int64)
    for r in rows.collect():  # at most one row per feature
        found[r["feature"]] = r["n"]
    return found[:FEATURES], int(found[FEATURES])


def _ftrl_weights(z: np.ndarray, n: np.ndarray, rate: float, l1: float, l2: float) -> np.ndarray:
    """The weights that follow the regularised leader: zero unless the evidence exceeds ``l1``."""
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1.0 + np.sqrt(n)) / rate + l2))


def train(
    docs: DataFrame,
    per_label: int = 1000,
    rounds: int = 3,
    trainers: int = 6,
    rate: float = 2.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Fit a sparse multinomial logistic regression on TF-IDF character n-grams.

    ``docs`` has ``text, lang``; rows without either, or without a letter, teach nothing.
    Inverse document frequencies come from all of them. Weights are fitted on about
    ``per_label`` different texts of each label (all if there are fewer), chosen by a hash of
    the text, and copies of a text count once: in each of ``rounds``, ``trainers`` tasks run follow-the-regularised-leader
    updates with elastic-net penalties (``l1``, ``l2``) over their share, and their
    accumulators are averaged. A fifth of the chosen texts is kept out of that and sets the temperature that
    makes the probabilities honest. Labels are assumed to be few, as languages are.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = docs.select("lang", F.xxhash64("text").alias("version")).distinct()
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    labels = sorted(sizes)
    if not labels:
        return LanguageModel([], np.zeros((FEATURES, 0)))
    found, n_docs = _document_frequencies(docs)
    idf = np.log((1 + n_docs) / (1 + found)) + 0.1
    share = F.create_map(*[F.lit(x) for k in labels for x in (k, min(1.0, per_label / sizes[k]))])
    draw = F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(1_000_000)) / 1_000_000
    sample = staged(
        docs.where(draw < share[F.col("lang")]).select(
            "text", "lang", (F.pmod(F.xxhash64(F.lit(4), "text"), F.lit(5)) == 0).alias("tunes")
        ).distinct(),
        "language-sample",
    )
    size, place = len(labels), {k: i for i, k in enumerate(labels)}
    z, n = np.zeros((FEATURES + 1, size)), np.zeros((FEATURES + 1, size))

    def learn(z: np.ndarray, n: np.ndarray):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own_z, own_n = z.copy(), n.copy()
            for rows in batches:
                for text, lang in zip(rows["text"], rows["lang"]):
                    at, times = np.unique(ngram_features(text), return_counts=True)
                    x = np.append(times / times.sum() * idf[at] * 10, 1.0)[:, None]
                    at = np.append(at, FEATURES)  # the last feature is the bias
                    w = _ftrl_weights(own_z[at], own_n[at], rate, l1, l2)
                    miss = _softmax((x * w).sum(axis=0))
                    miss[place[lang]] -= 1
                    g = x * miss
                    own_z[at] += g - (np.sqrt(own_n[at] + g * g) - np.sqrt(own_n[at])) / rate * w
                    own_n[at] += g * g
            yield pd.DataFrame({"z": [own_z.tobytes()], "n": [own_n.tobytes()]})

        return run

    lessons = staged(sample.where(~F.col("tunes")).repartition(trainers, F.xxhash64("text")), "language-lessons")
    for _ in range(rounds):
        told = lessons.coalesce(trainers).mapInPandas(learn(z, n), "z binary, n binary").collect()
        z, n = (np.mean([np.frombuffer(r[k]).reshape(z.shape) for r in told], axis=0) for k in ("z", "n"))
    w = _ftrl_weights(z, n, rate, l1, l2)
    model = LanguageModel(labels, w[:-1] * idf[:, None] * 10, 1.0, w[-1])

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"logits": [model.logits(t) for t in rows["text"]], "lang": rows["lang"].to_numpy()})

    told = sample.where("tunes").mapInPandas(judge, "logits array<double>, lang string").collect()
    if told:
        logits = np.array([r["logits"] for r in told])
        right = np.array([place[r["lang"]] for r in told])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest label for the whole ``text``, and ``score``, its
    probability. Text that is null or has no letter, or a model without labels, gives
    ``und`` and 0. Only the text is looked at; input columns of these names are replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        model, out = sent.value, []
        for text in texts:
            if not text or not model.labels:
                out.append((UNKNOWN, 0.0))
                continue
            p = _softmax(model.logits(text) / model.temperature)
            out.append((model.labels[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    readable = F.when(F.col("row.text").rlike(r"\p{L}"), F.col("row.text"))
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.pandas_udf(predict, "lang_pred string, score double")(readable).alias("out"))
    return replace_columns(rows, "row", {c: F.col(f"out.{c}") for c in ("lang_pred", "score")})
