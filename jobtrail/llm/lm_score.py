"""Score texts with a hashed maximum-entropy language model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import ascii_lower, staged

#: Counted and predicted after the last word of every text; no word contains it.
END = "\n"
#: Weight rows shared by all hashed features, and the parts they are summed in.
ROWS, PARTS = 1 << 13, 32
#: A word is found within its class by choices among up to ``WIDTH`` branches. Their weights have
#: rows of their own, for every feature at every choice.
WIDTH, BRANCH_ROWS = 32, 1 << 16


def _tokens(docs: DataFrame) -> DataFrame:
    """``word``: every word of every text, and an end for each text."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return docs.select(F.explode(F.array_append(words, END)).alias("word"))


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and the class of each. Class 0 holds all
    other words; their counts stay in a table."""

    place: dict[bytes, int]
    count: np.ndarray
    group: np.ndarray
    groups: int
    tokens: int
    distinct: int

    def __post_init__(self):
        self.rest = self.tokens - int(self.count.sum())
        self.rest_size = np.log10(self.rest + 0.5 * (self.distinct - len(self.count) + 1))
        self.size = np.log10(self.tokens + 0.5 * (self.distinct + 1))
        self.choices, self.branches, self.usual = _choices(self.group, self.count)
        self.base = np.append(np.log10(self.count + 0.5) - self.size, 0.0)
        self.group = np.append(self.group, 0)


def _choices(group: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The way to every word within its class, the last choice first: number of the choice (-1 if
    the class is too small to need it) and the branch taken. Then for every choice the log share
    of its branches in the counts. Common words of a class lie together."""
    order = np.argsort(group, kind="stable")
    size = np.bincount(group, minlength=1)
    place = np.empty(len(group), np.int64)
    place[order] = np.arange(len(group)) - (np.cumsum(size) - size)[group[order]]
    keys, branches, unit = [], [], 1
    while unit < size.max():
        keys.append(np.where(size[group] > unit, (group * len(group) + place // (unit * WIDTH)) * 64 + len(keys), -1))
        branches.append(place // unit % WIDTH)
        unit *= WIDTH
    none = np.full((len(keys), 1), -1)  # words of class 0 are told apart by their counts
    found, choice = np.unique(np.array(keys, np.int64).reshape(-1), return_inverse=True)
    choice = (choice - int(found[:1].sum() == -1)).reshape(len(keys), len(group))
    branch = np.array(branches, np.int64).reshape(choice.shape)
    real = choice >= 0
    mass = np.bincount((choice * WIDTH + branch)[real], np.broadcast_to(count, choice.shape)[real], (choice.max(initial=-1) + 1) * WIDTH)
    usual = np.log(np.maximum(mass, 1e-30)).reshape(-1, WIDTH)
    usual -= usual.max(axis=1, keepdims=True, initial=-1e9)
    return np.append(choice, none, axis=1), np.append(branch, none + 1, axis=1), usual.astype(np.float32)


def _word_groups(words: list[bytes], count: np.ndarray, alone: int, groups: int) -> np.ndarray:
    """Classes 1 to ``groups`` - 1: the ``alone`` first words have one each, the others are
    clustered by the letter pairs they are written with, which tells languages and word
    forms apart."""
    group = np.arange(1, len(words) + 1)
    rest = len(words) - alone
    if rest <= groups - alone - 1:
        return group
    pairs = np.zeros((rest, 256), np.float32)
    for row, word in zip(pairs, words[alone:]):
        word = b"^" + word + b"$"
        for a, b in zip(word, word[1:]):
            row[(a * 31 + b * 7) % 256] += 1
    pairs /= np.linalg.norm(pairs, axis=1, keepdims=True)
    wanted = groups - alone - 1
    centres = pairs[np.linspace(0, rest - 1, wanted).astype(int)]
    for _ in range(8):
        near = (pairs @ centres.T).argmax(axis=1)
        for c in range(wanted):
            if (near == c).any():
                centres[c] = np.average(pairs[near == c], axis=0, weights=np.sqrt(count[alone:][near == c]))
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    group[alone:] = alone + 1 + near
    return group


def _contexts(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Features of the tokens at places ``at``: the word before, the two words before, and the one
    that is left when the word before is skipped."""
    one, two = ids[at - 1].astype(np.uint64), ids[at - 2].astype(np.uint64)
    k = np.uint64(1 << 20)
    return np.stack([one * k + np.uint64(1), (one * k + two) * k + np.uint64(2), two * k + np.uint64(3)])


def _rows(features: np.ndarray, rows: int) -> np.ndarray:
    """Weight rows of hashed features. Row 0 is left for what holds in every context."""
    return (1 + ((features * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(rows - 1)).astype(np.int64)


def _softmax(weights: np.ndarray, rows: np.ndarray, start: np.ndarray, some: int = 512) -> np.ndarray:
    """The chance of every branch, for ``some`` tokens at a time: their numbers stay in the processor's cache."""
    out = np.empty((rows.shape[1], weights.shape[1]), weights.dtype)
    more, ones = np.empty((some, weights.shape[1]), weights.dtype), np.ones(weights.shape[1], weights.dtype)

    def summed(at: int) -> np.ndarray:
        x = out[at : at + some]
        weights.take(rows[0, at : at + some], axis=0, out=x, mode="clip")
        for r in rows[1:, at : at + some]:
            x += weights.take(r, axis=0, out=more[: len(x)], mode="clip")
        x += start[at : at + some] if start.ndim == 2 else start
        return x

    with np.errstate(over="ignore"):
        for at in range(0, len(out), some):
            x = summed(at)
            total = np.exp(x, out=x) @ ones
            if not (total.min() > 1e-15 and total.max() < 1e30):  # too small or large to be exact: start from the largest
                x = summed(at)
                x -= x.max(axis=1, keepdims=True)
                total = np.exp(x, out=x) @ ones
            x *= (1 / total)[:, None]
    return out


def _predictions(v: Vocabulary, weights: list[np.ndarray], ids: np.ndarray, where: np.ndarray) -> Iterator[tuple]:
    """The choices that lead to the tokens at places ``where``, first that of the class: which
    weights it uses, whose tokens it is for, their rows, the chance of every branch, the right one."""
    features, words = _contexts(ids, where), ids[where]
    rows = _rows(features, ROWS)
    yield 0, np.arange(len(where)), rows, _softmax(weights[0], rows, weights[0][0]), v.group[words]
    for choices, branches in zip(v.choices, v.branches):
        of = np.flatnonzero(choices[words] >= 0)
        if len(of):
            right = words[of]
            choice = choices[right]
            rows = _rows(features[:, of] ^ (choice.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F), BRANCH_ROWS)
            yield 1, of, rows, _softmax(weights[1], rows, v.usual[choice]), branches[right]


def _log_chances(v: Vocabulary, weights: list[np.ndarray], ids: np.ndarray, where: np.ndarray) -> np.ndarray:
    """log10 probability of the tokens at places ``where``; of class 0, that of the class."""
    logs = np.zeros(len(where))
    for _, of, _, chance, right in _predictions(v, weights, ids, where):
        logs[of] += np.log10(chance[np.arange(len(of)), right] + 1e-30)
    return logs


def _encoded(texts: pd.Series, vocabulary: Vocabulary, spell: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Texts in groups of some 50,000 tokens: word places with two starts before every text,
    which of them are tokens, the text each belongs to, and the words of class 0 (if ``spell``)."""
    other, start = len(vocabulary.place), len(vocabulary.place) + 1
    ids, owner, rare, size = [], [], [], 0

    def done():
        all_ids = np.concatenate(ids)
        return all_ids, np.flatnonzero(all_ids != start), np.repeat([o for o, _ in owner], [n for _, n in owner]), rare

    find = vocabulary.place.get
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").lower().split() + [END.encode()]
        found = np.fromiter(map(find, words, repeat(other)), np.int64, len(words))
        if spell:
            rare.append((i, [words[j].decode() for j in np.flatnonzero(found == other).tolist()]))
        ids += [np.array([start, start]), found]
        owner.append((i, len(words)))
        size += len(words)
        if size > 50_000:
            yield done()
            ids, owner, rare, size = [], [], [], 0
    if ids:
        yield done()


def _sums(rows: np.ndarray, miss: np.ndarray, few: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct numbers in ``rows``, how often each occurs, and the sum of ``miss`` over the
    tokens it occurs for. Adds the n-th token of all rows at once, and what is over ``few``
    tokens row by row; ``np.add.reduceat`` takes several times as long."""
    flat = rows.ravel()
    # Numbers of 16 bits are sorted digit by digit, several times as fast.
    order = np.argsort(flat.astype(np.uint16) if flat.max(initial=0) < 1 << 16 else flat, kind="stable")
    flat, order = flat[order], order % len(miss)
    first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    times = np.diff(np.append(first, len(flat)))
    by = np.argsort(-times, kind="stable")
    first, times = first[by], times[by]
    step = miss.take(order[first], axis=0)
    for n in range(1, few):
        more = np.searchsorted(-times, -n)
        if not more:
            break
        step[:more] += miss.take(order[first[:more] + n], axis=0)
    for i in range(np.searchsorted(-times, -few)):
        step[i] += miss.take(order[first[i] + few : first[i] + times[i]], axis=0).sum(axis=0)
    return flat[first], times, step


def _descend(weights: np.ndarray, power: np.ndarray, row: np.ndarray, step: np.ndarray, rate: np.float32, some: int = 1024) -> None:
    """One gradient step for distinct rows of ``weights``, smaller the more steps a weight has seen (``power``)."""
    for at in range(0, len(row), some):
        r, by = row[at : at + some], step[at : at + some]
        now = power.take(r, axis=0)
        now += by * by
        power[r] = now
        by *= rate
        by /= np.sqrt(now, out=now)
        weights[r] = np.subtract(weights.take(r, axis=0, out=now, mode="clip"), by, out=now)


def _train(docs: DataFrame, vocabulary: Vocabulary, rate: float, batch: int = 16384) -> list[np.ndarray]:
    """Weights of the classes, and of the branches within them, from one pass over all training texts.

    Every task takes gradient steps over its own texts; those of the branches see only the
    right class. Its weights are then averaged with the others', each row weighted by how
    often the task used it.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    shapes = [(ROWS, vocabulary.groups), (BRANCH_ROWS, WIDTH)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = sent.value
        weights = [np.zeros(s, np.float32) for s in shapes]
        power, used = [np.full(s, 1e-2, np.float32) for s in shapes], [np.zeros(s[0]) for s in shapes]
        for texts in batches:
            for ids, tokens, _, _ in _encoded(texts["text"], v, spell=False):
                for at in range(0, len(tokens), batch):
                    for k, of, rows, miss, right in _predictions(v, weights, ids, tokens[at : at + batch]):
                        miss[np.arange(len(of)), right] -= 1
                        row, times, step = _sums(rows, miss)
                        if k == 0:
                            row, times, step = np.append(0, row), np.append(len(of), times), np.concatenate([miss.sum(axis=0)[None], step])
                        _descend(weights[k], power[k], row, step, np.float32(rate))
                        used[k][row] += times
        for k in (0, 1):
            share = (weights[k] * used[k][:, None]).astype(np.float32).reshape(PARTS, -1)
            yield pd.DataFrame({"part": range(k * PARTS, (k + 1) * PARTS), "used": [x.tobytes() for x in used[k].reshape(PARTS, -1)], "sum": [x.tobytes() for x in share]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, list] = {}
        for rows in batches:
            for part, used, share in rows.itertuples(index=False):
                new = [np.frombuffer(used), np.frombuffer(share, np.float32).astype(np.float64)]
                total[part] = [a + b for a, b in zip(total[part], new)] if part in total else new
        yield pd.DataFrame([(p, u.tobytes(), s.tobytes()) for p, (u, s) in total.items()], columns=["part", "used", "sum"])

    layout = "part int, used binary, sum binary"
    shares = docs.select("text").mapInPandas(learn, layout).repartition(PARTS, "part").mapInPandas(add, layout)
    weights = [np.zeros((PARTS, s[0] // PARTS, s[1]), np.float32) for s in shapes]
    for r in shares.collect():  # the size of the model, whatever the corpus
        used = np.frombuffer(r["used"])[:, None]
        weights[r["part"] // PARTS][r["part"] % PARTS] = np.frombuffer(r["sum"]).reshape(len(used), -1) / np.maximum(used, 1)
    return [w.reshape(s) for w, s in zip(weights, shapes)]


def score_documents(
    docs: DataFrame, training: DataFrame, frequent: int = 50_000, alone: int = 16, groups: int = 64, rate: float = 0.15
) -> DataFrame:
    """Score every text of ``docs`` with a model learned from all texts of ``training``.

    Tokens are runs of non-blank characters, A-Z lower-cased, and one end per text. The
    probability of a token is that of its class, given the two tokens before it, times
    that of the token within the class, given the same two. Both follow from softmaxes over
    hashed n-gram and skip features; within a class there is one for each choice among up to
    32 branches. The words of class 0, all that are not among the ``frequent`` commonest,
    have their share in its counts. Returns the columns of ``docs`` but ``text``, and

    - ``n_tokens``, and ``n_known``, those that occur in the training texts
    - ``train_tokens``: tokens in the training texts
    - ``base_score``: log10 probability by smoothed word counts alone
    - ``score``: log10 probability by the model.

    Null text is empty and has one token, its end. Without training texts nothing is known
    and every class is equally likely. Input columns of these names are replaced.

    The ``frequent`` commonest words (of up to 64 bytes) are sent to all tasks. All other words
    are looked up by a join with the table of counts, so every count is exact.
    """
    counts = staged(_tokens(training).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    short = counts.where(F.octet_length("word") <= 64)
    top = short.orderBy(F.desc("n"), "word").limit(frequent).collect()
    words, count = [r["word"].encode() for r in top], np.array([r["n"] for r in top], np.int64)
    group = _word_groups(words, count, min(alone, groups - 2), groups)
    vocabulary = Vocabulary({w: i for i, w in enumerate(words)}, count, group, max(groups, int(group.max(initial=0)) + 1), tokens, distinct)
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, _train(training, vocabulary, rate)))

    def score(texts: pd.Series) -> pd.DataFrame:
        v, weights = sent.value
        out = pd.DataFrame({"n": np.zeros(len(texts), np.int64), "base": 0.0, "model": 0.0, "rare": None})
        n, base, model, rares = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts)), [None] * len(texts)
        for ids, tokens, owner, rare in _encoded(texts, v):
            n += np.bincount(owner, minlength=len(n))
            base += np.bincount(owner, v.base[ids[tokens]], len(n))
            for at in range(0, len(tokens), 8192):
                where, whose = tokens[at : at + 8192], owner[at : at + 8192]
                model += np.bincount(whose, _log_chances(v, weights, ids, where), len(n))
            for i, words in rare:
                rares[i] = words
        out["n"], out["base"], out["model"], out["rare"] = n, base, model, rares
        return out

    scored = staged(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
            F.pandas_udf(score, "n long, base double, model double, rare array<string>")("text").alias("s"),
        ).withColumn("at", F.monotonically_increasing_id()),
        "scored-texts",
    )
    seen = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("at", F.explode("s.rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("at")
        .agg(F.sum(F.log10(seen + 0.5)).alias("logs"), F.count(F.lit(1)).alias("rare"), F.count("n").alias("known"))
    )
    of = lambda c: F.coalesce(c, F.lit(0))
    rest = lambda size: of("logs") - of("rare") * F.lit(float(size))
    done = scored.join(rare, "at", "left")
    out = {
        "n_tokens": F.col("s.n"),
        "n_known": F.col("s.n") - of("rare") + of("known"),
        "train_tokens": F.lit(tokens).cast("long"),
        "base_score": F.col("s.base") + rest(vocabulary.size),
        "score": F.col("s.model") + rest(vocabulary.rest_size),
    }
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != "text" and c.lower() not in out]
    return done.select(*kept, *[c.alias(k) for k, c in out.items()])
