"""Group spelling variants of the words of a corpus."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import ascii_lower, staged

#: Runs of letters of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Odd, so that the place of a letter within a hashed word can be undone modulo 2^64.
PLACE = 0x9E3779B97F4A7C15
#: Longer words have neighbourhoods too large to write down.
LONGEST = 101


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of letters in ``text``, A-Z in lower case: ``doc_id, word``, one row each time."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def reduced(word: str, symbols: int) -> np.ndarray:
    """The letters of ``word``, each hashed to one of a few symbols, numbered from 1."""
    codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
    return (codes * np.uint64(PLACE) >> np.uint64(33)) % np.uint64(symbols) + np.uint64(1)


def neighbourhood(letters: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of a reduced word, which comes first, and of all that one edit makes of it.

    The hash is the sum of each symbol times a power of ``PLACE``, so that each edit takes one
    step from the sums before and after it, however long the word.
    """
    size = len(letters)
    powers = np.cumprod(np.array([1] + [PLACE] * size, np.uint64))
    terms = letters * powers[:size]
    before = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
    whole, forward, back = before[-1], np.uint64(PLACE), np.uint64(pow(PLACE, -1, 2**64))
    behind = whole - before
    every = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    deleted = before[:size] + behind[1:] * back
    replaced = whole - terms + every * powers[:size]
    inserted = before + behind * forward + every * powers
    return np.unique(np.concatenate([[whole], deleted, replaced.ravel(), inserted.ravel()]))


def near_words(words: DataFrame, symbols: int | None = None) -> DataFrame:
    """Pairs of ``words`` (``word, n``, no word twice) that one inserted, deleted or replaced
    character turns into each other, both ways round: ``word, n, near, near_n``.

    Letters are hashed to a few ``symbols``. Words one edit apart stay at most one edit apart, so
    each word meets those whose reduced form is in the neighbourhood of its own; the pairs
    that come of it are then compared letter by letter. More symbols make longer
    neighbourhoods and fewer false pairs: by default their number grows slowly with the words.
    Words of over ``LONGEST`` letters, which are hardly words, are found by what one edit leaves
    intact: their beginning or their end.
    """
    if symbols is None:
        symbols = max(2, math.ceil(words.count() ** 0.1))

    @F.pandas_udf("long")
    def key(batch: pd.Series) -> pd.Series:
        return pd.Series([_own_hash(reduced(w, symbols)) for w in batch], dtype="int64")

    @F.pandas_udf("array<long>")
    def keys_around(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([neighbourhood(reduced(w, symbols), symbols).view(np.int64) for w in batch], dtype=object)

    length = F.char_length("word")
    long = _near_long_words(words.where(length >= LONGEST))
    words = words.where(length <= LONGEST)
    around = words.select("word", "n", F.explode(keys_around("word")).alias("key"))
    vocabulary = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), key("word").alias("key"))
    near = around.join(vocabulary, "key").where(F.levenshtein("word", "near", 1) == 1)
    return near.drop("key").unionByName(long)


def one_edit_apart(one: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``one`` the ``other``."""
    at = len(os.path.commonprefix([one, other]))
    rests = (one[at + 1 :], other[at + 1 :]), (one[at:], other[at + 1 :]), (one[at + 1 :], other[at:])
    return one != other and any(a == b for a, b in rests)


def _near_long_words(words: DataFrame) -> DataFrame:
    """``near_words`` for pairs of which one has over ``LONGEST`` letters and the other at least as many."""

    @F.pandas_udf("boolean")
    def near_enough(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([one_edit_apart(a, b) for a, b in zip(one, other)], dtype=bool)

    kept, size = LONGEST // 2, F.char_length("word")
    start, end = F.substring("word", 1, kept), F.substring("word", -kept, kept)
    ends = F.explode(F.array(F.concat(F.lit("<"), start), F.concat(F.lit(">"), end))).alias("end")
    known = words.select("word", "n", size.alias("size"), ends)
    others = known.toDF("near", "near_n", "near_size", "end")
    known = known.withColumn("near_size", F.explode(F.sequence(F.col("size") - 1, F.col("size") + 1)))
    pairs = known.join(others, ["end", "near_size"]).where(F.greatest("size", "near_size") > LONGEST)
    pairs = pairs.where(F.col("word") != F.col("near")).where(near_enough("word", "near"))
    return pairs.select("word", "n", "near", "near_n").distinct()


def _own_hash(letters: np.ndarray) -> int:
    powers = np.cumprod(np.array([1] + [PLACE] * len(letters), np.uint64))
    return int((letters * powers[:-1]).sum(dtype=np.uint64).view(np.int64))


def variant_groups(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of a corpus with the spelling that each is a likely variant of.

    ``words`` has a row with ``word`` for each time a word occurs. Of its distinct values, those
    of at least ``min_length`` characters and ``min_count`` rows are returned: ``word``, ``n``
    (rows), ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent of
    those, ties to the first by code point, if it has at least ``ratio`` times as many rows;
    else null) and ``root`` (where the forms lead in the end; the word itself without one).

    Nulls and empty words are left out; an empty table gives an empty table. ``ratio`` must be
    over 1, so that forms can't lead back.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    counted = words.where(F.char_length("word") >= max(min_length, 1)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = staged(counted.where(F.col("n") >= min_count), "words")
    likeliest = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near")))
    around = staged(
        near_words(counted)
        .groupBy("word", "n")
        .agg(F.count(F.lit(1)).alias("n_near"), likeliest.alias("best"))
        .select("word", "n_near", F.when(-F.col("best.minus_n") >= ratio * F.col("n"), F.col("best")).alias("best")),
        "near-words",
    )
    forms = around.where(F.col("best").isNotNull())
    roots = _roots(forms.select("word", F.col("best.near").alias("root")), counted, ratio)
    return (
        counted.join(around, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            F.col("best.near").alias("form"),
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            (-F.col("best.minus_n")).alias("form_n"),
        )
    )


def _roots(links: DataFrame, counted: DataFrame, ratio: int) -> DataFrame:
    """Follow ``links`` (``word, root``) to their ends. Counts grow by ``ratio`` with each step, which
    bounds the length of a chain; every round doubles the steps taken."""
    steps = math.log(counted.agg(F.max("n")).first()[0] or 1, ratio) + 1
    for _ in range(math.ceil(math.log2(steps))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        links = staged(links, "roots")
    return links
