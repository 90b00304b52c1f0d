"""Count the tokens of texts under a unigram vocabulary."""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import replace_columns


def read_scores(path: str) -> dict[bytes, float]:
    """Pieces of a vocabulary file (lines of base64 text and rank) with their scores: log
    probabilities that fall with the rank as Zipf's law says."""
    with open(path, "rb") as lines:
        return {base64.b64decode(p): -math.log(int(rank) + 1) for p, rank in map(bytes.split, lines)}


class PrefixTrie:
    """Distinct parts of texts in a trie. The best segmentation of a prefix is found once,
    when its node is made, for all parts that begin with it."""

    def __init__(self, scores: dict[bytes, float], most: int = 1_500_000):
        # Every end of a piece, with its score if it is a piece itself.
        self.tails = {piece[i:]: None for piece in scores for i in range(1, len(piece))} | scores
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.child: dict[int, int] = {}
        self.best = [(0.0, 0)]  # per node: score, minus the number of pieces
        self.tokens: dict[bytes, int] = {}

    def count(self, part: bytes) -> int:
        """Number of pieces of the best segmentation: highest score, then fewest pieces. A byte
        that no piece covers is a piece of its own."""
        node, path, tails = 0, [(0.0, 0)], self.tails
        for end in range(1, len(part) + 1):
            key = node << 8 | part[end - 1]
            node = self.child.get(key, 0)
            if not node:
                ways, start = [], end - 1
                while start >= 0 and (tail := part[start:end]) in tails:
                    if (score := tails[tail]) is not None:
                        ways.append((path[start][0] + score, path[start][1] - 1))
                    start -= 1
                self.best.append(max(ways, default=(path[-1][0] - 100.0, path[-1][1] - 1)))
                node = self.child[key] = len(self.best) - 1
            path.append(self.best[node])
        self.tokens[part] = -path[-1][1]
        return self.tokens[part]

    def total(self, parts: list[bytes]) -> int:
        if len(self.best) > self.most:
            self.clear()
        known, n = self.tokens, 0
        for p in parts:
            n += known[p] if p in known else self.count(p)
        return n


@lru_cache(maxsize=1)
def _worker_trie(vocabulary_path: str) -> PrefixTrie:
    """The trie of a Python worker, which grows from task to task."""
    return PrefixTrie(read_scores(vocabulary_path))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of vocabulary pieces in the best segmentation of
    ``text`` by the sum of piece scores.

    A text is cut before every space, and no piece reaches across a cut. Null or empty text
    has no tokens. Repeated rows stay, an empty table stays empty, and an input column
    ``n_tokens`` is replaced. The vocabulary file must be readable by every executor.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = _worker_trie(vocabulary_path)
        for texts in batches:
            out = []
            for text in texts:
                first, *parts = (text or "").encode("utf-8", "replace").split(b" ")
                out.append(trie.total([first, *[b" " + p for p in parts]]))
            yield pd.Series(out, dtype="int64")

    counted = F.pandas_udf(count, "long")
    rows = docs.select(F.struct("*").alias("row")).select("row", counted("row.text").alias("n"))
    return replace_columns(rows, "row", {"n_tokens": F.col("n")})
