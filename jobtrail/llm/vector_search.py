"""Exact nearest vectors by inner product, skipping blocks that cannot win."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or a
    component is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), max([width, *map(len, vectors)])))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


class _Best:
    """The ``k`` best ``(score, id)`` of every query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        q, i, s = np.append(self.query, query), np.append(self.id, ids), np.append(self.score, score)
        order = np.lexsort((i, -s, q))
        q, i, s = q[order], i[order], s[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        kept = place < self.k
        self.query, self.id, self.score = q[kept], i[kept], s[kept]
        last = place == self.k - 1
        self.least[q[last]] = s[last]


def _search(own: np.ndarray, queries: np.ndarray, k: int, block: int):
    """Search one part of the vectors for all ``queries``. Rows are cut into blocks of
    neighbours; the largest and smallest value of each component bound what a block can
    score. Every query takes its blocks from the highest bound down and stops where the
    bound is below its k-th score."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(len(queries), k)
        for rows in batches:
            if not len(rows):
                continue
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"], queries.shape[1])[:, : queries.shape[1]]
            starts = np.arange(0, len(ids), block)
            bound = up @ np.maximum.reduceat(vectors, starts).T + down @ np.minimum.reduceat(vectors, starts).T
            order = np.argsort(-bound, axis=1, kind="stable")
            for turn in range(len(starts)):
                place = order[:, turn]
                open_ = bound[np.arange(len(place)), place] >= best.least
                if not open_.any():
                    break
                for b in np.unique(place[open_]):
                    q = np.flatnonzero(open_ & (place == b))
                    found, named = vectors[starts[b] : starts[b] + block], ids[starts[b] : starts[b] + block]
                    score = queries[q] @ found.T
                    score[own[q][:, None] == named] = -np.inf
                    top = np.partition(score, -min(k, len(named)), axis=1)[:, -min(k, len(named))]
                    at, j = np.nonzero((score >= np.maximum(top, best.least[q])[:, None]) & np.isfinite(score))
                    best.add(q[at], named[j], score[at, j])
        yield pd.DataFrame({"query_id": own[best.query], "vec_id": best.id, "score": best.score.astype(np.int64)})

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 256, query_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers as doubles, with products below
    2^53, so scores are exact). A query's own ``vec_id`` is no candidate; ties go to the smaller ``vec_id``;
    fewer candidates give fewer rows. Rows without id or vector take no part, a shorter vector
    counts as filled up with zeros, and a repeated query is asked once. Repeated candidates count each.

    Queries go to the executors in parts of about ``query_rows``; each part passes over the
    stored vectors once and brings back ``k`` rows per query and task.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    queries = queries.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
    parts = -(-queries.count() // query_rows) or 1
    found = []
    for i in range(parts):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == i).toPandas()
        search = _search(asked["vec_id"].to_numpy(np.int64), _matrix(asked["vector"]), k, block)
        found.append(vectors.mapInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
