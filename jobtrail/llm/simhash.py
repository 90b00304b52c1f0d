"""Near-duplicate documents by SimHash fingerprints, looked up in BK-trees."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import staged
from jobtrail.operators.graphs import connected_components

BITS = 64


def _word_runs(data: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data`` in runs of about ``size`` bytes, each beginning with the last
    ``overlap`` words of the run before, so a very long text needs little memory."""
    start, tail = 0, []
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] not in b" \t\n\x0b\f\r":
            end += 1
        words = tail + data[start:end].split()
        yield words
        tail = words[max(0, len(words) - overlap) :] if overlap else []
        start = end


def fingerprint_text(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``: bit i is set if it is set in more than
    half of the shingles' hashes (XXH64, seed 42). Without words it is 0."""
    ones, total, last = np.zeros(BITS, np.int64), 0, []
    for words in _word_runs((text or "").encode("utf-8", "replace").lower(), shingle - 1):
        last = words
        parts = zip(*[itertools.islice(words, i, None) for i in range(shingle)])
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts), np.uint64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total and last:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(last), 42)).astype(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def bk_tree(shard: np.ndarray, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """BK-trees over fingerprints, one per value of ``shard``, built level by level.

    A level is ``(nodes, items)``: sorted node numbers and the fingerprint at each. The
    child of node number i of a level along distance d has number ``256 * i + d`` in the
    next one.
    """
    levels, item, node = [], np.arange(len(prints)), shard.astype(np.int64)
    while len(item):
        nodes, first, place = np.unique(node, return_index=True, return_inverse=True)
        levels.append((nodes, item[first]))
        below = np.ones(len(item), bool)
        below[first] = False
        item, place = item[below], place[below]
        node = 256 * place + np.bitwise_count(prints[item] ^ prints[levels[-1][1][place]])
    return levels


def bk_search(
    levels: list, shard: np.ndarray, prints: np.ndarray, radius: int, block: int = 20_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(query, found)`` within ``radius`` bits, every fingerprint searching the tree
    of its shard. Only edges whose distance is within the radius of the query's own
    distance to the parent are followed."""
    steps = np.arange(-radius, radius + 1)
    for at in range(0, len(prints), block):
        query = np.arange(at, min(at + block, len(prints)))
        node = shard[query].astype(np.int64)
        for nodes, items in levels:
            place = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
            there = nodes[place] == node
            query, place = query[there], place[there]
            if not len(query):
                break
            far = np.bitwise_count(prints[query] ^ prints[items[place]]).astype(np.int64)
            near = far <= radius
            yield query[near], items[place[near]]
            edge = far[:, None] + steps
            node, query = (256 * place[:, None] + edge)[edge >= 0], np.repeat(query, (edge >= 0).sum(axis=1))


def _groups(pairs: Iterator[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """For each of ``n`` items the smallest item it is linked to, directly or through others."""
    root = np.arange(n)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def flat() -> None:
        while not np.array_equal(up := root[root], root):
            root[:] = up

    for a, b in pairs:
        flat()
        a, b = root[a], root[b]
        for x, y in {*zip(a[a != b].tolist(), b[a != b].tolist())}:
            x, y = find(x), find(y)
            root[max(x, y)] = min(x, y)
    flat()
    return root


def _shard_links(radius: int):
    def link(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("node", ignore_index=True)
        shard = shards.groupby(["part", "value"], sort=False).ngroup().to_numpy()
        prints = shards["fp"].to_numpy().astype(np.uint64)
        found = bk_search(bk_tree(shard, prints), shard, prints, radius)
        root = _groups(found, len(shards))
        node = shards["node"].to_numpy()
        linked = root != np.arange(len(root))
        return pd.DataFrame({"src": node[linked], "dst": node[root[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:  # sorted by shard: only the last shard of a batch may go on
            rows = rows if held is None else pd.concat([held, rows])
            last = (rows[["part", "value"]] == rows[["part", "value"]].iloc[-1]).all(axis=1) if len(rows) else []
            held = rows[last] if len(rows) else None
            if held is not None and len(held) < len(rows):
                yield link(rows[~last])
        if held is not None:
            yield link(held)

    return run


def near_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links between fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has one row per fingerprint: ``fp`` (long) and ``node`` (its name). Returns
    ``src, dst``, enough links to connect all that belong together, not every pair.

    The 64 bits are cut into ``max_distance + 2`` blocks. Two fingerprints within the
    distance agree on at least two blocks, so each goes to one shard per pair of blocks
    and its value there, and no link is lost. A shard's BK-tree is built in the task
    that holds it. The trees are sent by key rather than broadcast, since fingerprints
    grow with the corpus.
    """
    blocks = max_distance + 2
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in (a | b for a, b in itertools.combinations(masks, 2))]
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed])
    shards = (
        prints.select("fp", "node", F.posexplode(keys).alias("part", "value"))
        .repartition("part", "value")
        .sortWithinPartitions("part", "value")
    )
    return shards.mapInPandas(_shard_links(max_distance), "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits, directly or through
    other documents: ``doc_id, fp, component_id`` (smallest ``doc_id`` of the group).

    Words are runs of non-blank characters with A-Z lower-cased; a text with fewer than
    ``shingle`` words is one shingle, and one without words (null, empty or blank) has
    fingerprint 0 and is linked like any other. Repeated rows give one row each. A row
    without ``doc_id`` is left out, having no name to be grouped under.

    Equal fingerprints are one node, so a large group of copies costs one search; joining
    documents back to their groups is a join of two stored tables that adaptive execution
    can split.
    """
    return _grouped_versions(docs, shingle, max_distance).drop("version")


def _grouped_versions(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """``near_duplicate_groups`` with ``version``, the hash of the text. Rows that share a
    ``doc_id`` but not their text can be in different groups, so nodes are named by fingerprint."""
    prints = staged(
        docs.where(F.col("doc_id").isNotNull()).select(
            "doc_id", F.xxhash64("text").alias("version"), fingerprint(F.col("text"), shingle).alias("fp")
        ),
        "fingerprints",
    )
    nodes = staged(
        prints.groupBy("fp").agg(F.min("doc_id").cast("long").alias("least")).withColumn("node", F.col("fp")),
        "distinct-fingerprints",
    )
    groups = staged(
        nodes.join(connected_components(near_fingerprints(nodes, max_distance), nodes), "node").select("fp", "least", "component"),
        "fingerprint-components",
    )
    least = staged(groups.groupBy("component").agg(F.min("least").alias("component_id")), "least-of-components")
    named = staged(groups.join(least, "component").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(named, "fp").select("doc_id", "version", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without the documents that have a near duplicate of smaller ``doc_id`` in
    their group, so one document of each group stays. Of rows with the same ``doc_id`` and text
    one stays. Rows without ``doc_id`` stay, and so does another text under the ``doc_id`` of
    one that goes."""
    groups = _grouped_versions(docs.select("doc_id", "text"), shingle, max_distance)
    counted = groups.groupBy("doc_id", "version", "component_id").agg(F.count(F.lit(1)).alias("n"))
    later = F.col("doc_id") != F.col("component_id")
    # Few rows, as a rule: what goes, and what is there more than once.
    marked = staged(
        counted.where(later | (F.col("n") > 1)).select(
            F.col("doc_id").alias("marked_id"), F.col("version").alias("marked_version"), later.alias("later")
        ),
        "later-or-repeated",
    )
    same = (docs["doc_id"] == F.col("marked_id")) & (F.xxhash64(docs["text"]) == F.col("marked_version"))
    repeated = docs.join(marked.where(~F.col("later")), same, "left_semi")
    return docs.join(marked, same, "left_anti").unionByName(repeated.dropDuplicates(["doc_id", "text"]))
