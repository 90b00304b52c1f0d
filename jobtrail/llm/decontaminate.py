"""Find passages of benchmark items inside documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.llm.common import ascii_lower, staged

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def words(text: Column) -> Column:
    """Words of a text: runs of digits, a-z (A-Z lower-cased) and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``window`` (words) and ``items`` (sorted ids holding it): every run of ``length``
    consecutive words of an item, or all its words if it has fewer. Items without
    words or without ``item_id`` have none."""
    item = benchmark.where(F.col("item_id").isNotNull()).select("item_id", words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return (
        item.where(F.size("w") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )


def _shingles(df: DataFrame, array: str, n: int) -> DataFrame:
    """``df`` with one row per run of ``n`` words of column ``array``: its position ``pos`` (from
    0) and hash ``h``."""
    parts = [F.col(array), *[F.slice(array, i + 1, F.size(array)) for i in range(1, n)]]
    runs = df.select("*", F.posexplode(F.arrays_zip(*[p.alias(f"w{i}") for i, p in enumerate(parts)])).alias("pos", "run"))
    return (
        runs.where(F.col("pos") <= F.size(array) - n)
        .withColumn("h", F.xxhash64(*[F.col("run").getField(i) for i in (f"w{j}" for j in range(n))]))
        .drop("run")
    )


def _rarest_shingles(docs: DataFrame, windows: DataFrame, n: int, most: int) -> DataFrame:
    """Each window with its rarest shingle in the corpus: ``h`` and ``at``, where the window has
    it. Windows with a shingle that no document has are left out."""
    runs = staged(_shingles(windows, "window", n), "window-shingles")
    text = docs.select(words(F.col("text")).alias("w"))
    found = staged(
        _matched(_shingles(text, "w", n), runs.select("h").distinct(), most, ["h"])
        .groupBy("h")
        .agg(F.count(F.lit(1)).alias("found")),
        "shingle-counts",
    )
    by_rarity = Window.partitionBy("window").orderBy("found", "h", "pos")
    return (
        runs.join(found, "h", "left")
        .fillna(0, ["found"])
        .withColumn("nth", F.row_number().over(by_rarity))
        .where((F.col("nth") == 1) & (F.col("found") > 0))
        .select("window", "items", "h", F.col("pos").alias("at"))
    )


def _matched(shingles: DataFrame, keys: DataFrame, most: int, columns: list[str]) -> DataFrame:
    """Corpus shingles joined to benchmark rows by hash. The benchmark rows are counted and
    broadcast in parts of about ``most`` rows: one part as a rule, more for a larger
    benchmark, so the corpus is never shuffled and no broadcast outgrows memory."""
    keys = staged(keys, "benchmark-shingles")
    parts = -(-keys.count() // most) or 1
    share = F.pmod(F.col("h"), F.lit(parts))
    found = [shingles.join(F.broadcast(keys.where(share == i)), "h").select(*columns) for i in range(parts)]
    return reduce(DataFrame.unionAll, found)


def contamination(
    docs: DataFrame, benchmark: DataFrame, length: int = 13, min_share: float = 0.05, most: int = 200_000
) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. A document word is hit
    if it lies inside an occurrence of ``length`` consecutive words of an item (of the
    whole item if it is shorter). Returns ``doc_id, n_words, n_hit, items`` (ids found,
    sorted as text) and ``contaminated``: at least ``min_share`` of the words are hit.

    Null text has no words. Repeated rows each get the same figures. An empty benchmark
    hits nothing.

    A window can only occur where its rarest run of three words does, so each window is
    joined by that run alone. The run's place in the window then gives the only place
    where the window can start; it must fit into the document, and its words are
    compared one by one. Documents stay where they are: only confirmed places are
    shuffled.
    """
    return _contaminated_versions(docs, benchmark, length, min_share, most).drop("version")


def _contaminated_versions(docs: DataFrame, benchmark: DataFrame, length: int, min_share: float, most: int = 200_000) -> DataFrame:
    """``contamination`` with ``version``, the hash of the text, which tells rows of one ``doc_id`` apart."""
    windows = staged(benchmark_windows(benchmark, length), "benchmark-windows")
    sizes = windows.select(F.least(F.size("window"), F.lit(SHINGLE)).alias("n")).distinct()
    spans = []
    for n in sorted(r["n"] for r in sizes.collect()):
        some = windows.where(F.least(F.size("window"), F.lit(SHINGLE)) == n)
        text = docs.select("doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("w"))
        start, size = F.col("pos") - F.col("at"), F.size("window")
        spans.append(
            _matched(
                _shingles(text, "w", n),
                _rarest_shingles(docs, some, n, most),
                most,
                ["doc_id", "version", "w", "window", "items", "pos", "at"],
            )
            .where((start >= 0) & (start + size <= F.size("w")))
            .where(F.slice("w", start + 1, size) == F.col("window"))
            .select("doc_id", "version", F.struct(start.alias("a"), (start + size).alias("b")).alias("span"), "items")
        )
    counts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    if not spans:
        hits = counts.select("doc_id", "version", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    else:
        hits = _covered(reduce(DataFrame.unionAll, spans))
    hits = hits.withColumnsRenamed({"doc_id": "hit_id", "version": "hit_version"})
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counts.join(hits, same, "left").select(
        "doc_id",
        "version",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (F.try_divide(n_hit, F.col("n_words")) >= min_share)).alias("contaminated"),
    )


def _covered(spans: DataFrame) -> DataFrame:
    """Words inside any span and the distinct items, per document. Equal spans are merged
    before documents are gathered, so a document holds each of its places once."""
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    total = F.aggregate(
        F.sort_array(F.collect_set("span")),
        none,
        lambda sofar, s: F.struct(
            (sofar["n"] + F.greatest(s["b"] - F.greatest(s["a"], sofar["end"]), F.lit(0))).alias("n"),
            F.greatest(s["b"], sofar["end"]).alias("end"),
        ),
        lambda sofar: sofar["n"],
    )
    return spans.groupBy("doc_id", "version").agg(
        total.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13, min_share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated documents. Rows without ``doc_id`` stay, and so does a
    clean text under the ``doc_id`` of a contaminated one."""
    found = _contaminated_versions(docs.select("doc_id", "text"), benchmark, length, min_share)
    hit = found.where("contaminated").select(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version")).distinct()
    same = (docs["doc_id"] == hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_version"])
    return docs.join(hit, same, "left_anti")
