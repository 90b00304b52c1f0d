"""Drop lines that repeat across documents, keeping one copy of each."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.common import ascii_lower, replace_columns, staged

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What makes two lines the same: outer ASCII white space and A-Z case ignored."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc_id, version, pos, h1, h2``: one row per line long enough to be compared.
    A 128-bit hash stands for the line, so no text is shuffled."""
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("pos", "line"),
    )
    keyed = lines.select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
    return keyed.where(F.char_length("key") >= min_length).select(
        "doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )


def _without_lines(text: pd.Series, drop: pd.Series) -> pd.DataFrame:
    rows = []
    for t, d in zip(text, drop):
        lines = (t or "").split("\n")
        if d is not None and len(d):
            gone = set(d.tolist())
            kept = "\n".join([x for i, x in enumerate(lines) if i not in gone])
            rows.append((kept, len(lines), len(gone)))
        else:
            rows.append((t or "", len(lines), 0))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, min_docs: int = 2) -> DataFrame:
    """Remove every line held by ``min_docs`` or more documents, except in the document
    with the smallest ``doc_id`` that holds it.

    ``docs`` has ``doc_id, text`` and any other columns. Lines end at ``\\n`` and are the
    same when they differ only in outer ASCII white space and A-Z case; lines shorter
    than ``min_length`` characters after that are left alone. Returns the input columns
    with the shortened ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Null or empty text is one empty line and comes back as empty text. Rows sharing a
    ``doc_id`` count as one document. A row without ``doc_id`` keeps all its lines and
    counts for nobody. An input column called ``n_lines`` or ``n_dropped`` is replaced.

    Holders are counted per (line, document) first and then combined per line, so a line
    in a third of all documents is summed map-side. Repeated lines go to a table of
    their own; joining lines with it is a join of two plain inputs, which adaptive
    execution splits when one line is very frequent.
    """
    lines = _lines(docs, min_length)
    holders = lines.groupBy("h1", "h2", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = staged(
        holders.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_docs)
        .select("h1", "h2", "keeper"),
        "repeated-lines",
    )
    drops = (
        lines.join(repeated, ["h1", "h2"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("drop_id"), F.col("version").alias("drop_version"))
        .agg(F.array_distinct(F.collect_list("pos")).alias("drop"))
    )
    without = F.pandas_udf(_without_lines, "text string, n_lines long, n_dropped long")
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")
    )
    done = rows.join(
        drops, (F.col("id") == F.col("drop_id")) & (F.col("version") == F.col("drop_version")), "left"
    ).select("row", without(F.col("row.text"), F.col("drop")).alias("out"))
    return replace_columns(done, "row", {c: F.col(f"out.{c}") for c in ("text", "n_lines", "n_dropped")})
