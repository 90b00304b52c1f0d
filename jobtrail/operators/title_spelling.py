"""Rare job titles that look like misspellings of common ones."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.operators.quality import normalized_title_counts
from jobtrail.workspace import stored


def shortened(text: str, deletions: int, length: int) -> set[str]:
    """What is left of the first ``length`` characters of ``text`` after up to ``deletions`` are deleted.

    Two texts at most ``deletions`` edits apart have one of these in common: of the first
    characters of each, all but that many match characters among the first of the other.
    """
    start = text[:length]
    kept = (combinations(start, len(start) - n) for n in range(min(deletions, len(start)) + 1))
    return {"".join(letters) for some in kept for letters in some}


def misspelled_titles(profiles: DataFrame, max_edits: int = 2, min_ratio: int = 10, length: int = 20) -> DataFrame:
    """Pairs of folded titles at most ``max_edits`` inserted, deleted or replaced characters apart,
    the second with at least ``min_ratio`` times as many jobs: ``title, jobs, suggestion,
    suggestion_jobs, edits``.

    Titles are indexed by their beginnings with up to ``max_edits`` characters deleted, and only
    titles that share an entry are compared, on their whole text. No pair is lost, whatever
    ``length`` is; a longer one makes more entries and fewer comparisons.
    """

    @F.pandas_udf("array<string>")
    def entries(titles: pd.Series) -> pd.Series:
        return titles.map(lambda t: list(shortened(t, max_edits, length)))

    counts = normalized_title_counts(profiles).select(F.col("norm").alias("title"), "jobs")
    index = stored(counts.select("title", "jobs", F.explode(entries("title")).alias("entry")), "title-index")
    common = index.where(F.col("jobs") >= min_ratio).toDF("suggestion", "suggestion_jobs", "entry")
    return (
        index.join(common, "entry")
        .where((F.col("suggestion_jobs") >= min_ratio * F.col("jobs")) & (F.col("title") != F.col("suggestion")))
        .withColumn("edits", F.levenshtein("title", "suggestion", max_edits))
        .where(F.col("edits") >= 0)
        .drop("entry")
        .distinct()
    )
