"""Erasing what is still stored about people whose profile was deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.operators.changes import ORDER_KEY
from jobtrail.operators.joins import TASK_ROWS, join_spread
from jobtrail.sources.lines import classify_lines


def last_changes(changes: DataFrame) -> DataFrame:
    """Changed people: ``id, gone`` (their last change is a delete), ``changes`` (rows of the feed)."""
    last = F.max_by("op", F.struct(*ORDER_KEY)) == "delete"
    return changes.groupBy("id").agg(last.alias("gone"), F.count(F.lit(1)).alias("changes"))


def erase_deleted_people(profiles: DataFrame, changes: DataFrame, lines: DataFrame, out_dir: str) -> None:
    """Write the three tables without the rows of deleted people to ``out_dir``, and a log.

    The tables keep their names and columns (``profiles.parquet``, ``profile_changes.parquet``,
    ``profile_lines.parquet``). The deletes themselves stay in the feed, so that merging it still
    gives the same snapshot, and a run on the written tables removes nothing more. Delivered lines
    that name no person stay. ``erasure_log.parquet`` has a row per deleted person: ``id,
    profile_rows, change_rows, line_rows``, the rows removed from each table.
    """
    people = last_changes(changes)
    gone = people.where("gone").select("id")
    # People with very many changes are looked up too if they stay, so that their rows are spread over tasks.
    known = people.where(F.col("gone") | (F.col("changes") > TASK_ROWS)).withColumnRenamed("changes", "_changes")
    owned = classify_lines(lines.withColumn("line", F.struct("*"))).select("id", "line")
    tables = {
        "profiles": (profiles, profiles.columns, "profile_rows"),
        "profile_changes": (changes, changes.columns, "change_rows"),
        "profile_lines": (owned, ["line.*"], "line_rows"),
    }
    removed = []
    for name, (table, columns, _) in tables.items():
        erasable = F.col("op") != "delete" if name == "profile_changes" else F.lit(True)
        by = "change_id" if name == "profile_changes" else "id"
        marked = join_spread(table, known, "id", by=by, count="_changes", how="left")
        kept = marked.where(~F.coalesce("gone", F.lit(False)) | ~erasable).select(columns)
        kept.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
        removed.append(table.where(erasable).select("id", F.lit(name).alias("table")))
    counts = [F.count_if(F.col("table") == name).alias(count) for name, (_, _, count) in tables.items()]
    everyone = gone.withColumn("table", F.lit("none"))
    rows = reduce(DataFrame.unionByName, removed).join(gone, "id", "left_semi").unionByName(everyone)
    rows.groupBy("id").agg(*counts).write.mode("overwrite").parquet(f"{out_dir}/erasure_log.parquet")
