"""Suggestions of next job titles, from the moves that other people made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.jobs import sorted_dated_jobs
from jobtrail.operators.careers import HIST, consecutive_moves
from jobtrail.operators.history import JOBS_CTE_SQL
from jobtrail.workspace import stored


def next_title_suggestions(profiles: DataFrame, count: int = 3) -> DataFrame:
    """Up to ``count`` titles per person that people most often moved to from the person's
    latest title: ``id, latest_title, position, title, moves``.

    Titles the person already held are left out; ties go by title. Someone who held n titles
    needs no more than the first n + ``count`` targets of a title, so each title carries a list
    as long as its holders need, and people are joined to titles, never to single moves. The lists
    are stored first, so that the join can split the people of a very common title.
    """
    titles = F.transform(F.col(HIST), lambda j: j["title"])
    people = (
        profiles.select(
            "id",
            sorted_dated_jobs(F.col(HIST)).alias("jobs"),
            F.array_distinct(F.filter(titles, lambda t: t.isNotNull())).alias("held"),
        )
        .select("id", "held", F.get("jobs", F.size("jobs") - 1)["title"].alias("latest_title"))
        .where(F.col("latest_title").isNotNull())
    )
    needed = people.groupBy("latest_title").agg((F.max(F.size("held")) + count).alias("needed"))
    moves = (
        consecutive_moves(profiles)
        .select(F.col("prev.title").alias("latest_title"), F.col("next.title").alias("title"))
        .where(F.col("latest_title").isNotNull() & F.col("title").isNotNull())
        .groupBy("latest_title", "title")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    rank = Window.partitionBy("latest_title").orderBy(F.desc("moves"), "title")
    targets = (
        moves.withColumn("rank", F.row_number().over(rank))
        .join(needed, "latest_title")
        .where(F.col("rank") <= F.col("needed"))
        .groupBy("latest_title")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "title", "moves"))).alias("targets"))
    )
    fresh = F.filter("targets", lambda t: ~F.array_contains("held", t["title"]))
    return (
        people.join(stored(targets, "next-titles"), "latest_title")
        .select("id", "latest_title", F.posexplode(F.slice(fresh, 1, count)).alias("place", "target"))
        .select("id", "latest_title", (F.col("place") + 1).alias("position"), "target.title", "target.moves")
    )


NEXT_TITLE_SUGGESTIONS_SQL = (
    JOBS_CTE_SQL
    + """, dated AS (
  SELECT id, title, lead(title) OVER w AS next_title, lead(id) OVER w IS NULL AS latest
  FROM djobs WHERE start_date IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY start_date, title NULLS FIRST, location NULLS FIRST,
               salary NULLS FIRST, toDate NULLS FIRST)),
moves AS (
  SELECT title AS latest_title, next_title AS title, count(*) AS moves
  FROM dated WHERE title IS NOT NULL AND next_title IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT d.id, m.latest_title, m.title, m.moves,
    row_number() OVER (PARTITION BY d.id ORDER BY m.moves DESC, m.title) AS position
  FROM dated d JOIN moves m ON d.title = m.latest_title
  WHERE d.latest AND NOT EXISTS (SELECT 1 FROM djobs j WHERE j.id = d.id AND j.title = m.title))
SELECT id, latest_title, position::INTEGER AS position, title, moves FROM ranked WHERE position <= 3
"""
)
