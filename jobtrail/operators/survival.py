"""How long jobs are held, with jobs that are still open counted for as long as they are known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import strict_date
from jobtrail.operators.history import JOBS_CTE_SQL, flatten_job_history

AS_OF = dt.date(2019, 12, 31)


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def job_survival_by_title(profiles: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The share of each title's jobs still held after each month (Kaplan-Meier estimate):
    ``title, month, at_risk, ended, survival``, from month 0 to the longest time of the title.

    Jobs that began by ``as_of`` and have no end, or one that is a date not before their start,
    are used. One that ended by ``as_of`` counts as ended after that many calendar months; any
    other is known to have lasted until ``as_of`` and then leaves the jobs at risk. Titles are
    exact text, null a value; repeated jobs count each time.

    Jobs are counted per title and month before anything is ordered, so the windows
    see at most one row per month of a title, however common the title.
    """
    start, end, today = strict_date("fromDate"), strict_date("toDate"), F.lit(as_of)
    jobs = flatten_job_history(profiles).select("title", start.alias("start"), end.alias("end"), "toDate")
    jobs = jobs.where((F.col("start") <= today) & (F.col("toDate").isNull() | (F.col("end") >= F.col("start"))))
    over = F.coalesce(F.col("end") <= today, F.lit(False))
    months = _months(F.when(over, F.col("end")).otherwise(today)) - _months(F.col("start"))
    counts = jobs.groupBy("title", months.alias("last")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if(over).alias("ended")
    )

    by_month = Window.partitionBy("title").orderBy("last")
    still = F.sum("leaving").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = 1 - F.col("ended") / F.col("at_risk")
    counts = (
        counts.withColumns({"at_risk": still, "first": F.coalesce(F.lag("last").over(by_month) + 1, F.lit(0))})
        .withColumn("after", F.product(kept).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("before", F.coalesce(F.lag("after").over(by_month), F.lit(1.0)))
    )
    # Nothing happens in the months between two rows: they share the jobs at risk of the later one.
    now = F.col("month") == F.col("last")
    return counts.select("*", F.explode(F.sequence("first", "last")).alias("month")).select(
        "title",
        "month",
        "at_risk",
        F.when(now, F.col("ended")).otherwise(F.lit(0)).cast("long").alias("ended"),
        F.when(now, F.col("after")).otherwise(F.col("before")).alias("survival"),
    )


JOB_SURVIVAL_BY_TITLE_SQL = (
    JOBS_CTE_SQL
    + """, spells AS (
  SELECT title, end_date IS NOT NULL AND end_date <= DATE '2019-12-31' AS over,
    date_diff('month', start_date, least(coalesce(end_date, DATE '2019-12-31'), DATE '2019-12-31')) AS time
  FROM djobs WHERE start_date <= DATE '2019-12-31' AND (toDate IS NULL OR end_date >= start_date)),
months AS (
  SELECT title, unnest(generate_series(0, max(time))) AS month FROM spells GROUP BY title),
risk AS (
  SELECT m.title, m.month, count(*) AS at_risk, count(*) FILTER (s.over AND s.time = m.month) AS ended
  FROM months m JOIN spells s ON s.title IS NOT DISTINCT FROM m.title AND s.time >= m.month GROUP BY 1, 2)
SELECT title, month::INTEGER AS month, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY title ORDER BY month) AS survival FROM risk
"""
)
