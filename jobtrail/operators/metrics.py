"""Headline metrics: counts, mean pay, most popular title, current employment.

Per-person values are computed inside each profile row (a person's jobs are nested in
one row), so they need no shuffle; grouped values use partial aggregation before the
exchange, which keeps a dominant title or town from piling rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import strict_date
from jobtrail.operators.history import JOBS_CTE_SQL, flatten_job_history


def record_count(profiles: DataFrame) -> DataFrame:
    """Number of profile records, people without jobs included: ``record_count``."""
    return profiles.agg(F.count(F.lit(1)).alias("record_count"))


def avg_salary_overall(profiles: DataFrame) -> DataFrame:
    """Mean salary over all jobs, past and current, each job weighing the same (not a
    mean of per-person means). One row ``avg_salary``; null when no job has a salary."""
    jobs = flatten_job_history(profiles)
    return jobs.agg(
        (F.sum("salary").cast("double") / F.count("salary")).alias("avg_salary")
    )


AVG_SALARY_OVERALL_SQL = (
    JOBS_CTE_SQL + "SELECT sum(salary)::DOUBLE / count(salary) AS avg_salary FROM jobs"
)


def salaries_of(history) -> F.Column:
    """The non-null salaries of a job list."""
    return F.filter(F.transform(history, lambda j: j["salary"]), lambda s: s.isNotNull())


def avg_salary_per_profile(profiles: DataFrame, n: int | None = 10) -> DataFrame:
    """Mean salary per person with at least one job (null if none has a salary),
    ordered by ``lastName`` descending then ``id``; the first ``n`` rows (all if None).

    The mean is computed within each row; only the final top-n needs an exchange, and
    Spark plans it as a per-partition top-n followed by a merge of ``n``-row lists.
    """
    hist = F.col("profile.jobHistory")
    sal = salaries_of(hist)
    total = F.aggregate(sal, F.lit(0).cast("long"), lambda acc, s: acc + s)
    out = profiles.where(F.size(hist) > 0).select(
        "id",
        F.col("profile.lastName").alias("lastName"),
        F.when(F.size(sal) > 0, total.cast("double") / F.size(sal)).alias("avg_salary"),
    )
    out = out.orderBy(F.col("lastName").desc_nulls_last(), F.col("id").asc_nulls_first())
    return out.limit(n) if n is not None else out


AVG_SALARY_PER_PROFILE_SQL = (
    JOBS_CTE_SQL
    + """SELECT id, lastName, sum(salary)::DOUBLE / count(salary) AS avg_salary
FROM jobs GROUP BY id, lastName
ORDER BY lastName DESC NULLS LAST, id ASC NULLS FIRST LIMIT 10"""
)


def _title_starts(profiles: DataFrame) -> DataFrame:
    """Titles of jobs with a start date, with the start year."""
    jobs = flatten_job_history(profiles)
    return jobs.select(
        F.year(strict_date("fromDate")).alias("year"), "title"
    ).where(F.col("year").isNotNull())


def most_popular_title_of_year(profiles: DataFrame, year: int = 2019) -> DataFrame:
    """The title most often started in ``year`` and its number of starts
    (``title, job_title_count``); ties go to the smallest title by code point. A
    missing title counts 0, so it wins only where no job has a title. No row when no job
    started that year."""
    counts = (
        _title_starts(profiles)
        .where(F.col("year") == F.lit(year))
        .groupBy("title")
        .agg(F.count("title").alias("job_title_count"))
    )
    return counts.orderBy(F.desc("job_title_count"), F.asc("title")).limit(1)


MOST_POPULAR_TITLE_OF_YEAR_SQL = (
    JOBS_CTE_SQL
    + """SELECT title, count(title) AS job_title_count FROM djobs
WHERE year(start_date) = 2019
GROUP BY title ORDER BY job_title_count DESC, title ASC LIMIT 1"""
)


def most_popular_title_every_year(profiles: DataFrame) -> DataFrame:
    """For every start year, the title started most often (ties to the smallest title)
    and its count: ``year, title, job_title_count``.

    Counting is a partial-then-final aggregation on (year, title); the per-year pick
    runs on those counts, a table no larger than years x titles.
    """
    counts = (
        _title_starts(profiles)
        .where(F.col("title").isNotNull())
        .groupBy("year", "title")
        .agg(F.count(F.lit(1)).alias("job_title_count"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("job_title_count"), F.asc("title"))
    return (
        counts.withColumn("_pos", F.row_number().over(w))
        .where("_pos = 1")
        .select(F.col("year").cast("int").alias("year"), "title", "job_title_count")
    )


MOST_POPULAR_TITLE_EVERY_YEAR_SQL = (
    JOBS_CTE_SQL
    + """, c AS (SELECT year(start_date)::INTEGER AS year, title, count(*) AS job_title_count
  FROM djobs WHERE start_date IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2)
SELECT year, title, job_title_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY job_title_count DESC, title ASC) AS pos
  FROM c) WHERE pos = 1"""
)


def currently_employed_count(profiles: DataFrame) -> DataFrame:
    """People with at least one job whose ``toDate`` is null (the start does not
    matter here; an empty end is not null). Each person counts once: ``employed_count``."""
    employed = F.exists(
        F.col("profile.jobHistory"), lambda j: j.isNotNull() & j["toDate"].isNull()
    )
    return profiles.agg(
        F.count(F.when(F.coalesce(employed, F.lit(False)), F.lit(1))).alias("employed_count")
    )


CURRENTLY_EMPLOYED_COUNT_SQL = """
SELECT count(*) AS employed_count FROM profiles
WHERE len(list_filter(profile.jobHistory, lambda j: j IS NOT NULL AND j.toDate IS NULL)) > 0
"""
