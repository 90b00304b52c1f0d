"""From nested profiles to flat jobs: flattening, date parsing, current jobs.

Jobs are one per element of ``profile.jobHistory``. A null profile, or a null or empty
history, gives no job; a null element gives one job whose fields are all null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.dates import strict_date
from jobtrail.functions.jobs import is_current

# Shared by the oracle SQL of every jobs-based query: the flat jobs of the profiles view.
JOBS_CTE_SQL = """
WITH jobs AS (
  SELECT p.id AS id,
         p.profile.firstName AS firstName,
         p.profile.lastName AS lastName,
         j.title AS title, j.location AS location, j.salary AS salary,
         j.fromDate AS fromDate, j.toDate AS toDate
  FROM (SELECT id, profile, unnest(profile.jobHistory) AS j FROM profiles
        WHERE profile IS NOT NULL AND profile.jobHistory IS NOT NULL) p
),
djobs AS (
  SELECT *,
    CASE WHEN regexp_full_match(fromDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(fromDate, '%Y-%m-%d')::DATE END AS start_date,
    CASE WHEN regexp_full_match(toDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(toDate, '%Y-%m-%d')::DATE END AS end_date
  FROM jobs
)
"""


def flatten_job_history(profiles: DataFrame) -> DataFrame:
    """One row per person and job: ``id, firstName, lastName, title, location, salary,
    fromDate, toDate``. Values are passed through unchanged; repeated jobs stay repeated.

    ``explode`` (not ``explode_outer``) drops people without jobs; it runs inside the
    scan's stage, so this is a narrow transformation with no shuffle.
    """
    return profiles.select(
        "id",
        F.col("profile.firstName").alias("firstName"),
        F.col("profile.lastName").alias("lastName"),
        F.explode("profile.jobHistory").alias("job"),
    ).select(
        "id",
        "firstName",
        "lastName",
        F.col("job.title").alias("title"),
        F.col("job.location").alias("location"),
        F.col("job.salary").alias("salary"),
        F.col("job.fromDate").alias("fromDate"),
        F.col("job.toDate").alias("toDate"),
    )


FLATTEN_JOB_HISTORY_SQL = JOBS_CTE_SQL + "SELECT * FROM jobs"


def parse_job_dates(jobs: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``end_date``: the dates written in ``fromDate`` and ``toDate``,
    null where the text is not exactly a ``yyyy-MM-dd`` calendar day."""
    return jobs.withColumns(
        {"start_date": strict_date("fromDate"), "end_date": strict_date("toDate")}
    )


PARSE_JOB_DATES_SQL = (
    JOBS_CTE_SQL
    + "SELECT id, firstName, lastName, title, location, salary, fromDate, toDate,"
    " start_date, end_date FROM djobs"
)


def current_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs held now: ``toDate`` null (an empty end is not current) and a non-empty
    ``fromDate``, which need not be a valid date."""
    return jobs.where(is_current(F.struct("toDate", "fromDate")))


CURRENT_JOBS_SQL = (
    JOBS_CTE_SQL + "SELECT * FROM jobs WHERE toDate IS NULL AND fromDate IS NOT NULL"
    " AND fromDate <> ''"
)

