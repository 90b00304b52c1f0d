"""Salary statistics per title, location and time.

Exact order statistics (percentiles, ranks, medians) are computed from a table of
(title, salary) counts rather than from raw jobs: salaries repeat heavily, so the
counts are small, and the per-title window runs over distinct salaries only. A title
holding a tenth of all jobs therefore never sorts its raw jobs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import strict_date
from jobtrail.operators.history import JOBS_CTE_SQL, flatten_job_history


def salary_by_title_location(profiles: DataFrame) -> DataFrame:
    """Per (title, location): ``jobs``, ``salaried`` (known salaries), ``pair_avg`` and
    the title's mean over all its locations, ``title_avg``."""
    pairs = (
        flatten_job_history(profiles)
        .groupBy("title", "location")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count("salary").alias("salaried"),
            F.sum("salary").alias("_sum"),
        )
    )
    by_title = Window.partitionBy("title")
    return pairs.select(
        "title",
        "location",
        "jobs",
        "salaried",
        (F.col("_sum").cast("double") / F.when(F.col("salaried") > 0, F.col("salaried"))).alias("pair_avg"),
        (F.sum("_sum").over(by_title).cast("double") / F.when(F.sum("salaried").over(by_title) > 0, F.sum("salaried").over(by_title))).alias(
            "title_avg"
        ),
    )


SALARY_BY_TITLE_LOCATION_SQL = (
    JOBS_CTE_SQL
    + """, p AS (SELECT title, location, count(*) AS jobs, count(salary) AS salaried,
  sum(salary) AS s FROM jobs GROUP BY 1, 2)
SELECT title, location, jobs, salaried, s::DOUBLE / nullif(salaried, 0) AS pair_avg,
  (sum(s) OVER (PARTITION BY title))::DOUBLE / nullif(sum(salaried) OVER (PARTITION BY title), 0) AS title_avg
FROM p"""
)


def salary_histogram(profiles: DataFrame, width: int = 10000) -> DataFrame:
    """Jobs per salary band of ``width`` (rounded down, negatives too): ``band, jobs``."""
    s = F.col("salary")
    return (
        flatten_job_history(profiles)
        .where(s.isNotNull())
        .groupBy((s - F.pmod(s, F.lit(width))).alias("band"))
        .agg(F.count(F.lit(1)).alias("jobs"))
    )


SALARY_HISTOGRAM_SQL = (
    JOBS_CTE_SQL
    + "SELECT (floor(salary / 10000) * 10000)::BIGINT AS band, count(*) AS jobs FROM jobs"
    " WHERE salary IS NOT NULL GROUP BY 1"
)


def salary_band_by_title_year(profiles: DataFrame, width: int = 10000) -> DataFrame:
    """Salary histogram per exact title (null a title) and start year, to see pay drift within a
    title: ``title, start_year, band, jobs``. Jobs need a start date and a salary."""
    s = F.col("salary")
    jobs = flatten_job_history(profiles).withColumn("start_year", F.year(strict_date("fromDate")))
    return (
        jobs.where(s.isNotNull() & F.col("start_year").isNotNull())
        .groupBy("title", "start_year", (s - F.pmod(s, F.lit(width))).alias("band"))
        .agg(F.count(F.lit(1)).alias("jobs"))
    )


SALARY_BAND_BY_TITLE_YEAR_SQL = (
    JOBS_CTE_SQL
    + "SELECT title, year(start_date)::INTEGER AS start_year, (floor(salary / 10000) * 10000)::BIGINT AS band,"
    " count(*) AS jobs FROM djobs WHERE salary IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL"
)


def title_salary_counts(jobs: DataFrame) -> DataFrame:
    """``title, salary, n``: how many ``jobs`` of each title carry each known salary, with
    ``below`` (jobs of the title paid less) and ``total`` (salaried jobs of the title).

    The window runs over distinct salaries per title, a small table, after a partial
    aggregation of the jobs."""
    counts = (
        jobs.where(F.col("salary").isNotNull())
        .groupBy("title", "salary")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("title").orderBy("salary")
    return counts.select(
        "title",
        "salary",
        "n",
        F.coalesce(
            F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("below"),
        F.sum("n").over(Window.partitionBy("title")).alias("total"),
    )


def _percentile(counts: DataFrame, num: int, den: int) -> F.Column:
    """Smallest salary whose cumulative count reaches num/den of the title's total,
    compared in integers so no rounding decides a boundary."""
    reached = (F.col("below") + F.col("n")) * den >= F.col("total") * num
    return F.min(F.when(reached, F.col("salary")))


def salary_percentiles_by_title(profiles: DataFrame) -> DataFrame:
    """Exact median and 90th percentile per title (null a title): ``title, salaried,
    p50, p90``; the p-th percentile is the smallest salary with at least p of the
    title's salaries at or below it."""
    counts = title_salary_counts(flatten_job_history(profiles))
    return counts.groupBy("title").agg(
        F.first("total").alias("salaried"),
        _percentile(counts, 1, 2).alias("p50"),
        _percentile(counts, 9, 10).alias("p90"),
    )


SALARY_PERCENTILES_BY_TITLE_SQL = (
    JOBS_CTE_SQL
    + """, r AS (SELECT title, salary,
    row_number() OVER (PARTITION BY title ORDER BY salary) AS rn,
    count(*) OVER (PARTITION BY title) AS n FROM jobs WHERE salary IS NOT NULL)
SELECT title, max(n) AS salaried,
  min(salary) FILTER (WHERE rn * 2 >= n) AS p50,
  min(salary) FILTER (WHERE rn * 10 >= 9 * n) AS p90
FROM r GROUP BY title"""
)


def medians_by_title(jobs: DataFrame) -> DataFrame:
    """``title, title_median``: smallest salary with at least half of the title's known
    salaries at or below it."""
    counts = title_salary_counts(jobs)
    return counts.groupBy("title").agg(_percentile(counts, 1, 2).alias("title_median"))


def salary_outliers_by_title(profiles: DataFrame, factor: int = 10) -> DataFrame:
    """Jobs whose salary is implausible for their title: 0 or less, or at least
    ``factor`` times the title's median. ``id, title, salary, title_median``.

    The medians (one row per title) are joined back with a null-safe key; adaptive
    execution broadcasts them when their measured size is small."""
    jobs = flatten_job_history(profiles).where(F.col("salary").isNotNull())
    med = medians_by_title(flatten_job_history(profiles)).withColumnRenamed("title", "_t")
    joined = jobs.join(med, jobs["title"].eqNullSafe(med["_t"]))
    return joined.where(
        (F.col("salary") <= 0) | (F.col("salary") >= F.col("title_median") * factor)
    ).select("id", "title", "salary", "title_median")


SALARY_OUTLIERS_BY_TITLE_SQL = (
    JOBS_CTE_SQL
    + """, r AS (SELECT title, salary,
    row_number() OVER (PARTITION BY title ORDER BY salary) AS rn,
    count(*) OVER (PARTITION BY title) AS n FROM jobs WHERE salary IS NOT NULL),
m AS (SELECT title, min(salary) FILTER (WHERE rn * 2 >= n) AS title_median FROM r GROUP BY title)
SELECT j.id, j.title, j.salary, m.title_median FROM jobs j JOIN m ON j.title IS NOT DISTINCT FROM m.title
WHERE j.salary IS NOT NULL AND (j.salary <= 0 OR j.salary >= 10 * m.title_median)"""
)


def salary_rank_within_title(profiles: DataFrame) -> DataFrame:
    """Where each job's pay stands among the jobs of its title: ``id, title, salary,
    pct_rank`` = (jobs paid less) / (jobs of the title - 1), 0 for a lone job.

    Ranks come from the (title, salary) count table and are joined back to the jobs on
    both keys, so the dominant title is spread over its many salary values."""
    counts = title_salary_counts(flatten_job_history(profiles)).select(
        F.col("title").alias("_t"),
        F.col("salary").alias("_s"),
        F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1))
        .otherwise(F.lit(0.0))
        .alias("pct_rank"),
    )
    jobs = flatten_job_history(profiles).where(F.col("salary").isNotNull())
    joined = jobs.join(
        counts, jobs["title"].eqNullSafe(counts["_t"]) & (jobs["salary"] == counts["_s"])
    )
    return joined.select("id", "title", "salary", "pct_rank")


SALARY_RANK_WITHIN_TITLE_SQL = (
    JOBS_CTE_SQL
    + """SELECT id, title, salary,
  CASE WHEN count(*) OVER (PARTITION BY title) = 1 THEN 0.0
       ELSE (rank() OVER (PARTITION BY title ORDER BY salary) - 1)::DOUBLE
            / (count(*) OVER (PARTITION BY title) - 1) END AS pct_rank
FROM jobs WHERE salary IS NOT NULL"""
)


def salary_rollup_location_title(profiles: DataFrame) -> DataFrame:
    """Job counts and mean salary per location and title, with a subtotal per location
    and a grand total (a rollup): ``level, location, title, jobs, avg_salary`` where
    ``level`` is ``location_title``, ``location`` or ``all``."""
    jobs = flatten_job_history(profiles)
    agg = jobs.rollup("location", "title").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("salary").alias("avg_salary"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("location_title"))
        .when(F.col("_g") == 1, F.lit("location"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "location", "title", "jobs", "avg_salary")


SALARY_ROLLUP_LOCATION_TITLE_SQL = (
    JOBS_CTE_SQL
    + """SELECT CASE grouping(location, title) WHEN 0 THEN 'location_title' WHEN 1 THEN 'location'
  ELSE 'all' END AS level, location, title, count(*) AS jobs,
  sum(salary)::DOUBLE / nullif(count(salary), 0) AS avg_salary
FROM jobs GROUP BY ROLLUP (location, title)"""
)


def title_salary_trend_by_year(profiles: DataFrame) -> DataFrame:
    """Mean salary per title and start year beside the same title's mean of the year
    before: ``title, start_year, jobs, avg_salary, prev_avg_salary, change``."""
    jobs = flatten_job_history(profiles).select(
        "title", F.year(strict_date("fromDate")).cast("int").alias("start_year"), "salary"
    )
    per_year = (
        jobs.where(F.col("start_year").isNotNull() & F.col("salary").isNotNull())
        .groupBy("title", "start_year")
        .agg(F.count(F.lit(1)).alias("jobs"), F.avg("salary").alias("avg_salary"))
    )
    w = Window.partitionBy("title").orderBy("start_year")
    prev_year = F.lag("start_year").over(w)
    prev = F.when(prev_year == F.col("start_year") - 1, F.lag("avg_salary").over(w))
    return per_year.select(
        "title", "start_year", "jobs", "avg_salary", prev.alias("prev_avg_salary")
    ).withColumn("change", F.col("avg_salary") - F.col("prev_avg_salary"))


TITLE_SALARY_TREND_BY_YEAR_SQL = (
    JOBS_CTE_SQL
    + """, t AS (SELECT title, year(start_date)::INTEGER AS start_year, count(*) AS jobs,
  sum(salary)::DOUBLE / count(*) AS avg_salary FROM djobs
  WHERE start_date IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2)
SELECT a.title, a.start_year, a.jobs, a.avg_salary, b.avg_salary AS prev_avg_salary,
  a.avg_salary - b.avg_salary AS change
FROM t a LEFT JOIN t b ON a.title IS NOT DISTINCT FROM b.title AND b.start_year = a.start_year - 1"""
)


def moving_avg_salary_by_start_month(profiles: DataFrame) -> DataFrame:
    """Mean salary of jobs started each month with a trailing three-month mean (this
    month and the two calendar months before, each job weighing the same):
    ``month, jobs, avg_salary, avg_3m``. The window runs over monthly sums, one row
    per month."""
    jobs = flatten_job_history(profiles).select(
        strict_date("fromDate").alias("d"), "salary"
    )
    monthly = (
        jobs.where(F.col("d").isNotNull() & F.col("salary").isNotNull())
        .groupBy(F.trunc("d", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("salary").alias("_sum"))
        .withColumn("_idx", F.year("month") * 12 + F.month("month"))
    )
    w = Window.orderBy("_idx").rangeBetween(-2, 0)
    return monthly.select(
        "month",
        "jobs",
        (F.col("_sum").cast("double") / F.col("jobs")).alias("avg_salary"),
        (F.sum("_sum").over(w).cast("double") / F.sum("jobs").over(w)).alias("avg_3m"),
    )


MOVING_AVG_SALARY_BY_START_MONTH_SQL = (
    JOBS_CTE_SQL
    + """, m AS (SELECT date_trunc('month', start_date)::DATE AS month, count(*) AS jobs,
  sum(salary) AS s FROM djobs WHERE start_date IS NOT NULL AND salary IS NOT NULL GROUP BY 1)
SELECT a.month, a.jobs, a.s::DOUBLE / a.jobs AS avg_salary,
  (SELECT sum(b.s)::DOUBLE / sum(b.jobs) FROM m b
   WHERE b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS avg_3m
FROM m a"""
)
