"""Rankings: best- and worst-paid titles, top earners, latest and best-paid jobs.

Sort order everywhere: text by code point (case-sensitive), nulls first ascending and
last descending. Each ranking gives a total order so that a ``limit`` is
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import end_date, start_date
from jobtrail.operators.history import JOBS_CTE_SQL, current_jobs, flatten_job_history

# The two tie orders of the (title, location) pay ranking: location first, as the
# ranking has always been computed, or title first, as it is documented.
TIE_BY_LOCATION = ("location", "title")
TIE_BY_TITLE = ("title", "location")


def title_location_pay(profiles: DataFrame) -> DataFrame:
    """One row per distinct (title, location) among jobs, with the title's mean salary
    over all its jobs in every location: ``title, location, avg_salary_by_job_title``.

    Jobs are first reduced to (title, location) sums and counts (partial aggregation,
    so a title holding a tenth of all jobs is combined map-side). The per-title mean
    is then a window over that small table: sum of sums over sum of counts, never a
    mean of per-location means.
    """
    pairs = (
        flatten_job_history(profiles)
        .groupBy("title", "location")
        .agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_cnt"))
    )
    by_title = Window.partitionBy("title")
    return pairs.select(
        "title",
        "location",
        (
            F.sum("_sum").over(by_title).cast("double")
            / F.sum("_cnt").over(by_title)
        ).alias("avg_salary_by_job_title"),
    )


def _ranked_pairs(
    profiles: DataFrame, n: int | None, descending: bool, tie_break: tuple[str, str]
) -> DataFrame:
    mean = F.col("avg_salary_by_job_title")
    order = [mean.desc_nulls_last() if descending else mean.asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in tie_break]
    top = title_location_pay(profiles).orderBy(*order)
    if n is not None:
        top = top.limit(n)
    # The ranked rows are at most n; numbering them needs their order only.
    return top.select(
        "title",
        "location",
        "avg_salary_by_job_title",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def top_paying_title_locations(
    profiles: DataFrame, n: int | None = 5, tie_break: tuple[str, str] = TIE_BY_LOCATION
) -> DataFrame:
    """The first ``n`` (title, location) pairs by the title's mean salary, highest first;
    ties by ``tie_break``. ``rank`` numbers them 1..n."""
    return _ranked_pairs(profiles, n, True, tie_break)


def bottom_paying_title_locations(
    profiles: DataFrame, n: int | None = 5, tie_break: tuple[str, str] = TIE_BY_LOCATION
) -> DataFrame:
    """The first ``n`` pairs by the title's mean salary, lowest first (a title with no
    known salary comes first); ties by ``tie_break``."""
    return _ranked_pairs(profiles, n, False, tie_break)


def top_paying_title_locations_by_title(profiles: DataFrame, n: int | None = 5) -> DataFrame:
    """The documented tie order of the best-paid pairs: title, then location."""
    return top_paying_title_locations(profiles, n, TIE_BY_TITLE)


def bottom_paying_title_locations_by_title(profiles: DataFrame, n: int | None = 5) -> DataFrame:
    """The documented tie order of the worst-paid pairs: title, then location."""
    return bottom_paying_title_locations(profiles, n, TIE_BY_TITLE)


_PAIR_MEANS_SQL = (
    JOBS_CTE_SQL
    + """, pm AS (SELECT DISTINCT title, location,
    (sum(salary) OVER (PARTITION BY title))::DOUBLE / count(salary) OVER (PARTITION BY title)
      AS avg_salary_by_job_title FROM jobs)
"""
)


def _ranked_pairs_sql(order: str) -> str:
    return (
        _PAIR_MEANS_SQL
        + f"""SELECT title, location, avg_salary_by_job_title,
  (row_number() OVER (ORDER BY {order}))::INTEGER AS rank
FROM (SELECT * FROM pm ORDER BY {order} LIMIT 5) ORDER BY rank"""
    )


TOP_PAYING_TITLE_LOCATIONS_SQL = _ranked_pairs_sql(
    "avg_salary_by_job_title DESC NULLS LAST, location ASC NULLS FIRST, title ASC NULLS FIRST"
)
BOTTOM_PAYING_TITLE_LOCATIONS_SQL = _ranked_pairs_sql(
    "avg_salary_by_job_title ASC NULLS FIRST, location ASC NULLS FIRST, title ASC NULLS FIRST"
)
TOP_PAYING_TITLE_LOCATIONS_BY_TITLE_SQL = _ranked_pairs_sql(
    "avg_salary_by_job_title DESC NULLS LAST, title ASC NULLS FIRST, location ASC NULLS FIRST"
)
BOTTOM_PAYING_TITLE_LOCATIONS_BY_TITLE_SQL = _ranked_pairs_sql(
    "avg_salary_by_job_title ASC NULLS FIRST, title ASC NULLS FIRST, location ASC NULLS FIRST"
)

# The two tie orders of the current top earner after salary: the names, as it has
# always been computed, or last name then start text, as it is documented.
TIE_BY_NAMES = ("lastName", "firstName")
TIE_BY_START = ("lastName", "fromDate")


def current_top_earner(
    profiles: DataFrame, tie_break: tuple[str, str] = TIE_BY_NAMES
) -> DataFrame:
    """The current job or jobs with the highest salary; a tie on salary goes by the two
    ``tie_break`` columns, both descending. Every job equal to the first in all three
    keys stays (``salary_row_num`` is 1 for each).

    ``rank() = 1`` over an unpartitioned window lets Spark cut every input partition to
    its own leaders before the single-partition exchange (a window group limit), so
    only the tied leaders of each partition move.
    """
    order = [F.col("salary").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in tie_break
    ]
    ranked = current_jobs(flatten_job_history(profiles)).withColumn(
        "salary_row_num", F.rank().over(Window.orderBy(*order)).cast("int")
    )
    return ranked.where("salary_row_num = 1").select(
        "id", "firstName", "lastName", "salary", "fromDate", "toDate", "salary_row_num"
    )


def current_top_earner_by_start(profiles: DataFrame) -> DataFrame:
    """The documented tie order of the current top earner: last name, then start text."""
    return current_top_earner(profiles, TIE_BY_START)


def _top_earner_sql(keys: str) -> str:
    return (
        JOBS_CTE_SQL
        + f"""SELECT id, firstName, lastName, salary, fromDate, toDate, 1::INTEGER AS salary_row_num
FROM (SELECT *, rank() OVER (ORDER BY {keys}) AS r FROM jobs
      WHERE toDate IS NULL AND fromDate IS NOT NULL AND fromDate <> '') WHERE r = 1"""
    )


CURRENT_TOP_EARNER_SQL = _top_earner_sql(
    "salary DESC NULLS LAST, lastName DESC NULLS LAST, firstName DESC NULLS LAST"
)
CURRENT_TOP_EARNER_BY_START_SQL = _top_earner_sql(
    "salary DESC NULLS LAST, lastName DESC NULLS LAST, fromDate DESC NULLS LAST"
)


def latest_job(history: Column) -> Column:
    """A person's most recently started job: latest start date first (jobs without a
    date last), then title ascending (nulls first), then start text ascending.
    Evaluated within the row as the minimum of a sort key, O(jobs)."""
    keyed = F.transform(
        history,
        lambda j: F.struct(
            start_date(j).isNull().alias("_nodate"),
            (-F.unix_date(start_date(j))).alias("_neg_day"),
            j["title"].alias("title"),
            j["fromDate"].alias("fromDate"),
        ),
    )
    return F.array_min(keyed)


def latest_job_per_profile(profiles: DataFrame, n: int | None = 10) -> DataFrame:
    """Each person's most recently started job, ended or not: ``firstName, lastName,
    title, fromDate, job_date_rank`` (always 1), ordered by last name descending, first
    name ascending, id ascending; the first ``n`` (all if None).

    The pick is made inside each profile row, so no shuffle by person is needed.
    """
    hist = F.col("profile.jobHistory")
    picked = profiles.where(F.size(hist) > 0).select(
        "id",
        F.col("profile.firstName").alias("firstName"),
        F.col("profile.lastName").alias("lastName"),
        latest_job(hist).alias("job"),
    )
    out = picked.select(
        "id",
        "firstName",
        "lastName",
        F.col("job.title").alias("title"),
        F.col("job.fromDate").alias("fromDate"),
        F.lit(1).cast("int").alias("job_date_rank"),
    ).orderBy(
        F.col("lastName").desc_nulls_last(),
        F.col("firstName").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
    )
    if n is not None:
        out = out.limit(n)
    return out.drop("id")


LATEST_JOB_PER_PROFILE_SQL = (
    JOBS_CTE_SQL
    + """SELECT firstName, lastName, title, fromDate, 1::INTEGER AS job_date_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date DESC NULLS LAST,
     title ASC NULLS FIRST, fromDate ASC NULLS FIRST) AS rn FROM djobs)
WHERE rn = 1
ORDER BY lastName DESC NULLS LAST, firstName ASC NULLS FIRST, id ASC LIMIT 10"""
)


def best_paid_jobs(history: Column) -> Column:
    """The jobs of a list whose salary equals its highest non-null salary; all jobs
    when no salary is known. Ties are all kept."""
    top = F.array_max(F.transform(history, lambda j: j["salary"]))
    return F.filter(history, lambda j: top.isNull() | (j["salary"] == top))


def job_year(job: Column) -> Column:
    """Year the job ended, else the year it began, else null."""
    return F.year(F.coalesce(end_date(job), start_date(job))).cast("int")


def best_paid_rows(profiles: DataFrame) -> DataFrame:
    """Each person's best-paid job or jobs, keeping the id: ``id, firstName, lastName,
    salary, year``. Used where rows must later be replaced per person."""
    return profiles.select(
        "id",
        F.col("profile.firstName").alias("firstName"),
        F.col("profile.lastName").alias("lastName"),
        F.explode(best_paid_jobs(F.col("profile.jobHistory"))).alias("job"),
    ).select(
        "id",
        "firstName",
        "lastName",
        F.col("job.salary").alias("salary"),
        job_year(F.col("job")).alias("year"),
    )


def best_paid_job_per_profile(profiles: DataFrame) -> DataFrame:
    """Each person's best-paid job or jobs with the year it ended, or began if still
    held: ``firstName, lastName, salary, year``. Identical rows stay.

    The maximum is taken within each profile row and the winners are exploded, so the
    whole operator is one narrow stage after the scan.
    """
    return best_paid_rows(profiles).drop("id")


BEST_PAID_JOB_PER_PROFILE_SQL = (
    JOBS_CTE_SQL
    + """, m AS (SELECT *, max(salary) OVER (PARTITION BY id) AS top FROM djobs)
SELECT firstName, lastName, salary, year(coalesce(end_date, start_date))::INTEGER AS year
FROM m WHERE top IS NULL OR salary = top"""
)


def top_titles_per_location(profiles: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common titles of each location (null location a value; null titles
    left out), by job count descending then title: ``location, title, jobs, position``.

    Counting per (location, title) is a partial aggregation, so a town with a third of
    all jobs is combined map-side; the per-location pick sees only the counts.
    """
    counts = (
        flatten_job_history(profiles)
        .where(F.col("title").isNotNull())
        .groupBy("location", "title")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    w = Window.partitionBy("location").orderBy(F.desc("jobs"), F.asc("title"))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("location", "title", "jobs", "position")
    )


TOP_TITLES_PER_LOCATION_SQL = (
    JOBS_CTE_SQL
    + """, c AS (SELECT location, title, count(*) AS jobs FROM jobs WHERE title IS NOT NULL GROUP BY 1, 2)
SELECT location, title, jobs, position FROM (
  SELECT *, (row_number() OVER (PARTITION BY location ORDER BY jobs DESC, title ASC))::INTEGER AS position
  FROM c) WHERE position <= 3"""
)


def top_current_earners_per_location(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Best-paid current jobs per location, ties kept: ``location, id, title, salary,
    rank`` with rank = 1 + number of current jobs there paid more, kept while <= ``k``.

    The rank filter lets Spark keep only each partition's leaders per location before
    the shuffle (window group limit), so a dominant town costs no more than any other.
    """
    cur = current_jobs(flatten_job_history(profiles)).where(F.col("salary").isNotNull())
    w = Window.partitionBy("location").orderBy(F.desc("salary"))
    return (
        cur.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("location", "id", "title", "salary", "rank")
    )


TOP_CURRENT_EARNERS_PER_LOCATION_SQL = (
    JOBS_CTE_SQL
    + """SELECT location, id, title, salary, rank FROM (
  SELECT *, (rank() OVER (PARTITION BY location ORDER BY salary DESC))::INTEGER AS rank FROM jobs
  WHERE toDate IS NULL AND fromDate IS NOT NULL AND fromDate <> '' AND salary IS NOT NULL)
WHERE rank <= 5"""
)
