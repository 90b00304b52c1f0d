"""Careers: consecutive jobs, gaps, overlaps, tenure, employment over time.

A person's jobs are nested in one profile row, so per-person sequences (consecutive
pairs, gaps, overlapping spans) are built inside the row with higher-order functions.
They need no shuffle; only the counts per title or location are aggregated, partially
before the exchange, and moves are dealt by person where distinct people are counted.

"Dated jobs" are a person's jobs whose start text is a date, ordered by start date,
then title, location and salary (nulls first, text by code point).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import end_date, start_date, strict_date
from jobtrail.functions.jobs import consecutive_pairs, is_current, sorted_dated_jobs
from jobtrail.operators.history import JOBS_CTE_SQL, flatten_job_history

HIST = "profile.jobHistory"


def consecutive_moves(profiles: DataFrame) -> DataFrame:
    """One row per consecutive pair of a person's dated jobs: ``id, prev, next`` where
    ``prev`` and ``next`` are job structs ``start, title, location, salary, toDate, end``."""
    pairs = consecutive_pairs(sorted_dated_jobs(F.col(HIST)))
    return profiles.select("id", F.explode(pairs).alias("move")).select(
        "id", F.col("move.prev").alias("prev"), F.col("move.next").alias("next")
    )


def career_transitions(profiles: DataFrame) -> DataFrame:
    """How often people move from one title to the next: ``from_title, to_title, moves,
    people`` (distinct ids). Titles are exact text, null a value; a move to the same
    title counts."""
    titles = [F.col("prev.title").alias("from_title"), F.col("next.title").alias("to_title")]
    # Dealt by person, the moves of one career stay side by side and compress well; dealt by move, they scatter.
    moves = consecutive_moves(profiles).select("id", *titles).repartition("id")
    same = Window.partitionBy("id", "from_title", "to_title").orderBy("id")
    return (
        moves.withColumn("first", F.col("id").isNotNull() & (F.row_number().over(same) == 1))
        .groupBy("from_title", "to_title")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_if("first").alias("people"))
    )


_DATED_PAIRS_SQL = (
    JOBS_CTE_SQL
    + """, seq AS (
  SELECT id, title, location, salary, toDate, start_date, end_date,
    lead(title) OVER w AS n_title, lead(location) OVER w AS n_location,
    lead(salary) OVER w AS n_salary, lead(start_date) OVER w AS n_start,
    lead(id) OVER w AS n_id
  FROM djobs WHERE start_date IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY start_date, title NULLS FIRST, location NULLS FIRST,
               salary NULLS FIRST, toDate NULLS FIRST)
), pairs AS (SELECT * FROM seq WHERE n_id IS NOT NULL)
"""
)

CAREER_TRANSITIONS_SQL = (
    _DATED_PAIRS_SQL
    + """SELECT title AS from_title, n_title AS to_title, count(*) AS moves,
  count(DISTINCT id) AS people FROM pairs GROUP BY 1, 2"""
)


def location_moves(profiles: DataFrame) -> DataFrame:
    """How often people go from one town to the next between consecutive jobs:
    ``from_location, to_location, moves`` (staying in one town counts too)."""
    return (
        consecutive_moves(profiles)
        .groupBy(
            F.col("prev.location").alias("from_location"),
            F.col("next.location").alias("to_location"),
        )
        .agg(F.count(F.lit(1)).alias("moves"))
    )


LOCATION_MOVES_SQL = (
    _DATED_PAIRS_SQL
    + "SELECT location AS from_location, n_location AS to_location, count(*) AS moves"
    " FROM pairs GROUP BY 1, 2"
)


def raise_on_job_change(profiles: DataFrame) -> DataFrame:
    """Mean salary change between consecutive jobs where both salaries are known:
    ``from_title, to_title, pairs, avg_raise``."""
    return (
        consecutive_moves(profiles)
        .where(F.col("prev.salary").isNotNull() & F.col("next.salary").isNotNull())
        .groupBy(
            F.col("prev.title").alias("from_title"), F.col("next.title").alias("to_title")
        )
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            (F.sum(F.col("next.salary") - F.col("prev.salary")).cast("double") / F.count(F.lit(1))).alias(
                "avg_raise"
            ),
        )
    )


RAISE_ON_JOB_CHANGE_SQL = (
    _DATED_PAIRS_SQL
    + """SELECT title AS from_title, n_title AS to_title, count(*) AS pairs,
  sum(n_salary - salary)::DOUBLE / count(*) AS avg_raise
FROM pairs WHERE salary IS NOT NULL AND n_salary IS NOT NULL GROUP BY 1, 2"""
)


def employment_gaps(profiles: DataFrame, min_days: int = 90) -> DataFrame:
    """Breaks of more than ``min_days`` between the end of a job and the start of the
    next dated job: ``id, gap_start, gap_end, gap_days``. Identical gaps of one person
    give one row (deduplicated inside the row)."""
    pairs = consecutive_pairs(sorted_dated_jobs(F.col(HIST)))
    gaps = F.filter(
        F.transform(
            pairs,
            lambda p: F.struct(
                p["prev"]["end"].alias("gap_start"),
                p["next"]["start"].alias("gap_end"),
                F.datediff(p["next"]["start"], p["prev"]["end"]).alias("gap_days"),
            ),
        ),
        lambda g: g["gap_start"].isNotNull() & (g["gap_days"] > F.lit(min_days)),
    )
    return profiles.select("id", F.explode(F.array_distinct(gaps)).alias("g")).select(
        "id", "g.gap_start", "g.gap_end", F.col("g.gap_days").cast("int").alias("gap_days")
    )


EMPLOYMENT_GAPS_SQL = (
    _DATED_PAIRS_SQL
    + """SELECT DISTINCT id, end_date AS gap_start, n_start AS gap_end,
  (n_start - end_date)::INTEGER AS gap_days
FROM pairs WHERE end_date IS NOT NULL AND n_start - end_date > 90"""
)


def _spans(history: Column) -> Column:
    """Day spans ``[lo, hi]`` of the jobs that have one: a start date, and an end date
    or no end at all (open, ``hi`` null). Jobs whose end is text but no date, or whose
    end is before the start, cover no day and are left out."""
    spans = F.transform(
        history,
        lambda j: F.struct(
            start_date(j).alias("lo"),
            end_date(j).alias("hi"),
            (j["toDate"].isNull()).alias("open"),
        ),
    )
    return F.filter(
        spans,
        lambda s: s["lo"].isNotNull()
        & (s["open"] | (s["hi"].isNotNull() & (s["hi"] >= s["lo"]))),
    )


def overlap_pairs(history: Column) -> Column:
    """Number of unordered pairs of a person's jobs whose spans share at least a day.

    Counted by a sweep, not by comparing every pair: with k jobs, the pairs that do
    not overlap are those where one ends strictly before the other starts, and for
    each start that is the number of ends already passed. Starts and ends are merged
    in one sorted array (a start sorts before an end on the same day) and folded once:
    O(k log k) per person.
    """
    spans = _spans(history)
    k = F.size(spans).cast("long")
    events = F.sort_array(
        F.concat(
            F.transform(spans, lambda s: F.struct(s["lo"].alias("day"), F.lit(0).alias("kind"))),
            F.transform(
                F.filter(spans, lambda s: ~s["open"]),
                lambda s: F.struct(s["hi"].alias("day"), F.lit(1).alias("kind")),
            ),
        )
    )
    sweep = F.aggregate(
        events,
        F.struct(F.lit(0).cast("long").alias("ends"), F.lit(0).cast("long").alias("apart")),
        lambda acc, e: F.when(
            e["kind"] == 1,
            F.struct((acc["ends"] + 1).alias("ends"), acc["apart"].alias("apart")),
        ).otherwise(
            F.struct(acc["ends"].alias("ends"), (acc["apart"] + acc["ends"]).alias("apart"))
        ),
    )
    return k * (k - 1) / 2 - sweep["apart"]


def overlapping_jobs(profiles: DataFrame) -> DataFrame:
    """Per person, the pairs of jobs held at the same time (spans sharing a day; an open
    job runs on): ``id, overlaps``, for people with at least one such pair."""
    return (
        profiles.select("id", overlap_pairs(F.col(HIST)).cast("long").alias("overlaps"))
        .where(F.col("overlaps") > 0)
    )


OVERLAPPING_JOBS_SQL = (
    JOBS_CTE_SQL
    + """, sp AS (
  SELECT id, row_number() OVER () AS k, start_date AS lo,
         CASE WHEN toDate IS NULL THEN DATE '9999-12-31' ELSE end_date END AS hi
  FROM djobs WHERE start_date IS NOT NULL AND (toDate IS NULL OR end_date >= start_date))
SELECT a.id, count(*) AS overlaps FROM sp a JOIN sp b ON a.id = b.id AND a.k < b.k
  AND a.lo <= b.hi AND b.lo <= a.hi GROUP BY a.id"""
)


def job_tenure_by_title(profiles: DataFrame) -> DataFrame:
    """How long ended jobs lasted per title (null a title): ``title, ended_jobs, avg_days,
    max_days``. An ended job has both dates with the end on or after the start."""
    jobs = flatten_job_history(profiles).select(
        "title", F.datediff(strict_date("toDate"), strict_date("fromDate")).alias("days")
    )
    return (
        jobs.where(F.col("days") >= 0)
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("ended_jobs"),
            F.avg("days").alias("avg_days"),
            F.max("days").cast("int").alias("max_days"),
        )
    )


JOB_TENURE_BY_TITLE_SQL = (
    JOBS_CTE_SQL
    + """SELECT title, count(*) AS ended_jobs, avg(end_date - start_date)::DOUBLE AS avg_days,
  max(end_date - start_date)::INTEGER AS max_days
FROM djobs WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
GROUP BY title"""
)

FIRST_MONTH_END = _dt.date(2014, 1, 31)
LAST_MONTH_END = _dt.date(2019, 12, 31)


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def employment_by_month(
    profiles: DataFrame,
    first_month_end: _dt.date = FIRST_MONTH_END,
    last_month_end: _dt.date = LAST_MONTH_END,
) -> DataFrame:
    """How many people held a job at the end of each month in the range:
    ``month_end, employed`` (0 for months nobody worked).

    A job covers month end M if it started on or before M and has no end or ended on or
    after M. Each person's covered months are built inside the row as month indexes,
    deduplicated there (a person counts once per month however many jobs), and then
    counted with a partial aggregation. The calendar of months is generated from the
    two bounds and outer-joined so that empty months appear.
    """
    lo_idx = first_month_end.year * 12 + first_month_end.month - 1
    hi_idx = last_month_end.year * 12 + last_month_end.month - 1

    # The dates of a job are parsed once here; ``covered`` mentions them many times.
    spans = F.transform(
        HIST,
        lambda j: F.struct(start_date(j).alias("start"), end_date(j).alias("end"), j["toDate"].isNull().alias("open")),
    )

    def covered(j: Column) -> Column:
        s, e = j["start"], j["end"]
        first = _month_index(s)  # month end of the start month is on or after the start
        last = F.when(j["open"], F.lit(hi_idx)).otherwise(
            F.when(F.last_day(e) == e, _month_index(e)).otherwise(_month_index(e) - 1)
        )
        lo = F.greatest(first, F.lit(lo_idx))
        hi = F.least(last, F.lit(hi_idx))
        valid = s.isNotNull() & (j["open"] | e.isNotNull()) & (lo <= hi)
        return F.when(valid, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    months = F.array_distinct(F.flatten(F.transform(spans, covered)))
    counts = (
        profiles.select(F.explode(months).alias("m"))
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("employed"))
    )
    spark: SparkSession = profiles.sparkSession
    calendar = spark.range(lo_idx, hi_idx + 1).select(F.col("id").cast("int").alias("m"))
    return (
        calendar.join(counts, "m", "left")
        .select(
            F.last_day(F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))).alias(
                "month_end"
            ),
            F.coalesce(F.col("employed"), F.lit(0)).cast("long").alias("employed"),
        )
    )


EMPLOYMENT_BY_MONTH_SQL = (
    JOBS_CTE_SQL
    + """, months AS (SELECT last_day(d)::DATE AS month_end
  FROM range(DATE '2014-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) t(d))
SELECT m.month_end, count(DISTINCT j.id) AS employed FROM months m
LEFT JOIN djobs j ON j.start_date IS NOT NULL AND j.start_date <= m.month_end
  AND (j.toDate IS NULL OR j.end_date >= m.month_end)
GROUP BY m.month_end"""
)


def start_cohort_retention(profiles: DataFrame) -> DataFrame:
    """Per start year, jobs begun then and how many of them are still held (no end
    recorded): ``start_year, started, still_held, share``."""
    jobs = flatten_job_history(profiles).select(
        F.year(strict_date("fromDate")).cast("int").alias("start_year"), "toDate"
    )
    return (
        jobs.where(F.col("start_year").isNotNull())
        .groupBy("start_year")
        .agg(
            F.count(F.lit(1)).alias("started"),
            F.count(F.when(F.col("toDate").isNull(), F.lit(1))).alias("still_held"),
        )
        .withColumn("share", F.col("still_held") / F.col("started"))
    )


START_COHORT_RETENTION_SQL = (
    JOBS_CTE_SQL
    + """SELECT year(start_date)::INTEGER AS start_year, count(*) AS started,
  count(*) FILTER (WHERE toDate IS NULL) AS still_held,
  (count(*) FILTER (WHERE toDate IS NULL))::DOUBLE / count(*) AS share
FROM djobs WHERE start_date IS NOT NULL GROUP BY 1"""
)


def starts_cube_location_year(profiles: DataFrame) -> DataFrame:
    """Job starts by location and start year with every subtotal (a cube):
    ``by_location, by_year, location, start_year, starts``. The two flags tell which
    columns group a row, so a null location value stays apart from a subtotal."""
    jobs = flatten_job_history(profiles).select(
        "location", F.year(strict_date("fromDate")).cast("int").alias("start_year")
    )
    return (
        jobs.where(F.col("start_year").isNotNull())
        .cube("location", "start_year")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.grouping("location").alias("_gl"),
            F.grouping("start_year").alias("_gy"),
        )
        .select(
            (F.col("_gl") == 0).alias("by_location"),
            (F.col("_gy") == 0).alias("by_year"),
            "location",
            "start_year",
            "starts",
        )
    )


STARTS_CUBE_LOCATION_YEAR_SQL = (
    JOBS_CTE_SQL
    + """SELECT grouping(location) = 0 AS by_location, grouping(y) = 0 AS by_year,
  location, y AS start_year, count(*) AS starts
FROM (SELECT location, year(start_date)::INTEGER AS y FROM djobs WHERE start_date IS NOT NULL)
GROUP BY CUBE (location, y)"""
)


def title_starts_by_year(profiles: DataFrame) -> DataFrame:
    """Job starts and distinct starters per start year and title:
    ``start_year, title, starts, people``."""
    jobs = flatten_job_history(profiles).select(
        "id", "title", F.year(strict_date("fromDate")).cast("int").alias("start_year")
    )
    return (
        jobs.where(F.col("start_year").isNotNull())
        .groupBy("start_year", "title")
        .agg(F.count(F.lit(1)).alias("starts"), F.count_distinct("id").alias("people"))
    )


TITLE_STARTS_BY_YEAR_SQL = (
    JOBS_CTE_SQL
    + """SELECT year(start_date)::INTEGER AS start_year, title, count(*) AS starts,
  count(DISTINCT id) AS people FROM djobs WHERE start_date IS NOT NULL GROUP BY 1, 2"""
)


def profile_career_summary(profiles: DataFrame) -> DataFrame:
    """One row per person with at least one job: ``id, jobs, titles, first_start,
    last_start, current_jobs, top_salary``. Computed inside each row."""
    h = F.col(HIST)
    titles = F.array_distinct(F.filter(F.transform(h, lambda j: j["title"]), lambda t: t.isNotNull()))
    starts = F.transform(h, lambda j: start_date(j))
    return profiles.where(F.size(h) > 0).select(
        "id",
        F.size(h).cast("long").alias("jobs"),
        F.size(titles).cast("long").alias("titles"),
        F.array_min(starts).alias("first_start"),
        F.array_max(starts).alias("last_start"),
        F.size(F.filter(h, lambda j: F.coalesce(is_current(j), F.lit(False)))).cast("long").alias("current_jobs"),
        F.array_max(F.transform(h, lambda j: j["salary"])).alias("top_salary"),
    )


PROFILE_CAREER_SUMMARY_SQL = (
    JOBS_CTE_SQL
    + """SELECT id, count(*) AS jobs, count(DISTINCT title) AS titles,
  min(start_date) AS first_start, max(start_date) AS last_start,
  count(*) FILTER (WHERE toDate IS NULL AND fromDate IS NOT NULL AND fromDate <> '') AS current_jobs,
  max(salary) AS top_salary
FROM djobs GROUP BY id"""
)


def concurrent_current_jobs(profiles: DataFrame) -> DataFrame:
    """People holding two or more current jobs: ``id, current_jobs, top_salary`` (the
    best known salary among those jobs)."""
    cur = F.filter(F.col(HIST), lambda j: F.coalesce(is_current(j), F.lit(False)))
    return (
        profiles.select(
            "id",
            F.size(cur).cast("long").alias("current_jobs"),
            F.array_max(F.transform(cur, lambda j: j["salary"])).alias("top_salary"),
        )
        .where(F.col("current_jobs") >= 2)
    )


CONCURRENT_CURRENT_JOBS_SQL = (
    JOBS_CTE_SQL
    + """SELECT id, count(*) AS current_jobs, max(salary) AS top_salary FROM jobs
WHERE toDate IS NULL AND fromDate IS NOT NULL AND fromDate <> ''
GROUP BY id HAVING count(*) >= 2"""
)


def current_headcount_by_location(profiles: DataFrame) -> DataFrame:
    """People and current jobs per location now: ``location, people, jobs``."""
    cur = flatten_job_history(profiles).where(
        is_current(F.struct("toDate", "fromDate"))
    )
    return cur.groupBy("location").agg(
        F.count_distinct("id").alias("people"), F.count(F.lit(1)).alias("jobs")
    )


CURRENT_HEADCOUNT_BY_LOCATION_SQL = (
    JOBS_CTE_SQL
    + """SELECT location, count(DISTINCT id) AS people, count(*) AS jobs FROM jobs
WHERE toDate IS NULL AND fromDate IS NOT NULL AND fromDate <> '' GROUP BY location"""
)


def current_headcount_by_title(profiles: DataFrame) -> DataFrame:
    """People and current jobs per exact title now (null a title): ``title, people,
    jobs``."""
    cur = flatten_job_history(profiles).where(is_current(F.struct("toDate", "fromDate")))
    return cur.groupBy("title").agg(
        F.count_distinct("id").alias("people"), F.count(F.lit(1)).alias("jobs")
    )


CURRENT_HEADCOUNT_BY_TITLE_SQL = (
    JOBS_CTE_SQL
    + """SELECT title, count(DISTINCT id) AS people, count(*) AS jobs FROM jobs
WHERE toDate IS NULL AND fromDate IS NOT NULL AND fromDate <> '' GROUP BY title"""
)


def pay_growth_per_profile(profiles: DataFrame) -> DataFrame:
    """Pay at the start and at the end of each career: for people with at least two
    dated jobs with a known salary, ``id, first_salary, last_salary, growth`` (last
    minus first) and ``salaried_jobs``, in career order (start date, then title,
    location, salary). Computed inside each profile row."""
    paid = F.filter(sorted_dated_jobs(F.col(HIST)), lambda j: j["salary"].isNotNull())
    n = F.size(paid)
    first = F.element_at(paid, 1)["salary"]
    last = F.element_at(paid, -1)["salary"]
    return profiles.select(
        "id",
        first.alias("first_salary"),
        last.alias("last_salary"),
        (last - first).alias("growth"),
        n.cast("long").alias("salaried_jobs"),
    ).where(F.col("salaried_jobs") >= 2)


PAY_GROWTH_PER_PROFILE_SQL = (
    JOBS_CTE_SQL
    + """, s AS (SELECT id, salary, row_number() OVER w AS rn, count(*) OVER (PARTITION BY id) AS n
  FROM djobs WHERE start_date IS NOT NULL AND salary IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY start_date, title NULLS FIRST, location NULLS FIRST,
               salary NULLS FIRST, toDate NULLS FIRST))
SELECT id, max(salary) FILTER (WHERE rn = 1) AS first_salary, max(salary) FILTER (WHERE rn = n) AS last_salary,
  max(salary) FILTER (WHERE rn = n) - max(salary) FILTER (WHERE rn = 1) AS growth, max(n) AS salaried_jobs
FROM s WHERE n >= 2 GROUP BY id"""
)
