"""What the change feed did: to single jobs, and to headline metrics month by month.

Both follow from knowing each change's successor: a change's profile holds from the change
itself until the next one of the same person. It therefore adds its figures at the first and
takes them away at the second, and a plain sum settles the rest. No person's changes are
gathered in one place for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.dates import utc_day
from jobtrail.operators.changes import dedupe_profile_changes, next_changes

JOB_FIELDS = ["title", "location", "salary", "fromDate", "toDate"]
HISTORY = "profile.jobHistory"


def _first_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("id").agg(F.min(F.struct("changed_at", "change_id")).alias("next"))


def job_events_from_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Jobs that each change added to or removed from a person's history: ``change_id, id,
    changed_at, title, location, salary, fromDate, toDate, copies``.

    ``copies`` is positive for added and negative for removed jobs; an edited job gives both.
    Before their first change people have the jobs of ``profiles``. A null element of a history
    is a job of nulls.
    """
    jobs = F.when(F.col("op") != "delete", F.col(HISTORY)).alias("jobs")
    after = changes.select("change_id", "id", "changed_at", jobs).dropDuplicates(["change_id"])
    replaced = after.select("change_id", "jobs").join(next_changes(changes).select("change_id", "next"), "change_id")
    stored = profiles.select("id", F.col(HISTORY).alias("jobs")).join(_first_changes(changes), "id")
    before = replaced.select("next", "jobs").unionByName(stored.select("next", "jobs")).where(F.col("next").isNotNull())
    before = before.groupBy(F.col("next.change_id").alias("change_id")).agg(F.flatten(F.collect_list("jobs")).alias("old"))
    # Whole histories meet by change; single jobs are then counted where they are, without another shuffle.
    counted = lambda c, n: F.coalesce(F.transform(c, lambda j: F.struct(j.alias("job"), F.lit(n).alias("n"))), F.array())
    both = after.join(before, "change_id", "left").select(
        "change_id", "id", "changed_at", F.inline(F.concat(counted("jobs", 1), counted("old", -1)))
    )
    return (
        both.select("change_id", "id", "changed_at", *[F.col("job")[f].alias(f) for f in JOB_FIELDS], "n")
        .groupBy("change_id", "id", "changed_at", *JOB_FIELDS)
        .agg(F.sum("n").alias("copies"))
        .where(F.col("copies") != 0)
    )


JOB_EVENTS_FROM_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM profile_changes),
seq AS (SELECT id, change_id, lag(change_id) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS prev FROM d),
later AS (SELECT change_id, unnest(profile.jobHistory) AS j FROM d WHERE op <> 'delete'),
stored AS (SELECT id, unnest(profile.jobHistory) AS j FROM profiles),
counted AS (
  SELECT change_id, j, 1 AS n FROM later
  UNION ALL SELECT s.change_id, l.j, -1 FROM seq s JOIN later l ON l.change_id = s.prev
  UNION ALL SELECT s.change_id, p.j, -1 FROM seq s JOIN stored p ON p.id = s.id WHERE s.prev IS NULL)
SELECT d.change_id, d.id, d.changed_at, j.title AS title, j.location AS location, j.salary AS salary,
  j.fromDate AS fromDate, j.toDate AS toDate, sum(n)::BIGINT AS copies
FROM counted JOIN d USING (change_id) GROUP BY 1, 2, 3, 4, 5, 6, 7, 8 HAVING sum(n) <> 0
"""


def _month(at: Column, year: int) -> Column:
    """Number of the first month end of ``year`` that comes after a time: 1 for any time before
    February, above 12 for times after the year, null for no time."""
    day = utc_day(at)
    return F.when(at.isNotNull(), F.greatest((F.year(day) - year) * 12 + F.month(day), F.lit(1)))


def metrics_by_month_end(profiles: DataFrame, changes: DataFrame, year: int = 2020) -> DataFrame:
    """People, employed people and mean salary as they stood at each month end of ``year``:
    ``month_end, people, employed, avg_salary``, always twelve rows.

    The state at a month end is ``profiles`` with every change made before the next month (UTC)
    merged in, whenever it was delivered.
    """
    whole = "decimal(38,0)"
    salaries = F.filter(F.transform(F.col(HISTORY), lambda j: j["salary"]), lambda s: s.isNotNull())
    held = F.exists(F.col(HISTORY), lambda j: j.isNotNull() & j["toDate"].isNull())
    figures = F.struct(
        F.lit(1).cast("long").alias("people"),
        F.coalesce(held, F.lit(False)).cast("long").alias("employed"),
        F.coalesce(F.aggregate(salaries, F.lit(0).cast(whole), lambda a, s: (a + s).cast(whole)), F.lit(0)).cast(whole).alias("pay"),
        F.when(salaries.isNull(), 0).otherwise(F.size(salaries)).cast("long").alias("paid"),
    ).alias("f")
    names = ["people", "employed", "pay", "paid"]
    changed = changes.where(F.col("op") != "delete").select("change_id", figures).dropDuplicates(["change_id"])
    versions = changed.join(next_changes(changes), "change_id").select(
        "f.*", _month(F.col("changed_at"), year).alias("since"), _month(F.col("next.changed_at"), year).alias("until")
    )
    stored = profiles.select("id", figures).join(_first_changes(changes), "id", "left").select(
        "f.*", F.lit(1).alias("since"), _month(F.col("next.changed_at"), year).alias("until")
    )
    first, last = (F.struct(F.col(c).alias("month"), F.lit(sign).alias("sign")) for c, sign in (("since", 1), ("until", -1)))
    steps = versions.unionByName(stored).select(F.inline(F.array(first, last)), *names).where(F.col("month") <= 12)
    signed = lambda c: F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c)
    monthly = steps.groupBy("month").agg(*[signed(c) for c in names])
    # A month's state is the sum of all steps up to it.
    empty = profiles.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"), *[F.lit(0).alias(c) for c in names])
    reached = monthly.select(F.explode(F.sequence("month", F.lit(12))).alias("month"), *names).unionByName(empty)
    return reached.groupBy("month").agg(*[F.sum(c).alias(c) for c in names]).select(
        F.last_day(F.make_date(F.lit(year), "month", F.lit(1))).alias("month_end"),
        F.col("people").cast("long").alias("people"),
        F.col("employed").cast("long").alias("employed"),
        F.when(F.col("paid") > 0, F.col("pay").cast("double") / F.col("paid")).alias("avg_salary"),
    )


METRICS_BY_MONTH_END_SQL = """
WITH months AS (SELECT m, make_date(2020, m::INTEGER, 1) + INTERVAL 1 MONTH AS upto FROM range(1, 13) t(m)),
last AS (
  SELECT m, id, arg_max(struct_pack(op := op, profile := profile), struct_pack(c := changed_at, i := change_id)) AS l
  FROM months JOIN profile_changes ON changed_at AT TIME ZONE 'UTC' < upto GROUP BY m, id),
state AS (
  SELECT m, l.profile.jobHistory AS h FROM last WHERE l.op <> 'delete'
  UNION ALL SELECT m, profile.jobHistory FROM months CROSS JOIN profiles p
  WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.m = months.m AND last.id = p.id)),
figures AS (
  SELECT m, count(*) AS people,
    count(*) FILTER (WHERE len(list_filter(h, lambda j: j IS NOT NULL AND j.toDate IS NULL)) > 0) AS employed,
    sum(list_sum(list_transform(h, lambda j: j.salary)))::DOUBLE
      / nullif(sum(len(list_filter(h, lambda j: j.salary IS NOT NULL))), 0) AS avg_salary
  FROM state GROUP BY m)
SELECT (upto - INTERVAL 1 DAY)::DATE AS month_end, coalesce(people, 0) AS people,
  coalesce(employed, 0) AS employed, avg_salary
FROM months LEFT JOIN figures USING (m)
"""
