"""The change feed: deduplication, merging into the snapshot, history and lateness.

Rows with one ``change_id`` are copies of one change. A person's changes are ordered by
``changed_at`` then ``change_id``; arrival order (``ingested_at``) never decides which
state wins.

One person may receive a large share of all changes (a test account edited all year),
so nothing here gathers one person's changes into a single task: the latest change
per person is a ``max_by`` aggregation (combined map-side), and per-person sequences
are computed within (id, day) buckets first and stitched across buckets from a small
per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import utc_day
from jobtrail.operators.approx import distinct_estimate
from jobtrail.schema import CHANGE_SCHEMA

ORDER_KEY = ["changed_at", "change_id"]


def dedupe_profile_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with all its columns (copies are equal in every column)."""
    return changes.dropDuplicates(["change_id"]).select(CHANGE_SCHEMA.fieldNames())


DEDUPE_PROFILE_CHANGES_SQL = """
SELECT DISTINCT ON (change_id) change_id, id, op, changed_at, ingested_at, source, profile
FROM profile_changes
"""


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each changed person's last change by (changed_at, change_id): ``id, op, profile``.

    Copies need no deduplication here: copies of the last change are equal, so the
    maximum is the same with or without them.
    """
    return changes.groupBy("id").agg(
        F.max_by(F.struct("op", "profile"), F.struct(*ORDER_KEY)).alias("_last")
    ).select("id", F.col("_last.op").alias("op"), F.col("_last.profile").alias("profile"))


def apply_profile_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot with the feed merged in: ``id, profile``, one row per id.

    A person whose last change is a delete is removed; otherwise the last change's
    profile replaces the stored one (insert and update alike, even without an earlier
    insert). People without changes keep their row. Both sides are keyed by id with
    one row per id, so the join has no hot key.
    """
    stored = profiles.select("id", F.col("profile").alias("_stored"))
    merged = stored.join(latest_changes(changes), "id", "full")
    profile = F.when(F.col("op").isNull(), F.col("_stored")).otherwise(F.col("profile"))
    return merged.where(F.col("op").isNull() | (F.col("op") != "delete")).select("id", profile.alias("profile"))


_LAST_CHANGE_SQL = """
WITH last AS (SELECT id, arg_max(struct_pack(op := op, profile := profile),
                                 struct_pack(c := changed_at, i := change_id)) AS l
              FROM profile_changes GROUP BY id),
merged AS (
  SELECT id, profile FROM profiles WHERE id NOT IN (SELECT id FROM last)
  UNION ALL SELECT id, l.profile FROM last WHERE l.op <> 'delete')
"""

APPLY_PROFILE_CHANGES_SQL = _LAST_CHANGE_SQL + "SELECT id, profile FROM merged"


def _bucketed(changes: DataFrame) -> DataFrame:
    """Deduplicated changes with their (id, day) bucket."""
    return dedupe_profile_changes(changes).withColumn("_day", utc_day("changed_at"))


def next_changes(changes: DataFrame) -> DataFrame:
    """Every distinct change with the same person's next one: ``id, change_id, changed_at,
    next`` (a struct ``changed_at, change_id``, null for the last change).

    The successor is found within the change's (id, day) bucket; for the last change of a
    bucket it is the first change of the person's next non-empty bucket, taken from a
    per-bucket summary. Only keys are shuffled, never profiles.
    """
    keys = changes.select("id", "change_id", "changed_at").distinct()
    keys = keys.withColumns({"_day": utc_day("changed_at"), "_key": F.struct(*ORDER_KEY)})
    in_bucket = Window.partitionBy("id", "_day").orderBy("_key")
    firsts = keys.groupBy("id", "_day").agg(F.min("_key").alias("_first"))
    next_bucket = F.lead("_first").over(Window.partitionBy("id").orderBy("_day"))
    firsts = firsts.select("id", "_day", next_bucket.alias("_next_bucket"))
    joined = keys.withColumn("_next", F.lead("_key").over(in_bucket)).join(firsts, ["id", "_day"])
    return joined.select("id", *reversed(ORDER_KEY), F.coalesce("_next", "_next_bucket").alias("next"))


def profile_version_history(changes: DataFrame) -> DataFrame:
    """Every version of every changed person with the span it was valid (type-2):
    ``id, change_id, op, valid_from, valid_to, is_current, profile``.

    ``valid_to`` is the next change's ``changed_at`` (null for the last); ``is_current``
    marks the last change unless it is a delete.
    """
    successors = next_changes(changes).select("change_id", F.col("next.changed_at").alias("valid_to"))
    return versions(dedupe_profile_changes(changes).join(successors, "change_id"))


def versions(changes: DataFrame) -> DataFrame:
    """Distinct changes, each with its end in ``valid_to``, as versions."""
    return changes.select(
        "id",
        "change_id",
        "op",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & (F.col("op") != "delete")).alias("is_current"),
        F.when(F.col("op") != "delete", F.col("profile")).alias("profile"),
    )


PROFILE_VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM profile_changes)
SELECT id, change_id, op, changed_at AS valid_from,
  lead(changed_at) OVER w AS valid_to,
  (lead(changed_at) OVER w IS NULL AND op <> 'delete') AS is_current,
  CASE WHEN op <> 'delete' THEN profile END AS profile
FROM d WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id)
"""


def late_profile_changes(changes: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Changes delivered long after they were made, or after a newer change of the same
    person: ``change_id, id, changed_at, ingested_at, delay_seconds, late,
    out_of_order``.

    ``late``: delivered more than ``max_delay_seconds`` after it was made.
    ``out_of_order``: some later change of the person (by changed_at, change_id) was
    delivered earlier. That is a suffix minimum of ``ingested_at``, taken within the
    (id, day) bucket and, for the later buckets, from a per-bucket summary.
    """
    b = _bucketed(changes)
    in_bucket = Window.partitionBy("id", "_day").orderBy(*ORDER_KEY).rowsBetween(
        1, Window.unboundedFollowing
    )
    b = b.withColumn("_later_here", F.min("ingested_at").over(in_bucket))
    buckets = b.groupBy("id", "_day").agg(F.min("ingested_at").alias("_bucket_min"))
    later_buckets = Window.partitionBy("id").orderBy("_day").rowsBetween(
        1, Window.unboundedFollowing
    )
    buckets = buckets.withColumn(
        "_later_buckets", F.min("_bucket_min").over(later_buckets)
    ).select("id", "_day", "_later_buckets")
    joined = b.join(buckets, ["id", "_day"])
    later_min = F.least(F.col("_later_here"), F.col("_later_buckets"))
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("changed_at")
    out = joined.select(
        "change_id",
        "id",
        "changed_at",
        "ingested_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        (delay_us > F.lit(max_delay_seconds * 1_000_000)).alias("late"),
        F.coalesce(F.col("ingested_at") > later_min, F.lit(False)).alias("out_of_order"),
    )
    return out.where(F.col("late") | F.col("out_of_order"))


LATE_PROFILE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM profile_changes),
x AS (SELECT change_id, id, changed_at, ingested_at,
    floor(epoch_us(ingested_at) / 1000000.0 - epoch_us(changed_at) / 1000000.0)::BIGINT AS delay_seconds,
    (epoch_us(ingested_at) - epoch_us(changed_at)) > 3600000000 AS late,
    coalesce(ingested_at > min(ingested_at) OVER (PARTITION BY id ORDER BY changed_at, change_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS out_of_order
  FROM d)
SELECT * FROM x WHERE late OR out_of_order
"""


def changes_per_profile(changes: DataFrame) -> DataFrame:
    """Change activity per person: ``id, changes, inserts, updates, deletes,
    first_change, last_change`` (distinct changes; least and greatest changed_at)."""
    d = dedupe_profile_changes(changes)
    return d.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "insert", F.lit(1))).alias("inserts"),
        F.count(F.when(F.col("op") == "update", F.lit(1))).alias("updates"),
        F.count(F.when(F.col("op") == "delete", F.lit(1))).alias("deletes"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
    )


CHANGES_PER_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM profile_changes)
SELECT id, count(*) AS changes, count(*) FILTER (WHERE op = 'insert') AS inserts,
  count(*) FILTER (WHERE op = 'update') AS updates, count(*) FILTER (WHERE op = 'delete') AS deletes,
  min(changed_at) AS first_change, max(changed_at) AS last_change
FROM d GROUP BY id
"""


def profile_snapshot_diff(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Who the feed added, removed or altered relative to the snapshot: ``id, status``
    in ``added``, ``removed``, ``changed`` (any nested difference, nulls equal, job
    order counting). Only changed ids can differ, so the snapshot is joined to one row
    per changed id."""
    last = latest_changes(changes)
    before = profiles.select("id", F.col("profile").alias("_before"), F.lit(True).alias("_was"))
    j = last.join(before, "id", "left")
    was = F.coalesce(F.col("_was"), F.lit(False))
    now = F.col("op") != "delete"
    status = (
        F.when(~was & now, F.lit("added"))
        .when(was & ~now, F.lit("removed"))
        .when(was & now & ~F.col("profile").eqNullSafe(F.col("_before")), F.lit("changed"))
    )
    return j.select("id", status.alias("status")).where(F.col("status").isNotNull())


PROFILE_SNAPSHOT_DIFF_SQL = """
WITH last AS (SELECT id, arg_max(struct_pack(op := op, profile := profile),
                                 struct_pack(c := changed_at, i := change_id)) AS l
              FROM profile_changes GROUP BY id)
SELECT l.id, CASE WHEN p.id IS NULL AND l.l.op <> 'delete' THEN 'added'
  WHEN p.id IS NOT NULL AND l.l.op = 'delete' THEN 'removed'
  WHEN p.id IS NOT NULL AND l.l.profile IS DISTINCT FROM p.profile THEN 'changed' END AS status
FROM last l LEFT JOIN profiles p ON p.id = l.id
WHERE (p.id IS NULL AND l.l.op <> 'delete') OR (p.id IS NOT NULL AND l.l.op = 'delete')
   OR (p.id IS NOT NULL AND l.l.op <> 'delete' AND l.l.profile IS DISTINCT FROM p.profile)
"""


def changes_by_source_day(changes: DataFrame) -> DataFrame:
    """Distinct changes per UTC day of ``changed_at``, channel and operation:
    ``day, source, op, changes``."""
    return changes.groupBy(utc_day("changed_at").alias("day"), "source", "op").agg(
        F.count_distinct("change_id").alias("changes")
    )


CHANGES_BY_SOURCE_DAY_SQL = """
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS day, source, op, count(DISTINCT change_id) AS changes
FROM profile_changes GROUP BY 1, 2, 3
"""


def approx_people_changed_per_day(changes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct people changed per UTC day: ``day, people``. One mergeable HLL
    sketch per day, so the day of a mass import costs a sketch, not its rows."""
    return changes.groupBy(utc_day("changed_at").alias("day")).agg(
        distinct_estimate("id", lg_k).alias("people")
    )


EMPLOYED_AFTER_CHANGES_SQL = (
    _LAST_CHANGE_SQL
    + """SELECT count(*) AS employed_count FROM merged
WHERE len(list_filter(profile.jobHistory, lambda j: j IS NOT NULL AND j.toDate IS NULL)) > 0"""
)

BEST_PAID_AFTER_CHANGES_SQL = (
    _LAST_CHANGE_SQL
    + """, jobs AS (SELECT id, profile.firstName AS firstName, profile.lastName AS lastName,
    unnest(profile.jobHistory) AS j FROM merged),
d AS (SELECT *, CASE WHEN regexp_full_match(j.toDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(j.toDate, '%Y-%m-%d')::DATE END AS e,
       CASE WHEN regexp_full_match(j.fromDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(j.fromDate, '%Y-%m-%d')::DATE END AS s,
       max(j.salary) OVER (PARTITION BY id) AS top FROM jobs)
SELECT firstName, lastName, j.salary AS salary, year(coalesce(e, s))::INTEGER AS year
FROM d WHERE top IS NULL OR j.salary = top"""
)

CHANGE_COUNTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', changed_at AT TIME ZONE 'UTC') AS window_start,
  date_trunc('hour', changed_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
  op, count(DISTINCT change_id) AS changes
FROM profile_changes GROUP BY 1, 2, 3
"""

CHANGE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) change_id, id, changed_at FROM profile_changes),
g AS (SELECT *, CASE WHEN lag(changed_at) OVER w IS NULL
                      OR changed_at - lag(changed_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS sid FROM g)
SELECT id, min(changed_at) AS session_start, max(changed_at) + INTERVAL 30 MINUTE AS session_end,
  count(*) AS changes FROM s GROUP BY id, sid
"""
