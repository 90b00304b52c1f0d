"""Data quality: rule violations, people without jobs, namesakes, duplicates, titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.functions.dates import end_date, start_date
from jobtrail.operators.history import flatten_job_history
from jobtrail.workspace import stored

HIST = "profile.jobHistory"

# Rules checked by validate_profiles, in report order; the first two count profiles,
# the rest count jobs.
RULES = [
    "null_profile",
    "no_jobs",
    "null_job",
    "missing_from_date",
    "bad_from_date",
    "empty_to_date",
    "bad_to_date",
    "end_before_start",
    "null_salary",
    "nonpositive_salary",
]


def _job_rules(j: Column) -> dict[str, Column]:
    frm, to = j["fromDate"], j["toDate"]
    s, e = start_date(j), end_date(j)
    return {
        "null_job": j.isNull(),
        "missing_from_date": frm.isNull() | (frm == ""),
        "bad_from_date": frm.isNotNull() & (frm != "") & s.isNull(),
        "empty_to_date": to == "",
        "bad_to_date": to.isNotNull() & (to != "") & e.isNull(),
        "end_before_start": e < s,
        "null_salary": j["salary"].isNull(),
        "nonpositive_salary": j["salary"] <= 0,
    }


def _rule_test(name: str):
    return lambda j: F.coalesce(_job_rules(j)[name], F.lit(False))


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """How many profiles and jobs break each rule: ``rule, failing``, every rule
    present even at 0.

    One scan and one global aggregation: the job rules are counted inside each profile
    row (``size(filter(...))``), summed across rows, and unpivoted to one row per rule.
    """
    h = F.col(HIST)
    per_row = {
        "null_profile": F.col("profile").isNull().cast("long"),
        "no_jobs": (h.isNull() | (F.size(h) == 0)).cast("long"),
    }
    for name in RULES[2:]:
        broken = F.when(h.isNotNull(), F.size(F.filter(h, _rule_test(name))))
        per_row[name] = F.coalesce(broken, F.lit(0)).cast("long")
    sums = profiles.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in per_row.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in RULES)
    return sums.selectExpr(f"stack({len(RULES)}, {stack}) AS (rule, failing)")


VALIDATE_PROFILES_SQL = """
WITH d AS (
  SELECT j,
    CASE WHEN regexp_full_match(j.fromDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(j.fromDate, '%Y-%m-%d')::DATE END AS s,
    CASE WHEN regexp_full_match(j.toDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(j.toDate, '%Y-%m-%d')::DATE END AS e
  FROM (SELECT unnest(profile.jobHistory) AS j FROM profiles))
SELECT 'null_profile' AS rule, (SELECT count(*) FROM profiles WHERE profile IS NULL) AS failing
UNION ALL SELECT 'no_jobs', (SELECT count(*) FROM profiles
  WHERE profile.jobHistory IS NULL OR len(profile.jobHistory) = 0)
UNION ALL SELECT 'null_job', (SELECT count(*) FROM d WHERE j IS NULL)
UNION ALL SELECT 'missing_from_date', (SELECT count(*) FROM d WHERE j.fromDate IS NULL OR j.fromDate = '')
UNION ALL SELECT 'bad_from_date', (SELECT count(*) FROM d WHERE j.fromDate <> '' AND s IS NULL)
UNION ALL SELECT 'empty_to_date', (SELECT count(*) FROM d WHERE j.toDate = '')
UNION ALL SELECT 'bad_to_date', (SELECT count(*) FROM d WHERE j.toDate <> '' AND e IS NULL)
UNION ALL SELECT 'end_before_start', (SELECT count(*) FROM d WHERE e < s)
UNION ALL SELECT 'null_salary', (SELECT count(*) FROM d WHERE j.salary IS NULL)
UNION ALL SELECT 'nonpositive_salary', (SELECT count(*) FROM d WHERE j.salary <= 0)
"""


def profiles_without_jobs(profiles: DataFrame) -> DataFrame:
    """People with no job recorded and why: ``id, reason`` in ``no_profile``,
    ``null_history``, ``empty_history``. A history of only null elements is not empty."""
    h = F.col(HIST)
    reason = (
        F.when(F.col("profile").isNull(), F.lit("no_profile"))
        .when(h.isNull(), F.lit("null_history"))
        .when(F.size(h) == 0, F.lit("empty_history"))
    )
    return profiles.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


PROFILES_WITHOUT_JOBS_SQL = """
SELECT id, CASE WHEN profile IS NULL THEN 'no_profile'
  WHEN profile.jobHistory IS NULL THEN 'null_history' ELSE 'empty_history' END AS reason
FROM profiles WHERE profile IS NULL OR profile.jobHistory IS NULL OR len(profile.jobHistory) = 0
"""


def namesake_groups(profiles: DataFrame) -> DataFrame:
    """Exact (first, last) names held by two or more different ids:
    ``firstName, lastName, people``."""
    named = profiles.select(
        "id",
        F.col("profile.firstName").alias("firstName"),
        F.col("profile.lastName").alias("lastName"),
    ).where(F.col("firstName").isNotNull() & F.col("lastName").isNotNull())
    return (
        named.groupBy("firstName", "lastName")
        .agg(F.count_distinct("id").alias("people"))
        .where(F.col("people") >= 2)
    )


NAMESAKE_GROUPS_SQL = """
SELECT profile.firstName AS firstName, profile.lastName AS lastName, count(DISTINCT id) AS people
FROM profiles WHERE profile.firstName IS NOT NULL AND profile.lastName IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
"""


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """People recorded more than once under different ids with the same names and the
    same multiset of jobs (job order ignored, a null history equal to an empty one):
    ``id, group_id`` (least id of the group), ``group_size``.

    The content key is the names plus the sorted history. Groups are found with an
    aggregation keyed by a 64-bit hash of that key and the key itself (partial
    aggregation, so one huge group of copies costs no single task its rows); the group
    facts are stored and joined back on the same key, a join that can split such a group.
    """
    key = F.struct(
        F.col("profile.firstName").alias("f"),
        F.col("profile.lastName").alias("l"),
        F.sort_array(F.coalesce(F.col(HIST), F.array().cast(profiles.schema["profile"].dataType["jobHistory"].dataType))).alias("h"),
    )
    keyed = profiles.where(F.col("profile").isNotNull()).select(
        "id", key.alias("_k")
    ).withColumn("_h", F.xxhash64("_k"))
    groups = (
        keyed.groupBy("_h", "_k")
        .agg(F.min("id").alias("group_id"), F.count_distinct("id").alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(stored(groups, "profile-groups"), ["_h", "_k"]).select("id", "group_id", "group_size")


DUPLICATE_PROFILES_SQL = """
SELECT id, group_id, group_size FROM (
  SELECT id, min(id) OVER (PARTITION BY k) AS group_id,
         count(DISTINCT id) OVER (PARTITION BY k) AS group_size
  FROM (SELECT id, struct_pack(f := profile.firstName, l := profile.lastName,
          h := coalesce(list_sort(profile.jobHistory), [])) AS k
        FROM profiles WHERE profile IS NOT NULL))
WHERE group_size >= 2
"""


def folded(title: str | None) -> str | None:
    """``title`` in Unicode NFC and lower case, without outer white space and with single spaces."""
    return None if title is None else " ".join(unicodedata.normalize("NFC", title).split()).lower()


def _fold_title(titles: pd.Series) -> pd.Series:
    return titles.map(folded)


fold_title = F.pandas_udf(_fold_title, T.StringType())


def normalized_title_counts(profiles: DataFrame) -> DataFrame:
    """Job counts per folded title with the number of raw spellings:
    ``norm, jobs, spellings``. The fold is Unicode NFC, white space trimmed and each
    inner run made one space, then full Unicode lower case; null and empty folds are
    left out.

    Jobs are first counted per raw title (partial aggregation), and the fold, which
    needs Python's Unicode normalisation, runs as an Arrow-batched function over the
    distinct titles only, not over every job.
    """
    raw = (
        flatten_job_history(profiles)
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    folded = raw.withColumn("norm", fold_title("title")).where(F.col("norm") != "")
    return folded.groupBy("norm").agg(
        F.sum("_n").alias("jobs"), F.count(F.lit(1)).alias("spellings")
    )


NORMALIZED_TITLE_COUNTS_SQL = """
SELECT norm, count(*) AS jobs, count(DISTINCT title) AS spellings FROM (
  SELECT j.title AS title,
    lower(regexp_replace(regexp_replace(nfc_normalize(j.title), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS norm
  FROM (SELECT unnest(profile.jobHistory) AS j FROM profiles) WHERE j.title IS NOT NULL)
WHERE norm <> '' GROUP BY norm
"""
