"""Sketch-based estimates and sampling.

Each estimate is a mergeable sketch computed with partial aggregation: a title or day
that holds a large share of the rows costs one sketch per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.operators.history import flatten_job_history


def distinct_estimate(col: str, lg_k: int = 14) -> F.Column:
    """Estimated number of distinct values of ``col``: a DataSketches HLL sketch with
    2^``lg_k`` buckets (relative standard error about 0.8% at 14). Small groups stay in
    the sketch's exact list mode, and sketches merge map-side."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_people_per_title(profiles: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct people who ever held each exact title (null a title):
    ``title, people``."""
    return (
        flatten_job_history(profiles)
        .groupBy("title")
        .agg(distinct_estimate("id", lg_k).alias("people"))
    )


def approx_salary_quantiles_by_title(profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile salary per title: ``title, p50, p90``.
    A Greenwald-Khanna summary per title; the rank error is at most 1/``accuracy`` of
    the title's salaries, and every value returned is one of them."""
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (
        flatten_job_history(profiles)
        .where(F.col("salary").isNotNull())
        .groupBy("title")
        .agg(q.alias("_q"))
        .select("title", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_titles(profiles: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null titles with their counts: ``title, jobs``.

    One pass over the jobs: counts are combined per task before the exchange (so the
    exchange carries at most one row per title per task) and the top ``k`` is taken
    per partition and merged. The counts are exact, which is within any allowed error.
    """
    return (
        flatten_job_history(profiles)
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .orderBy(F.desc("jobs"), F.asc("title"))
        .limit(k)
    )


#: More would only matter for towns with over a million million jobs.
KEY_RANGES = 1 << 22


def _unit_hash(seed: int, *cols) -> F.Column:
    """A deterministic value in [0, 1) from ``seed`` and the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)


def sample_jobs_by_location(profiles: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A stratified sample of about ``fraction`` of the distinct jobs of every location:
    ``id, title, location, salary, fromDate, toDate``.

    Each distinct job (id plus its fields; repeats within a history are one job) gets a
    pseudo-random key from ``seed``. Keys are counted in ``KEY_RANGES`` equal ranges per
    location, and jobs are kept up to the range where ``fraction`` of them is reached. The
    counts are exact, so a sample misses its size by less than the jobs of one range, and the
    same seed on the same input gives the same rows. Only counts are ordered, never jobs.
    """
    cols = ["title", "location", "salary", "fromDate", "toDate"]
    jobs = profiles.select(
        "id",
        F.explode(
            F.array_distinct(
                F.transform(
                    F.col("profile.jobHistory"),
                    lambda j: F.struct(*[j[c].alias(c) for c in cols]),
                )
            )
        ).alias("j"),
    ).select("id", *[F.col(f"j.{c}").alias(c) for c in cols])
    keyed = jobs.withColumn("_u", _unit_hash(seed, "id", *cols))
    keyed = keyed.withColumn("_u", F.floor(F.col("_u") * KEY_RANGES))
    counts = keyed.groupBy(F.col("location").alias("_loc"), "_u").agg(F.count(F.lit(1)).alias("_n"))
    town = Window.partitionBy("_loc")
    before = F.sum("_n").over(town.orderBy("_u")) - F.col("_n")
    counts = counts.select("_loc", "_u", before.alias("_before"), F.sum("_n").over(town).alias("_all"))
    cut = counts.where(F.col("_before") < F.col("_all") * fraction).groupBy("_loc").agg(F.max("_u").alias("_cut"))
    joined = keyed.join(cut, keyed["location"].eqNullSafe(cut["_loc"]))
    return joined.where(F.col("_u") <= F.col("_cut")).select("id", *cols)
