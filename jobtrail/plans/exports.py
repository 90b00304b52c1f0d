"""Writers of year-partitioned Parquet exports.

Rows are rebalanced by the partition column before writing instead of hash
partitioned: each task then writes mostly one year's folder (few files per folder),
and adaptive execution still splits a year that is larger than the others rather
than sending the whole year to one writer task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.functions.dates import strict_date
from jobtrail.operators.history import JOBS_CTE_SQL, flatten_job_history
from jobtrail.operators.rankings import best_paid_job_per_profile

BEST_PAID_SCHEMA = T.StructType(
    [
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("year", T.IntegerType()),
    ]
)

JOBS_BY_START_YEAR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("fromDate", T.StringType()),
        T.StructField("toDate", T.StringType()),
        T.StructField("start_year", T.IntegerType()),
    ]
)


def write_partitioned(
    df: DataFrame,
    path: str,
    column: str,
    overwrite_mode: str = "static",
    compression: str = "gzip",
) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, one folder per value of ``column`` (a
    null value gets its own folder).

    ``overwrite_mode="static"`` replaces everything under ``path``, so no folder of an
    earlier run survives a full recompute; ``"dynamic"`` replaces only the folders
    this run writes and keeps the others.
    """
    if overwrite_mode not in ("static", "dynamic"):
        raise ValueError("overwrite_mode must be 'static' or 'dynamic'")
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .option("compression", compression)
        .partitionBy(column)
        .parquet(path)
    )


def export_best_paid_jobs_by_year(
    profiles: DataFrame,
    path: str,
    overwrite_mode: str = "static",
    compression: str = "gzip",
) -> None:
    """Write each person's best-paid job or jobs (``firstName, lastName, salary``) under
    ``year=YYYY`` folders of ``path`` as compressed Parquet."""
    write_partitioned(
        best_paid_job_per_profile(profiles), path, "year", overwrite_mode, compression
    )


def read_best_paid_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with ``year`` recovered from the folder names."""
    return spark.read.schema(BEST_PAID_SCHEMA).parquet(path)


def write_jobs_by_start_year(profiles: DataFrame, path: str) -> None:
    """Write the flat jobs with ``start_year`` (the year of the start date, null when
    there is none) as Parquet partitioned by start year, replacing the whole output.
    Later scans filtering on ``start_year`` read only the matching folders."""
    jobs = flatten_job_history(profiles).withColumn(
        "start_year", F.year(strict_date("fromDate")).cast("int")
    )
    write_partitioned(jobs, path, "start_year", "static", "snappy")


def read_jobs_by_start_year(spark: SparkSession, path: str) -> DataFrame:
    """Read the start-year table back (columns in the flat jobs order)."""
    return spark.read.schema(JOBS_BY_START_YEAR_SCHEMA).parquet(path)


JOBS_BY_START_YEAR_SQL = (
    JOBS_CTE_SQL
    + "SELECT id, firstName, lastName, title, location, salary, fromDate, toDate,"
    " year(start_date)::INTEGER AS start_year FROM djobs"
)
