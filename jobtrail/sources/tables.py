"""Readers of stored tables and raw JSON Lines profile files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.schema import CHANGE_SCHEMA, LINE_SCHEMA, PROFILE_SCHEMA
from jobtrail.sources.lines import classify_lines


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under ``base_dir`` (``<base_dir>/<name>.parquet``).

    The scan is lazy: the queries that use it project and filter, and Catalyst pushes
    both into the Parquet reader.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiles snapshot: ``id, profile``."""
    return read_table(spark, base_dir, "profiles")


def read_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed, with the declared column order."""
    return read_table(spark, base_dir, "profile_changes").select(CHANGE_SCHEMA.fieldNames())


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered JSON Lines text, one row per line."""
    return read_table(spark, base_dir, "profile_lines").select(LINE_SCHEMA.fieldNames())


def read_profiles_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = PROFILE_SCHEMA,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Scan a JSON Lines file or folder of profiles into ``id, profile``.

    With the declared ``schema`` (the default) no inference pass runs and the types
    are fixed: a salary that is not a whole number becomes null rather than turning
    the column into doubles. ``schema=None`` infers the layout instead. In the
    default ``PERMISSIVE`` mode a malformed line becomes a row of nulls and still
    counts as a record; ``FAILFAST`` raises on it.
    """
    if schema == PROFILE_SCHEMA and mode == "PERMISSIVE":
        # The line parser judges a line whole, so which lines are malformed does not
        # depend on the columns that a query reads.
        return classify_lines(spark.read.text(path)).where(~F.col("blank")).select("id", "profile")
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
