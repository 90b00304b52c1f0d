"""Loading delivered JSON Lines into the profiles table.

Bad lines go to a quarantine table, each person keeps the record delivered last
(greatest file name, then line number), and the incremental load records which files
it has loaded so that a rerun after a failure neither skips nor loads a file twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.schema import RECORD_SCHEMA
from jobtrail.sources.lines import (
    classify_lines,
    latest_delivery_per_id,
    quarantine_bad_profile_lines,
)
from jobtrail.streaming.tables import read_or_empty

LOG_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("run_id", T.StringType())]
)


def delivered_records(lines: DataFrame) -> DataFrame:
    """Good lines as records ``file_name, line_no, id, profile``."""
    return (
        classify_lines(lines)
        .where(~F.col("blank") & F.col("reason").isNull())
        .select("file_name", "line_no", "id", "profile")
    )


def ingest_profile_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load delivered lines into a profiles table at ``table_path`` (``id, profile``,
    replacing its contents) and write the bad lines to ``quarantine_path``.

    Rerunning on the same lines writes the same table: the winner per id is fixed by
    (file_name, line_no), not by arrival.
    """
    parsed = classify_lines(lines)
    parsed = parsed.persist()
    try:
        good = parsed.where(~F.col("blank") & F.col("reason").isNull())
        latest_delivery_per_id(good).write.mode("overwrite").parquet(table_path)
        parsed.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "value", "reason"
        ).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()


def write_quarantine(lines: DataFrame, quarantine_path: str) -> None:
    """Write the lines that cannot become records, with their reasons."""
    quarantine_bad_profile_lines(lines).write.mode("overwrite").parquet(quarantine_path)


def appendable_records(lines: DataFrame) -> DataFrame:
    """Delivered records for appending: every non-blank JSON object line with a
    non-empty text id. A profile that is present but not an object is read as a null
    profile rather than setting the line aside."""
    return (
        classify_lines(lines)
        .where(
            ~F.col("blank")
            & (F.col("reason").isNull() | (F.col("reason") == F.lit("bad_profile")))
        )
        .select("file_name", "line_no", "id", "profile")
    )


def append_ingested_profiles(profiles: DataFrame, lines: DataFrame, table_path: str) -> None:
    """Write to ``table_path`` the stored profiles with the delivered people added: a
    delivered record replaces a stored row with the same id. One row per id."""
    delivered = latest_delivery_per_id(appendable_records(lines)).select(
        "id", F.col("profile").alias("_new"), F.lit(True).alias("_given")
    )
    profile = F.when(F.col("_given"), F.col("_new")).otherwise(F.col("profile"))
    merged = profiles.select("id", "profile").join(delivered, "id", "full")
    merged.select("id", profile.alias("profile")).write.mode("overwrite").parquet(table_path)


def incremental_ingest_new_files(spark: SparkSession, lines: DataFrame, state_dir: str) -> str:
    """Parse the delivered files not loaded before and record them as loaded.

    ``state_dir`` holds three tables: ``records/run_id=<run>`` (parsed good lines),
    ``quarantine/run_id=<run>`` (bad lines) and ``loaded`` (file_name, run_id), the log
    of committed runs. A run writes its records and quarantine first and appends to the
    log last; readers take only runs named in the log. A run that stops before its log
    entry leaves output nobody reads, and the next run loads those files again under a
    new run id, so no file is skipped or counted twice. Returns the run id.
    """
    log_path = f"{state_dir}/loaded"
    loaded = read_or_empty(spark, log_path, LOG_SCHEMA).select("file_name").distinct()
    pending = lines.join(loaded, "file_name", "left_anti")
    run_id = uuid.uuid4().hex
    parsed = classify_lines(pending).persist()
    try:
        parsed.where(~F.col("blank") & F.col("reason").isNull()).select(
            "file_name", "line_no", "id", "profile"
        ).write.mode("overwrite").parquet(f"{state_dir}/records/run_id={run_id}")
        parsed.where(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "value", "reason"
        ).write.mode("overwrite").parquet(f"{state_dir}/quarantine/run_id={run_id}")
        parsed.select("file_name").distinct().withColumn("run_id", F.lit(run_id)).write.mode(
            "append"
        ).parquet(log_path)
    finally:
        parsed.unpersist()
    return run_id


def read_ingested_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Records of committed runs only: ``file_name, line_no, id, profile``."""
    runs = read_or_empty(spark, f"{state_dir}/loaded", LOG_SCHEMA).select("run_id").distinct()
    schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("run_id", T.StringType())])
    records = read_or_empty(spark, f"{state_dir}/records", schema)
    return records.join(runs, "run_id", "left_semi").select(RECORD_SCHEMA.fieldNames())
