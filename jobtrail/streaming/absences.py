"""People who go quiet, and deleted people who come back, as the change stream tells.

One stream keeps, for every change, which change of the same person follows it. Both
reports are read from that, so they are right at any moment: a late change takes its place
between two others, and what was reported about those two before no longer holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtrail.operators.changes import next_changes
from jobtrail.streaming.tables import read_or_empty, write_batch

STEP_SCHEMA = "change_id long, id string, op string, changed_at timestamp, batch_id long"
FOLLOWER_SCHEMA = "change_id long, next struct<changed_at: timestamp, change_id: long>, batch_id long"


def start_change_order(
    changes: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep every distinct change, without the profile, and the one that follows it.

    A batch writes the changes not seen before, then the followers of those and of the changes
    that they now follow. It reads only the people it names and replaces nothing; a batch run
    again after a stop writes the same rows in the same place.
    """
    spark = changes.sparkSession
    steps, followers = f"{out_path}/steps", f"{out_path}/followers"

    def sink(batch: DataFrame, batch_id: int) -> None:
        told = batch.select("change_id", "id", "op", "changed_at").dropDuplicates(["change_id"])
        seen = _table(spark, steps, STEP_SCHEMA).where(F.col("batch_id") < batch_id)
        write_batch(told.join(seen, "change_id", "left_anti"), steps, batch_id)
        stored = _table(spark, steps, STEP_SCHEMA).where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id)
        after = next_changes(stored.join(new.select("id").distinct(), "id", "left_semi"))
        after = after.select("change_id", "next")
        opened = after.join(new, "change_id", "left_semi")
        closed = after.join(new.select(F.struct("changed_at", "change_id").alias("next")), "next", "left_semi")
        write_batch(opened.unionByName(closed).distinct(), followers, batch_id)

    writer = changes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_or_empty(spark, path, spark.createDataFrame([], schema).schema)


def _later(time: str, days: int) -> Column:
    """``days`` times 24 hours after ``time``, whatever the time zone does meanwhile."""
    return F.timestamp_micros(F.unix_micros(time) + days * 86_400_000_000)


def _followed(spark: SparkSession, out_path: str) -> tuple[DataFrame, DataFrame]:
    """All changes, and each with its newest known follower in ``next`` (null for the last one)."""
    steps = _table(spark, f"{out_path}/steps", STEP_SCHEMA).drop("batch_id")
    told = _table(spark, f"{out_path}/followers", FOLLOWER_SCHEMA)
    newest = told.groupBy("change_id").agg(F.max(F.struct("batch_id", "next"))["next"].alias("next"))
    return steps, steps.join(newest, "change_id")


def read_returning_people(spark: SparkSession, out_path: str, max_days: int = 30) -> DataFrame:
    """People whose profile was deleted and who came back within ``max_days``: ``id, delete_id,
    deleted_at, return_id, returned_at``. Of several deletes in a row the last counts, of
    several changes after it the first."""
    steps, followed = _followed(spark, out_path)
    deletes = followed.where((F.col("op") == "delete") & (F.col("next.changed_at") <= _later("changed_at", max_days)))
    deletes = deletes.select(
        "id",
        F.col("change_id").alias("delete_id"),
        F.col("changed_at").alias("deleted_at"),
        F.col("next.change_id").alias("return_id"),
        F.col("next.changed_at").alias("returned_at"),
    )
    returns = steps.where(F.col("op") != "delete").select(F.col("change_id").alias("return_id"))
    return deletes.join(returns, "return_id", "left_semi").select(
        "id", "delete_id", "deleted_at", "return_id", "returned_at"
    )


RETURNING_PEOPLE_SQL = """
WITH once AS (SELECT DISTINCT change_id, id, op, changed_at FROM profile_changes),
pairs AS (
  SELECT id, change_id AS delete_id, changed_at AS deleted_at, op,
    lead(change_id) OVER w AS return_id, lead(changed_at) OVER w AS returned_at, lead(op) OVER w AS next_op
  FROM once WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id))
SELECT id, delete_id, deleted_at, return_id, returned_at FROM pairs
WHERE op = 'delete' AND next_op <> 'delete' AND epoch_us(returned_at) - epoch_us(deleted_at) <= 30 * 86400000000
"""


def read_quiet_people(spark: SparkSession, out_path: str, quiet_days: int = 90) -> DataFrame:
    """People without a change for ``quiet_days`` or more, now or at some time: ``id,
    last_changed_at, quiet_since`` and ``back_at`` (null while they are quiet). Now is the time of
    the latest change of anybody. Deleted people are not quiet."""
    steps, followed = _followed(spark, out_path)
    now = steps.agg(F.max("changed_at").alias("now"))
    quiet_since = _later("changed_at", quiet_days)
    known = followed.where(F.col("op") != "delete").join(F.broadcast(now), F.lit(True))  # a single row
    return known.where(F.coalesce("next.changed_at", "now") >= quiet_since).select(
        "id",
        F.col("changed_at").alias("last_changed_at"),
        quiet_since.alias("quiet_since"),
        F.col("next.changed_at").alias("back_at"),
    )


QUIET_PEOPLE_SQL = """
WITH once AS (SELECT DISTINCT change_id, id, op, changed_at FROM profile_changes),
pairs AS (
  SELECT id, op, changed_at AS last_changed_at, max(changed_at) OVER () AS now,
    lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS back_at FROM once)
SELECT id, last_changed_at, last_changed_at + INTERVAL 2160 HOURS AS quiet_since, back_at FROM pairs
WHERE op <> 'delete' AND epoch_us(coalesce(back_at, now)) - epoch_us(last_changed_at) >= 90 * 86400000000
"""
