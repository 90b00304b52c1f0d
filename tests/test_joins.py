"""Joins with a very common key."""

from collections import Counter

from pyspark.sql import functions as F

from jobtrail.operators.joins import join_spread


def test_rows_of_a_common_key_are_spread(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "common").otherwise(F.col("id").cast("string")).alias("key"))
    keyed = rows.where("id < 950").groupBy("key").agg(F.count(F.lit(1)).alias("n")).hint("merge")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        joined = join_spread(rows, keyed, "key", by="id", count="n", how="left", task_rows=20)
        got = joined.select("id", "key", "n", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted((r.id, r.n) for r in got) == [(i, 900 if i < 900 else 1 if i < 950 else None) for i in range(1000)]
    assert max(Counter(r.task for r in got if r.key == "common").values()) < 450
