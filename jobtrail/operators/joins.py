"""Joins in which a single key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that may meet in a task.
TASK_ROWS = 100_000


def join_spread(
    rows: DataFrame, keyed: DataFrame, key: str, by: str, count: str, how: str = "inner", task_rows: int = TASK_ROWS
) -> DataFrame:
    """``rows`` joined to ``keyed``, which has a row per ``key`` and in ``count`` about how many of ``rows`` have it.

    A key with more than ``task_rows`` rows is dealt over several tasks by the hash of column ``by``; its row
    of ``keyed`` goes to each of them. Only such keys are broadcast, and there are at most as many as
    ``rows`` has times ``task_rows``.
    """
    shares = F.ceil(F.col(count) / F.lit(task_rows)).cast("int")
    common = keyed.where(F.col(count) > task_rows).select(key, shares.alias("_shares"))
    share = F.coalesce(F.pmod(F.xxhash64(by), F.col("_shares")).cast("int"), F.lit(0))
    dealt = rows.join(F.broadcast(common), key, "left").withColumn("_share", share).drop("_shares")
    copies = F.explode(F.sequence(F.lit(0), F.greatest(shares, F.lit(1)) - 1))
    return dealt.join(keyed.withColumn("_share", copies), [key, "_share"], how).drop("_share")
