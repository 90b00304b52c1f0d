"""Where jobs keep intermediate and output tables they create themselves.

On a cluster this must be shared storage that every executor and the driver reach,
and it is the folder the cluster names in ``spark.checkpoint.dir``. The library reads
that setting from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir"
        )
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for ``name``."""
    return f"{checkpoint_root(spark)}/jobtrail/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame that
    reads it back, so iterative jobs keep short plans and survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where a costly result is read more than once: a lost executor then costs a
    reread, and the table's measured size guides later joins. ``compression`` is a Parquet
    codec; without one, that of the session is used.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
