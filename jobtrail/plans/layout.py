"""Storing jobs so that filters on different columns each read few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.operators.history import flatten_job_history
from jobtrail.workspace import stored

CURVE_FIELDS = ["fromDate", "location", "title"]
#: Rows a Spark partition can number with ``monotonically_increasing_id``.
PARTITION_ROWS = 1 << 33


def cut_points(rows: DataFrame, columns: list[str], parts: int, sample_rows: int) -> dict[str, list]:
    """Values that cut each column into up to ``parts`` ranges with about equally many rows, found on a
    sample of about ``sample_rows`` rows."""
    share = min(1.0, sample_rows / max(rows.count(), 1))
    sample = rows.select(columns).sample(share, seed=7).toPandas()
    out = {}
    for c in columns:
        values = sorted(sample[c].dropna())
        out[c] = sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []
    return out


def curve_position(cuts: dict[str, list], bits: int) -> Column:
    """Place of a row on a Z-order curve: the bits of its range numbers, dealt in turn. Nulls
    lie in the first range of a column."""
    place = F.lit(0).cast("long")
    for i, (column, points) in enumerate(cuts.items()):
        above = [F.coalesce((F.col(column) >= p).cast("long"), F.lit(0)) for p in points]
        number = reduce(Column.__add__, above, F.lit(0).cast("long"))
        for bit in range(bits):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1))
            place = place + F.shiftleft(one, bit * len(cuts) + len(cuts) - 1 - i)
    return place


def write_in_equal_files(rows: DataFrame, order: list[str], path: str, files: int) -> None:
    """Overwrite ``path`` with ``rows`` in ``files`` Parquet files of equal size (one row more or less), each
    holding neighbours in ``order``; fewer rows than that get a file each. Columns that
    start with ``_`` only order the rows.

    Sorted rows are stored with their place within a partition; adding the sizes of the partitions
    before it gives the place overall, without sorting in one task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    part = F.floor(F.col("_at") / PARTITION_ROWS).alias("_part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))  # one row per partition
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = placed.count()
    files = max(1, min(files, total))
    number = F.floor((F.col("_before") + F.pmod("_at", F.lit(PARTITION_ROWS))) * files / F.lit(max(total, 1)))
    numbered = placed.withColumn("_part", part).join(sizes.select("_part", before.alias("_before")), "_part")
    numbered = numbered.repartitionById(files, number.cast("int")).sortWithinPartitions("_at")
    numbered.select([c for c in rows.columns if not c.startswith("_")]).write.mode("overwrite").parquet(path)


def write_jobs_by_curve(
    profiles: DataFrame, path: str, files: int = 64, bits: int = 4, sample_rows: int = 100_000
) -> None:
    """Write the flat jobs so that a filter on title, location or start alone reads few files.

    Each of the three columns is cut into ``2 ** bits`` ranges of about equally many jobs. Jobs are ordered
    along a Z-order curve through these ranges, and every file holds an equal stretch of it, so each file spans
    a small range of every column and Parquet's column statistics rule out most of them. The ranges
    are found on a sample; that touches only how many files a filter reads.
    """
    jobs = flatten_job_history(profiles)
    cuts = cut_points(jobs, CURVE_FIELDS, 1 << bits, sample_rows)
    order = ["_curve", *CURVE_FIELDS, "id", "salary", "toDate"]
    write_in_equal_files(jobs.withColumn("_curve", curve_position(cuts, bits)), order, path, files)


def read_with_file(spark: SparkSession, path: str) -> DataFrame:
    """A written table with ``file``, the name of the file that holds the row."""
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
