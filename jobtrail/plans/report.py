"""The standard metrics report: the ten headline metrics and the year export in one run.

The profiles are read once and kept (memory, spilling to disk) for the duration of the
report, so every metric scans the kept copy instead of the source.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.operators import metrics, rankings
from jobtrail.plans import exports
from jobtrail.workspace import cut_lineage


def metrics_report(profiles: DataFrame, year: int = 2019) -> dict[str, DataFrame]:
    """The ten standard metrics of ``profiles`` by name (lazy DataFrames)."""
    return {
        "record_count": metrics.record_count(profiles),
        "avg_salary_per_profile": metrics.avg_salary_per_profile(profiles),
        "avg_salary_overall": metrics.avg_salary_overall(profiles),
        "top_paying_title_locations": rankings.top_paying_title_locations(profiles),
        "bottom_paying_title_locations": rankings.bottom_paying_title_locations(profiles),
        "currently_employed_count": metrics.currently_employed_count(profiles),
        "latest_job_per_profile": rankings.latest_job_per_profile(profiles),
        "current_top_earner": rankings.current_top_earner(profiles),
        "most_popular_title_of_year": metrics.most_popular_title_of_year(profiles, year),
        "best_paid_jobs_per_year": rankings.best_paid_job_per_profile(profiles)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("jobs")),
    }


def run_metrics_report(profiles: DataFrame, export_path: str, year: int = 2019) -> DataFrame:
    """Write the best-paid-jobs export to ``export_path`` and return every metric as
    rows ``metric, result`` (``result`` a JSON object of one result row).

    The returned DataFrame is materialised before the kept profiles are released."""
    kept = profiles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        exports.export_best_paid_jobs_by_year(kept, export_path)
        parts = []
        for name, df in metrics_report(kept, year).items():
            parts.append(
                df.select(
                    F.lit(name).alias("metric"),
                    F.to_json(F.struct(*df.columns)).alias("result"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return cut_lineage(out)
    finally:
        kept.unpersist()
