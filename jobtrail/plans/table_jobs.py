"""One function per question, each taking ``(spark, base_dir)``.

``base_dir`` holds the stored tables as ``<name>.parquet`` (``profiles``,
``profile_changes``, ``profile_lines``). Functions that write keep their output under
the session's shared checkpoint folder and return the written table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.schema import PROFILE_SCHEMA, QUARANTINE_SCHEMA
from jobtrail.operators import (
    anonymity,
    approx,
    career_paths,
    careers,
    change_effects,
    changes,
    cleaning,
    communities,
    graphs,
    history,
    metrics,
    models,
    next_titles,
    pay_levels,
    quality,
    rankings,
    salaries,
    survival,
    title_spelling,
)
from jobtrail.plans import erasure, exports, ingest, layout, report
from jobtrail.sources import lines as line_parsing
from jobtrail.sources.tables import read_changes, read_lines, read_profiles
from jobtrail.workspace import scratch_path


def flatten_job_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat jobs of the stored profiles."""
    return history.flatten_job_history(read_profiles(spark, base_dir))


def parse_job_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat jobs with parsed start and end dates."""
    return history.parse_job_dates(flatten_job_history(spark, base_dir))


def current_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs held now."""
    return history.current_jobs(flatten_job_history(spark, base_dir))


def avg_salary_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary over all jobs."""
    return metrics.avg_salary_overall(read_profiles(spark, base_dir))


def avg_salary_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary of the first ten people by last name descending."""
    return metrics.avg_salary_per_profile(read_profiles(spark, base_dir))


def most_popular_title_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most started title of 2019."""
    return metrics.most_popular_title_of_year(read_profiles(spark, base_dir))


def most_popular_title_every_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most started title of every start year."""
    return metrics.most_popular_title_every_year(read_profiles(spark, base_dir))


def currently_employed_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with an open job."""
    return metrics.currently_employed_count(read_profiles(spark, base_dir))


def top_paying_title_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best-paid (title, location) pairs, ties by location."""
    return rankings.top_paying_title_locations(read_profiles(spark, base_dir))


def bottom_paying_title_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five worst-paid (title, location) pairs, ties by location."""
    return rankings.bottom_paying_title_locations(read_profiles(spark, base_dir))


def top_paying_title_locations_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best-paid pairs, ties by title."""
    return rankings.top_paying_title_locations_by_title(read_profiles(spark, base_dir))


def bottom_paying_title_locations_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five worst-paid pairs, ties by title."""
    return rankings.bottom_paying_title_locations_by_title(read_profiles(spark, base_dir))


def current_top_earner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-paid current job, ties by names."""
    return rankings.current_top_earner(read_profiles(spark, base_dir))


def current_top_earner_by_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-paid current job, ties by last name and start."""
    return rankings.current_top_earner_by_start(read_profiles(spark, base_dir))


def latest_job_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest started job of the first ten people."""
    return rankings.latest_job_per_profile(read_profiles(spark, base_dir))


def best_paid_job_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-paid job or jobs of every person with its year."""
    return rankings.best_paid_job_per_profile(read_profiles(spark, base_dir))


def top_titles_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three most common titles per location."""
    return rankings.top_titles_per_location(read_profiles(spark, base_dir))


def top_current_earners_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-paid current jobs per location."""
    return rankings.top_current_earners_per_location(read_profiles(spark, base_dir))


def read_profile_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered line as a profile record."""
    return line_parsing.read_profile_lines(read_lines(spark, base_dir))


def profile_record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile records in the delivered files."""
    return line_parsing.profile_record_count(read_lines(spark, base_dir))


def profile_lines_repeated_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids delivered on several lines."""
    return line_parsing.profile_lines_repeated_ids(read_lines(spark, base_dir))


def career_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title-to-title moves between consecutive jobs."""
    return careers.career_transitions(read_profiles(spark, base_dir))


def location_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Town-to-town moves between consecutive jobs."""
    return careers.location_moves(read_profiles(spark, base_dir))


def raise_on_job_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pay change between consecutive titles."""
    return careers.raise_on_job_change(read_profiles(spark, base_dir))


def employment_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaks of more than ninety days between jobs."""
    return careers.employment_gaps(read_profiles(spark, base_dir))


def overlapping_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of jobs held at the same time, per person."""
    return careers.overlapping_jobs(read_profiles(spark, base_dir))


def job_tenure_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of ended jobs per title."""
    return careers.job_tenure_by_title(read_profiles(spark, base_dir))


def employment_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """People employed at each month end, 2014 to 2019."""
    return careers.employment_by_month(read_profiles(spark, base_dir))


def start_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs begun each year and still held."""
    return careers.start_cohort_retention(read_profiles(spark, base_dir))


def starts_cube_location_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts by location and year with all subtotals."""
    return careers.starts_cube_location_year(read_profiles(spark, base_dir))


def title_starts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts and starters per title and year."""
    return careers.title_starts_by_year(read_profiles(spark, base_dir))


def profile_career_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One career summary row per person."""
    return careers.profile_career_summary(read_profiles(spark, base_dir))


def concurrent_current_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """People holding several current jobs."""
    return careers.concurrent_current_jobs(read_profiles(spark, base_dir))


def current_headcount_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and current jobs per location."""
    return careers.current_headcount_by_location(read_profiles(spark, base_dir))


def salary_by_title_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay statistics per title and location."""
    return salaries.salary_by_title_location(read_profiles(spark, base_dir))


def salary_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs per band of ten thousand."""
    return salaries.salary_histogram(read_profiles(spark, base_dir))


def salary_band_by_title_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary histogram per title and start year."""
    return salaries.salary_band_by_title_year(read_profiles(spark, base_dir))


def salary_percentiles_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile per title."""
    return salaries.salary_percentiles_by_title(read_profiles(spark, base_dir))


def salary_outliers_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Implausible salaries for their title."""
    return salaries.salary_outliers_by_title(read_profiles(spark, base_dir))


def salary_rank_within_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent rank of each job's pay within its title."""
    return salaries.salary_rank_within_title(read_profiles(spark, base_dir))


def salary_rollup_location_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and mean pay with location subtotals and a total."""
    return salaries.salary_rollup_location_title(read_profiles(spark, base_dir))


def title_salary_trend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pay per title and year beside the year before."""
    return salaries.title_salary_trend_by_year(read_profiles(spark, base_dir))


def moving_avg_salary_by_start_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean pay with a trailing three-month mean."""
    return salaries.moving_avg_salary_by_start_month(read_profiles(spark, base_dir))


def validate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of failures per data-quality rule."""
    return quality.validate_profiles(read_profiles(spark, base_dir))


def profiles_without_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with no job and why."""
    return quality.profiles_without_jobs(read_profiles(spark, base_dir))


def namesake_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names shared by several people."""
    return quality.namesake_groups(read_profiles(spark, base_dir))


def duplicate_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """People recorded twice with identical content."""
    return quality.duplicate_profiles(read_profiles(spark, base_dir))


def normalized_title_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job counts per folded title."""
    return quality.normalized_title_counts(read_profiles(spark, base_dir))


def dedupe_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change feed without re-delivered copies."""
    return changes.dedupe_profile_changes(read_changes(spark, base_dir))


def late_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes delivered late or out of order."""
    return changes.late_profile_changes(read_changes(spark, base_dir))


def changes_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change activity per person."""
    return changes.changes_per_profile(read_changes(spark, base_dir))


def changes_by_source_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily changes per channel and operation."""
    return changes.changes_by_source_day(read_changes(spark, base_dir))


def approx_people_changed_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated people changed per day."""
    return changes.approx_people_changed_per_day(read_changes(spark, base_dir))


def profile_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """People the feed added, removed or altered."""
    return changes.profile_snapshot_diff(read_profiles(spark, base_dir), read_changes(spark, base_dir))


def export_best_paid_jobs_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the best-paid jobs as gzip Parquet by year, replacing the output; read back."""
    path = scratch_path(spark, "best_paid_by_year")
    exports.export_best_paid_jobs_by_year(read_profiles(spark, base_dir), path)
    return exports.read_best_paid_export(spark, path)


def write_jobs_by_start_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flat jobs partitioned by start year; read back."""
    path = scratch_path(spark, "jobs_by_start_year")
    exports.write_jobs_by_start_year(read_profiles(spark, base_dir), path)
    return exports.read_jobs_by_start_year(spark, path)


def quarantine_bad_profile_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the bad delivered lines to their own table; read back."""
    path = scratch_path(spark, "quarantine")
    ingest.write_quarantine(read_lines(spark, base_dir), path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def ingest_profile_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the delivered lines into a profiles table (one record per id); read back."""
    root = scratch_path(spark, "ingest")
    ingest.ingest_profile_lines(read_lines(spark, base_dir), f"{root}/profiles", f"{root}/quarantine")
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{root}/profiles")


def append_ingested_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored profiles with the delivered people added or replaced; read back."""
    path = scratch_path(spark, "profiles_appended")
    ingest.append_ingested_profiles(
        read_profiles(spark, base_dir), read_lines(spark, base_dir), path
    )
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def incremental_ingest_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the incremental load twice over the delivered lines (the second run finds
    nothing new) and return the loaded records."""
    state = scratch_path(spark, "incremental")
    lines = read_lines(spark, base_dir)
    ingest.incremental_ingest_new_files(spark, lines, state)
    ingest.incremental_ingest_new_files(spark, lines, state)
    return ingest.read_ingested_records(spark, state)


def apply_profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into the snapshot and write the new table; read back."""
    path = scratch_path(spark, "profiles_merged")
    changes.apply_profile_changes(
        read_profiles(spark, base_dir), read_changes(spark, base_dir)
    ).write.mode("overwrite").parquet(path)
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def profile_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the type-2 history of every changed person; read back."""
    path = scratch_path(spark, "profile_versions")
    changes.profile_version_history(read_changes(spark, base_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def approx_people_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated people per title."""
    return approx.approx_people_per_title(read_profiles(spark, base_dir))


def approx_salary_quantiles_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile pay per title."""
    return approx.approx_salary_quantiles_by_title(read_profiles(spark, base_dir))


def approx_top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent titles."""
    return approx.approx_top_titles(read_profiles(spark, base_dir))


def sample_jobs_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """About one percent of the jobs of every location."""
    return approx.sample_jobs_by_location(read_profiles(spark, base_dir))


def title_transition_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title families linked by career moves."""
    return graphs.title_transition_components(read_profiles(spark, base_dir))


def title_transition_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of titles over career moves."""
    return graphs.title_transition_pagerank(read_profiles(spark, base_dir))


def coworker_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of people who worked together."""
    return graphs.coworker_components(read_profiles(spark, base_dir))


def salary_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out pay predictions."""
    return models.salary_model(read_profiles(spark, base_dir))


def job_end_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out chances that jobs end within two years."""
    return models.job_end_model(read_profiles(spark, base_dir))


def title_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title families by pay, tenure and spread."""
    return models.title_clusters(read_profiles(spark, base_dir))


def similar_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with nearly the same titles, linked for review."""
    return models.similar_profiles(read_profiles(spark, base_dir))


def infer_profile_lines_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The layout inferred from the delivered lines."""
    return line_parsing.infer_profile_lines_schema(read_lines(spark, base_dir))


def metrics_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ten standard metrics and the year export from one read of the profiles."""
    path = scratch_path(spark, "report_export")
    return report.run_metrics_report(read_profiles(spark, base_dir), path)


def current_headcount_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """People and current jobs per title."""
    return careers.current_headcount_by_title(read_profiles(spark, base_dir))


def pay_growth_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last known pay of each career."""
    return careers.pay_growth_per_profile(read_profiles(spark, base_dir))


def next_title_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three next titles per person, from the moves of others."""
    return next_titles.next_title_suggestions(read_profiles(spark, base_dir))


def job_events_from_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs added and removed by each change."""
    return change_effects.job_events_from_changes(read_profiles(spark, base_dir), read_changes(spark, base_dir))


def metrics_by_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline metrics as they stood at each month end of 2020."""
    return change_effects.metrics_by_month_end(read_profiles(spark, base_dir), read_changes(spark, base_dir))


def clean_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned profiles table, replacing its contents; read back."""
    path = scratch_path(spark, "profiles_cleaned")
    cleaning.clean_profiles(read_profiles(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def erase_deleted_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the tables without what they hold about deleted people; return the log."""
    path = scratch_path(spark, "erased")
    tables = [read(spark, base_dir) for read in (read_profiles, read_changes, read_lines)]
    erasure.erase_deleted_people(*tables, path)
    return spark.read.parquet(f"{path}/erasure_log.parquet")


def job_survival_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each title's jobs still held after each month."""
    return survival.job_survival_by_title(read_profiles(spark, base_dir))


def frequent_career_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title sequences that many people followed."""
    return career_paths.frequent_career_paths(read_profiles(spark, base_dir))


def misspelled_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rare titles within two edits of a much more common one."""
    return title_spelling.misspelled_titles(read_profiles(spark, base_dir))


def anonymous_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all jobs as ranges that each stand for at least ten people; read back."""
    path = scratch_path(spark, "anonymous_jobs")
    anonymity.anonymous_profiles(read_profiles(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def jobs_by_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flat jobs so that filters on title, town or start read few files; read back with
    the file of each row."""
    path = scratch_path(spark, "jobs_by_curve")
    layout.write_jobs_by_curve(read_profiles(spark, base_dir), path)
    return layout.read_with_file(spark, path)


def pay_shift_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which the pay level of a title changed."""
    return pay_levels.pay_shift_months(read_profiles(spark, base_dir))


def title_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of titles with more moves inside than expected by chance."""
    return communities.title_communities(read_profiles(spark, base_dir))
