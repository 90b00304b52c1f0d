"""Physical plans: no Python in the hot path, pushdown, early top-k and rank cuts."""

import pytest

from jobtrail.operators import careers, metrics, rankings, salaries
from jobtrail.sources.tables import read_profiles


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return read_profiles(spark, sf001)


@pytest.mark.parametrize(
    "build",
    [
        metrics.avg_salary_overall,
        metrics.avg_salary_per_profile,
        rankings.top_paying_title_locations,
        rankings.current_top_earner,
        rankings.latest_job_per_profile,
        rankings.best_paid_job_per_profile,
        careers.career_transitions,
        careers.overlapping_jobs,
        careers.employment_by_month,
        salaries.salary_percentiles_by_title,
    ],
)
def test_no_python_evaluation(profiles, build):
    plan = _plan(build(profiles))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_without_full_sort(profiles):
    assert "TakeOrderedAndProject" in _plan(metrics.avg_salary_per_profile(profiles))
    assert "TakeOrderedAndProject" in _plan(rankings.latest_job_per_profile(profiles))


def test_rank_cut_before_exchange(profiles):
    plan = _plan(rankings.current_top_earner(profiles))
    assert "WindowGroupLimit" in plan


def test_partial_aggregation(profiles):
    plan = _plan(careers.title_starts_by_year(profiles))
    assert "partial_count" in plan


def test_per_person_work_needs_no_shuffle(profiles):
    # Only the round-robin spread of an under-split scan may appear; nothing is
    # exchanged by key.
    for build in (rankings.best_paid_job_per_profile, careers.overlapping_jobs, careers.employment_gaps):
        plan = _plan(build(profiles))
        assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_column_pruning(profiles):
    plan = _plan(metrics.currently_employed_count(profiles))
    assert "ReadSchema" in plan and "firstName" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_start_year_table_prunes_by_year(spark, sf0001, tmp_out):
    from pyspark.sql import functions as F

    from jobtrail.plans import exports

    exports.write_jobs_by_start_year(read_profiles(spark, sf0001), tmp_out)
    table = exports.read_jobs_by_start_year(spark, tmp_out)
    one_year = table.where(F.col("start_year") == 2018)
    plan = _plan(one_year)
    assert "PartitionFilters: [isnotnull(start_year" in plan and "= 2018" in plan
    assert one_year.count() == table.where("start_year = 2018").count() > 0
    assert table.where(F.col("start_year").isNull()).count() > 0
