"""Jobs that shuffle and store no more than they need."""

from jobtrail.operators.careers import career_transitions
from jobtrail.operators.change_effects import job_events_from_changes
from jobtrail.operators.changes import next_changes
from jobtrail.schema import PROFILE_SCHEMA
from jobtrail.sources.tables import read_changes, read_profiles


def test_job_events_shuffle_no_single_jobs(spark, sf0001):
    events = job_events_from_changes(read_profiles(spark, sf0001), read_changes(spark, sf0001))
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_moves_are_dealt_by_person(spark):
    # Made-up people: repeated moves, one person stored twice, one without an id, and jobs without title or date.
    job = lambda year, title: (f"{year}-01-01" if year else None, "Town", 5, title, None)
    careers = [
        ("a", [job(2010, "x"), job(2011, "y"), job(2012, "x"), job(2013, "y")]),
        ("b", [job(2010, "x"), job(2011, "y")]),
        ("b", [job(2015, "x"), job(2016, "y"), job(2017, None), None]),
        (None, [job(2010, "x"), job(2011, "y")]),
        ("c", [job(2010, None), job(None, "z"), job(2011, None)]),
        ("d", []),
        ("e", None),
    ]
    found = career_transitions(spark.createDataFrame([(i, ("F", jobs, "L")) for i, jobs in careers], PROFILE_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" in plan and plan.count("Exchange") == 2
    got = {(r.from_title, r.to_title): (r.moves, r.people) for r in found.collect()}
    assert got == {("x", "y"): (5, 2), ("y", "x"): (1, 1), ("y", None): (1, 1), (None, None): (1, 1)}
