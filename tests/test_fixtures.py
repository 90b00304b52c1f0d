"""Exact results on ten hand-made profiles covering ties, nulls and bad dates."""

import json

import pytest
from pyspark.sql import Row

from jobtrail.operators import careers, history, metrics, quality, rankings
from jobtrail.plans import exports
from jobtrail.schema import PROFILE_SCHEMA
from jobtrail.sources.tables import read_profiles_json

# Made-up people for the test; p09 carries a text that is not a date and a leap day.
PROFILES = [
    {"id": "p01", "profile": {"firstName": "Ana", "lastName": "Young", "jobHistory": [
        {"title": "analyst", "location": "Lima", "salary": 60000, "fromDate": "2015-01-10", "toDate": "2017-06-30"},
        {"title": "engineer", "location": "Oslo", "salary": 120000, "fromDate": "2019-03-01"}]}},
    {"id": "p02", "profile": {"firstName": "Ben", "lastName": "Young", "jobHistory": [
        {"title": "engineer", "location": "Lima", "salary": 120000, "fromDate": "2018-05-01", "toDate": None}]}},
    {"id": "p03", "profile": {"firstName": "Cy", "lastName": "Adams", "jobHistory": [
        {"title": "chef", "location": "Cork", "salary": 50000, "fromDate": "2014-01-01", "toDate": "2014-06-30"},
        {"title": "chef", "location": "Cork", "salary": 50000, "fromDate": "2014-07-01", "toDate": "2014-12-31"}]}},
    {"id": "p04", "profile": {"firstName": "Cy", "lastName": "Adams", "jobHistory": [
        {"title": "baker", "location": "Oslo", "salary": 50000, "fromDate": "2019-02-01", "toDate": ""}]}},
    {"id": "p05", "profile": {"firstName": "Di", "lastName": "Zane", "jobHistory": []}},
    {"id": "p06", "profile": {"firstName": "Ed", "lastName": "Zane"}},
    {"id": "p07", "profile": {"firstName": "Flo", "lastName": "Moss", "jobHistory": [
        {"title": "pilot", "location": "Bern", "salary": 200000, "fromDate": ""}]}},
    {"id": "p08", "profile": {"firstName": "Gus", "lastName": "Lee", "jobHistory": [
        {"title": "analyst", "location": "Lima", "salary": 80000, "fromDate": "2019-04-01"},
        {"title": "tutor", "location": "Lima", "fromDate": "2019-04-01"}]}},
    {"id": "p09", "profile": {"firstName": "Hal", "lastName": "Kim", "jobHistory": [
        {"title": "analyst", "location": "Oslo", "salary": 70000, "fromDate": "not-a-date", "toDate": "2016-02-29"}]}},
    {"id": "p10", "profile": {"firstName": "Ivy", "lastName": "Orr", "jobHistory": [
        {"title": "engineer", "location": "Oslo", "salary": 90000}]}},
]


@pytest.fixture(scope="module")
def profiles(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("fixtures") / "profiles.jsonl"
    path.write_text("\n".join(json.dumps(p) for p in PROFILES) + "\n")
    return read_profiles_json(spark, str(path)).cache()


def test_declared_layout_equals_inferred(spark, profiles, tmp_path_factory):
    path = tmp_path_factory.mktemp("infer") / "p.jsonl"
    path.write_text("\n".join(json.dumps(p) for p in PROFILES) + "\n")
    inferred = read_profiles_json(spark, str(path), schema=None)
    assert inferred.schema == PROFILE_SCHEMA
    assert profiles.schema == PROFILE_SCHEMA


def test_flat_and_current(profiles):
    jobs = history.flatten_job_history(profiles)
    assert jobs.count() == 11
    cur = sorted((r.id, r.title) for r in history.current_jobs(jobs).collect())
    assert cur == [("p01", "engineer"), ("p02", "engineer"), ("p08", "analyst"), ("p08", "tutor")]
    parsed = history.parse_job_dates(jobs).collect()
    assert {r.id for r in parsed if r.start_date is None} == {"p07", "p09", "p10"}
    assert sum(r.end_date is not None for r in parsed) == 4


def test_counts_and_means(profiles):
    assert metrics.record_count(profiles).first()[0] == 10
    assert metrics.avg_salary_overall(profiles).first()[0] == 89000.0
    assert metrics.currently_employed_count(profiles).first()[0] == 5
    rows = [(r.id, r.avg_salary) for r in metrics.avg_salary_per_profile(profiles).collect()]
    assert rows == [("p01", 90000.0), ("p02", 120000.0), ("p10", 90000.0), ("p07", 200000.0),
                    ("p08", 80000.0), ("p09", 70000.0), ("p03", 50000.0), ("p04", 50000.0)]


def test_most_popular_title(profiles):
    assert metrics.most_popular_title_of_year(profiles, 2019).collect() == [Row(title="analyst", job_title_count=1)]
    assert metrics.most_popular_title_of_year(profiles, 2014).collect() == [Row(title="chef", job_title_count=2)]
    assert metrics.most_popular_title_of_year(profiles, 1990).collect() == []


def test_pay_rankings(profiles):
    top = [(r.title, r.location, r.avg_salary_by_job_title, r.rank)
           for r in rankings.top_paying_title_locations(profiles).collect()]
    assert top == [("pilot", "Bern", 200000.0, 1), ("engineer", "Lima", 110000.0, 2),
                   ("engineer", "Oslo", 110000.0, 3), ("analyst", "Lima", 70000.0, 4),
                   ("analyst", "Oslo", 70000.0, 5)]
    bottom = [(r.title, r.location) for r in rankings.bottom_paying_title_locations(profiles).collect()]
    assert bottom == [("tutor", "Lima"), ("chef", "Cork"), ("baker", "Oslo"), ("analyst", "Lima"), ("analyst", "Oslo")]
    by_title = [(r.title, r.location) for r in rankings.bottom_paying_title_locations_by_title(profiles).collect()]
    assert by_title[1:3] == [("baker", "Oslo"), ("chef", "Cork")]


def test_top_earner_tie_orders(profiles):
    assert [r.id for r in rankings.current_top_earner(profiles).collect()] == ["p02"]
    assert [r.id for r in rankings.current_top_earner_by_start(profiles).collect()] == ["p01"]


def test_full_tie_keeps_both(spark, profiles):
    twin = spark.createDataFrame([Row(id="p02b", profile=profiles.where("id = 'p02'").first().profile)], PROFILE_SCHEMA)
    ids = sorted(r.id for r in rankings.current_top_earner(profiles.unionByName(twin)).collect())
    assert ids == ["p02", "p02b"]


def test_latest_job(profiles):
    rows = [(r.firstName, r.title, r.fromDate) for r in rankings.latest_job_per_profile(profiles).collect()]
    assert rows == [("Ana", "engineer", "2019-03-01"), ("Ben", "engineer", "2018-05-01"),
                    ("Ivy", "engineer", None), ("Flo", "pilot", ""), ("Gus", "analyst", "2019-04-01"),
                    ("Hal", "analyst", "not-a-date"), ("Cy", "chef", "2014-07-01"), ("Cy", "baker", "2019-02-01")]
    everyone = rankings.latest_job_per_profile(profiles, n=None)
    assert everyone.count() == 8


def test_best_paid_keeps_identical_rows(profiles):
    rows = sorted(((r.firstName, r.salary, r.year) for r in rankings.best_paid_job_per_profile(profiles).collect()),
                  key=repr)
    want = sorted([("Ana", 120000, 2019), ("Ben", 120000, 2018), ("Cy", 50000, 2014), ("Cy", 50000, 2014),
                   ("Cy", 50000, 2019), ("Flo", 200000, None), ("Gus", 80000, 2019), ("Hal", 70000, 2016),
                   ("Ivy", 90000, None)], key=repr)
    assert rows == want


def test_export_folders(spark, profiles, tmp_out):
    exports.export_best_paid_jobs_by_year(profiles, tmp_out)
    back = exports.read_best_paid_export(spark, tmp_out)
    assert back.count() == 9
    import os

    folders = sorted(d for d in os.listdir(tmp_out) if d.startswith("year="))
    assert folders == ["year=2014", "year=2016", "year=2018", "year=2019", "year=__HIVE_DEFAULT_PARTITION__"]
    files = [f for d in folders for f in os.listdir(os.path.join(tmp_out, d)) if f.endswith(".parquet")]
    assert files and all(f.endswith(".gz.parquet") for f in files)


def test_static_and_dynamic_overwrite(spark, tmp_out):
    first = spark.createDataFrame([("a", "b", 1, 2014), ("a", "b", 1, 2015), ("a", "b", 1, None)], exports.BEST_PAID_SCHEMA)
    second = spark.createDataFrame([("c", "d", 2, 2015)], exports.BEST_PAID_SCHEMA)
    static = f"{tmp_out}/static"
    exports.write_partitioned(first, static, "year")
    exports.write_partitioned(second, static, "year", "static")
    assert [tuple(r) for r in exports.read_best_paid_export(spark, static).collect()] == [("c", "d", 2, 2015)]
    dynamic = f"{tmp_out}/dynamic"
    exports.write_partitioned(first, dynamic, "year")
    exports.write_partitioned(second, dynamic, "year", "dynamic")
    got = sorted((tuple(r) for r in exports.read_best_paid_export(spark, dynamic).collect()), key=repr)
    assert got == sorted([("a", "b", 1, 2014), ("c", "d", 2, 2015), ("a", "b", 1, None)], key=repr)


def test_bad_lines_and_types(spark, tmp_out):
    # Made-up delivery: a broken line, a fractional salary and a null job.
    path = f"{tmp_out}/in.jsonl"
    with open(path, "w") as f:
        f.write('{broken\n')
        f.write('{"id":"x","profile":{"jobHistory":[{"salary":1000.5,"title":"t"}]}}\n')
        f.write('{"id":"y","profile":{"jobHistory":[null]}}\n')
    df = read_profiles_json(spark, path)
    assert metrics.record_count(df).first()[0] == 3
    jobs = history.flatten_job_history(df).collect()
    assert sorted((r.id, r.salary) for r in jobs) == [("x", None), ("y", None)]
    # x's job has no end, so x counts as employed; the null job of y does not.
    assert metrics.currently_employed_count(df).first()[0] == 1
    assert history.current_jobs(history.flatten_job_history(df)).count() == 0
    inferred = read_profiles_json(spark, path, schema=None)
    salary_type = inferred.schema["profile"].dataType["jobHistory"].dataType.elementType["salary"].dataType
    assert salary_type.typeName() == "double"
    with pytest.raises(Exception):
        read_profiles_json(spark, path, mode="FAILFAST").collect()


def test_empty_input(spark):
    empty = spark.createDataFrame([], PROFILE_SCHEMA)
    assert metrics.record_count(empty).first()[0] == 0
    assert metrics.currently_employed_count(empty).first()[0] == 0
    assert metrics.avg_salary_overall(empty).first()[0] is None
    assert rankings.top_paying_title_locations(empty).count() == 0
    assert rankings.best_paid_job_per_profile(empty).count() == 0


def test_career_edges(profiles):
    gaps = careers.employment_gaps(profiles).collect()
    assert [(r.id, str(r.gap_start), str(r.gap_end), r.gap_days) for r in gaps] == [
        ("p01", "2017-06-30", "2019-03-01", 609)]
    overlaps = {r.id: r.overlaps for r in careers.overlapping_jobs(profiles).collect()}
    assert overlaps == {"p08": 1}
    reasons = {r.id: r.reason for r in quality.profiles_without_jobs(profiles).collect()}
    assert reasons == {"p05": "empty_history", "p06": "null_history"}
    dups = quality.duplicate_profiles(profiles).collect()
    assert dups == []
    names = {(r.firstName, r.lastName): r.people for r in quality.namesake_groups(profiles).collect()}
    assert names == {("Cy", "Adams"): 2}


def test_invariants(profiles):
    employed = metrics.currently_employed_count(profiles).first()[0]
    assert employed <= metrics.record_count(profiles).first()[0]
    shuffled = profiles.repartition(3)
    a = sorted(map(tuple, rankings.best_paid_job_per_profile(shuffled).collect()), key=repr)
    b = sorted(map(tuple, rankings.best_paid_job_per_profile(profiles).collect()), key=repr)
    assert a == b
