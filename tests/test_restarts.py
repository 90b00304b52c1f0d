"""Streams over tables stored as folders, and jobs stopped amid a write."""

import shutil

from oracle_compare import canonical
from jobtrail.operators import metrics, models, quality
from jobtrail.schema import LINE_SCHEMA
from jobtrail.sources.lines import classify_lines
from jobtrail.sources.tables import read_profiles, read_profiles_json


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def test_lines_with_more_after_the_object_are_malformed(spark, tmp_out):
    # Made-up lines: each but the first two has something wrong at its end.
    good = '{"id": "a", "profile": null}'
    ends = ["", " ", " garbage", good, "]", "}", ",", '], ["x"', ', "b": 1', "} {"]
    lines = spark.createDataFrame([("f", i, good + e) for i, e in enumerate(ends)] + [("f", 99, "[]")], LINE_SCHEMA)
    got = {r.line_no: r.reason for r in classify_lines(lines).collect()}
    assert got == {i: None if i < 2 else "malformed" for i in [*range(len(ends)), 99]}
    lines.select("value").write.text(f"{tmp_out}/lines")
    read = read_profiles_json(spark, f"{tmp_out}/lines")
    assert read.count() == 11 and read.select("id").where("id IS NULL").count() == 9


def _people(spark, sf0001, jobs_of):
    schema = read_profiles(spark, sf0001).schema
    fields = ("fromDate", "location", "salary", "title", "toDate")
    rows = [(i, {"firstName": "a", "lastName": "b", "jobHistory": h and [dict(zip(fields, j)) for j in h]}) for i, h in jobs_of]
    return spark.createDataFrame(rows, schema)


def test_signed_years_and_missing_titles(spark, sf0001):
    people = _people(spark, sf0001, [("1", [("2019-01-02", "x", 1, None, None), ("+12019-01-01", "x", 1, "t", None), ("-2019-01-01", "x", 1, "t", None)])])
    assert [tuple(r) for r in metrics.most_popular_title_of_year(people, 2019).collect()] == [(None, 0)]
    assert metrics.most_popular_title_every_year(people).count() == 0


def test_null_histories_break_no_job_rule(spark, sf0001):
    people = _people(spark, sf0001, [("1", None), ("2", [])])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = {r.rule: r.failing for r in quality.validate_profiles(people).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert {k: v for k, v in got.items() if v} == {"no_jobs": 2}


def test_job_end_examples_have_a_known_outcome(spark, sf0001):
    scored = models.job_end_model(read_profiles(spark, sf0001)).collect()
    latest = max(r.start for r in scored)
    assert latest.year <= 2017 and {r.ended for r in scored} == {0.0, 1.0}
