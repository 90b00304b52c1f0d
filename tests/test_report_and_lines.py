"""The one-pass report against the single operators; repeated ids and schema inference
against plain-Python readings of the lines."""

import json
from collections import defaultdict

from plain_json_lines import classify

from jobtrail.operators import metrics, rankings
from jobtrail.plans import exports, report
from jobtrail.sources import lines as L
from jobtrail.sources.tables import read_lines, read_profiles


def _json_rows(df):
    return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect())


def test_report_equals_single_operators(spark, sf001, tmp_out):
    profiles = read_profiles(spark, sf001)
    out = report.run_metrics_report(profiles, tmp_out)
    got = defaultdict(list)
    for r in out.collect():
        got[r.metric].append(json.dumps(json.loads(r.result), sort_keys=True))
    singles = report.metrics_report(profiles)
    assert set(got) == set(singles) and len(singles) == 10
    for name, df in singles.items():
        want = sorted(json.dumps(json.loads(x), sort_keys=True) for x in [r.value for r in df.selectExpr("to_json(struct(*)) AS value").collect()])
        assert sorted(got[name]) == want, name
    assert exports.read_best_paid_export(spark, tmp_out).count() == rankings.best_paid_job_per_profile(profiles).count()
    assert metrics.record_count(profiles).first()[0] == profiles.count()


def test_repeated_ids_against_python(spark, sf001):
    lines = read_lines(spark, sf001)
    seen = defaultdict(list)
    for r in lines.collect():
        blank, reason, rid, prof = classify(r.value)
        if not blank and reason != "malformed" and rid is not None:
            seen[rid].append(json.dumps(prof, sort_keys=True))
    want = {k: (len(v), len(set(v))) for k, v in seen.items() if len(v) >= 2}
    got = {r.id: (r.lines, r.versions) for r in L.profile_lines_repeated_ids(lines).collect()}
    assert got == want


def test_inferred_layout_reads_every_object(spark, sf001):
    lines = read_lines(spark, sf001)
    row = L.infer_profile_lines_schema(lines).first()
    objects = 0
    for r in lines.collect():
        blank, reason, _, _ = classify(r.value)
        objects += (not blank) and reason != "malformed"
    assert row.lines == objects
    for field in ("id", "profile", "jobHistory", "fromDate", "salary", "title", "toDate"):
        assert field in row.schema


def test_layout_is_inferred_from_the_lines_that_are_one_object(spark):
    # Made-up lines: a repeated key is allowed, text after the object is not.
    texts = ['{"id": "a"}', '{"id": "a", "id": "b"}', '{"id": 1.5} more', '{"x": 1}{"y": 2}', "[]", ""]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, value string")
    spark.conf.unset(L.REPEATED_KEYS)
    first = L.infer_profile_lines_schema(lines).first()
    L.classify_lines(lines).collect()
    assert first == L.infer_profile_lines_schema(lines).first() and first.lines == 2
    assert "id: STRING" in first.schema and "x" not in first.schema
