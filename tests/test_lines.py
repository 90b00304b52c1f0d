"""Delivered-line parsing against a plain-Python json.loads reading of every line."""

import os

import pytest
from plain_json_lines import classify, is_blank

from jobtrail.schema import LINE_SCHEMA
from jobtrail.sources import lines as L
from jobtrail.sources.tables import read_lines


def _rows_by_key(df):
    return {(r["file_name"], r["line_no"]): r.asDict(recursive=True) for r in df.collect()}


def _expected(raw):
    return {(r["file_name"], r["line_no"]): (r["value"], classify(r["value"])) for r in raw}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classification_matches_python(spark, data_root, folder):
    lines = read_lines(spark, os.path.join(data_root, folder))
    raw = [r.asDict() for r in lines.collect()]
    want = _expected(raw)
    got = _rows_by_key(L.classify_lines(lines))
    assert set(got) == set(want)
    for key, (value, (blank, reason, rid, prof)) in want.items():
        g = got[key]
        assert g["blank"] == blank, (key, value)
        assert g["reason"] == reason, (key, value, g["reason"])
        if not blank and reason != "malformed":
            assert g["id"] == rid, (key, value)
            assert g["profile"] == prof, (key, value)


def test_record_count_counts_non_blank_lines(spark, sf001):
    lines = read_lines(spark, sf001)
    want = sum(1 for r in lines.collect() if not is_blank(r["value"]))
    assert L.profile_record_count(lines).first()["record_count"] == want


def test_made_up_lines(spark):
    # Lines made up for the test: odd JSON shapes a delivery may carry.
    rows = [
        ("f", 1, '{"id":"a","profile":{"firstName":"X","jobHistory":[{"salary":85000.5,"title":"t"},{"salary":"85000"},{"salary":85000},null,5],"lastName":"Y"},"extra":1}'),
        ("f", 2, '﻿{"id":"b","profile":null}  \r'),
        ("f", 3, "[1,2]"),
        ("f", 4, "{broken"),
        ("f", 5, "   \t"),
        ("f", 6, '{"id":5}'),
        ("f", 7, '{"id":"c","profile":"x"}'),
        ("f", 8, '{"id":"","profile":{}}'),
        ("f", 9, '{"profile":{"firstName":"\\u00e9"},"id":"d"}'),
        ("f", 10, '{"id":"first","id":"last","profile":{"lastName":"A","lastName":"B"}}'),
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = _rows_by_key(L.classify_lines(df))
    for f, n, v in rows:
        blank, reason, rid, prof = classify(v)
        g = got[(f, n)]
        assert (g["blank"], g["reason"]) == (blank, reason), v
        if not blank and reason != "malformed":
            assert g["id"] == rid and g["profile"] == prof, v
    jobs = got[("f", 1)]["profile"]["jobHistory"]
    assert [j and j["salary"] for j in jobs] == [None, None, 85000, None, None]
    assert got[("f", 9)]["profile"]["firstName"] == "é"
    q = {(r["line_no"], r["reason"]) for r in L.quarantine_bad_profile_lines(df).collect()}
    assert q == {(3, "malformed"), (4, "malformed"), (6, "missing_id"), (7, "bad_profile"), (8, "missing_id")}
