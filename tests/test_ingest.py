"""Loading delivered lines: latest delivery wins, quarantine, incremental runs."""

import json
import os

import pytest

from plain_json_lines import classify
from oracle_compare import canonical

from jobtrail.plans import ingest
from jobtrail.schema import PROFILE_SCHEMA
from jobtrail.sources import lines as L
from jobtrail.sources.tables import read_lines, read_profiles


def _python_latest(raw, keep=(None,)):
    best = {}
    for r in raw:
        blank, reason, rid, prof = classify(r["value"])
        if blank or reason not in keep:
            continue
        key = (r["file_name"], r["line_no"])
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, prof)
    return {k: v[1] for k, v in best.items()}


def test_ingest_keeps_latest_delivery(spark, sf001, tmp_out):
    lines = read_lines(spark, sf001)
    ingest.ingest_profile_lines(lines, f"{tmp_out}/t", f"{tmp_out}/q")
    got = {r.id: r.asDict(recursive=True)["profile"] for r in spark.read.schema(PROFILE_SCHEMA).parquet(f"{tmp_out}/t").collect()}
    assert got == _python_latest([r.asDict() for r in lines.collect()])
    q = spark.read.parquet(f"{tmp_out}/q")
    assert q.count() == L.quarantine_bad_profile_lines(lines).count()
    # A rerun on the same lines writes the same table.
    ingest.ingest_profile_lines(lines, f"{tmp_out}/t", f"{tmp_out}/q")
    again = {r.id: r.asDict(recursive=True)["profile"] for r in spark.read.schema(PROFILE_SCHEMA).parquet(f"{tmp_out}/t").collect()}
    assert again == got


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_append_replaces_stored_people(spark, data_root, folder, tmp_out):
    base = os.path.join(data_root, folder)
    profiles, lines = read_profiles(spark, base), read_lines(spark, base)
    ingest.append_ingested_profiles(profiles, lines, tmp_out)
    out = {r.id: r.asDict(recursive=True)["profile"] for r in spark.read.schema(PROFILE_SCHEMA).parquet(tmp_out).collect()}
    delivered = _python_latest([r.asDict() for r in lines.collect()], keep=(None, "bad_profile"))
    stored = {r.id: r.asDict(recursive=True)["profile"] for r in profiles.collect()}
    want = dict(stored)
    want.update(delivered)
    assert out == want


def test_incremental_runs_in_any_split(spark, sf001, tmp_out):
    lines = read_lines(spark, sf001)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.where(lines.file_name.isin(files[: max(1, len(files) // 2)]))
    state = f"{tmp_out}/state"
    ingest.incremental_ingest_new_files(spark, first, state)
    # A run that stops after writing its records but before its log entry: made up by
    # writing records under a run id that never reaches the log.
    L.good_profile_lines(lines).write.mode("overwrite").parquet(f"{state}/records/run_id=stopped")
    ingest.incremental_ingest_new_files(spark, lines, state)
    ingest.incremental_ingest_new_files(spark, lines, state)
    got = ingest.read_ingested_records(spark, state)
    want = L.good_profile_lines(lines)
    assert canonical([tuple(r) for r in got.collect()]) == canonical([tuple(r) for r in want.collect()])


def test_repeated_ids_versions(spark, tmp_out):
    # Made-up deliveries of one person: same content with other key order, then a change.
    same_a = json.dumps({"id": "a", "profile": {"firstName": "X", "lastName": "Y", "jobHistory": []}})
    same_b = '{"profile": {"jobHistory": [], "lastName": "Y", "firstName": "X"}, "id": "a"}'
    other = json.dumps({"id": "a", "profile": {"firstName": "Z", "lastName": "Y", "jobHistory": []}})
    df = spark.createDataFrame([("f1", 1, same_a), ("f2", 1, same_b), ("f3", 1, other), ("f3", 2, '{"id":"b"}')],
                               "file_name string, line_no long, value string")
    got = [tuple(r) for r in L.profile_lines_repeated_ids(df).collect()]
    assert got == [("a", 3, 2)]
