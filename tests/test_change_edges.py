"""Hand-made change feeds: ordering, ties, copies and deletes, batch and streaming."""

import datetime as dt

from pyspark.sql import functions as F

from jobtrail.operators import changes as C
from jobtrail.schema import CHANGE_SCHEMA, PROFILE_SCHEMA

T0 = dt.datetime(2020, 3, 1, 12, 0, 0)


def _person(name):
    return (name, [("2019-01-01", "Town", 100000, "role", None)], "Last")


def _feed(spark):
    # Made-up feed. p1: deleted, then an older update arrives late (must stay deleted).
    # p2: two changes at the same instant, the greater change_id wins. p3: updated
    # without an insert. p4: insert delivered twice. p5: only in the snapshot.
    rows = [
        (1, "p1", "update", T0, T0, "web", _person("A1")),
        (2, "p1", "delete", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2), "web", None),
        (3, "p1", "update", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=5), "app", _person("A2")),
        (4, "p2", "update", T0, T0, "app", _person("B1")),
        (5, "p2", "update", T0, T0 + dt.timedelta(minutes=1), "app", _person("B2")),
        (6, "p3", "update", T0, T0, "import", _person("C1")),
        (7, "p4", "insert", T0, T0, "web", _person("D1")),
        (7, "p4", "insert", T0, T0, "web", _person("D1")),
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def _snapshot(spark):
    rows = [("p1", _person("A0")), ("p2", _person("B0")), ("p5", _person("E0"))]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def _names(df):
    return {r.id: (r.profile.firstName if r.profile else None) for r in df.collect()}


WANT = {"p2": "B2", "p3": "C1", "p4": "D1", "p5": "E0"}


def test_batch_merge(spark):
    assert _names(C.apply_profile_changes(_snapshot(spark), _feed(spark))) == WANT


def test_snapshot_diff(spark):
    got = {r.id: r.status for r in C.profile_snapshot_diff(_snapshot(spark), _feed(spark)).collect()}
    assert got == {"p1": "removed", "p2": "changed", "p3": "added", "p4": "added"}


def test_history_and_lateness(spark):
    hist = {r.change_id: r for r in C.profile_version_history(_feed(spark)).collect()}
    assert len(hist) == 7
    assert hist[1].valid_to == T0 + dt.timedelta(hours=1) and not hist[1].is_current
    assert hist[3].valid_to == T0 + dt.timedelta(hours=2)
    assert hist[2].valid_to is None and not hist[2].is_current and hist[2].profile is None
    assert hist[5].is_current and hist[4].valid_to == T0
    late = {r.change_id: (r.late, r.out_of_order, r.delay_seconds) for r in C.late_profile_changes(_feed(spark)).collect()}
    # Change 3 came five days after it was made and after the newer change 2 of p1.
    assert late == {3: (True, True, 5 * 86400 - 3600)}


def test_counts_per_person(spark):
    got = {r.id: (r.changes, r.inserts, r.updates, r.deletes) for r in C.changes_per_profile(_feed(spark)).collect()}
    assert got == {"p1": (3, 0, 2, 1), "p2": (2, 0, 2, 0), "p3": (1, 0, 1, 0), "p4": (1, 1, 0, 0)}
    assert C.dedupe_profile_changes(_feed(spark)).where(F.col("change_id") == 7).count() == 1
