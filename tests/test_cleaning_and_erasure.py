"""Cleaned profiles and erasure, against plain Python over the same tables."""

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from plain_json_lines import classify

from jobtrail.operators.changes import apply_profile_changes
from jobtrail.operators.cleaning import clean_profiles
from jobtrail.plans.erasure import erase_deleted_people
from jobtrail.schema import PROFILE_SCHEMA
from jobtrail.sources.tables import read_changes, read_lines, read_profiles


def tidy(text):
    return " ".join(unicodedata.normalize("NFC", text or "").split()) or None


def date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def expected_people(people):
    jobs = [j for p in people for j in (p["profile"] or {}).get("jobHistory") or [] if j]
    spelling = {}
    for field in ("title", "location"):
        counts = Counter(tidy(j[field]) for j in jobs)
        for text, n in sorted(((t, n) for t, n in counts.items() if t), key=lambda c: (-c[1], c[0])):
            spelling.setdefault((field, text.lower()), text)
    clean = lambda j, f: spelling.get((f, (tidy(j[f]) or "").lower()))
    pay = defaultdict(list)
    for j in jobs:
        if j["salary"] is not None:
            pay[clean(j, "title")].append(j["salary"])
    median = {t: sorted(s)[(len(s) - 1) // 2] for t, s in pay.items()}
    out = {}
    for p in people:
        profile = p["profile"] or {}
        rows = set()
        for j in filter(None, profile.get("jobHistory") or []):
            title, salary = clean(j, "title"), j["salary"]
            if salary is not None and (salary <= 0 or salary >= 10 * median[title]):
                salary = None
            rows.add((date(j["fromDate"]), date(j["toDate"]), title, clean(j, "location"), salary, j["toDate"] is None))
        rows = sorted(rows, key=lambda r: [(v is not None, v) if v is not None else (False,) for v in r])
        out[p["id"]] = (tidy(profile.get("firstName")), tidy(profile.get("lastName")), rows)
    return out


def cleaned(df):
    order = ["start_date", "end_date", "title", "location", "salary", "current"]
    return {r.id: (r.firstName, r.lastName, [tuple(j[f] for f in order) for j in r.jobs]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaned_tables(spark, data_root, folder):
    profiles = read_profiles(spark, os.path.join(data_root, folder))
    assert cleaned(clean_profiles(profiles)) == expected_people([r.asDict(recursive=True) for r in profiles.collect()])


def test_cleaning_of_made_up_people(spark):
    # Made-up people with untidy texts, bad dates and implausible pay.
    job = lambda title, salary, start="2019-01-01", end=None: (start, "Café  Town", salary, title, end)
    rows = [
        ("a", (" Ann  B ", [job("Data  Clerk", 10), job("data clerk", 10), None, job("DATA CLERK ", 100)], "")),
        ("b", (None, [job("data clerk", 0, "2019-02-30", ""), job(None, 5), job("  ", 50)], "X")),
        ("c", None),
        ("d", ("D", None, "D")),
    ]
    profiles = spark.createDataFrame(rows, PROFILE_SCHEMA)
    got = cleaned(clean_profiles(profiles))
    assert got == expected_people([r.asDict(recursive=True) for r in profiles.collect()])
    first = dt.date(2019, 1, 1)
    assert got["a"] == ("Ann B", None, [(first, None, "data clerk", "Café Town", s, True) for s in (None, 10)])
    assert got["c"] == (None, None, [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_and_its_rerun(spark, data_root, tmp_out, folder):
    base = os.path.join(data_root, folder)
    tables = [read(spark, base) for read in (read_profiles, read_changes, read_lines)]
    people, changes, lines = ([r.asDict(recursive=True) for r in t.collect()] for t in tables)
    last = {c["id"]: c["op"] for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"]))}
    gone = {i for i, op in last.items() if op == "delete"}
    owner = lambda line: classify(line["value"])[2]
    want = [
        Counter(p["id"] for p in people if p["id"] in gone),
        Counter(c["id"] for c in changes if c["id"] in gone and c["op"] != "delete"),
        Counter(owner(x) for x in lines if owner(x) in gone),
    ]
    out, again = f"{tmp_out}/first", f"{tmp_out}/again"
    erase_deleted_people(*tables, out)
    log = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{out}/erasure_log.parquet").collect()}
    assert log == {i: tuple(w[i] for w in want) for i in gone} and gone
    written = [read(spark, out) for read in (read_profiles, read_changes, read_lines)]
    for before, after, removed in zip(tables, written, want):
        assert after.columns == before.columns
        assert after.count() == before.count() - removed.total()
        assert after.exceptAll(before).isEmpty()
    assert apply_profile_changes(*written[:2]).exceptAll(apply_profile_changes(*tables[:2])).isEmpty()
    erase_deleted_people(*written, again)
    assert {tuple(r)[1:] for r in spark.read.parquet(f"{again}/erasure_log.parquet").collect()} == {(0, 0, 0)}
