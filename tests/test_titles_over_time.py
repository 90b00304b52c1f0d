"""Survival, career paths and title spelling against plain-Python versions."""

import datetime as dt
import itertools
import random
import re
import unicodedata
from collections import Counter

import pytest

from jobtrail.operators import career_paths, survival, title_spelling
from jobtrail.schema import PROFILE_SCHEMA
from jobtrail.sources.tables import read_profiles


def day(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def fold(text):
    return " ".join(unicodedata.normalize("NFC", text or "").split()).lower()


def histories(profiles):
    return [[j for j in (r.profile.jobHistory or []) if j] if r.profile else [] for r in profiles.collect()]


def plain_survival(people, as_of):
    times = {}
    for job in itertools.chain.from_iterable(people):
        start, end = day(job.fromDate), day(job.toDate)
        if start and start <= as_of and (job.toDate is None or (end and end >= start)):
            over = end is not None and end <= as_of
            last = end if over else as_of
            times.setdefault(job.title, []).append(((last.year - start.year) * 12 + last.month - start.month, over))
    out = {}
    for title, jobs in times.items():
        share = 1.0
        for month in range(max(t for t, _ in jobs) + 1):
            at_risk = sum(t >= month for t, _ in jobs)
            ended = sum(over and t == month for t, over in jobs)
            share *= 1 - ended / at_risk
            out[title, month] = (at_risk, ended, pytest.approx(share, abs=1e-9))
    return out


@pytest.mark.parametrize("as_of", [dt.date(2019, 12, 31), dt.date(2016, 2, 29)])
def test_survival(spark, sf0001, as_of):
    profiles = read_profiles(spark, sf0001)
    got = survival.job_survival_by_title(profiles, as_of).collect()
    assert {(r.title, r.month): (r.at_risk, r.ended, r.survival) for r in got} == plain_survival(histories(profiles), as_of)


def table(spark, careers):
    """Made-up people: each career is a list of (start, title, end)."""
    rows = [(str(i), ("F", [(a, "L", 1, t, b) for a, t, b in jobs], "L")) for i, jobs in enumerate(careers)]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_survival_does_not_depend_on_the_order_of_jobs(spark):
    jobs = [("2019-01-01", "a", e) for e in ("2019-03-01", None, "2019-03-31", "2020-05-01", "2019-08-01", "", "2018-01-01")]
    results = []
    for order in (jobs, jobs[::-1]):
        rows = survival.job_survival_by_title(table(spark, [order[:3], order[3:]])).collect()
        results.append(sorted((r.month, r.at_risk, r.ended, round(r.survival, 9)) for r in rows))
    assert results[0] == results[1]
    assert results[0][:4] == [(0, 5, 0, 1.0), (1, 5, 0, 1.0), (2, 5, 2, 0.6), (3, 3, 0, 0.6)]
    assert results[0][-1] == (11, 2, 0, 0.4)


def plain_paths(careers, least):
    """Every path of two or more titles followed by at least ``least`` people, grown depth first."""
    found = {}

    def grow(path, rests):
        counts = Counter(t for rest in rests for t in set(rest))
        for title in (t for t, n in counts.items() if n >= least):
            if path:
                found[*path, title] = counts[title]
            grow((*path, title), [r[r.index(title) + 1 :] for r in rests if title in r])

    grow((), careers)
    return found


def plain_steps(people):
    careers = [sorted((day(j.fromDate), fold(j.title)) for j in jobs if day(j.fromDate) and fold(j.title)) for jobs in people]
    return [[t for _, t in steps] for steps in careers if steps]


@pytest.mark.parametrize("min_people,min_share", [(5, 0.001), (1, 0.02)])
def test_paths(spark, sf0001, min_people, min_share):
    profiles = read_profiles(spark, sf0001)
    steps = plain_steps(histories(profiles))
    want = plain_paths(steps, max(min_people, min_share * len(steps)))
    got = career_paths.frequent_career_paths(profiles, min_people, min_share).collect()
    assert {tuple(r.path): r.people for r in got} == want and want
    assert len(got) == len(want) and all(r.steps == len(r.path) for r in got)


def test_paths_have_no_longest_length_and_shorter_ones_are_no_rarer(spark):
    long = [(f"2001-01-{i + 1:02}", "ABCDEFGHIJKL"[i], None) for i in range(12)]
    other = [("2001-01-01", " b ", None), ("2001-01-02", "B", None), ("never", "c", None), ("2001-01-03", None, None)]
    got = career_paths.frequent_career_paths(table(spark, [long, long[::-1], long, other, []]), 2).collect()
    people = {tuple(r.path): r.people for r in got}
    assert people[tuple("abcdefghijkl")] == 3 and len(people) == 2**12 - 13
    assert ("b", "b") not in people
    for path, n in people.items():
        assert all(people[path[:i] + path[i + 1 :]] >= n for i in range(len(path)) if len(path) > 2)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_misspellings(people, ratio, most=2):
    jobs = Counter(fold(j.title) for j in itertools.chain.from_iterable(people))
    del jobs[""]
    near = ((a, b) for a in jobs for b in jobs if a != b and jobs[b] >= ratio * jobs[a] and abs(len(a) - len(b)) <= most)
    return {(a, jobs[a], b, jobs[b], n) for a, b in near if (n := edits(a, b)) <= most}


@pytest.mark.parametrize("ratio", [2, 10])
def test_misspellings(spark, sf0001, ratio):
    profiles = read_profiles(spark, sf0001)
    got = title_spelling.misspelled_titles(profiles, min_ratio=ratio).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_misspellings(histories(profiles), ratio)


def test_misspellings_of_short_long_and_odd_titles(spark):
    rng = random.Random(3)
    titles = ["é", "\U0001f600a", "a", "bc", "  A  b ", "x" * 300, "x" * 299, "y" + "x" * 298 + "z", "x" * 297, None, ""]
    for _ in range(60):
        titles.append("".join(rng.choices("ab", k=rng.randint(1, 12))))
    careers = [[("2001-01-01", t, None)] * rng.choice([1, 2, 6]) for t in titles]
    profiles = table(spark, careers)
    got = title_spelling.misspelled_titles(profiles, min_ratio=2, length=5).collect()
    assert {tuple(r) for r in got} == plain_misspellings(histories(profiles), 2) and got
