"""Sketches and sampling within their stated error, against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import approx, changes
from jobtrail.operators.history import flatten_job_history
from jobtrail.sources.tables import read_changes, read_profiles


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return read_profiles(spark, sf001)


def test_people_per_title(profiles):
    exact = {r.title: r.n for r in flatten_job_history(profiles).groupBy("title").agg(F.count_distinct("id").alias("n")).collect()}
    est = {r.title: r.people for r in approx.approx_people_per_title(profiles).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_people_changed_per_day(spark, sf001):
    ch = read_changes(spark, sf001)
    exact = {r.day: r.n for r in ch.groupBy(F.to_date("changed_at").alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    est = {r.day: r.people for r in changes.approx_people_changed_per_day(ch).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_salary_quantiles(profiles):
    by_title = defaultdict(list)
    for r in flatten_job_history(profiles).where("salary IS NOT NULL").select("title", "salary").collect():
        by_title[r.title].append(r.salary)
    got = {r.title: (r.p50, r.p90) for r in approx.approx_salary_quantiles_by_title(profiles).collect()}
    assert set(got) == set(by_title)
    for t, vals in by_title.items():
        vals.sort()
        n = len(vals)
        for p, v in zip((0.5, 0.9), got[t]):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (t, v)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_top_titles(profiles):
    counts = Counter(r.title for r in flatten_job_history(profiles).where("title IS NOT NULL").select("title").collect())
    n = sum(counts.values())
    got = {r.title: r.jobs for r in approx.approx_top_titles(profiles).collect()}
    assert len(got) <= 20
    assert all(t in got for t, c in counts.items() if c > 0.01 * n)
    assert all(abs(got[t] - counts[t]) <= 0.001 * n for t in got)


def test_sample_sizes_and_repeatability(profiles):
    s1 = approx.sample_jobs_by_location(profiles, 0.01, seed=3)
    rows = s1.collect()
    assert len(rows) == len(set(map(tuple, rows)))
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, approx.sample_jobs_by_location(profiles, 0.01, seed=3).collect()), key=repr)
    jobs = profiles.select("id", F.explode(F.array_distinct("profile.jobHistory")).alias("j"))
    n_loc = Counter(r.location for r in jobs.select("j.location").collect())
    got = Counter(r.location for r in rows)
    for loc, n in n_loc.items():
        f = 0.01
        assert abs(got.get(loc, 0) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1, loc
