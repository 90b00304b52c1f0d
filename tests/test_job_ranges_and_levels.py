"""Anonymous job ranges, jobs stored along a curve, and pay levels, against plain-Python versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobtrail.operators import anonymity
from jobtrail.operators.anonymity import FIELDS, anonymous_profiles
from jobtrail.operators.history import flatten_job_history
from jobtrail.operators.pay_levels import level_starts, pay_shift_months
from jobtrail.plans.layout import CURVE_FIELDS, read_with_file, write_jobs_by_curve
from jobtrail.schema import PROFILE_SCHEMA
from jobtrail.sources.tables import read_profiles
from test_titles_over_time import day


def people(spark, careers):
    """Made-up people: each career is a list of (start, town, pay, title), or None for a null job."""
    jobs = [[j and (*j, None) for j in career] for career in careers]
    return spark.createDataFrame([(str(i), ("F", career, "L")) for i, career in enumerate(jobs)], PROFILE_SCHEMA)


def plain_jobs(profiles):
    for r in profiles.collect():
        for j in (r.profile and r.profile.jobHistory) or []:
            if j:
                yield r.id, (j.title, j.location, day(j.fromDate), j.salary)


def key(value):
    """Null below every value."""
    return (value is not None, 0 if value is None else value)


def check_ranges(profiles, rows, k):
    """Every job lies in one row; every row has its people, its jobs and no further cut."""
    jobs = [(i, [key(v) for v in job]) for i, job in plain_jobs(profiles)]
    boxes = [[(key(r[f + "_low"]), key(r[f + "_high"])) for f in FIELDS] for r in rows]
    held = defaultdict(list)
    for i, job in jobs:
        places = [n for n, box in enumerate(boxes) if all(a <= v <= b for v, (a, b) in zip(job, box))]
        assert len(places) == 1
        held[places[0]].append((i, job))
    for n, r in enumerate(rows):
        assert (r.people, r.jobs) == (len({i for i, _ in held[n]}), len(held[n]))
        assert r.people >= k
        for f in range(len(FIELDS)):
            values = sorted({job[f] for _, job in held[n]})
            assert boxes[n][f] == (values[0], values[-1])
            for cut in values[1:]:
                below = {i for i, job in held[n] if job[f] < cut}
                above = {i for i, job in held[n] if job[f] >= cut}
                assert min(len(below), len(above)) < k


@pytest.mark.parametrize("k, task_jobs", [(10, 50_000), (10, 300), (3, 1000)])
def test_anonymous_ranges(spark, sf0001, k, task_jobs):
    profiles = read_profiles(spark, sf0001)
    check_ranges(profiles, anonymous_profiles(profiles, k, task_jobs).collect(), k)


def test_anonymous_ranges_with_one_very_common_job(spark):
    common = ("2018-01-01", "Town", 1000, "clerk")
    odd = [[("2017-01-01", None, -5, "a")], [("x", "Town", None, "")], [None], [], [common] * 5]
    profiles = people(spark, [[common]] * 60 + odd + [[("2018-01-01", "Town", 1000 + i, "clerk")] for i in range(9)])
    for task_jobs in (20, 1000):
        rows = anonymous_profiles(profiles, 3, task_jobs).collect()
        check_ranges(profiles, rows, 3)
        assert max(r.jobs for r in rows) >= 65


def test_large_tables_are_cut_in_few_passes(spark, monkeypatch):
    # Made-up people with one job each; 20 halvings in turn would each store all jobs once.
    profiles = people(spark, [[("2018-01-01", "Town", i, "clerk")] for i in range(3000)])
    passes, store = [], anonymity.stored
    monkeypatch.setattr(anonymity, "stored", lambda df, name: passes.append(name) or store(df, name))
    assert anonymous_profiles(profiles, 3, task_jobs=100).count() >= 500
    assert passes.count("job-keys") <= 3


def test_too_few_people_give_no_ranges(spark):
    profiles = people(spark, [[("2018-01-01", "Town", 1, "clerk")] * 30] * 2)
    assert anonymous_profiles(profiles, 3).count() == 0
    assert anonymous_profiles(profiles, 3, task_jobs=10).count() == 0
    assert anonymous_profiles(profiles.limit(0), 3).count() == 0


def test_jobs_by_curve_are_whole_and_files_are_narrow(spark, sf001, tmp_out):
    profiles = read_profiles(spark, sf001)
    write_jobs_by_curve(profiles, tmp_out + "/jobs")
    table = read_with_file(spark, tmp_out + "/jobs")
    jobs = flatten_job_history(profiles)
    assert Counter(map(tuple, table.drop("file").collect())) == Counter(map(tuple, jobs.collect()))
    rows = table.toPandas()
    sizes = rows.groupby("file").size()
    assert len(sizes) == 64 and sizes.max() - sizes.min() <= 1
    for c in CURVE_FIELDS:
        ends = rows.dropna(subset=[c]).groupby("file")[c].agg(["min", "max"])
        read = [((ends["min"] <= v) & (v <= ends["max"])).sum() for v in rows[c].dropna().unique()]
        assert np.mean(read) <= 32


def test_few_jobs_by_curve_get_a_file_each(spark, tmp_out):
    profiles = people(spark, [[("2018-01-01", "Town", 1, "clerk")] * 3, [None], []])
    for _ in range(2):  # a second run replaces the table
        write_jobs_by_curve(profiles, tmp_out + "/jobs")
        table = read_with_file(spark, tmp_out + "/jobs")
        assert (table.count(), table.select("file").distinct().count()) == (4, 4)
    write_jobs_by_curve(profiles.limit(0), tmp_out + "/jobs")
    assert read_with_file(spark, tmp_out + "/jobs").count() == 0


def plain_levels(months, price):
    """The cheapest cut, by trying all: cost, number of levels, starts."""
    best = None
    for chosen in range(1 << (len(months) - 1)):
        starts = [i + 1 for i in range(len(months) - 1) if chosen >> i & 1]
        cost = 0
        for a, b in zip([0, *starts], [*starts, len(months)]):
            pay = [p for month in months[a:b] for p in month]
            cost += sum((p - sum(pay) / len(pay)) ** 2 for p in pay) + price
        found = (round(cost, 4), len(starts), starts)
        best = found if best is None else min(best, found)
    return best[2]


def test_levels_are_the_cheapest_of_all_cuts():
    draw = random.Random(5)
    for _ in range(150):
        months = [[draw.choice([10, 20, 30]) for _ in range(draw.randint(1, 3))] for _ in range(draw.randint(1, 9))]
        price = draw.choice([0, 50, 100, 300])
        got = level_starts(np.array([len(m) for m in months], float), np.array([sum(m) for m in months], float), price)
        assert got == plain_levels(months, price)


def test_pay_shifts_of_the_given_titles(spark, sf0001):
    """Titles with few months can be compared with all cuts."""
    profiles = read_profiles(spark, sf0001)
    titles = defaultdict(lambda: defaultdict(list))
    for _, (title, _, start, pay) in plain_jobs(profiles):
        if title is not None and start and pay and 1 <= pay <= 1_000_000:
            titles[title][start.replace(day=1)].append(pay)
    expected, short = {}, {t for t, months in titles.items() if len(months) <= 11}
    for title in short:
        days = sorted(titles[title])
        months = [titles[title][d] for d in days]
        pay = sum(months, [])
        starts = plain_levels(months, 3 * float(np.var(pay)) * math.log(len(pay)))
        means = [np.mean(sum(months[a:b], [])) for a, b in zip([0, *starts], [*starts, len(months)])]
        expected |= {(title, days[at]): pytest.approx(means[i : i + 2]) for i, at in enumerate(starts)}
    got = {(r.title, r.month): [r.avg_before, r.avg_after] for r in pay_shift_months(profiles).collect()}
    assert expected and {k: v for k, v in got.items() if k[0] in short} == expected


def test_planted_pay_shifts_are_found(spark):
    draw = random.Random(1)
    level = lambda month: 50_000 if month < 20 else 58_000 if month < 41 else 53_000
    jobs = [(f"{2014 + m // 12}-{m % 12 + 1:02}-05", "Town", level(m) + draw.randint(-1500, 1500), "clerk") for m in range(60) for _ in range(8)]
    steady = [(start, town, 40_000 + draw.randint(-1500, 1500), "nurse") for start, town, _, _ in jobs]
    noise = [("2015-13-01", "Town", 1, "clerk"), ("2015-01-01", "Town", 58_000_000, "clerk"), ("2015-01-01", "Town", 7, None), None]
    rows = pay_shift_months(people(spark, [jobs, steady, noise])).collect()
    assert sorted((r.title, r.month) for r in rows) == [("clerk", dt.date(2015, 9, 1)), ("clerk", dt.date(2017, 6, 1))]
    assert pay_shift_months(people(spark, [[]])).count() == 0
