"""Model quality on held-out people."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from jobtrail.operators import models
from jobtrail.schema import PROFILE_SCHEMA
from jobtrail.sources.tables import read_profiles


def test_test_split_rule(spark):
    df = spark.createDataFrame([("a",), ("é",), ("abc",)], "id string")
    got = [r.s for r in df.select(models.id_byte_sum(F.col("id")).alias("s")).collect()]
    assert got == [sum("a".encode()), sum("é".encode()), sum("abc".encode())]


def test_salary_model_beats_the_mean(spark, sf001):
    profiles = read_profiles(spark, sf001)
    scored = models.salary_model(profiles).collect()
    usable = models.salary_jobs(profiles).withColumn("_t", models.is_test_person(F.col("id")))
    mean = usable.where(~F.col("_t")).agg(F.avg("salary")).first()[0]
    assert len(scored) == usable.where(F.col("_t")).count()
    rmse = math.sqrt(sum((r.salary - r.predicted) ** 2 for r in scored) / len(scored))
    base = math.sqrt(sum((r.salary - mean) ** 2 for r in scored) / len(scored))
    assert rmse <= 0.8 * base


def chance_ended_ranks_higher(rows):
    """Area under the ROC curve over all rows: how often a job that ended is given the higher
    probability of the two, when compared with one that didn't."""
    ended, lasted = [sorted(r.probability for r in rows if r.ended == e) for e in (1.0, 0.0)]
    wins = sum(bisect_left(lasted, p) + bisect_right(lasted, p) for p in ended) / 2
    return wins / (len(ended) * len(lasted))


def test_job_end_model_ranks_better_than_chance(spark, sf001):
    assert chance_ended_ranks_higher(models.job_end_model(read_profiles(spark, sf001)).collect()) > 0.55


def test_job_end_model_learns_a_known_effect(spark):
    # Made-up jobs: temps leave within a year, however the title is spelled; one in eight is an exception.
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        short = rng.random() < 0.5
        title = rng.choice([" Temp", "temp", "TEMP "] if short else ["Clerk", "clerk  "]) if i % 9 else f"odd {i}"
        leaves = short != (rng.random() < 0.125)
        start = rng.choice(["2014-05-01", "2015-02-01", "2016-03-01"])
        end = start.replace("201", "202") if not leaves else start[:5] + "12-01"
        rows.append((f"p{i}", ("F", [(start, "L", 50_000, title, end)], "L")))
    rows.append(("last", ("F", [("2019-01-01", "L", 1, "x", None)], "L")))
    got = models.job_end_model(spark.createDataFrame(rows, PROFILE_SCHEMA)).collect()
    assert chance_ended_ranks_higher(got) > 0.75
    mean = lambda word: statistics.mean(r.probability for r in got if r.title.strip().lower() == word)
    assert mean("temp") > 0.75 and mean("clerk") < 0.25


def test_title_clusters_cover_every_title(spark, sf0001):
    profiles = read_profiles(spark, sf0001)
    got = models.title_clusters(profiles, k=4)
    titles = profiles.select(F.explode("profile.jobHistory.title").alias("t")).where("t IS NOT NULL").distinct()
    assert got.count() == titles.count()
    assert {r.cluster for r in got.collect()} <= set(range(4))


def _titles(profiles):
    found = {}
    for r in profiles.collect():
        jobs = (r.profile.jobHistory or []) if r.profile else []
        if titles := {j.title for j in jobs if j is not None and j.title is not None}:
            found[r.id] = titles
    return found


def test_similar_profiles_links(spark):
    # Made-up careers: one title apart, the very same, a single shared title, unrelated.
    careers = {"a1": "pqrst", "a2": "pqrsu", "a3": "pqrst", "a4": "pqrs", "b1": "x", "b2": "xx", "c1": "xyz", "c2": "xy", "d": ""}
    rows = [(i, ("F", [("2015-01-01", "L", 1, t, None) for t in c], "L")) for i, c in careers.items()]
    df = spark.createDataFrame([*rows, ("e", None)], PROFILE_SCHEMA)
    got = {(r.id, r.similar_to): (r.shared_titles, round(r.jaccard, 4)) for r in models.similar_profiles(df).collect()}
    assert got == {
        ("a2", "a1"): (4, 0.6667),
        ("a3", "a1"): (5, 1.0),
        ("a4", "a1"): (4, 0.8),
        ("b2", "b1"): (1, 1.0),
    }


def test_similar_profiles_lose_no_pair(spark, sf0001):
    profiles = read_profiles(spark, sf0001)
    titles = _titles(profiles)
    links = {i: {i} for i in titles}
    for r in models.similar_profiles(profiles).collect():
        a, b = titles[r.id], titles[r.similar_to]
        assert r.similar_to < r.id and r.shared_titles == len(a & b) and abs(r.jaccard - len(a & b) / len(a | b)) < 1e-9
        links[r.id].add(r.similar_to)
    for i, a in titles.items():
        for j, b in titles.items():
            # At most one title of a set of four or more may be missing from the other set.
            if i < j and all(len(x - y) <= (len(x) >= 4) for x, y in ((a, b), (b, a))):
                assert links[i] & links[j]
