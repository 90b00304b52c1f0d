"""Publish jobs as ranges that each stand for many people."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions.dates import strict_date
from jobtrail.workspace import stored

FIELDS = ["title", "location", "start", "salary"]
#: Added to a salary so that its digits sort like the number.
SHIFT = "9223372036854775808"
#: Jobs by which a large group chooses where to cut; only the balance of the two sides depends on it.
SAMPLE = 500
#: A large part is halved up to this many times in one pass.
LEVELS = 6
RANGES = [f"{side}{i}" for i in range(len(FIELDS)) for side in ("low", "high")]
LOCAL_SCHEMA = ", ".join(f"{c} string" for c in RANGES) + ", people long, jobs long"


def _keys() -> Column:
    """The four fields of struct ``job`` as texts that sort as the values do, null lowest."""
    salary = F.lpad((F.col("job.salary").cast("decimal(20,0)") + F.lit(SHIFT).cast("decimal(20,0)")).cast("string"), 20, "0")
    start = F.when(strict_date("job.fromDate").isNotNull(), F.col("job.fromDate"))
    texts = [F.col("job.title"), F.col("job.location"), start, salary]
    return F.array(*[F.coalesce(F.concat(F.lit("1"), t), F.lit("")) for t in texts])


def _values(key: Column, field: str) -> Column:
    """Back from a text of ``_keys`` to the value."""
    text = F.when(key != "", F.substring(key, 2, 1 << 30))
    if field == "start":
        return text.cast("date")
    return (text.cast("decimal(20,0)") - F.lit(SHIFT).cast("decimal(20,0)")).cast("long") if field == "salary" else text


def _best_cuts(jobs: DataFrame, k: int) -> DataFrame:
    """Where to cut each ``part`` of ``jobs`` in two with ``k`` people on each side: ``part, field, at``; jobs whose
    key of ``field`` is below ``at`` go to one side. Parts that allow no cut have no row.

    A cut leaves k people below it if it lies above the k-th smallest of the people's least
    keys, and k people from it on if it is at most the k-th largest of their greatest keys.
    Both are found exactly; ranking keeps k rows per map task before it shuffles. Between the two
    bounds, the cut nearest the median of a sample is taken, on the field that it halves best.
    """
    ends = [f(F.col("keys")[i]).alias(f"{side}{i}") for i in range(len(FIELDS)) for side, f in (("low", F.min), ("high", F.max))]
    people = jobs.groupBy("part", "id").agg(*ends)
    fields = F.array(*[F.struct(F.lit(i).alias("field"), F.col(f"low{i}").alias("low"), F.col(f"high{i}").alias("high")) for i in range(len(FIELDS))])
    people = stored(people.select("part", F.inline(fields)), "people-ranges")

    def kth(order: Column, value: str, name: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("part", "field").orderBy(order))
        best = people.select("part", "field", value, place.alias("place")).where(F.col("place") <= k)
        return best.where(F.col("place") == k).select("part", "field", F.col(value).alias(name))

    bounds = kth(F.asc("low"), "low", "above").join(kth(F.desc("high"), "high", "most"), ["part", "field"])
    bounds = bounds.where(F.col("above") < F.col("most"))
    draw = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("id", "keys")))
    sample = jobs.select("part", "keys", draw.alias("draw")).where(F.col("draw") <= SAMPLE)
    sample = sample.select("part", F.posexplode("keys").alias("field", "key"))
    sample = sample.groupBy("part", "field").agg(F.sort_array(F.collect_list("key")).alias("seen"))
    middle = F.col("seen")[F.floor(F.size("seen") / 2).cast("int")]
    # The least text above a key is the key and a zero character.
    at = F.least(F.greatest(middle, F.concat("above", F.lit("\0"))), F.col("most"))
    cuts = bounds.join(sample, ["part", "field"]).withColumn("at", at)
    off = F.abs(F.size(F.filter("seen", lambda x: x < F.col("at"))) / F.size("seen") - 0.5)
    return cuts.groupBy("part").agg(F.min_by(F.struct("field", "at"), F.struct(off, "field")).alias("cut")).select("part", "cut.*")


def _coded(jobs: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Per field the distinct keys in order; per job its people's number and its keys' places there, in order of people."""
    person = pd.factorize(jobs["id"])[0]
    order = np.argsort(person, kind="stable")
    texts, codes = zip(*[np.unique(np.array(c, object), return_inverse=True) for c in zip(*jobs["keys"])])
    return texts, person[order], np.stack(codes, axis=1)[order]


def _halve(mine: np.ndarray, first: np.ndarray, k: int) -> tuple[int, int] | None:
    """The field and the place of the key at which to halve jobs with ``k`` people on each side, if there is one.
    ``first`` has the first job of each person."""
    if len(first) < k:
        return None
    above = np.partition(np.minimum.reduceat(mine, first), k - 1, axis=0)[k - 1]
    most = np.partition(np.maximum.reduceat(mine, first), len(first) - k, axis=0)[len(first) - k]
    at = np.minimum(np.maximum(np.partition(mine, len(mine) // 2, axis=0)[len(mine) // 2], above + 1), most)
    off = np.where(above < most, np.abs((mine < at).mean(axis=0) - 0.5), np.inf)
    field = int(off.argmin())
    return (field, at[field]) if off[field] < np.inf else None


def _starts(who: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(who, prepend=-2))


def _cut_up(k: int):
    """Cut one part, small enough for a task, until no cut is left."""

    def run(jobs: pd.DataFrame) -> pd.DataFrame:
        texts, person, codes = _coded(jobs)
        out, todo = [], [np.arange(len(person))]
        while todo:
            rows = todo.pop()
            mine, first = codes[rows], _starts(person[rows])
            if len(first) < k:
                continue  # only a whole table can have so few
            if cut := _halve(mine, first, k):
                left = mine[:, cut[0]] < cut[1]
                todo += [rows[left], rows[~left]]
                continue
            ends = zip(texts, mine.min(axis=0), mine.max(axis=0))
            out.append([t[e] for t, *both in ends for e in both] + [len(first), len(rows)])
        return pd.DataFrame(out, columns=[*RANGES, "people", "jobs"])

    return run


def _plan_cuts(k: int, task_jobs: int):
    """Plan the cuts of one large part from some of its jobs, until a piece should fit a task."""

    def run(drawn: pd.DataFrame) -> pd.DataFrame:
        texts, person, codes = _coded(drawn)
        each = drawn["n"].iloc[0] / len(drawn)  # jobs that a drawn one stands for
        cuts, todo = [], [(np.arange(len(person)), 1)]
        while todo:
            rows, node = todo.pop()
            if node >> LEVELS or node > 1 and len(rows) * each <= task_jobs / 2:
                continue
            if cut := _halve(codes[rows], _starts(person[rows]), k):
                left = codes[rows, cut[0]] < cut[1]
                cuts.append({"node": node, "field": cut[0], "at": texts[cut[0]][cut[1]]})
                todo += [(rows[left], 2 * node), (rows[~left], 2 * node + 1)]
        return pd.DataFrame([(drawn["part"].iloc[0], cuts)] if cuts else [], columns=["part", "cuts"])

    return run


def _many_cuts(jobs: DataFrame, sizes: DataFrame, k: int, task_jobs: int) -> DataFrame:
    """Several cuts at once for each ``part`` of ``jobs`` with ``n`` in ``sizes``: ``part, cuts``. A cut splits a ``node``: the
    part is node 1, the sides of node i are 2i and 2i + 1.

    A cut that has k people on each side among some of the jobs has them among all, so jobs drawn at random
    are enough to find cuts. Parts for which they show none have no row.
    """
    wanted = 10 * k * 2**LEVELS
    drawn = jobs.join(F.broadcast(sizes), "part").where(F.rand(1) * F.col("n") < wanted)
    return drawn.groupBy("part").applyInPandas(
        _plan_cuts(k, task_jobs), "part string, cuts array<struct<node int, field int, at string>>"
    )


def _side() -> Column:
    """The node in which a job ends after the ``cuts`` of its part. Cuts come after those of the nodes above them."""
    below = lambda node, cut: node * 2 + (F.get("keys", cut["field"]) >= cut["at"]).cast("int")
    return F.aggregate("cuts", F.lit(1), lambda node, cut: F.when(node == cut["node"], below(node, cut)).otherwise(node))


def anonymous_profiles(profiles: DataFrame, k: int = 10, task_jobs: int = 50_000) -> DataFrame:
    """All jobs without ids and names, coarsened into ranges that each stand for at least ``k`` people:
    ``title_low, title_high, location_low, location_high, start_low, start_high, salary_low,
    salary_high, people, jobs``.

    Jobs are halved near the median of one field again and again, as long as both sides keep
    ``k`` different people, so every job lies in one row's ranges and no row could be cut further. Starts that
    are no date count as null; null sorts below all values, and a range that begins with it
    has a null ``_low``. Null elements are no jobs; fewer than ``k`` people with jobs give no rows.

    Parts of more than ``task_jobs`` jobs are cut up to 64-fold in one pass over them; smaller ones are finished in a
    task each. A large part for which a sample of its jobs shows no cut gets an exact search for one; if there
    is none, as for one common job, the part is summed up without gathering it.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    jobs = profiles.select("id", F.explode("profile.jobHistory").alias("job")).where(F.col("job").isNotNull())
    jobs = stored(jobs.select(F.coalesce("id", F.lit("")).alias("id"), _keys().alias("keys"), F.lit("").alias("part")), "job-keys")
    small, whole = [], []
    while True:
        sizes = stored(jobs.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "part-sizes")
        large = sizes.where(F.col("n") > task_jobs)
        small.append(jobs.join(large, "part", "left_anti"))
        if large.isEmpty():
            break
        jobs = jobs.join(large, "part", "left_semi")
        cuts = stored(_many_cuts(jobs, large, k, task_jobs), "cuts")
        hard = stored(large.join(cuts, "part", "left_anti").select("part"), "hard-parts")
        if not hard.isEmpty():
            rest = jobs.join(hard, "part", "left_semi")
            single = F.array(F.struct(F.lit(1).alias("node"), "field", "at")).alias("cuts")
            exact = stored(_best_cuts(rest, k).select("part", single), "cuts")
            whole.append(rest.join(exact, "part", "left_anti"))
            cuts = cuts.unionByName(exact)
        side = F.concat("part", F.lit("."), _side().cast("string"))
        jobs = stored(jobs.join(F.broadcast(cuts), "part").select("id", "keys", side.alias("part")), "job-keys")
    found = reduce(DataFrame.unionAll, small).groupBy("part").applyInPandas(_cut_up(k), LOCAL_SCHEMA)
    if whole:
        ends = [f(F.col("keys")[i]).alias(f"{side}{i}") for i in range(len(FIELDS)) for side, f in (("low", F.min), ("high", F.max))]
        people = reduce(DataFrame.unionAll, whole).groupBy("part", "id").agg(*ends, F.count(F.lit(1)).alias("n"))
        ends = [(F.min if c.startswith("low") else F.max)(c).alias(c) for c in RANGES]
        sums = people.groupBy("part").agg(*ends, F.count(F.lit(1)).alias("people"), F.sum("n").alias("jobs"))
        found = found.unionByName(sums.where(F.col("people") >= k).drop("part"))
    ranges = [_values(F.col(f"{side}{i}"), f).alias(f"{f}_{side}") for i, f in enumerate(FIELDS) for side in ("low", "high")]
    return found.select(*ranges, "people", "jobs")
