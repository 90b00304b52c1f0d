"""Months in which the pay of a title moved to another level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.dates import strict_date
from jobtrail.operators.history import flatten_job_history

HIGHEST_PAY = 1_000_000


def level_starts(jobs: np.ndarray, pay: np.ndarray, price: float) -> list[int]:
    """Where the levels after the first begin, for the cheapest cut of successive months.

    ``jobs`` and ``pay`` are the number and summed pay of each month's jobs. A cut costs the squared
    distances of all jobs from the mean of their level, and ``price`` per level. Among equally
    cheap cuts, the one with the fewest levels wins, then the one with the earliest shifts.
    """
    size = len(jobs)
    # Distances within a month are the same in every cut, so months count by their sums. Pay is
    # taken from the overall mean, which keeps the squares small.
    n = np.concatenate([[0.0], np.cumsum(jobs)])
    s = np.concatenate([[0.0], np.cumsum(pay - jobs * (pay.sum() / jobs.sum()))])
    same = 1e-10 * (price + (np.diff(s) ** 2 / jobs).sum())
    cost, levels, end = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    for at in range(size - 1, -1, -1):
        total = cost[at + 1 :] + price - (s[at + 1 :] - s[at]) ** 2 / (n[at + 1 :] - n[at])
        cheap = np.flatnonzero(total <= total.min() + same) + at + 1
        # The first level ends as early as it can among the cuts with the fewest levels; one
        # level to the end has no shift at all.
        end[at] = cheap[np.argmin(levels[cheap])]
        cost[at], levels[at] = total[end[at] - at - 1], levels[end[at]] + 1
    starts, at = [], int(end[0])
    while at < size:
        starts.append(at)
        at = int(end[at])
    return starts


def _shifts(strictness: float):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for title, months, jobs, pay, spread in zip(*(rows[c] for c in ("title", "months", "jobs", "pay", "spread"))):
                n, total = jobs.sum(), pay.sum()
                variance = (spread.sum() + (jobs * (pay / jobs - total / n) ** 2).sum()) / n
                starts = level_starts(jobs, pay, strictness * variance * np.log(n))
                means = [pay[a:b].sum() / jobs[a:b].sum() for a, b in zip([0, *starts], [*starts, len(jobs)])]
                out += [(title, months[at], *means[i : i + 2]) for i, at in enumerate(starts)]
            yield pd.DataFrame(out, columns=["title", "month", "avg_before", "avg_after"])

    return find


def pay_shift_months(profiles: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Months in which the pay level of a title changed for good: ``title, month`` (its first day),
    ``avg_before, avg_after`` (mean pay of the level before and of the one that begins).

    Jobs with a title, a start that is a date, and pay from 1 to a million count, repeated ones each
    time. The months in which a title's jobs began are cut into levels so that the squared
    distances of pay from the mean of its level, plus ``strictness * variance * ln(jobs)`` per level,
    are least over all cuts. A larger ``strictness`` finds fewer shifts. Titles are exact
    text; one whose pay never shifts has no row.

    Jobs are summed per title and month first, so what meets in one row is a title's calendar, however many
    jobs it has.
    """
    start = strict_date("fromDate")
    jobs = flatten_job_history(profiles).select("title", "salary", F.trunc(start, "month").alias("month"))
    jobs = jobs.where(F.col("title").isNotNull() & F.col("month").isNotNull() & F.col("salary").between(1, HIGHEST_PAY))
    by_month = jobs.groupBy("title", "month").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("salary").alias("pay"), F.var_pop("salary").alias("variance")
    )
    month = F.struct("month", "jobs", "pay", (F.col("variance") * F.col("jobs")).alias("spread"))
    titles = by_month.groupBy("title").agg(F.sort_array(F.collect_list(month)).alias("m")).where(F.size("m") > 1)
    titles = titles.select(
        "title",
        F.transform("m", lambda m: F.unix_date(m["month"])).alias("months"),
        *[F.col(f"m.{c}").cast("array<double>").alias(c) for c in ("jobs", "pay", "spread")],
    )
    found = titles.mapInPandas(_shifts(strictness), "title string, month int, avg_before double, avg_after double")
    return found.withColumn("month", F.date_from_unix_date("month"))
