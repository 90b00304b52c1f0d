"""Sequences of job titles that many people followed."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.functions.dates import start_date
from jobtrail.operators.careers import HIST
from jobtrail.operators.quality import folded
from jobtrail.workspace import stored


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fold_all(lists: pd.Series) -> pd.Series:
    return lists.map(lambda titles: [folded(t) for t in titles])


def title_steps(profiles: DataFrame) -> DataFrame:
    """Each career as its folded titles in order of start date, then title: ``id, steps``. Jobs
    without a start date or a title are left out, and so are people without any other."""
    known = F.filter(HIST, lambda j: start_date(j).isNotNull() & j["title"].isNotNull())
    people = profiles.select("id", known.alias("jobs")).where(F.size("jobs") > 0)
    people = people.withColumn("titles", _fold_all(F.transform("jobs", lambda j: j["title"])))
    dated = F.zip_with("jobs", "titles", lambda j, t: F.struct(start_date(j).alias("start"), t.alias("title")))
    steps = F.transform(F.array_sort(F.filter(dated, lambda s: s["title"] != "")), lambda s: s["title"])
    return people.select("id", steps.alias("steps")).where(F.size("steps") > 0)


def frequent_career_paths(profiles: DataFrame, min_people: int = 10, min_share: float = 0.001) -> DataFrame:
    """Paths of two or more titles that at least ``min_people`` people, and at least ``min_share``
    of all with a step, followed in this order, not necessarily one right after the other:
    ``path, steps`` (its length) and ``people``.

    Paths grow by a title at a time. Whoever followed a path is kept with the steps after its
    earliest match; a title among them makes a longer path, and what too few people share is
    not grown further. There is no limit on length: it ends when no path grows. People
    with equal careers are counted together, and only counts are shuffled, never careers.
    """
    careers = title_steps(profiles).groupBy(F.col("steps").alias("rest")).agg(F.count(F.lit(1)).alias("people"))
    followers = stored(careers.withColumn("path", F.array().cast("array<string>")), "careers")
    total = followers.agg(F.coalesce(F.sum("people"), F.lit(0))).first()[0]
    least = max(min_people, math.ceil(Fraction(str(min_share)) * total))
    levels = []
    while not levels or not levels[-1].isEmpty():
        onward = followers.select("*", F.explode(F.array_distinct("rest")).alias("title"))
        counts = onward.groupBy("path", "title").agg(F.sum("people").alias("n")).where(F.col("n") >= least)
        levels.append(stored(counts, "paths"))
        after = F.slice("rest", F.array_position("rest", F.col("title")).cast("int") + 1, F.size("rest"))
        grown = onward.join(levels[-1], ["path", "title"], "left_semi").select(
            F.array_append("path", F.col("title")).alias("path"), after.alias("rest"), "people"
        )
        followers = stored(grown.where(F.size("rest") > 0), "followers")
    paths = reduce(DataFrame.unionAll, levels).where(F.size("path") > 0)
    path = F.array_append("path", F.col("title"))
    return paths.select(path.alias("path"), F.size(path).alias("steps"), F.col("n").alias("people"))
