"""A cleaned profiles table: one spelling per title and town, real dates, plausible pay."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.functions.dates import strict_date
from jobtrail.operators.quality import HIST, fold_title
from jobtrail.operators.salaries import medians_by_title

JOB_ORDER = ["start_date", "end_date", "title", "location", "salary", "current"]
JOB_FIELDS = ["title", "location", "salary", "start_date", "end_date", "current"]


def _tidy(texts: pd.Series) -> pd.Series:
    def tidy(text):
        return " ".join(unicodedata.normalize("NFC", text).split()) or None

    return texts.map(tidy, na_action="ignore")


#: Text in Unicode NFC without outer white space, inner runs made one space; null if then empty.
tidy_text = F.pandas_udf(_tidy, T.StringType())


def one_spelling(jobs: DataFrame, column: str) -> DataFrame:
    """``jobs`` with one spelling in ``column`` for all texts that differ in case or white space
    only: the tidy text with the most jobs, then the least one.

    Texts are counted first, so that Python's normalisation sees each distinct text once.
    """
    raw = jobs.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    raw = raw.select(column, "n", tidy_text(column).alias("tidy"), fold_title(column).alias("folded"))
    written = raw.where(F.col("tidy").isNotNull()).groupBy("folded", "tidy").agg(F.sum("n").alias("n"))
    best = written.groupBy("folded").agg(F.min_by("tidy", F.struct(-F.col("n"), "tidy")).alias("spelling"))
    spellings = raw.join(best, "folded").select(column, "spelling")
    return jobs.join(spellings, column, "left").drop(column).withColumnRenamed("spelling", column)


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Every person with tidy names and cleaned jobs: ``id, firstName, lastName, jobs``.

    A job has ``title, location, salary, start_date, end_date, current``. Text that is no date
    becomes null, and so does a salary that is not positive or at least ten times the median of
    its cleaned title. Null elements go, equal jobs stay once, in order of their dates.
    """
    jobs = profiles.select("id", F.explode(HIST).alias("job")).where(F.col("job").isNotNull()).select(
        "id",
        "job.title",
        "job.location",
        "job.salary",
        strict_date("job.fromDate").alias("start_date"),
        strict_date("job.toDate").alias("end_date"),
        F.col("job.toDate").isNull().alias("current"),
    )
    jobs = one_spelling(one_spelling(jobs, "title"), "location")
    medians = medians_by_title(jobs).withColumnRenamed("title", "of_title")
    jobs = jobs.join(medians, F.col("title").eqNullSafe(F.col("of_title")), "left")
    plausible = (F.col("salary") > 0) & (F.col("salary") < F.col("title_median").cast("decimal(20,0)") * 10)
    jobs = jobs.withColumn("salary", F.when(plausible, F.col("salary")))
    ordered = F.array_distinct(F.sort_array(F.collect_list(F.struct(*JOB_ORDER))))
    cleaned = jobs.groupBy("id").agg(
        F.transform(ordered, lambda j: F.struct(*[j[f].alias(f) for f in JOB_FIELDS])).alias("jobs")
    )
    names = profiles.select("id", *[tidy_text(f"profile.{n}").alias(n) for n in ("firstName", "lastName")])
    none = F.array().cast(cleaned.schema["jobs"].dataType)
    return names.join(cleaned, "id", "left").withColumn("jobs", F.coalesce("jobs", none))
