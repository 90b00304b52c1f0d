"""Predicates and per-person array expressions over the nested list of jobs.

A person's jobs arrive together in one row, so anything computed per person (best
salary, latest job, consecutive jobs, overlaps) is evaluated inside the row with
higher-order functions: no shuffle, and no group of rows gathered into one task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtrail.functions.dates import end_date, start_date


def is_current(job: Column) -> Column:
    """A job held now: no end recorded (null, not empty text) and a start recorded."""
    return (
        job["toDate"].isNull()
        & job["fromDate"].isNotNull()
        & (job["fromDate"] != F.lit(""))
    )


def job_span_end(job: Column) -> Column:
    """Last day of a job's span: its end date, or far in the future when still open.

    Null when the end text is present but is no date; such a job has no span.
    """
    return F.when(job["toDate"].isNull(), F.lit("9999-12-31").cast("date")).otherwise(
        end_date(job)
    )


def sorted_dated_jobs(history: Column) -> Column:
    """A person's jobs whose start text is a date, in career order.

    Order: start date, then title, location and salary (nulls first, text by code
    point), then the end text so that the order is total. Each element is a struct
    ``start, title, location, salary, toDate, end`` where ``end`` is the end date.
    """
    keyed = F.transform(
        history,
        lambda j: F.struct(
            start_date(j).alias("start"),
            j["title"].alias("title"),
            j["location"].alias("location"),
            j["salary"].alias("salary"),
            j["toDate"].alias("toDate"),
            end_date(j).alias("end"),
        ),
    )
    return F.sort_array(F.filter(keyed, lambda k: k["start"].isNotNull()))


def consecutive_pairs(jobs: Column) -> Column:
    """Pairs of adjacent elements of an ordered array, as structs ``prev, next``."""
    most = lambda s: F.greatest(F.size(s) - 1, F.lit(0))
    pairs = lambda s: F.zip_with(
        F.slice(s, 1, most(s)), F.slice(s, 2, most(s)), lambda a, b: F.struct(a.alias("prev"), b.alias("next"))
    )
    # Bound to a lambda variable, so that ``jobs`` is computed once, not at every mention.
    return F.flatten(F.transform(F.array(jobs), pairs))
