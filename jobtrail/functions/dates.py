"""Strict parsing of the text dates held in jobs.

A date is text that is exactly a valid calendar day written ``yyyy-MM-dd``. Anything
else (empty text, ``13/07/2018``, ``2017-02-30``, ``2019-1-5``, surrounding spaces) is
no date and becomes null instead of failing the query, so the operators run with ANSI
mode on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtrail.schema import DATE_PATTERN


def strict_date(text: Column | str) -> Column:
    """The date written in ``text``, or null when the text is not exactly a date."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, DATE_PATTERN))


def start_date(job: Column) -> Column:
    """Start date of a job struct (or of the flat row when given ``F.col``)."""
    return strict_date(job["fromDate"])


def end_date(job: Column) -> Column:
    """End date of a job struct."""
    return strict_date(job["toDate"])


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
