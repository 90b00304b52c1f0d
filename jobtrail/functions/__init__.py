"""Column expressions shared by the operators: strict dates, job predicates, text folding."""

from jobtrail.functions.dates import end_date, start_date, strict_date
from jobtrail.functions.jobs import is_current, job_span_end, sorted_dated_jobs

__all__ = [
    "end_date",
    "is_current",
    "job_span_end",
    "sorted_dated_jobs",
    "start_date",
    "strict_date",
]
