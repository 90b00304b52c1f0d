"""jobtrail: workforce analytics over nested employment histories, on Spark.

A person is one row holding an id, names and a list of jobs. The library reads that
layout from Parquet tables or JSON Lines deliveries, keeps it current from a change
feed, and answers workforce questions with plain DataFrame functions: pay per title
and person, current employment, career moves, data quality and exports.

Every operator takes DataFrames (and parameters) and returns a lazy DataFrame, so it
composes with ``DataFrame.transform`` and leaves planning to Catalyst. Jobs that
write take their output paths as arguments.
"""

from jobtrail.schema import CHANGE_SCHEMA, JOB_SCHEMA, LINE_SCHEMA, PROFILE_SCHEMA

__all__ = ["CHANGE_SCHEMA", "JOB_SCHEMA", "LINE_SCHEMA", "PROFILE_SCHEMA"]
