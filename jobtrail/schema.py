"""Declared layouts of the tables the library reads and writes.

Declaring the layout instead of inferring it saves a scan of the input and keeps the
types stable when a delivery happens to lack a field (a batch in which no job has an
end date would otherwise infer no ``toDate`` at all).
"""

from pyspark.sql import types as T

# Pattern of every date held as text in a job: start (fromDate) and end (toDate).
DATE_PATTERN = "yyyy-MM-dd"

JOB_SCHEMA = T.StructType(
    [
        T.StructField("fromDate", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("toDate", T.StringType()),
    ]
)

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("firstName", T.StringType()),
        T.StructField("jobHistory", T.ArrayType(JOB_SCHEMA, containsNull=True)),
        T.StructField("lastName", T.StringType()),
    ]
)

# One row per person: the nested layout of the profiles table and of JSON deliveries.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("profile", PERSON_SCHEMA),
    ]
)

# One row per delivered change of a person; profile is the full state after the change.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("profile", PERSON_SCHEMA),
    ]
)

# One row per line of a delivered JSON Lines file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Columns of the flat jobs table: one row per person and job.
FLAT_JOB_COLUMNS = [
    "id",
    "firstName",
    "lastName",
    "title",
    "location",
    "salary",
    "fromDate",
    "toDate",
]

# Delivered lines that cannot become records, with the reason.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Delivered lines as records.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("profile", PERSON_SCHEMA),
    ]
)
