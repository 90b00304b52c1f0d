"""Parsing of delivered JSON Lines text into profile records.

Each line is parsed JVM-side into a variant (``try_parse_json``) and the declared
profile layout is read out of it with exact JSON type checks: a text field must be a
JSON string and a salary a JSON integer, otherwise that field is null and the rest of
the record is kept. Key order and ``\\uXXXX`` escapes do not matter, of a repeated key the
last value counts, unknown keys are ignored, and a leading byte-order mark and surrounding white space are dropped.

A line is *blank* when it is empty or white space only; blank lines are skipped. Any
other line either becomes a record or fails with the first reason that applies:

* ``malformed``: the text is not a JSON object;
* ``missing_id``: ``id`` is absent, null, not text or empty;
* ``bad_profile``: ``profile`` is present and neither null nor an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"
#: Setting by which the parser takes the last value of a repeated key instead of failing.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _is_object(v: Column) -> Column:
    """True for a JSON object. Casting to an empty struct succeeds only for objects and
    reads none of their fields, unlike computing the value's full layout."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _text(v: Column, name: str) -> Column:
    """Field ``name`` of object ``v`` when it is a JSON string, else null."""
    f = _field(v, name)
    return F.when(_kind(f) == F.lit("STRING"), F.variant_get(f, "$", "string"))


def _integer(v: Column, name: str) -> Column:
    """Field ``name`` of object ``v`` when it is a JSON integer within bigint, else null."""
    f = _field(v, name)
    return F.when(_kind(f).isin(INTEGER_KINDS), F.try_variant_get(f, "$", "bigint"))


def _job(x: Column) -> Column:
    return F.when(
        _is_object(x),
        F.struct(
            _text(x, "fromDate").alias("fromDate"),
            _text(x, "location").alias("location"),
            _integer(x, "salary").alias("salary"),
            _text(x, "title").alias("title"),
            _text(x, "toDate").alias("toDate"),
        ),
    )


def _person(p: Column) -> Column:
    jobs = F.try_variant_get(p, "$.jobHistory", "array<variant>")
    return F.when(
        _is_object(p),
        F.struct(
            _text(p, "firstName").alias("firstName"),
            F.transform(jobs, _job).alias("jobHistory"),
            _text(p, "lastName").alias("lastName"),
        ),
    )


def is_blank(value: Column) -> Column:
    """Empty or white space only (spaces, tabs, carriage returns, line feeds)."""
    return F.coalesce(value.rlike(r"^\s*$"), F.lit(True))


def _parsed(lines: DataFrame) -> Column:
    """The JSON value of each line, null if the line is not exactly one. Reading lines in which a key
    is repeated takes a setting of the session."""
    lines.sparkSession.conf.set(REPEATED_KEYS, "true")
    text = F.regexp_replace(F.col("value"), "^" + BOM, "")
    # The parser stops at the end of the first value. Text that goes on after it cannot be
    # both an element of an array and a field of an object.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(whole, F.try_parse_json(text))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every line: the input columns plus ``blank`` (bool), ``reason`` (null for a
    good or blank line), ``id`` and ``profile`` under the declared layout.

    For a line that is not a JSON object ``id`` and ``profile`` are null; a profile
    that is not an object gives a null ``profile``. All of it is narrow: one pass of
    JVM expressions per line, no shuffle.
    """
    text = F.regexp_replace(F.col("value"), "^" + BOM, "")
    parsed = lines.withColumn("_v", _parsed(lines))
    v = F.col("_v")
    is_obj = F.coalesce(_is_object(v), F.lit(False))
    raw_id = _field(v, "id")
    id_ok = (_kind(raw_id) == F.lit("STRING")) & (F.variant_get(raw_id, "$", "string") != "")
    prof = _field(v, "profile")
    prof_ok = prof.isNull() | F.is_variant_null(prof) | _is_object(prof)
    blank = is_blank(F.col("value")) | is_blank(text)
    reason = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~is_obj, F.lit("malformed"))
        .when(~F.coalesce(id_ok, F.lit(False)), F.lit("missing_id"))
        .when(~prof_ok, F.lit("bad_profile"))
    )
    return parsed.select(
        *lines.columns,
        blank.alias("blank"),
        reason.alias("reason"),
        F.when(is_obj, _text(v, "id")).alias("id"),
        F.when(is_obj & prof.isNotNull(), _person(prof)).alias("profile"),
    )


def read_profile_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line as a profile record: ``file_name, line_no, id, profile``.

    Repeated lines and re-delivered files are all kept; a malformed line becomes a
    record of nulls, as a permissive JSON reader would give.
    """
    return (
        classify_lines(lines)
        .where(~F.col("blank"))
        .select("file_name", "line_no", "id", "profile")
    )


def good_profile_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that pass every check: ``file_name, line_no, id, profile``."""
    return (
        classify_lines(lines)
        .where(~F.col("blank") & F.col("reason").isNull())
        .select("file_name", "line_no", "id", "profile")
    )


def quarantine_bad_profile_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a profile record, with the first failing reason:
    ``file_name, line_no, value, reason``. Blank lines are skipped, not quarantined."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "value", "reason")
    )


def profile_record_count(lines: DataFrame) -> DataFrame:
    """Number of profile records in delivered files: every line that is not empty or
    white space only, malformed lines, repeats and re-deliveries included.
    One row ``record_count``."""
    return lines.agg(
        F.count(F.when(~is_blank(F.col("value")), F.lit(1))).alias("record_count")
    )


PROFILE_RECORD_COUNT_SQL = """
SELECT count(*) AS record_count FROM profile_lines
WHERE NOT regexp_full_match(value, '[ \\t\\r\\n]*')
"""


def latest_delivery_per_id(records: DataFrame) -> DataFrame:
    """Of the records with one id, the one delivered last: greatest ``file_name``, then
    greatest ``line_no``. One row per id: ``id, profile``.

    A ``max_by`` aggregation keyed by id: partial aggregation keeps one candidate per id
    per task, so an id delivered in many files never gathers all its lines in one task.
    """
    return records.groupBy("id").agg(
        F.max_by("profile", F.struct("file_name", "line_no")).alias("profile")
    )


def profile_lines_repeated_ids(lines: DataFrame) -> DataFrame:
    """Ids found on two or more parsed lines, with the number of lines and of distinct
    parsed profiles among them (nested equality, nulls equal): ``id, lines, versions``.

    Lines are reduced to distinct (id, profile) first, so the count of versions never
    needs all of an id's lines in one place.
    """
    recs = classify_lines(lines).where(~F.col("blank") & F.col("id").isNotNull())
    recs = recs.select(
        "id", F.to_json(F.struct("profile")).alias("_p")
    )
    per_version = recs.groupBy("id", "_p").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("lines") >= 2)
    )


def infer_profile_lines_schema(lines: DataFrame) -> DataFrame:
    """Infer the layout of the delivered JSON objects instead of declaring it: one row
    ``schema`` (the merged layout of every object line, as DDL-like text), ``lines``
    (object lines seen). The merge is an aggregate of per-line layouts, combined
    map-side, so no line leaves its task."""
    objects = lines.select(_parsed(lines).alias("v")).where(_is_object(F.col("v")))
    return objects.agg(
        F.schema_of_variant_agg("v").alias("schema"), F.count(F.lit(1)).alias("lines")
    )
