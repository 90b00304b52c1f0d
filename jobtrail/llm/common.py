"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.workspace import stored

#: Write a DataFrame to the shared checkpoint folder and read it back.
staged = stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    Text of single-byte characters takes the fast path: there, ``lower`` changes
    nothing but A-Z.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def replace_columns(df: DataFrame, row: str, new: dict[str, Column]) -> DataFrame:
    """The fields of struct column ``row`` followed by ``new``; a new column takes the
    place of a field of the same name."""
    taken = {k.lower() for k in new}
    fields = df.schema[row].dataType.fieldNames()
    first = {f.lower(): f for f in fields}
    kept = [
        new[next(k for k in new if k.lower() == f.lower())].alias(f)
        if f.lower() in taken
        else F.col(row).getField(f).alias(f)
        for f in fields
    ]
    return df.select(*kept, *[c.alias(k) for k, c in new.items() if k.lower() not in first])
