"""Pipe-delimited load text (the database COPY text format).

In this format ``\\N`` alone is NULL, an empty field is the empty string, and a
backslash escapes the next character: ``\\|`` is a literal pipe and ``\\\\`` a
literal backslash. Spark's CSV reader would turn both NULL and empty into NULL
and split on escaped pipes, so lines are read as text and split here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pipe and the field after it; a backslash takes the next character along.
_FIELD = r"(?s)\|((?:[^|\\]++|\\.|\\$)*+)"


def split_copy_fields(line: Column) -> Column:
    """Array of field values of one line, escapes resolved and ``\\N`` as NULL.

    Escapes pair from the left, so a pipe after an escaped backslash is a delimiter.
    """
    raw = F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(_FIELD), F.lit(1))
    return F.transform(raw, lambda x: F.when(x != F.lit("\\N"), F.regexp_replace(x, r"\\([\\|])", "$1")))


def copy_fields(lines: DataFrame) -> DataFrame:
    """One row per field of every load line: field_no from 1 and the resolved value."""
    exploded = lines.select(
        "load_id", "file_name", "line_no", F.posexplode(split_copy_fields(F.col("line"))).alias("pos", "value")
    )
    return exploded.select(
        "load_id", "file_name", "line_no", (F.col("pos") + 1).cast("int").alias("field_no"), "value"
    )
