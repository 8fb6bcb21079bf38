"""Taxi trip files: headered CSV without quoting, bound to 18 columns by position.

Header names differ between producers, so fields are bound by position, never
by name. Every field is parsed with a never-raising parser: an empty or
unparsable field becomes NULL, a short line leaves its missing fields NULL and
fields past the 18th are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.parsing import empty_to_null, parse_decimal_number, parse_integer, parse_timestamp

# Trip columns in file order with their types.
TRIP_COLUMNS: list[tuple[str, str]] = [
    ("vendor_id", "string"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("ratecode_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pulocation_id", "int"),
    ("dolocation_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]
TRIP_NAMES = [name for name, _ in TRIP_COLUMNS]


def _typed(field: Column, kind: str) -> Column:
    value = empty_to_null(field)
    if kind == "string":
        return value
    if kind == "int":
        return parse_integer(value, "int")
    if kind == "double":
        return parse_decimal_number(value)
    if kind == "timestamp_ntz":
        return parse_timestamp(value)
    raise ValueError(kind)


def typed_trip_columns(fields: Sequence[Column]) -> list[Column]:
    """Typed trip columns from the 18 positional text fields (NULL where absent)."""
    return [_typed(f, kind).alias(name) for f, (name, kind) in zip(fields, TRIP_COLUMNS, strict=True)]


def trips_from_lines(lines: DataFrame) -> DataFrame:
    """Typed trips from raw ``(file_name, line_no, line)`` rows; line 0 of each file is its header."""
    fields = F.split(F.col("line"), ",", -1)
    data = lines.where(F.col("line_no") >= 1)
    return data.select("file_name", *typed_trip_columns([F.get(fields, i) for i in range(len(TRIP_COLUMNS))]))


def read_trip_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Typed trips from every CSV file under ``path``, skipping the header of each file.

    Columns are read as text by position (quoting disabled, as the files
    have none) and converted with the same parsers as ``trips_from_lines``.
    """
    text_schema = ", ".join(f"_c{i} string" for i in range(len(TRIP_COLUMNS)))
    raw = (
        spark.read.option("header", "true")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        *typed_trip_columns([F.col(f"_c{i}") for i in range(len(TRIP_COLUMNS))]),
    )


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of every file; ``starts`` is a file's code in lines of its first split, else 0."""
    before = np.zeros(1, np.int64)
    for batch in batches:
        starts = np.concatenate([before, batch.column("starts").to_numpy()])
        before = starts[-1:]
        header = (starts[1:] != starts[:-1]) & (starts[1:] != 0)
        yield batch.select(["file_name", "line"]).filter(pa.array(~header))


def read_trip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips from all lines of a folder's CSV files but the first of each, blank ones included.

    Unlike ``read_trip_csv``, which leaves out blank lines, this keeps every line as a row. Files can be of any size:
    only the split that begins a file drops a line. Quote marks are ordinary characters and fields past the 18th are
    ignored. A delivery that was cut into several files may lie in a folder ``file_name=<name>``, which names its trips.
    """
    lines = spark.read.text(folder)
    if "file_name" in lines.columns:  # read again, so that a name like 2020 stays text
        lines = spark.read.schema("value string, file_name string").text(folder)
    else:
        lines = lines.withColumn("file_name", F.col("_metadata.file_name"))
    code = F.xxhash64("_metadata.file_path").bitwiseOR(F.lit(1))
    starts = F.when(F.col("_metadata.file_block_start") == 0, code).otherwise(F.lit(0).cast("long"))
    kept = lines.select("file_name", F.col("value").alias("line"), starts.alias("starts")).mapInArrow(
        _without_headers, "file_name string, line string")
    return trips_from_lines(kept.withColumn("line_no", F.lit(1)))
