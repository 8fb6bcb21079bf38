"""Flight files: one canonical 31-column schema over producers that disagree on types.

Producers store AIR_TIME, DEPARTURE_DELAY, DEPARTURE_TIME and TAXI_OUT as
integer or double and FLIGHT_NUMBER as integer or text. Files are read with
their own schema and converted by column name; a value that cannot be
represented in its canonical type becomes NULL instead of failing the read.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.parsing import parse_decimal_number, parse_integer

# Canonical flights schema: column names and types, in file order.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("YEAR", "int"), ("MONTH", "int"), ("DAY", "int"), ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"), ("FLIGHT_NUMBER", "string"), ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"), ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "int"), ("DEPARTURE_TIME", "double"), ("DEPARTURE_DELAY", "double"),
    ("TAXI_OUT", "double"), ("WHEELS_OFF", "int"), ("SCHEDULED_TIME", "int"), ("ELAPSED_TIME", "int"),
    ("AIR_TIME", "double"), ("DISTANCE", "int"), ("WHEELS_ON", "int"), ("TAXI_IN", "int"),
    ("SCHEDULED_ARRIVAL", "int"), ("ARRIVAL_TIME", "int"), ("ARRIVAL_DELAY", "int"),
    ("DIVERTED", "int"), ("CANCELLED", "int"), ("CANCELLATION_REASON", "string"),
    ("AIR_SYSTEM_DELAY", "int"), ("SECURITY_DELAY", "int"), ("AIRLINE_DELAY", "int"),
    ("LATE_AIRCRAFT_DELAY", "int"), ("WEATHER_DELAY", "int"),
]
FLIGHTS_DDL = ", ".join(f"{name} {kind}" for name, kind in FLIGHT_COLUMNS)

# Reference tables of the flight marts.
AIRLINE_COLUMNS = [("IATA_CODE", "string"), ("AIRLINE", "string")]
AIRPORT_COLUMNS = [
    ("IATA_CODE", "string"), ("AIRPORT", "string"), ("CITY", "string"), ("STATE", "string"),
    ("COUNTRY", "string"), ("LATITUDE", "double"), ("LONGITUDE", "double"),
]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _convert(col: Column, source: T.DataType, target: str) -> Column:
    """Lossless conversion of one column to its canonical type, NULL where impossible."""
    if target == "string":
        if isinstance(source, T.StringType):
            return col
        if isinstance(source, _INTEGRAL):
            return col.cast("string")
        if isinstance(source, _FRACTIONAL):
            whole = col == F.floor(col)
            return F.when(whole, col.try_cast("long").cast("string")).otherwise(col.cast("string"))
        return col.cast("string")
    if target in ("int", "bigint"):
        if isinstance(source, _INTEGRAL):
            return col.try_cast(target)
        if isinstance(source, _FRACTIONAL):
            return F.when(col == F.floor(col), col.try_cast(target))
        if isinstance(source, T.StringType):
            return parse_integer(col, target)
        return col.try_cast(target)
    if target == "double":
        if isinstance(source, T.StringType):
            return parse_decimal_number(col)
        return col.try_cast("double")
    return col.try_cast(target)


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name in order, converting types; missing columns are NULL."""
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, target in columns:
        if name in present:
            out.append(_convert(F.col(name), present[name], target).alias(name))
        else:
            out.append(F.lit(None).cast(target).alias(name))
    return df.select(*out)


def _by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """All rows below ``paths`` as a table per set of column types.

    One Spark job reads the footers of all files and merges their columns. Where types disagree, the files are halved
    in the order of their names and tried again, so jobs grow with how often the types change along the names, and not
    with the number of files.
    """
    groups: dict[str, list[str]] = {}

    def merged(part: Sequence[str]) -> DataFrame | None:
        try:
            return spark.read.option("mergeSchema", "true").parquet(*part)
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception.getMessage()):
                raise
            return None

    def collect(files: list[str]) -> None:
        if rows := merged(files):
            groups.setdefault(rows.schema.json(), []).extend(files)
        else:
            collect(files[: len(files) // 2])
            collect(files[len(files) // 2 :])

    if whole := merged(paths):
        return [whole]
    collect(sorted(unquote(f) for f in spark.read.parquet(*paths).inputFiles()))
    return [spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*files) for schema, files in groups.items()]


def read_flights(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read flight Parquet files or folders into the canonical schema.

    Producers may choose different types within one folder. Files that agree
    are read together, so the plan has a branch per set of types, not per file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reduce(DataFrame.unionByName, [conform(rows, FLIGHT_COLUMNS) for rows in _by_schema(spark, paths)])


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), AIRLINE_COLUMNS)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), AIRPORT_COLUMNS)
