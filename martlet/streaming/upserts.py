"""Upsert tables maintained by streaming jobs.

Parquet has no in-place update, so each micro-batch writes the rows it
brings into its own folder ``batch_id=<n>``, replacing that folder if the
batch is replayed after a failure (the batch id comes from the stream's
checkpoint, so a replay writes exactly the same rows). Readers derive the
current table from all batch folders: a sum, or the row that counts per key. ``fold_batches`` rewrites them as one set of files; the
stream goes on writing batches beside it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch with ``df`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def _folded(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """Folder of the latest folded rows and the last batch among them."""
    try:
        states = spark.read.parquet(f"{table}/_folded/states")
    except AnalysisException:
        return None
    return tuple(states.agg(F.max_by(F.struct("folder", "up_to"), "written_at")).first()[0])


def read_batches(spark: SparkSession, table: str, up_to: int | None = None) -> DataFrame:
    """All rows of ``table`` with their batch_id, optionally only those up to ``up_to``: folded ones and later batches."""
    table = table.rstrip("/")
    df = spark.read.option("basePath", table).parquet(table)
    if folded := _folded(spark, table):
        df = df.where(F.col(BATCH_COLUMN) > folded[1]).unionByName(spark.read.parquet(folded[0]))
    if up_to is not None:
        df = df.where(F.col(BATCH_COLUMN) <= up_to)
    return df


def data_files(df: DataFrame) -> int:
    """How many files hold the rows."""
    return df.select("_metadata.file_path").distinct().count()


def fold_batches(spark: SparkSession, table: str, current: Callable[[DataFrame], DataFrame]) -> tuple[int, int, int]:
    """Store what ``current`` keeps of all batches so far as one set of files; rows, and files read before and after.

    Readers switch when the new state is named, so they see the old files or the new ones. Batches that the stream
    writes meanwhile or later are read beside them, and a batch it repeats is among the folded ones already.
    """
    table = table.rstrip("/")
    rows = read_batches(spark, table)
    last, before = rows.agg(F.max(BATCH_COLUMN)).first()[0], _files_read(spark, table)
    if last is None:
        return 0, before, before
    folder = f"{table}/_folded/{uuid.uuid4().hex}"
    kept = current(rows.where(F.col(BATCH_COLUMN) <= last)).withColumn(BATCH_COLUMN, F.lit(last))
    kept.coalesce(max(1, min(before, spark.sparkContext.defaultParallelism))).write.parquet(folder)
    state = spark.createDataFrame([(time.time_ns(), folder, last)], "written_at long, folder string, up_to long")
    state.coalesce(1).write.mode("append").parquet(f"{table}/_folded/states")
    return spark.read.parquet(folder).count(), before, _files_read(spark, table)


def _files_read(spark: SparkSession, table: str) -> int:
    """Files that a reader of the current state opens."""
    batches, folded = spark.read.option("basePath", table).parquet(table), _folded(spark, table)
    if folded is None:
        return data_files(batches)
    return data_files(batches.where(F.col(BATCH_COLUMN) > folded[1])) + data_files(spark.read.parquet(folded[0]))


def current_groups(spark: SparkSession, table: str, group: Sequence[str]) -> DataFrame:
    """All rows of each ``group`` written by the latest batch that wrote that group."""
    return latest_groups(read_batches(spark, table), group)


def latest_groups(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """All rows of each ``group`` from the latest batch that wrote it, without their batch_id."""
    latest = df.groupBy(*group).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return df.join(latest, [*group, BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN)
