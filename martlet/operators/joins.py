"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides whose input takes at most this many bytes are shipped to every executor.
DEFAULT_BROADCAST_BYTES = 32 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Upper estimate of the rows' size that the optimizer derives from the files read; runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_bounded(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES,
                         bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if its input is known to take at most ``max_bytes``.

    The size is that of ``bounded_by`` (default ``df`` itself): pass the raw
    input a derived table cannot outgrow (such as a change log for the versions
    built from it). A larger side is returned unmarked, so the planner falls
    back to a shuffled join (and adaptive execution may still broadcast it once
    its real size is known).
    """
    return F.broadcast(df) if size_in_bytes(df if bounded_by is None else bounded_by) <= max_bytes else df
