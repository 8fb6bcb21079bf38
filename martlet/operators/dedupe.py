"""Keep one row per key.

``groupBy`` + ``max_by`` is used instead of ``row_number`` over a window: the
aggregation is partial, so every map task first reduces its own rows of a key
to one before the shuffle. A hot key therefore costs one row per map task in
the exchange instead of sending all its rows to a single sorting task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``columns`` (default: all non-key columns) are taken together from that row.
    Rows whose order tuple ties must be equal in ``columns`` for a
    deterministic result.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*columns)
    ranking = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(packed, ranking).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


def filled_count(*cols: str):
    """Number of non-NULL values among ``cols``: a tie-break that prefers the more complete row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
