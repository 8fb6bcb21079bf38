"""Joins to per-key results that stay balanced when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is joined by broadcast, so at most 1 / share keys are.
_HEAVY = 1 / 2048


def join_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join every row to the one row of ``groups`` with its ``key``; ``size`` holds how many rows a key has.

    A shuffle by key would send all rows of a frequent key to one task. Keys that hold more than 1/2048 of the rows,
    of which there can't be more than 2048, are broadcast instead, and only rows of the other keys are shuffled.
    Both inputs are read twice; store them before if they are costly.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = groups.where(F.col(size) > total * _HEAVY)
    light = groups.where(F.col(size) <= total * _HEAVY)
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(heavy), key).unionByName(rest.join(light, key))
