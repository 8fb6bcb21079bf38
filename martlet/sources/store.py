"""A folder of tables that change together.

Every state of the store lists the Parquet folders of each table. A new state is one small file, written when all its
rows are in place, so readers see either the old tables or the new ones, and a load that stops half-way changes
nothing. Rows that are only added take a folder of their own; the others stay where they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.joins import broadcast_if_bounded
from martlet.sources.sinks import STAMPS, write_parquet

#: A table that is spread over more folders than this is written anew when it changes.
MAX_FOLDERS = 30


class Change(NamedTuple):
    """How many keys of a table are new, gone or have other content."""

    added: int = 0
    removed: int = 0
    changed: int = 0


class TableStore:
    """Reads the latest state of a store, and collects what the next one replaces."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.run = f"{self.folder}/{uuid.uuid4().hex}"
        self.tables = self._latest()

    def _latest(self) -> dict[str, list[str]]:
        try:
            states = self.spark.read.parquet(f"{self.folder}/_states")
        except AnalysisException:
            return {}
        return states.agg(F.max_by("tables", "written_at")).first()[0]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.tables[name])

    def put(self, name: str, rows: DataFrame, add: bool = False) -> None:
        """Write a table, or only further rows of it."""
        path = f"{self.run}/{name}-{uuid.uuid4().hex}"
        write_parquet(rows, path)
        self.tables[name] = [*(self.tables.get(name, []) if add else []), path]

    def commit(self) -> None:
        """Make all that was put the current state."""
        state = self.spark.createDataFrame([(time.time_ns(), self.tables)], "written_at long, tables map<string, array<string>>")
        state.coalesce(1).write.mode("append").parquet(f"{self.folder}/_states")
        self.run = f"{self.folder}/{uuid.uuid4().hex}"

    def update(self, name: str, fresh: DataFrame, keys: Sequence[str], scope: DataFrame | None = None,
               only_add: bool = False) -> Change:
        """Bring the rows of some keys up to date and leave all others as they are.

        ``scope`` has some of the key columns; every stored row that matches it is to be as in ``fresh``, and goes if
        its key isn't there (default: the keys of ``fresh``). A stored row whose content is the same stays with its
        load stamps. With ``only_add`` stored rows never change. Only the few rows in scope are shuffled: ``fresh`` is
        written first, as only the size of written rows is known well enough to ship their keys to the stored ones.
        """
        write_parquet(fresh, f"{self.run}/fresh-{name}")
        fresh = self.spark.read.schema(fresh.schema).parquet(f"{self.run}/fresh-{name}")
        current, columns = self.read(name), fresh.columns
        scope = broadcast_if_bounded(fresh.select(*keys).distinct() if scope is None else scope)
        old = current.join(scope, scope.columns, "left_semi")
        both = old.select(*keys, F.struct(*columns).alias("_old"), F.lit(None).alias("_new")).unionByName(
            fresh.select(*keys, F.lit(None).alias("_old"), F.struct(*columns).alias("_new")))
        pairs = both.groupBy(*keys).agg(*[F.first(side, ignorenulls=True).alias(side) for side in ("_old", "_new")])
        same = reduce(and_, [F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in columns if c not in STAMPS])
        new, gone = F.col("_old").isNull(), F.col("_new").isNull()
        path = f"{self.run}/changes-{name}"
        write_parquet(pairs.where(new if only_add else new | gone | ~same), path)
        changes = self.spark.read.schema(pairs.schema).parquet(path)
        change = Change(*changes.agg(F.count_if(new), F.count_if(gone), F.count_if(~new & ~gone)).first())
        rows = changes.where(~gone).select("_new.*")
        if change.removed or change.changed or (change.added and len(self.tables[name]) >= MAX_FOLDERS):
            replaced = broadcast_if_bounded(changes.where(~new).select(*keys))
            self.put(name, current.join(replaced, list(keys), "left_anti").select(*columns).unionByName(rows))
        elif change.added:
            self.put(name, rows, add=True)
        return change
