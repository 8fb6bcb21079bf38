"""Dimensional (Kimball) model of the online game.

Dimensions: versioned players and items (type 2), current players, item
groups, payment methods, currencies and promotions. Facts: payments,
purchases and game sessions. Every raw table may repeat rows, deliver late
rows or correct earlier ones; each builder states which row wins.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans import sqlcheck as _sql
from martlet.operators.dedupe import filled_count, latest_per_key
from martlet.operators.history import collapse_versions, version_starts
from martlet.session import new_folder
from martlet.sources.sinks import write_parquet
from martlet.sources.tables import read_table

USER_ATTRS = ["nickname", "email", "registration_date", "country", "birth_date", "gender", "rank",
              "silver_balance", "gold_balance"]
ITEM_ATTRS = ["group_id", "name", "rarity_level", "price_silver", "price_gold"]
PAYMENT_COLUMNS = ["payment_id", "user_id", "method_id", "currency_id", "currency_amount", "gold_amount",
                   "payment_date"]
SESSION_COLUMNS = ["user_id", "start_time", "end_time", "duration", "game_mode", "platform"]
PROMO_COLUMNS = ["promo_id", "group_id", "name", "start_date", "end_date", "discount", "discount_type",
                 "target_country", "target_rank", "target_account_age"]
PURCHASE_COLUMNS = ["purchase_id", "user_id", "item_id", "amount", "purchase_type", "purchase_date"]

# Lookup kinds that become unversioned dimensions, with their table names.
STATIC_DIMENSIONS = {"item_group": "dim_item_group", "payment_method": "dim_payment_method",
                     "currency": "dim_currency"}


class GameTables:
    """The raw game tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("player_changes", "item_changes", "game_lookups", "promos", "game_sessions", "purchases",
                    "payments"):
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


# --------------------------------------------------------------------------- dimensions

def dim_user_history(player_changes: DataFrame) -> DataFrame:
    """Versioned players: one row per period in which all nine attributes stayed the same."""
    return collapse_versions(player_changes, ["user_id"], "changed_at", "seq", USER_ATTRS)


def user_version_starts(player_changes: DataFrame) -> DataFrame:
    """Start of every player version (what as-of lookups of player state need)."""
    return version_starts(player_changes, ["user_id"], "changed_at", "seq", USER_ATTRS)


def dim_user_current(player_changes: DataFrame) -> DataFrame:
    """Current players: the row with the latest (changed_at, seq) per player."""
    return latest_per_key(player_changes, ["user_id"], ["changed_at", "seq"], USER_ATTRS)


def dim_item_history(item_changes: DataFrame) -> DataFrame:
    """Versioned items: periods in which group, name, rarity and prices stayed the same."""
    return collapse_versions(item_changes, ["item_id"], "changed_at", "seq", ITEM_ATTRS)


def static_dimensions(game_lookups: DataFrame) -> DataFrame:
    """Item-group, payment-method and currency rows of the lookup list, one per (kind, id)."""
    names = F.create_map(*[x for k, v in STATIC_DIMENSIONS.items() for x in (F.lit(k), F.lit(v))])
    picked = game_lookups.where(F.col("kind").isin(*STATIC_DIMENSIONS)).groupBy("kind", "id").agg(
        F.max("name").alias("name")
    )
    return picked.select(F.element_at(names, F.col("kind")).alias("dimension"), "id", "name")


def dim_promo(promos: DataFrame) -> DataFrame:
    """Promotions exactly as delivered: untrimmed names, NULL targets, reversed periods kept."""
    return promos.select(*PROMO_COLUMNS)


def merge_user_history(history: DataFrame, change_log: DataFrame, batch: DataFrame) -> DataFrame:
    """Bring ``history`` (built from ``change_log``) up to date with ``batch``.

    Only players with batch rows are rebuilt, from their retained change-log
    rows plus the batch, because compacted history has lost the repeats and
    ties a late change must be ordered against. Everyone else keeps their
    versions unchanged. The result equals a full rebuild from log and batch,
    and applying the same batch twice changes nothing (repeats collapse).
    """
    touched = batch.select("user_id").distinct()
    untouched = history.join(touched, "user_id", "left_anti")
    rows = change_log.join(touched, "user_id", "left_semi").unionByName(batch.select(*change_log.columns))
    return untouched.unionByName(dim_user_history(rows).select(*history.columns))


MERGE_CUTOFF = "2024-07-01 00:00:00"


def dim_user_history_merge_from_folder(spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """History built from rows loaded before ``cutoff``, merged with the rows loaded from it on."""
    changes = GameTables(spark, folder).player_changes
    at = F.lit(cutoff).cast("timestamp_ntz")
    log = changes.where(F.col("loaded_at") < at)
    batch = changes.where(F.col("loaded_at") >= at)
    return merge_user_history(dim_user_history(log), log, batch)


def run_user_history_merge(spark: SparkSession, history_path: str, log_path: str, batch: DataFrame,
                           new_history_path: str, new_log_path: str) -> None:
    """Write the merged history and the extended change log to new locations.

    The current state is only read; a failed run leaves it intact and the
    caller switches to the new locations once both are written.
    """
    history = spark.read.parquet(history_path)
    log = spark.read.parquet(log_path)
    write_parquet(log.unionByName(batch.select(*log.columns)), new_log_path)
    write_parquet(merge_user_history(history, log, batch), new_history_path)


# --------------------------------------------------------------------------- facts

def fact_payment(payments: DataFrame) -> DataFrame:
    """One row per payment: its most recently loaded row (corrections replace earlier ones)."""
    return latest_per_key(payments, ["payment_id"], ["loaded_at"], PAYMENT_COLUMNS)


def minutes_between(start: str, end: str):
    """Whole minutes elapsed from ``start`` to ``end``, rounded down (NULL if either is NULL)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")
    return F.floor(micros / F.lit(60_000_000)).cast("int")


def fact_game_session(game_sessions: DataFrame) -> DataFrame:
    """One row per (user_id, start_time): the closed row if one arrived, else the open row."""
    # A closed row beats an open one, then the later load; copies that differ only
    # by a missing value resolve to the more complete row.
    marked = game_sessions.withColumn("_closed", F.col("end_time").isNotNull()).withColumn(
        "_filled", filled_count("game_mode", "platform"))
    latest = latest_per_key(marked, ["user_id", "start_time"], ["_closed", "loaded_at", "_filled"],
                            ["end_time", "game_mode", "platform"])
    return latest.select(
        "user_id", "start_time", "end_time", minutes_between("start_time", "end_time").alias("duration"),
        "game_mode", "platform",
    )


def unique_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id (repeated purchase rows are identical)."""
    return latest_per_key(purchases, ["purchase_id"], ["loaded_at"], PURCHASE_COLUMNS[1:])


def fact_purchase(purchases: DataFrame, item_changes: DataFrame, promos: DataFrame,
                  player_changes: DataFrame) -> DataFrame:
    """One row per purchase with the applied promotion and the discounted total."""
    from martlet.plans.rules import priced_purchases

    return priced_purchases(purchases, item_changes, promos, player_changes).select(
        "purchase_id", "user_id", "item_id", "amount", "promo_id", "purchase_type", "total_price", "purchase_date")


# --------------------------------------------------------------------------- folder forms

def dim_user_history_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return dim_user_history(GameTables(spark, folder).player_changes)


def dim_user_current_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return dim_user_current(GameTables(spark, folder).player_changes)


def dim_item_history_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return dim_item_history(GameTables(spark, folder).item_changes)


def static_dimensions_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return static_dimensions(GameTables(spark, folder).game_lookups)


def dim_promo_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return dim_promo(GameTables(spark, folder).promos)


def fact_payment_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return fact_payment(GameTables(spark, folder).payments)


def fact_game_session_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return fact_game_session(GameTables(spark, folder).game_sessions)


def fact_purchase_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = GameTables(spark, folder)
    return fact_purchase(t.purchases, t.item_changes, t.promos, t.player_changes)


# --------------------------------------------------------------------------- whole model

def kimball_tables(t: GameTables) -> dict[str, DataFrame]:
    """All ten tables of the dimensional model, lazily."""
    statics = static_dimensions(t.game_lookups)
    tables = {
        "dim_user_historical": dim_user_history(t.player_changes),
        "dim_item": dim_item_history(t.item_changes),
        "dim_user_actual": dim_user_current(t.player_changes),
        "dim_promo": dim_promo(t.promos),
        "fct_payment": fact_payment(t.payments),
        "fct_purchase": fact_purchase(t.purchases, t.item_changes, t.promos, t.player_changes),
        "fct_game_session": fact_game_session(t.game_sessions),
    }
    for table in STATIC_DIMENSIONS.values():
        tables[table] = statics.where(F.col("dimension") == table).select("id", "name")
    return tables


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, as a single lazy union of counts."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def kimball_load_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimensional model into a new shared folder; row counts of the written tables."""
    return run_kimball_load(spark, folder, new_folder(spark, "kimball"))


# Storage partitioning of the facts (by month of the event).
FACT_PARTITIONS = {"fct_payment": "payment_date", "fct_purchase": "purchase_date"}


def run_kimball_load(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Build and write all ten tables into a new snapshot folder below ``warehouse``.

    Each run writes a complete new snapshot and then appends it to a small list
    of snapshots; readers take the latest (``current_snapshot``), so a run that
    fails at any moment leaves the previous one readable and a rerun on the same
    input produces the same tables. Returns the row counts read back.
    """
    snapshot = f"{warehouse.rstrip('/')}/snapshot={uuid.uuid4().hex}"
    tables = kimball_tables(GameTables(spark, folder))
    for name, df in tables.items():
        if name in FACT_PARTITIONS:
            month = F.date_format(FACT_PARTITIONS[name], "yyyy-MM")
            write_parquet(df.withColumn("month", month), f"{snapshot}/{name}", partition_by=("month",))
        else:
            write_parquet(df, f"{snapshot}/{name}")
    # Read by the known columns: a partitioned table without rows has no files to take them from.
    written = {name: spark.read.schema(df.schema).parquet(f"{snapshot}/{name}") for name, df in tables.items()}
    counts = row_counts(written)
    entry = spark.createDataFrame([(time.time_ns(), snapshot)], "written_at long, snapshot string")
    entry.coalesce(1).write.mode("append").parquet(f"{warehouse.rstrip('/')}/_snapshots")
    return counts


def current_snapshot(spark: SparkSession, warehouse: str) -> str:
    """Folder of the latest complete snapshot."""
    entries = spark.read.parquet(f"{warehouse.rstrip('/')}/_snapshots")
    return entries.agg(F.max_by("snapshot", "written_at")).first()[0]


# --------------------------------------------------------------------------- reference SQL (DuckDB)

DIM_USER_HISTORY_SQL = f"SELECT * FROM {_sql.DIM_USER_HISTORY}"
DIM_USER_CURRENT_SQL = (
    "SELECT user_id, " + ", ".join(USER_ATTRS)
    + " FROM player_changes QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, seq DESC) = 1"
)
DIM_ITEM_HISTORY_SQL = f"SELECT * FROM {_sql.DIM_ITEM_HISTORY}"
STATIC_DIMENSIONS_SQL = """
SELECT CASE kind WHEN 'item_group' THEN 'dim_item_group' WHEN 'payment_method' THEN 'dim_payment_method'
                 ELSE 'dim_currency' END AS dimension, id, max(name) AS name
FROM game_lookups WHERE kind IN ('item_group', 'payment_method', 'currency') GROUP BY kind, id
"""
DIM_PROMO_SQL = "SELECT " + ", ".join(PROMO_COLUMNS) + " FROM promos"
FACT_PAYMENT_SQL = f"SELECT * FROM {_sql.FACT_PAYMENT}"
FACT_GAME_SESSION_SQL = f"SELECT * FROM {_sql.FACT_GAME_SESSION}"
FACT_PURCHASE_SQL = f"""
SELECT p.purchase_id, p.user_id, p.item_id, p.amount, x.promo_id, p.purchase_type, x.total_price, p.purchase_date
FROM {_sql.PURCHASES} p LEFT JOIN {_sql.PRICE_PURCHASE} x ON p.purchase_id = x.purchase_id
"""
