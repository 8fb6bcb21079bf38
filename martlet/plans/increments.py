"""Daily batches for the stored warehouse models.

A late player change can alter the price of a purchase, the e-mail behind a payment and every total after it, so the
Data Vault and the dimensional model are brought up to date by rebuilding the players that a batch touches, from all
their raw rows. The store keeps those rows, batch by batch; nobody else's are shuffled. The Anchor model is versioned
by load time alone, so there a batch is compared with the last stored values only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.keys import hash_key
from martlet.operators.history import VALID_FROM
from martlet.operators.joins import broadcast_if_bounded
from martlet.operators.sequence import fill_from_neighbours, time_bucket
from martlet.plans import anchor, kimball, vault
from martlet.plans.kimball import GameTables
from martlet.session import new_folder, stored
from martlet.sources.store import Change, TableStore

#: Raw tables that grow; the other three are loaded whole with the first batch.
LOGS = ["player_changes", "game_sessions", "purchases", "payments"]
FIXED = ["item_changes", "game_lookups", "promos"]
DAY = "2024-12-30"

VAULT_BY_EMAIL = ["hub_user", "sat_user_info", "sat_user_balance", "sat_user_progress", "sat_user_prediction", "pit_user"]
VAULT_BY_EVENT = ["hub_game_mode", "hub_platform", "link_payment", "link_purchase", "link_game_session", "sat_payment_info",
                  "sat_purchase_info", "sat_game_session_info"]
KIMBALL_KEYS = {"dim_user_historical": ["user_id", VALID_FROM], "dim_user_actual": ["user_id"], "fct_payment": ["payment_id"],
                "fct_purchase": ["purchase_id"], "fct_game_session": ["user_id", "start_time"]}


class GameRows(GameTables):
    """Raw game tables given as DataFrames."""

    def __init__(self, spark: SparkSession, **tables: DataFrame) -> None:
        super().__init__(spark, "")
        self.__dict__.update(tables)


def loaded_between(t: GameTables, start: dt.date | None, end: dt.date) -> GameRows:
    """The raw tables with only the rows that arrived from ``start`` (default: ever) to before ``end``."""
    def part(name: str) -> DataFrame:
        rows = getattr(t, name).where(F.col("loaded_at") < F.lit(end).cast("timestamp_ntz"))
        return rows if start is None else rows.where(F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz"))

    return GameRows(t.spark, **{name: part(name) for name in LOGS}, **{name: getattr(t, name) for name in FIXED})


def _keep_raw(store: TableStore, t: GameTables, batch: str) -> GameRows:
    """Keep a batch's raw rows and read them back; the same batch again takes the place of its former rows."""
    for name in LOGS:
        store.put(f"{name}@{batch}", getattr(t, name))
    return GameRows(store.spark, **{name: store.read(f"{name}@{batch}") for name in LOGS},
                    **{name: getattr(t, name) for name in FIXED})


def _raw(store: TableStore, name: str) -> DataFrame:
    paths = [p for key, found in store.tables.items() if key.split("@")[0] == name for p in found]
    return store.spark.read.parquet(*paths)


def _touched(store: TableStore, batch: GameTables) -> tuple[GameRows, DataFrame]:
    """All raw rows that bear on what a batch can change, and the e-mails whose every row is among them.

    An e-mail can pass from player to player, and a corrected payment too; whoever shares one is included. A player's
    stored sessions and purchases change only with the player's own history; else those of the batch do, and busy
    players' others stay out.
    """
    changes, payments = _raw(store, "player_changes"), _raw(store, "payments")

    def among(rows: DataFrame, column: str, found: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_bounded(found), column, "left_semi")

    again = among(payments, "payment_id", batch.payments.select("payment_id").distinct()).select("user_id")
    changed = stored(batch.player_changes.select("user_id").distinct(), "changed-players")
    users = stored(changed.union(batch.payments.select("user_id")).union(again).distinct(), "touched-players")
    emails = stored(among(changes, "user_id", users).select("email").distinct(), "touched-emails")
    users = stored(among(changes, "email", emails).select("user_id").union(users).distinct(), "players-of-emails")
    payments = stored(among(payments, "payment_id", among(payments, "user_id", users).select("payment_id").distinct()), "payments")
    of_changed = broadcast_if_bounded(changed.withColumn("_changed", F.lit(True)).alias("changed"))
    rows = {}
    for name, key in (("game_sessions", ["user_id", "start_time"]), ("purchases", ["purchase_id"])):
        # Marked rather than picked out twice: both logs are long, and one pass finds all.
        new = broadcast_if_bounded(getattr(batch, name).select(*key).distinct().withColumn("_new", F.lit(True)).alias("new"))
        same = reduce(and_, [F.col(f"raw.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key])
        marked = _raw(store, name).alias("raw").join(new, same, "left").join(
            of_changed, F.col("raw.user_id") == F.col("changed.user_id"), "left")
        rows[name] = stored(marked.where("_new OR _changed").select("raw.*"), name)
    players = reduce(DataFrame.union, [df.select("user_id") for df in (payments, *rows.values())], users).distinct()
    changes = stored(among(changes, "user_id", stored(players, "players")), "player-changes")
    fixed = {name: store.read(name) for name in FIXED}
    return GameRows(store.spark, player_changes=changes, payments=payments, **rows, **fixed), emails


def _report(store: TableStore, names: list[str], changes: dict[str, Change], columns: list[str]) -> DataFrame:
    """One row per table: its name, the counted changes and its size now."""
    rows = [(name, *[getattr(changes.get(name, Change()), c) for c in columns], store.read(name).count()) for name in names]
    return store.spark.createDataFrame(rows, ", ".join(["table_name string", *[f"rows_{c} long" for c in columns], "row_count long"]))


def _start(store: TableStore, t: GameTables, batch: str) -> None:
    _keep_raw(store, t, batch)
    for name in FIXED:
        store.put(name, getattr(t, name))


# --------------------------------------------------------------------------- Data Vault

def start_vault(store: TableStore, t: GameTables, load_dttm: dt.datetime, source_id: str) -> None:
    """Load the whole vault from the raw rows that have arrived so far."""
    _start(store, t, source_id)
    vault.run_vault_load(store.spark, t, None, f"{store.run}/vault", load_dttm, source_id)
    store.tables |= {name: [f"{store.run}/vault/{name}"] for name in vault.VAULT_TABLE_KEYS}
    store.commit()


def add_to_vault(store: TableStore, batch: GameTables, load_dttm: dt.datetime, source_id: str) -> DataFrame:
    """Bring the stored vault up to date with a batch of new raw rows, late ones and corrections included.

    Afterwards all 23 tables hold what one load of all rows gives; rows whose content is the same keep their load
    stamps. All tables switch at once. Returns the rows added and removed and the size of each table.
    """
    batch = _keep_raw(store, batch, source_id)
    rows, emails = _touched(store, batch)
    tables = vault.vault_tables(rows, load_dttm, source_id)
    owners = stored(emails.select(hash_key("email").alias("user_hk")), "touched-hubs")
    for name in VAULT_BY_EMAIL[:-1]:
        tables[name] = stored(tables[name].join(broadcast_if_bounded(owners), "user_hk", "left_semi"), name)
    tables["pit_user"] = vault._stamped(vault.stored_pit(tables), load_dttm, source_id)
    changes = {name: store.update(name, tables[name], vault.VAULT_TABLE_KEYS[name], owners) for name in VAULT_BY_EMAIL}
    changes |= {name: store.update(name, tables[name], vault.VAULT_TABLE_KEYS[name]) for name in VAULT_BY_EVENT}
    store.commit()
    return _report(store, list(vault.VAULT_TABLE_KEYS), changes, ["added", "removed"])


def vault_increment_from_folder(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Load the vault from what had arrived before ``day``, then add that day's rows; what the day changed."""
    t, date = GameTables(spark, folder), dt.date.fromisoformat(day)
    store = TableStore(spark, new_folder(spark, "vault"))
    start_vault(store, loaded_between(t, None, date), dt.datetime.now(), "before")
    return add_to_vault(store, loaded_between(t, date, date + dt.timedelta(days=1)), dt.datetime.now(), day)


def replay_vault(store: TableStore, t: GameTables, until: dt.date) -> None:
    """Feed the vault day by day in the order of arrival, up to and without ``until``.

    Every day is one batch and its own state of the store, which names the batches it holds. A replay that stopped goes
    on with the first day that isn't among them.
    """
    if not store.tables:
        start_vault(store, loaded_between(t, None, dt.date(1000, 1, 1)), dt.datetime.now(), "fixed")
    days = reduce(DataFrame.union, [getattr(t, name).select(F.to_date("loaded_at").alias("day")) for name in LOGS]).distinct()
    for day in sorted(r["day"] for r in days.where(F.col("day") < F.lit(until)).collect()):  # one row per calendar day
        if f"{LOGS[0]}@{day}" not in store.tables:
            add_to_vault(store, loaded_between(t, day, day + dt.timedelta(days=1)), dt.datetime.now(), str(day))


# --------------------------------------------------------------------------- dimensional model

def start_kimball(store: TableStore, t: GameTables, batch: str) -> None:
    """Load the whole dimensional model from the raw rows that have arrived so far."""
    _start(store, t, batch)
    for name, rows in kimball.kimball_tables(t).items():
        store.put(name, rows)
    store.commit()


def add_to_kimball(store: TableStore, batch: GameTables, name: str) -> DataFrame:
    """Bring the stored dimensional model up to date with a batch of new raw rows, late ones and corrections included.

    Afterwards all ten tables hold what one load of all rows gives. Returns the rows added, removed and changed and the
    size of each table.
    """
    batch = _keep_raw(store, batch, name)
    rows, _ = _touched(store, batch)
    tables = kimball.kimball_tables(rows)
    changes = {}
    for table, keys in KIMBALL_KEYS.items():
        scope = rows.player_changes.select("user_id").distinct() if table == "dim_user_historical" else None
        changes[table] = store.update(table, tables[table], keys, scope)
    store.commit()
    return _report(store, list(tables), changes, ["added", "removed", "changed"])


def kimball_increment_from_folder(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Load the dimensional model from what had arrived before ``day``, then add that day's rows; what the day changed."""
    t, date = GameTables(spark, folder), dt.date.fromisoformat(day)
    store = TableStore(spark, new_folder(spark, "kimball"))
    start_kimball(store, loaded_between(t, None, date), "before")
    return add_to_kimball(store, loaded_between(t, date, date + dt.timedelta(days=1)), day)


# --------------------------------------------------------------------------- Anchor model

def start_anchor(store: TableStore, t: GameTables, load_dttm: dt.datetime, source_id: str) -> None:
    """Load the whole anchor model from the raw rows that have arrived so far."""
    anchor.run_anchor_load(store.spark, t, None, f"{store.run}/anchor", load_dttm, source_id)
    names = [*anchor.ANCHORS, *anchor.ATTRIBUTE_TABLES, *[n for n, _, _ in anchor.LOOKUP_ATTRIBUTES], "l_user_payment", "l_user_game_session"]
    store.tables |= {name: [f"{store.run}/anchor/{name}"] for name in names}
    store.commit()


def _new_values(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The batch's values that differ from the one loaded before them, be it stored or of the batch itself."""
    known = stored(history.join(broadcast_if_bounded(batch.select(key).distinct()), key, "left_semi"), "known-values")
    batch = batch.join(known.select(key, "load_dttm"), [key, "load_dttm"], "left_anti")
    rows = known.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    rows = rows.withColumn("_value", F.struct("value")).withColumn("_bucket", time_bucket("load_dttm"))
    rows = fill_from_neighbours(rows, [key], ["load_dttm"], "_bucket", "_value", "_before", inclusive=False)
    return rows.where(F.col("_new") & (F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_value")))).select(*history.columns)


def add_to_anchor(store: TableStore, batch: GameTables, load_dttm: dt.datetime, source_id: str) -> DataFrame:
    """Append a batch's new identities, values and ties to the stored anchor model; stored rows never change.

    A value equal to the last one stored adds nothing, a return to an earlier value does. Batches must come in the order
    of their load times. Returns the rows added and the size of each table.
    """
    logs = {name: stored(getattr(batch, name), name) for name in ("player_changes", "game_sessions", "payments")}
    tables = anchor.anchor_tables(GameRows(store.spark, **logs, game_lookups=batch.game_lookups), load_dttm, source_id)
    keys = anchor.anchor_table_keys(tables)
    changes = {}
    for name, rows in tables.items():
        scope = None
        if name in anchor.ATTRIBUTE_TABLES:
            rows = _new_values(store.read(name), rows, keys[name][0])
            scope = rows.select(*keys[name]).where(F.lit(False))  # none of them is stored, so nothing is looked up again
        elif name not in anchor.ANCHORS and not name.startswith("l_"):
            continue  # names from the lookup list don't come in batches
        changes[name] = store.update(name, rows, keys[name], scope, only_add=True)
    store.commit()
    return _report(store, list(tables), changes, ["added"])


def anchor_increment_from_folder(spark: SparkSession, folder: str, day: str = DAY) -> DataFrame:
    """Load the anchor model from what had arrived before ``day``, then add that day's rows; what the day added."""
    t, date = GameTables(spark, folder), dt.date.fromisoformat(day)
    store = TableStore(spark, new_folder(spark, "anchor"))
    start_anchor(store, loaded_between(t, None, date), dt.datetime.now(), "before")
    return add_to_anchor(store, loaded_between(t, date, date + dt.timedelta(days=1)), dt.datetime.now(), day)
