"""Daily batches must leave the stored models as one load of all rows would."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.plans import increments, vault
from martlet.plans.kimball import GameTables
from martlet.session import stored
from martlet.sources.store import TableStore

NOW = dt.datetime(2025, 1, 1)
SPLIT, NEXT, END = dt.date(2024, 12, 1), dt.date(2024, 12, 20), dt.date(2030, 1, 1)


@pytest.fixture(scope="module")
def game(spark, data_root):
    return GameTables(spark, f"{data_root}/sf0.001")


def report(df):
    return {r["table_name"]: r for r in df.collect()}


def test_a_return_to_an_old_value_is_a_new_one(spark):
    """Made-up ranks: 3 stored; 3 again adds nothing, 4 and the return to 3 do."""
    def rows(*values):
        return spark.createDataFrame([("k", v, dt.datetime(2024, 1, day), "x") for day, v in values],
                                     "user_sk string, value string, load_dttm timestamp_ntz, source_id string")

    found = increments._new_values(rows((1, "3")), rows((2, "3"), (3, "4"), (4, None), (5, "3")), "user_sk")
    assert sorted((r["load_dttm"].day, r["value"]) for r in found.collect()) == [(3, "4"), (4, None), (5, "3")]


def test_a_stopped_load_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    store.put("t", spark.range(5).withColumn("value", F.lit("a")))
    store.commit()
    store.update("t", spark.range(7).withColumn("value", F.lit("b")), ["id"])
    assert TableStore(spark, scratch).read("t").where("value = 'b'").count() == 0
    store.commit()
    assert TableStore(spark, scratch).read("t").where("value = 'b'").count() == 7


def test_update_derives_new_rows_once(spark, scratch):
    """The new rows of a table are derived once, however often the comparison with the stored ones reads them."""
    store, derived = TableStore(spark, f"{scratch}/once"), spark.sparkContext.accumulator(0)

    def count(value: int) -> int:
        derived.add(1)
        return value

    store.put("t", spark.range(5).select("id", F.lit(0).cast("long").alias("value")))
    fresh = spark.range(3, 7, 1, 1).select(F.udf(count, "long")("id").alias("id"), F.lit(1).cast("long").alias("value"))
    assert store.update("t", fresh, ["id"]) == (2, 0, 2)
    assert derived.value == 4
    assert {r["id"]: r["value"] for r in store.read("t").collect()} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1}


def test_a_batch_leaves_other_sessions_and_purchases_alone(spark, game, scratch):
    """Made-up rows: player 1 only plays and buys again, player 2's history changes, so only 2's old rows matter."""
    def rows(at: str, changes: str, events: str):
        return increments.GameRows(
            spark, item_changes=game.item_changes, game_lookups=game.game_lookups, promos=game.promos,
            player_changes=spark.sql(f"SELECT user_id, concat(user_id, '@example.org') AS email FROM VALUES {changes} AS t(user_id)"),
            game_sessions=spark.sql(f"SELECT user_id, TIMESTAMP_NTZ '{at}' AS start_time FROM VALUES {events} AS t(user_id, purchase_id)"),
            purchases=spark.sql(f"SELECT user_id, purchase_id FROM VALUES {events} AS t(user_id, purchase_id)"),
            payments=game.payments.select("user_id", "payment_id").limit(0))

    store = TableStore(spark, f"{scratch}/few")
    increments._start(store, rows("2024-01-01", "(1), (2), (3)", "(1, 11), (2, 12), (3, 13)"), "first")
    found, emails = increments._touched(store, increments._keep_raw(store, rows("2024-01-02", "(2)", "(1, 21)"), "second"))
    assert {r["purchase_id"] for r in found.purchases.collect()} == {12, 21}
    assert {(r["user_id"], r["start_time"].day) for r in found.game_sessions.collect()} == {(1, 2), (2, 1)}
    assert {r["user_id"] for r in found.player_changes.collect()} == {1, 2}
    assert [r["email"] for r in emails.collect()] == ["2@example.org"]


def test_stored_values_are_read_once(spark):
    """However often the values of a batch are compared with them."""
    read = spark.sparkContext.accumulator(0)

    def count(value: str) -> str:
        read.add(1)
        return value

    history = spark.range(4).select(F.lit("k").alias("user_sk"), F.udf(count, "string")(F.col("id").cast("string")).alias("value"),
                                    F.expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id)").alias("load_dttm"), F.lit("x").alias("source_id"))
    batch = spark.sql("SELECT 'k' AS user_sk, '3' AS value, TIMESTAMP_NTZ '2024-02-01' AS load_dttm, 'y' AS source_id UNION ALL "
                      "SELECT 'k', '4', TIMESTAMP_NTZ '2024-02-02', 'y'")
    assert [r["value"] for r in increments._new_values(history, batch, "user_sk").collect()] == ["4"]
    assert read.value == 4


def test_a_batch_finds_each_row_once(spark, game, scratch):
    """Made-up rows: player 2 changes and buys, so that purchase counts twice over; others have no player or come twice."""
    def rows(purchases: str, changes: str):
        return increments.GameRows(
            spark, item_changes=game.item_changes, game_lookups=game.game_lookups, promos=game.promos,
            player_changes=spark.sql(f"SELECT user_id, concat(user_id, '@example.org') AS email FROM VALUES {changes} AS t(user_id)"),
            game_sessions=spark.sql("SELECT 1 AS user_id, TIMESTAMP_NTZ '2024-01-01' AS start_time").limit(0),
            purchases=spark.sql(f"SELECT CAST(user_id AS int) AS user_id, purchase_id FROM VALUES {purchases} AS t(user_id, purchase_id)"),
            payments=game.payments.select("user_id", "payment_id").limit(0))

    store = TableStore(spark, f"{scratch}/once")
    increments._start(store, rows("(1, 11), (2, 12), (2, 12), (NULL, 13)", "(1), (2)"), "first")
    found, _ = increments._touched(store, increments._keep_raw(store, rows("(2, 21), (NULL, 22)", "(2)"), "second"))
    assert sorted(r["purchase_id"] for r in found.purchases.collect()) == [12, 12, 21, 22]


def test_stored_rows_take_one_job(spark):
    """Their columns are known, so no further job reads the written files to find them out."""
    spark.sparkContext.setJobGroup("stored-rows", "")
    stored(spark.range(3), "few")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("stored-rows")) == 1


def test_reference_hubs_read_the_sessions_once(game):
    """Five hubs take their names from one stored list."""
    tables = vault.vault_tables(game, NOW, "x")
    files = {file for hub, _, _ in vault.REFERENCE_HUBS for file in tables[hub].inputFiles()}
    assert files and all("reference-hubs" in file for file in files)
