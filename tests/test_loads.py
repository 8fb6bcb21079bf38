from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martlet.plans import kimball, vault
from martlet.plans.kimball import GameTables


def counts(df) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_kimball_load_writes_ten_tables_and_rerun_is_identical(spark, sf001, scratch):
    first = counts(kimball.run_kimball_load(spark, sf001, f"{scratch}/wh"))
    assert len(first) == 10 and first["dim_user_historical"] > first["dim_user_actual"] > 0
    before = kimball.current_snapshot(spark, f"{scratch}/wh")
    second = counts(kimball.run_kimball_load(spark, sf001, f"{scratch}/wh"))
    assert first == second
    current = kimball.current_snapshot(spark, f"{scratch}/wh")
    assert current != before
    assert spark.read.parquet(f"{current}/fct_payment").select("month").distinct().count() > 1


def test_vault_reload_adds_nothing_and_keeps_load_stamps(spark, sf001, scratch):
    t = GameTables(spark, sf001)
    first = counts(vault.run_vault_load(spark, t, None, f"{scratch}/v1", dt.datetime(2025, 1, 1), "full"))
    assert len(first) == 23
    assert first["hub_promo"] == vault.hub_promo_from_folder(spark, sf001).count() + 1
    assert first["pit_user"] == vault.pit_user_from_folder(spark, sf001).count()
    second = counts(vault.run_vault_load(spark, t, f"{scratch}/v1", f"{scratch}/v2", dt.datetime(2025, 2, 1), "again"))
    assert first == second
    stamps = spark.read.parquet(f"{scratch}/v2/hub_user").select("source_id").distinct().collect()
    assert [r[0] for r in stamps] == ["full"]


def test_hash_keys_depend_only_on_business_keys(spark, sf001):
    t = GameTables(spark, sf001)
    a = vault.vault_tables(t, dt.datetime(2025, 1, 1), "a")["hub_user"].select("user_hk", "email")
    b = vault.vault_tables(t, dt.datetime(2026, 1, 1), "b")["hub_user"].select("user_hk", "email")
    assert a.exceptAll(b).count() == 0
    assert a.select("user_hk").distinct().count() == a.count()


def test_audit_and_quarantine_tables_are_written(spark, sf001, scratch):
    from martlet.plans import bulkload, rules

    rules.run_integrity_audit(spark, sf001, f"{scratch}/audit")
    assert spark.read.parquet(f"{scratch}/audit").count() == 16
    lines = spark.read.parquet(f"{sf001}/copy_lines.parquet")
    bulkload.run_load_line_violations(spark, lines, f"{scratch}/quarantine")
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.count() == bulkload.line_violations(lines).select("load_id", "file_name", "line_no").distinct().count()
