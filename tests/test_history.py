from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.operators.history import asof_lookup, collapse_versions
from martlet.plans.kimball import USER_ATTRS, dim_user_current, dim_user_history, merge_user_history

T0 = dt.datetime(2024, 1, 1)
CHANGE_DDL = ("user_id bigint, nickname string, email string, registration_date date, country string, "
              "birth_date date, gender string, rank int, silver_balance bigint, gold_balance bigint, "
              "changed_at timestamp_ntz, seq bigint, loaded_at timestamp_ntz")


def change(user, day, seq, country="A", loaded_day=None, rank=1):
    return (user, "nick", f"u{user}@x", dt.date(2023, 1, 1), country, None, "female", rank, 0, 0,
            T0 + dt.timedelta(days=day), seq, T0 + dt.timedelta(days=loaded_day if loaded_day is not None else day))


def versions(spark, rows):
    return dim_user_history(spark.createDataFrame(rows, CHANGE_DDL)).orderBy("user_id", "valid_from_dttm").collect()


def test_version_counts_for_fixture_cases(spark):
    same = [change(1, 0, 1, "A"), change(1, 1, 2, "A")]                                # A -> A
    back = [change(2, 0, 1, "A"), change(2, 1, 2, "B"), change(2, 2, 3, "A")]           # A -> B -> A
    to_null = [change(3, 0, 1, "A"), change(3, 1, 2, None)]                              # A -> NULL
    late = [change(4, 0, 1, "A"), change(4, 2, 3, "A"), change(4, 1, 2, "B", loaded_day=9)]  # late B between As
    rows = versions(spark, same + back + to_null + late)
    counts = {}
    for r in rows:
        counts[r["user_id"]] = counts.get(r["user_id"], 0) + 1
    assert counts == {1: 1, 2: 3, 3: 2, 4: 3}


def test_ties_on_changed_at_take_highest_seq_and_repeats_collapse(spark):
    rows = versions(spark, [change(1, 0, 1, "A"), change(1, 0, 2, "B"), change(1, 0, 2, "B"), change(1, 1, 3, "B")])
    assert [(r["country"], r["valid_to_dttm"]) for r in rows] == [("B", None)]


def test_periods_chain_without_gaps_or_overlaps(spark, sf001):
    changes = spark.read.parquet(f"{sf001}/player_changes.parquet")
    hist = dim_user_history(changes)
    nxt = hist.select("user_id", F.col("valid_from_dttm").alias("next_from"))
    # every closed period ends where another period of the same player starts
    closed = hist.where(F.col("valid_to_dttm").isNotNull())
    dangling = closed.join(nxt, (closed.user_id == nxt.user_id) & (closed.valid_to_dttm == nxt.next_from), "left_anti")
    assert dangling.count() == 0
    assert hist.where(F.col("valid_to_dttm").isNull()).count() == changes.select("user_id").distinct().count()


def test_current_equals_latest_version(spark, sf001):
    changes = spark.read.parquet(f"{sf001}/player_changes.parquet")
    latest = dim_user_history(changes).where(F.col("valid_to_dttm").isNull()).select("user_id", *USER_ATTRS)
    current = dim_user_current(changes)
    assert latest.exceptAll(current).count() == 0 and current.exceptAll(latest).count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 6), st.sampled_from(["A", "B", None]),
                          st.integers(0, 9)), min_size=1, max_size=25),
       st.integers(0, 9))
def test_merge_equals_full_rebuild(spark, raw, cutoff):
    rows = [change(u, d, i, c, loaded_day=lday) for i, (u, d, c, lday) in enumerate(raw)]
    changes = spark.createDataFrame(rows, CHANGE_DDL)
    at = F.lit(T0 + dt.timedelta(days=cutoff)).cast("timestamp_ntz")
    log, batch = changes.where(F.col("loaded_at") < at), changes.where(F.col("loaded_at") >= at)
    merged = merge_user_history(dim_user_history(log), log, batch)
    full = dim_user_history(changes)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, full.collect()))
    again = merge_user_history(merged, log.unionByName(batch), batch)   # same batch twice
    assert sorted(map(repr, again.collect())) == sorted(map(repr, full.collect()))


def test_asof_boundary_takes_newer_version_and_keeps_every_event(spark):
    versions_df = spark.createDataFrame([(1, T0, "old"), (1, T0 + dt.timedelta(days=1), "new")],
                                        "k bigint, since timestamp_ntz, v string")
    events = spark.createDataFrame([(1, 10, T0 + dt.timedelta(days=1)), (1, 11, T0 - dt.timedelta(days=1)),
                                    (2, 12, T0), (None, 13, T0)], "k bigint, id int, at timestamp_ntz")
    got = {r["id"]: r["v"] for r in asof_lookup(events, versions_df, ["k"], "at", "since", ["v"]).collect()}
    assert got == {10: "new", 11: None, 12: None, 13: None}


def test_collapse_versions_null_equals_null(spark):
    df = spark.createDataFrame([(1, T0, None), (1, T0 + dt.timedelta(days=1), None)],
                               "k bigint, t timestamp_ntz, a string")
    assert collapse_versions(df, ["k"], "t", None, ["a"]).count() == 1


def test_versions_shuffle_the_changes_twice_at_most(spark):
    """The other shuffles hold one row per key and time bucket, not the changes with all their columns."""
    changes = spark.range(2000).selectExpr("id % 20 AS k", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, id) AS t", "id AS seq",
                                           "id % 3 AS v")
    versions = collapse_versions(changes, ["k"], "t", "seq", ["v"])
    assert len(versions.collect()) == 2000
    final = versions._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count(" Exchange hashpartitioning") - final.count("ReusedExchange") <= 4
