"""Streaming jobs: stop after part of the input, resume from the checkpoint, match the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from martlet.plans.kimball import dim_user_history, fact_game_session
from martlet.plans.taxi import daily_trips
from martlet.sources.trips import trips_from_lines
from martlet.streaming import jobs


@pytest.fixture(scope="module")
def small(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


def same(a, b) -> None:
    def norm(df):
        return sorted(repr(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in df.collect())

    assert norm(a) == norm(b)


def halves(df):
    """The rows as two deliveries: everything loaded before the median quarter, then the rest."""
    q = F.concat(F.year("loaded_at"), F.lit("q"), F.quarter("loaded_at"))
    quarters = sorted(r[0] for r in df.select(q.alias("q")).distinct().collect())
    cut = quarters[len(quarters) // 2]
    return df.where(q < cut), df.where(q >= cut)


def test_sessions_stream_resumes_without_loss_or_duplicates(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/game_sessions.parquet")
    early, late = halves(rows)
    early.write.parquet(f"{scratch}/in/delivery=a")
    jobs.run_sessions_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out", max_files_per_trigger=4)
    late.write.parquet(f"{scratch}/in/delivery=b")
    jobs.run_sessions_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out", max_files_per_trigger=4)
    jobs.run_sessions_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    same(jobs.read_sessions(spark, f"{scratch}/out"), fact_game_session(rows))


def test_payments_stream_counts_corrections_once(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/payments.parquet")
    lookups = spark.read.parquet(f"{small}/game_lookups.parquet")
    early, late = halves(rows)
    early.write.parquet(f"{scratch}/in/delivery=a")
    jobs.run_payments_revenue_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    late.write.parquet(f"{scratch}/in/delivery=b")
    jobs.run_payments_revenue_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    from martlet.plans.kimball import fact_payment

    names = lookups.where(F.col("kind") == "currency").select(F.col("id").alias("currency_id"), F.col("name"))
    expected = (fact_payment(rows).join(names, "currency_id", "left")
                .groupBy(F.to_date("payment_date").alias("day"), F.coalesce("name", F.lit("unknown")).alias("currency_code"))
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("currency_amount").cast("decimal(25,2)").alias("revenue"),
                     F.sum("gold_amount").alias("gold")))
    same(jobs.read_payments_revenue(spark, f"{scratch}/out", lookups), expected)


def test_player_history_stream_handles_late_changes(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/player_changes.parquet")
    early, late = halves(rows)
    early.write.parquet(f"{scratch}/in/delivery=a")
    jobs.run_player_scd2_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/log", f"{scratch}/out")
    late.write.parquet(f"{scratch}/in/delivery=b")
    jobs.run_player_scd2_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/log", f"{scratch}/out")
    same(jobs.read_player_history(spark, f"{scratch}/out"), dim_user_history(rows))


def test_trips_stream_matches_daily_mart(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/trip_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first = set(names[: len(names) // 2])
    os.makedirs(f"{scratch}/in", exist_ok=True)

    def deliver(wanted) -> None:
        for name in names:
            if (name in first) == wanted:
                text = [r[0] for r in lines.where(F.col("file_name") == name).orderBy("line_no").select("line").collect()]
                with open(f"{scratch}/in/{name}", "w") as f:
                    f.write("\n".join(text) + "\n")

    deliver(True)
    jobs.run_trips_daily_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out", max_files_per_trigger=3)
    deliver(False)
    jobs.run_trips_daily_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out", max_files_per_trigger=3)
    same(jobs.read_trips_daily(spark, f"{scratch}/out"), daily_trips(trips_from_lines(lines)))


def test_streams_go_on_after_compaction(spark, small, scratch):
    """Compacted half-way: readers get the same rows, later batches are applied, and compacting again keeps every row."""
    lookups = spark.read.parquet(f"{small}/game_lookups.parquet")
    tables = {name: spark.read.parquet(f"{small}/{name}.parquet") for name in ("game_sessions", "payments", "player_changes")}
    lines = spark.read.parquet(f"{small}/trip_lines.parquet")
    out = {name: f"{scratch}/{name}/out" for name in ("trips", *tables)}

    def run(part: int) -> None:
        parts = {name: halves(rows)[part] for name, rows in tables.items()}
        for name, rows in parts.items():
            rows.repartition(3).write.parquet(f"{scratch}/{name}/in/delivery={part}")
        chosen = lines.where(F.pmod(F.xxhash64("file_name"), F.lit(2)) == part).where("line_no <= 200")
        chosen.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy(
            "file_name").mode("append").text(f"{scratch}/trips/in")
        jobs.run_trips_daily_stream(spark, f"{scratch}/trips/in", f"{scratch}/trips/ck", out["trips"], max_files_per_trigger=5)
        jobs.run_sessions_stream(spark, f"{scratch}/game_sessions/in", f"{scratch}/game_sessions/ck", out["game_sessions"])
        jobs.run_payments_revenue_stream(spark, f"{scratch}/payments/in", f"{scratch}/payments/ck", out["payments"])
        jobs.run_player_scd2_stream(spark, f"{scratch}/player_changes/in", f"{scratch}/player_changes/ck", f"{scratch}/log",
                                    out["player_changes"])

    def readers():
        return [jobs.read_trips_daily(spark, out["trips"]), jobs.read_sessions(spark, out["game_sessions"]),
                jobs.read_payments_revenue(spark, out["payments"], lookups), jobs.read_player_history(spark, out["player_changes"])]

    def state():
        return [sorted(map(repr, df.collect())) for df in readers()]

    def compact():
        rows = jobs.compact_stream_tables(spark, *out.values(), lookups).collect()
        assert [r["row_count"] for r in rows] == [df.count() for df in readers()]
        assert all(r["files_after"] <= r["files_before"] for r in rows)
        return rows

    run(0)
    before = state()
    compact()
    assert state() == before
    run(1)
    same(jobs.read_sessions(spark, out["game_sessions"]), fact_game_session(tables["game_sessions"]))
    same(jobs.read_player_history(spark, out["player_changes"]), dim_user_history(tables["player_changes"]))
    same(jobs.read_trips_daily(spark, out["trips"]), daily_trips(trips_from_lines(lines.where("line_no <= 200"))))
    whole = state()
    compact()
    assert state() == whole
    assert sum(r["payments"] for r in readers()[2].collect()) == tables["payments"].select("payment_id").distinct().count()
    compact()
    assert state() == whole


def test_many_small_files_take_few_batches(spark, scratch):
    """A backlog of files is dealt over a bounded number of batches, and every file counts."""
    header = ",".join(f"c{i}" for i in range(18))
    os.makedirs(f"{scratch}/in")
    for i in range(40):
        with open(f"{scratch}/in/{i}.csv", "w") as f:
            f.write(f"{header}\n1,2020-01-{i % 2 + 1:02} 10:00:00,2020-01-01 10:10:00,1,1.5,1,N,1,2,1,5,0,0,1,0,0,7.5,0\n")
    jobs.run_trips_daily_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    assert 1 < len([name for name in os.listdir(f"{scratch}/out") if name.startswith("batch_id=")]) <= 16
    assert [r["sum_amount"] for r in jobs.read_trips_daily(spark, f"{scratch}/out").collect()] == [150.0, 150.0]


def test_payment_batches_store_changes_per_day(spark, scratch):
    """A batch stores one row per day and currency; corrections move amounts, repeats and older rows change nothing."""
    def deliver(name: str, *rows: tuple) -> None:
        values = ", ".join(f"({p}, 1, 1, {c}, {a}, 10, TIMESTAMP_NTZ'2024-01-0{d} 09:00:00', TIMESTAMP_NTZ'2024-01-05 {h}:00:00')"
                           for p, c, a, d, h in rows)
        ddl = jobs.PAYMENT_DDL.split(", ")
        casts = [f"CAST(col{i + 1} AS {c.split(' ')[1]}) AS {c.split(' ')[0]}" for i, c in enumerate(ddl)]
        spark.sql(f"SELECT {', '.join(casts)} FROM VALUES {values}").coalesce(1).write.parquet(f"{scratch}/in/delivery={name}")
        jobs.run_payments_revenue_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")

    deliver("a", (1, 1, 5, 1, 10), (2, 1, 7, 1, 10), (3, "NULL", 2, 1, 10), (3, "NULL", 2, 1, 10))
    assert spark.read.parquet(f"{scratch}/out/batch_id=0").count() == 2
    deliver("b", (1, 1, 6, 2, 12), (2, 1, 7, 1, 10))
    deliver("c", (1, 1, 9, 3, 11), (3, "NULL", 4, 1, 13))
    lookups = spark.createDataFrame([("currency", 1, "USD")], "kind string, id long, name string")
    found = {(r["day"].day, r["currency_code"]): (r["payments"], int(r["revenue"]), r["gold"])
             for r in jobs.read_payments_revenue(spark, f"{scratch}/out", lookups).collect()}
    assert found == {(1, "USD"): (1, 7, 10), (1, "unknown"): (1, 4, 10), (2, "USD"): (1, 6, 10)}


def test_session_batches_hold_only_what_they_bring(spark, scratch):
    """No batch handles the sessions of earlier ones, and a late open row doesn't reopen a closed session."""
    def deliver(name: str, user: int, end: str, hour: int) -> None:
        spark.sql(f"""SELECT {user}L AS user_id, TIMESTAMP_NTZ'2024-01-01 09:00:00' AS start_time,
                             CAST({end} AS TIMESTAMP_NTZ) AS end_time, CAST(NULL AS INT) AS duration, 'duel' AS game_mode, 'pc' AS platform,
                             TIMESTAMP_NTZ'2024-01-02 {hour}:00:00' AS loaded_at""").write.parquet(f"{scratch}/in/delivery={name}")
        jobs.run_sessions_stream(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")

    deliver("a", 1, "'2024-01-01 10:00:00'", 10)
    deliver("b", 1, "NULL", 11)
    deliver("c", 2, "NULL", 12)
    assert not os.path.exists(f"{scratch}/ck/state")
    assert {r["user_id"]: r["duration"] for r in jobs.read_sessions(spark, f"{scratch}/out").collect()} == {1: 60, 2: None}
