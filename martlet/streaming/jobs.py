"""Structured Streaming jobs that keep marts and warehouse tables current.

Every job reads a folder that files keep arriving in, keeps its progress (and
where needed its per-key state) in a checkpoint folder, and writes what each
micro-batch brings with ``foreachBatch`` into an upsert table (see
``upserts``). Because Spark's checkpoint pins both the source offsets and the
state of every batch id, a restart after a stop resumes at the first
unfinished batch: nothing is lost and nothing is counted twice.

``trigger`` defaults to ``availableNow`` (process what has arrived, then
stop); pass ``{"processingTime": "1 minute"}`` to run continuously.
``max_files_per_trigger`` defaults to a share of the folder's files, so that a
backlog takes a bounded number of batches however many files it has: a batch
has a fixed price, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.dedupe import filled_count, latest_per_key
from martlet.plans.kimball import USER_ATTRS, dim_user_history, minutes_between
from martlet.plans.taxi import daily_measures, sum_parts, whole_sum
from martlet.sources.trips import TRIP_COLUMNS, typed_trip_columns
from martlet.streaming.upserts import (
    current_groups,
    fold_batches,
    latest_groups,
    read_batches,
    write_batch,
)

AVAILABLE_NOW = {"availableNow": True}
# Most batches that the files found at the start are dealt over.
BACKLOG_BATCHES = 16

GAME_SESSION_DDL = ("user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, duration int, "
                    "game_mode string, platform string, loaded_at timestamp_ntz")
PAYMENT_DDL = ("payment_id bigint, user_id bigint, method_id bigint, currency_id bigint, "
               "currency_amount decimal(15,2), gold_amount bigint, payment_date timestamp_ntz, "
               "loaded_at timestamp_ntz")
PLAYER_CHANGE_DDL = ("user_id bigint, nickname string, email string, registration_date date, country string, "
                     "birth_date date, gender string, rank int, silver_balance bigint, gold_balance bigint, "
                     "changed_at timestamp_ntz, seq bigint, loaded_at timestamp_ntz")


def _files_per_batch(spark: SparkSession, folder: str, wanted: int | None) -> int:
    """``wanted``, or so many files that all those in ``folder`` fit in ``BACKLOG_BATCHES`` batches."""
    if wanted is not None:
        return wanted
    return max(1, -(-len(spark.read.format("binaryFile").load(folder).inputFiles()) // BACKLOG_BATCHES))


def _run(query_writer, checkpoint: str, trigger: dict | None) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    query.awaitTermination()


# --------------------------------------------------------------------------- daily taxi mart

def run_trips_daily_stream(spark: SparkSession, csv_dir: str, checkpoint: str, output: str,
                           max_files_per_trigger: int | None = None, trigger: dict | None = None) -> None:
    """Maintain the daily trip mart from CSV files arriving in ``csv_dir``.

    Every micro-batch writes its own sums (revenue and tips as decimals, and
    tip count) per day and codes, so batches combine without rounding drift
    and no batch handles the groups of earlier ones. A trip in a later month's
    file updates its own pickup day.
    """
    text_schema = ", ".join(f"_c{i} string" for i in range(len(TRIP_COLUMNS)))
    raw = (spark.readStream.option("header", "true").option("quote", "\u0000")
           .option("maxFilesPerTrigger", _files_per_batch(spark, csv_dir, max_files_per_trigger)).schema(text_schema).csv(csv_dir))
    trips = raw.select(*typed_trip_columns([F.col(f"_c{i}") for i in range(len(TRIP_COLUMNS))]))
    trips = trips.where(F.col("vendor_id").isNotNull()).withColumn("dt", F.to_date("tpep_pickup_datetime"))
    _run(trips.writeStream.foreachBatch(lambda df, b: write_batch(_trip_sums(df), output, b)), checkpoint, trigger)


TRIP_GROUP = ["dt", "vendor_id", "payment_type", "ratecode_id"]
TRIP_SUMS = ["amount_exact", "amount_others", "tip_exact", "tip_others", "tip_count"]


def _trip_sums(trips: DataFrame) -> DataFrame:
    measures = [*sum_parts("total_amount"), *sum_parts("tip_amount"), F.count("tip_amount")]
    return trips.groupBy(*TRIP_GROUP).agg(*[m.alias(name) for m, name in zip(measures, TRIP_SUMS, strict=True)])


def _summed_trips(batches: DataFrame) -> DataFrame:
    """One row per day and codes with the sums of all batches."""
    return batches.groupBy(*TRIP_GROUP).agg(*[F.sum(c).cast(batches.schema[c].dataType).alias(c) for c in TRIP_SUMS])


def read_trips_daily(spark: SparkSession, output: str) -> DataFrame:
    sums = _summed_trips(read_batches(spark, output)).select(
        *TRIP_GROUP, whole_sum(F.col("amount_exact"), F.col("amount_others")).alias("amount_sum"),
        whole_sum(F.col("tip_exact"), F.col("tip_others")).alias("tip_sum"), "tip_count")
    return sums.select(*TRIP_GROUP, *daily_measures("amount_sum", "tip_sum", "tip_count"))


# --------------------------------------------------------------------------- session fact

def run_sessions_stream(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> None:
    """Upsert the session fact from arriving session rows.

    Every micro-batch writes one row per session it brings. Readers take the
    closed row if one has arrived (else the open row), whichever batch it came
    with, so a late or repeated open row never reopens a session.
    """
    rows = (spark.readStream.schema(GAME_SESSION_DDL)
            .option("maxFilesPerTrigger", _files_per_batch(spark, source_dir, max_files_per_trigger))
            .parquet(source_dir))
    _run(rows.writeStream.foreachBatch(lambda df, b: write_batch(_session_rows(df), output, b)), checkpoint, trigger)


def _session_rows(rows: DataFrame) -> DataFrame:
    """The row that counts of each session: a closed one before an open one, then the one loaded last."""
    ranked = rows.withColumn("_closed", F.col("end_time").isNotNull()).withColumn("_filled", filled_count("game_mode", "platform"))
    return latest_per_key(ranked, ["user_id", "start_time"], ["_closed", "loaded_at", "_filled"],
                          ["end_time", "game_mode", "platform", "loaded_at"])


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    rows = _session_rows(read_batches(spark, output))
    return rows.select("user_id", "start_time", "end_time", minutes_between("start_time", "end_time").alias("duration"),
                       "game_mode", "platform")


# --------------------------------------------------------------------------- payment revenue

def _payment_changes(versions: DataFrame) -> DataFrame:
    """What each payment of a batch adds to its day, and takes from the day where it was counted before.

    ``versions`` has every payment's versions so far, in the order in which they replace each other, each with the time
    of the batch that brought it, and the time ``now`` of this batch.
    """
    counted = versions.select(
        F.array_max("versions").alias("new"),
        F.array_max(F.filter("versions", lambda v: v["rank"]["arrived"] != -F.col("now"))).alias("old"), "now")
    changed = counted.where(F.col("new.rank.arrived") == -F.col("now"))

    def side(version: str, sign: int) -> Column:
        return F.when(F.col(version).isNotNull(), F.struct(
            F.col(f"{version}.day").alias("day"), F.col(f"{version}.currency_id").alias("currency_id"),
            F.lit(sign).cast("long").alias("payments"), (F.col(f"{version}.currency_amount") * sign).alias("revenue"),
            (F.col(f"{version}.gold_amount") * sign).alias("gold")))

    sides = changed.select(F.explode(F.array_compact(F.array(side("old", -1), side("new", 1)))).alias("c")).select("c.*")
    return sides.groupBy("day", "currency_id").agg(
        F.sum("payments").alias("d_payments"), F.sum("revenue").cast("decimal(25,2)").alias("d_revenue"),
        F.sum("gold").alias("d_gold"))


def run_payments_revenue_stream(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                                max_files_per_trigger: int | None = None, trigger: dict | None = None) -> None:
    """Maintain daily revenue per currency from arriving payment rows with repeats and corrections.

    The versions of each payment live in the streaming checkpoint; each micro-batch appends the day-level changes it
    causes. A correction takes the old contribution back and adds the new one; repeats and older rows change nothing.
    """
    rows = (spark.readStream.schema(PAYMENT_DDL)
            .option("maxFilesPerTrigger", _files_per_batch(spark, source_dir, max_files_per_trigger))
            .parquet(source_dir))
    # The batch's own time, which Spark keeps for a replay. Negative: of equally new versions the first one stays.
    now = F.unix_micros(F.current_timestamp())
    version = F.struct(F.struct("loaded_at", "arrived").alias("rank"), F.to_date("payment_date").alias("day"),
                       "currency_id", "currency_amount", "gold_amount")
    versions = rows.withColumn("arrived", -now).groupBy("payment_id").agg(F.collect_set(version).alias("versions")).withColumn("now", now)
    _run(versions.writeStream.outputMode("update").foreachBatch(
        lambda df, b: write_batch(_payment_changes(df), output, b)), checkpoint, trigger)


def read_payments_revenue(spark: SparkSession, output: str, game_lookups: DataFrame) -> DataFrame:
    deltas = read_batches(spark, output)
    daily = deltas.groupBy("day", "currency_id").agg(
        F.sum("d_payments").alias("payments"), F.sum("d_revenue").cast("decimal(25,2)").alias("revenue"),
        F.sum("d_gold").alias("gold"))
    names = game_lookups.where(F.col("kind") == "currency").groupBy("id").agg(F.max("name").alias("code"))
    joined = daily.join(names, F.col("currency_id") == F.col("id"), "left")
    per_code = joined.groupBy("day", F.coalesce("code", F.lit("unknown")).alias("currency_code")).agg(
        F.sum("payments").alias("payments"), F.sum("revenue").cast("decimal(25,2)").alias("revenue"),
        F.sum("gold").alias("gold"))
    return per_code.where(F.col("payments") > 0)


# --------------------------------------------------------------------------- versioned players

def run_player_scd2_stream(spark: SparkSession, source_dir: str, checkpoint: str, log_table: str, output: str,
                           max_files_per_trigger: int | None = None, trigger: dict | None = None) -> None:
    """Maintain the versioned player dimension from arriving player changes, late ones included.

    Each micro-batch appends its rows to the retained change log and rebuilds
    the versions of the players it touches from their log rows up to that
    batch; a late change thus splits or replaces the versions around it.
    """
    rows = (spark.readStream.schema(PLAYER_CHANGE_DDL)
            .option("maxFilesPerTrigger", _files_per_batch(spark, source_dir, max_files_per_trigger))
            .parquet(source_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_table, batch_id)
        touched = batch.select("user_id").distinct()
        log = read_batches(spark, log_table, up_to=batch_id).drop("batch_id").join(touched, "user_id", "left_semi")
        write_batch(dim_user_history(log), output, batch_id)

    _run(rows.writeStream.foreachBatch(apply), checkpoint, trigger)


def read_player_history(spark: SparkSession, output: str) -> DataFrame:
    rows = current_groups(spark, output, ["user_id"])
    return rows.select("user_id", *USER_ATTRS, "valid_from_dttm", "valid_to_dttm")


# --------------------------------------------------------------------------- compaction

def _summed_deltas(deltas: DataFrame, game_lookups: DataFrame) -> DataFrame:
    """One row per day and currency code: under the code's smallest id, or none where the code isn't known."""
    codes = game_lookups.where(F.col("kind") == "currency").groupBy("id").agg(F.max("name").alias("code"))
    named = codes.groupBy("code").agg(F.min("id").alias("first")).join(codes, "code").select("first", F.col("id").alias("currency_id"))
    sums = deltas.join(named, "currency_id", "left").groupBy("day", F.col("first").alias("currency_id")).agg(
        *[F.sum(c).cast(deltas.schema[c].dataType if c != "d_revenue" else "decimal(25,2)").alias(c)
          for c in ("d_payments", "d_revenue", "d_gold")])
    return sums.where("d_payments <> 0")


def compact_stream_tables(spark: SparkSession, trips: str, sessions: str, payments: str, players: str,
                          game_lookups: DataFrame) -> DataFrame:
    """Rewrite the tables of the four jobs so that each current row is stored once; their readers get the same rows.

    The streams may run meanwhile and go on afterwards. Superseded files stay on disk, unread. Returns each table's rows
    and how many files a reader opens before and after.
    """
    kept = {
        "trips_stream_daily": (trips, _summed_trips),
        "sessions_stream_upsert": (sessions, _session_rows),
        "payments_stream_revenue": (payments, lambda rows: _summed_deltas(rows, game_lookups)),
        "player_changes_stream_scd2": (players, lambda rows: latest_groups(rows, ["user_id"])),
    }
    counts = [(name, *fold_batches(spark, table, current)) for name, (table, current) in kept.items()]
    return spark.createDataFrame(counts, "table_name string, row_count long, files_before long, files_after long")
