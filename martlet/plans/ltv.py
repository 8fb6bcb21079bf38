"""Lifetime-value prediction: future gold bought per player.

Features are per-player aggregates of sessions, purchases and payments up to
an instant; the label is the gold bought in the following horizon. A linear
model is fitted with Spark ML on the players' features at ``end - horizon``
(labels observed in the last horizon) and then applied to features at
``end``, predicting each player's gold over the next horizon. Only the fitted
coefficients, a handful of numbers, reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans.kimball import GameTables, dim_user_current, fact_game_session, fact_payment, unique_purchases

HORIZON_DAYS = 180
FEATURES = ["sessions", "play_minutes", "recent_sessions", "purchases", "units", "payments", "gold_bought",
            "recent_gold", "account_days", "idle_days"]


def player_features(t: GameTables, as_of: dt.datetime, recent_days: int = 90) -> DataFrame:
    """Per current player: activity and spending before ``as_of`` (zeros where there is none)."""
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = F.lit(as_of - dt.timedelta(days=recent_days)).cast("timestamp_ntz")
    users = dim_user_current(t.player_changes).select("user_id", "registration_date")
    sessions = fact_game_session(t.game_sessions).where(F.col("start_time") < end).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("play_minutes"),
        F.count_if(F.col("start_time") >= recent).alias("recent_sessions"), F.max("start_time").alias("last_seen"))
    purchases = unique_purchases(t.purchases).where(F.col("purchase_date") < end).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("units"))
    payments = fact_payment(t.payments).where(F.col("payment_date") < end).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("gold_amount").alias("gold_bought"),
        F.sum(F.when(F.col("payment_date") >= recent, F.col("gold_amount"))).alias("recent_gold"))
    joined = users.join(sessions, "user_id", "left").join(purchases, "user_id", "left").join(payments, "user_id",
                                                                                                "left")
    as_date = F.lit(as_of.date())
    return joined.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ["sessions", "play_minutes", "recent_sessions", "purchases", "units", "payments", "gold_bought",
                    "recent_gold"]],
        F.greatest(F.datediff(as_date, "registration_date"), F.lit(0)).cast("double").alias("account_days"),
        F.coalesce(F.datediff(as_date, F.to_date("last_seen")), F.datediff(as_date, "registration_date"))
        .cast("double").alias("idle_days"),
    )


def future_gold(t: GameTables, start: dt.datetime, days: int) -> DataFrame:
    """Gold bought per player in [start, start + days)."""
    pay = fact_payment(t.payments)
    window = (F.col("payment_date") >= F.lit(start).cast("timestamp_ntz")) & (
        F.col("payment_date") < F.lit(start + dt.timedelta(days=days)).cast("timestamp_ntz"))
    return pay.where(window).groupBy("user_id").agg(F.sum("gold_amount").cast("double").alias("label"))


def training_set(t: GameTables, cutoff: dt.datetime, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features at ``cutoff`` and the gold bought afterwards, of players registered by then."""
    registered = dim_user_current(t.player_changes).where(F.col("registration_date") <= F.lit(cutoff.date()))
    feats = player_features(t, cutoff).join(registered.select("user_id"), "user_id", "left_semi")
    labels = future_gold(t, cutoff, horizon_days)
    return feats.join(labels, "user_id", "left").fillna(0.0, ["label"])


def fit_ltv_model(train: DataFrame, reg_param: float = 0.1):
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=reg_param,
                             elasticNetParam=0.0, standardization=True)
    return model.fit(assembled)


def predict_ltv(model, features: DataFrame) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    scored = model.transform(assembled)
    return scored.select("user_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_gold"), *FEATURES)


def data_end(t: GameTables) -> dt.datetime | None:
    """The latest payment's time (a single aggregated value), None without payments."""
    row = fact_payment(t.payments).agg(F.max("payment_date")).first()[0]
    return row


def ltv_prediction(t: GameTables, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per current player: gold bought so far and predicted gold over the next ``horizon_days``.

    Without any payment there is nothing to learn from, and every player has 0.
    """
    end = data_end(t)
    if end is None:
        zero = F.lit(0.0)
        return dim_user_current(t.player_changes).select("user_id", F.lit(0).cast("bigint").alias("gold_bought"),
                                                         zero.alias("predicted_gold_next"), zero.alias("predicted_ltv"))
    cutoff = end - dt.timedelta(days=horizon_days)
    model = fit_ltv_model(training_set(t, cutoff, horizon_days))
    scored = predict_ltv(model, player_features(t, end + dt.timedelta(microseconds=1)))
    return scored.select(
        "user_id",
        F.col("gold_bought").cast("bigint").alias("gold_bought"),
        F.col("predicted_gold").alias("predicted_gold_next"),
        (F.col("gold_bought") + F.col("predicted_gold")).alias("predicted_ltv"),
    )


def ltv_prediction_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return ltv_prediction(GameTables(spark, folder))
