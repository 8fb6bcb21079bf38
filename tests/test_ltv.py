from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from martlet.plans import ltv
from martlet.plans.kimball import GameTables


def rmse(df, prediction: str) -> float:
    return math.sqrt(df.select(F.avg((F.col(prediction) - F.col("label")) ** 2)).first()[0])


def test_model_beats_the_mean_on_held_out_players(spark, sf001):
    t = GameTables(spark, sf001)
    end = ltv.data_end(t)
    cutoff = end - dt.timedelta(days=ltv.HORIZON_DAYS)
    data = ltv.training_set(t, cutoff).withColumn("held_out", F.xxhash64("user_id") % 4 == 0)
    train, test = data.where(~F.col("held_out")), data.where(F.col("held_out"))
    model = ltv.fit_ltv_model(train)
    mean = train.select(F.avg("label")).first()[0]
    scored = ltv.predict_ltv(model, test).join(test.select("user_id", "label"), "user_id")
    scored = scored.withColumn("baseline", F.lit(mean))
    assert scored.count() == test.count() > 0
    assert rmse(scored, "predicted_gold") < rmse(scored, "baseline")


def test_prediction_covers_every_player_and_is_non_negative(spark, sf001):
    out = ltv.ltv_prediction_from_folder(spark, sf001)
    players = spark.read.parquet(f"{sf001}/player_changes.parquet").select("user_id").distinct().count()
    assert out.count() == players
    assert out.where(F.col("predicted_gold_next") < 0).count() == 0
