from pyspark.sql import functions as F

from helpers import data_root
from pagepulse.plans import activity as P


def test_bot_classifier_beats_chance_on_held_out_accounts(spark):
    scored = P.run_bot_account_classifier(spark, data_root()).where(F.col("split") == "test")
    rates = scored.agg(
        F.avg(F.when(F.col("is_bot"), F.col("predicted_bot").cast("double"))).alias("tpr"),
        F.avg(F.when(~F.col("is_bot"), (~F.col("predicted_bot")).cast("double"))).alias("tnr"),
    ).first()
    assert (rates.tpr + rates.tnr) / 2 > 0.7


def test_every_named_account_is_scored_once(spark):
    scored = P.run_bot_account_classifier(spark, data_root())
    assert scored.count() == scored.select("user_id").distinct().count()
    assert scored.where(F.col("bot_probability").isNull()).count() == 0


def test_forecast_no_worse_than_daily_mean_on_held_out_hours(spark):
    fc = P.run_hourly_volume_forecast(spark, data_root()).where(F.col("split") == "test")
    err = fc.agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.col("baseline"))).alias("baseline"),
    ).first()
    assert err.model <= err.baseline * 1.02


def test_clusters_cover_accounts_and_separate_bots(spark):
    clusters = P.run_user_activity_clusters(spark, data_root(), k=4).cache()
    assert clusters.select("user_id").distinct().count() == clusters.count()
    stats = clusters.groupBy("cluster").agg(F.avg("bot_share").alias("bots")).collect()
    assert len(stats) == 4
    assert max(r.bots for r in stats) > 0.5 > min(r.bots for r in stats)
