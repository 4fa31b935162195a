"""Comparisons of uploads with the history, and speed forecasts, on small and given tables."""

import datetime as dt

from pyspark.sql import functions as F

from racelens.plans import comparisons, tables
from racelens.sources.history import clean_race_history
from tests.fixtures import history

HEADER = "Race #,WPM,Accuracy,Rank,# Racers,Text ID,Date/Time (UTC)"


def test_forecast_beats_the_usual_speed(spark, tables_mid):
    forecast = tables.race_speed_forecast(spark, tables_mid).cache()
    races = tables.races(spark, tables_mid)
    n = races.groupBy("player_id").count().select(F.sum(F.floor(F.col("count") / 10))).first()[0]
    assert forecast.count() == n == forecast.where("predicted_wpm >= 0 and not isnan(predicted_wpm)").count()
    past = races.join(forecast.select("player_id", "race_num"), ["player_id", "race_num"], "left_anti")
    usual = past.groupBy("player_id").agg(F.avg("wpm").alias("usual")).where("usual is not null")
    error = lambda x: F.avg(F.abs(F.col("actual_wpm") - F.col(x)))
    own, plain = forecast.join(usual, "player_id").agg(error("predicted_wpm"), error("usual")).first()
    assert own <= 0.95 * plain


def test_forecast_without_known_speeds(spark):
    races = clean_race_history(history(spark, [(1, i, None, 0.9, 1, 2, None, f"2024-01-{i:02} 10:00:00") for i in range(1, 11)]))
    assert [tuple(x) for x in comparisons.race_speed_forecast(races).collect()] == [(1, 10, None, 0.0)]
