"""A key with most of the rows is spread over tasks, and every chosen row comes back once."""

from pyspark.sql import functions as F

from racelens.operators.joins import rows_of
from racelens.plans.charts import text_learning_curves_with_time


def test_heavy_keys_spread(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(4000).select(F.when(F.col("id") % 10 < 8, 1).when(F.col("id") % 10 == 8, F.col("id") % 50).alias("key"), F.col("id").alias("race_num"))
        chosen = spark.createDataFrame([(1,), (8,), (77,), (None,)], "key long")
        found = rows_of(rows, chosen, ["key"], "race_num", heavy_rows=300)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.where("key in (1, 8, 77)").collect()))
        assert found.where("key = 1").select(F.spark_partition_id()).distinct().count() >= 4
        # What follows is dealt out anew by blocks of time, not by the key alone.
        races = found.select(F.lit(5).alias("player_id"), F.col("key").alias("text_id"), "race_num", F.lit(60.0).alias("wpm"),
                             F.timestamp_seconds(F.col("race_num") * 3600).cast("timestamp_ntz").alias("datetime_utc"))
        curves = text_learning_curves_with_time(races)
        assert curves.where("text_id = 1").count() == rows.where("key = 1").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
