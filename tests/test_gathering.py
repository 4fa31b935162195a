"""Rows are shuffled once for many analyses, and only repeated races to find the current ones."""

import datetime as dt

from pyspark.sql import functions as F

from racelens.operators.joins import gathered
from tests.fixtures import GOLDEN_CSV, golden_history, history


def _rows(df):
    return sorted(map(str, df.collect()))


def test_gathered_rows_stay_where_they_are(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id") % 40 + 2).alias("key"), (F.col("id") % 7).alias("text"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with gathered(rows, ["key"], heavy_rows=500) as (light, heavy):
            assert _rows(light.unionByName(heavy)) == _rows(rows)
            assert [x.key for x in heavy.select("key").distinct().collect()] == [1]
            counts = light.groupBy("key", "text").count()
            placed = light.join(counts, ["key", "text"]).withColumn("task", F.spark_partition_id())
            assert placed.count() == 2100
            assert placed.groupBy("key").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_current_races_from_repeated_ones(spark):
    from racelens.sources.history import clean_race_history, clean_repeated, repeated_races
    late = dt.datetime(2025, 2, 1)
    rows = history(spark, [(1, 1, 50.0, 0.9, 1, 2, 5, "2024-01-01 10:00:00"), (1, 1, 40.0, 0.9, 2, 2, 5, "2024-01-01 10:00:00", late),
                           (1, 2, float("nan"), None, None, 1, None, "2024-01-01 10:05:00"), (1, None, 60.0, 0.9, 1, 2, 5, "2024-01-02 10:00:00"),
                           (1, None, 61.0, 0.9, 1, 2, 5, "2024-01-02 10:00:00"), (None, 1, 70.0, 1.0, 1, 2, 5, "2024-01-03 10:00:00")])
    repeated = repeated_races(rows)
    assert repeated.count() == 2
    for as_delivered in (False, True):
        assert _rows(clean_repeated(rows, repeated, as_delivered)) == _rows(clean_race_history(rows, as_delivered))


def test_uploads_read_the_race_log_once(spark, tmp_path):
    from racelens.plans.uploads import apply_exports
    from racelens.sources.history import clean_race_history
    from racelens.sources.stored import StoredTables
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda n: read.add(1) or n, "long")
    races = clean_race_history(golden_history(spark)).withColumn("num_racers", seen("num_racers"))
    # A made-up upload.
    exports = spark.createDataFrame([(1, 7, dt.datetime(2024, 4, 1), "races.csv", GOLDEN_CSV)],
                                    "export_id long, player_id long, uploaded_at timestamp, file_name string, csv_text string")
    tables = StoredTables(spark, str(tmp_path))
    apply_exports(tables, exports, races)
    assert tables.read("history").count() == 12
    assert read.value == 12
