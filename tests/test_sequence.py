"""The blocked sequence scan equals plain per-key windows, with blocks forced tiny."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from racelens.functions.exact import units
from racelens.operators.sequence import blocked_scan, frame_mean, over_trailing_rows, trailing_frame, trailing_frames


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for player in range(4):
        race = 0
        for _ in range(rnd.choice([1, 2, 5, 40, 130])):
            race += rnd.choice([1, 1, 1, 2, 9])
            wpm = None if rnd.random() < 0.08 else round(rnd.uniform(20, 150), 2)
            rows.append((player, race, wpm))
    return rows


def _df(spark):
    return spark.createDataFrame(_rows(), "player_id long, race_num long, wpm double")


def test_ordinal_totals_and_previous_match_windows(spark):
    df = _df(spark)
    scan = blocked_scan(df, ["player_id"], ["race_num"], F.floor(F.col("race_num") / 3),
                        sums={"u": units("wpm"), "c": F.col("wpm").isNotNull().cast("long")}, carry=["wpm"])
    w = Window.partitionBy("player_id").orderBy("race_num")
    ref = df.select("player_id", "race_num",
                    F.row_number().over(w).alias("ordinal"),
                    F.count("wpm").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
                    F.sum("wpm").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                    F.lag("wpm").over(w).alias("prev"),
                    F.count(F.lit(1)).over(Window.partitionBy("player_id")).alias("n"))
    got = {(r.player_id, r.race_num): r for r in scan.collect()}
    for r in ref.collect():
        g = got[(r.player_id, r.race_num)]
        assert g.ordinal == r.ordinal
        assert g.cum_c == r.c
        assert g.seq_len == r.n
        assert g.prev_wpm == r.prev
        if r.s is not None:
            assert abs(float(g.cum_u) / 1e6 - r.s) < 1e-6


def test_trailing_frames_match_row_frames(spark):
    df = _df(spark)
    scan = blocked_scan(df, ["player_id"], ["race_num"], F.floor(F.col("race_num") / 5),
                        sums={"u": units("wpm"), "c": F.col("wpm").isNotNull().cast("long")})
    framed = trailing_frame(scan, ["player_id"], 7, ["u", "c"], block_rows=8)
    framed = over_trailing_rows(framed, ["player_id"], 7, {"sd": F.stddev_samp("wpm")}, block_rows=8)
    got = framed.select("player_id", "race_num", "ordinal",
                        frame_mean(F.col("win_u"), F.col("win_c")).alias("mean"),
                        "sd",
                        F.col("win_c").alias("cnt"))
    w = Window.partitionBy("player_id").orderBy("race_num").rowsBetween(-6, 0)
    ref = df.select("player_id", "race_num", F.avg("wpm").over(w).alias("mean"),
                    F.stddev_samp("wpm").over(w).alias("sd"), F.count("wpm").over(w).alias("cnt"))
    g = {(r.player_id, r.race_num): r for r in got.collect()}
    assert len(g) == df.count()
    for r in ref.collect():
        x = g[(r.player_id, r.race_num)]
        assert x.cnt == r.cnt
        for a, b in [(x.mean, r.mean), (x.sd, r.sd)]:
            assert (a is None) == (b is None)
            if a is not None:
                assert abs(a - b) < 1e-9 * max(1.0, abs(b))


def test_several_widths_in_one_pass(spark):
    df = _df(spark)
    scan = blocked_scan(df, ["player_id"], ["race_num"], F.floor(F.col("race_num") / 4),
                        sums={"c": F.lit(1).cast("long")})
    framed = trailing_frames(scan, ["player_id"], {3: ["c"], 10: ["c"]}, block_rows=10)
    for r in framed.collect():
        assert r.win3_c == min(3, r.ordinal)
        assert r.win10_c == min(10, r.ordinal)


def test_no_single_partition_exchange(spark):
    from racelens.plans.charts import rolling_average
    df = spark.createDataFrame([(p, i, 50.0 + i % 7, 0.9, 1, 2, 3) for p in range(3) for i in range(1, 300)],
                               "player_id long, race_num long, wpm double, accuracy double, rank long, "
                               "num_racers long, text_id long")
    plan = rolling_average(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
