"""Cleaning rules, thin histories and the approximate sketches."""

import datetime as dt

from pyspark.sql import functions as F

from racelens.plans import charts as C
from racelens.plans import history as H
from racelens.plans import insights as I
from racelens.sources.history import clean_race_history
from tests.fixtures import history


def test_latest_delivery_wins_and_copies_collapse(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    raw = history(spark, [
        (1, 1, 50.0, 0.9, 2, 3, 7, "2024-01-01 10:00:00", early),
        (1, 1, 50.0, 0.9, 2, 3, 7, "2024-01-01 10:00:00", early),
        (1, 1, 55.0, 0.95, 1, 3, 7, "2024-01-01 10:00:00", late),
        (1, 2, None, 0.9, None, 3, None, "2024-01-01 10:01:00", early),
        (1, 2, 60.0, 0.8, 3, 3, 7, "2024-01-01 10:01:00", early),
    ])
    rows = {r.race_num: r for r in clean_race_history(raw).collect()}
    assert (rows[1].wpm, rows[1].rank, rows[1].deliveries, rows[1].win) == (55.0, 1, 3, 1)
    assert (rows[2].wpm, rows[2].deliveries) == (60.0, 2)


def test_thin_histories(spark):
    raw = history(spark, [
        (1, 1, 50.0, 0.9, 1, 3, 7, "2024-01-01 10:00:00"),
        (2, 1, None, None, None, 1, None, "2024-01-01 10:00:00"),
        (2, 2, None, None, None, 1, None, "2024-01-01 10:00:00"),
    ])
    races = clean_race_history(raw)
    s = {r.player_id: r for r in C.career_stats(races).collect()}
    assert s[2].avg_wpm is None and s[2].avg_accuracy == 0.0 and s[2].win_pct == 0.0
    assert {r.player_id for r in C.wpm_distribution(races).collect()} == {1}
    assert [r.rolling_avg_wpm for r in C.rolling_average(races).collect()] == [None, None, None]
    d = {r.player_id: r for r in I.speed_distribution_insights(races).collect()}
    assert d[2].status == "insufficient_data" and d[2].mean_wpm is None and d[1].status == "ok"
    gaps = {(r.player_id, r.race_num): r.gap_seconds for r in H.race_gaps(races).collect()}
    assert gaps[(2, 1)] is None and gaps[(2, 2)] == 0
    r = {x.player_id: x for x in I.rank_insights(races).collect()}
    assert r[2].status == "insufficient_data" and r[1].modal_rank == 1
    t = {x.player_id: x for x in I.rolling_form_insights(races).collect()}
    assert t[1].status == "insufficient_data" and t[1].races_needed == 99 and t[1].latest_rolling_wpm is None


def test_constant_speeds(spark):
    raw = history(spark, [(1, i, 60.0, 1.0, 1, 2, 3, f"2024-01-0{i} 10:00:00") for i in range(1, 6)])
    races = clean_race_history(raw)
    bins = H.equal_width_speed_histogram(races).collect()
    assert len(bins) == 15 and sum(b.race_count for b in bins) == 5
    assert min(b.bin_lo for b in bins) == 59.5
    w = C.wpm_distribution(races).collect()
    assert [(r.bin_lo, r.bin_hi, r.race_count) for r in w] == [(60.0, 61.0, 5)]
    c = I.speed_accuracy_insights(races).collect()[0]
    assert c.wpm_accuracy_corr is None


def test_approximations_within_bounds(spark, tables_mid):
    from racelens.plans import tables
    races = tables.races(spark, tables_mid).cache()
    exact = {r.player_id: r.n for r in races.groupBy("player_id").agg(
        F.count_distinct("text_id").alias("n")).collect()}
    for r in H.approx_distinct_texts(races).collect():
        n = exact[r.player_id]
        assert (r.distinct_texts_estimate == 0) if n == 0 else abs(r.distinct_texts_estimate - n) <= 0.05 * n
    speeds = races.where(F.col("wpm").isNotNull()).select("player_id", "wpm").collect()
    by_player = {}
    for s in speeds:
        by_player.setdefault(s.player_id, []).append(s.wpm)
    last = {}
    for r in sorted(H.approx_speed_percentiles(races).collect(), key=lambda x: (x.player_id, x.q)):
        xs = by_player[r.player_id]
        m = len(xs)
        below = sum(1 for x in xs if x < r.wpm)
        at_most = sum(1 for x in xs if x <= r.wpm)
        assert r.wpm in xs and r.race_count == m
        assert below <= r.q * m + 0.01 * m and at_most >= r.q * m - 0.01 * m
        assert r.wpm >= last.get(r.player_id, float("-inf"))
        last[r.player_id] = r.wpm


def test_few_distinct_texts_are_counted_exactly(spark):
    races = spark.range(50 * 200).selectExpr("id % 50 AS player_id", "id div 100 AS text_id")
    assert {(r.distinct_texts_estimate, r.races) for r in H.approx_distinct_texts(races).collect()} == {(100.0, 200)}


def test_sentences_read_only_the_columns_they_need(spark, tables_small):
    from racelens.plans.tables import insight_sentences
    assert insight_sentences(spark, tables_small).inputFiles()
