"""Hand-computed values on a 12-race history."""

import datetime as dt

import pytest

from racelens.plans import charts as C
from racelens.plans import history as H
from racelens.plans import insights as I
from racelens.sources.history import clean_race_history
from tests.fixtures import golden_history


@pytest.fixture(scope="module")
def races(spark):
    return clean_race_history(golden_history(spark)).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def approx(x, y, tol=1e-4):
    return x is not None and abs(x - y) < tol


def test_career(races):
    r = one(C.career_stats(races))
    assert r.total_races == 12 and r.total_wins == 7 and r.best_wpm == 100
    assert approx(r.avg_wpm, 71.6667) and approx(r.avg_accuracy, 0.9492)


def test_percentiles_and_box(races):
    p = {r.q: r.wpm for r in H.speed_percentiles(races).collect()}
    assert p == {0.05: 50, 0.1: 50, 0.25: 60, 0.5: 72, 0.75: 85, 0.9: 95, 0.95: 95}
    import pyspark.sql.functions as F
    from racelens.operators.quantiles import box_stats
    b = one(box_stats(races.withColumn("all", F.lit(1)), ["player_id", "all"], "wpm"))
    assert (b.q1, b.q3, b.outlier_count) == (57.5, 87.5, 0)


def test_monthly(races):
    m = {r.year_month.month: r.avg_wpm for r in C.performance_over_time(races).collect()}
    assert approx(m[1], 65.4286) and approx(m[2], 80.4)
    w = {r.year_month.month: r.win_rate for r in C.win_rate_monthly(races).collect()}
    assert approx(w[1], 0.5714) and approx(w[2], 0.6)
    t = one(I.monthly_trend_insights(races))
    assert approx(t.change_pct, 22.8821) and t.direction == "improved"


def test_top_texts_on_both_sides(races):
    rows = C.top_texts(races).collect()
    assert {(r.side, r.text_id, r.race_count) for r in rows} == {("top", 101, 6), ("bottom", 101, 6)}
    assert approx(rows[0].avg_wpm, 61.3333)


def test_accuracy_by_rank(races):
    r = one(C.accuracy_by_rank(races))
    assert (r.rank, r.race_count, r.avg_accuracy) == (1, 7, 0.98)


def test_after_win(races):
    w = {r.prev_win: r.win_rate for r in C.win_rate_after_win(races).collect()}
    assert approx(w[1], 0.5) and approx(w[0], 4 / 6)


def test_fastest_slowest(races):
    rows = C.fastest_slowest_races(races).collect()
    fast = [r.race_num for r in sorted(rows, key=lambda r: r.position) if r.side == "fastest"]
    slow = [r.race_num for r in sorted(rows, key=lambda r: r.position) if r.side == "slowest"]
    assert fast == [8, 9, 7, 12, 5] and slow == [1, 11, 6, 2, 4]


def test_rest_bins(races):
    r = one(C.time_between_races(races))
    assert (r.time_bin, r.race_count, r.avg_wpm, r.std_wpm) == ("0-1h", 7, 73.57, 15.74)


def test_accuracy_bands(races):
    r = one(I.accuracy_distribution_insights(races))
    assert (r.perfect_races, r.races_under_90, r.races_90_to_95, r.races_95_to_100) == (2, 2, 3, 5)
    assert r.pct_above_95 == 50.0


def test_streaks(races):
    assert sorted(r.length for r in H.win_streaks(races).collect()) == [1, 1, 2, 3]
    assert one(I.win_insights(races)).longest_streak == 3
    m = one(I.momentum_insights(races))
    assert approx(m.wpm_after_win, 76.1667) and m.win_pct_after_loss == 80.0 and m.longest_streak == 3


def test_consistency_and_progress(races):
    assert approx(one(I.consistency_insights(races)).score, 64.5301)
    p = one(I.accuracy_progress_insights(races))
    assert p.m == 3 and approx(p.early_accuracy, 0.9333) and approx(p.recent_accuracy, 0.94)
    assert approx(p.best_jump_points, 1.1714) and p.best_jump_month == dt.date(2024, 2, 1)


def test_learning(races):
    r = one(I.learning_insights(races))
    assert approx(r.mean_gain_pct, 31.5789) and approx(r.first_attempt_wpm, 65.0)


def test_rest_and_sessions(races):
    r = one(I.rest_session_insights(races))
    assert approx(r.mean_gap_min, 1893.0909)
    assert (r.wpm_after_short, r.wpm_after_medium) == (86.25, 67.5) and approx(r.wpm_after_long, 70.6667)
    assert r.sessions == 3 and approx(r.mean_session_races, 2.6667) and r.mean_session_change == 15.0
    multi = [(s.first_race_num, s.last_race_num) for s in H.practice_sessions(races).collect() if s.races > 1]
    assert sorted(multi) == [(2, 4), (7, 9), (11, 12)]


def test_constant_accuracy_has_no_correlation(spark):
    """Invented races, each in a partition of its own."""
    rows = [(1, i, 40.0 + i, 0.97, 1, 2, 3) for i in range(40)]
    races = spark.createDataFrame(rows, "player_id long, race_num long, wpm double, accuracy double, rank long, num_racers long, text_id long")
    found = I.speed_accuracy_insights(races.repartition(8)).first()
    assert found.status == "ok" and found.wpm_accuracy_corr is None
