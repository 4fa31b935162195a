"""The twenty insight bundles: one row of typed metrics per player.

Each bundle reads the whole cleaned race table (a chart's minimum-count filter
does not apply) and returns ``status`` (``ok`` or ``insufficient_data``) plus its
metrics. Where a bundle has too little data, the metrics the definition leaves
unset are null. :mod:`racelens.plans.sentences` turns a row into text.

Arg-extremes ("best month", "busiest hour") are ``min_by`` over a sort key that
is null for null values, so nulls never win, and the lower label wins ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelens.functions.calendar import week_start
from racelens.functions.exact import exact_mean, measured, pct, units
from racelens.operators.histograms import equal_width_counts
from racelens.operators.quantiles import counted_mean, counted_stddev, nearest_rank_columns, value_counts
from racelens.operators.ranking import top_k
from racelens.operators.sequence import (
    exact_stddev, frame_mean, race_order_scan, running_sums, trailing_frames,
)
from racelens.plans.charts import text_means
from racelens.plans.history import session_rows, win_streaks

KEYS = ("player_id",)
OK_STATUS = "ok"
THIN_STATUS = "insufficient_data"


def _k(keys):
    return list(keys)


def arg_best(label: str | Column, value: str | Column, largest: bool = True,
             tie: Column | None = None) -> Column:
    """Aggregate: the label of the largest (or smallest) non-null value; ties go to
    the lowest ``tie`` (default: the label itself)."""
    lab = F.col(label) if isinstance(label, str) else label
    v = F.col(value) if isinstance(value, str) else value
    key = F.struct((-v if largest else v).alias("v"), (tie if tie is not None else lab).alias("t"))
    return F.min_by(lab, F.when(v.isNotNull(), key))


def text_tie() -> Column:
    """Tie-break on text: the lower text id first, a null text last."""
    return F.struct(F.col("text_id").isNull().alias("n"), F.col("text_id").alias("t"))


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit(OK_STATUS)).otherwise(F.lit(THIN_STATUS))


def _ok() -> Column:
    return F.lit(OK_STATUS)


def _only(ok: Column, c: Column, name: str) -> Column:
    return F.when(ok, c).alias(name)


# 1. Speed distribution ------------------------------------------------------
def speed_distribution_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean, deviation and nearest-rank deciles of speed, the fullest of 15 equal
    bins, and counts of races at 100 wpm or more and under 40.

    Everything is read from one table of speed counts per player."""
    k = _k(keys)
    vc = value_counts(races, k, "wpm")
    w, c = F.col("wpm"), F.col("cnt")
    stats = vc.groupBy(*k).agg(
        F.first("m").alias("m"), counted_mean("wpm").alias("mean_wpm"), counted_stddev("wpm").alias("std_wpm"),
        *nearest_rank_columns("wpm", {"p10_wpm": 0.1, "p90_wpm": 0.9}),
        F.sum(F.when(w >= 100, c).otherwise(0)).cast("long").alias("races_100_plus"),
        F.sum(F.when(w < 40, c).otherwise(0)).cast("long").alias("races_under_40"))
    bins = equal_width_counts(vc, k, "wpm", 15)
    modal = top_k(bins, k, [F.col("race_count").desc(), F.col("bin").asc()], 1).select(
        *k, (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("modal_bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_width")).alias("modal_bin_hi"))
    players = races.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"))
    t = players.join(stats, k, "left").join(modal, k, "left")
    ok = F.coalesce(F.col("m"), F.lit(0)) > 0
    return t.select(*k, _status(ok).alias("status"),
                    *[_only(ok, F.col(c), c) for c in ["mean_wpm", "std_wpm", "p10_wpm", "p90_wpm",
                                                        "modal_bin_lo", "modal_bin_hi", "races_100_plus",
                                                        "races_under_40"]])


# 2. Accuracy distribution ---------------------------------------------------
def accuracy_distribution_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean, deviation and minimum accuracy, share above 0.95 of all races, and
    counts in accuracy bands."""
    k = _k(keys)
    a = F.col("accuracy")
    t = races.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"), F.count("accuracy").alias("m"),
        exact_mean("accuracy").alias("mean_accuracy"), exact_stddev("accuracy").alias("std_accuracy"),
        F.min("accuracy").alias("min_accuracy"), F.count_if(a > 0.95).alias("_above"),
        F.count_if(a == 1).alias("perfect_races"), F.count_if(a < 0.90).alias("races_under_90"),
        F.count_if((a >= 0.90) & (a < 0.95)).alias("races_90_to_95"),
        F.count_if((a >= 0.95) & (a < 1)).alias("races_95_to_100"))
    ok = F.col("m") > 0
    return t.select(*k, _status(ok).alias("status"),
                    _only(ok, F.col("mean_accuracy"), "mean_accuracy"),
                    _only(ok, F.col("std_accuracy"), "std_accuracy"),
                    _only(ok, F.col("min_accuracy"), "min_accuracy"),
                    _only(ok, pct(F.col("_above"), F.col("n")), "pct_above_95"),
                    *[_only(ok, F.col(c), c) for c in ["perfect_races", "races_under_90", "races_90_to_95",
                                                        "races_95_to_100"]])


# 3. Monthly trend -----------------------------------------------------------
def monthly_trend_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """First against last month's mean speed, percent change and its direction,
    and the best, worst, steadiest and busiest months."""
    k = _k(keys)
    months = races.groupBy(*k, "year_month").agg(
        exact_mean("wpm").alias("avg"), exact_stddev("wpm").alias("sd"), F.count(F.lit(1)).alias("cnt"))
    t = months.groupBy(*k).agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by("avg", "year_month").alias("first_month_wpm"),
        F.max_by("avg", "year_month").alias("last_month_wpm"),
        arg_best("year_month", "avg", True).alias("best_month"), F.max("avg").alias("best_month_wpm"),
        arg_best("year_month", "avg", False).alias("worst_month"), F.min("avg").alias("worst_month_wpm"),
        arg_best("year_month", "sd", False).alias("steadiest_month"), F.min("sd").alias("steadiest_std"),
        arg_best("year_month", "cnt", True).alias("busiest_month"), F.max("cnt").alias("busiest_races"))
    change = F.try_divide((F.col("last_month_wpm") - F.col("first_month_wpm")) * F.lit(100.0), F.col("first_month_wpm"))
    direction = F.when(F.col("change_pct") > 0, F.lit("improved")).when(F.col("change_pct") < 0, F.lit("declined"))\
        .when(F.col("change_pct") == 0, F.lit("stable"))
    t = t.withColumn("change_pct", F.when(F.col("first_month_wpm") != 0, change)).withColumn("direction", direction)
    ok = F.col("months") >= 2
    cols = ["first_month_wpm", "last_month_wpm", "change_pct", "direction", "best_month", "best_month_wpm",
            "worst_month", "worst_month_wpm", "steadiest_month", "steadiest_std", "busiest_month", "busiest_races"]
    return t.select(*k, _status(ok).alias("status"), "months", *[_only(ok, F.col(c), c) for c in cols])


# 4. Daily -------------------------------------------------------------------
def daily_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Busiest, fastest, slowest and most accurate day, the spread of daily mean
    speed, and races per active day."""
    k = _k(keys)
    days = races.groupBy(*k, "date").agg(
        F.count(F.lit(1)).alias("cnt"), exact_mean("wpm").alias("avg"), exact_mean("accuracy").alias("acc"))
    t = days.groupBy(*k).agg(
        arg_best("date", "cnt", True).alias("busiest_day"), F.max("cnt").alias("busiest_races"),
        arg_best("date", "avg", True).alias("fastest_day"), F.max("avg").alias("fastest_wpm"),
        arg_best("date", "avg", False).alias("slowest_day"), F.min("avg").alias("slowest_wpm"),
        arg_best("date", "acc", True).alias("most_accurate_day"), F.max("acc").alias("best_accuracy"),
        F.stddev_samp("avg").alias("daily_wpm_std"), F.avg("cnt").alias("races_per_day"))
    return t.select(*k, _ok().alias("status"), "busiest_day", "busiest_races", "fastest_day", "fastest_wpm",
                    "slowest_day", "slowest_wpm", "most_accurate_day", "best_accuracy", "daily_wpm_std",
                    "races_per_day")


# 5. Rolling form ------------------------------------------------------------
def rolling_form_insights(races: DataFrame, keys: Sequence[str] = KEYS, window: int = 100,
                          recent: int = 50) -> DataFrame:
    """Latest ``window``-race mean and deviation of speed against the career mean,
    the highest and lowest rolling mean, and where the peak first occurs."""
    k = _k(keys)
    scan = race_order_scan(races.select(*k, "race_num", "wpm"), k, sums=running_sums("wpm"))
    framed = trailing_frames(scan, k, {window: ["u", "l", "c"]})
    full = (F.col("ordinal") >= window) & (F.col(f"win{window}_c") == window)
    roll = F.when(full, frame_mean(F.col(f"win{window}_u"), F.lit(window), F.col(f"win{window}_l")))
    rows = framed.withColumns({"_roll": roll, "_last": F.col("ordinal") > F.col("seq_len") - window,
                               "_recent": F.col("ordinal") > F.col("seq_len") - recent})
    t = rows.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean("wpm").alias("career_wpm"),
        exact_mean(F.when(F.col("_recent"), F.col("wpm"))).alias("recent_wpm"),
        F.max_by("_roll", "ordinal").alias("latest_rolling_wpm"),
        F.when(F.count(F.when(F.col("_last"), measured("wpm"))) == window, exact_stddev(F.when(F.col("_last"), F.col("wpm"))))
        .alias("latest_rolling_std"),
        F.max("_roll").alias("max_rolling_wpm"), F.min("_roll").alias("min_rolling_wpm"),
        arg_best("race_num", "_roll", True).alias("peak_race_num"))
    ok = F.col("n") >= window
    return t.select(*k, _status(ok).alias("status"), "career_wpm", "recent_wpm",
                    F.greatest(F.lit(window) - F.col("n"), F.lit(0)).cast("long").alias("races_needed"),
                    _only(ok, F.col("latest_rolling_wpm"), "latest_rolling_wpm"),
                    _only(ok, F.col("latest_rolling_std"), "latest_rolling_std"),
                    _only(ok, F.col("latest_rolling_wpm") - F.col("career_wpm"), "latest_minus_career"),
                    _only(ok, F.col("max_rolling_wpm"), "max_rolling_wpm"),
                    _only(ok, F.col("min_rolling_wpm"), "min_rolling_wpm"),
                    _only(ok, F.col("peak_race_num"), "peak_race_num"))


# 6. Ranks -------------------------------------------------------------------
def rank_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Shares of wins, podiums and places beyond fifth, mean, best and worst rank,
    the modal rank, and races at rank four or worse."""
    k = _k(keys)
    r = F.col("rank")
    t = races.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"), F.count("rank").alias("ranked"),
        F.count_if(r == 1).alias("_w"), F.count_if(r <= 3).alias("_t3"), F.count_if(r <= 5).alias("_t5"),
        F.avg("rank").alias("mean_rank"), F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"),
        F.count_if(r >= 4).alias("races_rank_4_plus"))
    modes = races.where(r.isNotNull()).groupBy(*k, "rank").agg(F.count(F.lit(1)).alias("cnt"))\
        .groupBy(*k).agg(arg_best("rank", "cnt", True).alias("modal_rank"), F.max("cnt").alias("modal_races"))
    t = t.join(modes, k, "left")
    return t.select(*k, _status(F.col("ranked") > 0).alias("status"),
                    pct(F.col("_w"), F.col("n")).alias("win_pct"), pct(F.col("_t3"), F.col("n")).alias("top3_pct"),
                    (F.lit(100.0) - pct(F.col("_t5"), F.col("n"))).alias("beyond5_pct"),
                    "mean_rank", "best_rank", "worst_rank", "modal_rank", "modal_races", "races_rank_4_plus")


# 7. Hours -------------------------------------------------------------------
def hourly_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fastest, slowest, most accurate and busiest UTC hour, the speed spread
    between hours, and the morning (6-11) against evening (18-23) speed gain."""
    k = _k(keys)
    hours = races.groupBy(*k, "hour").agg(
        exact_mean("wpm").alias("avg"), exact_mean("accuracy").alias("acc"), F.count(F.lit(1)).alias("cnt"))
    h = F.col("hour")
    t = hours.groupBy(*k).agg(
        arg_best("hour", "avg", True).alias("fastest_hour"), F.max("avg").alias("fastest_wpm"),
        arg_best("hour", "avg", False).alias("slowest_hour"), F.min("avg").alias("slowest_wpm"),
        arg_best("hour", "acc", True).alias("most_accurate_hour"), F.max("acc").alias("best_accuracy"),
        arg_best("hour", "cnt", True).alias("busiest_hour"), F.max("cnt").alias("busiest_races"),
        F.avg(F.when(h.between(6, 11), F.col("avg"))).alias("_am"),
        F.avg(F.when(h.between(18, 23), F.col("avg"))).alias("_pm"))
    boost = F.try_divide((F.col("_am") - F.col("_pm")) * F.lit(100.0), F.col("_pm"))
    return t.select(*k, _ok().alias("status"), "fastest_hour", "fastest_wpm", "slowest_hour", "slowest_wpm",
                    (F.col("fastest_wpm") - F.col("slowest_wpm")).alias("hour_spread_wpm"),
                    "most_accurate_hour", "best_accuracy", "busiest_hour", "busiest_races",
                    F.when(F.col("_pm") != 0, boost).alias("morning_boost_pct"))


# 8. Speed and accuracy ------------------------------------------------------
def speed_accuracy_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Speed at high (> 0.95), low (< 0.90) and perfect accuracy, the upper-quartile
    speed and the worst accuracy at or above it, and the Pearson correlation."""
    k = _k(keys)
    a, w = F.col("accuracy"), F.col("wpm")
    p75 = value_counts(races, k, "wpm").groupBy(*k).agg(*nearest_rank_columns("wpm", {"p75_wpm": 0.75}))
    # Reduced to one row for each speed first, so a long history is never joined race by race.
    fast = races.where(w.isNotNull()).groupBy(*k, "wpm").agg(F.min("accuracy").alias("_least")).join(p75, k).groupBy(*k).agg(
        F.first("p75_wpm").alias("p75_wpm"), F.min(F.when(w >= F.col("p75_wpm"), F.col("_least"))).alias("min_accuracy_fast"))
    both = a.isNotNull() & w.isNotNull()
    t = races.groupBy(*k).agg(
        F.count("wpm").alias("m"),
        exact_mean(F.when(a > 0.95, w)).alias("wpm_high_accuracy"),
        exact_mean(F.when(a < 0.90, w)).alias("wpm_low_accuracy"),
        F.count_if(a == 1).alias("perfect_races"),
        exact_mean(F.when(a == 1, w)).alias("wpm_perfect"),
        F.covar_samp(F.when(both, w), F.when(both, a)).alias("_cov"),
        F.stddev_samp(F.when(both, w)).alias("_sw"), F.stddev_samp(F.when(both, a)).alias("_sa"),
        # A deviation merged from several partitions can be slightly above 0 for equal values.
        ((F.min(F.when(both, w)) < F.max(F.when(both, w))) & (F.min(F.when(both, a)) < F.max(F.when(both, a)))).alias("_vary")
    ).join(fast, k, "left")
    corr = F.when(F.col("_vary"),
                  F.col("_cov") / (F.col("_sw") * F.col("_sa")))
    return t.select(*k, _status(F.col("m") > 0).alias("status"), "wpm_high_accuracy", "wpm_low_accuracy",
                    "perfect_races", "wpm_perfect", "p75_wpm", "min_accuracy_fast",
                    corr.alias("wpm_accuracy_corr"))


# 9. Wins --------------------------------------------------------------------
def longest_streaks(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """(keys, _longest): the longest run of consecutive wins of players with a win.

    Join it to a per-player table with ``left`` and read :func:`longest_streak`."""
    k = _k(keys)
    return win_streaks(races, k).groupBy(*k).agg(F.max("length").alias("_longest"))


def longest_streak() -> Column:
    """The longest winning streak after a left join with :func:`longest_streaks`, 0 without wins."""
    return F.coalesce(F.col("_longest"), F.lit(0)).cast("long")


def win_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Career win percentage, best and worst month by win rate, longest winning
    streak, and the share of wins at 90 wpm or more."""
    k = _k(keys)
    r = F.col("rank")
    months = races.groupBy(*k, "year_month").agg(
        F.try_divide(F.count_if(r == 1).cast("double"), F.count("rank")).alias("rate"))
    mt = months.groupBy(*k).agg(
        F.count(F.lit(1)).alias("months"),
        arg_best("year_month", "rate", True).alias("best_month"), F.max("rate").alias("best_month_rate"),
        arg_best("year_month", "rate", False).alias("worst_month"), F.min("rate").alias("worst_month_rate"))
    base = races.groupBy(*k).agg(F.count(F.lit(1)).alias("n"), F.count_if(r == 1).alias("_w"),
                                 F.count_if((r == 1) & (F.col("wpm") >= 90)).alias("_fw"))
    t = base.join(mt, k).join(longest_streaks(races, k), k, "left").withColumn("longest_streak", longest_streak())
    ok = F.col("months") >= 2
    return t.select(*k, _status(ok).alias("status"),
                    _only(ok, pct(F.col("_w"), F.col("n")), "win_pct"),
                    *[_only(ok, F.col(c), c) for c in ["best_month", "best_month_rate", "worst_month",
                                                        "worst_month_rate", "longest_streak"]],
                    _only(ok, pct(F.col("_fw"), F.col("_w")), "fast_win_pct"))


# 10. Texts ------------------------------------------------------------------
def text_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Most practised, fastest and slowest text, distinct texts, attempts per text,
    and the speed lift of repeated texts over all texts."""
    k = _k(keys)
    texts = text_means(races, k)
    tie = text_tie()
    t = texts.groupBy(*k).agg(
        arg_best("text_id", "race_count", True, tie).alias("most_tried_text"),
        F.max("race_count").alias("most_tried_attempts"),
        arg_best("text_id", "avg_wpm", True, tie).alias("fastest_text"), F.max("avg_wpm").alias("fastest_text_wpm"),
        arg_best("text_id", "avg_wpm", False, tie).alias("slowest_text"), F.min("avg_wpm").alias("slowest_text_wpm"),
        F.count(F.lit(1)).alias("distinct_texts"), F.sum("race_count").alias("n"),
        F.avg(F.when(F.col("race_count") >= 2, F.col("avg_wpm"))).alias("_a"),
        F.count_if(F.col("race_count") >= 2).alias("_rep"),
        F.avg("avg_wpm").alias("_b"))
    lift = F.try_divide((F.col("_a") - F.col("_b")) * F.lit(100.0), F.col("_b"))
    return t.select(*k, _ok().alias("status"), "most_tried_text", "most_tried_attempts", "fastest_text",
                    "fastest_text_wpm", "slowest_text", "slowest_text_wpm", "distinct_texts",
                    (F.col("n") / F.col("distinct_texts")).alias("attempts_per_text"),
                    F.when(F.col("_rep") > 0, lift).alias("repeat_lift_pct"))


# 11. Consistency ------------------------------------------------------------
def consistency_insights(races: DataFrame, keys: Sequence[str] = KEYS, morning_min: int = 10) -> DataFrame:
    """A 0 to 100 consistency score from the variation of speed and accuracy, the
    steadiest week (2 or more races), and how much steadier morning races are."""
    k = _k(keys)
    morning = F.col("hour") < 12
    t = races.groupBy(*k).agg(
        F.count("wpm").alias("m"),
        exact_mean("wpm").alias("_mw"), exact_stddev("wpm").alias("_sw"),
        exact_mean("accuracy").alias("_ma"), exact_stddev("accuracy").alias("std_accuracy"),
        F.count_if(morning).alias("_morning"), exact_stddev(F.when(morning, F.col("wpm"))).alias("_swm"))
    weeks = races.groupBy(*k, week_start(F.col("datetime_utc")).alias("wk")).agg(
        F.count(F.lit(1)).alias("cnt"), exact_stddev("wpm").alias("sd"),
        F.to_date(F.min("datetime_utc")).alias("first_day")).where(F.col("cnt") >= 2)
    wt = weeks.groupBy(*k).agg(
        arg_best("wk", "sd", False).alias("steadiest_week"), F.min("sd").alias("steadiest_week_std"),
        arg_best("first_day", "sd", False, F.col("wk")).alias("steadiest_week_first_race"))
    t = t.join(wt, k, "left")
    cv_w = F.try_divide(F.col("_sw"), F.col("_mw"))
    cv_a = F.try_divide(F.col("std_accuracy"), F.col("_ma"))
    score = (F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(100.0) * cv_w)
             + F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(1000.0) * cv_a)) / F.lit(2.0)
    gain = F.try_divide((F.col("_sw") - F.col("_swm")) * F.lit(100.0), F.col("_sw"))
    return t.select(*k, _status(F.col("m") >= 2).alias("status"),
                    F.when(cv_w.isNotNull() & cv_a.isNotNull(), score).alias("score"),
                    "std_accuracy", "steadiest_week", "steadiest_week_std", "steadiest_week_first_race",
                    F.when(F.col("_morning") > morning_min, gain).alias("morning_gain_pct"))


# 12. Accuracy by rank -------------------------------------------------------
def accuracy_by_rank_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean accuracy when winning, when second and at the worst rank seen, their
    gap in points, and win counts by accuracy."""
    k = _k(keys)
    by_rank = races.where(F.col("rank").isNotNull()).groupBy(*k, "rank").agg(exact_mean("accuracy").alias("acc"))
    rt = by_rank.groupBy(*k).agg(
        F.max("rank").alias("worst_rank"),
        F.max(F.when(F.col("rank") == 1, F.col("acc"))).alias("acc_rank1"),
        F.max(F.when(F.col("rank") == 2, F.col("acc"))).alias("acc_rank2"),
        F.max_by("acc", "rank").alias("acc_worst_rank"))
    r, a = F.col("rank"), F.col("accuracy")
    base = races.groupBy(*k).agg(
        F.count("rank").alias("ranked"), F.count_if(r == 1).alias("wins"),
        F.count_if((r == 1) & (a >= 0.93)).alias("wins_acc_93_plus"),
        F.count_if((r == 1) & (a < 0.90)).alias("wins_acc_under_90"))
    t = base.join(rt, k, "left")
    return t.select(*k, _status(F.col("ranked") > 0).alias("status"), "worst_rank", "acc_rank1", "acc_rank2",
                    "acc_worst_rank",
                    ((F.col("acc_rank1") - F.col("acc_worst_rank")) * F.lit(100.0)).alias("first_minus_worst_points"),
                    "wins", "wins_acc_93_plus", "wins_acc_under_90")


# 13. Accuracy progress ------------------------------------------------------
def accuracy_progress_insights(races: DataFrame, keys: Sequence[str] = KEYS, span: int = 50,
                               plateau_races: int = 100, plateau_std: float = 0.02) -> DataFrame:
    """Early against recent accuracy (first and last ``m = min(50, n // 4)`` races),
    the biggest month-to-month gain, the recent 10th percentile, and a plateau flag."""
    k = _k(keys)
    scan = race_order_scan(races.select(*k, "race_num", "accuracy", "year_month"), k)
    n = F.col("seq_len")
    m = F.least(F.lit(span), F.floor(n / 4)).cast("long")
    rows = scan.withColumns({"_m": m, "_early": F.col("ordinal") <= m,
                             "_late": F.col("ordinal") > n - m,
                             "_tail": F.col("ordinal") > n - F.least(n, F.lit(plateau_races))})
    t = rows.groupBy(*k).agg(
        F.first("seq_len").alias("n"), F.first("_m").alias("m"),
        exact_mean(F.when(F.col("_early"), F.col("accuracy"))).alias("early_accuracy"),
        exact_mean(F.when(F.col("_late"), F.col("accuracy"))).alias("recent_accuracy"),
        exact_stddev(F.when(F.col("_tail"), F.col("accuracy"))).alias("_tail_sd"))
    late = rows.where(F.col("_late")).select(*k, "accuracy")
    p10 = value_counts(late, k, "accuracy").groupBy(*k).agg(*nearest_rank_columns("accuracy", {"recent_p10": 0.1}))
    months = races.groupBy(*k, "year_month").agg(exact_mean("accuracy").alias("acc"))
    wm = Window.partitionBy(*k).orderBy("year_month")
    jumps = months.withColumn("jump", (F.col("acc") - F.lag("acc").over(wm)) * F.lit(100.0))
    jt = jumps.groupBy(*k).agg(
        F.count(F.lit(1)).alias("months"),
        F.max(F.when(F.col("jump") > 0, F.col("jump"))).alias("_bj"),
        arg_best("year_month", F.when(F.col("jump") > 0, F.col("jump")), True).alias("_bjm"))
    t = t.join(p10, k, "left").join(jt, k)
    change = (F.col("recent_accuracy") - F.col("early_accuracy")) * F.lit(100.0)
    best = F.when(F.col("months") < 2, change).otherwise(F.coalesce(F.col("_bj"), F.lit(0.0)))
    best_month = F.when(F.col("months") >= 2, F.col("_bjm"))
    plateau = F.coalesce(F.col("_tail_sd") < plateau_std, F.lit(False))
    position = F.when(plateau & (F.col("n") >= plateau_races), F.col("n") - plateau_races).cast("long")
    return t.select(*k, _status(F.col("m") > 0).alias("status"), "m", "early_accuracy", "recent_accuracy",
                    change.alias("change_points"), "recent_p10", best.alias("best_jump_points"),
                    best_month.alias("best_jump_month"), plateau.alias("plateau"), position.alias("plateau_position"))


# 14. Speed by rank ----------------------------------------------------------
def speed_by_rank_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Speed of wins (mean, minimum, nearest-rank 90th percentile) and of second
    places (mean, minimum, maximum), their gap, and speed at the worst rank seen."""
    k = _k(keys)
    r, w = F.col("rank"), F.col("wpm")
    wins = races.where(r == 1)
    p90 = value_counts(wins, k, "wpm").groupBy(*k).agg(*nearest_rank_columns("wpm", {"win_p90_wpm": 0.9}))
    by_rank = races.where(r.isNotNull()).groupBy(*k, "rank").agg(exact_mean("wpm").alias("avg"))
    worst = by_rank.groupBy(*k).agg(F.max_by("avg", "rank").alias("worst_rank_wpm"))
    t = races.groupBy(*k).agg(
        F.count(F.when(r == 1, w)).alias("_ws"),
        exact_mean(F.when(r == 1, w)).alias("win_mean_wpm"), F.min(F.when(r == 1, w)).alias("win_min_wpm"),
        exact_mean(F.when(r == 2, w)).alias("second_mean_wpm"), F.min(F.when(r == 2, w)).alias("second_min_wpm"),
        F.max(F.when(r == 2, w)).alias("second_max_wpm")).join(p90, k, "left").join(worst, k, "left")
    ok = F.col("_ws") > 0
    cols = ["win_mean_wpm", "win_min_wpm", "win_p90_wpm", "second_mean_wpm", "second_min_wpm", "second_max_wpm"]
    return t.select(*k, _status(ok).alias("status"), *[_only(ok, F.col(c), c) for c in cols],
                    _only(ok, F.col("win_mean_wpm") - F.col("second_mean_wpm"), "win_minus_second"),
                    _only(ok, F.col("worst_rank_wpm"), "worst_rank_wpm"))


# 15. Field size -------------------------------------------------------------
def field_size_insights(races: DataFrame, keys: Sequence[str] = KEYS, large_field: int = 5) -> DataFrame:
    """The field size with the best speed (as opponents), solo speed and its gap,
    speed in large fields, the best field for winning, and two-player results."""
    k = _k(keys)
    r = F.col("rank")
    sizes = races.groupBy(*k, "num_racers").agg(
        exact_mean("wpm").alias("avg"),
        F.try_divide(F.count_if(r == 1).cast("double"), F.count("rank")).alias("rate"))
    s = F.col("num_racers")
    t = sizes.groupBy(*k).agg(
        arg_best("num_racers", "avg", True).alias("_best_size"), F.max("avg").alias("best_size_wpm"),
        F.max(F.when(s == 1, F.col("avg"))).alias("solo_wpm"),
        F.avg(F.when(s >= large_field, F.col("avg"))).alias("large_field_wpm"),
        arg_best("num_racers", "rate", True).alias("best_win_size"), F.max("rate").alias("_best_rate"),
        F.max(F.when(s == 2, F.col("avg"))).alias("two_player_wpm"),
        F.max(F.when(s == 2, F.col("rate"))).alias("_two_rate"))
    gap = F.try_divide((F.col("best_size_wpm") - F.col("solo_wpm")) * F.lit(100.0), F.col("solo_wpm"))
    return t.select(*k, _ok().alias("status"), (F.col("_best_size") - 1).cast("long").alias("best_opponents"),
                    "best_size_wpm", "solo_wpm", F.when(F.col("solo_wpm") != 0, gap).alias("solo_gap_pct"),
                    "large_field_wpm", F.col("best_win_size").cast("long").alias("best_win_size"),
                    (F.col("_best_rate") * F.lit(100.0)).alias("best_win_pct"), "two_player_wpm",
                    (F.col("_two_rate") * F.lit(100.0)).alias("two_player_win_pct"))


# 16. Learning ---------------------------------------------------------------
def learning_insights(races: DataFrame, keys: Sequence[str] = KEYS, familiar: int = 5,
                      band: tuple[int, int] = (8, 12)) -> DataFrame:
    """Percent speed gain from first to last attempt (race order) on texts raced
    ``familiar`` or more times, pooled speed on those texts, and first-attempt speed."""
    k = _k(keys)
    u = units("wpm")
    texts = races.where(F.col("text_id").isNotNull()).groupBy(*k, "text_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("wpm", "race_num").alias("first"), F.max_by("wpm", "race_num").alias("last"),
        F.sum(u).alias("_su"), F.count("wpm").alias("_c"), exact_mean("wpm").alias("avg"))
    gain = F.when(F.col("first") != 0, F.try_divide((F.col("last") - F.col("first")) * F.lit(100.0), F.col("first")))
    fam = F.col("attempts") >= familiar
    t = texts.withColumn("gain", gain).groupBy(*k).agg(
        F.count_if(fam).alias("familiar_texts"),
        F.avg(F.when(fam, F.col("gain"))).alias("mean_gain_pct"),
        F.max(F.when(fam, F.col("gain"))).alias("max_gain_pct"),
        frame_mean(F.sum(F.when(fam, F.col("_su"))), F.sum(F.when(fam, F.col("_c")))).alias("familiar_wpm"),
        exact_mean("first").alias("first_attempt_wpm"),
        F.avg(F.when(F.col("attempts").between(*band), F.col("avg"))).alias("peak_band_wpm"))
    ok = F.col("familiar_texts") > 0
    return t.select(*k, _status(ok).alias("status"),
                    *[_only(ok, F.col(c), c) for c in ["familiar_texts", "mean_gain_pct", "max_gain_pct",
                                                        "familiar_wpm"]],
                    "first_attempt_wpm", _only(ok, F.col("peak_band_wpm"), "peak_band_wpm"))


# 17. Most raced texts -------------------------------------------------------
def most_raced_texts_insights(races: DataFrame, keys: Sequence[str] = KEYS, k_texts: int = 10) -> DataFrame:
    """Attempts on the ten most raced texts, the top text's speed, practice on fast
    (mean above p75) and slow (below p25) texts, distinct texts and repeat rate."""
    k = _k(keys)
    texts = text_means(races, k)
    top = top_k(texts, k, [F.col("race_count").desc(), F.col("text_id").asc_nulls_last()], k_texts)
    qs = value_counts(races, k, "wpm").groupBy(*k).agg(*nearest_rank_columns("wpm", {"_p75": 0.75, "_p25": 0.25}))
    tt = top.join(qs, k, "left").groupBy(*k).agg(
        F.avg("race_count").alias("top10_mean_attempts"),
        F.max(F.when(F.col("position") == 1, F.col("avg_wpm"))).alias("top_text_wpm"),
        F.avg(F.when(F.col("avg_wpm") > F.col("_p75"), F.col("race_count"))).alias("fast_text_attempts"),
        F.avg(F.when(F.col("avg_wpm") < F.col("_p25"), F.col("race_count"))).alias("slow_text_attempts"))
    dt = texts.groupBy(*k).agg(F.count(F.lit(1)).alias("distinct_texts"), F.sum("race_count").alias("n"))
    t = dt.join(tt, k, "left")
    return t.select(*k, _ok().alias("status"), "top10_mean_attempts", "top_text_wpm", "fast_text_attempts",
                    "slow_text_attempts", "distinct_texts",
                    pct(F.col("n") - F.col("distinct_texts"), F.col("n")).alias("repeat_rate_pct"))


# 18. Momentum ---------------------------------------------------------------
def momentum_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Speed, accuracy and win rate right after a win against the career, win rate
    after a loss, and the longest winning streak. The first race is left out."""
    k = _k(keys)
    scan = race_order_scan(races.select(*k, "race_num", "rank", "wpm", "accuracy"), k, carry=["rank"])
    after_win = F.col("prev_rank") == 1
    follows = F.col("ordinal") > 1
    aw = follows & F.coalesce(after_win, F.lit(False))
    al = follows & ~F.coalesce(after_win, F.lit(False))
    r = F.col("rank")
    t = scan.groupBy(*k).agg(
        F.count_if(aw).alias("_naw"), F.count_if(al).alias("_nal"),
        exact_mean(F.when(aw, F.col("wpm"))).alias("wpm_after_win"),
        exact_mean(F.when(aw, F.col("accuracy"))).alias("accuracy_after_win"),
        F.count_if(aw & (r == 1)).alias("_waw"), F.count_if(al & (r == 1)).alias("_wal"),
        exact_mean("wpm").alias("_cw"), exact_mean("accuracy").alias("_ca"))
    t = t.join(longest_streaks(races, k), k, "left").withColumn("longest_streak", longest_streak())
    ok = F.col("_naw") > 0
    return t.select(*k, _status(ok).alias("status"),
                    _only(ok, F.col("wpm_after_win"), "wpm_after_win"),
                    _only(ok, F.col("accuracy_after_win"), "accuracy_after_win"),
                    _only(ok, pct(F.col("_waw"), F.col("_naw")), "win_pct_after_win"),
                    _only(ok, F.col("wpm_after_win") - F.col("_cw"), "wpm_vs_career"),
                    _only(ok, F.col("accuracy_after_win") > F.col("_ca"), "accuracy_beats_career"),
                    _only(ok, pct(F.col("_wal"), F.col("_nal")), "win_pct_after_loss"),
                    "longest_streak")


# 19. Extremes ---------------------------------------------------------------
def extremes_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fastest and slowest speed and their range, nearest-rank tail percentiles,
    races in the tails, and whether the slowest race lies two deviations below the mean."""
    k = _k(keys)
    w = F.col("wpm")
    speeds = value_counts(races, k, "wpm")  # one row for each speed, however long the history
    qs = speeds.groupBy(*k).agg(
        F.first("m").alias("_known"), F.first("vmax").alias("max_wpm"), F.first("vmin").alias("min_wpm"),
        counted_mean("wpm").alias("_mean"), counted_stddev("wpm").alias("_sd"),
        *nearest_rank_columns("wpm", {"p5": 0.05, "p10": 0.1, "p90": 0.9, "p95": 0.95}))
    tails = speeds.join(qs.select(*k, "p5", "p95"), k).groupBy(*k).agg(
        F.sum(F.when(w >= F.col("p95"), F.col("cnt")).otherwise(0)).alias("races_at_or_above_p95"),
        F.sum(F.when(w <= F.col("p5"), F.col("cnt")).otherwise(0)).alias("races_at_or_below_p5"))
    t = races.select(*k).distinct().join(qs, k, "left").join(tails, k, "left").withColumn("m", F.coalesce("_known", F.lit(0)))
    ok = F.col("m") > 0
    outlier = F.when(F.col("_sd").isNotNull(), F.col("min_wpm") < F.col("_mean") - F.lit(2.0) * F.col("_sd"))
    return t.select(*k, _status(ok).alias("status"), _only(ok, F.col("max_wpm"), "max_wpm"),
                    _only(ok, F.col("min_wpm"), "min_wpm"),
                    _only(ok, F.col("max_wpm") - F.col("min_wpm"), "range_wpm"),
                    *[_only(ok, F.col(c), c) for c in ["p5", "p10", "p90", "p95", "races_at_or_above_p95",
                                                        "races_at_or_below_p5"]],
                    _only(ok, outlier, "min_is_outlier"))


# 20. Rest and sessions ------------------------------------------------------
def rest_session_insights(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean break between races, speed after short (< 5 min), medium (15-30) and long
    (>= 120) breaks, practice-session length and in-session gain, and each day's
    first race against the day."""
    k = _k(keys)
    rows = session_rows(races.select(*k, "race_num", "datetime_utc", "wpm"), k)
    g = F.col("gap_seconds")
    w = F.col("wpm")
    t = rows.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(g) / F.lit(60.0)).alias("mean_gap_min"),
        exact_mean(F.when(g < 300, w)).alias("wpm_after_short"),
        exact_mean(F.when(g.between(900, 1800), w)).alias("wpm_after_medium"),
        exact_mean(F.when(g >= 7200, w)).alias("wpm_after_long"))
    order = F.struct(F.col("datetime_utc"), F.col("race_num"))
    st = rows.groupBy(*k, "session_no").agg(
        F.count(F.lit(1)).alias("len"), (F.max_by("wpm", order) - F.min_by("wpm", order)).alias("chg"))\
        .where(F.col("len") >= 2).groupBy(*k).agg(
            F.count(F.lit(1)).alias("sessions"), F.avg("len").alias("mean_session_races"),
            F.avg("chg").alias("mean_session_change"))
    days = races.withColumn("date", F.to_date("datetime_utc")).groupBy(*k, "date").agg(
        F.min_by("wpm", "race_num").alias("first"), exact_mean("wpm").alias("avg"))\
        .groupBy(*k).agg(exact_mean("first").alias("daily_first_wpm"), F.avg("avg").alias("daily_mean_wpm"))
    t = t.join(st, k, "left").join(days, k, "left")
    return t.select(*k, _status(F.col("n") >= 2).alias("status"), "mean_gap_min", "wpm_after_short",
                    "wpm_after_medium", "wpm_after_long",
                    F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
                    "mean_session_races", "mean_session_change", "daily_first_wpm", "daily_mean_wpm")


# Bundles by the chart they accompany.
INSIGHTS_BY_REPORT = {
    "wpm-distribution": speed_distribution_insights,
    "accuracy-distribution": accuracy_distribution_insights,
    "performance-over-time": monthly_trend_insights,
    "daily-performance": daily_insights,
    "rolling-average": rolling_form_insights,
    "rank-distribution": rank_insights,
    "hourly-performance": hourly_insights,
    "wpm-vs-accuracy": speed_accuracy_insights,
    "win-rate-monthly": win_insights,
    "top-texts": text_insights,
    "consistency-score": consistency_insights,
    "accuracy-by-rank": accuracy_by_rank_insights,
    "cumulative-accuracy": accuracy_progress_insights,
    "wpm-by-rank-boxplot": speed_by_rank_insights,
    "racers-impact": field_size_insights,
    "frequent-texts-improvement": learning_insights,
    "top-texts-distribution": most_raced_texts_insights,
    "win-rate-after-win": momentum_insights,
    "fastest-slowest-races": extremes_insights,
    "time-between-races": rest_session_insights,
}
