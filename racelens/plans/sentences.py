"""Readable sentences for an insight row.

Each bundle has a list of sentence templates over its metric columns. A
sentence whose values are null is left out. A row whose status is not ``ok``
gets a single notice with the player's race count instead, and
``has_insights`` is false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelens.plans import insights as I

KEYS = ("player_id",)


def _month(c: str) -> Column:
    return F.date_format(F.col(c), "MMM yyyy")


def _day(c: str) -> Column:
    return F.date_format(F.col(c), "MMM dd yyyy")


def _say(template: str, *values: Column | str) -> Column:
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    present = F.lit(True)
    for c in cols:
        present = present & c.isNotNull()
    return F.when(present, F.format_string(template, *cols))


def _pct_points(c: str) -> Column:
    return F.col(c) * F.lit(100.0)


# Sentence templates per bundle, in the order they are shown.
TEMPLATES = {
    "wpm-distribution": lambda: [
        _say("Your average speed is %.1f WPM, give or take %.1f.", "mean_wpm", "std_wpm"),
        _say("Most of your races fall between %.1f and %.1f WPM (10th to 90th percentile).", "p10_wpm", "p90_wpm"),
        _say("Your most common speed band is %.1f to %.1f WPM.", "modal_bin_lo", "modal_bin_hi"),
        _say("%d races reached 100 WPM or more; %d were under 40 WPM.", "races_100_plus", "races_under_40"),
    ],
    "accuracy-distribution": lambda: [
        _say("Your average accuracy is %.1f%%.", _pct_points("mean_accuracy")),
        _say("%.1f%% of your races were above 95%% accuracy.", "pct_above_95"),
        _say("You typed %d races without a single error.", "perfect_races"),
        _say("Races under 90%%: %d; 90-95%%: %d; 95-100%%: %d.", "races_under_90", "races_90_to_95", "races_95_to_100"),
        _say("Your lowest accuracy was %.1f%%.", _pct_points("min_accuracy")),
    ],
    "performance-over-time": lambda: [
        F.when(F.col("direction") == "stable", _say("Your speed is the same in your latest month as in your first, %.1f WPM.", "last_month_wpm"))
        .otherwise(_say("From your first to your latest month, your speed %s by %.1f%% (%.1f to %.1f WPM).",
                        "direction", F.abs(F.col("change_pct")), "first_month_wpm", "last_month_wpm")),
        _say("Best month: %s at %.1f WPM.", _month("best_month"), "best_month_wpm"),
        _say("Slowest month: %s at %.1f WPM.", _month("worst_month"), "worst_month_wpm"),
        _say("Steadiest month: %s (deviation %.1f WPM).", _month("steadiest_month"), "steadiest_std"),
        _say("Busiest month: %s with %d races.", _month("busiest_month"), "busiest_races"),
    ],
    "daily-performance": lambda: [
        _say("Your busiest day was %s with %d races.", _day("busiest_day"), "busiest_races"),
        _say("Your fastest day was %s at %.1f WPM.", _day("fastest_day"), "fastest_wpm"),
        _say("Your slowest day was %s at %.1f WPM.", _day("slowest_day"), "slowest_wpm"),
        _say("Your most accurate day was %s at %.1f%%.", _day("most_accurate_day"), _pct_points("best_accuracy")),
        _say("You race %.1f times per active day; daily speeds vary by %.1f WPM.", "races_per_day", "daily_wpm_std"),
    ],
    "rolling-average": lambda: [
        _say("Your latest 100-race average is %.1f WPM (deviation %.1f).", "latest_rolling_wpm", "latest_rolling_std"),
        _say("That is %+.1f WPM against your career average of %.1f.", "latest_minus_career", "career_wpm"),
        _say("Your 100-race average peaked at %.1f WPM at race #%d.", "max_rolling_wpm", "peak_race_num"),
        _say("Your lowest 100-race average was %.1f WPM.", "min_rolling_wpm"),
    ],
    "rank-distribution": lambda: [
        _say("You won %.1f%% of your races and finished in the top 3 in %.1f%%.", "win_pct", "top3_pct"),
        _say("Your average finishing place is %.2f (best %d, worst %d).", "mean_rank", "best_rank", "worst_rank"),
        _say("Your most common place is %d, reached %d times.", "modal_rank", "modal_races"),
        _say("%d races ended in 4th place or worse.", "races_rank_4_plus"),
    ],
    "hourly-performance": lambda: [
        _say("You are fastest at %02d:00 UTC (%.1f WPM) and slowest at %02d:00 (%.1f WPM).",
             "fastest_hour", "fastest_wpm", "slowest_hour", "slowest_wpm"),
        _say("The spread between your best and worst hour is %.1f WPM.", "hour_spread_wpm"),
        _say("Your most accurate hour is %02d:00 UTC (%.1f%%).", "most_accurate_hour", _pct_points("best_accuracy")),
        _say("You race most at %02d:00 UTC (%d races).", "busiest_hour", "busiest_races"),
        _say("Mornings (06-11) are %+.1f%% against evenings (18-23).", "morning_boost_pct"),
    ],
    "wpm-vs-accuracy": lambda: [
        _say("Above 95%% accuracy you average %.1f WPM.", "wpm_high_accuracy"),
        _say("Below 90%% accuracy you average %.1f WPM.", "wpm_low_accuracy"),
        _say("Your %d perfect races average %.1f WPM.", "perfect_races", "wpm_perfect"),
        _say("In your fastest quarter of races (%.1f WPM or more) accuracy never fell below %.1f%%.",
             "p75_wpm", _pct_points("min_accuracy_fast")),
        _say("Speed and accuracy correlate at %.2f.", "wpm_accuracy_corr"),
    ],
    "win-rate-monthly": lambda: [
        _say("You win %.1f%% of your races.", "win_pct"),
        _say("Best month for wins: %s (%.1f%%).", _month("best_month"), F.col("best_month_rate") * 100),
        _say("Toughest month: %s (%.1f%%).", _month("worst_month"), F.col("worst_month_rate") * 100),
        _say("Your longest winning streak is %d races.", "longest_streak"),
        _say("%.1f%% of your wins came at 90 WPM or more.", "fast_win_pct"),
    ],
    "top-texts": lambda: [
        _say("Your most practised text is #%d (%d attempts).", "most_tried_text", "most_tried_attempts"),
        _say("Your fastest text is #%d at %.1f WPM.", "fastest_text", "fastest_text_wpm"),
        _say("Your slowest text is #%d at %.1f WPM.", "slowest_text", "slowest_text_wpm"),
        _say("You have raced %d different texts, %.1f attempts each.", "distinct_texts", "attempts_per_text"),
        _say("Texts you repeat are %+.1f%% against the average text.", "repeat_lift_pct"),
    ],
    "consistency-score": lambda: [
        _say("Your consistency score is %.0f out of 100.", "score"),
        _say("Your accuracy varies by %.2f points.", _pct_points("std_accuracy")),
        _say("Your steadiest week began %s (deviation %.1f WPM).", _day("steadiest_week"), "steadiest_week_std"),
        _say("Morning races are %+.1f%% steadier than your overall races.", "morning_gain_pct"),
    ],
    "accuracy-by-rank": lambda: [
        _say("When you win, your accuracy averages %.1f%%.", _pct_points("acc_rank1")),
        _say("In second place it averages %.1f%%.", _pct_points("acc_rank2")),
        _say("At your worst place (%d) it averages %.1f%%, %.1f points below your wins.",
             "worst_rank", _pct_points("acc_worst_rank"), "first_minus_worst_points"),
        _say("%d of your %d wins came at 93%% accuracy or more; %d under 90%%.",
             "wins_acc_93_plus", "wins", "wins_acc_under_90"),
    ],
    "cumulative-accuracy": lambda: [
        _say("Your accuracy moved %+.1f points from your first %d races to your last.", "change_points", "m"),
        _say("You started at %.1f%% and now average %.1f%%.", _pct_points("early_accuracy"), _pct_points("recent_accuracy")),
        _say("Your biggest month-to-month gain was %+.1f points, in %s.", "best_jump_points", _month("best_jump_month")),
        _say("Recently your accuracy rarely drops below %.1f%%.", _pct_points("recent_p10")),
        F.when(F.col("plateau") & F.col("plateau_position").isNotNull(),
               F.format_string("Your accuracy has levelled off since about race %d.", F.col("plateau_position"))),
    ],
    "wpm-by-rank-boxplot": lambda: [
        _say("Your wins average %.1f WPM (slowest %.1f, 90th percentile %.1f).", "win_mean_wpm", "win_min_wpm",
             "win_p90_wpm"),
        _say("Second places average %.1f WPM (%.1f to %.1f).", "second_mean_wpm", "second_min_wpm", "second_max_wpm"),
        _say("Winning takes %+.1f WPM over second place.", "win_minus_second"),
        _say("At your worst place you average %.1f WPM.", "worst_rank_wpm"),
    ],
    "racers-impact": lambda: [
        _say("You are fastest against %d opponents (%.1f WPM).", "best_opponents", "best_size_wpm"),
        _say("Solo you average %.1f WPM; in your best field you are %.1f%% faster.", "solo_wpm", "solo_gap_pct"),
        _say("In fields of 5 or more you average %.1f WPM.", "large_field_wpm"),
        _say("You win most often in fields of %d (%.1f%%).", "best_win_size", "best_win_pct"),
        _say("Head to head you average %.1f WPM and win %.1f%%.", "two_player_wpm", "two_player_win_pct"),
    ],
    "frequent-texts-improvement": lambda: [
        _say("On your %d most familiar texts you gained %+.1f%% on average (best %+.1f%%).",
             "familiar_texts", "mean_gain_pct", "max_gain_pct"),
        _say("You average %.1f WPM on familiar texts.", "familiar_wpm"),
        _say("Your first attempts average %.1f WPM.", "first_attempt_wpm"),
    ],
    "top-texts-distribution": lambda: [
        _say("You have tried your top 10 texts %.1f times each.", "top10_mean_attempts"),
        _say("Your most raced text averages %.1f WPM.", "top_text_wpm"),
        _say("Fast texts get %.1f attempts; slow texts %.1f.", "fast_text_attempts", "slow_text_attempts"),
        _say("You have raced %d texts; %.1f%% of your races were repeats.", "distinct_texts", "repeat_rate_pct"),
    ],
    "win-rate-after-win": lambda: [
        _say("After a win you average %.1f WPM (%+.1f against your career).", "wpm_after_win", "wpm_vs_career"),
        _say("After a win you win again %.1f%% of the time; after a loss %.1f%%.",
             "win_pct_after_win", "win_pct_after_loss"),
        F.when(F.col("accuracy_beats_career"), F.lit("Your accuracy after a win beats your career average.")),
        _say("Your longest winning streak is %d races.", "longest_streak"),
    ],
    "fastest-slowest-races": lambda: [
        _say("Your speeds range from %.1f to %.1f WPM (%.1f apart).", "min_wpm", "max_wpm", "range_wpm"),
        _say("Your top 5%% starts at %.1f WPM (%d races); your bottom 5%% ends at %.1f WPM (%d races).",
             "p95", "races_at_or_above_p95", "p5", "races_at_or_below_p5"),
        F.when(F.col("min_is_outlier"), F.lit("Your slowest race is an outlier, more than two deviations below your mean.")),
    ],
    "time-between-races": lambda: [
        _say("You rest %.1f minutes between races on average.", "mean_gap_min"),
        _say("After breaks under 5 minutes you average %.1f WPM.", "wpm_after_short"),
        _say("After 15 to 30 minutes you average %.1f WPM.", "wpm_after_medium"),
        _say("After 2 hours or more you average %.1f WPM.", "wpm_after_long"),
        _say("Your %d practice sessions run %.1f races and change speed by %+.1f WPM.",
             "sessions", "mean_session_races", "mean_session_change"),
        _say("Your first race of the day averages %.1f WPM against %.1f for the day.",
             "daily_first_wpm", "daily_mean_wpm"),
    ],
}


def render_insights(metrics: DataFrame, report: str, race_counts: DataFrame,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """(keys, report, status, has_insights, insights) for one bundle's metrics rows."""
    k = list(keys)
    sentences = F.filter(F.array(*TEMPLATES[report]()), lambda s: s.isNotNull())
    notice = F.array(F.format_string("Not enough data for this insight yet (%d races).", F.col("_n")))
    ok = F.col("status") == I.OK_STATUS
    t = metrics.join(race_counts.select(*k, F.col("races").alias("_n")), k, "left")
    return t.select(*k, F.lit(report).alias("report"), "status",
                    (ok & (F.size(sentences) > 0)).alias("has_insights"),
                    F.when(ok, sentences).otherwise(notice).alias("insights"))


def insight_sentences(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sentences of all twenty bundles for every player."""
    from racelens.session import stored
    k = list(keys)
    races = stored(races, "races")
    counts = races.groupBy(*k).agg(F.count(F.lit(1)).alias("races"))
    parts = [render_insights(fn(races, k), report, counts, k) for report, fn in I.INSIGHTS_BY_REPORT.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
