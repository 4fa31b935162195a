"""The career summary and the twenty chart datasets of the dashboard.

Every function takes the cleaned race table (see
:func:`racelens.sources.history.clean_race_history`) and returns a tidy
DataFrame of the plotted values, one set of rows per player. ``keys`` names the
entity columns (default: the player); any number of players run in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.functions.exact import exact_mean, measured, pct, round_half_even
from racelens.operators.histograms import round_width_histogram
from racelens.operators.joins import rows_of
from racelens.operators.quantiles import box_stats, counted_mean, median_of, value_counts
from racelens.operators.ranking import top_k
from racelens.operators.sequence import (
    exact_stddev, frame_mean, over_trailing_rows, race_order_scan, running_sums, time_order_scan, trailing_frame,
)
from racelens.plans import sqltext as q
from racelens.sources.history import CLEANED_RACES_CTE

KEYS = ("player_id",)
# The route names of the summary and the twenty charts, in dashboard order.
REPORT_NAMES = [
    "stats", "wpm-distribution", "performance-over-time", "rolling-average", "rank-distribution",
    "hourly-performance", "accuracy-distribution", "daily-performance", "wpm-vs-accuracy",
    "win-rate-monthly", "top-texts", "consistency-score", "accuracy-by-rank", "cumulative-accuracy",
    "wpm-by-rank-boxplot", "racers-impact", "frequent-texts-improvement", "top-texts-distribution",
    "win-rate-after-win", "fastest-slowest-races", "time-between-races",
]
# Bins of hours since the previous race: (lower, upper] in seconds, label.
REST_BINS = [
    (0, 3600, "0-1h"), (3600, 3 * 3600, "1-3h"), (3 * 3600, 6 * 3600, "3-6h"),
    (6 * 3600, 12 * 3600, "6-12h"), (12 * 3600, 24 * 3600, "12-24h"), (24 * 3600, 48 * 3600, "24-48h"),
    (48 * 3600, 168 * 3600, "48h-1wk"), (168 * 3600, None, "1wk+"),
]


def _k(keys: Sequence[str]) -> list[str]:
    return list(keys)


def career_stats(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Race count, mean and best speed, wins, mean accuracy (0 when none), first and
    last race time, and win percentage."""
    k = _k(keys)
    return (races.groupBy(*k).agg(
        F.count(F.lit(1)).alias("total_races"),
        exact_mean("wpm").alias("avg_wpm"),
        F.max("wpm").alias("best_wpm"),
        F.count_if(F.col("rank") == 1).alias("total_wins"),
        F.coalesce(exact_mean("accuracy"), F.lit(0.0)).alias("avg_accuracy"),
        F.min("datetime_utc").alias("first_race_at"),
        F.max("datetime_utc").alias("last_race_at"),
    ).withColumn("win_pct", pct(F.col("total_wins"), F.col("total_races"))))


CAREER_STATS_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, COUNT(*) AS total_races, {q.mean('wpm')} AS avg_wpm, MAX(wpm) AS best_wpm,
       COUNT(*) FILTER (WHERE rank = 1) AS total_wins,
       COALESCE({q.mean('accuracy')}, 0.0) AS avg_accuracy,
       MIN(datetime_utc) AS first_race_at, MAX(datetime_utc) AS last_race_at,
       {q.pct('COUNT(*) FILTER (WHERE rank = 1)', 'COUNT(*)')} AS win_pct
FROM R GROUP BY player_id
"""


def wpm_distribution(races: DataFrame, keys: Sequence[str] = KEYS, target_bins: int = 15) -> DataFrame:
    """Speed histogram with a round bin width (about ``target_bins`` bins), with the
    player's mean and median speed on every row."""
    k = _k(keys)
    vc = value_counts(races, k, "wpm")
    hist = round_width_histogram(races, k, "wpm", target_bins, counts=vc)
    centre = vc.groupBy(*k).agg(median_of("wpm").alias("median_wpm"), counted_mean("wpm").alias("mean_wpm"))
    return (hist.join(centre, k)
            .select(*k, "bin_lo", "bin_hi", "race_count", "mean_wpm", "median_wpm"))


def _round_width_sql(value: str, target: int) -> str:
    widths = ", ".join(str(m * 10 ** e) for e in range(0, 19) for m in (1, 2, 5))
    return f"""
v AS (SELECT player_id, {q.units(value)} AS u FROM R WHERE {value} IS NOT NULL),
s AS (SELECT player_id, MAX(u) - MIN(u) AS rng FROM v GROUP BY player_id),
w AS (SELECT player_id, CASE WHEN rng = 0 THEN CAST(1000000 AS HUGEINT)
          ELSE CAST(list_min(list_filter([{widths}]::HUGEINT[], lambda x: x * {target} >= rng)) AS HUGEINT) END AS wu
      FROM s),
h AS (SELECT v.player_id, u - (u % wu) AS lo, wu, COUNT(*) AS race_count
      FROM v JOIN w USING (player_id) GROUP BY v.player_id, u - (u % wu), wu)"""


WPM_DISTRIBUTION_SQL = CLEANED_RACES_CTE + "," + _round_width_sql("wpm", 15) + f""",
o AS (SELECT player_id, wpm, row_number() OVER (PARTITION BY player_id ORDER BY wpm) - 1 AS i,
             COUNT(*) OVER (PARTITION BY player_id) AS m FROM R WHERE wpm IS NOT NULL),
med AS (SELECT player_id, (MIN(wpm) FILTER (WHERE i = floor((m - 1) / 2))
                          + MIN(wpm) FILTER (WHERE i = ceil((m - 1) / 2))) / 2.0 AS median_wpm
        FROM o GROUP BY player_id),
mn AS (SELECT player_id, {q.mean('wpm')} AS mean_wpm FROM R GROUP BY player_id)
SELECT h.player_id, CAST(lo AS DOUBLE) / 1e6 AS bin_lo, CAST(lo + wu AS DOUBLE) / 1e6 AS bin_hi,
       race_count, mean_wpm, median_wpm
FROM h JOIN mn USING (player_id) JOIN med USING (player_id)
"""


def performance_over_time(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean speed per calendar month with races; empty months are absent."""
    k = _k(keys)
    return races.groupBy(*k, "year_month").agg(exact_mean("wpm").alias("avg_wpm"))


PERFORMANCE_OVER_TIME_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, year_month, {q.mean('wpm')} AS avg_wpm FROM R GROUP BY player_id, year_month
"""


def rolling_average(races: DataFrame, keys: Sequence[str] = KEYS, window: int = 100) -> DataFrame:
    """Trailing ``window``-race mean speed in race order; null until the frame holds
    ``window`` races that all have a speed."""
    k = _k(keys)
    scan = race_order_scan(races.select(*k, "race_num", "wpm"), k, sums=running_sums("wpm"))
    framed = trailing_frame(scan, k, window, ["u", "l", "c"])
    full = (F.col("ordinal") >= window) & (F.col("win_c") == window)
    mean = frame_mean(F.col("win_u"), F.lit(window), F.col("win_l"))
    return framed.select(*k, "race_num", F.when(full, mean).alias("rolling_avg_wpm"))


ROLLING_AVERAGE_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, race_num,
  CASE WHEN COUNT(wpm) OVER w = 100 THEN CAST(SUM({q.units('wpm')}) OVER w AS DOUBLE) / (100.0 * 1e6) END
    AS rolling_avg_wpm
FROM R WINDOW w AS (PARTITION BY player_id ORDER BY race_num ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
"""


def rank_distribution(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Share of the player's races at each rank (a null rank is its own row), 0 to 100."""
    k = _k(keys)
    from pyspark.sql import Window
    counts = races.groupBy(*k, "rank").agg(F.count(F.lit(1)).alias("race_count"))
    total = F.sum("race_count").over(Window.partitionBy(*k))
    return counts.withColumn("percentage", pct(F.col("race_count"), total))


RANK_DISTRIBUTION_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, rank, COUNT(*) AS race_count,
       {q.pct('COUNT(*)', 'SUM(COUNT(*)) OVER (PARTITION BY player_id)')} AS percentage
FROM R GROUP BY player_id, rank
"""


def _mean_by(races: DataFrame, keys: Sequence[str], dim: str) -> DataFrame:
    return races.groupBy(*_k(keys), dim).agg(exact_mean("wpm").alias("avg_wpm"))


def hourly_performance(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean speed per UTC hour of day with races."""
    return _mean_by(races, keys, "hour")


def daily_performance(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean speed per active calendar day."""
    return _mean_by(races, keys, "date")


def racers_impact(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean speed per field size (number of racers, the player included)."""
    return _mean_by(races, keys, "num_racers")


def _mean_by_sql(dim: str) -> str:
    return CLEANED_RACES_CTE + f"SELECT player_id, {dim}, {q.mean('wpm')} AS avg_wpm FROM R GROUP BY player_id, {dim}"


HOURLY_PERFORMANCE_SQL = _mean_by_sql("hour")
DAILY_PERFORMANCE_SQL = _mean_by_sql("date")
RACERS_IMPACT_SQL = _mean_by_sql("num_racers")


def accuracy_distribution(races: DataFrame, keys: Sequence[str] = KEYS, target_bins: int = 30) -> DataFrame:
    """Accuracy histogram with a round bin width (about ``target_bins`` bins)."""
    return round_width_histogram(races, _k(keys), "accuracy", target_bins)


ACCURACY_DISTRIBUTION_SQL = CLEANED_RACES_CTE + "," + _round_width_sql("accuracy", 30) + """
SELECT player_id, CAST(lo AS DOUBLE) / 1e6 AS bin_lo, CAST(lo + wu AS DOUBLE) / 1e6 AS bin_hi, race_count FROM h
"""


def wpm_vs_accuracy(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One (speed, accuracy) point per race, nulls included, nothing sampled."""
    return races.select(*_k(keys), "race_num", "wpm", "accuracy")


WPM_VS_ACCURACY_SQL = CLEANED_RACES_CTE + "SELECT player_id, race_num, wpm, accuracy FROM R"


def win_rate_monthly(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Wins over races with a rank, per calendar month, 0 to 1."""
    return races.groupBy(*_k(keys), "year_month").agg(
        F.try_divide(F.count_if(F.col("rank") == 1).cast("double"), F.count("rank")).alias("win_rate"))


WIN_RATE_MONTHLY_SQL = CLEANED_RACES_CTE + """
SELECT player_id, year_month,
       CAST(COUNT(*) FILTER (WHERE rank = 1) AS DOUBLE) / NULLIF(COUNT(rank), 0) AS win_rate
FROM R GROUP BY player_id, year_month
"""


def text_means(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """(keys, text_id, race_count, avg_wpm) per text; a null text is one group."""
    return races.groupBy(*_k(keys), "text_id").agg(
        F.count(F.lit(1)).alias("race_count"), exact_mean("wpm").alias("avg_wpm"))


def top_texts(races: DataFrame, keys: Sequence[str] = KEYS, k_texts: int = 10, min_races: int = 5) -> DataFrame:
    """The ``k_texts`` fastest and slowest texts by mean speed among texts with at
    least ``min_races`` races. With few texts a text is on both sides."""
    k = _k(keys)
    texts = text_means(races, k).where((F.col("race_count") >= min_races) & F.col("avg_wpm").isNotNull())
    tie = F.col("text_id").asc_nulls_last()
    top = top_k(texts, k, [F.col("avg_wpm").desc(), tie], k_texts).withColumn("side", F.lit("top"))
    bottom = top_k(texts, k, [F.col("avg_wpm").asc(), tie], k_texts).withColumn("side", F.lit("bottom"))
    cols = [*k, "side", F.col("position").cast("int").alias("position"), "text_id", "avg_wpm", "race_count"]
    return top.select(*cols).unionByName(bottom.select(*cols))


TOP_TEXTS_SQL = CLEANED_RACES_CTE + f"""
, t AS (SELECT player_id, text_id, COUNT(*) AS race_count, {q.mean('wpm')} AS avg_wpm
        FROM R GROUP BY player_id, text_id),
ok AS (SELECT * FROM t WHERE race_count >= 5 AND avg_wpm IS NOT NULL),
rk AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY avg_wpm DESC, text_id ASC NULLS LAST) AS pt,
               row_number() OVER (PARTITION BY player_id ORDER BY avg_wpm ASC, text_id ASC NULLS LAST) AS pb
      FROM ok)
SELECT player_id, 'top' AS side, CAST(pt AS INTEGER) AS position, text_id, avg_wpm, race_count FROM rk WHERE pt <= 10
UNION ALL
SELECT player_id, 'bottom' AS side, CAST(pb AS INTEGER) AS position, text_id, avg_wpm, race_count FROM rk WHERE pb <= 10
"""


def consistency_score(races: DataFrame, keys: Sequence[str] = KEYS, window: int = 30) -> DataFrame:
    """Trailing ``window``-race sample deviation of speed in race order; null until
    the frame holds ``window`` races that all have a speed."""
    k = _k(keys)
    scan = race_order_scan(races.select(*k, "race_num", measured("wpm").alias("wpm")), k)
    framed = over_trailing_rows(scan, k, window, {"_known": F.count("wpm"), "_sd": F.stddev_samp("wpm")})
    return framed.select(*k, "race_num", F.when(F.col("_known") == window, F.col("_sd")).alias("rolling_std_wpm"))


CONSISTENCY_SCORE_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, race_num,
  CASE WHEN COUNT(wpm) OVER w = 30 THEN
    sqrt(greatest(CAST(30 * SUM({q.units('wpm')} * {q.units('wpm')}) OVER w
                       - (SUM({q.units('wpm')}) OVER w) * (SUM({q.units('wpm')}) OVER w) AS DOUBLE), 0.0)
         / (30.0 * 29.0 * 1e12)) END AS rolling_std_wpm
FROM R WINDOW w AS (PARTITION BY player_id ORDER BY race_num ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def accuracy_by_rank(races: DataFrame, keys: Sequence[str] = KEYS, min_values: int = 3, places: int = 2) -> DataFrame:
    """Mean and deviation of accuracy per rank, rounded half to even, for ranks with
    at least ``min_values`` accuracies (a null rank is one group)."""
    k = _k(keys)
    g = races.groupBy(*k, "rank").agg(
        F.count("accuracy").alias("race_count"),
        exact_mean("accuracy").alias("avg_accuracy"),
        exact_stddev("accuracy").alias("std_accuracy"),
    ).where(F.col("race_count") >= min_values)
    return g.select(*k, "rank", round_half_even(F.col("avg_accuracy"), places).alias("avg_accuracy"),
                    "race_count", round_half_even(F.col("std_accuracy"), places).alias("std_accuracy"))


ACCURACY_BY_RANK_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, rank, {q.round2(q.mean('accuracy'))} AS avg_accuracy, COUNT(accuracy) AS race_count,
       {q.round2(q.std('accuracy'))} AS std_accuracy
FROM R GROUP BY player_id, rank HAVING COUNT(accuracy) >= 3
"""


def cumulative_accuracy(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean accuracy of every race so far, in race order."""
    k = _k(keys)
    scan = race_order_scan(races.select(*k, "race_num", "accuracy"), k,
                           sums=running_sums("accuracy"))
    return scan.select(*k, "race_num", frame_mean(F.col("cum_u"), F.col("cum_c"), F.col("cum_l")).alias("cumulative_accuracy"))


CUMULATIVE_ACCURACY_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, race_num,
  CAST(SUM({q.units('accuracy')}) OVER w AS DOUBLE) / NULLIF(CAST(COUNT(accuracy) OVER w AS DOUBLE) * 1e6, 0)
    AS cumulative_accuracy
FROM R WINDOW w AS (PARTITION BY player_id ORDER BY race_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _ranked_speeds(races: DataFrame) -> DataFrame:
    return races.where(F.col("rank").isNotNull() & F.col("wpm").isNotNull())


def wpm_by_rank_boxplot(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Box-plot summary of speed per rank: quartiles, whiskers and outlier count."""
    k = _k(keys)
    return box_stats(_ranked_speeds(races), [*k, "rank"], "wpm")


def wpm_by_rank_outliers(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The races whose speed lies outside the box-plot fences of their rank."""
    from racelens.operators.quantiles import fences
    k = _k(keys)
    rows = _ranked_speeds(races)
    f = fences(rows, [*k, "rank"], "wpm")
    out = (F.col("wpm") < F.col("lo_fence")) | (F.col("wpm") > F.col("hi_fence"))
    return rows.join(f, [*k, "rank"]).where(out).select(*k, "rank", "race_num", "wpm")


def _box_sql(source: str, group: str) -> str:
    """Box statistics in SQL over ``source`` (columns player_id, <group>, wpm)."""
    return f"""
o AS (SELECT player_id, {group}, wpm,
             row_number() OVER (PARTITION BY player_id, {group} ORDER BY wpm) - 1 AS i,
             COUNT(*) OVER (PARTITION BY player_id, {group}) AS m FROM {source}),
p AS (SELECT player_id, {group}, m, qq,
             least(greatest(m * qq - 0.5, 0.0), m - 1.0) AS pos FROM (SELECT DISTINCT player_id, {group}, m FROM o)
             CROSS JOIN (VALUES (0.25), (0.5), (0.75)) v(qq)),
qv AS (SELECT p.player_id, p.{group}, p.m, p.qq,
              MIN(o.wpm) FILTER (WHERE o.i = floor(p.pos))
              + (p.pos - floor(p.pos)) * (MIN(o.wpm) FILTER (WHERE o.i = least(floor(p.pos) + 1, p.m - 1))
                                           - MIN(o.wpm) FILTER (WHERE o.i = floor(p.pos))) AS val
       FROM p JOIN o ON o.player_id = p.player_id AND o.{group} IS NOT DISTINCT FROM p.{group}
       GROUP BY p.player_id, p.{group}, p.m, p.qq, p.pos),
b AS (SELECT player_id, {group}, m AS race_count,
             MAX(val) FILTER (WHERE qq = 0.25) AS q1, MAX(val) FILTER (WHERE qq = 0.5) AS median,
             MAX(val) FILTER (WHERE qq = 0.75) AS q3 FROM qv GROUP BY player_id, {group}, m),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM b)"""


WPM_BY_RANK_BOXPLOT_SQL = CLEANED_RACES_CTE + ", s AS (SELECT player_id, rank, wpm FROM R WHERE rank IS NOT NULL AND wpm IS NOT NULL)," \
    + _box_sql("s", "rank") + """
SELECT f.player_id, f.rank, race_count, q1, median, q3,
       MIN(s.wpm) FILTER (WHERE s.wpm >= lo_f AND s.wpm <= hi_f) AS whisker_lo,
       MAX(s.wpm) FILTER (WHERE s.wpm >= lo_f AND s.wpm <= hi_f) AS whisker_hi,
       COUNT(*) FILTER (WHERE s.wpm < lo_f OR s.wpm > hi_f) AS outlier_count
FROM f JOIN s ON s.player_id = f.player_id AND s.rank = f.rank
GROUP BY f.player_id, f.rank, race_count, q1, median, q3
"""

WPM_BY_RANK_OUTLIERS_SQL = CLEANED_RACES_CTE + ", s AS (SELECT player_id, rank, race_num, wpm FROM R WHERE rank IS NOT NULL AND wpm IS NOT NULL)," \
    + _box_sql("s", "rank") + """
SELECT s.player_id, s.rank, s.race_num, s.wpm
FROM s JOIN f ON s.player_id = f.player_id AND s.rank = f.rank
WHERE s.wpm < lo_f OR s.wpm > hi_f
"""


def most_raced_texts(races: DataFrame, keys: Sequence[str], k_texts: int) -> DataFrame:
    """(keys, text_id, attempts, position): the ``k_texts`` texts with most races,
    ties to the lower text id, a null text last; the null group may be picked."""
    k = _k(keys)
    counts = races.groupBy(*k, "text_id").agg(F.count(F.lit(1)).alias("attempts"))
    return top_k(counts, k, [F.col("attempts").desc(), F.col("text_id").asc_nulls_last()], k_texts)


def text_learning_curves(races: DataFrame, keys: Sequence[str] = KEYS, window: int = 10) -> DataFrame:
    """Per text, in time order: attempt number and the mean speed of this and up to
    ``window - 1`` earlier attempts (partial frames count)."""
    return text_learning_curves_with_time(races, keys, window).drop("datetime_utc")


def text_learning_curves_with_time(races: DataFrame, keys: Sequence[str] = KEYS, window: int = 10) -> DataFrame:
    """:func:`text_learning_curves` with the race time of each attempt."""
    k = _k(keys)
    tk = [*k, "text_id"]
    rows = races.where(F.col("text_id").isNotNull()).select(*tk, "race_num", "datetime_utc", "wpm")
    scan = time_order_scan(rows, tk, sums=running_sums("wpm"))
    framed = trailing_frame(scan, tk, window, ["u", "l", "c"])
    return framed.select(*tk, "race_num", F.col("ordinal").alias("attempt_no"),
                         frame_mean(F.col("win_u"), F.col("win_c"), F.col("win_l")).alias("rolling_wpm"), "datetime_utc")


def frequent_texts_improvement(races: DataFrame, keys: Sequence[str] = KEYS, k_texts: int = 5,
                               min_races: int = 3, window: int = 10) -> DataFrame:
    """The trailing mean speed per attempt on the player's ``k_texts`` most raced
    texts, in time order; picked texts with under ``min_races`` races are dropped."""
    k = _k(keys)
    picked = (most_raced_texts(races, k, k_texts)
              .where(F.col("text_id").isNotNull() & (F.col("attempts") >= min_races))
              .select(*k, "text_id", F.col("attempts").alias("n")))
    chosen = rows_of(races, picked, [*k, "text_id"], "race_num", counts=picked)
    curves = text_learning_curves_with_time(chosen, k, window)
    return curves.select(*k, "text_id", "race_num", "datetime_utc", "rolling_wpm")


_TEXT_CURVE_SQL = f"""
c AS (SELECT player_id, text_id, race_num, datetime_utc,
        row_number() OVER w AS attempt_no,
        CAST(SUM({q.units('wpm')}) OVER w10 AS DOUBLE) / NULLIF(CAST(COUNT(wpm) OVER w10 AS DOUBLE) * 1e6, 0) AS rolling_wpm
      FROM R WHERE text_id IS NOT NULL
      WINDOW w AS (PARTITION BY player_id, text_id ORDER BY datetime_utc, race_num),
             w10 AS (PARTITION BY player_id, text_id ORDER BY datetime_utc, race_num ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))"""

TEXT_LEARNING_CURVES_SQL = CLEANED_RACES_CTE + "," + _TEXT_CURVE_SQL + """
SELECT player_id, text_id, race_num, attempt_no, rolling_wpm FROM c
"""

FREQUENT_TEXTS_IMPROVEMENT_SQL = CLEANED_RACES_CTE + "," + _TEXT_CURVE_SQL + """,
t AS (SELECT player_id, text_id, COUNT(*) AS attempts,
             row_number() OVER (PARTITION BY player_id ORDER BY COUNT(*) DESC, text_id ASC NULLS LAST) AS pos
      FROM R GROUP BY player_id, text_id)
SELECT c.player_id, c.text_id, c.race_num, c.datetime_utc, c.rolling_wpm
FROM c JOIN t ON c.player_id = t.player_id AND c.text_id = t.text_id
WHERE t.pos <= 5 AND t.attempts >= 3
"""


def top_texts_distribution(races: DataFrame, keys: Sequence[str] = KEYS, k_texts: int = 10) -> DataFrame:
    """Box-plot summary of speed on each of the player's ``k_texts`` most raced texts."""
    k = _k(keys)
    picked = most_raced_texts(races, k, k_texts).where(F.col("text_id").isNotNull()).select(
        *k, "text_id", F.col("attempts").alias("n"))
    rows = rows_of(races.where(F.col("wpm").isNotNull()), picked, [*k, "text_id"], "race_num", counts=picked)
    return box_stats(rows, [*k, "text_id"], "wpm")


TOP_TEXTS_DISTRIBUTION_SQL = CLEANED_RACES_CTE + """,
t AS (SELECT player_id, text_id,
             row_number() OVER (PARTITION BY player_id ORDER BY COUNT(*) DESC, text_id ASC NULLS LAST) AS pos
      FROM R GROUP BY player_id, text_id),
s AS (SELECT R.player_id, R.text_id, R.wpm FROM R JOIN t ON R.player_id = t.player_id AND R.text_id = t.text_id
      WHERE t.pos <= 10 AND R.wpm IS NOT NULL),""" + _box_sql("s", "text_id") + """
SELECT f.player_id, f.text_id, race_count, q1, median, q3,
       MIN(s.wpm) FILTER (WHERE s.wpm >= lo_f AND s.wpm <= hi_f) AS whisker_lo,
       MAX(s.wpm) FILTER (WHERE s.wpm >= lo_f AND s.wpm <= hi_f) AS whisker_hi,
       COUNT(*) FILTER (WHERE s.wpm < lo_f OR s.wpm > hi_f) AS outlier_count
FROM f JOIN s ON s.player_id = f.player_id AND s.text_id = f.text_id
GROUP BY f.player_id, f.text_id, race_count, q1, median, q3
"""


def win_rate_after_win(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Win rate after a won race and after any other race; the first race counts as
    after a loss."""
    k = _k(keys)
    scan = race_order_scan(races.select(*k, "race_num", "rank"), k, carry=["rank"])
    prev = F.when(F.col("prev_rank") == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")
    g = scan.withColumn("prev_win", prev).groupBy(*k, "prev_win").agg(
        F.try_divide(F.count_if(F.col("rank") == 1).cast("double"), F.count("rank")).alias("win_rate"))
    label = F.when(F.col("prev_win") == 1, F.lit("After Win")).otherwise(F.lit("After Loss"))
    return g.select(*k, "prev_win", label.alias("condition"), "win_rate")


WIN_RATE_AFTER_WIN_SQL = CLEANED_RACES_CTE + """,
p AS (SELECT player_id, rank,
             CAST(CASE WHEN lag(rank) OVER (PARTITION BY player_id ORDER BY race_num) = 1 THEN 1 ELSE 0 END AS INTEGER) AS prev_win
      FROM R)
SELECT player_id, prev_win, CASE WHEN prev_win = 1 THEN 'After Win' ELSE 'After Loss' END AS condition,
       CAST(COUNT(*) FILTER (WHERE rank = 1) AS DOUBLE) / NULLIF(COUNT(rank), 0) AS win_rate
FROM p GROUP BY player_id, prev_win
"""


def fastest_slowest_races(races: DataFrame, keys: Sequence[str] = KEYS, k_races: int = 5) -> DataFrame:
    """The ``k_races`` fastest and slowest races with a speed; equal speeds go to the
    lower race number first."""
    k = _k(keys)
    rows = races.where(F.col("wpm").isNotNull()).select(*k, "race_num", "wpm")
    fast = top_k(rows, k, [F.col("wpm").desc(), F.col("race_num").asc()], k_races).withColumn("side", F.lit("fastest"))
    slow = top_k(rows, k, [F.col("wpm").asc(), F.col("race_num").asc()], k_races).withColumn("side", F.lit("slowest"))
    cols = [*k, "side", F.col("position").cast("int").alias("position"), "race_num", "wpm"]
    return fast.select(*cols).unionByName(slow.select(*cols))


FASTEST_SLOWEST_RACES_SQL = CLEANED_RACES_CTE + """,
rk AS (SELECT player_id, race_num, wpm,
             row_number() OVER (PARTITION BY player_id ORDER BY wpm DESC, race_num) AS pf,
             row_number() OVER (PARTITION BY player_id ORDER BY wpm ASC, race_num) AS ps
      FROM R WHERE wpm IS NOT NULL)
SELECT player_id, 'fastest' AS side, CAST(pf AS INTEGER) AS position, race_num, wpm FROM rk WHERE pf <= 5
UNION ALL
SELECT player_id, 'slowest' AS side, CAST(ps AS INTEGER) AS position, race_num, wpm FROM rk WHERE ps <= 5
"""


def rest_bin(gap_seconds) -> tuple:
    """(bin_order, label) columns for a gap in seconds; null for a gap of 0 or none."""
    order = F.lit(None).cast("int")
    label = F.lit(None).cast("string")
    for i, (lo, hi, name) in reversed(list(enumerate(REST_BINS, start=1))):
        cond = gap_seconds > lo if hi is None else (gap_seconds > lo) & (gap_seconds <= hi)
        order = F.when(cond, F.lit(i)).otherwise(order)
        label = F.when(cond, F.lit(name)).otherwise(label)
    return order, label


def time_between_races(races: DataFrame, keys: Sequence[str] = KEYS, min_values: int = 5, places: int = 2) -> DataFrame:
    """Mean and deviation of speed by hours of rest before the race, in eight bins;
    bins need ``min_values`` speeds. The first race (gap 0) is in no bin."""
    k = _k(keys)
    scan = time_order_scan(races.select(*k, "race_num", "datetime_utc", "wpm"), k, carry=["datetime_utc"])
    gap = F.coalesce(F.timestamp_diff("SECOND", F.col("prev_datetime_utc"), F.col("datetime_utc")), F.lit(0))
    order, label = rest_bin(gap)
    g = (scan.withColumns({"bin_order": order, "time_bin": label}).where(F.col("bin_order").isNotNull())
         .groupBy(*k, "bin_order", "time_bin").agg(
             F.count("wpm").alias("race_count"), exact_mean("wpm").alias("avg_wpm"),
             exact_stddev("wpm").alias("std_wpm"))
         .where(F.col("race_count") >= min_values))
    return g.select(*k, "bin_order", "time_bin", round_half_even(F.col("avg_wpm"), places).alias("avg_wpm"),
                    "race_count", round_half_even(F.col("std_wpm"), places).alias("std_wpm"))


def _rest_bin_sql(g: str) -> str:
    parts = []
    for i, (lo, hi, name) in enumerate(REST_BINS, start=1):
        cond = f"{g} > {lo}" + ("" if hi is None else f" AND {g} <= {hi}")
        parts.append((cond, i, name))
    order = "CASE " + " ".join(f"WHEN {c} THEN {i}" for c, i, _ in parts) + " END"
    label = "CASE " + " ".join(f"WHEN {c} THEN '{n}'" for c, _, n in parts) + " END"
    return order, label


_ORDER_SQL, _LABEL_SQL = _rest_bin_sql("gap")

TIME_BETWEEN_RACES_SQL = CLEANED_RACES_CTE + f""",
g AS (SELECT player_id, wpm,
             COALESCE(date_diff('second', lag(datetime_utc) OVER (PARTITION BY player_id ORDER BY datetime_utc, race_num),
                                datetime_utc), 0) AS gap FROM R),
b AS (SELECT player_id, wpm, CAST({_ORDER_SQL} AS INTEGER) AS bin_order, {_LABEL_SQL} AS time_bin FROM g)
SELECT player_id, bin_order, time_bin, {q.round2(q.mean('wpm'))} AS avg_wpm, COUNT(wpm) AS race_count,
       {q.round2(q.std('wpm'))} AS std_wpm
FROM b WHERE bin_order IS NOT NULL GROUP BY player_id, bin_order, time_bin HAVING COUNT(wpm) >= 5
"""
