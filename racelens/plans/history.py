"""Per-player history tables that sit under the charts and insights.

Streaks, practice sessions and gaps come from the blocked sequence scans in
:mod:`racelens.operators.sequence`; the rest are grouped aggregates. All of
them take the cleaned race table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racelens.functions.calendar import week_start
from racelens.functions.exact import exact_mean
from racelens.operators.histograms import equal_width_histogram
from racelens.operators.quantiles import nearest_rank
from racelens.operators.sequence import TIME_ORDER, blocked_scan, exact_stddev, race_order_scan, time_order_scan
from racelens.plans import sqltext as q
from racelens.plans.charts import career_stats
from racelens.sources.history import CLEANED_RACES_CTE

KEYS = ("player_id",)
# Nearest-rank levels of the speed percentile table.
PERCENTILE_LEVELS = [0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95]
SESSION_BREAK_SECONDS = 300


def win_streaks(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every maximal run of consecutive wins in race order: first and last race
    number and length. Any other rank, or a null one, ends a run.

    A run id is the running count of non-wins; the wins of one run share it, so
    each streak is one group of a hash aggregate.
    """
    k = list(keys)
    not_win = F.when(F.col("rank") == 1, F.lit(0)).otherwise(F.lit(1)).cast("long")
    scan = race_order_scan(races.select(*k, "race_num", "rank"), k, sums={"nw": not_win})
    return (scan.where(F.col("rank") == 1).groupBy(*k, F.col("cum_nw").alias("_run"))
            .agg(F.min("race_num").alias("start_race_num"), F.max("race_num").alias("end_race_num"),
                 F.count(F.lit(1)).alias("length"))
            .drop("_run"))


WIN_STREAKS_SQL = CLEANED_RACES_CTE + """,
s AS (SELECT player_id, race_num, rank,
             SUM(CASE WHEN rank = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY player_id ORDER BY race_num
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM R)
SELECT player_id, MIN(race_num) AS start_race_num, MAX(race_num) AS end_race_num, COUNT(*) AS length
FROM s WHERE rank = 1 GROUP BY player_id, run
"""


def race_gaps(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Time since the previous race in time order, in whole seconds (null first)."""
    k = list(keys)
    scan = time_order_scan(races.select(*k, "race_num", "datetime_utc"), k, carry=["race_num", "datetime_utc"])
    return scan.select(*k, "race_num", F.col("prev_race_num"),
                       F.timestamp_diff("SECOND", F.col("prev_datetime_utc"), F.col("datetime_utc")).alias("gap_seconds"))


RACE_GAPS_SQL = CLEANED_RACES_CTE + """
SELECT player_id, race_num,
       lag(race_num) OVER w AS prev_race_num,
       date_diff('second', lag(datetime_utc) OVER w, datetime_utc) AS gap_seconds
FROM R WINDOW w AS (PARTITION BY player_id ORDER BY datetime_utc, race_num)
"""


def session_rows(races: DataFrame, keys: Sequence[str] = KEYS,
                 break_seconds: int = SESSION_BREAK_SECONDS) -> DataFrame:
    """Race rows with ``session_no``: a race starting at most ``break_seconds``
    after the previous one continues its session; numbering is per player from 1
    in time order. Also adds ``gap_seconds`` (null at the first race)."""
    k = list(keys)
    first = time_order_scan(races, k, carry=["datetime_utc"], keep_block=True)
    gap = F.timestamp_diff("SECOND", F.col("prev_datetime_utc"), F.col("datetime_utc"))
    fresh = F.when(gap.isNull() | (gap > break_seconds), F.lit(1)).otherwise(F.lit(0)).cast("long")
    marked = first.withColumns({"gap_seconds": gap, "_new": fresh}).drop("ordinal", "prev_datetime_utc")
    second = time_order_scan_on_block(marked, k, {"s": F.col("_new")})
    return second.withColumn("session_no", F.col("cum_s").cast("long")).drop("cum_s", "_new", "ordinal", "_blk")


def time_order_scan_on_block(df: DataFrame, keys: Sequence[str], sums) -> DataFrame:
    """A second time-ordered scan over rows that kept the ``_blk`` column of a first one."""
    return blocked_scan(df, keys, TIME_ORDER, "_blk", sums)


def sessions(races: DataFrame, keys: Sequence[str] = KEYS,
             break_seconds: int = SESSION_BREAK_SECONDS) -> DataFrame:
    """One row per practice session, one-race sessions included."""
    k = list(keys)
    rows = session_rows(races.select(*k, "race_num", "datetime_utc", "wpm"), k, break_seconds)
    order = F.struct(F.col("datetime_utc"), F.col("race_num"))
    return rows.groupBy(*k, "session_no").agg(
        F.min_by("race_num", order).alias("first_race_num"),
        F.max_by("race_num", order).alias("last_race_num"),
        F.min("datetime_utc").alias("started_at"),
        F.max("datetime_utc").alias("ended_at"),
        F.count(F.lit(1)).alias("races"),
        (F.max_by("wpm", order) - F.min_by("wpm", order)).alias("wpm_change"),
    )


def practice_sessions(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Practice sessions: a break of at most five minutes continues a session."""
    return sessions(races, keys)


_SESSION_SQL = """
g AS (SELECT player_id, race_num, datetime_utc, wpm,
             date_diff('second', lag(datetime_utc) OVER w, datetime_utc) AS gap
      FROM R WINDOW w AS (PARTITION BY player_id ORDER BY datetime_utc, race_num)),
sn AS (SELECT *, SUM(CASE WHEN gap IS NULL OR gap > 300 THEN 1 ELSE 0 END) OVER
          (PARTITION BY player_id ORDER BY datetime_utc, race_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          AS session_no FROM g)"""

PRACTICE_SESSIONS_SQL = CLEANED_RACES_CTE + "," + _SESSION_SQL + """
SELECT player_id, CAST(session_no AS BIGINT) AS session_no,
       arg_min_null(race_num, (datetime_utc, race_num)) AS first_race_num,
       arg_max_null(race_num, (datetime_utc, race_num)) AS last_race_num,
       MIN(datetime_utc) AS started_at, MAX(datetime_utc) AS ended_at, COUNT(*) AS races,
       arg_max_null(wpm, (datetime_utc, race_num)) - arg_min_null(wpm, (datetime_utc, race_num)) AS wpm_change
FROM sn GROUP BY player_id, session_no
"""


def speed_percentiles(races: DataFrame, keys: Sequence[str] = KEYS,
                      levels: Sequence[float] = PERCENTILE_LEVELS) -> DataFrame:
    """Nearest-rank speed percentiles: (keys, q, wpm, race_count), each an observed speed."""
    return nearest_rank(races, list(keys), "wpm", list(levels))


SPEED_PERCENTILES_SQL = CLEANED_RACES_CTE + """,
o AS (SELECT player_id, wpm, row_number() OVER (PARTITION BY player_id ORDER BY wpm) - 1 AS i,
             COUNT(*) OVER (PARTITION BY player_id) AS m FROM R WHERE wpm IS NOT NULL),
lv AS (SELECT * FROM (VALUES (0.05), (0.1), (0.25), (0.5), (0.75), (0.9), (0.95)) v(q))
SELECT o.player_id, lv.q, MIN(o.wpm) AS wpm, MIN(o.m) AS race_count
FROM o CROSS JOIN lv WHERE o.i = floor((o.m - 1) * lv.q + 0.5)
GROUP BY o.player_id, lv.q
"""


def text_attempt_summary(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per text (a null text is one group): attempts, mean and best speed, first and
    last attempt by race number with their speed, and first and last race time."""
    k = list(keys)
    return races.groupBy(*k, "text_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        exact_mean("wpm").alias("avg_wpm"),
        F.max("wpm").alias("best_wpm"),
        F.min("race_num").alias("first_race_num"),
        F.max("race_num").alias("last_race_num"),
        F.min_by("wpm", "race_num").alias("first_wpm"),
        F.max_by("wpm", "race_num").alias("last_wpm"),
        F.min("datetime_utc").alias("first_at"),
        F.max("datetime_utc").alias("last_at"),
    )


TEXT_ATTEMPT_SUMMARY_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, text_id, COUNT(*) AS attempts, {q.mean('wpm')} AS avg_wpm, MAX(wpm) AS best_wpm,
       MIN(race_num) AS first_race_num, MAX(race_num) AS last_race_num,
       arg_min_null(wpm, race_num) AS first_wpm, arg_max_null(wpm, race_num) AS last_wpm,
       MIN(datetime_utc) AS first_at, MAX(datetime_utc) AS last_at
FROM R GROUP BY player_id, text_id
"""


def weekly_speed_deviation(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per Monday-starting week with races: count, mean and sample deviation of
    speed, and the date of the week's first race."""
    k = list(keys)
    return races.groupBy(*k, week_start(F.col("datetime_utc")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("races"),
        exact_mean("wpm").alias("avg_wpm"),
        exact_stddev("wpm").alias("std_wpm"),
        F.to_date(F.min("datetime_utc")).alias("first_race_date"),
    )


WEEKLY_SPEED_DEVIATION_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, CAST(date_trunc('week', datetime_utc) AS DATE) AS week_start, COUNT(*) AS races,
       {q.mean('wpm')} AS avg_wpm, {q.std('wpm')} AS std_wpm, CAST(MIN(datetime_utc) AS DATE) AS first_race_date
FROM R GROUP BY player_id, CAST(date_trunc('week', datetime_utc) AS DATE)
"""


def monthly_summary(races: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per calendar month with races: count, mean and deviation of speed, wins, win
    rate over ranked races, and mean accuracy."""
    k = list(keys)
    return races.groupBy(*k, "year_month").agg(
        F.count(F.lit(1)).alias("races"),
        exact_mean("wpm").alias("avg_wpm"),
        exact_stddev("wpm").alias("std_wpm"),
        F.count_if(F.col("rank") == 1).alias("wins"),
        F.try_divide(F.count_if(F.col("rank") == 1).cast("double"), F.count("rank")).alias("win_rate"),
        exact_mean("accuracy").alias("avg_accuracy"),
    )


MONTHLY_SUMMARY_SQL = CLEANED_RACES_CTE + f"""
SELECT player_id, year_month, COUNT(*) AS races, {q.mean('wpm')} AS avg_wpm, {q.std('wpm')} AS std_wpm,
       COUNT(*) FILTER (WHERE rank = 1) AS wins,
       CAST(COUNT(*) FILTER (WHERE rank = 1) AS DOUBLE) / NULLIF(COUNT(rank), 0) AS win_rate,
       {q.mean('accuracy')} AS avg_accuracy
FROM R GROUP BY player_id, year_month
"""


def equal_width_speed_histogram(races: DataFrame, keys: Sequence[str] = KEYS, bins: int = 15) -> DataFrame:
    """Fifteen equal speed bins from the slowest to the fastest race, empty bins included."""
    return equal_width_histogram(races, list(keys), "wpm", bins)


EQUAL_WIDTH_SPEED_HISTOGRAM_SQL = CLEANED_RACES_CTE + """,
sp AS (SELECT player_id, CASE WHEN MIN(wpm) = MAX(wpm) THEN MIN(wpm) - 0.5 ELSE MIN(wpm) END AS lo,
              CASE WHEN MIN(wpm) = MAX(wpm) THEN MAX(wpm) + 0.5 ELSE MAX(wpm) END AS hi
       FROM R WHERE wpm IS NOT NULL GROUP BY player_id),
bn AS (SELECT player_id, CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 15.0) AS bin_lo,
              lo + b * ((hi - lo) / 15.0) AS bin_hi, hi
       FROM sp CROSS JOIN range(1, 16) t(b))
SELECT bn.player_id, bin, bin_lo, bin_hi,
       COUNT(R.wpm) AS race_count
FROM bn LEFT JOIN R ON R.player_id = bn.player_id AND R.wpm >= bn.bin_lo
     AND (R.wpm < bn.bin_hi OR (bn.bin = 15 AND R.wpm <= bn.hi))
GROUP BY bn.player_id, bin, bin_lo, bin_hi
"""


def approx_distinct_texts(races: DataFrame, keys: Sequence[str] = KEYS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct texts per player (HyperLogLog, relative standard error at most
    ``rsd``), with the exact race count. The sketch merges across tasks, so one very
    long history needs no single task; it is as small as the texts it has seen are few."""
    k = list(keys)
    registers_log2 = math.ceil(2 * math.log2(1.04 / rsd))
    return races.groupBy(*k).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("text_id", registers_log2)).cast("double").alias("distinct_texts_estimate"),
        F.count(F.lit(1)).alias("races"),
    )


def approx_speed_percentiles(races: DataFrame, keys: Sequence[str] = KEYS,
                             levels: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate speed percentiles per player from a mergeable quantile sketch;
    each result is an observed speed whose rank is within ``m / accuracy`` of the
    exact one."""
    k = list(keys)
    levels = list(levels)
    est = races.where(F.col("wpm").isNotNull()).groupBy(*k).agg(
        F.percentile_approx("wpm", levels, accuracy).alias("_v"), F.count(F.lit(1)).alias("race_count"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in levels]).alias("q"), F.col("_v").alias("wpm"))
    return (est.select(*k, "race_count", F.explode(pairs).alias("p"))
            .select(*k, F.col("p.q").alias("q"), F.col("p.wpm").alias("wpm"), "race_count"))


def player_form_report(races: DataFrame, window: int = 100) -> DataFrame:
    """One row per player for a dashboard header: the career summary, the mean and
    deviation of speed over the latest ``window`` races, and the consistency score.

    The latest figures are null unless there are ``window`` races, all with a speed.
    """
    by_latest = Window.partitionBy("player_id").orderBy(F.desc("race_num"))
    latest = races.select("player_id", "race_num", "wpm").withColumn("_nth", F.row_number().over(by_latest)).where(
        F.col("_nth") <= window).groupBy("player_id").agg(
        F.count("wpm").alias("_known"), exact_mean("wpm").alias("_mean"), exact_stddev("wpm").alias("_std"))
    spread = races.groupBy("player_id").agg(
        exact_stddev("wpm").alias("_sw"), exact_mean("accuracy").alias("_ma"), exact_stddev("accuracy").alias("_sa"))
    full = F.col("_known") == window
    steady = lambda factor, std, mean: F.greatest(F.lit(0.0), 100.0 - factor * F.try_divide(F.col(std), F.col(mean)))
    known = F.try_divide(F.col("_sw"), F.col("avg_wpm")).isNotNull() & F.try_divide(F.col("_sa"), F.col("_ma")).isNotNull()
    score = (steady(100.0, "_sw", "avg_wpm") + steady(1000.0, "_sa", "_ma")) / 2.0
    return career_stats(races).join(latest, "player_id").join(spread, "player_id").select(
        "player_id", "total_races", "avg_wpm", "best_wpm", "total_wins", "win_pct", "avg_accuracy", "first_race_at", "last_race_at",
        F.when(full, F.col("_mean")).alias("latest_rolling_wpm"), F.when(full, F.col("_std")).alias("latest_rolling_std"),
        F.when(full, F.col("_mean") - F.col("avg_wpm")).alias("latest_minus_career"),
        F.greatest(F.lit(window) - F.col("total_races"), F.lit(0)).cast("long").alias("races_needed"),
        F.when(known, score).alias("consistency_score"))


PLAYER_FORM_REPORT_SQL = CLEANED_RACES_CTE + f"""
, latest AS (
  SELECT player_id, COUNT(wpm) AS known, {q.mean('wpm')} AS mean_wpm, STDDEV_SAMP(wpm) AS std_wpm
  FROM (SELECT * FROM R QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY race_num DESC) <= 100) GROUP BY player_id
), career AS (
  SELECT player_id, COUNT(*) AS total_races, {q.mean('wpm')} AS avg_wpm, MAX(wpm) AS best_wpm,
         COUNT(*) FILTER (WHERE rank = 1) AS total_wins, {q.pct('COUNT(*) FILTER (WHERE rank = 1)', 'COUNT(*)')} AS win_pct,
         COALESCE({q.mean('accuracy')}, 0.0) AS avg_accuracy, MIN(datetime_utc) AS first_race_at, MAX(datetime_utc) AS last_race_at,
         STDDEV_SAMP(wpm) / NULLIF(AVG(wpm), 0) AS cw, STDDEV_SAMP(accuracy) / NULLIF(AVG(accuracy), 0) AS ca
  FROM R GROUP BY player_id
)
SELECT player_id, total_races, avg_wpm, best_wpm, total_wins, win_pct, avg_accuracy, first_race_at, last_race_at,
       CASE WHEN known = 100 THEN mean_wpm END AS latest_rolling_wpm, CASE WHEN known = 100 THEN std_wpm END AS latest_rolling_std,
       CASE WHEN known = 100 THEN mean_wpm - avg_wpm END AS latest_minus_career, greatest(100 - total_races, 0) AS races_needed,
       CASE WHEN cw IS NOT NULL AND ca IS NOT NULL THEN (greatest(0.0, 100 - 100 * cw) + greatest(0.0, 100 - 1000 * ca)) / 2 END
         AS consistency_score
FROM career JOIN latest USING (player_id)
"""
