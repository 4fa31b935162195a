"""Check SQL (DuckDB dialect) for the insight bundles, one query per bundle.

Each restates its bundle's definition over the cleaned race table ``R`` with
plain SQL, for comparison with the DataFrame version.
"""

from racelens.plans import sqltext as q
from racelens.sources.history import CLEANED_RACES_CTE


def _nearest(name: str, source: str, value: str, levels: dict[str, float]) -> str:
    """CTE ``name`` (player_id, <level columns>) of nearest-rank quantiles of ``value``."""
    cols = ", ".join(f"MIN({value}) FILTER (WHERE i = floor((m - 1) * CAST({lv} AS DOUBLE) + 0.5)) AS {col}"
                     for col, lv in levels.items())
    return f"""{name}_o AS (SELECT player_id, {value}, row_number() OVER (PARTITION BY player_id ORDER BY {value}) - 1 AS i,
                     COUNT(*) OVER (PARTITION BY player_id) AS m FROM {source} WHERE {value} IS NOT NULL),
{name} AS (SELECT player_id, {cols} FROM {name}_o GROUP BY player_id)"""


def _only(ok: str, cols: list[str]) -> str:
    return ", ".join(f"CASE WHEN {ok} THEN {c} END AS {c}" for c in cols)


def _status(ok: str) -> str:
    return f"CASE WHEN {ok} THEN 'ok' ELSE 'insufficient_data' END AS status"


SPEED_DISTRIBUTION_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
st AS (SELECT player_id, COUNT(wpm) AS m, {q.mean('wpm')} AS mean_wpm, {q.std('wpm')} AS std_wpm,
              COUNT(*) FILTER (WHERE wpm >= 100) AS races_100_plus, COUNT(*) FILTER (WHERE wpm < 40) AS races_under_40
       FROM R GROUP BY player_id),
{_nearest('qs', 'R', 'wpm', {'p10_wpm': 0.1, 'p90_wpm': 0.9})},
sp AS (SELECT player_id, CASE WHEN MIN(wpm) = MAX(wpm) THEN MIN(wpm) - 0.5 ELSE MIN(wpm) END AS lo,
              CASE WHEN MIN(wpm) = MAX(wpm) THEN MAX(wpm) + 0.5 ELSE MAX(wpm) END AS hi
       FROM R WHERE wpm IS NOT NULL GROUP BY player_id),
bn AS (SELECT player_id, b, lo + (b - 1) * ((hi - lo) / 15.0) AS blo, lo + b * ((hi - lo) / 15.0) AS bhi, hi
       FROM sp CROSS JOIN range(1, 16) t(b)),
hc AS (SELECT bn.player_id, b, blo, bhi, COUNT(R.wpm) AS cnt FROM bn LEFT JOIN R ON R.player_id = bn.player_id
         AND R.wpm >= blo AND (R.wpm < bhi OR (b = 15 AND R.wpm <= bn.hi)) GROUP BY bn.player_id, b, blo, bhi),
md AS (SELECT player_id, blo AS modal_bin_lo, bhi AS modal_bin_hi FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY cnt DESC, b) AS r FROM hc) WHERE r = 1)
SELECT st.player_id, {_status('m > 0')},
       {_only('m > 0', ['mean_wpm', 'std_wpm', 'p10_wpm', 'p90_wpm', 'modal_bin_lo', 'modal_bin_hi', 'races_100_plus', 'races_under_40'])}
FROM st LEFT JOIN qs USING (player_id) LEFT JOIN md USING (player_id)
"""

ACCURACY_DISTRIBUTION_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
t AS (SELECT player_id, COUNT(*) AS n, COUNT(accuracy) AS m, {q.mean('accuracy')} AS mean_accuracy,
             {q.std('accuracy')} AS std_accuracy, MIN(accuracy) AS min_accuracy,
             {q.pct('COUNT(*) FILTER (WHERE accuracy > 0.95)', 'COUNT(*)')} AS pct_above_95,
             COUNT(*) FILTER (WHERE accuracy = 1) AS perfect_races, COUNT(*) FILTER (WHERE accuracy < 0.90) AS races_under_90,
             COUNT(*) FILTER (WHERE accuracy >= 0.90 AND accuracy < 0.95) AS races_90_to_95,
             COUNT(*) FILTER (WHERE accuracy >= 0.95 AND accuracy < 1) AS races_95_to_100
      FROM R GROUP BY player_id)
SELECT player_id, {_status('m > 0')},
       {_only('m > 0', ['mean_accuracy', 'std_accuracy', 'min_accuracy', 'pct_above_95', 'perfect_races', 'races_under_90', 'races_90_to_95', 'races_95_to_100'])}
FROM t
"""

MONTHLY_TREND_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
mo AS (SELECT player_id, year_month, {q.mean('wpm')} AS avg, {q.std('wpm')} AS sd, COUNT(*) AS cnt
       FROM R GROUP BY player_id, year_month),
t AS (SELECT player_id, COUNT(*) AS months,
             arg_min_null(avg, year_month) AS first_month_wpm, arg_max_null(avg, year_month) AS last_month_wpm,
             arg_min(year_month, (-avg, year_month)) FILTER (WHERE avg IS NOT NULL) AS best_month, MAX(avg) AS best_month_wpm,
             arg_min(year_month, (avg, year_month)) FILTER (WHERE avg IS NOT NULL) AS worst_month, MIN(avg) AS worst_month_wpm,
             arg_min(year_month, (sd, year_month)) FILTER (WHERE sd IS NOT NULL) AS steadiest_month, MIN(sd) AS steadiest_std,
             arg_min(year_month, (-cnt, year_month)) AS busiest_month, MAX(cnt) AS busiest_races
      FROM mo GROUP BY player_id),
c AS (SELECT *, CASE WHEN first_month_wpm <> 0 THEN (last_month_wpm - first_month_wpm) * 100.0 / first_month_wpm END AS change_pct
      FROM t)
SELECT player_id, {_status('months >= 2')}, months,
       {_only('months >= 2', ['first_month_wpm', 'last_month_wpm', 'change_pct'])},
       CASE WHEN months >= 2 THEN CASE WHEN change_pct > 0 THEN 'improved' WHEN change_pct < 0 THEN 'declined'
            WHEN change_pct = 0 THEN 'stable' END END AS direction,
       {_only('months >= 2', ['best_month', 'best_month_wpm', 'worst_month', 'worst_month_wpm', 'steadiest_month', 'steadiest_std', 'busiest_month', 'busiest_races'])}
FROM c
"""

DAILY_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
d AS (SELECT player_id, date, COUNT(*) AS cnt, {q.mean('wpm')} AS avg, {q.mean('accuracy')} AS acc
      FROM R GROUP BY player_id, date)
SELECT player_id, 'ok' AS status,
       arg_min(date, (-cnt, date)) AS busiest_day, MAX(cnt) AS busiest_races,
       arg_min(date, (-avg, date)) FILTER (WHERE avg IS NOT NULL) AS fastest_day, MAX(avg) AS fastest_wpm,
       arg_min(date, (avg, date)) FILTER (WHERE avg IS NOT NULL) AS slowest_day, MIN(avg) AS slowest_wpm,
       arg_min(date, (-acc, date)) FILTER (WHERE acc IS NOT NULL) AS most_accurate_day, MAX(acc) AS best_accuracy,
       stddev_samp(avg) AS daily_wpm_std, AVG(cnt) AS races_per_day
FROM d GROUP BY player_id
"""

ROLLING_FORM_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
o AS (SELECT player_id, race_num, wpm, row_number() OVER w AS ordinal, COUNT(*) OVER (PARTITION BY player_id) AS n,
             CASE WHEN COUNT(wpm) OVER w100 = 100 THEN CAST(SUM({q.units('wpm')}) OVER w100 AS DOUBLE) / (100.0 * 1e6) END AS roll,
             CASE WHEN COUNT(wpm) OVER w100 = 100 THEN sqrt(greatest(CAST(100 * SUM({q.units('wpm')} * {q.units('wpm')}) OVER w100
                  - (SUM({q.units('wpm')}) OVER w100) * (SUM({q.units('wpm')}) OVER w100) AS DOUBLE), 0.0) / (100.0 * 99.0 * 1e12)) END AS sd
      FROM R WINDOW w AS (PARTITION BY player_id ORDER BY race_num),
                    w100 AS (PARTITION BY player_id ORDER BY race_num ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)),
t AS (SELECT player_id, MIN(n) AS n, {q.mean('wpm')} AS career_wpm,
             {q.mean('CASE WHEN ordinal > n - 50 THEN wpm END')} AS recent_wpm,
             arg_max_null(roll, ordinal) AS latest_rolling_wpm, arg_max_null(sd, ordinal) AS latest_rolling_std,
             MAX(roll) AS max_rolling_wpm, MIN(roll) AS min_rolling_wpm,
             arg_min(race_num, (-roll, race_num)) FILTER (WHERE roll IS NOT NULL) AS peak_race_num
      FROM o GROUP BY player_id)
SELECT player_id, {_status('n >= 100')}, career_wpm, recent_wpm, CAST(greatest(100 - n, 0) AS BIGINT) AS races_needed,
       {_only('n >= 100', ['latest_rolling_wpm', 'latest_rolling_std'])},
       CASE WHEN n >= 100 THEN latest_rolling_wpm - career_wpm END AS latest_minus_career,
       {_only('n >= 100', ['max_rolling_wpm', 'min_rolling_wpm', 'peak_race_num'])}
FROM t
"""

RANK_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
md AS (SELECT player_id, arg_min(rank, (-cnt, rank)) AS modal_rank, MAX(cnt) AS modal_races
       FROM (SELECT player_id, rank, COUNT(*) AS cnt FROM R WHERE rank IS NOT NULL GROUP BY player_id, rank)
       GROUP BY player_id),
t AS (SELECT player_id, COUNT(*) AS n, COUNT(rank) AS ranked,
             {q.pct('COUNT(*) FILTER (WHERE rank = 1)', 'COUNT(*)')} AS win_pct,
             {q.pct('COUNT(*) FILTER (WHERE rank <= 3)', 'COUNT(*)')} AS top3_pct,
             100.0 - {q.pct('COUNT(*) FILTER (WHERE rank <= 5)', 'COUNT(*)')} AS beyond5_pct,
             AVG(rank) AS mean_rank, MIN(rank) AS best_rank, MAX(rank) AS worst_rank,
             COUNT(*) FILTER (WHERE rank >= 4) AS races_rank_4_plus
      FROM R GROUP BY player_id)
SELECT player_id, {_status('ranked > 0')}, win_pct, top3_pct, beyond5_pct, mean_rank, best_rank, worst_rank,
       modal_rank, modal_races, races_rank_4_plus
FROM t LEFT JOIN md USING (player_id)
"""

HOURLY_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
h AS (SELECT player_id, hour, {q.mean('wpm')} AS avg, {q.mean('accuracy')} AS acc, COUNT(*) AS cnt
      FROM R GROUP BY player_id, hour),
t AS (SELECT player_id, arg_min(hour, (-avg, hour)) FILTER (WHERE avg IS NOT NULL) AS fastest_hour, MAX(avg) AS fastest_wpm,
             arg_min(hour, (avg, hour)) FILTER (WHERE avg IS NOT NULL) AS slowest_hour, MIN(avg) AS slowest_wpm,
             arg_min(hour, (-acc, hour)) FILTER (WHERE acc IS NOT NULL) AS most_accurate_hour, MAX(acc) AS best_accuracy,
             arg_min(hour, (-cnt, hour)) AS busiest_hour, MAX(cnt) AS busiest_races,
             AVG(avg) FILTER (WHERE hour BETWEEN 6 AND 11) AS am, AVG(avg) FILTER (WHERE hour BETWEEN 18 AND 23) AS pm
      FROM h GROUP BY player_id)
SELECT player_id, 'ok' AS status, fastest_hour, fastest_wpm, slowest_hour, slowest_wpm,
       fastest_wpm - slowest_wpm AS hour_spread_wpm, most_accurate_hour, best_accuracy, busiest_hour, busiest_races,
       CASE WHEN pm <> 0 THEN (am - pm) * 100.0 / pm END AS morning_boost_pct
FROM t
"""

SPEED_ACCURACY_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
{_nearest('qs', 'R', 'wpm', {'p75_wpm': 0.75})},
t AS (SELECT R.player_id, COUNT(wpm) AS m,
             {q.mean('CASE WHEN accuracy > 0.95 THEN wpm END')} AS wpm_high_accuracy,
             {q.mean('CASE WHEN accuracy < 0.90 THEN wpm END')} AS wpm_low_accuracy,
             COUNT(*) FILTER (WHERE accuracy = 1) AS perfect_races,
             {q.mean('CASE WHEN accuracy = 1 THEN wpm END')} AS wpm_perfect,
             MIN(qs.p75_wpm) AS p75_wpm, MIN(accuracy) FILTER (WHERE wpm >= qs.p75_wpm) AS min_accuracy_fast,
             covar_samp(wpm, accuracy) AS cv, stddev_samp(CASE WHEN accuracy IS NOT NULL THEN wpm END) AS sw,
             stddev_samp(CASE WHEN wpm IS NOT NULL THEN accuracy END) AS sa
      FROM R LEFT JOIN qs USING (player_id) GROUP BY R.player_id)
SELECT player_id, {_status('m > 0')}, wpm_high_accuracy, wpm_low_accuracy, perfect_races, wpm_perfect, p75_wpm,
       min_accuracy_fast, CASE WHEN sw > 0 AND sa > 0 THEN cv / (sw * sa) END AS wpm_accuracy_corr
FROM t
"""

_STREAKS = """
runs AS (SELECT player_id, rank, SUM(CASE WHEN rank = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY player_id ORDER BY race_num
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM R),
ls AS (SELECT player_id, COALESCE(MAX(len), 0) AS longest_streak FROM (
         SELECT p.player_id, s.len FROM (SELECT DISTINCT player_id FROM R) p LEFT JOIN
           (SELECT player_id, run, COUNT(*) AS len FROM runs WHERE rank = 1 GROUP BY player_id, run) s
           ON p.player_id = s.player_id) GROUP BY player_id)"""

WIN_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
mo AS (SELECT player_id, year_month, CAST(COUNT(*) FILTER (WHERE rank = 1) AS DOUBLE) / NULLIF(COUNT(rank), 0) AS rate
       FROM R GROUP BY player_id, year_month),
mt AS (SELECT player_id, COUNT(*) AS months, arg_min(year_month, (-rate, year_month)) FILTER (WHERE rate IS NOT NULL) AS best_month,
              MAX(rate) AS best_month_rate, arg_min(year_month, (rate, year_month)) FILTER (WHERE rate IS NOT NULL) AS worst_month,
              MIN(rate) AS worst_month_rate FROM mo GROUP BY player_id),
b AS (SELECT player_id, {q.pct('COUNT(*) FILTER (WHERE rank = 1)', 'COUNT(*)')} AS win_pct,
             {q.pct('COUNT(*) FILTER (WHERE rank = 1 AND wpm >= 90)', 'COUNT(*) FILTER (WHERE rank = 1)')} AS fast_win_pct
      FROM R GROUP BY player_id),{_STREAKS}
SELECT player_id, {_status('months >= 2')},
       {_only('months >= 2', ['win_pct', 'best_month', 'best_month_rate', 'worst_month', 'worst_month_rate', 'longest_streak', 'fast_win_pct'])}
FROM b JOIN mt USING (player_id) JOIN ls USING (player_id)
"""

TEXT_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
tx AS (SELECT player_id, text_id, COUNT(*) AS cnt, {q.mean('wpm')} AS avg FROM R GROUP BY player_id, text_id)
SELECT player_id, 'ok' AS status,
       arg_min_null(text_id, (-cnt, text_id IS NULL, text_id)) AS most_tried_text, MAX(cnt) AS most_tried_attempts,
       arg_min_null(text_id, (-avg, text_id IS NULL, text_id)) FILTER (WHERE avg IS NOT NULL) AS fastest_text,
       MAX(avg) AS fastest_text_wpm,
       arg_min_null(text_id, (avg, text_id IS NULL, text_id)) FILTER (WHERE avg IS NOT NULL) AS slowest_text,
       MIN(avg) AS slowest_text_wpm,
       COUNT(*) AS distinct_texts, CAST(SUM(cnt) AS DOUBLE) / COUNT(*) AS attempts_per_text,
       CASE WHEN COUNT(*) FILTER (WHERE cnt >= 2) > 0 AND AVG(avg) <> 0 THEN
         (AVG(avg) FILTER (WHERE cnt >= 2) - AVG(avg)) * 100.0 / AVG(avg) END AS repeat_lift_pct
FROM tx GROUP BY player_id
"""

CONSISTENCY_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
t AS (SELECT player_id, COUNT(wpm) AS m, {q.mean('wpm')} AS mw, {q.std('wpm')} AS sw, {q.mean('accuracy')} AS ma,
             {q.std('accuracy')} AS std_accuracy, COUNT(*) FILTER (WHERE hour < 12) AS morning,
             {q.std('CASE WHEN hour < 12 THEN wpm END')} AS swm
      FROM R GROUP BY player_id),
wk AS (SELECT player_id, CAST(date_trunc('week', datetime_utc) AS DATE) AS wk, COUNT(*) AS cnt, {q.std('wpm')} AS sd,
              CAST(MIN(datetime_utc) AS DATE) AS first_day
       FROM R GROUP BY player_id, CAST(date_trunc('week', datetime_utc) AS DATE) HAVING COUNT(*) >= 2),
ws AS (SELECT player_id, arg_min(wk, (sd, wk)) FILTER (WHERE sd IS NOT NULL) AS steadiest_week, MIN(sd) AS steadiest_week_std,
              arg_min(first_day, (sd, wk)) FILTER (WHERE sd IS NOT NULL) AS steadiest_week_first_race FROM wk GROUP BY player_id),
cv AS (SELECT *, CASE WHEN mw <> 0 THEN sw / mw END AS cvw, CASE WHEN ma <> 0 THEN std_accuracy / ma END AS cva FROM t)
SELECT player_id, {_status('m >= 2')},
       CASE WHEN cvw IS NOT NULL AND cva IS NOT NULL THEN (greatest(0.0, 100.0 - 100.0 * cvw) + greatest(0.0, 100.0 - 1000.0 * cva)) / 2.0 END AS score,
       std_accuracy, steadiest_week, steadiest_week_std, steadiest_week_first_race,
       CASE WHEN morning > 10 AND sw <> 0 THEN (sw - swm) * 100.0 / sw END AS morning_gain_pct
FROM cv LEFT JOIN ws USING (player_id)
"""

ACCURACY_BY_RANK_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
br AS (SELECT player_id, rank, {q.mean('accuracy')} AS acc FROM R WHERE rank IS NOT NULL GROUP BY player_id, rank),
rt AS (SELECT player_id, MAX(rank) AS worst_rank, MAX(acc) FILTER (WHERE rank = 1) AS acc_rank1,
              MAX(acc) FILTER (WHERE rank = 2) AS acc_rank2, arg_max_null(acc, rank) AS acc_worst_rank
       FROM br GROUP BY player_id),
b AS (SELECT player_id, COUNT(rank) AS ranked, COUNT(*) FILTER (WHERE rank = 1) AS wins,
             COUNT(*) FILTER (WHERE rank = 1 AND accuracy >= 0.93) AS wins_acc_93_plus,
             COUNT(*) FILTER (WHERE rank = 1 AND accuracy < 0.90) AS wins_acc_under_90 FROM R GROUP BY player_id)
SELECT player_id, {_status('ranked > 0')}, worst_rank, acc_rank1, acc_rank2, acc_worst_rank,
       (acc_rank1 - acc_worst_rank) * 100.0 AS first_minus_worst_points, wins, wins_acc_93_plus, wins_acc_under_90
FROM b LEFT JOIN rt USING (player_id)
"""

ACCURACY_PROGRESS_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
o AS (SELECT player_id, accuracy, year_month, row_number() OVER (PARTITION BY player_id ORDER BY race_num) AS ordinal,
             COUNT(*) OVER (PARTITION BY player_id) AS n FROM R),
f AS (SELECT *, CAST(least(50, floor(n / 4)) AS BIGINT) AS m FROM o),
late AS (SELECT player_id, accuracy FROM f WHERE ordinal > n - m),
{_nearest('p10', 'late', 'accuracy', {'recent_p10': 0.1})},
t AS (SELECT player_id, MIN(n) AS n, MIN(m) AS m,
             {q.mean('CASE WHEN ordinal <= m THEN accuracy END')} AS early_accuracy,
             {q.mean('CASE WHEN ordinal > n - m THEN accuracy END')} AS recent_accuracy,
             {q.std('CASE WHEN ordinal > n - least(n, 100) THEN accuracy END')} AS tail_sd
      FROM f GROUP BY player_id),
mo AS (SELECT player_id, year_month, {q.mean('accuracy')} AS acc FROM R GROUP BY player_id, year_month),
j AS (SELECT *, (acc - lag(acc) OVER (PARTITION BY player_id ORDER BY year_month)) * 100.0 AS jump FROM mo),
jt AS (SELECT player_id, COUNT(*) AS months, MAX(jump) FILTER (WHERE jump > 0) AS bj,
              arg_min(year_month, (-jump, year_month)) FILTER (WHERE jump > 0) AS bjm FROM j GROUP BY player_id)
SELECT player_id, {_status('m > 0')}, m, early_accuracy, recent_accuracy,
       (recent_accuracy - early_accuracy) * 100.0 AS change_points, recent_p10,
       CASE WHEN months < 2 THEN (recent_accuracy - early_accuracy) * 100.0 ELSE COALESCE(bj, 0.0) END AS best_jump_points,
       CASE WHEN months >= 2 THEN bjm END AS best_jump_month,
       COALESCE(tail_sd < 0.02, false) AS plateau,
       CAST(CASE WHEN COALESCE(tail_sd < 0.02, false) AND n >= 100 THEN n - 100 END AS BIGINT) AS plateau_position
FROM t LEFT JOIN p10 USING (player_id) JOIN jt USING (player_id)
"""

SPEED_BY_RANK_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
wins AS (SELECT player_id, wpm FROM R WHERE rank = 1),
{_nearest('p90', 'wins', 'wpm', {'win_p90_wpm': 0.9})},
br AS (SELECT player_id, rank, {q.mean('wpm')} AS avg FROM R WHERE rank IS NOT NULL GROUP BY player_id, rank),
wr AS (SELECT player_id, arg_max_null(avg, rank) AS worst_rank_wpm FROM br GROUP BY player_id),
t AS (SELECT player_id, COUNT(wpm) FILTER (WHERE rank = 1) AS ws,
             {q.mean('CASE WHEN rank = 1 THEN wpm END')} AS win_mean_wpm, MIN(wpm) FILTER (WHERE rank = 1) AS win_min_wpm,
             {q.mean('CASE WHEN rank = 2 THEN wpm END')} AS second_mean_wpm, MIN(wpm) FILTER (WHERE rank = 2) AS second_min_wpm,
             MAX(wpm) FILTER (WHERE rank = 2) AS second_max_wpm FROM R GROUP BY player_id)
SELECT player_id, {_status('ws > 0')},
       {_only('ws > 0', ['win_mean_wpm', 'win_min_wpm', 'win_p90_wpm', 'second_mean_wpm', 'second_min_wpm', 'second_max_wpm'])},
       CASE WHEN ws > 0 THEN win_mean_wpm - second_mean_wpm END AS win_minus_second,
       CASE WHEN ws > 0 THEN worst_rank_wpm END AS worst_rank_wpm
FROM t LEFT JOIN p90 USING (player_id) LEFT JOIN wr USING (player_id)
"""

FIELD_SIZE_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
s AS (SELECT player_id, num_racers, {q.mean('wpm')} AS avg,
             CAST(COUNT(*) FILTER (WHERE rank = 1) AS DOUBLE) / NULLIF(COUNT(rank), 0) AS rate
      FROM R GROUP BY player_id, num_racers),
t AS (SELECT player_id, arg_min(num_racers, (-avg, num_racers)) FILTER (WHERE avg IS NOT NULL) AS best_size, MAX(avg) AS best_size_wpm,
             MAX(avg) FILTER (WHERE num_racers = 1) AS solo_wpm, AVG(avg) FILTER (WHERE num_racers >= 5) AS large_field_wpm,
             arg_min(num_racers, (-rate, num_racers)) FILTER (WHERE rate IS NOT NULL) AS best_win_size, MAX(rate) AS best_rate,
             MAX(avg) FILTER (WHERE num_racers = 2) AS two_player_wpm, MAX(rate) FILTER (WHERE num_racers = 2) AS two_rate
      FROM s GROUP BY player_id)
SELECT player_id, 'ok' AS status, CAST(best_size - 1 AS BIGINT) AS best_opponents, best_size_wpm, solo_wpm,
       CASE WHEN solo_wpm <> 0 THEN (best_size_wpm - solo_wpm) * 100.0 / solo_wpm END AS solo_gap_pct,
       large_field_wpm, CAST(best_win_size AS BIGINT) AS best_win_size, best_rate * 100.0 AS best_win_pct,
       two_player_wpm, two_rate * 100.0 AS two_player_win_pct
FROM t
"""

LEARNING_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
tx AS (SELECT player_id, text_id, COUNT(*) AS attempts, arg_min_null(wpm, race_num) AS first_wpm,
              arg_max_null(wpm, race_num) AS last_wpm, SUM({q.units('wpm')}) AS su, COUNT(wpm) AS c,
              {q.mean('wpm')} AS avg
       FROM R WHERE text_id IS NOT NULL GROUP BY player_id, text_id),
g AS (SELECT *, CASE WHEN first_wpm <> 0 THEN (last_wpm - first_wpm) * 100.0 / first_wpm END AS gain FROM tx),
t AS (SELECT player_id, COUNT(*) FILTER (WHERE attempts >= 5) AS familiar_texts,
             AVG(gain) FILTER (WHERE attempts >= 5) AS mean_gain_pct, MAX(gain) FILTER (WHERE attempts >= 5) AS max_gain_pct,
             CAST(SUM(su) FILTER (WHERE attempts >= 5) AS DOUBLE) / NULLIF(CAST(SUM(c) FILTER (WHERE attempts >= 5) AS DOUBLE) * 1e6, 0) AS familiar_wpm,
             {q.mean('first_wpm')} AS first_attempt_wpm,
             AVG(avg) FILTER (WHERE attempts BETWEEN 8 AND 12) AS peak_band_wpm
      FROM g GROUP BY player_id)
SELECT player_id, {_status('familiar_texts > 0')},
       {_only('familiar_texts > 0', ['familiar_texts', 'mean_gain_pct', 'max_gain_pct', 'familiar_wpm'])},
       first_attempt_wpm, CASE WHEN familiar_texts > 0 THEN peak_band_wpm END AS peak_band_wpm
FROM t
"""

MOST_RACED_TEXTS_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
tx AS (SELECT player_id, text_id, COUNT(*) AS cnt, {q.mean('wpm')} AS avg FROM R GROUP BY player_id, text_id),
tp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY cnt DESC, text_id ASC NULLS LAST) AS pos
                      FROM tx) WHERE pos <= 10),
{_nearest('qs', 'R', 'wpm', {'p75': 0.75, 'p25': 0.25})},
tt AS (SELECT tp.player_id, AVG(cnt) AS top10_mean_attempts, MAX(avg) FILTER (WHERE pos = 1) AS top_text_wpm,
              AVG(cnt) FILTER (WHERE avg > p75) AS fast_text_attempts, AVG(cnt) FILTER (WHERE avg < p25) AS slow_text_attempts
       FROM tp LEFT JOIN qs USING (player_id) GROUP BY tp.player_id),
dt AS (SELECT player_id, COUNT(*) AS distinct_texts, SUM(cnt) AS n FROM tx GROUP BY player_id)
SELECT player_id, 'ok' AS status, top10_mean_attempts, top_text_wpm, fast_text_attempts, slow_text_attempts,
       distinct_texts, {q.pct('n - distinct_texts', 'n')} AS repeat_rate_pct
FROM dt LEFT JOIN tt USING (player_id)
"""

MOMENTUM_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
p AS (SELECT player_id, rank, wpm, accuracy, row_number() OVER w AS ordinal, lag(rank) OVER w AS prev FROM R
      WINDOW w AS (PARTITION BY player_id ORDER BY race_num)),
f AS (SELECT *, ordinal > 1 AND COALESCE(prev = 1, false) AS aw, ordinal > 1 AND NOT COALESCE(prev = 1, false) AS al FROM p),
t AS (SELECT player_id, COUNT(*) FILTER (WHERE aw) AS naw,
             {q.mean('CASE WHEN aw THEN wpm END')} AS wpm_after_win,
             {q.mean('CASE WHEN aw THEN accuracy END')} AS accuracy_after_win,
             {q.pct('COUNT(*) FILTER (WHERE aw AND rank = 1)', 'COUNT(*) FILTER (WHERE aw)')} AS win_pct_after_win,
             {q.pct('COUNT(*) FILTER (WHERE al AND rank = 1)', 'COUNT(*) FILTER (WHERE al)')} AS win_pct_after_loss,
             {q.mean('wpm')} AS cw, {q.mean('accuracy')} AS ca FROM f GROUP BY player_id),{_STREAKS}
SELECT player_id, {_status('naw > 0')}, {_only('naw > 0', ['wpm_after_win', 'accuracy_after_win', 'win_pct_after_win'])},
       CASE WHEN naw > 0 THEN wpm_after_win - cw END AS wpm_vs_career,
       CASE WHEN naw > 0 THEN accuracy_after_win > ca END AS accuracy_beats_career,
       CASE WHEN naw > 0 THEN win_pct_after_loss END AS win_pct_after_loss, longest_streak
FROM t JOIN ls USING (player_id)
"""

EXTREMES_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
{_nearest('qs', 'R', 'wpm', {'p5': 0.05, 'p10': 0.1, 'p90': 0.9, 'p95': 0.95})},
t AS (SELECT R.player_id, COUNT(wpm) AS m, MAX(wpm) AS max_wpm, MIN(wpm) AS min_wpm, MIN(p5) AS p5, MIN(p10) AS p10,
             MIN(p90) AS p90, MIN(p95) AS p95, COUNT(*) FILTER (WHERE wpm >= p95) AS races_at_or_above_p95,
             COUNT(*) FILTER (WHERE wpm <= p5) AS races_at_or_below_p5, {q.mean('wpm')} AS mn, {q.std('wpm')} AS sd
      FROM R LEFT JOIN qs USING (player_id) GROUP BY R.player_id)
SELECT player_id, {_status('m > 0')}, {_only('m > 0', ['max_wpm', 'min_wpm'])},
       CASE WHEN m > 0 THEN max_wpm - min_wpm END AS range_wpm,
       {_only('m > 0', ['p5', 'p10', 'p90', 'p95', 'races_at_or_above_p95', 'races_at_or_below_p5'])},
       CASE WHEN m > 0 AND sd IS NOT NULL THEN min_wpm < mn - 2.0 * sd END AS min_is_outlier
FROM t
"""

REST_SESSION_INSIGHTS_SQL = CLEANED_RACES_CTE + f""",
g AS (SELECT player_id, race_num, datetime_utc, wpm,
             date_diff('second', lag(datetime_utc) OVER w, datetime_utc) AS gap FROM R
      WINDOW w AS (PARTITION BY player_id ORDER BY datetime_utc, race_num)),
sn AS (SELECT *, SUM(CASE WHEN gap IS NULL OR gap > 300 THEN 1 ELSE 0 END) OVER (PARTITION BY player_id
          ORDER BY datetime_utc, race_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g),
t AS (SELECT player_id, COUNT(*) AS n, AVG(gap) / 60.0 AS mean_gap_min,
             {q.mean('CASE WHEN gap < 300 THEN wpm END')} AS wpm_after_short,
             {q.mean('CASE WHEN gap BETWEEN 900 AND 1800 THEN wpm END')} AS wpm_after_medium,
             {q.mean('CASE WHEN gap >= 7200 THEN wpm END')} AS wpm_after_long FROM g GROUP BY player_id),
ss AS (SELECT player_id, COUNT(*) AS sessions, AVG(len) AS mean_session_races, AVG(chg) AS mean_session_change FROM (
         SELECT player_id, session, COUNT(*) AS len,
                arg_max_null(wpm, (datetime_utc, race_num)) - arg_min_null(wpm, (datetime_utc, race_num)) AS chg
         FROM sn GROUP BY player_id, session HAVING COUNT(*) >= 2) GROUP BY player_id),
dy AS (SELECT player_id, {q.mean('first')} AS daily_first_wpm, AVG(avg) AS daily_mean_wpm FROM (
         SELECT player_id, date, arg_min_null(wpm, race_num) AS first, {q.mean('wpm')} AS avg FROM R GROUP BY player_id, date)
       GROUP BY player_id)
SELECT player_id, {_status('n >= 2')}, mean_gap_min, wpm_after_short, wpm_after_medium, wpm_after_long,
       CAST(COALESCE(sessions, 0) AS BIGINT) AS sessions, mean_session_races, mean_session_change,
       daily_first_wpm, daily_mean_wpm
FROM t LEFT JOIN ss USING (player_id) LEFT JOIN dy USING (player_id)
"""
