"""Comparisons between players, between stored and uploaded races, and between what
was known when and what turned out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelens.functions.exact import exact_mean, measured, units
from racelens.operators.joins import rows_of
from racelens.operators.sequence import blocked_scan, frame_mean, race_order_scan, time_block
from racelens.plans import sqltext as q
from racelens.plans.charts import REPORT_NAMES
from racelens.plans.exports import latest_export_races
from racelens.plans.requests import canonical_report, distinct_requests
from racelens.session import stored
from racelens.sources.history import CLEANED_RACES_CTE

#: Bands that one word per minute is divided into when a month's players are ranked.
BANDS = 10
COMPARED = ["wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc"]
CORRECTED = ["wpm", "accuracy", "rank"]
#: Latest races that tell a player's present speed.
FORM_RACES = 100
#: Average races that every text is credited with, so that a few races don't make a text fast or slow.
TEXT_PRIOR = 5


def utc(time: str) -> Column:
    """An instant as UTC wall-clock time, whatever the session's time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.col(time).cast("timestamp_ntz"))


def monthly_leaderboard(races: DataFrame) -> DataFrame:
    """Players ranked by mean speed in each month, and their move since the month before.

    Players without a known speed in a month aren't listed in it. Equal means share a
    position. A month's players are ranked within narrow speed bands, and the bands'
    totals added, so no task sorts a whole month.
    """
    players = stored(races.groupBy("year_month", "player_id").agg(
        F.count(F.lit(1)).alias("races"), exact_mean("wpm").alias("avg_wpm")).where("avg_wpm is not null"), "monthly-speed")
    speeds = players.groupBy("year_month", "avg_wpm").agg(F.count(F.lit(1)).alias("ties")).withColumn(
        "band", F.floor(F.col("avg_wpm") * BANDS))
    first_to_last, before = Window.unboundedPreceding, -1
    month = Window.partitionBy("year_month")
    bands = speeds.groupBy("year_month", "band").agg(F.sum("ties").alias("n")).select(
        "year_month", "band", F.sum("n").over(month).alias("players"),
        F.coalesce(F.sum("n").over(month.orderBy(F.desc("band")).rowsBetween(first_to_last, before)), F.lit(0)).alias("bands_above"))
    in_band = Window.partitionBy("year_month", "band").orderBy(F.desc("avg_wpm")).rowsBetween(first_to_last, before)
    ranked = speeds.withColumn("above", F.coalesce(F.sum("ties").over(in_band), F.lit(0))).join(bands, ["year_month", "band"]).select(
        "year_month", "avg_wpm", "ties", "players", (F.col("bands_above") + F.col("above") + 1).alias("position"))
    by_month = Window.partitionBy("player_id").orderBy("year_month")
    last_month = F.lag("year_month").over(by_month) == F.add_months("year_month", -1)
    slower = F.col("players") - F.col("position") + 1 - F.col("ties")
    return players.join(ranked, ["year_month", "avg_wpm"]).select(
        "year_month", "player_id", "races", "avg_wpm", "players", "position",
        F.try_divide(slower * F.lit(100.0), F.col("players") - 1).alias("faster_than_pct"),
        F.when(last_month, F.lag("position").over(by_month) - F.col("position")).alias("places_gained"))


MONTHLY_LEADERBOARD_SQL = CLEANED_RACES_CTE + f"""
, listed AS (
  SELECT year_month, player_id, COUNT(*) AS races, {q.mean('wpm')} AS avg_wpm FROM R GROUP BY ALL HAVING COUNT(wpm) > 0
), board AS (
  SELECT *, COUNT(*) OVER (PARTITION BY year_month) AS players,
         rank() OVER (PARTITION BY year_month ORDER BY avg_wpm DESC) AS position,
         rank() OVER (PARTITION BY year_month ORDER BY avg_wpm) - 1 AS slower
  FROM listed
)
SELECT b.year_month, b.player_id, b.races, b.avg_wpm, b.players, b.position,
       100.0 * b.slower / NULLIF(b.players - 1, 0) AS faster_than_pct, p.position - b.position AS places_gained
FROM board b LEFT JOIN board p ON p.player_id = b.player_id AND p.year_month = b.year_month - INTERVAL 1 MONTH
"""


def reconcile_exports_with_history(races: DataFrame, parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Races on which a player's uploads and the stored history disagree.

    ``parsed`` and ``loaded`` are the exports with their verdicts and their typed rows. Each
    race counts as its newest upload has it. Only players with an accepted export are
    compared, and stored races later than their latest one are no disagreement.
    """
    accepted = parsed.where("status = 'accepted'").select("export_id", "player_id", "uploaded_at")
    uploads = accepted.groupBy("player_id").agg(F.max(utc("uploaded_at")).alias("latest_upload"))
    exported = latest_export_races(loaded.where("race_num is not null"), accepted)
    kept = races.join(uploads, "player_id").select("player_id", "race_num", *COMPARED, "latest_upload")
    both = kept.withColumn("stored", F.lit(True)).alias("h").join(exported.alias("e"), ["player_id", "race_num"], "full_outer")
    changed = F.filter(F.array(*(F.when(~F.col(f"h.{c}").eqNullSafe(F.col(f"e.{c}")), F.lit(c)) for c in COMPARED)), lambda x: x.isNotNull())
    in_history, in_export = F.col("h.stored").isNotNull(), F.col("e.export_id").isNotNull()
    difference = (F.when(~in_history, "missing_in_history").when(in_export & (F.size(changed) > 0), "changed")
                  .when(~in_export & (F.col("h.datetime_utc") <= F.col("h.latest_upload")), "missing_in_export"))
    found = both.select("player_id", "race_num", difference.alias("difference"), changed.alias("changed_columns"), "e.export_id")
    return found.where("difference is not null").withColumn(
        "changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns")))


def _changes(start: Column, end: Column, **amounts: Column) -> Column:
    """Amounts that count from ``start`` until ``end`` (null: for good), as changes at these times."""
    kinds = {"known": "bigint", "known_units": "decimal(38,0)", "known_speeds": "bigint", "actual": "bigint",
             "actual_units": "decimal(38,0)", "actual_speeds": "bigint", "corrected": "bigint"}

    def change(at: Column, sign: int) -> Column:
        return F.struct(at.alias("at"), *((F.coalesce(amounts[x], F.lit(0)) * sign if x in amounts else F.lit(0)).cast(kind).alias(x)
                                          for x, kind in kinds.items()))

    return (F.when(start.isNull() | (start >= end), F.array().cast("array<struct<at: timestamp_ntz, " + ", ".join(
        f"{x}: {kind}" for x, kind in kinds.items()) + ">>")).when(end.isNull(), F.array(change(start, 1))).otherwise(F.array(change(start, 1), change(end, -1))))


def late_data_impact(requests: DataFrame, history: DataFrame) -> DataFrame:
    """How far later deliveries changed the history that each answered request rested on.

    For every request on stored history: the player's races up to then as known at that
    time, as known today, and how many of them were corrected since. Each delivery is valid
    from its arrival until the next one of its race, so both counts and totals are running
    totals of changes over time. Requests are read off these; no request is joined with
    the races of its player.
    """
    asked = distinct_requests(requests.where("export_id is null")).where(canonical_report(F.col("report")).isNotNull()).select(
        "request_id", "player_id", "requested_at").join(history.select("player_id").distinct(), "player_id", "left_semi")
    rows = rows_of(history, asked.select("player_id").distinct(), ["player_id"], "race_num")
    values = F.max(F.struct("wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc")).alias("v")
    race = Window.partitionBy("player_id", "race_num").orderBy("ingested_at")
    versions = rows.groupBy("player_id", "race_num", "ingested_at").agg(values).select(
        "player_id", "v", utc("ingested_at").alias("since"), F.lead(utc("ingested_at")).over(race).alias("until"),
        F.last("v").over(race.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("final"),
        F.lead(F.lit(True)).over(race).isNull().alias("is_final"))

    def latest(*times: str) -> Column:
        return F.when(~F.array_contains(F.transform(F.array(*times), lambda x: x.isNull()), True), F.greatest(*times))

    never, speed = F.lit(None).cast("timestamp_ntz"), measured("v.wpm")
    has_speed, one = speed.isNotNull().cast("long"), F.lit(1)
    differs = ~F.lit(True)
    for c in CORRECTED:
        differs = differs | ~F.col(f"v.{c}").eqNullSafe(F.col(f"final.{c}"))
    changes = versions.select("player_id", F.explode(F.concat(
        _changes(latest("since", "v.datetime_utc"), F.col("until"), known=one, known_units=units(speed), known_speeds=has_speed),
        _changes(F.when(F.col("is_final"), F.col("v.datetime_utc")), never, actual=one, actual_units=units(speed), actual_speeds=has_speed),
        _changes(F.when(differs, F.greatest(latest("since", "v.datetime_utc"), F.col("final.datetime_utc"))), F.col("until"), corrected=one),
    )).alias("change")).select("player_id", "change.*")
    names = changes.columns[2:]
    changes = changes.groupBy("player_id", "at").agg(*(F.sum(x).alias(x) for x in names))
    line = changes.unionByName(asked.withColumn("at", utc("requested_at")), allowMissingColumns=True).withColumn(
        "asks", F.col("request_id").isNotNull())  # a request sees the changes of its own moment
    line = blocked_scan(line, ["player_id"], ["at", "asks"], time_block("at", 24), {x: F.col(x) for x in names})
    total = lambda x: F.col(f"cum_{x}").cast("long")
    return line.where("asks").select(
        "request_id", "player_id", "requested_at", total("known").alias("known_races"), total("actual").alias("actual_races"),
        total("corrected").alias("corrected_races"), frame_mean(F.col("cum_known_units"), F.col("cum_known_speeds")).alias("known_avg_wpm"),
        frame_mean(F.col("cum_actual_units"), F.col("cum_actual_speeds")).alias("actual_avg_wpm"))


LATE_DATA_IMPACT_SQL = CLEANED_RACES_CTE + rf"""
, asked AS (
  SELECT DISTINCT request_id, player_id, requested_at FROM report_requests
  WHERE export_id IS NULL AND player_id IN (SELECT player_id FROM R)
    AND lower(regexp_replace(report, '^\s+|\s+$', '', 'g')) IN ({', '.join(f"'{x}'" for x in REPORT_NAMES)})
), then_known AS (
  SELECT a.request_id, a.requested_at, h.* FROM asked a JOIN race_history h ON h.player_id = a.player_id AND h.ingested_at <= a.requested_at
  QUALIFY row_number() OVER (PARTITION BY a.request_id, h.race_num
    ORDER BY h.ingested_at DESC, h.wpm DESC NULLS LAST, h.accuracy DESC NULLS LAST, h.rank DESC NULLS LAST,
             h.num_racers DESC NULLS LAST, h.text_id DESC NULLS LAST, h.datetime_utc DESC NULLS LAST) = 1
), k AS (
  SELECT request_id, COUNT(*) AS n, {q.mean('wpm')} AS avg_wpm FROM then_known WHERE datetime_utc <= requested_at GROUP BY request_id
), a AS (
  SELECT request_id, COUNT(*) AS n, {q.mean('wpm')} AS avg_wpm
  FROM asked JOIN R USING (player_id) WHERE datetime_utc <= requested_at GROUP BY request_id
), c AS (
  SELECT request_id, COUNT(*) AS n FROM then_known t JOIN R USING (player_id, race_num)
  WHERE greatest(t.datetime_utc, R.datetime_utc) <= requested_at
    AND (t.wpm IS DISTINCT FROM R.wpm OR t.accuracy IS DISTINCT FROM R.accuracy OR t.rank IS DISTINCT FROM R.rank)
  GROUP BY request_id
)
SELECT request_id, player_id, requested_at, COALESCE(k.n, 0) AS known_races, COALESCE(a.n, 0) AS actual_races,
       COALESCE(c.n, 0) AS corrected_races, k.avg_wpm AS known_avg_wpm, a.avg_wpm AS actual_avg_wpm
FROM asked LEFT JOIN k USING (request_id) LEFT JOIN a USING (request_id) LEFT JOIN c USING (request_id)
"""


def race_speed_forecast(races: DataFrame) -> DataFrame:
    """Forecasts the speed of each player's last tenth of races from all earlier ones.

    The forecast is the player's mean speed over the latest races before those, times how
    fast the text is typed compared with the players' usual speeds. Players without a known
    speed are expected to type like the average race.
    """
    scanned = race_order_scan(races.select("player_id", "race_num", "wpm", "text_id"))
    ahead = F.col("seq_len") - F.floor(F.col("seq_len") / 10) - F.col("ordinal")  # races to learn from that come later
    rows = stored(scanned.select("player_id", "race_num", "wpm", "text_id", ahead.alias("ahead")), "races-in-order")
    past = rows.where("ahead >= 0")
    players = stored(past.groupBy("player_id").agg(
        exact_mean("wpm").alias("usual"), exact_mean(F.when(F.col("ahead") < FORM_RACES, F.col("wpm"))).alias("form")), "player-speeds")
    texts = past.where("text_id is not null and wpm is not null").groupBy("player_id", "text_id").agg(
        F.sum("wpm").alias("speed"), F.count("wpm").alias("n")).join(players.where("usual > 0"), "player_id").groupBy("text_id").agg(
        ((F.sum(F.col("speed") / F.col("usual")) + TEXT_PRIOR) / (F.sum("n") + TEXT_PRIOR)).alias("factor"))
    average = past.agg(exact_mean("wpm")).first()[0] or 0.0
    expected = F.coalesce("form", "usual", F.lit(average)) * F.coalesce("factor", F.lit(1.0))
    return rows.where("ahead < 0").join(players, "player_id", "left").join(texts, "text_id", "left").select(
        "player_id", "race_num", F.col("wpm").alias("actual_wpm"), F.greatest(expected, F.lit(0.0)).alias("predicted_wpm"))
