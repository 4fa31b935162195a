"""Reports kept current while race-history rows stream in.

Rows may arrive late by any amount, and a later delivery of a race replaces the
earlier one (the cleaning rule of :mod:`racelens.sources.history`). The rows lie
in buckets of players (:mod:`racelens.sources.stored`), so a batch reads only the
buckets of its own players, and its results and its progress appear in one commit.

Monthly speed changes by what the races of the batch add, less what their earlier
deliveries had added. Exact integer totals make this independent of how rows were
batched. The career summary, where a correction can lower a best speed, is computed
anew for the buckets of the batch. A new, moved or corrected race can extend, join or
split only the practice sessions around it, so only these are built anew.

Few races come more than once. A batch first finds these by hashes of the race keys, so
that all other rows need not be shuffled to find their current values.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from racelens.functions.exact import TOTAL, units
from racelens.operators.joins import gathered
from racelens.operators.sequence import blocked_scan, frame_mean, time_block
from racelens.plans.charts import career_stats
from racelens.plans.history import SESSION_BREAK_SECONDS, sessions
from racelens.session import stored
from racelens.sources.history import HISTORY_COLUMNS, among, clean_race_history, clean_repeated, repeated_races
from racelens.sources.stored import StoredTables

HISTORY_SCHEMA = ("player_id bigint, race_num bigint, wpm double, accuracy double, rank bigint, "
                  "num_racers bigint, text_id bigint, datetime_utc timestamp_ntz, ingested_at timestamp")
RACES, MONTHS, CAREERS, SESSIONS = "races", "months", "careers", "sessions"
RACE_KEY = ["player_id", "race_num"]
#: Sessions are numbered in blocks of about a month.
SESSION_BLOCK_HOURS = 720


def history_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Race-history rows as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(HISTORY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


class Batch(NamedTuple):
    """``before``: stored rows. ``rows``: new ones, one for each race. ``prior``: those of ``before`` whose
    race is among the new ones. ``repeated``: the races with several rows (:func:`repeated_races`)."""

    before: DataFrame
    rows: DataFrame
    prior: DataFrame
    repeated: DataFrame


def _handler(root: str, update, by_time: bool = False):
    """Keeps the current row of every race below ``root``, and what ``update`` derives from it.

    ``update(tables, batch, touched)`` gets the stored rows of the touched buckets and the new ones
    (:class:`Batch`), and returns the tables to replace in these buckets. A replayed batch changes nothing.
    With ``by_time``, all stored rows of a race have the same race time, so that ``update`` may
    read a stretch of time and still find the latest row of each race in it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = StoredTables(batch.sparkSession, root)
        if tables.done is not None and tables.done >= batch_id:
            return
        laid = tables.lay(RACES, clean_repeated(batch, repeated_races(batch), as_delivered=True).select(*HISTORY_COLUMNS))
        rows = laid.rows
        touched = tables.touched(rows)
        before = tables.read(RACES, touched)
        before = rows.where("false") if before is None else before
        repeated = repeated_races(before.unionByName(rows))
        again = stored(among(rows, repeated), "races-again")
        prior = stored(among(before, repeated).join(again.select(RACE_KEY), RACE_KEY, "left_semi"), "earlier-deliveries")
        new = Batch(before, rows, prior, repeated)
        derived = {name: (table, touched) for name, table in update(tables, new, touched).items()}
        # New rows lie beside the ones they correct until a bucket has many pieces.
        crowded = set(tables.crowded(RACES, touched))
        if by_time:
            moved = prior.alias("old").join(again.alias("new"), RACE_KEY).where("old.datetime_utc <> new.datetime_utc")
            crowded.update(tables.touched(moved.select("player_id")))
        if crowded:
            whole = tables.read(RACES, crowded).unionByName(rows.where(tables.bucket().isin(crowded)))
            derived[RACES] = clean_race_history(whole, as_delivered=True).select(*HISTORY_COLUMNS), crowded
        tables.commit(added={RACES: laid}, replaced=derived, done=batch_id)
    return handle


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _monthly(tables: StoredTables, new: Batch, touched: list[int]) -> dict[str, DataFrame]:
    signed = clean_race_history(new.prior).withColumn("sign", F.lit(-1)).unionByName(
        clean_repeated(new.prior.unionByName(new.rows), new.repeated).withColumn("sign", F.lit(1)))
    s = F.col("sign")
    months = signed.groupBy("player_id", "year_month").agg(
        F.sum(s).cast("long").alias("races"),
        F.sum(F.coalesce(units("wpm"), F.lit(0)) * s).cast(TOTAL).alias("wpm_units"),
        F.sum(F.when(F.col("wpm").isNotNull(), s).otherwise(0)).cast("long").alias("speeds"))
    old = tables.read(MONTHS, touched)
    if old is not None:
        months = old.unionByName(months).groupBy("player_id", "year_month").agg(
            F.sum("races").alias("races"), F.sum("wpm_units").cast(TOTAL).alias("wpm_units"), F.sum("speeds").alias("speeds"))
    return {MONTHS: months.where("races > 0")}


def start_monthly_speed(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps per-player monthly race counts and mean speed under ``root``."""
    return _start(stream, _handler(root, _monthly), checkpoint, trigger, "monthly_speed")


def read_monthly_speed(spark: SparkSession, root: str) -> DataFrame:
    """The monthly table after every committed batch."""
    return StoredTables(spark, root).read(MONTHS).select(
        "player_id", "year_month", "races", frame_mean(F.col("wpm_units"), F.col("speeds")).alias("avg_wpm"))


def _careers(tables: StoredTables, new: Batch, touched: list[int]) -> dict[str, DataFrame]:
    """Computes the summaries anew from all rows of the touched buckets."""
    return {CAREERS: career_stats(clean_repeated(new.before.unionByName(new.rows), new.repeated))}


def start_career_stats(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps every player's career summary under ``root``."""
    return _start(stream, _handler(root, _careers), checkpoint, trigger, "career_stats")


def read_career_stats(spark: SparkSession, root: str) -> DataFrame:
    """The career summary after every committed batch."""
    return StoredTables(spark, root).read(CAREERS)


def _hours(start: str, end: str, slack: int) -> Column:
    """The hours that a stretch of time touches when it is ``slack`` seconds longer on both sides."""
    hour = lambda at, seconds: F.floor((F.unix_seconds(F.to_timestamp(at)) + seconds) / 3600)
    return F.explode(F.sequence(hour(start, -slack), hour(end, slack)))


def _grouped(races: DataFrame) -> DataFrame:
    """The sessions of ``races``, which are shuffled once for it; kept as a table."""
    with gathered(races, ["player_id"]) as parts:
        return stored(reduce(DataFrame.unionByName, [sessions(part) for part in parts]).drop("session_no"), "sessions")


def _sessions_near(tables: StoredTables, new: Batch, touched: list[int]) -> dict[str, DataFrame]:
    seen = [*RACE_KEY, "datetime_utc", "wpm"]
    prior = stored(clean_race_history(new.prior), "earlier-races")
    now = clean_repeated(prior.select(*HISTORY_COLUMNS).unionByName(new.rows), new.repeated).select(*seen)
    was = prior.select(*RACE_KEY, F.col("datetime_utc").alias("old_time"), F.col("wpm").alias("old_wpm"))
    # A race delivered again without a change touches no session.
    same = F.col("datetime_utc").eqNullSafe(F.col("old_time")) & F.col("wpm").eqNullSafe(F.col("old_wpm"))
    now = stored(now.join(was, RACE_KEY, "left").withColumn("changed", ~same).drop("old_wpm"), "changed-races")
    old = tables.read(SESSIONS, touched)
    if old is None:
        return {SESSIONS: _grouped(now.select(*seen))}
    times = now.where("changed").select("player_id", F.explode(F.array("datetime_utc", "old_time")).alias("at")).where("at IS NOT NULL")
    away = lambda one, other: F.timestamp_diff("SECOND", F.col(one), F.col(other))
    near = old.withColumn("hour", _hours("started_at", "ended_at", SESSION_BREAK_SECONDS)).join(
        times.distinct().withColumn("hour", _hours("at", "at", 0)), ["player_id", "hour"])
    near = near.where((away("at", "started_at") <= SESSION_BREAK_SECONDS) & (away("ended_at", "at") <= SESSION_BREAK_SECONDS))
    near = stored(near.select("player_id", "started_at", "ended_at").distinct(), "near-sessions")
    first, last = near.agg(F.min("started_at"), F.max("ended_at")).first()
    others = new.before.where(F.col("datetime_utc").between(F.lit(first), F.lit(last))).join(prior.select(RACE_KEY), RACE_KEY, "left_anti")
    still = clean_repeated(others, new.repeated).select(*seen).unionByName(now.where("not changed").select(*seen))
    inside = still.withColumn("hour", _hours("datetime_utc", "datetime_utc", 0)).join(
        near.withColumn("hour", _hours("started_at", "ended_at", 0)), ["player_id", "hour"]).where("datetime_utc between started_at and ended_at")
    rebuilt = _grouped(stored(inside.select(*seen).unionByName(now.where("changed").select(*seen)), "races-to-group"))
    return {SESSIONS: rebuilt.unionByName(old.join(near, ["player_id", "started_at"], "left_anti"))}


def start_practice_sessions(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps practice sessions under ``root``."""
    return _start(stream, _handler(root, _sessions_near, by_time=True), checkpoint, trigger, "practice_sessions")


def read_practice_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions after every committed batch, numbered in time order."""
    found = StoredTables(spark, root).read(SESSIONS)
    numbered = blocked_scan(found, ["player_id"], ["started_at"], time_block("started_at", SESSION_BLOCK_HOURS))
    return numbered.select("player_id", F.col("ordinal").alias("session_no"), *[c for c in found.columns if c != "player_id"])
