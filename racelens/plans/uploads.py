"""Uploaded exports applied to stored tables, each upload once.

The tables (:class:`racelens.sources.stored.StoredTables`) are ``uploads`` (the verdict on each
export), ``loaded`` (its race rows), ``quarantine`` (rejected files), ``history`` (the current
race rows of every player) and ``players`` (their career summaries). All change in one commit, so
a stopped job neither loses nor repeats an upload when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racelens.functions.exact import measured, units
from racelens.operators.sequence import frame_mean
from racelens.plans.charts import career_stats
from racelens.session import stored
from racelens.sources.exports import loaded_rows, parse_exports, quarantined
from racelens.sources.stored import StoredTables

VALUES = ["wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc"]
HISTORY = ["player_id", "race_num", *VALUES, "source", "export_id", "uploaded_at", "line_no"]


def _latest(rows: DataFrame) -> DataFrame:
    """The current row of each race: that of the newest upload (then the greater export id, the later
    line), else the one from the race log."""
    order = ["uploaded_at", "export_id", "line_no"]
    found = rows.groupBy("player_id", "race_num").agg(F.max(F.struct(*order, *VALUES, "source")).alias("row"))
    return found.select("player_id", "race_num", "row.*").select(*HISTORY)


def _from_log(races: DataFrame) -> DataFrame:
    return races.select("player_id", "race_num", *VALUES, F.lit("history").alias("source"), F.lit(None).cast("long").alias("export_id"),
                        F.lit(None).cast("timestamp").alias("uploaded_at"), F.lit(None).cast("long").alias("line_no"))


def apply_exports(tables: StoredTables, exports: DataFrame, races: DataFrame, done=None) -> None:
    """Applies those of ``exports`` that ``tables`` don't have yet, in one commit.

    The first commit also takes in ``races``, the cleaned race log. Later ones read and write only
    the buckets of the players whose uploads were accepted. ``done`` is kept with the commit.
    """
    known = tables.read("uploads")
    parsed = parse_exports(exports if known is None else exports.join(known.select("export_id"), "export_id", "left_anti"))
    parsed = stored(parsed, "parsed-exports")
    loaded = tables.lay("loaded", loaded_rows(parsed).join(parsed.select("export_id", "uploaded_at"), "export_id"))
    new = loaded.rows.select("player_id", "race_num", *VALUES, F.lit("export").alias("source"), "export_id", "uploaded_at", "line_no")
    touched = None if known is None else tables.touched(loaded.rows)
    before = stored(_from_log(races), "logged-races") if known is None else tables.read("history", touched)
    # Only players with new uploads have races to merge; there is one row for each of them.
    players = F.broadcast(new.select(F.col("player_id").alias("uploader")).distinct())
    own = F.col("player_id").eqNullSafe(F.col("uploader"))
    merged = _latest(before.join(players, own, "left_semi").unionByName(new))
    history = tables.lay("history", merged.unionByName(before.join(players, own, "left_anti")))
    tables.commit(
        added={"uploads": parsed.select("export_id", "player_id", "uploaded_at", "status", "reason", "data_lines"),
               "quarantine": quarantined(parsed), "loaded": loaded},
        replaced={"history": (history, touched),
                  "players": (career_stats(history.rows.withColumns({c: measured(c) for c in ("wpm", "accuracy")})), touched)},
        done=done)


def apply_all_exports(tables: StoredTables, exports: DataFrame, races: DataFrame, commits: int = 1) -> None:
    """Applies ``exports`` in so many commits; after a stop, run it again to go on with the rest."""
    for i in range(commits):
        apply_exports(tables, exports.where(F.pmod(F.xxhash64("export_id"), F.lit(commits)) == i), races)


def upload_changes(races: DataFrame, loaded: DataFrame, accepted: DataFrame) -> DataFrame:
    """What each accepted export changed when the player's exports were applied in order of upload.

    ``accepted`` has ``export_id``, ``player_id`` and ``uploaded_at``; ``loaded`` the exports' race
    rows. Returns the export's new, changed and unchanged races, the player's stored races
    afterwards, and the mean speed before and after.
    """
    values = F.struct(*VALUES)
    lines = loaded.where("race_num IS NOT NULL").groupBy("export_id", "race_num").agg(F.max_by(values, "line_no").alias("now"))
    # Only players with uploads have changes to report.
    uploaders = F.broadcast(accepted.select("player_id").distinct())
    log = races.where("race_num IS NOT NULL").join(uploaders, "player_id", "left_semi").select("player_id", "race_num", values.alias("now"))
    versions = log.unionByName(lines.join(accepted, "export_id"), allowMissingColumns=True)
    upload = ["uploaded_at", "export_id"]
    before = F.lag("now").over(Window.partitionBy("player_id", "race_num").orderBy(*[F.col(x).asc_nulls_first() for x in upload]))
    speed = lambda row: F.coalesce(units(f"{row}.wpm"), F.lit(0))
    known = lambda row: F.coalesce(measured(f"{row}.wpm").isNotNull(), F.lit(False)).cast("long")
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}"))
    is_new = F.col("before").isNull()
    # The race log counts as an upload before all others, without an id.
    counts = versions.withColumn("before", before).groupBy("player_id", "export_id").agg(
        F.count_if(is_new).alias("races_added"), F.count_if(~is_new & ~same).alias("races_changed"), F.count_if(~is_new & same).alias("races_unchanged"),
        F.sum(speed("now") - speed("before")).alias("units"), F.sum(known("now") - known("before")).alias("speeds"))
    uploads = accepted.join(counts.drop("player_id"), "export_id", "left").unionByName(
        counts.where("export_id IS NULL"), allowMissingColumns=True).fillna(0, ["races_added", "races_changed", "races_unchanged", "speeds"])
    order = Window.partitionBy("player_id").orderBy(*[F.col(x).asc_nulls_first() for x in upload])
    so_far, earlier = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    mean = lambda window: frame_mean(F.sum("units").over(window), F.sum("speeds").over(window))
    return uploads.select("export_id", "player_id", "uploaded_at", "races_added", "races_changed", "races_unchanged",
                          F.sum("races_added").over(so_far).alias("total_races"), mean(earlier).alias("avg_wpm_before"),
                          mean(so_far).alias("avg_wpm_after")).where("export_id IS NOT NULL")
