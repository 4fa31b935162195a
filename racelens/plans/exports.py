"""Jobs over uploaded exports: per-file summaries and the merge into history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.functions.exact import exact_mean, pct
from racelens.sources.exports import parse_exports

MERGED_COLUMNS = ["player_id", "race_num", "wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc",
                  "source", "export_id"]


def export_career_stats(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """The career summary of each accepted export on its own, as shown right after an
    upload; exports without data lines give a row with zero races.

    ``parsed`` is :func:`racelens.sources.exports.parse_exports` output and
    ``loaded`` its typed rows.
    """
    accepted = parsed.where(F.col("status") == "accepted").select("export_id", "player_id")
    stats = loaded.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("total_races"),
        exact_mean("wpm").alias("avg_wpm"),
        F.max("wpm").alias("best_wpm"),
        F.count_if(F.col("rank") == 1).alias("total_wins"),
        exact_mean("accuracy").alias("_acc"),
        F.min("datetime_utc").alias("first_race_at"),
        F.max("datetime_utc").alias("last_race_at"))
    t = accepted.join(stats, "export_id", "left")
    races = F.coalesce(F.col("total_races"), F.lit(0)).cast("long")
    wins = F.coalesce(F.col("total_wins"), F.lit(0)).cast("long")
    return t.select("export_id", "player_id", races.alias("total_races"), "avg_wpm", "best_wpm",
                    wins.alias("total_wins"), F.coalesce(F.col("_acc"), F.lit(0.0)).alias("avg_accuracy"),
                    "first_race_at", "last_race_at", pct(wins, races).alias("win_pct"))


def latest_export_races(loaded: DataFrame, exports: DataFrame) -> DataFrame:
    """For each (player, race number) found in exports, the row from the newest
    upload (ties: the greater export id); within a file the last line wins."""
    uploads = exports.select("export_id", "uploaded_at")
    rows = loaded.join(uploads, "export_id")
    pick = F.max(F.struct("uploaded_at", "export_id", "line_no", "wpm", "accuracy", "rank", "num_racers",
                          "text_id", "datetime_utc")).alias("p")
    best = rows.groupBy("player_id", "race_num").agg(pick)
    return best.select("player_id", "race_num", "p.wpm", "p.accuracy", "p.rank", "p.num_racers", "p.text_id",
                       "p.datetime_utc", F.col("p.export_id").alias("export_id"))


def merge_exports_into_history(races: DataFrame, loaded: DataFrame, exports: DataFrame) -> DataFrame:
    """Upserts export races into the cleaned history by (player, race number).

    A key found in any export takes the newest upload's values; every other key
    keeps its history row, so races missing from a newer export are kept. The
    result depends only on the inputs, not on the order they arrived in.
    """
    e = latest_export_races(loaded, exports)
    h = races.select("player_id", "race_num", "wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc")
    keys = ["player_id", "race_num"]
    values = ["wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc"]
    j = h.alias("h").join(e.alias("e"), keys, "full_outer")
    from_export = F.col("e.export_id").isNotNull()
    return j.select(*keys, *[F.when(from_export, F.col(f"e.{c}")).otherwise(F.col(f"h.{c}")).alias(c) for c in values],
                    F.when(from_export, F.lit("export")).otherwise(F.lit("history")).alias("source"),
                    F.col("e.export_id").alias("export_id"))


def parsed_and_loaded(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    from racelens.sources.exports import loaded_rows
    parsed = parse_exports(exports)
    return parsed, loaded_rows(parsed)
