"""The delivered race log and the cleaned race table every analysis reads.

The warehouse receives race results more than once: exact copies, and later
corrections of the same race under a later ``ingested_at``. Cleaning keeps one
row per (player_id, race_num): the latest delivery, then the greatest wpm
(nulls lowest), then the greatest accuracy; remaining columns break any further
tie so the choice never depends on row order. Values stay as delivered.

Rows first meet by race key and are reduced there, so tasks don't care how many races
one player has. Few races come more than once: reducing before that would sort every
row twice and spill where a file holds many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.functions.calendar import with_calendar
from racelens.functions.exact import measured
from racelens.session import stored

PLAYER = "player_id"
RACE_COLUMNS = ["race_num", "wpm", "accuracy", "rank", "num_racers", "text_id", "datetime_utc"]
HISTORY_COLUMNS = [PLAYER, *RACE_COLUMNS, "ingested_at"]
CLEAN_COLUMNS = [PLAYER, *RACE_COLUMNS, "ingested_at", "year_month", "date", "hour",
                 "day_of_week", "win", "deliveries"]
# Race numbers per block when a long history is cut into pieces.
RACE_BLOCK = 4096


def read_race_history(spark: SparkSession, path: str) -> DataFrame:
    """Reads the delivered race log (Parquet) with only its known columns."""
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def clean_race_history(history: DataFrame, as_delivered: bool = False) -> DataFrame:
    """One valid row per player and race number, with calendar and win columns.

    ``deliveries`` counts the delivered rows of each race. A speed or accuracy that no
    analysis can use (NaN, infinite, or 10^24 and more) is null unless ``as_delivered``.
    """
    pick = F.max(F.struct(
        F.col("ingested_at"), F.col("wpm"), F.col("accuracy"), F.col("rank"),
        F.col("num_racers"), F.col("text_id"), F.col("datetime_utc"),
    )).alias("latest")
    latest = (history.select(*HISTORY_COLUMNS).repartition(PLAYER, "race_num").groupBy(PLAYER, "race_num")
              .agg(pick, F.count(F.lit(1)).alias("deliveries")))
    flat = latest.select(
        PLAYER, "race_num", "latest.wpm", "latest.accuracy", "latest.rank",
        "latest.num_racers", "latest.text_id", "latest.datetime_utc", "latest.ingested_at",
        "deliveries",
    )
    return _finished(flat, as_delivered)


def _finished(flat: DataFrame, as_delivered: bool) -> DataFrame:
    if not as_delivered:
        flat = flat.withColumns({c: measured(c) for c in ("wpm", "accuracy")})
    return with_calendar(flat).select(*CLEAN_COLUMNS)


def _race_hash():
    return F.xxhash64(PLAYER, "race_num")


def repeated_races(history: DataFrame) -> DataFrame:
    """Hashes (``race``) of the races with several rows, and perhaps of a few others; kept as a table.

    Only hashes are shuffled. As few races come twice, joins with the table usually broadcast it."""
    hashes = history.select(_race_hash().alias("race")).repartition("race")
    return stored(hashes.groupBy("race").agg(F.count("*").alias("n")).where("n > 1").select("race"), "repeated-races")


def among(history: DataFrame, races: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose race is among those of :func:`repeated_races` (``left_anti``: is not)."""
    return history.withColumn("race", _race_hash()).join(races, "race", how).drop("race")


def clean_repeated(history: DataFrame, repeated: DataFrame, as_delivered: bool = False) -> DataFrame:
    """:func:`clean_race_history`, shuffling only the races that may have several rows (:func:`repeated_races`)."""
    single = among(history, repeated, "left_anti").select(*HISTORY_COLUMNS).withColumn("deliveries", F.lit(1).cast("long"))
    return _finished(single, as_delivered).unionByName(clean_race_history(among(history, repeated), as_delivered))


def cleaned_races(spark: SparkSession, history_path: str) -> DataFrame:
    """Reads and cleans the race log in one step."""
    return clean_race_history(read_race_history(spark, history_path))


def write_race_table(races: DataFrame, path: str, buckets: int = 64, mode: str = "error") -> None:
    """Writes a race table partitioned by player.

    Players are hashed into ``buckets`` folders, so a lookup of one player reads
    one folder. Within a bucket, rows are sorted by player and race number. A very
    long history is spread over several write tasks by race-number block.
    """
    bucket = F.pmod(F.xxhash64(F.col(PLAYER)), F.lit(buckets)).cast("int")
    (races.withColumn("player_bucket", bucket)
     .repartition("player_bucket", F.floor(F.col("race_num") / RACE_BLOCK))
     .sortWithinPartitions(PLAYER, "race_num")
     .write.mode(mode).partitionBy("player_bucket").parquet(path))


def read_race_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a table written by :func:`write_race_table`, without the bucket column."""
    return spark.read.parquet(path).drop("player_bucket")


# The same cleaning in SQL, for checking the DataFrame version.
CLEANED_RACES_CTE = """
WITH ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY player_id, race_num) AS deliveries,
         row_number() OVER (PARTITION BY player_id, race_num
           ORDER BY ingested_at DESC, wpm DESC NULLS LAST, accuracy DESC NULLS LAST,
                    rank DESC NULLS LAST, num_racers DESC NULLS LAST, text_id DESC NULLS LAST,
                    datetime_utc DESC NULLS LAST) AS pick
  FROM race_history
), R AS (
  SELECT player_id, race_num, wpm, accuracy, rank, num_racers, text_id, datetime_utc, ingested_at,
         CAST(date_trunc('month', datetime_utc) AS DATE) AS year_month,
         CAST(datetime_utc AS DATE) AS date,
         CAST(hour(datetime_utc) AS INTEGER) AS hour,
         CAST(isodow(datetime_utc) AS INTEGER) AS day_of_week,
         CAST(CASE WHEN rank IS NULL THEN NULL WHEN rank = 1 THEN 1 ELSE 0 END AS INTEGER) AS win,
         deliveries
  FROM ranked WHERE pick = 1
)
"""

CLEAN_RACE_HISTORY_SQL = CLEANED_RACES_CTE + "SELECT * FROM R"
