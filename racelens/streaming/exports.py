"""Continuous ingest of uploaded exports.

Each export row is judged as a whole as it arrives (see
:mod:`racelens.sources.exports`). Accepted race rows and rejected files go to
two Parquet file sinks; the file sink's own log makes each append
exactly-once across restarts, and a stop inside a batch replays that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from racelens.plans.exports import MERGED_COLUMNS
from racelens.plans.uploads import apply_exports
from racelens.sources.exports import loaded_rows, parse_exports, quarantined
from racelens.sources.stored import StoredTables

EXPORT_SCHEMA = "export_id bigint, player_id bigint, uploaded_at timestamp, file_name string, csv_text string"
BUCKETS = 64


def export_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_export_ingest(stream: DataFrame, races_out: str, quarantine_out: str, checkpoint: str,
                        trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts the two sinks: accepted race rows (partitioned by player bucket) and
    rejected files with their reason."""
    parsed = parse_exports(stream)
    rows = loaded_rows(parsed).withColumn(
        "player_bucket", F.pmod(F.xxhash64(F.col("player_id")), F.lit(BUCKETS)).cast("int"))
    t = trigger or {"availableNow": True}
    q1 = (rows.writeStream.format("parquet").option("path", races_out)
          .option("checkpointLocation", f"{checkpoint.rstrip('/')}/races").partitionBy("player_bucket")
          .trigger(**t).queryName("export_races").start())
    q2 = (quarantined(parsed).writeStream.format("parquet").option("path", quarantine_out)
          .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
          .trigger(**t).queryName("export_quarantine").start())
    return q1, q2


def read_ingested(spark: SparkSession, races_out: str) -> DataFrame:
    """The ingested race rows (only files committed by the sink)."""
    from racelens.sources.exports import LOADED_COLUMNS
    return spark.read.parquet(races_out).select(*LOADED_COLUMNS)


def start_export_merge(stream: DataFrame, races: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Applies uploads as they arrive to the stored tables below ``root``, which start from ``races``.

    A batch that was committed before a stop is not applied again; see :mod:`racelens.plans.uploads`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = StoredTables(batch.sparkSession, root)
        if tables.done is None or tables.done < batch_id:
            apply_exports(tables, batch, races, done=batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName("export_merge")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_merged_history(spark: SparkSession, root: str) -> DataFrame:
    """The race history with every committed upload in it (the newest upload wins)."""
    return StoredTables(spark, root).read("history").select(*MERGED_COLUMNS)
