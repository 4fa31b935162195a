"""Resolving dashboard requests as they are logged.

Requests are deduplicated on ``request_id`` across all batches (a copy logged
in any later batch is dropped by the state store), then resolved against
static tables of export verdicts and history sizes. The seen ids grow with the
log, so sessions from :func:`racelens.session.get_session` keep streaming state
in the RocksDB state store, on local disk with checkpointed snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from racelens.plans.requests import resolve_requests

REQUEST_SCHEMA = "request_id bigint, player_id bigint, export_id bigint, report string, requested_at timestamp"


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_request_outcomes(stream: DataFrame, verdicts: DataFrame, player_races: DataFrame, out: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends one outcome per new request id to a Parquet file sink."""
    resolved = resolve_requests(stream.dropDuplicates(["request_id"]), verdicts, player_races)
    return (resolved.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).queryName("request_outcomes").start())


def read_request_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
