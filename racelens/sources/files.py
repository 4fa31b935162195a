"""CSV export files read straight from storage, and report sinks.

Each file is read whole (``wholetext``), so every file keeps its own header and
column order, and is judged and parsed by the same rules as uploaded exports
(:mod:`racelens.sources.exports`). The export id is a hash of the file path;
the player comes from a ``player_id=<n>`` folder in the path when there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Export rows (export_id, player_id, uploaded_at, file_name, csv_text), one per file."""
    raw = spark.read.text(paths, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("mtime"))
    player = F.regexp_extract(F.col("path"), r"player_id=(-?\d+)", 1)
    return raw.select(
        F.xxhash64(F.col("path")).alias("export_id"),
        F.when(player != "", player.cast("long")).alias("player_id"),
        F.col("mtime").alias("uploaded_at"),
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("csv_text"),
    )


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error",
                 partition_by: list[str] | None = None) -> None:
    """Writes a report table as Parquet or JSON lines to a new folder, unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format: {fmt}")
