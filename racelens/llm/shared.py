"""Intermediate tables and files on the storage that every executor shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from racelens.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, below the folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new shared folder and returns it read back.

    Later steps start from the files, so a lost executor repeats none of the work
    before them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {x.lower() for x in df.columns}
    while name in taken:
        name += "_"
    return name


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(uri)
