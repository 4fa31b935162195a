"""Joins and analyses by keys of which a few may hold a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.session import stored

#: A key with more rows than this is spread over several tasks, each with about so many.
HEAVY_ROWS = 1_000_000
#: Rows of a task, about, where many keys are gathered.
TASK_ROWS = 500_000


def key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of each key, as :func:`rows_of` takes them."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def rows_of(rows: DataFrame, chosen: DataFrame, keys: Sequence[str], spread_by: str, counts: DataFrame | None = None,
            heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """The ``rows`` whose ``keys`` are among the distinct ones of ``chosen``.

    Heavy keys are cut into slices by ``spread_by``, and ``chosen`` has a copy of them for each
    slice. ``counts`` may give the rows of all heavy keys, if known (:func:`key_counts`). There are
    at most as many heavy keys as ``heavy_rows`` goes into the rows, so they can be broadcast.
    """
    keys = list(keys)
    sizes = key_counts(rows, keys) if counts is None else counts
    heavy = F.broadcast(sizes.where(F.col("n") > heavy_rows).select(*keys, F.ceil(F.col("n") / heavy_rows).alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    sliced = rows.join(heavy, keys, "left").withColumn("_slice", F.pmod(F.xxhash64(spread_by), slices))
    copies = chosen.select(*keys).join(heavy, keys, "left").select(*keys, F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("_slice"))
    return sliced.join(copies, [*keys, "_slice"], "left_semi").select(*rows.columns)


@contextmanager
def gathered(rows: DataFrame, keys: Sequence[str], heavy_rows: int = HEAVY_ROWS) -> Iterator[list[DataFrame]]:
    """``rows`` in one or two parts for many analyses by ``keys``, with every key whole in one part.

    The first part is shuffled by ``keys`` once and kept so on disk while the context lasts: groups,
    windows and joins by these and further columns use it as it lies. Keys with more than
    ``heavy_rows`` rows, too many for one task, make up the second part, which is not gathered.
    """
    keys, spark = list(keys), rows.sparkSession
    sizes = stored(key_counts(rows, keys), "key-sizes")
    total, most = sizes.agg(F.sum("n"), F.max("n")).first()
    heavy, any_heavy = sizes.where(F.col("n") > heavy_rows).select(*keys), (most or 0) > heavy_rows
    light = rows.join(F.broadcast(heavy), keys, "left_anti") if any_heavy else rows
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil((total or 0) / TASK_ROWS))
    light = light.repartition(tasks, *keys).persist(StorageLevel.DISK_ONLY)
    # Joins by more columns than the rows are partitioned by would shuffle them again.
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        light.count()
        yield [light, rows.join(F.broadcast(heavy), keys, "left_semi")] if any_heavy else [light]
    finally:
        spark.conf.set(setting, before)
        light.unpersist()
