"""Top-k per group.

``row_number() <= k`` over a group lets Spark insert a group limit before
the shuffle, so each map task forwards at most ``k`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          position: str = "position") -> DataFrame:
    """Keeps the first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
