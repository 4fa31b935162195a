"""Exact quantiles read from a table of value counts.

Each group's values are first reduced to (value, count) pairs with a hash
aggregate, which combines on the map side; the sort that follows sees one row
per distinct value, not one per race, so a very long history costs no more
than its number of distinct speeds. Every quantile of a group is then read from
the running counts in one more aggregate.

Two position rules are used:

- nearest rank: zero-based index ``floor((m - 1) * q + 0.5)``, always an
  observed value;
- box-plot quartiles: zero-based position ``m * q - 0.5`` clamped to
  ``[0, m - 1]``, interpolating linearly between neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelens.functions.exact import LARGE, UNIT, UNITS, exact_mean, measured, units_long


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, cnt, below, m, vmin, vmax): count of each measured value,
    count of smaller values in the group, the group's total, least and greatest
    value. The result is partitioned by ``keys``, so aggregates per group over it
    need no further shuffle."""
    keys = list(keys)
    counts = (df.where(measured(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    return counts.withColumns({
        "below": F.coalesce(F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "m": F.sum("cnt").over(whole),
        "vmin": F.min(value).over(whole),
        "vmax": F.max(value).over(whole),
    })


def counted_mean(value: str) -> Column:
    """Aggregate over a value-count table: exact mean of the values."""
    return exact_mean(value, times="cnt")


def counted_stddev(value: str) -> Column:
    """Aggregate over a value-count table: sample deviation from exact totals.

    Where these would exceed 38 digits or millionths can't hold the values, it is computed
    from the distances to the least value instead.
    """
    x, c, n = F.col(value), F.col("cnt").cast(UNIT), F.sum("cnt").cast("double")
    u = F.when((F.abs(x) < LARGE) & (units_long(x) / float(UNITS) == x), units_long(x).cast(UNIT))
    s1, s2 = F.sum(u * c), F.try_sum(F.try_multiply(u * u, c))
    exact = F.when(F.count(u) == F.count(x), F.try_subtract(F.try_multiply(F.sum("cnt").cast(UNIT), s2), F.try_multiply(s1, s1)))
    away, often = x - F.col("vmin"), F.col("cnt").cast("double")
    rough = n * F.sum(away * away * often) - F.sum(away * often) * F.sum(away * often)
    var = F.greatest(F.coalesce(exact.cast("double") / float(UNITS) ** 2, rough), F.lit(0.0)) / (n * (n - 1.0))
    return F.when(n >= 2, F.sqrt(var))


def value_at(value: str, index: Column) -> Column:
    """Aggregate over a value-count table: the value at a zero-based index."""
    return F.min(F.when(F.col("below") + F.col("cnt") > index, F.col(value)))


def nearest_rank_index(q: float) -> Column:
    return F.floor((F.col("m") - 1).cast("double") * F.lit(q) + F.lit(0.5))


def nearest_rank_columns(value: str, qs: dict[str, float]) -> list[Column]:
    """Aggregates over a value-count table: one nearest-rank quantile per name."""
    return [value_at(value, nearest_rank_index(q)).alias(name) for name, q in qs.items()]


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                 out: str | None = None) -> DataFrame:
    """One row per group and level: (keys, q, <value>, race_count)."""
    keys = list(keys)
    vc = value_counts(df, keys, value)
    names = {f"_q{i}": q for i, q in enumerate(qs)}
    wide = vc.groupBy(*keys).agg(F.first("m").alias("race_count"), *nearest_rank_columns(value, names))
    pairs = F.array(*[F.struct(F.lit(q).alias("q"), F.col(n).alias("v")) for n, q in names.items()])
    return (wide.select(*keys, "race_count", F.explode(pairs).alias("p"))
            .select(*keys, F.col("p.q").alias("q"), F.col("p.v").alias(out or value), "race_count"))


def hazen_quantile(value: str, q: float) -> Column:
    """Aggregate over a value-count table: the interpolated box-plot quantile."""
    m = F.col("m")
    pos = F.least(F.greatest(m.cast("double") * F.lit(q) - F.lit(0.5), F.lit(0.0)), (m - 1).cast("double"))
    lo = F.floor(pos)
    x_lo = value_at(value, lo)
    x_hi = value_at(value, F.least(lo + 1, m - 1))
    return x_lo + F.first(pos - lo) * (x_hi - x_lo)


def median_of(value: str) -> Column:
    """Aggregate over a value-count table: middle value, or mean of the two middle ones."""
    m = F.col("m")
    lo = F.floor((m - 1) / 2)
    hi = F.ceil((m - 1) / 2)
    return (value_at(value, lo) + value_at(value, hi)) / F.lit(2.0)


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Box-plot summary per group over the non-null values.

    (keys, race_count, q1, median, q3, whisker_lo, whisker_hi, outlier_count):
    fences at 1.5 interquartile ranges beyond the quartiles; whiskers are the
    furthest values inside them (inclusive); outliers lie outside.
    """
    keys = list(keys)
    vc = value_counts(df, keys, value)
    quart = vc.groupBy(*keys).agg(
        F.first("m").alias("race_count"),
        hazen_quantile(value, 0.25).alias("q1"),
        hazen_quantile(value, 0.5).alias("median"),
        hazen_quantile(value, 0.75).alias("q3"),
    ).withColumns({
        "_lo_fence": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
        "_hi_fence": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
    })
    v = F.col(value)
    inside = (v >= F.col("_lo_fence")) & (v <= F.col("_hi_fence"))
    whiskers = vc.join(quart.select(*keys, "_lo_fence", "_hi_fence"), keys).groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("whisker_lo"),
        F.max(F.when(inside, v)).alias("whisker_hi"),
        F.coalesce(F.sum(F.when(~inside, F.col("cnt"))), F.lit(0)).cast("long").alias("outlier_count"),
    )
    return (quart.join(whiskers, keys)
            .select(*keys, "race_count", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outlier_count"))


def fences(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, lo_fence, hi_fence) of the box-plot summary."""
    keys = list(keys)
    vc = value_counts(df, keys, value)
    return vc.groupBy(*keys).agg(
        hazen_quantile(value, 0.25).alias("q1"), hazen_quantile(value, 0.75).alias("q3"),
    ).select(*keys,
             (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
             (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("hi_fence"))
