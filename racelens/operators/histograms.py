"""Histograms: round-width display bins and fixed-count equal-width bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelens.functions.exact import LARGE, UNITS, units_long

# Candidate bin widths in millionths: 1, 2 and 5 times each power of ten
# from 10^-6 to 10^12.
_WIDTHS = [m * 10 ** k for k in range(0, 19) for m in (1, 2, 5)]


def round_width_units(range_col: str, target_bins: int) -> Column:
    """Smallest width of 1, 2 or 5 times a power of ten with ``width * target >= range``,
    in millionths (a long); one whole unit (10^6) when the range is 0.

    ``width * target >= range`` is tested as ``width >= ceil(range / target)`` in
    integers, so it is exact and cannot overflow.
    """
    need = F.expr(f"({range_col} + {target_bins - 1}) div {target_bins}")
    widths = F.array(*[F.lit(w).cast("long") for w in _WIDTHS])
    fitting = F.filter(widths, lambda w: w >= need)
    return F.when(F.col(range_col) == 0, F.lit(UNITS).cast("long")).otherwise(F.array_min(fitting))


def round_width_histogram(df: DataFrame, keys: Sequence[str], value: str, target_bins: int,
                          counts: DataFrame | None = None) -> DataFrame:
    """(keys, bin_lo, bin_hi, race_count) over the non-null values; occupied bins only.

    The width is chosen per group from its range. Bin edges are computed on the
    exact decimal values: ``bin_lo = width * floor(value / width)``; in groups with
    values from 10^9 on, or a range of a few millionths, on doubles. ``counts`` may
    pass a ready :func:`racelens.operators.quantiles.value_counts` table.
    """
    from racelens.operators.quantiles import value_counts
    keys = list(keys)
    vc = counts if counts is not None else value_counts(df, keys, value)
    x, lo, hi = F.col(value), F.min("vmin"), F.max("vmax")
    plain = (F.greatest(F.abs(lo), F.abs(hi)) < LARGE) & ((lo == hi) | (hi - lo >= target_bins / UNITS))
    spans = vc.groupBy(*keys).agg(F.when(plain, units_long(hi) - units_long(lo)).alias("_range"), (hi - lo).alias("_span"))
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.col("_span") / target_bins)))
    rough = F.array_min(F.filter(F.array(*[step * m for m in (1.0, 2.0, 5.0, 10.0, 20.0)]), lambda w: w * target_bins >= F.col("_span")))
    widths = spans.select(*keys, F.when(F.col("_range").isNotNull(), round_width_units("_range", target_bins)).alias("_w"),
                          F.when(F.col("_range").isNull(), F.when(F.col("_span") > 0, rough).otherwise(1.0)).alias("_rough"))
    u = units_long(value)
    u = F.when(u / float(UNITS) > x, u - 1).otherwise(u)  # a value just below an edge stays below it
    start = u - F.pmod(u, F.col("_w"))
    edge = lambda exact, k: F.when(F.col("_w").isNotNull(), exact.cast("double") / float(UNITS)).otherwise((F.floor(x / F.col("_rough")).cast("double") + k) * F.col("_rough"))
    binned = vc.join(widths, keys).withColumns({"bin_lo": edge(start, 0), "bin_hi": edge(start + F.col("_w"), 1)})
    return binned.groupBy(*keys, "bin_lo", "bin_hi").agg(F.sum("cnt").cast("long").alias("race_count"))


def equal_bins_span(lo: Column, hi: Column) -> tuple[Column, Column]:
    """The span of equal bins: min to max, widened by 0.5 each way when equal."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def equal_bin_of(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """The 1-based bin of ``x``: ``bin_lo <= x < bin_hi`` with edges ``lo + (b - 1) * width``;
    the top value falls in the last bin."""
    guess = F.least(F.greatest(F.floor((x - lo) / width) + 1, F.lit(1)), F.lit(bins))
    edge_lo = lo + (guess - 1) * width
    edge_hi = lo + guess * width
    fixed = F.when((x < edge_lo) & (guess > 1), guess - 1)\
        .when((x >= edge_hi) & (guess < bins), guess + 1).otherwise(guess)
    return fixed.cast("int")


def equal_width_counts(vc: DataFrame, keys: Sequence[str], value: str, bins: int = 15) -> DataFrame:
    """(keys, bin, _lo, _width, race_count) of the occupied equal-width bins, from a
    value-count table."""
    keys = list(keys)
    lo, hi = equal_bins_span(F.col("vmin"), F.col("vmax"))
    x = vc.withColumns({"_lo": lo, "_width": (hi - lo) / F.lit(float(bins))})
    x = x.withColumn("bin", equal_bin_of(F.col(value), F.col("_lo"), F.col("_width"), bins))
    return x.groupBy(*keys, "bin", "_lo", "_width").agg(F.sum("cnt").cast("long").alias("race_count"))


def equal_width_histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 15) -> DataFrame:
    """(keys, bin, bin_lo, bin_hi, race_count) with every bin, empty ones included."""
    from racelens.operators.quantiles import value_counts
    keys = list(keys)
    counted = equal_width_counts(value_counts(df, keys, value), keys, value, bins)
    grid = counted.groupBy(*keys).agg(F.first("_lo").alias("_lo"), F.first("_width").alias("_width"))\
        .select(*keys, "_lo", "_width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counted.select(*keys, "bin", "race_count"), [*keys, "bin"], "left")
            .select(*keys, "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("bin_lo"),
                    (F.col("_lo") + F.col("bin") * F.col("_width")).alias("bin_hi"),
                    F.coalesce(F.col("race_count"), F.lit(0)).cast("long").alias("race_count")))
