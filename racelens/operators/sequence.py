"""Ordered scans over long histories without one task per player.

A plain ``Window.partitionBy(player)`` sends every race of a player to one task,
so a single very active account becomes one huge sorted partition. Here each
sequence is cut into blocks of a column that is monotone in the order (a range
of race numbers, or an hour of time):

1. Within each (key, block): row number, running totals and the previous row,
   all from one windowed sort. Blocks are small, so tasks stay small.
2. A table of block totals (one row per block) gets exclusive prefix totals
   and the previous block's last row from a window over blocks.
3. The block table is joined back on (key, block); the race side is already
   partitioned on those columns, so only the small side moves.

Trailing frames (the last ``w`` rows) are read from the running totals: the
total at position ``i`` minus the total at ``i - w``. Totals are exact
(decimal or integer), so the difference has no rounding error. The total at
``i - w`` comes from a second pass over blocks of exactly ``B`` positions in
which the last ``w`` rows of each block are copied into the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from racelens.functions.exact import LARGE, TOTAL, UNIT, UNITS, joined_units, large_long, measured, units_long

POSITION_BLOCK = 8192
# Hours of race time per block of a time-ordered scan.
TIME_BLOCK_HOURS = 1


def race_block(race_num: str = "race_num", size: int = 4096) -> Column:
    """Block of a race-ordered scan: a range of ``size`` race numbers."""
    return F.floor(F.col(race_num) / F.lit(size))


def time_block(ts: str = "datetime_utc", hours: int = TIME_BLOCK_HOURS) -> Column:
    """Block of a time-ordered scan: ``hours`` hours of wall-clock race time."""
    t = F.col(ts)
    hour_no = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(t)
    return F.floor(hour_no / F.lit(hours))


def blocked_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column | str,
                 sums: Mapping[str, Column] | None = None,
                 carry: Sequence[str] = (), keep_block: bool = False) -> DataFrame:
    """Adds position, running totals and previous-row values in ``order`` per ``keys``.

    ``order`` must be unique within ``keys`` and ``block`` non-decreasing in it.
    Running totals inside a block use the type of each expression (a long is
    fast and cannot overflow within a block); totals across blocks are exact
    38-digit decimals.
    ``block`` may name the ``_blk`` column kept by an earlier scan of the same
    rows (``keep_block=True``); the rows are then already partitioned on it and a
    second scan adds no shuffle.

    - ``ordinal``: 1-based position of the row.
    - ``cum_<name>`` for each entry of ``sums``: total of the expression over
      this row and every earlier one (nulls count as 0; use a count to tell).
    - ``prev_<c>`` for each ``carry`` column: its value at the previous row,
      null at the first row.
    - ``seq_len``: number of rows of the key.
    """
    sums = dict(sums or {})
    keys = list(keys)
    order = list(order)
    total_type = DecimalType(38, 0)
    x = df if isinstance(block, str) and block == "_blk" else df.withColumn("_blk", F.col(block) if isinstance(block, str) else block)
    wb = Window.partitionBy(*keys, "_blk").orderBy(*order)
    running = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner: dict[str, Column] = {"_rn": F.row_number().over(wb)}
    for name, expr in sums.items():
        x = x.withColumn(f"_v_{name}", F.coalesce(expr, F.lit(0)))
        inner[f"_in_{name}"] = F.sum(f"_v_{name}").over(running)
    for c in carry:
        inner[f"_lag_{c}"] = F.lag(c).over(wb)
    x = x.withColumns(inner)

    last_key = F.struct(*[F.col(c) for c in order])
    block_aggs = [F.count(F.lit(1)).alias("_bn")]
    block_aggs += [F.sum(f"_v_{name}").cast(total_type).alias(f"_bs_{name}") for name in sums]
    block_aggs += [F.max_by(F.col(c), last_key).alias(f"_bl_{c}") for c in carry]
    blocks = x.groupBy(*keys, "_blk").agg(*block_aggs)
    wk = Window.partitionBy(*keys).orderBy("_blk")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *keys, "_blk",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy(*keys)).alias("seq_len"),
        *[F.sum(f"_bs_{name}").over(before).alias(f"_bo_{name}") for name in sums],
        *[F.lag(f"_bl_{c}").over(wk).alias(f"_bp_{c}") for c in carry],
    )
    y = x.join(blocks, [*keys, "_blk"], "inner")
    out: dict[str, Column] = {"ordinal": (F.col("_off") + F.col("_rn")).cast("long")}
    for name in sums:
        out[f"cum_{name}"] = (F.col(f"_in_{name}").cast(total_type)
                              + F.coalesce(F.col(f"_bo_{name}"), F.lit(0).cast(total_type))).cast(total_type)
    for c in carry:
        out[f"prev_{c}"] = F.when(F.col("_rn") == 1, F.col(f"_bp_{c}")).otherwise(F.col(f"_lag_{c}"))
    y = y.withColumns(out)
    helper = ["_rn", "_off"] + ([] if keep_block else ["_blk"])
    helper += [f"_v_{n}" for n in sums] + [f"_in_{n}" for n in sums] + [f"_bo_{n}" for n in sums]
    helper += [f"_lag_{c}" for c in carry] + [f"_bp_{c}" for c in carry]
    return y.drop(*helper)


def with_lagged_totals(scanned: DataFrame, keys: Sequence[str], width: int, names: Sequence[str],
                       block_rows: int = POSITION_BLOCK) -> DataFrame:
    """Adds ``back_<name>``: ``cum_<name>`` at position ``ordinal - width``.

    It is 0 when that position is 0 (the frame starts at the first row) and null
    when it is before the first row. Input is a :func:`blocked_scan` result.
    """
    keys = list(keys)
    size = max(block_rows, width)
    pos = F.col("ordinal") - 1
    own = F.floor(pos / F.lit(size))
    halo = (pos % F.lit(size)) >= F.lit(size - width)
    copies = F.when(halo, F.array(F.struct(own.alias("b"), F.lit(False).alias("h")),
                                  F.struct((own + 1).alias("b"), F.lit(True).alias("h"))))\
        .otherwise(F.array(F.struct(own.alias("b"), F.lit(False).alias("h"))))
    y = scanned.withColumn("_copy", F.explode(copies))
    y = y.withColumns({"_b2": F.col("_copy.b"), "_halo": F.col("_copy.h")}).drop("_copy")
    w2 = Window.partitionBy(*keys, "_b2").orderBy("ordinal")
    back = {}
    for name in names:
        shifted = F.lag(f"cum_{name}", width).over(w2)
        back[f"back_{name}"] = F.when(F.col("ordinal") == width, F.lit(0).cast(scanned.schema[f"cum_{name}"].dataType))\
            .when(F.col("ordinal") > width, shifted)
    y = y.withColumns(back)
    return y.where(~F.col("_halo")).drop("_b2", "_halo")


def trailing_frame(scanned: DataFrame, keys: Sequence[str], width: int, names: Sequence[str],
                   block_rows: int = POSITION_BLOCK) -> DataFrame:
    """Adds ``win_<name>``: the total over the last ``width`` rows (fewer at the start)."""
    y = with_lagged_totals(scanned, keys, width, names, block_rows)
    return y.withColumns({
        f"win_{n}": F.col(f"cum_{n}") - F.coalesce(F.col(f"back_{n}"), F.lit(0)) for n in names
    }).drop(*[f"back_{n}" for n in names])


def trailing_frames(scanned: DataFrame, keys: Sequence[str], widths: Mapping[int, Sequence[str]],
                    block_rows: int = POSITION_BLOCK) -> DataFrame:
    """Several trailing frames in one pass: ``win<w>_<name>`` for each width."""
    keys = list(keys)
    size = max(block_rows, max(widths))
    widest = max(widths)
    pos = F.col("ordinal") - 1
    own = F.floor(pos / F.lit(size))
    halo = (pos % F.lit(size)) >= F.lit(size - widest)
    copies = F.when(halo, F.array(F.struct(own.alias("b"), F.lit(False).alias("h")),
                                  F.struct((own + 1).alias("b"), F.lit(True).alias("h"))))\
        .otherwise(F.array(F.struct(own.alias("b"), F.lit(False).alias("h"))))
    y = scanned.withColumn("_copy", F.explode(copies))
    y = y.withColumns({"_b2": F.col("_copy.b"), "_halo": F.col("_copy.h")}).drop("_copy")
    w2 = Window.partitionBy(*keys, "_b2").orderBy("ordinal")
    out = {}
    for width, names in widths.items():
        for n in names:
            back = F.when(F.col("ordinal") > width, F.lag(f"cum_{n}", width).over(w2))
            out[f"win{width}_{n}"] = F.col(f"cum_{n}") - F.coalesce(back, F.lit(0))
    return y.withColumns(out).where(~F.col("_halo")).drop("_b2", "_halo")


def over_trailing_rows(scanned: DataFrame, keys: Sequence[str], width: int, columns: Mapping[str, Column],
                       block_rows: int = POSITION_BLOCK) -> DataFrame:
    """Adds aggregates over the last ``width`` rows (fewer at the start), such as deviations
    that running totals can't give exactly. Each costs ``width`` steps a row, so keep frames short."""
    keys, size = list(keys), max(block_rows, width)
    own = F.floor((F.col("ordinal") - 1) / size)
    halo = (F.col("ordinal") - 1) % size > size - width
    y = scanned.withColumn("_b2", F.explode(F.when(halo, F.array(own, own + 1)).otherwise(F.array(own))))
    frame = Window.partitionBy(*keys, "_b2").orderBy("ordinal").rowsBetween(1 - width, Window.currentRow)
    return y.withColumns({name: x.over(frame) for name, x in columns.items()}).where(own == F.col("_b2")).drop("_b2")


def running_sums(c: str) -> dict[str, Column]:
    """What :func:`blocked_scan` must sum for exact means of ``c``; see :func:`frame_mean`."""
    return {"u": units_long(c), "l": large_long(c), "c": measured(c).isNotNull().cast("long")}


def frame_mean(total_units: Column, count: Column, total_large: Column | None = None) -> Column:
    """Mean from an exact total in millionths and a count (null on 0), to a millionth.

    ``total_large``: the total of whole multiples of 10^9 that the first total leaves out.
    """
    if total_large is not None:
        total_units = F.when(total_large == 0, total_units.cast(TOTAL)).otherwise(joined_units(total_units, total_large).cast(TOTAL))
    return F.try_divide(total_units.cast("double"), count.cast("double") * F.lit(float(UNITS)))


RACE_ORDER = ["race_num"]
TIME_ORDER = ["datetime_utc", "race_num"]


def race_order_scan(races: DataFrame, keys: Sequence[str] = ("player_id",),
                    sums: Mapping[str, Column] | None = None, carry: Sequence[str] = (),
                    keep_block: bool = False) -> DataFrame:
    """:func:`blocked_scan` in race-number order."""
    return blocked_scan(races, keys, RACE_ORDER, race_block(), sums, carry, keep_block)


def time_order_scan(races: DataFrame, keys: Sequence[str] = ("player_id",),
                    sums: Mapping[str, Column] | None = None, carry: Sequence[str] = (),
                    keep_block: bool = False) -> DataFrame:
    """:func:`blocked_scan` in time order (datetime_utc, then race_num)."""
    return blocked_scan(races, keys, TIME_ORDER, time_block(), sums, carry, keep_block)


def exact_stddev(c: str | Column) -> Column:
    """Aggregate: sample deviation of the non-null values from exact totals.

    ``n * sum(u^2) - sum(u)^2`` is computed in integers of millionths when it
    fits in 38 digits. For a group too large for that (hundreds of billions of
    values), or one with values that millionths can't hold, Spark's streaming
    ``stddev_samp`` is used instead; the two agree to about 12 digits.
    """
    col = F.col(c) if isinstance(c, str) else c
    plain = F.when((F.abs(col) < LARGE) & (units_long(col) / float(UNITS) == col), units_long(col).cast(UNIT))
    u, n = plain, F.count(measured(col))
    squares, total = F.try_sum(u * u), F.sum(u)
    numerator = F.when(F.count(u) == n, F.try_subtract(F.try_multiply(n.cast(UNIT), squares), F.try_multiply(total, total)))
    denominator = n.cast("double") * (n.cast("double") - F.lit(1.0)) * F.lit(float(UNITS) ** 2)
    exact = F.when(numerator.isNotNull(), F.sqrt(F.greatest(numerator.cast("double"), F.lit(0.0)) / denominator))
    return F.when(n >= 2, F.coalesce(exact, F.stddev_samp(measured(col))))
