"""A hash tree over a table, so that anyone can check a row against one root hash.

Each row becomes a leaf. The leaves of a group (such as a source) form a tree in which
every run of up to ``FAN_OUT`` neighbours is hashed into one node; the tops of all groups
form one more tree, whose top is the root. The tree is stored as one row for each run,
which holds the hashes in it and names the run above. To check rows, a recursive query
climbs from every leaf to the root: at each step it puts the hash at hand in its place
among its siblings, hashes the run, and goes on with the run above.

All hashes are SHA-256 in lower-case hex, over the texts of the parts, joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelens.llm.shared import saved

FAN_OUT = 16
#: Bits of ``monotonically_increasing_id`` that count the rows within a partition.
ROW_BITS = 33
#: The tree over the tops of all groups; those of the groups are numbered from 0.
OVER_GROUPS = -1
#: Spark stops a recursive query at this many rows unless told otherwise.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Climbs from every leaf, and from every lowest run, to the root. The siblings on the way are
#: the same for all leaves of a run, so only the climbs that start at runs gather them.
CLIMB = f"""
WITH RECURSIVE climb (leaf, start, tree, level, run, slot, folded, proof) AS (
  SELECT leaf, start, tree, level, run, slot, folded, proof FROM {{starts}}
  UNION ALL
  SELECT c.leaf, c.start, r.up_tree, r.up_level, r.up_run, r.up_slot,
         sha2(concat(array_join(slice(r.hashes, 1, c.slot), ''), c.folded,
                     array_join(slice(r.hashes, c.slot + 2, {FAN_OUT}), '')), 256),
         concat(c.proof, array_join(slice(r.hashes, 1, c.slot), ''), array_join(slice(r.hashes, c.slot + 2, {FAN_OUT}), ''))
  FROM climb c JOIN {{runs}} r ON c.tree = r.tree AND c.level = r.level AND c.run = r.run
)
SELECT leaf, start, folded, proof FROM climb WHERE tree IS NULL
"""


def row_hash(*values: Column) -> Column:
    """The hash of a row: ``-`` for a null, else the value's length in bytes, ``:`` and the value."""
    texts = [x.cast("string") for x in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def _placed(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in the order of their group, from 0, and the group's ``size``.

    The sort runs across tasks, so a group may be of any size.
    """
    keys = [*group, *order, "_tie"]  # without a tie-break, equal rows would all go to one task
    spread = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = saved(spread.drop("_tie").withColumn("_row", F.monotonically_increasing_id()), "ordered").withColumn(
        "_part", F.shiftright("_row", ROW_BITS))
    parts = ordered.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*group, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return ordered.join(parts, [*group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _links(level: int, tops: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hashes`` with the run that takes in each of them, null above the root, and the slot there."""
    is_top = F.col("size") == 1
    up = lambda inside, top: F.when(is_top, top).otherwise(inside)
    place = up(F.col("place"), F.col("top_place"))
    return hashes.join(tops, "tree", "left").withColumns({
        "up_tree": up(F.col("tree"), F.when(F.col("n_tops") > 1, F.lit(OVER_GROUPS))).cast("long"),
        "up_level": up(F.lit(level + 1), F.lit(1)),
        "up_run": F.floor(place / FAN_OUT),
        "up_slot": (place % FAN_OUT).cast("int")}).drop("top_place", "n_tops")


def _grown(hashes: DataFrame, tops: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The top hash of each tree over ``hashes`` (``tree``, ``place``, ``size``, ``hash``), and all runs on the way."""
    found, runs, level = [hashes.where("size = 1").select("tree", "hash")], [], 0
    largest = hashes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        level += 1
        below = hashes.where("size > 1").withColumn("run", F.floor(F.col("place") / FAN_OUT))
        joined = below.groupBy("tree", "run").agg(F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"].alias("hashes"),
                                                  F.ceil(F.first("size") / FAN_OUT).alias("size"))
        joined = joined.withColumns({"hash": F.sha2(F.array_join("hashes", ""), 256), "place": F.col("run"), "level": F.lit(level)})
        runs.append(saved(_links(level, tops, joined), "runs"))
        hashes = runs[-1].select("tree", "place", "size", "hash")
        found.append(hashes.where("size = 1").select("tree", "hash"))
        largest = -(-largest // FAN_OUT)
    return reduce(DataFrame.unionByName, found), reduce(DataFrame.unionByName, runs) if runs else None


def build(leaves: DataFrame, group: str, order: str) -> tuple[DataFrame, DataFrame | None, str | None]:
    """Grows the hash tree over ``leaves``, which have their hash in ``leaf``.

    Leaves stand in the order of ``order`` (equal ones by their hash, nulls first) within
    their ``group``, a text; groups stand in the order of their bytes, null first. Returns the
    leaves with their place in the tree and the top hash of their group (``subroot``), the
    runs (none for a single row), and the root hash (none for no rows). All are written to
    the shared folder. Repeated rows each get a leaf. Other columns of ``leaves`` are kept,
    except those named like the ones added.
    """
    own = leaves.drop("tree", "place", "size", "subroot").withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")))
    placed = _placed(own, ["_group"], [order, "leaf"])
    groups = _placed(placed.select("_group").distinct(), [], ["_group"])
    groups = saved(groups.select("_group", F.col("place").alias("tree"), F.col("size").alias("n_tops")), "groups")
    tops = groups.select("tree", F.col("tree").alias("top_place"), "n_tops")
    placed = placed.join(groups.select("_group", "tree"), "_group").drop("_group")
    found, runs = _grown(placed.select("tree", "place", "size", F.col("leaf").alias("hash")), tops)
    found = saved(found, "subroots")
    # The tops of the groups are the leaves of the last tree, which has nothing above it.
    last = found.join(tops, "tree").select(F.lit(OVER_GROUPS).cast("long").alias("tree"), F.col("top_place").alias("place"),
                                           F.col("n_tops").alias("size"), "hash")
    root, more = _grown(last, tops.where("false"))
    if more is not None:
        runs = more if runs is None else runs.unionByName(more)
    placed = _links(0, tops, placed).join(found.select("tree", F.col("hash").alias("subroot")), "tree")
    top = root.first()
    return placed, runs, top and top["hash"]


def prove(leaves: DataFrame, runs: DataFrame | None, claimed: str) -> DataFrame:
    """Climbs from every leaf of :func:`build` to the root with the hash in column ``claimed``.

    Adds ``folded_root``, the root that follows from that hash and the stored siblings, and
    ``proof``, the siblings on the way, joined: those of the lowest run first, each from
    left to right. A leaf without siblings has an empty proof.
    """
    spark = leaves.sparkSession
    leaves = saved(leaves.withColumn("_leaf", F.monotonically_increasing_id()), "leaves")
    if runs is None:
        return leaves.withColumns({"folded_root": F.col(claimed), "proof": F.lit("")}).drop("_leaf")
    run_no = F.struct("up_tree", "up_level", "up_run")
    none = F.lit(None)
    starts = leaves.select(F.col("_leaf").alias("leaf"), none.cast(leaves.select(run_no.alias("x")).schema["x"].dataType).alias("start"),
                           F.col("up_tree").alias("tree"), F.col("up_level").alias("level"), F.col("up_run").alias("run"),
                           F.col("up_slot").alias("slot"), F.col(claimed).alias("folded"), none.cast("string").alias("proof"))
    lowest = leaves.select("up_tree", "up_level", "up_run").distinct().toDF("tree", "level", "run")
    starts = starts.unionByName(runs.join(lowest, ["tree", "level", "run"]).select(
        none.cast("long").alias("leaf"), F.struct(F.col("tree").alias("up_tree"), F.col("level").alias("up_level"), F.col("run").alias("up_run")).alias("start"),
        F.col("up_tree").alias("tree"), F.col("up_level").alias("level"), F.col("up_run").alias("run"),
        F.col("up_slot").alias("slot"), F.col("hash").alias("folded"), F.lit("").alias("proof")))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        ends = saved(spark.sql(CLIMB, starts=saved(starts, "starts"), runs=runs), "climbs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    folded = ends.where("leaf IS NOT NULL").select(F.col("leaf").alias("_leaf"), F.col("folded").alias("folded_root"))
    above = ends.where("start IS NOT NULL").select("start.*", F.col("proof").alias("_above")).join(
        runs.select(F.col("tree").alias("up_tree"), F.col("level").alias("up_level"), F.col("run").alias("up_run"), "hashes"),
        ["up_tree", "up_level", "up_run"])
    own = F.concat(F.slice("hashes", F.lit(1), F.col("up_slot")), F.slice("hashes", F.col("up_slot") + 2, F.lit(FAN_OUT)))
    return leaves.join(folded, "_leaf").join(above, ["up_tree", "up_level", "up_run"]).withColumn(
        "proof", F.concat(F.array_join(own, ""), "_above")).drop("_leaf", "hashes", "_above")
