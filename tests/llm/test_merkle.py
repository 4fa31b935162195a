"""The hash tree against one that is built level by level in memory."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from racelens.llm import merkle, tables


def joined_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_over(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([joined_hash(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def proofs(rows):
    """(subroot, root, proof, root folded from the copy) for each (group, order, leaf, copy), in the rows' order."""
    groups = defaultdict(list)
    for i, (group, order, leaf, _) in enumerate(rows):
        groups[group].append(((order is not None, order or 0, leaf), i))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: levels_over([rows[i][2] for _, i in sorted(groups[x])]) for x in names}
    top = levels_over([trees[x][-1][0] for x in names])
    out = {}
    for number, name in enumerate(names):
        for place, (_, i) in enumerate(sorted(groups[name])):
            folded, proof = rows[i][3], ""
            for tree, at in ((trees[name], place), (top, number)):
                for level in tree[:-1]:
                    run, slot = level[at // 16 * 16:][:16], at % 16
                    proof += "".join(run[:slot] + run[slot + 1:])
                    folded, at = joined_hash(*run[:slot], folded, *run[slot + 1:]), at // 16
            out[i] = trees[name][-1][0], top[-1][0], proof, folded
    return [out[i] for i in range(len(rows))]


def check(spark, rows):
    """``rows``: group, order, leaf, copy; leaves must differ."""
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, copy string").withColumns(
        {"tree": F.lit("mine"), "hash": F.lit(1), "_row": F.lit(2)})
    leaves, runs, root = merkle.build(table.repartition(3), "source", "doc_id")
    found = {r.leaf: (r.subroot, root, r.proof, r.folded_root) for r in merkle.prove(leaves, runs, "copy").collect()}
    assert found == {row[2]: proof for row, proof in zip(rows, proofs(rows), strict=True)}


def made_up(sizes):
    return [(group, i * 7, joined_hash(str(group), str(i)), joined_hash(str(group), str(i // 3 * 3)))
            for group, size in sizes.items() for i in range(size)]


def test_groups_of_all_sizes(spark):
    check(spark, made_up({None: 3, "": 1, "b": 16, "a": 17, "é": 257, "Z": 33} | {f"s{i}": 1 for i in range(14)}))


def test_one_group_and_one_row(spark):
    check(spark, made_up({"only": 18}))
    check(spark, made_up({"only": 1}))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "source string, doc_id long, leaf string, copy string")
    leaves, runs, root = merkle.build(empty, "source", "doc_id")
    assert root is None and merkle.prove(leaves, runs, "copy").count() == 0


def test_repeated_rows_get_leaves_of_their_own(spark):
    table = spark.createDataFrame([("a", 1, "x")] * 20 + [(None, None, "y")] * 2, "source string, doc_id long, leaf string")
    leaves, runs, root = merkle.build(table, "source", "doc_id")
    proved = merkle.prove(leaves, runs, "leaf")
    assert proved.count() == 22 and proved.where(F.col("folded_root") != root).count() == 0


def test_a_row_is_hashed_with_lengths_and_nulls(spark):
    row = spark.createDataFrame([(1, None, "é\n")], "a long, b string, c string")
    assert row.select(merkle.row_hash(*map(F.col, "abc"))).first()[0] == joined_hash("1:1", "-", "3:é\n")


def test_only_changed_copies_fail(spark, tables_small):
    found = tables.dataset_manifest(spark, tables_small)
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    changed = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & F.coalesce(F.col("text").rlike("[A-Z]"), F.lit(False))
    assert found.join(docs, "doc_id").where(F.col("verified") == changed).count() == 0
    assert found.where("verified").count() and found.where("not verified").count()
