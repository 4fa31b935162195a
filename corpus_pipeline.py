"""From raw documents to packed training sequences.

Each stage applies one operator to all that the stage before it kept. ``run`` writes every
stage's result as Parquet to the shared folder and starts the next from those files, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm import decontamination, line_cleaning, packing, pii, simhash, tables
from racelens.llm.shared import saved, unused


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules, without their failed lines."""
    kept = line_cleaning.clean_lines(docs.select("doc_id", "text", "lang", "source")).where("kept")
    return kept.select("doc_id", F.col("kept_text").alias("text"), "lang", "source", F.length("kept_text").cast("long").alias("n_chars"))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for each row, and the key's name, as ids may be null or repeated.

    It is written, since the same rows could get other keys when they are computed again.
    """
    key = unused("row_key", docs)
    return saved(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: that with the smallest id, if any has one."""
    docs, key = _keyed(docs)
    groups = simhash.near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"), tables.SIMHASH_WORDS, tables.SIMHASH_BITS)
    others = saved(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key), "component_id"), "copies")
    members = others.unionByName(others.select(F.col("component_id").alias(key), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    first = members.join(docs.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order).alias("first"))
    dropped = members.select(key).join(first.select(f"first.{key}"), key, "left_anti")
    return docs.join(dropped, key, "left_anti").drop(key)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(
        "item_id", F.col("text").alias("question"), F.lit(None).alias("answer"))
    docs, key = _keyed(docs)
    found = decontamination.benchmark_matches(docs.select(F.col(key).alias("doc_id"), "text"), items)
    leaks = saved(found.select(F.col("doc_id").alias(key)).distinct(), "leaks")
    return docs.join(leaks, key, "left_anti").drop(key)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into training sequences, one row for each piece."""
    return packing.pack_documents(docs, tables.tokenizer(), tables.PACKING_END_ID, tables.SEQUENCE)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("personal data", personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
