"""The operators over the tables of a folder: ``documents``, ``benchmark`` and ``pages``.

Each function takes ``(spark, tables_dir)`` and returns a table of identifiers, counts
and checksums that shows what the operator made of every row.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm import (alignment, decontamination, licenses, line_cleaning, merkle, packing, pii, simhash, suffix_dedup,
                          token_index, url_filter, warc, window_dedup)

#: The tokenizer file, in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"
#: A sentencepiece model there, to compare with.
OTHER_TOKENIZER = "piece_bpe_32k.model"
SHARD_END_ID, PACKING_END_ID, SEQUENCE = 2, 0, 1024
SIMHASH_WORDS, SIMHASH_BITS = 3, 3
#: Parts of sites and whether they are blocked.
URL_RULES = {"net/": True, "example.net/en/": False, "example.com/de/": True, "org/fr/": False}
#: A host with one of these in its name counts as an example of a blocked one, any other as one of an allowed one.
UNWANTED = ["bets", "casino", "loans", "pills", "porn", "spam", "viagra"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document starts in the token shards, its length and the checksum of its ids."""
    return token_index.token_index(spark, _table(spark, tables_dir, "documents"), tokenizer(), SHARD_END_ID)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents. The items have no separate answers."""
    items = _table(spark, tables_dir, "benchmark").select("item_id", F.col("text").alias("question"), F.lit(None).alias("answer"))
    return decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), items)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document and its place in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer(), PACKING_END_ID, SEQUENCE)
    code = packing.encoder(tokenizer()).dtype.str

    def check(batches):
        import numpy as np
        for batch in batches:
            crc = [zlib.crc32(np.frombuffer(x.as_buffer(), code).astype("<u4").tobytes()) for x in batch.column("ids")]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", pa.array(crc, pa.int64()))

    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset").mapInArrow(
        check, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices found in documents."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def repeated_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go because an earlier document has them, and what is left."""
    return window_dedup.remove_repeated_windows(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of each document and whether it is kept."""
    return line_cleaning.clean_lines(_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_chars")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well."""
    return suffix_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind of what patterns find, and all spans."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    kinds = F.transform("base_spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.spelled(F.col("base_spans")), 256).alias("base_sha256"),
                        pii.spelled(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the WARC archives of all pages hold for each of them."""
    return warc.archive_pages(spark, _table(spark, tables_dir, "pages"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a hash tree over all of them, and whether a copy still matches it.

    The copies stand in for what a user of the data holds: in about a fifth of them the
    text was put in lower case (A-Z).
    """
    docs = _table(spark, tables_dir, "documents")
    fields = [F.col(x) for x in ("doc_id", "source", "lang", "n_chars")]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf = merkle.row_hash(*fields, F.col("text"))
    copy = merkle.row_hash(*fields, F.translate("text", letters, letters.lower()))
    leaves, runs, root = merkle.build(docs.select("doc_id", "source", leaf.alias("leaf"), F.when(changed, copy).alias("copy")), "source", "doc_id")
    proved = merkle.prove(leaves.withColumn("copy", F.coalesce("copy", "leaf")), runs, "copy")
    return proved.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), F.sha2("proof", 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is blocked: by rules, else by trees learnt from hosts with telling names."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filter.train(pages.select("url", url_filter.host_of(F.col("url")).rlike("|".join(UNWANTED)).alias("blocked")))
    return url_filter.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their pairs are."""
    other = os.path.join(os.environ["TOKENIZER_DIR"], OTHER_TOKENIZER)
    return alignment.align_documents(_table(spark, tables_dir, "documents"), tokenizer(), other)
