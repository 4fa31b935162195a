"""Removal of text that repeats word for word in another document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.llm.words import GroupOrder, hashed_lines, repeated_spans, repeated_windows

#: Words whose hash picks the bucket of a window.
GROUP = 3


def _find(doc: np.ndarray, first_word: np.ndarray, text: bytes, size: int, order: GroupOrder):
    return repeated_windows(doc, first_word, *hashed_lines(text), size)


def _remove(batches):
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            words = (text.as_py() or b"").split()
            keep = np.ones(len(words), bool)
            for span in spans or ():
                keep[span["first_word"]:span["end_word"]] = False
            n_words.append(len(words))
            n_removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(keep)] if n_removed[-1] else words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """Takes from every text the words of each ``size``-word window that also lies in a
    document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined
    by one space. Windows are judged on the texts as given. A null or empty text has no
    words; rows without a ``doc_id`` are kept whole; rows that share a ``doc_id`` are one
    document, and what goes from one goes from all; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(docs, size, GROUP, _find).groupBy("doc_id").agg(
        F.collect_list(F.struct("first_word", "end_word")).alias("spans"))  # no more than the document has words
    return rows.join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_text string")
