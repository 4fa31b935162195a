"""Long repeated passages by sparse suffix arrays.

An anchor is the word group that comes first of all groups in some window of the shortest
passage looked for: the least by hash, common ones last. Anchors depend on the words alone, so two copies of a
passage have the same ones, and all places with one anchor meet in one task. There the
suffixes that start at anchors are sorted, and so are the words before them, read
backwards. Neighbours in either order show how far a match can reach to the right and to
the left; where both together fall short of a passage, nothing is repeated. For the rest,
places that agree far enough on both sides are stretches of the two orders, and the one in
the smallest document counts as the original.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racelens.llm.words import GroupOrder, hashed_lines, repeated_spans, window_hashes

SHORTEST = 50
#: Words of an anchor.
ANCHOR = 10


class SuffixOrder:
    """The order of some word sequences, and how many words each shares with the next one."""

    def __init__(self, hashes: np.ndarray, at: np.ndarray, room: np.ndarray, size: int, step: int):
        """Each sequence starts at one of ``at``, goes on by ``step``, and has ``room`` words, or ``size`` if fewer."""
        place = at[:, None] + step * np.arange(size)
        words = hashes[np.clip(place, 0, len(hashes) - 1)]
        beyond = np.arange(size) >= room[:, None]
        words[beyond] = np.broadcast_to(np.arange(len(at), dtype=np.uint64)[:, None], words.shape)[beyond]  # equal to no other's
        self.order = np.argsort(words.view(f"S{8 * size}").ravel())
        words = words[self.order]
        same = np.c_[words[1:] == words[:-1], np.zeros(max(0, len(at) - 1), bool)]
        self.shared = np.argmin(same, axis=1)

    def reach(self) -> np.ndarray:
        """The most words that each sequence shares with any other: a neighbour has them."""
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.maximum(np.r_[0, self.shared], np.r_[self.shared, 0])
        return out

    def stretch(self, length: int) -> np.ndarray:
        """For each sequence the stretch of the order in which all share so many first words."""
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.r_[0, np.cumsum(self.shared < length)]
        return out


def _find(doc: np.ndarray, first_word: np.ndarray, text: bytes, size: int, group_order: GroupOrder):
    """Spans of lines of ``text`` that also stand in a document with a smaller id: document, first and end word, an earlier document."""
    hashes, first = hashed_lines(text)
    groups = group_order.ranks(window_hashes(hashes, ANCHOR))
    # Lines have `size` words at least; the last groups of one reach into the next and don't count.
    line = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(groups)]
    groups[np.arange(len(groups)) + ANCHOR > first[line + 1]] = np.iinfo(np.uint64).max
    anchor = np.minimum.reduceat(groups, first[:-1])
    at = np.flatnonzero(groups == anchor[line])
    order = np.argsort(groups[at])
    same = np.diff(groups[at][order]) == 0
    at = at[np.sort(order[(np.r_[same, False] | np.r_[False, same])[:len(order)]])]
    nothing = (np.empty(0, np.int64),) * 4
    if not len(at):
        return nothing
    own, most_left = line[at], size - ANCHOR
    before, after = at - first[own], first[own + 1] - at
    right, left = SuffixOrder(hashes, at, after, size, 1), SuffixOrder(hashes, at - 1, before, most_left, -1)
    reach_right, reach_left = right.reach(), left.reach()
    windows, earlier = [], []
    for n_left in range(most_left + 1):
        long = np.flatnonzero((reach_right >= size - n_left) & (reach_left >= n_left))
        if not len(long):
            continue
        key = right.stretch(size - n_left)[long] * len(at) + left.stretch(n_left)[long]
        order = np.argsort(key)
        long, start = long[order], np.flatnonzero(np.diff(key[order], prepend=-1))
        owner = doc[own[long]]
        original = np.repeat(np.minimum.reduceat(owner, start), np.diff(start, append=len(long)))
        late = owner > original
        windows.append(at[long[late]] - n_left)
        earlier.append(original[late])
    windows, earlier = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (windows, earlier))
    if not len(windows):
        return nothing
    order = np.argsort(windows)
    windows, earlier = windows[order], earlier[order]
    new = np.flatnonzero(np.r_[True, (np.diff(windows) > 1) | (line[windows[1:]] != line[windows[:-1]])])
    last, where = np.r_[new[1:], len(windows)] - 1, line[windows[new]]
    start = windows[new] - first[where] + first_word[where]
    return doc[where], start, start + windows[last] - windows[new] + size, np.minimum.reduceat(earlier, new)


def repeated_passages(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Passages of ``shortest`` words or more that also lie in a document with a smaller id.

    Returns one row for each: ``doc_id``, ``first_word``, ``end_word`` (exclusive) and
    ``earlier_doc_id``, a document with a smaller id that holds part of the passage.
    Passages of a document neither overlap nor touch. Documents without any, null or
    short texts and rows without a ``doc_id`` give no rows; rows that share a ``doc_id``
    are one document; other columns are ignored.
    """
    spans = repeated_spans(docs, shortest, ANCHOR, _find)
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")  # no more than the document has words
    before = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before >= F.col("first_word"), 0).otherwise(1)
    passages = spans.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_order))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
        F.min("earlier_doc_id").alias("earlier_doc_id")).drop("passage")
