"""Benchmark items in training documents, by a BM25 index of the items.

Documents are the queries: each passage of a document searches an inverted index of the
benchmark items with block-max WAND, which skips items whose words can't add up to the
threshold. An item's scores are scaled so that the threshold is the least that a passage
with the required share of its shingles can score; a search therefore misses no such
passage. The items found are then compared with the passage shingle by shingle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
LEAST_OVERLAP = 0.8
K1, B = 1.2, 0.75
#: Postings of a block.
BLOCK = 16
#: Wide blocks that the items of an index are divided into; a table holds each word's best score in each.
WIDE_BLOCKS = 64
#: Bytes of items in one index; a larger benchmark is searched in several passes.
INDEX_BYTES = 8 << 20

_TO_SPACE = bytes(i if chr(i).isalnum() or i > 127 else 32 for i in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case; ASCII marks count as space."""
    return (text or "").lower().encode().translate(_TO_SPACE).split()


def shingles(words: list[bytes], size: int = SHINGLE) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[i:] for i in range(size))))


class LengthClass:
    """An index of items of similar length, and the passages to search it with."""

    def __init__(self, items: list[tuple[int, list[int]]], n_terms: int, idf: np.ndarray, mean_length: float):
        self.half = math.ceil(1.25 * max(len(x) for _, x in items))  # of a passage: room for words put in between
        postings = defaultdict(list)
        self.wide = np.zeros((n_terms, min(WIDE_BLOCKS, len(items))), np.float32)
        for place, (number, terms) in enumerate(items):
            counts = Counter(terms)
            norm = K1 * (1 - B + B * len(terms) / mean_length)
            scores = {t: float(idf[t]) * n * (K1 + 1) / (n + norm) for t, n in counts.items()}
            may_lack = math.floor((1 - LEAST_OVERLAP) * max(1, len(terms) - SHINGLE + 1) + 1e-9)  # each word lacking costs a shingle at least
            least = sum(sorted(scores.values())[:max(1, len(scores) - may_lack)])
            block = place * self.wide.shape[1] // len(items)
            for t, score in scores.items():
                postings[t].append((number, score / least))
                self.wide[t, block] = max(self.wide[t, block], score / least)
        self.most = np.zeros(n_terms)
        self.postings = {}
        for t, found in postings.items():
            numbers, scores = zip(*sorted(found))
            blocks = [max(scores[i:i + BLOCK]) for i in range(0, len(scores), BLOCK)]
            self.most[t] = max(blocks)
            self.postings[t] = (numbers, scores, blocks)

    def search(self, terms: set[int]) -> list[tuple[int, float]]:
        """Items that score 1 or more, by block-max WAND."""
        found, lists = [], [[*self.postings[t], self.most[t], 0] for t in terms if t in self.postings]
        now = lambda x: x[0][x[4]]
        while lists:
            lists.sort(key=now)
            total, pivot = 0.0, None
            for i, x in enumerate(lists):
                total += x[3]
                if total >= 1 - 1e-9:
                    pivot = i
                    break
            if pivot is None:
                break
            item = now(lists[pivot])
            while pivot + 1 < len(lists) and now(lists[pivot + 1]) == item:
                pivot += 1
            best, until = 0.0, now(lists[pivot + 1]) if pivot + 1 < len(lists) else math.inf
            for numbers, _, blocks, _, at in lists[:pivot + 1]:
                while (at // BLOCK + 1) * BLOCK < len(numbers) and numbers[(at // BLOCK + 1) * BLOCK - 1] < item:
                    at = (at // BLOCK + 1) * BLOCK
                end = min((at // BLOCK + 1) * BLOCK, len(numbers)) - 1
                if numbers[end] >= item:
                    best += blocks[at // BLOCK]
                    until = min(until, numbers[end] + 1)
            if best >= 1 - 1e-9:
                at_item = [x for x in lists[:pivot + 1] if now(x) <= item]
                for x in at_item:
                    while x[4] < len(x[0]) and now(x) < item:
                        x[4] += 1
                at_item = [x for x in at_item if x[4] < len(x[0]) and now(x) == item]
                score = sum(x[1][x[4]] for x in at_item)
                if score >= 1 - 1e-9:
                    found.append((item, score))
                until = item + 1
            for x in lists[:pivot + 1]:
                while x[4] < len(x[0]) and now(x) < until:
                    x[4] += 1
            lists = [x for x in lists if x[4] < len(x[0])]
        return found


class BenchmarkIndex:
    """Items given as (id, question, answer or null).

    A question under five words is one shingle of all its words. Alone it is an ordinary
    phrase, so it is left out unless it has an answer.
    """

    def __init__(self, items: list[tuple]):
        split = [(name, words_of(question), words_of(answer)) for name, question, answer in items]
        self.items = [x for x in split if len(x[1]) >= SHINGLE or x[1] and x[2]]
        self.sizes = [min(SHINGLE, len(words)) for _, words, _ in self.items]
        self.shingles = [frozenset(shingles(words, size)) for (_, words, _), size in zip(self.items, self.sizes, strict=True)]
        self.terms: dict[bytes, int] = {}
        coded = [[self.terms.setdefault(w, len(self.terms) + 1) for w in words] for _, words, _ in self.items]
        n, held = len(coded), np.zeros(len(self.terms) + 1)
        for x in coded:
            held[list(set(x))] += 1
        idf, classes = np.log1p((n - held + 0.5) / (held + 0.5)), defaultdict(list)
        for number, x in enumerate(coded):
            classes[len(x).bit_length()].append((number, x))
        mean = sum(map(len, coded)) / max(n, 1)
        self.classes = [LengthClass(x, len(self.terms) + 1, idf, mean) for x in classes.values()]

    def matches(self, text: str | None) -> list[tuple]:
        """Item id, score, overlap, first and end word of every item in a text."""
        words, get, best = words_of(text), self.terms.get, {}
        terms = np.array([get(w, 0) for w in words], np.int64)
        for part in self.classes:
            total = np.r_[0, np.cumsum(part.most[terms])]
            if total[-1] < 1 - 1e-6:
                continue
            start = np.arange(0, max(1, len(words) - part.half), part.half)
            end = np.minimum(start + 2 * part.half, len(words))
            hopeful = total[end] - total[start] >= 1 - 1e-6
            for a, b in zip(start[hopeful].tolist(), end[hopeful].tolist(), strict=True):
                own = set(terms[a:b].tolist())
                if part.wide[list(own)].sum(0).max() < 1 - 1e-4:  # no block has an item that can reach the threshold
                    continue
                split = {}
                for number, score in part.search(own):
                    size = self.sizes[number]
                    there = split[size] = split.get(size) or shingles(words[a:b], size)
                    at = [i for i, x in enumerate(there) if x in self.shingles[number]]
                    overlap = len({there[i] for i in at}) / len(self.shingles[number])
                    if overlap < LEAST_OVERLAP or not self._answered(number, words, a, b):
                        continue
                    found = (overlap, score, a + at[0], a + at[-1] + size)
                    best[number] = max(best.get(number, found), found, key=lambda x: x[0])
        return [(self.items[number][0], score, overlap, a, b) for number, (overlap, score, a, b) in sorted(best.items())]

    def _answered(self, number: int, words: list[bytes], a: int, b: int) -> bool:
        """Whether the item's answer, if it has one, stands in or next to words a to b."""
        answer = self.items[number][2]
        near = words[max(0, a - len(answer)):b + len(answer)]
        if len(answer) < SHINGLE:
            return b" %b " % b" ".join(answer) in b" %b " % b" ".join(near) if answer else True
        wanted = set(shingles(answer))
        return len(wanted.intersection(shingles(near))) >= LEAST_OVERLAP * len(wanted)


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark ``items`` (``item_id``, ``question``, ``answer``) that stand in ``docs`` (``doc_id``, ``text``).

    An item is in a document if a passage holds 0.8 or more of its question's five-word
    shingles and, where the item has an answer, as much of that next to it (a shorter
    answer must be there whole). Returns one row for each document and item: ``doc_id``,
    ``item_id``, ``score`` (1 is the threshold), ``overlap``, ``first_word`` and
    ``end_word``. A question under five words must be there whole, with its answer; without
    one it is never found, nor is a null question. Null and empty texts match nothing; repeated rows are each reported, repeated items too; a null id
    stays null; other columns are ignored.
    """
    schema = "doc_id long, item_id long, score double, overlap double, first_word long, end_word long"
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in schema.split(", ")]
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("question").cast("string").alias("question"),
                         F.col("answer").cast("string").alias("answer"))
    size = F.sum(F.coalesce(F.octet_length("question"), F.lit(0)) + F.coalesce(F.octet_length("answer"), F.lit(0)))
    passes = math.ceil((items.agg(size).first()[0] or 1) / INDEX_BYTES)
    out = spark.createDataFrame([], schema)
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("question", "item_id"), F.lit(passes)) == i)
        index = spark.sparkContext.broadcast(BenchmarkIndex([tuple(x) for x in own.collect()]))  # INDEX_BYTES of items

        def scan(batches, index=index):
            for batch in batches:
                found = [(doc_id, *x) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                         for x in index.value.matches(text.as_py())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], names)

        out = out.unionByName(rows.mapInArrow(scan, schema)) if i else rows.mapInArrow(scan, schema)
    return out
