"""Which tokens of two tokenizers stand for the same text, and how common each pair is.

Both tokenizers encode the same bytes. Where a token of each ends at the same byte, the
text is cut: the tokens between two cuts are a group. Two tokens are linked where their
bytes overlap, and a pair of ids counts once for each document that links it.

The links of a large corpus don't fit in memory, so the counting is external. Tasks encode
documents and sort the pairs of many of them at a time into runs, cut into parts by the
first tokenizer's id and packed with zstd. Merges then read some runs side by side, block by
block with a heap that holds the next block of each, until one list of counts is left for each
part. It is ordered by the first id, so one pass also gives each id's highest count. Last,
every run meets the counts of its part again, and what they give is summed by document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from racelens.llm.shared import saved

#: Parts of the first tokenizer's ids. The counts of a part must fit in a task's memory; how many there
#: are depends on the vocabularies, not on the corpus.
PARTS = 16
#: Links that a task gathers before it sorts them into a run.
RUN_LINKS = 4_000_000
#: Pairs in a packed block, and runs that one merge reads side by side.
BLOCK_PAIRS, FAN_IN = 1 << 16, 64
#: Words whose tokens a Python worker remembers; then it starts anew. Longer words aren't remembered.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 400_000, 100
#: New words that are encoded as one text.
WORDS_AT_ONCE = 500
#: Packed bytes of runs that one task matches with the counts of a part.
MATCHED_BYTES = 64 << 20

_WORD_START = re.compile(r"(?<=\S)(?= )")
_UNUSUAL_SPACE = re.compile(r"\s ")
_WHITE = re.compile(r"\s")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

DOC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies spell bytes: printable ones stand for
    themselves, the others in turn for the characters from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level BPE file (A) and a sentencepiece model (B), and links their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        spelled = _byte_characters()
        vocabulary = self._a.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            self._bytes_a[i] = bytes(spelled[c] for c in piece) if all(c in spelled for c in piece) else piece.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [bytes([int(m[1], 16)]) if self._b.is_byte(i) and (m := _BYTE.fullmatch(x)) else x.replace("▁", " ").encode()
                         for i, x in enumerate(pieces)]
        self.size_b = len(pieces)
        self._length_a, self._length_b = (np.array(list(map(len, x)), np.int64) for x in (self._bytes_a, self._bytes_b))
        # An id's text with the mark that follows it: within a side, or at its end.
        self._text_a = np.array([[f"{i},", f"{i}|"] for i in range(len(self._bytes_a))], object)
        self._text_b = np.array([[f"{i},", f"{i};"] for i in range(self.size_b)], object)
        # No piece has a space after another character, so words can be encoded one by one.
        self._by_word = not any(re.search("[^▁]▁", x) for x in pieces)
        self._space = self._b.piece_to_id("▁")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._texts: list[str | None] = []
        self._counts = np.empty((1024, 4), np.int64)
        self._first = np.zeros(1024, np.int64)
        self._pairs = np.empty(1 << 16, np.int64)

    def words(self, text: str) -> list[str]:
        """The text in pieces that both tokenizers encode on their own; each stands for a space and itself."""
        if not self._by_word:
            return [text]
        if _UNUSUAL_SPACE.search(text) or text.startswith(" "):
            return [x[1:] for x in _WORD_START.split(" " + text)]
        return text.split(" ")

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """The ids of A and B for all words, one after another; the length in bytes of each
        word with its space; and the numbers of words that the tokens don't spell, which have no ids."""
        whole = [f" {w}".encode() for w in words]
        lengths = np.array(list(map(len, whole)), np.int64)
        # Plain words can be encoded many at a time, as one text.
        if self._by_word and all(words) and not any(map(_WHITE.search, words)):
            texts = [" ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        else:
            texts = words
        ids_a = [x.ids for x in self._a.encode_batch_fast([" " + x for x in texts], add_special_tokens=False)]
        ids_b = [x or [self._space] for x in self._b.encode(texts, num_threads=1)]  # an empty word is a space alone
        a, b = (list(chain.from_iterable(x)) for x in (ids_a, ids_b))
        if b"".join(map(self._bytes_a.__getitem__, a)) == b"".join(whole) == b"".join(map(self._bytes_b.__getitem__, b)):
            return np.array(a, np.int64), np.array(b, np.int64), lengths, []
        if len(words) == 1:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64), [0]
        middle = len(words) // 2
        one, two = self._encoded(words[:middle]), self._encoded(words[middle:])
        return *(np.concatenate([x, y]) for x, y in zip(one[:3], two[:3], strict=True)), one[3] + [middle + i for i in two[3]]

    def _learn(self, words: list[str]) -> None:
        """Remembers the tokens and links of new words, all of them aligned in one go."""
        a, b, lengths, unspelled = self._encoded(words)
        word_ends = np.cumsum(lengths)
        ends_a, ends_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]))
        again = np.flatnonzero(ends[1:] == ends[:-1])
        cuts, ends = ends[again], np.delete(ends, again)
        # Each stretch between two ends belongs to one token of A and one of B.
        pairs = a[np.searchsorted(ends_a, ends)] * self.size_b + b[np.searchsorted(ends_b, ends)]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        last_a, last_b = (cuts[g] == x for g, x in ((group_a, ends_a), (group_b, ends_b)))
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        spelled = np.concatenate([self._text_a[a, last_a.astype(int)], self._text_b[b, last_b.astype(int)]])[order].tolist()
        upto = np.stack([np.searchsorted(x, word_ends, side="right") for x in (ends_a, ends_b, cuts, ends)], axis=1)
        n_new, at = len(words), len(self._texts)
        while at + n_new + 1 > len(self._first):
            self._counts, self._first = np.concatenate([self._counts] * 2), np.concatenate([self._first] * 2)
        start = int(self._first[at])
        while start + len(pairs) > len(self._pairs):
            self._pairs = np.concatenate([self._pairs] * 2)
        self._pairs[start:start + len(pairs)] = pairs
        self._counts[at:at + n_new] = np.diff(upto, axis=0, prepend=0)
        self._first[at + 1:at + n_new + 1] = start + upto[:, 3]
        texts_end = (upto[:, 0] + upto[:, 1]).tolist()
        self._texts += ["".join(spelled[i:j]) for i, j in zip([0, *texts_end], texts_end, strict=False)]
        for i in unspelled:
            self._texts[at + i] = None
        self._known.update(zip(words, range(at, at + n_new), strict=True))

    def align(self, texts: list[str | None]) -> Iterator[tuple[tuple[int, int, int, int], str, np.ndarray]]:
        """For each text: how many tokens of A and B, groups and links it has; its groups as
        ``a1,a2|b1;a3|b2,b3``; and its links, each as ``a * size_b + b``.

        All are zero or empty for null and empty texts, and where the tokens don't spell the text.
        """
        split = [self.words(text) if text else [] for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        new = list({w for words in split for w in words}.difference(self._known))
        if new:
            odd = [w for w in new if not w or _WHITE.search(w)]
            for part in (list(set(new).difference(odd)), odd):
                if part:
                    self._learn(part)
        for words in split:
            own = list(map(self._known.__getitem__, words))
            spelled = list(map(self._texts.__getitem__, own))
            if not own or None in spelled:
                yield (0, 0, 0, 0), "", np.empty(0, np.int64)
                continue
            own = np.array(own)
            first, counts = self._first[own], self._counts[own]
            links = counts[:, 3]
            place = np.arange(int(links.sum())) + np.repeat(first - np.cumsum(links) + links, links)
            yield tuple(counts.sum(axis=0).tolist()), "".join(spelled)[:-1], self._pairs[place]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                self._texts[self._known.pop(word)] = None


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
    return Aligner(path_a, path_b)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of integers from 0, each in as few bytes as its largest needs, as zstd."""
    parts = []
    for x in columns:
        x = x.astype(np.min_scalar_type(int(x.max(initial=0))))
        parts += [np.array([len(x), x.itemsize], "<i8").tobytes(), x.tobytes()]
    return zstandard.compress(b"".join(parts), 3)


def _unpacked(data: bytes) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(data), 0, []
    while at < len(data):
        n, width = np.frombuffer(data, "<i8", 2, at).tolist()
        out.append(np.frombuffer(data, f"u{width}", n, at + 16).astype(np.int64))
        at += 16 + n * width
    return out


def _blocks(pairs: np.ndarray, docs: np.ndarray) -> list[bytes]:
    """A sorted list of pairs and their numbers of documents, in packed blocks."""
    return [_packed(np.diff(pairs[i:i + BLOCK_PAIRS], prepend=0), docs[i:i + BLOCK_PAIRS]) for i in range(0, len(pairs), BLOCK_PAIRS)]


def _block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, docs = _unpacked(data)
    return np.cumsum(steps), docs


#: One row for each document, and one for each part of a run (``part`` to ``links``).
RUN_SCHEMA = pa.schema([("task", pa.int64()), ("doc", pa.int64()), ("doc_id", pa.int64()), *[(x, pa.int64()) for x in DOC_COLUMNS], ("groups_sha256", pa.string()),
                        ("part", pa.int32()), ("run", pa.int64()), ("counts", pa.list_(pa.binary())), ("links", pa.binary())])


def _part_of(a: np.ndarray) -> np.ndarray:
    """Spreads ids over the parts; neighbouring ids are about equally common."""
    return a % PARTS

RUN_COLUMNS = ("task long, doc long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "part int, run long, counts array<binary>, links binary")


def _sorted_run(links: np.ndarray, n_docs: int, size_b: int) -> Iterator[dict]:
    """A run by parts: its pairs with their numbers of documents, then the documents of each pair.

    ``links``: for each link the pair times ``n_docs`` plus the document's number in the run.
    """
    links.sort()
    new = np.flatnonzero(np.diff(links, prepend=-1))
    times, (pairs, docs) = np.diff(new, append=len(links)), np.divmod(links[new], n_docs)
    part = pairs // size_b % PARTS
    for p in np.unique(part).tolist():
        mine = part == p
        own, steps = pairs[mine], docs[mine]
        start = np.flatnonzero(np.diff(own, prepend=-1))
        whole = steps[start]
        steps = np.diff(steps, prepend=0)  # documents ascend within a pair
        steps[start] = whole
        yield {"part": p, "counts": _blocks(own[start], np.diff(start, append=len(own))), "links": _packed(steps, times[mine] - 1)}


def _write_runs(path_a: str, path_b: str):
    def write(batches):
        own, task = aligner(path_a, path_b), TaskContext.get().partitionId()
        doc, first, run, links, held = 0, 0, 0, [], 0

        def flushed() -> pa.RecordBatch:
            n_docs = doc - first
            keys = np.concatenate([pairs * n_docs + i for i, pairs in links])
            links.clear()
            place = {"task": task, "doc": first, "run": run}
            return pa.RecordBatch.from_pylist([place | row for row in _sorted_run(keys, n_docs, own.size_b)], RUN_SCHEMA)

        for batch in batches:
            texts, rows = batch.column(1), []
            for at in range(0, len(texts), 256):
                for counts, groups, pairs in own.align(texts.slice(at, 256).to_pylist()):
                    rows.append({"task": task, "doc": doc, **dict(zip(DOC_COLUMNS, counts, strict=True)),
                                 "groups_sha256": hashlib.sha256(groups.encode()).hexdigest() if groups else ""})
                    if len(pairs):
                        links.append((doc - first, pairs))
                        held += len(pairs)
                    doc += 1
                    if held >= RUN_LINKS:
                        yield flushed()
                        first, run, held = doc, run + 1, 0
            found = pa.RecordBatch.from_pylist(rows, RUN_SCHEMA)
            yield found.set_column(2, RUN_SCHEMA.field(2), batch.column(0))
        if links:
            yield flushed()

    return write


def _merged(runs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of some runs, in order, with their documents in all of them together.

    The heap holds where each run's current block ends. Up to the nearest such end, no
    later block can add anything, so all that stands before it is summed and put out.
    """
    rest = [iter(blocks) for blocks in runs]
    open_blocks = [_block(next(x)) for x in rest]
    ends = [(int(pairs[-1]), i) for i, (pairs, _) in enumerate(open_blocks)]
    heapq.heapify(ends)
    out = []
    while ends:
        end, i = ends[0]
        taken = []
        for k, (pairs, docs) in enumerate(open_blocks):
            upto = int(np.searchsorted(pairs, end, side="right"))
            if upto:
                taken.append((pairs[:upto], docs[:upto]))
                open_blocks[k] = pairs[upto:], docs[upto:]
        if taken:
            pairs, docs = map(np.concatenate, zip(*taken, strict=True))
            order = np.argsort(pairs, kind="stable")
            start = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            out.append((pairs[order][start], np.add.reduceat(docs[order], start)))
        following = next(rest[i], None)
        if following is None:
            heapq.heappop(ends)
        else:
            open_blocks[i] = _block(following)
            heapq.heapreplace(ends, (int(open_blocks[i][0][-1]), i))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def _merge(batches):
    """Merges the runs of each group; the rows of a group follow one another."""
    own, runs = None, []
    schema = pa.schema([("part", pa.int32()), ("run", pa.int64()), ("counts", pa.list_(pa.binary()))])
    merged = lambda: pa.RecordBatch.from_pylist([{"part": own[0], "run": own[1], "counts": _blocks(*_merged(runs))}], schema)
    for batch in batches:
        for part, group, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if own not in (None, (part, group)):
                yield merged()
                runs = []
            own = part, group
            runs.append(counts)
    if own:
        yield merged()


def pair_counts(runs: DataFrame) -> DataFrame:
    """One list of counts for each part (``part``, ``run``, ``counts``), from the runs of all tasks."""
    n_runs = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    counts = runs.select("part", F.xxhash64("task", "run").alias("run"), "counts")
    merged = n_runs == 0
    while not merged:
        groups = -(-n_runs // FAN_IN)
        grouped = counts.select("part", F.pmod("run", F.lit(groups)).alias("run"), "counts").repartition("part", "run")
        counts = saved(grouped.sortWithinPartitions("part", "run").mapInArrow(_merge, "part int, run long, counts array<binary>"), "pair-counts")
        merged, n_runs = groups == 1, groups
    return counts


def _give_back(size_b: int):
    """What the pairs of each run give to its documents; the counts of a part come before its runs."""
    schema = pa.schema([("task", pa.int64()), ("doc", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64())])

    def give(batches):
        known = None
        for batch in batches:
            for task, first, counts, links in zip(*(batch.column(x).to_pylist() for x in ("task", "doc", "counts", "links")), strict=True):
                pairs, docs = map(np.concatenate, zip(*map(_block, counts), strict=True))
                if links is None:
                    # Pairs stand in the order of A's ids, so the highest count of each id is that of a stretch.
                    start = np.flatnonzero(np.diff(pairs // size_b, prepend=-1))
                    best = np.repeat(np.maximum.reduceat(docs, start), np.diff(start, append=len(pairs)))
                    known = pairs, docs, docs == best
                    continue
                place = np.repeat(np.searchsorted(known[0], pairs), docs)
                steps, times = _unpacked(links)
                times += 1
                upto, start = np.cumsum(steps), np.cumsum(docs) - docs
                own = upto - np.repeat(upto[start] - steps[start], docs)
                sums = np.bincount(own, known[1][place] * times).astype(np.int64)
                n_best = np.bincount(own, known[2][place] * times).astype(np.int64)
                there = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(there), task)), pa.array(there + first), pa.array(n_best[there]),
                                                  pa.array(sums[there])], schema=schema)

    return give


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Aligns the tokens of each text of ``docs`` (``doc_id``, ``text``) by two tokenizer files.

    Returns one row for each document: ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is in as many documents of
    the corpus as any pair of the same A id; ``count_sum``, in how many documents the pairs of
    its links are, summed; and ``groups_sha256`` of its groups as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts, and those that the tokens don't spell, give zeros and an empty text.
    Repeated rows are documents of their own; other columns are ignored.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_file=path_b).get_piece_size()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    written = saved(rows.mapInArrow(_write_runs(path_a, path_b), RUN_COLUMNS), "alignments")
    runs = written.where("part IS NOT NULL").select("task", "doc", "part", "run", "counts", "links")
    counts = pair_counts(runs)
    # Parts are matched in slices, each with a copy of the part's counts.
    packed = runs.agg(F.sum(F.length("links"))).first()[0] or 0
    slices = -(-packed // (PARTS * MATCHED_BYTES)) or 1
    sliced = runs.withColumn("slice", F.pmod(F.xxhash64("task", "run"), F.lit(slices)))
    none = F.lit(None)
    copies = counts.select(none.cast("long").alias("task"), none.cast("long").alias("doc"), "part", none.cast("long").alias("run"), "counts",
                           none.cast("binary").alias("links"), F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, slices - 1)))).alias("slice"))
    together = sliced.unionByName(copies).repartition("part", "slice").sortWithinPartitions("part", "slice", F.col("run").asc_nulls_first())
    given = together.mapInArrow(_give_back(size_b), "task long, doc long, n_best long, count_sum long")
    given = given.groupBy("task", "doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = written.where("part IS NULL").join(given, ["task", "doc"], "left").fillna(0, ["n_best", "count_sum"])
    return found.select("doc_id", *DOC_COLUMNS, "n_best", "count_sum", "groups_sha256")
