"""Word windows of many texts at once, and their way to the task that counts them.

Words are runs without ASCII white space. A window is a number of consecutive words of
one text. Each window has a minimiser, the least hash among the shorter word groups in
it. Equal windows have equal minimisers, and neighbouring windows mostly share theirs,
so a stretch of windows with one minimiser travels as one string to the bucket that the
minimiser names, and each bucket sees every copy of its windows. Word groups that would
draw far more text than others are counted first and serve only where a window has no other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.llm.shared import saved

#: Bytes of text worked on at once; a longer text goes alone.
BYTES_AT_ONCE = 4 << 20
#: Buckets for each input partition.
BUCKETS = 16
#: Buckets for each task that compares windows, so that there are more tasks for more input.
TASK_BUCKETS = 8
#: Word groups are counted in so many classes of hashes at most.
MOST_CLASSES = 1 << 20
#: A class is common if it draws so many times the text of a mean one.
COMMON = 8

_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, 512, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """The words of several texts: joined by one space, where each starts in that, hashes, and texts' first words."""

    joined: np.ndarray
    starts: np.ndarray  # one more than words
    hashes: np.ndarray
    first: np.ndarray  # one more than texts


def words_of(data: np.ndarray, ends: np.ndarray) -> Words:
    """``data``: the UTF-8 bytes of texts one after another; ``ends``: where each ends."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    cut[0] = True
    opens = inside & np.r_[True, ~inside[:-1]][:len(data)] | inside & cut[:-1]
    start = np.flatnonzero(opens)
    at = np.flatnonzero(inside)
    word = np.cumsum(opens)[at] - 1  # of each byte
    length = np.bincount(word, minlength=len(start))
    place = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length)
    starts = np.r_[0, np.cumsum(length + 1)]
    joined = np.full(int(starts[-1]), 32, np.uint8)
    joined[starts[word] + place] = data[at]
    powers = np.ones(int(length.max(initial=0)) + 1, np.uint64)
    powers[1:] = _BASE
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * powers[place], starts[:-1] - np.arange(len(start))) \
        if len(start) else np.empty(0, np.uint64)
    return Words(joined, starts, _mixed(hashes + length.astype(np.uint64)), np.r_[0, np.searchsorted(start, ends)])


def window_hashes(words: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, text ends ignored."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += words[i:i + n] * _FACTORS[(salt + i) % len(_FACTORS)]
    return _mixed(out)


def _sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while done < size:  # least of `done` values, then of up to twice as many
        step = min(done, size - done)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        done += step
    return x


@dataclass
class GroupOrder:
    """The order of word groups in which a window's least is its minimiser: by hash, the common ones last."""

    common: np.ndarray  # whether each class of hashes is

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        rank = hashes & np.uint64((1 << 63) - 1)
        return rank | self.common[rank % np.uint64(len(self.common))].astype(np.uint64) << np.uint64(63)


def inner_windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows that lie within one text, and the text of each."""
    n = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    return np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[text], text


def slices(column: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and text ends of runs of rows of a binary column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, j, data[offsets[i]:offsets[j]], offsets[i + 1:j + 1] - offsets[i]
        i = j


def _same_minimiser(words: Words, size: int, group: int, order: GroupOrder):
    """First and last window, text and minimiser of each stretch of windows that share one."""
    window, text = inner_windows(words.first, size)
    least = _sliding_least(order.ranks(window_hashes(words.hashes, group)), size - group + 1)[window]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])][:len(window)])
    last = np.r_[new[1:], len(window)][:len(new)] - 1
    return window[new], window[last], text[new], least[new]


def _text_drawn(size: int, group: int, classes: int):
    def count(batches):
        order, drawn = GroupOrder(np.zeros(classes, bool)), np.zeros(classes, np.int64)
        for batch in batches:
            for _, _, data, ends in slices(batch.column(0)):
                words = words_of(data, ends)
                first, last, _, least = _same_minimiser(words, size, group, order)
                np.add.at(drawn, least % np.uint64(classes), words.starts[last + size] - words.starts[first])
        found = np.flatnonzero(drawn)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(drawn[found])], ["class", "drawn"])

    return count


def group_order(rows: DataFrame, size: int, group: int, classes: int) -> GroupOrder:
    """Finds the word groups that draw much of the ``text`` of ``rows``."""
    drawn = saved(rows.select("text").mapInArrow(_text_drawn(size, group, classes), "class long, drawn long").groupBy(
        "class").agg(F.sum("drawn").alias("drawn")), "text-drawn")
    mean = (drawn.agg(F.sum("drawn")).first()[0] or 0) / classes
    common = np.zeros(classes, bool)
    common[[x[0] for x in drawn.where(F.col("drawn") > COMMON * mean).select("class").collect()]] = True  # an eighth at most
    return GroupOrder(common)


STRETCHES = "bucket long, doc_id binary, first_word binary, words binary"
SPANS = [("doc_id", pa.int64()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("earlier_doc_id", pa.int64())]


def _stretches(size: int, group: int, buckets: int, order: GroupOrder):
    schema = pa.schema([("bucket", pa.int64()), ("doc_id", pa.binary()), ("first_word", pa.binary()), ("words", pa.binary())])

    def cut(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, j, data, ends in slices(batch.column(1)):
                words = words_of(data, ends)
                window, last, text, least = _same_minimiser(words, size, group, order)
                if not len(window):
                    continue
                doc = ids[i:j][text]
                first = window - words.first[text]
                joined = words.joined.tobytes()
                a, b = words.starts[window], words.starts[last + size] - 1
                by_doc = np.argsort(doc, kind="stable")  # the first copy of a string is that of the smallest id
                out, seen = defaultdict(lambda: ([], [], [])), {}
                for at, name, place, start, end in zip((least % np.uint64(buckets))[by_doc].tolist(), doc[by_doc].tolist(),
                                                       first[by_doc].tolist(), a[by_doc].tolist(), b[by_doc].tolist(), strict=True):
                    string = joined[start:end]
                    known = seen.setdefault(string, name)
                    if known == name:
                        docs, places, strings = out[at]
                        strings.append(string)
                    else:  # all its windows are known to lie in an earlier document: nothing to compare
                        docs, places, strings = out[-1 - at]
                        strings.append(b"%d %d" % (string.count(b" ") + 1, known))
                    docs.append(name)
                    places.append(place)
                yield pa.RecordBatch.from_arrays([
                    pa.array(list(out), pa.int64()), *(pa.array([np.array(x[k], np.int64).tobytes() for x in out.values()], pa.binary()) for k in (0, 1)),
                    pa.array([packer.compress(b"\n".join(x[2])) for x in out.values()], pa.binary())], schema=schema)

    return cut


def _repeated(size: int, find, order: GroupOrder):
    schema = pa.schema(SPANS)

    def count(batches):
        unpacker = zstandard.ZstdDecompressor()
        bucket, held = None, []

        def settle():
            doc, first = (np.concatenate([np.frombuffer(x[k], np.int64) for x in held]) for k in (0, 1))
            text = b"\n".join([unpacker.decompress(x[2]) for x in held])
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in find(doc, first, text, size, order)], schema=schema)

        for batch in batches:
            for at, *row in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if at < 0:  # settled where it was cut
                    known = np.array(unpacker.decompress(row[2]).split(), np.int64).reshape(-1, 2)
                    first = np.frombuffer(row[1], np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                        np.frombuffer(row[0], np.int64), first, first + known[:, 0], known[:, 1])], schema=schema)
                    continue
                if at != bucket and held:
                    yield settle()
                bucket = at
                held.append(row)
        if held:
            yield settle()

    return count


def hashed_lines(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text's lines, none empty, and the first word of each line and the end."""
    data = np.frombuffer(text, np.uint8)
    ends = np.r_[np.flatnonzero(data == 10), len(data)]
    hashes, first, i, before = [], [np.zeros(1, np.int64)], 0, 0
    while i < len(ends):
        start = int(ends[i - 1]) + 1 if i else 0
        j = max(i + 1, int(np.searchsorted(ends, start + BYTES_AT_ONCE)))
        words = words_of(data[start:ends[j - 1]], ends[i:j] - start)
        hashes.append(words.hashes)
        first.append(words.first[1:] + before)
        before, i = before + len(words.hashes), j
    return np.concatenate(hashes), np.concatenate(first)


def repeated_windows(doc: np.ndarray, first_word: np.ndarray, hashes: np.ndarray, first: np.ndarray, size: int):
    """Spans of windows that also lie in a document with a smaller id.

    ``doc`` and ``first_word`` tell where each line comes from. The windows are sorted;
    copies then lie side by side, and all but those of the smallest id are repeats.
    Returns document, first word, end word and an earlier document of each span.
    """
    window, line = inner_windows(first, size)
    key = window_hashes(hashes, size)[window]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.r_[same, False] | np.r_[False, same]
    order = order[twice[:len(order)]]  # windows without a copy are settled
    if not len(order):
        return (np.empty(0, np.int64),) * 4
    check = window_hashes(hashes, size, 256)[window[order]]  # a second hash: 128 bits decide
    new = np.flatnonzero(np.r_[True, (key[order][1:] != key[order][:-1]) | (check[1:] != check[:-1])])
    owner = doc[line[order]]
    earliest = np.repeat(np.minimum.reduceat(owner, new), np.diff(np.r_[new, len(order)]))
    late = owner > earliest
    place, least = order[late], earliest[late]
    by_place = np.argsort(place)
    place, least = place[by_place], least[by_place]
    if not len(place):
        return (np.empty(0, np.int64),) * 4
    new = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (line[place[1:]] != line[place[:-1]])])
    last = np.r_[new[1:], len(place)] - 1
    where = line[place[new]]
    at = window[place[new]] - first[where] + first_word[where]
    return doc[where], at, at + (last - new) + size, np.minimum.reduceat(least, new)


def repeated_spans(docs: DataFrame, size: int, group: int, find) -> DataFrame:
    """``doc_id``, ``first_word``, ``end_word`` and ``earlier_doc_id`` of spans of ``docs``
    whose windows of ``size`` words also lie in a document with a smaller id.

    Spans of one document may overlap. ``find(doc, first_word, text, size, order)`` compares
    the strings of a bucket; ``group`` is the number of words whose hash picks the bucket. Rows
    without an id or text have no windows, and rows that share an id are one document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where(
        "doc_id is not null and text is not null")
    buckets = BUCKETS * max(1, rows.rdd.getNumPartitions())
    order = group_order(rows, size, group, min(buckets, MOST_CLASSES))
    cut = rows.mapInArrow(_stretches(size, group, buckets, order), STRETCHES)
    return cut.repartition(buckets // TASK_BUCKETS, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _repeated(size, find, order), "doc_id long, first_word long, end_word long, earlier_doc_id long")
