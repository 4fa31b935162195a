"""Packing of tokenised documents into fixed-length training sequences.

Every task keeps a fixed number of open windows. A document longer than a window
fills whole windows first; the rest of it goes into the open window that it fills
best. When it fits in none and no more may be opened, the fullest is closed. What is
still open when tasks end is merged across tasks, and there pieces are cut so that
only the last sequence of a merge is padded.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelens.llm.shared import saved
from racelens.llm.tokens import encoder

OPEN_WINDOWS = 64
#: Tasks whose open windows are merged together.
MERGED_TASKS = 16
#: Bytes of ids that a task gathers before it hands on rows.
OUTPUT_BYTES = 8 << 20

FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
          ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("task", pa.int64())]
SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, task long"

#: Document id, start in the document, number of ids, ids of the whole document, the ids.
Piece = tuple[int | None, int, int, int, bytes]


class OpenWindows:
    """At most ``limit`` windows of ``size`` ids that are still being filled."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.rooms: list[int] = []  # ascending; windows[i] has rooms[i] free
        self.windows: list[list[Piece]] = []

    def _take(self, i: int) -> tuple[int, list[Piece]]:
        return self.rooms.pop(i), self.windows.pop(i)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places a piece no longer than a window; yields windows that are thereby closed."""
        i = bisect.bisect_left(self.rooms, piece[2])
        if i < len(self.rooms):
            room, window = self._take(i)
        else:
            if len(self.rooms) >= self.limit:
                yield self._take(0)[1]
            room, window = self.size, []
        window.append(piece)
        room -= piece[2]
        if room == 0:
            yield window
        else:
            i = bisect.bisect_left(self.rooms, room)
            self.rooms.insert(i, room)
            self.windows.insert(i, window)


class _Rows:
    """Output rows, handed on in batches of bounded size."""

    def __init__(self, task: int):
        self.task, self.rows, self.bytes = task, [], 0

    def add(self, window: list[Piece], sequence: int | None) -> None:
        offset = 0
        for piece in window:
            self.rows.append((*piece, sequence, offset, self.task))
            offset += piece[2]
            self.bytes += len(piece[4])

    def batches(self, least: int = OUTPUT_BYTES) -> Iterator[pa.RecordBatch]:
        if self.rows and self.bytes >= least:
            columns = [pa.array(x, kind) for x, (_, kind) in zip(zip(*self.rows), FIELDS, strict=True)]
            self.rows, self.bytes = [], 0
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(FIELDS))


def _pack(tokenizer: str, special_as_text: bool, end_id: int, size: int, limit: int):
    def pack(batches):
        task = TaskContext.get().partitionId()
        text_encoder, windows, rows, n = encoder(tokenizer, special_as_text), OpenWindows(size, limit), _Rows(task), 0
        end, width = np.array([end_id], text_encoder.dtype).tobytes(), text_encoder.dtype.itemsize
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = text_encoder.ids(text.as_py()).tobytes() + end
                total = len(ids) // width
                for start in range(0, total, size):
                    part = ids[start * width:(start + size) * width]
                    for window in windows.add((doc_id, start, len(part) // width, total, part)):
                        rows.add(window, (task << 32) + n)
                        n += 1
                yield from rows.batches()
        for window in windows.windows:
            rows.add(window, None)
        yield from rows.batches(0)

    return pack


def _merge(size: int, limit: int, width: int):
    def merge(batches):
        task = (1 << 30) + TaskContext.get().partitionId()  # apart from the sequences closed before
        windows, rows, n = OpenWindows(size, limit), _Rows(task), 0
        for batch in batches:
            for piece in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                for window in windows.add(piece):
                    rows.add(window, (task << 32) + n)
                    n += 1
                yield from rows.batches()
        filled, room = [], size
        for doc_id, start, length, total, ids in (x for window in windows.windows for x in window):
            while length:
                now = min(length, room)
                filled.append((doc_id, start, now, total, ids[:now * width]))
                start, length, ids, room = start + now, length - now, ids[now * width:], room - now
                if not room:
                    rows.add(filled, (task << 32) + n)
                    filled, room, n = [], size, n + 1
        if filled:
            rows.add(filled, (task << 32) + n)
        yield from rows.batches(0)

    return merge


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 1024,
                   open_windows: int = OPEN_WINDOWS, special_as_text: bool = False) -> DataFrame:
    """Packs ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` ids.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``doc_tokens``, ``ids`` (little-endian, 16-bit where the
    vocabulary allows, else 32-bit), ``sequence_id`` and ``offset``, its place in the
    sequence. Where a text spells a special token, it gets that token's id unless
    ``special_as_text``. Each id lies in exactly one piece; ``end_id`` ends each document. A null or
    empty text is the end id alone; repeated rows are packed as often as they occur; a
    null ``doc_id`` stays null; other columns are ignored. No rows give no pieces.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = saved(rows.mapInArrow(_pack(tokenizer, special_as_text, end_id, size, open_windows), SCHEMA), "packed")
    left = packed.where("sequence_id is null").repartition(F.floor(F.col("task") / MERGED_TASKS))
    merged = left.sortWithinPartitions(F.desc("length"), "doc_id", "start").mapInArrow(
        _merge(size, open_windows, encoder(tokenizer).dtype.itemsize), SCHEMA)
    return packed.where("sequence_id is not null").unionByName(merged).drop("task")
