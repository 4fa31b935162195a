"""Token-id shards with compressed document boundaries.

A shard is one binary file: the ids of its documents end to end, then two
Elias-Fano sequences, where each document ends and which document it is, and a
fixed trailer that says where those parts lie. An Elias-Fano sequence of n
ascending numbers below u takes about 2 + log2(u / n) bits a number, and a small
table of counts finds any of them without unpacking the rest, so a reader can
fetch one document with two lookups and one read.
"""

from __future__ import annotations

import math
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelens.llm.shared import new_folder, open_folder, saved
from racelens.llm.tokens import encoder

MAGIC = b"TOKSHRD1"
#: Id width, documents, documents without an id, ids, lengths of the two sequences; then MAGIC.
TRAILER = "<IQQQQQ8s"
#: Bits of the upper part that one entry of the count table covers.
BLOCK = 512
READ_IDS = 1 << 20


class EliasFano:
    """An ascending sequence of integers, packed; ``seq[i]`` unpacks one of them."""

    HEAD = struct.Struct("<qQIQ")  # smallest number, how many, low bits of each, bytes of the upper part

    def __init__(self, data: bytes):
        self.base, self.n, self.low_bits, upper = self.HEAD.unpack_from(data)
        at = self.HEAD.size
        self.upper = np.frombuffer(data, np.uint8, upper, at)
        self.counts = np.frombuffer(data, "<u4", -(-upper * 8 // BLOCK), at + upper)
        self.lower = np.frombuffer(data, np.uint8, offset=at + upper + self.counts.nbytes)

    @classmethod
    def pack(cls, numbers: np.ndarray) -> bytes:
        """``numbers``: ascending 64-bit integers, repeats allowed."""
        n, base = len(numbers), int(numbers[0]) if len(numbers) else 0
        rest = numbers.astype(np.int64).view(np.uint64) - np.int64(base).view(np.uint64)
        top = int(rest[-1]) if n else 0
        low_bits = max(0, int(math.log2(top // n))) if n and top >= n else 0
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        upper = np.packbits(bits, bitorder="little")
        before = np.searchsorted(ones, np.arange(0, len(upper) * 8, BLOCK)).astype("<u4")
        low = ((rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
        return b"".join([cls.HEAD.pack(base, n, low_bits, len(upper)), upper.tobytes(), before.tobytes(),
                         np.packbits(low.ravel(), bitorder="little").tobytes()])

    def __len__(self) -> int:
        return self.n

    def _joined(self, high: np.ndarray, first: int) -> np.ndarray:
        bits = self.low_bits
        start, end = first * bits, (first + len(high)) * bits
        low = np.unpackbits(self.lower[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
        low = low.reshape(len(high), bits).astype(np.uint64) << np.arange(bits, dtype=np.uint64)
        joined = (high.astype(np.uint64) << np.uint64(bits)) + low.sum(axis=1, dtype=np.uint64)
        return (joined + np.int64(self.base).view(np.uint64)).view(np.int64)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.counts, i, side="right")) - 1
        at = block * BLOCK // 8
        ones = np.flatnonzero(np.unpackbits(self.upper[at:at + BLOCK // 8], bitorder="little"))
        place = block * BLOCK + ones[i - int(self.counts[block])]
        return int(self._joined(np.array([place - i]), i)[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))
        return self._joined(ones - np.arange(self.n), 0)


class TokenShard:
    """Reads one shard file: any document by its place, or all of them in order."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        self._file = system.open_input_file(f"{path}/{name}")
        self._file.seek(self._file.size() - struct.calcsize(TRAILER))
        width, self.n_docs, self.n_unnamed, self.n_ids, ends, names, magic = struct.unpack(TRAILER, self._file.read())
        if magic != MAGIC:
            raise ValueError(f"{folder}/{name} is not a token shard")
        self.dtype = np.dtype(f"<u{width}")
        self._file.seek(len(MAGIC) + self.n_ids * width)
        self.ends = EliasFano(self._file.read(ends))
        self.doc_ids = EliasFano(self._file.read(names))

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def _ids(self, start: int, end: int) -> np.ndarray:
        self._file.seek(len(MAGIC) + start * self.dtype.itemsize)
        return np.frombuffer(self._file.read((end - start) * self.dtype.itemsize), self.dtype)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.n_unnamed else self.doc_ids[i - self.n_unnamed]

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document of the shard."""
        return self._ids(self.ends[i - 1] if i else 0, self.ends[i])

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, where it starts in the shard, and its ids, one document after another."""
        ends = self.ends.all()
        names = [None] * self.n_unnamed + self.doc_ids.all().tolist()
        first = 0
        while first < len(ends):  # as many documents at once as make up READ_IDS ids, one at least
            start = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, start + READ_IDS, side="right")))
            ids, at = self._ids(start, int(ends[last - 1])), start
            for name, end in zip(names[first:last], ends[first:last].tolist(), strict=True):
                yield name, at, ids[at - start:end - start]
                at = end
            first = last


def _write_shards(folder: str, tokenizer: str, end_id: int, special_as_text: bool):
    def write(batches):
        system, path = open_folder(folder)
        text_encoder = encoder(tokenizer, special_as_text)
        end = np.array([end_id], text_encoder.dtype).tobytes()
        # A repeated task writes a file of its own; the list of shards names only one of them.
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tokens"
        names, lengths, out = [], [], None
        for batch in batches:
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}")
                out.write(MAGIC)
            names += batch.column(0).to_pylist()
            for text in batch.column(1):
                ids = text_encoder.ids(text.as_py())
                out.write(ids.tobytes() + end)
                lengths.append(len(ids) + 1)
        if out is None:
            return
        known = np.array([x for x in names if x is not None], np.int64)
        ends = np.cumsum(np.array(lengths, np.int64))
        parts = [EliasFano.pack(ends), EliasFano.pack(known)]
        out.write(b"".join(parts))
        out.write(struct.pack(TRAILER, text_encoder.dtype.itemsize, len(names), len(names) - len(known), int(ends[-1]),
                              *map(len, parts), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [name], "n_docs": [len(names)],
                                          "n_tokens": [int(ends[-1])]})

    return write


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, special_as_text: bool = False) -> DataFrame:
    """Encodes ``docs`` (``doc_id``, ``text``) into shard files below ``folder``.

    Documents lie in ascending ``doc_id`` order across and within shards; ``end_id``
    follows each. Where a text spells a special token, it gets that token's id unless
    ``special_as_text``. Returns the list of shards: ``shard``, ``file``, ``n_docs``,
    ``n_tokens`` and ``start``, the ids in all shards before. Save the list with the
    files: files it does not name are left from repeated tasks. A null or empty text is
    the end id alone; rows without a ``doc_id`` come first; repeated rows are kept, and
    other columns are ignored. No rows give no shards.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = saved(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _write_shards(folder, tokenizer, end_id, special_as_text), "shard long, file string, n_docs long, n_tokens long"), "shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_shards(folder: str):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with TokenShard(folder, row["file"]) as shard:
                    out: list[tuple] = []
                    for doc_id, start, ids in shard.documents():
                        out.append((doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        if len(out) == 10_000:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), schema.types)), schema=schema)
                            out = []
                    if out:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), schema.types)), schema=schema)

    return read


def read_token_shards(shards: DataFrame, folder: str) -> DataFrame:
    """One row for each document in the shard files: ``doc_id``, ``start`` (the ids of
    all documents before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as
    little-endian 32-bit integers."""
    spread = shards.select("file", "start").repartition(max(1, shards.count()))
    return spread.mapInArrow(_read_shards(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Writes ``docs`` as token shards to a new shared folder and reads them back."""
    folder = new_folder(spark, "token-shards")
    return read_token_shards(write_token_shards(docs, folder, tokenizer, end_id), folder)
