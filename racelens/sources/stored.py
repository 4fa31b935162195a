"""Tables that are kept in one folder and change together, a commit at a time.

Every table is split into buckets of players. A commit first writes new pieces, each a
folder of Parquet files, and then one small version file that says which pieces make up
every bucket of every table. Readers go by the newest version file, so a job that stops
halfway leaves nothing behind that anyone reads, and all tables of a commit appear at once.
Reading some buckets opens only their files.

Earlier versions and pieces of stopped jobs stay in the folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
#: A bucket with more pieces is due to be written anew as one.
MOST_PIECES = 8
VERSIONS = "_versions"


class Piece(NamedTuple):
    """Rows that lie in a table's folder but belong to no version yet, read from there."""

    name: str
    rows: DataFrame


class StoredTables:
    """The tables in a folder, as of their newest commit when this object was made or last committed."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [int(x.removesuffix(".json")) for x in self._names(VERSIONS) if x.endswith(".json")]
        self.version = max(found, default=0)
        empty = {"buckets": buckets, "tables": {}, "done": None}
        self._state = json.loads(self._text(f"{VERSIONS}/{self.version}.json")) if found else empty
        self.buckets = self._state["buckets"]

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [x.getPath().getName() for x in self._files.listStatus(path)] if self._files.exists(path) else []

    def _text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    @property
    def done(self):
        """What the last commit gave as ``done``: how far a job has come."""
        return self._state["done"]

    def bucket(self, player: str | Column = "player_id") -> Column:
        return F.pmod(F.xxhash64(player), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of the players in ``rows``."""
        return sorted(x[0] for x in rows.select(self.bucket()).distinct().collect())

    def crowded(self, table: str, buckets: Iterable[int]) -> list[int]:
        """Those of ``buckets`` that are due to be written anew."""
        pieces = self._state["tables"].get(table, {"pieces": {}})["pieces"]
        return [b for b in buckets if len(pieces.get(str(b), [])) >= MOST_PIECES]

    def read(self, table: str, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of some or all buckets; None for a table that was never written."""
        known = self._state["tables"].get(table)
        if known is None:
            return None
        chosen = known["pieces"] if buckets is None else map(str, buckets)
        paths = [f"{self.root}/{table}/{piece}/bucket={b}" for b in chosen for piece in known["pieces"].get(b, [])]
        schema = StructType.fromJson(known["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def lay(self, table: str, rows: DataFrame) -> Piece:
        """Writes ``rows`` beside a table, so that a commit can work with them and then take them in as they lie."""
        piece = uuid.uuid4().hex
        path = f"{self.root}/{table}/{piece}"
        # Every task writes the buckets it has rows of: a large bucket comes from many tasks, and nothing is shuffled.
        rows.withColumn("bucket", self.bucket()).write.option("compression", "zstd").partitionBy("bucket").parquet(path)
        return Piece(piece, self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns))

    def commit(self, added: dict[str, DataFrame | Piece] | None = None,
               replaced: dict[str, tuple[DataFrame | Piece, list[int] | None]] | None = None, done=None) -> None:
        """Writes rows, where they don't lie there yet (:meth:`lay`), and makes them visible together.

        ``added`` rows join those of their table. ``replaced`` gives rows and the buckets
        whose earlier rows they stand in for (None: all). Fails if someone else has committed
        since this object was made; then nothing changes.
        """
        tables = {name: {"schema": x["schema"], "pieces": dict(x["pieces"])} for name, x in self._state["tables"].items()}
        changes = [(name, rows, []) for name, rows in (added or {}).items()]
        changes += [(name, rows, range(self.buckets) if buckets is None else buckets) for name, (rows, buckets) in (replaced or {}).items()]
        for name, rows, cleared in changes:
            piece, rows = rows if isinstance(rows, Piece) else self.lay(name, rows)
            known = tables.setdefault(name, {"schema": json.loads(rows.schema.json()), "pieces": {}})
            for b in cleared:
                known["pieces"].pop(str(b), None)
            for folder in self._names(f"{name}/{piece}"):
                if folder.startswith("bucket="):
                    b = folder.removeprefix("bucket=")
                    known["pieces"][b] = [*known["pieces"].get(b, []), piece]
        state = {"buckets": self.buckets, "tables": tables, "done": self.done if done is None else done}
        draft, final = f"{VERSIONS}/{uuid.uuid4().hex}.draft", f"{VERSIONS}/{self.version + 1}.json"
        stream = self._files.create(self._path(draft))
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if self._files.exists(self._path(final)) or not self._files.rename(self._path(draft), self._path(final)):
            raise RuntimeError(f"{self.root} was changed by another job")
        self.version, self._state = self.version + 1, state
