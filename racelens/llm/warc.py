"""Web pages as WARC 1.1 archives, written and read one record at a time.

Every record is a gzip member of its own, so an archive can be read from any record on
and a reader needs to hold no more than one. A page whose payload another page has as
well is stored as a revisit: a record without the payload that refers to the one with it.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.shared import new_folder, open_folder, saved

#: Smaller payloads are stored every time.
SMALLEST_SHARED = 1000
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
DIGESTS = ("md5", "sha1", "sha256", "sha512")
#: Header fields for the number of a page, and of the page that a revisit refers to.
PAGE, REVISITED_PAGE = "Page-ID", "Page-Refers-To"


class Headers(dict):
    """Header fields by name, in upper or lower case."""

    def __init__(self, lines: list[bytes]):
        name = None
        for line in lines:
            if line[:1] in (b" ", b"\t") and name:  # goes on from the line before
                self[name] += " " + line.strip().decode(errors="replace")
            elif b":" in line:
                field, _, value = line.decode(errors="replace").partition(":")
                name = field.strip().lower()
                self[name] = value.strip()

    def __getitem__(self, name: str) -> str:
        return super().__getitem__(name.lower())

    def get(self, name: str, default: str | None = None) -> str | None:
        return super().get(name.lower(), default)


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes
    offset: int = 0  # of its gzip member in the archive
    length: int = 0


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def has_digest(data: bytes, digest: str | None) -> bool:
    """Whether a digest such as ``sha1:...``, in base 16 or 32, is that of ``data``.

    A missing one, or one of a kind not among :data:`DIGESTS`, counts as right.
    """
    kind, _, value = (digest or "").partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in DIGESTS:
        return True
    own = hashlib.new(kind, data).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == b32encode(own).decode().rstrip("=")


def record_bytes(record: Record) -> bytes:
    """A record as one gzip member; its length and block digest are added."""
    headers = record.headers | {"WARC-Block-Digest": _digest(record.block), "Content-Length": str(len(record.block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + record.block + END) + packer.flush()


def _member(data: bytes, more) -> tuple[bytearray, bytes]:
    """The next gzip member unpacked piece by piece, and what has been read beyond it."""
    unpacker, out = zlib.decompressobj(wbits=31), bytearray()
    while True:
        try:
            out += unpacker.decompress(data)
        except zlib.error as error:
            raise ValueError("not a gzip member") from error
        if unpacker.eof:
            return out, unpacker.unused_data
        data = more()
        if not data:
            raise ValueError("the archive ends inside a record")


def read_records(file, offset: int = 0, chunk: int = CHUNK) -> Iterator[Record]:
    """The records of an open archive in order, from the one at ``offset`` on.

    Raises ValueError where a length or a block digest doesn't hold.
    """
    if offset:
        file.seek(offset)
    end = offset

    def more() -> bytes:
        nonlocal end
        data = file.read(chunk)
        end += len(data)
        return data

    data = more()
    while data:
        start = end - len(data)
        member, data = _member(data, more)
        head, _, rest = bytes(member).partition(END)
        version, *lines = head.split(b"\r\n")
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {start}")
        headers = Headers(lines)
        length = int(headers.get("Content-Length", "-1"))
        block = rest[:length]
        if len(block) != length or rest[length:] != END:
            raise ValueError(f"wrong length of the record at {start}")
        if not has_digest(block, headers.get("WARC-Block-Digest")):
            raise ValueError(f"damaged block of the record at {start}")
        yield Record(headers, block, start, end - len(data) - start)
        data = data or more()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Record:
    """The record of one page; with ``refers_to``, a revisit of that page.

    Page numbers may repeat or be missing, so they stand in fields of their own and every
    record has a new id. A revisit names its payload by digest.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = "".join(x for x in url or "" if x.isprintable() and x != " ")  # else it could add header lines
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid4()}>",
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": target,  # pages have no time
               "WARC-Payload-Digest": _digest(payload), "Content-Type": "application/http;msgtype=response"}
    if page_id is not None:
        headers[PAGE] = str(page_id)
    if refers_to is None:
        return Record(headers, http + payload)
    return Record(headers | {REVISITED_PAGE: str(refers_to), "WARC-Profile": REVISIT_PROFILE}, http)


def _write(folder: str):
    def write(batches):
        system, path = open_folder(folder)
        name, n, out = f"{uuid4().hex}.warc.gz", 0, None  # a repeated task writes a file of its own
        for batch in batches:
            if out is None:
                system.create_dir(path, recursive=True)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                out.write(record_bytes(page_record(page_id.as_py(), url.as_py(), html.as_py() or b"", refers_to.as_py())))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Of the pages with equal payloads of at least 1000 bytes, those with the largest
    ``page_id`` are stored whole and the others revisit it. Returns the list of archives,
    ``file`` and ``n_records``; files it does not name are left from repeated tasks. A null
    html is an empty payload, a null url an empty target; a page without an id is always
    stored whole; repeated rows are all written; other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    digest = F.when((F.octet_length("html") >= SMALLEST_SHARED) & F.col("page_id").isNotNull(), F.sha1("html"))
    rows = rows.withColumn("digest", digest)
    shared = rows.where("digest is not null").groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored")
    refers_to = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    return saved(rows.join(shared, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(
        _write(folder), "file string, n_records long"), "archives")


PAGES = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64())])
INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
                   ("record_id", pa.string()), ("target_uri", pa.string()), ("date", pa.string()), ("block_bytes", pa.int64())])
RECORDS = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])


def _page(name: str, record: Record) -> dict | None:
    headers, kind = record.headers, record.headers.get("WARC-Type")
    if kind not in ("response", "revisit"):
        return None
    head, _, payload = record.block.partition(END)
    http = Headers(head.split(b"\r\n")[1:])
    digest, size = headers.get("WARC-Payload-Digest"), len(payload)
    if kind == "revisit":  # has no payload of its own
        value = (digest or "").partition(":")[2]
        sha1 = value.lower() if len(value) == 40 else b32decode(value).hex() if len(value) == 32 else None
        size = int(http["Content-Length"]) if http.get("Content-Length", "").isdigit() else None
    else:
        own = hashlib.sha1(payload).digest()
        sha1, as_written = own.hex(), digest == f"sha1:{b32encode(own).decode()}"
        # Some writers take the digest of a payload sent in chunks after joining them.
        if not as_written and "transfer-encoding" not in http and not has_digest(payload, digest):
            raise ValueError(f"damaged payload of the record at {record.offset} in {name}")
    number = lambda field: int(headers[field]) if headers.get(field) else None
    return {"page_id": number(PAGE), "payload_bytes": size, "payload_digest": sha1, "record_type": kind, "refers_to": number(REVISITED_PAGE)}


def _entry(name: str, record: Record) -> dict:
    field = record.headers.get
    return {"file": name, "offset": record.offset, "length": record.length, "record_type": field("WARC-Type"), "record_id": field("WARC-Record-ID"),
            "target_uri": field("WARC-Target-URI"), "date": field("WARC-Date"), "block_bytes": len(record.block)}


def _each_record(archives: DataFrame, folder: str, row, schema: pa.Schema, ddl: str) -> DataFrame:
    """``row(file, record)`` of every record of the archives, where it is not None."""
    def read(batches):
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                    rows = []
                    for record in read_records(file):
                        found = row(name, record)
                        if found is not None:
                            rows.append(found)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, ddl)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row for each response or revisit in the archives that ``file`` names below ``folder``.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), both of the full
    payload, ``record_type`` and ``refers_to``. Archives from elsewhere are read as well: they
    have no page numbers, and what a revisit doesn't tell of its payload is null.
    """
    return _each_record(archives, folder, _page, PAGES,
                        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def index_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Where each record of any kind lies: ``file``, ``offset`` and ``length`` of its gzip member,
    ``record_type``, ``record_id``, ``target_uri``, ``date`` and ``block_bytes``."""
    return _each_record(archives, folder, _entry, INDEX, "file string, offset long, length long, record_type string, "
                        "record_id string, target_uri string, date string, block_bytes long")


def fetch_records(places: DataFrame, folder: str) -> DataFrame:
    """The records at given places (``file``, ``offset`` and ``length`` as in the index), without reading others.

    Returns ``file``, ``offset``, ``headers`` (names in lower case) and ``block``.
    """
    def fetch(batches):
        system, path = open_folder(folder)
        for batch in batches:
            for name, offset, length in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                with system.open_input_file(f"{path}/{name}") as file:
                    record = next(read_records(file, offset, length))
                yield pa.RecordBatch.from_pylist([{"file": name, "offset": offset, "headers": list(record.headers.items()), "block": record.block}],
                                                 schema=RECORDS)

    return places.select("file", "offset", "length").mapInArrow(fetch, "file string, offset long, headers map<string,string>, block binary")


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Writes ``pages`` as archives to a new shared folder and reads them back."""
    folder = new_folder(spark, "warc")
    return read_archives(write_archives(pages, folder), folder)
