"""Web archives in bundles of independent Zstandard frames.

Records are grouped into frames of a few hundred kilobytes.  Every frame can be
unpacked alone, and a seek table at the end of the file, in the seekable format
of Zstandard, says where each one starts.  The index maps a record to its file,
frame and place inside the frame, so one record is read without the rest.
Tasks write files of their own names; only files that the index names count, so
what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.sources.store import materialize

FRAME_BYTES = 1 << 19
FILE_BYTES = 256 << 20
# Payloads from this size on are stored once.
SHARED_BYTES = 1000
# Numbers of the seekable format: the skippable frame that holds the table, and the mark at the file's end.
TABLE_FRAME, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ID_PREFIX = "urn:page:"
# Records of pages without an id get a random one.
UNNAMED_PREFIX = "urn:uuid:"
# Packed frames read back by one task, about.
READ_BYTES = 32 << 20

INDEX = "page_id long, file string, frame int, frame_start long, frame_size long, record_start long, record_size long"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith(("/", "file:")) else f"/{uri}")


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that names the response holding it."""
    kind = "response" if refers_to is None else "revisit"
    name = f"{UNNAMED_PREFIX}{uuid.uuid4()}" if page_id is None else f"{ID_PREFIX}{page_id}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[-2:-2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of a record as ``record`` writes them; a revisit's size and digest are those of the full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].strip("<>").removeprefix(ID_PREFIX)) if ID_PREFIX in fields.get(name, "") else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.decode().rpartition("Content-Length: ")[2]) if revisit else len(payload)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(payload).hexdigest()
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
        "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
    }


class _Bundle:
    """A file being written, frame by frame."""

    def __init__(self, folder: str, frame_bytes: int):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _open(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.frame_bytes = system.open_output_stream(path, compression=None), frame_bytes
        self.at, self.table, self.records, self.waiting = 0, [], [], bytearray()
        self.index = []

    def add(self, page_id, data: bytes) -> None:
        self.records.append((page_id, len(self.waiting), len(data)))
        self.waiting += data
        if len(self.waiting) >= self.frame_bytes:
            self.flush()

    def flush(self) -> None:
        if self.records:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.waiting))
            self.out.write(packed)
            self.index += [(i, self.uri, len(self.table), self.at, len(packed), start, size) for i, start, size in self.records]
            self.table.append((len(packed), len(self.waiting)))
            self.at += len(packed)
            self.records, self.waiting = [], bytearray()

    def close(self) -> pa.RecordBatch:
        self.flush()
        entries = b"".join(struct.pack("<II", *entry) for entry in self.table)
        self.out.write(struct.pack("<II", TABLE_FRAME, len(entries) + 9) + entries + struct.pack("<IBI", len(self.table), 0, SEEKABLE))
        self.out.close()
        names = ["page_id", "file", "frame", "frame_start", "frame_size", "record_start", "record_size"]
        kinds = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.index), kinds)], names=names)


def _write(folder: str, date: str, frame_bytes: int, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, html, refers_to = (c[i].as_py() for c in batch.columns)
                bundle = bundle or _Bundle(folder, frame_bytes)
                bundle.add(page_id, record(page_id, url, (html or "").encode(), refers_to, date))
                if bundle.at >= file_bytes:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", *, date: str | None = None, frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page as a record into archives in ``folder``; returns their index.

    Of pages with equal payloads of at least 1000 bytes the one with the largest
    id is stored whole, the others as revisits of it.  A null page is an empty
    payload, a null url ``about:blank``.  Ids are longs that name pages: of rows
    that share one, each gets a record, and those without one are stored whole.  ``folder`` must be one that all
    executors reach.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    digest = F.when(F.octet_length("html") >= SHARED_BYTES, F.sha1("html"))
    ids = own.select("page_id", digest.alias("digest")).where("digest IS NOT NULL")
    shared = materialize(ids.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"), "shared-payloads")
    refers = F.when(F.col("last") != F.col("page_id"), F.col("last"))
    rows = own.withColumn("digest", digest).join(shared, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    return materialize(rows.mapInArrow(_write(folder.rstrip("/"), date, frame_bytes, file_bytes), INDEX), "archive-index")


def seek_table(uri: str) -> list[tuple[int, int, int]]:
    """Start, packed and unpacked size of every frame, read from the end of the file."""
    system, path = _open(uri)
    with system.open_input_file(path) as f:
        size = f.size()
        n, _, mark = struct.unpack("<IBI", f.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        entries, at, out = f.read_at(8 * n, size - 9 - 8 * n), 0, []
        for packed, whole in struct.iter_unpack("<II", entries):
            out.append((at, packed, whole))
            at += packed
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uri = source = frame = table = None
    data = b""
    for batch in batches:
        for first in range(0, len(batch), 256):
            found = []
            for row in batch.slice(first, 256).to_pylist():
                if row["file"] != uri:
                    uri, frame, table = row["file"], None, seek_table(row["file"])
                    system, path = _open(uri)
                    source = system.open_input_file(path)
                if row["frame"] != frame:
                    frame = row["frame"]
                    start, packed, whole = table[frame]
                    data = zstandard.ZstdDecompressor().decompress(source.read_at(packed, start), max_output_size=whole)
                found.append(parse(data[row["record_start"] : row["record_start"] + row["record_size"]]))
            yield pa.RecordBatch.from_pylist(found, schema=_RECORDS)


_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])


def read_archives(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each frame unpacked once; filter the index to read a few."""
    size = index.select("file", "frame", "frame_size").distinct().agg(F.sum("frame_size")).first()[0] or 0
    rows = index.repartition(1 + size // READ_BYTES, "file", F.floor(F.col("frame") / 16)).sortWithinPartitions("file", "frame", "record_start")
    return rows.mapInArrow(_read, "page_id long, record_type string, refers_to long, url string, payload binary, payload_bytes long, payload_digest string")
