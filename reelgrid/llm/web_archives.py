"""Web pages in WARC records, packed into ZIP archives that are read without unpacking them.

A package holds WARC files and an index of their records as stored,
uncompressed members; every record is compressed by itself.  The reader finds
the members in the ZIP directory, takes the place of every record from the
index and deals out ranges of a few megabytes, so one package of any size is
read by many tasks, each touching only its own ranges.

Packages are written by the tasks themselves.  A package counts only once its
task has succeeded and listed it, so a task that runs again leaves no double.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgrid.functions.joins import bounded_broadcast
from reelgrid.session import ship_package, work_path

# Shorter payloads are stored again and again: a reference would not be smaller.
LEAST_SHARED_BYTES = 100
PACKAGE_BYTES = 256 << 20
# Stored bytes that a task reads at a time.
RANGE_BYTES = 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


# ------------------------------------------------------------------ writing

def warc_record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda i: f"<{RECORD_ID}{'' if i is None else quote(str(i))}>"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
               "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT}
        payload = b""
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return b"".join([head.encode(), http, payload, b"\r\n\r\n"])


def write_package(files: pafs.FileSystem, path: str, records: Iterator[tuple[str, bytes]], most_bytes: int = PACKAGE_BYTES) -> int:
    """Pack (target URI, record) pairs until the package is full; the number packed."""
    index, size = [], 0
    with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as member:
            for uri, record in records:
                packed = gzip.compress(record, 6, mtime=0)
                member.write(packed)
                index.append((uri, {"filename": "data.warc.gz", "offset": size, "length": len(packed)}))
                size += len(packed)
                if size >= most_bytes:
                    break
        index.sort(key=lambda entry: entry[0])
        with package.open("indexes/index.cdxj", "w", force_zip64=True) as member:
            for uri, place in index:
                member.write(f"{uri} {json.dumps(place)}\n".encode())
    return len(index)


def write_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", package_bytes: int = PACKAGE_BYTES,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page into packages in ``folder``; returns ``path`` and ``records`` of each package.

    Of the pages with one payload of at least 100 bytes, those with the
    smallest id are stored whole and all others refer to it.  Null ids come
    after all others; if none has an id, all are stored.  A null ``html_col``
    is an empty page, a null ``url_col`` becomes ``about:blank``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    # Written first: Spark can split a hot payload in a join of plain tables, not in one with an aggregate.
    store = work_path(spark, "shared-payloads")
    (rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
     .where("n > 1 AND first IS NOT NULL").select("digest", "first").write.parquet(store))
    rows = (rows.join(bounded_broadcast(spark.read.parquet(store)), "digest", "left")
            .select("id", "url", "html", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        records = ((row["url"].as_py() or "", warc_record(row["id"].as_py(), row["url"].as_py(), row["html"].as_py().encode(),
                                                          row["digest"].as_py(), row["refers_to"].as_py(), date))
                   for batch in batches for row in (dict(zip(batch.schema.names, values)) for values in zip(*batch.columns)))
        for first in records:
            name = f"{uuid.uuid4().hex}.wacz"
            n = write_package(files, f"{root}/{name}", chain([first], records), package_bytes)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    # Listed in a table, so that every package is written by one successful task.
    store = work_path(spark, "packages")
    rows.mapInArrow(run, "path string, records long").write.parquet(store)
    return spark.read.parquet(store)


# ------------------------------------------------------------------ reading

class Member(NamedTuple):
    """A file inside a ZIP archive; ``method`` 0 is stored."""

    name: str
    method: int
    size: int
    header: int


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The central directory of a ZIP archive, in its 32-bit or 64-bit form."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)  # a comment of up to 64 KB may follow the end record
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if tail[end - 20:end - 16] == b"PK\6\7":
        place = struct.unpack("<Q", tail[end - 12:end - 4])[0]
        count, length, start = struct.unpack("<QQQ", file.read_at(56, place)[32:56])
    directory, at, members = file.read_at(length, start), 0, []
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_length, extra_length, comment_length = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name_end = at + 46 + name_length
        extra = directory[name_end:name_end + extra_length]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        members.append(Member(directory[at + 46:name_end].decode(), method, packed, header))
        at = name_end + extra_length + comment_length
    return members


def member_start(file: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed, so it can't be read in ranges")
    name_length, extra_length = struct.unpack("<HH", file.read_at(4, member.header + 26))
    return member.header + 30 + name_length + extra_length


class Range(io.RawIOBase):
    """Part of a file as a stream of its own."""

    def __init__(self, file: pa.NativeFile, start: int, length: int):
        self._file, self._at, self._end = file, start, start + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read_at(min(len(buffer), self._end - self._at), self._at)
        buffer[:len(data)] = data
        self._at += len(data)
        return len(data)


def record_ranges(file: pa.NativeFile, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int, bool]]:
    """Start, length and compression of ranges that together hold every WARC record of a package.

    Ranges end between records, which the indexes tell; a WARC file without an index is one range.
    """
    members = zip_members(file)
    places: dict[str, list[tuple[int, int]]] = {}
    for member in members:
        if member.name.endswith(".cdxj"):
            for line in io.BufferedReader(Range(file, member_start(file, member), member.size), 1 << 20):
                place = json.loads(line[line.index(b"{"):])
                places.setdefault(place["filename"], []).append((int(place["offset"]), int(place["length"])))
    for member in members:
        if not member.name.endswith((".warc", ".warc.gz")):
            continue
        start, packed = member_start(file, member), member.name.endswith(".gz")
        known = sorted(places.get(member.name.rpartition("/")[2], [(0, member.size)]))
        begin = end = known[0][0]
        for offset, length in known:
            if offset != end or end - begin >= range_bytes:
                if end > begin:
                    yield start + begin, end - begin, packed
                begin = offset
            end = offset + length
        if end > begin:
            yield start + begin, end - begin, packed


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode("utf-8", "replace").strip(), "")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Headers, payload length and payload of every record; a revisit has the length, but no payload."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        headers = _headers(stream)
        block = io.BytesIO(stream.read(int(headers["content-length"])))
        length = None
        if headers.get("content-type", "").startswith("application/http"):
            block.readline()
            length = _headers(block).get("content-length")
        payload = block.read()
        yield headers, int(length) if length else len(payload), payload


RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")


def read_records(packages: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every response and revisit record of the packages at ``packages.path``.

    Payloads are checked against their digests.  Without ``payloads`` they are
    read and checked, but not returned; revisits have none.  A damaged package
    fails the job with its path.
    """
    spark = packages.sparkSession
    ship_package(spark)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, place = pafs.FileSystem.from_uri(path)
                with files.open_input_file(place) as file:
                    try:
                        ranges = list(record_ranges(file, range_bytes))
                    except (ValueError, KeyError, struct.error) as fault:
                        raise ValueError(f"{path}: {fault}") from fault
                rows = [{"path": path, "start": start, "length": length, "packed": packed} for start, length, packed in ranges]
                yield pa.RecordBatch.from_pylist(rows, schema=_RANGES)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length, packed in zip(*(c.to_pylist() for c in batch.columns)):
                files, place = pafs.FileSystem.from_uri(path)
                with files.open_input_file(place) as file:
                    stream = io.BufferedReader(Range(file, start, length), 1 << 20)
                    rows, size = [], 0
                    try:
                        for record in warc_records(io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20) if packed else stream):
                            rows.append(_row(*record, payloads))
                            size += len(record[2]) if payloads else 100
                            if size >= RANGE_BYTES:
                                yield _batch(rows)
                                rows, size = [], 0
                    except (ValueError, KeyError, EOFError, OSError, zlib.error) as fault:
                        raise ValueError(f"{path}: {fault}") from fault
                    yield _batch(rows)

    # An explicit count: the few ranges are small rows that adaptive execution would give to one task.
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranges = packages.select("path").mapInArrow(find, "path string, start long, length long, packed boolean").repartition(n)
    return ranges.mapInArrow(read, RECORDS)


_RANGES = pa.schema([("path", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("packed", pa.bool_())])
_FIELDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _row(headers: dict[str, str], length: int, payload: bytes, payloads: bool) -> tuple:
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind == "response":
        found = hashlib.sha256(payload).hexdigest()
        if digest and len(digest) == 64 and digest != found or length != len(payload):
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        digest = found
    name = lambda field: headers.get(field, "").strip("<>") or None
    return (name("warc-record-id"), kind, headers.get("warc-target-uri"), name("warc-refers-to"), length, digest,
            payload if payloads and kind != "revisit" else None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kept = [r for r in rows if r[1] in ("response", "revisit")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in kept], f.type) for i, f in enumerate(_FIELDS)], schema=_FIELDS)


def page_id(record_id: Column) -> Column:
    """The page id in a record id, as text; null where the page has none."""
    return F.nullif(F.url_decode(F.substring(record_id, len(RECORD_ID) + 1, 1 << 30)), F.lit(""))
