"""Web archives: a splittable reader of gzipped WARC files, and a writer with revisit records.

Every record is a gzip member of its own. A reading task gets a byte range of a file, scans it for the
magic bytes of gzip, and checks each place by decoding it: only a member that begins with a WARC header
counts. A task owns the records that start inside its range and reads the last one to its end.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, read, stored
from studyflow.session import run_folder, ship_package

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
RECORD = columns(path="string", position="long", record_id="string", record_type="string", target_uri="string",
                 refers_to="string", payload_bytes="long", payload_digest="string", payload="binary")
ARCHIVE = columns(path="string", bytes="long", records="long")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, a URI or a local path, and the path in it."""
    return fs.FileSystem.from_uri(path if re.match(r"[a-z][a-z0-9+.-]*:", path) else f"file://{path}")


def _one_line(value: str) -> str:
    """Control characters would end a header line."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """A gzip member with a response, or with a revisit that has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_one_line(url)}")
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http if refers_to else http + payload
    head.append(f"Content-Length: {len(body)}")
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least: int = 100) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, payload) and list the archives written.

    Of equal payloads of at least ``least`` bytes, the one with the smallest page_id becomes a response
    and the others revisit it. Null payloads are empty, null urls left out; rows with a null page_id
    are responses. Each task writes one file under a new name, and only files of tasks that finished
    are listed, so a task that runs again leaves nothing twice. No rows: no archives.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", F.col("url").cast("string"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= least).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("page_id").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, size, count, out = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for page, url, payload, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system, at = _open(folder)
                    system.create_dir(at, recursive=True)
                    out = system.open_output_stream(f"{at}/{name}", compression=None)
                size += out.write(member := record(f"urn:page:{'' if page is None else page}", url, payload, digest,
                                                   None if first is None else f"urn:page:{first}")) or len(member)
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "bytes": size, "records": count}])

    return stored(rows.mapInArrow(write, ARCHIVE), "archives")


def parse(data: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers and content of a record, or None if ``data`` is none."""
    head, found, body = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        return None
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = headers.get("content-length", "")
    return headers, body[:int(length)] if length.isdecimal() else body


class _Source:
    """A file read in blocks, of which those from ``at`` on are kept."""

    def __init__(self, path: str, start: int):
        system, name = _open(path)
        self.file = system.open_input_file(name)
        self.size, self.start, self.data = self.file.size(), start, b""

    def more(self) -> bool:
        end = self.start + len(self.data)
        new = self.file.read_at(min(BLOCK, self.size - end), end) if end < self.size else b""
        self.data += new
        return bool(new)

    def find(self, position: int) -> int:
        """The next magic bytes at or after ``position``, or -1."""
        while True:
            at = self.data.find(MAGIC, position - self.start)
            if at >= 0:
                return self.start + at
            keep = max(position, self.start + len(self.data) - len(MAGIC) + 1)
            self.data, self.start = self.data[keep - self.start:], keep
            if not self.more():
                return -1
            position = keep

    def member(self, position: int) -> tuple[bytes, int] | None:
        """The gzip member at ``position`` and its end; None as soon as it proves to be no WARC record."""
        self.data, self.start = self.data[position - self.start:], position
        unpack, out, at = zlib.decompressobj(wbits=31), [], 0
        try:
            while not unpack.eof:
                if at == len(self.data) and not self.more():
                    return None
                piece = self.data[at:at + 65536]
                out.append(unpack.decompress(piece))
                at += len(piece)
                if len(out) <= 2 and not b"".join(out).startswith(b"WARC/"[:sum(map(len, out))]):
                    return None
        except zlib.error:
            return None
        return b"".join(out), position + at - len(unpack.unused_data)


def records_in(path: str, start: int, end: int, with_payload: bool) -> Iterator[tuple]:
    """The records that start in [``start``, ``end``) of a file."""
    source, position = _Source(path, start), start
    while 0 <= (position := source.find(position)) < end:
        member = source.member(position)
        parsed = parse(member[0]) if member else None
        if parsed is None:
            position += 1
            continue
        headers, content = parsed
        http, _, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
        kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha256:")
        size = len(payload)
        if kind == "revisit":
            length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size, payload = int(length[1]) if length else None, None
        else:
            digest = hashlib.sha256(payload).hexdigest()
        name = lambda k: headers[k].strip("<>") if k in headers else None
        yield (path, position, name("warc-record-id"), kind, headers.get("warc-target-uri"), name("warc-refers-to"),
               size, digest or None, payload if with_payload else None)
        position = member[1]


def read_archives(archives: DataFrame, split: int = 8 << 20, with_payload: bool = True) -> DataFrame:
    """The records of ``archives`` (path, bytes), each file read by as many tasks as it has splits.

    The digest and size of a response are those of the payload read; a revisit has those that its
    headers give of the payload it refers to. Damaged members and other data are passed over.
    """
    ship_package(archives.sparkSession)
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split).cast("long"))).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                for row in records_in(path, start, start + split, with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > 16 << 20 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], RECORD.names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], RECORD.names)

    parallel = max(archives.sparkSession.sparkContext.defaultParallelism,
                   int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(parallel, "path", "start").mapInArrow(scan, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files, equal pages once, and list the records as read back."""
    pages = read(spark, root, "pages").select("page_id", "url", F.col("html").alias("payload"))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(\d+)$", 1).try_cast("long")
    archives = write_archives(pages, run_folder(spark, "warc"))
    return read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri", "path", "position")
