"""WARC archives of web pages, written and read by many tasks.

Each record is a gzip member of its own. A reading task gets a range of bytes, looks for a
gzip header, makes sure that a WARC record starts there by decoding its first bytes, and
reads all records that start within its range. So one large archive is read in parallel.

Pages with equal payloads of at least ``SMALLEST_REPEAT`` bytes are stored once, as the page
with the smallest id; the others are revisit records that refer to it. A null page has an
empty payload. Repeated rows give a record each, under the same page id.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import stored
from logsift.sources.storage import resolve

SMALLEST_REPEAT = 100
MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20

RECORD = "record_id string, type string, uri string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record(page: dict, date: str) -> bytes:
    """One page as a gzip member that holds a response or revisit record."""
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["original"] is not None
    block = http if revisit else http + payload
    uri = "".join(c for c in page["url"] or "about:blank" if c > " ")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{page['original']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, folder: str) -> int:
    """Write ``pages`` (page_id, url, html) as archives into ``folder``; returns the number of records.

    A task writes under a name of its own attempt and renames at the end, so a task that
    runs again replaces its archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeats = (
        rows.where(F.octet_length("payload") >= SMALLEST_REPEAT)
        .groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    )
    rows = rows.join(stored(repeats, "warc-repeats"), "digest", "left")
    rows = rows.withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = resolve(folder)
        task = TaskContext.get()
        final = posixpath.join(base, f"pages-{task.partitionId():05d}.warc.gz")
        attempt = f"{final}.{task.taskAttemptId()}"
        count = 0
        files.create_dir(base, recursive=True)
        with files.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    out.write(record(page, date))
                    count += 1
        files.move(attempt, final)
        yield pa.RecordBatch.from_pydict({"records": pa.array([count], pa.int64())})

    return rows.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


class _Member:
    """A gzip member that begins at a position of an open file."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.end = file, at, None
        self.unpack = zlib.decompressobj(31)

    def read(self, block: int = BLOCK) -> bytes:
        """The next decoded bytes; none at the end of the member."""
        out = b""
        while not out and not self.unpack.eof:
            self.file.seek(self.at)
            if not (data := self.file.read(block)):
                raise EOFError("archive ends within a record")
            out = self.unpack.decompress(data)
            self.at += len(data)
        if self.unpack.eof:
            self.end = self.at - len(self.unpack.unused_data)
        return out


def _starts_record(file: pa.NativeFile, at: int) -> bool:
    try:
        return _Member(file, at).read(512).startswith(b"WARC/1.")
    except (zlib.error, EOFError):
        return False


def _first_record(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record that starts in the range begins."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(min(BLOCK, end - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        while found >= 0:
            if _starts_record(file, at + found):
                return at + found
            found = data.find(MAGIC, found + 1)
        at += BLOCK
    return None


def parse(content: bytes) -> dict:
    """Fields and payload of a decoded record."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[: int(fields.get("content-length", len(block)))]
    size, payload = len(block), block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        declared = [line.split(b":")[1] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        size = int(declared[0]) if declared else len(payload)
    return {
        "record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest"), "payload_bytes": size, "payload": payload,
    }


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """The records of an archive that start at a position from ``start`` to before ``end``."""
    files, name = resolve(path)
    with files.open_input_file(name) as file:
        size = file.size()
        at = _first_record(file, start, min(end, size))
        while at is not None and at < min(end, size):
            member, content = _Member(file, at), []
            while part := member.read():
                content.append(part)
            yield parse(b"".join(content))
            at = member.end


def read_warc(spark: SparkSession, folder: str, split: int = 32 << 20) -> DataFrame:
    """All records of the archives in ``folder``, read in ranges of ``split`` bytes."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).where("length > 0")
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in RECORD.split(", ")])
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                for row in read_range(part["path"], part["start"], part["start"] + split):
                    rows.append(row)
                    held += len(row["payload"])
                    if held > 8 * BLOCK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD)
