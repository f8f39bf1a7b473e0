"""Web archives: writing WARC files and reading them in parallel byte ranges.

``write_archives`` stores one gzip member per record through Spark's own file
writer, so tasks that are lost or repeated leave no partial archive.
``read_archives`` cuts every file into byte ranges.  A task looks for gzip
magic in its range, takes a place for a record only if the data there decodes
to a WARC header, and reads the records that start inside its range to their
end, also beyond it.  A damaged member is skipped and the search goes on
behind its first bytes.  A null payload is empty; null URLs have no header, and a
record without an id is read back without one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from typing import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.session import staged

MAGIC = b"\x1f\x8b\x08"
RECORD_SCHEMA = (
    "record_id string, url string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(records: DataFrame, order_col: str, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``order_col`` among the records with an
    equal payload of at least ``min_bytes``, null for that record itself and for
    smaller ones.  A column of that name is replaced.

    Every row stays one row.  Rows that repeat the first record's id and payload
    are no revisits; a row without an id can be one, but is never referred to.
    Only keys and digests are grouped; payloads join the few revisits.
    """
    records = records.drop("refers_to").withColumn("_digest", F.sha2(F.coalesce("payload", F.lit(b"")), 256))
    keys = records.where(F.coalesce(F.length("payload"), F.lit(0)) >= min_bytes)
    keys = staged(keys.select(F.col(order_col).alias("_id"), F.col("_digest").alias("_same")), "payload-digests")
    first = keys.groupBy("_same").agg(F.min("_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    revisits = keys.join(first, "_same").where(~F.col("_id").eqNullSafe(F.col("refers_to")))
    revisits = staged(revisits.select("_id", "_same", "refers_to").distinct(), "revisits")
    same = F.col(order_col).eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_same"))
    return records.join(revisits, same, "left").drop("_id", "_same", "_digest")


def _member(record_id: str | None, url: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record as a gzip member that ends with a zero byte."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{record_id or ''}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]+", "%20", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    pack = lambda data: (lambda z: z.compress(data) + z.flush())(zlib.compressobj(3, zlib.DEFLATED, 31))
    member = pack("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
    # A member ends with the high byte of its length: zero below 16 MB, else an empty member follows.
    return member if member[-1] == 0 else member + pack(b"")


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``record_id, url, refers_to, payload`` as archive files to a new
    folder.  Records with ``refers_to`` are stored as revisits, without their
    payload but with its length and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(i, 256).columns))
                members = [_member(i, u, r, p or b"", date)[:-1] for i, u, r, p in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    text = lambda c: F.col(c).cast("string")
    rows = records.select(text("record_id"), text("url"), text("refers_to"), F.col("payload").cast("binary"))
    members = rows.mapInArrow(run, "member binary")
    # The writer ends every row with the separator, which is the zero byte left off above.
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


class _File:
    """Buffered reads at any offset."""

    def __init__(self, path: str, block: int = 1 << 20):
        system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
        self.file, self.block, self.at, self.data = system.open_input_file(name), block, 0, b""

    def read(self, at: int) -> bytes:
        """Some bytes from ``at`` on, none at the end of the file."""
        if not self.at <= at < self.at + len(self.data):
            self.file.seek(at)
            self.at, self.data = at, self.file.read(self.block)
        return self.data[at - self.at :]


def _decode(file: _File, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and the member's end."""
    unzip, out, size = zlib.decompressobj(31), [], 0
    try:
        while not unzip.eof:
            data = file.read(at)
            if not data:
                return None
            out.append(unzip.decompress(data, 0 if size >= 5 else 64))
            size += len(out[-1])
            at += len(data) - len(unzip.unused_data if unzip.eof else unzip.unconsumed_tail)
            if size >= 5 and not b"".join(out[:6]).startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return (b"".join(out), at) if size >= 5 else None


def records_in(path: str, start: int, end: int) -> Iterator[bytes]:
    """The decoded records whose gzip member starts in ``[start, end)``."""
    file, at = _File(path), start
    while at < end:
        data = file.read(at)
        found = data.find(MAGIC)
        if found < 0:
            if len(data) < len(MAGIC):
                return
            at += len(data) - len(MAGIC) + 1
        elif at + found < end:
            at += found
            record = _decode(file, at)
            if record:
                yield record[0]
            at = record[1] if record else at + 1
        else:
            return


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD_SCHEMA``; a payload's digest and length are
    taken from the payload where the record holds it."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = lambda lines: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    warc = fields(head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
    name = lambda key: warc.get(key, "")[len("<urn:record:") : -1] or None
    if warc["warc-type"] == "revisit":
        size = int(fields(http.decode("latin-1").split("\r\n")[1:])["content-length"])
        digest, payload = warc["warc-payload-digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (name("warc-record-id"), warc.get("warc-target-uri"), warc["warc-type"], name("warc-refers-to"), digest, size, payload)


def read_archives(spark: SparkSession, path: str, split_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """One row per record of the archive files below ``path``; without
    ``payloads`` that column is null, but every payload is still read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    ranges = files.select("path", starts.alias("start"))
    # Tasks get several ranges each once there are far more ranges than cores.
    ranges = ranges.repartition(max(1, min(ranges.count(), 32 * spark.sparkContext.defaultParallelism)))
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for record in records_in(file, start, start + split_bytes):
                    row = parse_record(record)
                    rows.append(row if payloads else (*row[:-1], None))
                    if len(rows) == 256:
                        yield pack(rows)
                        rows = []
                if rows:
                    yield pack(rows)

    return ranges.mapInArrow(run, RECORD_SCHEMA)
