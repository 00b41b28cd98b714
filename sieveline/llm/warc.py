"""WARC archives of web pages: written by tasks, read back in byte ranges.

Every record is a gzip member of its own.  A reading task scans its range of a file for the
gzip magic number, accepts a member if it decodes to a WARC header, and reads all records that
start inside the range, the last one beyond its end.  So a file of any size can be read in parallel
and no index is needed.  Folders are named by URI; tasks open them with pyarrow, which knows
local and shared mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveline.sources.store import scratch_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
SPLIT = 16 << 20
MOST_TASKS = 100_000
DATE = "2000-01-01T00:00:00Z"  # of pages whose time of capture is not known
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def plan_records(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html", least_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its SHA-1 ``digest``, and ``refers_to`` for revisits.

    Of pages with the same payload of at least ``least_bytes`` bytes, that with the largest id is stored
    and the others refer to it.  A NULL html is an empty payload.
    """
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = rows.where(F.length("payload") >= least_bytes).groupBy("digest") \
        .agg(F.count("*").alias("n"), F.max("page_id").alias("stored")).where("n > 1").drop("n")
    # Stored as a table so that its size is known: seldom is it too large to go to every task.
    path = scratch_dir(pages.sparkSession, "payloads")
    repeated.write.parquet(path)
    repeated = pages.sparkSession.read.schema("digest string, stored long").parquet(path)
    return rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records into new files under ``folder``; return ``path`` and ``bytes`` of each.

    Every attempt of a task writes a file of its own name, and only files of finished tasks are
    returned, so a lost executor leaves no half or double archive in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(c for c in batch.columns), strict=True):
                if out is None:
                    store.create_dir(top)
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = pack.compress(_record(*(v.as_py() for v in row))) + pack.flush()
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return records.select("page_id", "url", "payload", "digest", "refers_to") \
        .mapInArrow(write, "path string, bytes long").checkpoint()


def _members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded gzip members that begin in a byte range and hold WARC records."""
    at, held = start, b""  # ``held`` are the bytes from ``at`` on that have been read

    def more() -> bytes:
        file.seek(at + len(held))
        return file.read(CHUNK)

    while at < end:
        found = held.find(MAGIC)
        if found < 0 or found > end - at:
            if found < 0 and at + len(held) < end + len(MAGIC) and (new := more()):
                kept = held[-2:]  # the magic number may lie across two chunks
                at, held = at + len(held) - len(kept), kept + new
                continue
            return
        at, held = at + found, held[found:]
        if at >= end:
            return
        unpack, parts, fed = zlib.decompressobj(31), [], 0
        try:
            while not unpack.eof:
                if fed == len(held):
                    new = more()
                    if not new:
                        raise zlib.error("the file ends within a member")
                    held += new
                parts.append(unpack.decompress(held[fed:]))
                fed = len(held)
                if len(parts) == 1 and parts[0] and not b"WARC/1.".startswith(parts[0][:7]):
                    raise zlib.error("no WARC record")
        except zlib.error:
            at, held = at + 1, held[1:]
            continue
        yield b"".join(parts)
        used = len(held) - len(unpack.unused_data)
        at, held = at + used, held[used:]


def _number(uri: str | None) -> int | None:
    digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    kind = fields["WARC-Type"]
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return (_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
            _number(fields.get("WARC-Refers-To")), size, digest, payload if kind == "response" else None)


def read_archives(archives: DataFrame, split: int = SPLIT) -> DataFrame:
    """All records of the archives (``path``, ``bytes``), read in ranges of ``split`` bytes.

    ``payload`` is NULL for revisits; their ``payload_bytes`` and ``payload_digest`` are those of the page.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for member in _members(file, start, start + split):
                        rows.append(_parsed(member))
                        held += len(member)
                        if held > 8 * CHUNK:
                            yield _batch(rows, names, types)
                            rows, held = [], 0
                yield _batch(rows, names, types)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split).cast("long")))
    ranges = archives.where("bytes > 0").select("path", starts.alias("start"))
    # So small a table would be read in one task, however much its ranges hold: their number says how many to use.
    count = archives.agg(F.sum(F.ceil(F.col("bytes") / split))).first()[0] or 1
    return ranges.repartition(min(int(count), MOST_TASKS), "path", "start").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def payload_digest() -> Column:
    """Hex SHA-1 of what was read, or the recorded one where the payload is stored elsewhere."""
    return F.coalesce(F.sha1("payload"), F.col("payload_digest"))
