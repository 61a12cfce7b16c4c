"""Web archives (WARC): a writer that stores equal payloads once, and a splittable reader.

Every record is a gzip member of its own. The reader cuts archives into byte
ranges, one per task. A task looks for gzip's magic bytes from the start of
its range, takes a place for a member only if what it inflates to begins like a
WARC record, and then follows the members one after another. It owns the records
that begin inside its range, also if they end after it.

Tasks open archives with pyarrow's file systems, so any store it knows will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import saved, small_or_shuffled, table
from crashlens.session import work_root

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 16
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
BATCH_BYTES = 16 << 20
WRITTEN = "path string, bytes long"
RECORD = "record_id string, record_type string, target_uri string, payload binary, payload_bytes long, payload_digest string, refers_to string"


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzipped record; with ``refers_to``, a revisit that has headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else len(payload))),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + http + (b"" if revisit else payload) + b"\r\n\r\n") + packer.flush()


def with_first_copy(records: DataFrame, min_bytes: int) -> DataFrame:
    """``records`` with ``refers_to``: the smallest id with an equal payload, NULL for that record itself."""
    # Only payloads that occur under several ids are joined.
    copies = records.where(F.octet_length("payload") >= min_bytes).groupBy(F.sha1("payload").alias("sha1")).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = small_or_shuffled(saved(copies.where("first < last").select("sha1", "first")))
    joined = records.join(first, (F.sha1("payload") == F.col("sha1")) & (F.octet_length("payload") >= min_bytes), "left")
    return joined.withColumn("refers_to", F.when(F.col("first") < F.col("id"), F.col("first"))).drop("sha1", "first")


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that ``uri`` names, and the path inside it; Spark's ``s3a`` is plain ``s3`` here."""
    try:
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives can't be kept at {uri}") from error


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` below ``folder``; returns (path, bytes) of the archives.

    Of rows whose payloads (UTF-8) are equal and have at least ``min_bytes`` bytes,
    that with the smallest id is stored as a response and the others as revisits of it. NULL payloads
    and addresses count as empty. Rows that repeat an id are stored as the first is, rows
    with a NULL id as responses. An empty table gives no archives. Each task
    attempt writes files of its own, and only those of finished tasks are returned.
    """
    file_store(folder)  # An address that can't be used fails here, before any work.
    id_text = F.col("id").cast("string")
    records = pages.select(F.col(id_column).alias("id"), F.coalesce(uri_column, F.lit("")).alias("uri"), F.coalesce(payload_column, F.lit("")).cast("binary").alias("payload"))
    rows = with_first_copy(records, min_bytes).select(F.coalesce(id_text, F.lit("")), "uri", "payload", F.col("refers_to").cast("string"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        store.create_dir(root, recursive=True)
        done, out, size, name = [], None, 0, ""
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        done.append((name, size))
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = record_bytes(*(c[i].as_py() for c in batch.columns))
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            done.append((name, size))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), pa.array([s for _, s in done], pa.int64())], ["path", "bytes"])

    return saved(rows.mapInArrow(write, WRITTEN))


class _Bytes:
    """Reads an archive from any place on, one block at a time."""

    def __init__(self, source, size: int):
        self.source, self.size = source, size
        self.start, self.block = 0, b""

    def at(self, place: int) -> bytes:
        """Bytes from ``place`` on: at least as many as gzip's magic bytes, unless the archive ends."""
        skip = place - self.start
        if not 0 <= skip <= len(self.block) - len(MAGIC):
            self.source.seek(place)
            self.start, self.block = place, self.source.read(max(0, min(BLOCK, self.size - place)))
            skip = 0
        return self.block[skip:]


def _member(archive: _Bytes, place: int) -> tuple[bytes, int] | None:
    """The inflated WARC record at ``place`` and where the next member begins, or None."""
    inflater, parts, first = zlib.decompressobj(31), [], True
    while not inflater.eof:
        block = archive.at(place)
        if not block:
            return None
        place += len(block)
        try:
            parts.append(inflater.decompress(block))
        except zlib.error:
            return None
        if first and len(parts[0]) >= 5:
            if not parts[0].startswith(b"WARC/"):
                return None
            first = False
    record = b"".join(parts)
    return (record, place - len(inflater.unused_data)) if record.startswith(b"WARC/") else None


def range_records(archive: _Bytes, start: int, end: int) -> Iterator[bytes]:
    """Records of the gzip members that begin in [start, end)."""
    place = start
    while place < end:
        found = _member(archive, place) if archive.at(place).startswith(MAGIC) else None
        if found:
            record, place = found
            yield record
            continue
        block = archive.at(place + 1)
        hit = block.find(MAGIC)
        place += 1 + (hit if hit >= 0 else max(1, len(block) - len(MAGIC) + 1))


def parsed(record: bytes) -> tuple:
    """The values of ``RECORD`` for one inflated record."""
    head, _, body = record.partition(b"\r\n\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = body[: int(headers["content-length"])]
    kind, payload, size = headers.get("warc-type"), block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if kind == "revisit" and sizes else len(payload)
    own_id, refers = (headers.get(k, "").removeprefix("<urn:record:").removesuffix(">") or None for k in ("warc-record-id", "warc-refers-to"))
    # A revisit has no payload to take a digest of, only the one its header names.
    payload_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else digest(payload)
    return own_id, kind, headers.get("warc-target-uri"), None if kind == "revisit" else payload, size, payload_digest, refers


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``archives`` (path, bytes), read in ranges of ``range_bytes``.

    A revisit's payload is NULL; its size and digest are those of the payload
    it stands for. No archives give no records.
    """
    spark = archives.sparkSession
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = archives.select("path", "bytes", starts.alias("start"))
    spread = ranges.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[c.split()[1]] for c in RECORD.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names)

        rows, held = [], 0
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = file_store(path)
                with store.open_input_file(name) as source:
                    for record in range_records(_Bytes(source, size), start, min(start + range_bytes, size)):
                        rows.append(parsed(record))
                        held += len(record)
                        if held > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
        yield batch_of(rows)

    return spread.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to archives in the shared work folder, as read back from them."""
    archives = write_archives(table(spark, folder, "pages"), f"{work_root(spark)}/crashlens/warc/{uuid.uuid4().hex}")
    records = read_archives(archives)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
