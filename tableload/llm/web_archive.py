"""Web pages in WARC files, written and read back record by record.

Every record is a gzip member of its own, so a reader can start at any record
and a broken one spoils no other.  Of pages with equal payloads only one is
stored; the others are revisit records that refer to it and keep the HTTP
header, which has the length of the whole payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.common import open_for_read, publish, read_table, saved
from tableload.sinks.targets import new_folder

MIN_SHARED_BYTES = 1000
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes after which a task starts its next file.
FILE_BYTES = 1 << 25
READ_BYTES = 1 << 16
LEVEL = 6
EPOCH = "1970-01-01T00:00:00Z"


def _header(first: str, fields: dict[str, str]) -> bytes:
    # A line break within a value would end the header early.
    lines = [first, *(f"{k}: {' '.join(v.split())}" for k, v in fields.items())]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def record(record_id: str, uri: str, payload: bytes, refers_to: str | None = None,
           date: str = EPOCH) -> bytes:
    """One compressed record: a response, or a revisit if ``refers_to`` names
    the record that holds the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                       "Content-Length": str(len(payload))})
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri,
              "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(_header("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def _members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of ``stream``, one at a time."""
    rest = b""
    while True:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            rest = rest or stream.read(READ_BYTES)
            if not rest:
                if parts:
                    raise ValueError("the file ends within a record")
                return
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        yield b"".join(parts)


def _fields(header: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in header.decode().split("\r\n")[1:])}


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The WARC fields, HTTP fields and payload of each record, in order.

    Raises an error if a record's length or digests don't fit its content.
    """
    for data in _members(stream):
        head, _, body = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = body[:length]
        if len(block) < length or body[length:] != b"\r\n\r\n":
            raise ValueError(f"wrong length in record {fields.get('warc-record-id')}")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("warc-block-digest", block)]
        if fields["warc-type"] == "response":
            checks.append(("warc-payload-digest", payload))
        for name, content in checks:
            if fields[name] != f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}":
                raise ValueError(f"wrong {name} in record {fields.get('warc-record-id')}")
        yield fields, _fields(http), payload


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id, url, payload`` with ``holder``: the largest id among pages with
    an equal payload, for pages that only refer to it, else null.

    Payloads under ``min_bytes`` are always stored.  Rows that repeat the
    largest id are all stored; a page without an id refers to one that has one.
    """
    keyed = pages.withColumn("digest", F.sha1("payload"))
    shared = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "largest"))
    marked = keyed.join(saved(shared, "shared-payloads"), "digest", "left")
    return marked.select("page_id", "url", "payload",
                         F.when(~F.col("largest").eqNullSafe(F.col("page_id")), F.col("largest")).alias("holder"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, payload, holder`` as WARC files under ``folder`` and
    return the list of files, ``path, n_records``.  A task that ran twice leaves
    a file more, which the list doesn't name."""
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def flush():
            nonlocal parts, size
            path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
            publish(path, b"".join(parts))
            row = pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(parts)], pa.int64())],
                                             ["path", "n_records"])
            parts, size = [], 0
            return row

        for batch in batches:
            for page, url, payload, holder in zip(*batch.columns):
                page, holder = page.as_py(), holder.as_py()
                parts.append(record(f"{RECORD_ID}{'' if page is None else page}", url.as_py() or "",
                                    payload.as_py(), None if holder is None else f"{RECORD_ID}{holder}"))
                size += len(parts[-1])
                if size >= FILE_BYTES:
                    yield flush()
        if parts:
            yield flush()

    return saved(pages.mapInArrow(files, "path string, n_records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of each
    record in the listed files, lengths and digests being of the whole payload."""
    def number(field: str | None) -> int | None:
        text = (field or "").strip("<>").removeprefix(RECORD_ID)
        return int(text) if text else None

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_for_read(path) as stream:
                    rows = [(number(warc["warc-record-id"]), int(http["content-length"]),
                             base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex(),
                             warc["warc-type"], number(warc.get("warc-refers-to")))
                            for warc, http, _ in read_records(stream)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    spark = files.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.select("path").repartition(tasks, "path").mapInArrow(
        pages, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC files in the shared folder and read back."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    return read_archives(write_archives(mark_revisits(pages), new_folder(spark, "warc")))
