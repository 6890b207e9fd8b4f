"""Read and write pages as WARC 1.1 archives. Each record is a separate gzip member to allow random access.

A null page is written with an empty payload. A null URL or page id is omitted and read back as null, and a null
timestamp defaults to the crawl time. Control characters, spaces and angle brackets in URLs are percent-encoded. Every
row produces a record; rows that tie as the original of a duplicate payload are all written as responses.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from seriesml.functions.columns import to_epoch_micros
from seriesml.llm.files import create_file, list_files, open_file
from seriesml.llm.rows import encode_utf8
from seriesml.operators.lookup import Lookup
from seriesml.storage import create_empty_folder, materialize

MIN_REVISIT_BYTES = 1000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20<>\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 24
_RECORD_SCHEMA = (
    "archive string, offset long, length long, record_type string, page_id long, url string, fetched_at timestamp, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime = EPOCH,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one archive per partition to ``folder``, which must be empty, and return their ``path`` and ``n_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and its duplicates as revisit records. Only digests are shuffled to find duplicates. Timestamps come from
    ``time_column``, with timezone-naive values treated as UTC, and default to ``crawled_at``.
    """
    spark = pages.sparkSession
    uri = create_empty_folder(spark, folder)
    micros = F.lit((crawled_at - EPOCH) // timedelta(microseconds=1)).cast("long")
    if time_column is not None:
        is_ntz = pages.schema[time_column].dataType == TimestampNTZType()
        micros = F.coalesce(
            (to_epoch_micros if is_ntz else F.unix_micros)(time_column), micros
        )
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        micros.alias("micros"),
    )
    # Deduplicate on SHA-256, which has no known collisions, unlike the SHA-1 stored in the records.
    content_hash = F.when(
        F.length("payload") >= min_revisit_bytes, F.sha2("payload", 256)
    )
    captures = pages.select(
        capture.alias("capture"), encode_utf8("html").alias("payload")
    ).withColumn("content", content_hash)
    originals = captures.groupBy("content").agg(
        F.max("capture").alias("holder"), F.count("content").alias("n")
    )
    duplicates = Lookup(
        materialize(originals.where(F.col("n") > 1).drop("n")), ["content"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        if first_row := next(rows, None):
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            with create_file(uri, filename) as archive:
                for row in chain([first_row], rows):
                    archive.write(
                        zlib.compress(
                            _serialize_record(*row), compression_level, _GZIP_WBITS
                        )
                    )
            yield pa.record_batch({"name": [filename]})

    filenames = (
        duplicates.join(captures, "left")
        .select("capture", "payload", "holder")
        .mapInArrow(write_partition, "name string")
    )
    filenames.write.format("noop").mode("append").save()
    return list_files(spark, folder, "*.warc.gz")


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records, with their byte ``offset`` and ``length``, from the archive at each ``path``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) always describe the full payload. For a revisit, ``payload`` is
    null and ``refers_to`` is the page id of the original response. A truncated or corrupt archive fails the job.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as archive:
                for offset, length, member in _iter_gzip_members(archive):
                    if record := _parse_record(member, with_payloads):
                        records.append(
                            {
                                "archive": path,
                                "offset": offset,
                                "length": length,
                                **record,
                            }
                        )
                        n_bytes += len(member)
                    if n_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return archives.select("path").dropna().mapInArrow(read_partition, _RECORD_SCHEMA)


def _serialize_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = original not in (None, capture)
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if is_revisit else http_header + payload
    record_id, target_uri, date = _get_record_identifiers(capture, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
        fields |= zip(refers_to_fields, _get_record_identifiers(original, digest))
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _get_record_identifiers(capture: dict, digest: str) -> tuple[str, str | None, str]:
    """Return a capture's record id, target URI and date. The id is deterministic, so task retries are idempotent."""
    target_uri = capture["url"] and _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", capture["url"]
    )
    date = (
        (EPOCH + timedelta(microseconds=capture["micros"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {capture['page_id']} {digest}').urn}>",
        target_uri,
        date,
    )


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_record(member: bytes, with_payload: bool) -> dict | None:
    fields, body = _split_header(member)
    block_bytes = int(fields["content-length"])
    if body[block_bytes:] != _BLANK_LINE:
        raise ValueError("A gzip member must hold exactly one WARC record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_header(body[:block_bytes])
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    size = _optional_int(http_headers.get("content-length"))
    if fields["warc-type"] == "response":
        expected_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        size = len(payload)
        if expected_digest not in (None, digest):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "record_type": fields["warc-type"],
        "page_id": _optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "fetched_at": datetime.fromisoformat(fields["warc-date"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _optional_int(fields.get("refers-to-page-id")),
        "payload": (
            payload if with_payload and fields["warc-type"] == "response" else None
        ),
    }


def _optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
