"""Write and read WARC 1.1 archives with one gzip member per record.

The reader streams each file through a single task: it decompresses one member at a time, delimits
the record by its ``Content-Length`` and verifies its digests. Files are processed record by record
and never loaded into memory in full.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from safralake.llm.corpus import checkpoint, map_batches, with_group_aggregate
from safralake.sources.task_files import require_empty_dir, create_file, open_file

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the ``response`` and the others become ``revisit`` records that refer to it. Null ids
    sort lowest, and only one of several tied rows becomes the response. Null html is written as an
    empty payload and a null url as ``about:blank``. Ids are stored in the extension fields
    ``Page-ID`` and ``Refers-To-Page-ID``. ``folder`` must be empty or not exist; the file list is
    saved there as ``_manifest`` once all files are complete.
    """
    folder = require_empty_dir(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(col("page_id").cast("long").alias("page_id"), "url")
    rows = pages.select(
        page.alias("page"), F.sha1(payload).alias("sha1"), payload.alias("payload")
    )
    # Compare payloads by digest only, so duplicate payloads need not be shuffled to the same task.
    digests = checkpoint(
        rows.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = with_group_aggregate(
        digests.distinct(), ["sha1"], F.max, "page", "original"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    (
        rows.repartition("page", "sha1")
        .join(originals.where("original != page"), ["page", "sha1"], "left")
        .sortWithinPartitions("page", "sha1")
        .transform(
            map_batches,
            partial(_write_files, folder, date, min_revisit_bytes, file_bytes),
            "file string, n_records long, n_bytes long",
        )
        .write.parquet(f"{folder}/_manifest/files")
    )
    return pages.sparkSession.read.parquet(f"{folder}/_manifest/files")


def _write_files(
    folder: str,
    date: str,
    min_bytes: int,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    members = _build_gzip_members(
        chain.from_iterable(batch.to_pylist() for batch in batches), date, min_bytes
    )
    for file_number, first_member in enumerate(members):
        filename = f"{TaskContext.get().partitionId():08d}-{file_number:06d}.warc.gz"
        n_records = n_bytes = 0
        with create_file(folder, filename) as archive:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _build_gzip_members(
    rows: Iterator[dict], date: str, min_bytes: int
) -> Iterator[bytes]:
    prev_key, duplicate_index = None, 0
    for row in rows:
        page = row["page"]
        sha1 = row["sha1"]
        payload = row["payload"]
        prev_key, duplicate_index = (page, sha1), (
            duplicate_index + 1 if (page, sha1) == prev_key else 0
        )
        original = row["original"] or (
            page if duplicate_index and len(payload) >= min_bytes else None
        )
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
            b"" if original else payload
        )
        warc_headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _make_record_id(page, sha1, date, duplicate_index),
            "WARC-Date": date,
            "WARC-Target-URI": _format_target_uri(page),
            "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
            "WARC-Payload-Digest": _format_digest(bytes.fromhex(sha1)),
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if original:
            warc_headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(original, sha1, date, 0),
                "WARC-Refers-To-Target-URI": _format_target_uri(original),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": original["page_id"],
            }
        yield zlib.compress(
            _format_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR,
            4,
            _GZIP_WBITS,
        )


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _make_record_id(page: dict, sha1: str, date: str, duplicate_index: int) -> str:
    record_key = repr((page["page_id"], page["url"], sha1, date, duplicate_index))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _format_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def read_warc(
    spark: SparkSession, folder: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files in ``folder``, returning one row per gzip member.

    Each row has the member's ``path`` and ``offset``, and the record's ``record_type``,
    ``page_id``, ``url``, ``refers_to``, ``payload`` and ``headers`` (with lowercase names).
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for a
    revisit record, whose ``payload`` is null. A member that is truncated, corrupt, malformed,
    larger than ``max_record_bytes`` or fails digest verification yields a row with ``error`` set,
    and reading resumes at the next member.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    # Spark partitions the files by size. Only the path is selected, so it never loads their content.
    read_fn = partial(_read_files, max_record_bytes)
    return files.select("path").transform(
        map_batches, read_fn, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_files(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(open_file(path), _READ_BYTES) as archive:
            for row in read_records(archive, max_bytes):
                rows.append(row | {"path": path})
                buffered_bytes += len(row.get("payload") or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(archive: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield the :func:`read_warc` rows for a single open archive, without ``path``."""
    file_size = archive.seek(0, io.SEEK_END)
    in_corrupt_region = False
    archive.seek(0)
    while (offset := archive.tell()) < file_size:
        try:
            record = _inflate_member(archive, max_bytes)
        except (zlib.error, ValueError) as error:
            # Corrupt data may contain false gzip headers, so report each corrupt region only once.
            if not in_corrupt_region:
                yield {"offset": offset, "error": str(error)}
            in_corrupt_region = True
            _seek_next_member(archive, offset + 1)
            continue
        in_corrupt_region = False
        try:
            yield {"offset": offset} | _parse_record(record)
        except ValueError as error:
            yield {"offset": offset, "error": str(error)}


def _inflate_member(archive: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    record = bytearray()
    while not decompressor.eof:
        compressed = archive.read(_INFLATE_BYTES)
        if not compressed:
            raise ValueError("the file ends inside a gzip member")
        record += decompressor.decompress(compressed)
        if len(record) > max_bytes:
            raise ValueError(f"the record is larger than {max_bytes} bytes")
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(record)


def _seek_next_member(archive: BinaryIO, start: int) -> None:
    archive.seek(start)
    buffer = b""
    while chunk := archive.read(_INFLATE_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            archive.seek(magic_index - len(buffer), io.SEEK_CUR)
            return


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_HEADER_TERMINATOR)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_long else None


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    if header_name in headers:
        algorithm, _, expected = headers[header_name].partition(":")
        digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        encoded_digests = digest.hex().upper(), base64.b32encode(
            digest
        ).decode().rstrip("=")
        if expected.upper().rstrip("=") not in encoded_digests:
            raise ValueError(f"{header_name} does not match")


def _parse_record(record: bytes) -> dict:
    if not record.startswith(b"WARC/1."):
        raise ValueError("the member is not a WARC record")
    warc_headers, body = _parse_headers(record)
    content_length = _parse_long(warc_headers.get("content-length"))
    if content_length != len(body) - len(_HEADER_TERMINATOR) or not body.endswith(
        _HEADER_TERMINATOR
    ):
        raise ValueError("content-length does not frame the record")
    block = body[:content_length]
    _verify_digest(warc_headers, "warc-block-digest", block)
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_headers(block) if is_http else ({}, block)
    if warc_headers.get("warc-type") == "revisit":
        payload = None
        payload_bytes = _parse_long(http_headers.get("content-length"))
        digest = warc_headers.get("warc-payload-digest", "")
    else:
        if "warc-truncated" not in warc_headers:
            _verify_digest(warc_headers, "warc-payload-digest", payload)
        payload_bytes = len(payload)
        digest = _format_digest(hashlib.sha1(payload).digest())
    return {
        "record_type": warc_headers.get("warc-type"),
        "page_id": _parse_long(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "refers_to": _parse_long(warc_headers.get("refers-to-page-id")),
        "payload_bytes": payload_bytes,
        "payload_digest": digest.removeprefix("sha1:") or None,
        "payload": payload,
        "headers": list(warc_headers.items()),
    }
