"""Read ZIP archives given as rows of ``caminho``, ``ano``, and ``location`` or ``conteudo``.

Spark has no ZIP codec. One task lists an archive and its members are then repartitioned, so a
large archive is processed in parallel. With a ``location``, the listing task reads only the member
list and passes each member on as a byte range, so neither archives nor members have a size limit.
Members of an archive held in ``conteudo`` are shuffled as compressed bytes. Tasks decompress
members into blocks of complete lines; parsing those lines is left to Spark.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import decode
from pyspark.sql.pandas.types import from_arrow_schema

from safralake.session import register_pickle_by_value
from safralake.sources.task_files import RangeReader

register_pickle_by_value(__name__)

BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_MAX_BUFFERED_BLOCKS = 64
# Fixed size of a ZIP local file header, which ends with the file name and extra field lengths.
_LOCAL_HEADER_BYTES = 30

# Raised by the standard library for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_LISTING_SCHEMA = pa.schema(
    {
        "caminho": pa.string(),
        "ano": pa.int32(),
        "size_bytes": pa.int64(),
        "is_zip": pa.bool_(),
        "members": pa.int64(),
        "csv_members": pa.int64(),
    }
)
_ZIP_INFO_FIELDS = ("compress_type", "compress_size", "file_size", "CRC")
_MEMBER_SCHEMA = pa.schema(
    {
        "caminho": pa.string(),
        "ano": pa.int32(),
        "arquivo": pa.string(),
        "erro": pa.string(),
        **dict.fromkeys(_ZIP_INFO_FIELDS, pa.int64()),
        "location": pa.string(),
        "offset": pa.int64(),
        "compressed": pa.binary(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "caminho": pa.string(),
        "ano": pa.int32(),
        "arquivo": pa.string(),
        "erro": pa.string(),
        "head": pa.binary(),
        "first_line": pa.int64(),
        "block": pa.binary(),
    }
)


def list_archives(files: DataFrame) -> DataFrame:
    """Return each file's size, whether its content is a ZIP archive, and its member counts."""
    return _select_file_handles(files).mapInArrow(
        _iter_listing_batches, from_arrow_schema(_LISTING_SCHEMA)
    )


def read_csv_members(
    files: DataFrame,
    head_lines: int,
    with_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read every CSV member as Latin-1 text, split into rows of about ``block_bytes``.

    ``block`` holds complete lines starting at line ``first_line``, and ``head`` repeats the
    member's first lines so that each block can be parsed independently. Every member has a row
    with ``first_line`` 0; if ``with_text`` is false, that is its only row and ``block`` is null.
    A member that fails its checksum yields only that row, with ``erro`` set to ``unreadable``.
    A non-ZIP file yields one such row with ``erro`` set to ``not_zip``.
    """
    inflate = partial(
        _iter_member_blocks,
        head_lines=head_lines,
        with_text=with_text,
        block_bytes=block_bytes,
    )
    # Members grow tenfold when decompressed, so Spark must not coalesce partitions by input size.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        _select_file_handles(files)
        .mapInArrow(_iter_member_batches, from_arrow_schema(_MEMBER_SCHEMA))
        .repartition(num_partitions, "caminho", "arquivo")
        .mapInArrow(
            partial(_iter_block_batches, inflate), from_arrow_schema(_BLOCK_SCHEMA)
        )
    )
    return blocks.withColumns(
        {name: decode(name, "ISO-8859-1") for name in ("head", "block")}
    )


def _select_file_handles(files: DataFrame) -> DataFrame:
    return files.select(
        "caminho", "ano", "location" if "location" in files.columns else "conteudo"
    )


def _open_handle(handle: str | bytes) -> RangeReader | io.BytesIO:
    return RangeReader(handle) if isinstance(handle, str) else io.BytesIO(handle)


def _open_archives(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict, zipfile.ZipFile | None]]:
    for row in zip(*batch.columns):
        path, year, handle = (value.as_py() for value in row)
        with closing(_open_handle(handle)) as stream:
            file_info = {
                "caminho": path,
                "ano": year,
                "size_bytes": stream.seek(0, io.SEEK_END),
            }
            try:
                archive = zipfile.ZipFile(stream)
            except _CORRUPT_ARCHIVE_ERRORS:
                archive = None
            yield file_info | {
                "location": handle if isinstance(handle, str) else None
            }, archive


def _list_csv_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        member
        for member in archive.infolist()
        if member.filename.lower().endswith(".csv")
    ]


def _iter_listing_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for file_info, archive in _open_archives(batch):
            if archive:
                file_info.update(
                    members=len(archive.infolist()),
                    csv_members=len(_list_csv_members(archive)),
                )
            rows.append({**file_info, "is_zip": archive is not None})
        yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 256 + sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (entry for batch in batches for entry in _open_archives(batch))
    return _to_record_batches(
        (row for entry in archives for row in _iter_member_rows(*entry)), _MEMBER_SCHEMA
    )


def _iter_member_rows(
    file_info: dict, archive: zipfile.ZipFile | None
) -> Iterator[dict]:
    if archive is None:
        yield file_info | {"erro": "not_zip"}
        return
    for member in _list_csv_members(archive):
        try:
            # Opening the member validates its local header without decompressing any data.
            archive.open(member).close()
            archive.fp.seek(member.header_offset + _LOCAL_HEADER_BYTES - 4)
            archive.fp.seek(sum(struct.unpack("<HH", archive.fp.read(4))), io.SEEK_CUR)
            row = {
                name: pa.scalar(getattr(member, name), pa.int64())
                for name in _ZIP_INFO_FIELDS
            }
            if file_info["location"]:
                row["offset"] = archive.fp.tell()
            else:
                row |= {
                    "offset": 0,
                    "compressed": archive.fp.read(member.compress_size),
                }
        except _CORRUPT_ARCHIVE_ERRORS:
            row = {"erro": "unreadable"}
        yield file_info | {"arquivo": member.filename} | row


def _iter_block_batches(
    inflate: Callable[[dict], Iterator[dict]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for member in (row for batch in batches for row in batch.to_pylist()):
            metadata = {
                name: member[name] for name in ("caminho", "ano", "arquivo", "erro")
            }
            for block in [{}] if member["erro"] else inflate(member):
                yield {"first_line": 0, **metadata, **block}

    return _to_record_batches(iter_rows(), _BLOCK_SCHEMA)


def _iter_member_blocks(
    member: dict, head_lines: int, with_text: bool, block_bytes: int
) -> Iterator[dict]:
    # The checksum is only verified at the end of a member, and a corrupt member must emit no lines.
    # So blocks are buffered; any that do not fit are verified first and then decompressed again.
    read_blocks = partial(_iter_line_blocks, member, head_lines, block_bytes)
    try:
        blocks = read_blocks()
        buffered = list(islice(blocks, _MAX_BUFFERED_BLOCKS)) or [b""]
        remaining = (
            islice(read_blocks(), len(buffered), None) if sum(1 for _ in blocks) else []
        )
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"erro": "unreadable"}
        return
    head = b"".join(islice(io.BytesIO(buffered[0]), head_lines))
    line_offset = 0
    if not with_text:
        yield {"head": head}
        return
    for block in chain(buffered, remaining):
        yield {"head": head, "first_line": line_offset, "block": block}
        line_offset += block.count(b"\n")


def _iter_line_blocks(
    member: dict, min_lines: int, block_bytes: int
) -> Iterator[bytes]:
    zip_info = zipfile.ZipInfo(member["arquivo"])
    for name in _ZIP_INFO_FIELDS:
        setattr(zip_info, name, member[name])
    with closing(_open_handle(member["location"] or member["compressed"])) as file:
        file.seek(member["offset"])
        stream = zipfile.ZipExtFile(file, "r", zip_info)
        while block := stream.read(block_bytes):
            yield block + b"".join(islice(stream, min_lines))
