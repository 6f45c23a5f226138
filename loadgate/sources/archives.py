"""Unpack downloaded ZIP archives in executor memory."""

import io
import lzma
import math
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from loadgate.sources.parsing import is_http_ok, spread

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_DDL = (
    "archive_path string, member string, size_bytes bigint, sha256 string, error string, "
    "chunk_no bigint, content binary"
)
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
_CHUNK_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[sql_type])
    for name, sql_type in map(str.split, _CHUNK_DDL.split(", "))
)

# Members can expand several hundredfold when decompressed, so output batches are limited by size.
_BATCH_BYTES = 16 << 20
_READ_BYTES = 1 << 20

# Exceptions that `zipfile` and its codecs raise for corrupt, encrypted or unsupported archives.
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


def _verified_members(archive: zipfile.ZipFile, only: str | None) -> dict[str, dict]:
    """Verify every member's CRC and return the size and checksum of the selected files.

    Caches up to `_BATCH_BYTES` of their `content`, so a typical archive is decompressed only once.
    """
    members, remaining_bytes = {}, _BATCH_BYTES
    for info in archive.infolist():
        is_selected = not info.is_dir() and only in (None, info.filename)
        checksum, size, blocks = sha256(), 0, []
        with archive.open(info) as stream:
            while block := stream.read(_READ_BYTES):
                checksum.update(block)
                size += len(block)
                if is_selected and size <= remaining_bytes:
                    blocks.append(block)
        if is_selected:
            content = b"".join(blocks) if size <= remaining_bytes else None
            remaining_bytes -= len(content or b"")
            fields = {
                "size_bytes": size,
                "sha256": checksum.hexdigest(),
                "content": content,
            }
            members[info.filename] = {"member": info.filename} | fields
    return members


def _iter_chunks(
    is_downloaded: bool, content: bytes | None, only: str | None, chunk_bytes: int
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = _verified_members(archive, only)
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {
            "error": "BAD_ARCHIVE" if is_downloaded else "DOWNLOAD_FAILED",
            "chunk_no": 0,
        }
        return
    if not members:
        yield {"error": "EMPTY", "chunk_no": 0}
    for name, member in members.items():
        cached_content = member["content"]
        with (
            archive.open(name) if cached_content is None else io.BytesIO(cached_content)
        ) as stream:
            for chunk_no in range(
                max(math.ceil(member["size_bytes"] / chunk_bytes), 1)
            ):
                yield member | {
                    "chunk_no": chunk_no,
                    "content": stream.read(chunk_bytes),
                }


def _unpack(
    only: str | None, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_bytes = [], 0
        for path, is_downloaded, content in zip(*batch.columns):
            for chunk in _iter_chunks(
                is_downloaded.as_py(), content.as_py(), only, chunk_bytes
            ):
                rows.append(chunk | {"archive_path": path.as_py()})
                buffered_bytes += len(chunk.get("content", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def unpack_archives(
    archives: DataFrame, member: str | None = None, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Extract archive members as `content` chunks numbered from 0, to support files of any size.

    Every chunk includes its `member`'s `size_bytes` and `sha256`. For duplicate member names, the
    last entry is used. An archive with no output produces one row whose `error` is DOWNLOAD_FAILED,
    BAD_ARCHIVE or EMPTY. A corrupt member invalidates the whole archive, even when a different
    `member` is requested.
    """
    downloads = archives.select(
        "archive_path",
        is_http_ok().alias("downloaded"),
        when(is_http_ok(), col("content")).alias("content"),
    )
    return spread(downloads).mapInArrow(
        partial(_unpack, member, chunk_bytes), _CHUNK_DDL
    )
