"""Split WARC files (ISO 28500) into records and parse them with column expressions."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    encode,
    get,
    greatest,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from loadgate.sources.parsing import with_parsed

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,10})\s", re.IGNORECASE)
_BATCH_BYTES = 16 << 20


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header_buffer = bytearray()
    try:
        for line in stream:
            if header_buffer or line.startswith(b"WARC/"):
                header_buffer += line
            if header_buffer and line == b"\r\n":
                length = _CONTENT_LENGTH.search(header_buffer)
                yield bytes(header_buffer) + stream.read(
                    int(length[1]) if length else 0
                )
                header_buffer = bytearray()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(header_buffer)
    else:
        if header_buffer:
            yield bytes(header_buffer)


def _split_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"path": pa.string(), "record": pa.binary()})
    for batch in batches:
        rows, n_bytes = [], 0
        for path, content in zip(*batch.columns):
            for record in _iter_records(content.as_py() or b""):
                rows.append({"path": path.as_py(), "record": record})
                n_bytes += len(record)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def split_records(files: DataFrame) -> DataFrame:
    """Split plain or gzipped files read with `binaryFile` into rows of `path` and `record`.

    On corrupt data, one incomplete record is emitted and the rest of the file is skipped. Null and
    empty files produce no records.
    """
    return files.select("path", "content").mapInArrow(
        _split_record_batches, "path string, record binary"
    )


def header(headers: Column | str, name: str) -> Column:
    """Return the first value of a WARC or HTTP header, or null if it is missing or blank."""
    return get(
        regexp_extract_all(headers, lit(rf"(?i)\n{name}:[ \t]*+([^\r\n]*\S)"), 1), 0
    )


def parse_headers(headers: Column | str) -> Column:
    """Parse headers after the first line into `name` and `value` structs, joining folded lines."""
    lines = split(regexp_replace(headers, r"\r?\n[ \t]+", " "), r"\r?\n")
    fields = transform(F.slice(lines, 2, 2**30), lambda line: split(line, ":", 2))
    return transform(
        F.filter(fields, lambda parts: size(parts) == 2),
        lambda parts: struct(
            trim(parts[0]).alias("name"), trim(parts[1]).alias("value")
        ),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary `record`. Fields missing from a null or malformed record are null.

    `warc_head` and `http_head` hold the two header sections as text, and `payload` is the raw body
    as sent. `complete` is true if the block has its declared length and was not truncated.
    """
    # Latin-1 maps each byte to one character, so string lengths equal byte lengths.
    text = decode("record", "ISO-8859-1")
    header_sections = split(substring_index(text, _BLANK_LINE, 2), _BLANK_LINE, 2)
    warc_section = get("heads", 0)
    second_section = get("heads", 1)
    sections_df = with_parsed(
        with_parsed(records.select("record"), heads=header_sections),
        warc_head=make_valid_utf8(encode(warc_section, "ISO-8859-1").cast("string")),
        http_head=when(second_section.startswith("HTTP/"), second_section),
        block_length=header(warc_section, "Content-Length")
        .try_cast("int")
        .cast("long"),
    )
    block_start = F.length(warc_section) + len(_BLANK_LINE)
    http_length = coalesce(F.length("http_head") + len(_BLANK_LINE), lit(0))
    has_full_block = F.length("record") >= block_start + col("block_length")
    payload_length = greatest(col("block_length") - http_length, lit(0)).cast("int")
    return with_parsed(
        sections_df,
        type=lower(header("warc_head", "WARC-Type")),
        status=regexp_extract("http_head", r"^\S+ +([0-9]{3})", 1).try_cast("int"),
        complete=(
            has_full_block & isnull(header("warc_head", "WARC-Truncated"))
        ).eqNullSafe(True),
    ).select(
        header("warc_head", "WARC-Record-ID").alias("record_id"),
        "type",
        btrim(header("warc_head", "WARC-Target-URI"), lit("<>")).alias("url"),
        header("warc_head", "WARC-Date").try_cast("timestamp").alias("date"),
        "status",
        "complete",
        "warc_head",
        "http_head",
        substring("record", block_start + http_length + 1, payload_length).alias(
            "payload"
        ),
    )
