"""Read web archives (WARC, ISO 28500) into a DataFrame of records."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.llm.storage import resolve_filesystem

# Maps each output column to the WARC header field it is read from.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_HTTP_SCHEMA = (
    "status int, headers array<struct<name: string, value: string>>, payload binary"
)
_PARSED_SCHEMA = ", ".join(
    [*(f"{column} string" for column in _WARC_HEADER_BY_COLUMN), _HTTP_SCHEMA]
)
RECORD_SCHEMA = _PARSED_SCHEMA.replace("captured_at string", "captured_at timestamp")

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at `path`, parsed as in `parse_archives`. Each file is streamed, not held in memory."""

    def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            filesystem, file_path = resolve_filesystem(uri)
            with filesystem.open_input_file(file_path) as source:
                yield from _iter_records(io.BufferedReader(source))

    files = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS uri")
    )
    return _cast_captured_at(
        files.mapInArrow(
            lambda batches: _to_record_batches(read_records(batches)), _PARSED_SCHEMA
        )
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the plain or gzipped archives in the binary column `content` into `RECORD_SCHEMA` rows.

    `status`, `headers` and `payload` come from the HTTP response, with the payload left undecoded. A non-HTTP block
    is returned whole as the payload. Bytes between records are skipped and unparseable fields are null. Incomplete
    records have `truncated` set, but a decompression error skips the rest of the archive. Null and empty values
    yield no records.
    """

    def parse_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for content in (content for batch in batches for content in batch["content"]):
            yield from _iter_records(io.BytesIO(content.as_py()))

    return _cast_captured_at(
        archives.select("content").mapInArrow(
            lambda batches: _to_record_batches(parse_records(batches)), _PARSED_SCHEMA
        )
    )


def _cast_captured_at(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def _to_record_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    header_type = pa.struct([("name", pa.string()), ("value", pa.string())])
    http_fields = {
        "status": pa.int32(),
        "headers": pa.list_(header_type),
        "payload": pa.binary(),
    }
    row_type = pa.struct(
        {**dict.fromkeys(_WARC_HEADER_BY_COLUMN, pa.string()), **http_fields}
    )
    rows, estimated_bytes = [], 0
    for record in records:
        rows.append(record)
        estimated_bytes += 1_000 + len(record[-1])
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _iter_records(source: BinaryIO) -> Iterator[tuple]:
    is_gzipped = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    source.seek(0)
    stream = gzip.GzipFile(fileobj=source) if is_gzipped else source
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def _parse_record(stream: BinaryIO) -> tuple:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = {
        name.lower(): value
        for name, value in _parse_headers(
            b"".join(header_lines).decode(errors="replace")
        )
    }
    content_length = fields.get("content-length", "")
    chunks = []
    remaining_bytes = (
        int(content_length)
        if content_length.isdecimal() and len(content_length) < 19
        else -1
    )
    while remaining_bytes > 0 and (
        chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        fields.setdefault("warc-truncated", "unspecified")
    return *map(fields.get, _WARC_HEADER_BY_COLUMN.values()), *_parse_http_response(
        b"".join(chunks)
    )


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]], bytes]:
    if not block.startswith(b"HTTP/"):
        return None, [], block
    line_end = b"\r\n" if block[: block.find(b"\n")].endswith(b"\r") else b"\n"
    head, _, payload = block.partition(2 * line_end)
    status_line, _, header_text = head.decode("latin-1").partition("\n")
    status_code = status_line.partition(" ")[2][:3]
    return (
        int(status_code) if status_code.isdecimal() else None,
        _parse_headers(header_text),
        payload,
    )


def _parse_headers(text: str) -> list[tuple[str, str]]:
    """Parse headers into ordered (name, value) pairs, unfolding continuation lines that start with whitespace."""
    lines = text.replace("\r", "").replace("\n\t", " ").replace("\n ", " ").split("\n")
    return [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
