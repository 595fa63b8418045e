"""Read and write token ids as compressed, byte- or bit-shuffled binary files.

The token stream is split into chunks with a fixed number of ids. Each chunk is transposed into planes that hold the
same byte or bit of every id, and each plane is compressed as one zstandard frame. The directory layout is:

    planes/*.bin   concatenated frames; only a file's last chunk may be partial
    index/         Parquet, one row per file: its offset in the stream, its chunk index and its documents

Each task attempt writes uniquely named files, and Spark commits only the index rows of the successful attempt.
Orphaned files from a lost executor are therefore never read.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.storage import resolve_filesystem, qualified_uri
from starmart.llm.tokens import (
    ID_TYPE,
    EncodedBatch,
    encode_batches,
    select_ids_and_texts,
    broadcast_tokenizer,
)
from starmart.session import materialize_as_table, repartition_for_parallelism

PlaneLayout = Literal["bit", "byte"]

_INDEX_SCHEMA = """
    file string, start long, n_ids long, planes string, chunk_ids int,
    chunks array<struct<offset: long, n_ids: int, crc32: long, plane_sizes: array<int>>>,
    doc_ids array<long>, doc_lengths array<long>"""
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    layout: PlaneLayout = "byte",
    chunk_ids: int = 1 << 16,
    file_ids: int = 1 << 26,
) -> None:
    """Tokenize `docs` (`doc_id`, `text`), append `eos_id` to each, and write to a new `output_dir` in `doc_id` order.

    A file is closed after the batch that brings it to at least `file_ids` tokens. A null or empty text is stored as
    just `eos_id`, and a long text can span multiple chunks. Null ids sort first; rows with duplicate ids are all
    stored, ordered by text. Other columns are ignored, and empty input produces an empty index.
    """
    if layout not in ("bit", "byte") or chunk_ids < 1:
        raise ValueError("planes must be 'bit' or 'byte', and chunk_ids positive")
    spark = docs.sparkSession
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_path)
    uri = qualified_uri(spark, f"{output_dir}/planes")
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches, tokenizer_json.value, eos_id)
        start = 0
        for first_batch in encoded_batches:
            entry = _write_file(
                uri, chain([first_batch], encoded_batches), layout, chunk_ids, file_ids
            )
            yield pa.RecordBatch.from_pylist([{**entry, "start": start}], schema)
            start += entry["n_ids"]

    sorted_docs = (
        select_ids_and_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    index = materialize_as_table(
        sorted_docs.mapInArrow(write_partition, _INDEX_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
    )
    token_counts = dict(index.groupBy("part").sum("n_ids").collect())
    partition_offsets = accumulate(
        (token_counts.get(part, 0) for part in range(max(token_counts, default=0))),
        initial=0,
    )
    global_start = expr(
        f"start + array({', '.join(f'{offset}L' for offset in partition_offsets)})[part]"
    )
    index.withColumn("start", global_start).drop("part").write.parquet(
        f"{output_dir}/index"
    )


def read_index(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{input_dir}/index")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (stream offset) and `ids` (little-endian 32-bit integers)."""
    uri = qualified_uri(spark, f"{input_dir}/planes")

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_index_entries(batches):
            offsets = np.cumsum([0, *entry["doc_lengths"]])
            batch_bounds = np.unique(
                [
                    *np.searchsorted(offsets, np.arange(0, offsets[-1], _IDS_PER_READ)),
                    len(offsets) - 1,
                ]
            )
            for first, last in pairwise(batch_bounds):
                ids = _read_ids(uri, entry, offsets[first], offsets[last])
                doc_buffers = [
                    part.tobytes()
                    for part in np.split(
                        ids, offsets[first + 1 : last] - offsets[first]
                    )
                ]
                doc_ids = pa.array(entry["doc_ids"][first:last], pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + offsets[first:last],
                        "ids": doc_buffers,
                    }
                )

    return repartition_for_parallelism(read_index(spark, input_dir)).mapInArrow(
        read_files, "doc_id long, start long, ids binary"
    )


def read_span(spark: SparkSession, input_dir: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as one row (`start`, `ids`) per file. Only overlapping chunks are read."""
    uri = qualified_uri(spark, f"{input_dir}/planes")

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_index_entries(batches):
            local_start = max(start - entry["start"], 0)
            local_stop = min(stop - entry["start"], entry["n_ids"])
            ids = _read_ids(uri, entry, local_start, local_stop)
            yield pa.record_batch(
                {"start": [entry["start"] + local_start], "ids": [ids.tobytes()]}
            )

    overlapping_files = read_index(spark, input_dir).where(
        f"greatest(start, {start}) < least(start + n_ids, {stop})"
    )
    return overlapping_files.drop("doc_ids", "doc_lengths").mapInArrow(
        read_files, "start long, ids binary"
    )


def to_planes(ids: np.ndarray, layout: PlaneLayout) -> np.ndarray:
    """Transpose a chunk into one row per plane, least significant first, omitting all-zero high-order planes."""
    bit_width = max(int(ids.max()).bit_length(), 1)
    byte_planes = np.ascontiguousarray(
        ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T[: -(-bit_width // 8)]
    )
    if layout == "byte":
        return byte_planes
    return np.stack(
        [
            np.packbits(byte_planes[bit // 8] & (1 << bit % 8))
            for bit in range(bit_width)
        ]
    )


def from_planes(
    planes: Iterable[np.ndarray], layout: PlaneLayout, n_ids: int
) -> np.ndarray:
    ids = np.zeros(n_ids, ID_TYPE)
    for index, plane in enumerate(planes):
        values, shift = (
            (plane, 8 * index)
            if layout == "byte"
            else (np.unpackbits(plane, count=n_ids), index)
        )
        ids |= values.astype(ID_TYPE) << shift
    return ids


def _write_file(
    uri: str,
    encoded_batches: Iterator[EncodedBatch],
    layout: PlaneLayout,
    chunk_ids: int,
    file_ids: int,
) -> dict:
    """Write batches to one file until it reaches `file_ids` tokens or the input ends, and return its index row."""
    filesystem, directory = resolve_filesystem(uri)
    filesystem.create_dir(directory)
    filename = f"{uuid.uuid4().hex}.bin"
    compressor = zstandard.ZstdCompressor(level=1)
    chunks = []
    doc_ids = []
    doc_lengths = []
    pending = np.empty(0, ID_TYPE)
    with filesystem.open_output_stream(f"{directory}/{filename}") as out:

        def write_chunk(ids: np.ndarray) -> None:
            offset = out.tell()
            sizes = [
                out.write(compressor.compress(plane))
                for plane in to_planes(ids, layout)
            ]
            chunks.append(
                {
                    "offset": offset,
                    "n_ids": len(ids),
                    "crc32": zlib.crc32(ids),
                    "plane_sizes": sizes,
                }
            )

        for batch in encoded_batches:
            doc_ids += batch.doc_ids.to_pylist()
            doc_lengths += np.diff(batch.bounds).tolist()
            pending = np.concatenate([pending, batch.ids])
            while len(pending) >= chunk_ids:
                write_chunk(pending[:chunk_ids])
                pending = pending[chunk_ids:]
            if len(chunks) * chunk_ids + len(pending) >= file_ids:
                break
        if len(pending):
            write_chunk(pending)
    metadata = {
        "file": filename,
        "n_ids": sum(doc_lengths),
        "planes": layout,
        "chunk_ids": chunk_ids,
        "chunks": chunks,
    }
    return {**metadata, "doc_ids": doc_ids, "doc_lengths": doc_lengths}


def _iter_index_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _read_ids(uri: str, entry: dict, start: int, stop: int) -> np.ndarray:
    """Read a range of token ids from one file, verifying each chunk against its checksum in the index."""
    filesystem, directory = resolve_filesystem(uri)
    first_chunk, offset_in_chunk = divmod(start, entry["chunk_ids"])
    decompressor = zstandard.ZstdDecompressor()
    decoded_chunks = []
    with filesystem.open_input_file(f"{directory}/{entry['file']}") as source:
        for chunk in entry["chunks"][first_chunk : -(-stop // entry["chunk_ids"])]:
            compressed = source.read_at(sum(chunk["plane_sizes"]), chunk["offset"])
            frames = (
                compressed[begin:end]
                for begin, end in pairwise(accumulate(chunk["plane_sizes"], initial=0))
            )
            planes = (
                np.frombuffer(decompressor.decompress(frame), np.uint8)
                for frame in frames
            )
            decoded_chunks.append(from_planes(planes, entry["planes"], chunk["n_ids"]))
            if zlib.crc32(decoded_chunks[-1]) != chunk["crc32"]:
                raise OSError(
                    f"{entry['file']} is damaged in the chunk at byte {chunk['offset']}"
                )
    return np.concatenate(decoded_chunks)[
        offset_in_chunk : offset_in_chunk + stop - start
    ]
