"""Harmonic packing of documents into training sequences (Lee and Lee, "A simple on-line bin-packing algorithm").

A piece longer than 1/(k+1) and at most 1/k of the sequence capacity is in size class k, and a sequence of class k
holds exactly k such pieces. A piece's class depends only on its own length, so each task packs its own partition
with at most one open sequence per class, and no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.tokens import (
    ID_TYPE,
    EncodedBatch,
    encode_batches,
    select_ids_and_texts,
    broadcast_tokenizer,
)

_SEQUENCE_SCHEMA = """
    size_class int, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_BYTES_PER_ID = ID_TYPE.itemsize
_IDS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _BYTES_PER_ID

    def part(self, start: int, stop: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * _BYTES_PER_ID : stop * _BYTES_PER_ID],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_slack: int = 16,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Return one row per sequence with a unique `sequence_id`, `size_class`, `n_tokens`, `pieces` and `ids`
    (little-endian 32-bit integers). The ids are padded to `capacity` with `pad_id` unless the token count is a power
    of two. `max_slack` trades off padding against splitting; see `piece_lengths`. Pieces left in a task's open
    sequences are concatenated into sequences with a null size class. Which documents share a sequence depends on
    the input partitioning.

    A null or empty text is encoded as just `end_id`, and a long text spans as many sequences as needed. All rows
    are packed, including those with null or duplicate ids. Other columns are ignored, and empty input produces
    empty output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack not negative")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_documents(
            encode_batches(batches, tokenizer_broadcast.value, end_id),
            capacity,
            max_slack,
        )
        for sequence_batch in batched(
            fill_sequences(pieces, capacity), _IDS_PER_BATCH // capacity + 1
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    _build_sequence_row(*sequence, capacity, pad_bytes)
                    for sequence in sequence_batch
                ],
                schema,
            )

    sequences = select_ids_and_texts(docs).mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, each with its own slice of `ids`."""
    pieces = sequences.select("sequence_id", "size_class", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids",
        expr(
            f"substring(ids, int(offset * {_BYTES_PER_ID} + 1), int(length * {_BYTES_PER_ID}))"
        ),
    )


def piece_lengths(n_tokens: int, capacity: int, max_slack: int) -> list[int]:
    """Return a document's piece lengths: full sequences, then pieces that waste at most `max_slack` tokens per slot.

    If the remainder would waste more, a piece that exactly fills a slot of the next size class is split off. When
    `max_slack` is at least half the capacity, a document that fits in one sequence is never split.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        lengths.append(
            remainder
            if capacity // size_class - remainder <= max_slack
            else capacity // (size_class + 1)
        )
        remainder -= lengths[-1]
    return lengths


def fill_sequences(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield each sequence's size class and pieces as soon as it is full, then flush leftovers with class None."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)

    buffer, remaining = [], capacity
    for piece in (
        piece
        for size_class in sorted(open_sequences)
        for piece in open_sequences[size_class]
    ):
        if piece.length >= remaining:
            yield None, [*buffer, piece.part(0, remaining)]
            piece, buffer, remaining = piece.part(remaining, piece.length), [], capacity
        if piece.length:
            buffer.append(piece)
            remaining -= piece.length
    if buffer:
        yield None, buffer


def _split_documents(
    encoded_batches: Iterable[EncodedBatch], capacity: int, max_slack: int
) -> Iterator[Piece]:
    for doc_ids, token_ids, offsets in encoded_batches:
        for doc_id, (doc_start, doc_end) in zip(
            doc_ids.to_pylist(), pairwise(offsets.tolist())
        ):
            for start, stop in pairwise(
                accumulate(
                    piece_lengths(doc_end - doc_start, capacity, max_slack), initial=0
                )
            ):
                yield Piece(
                    doc_id,
                    start,
                    doc_end - doc_start,
                    token_ids[doc_start + start : doc_start + stop].tobytes(),
                )


def _build_sequence_row(
    size_class: int | None, pieces: list[Piece], capacity: int, pad_bytes: bytes
) -> dict:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    n_pad_tokens = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    return {
        "size_class": size_class,
        "n_tokens": n_tokens,
        "ids": b"".join([*(piece.ids for piece in pieces), pad_bytes * n_pad_tokens]),
        "pieces": [
            (p.doc_id, p.start, p.length, p.doc_tokens, offset)
            for p, offset in zip(pieces, offsets)
        ],
    }
