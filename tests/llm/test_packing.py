import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.packing import (
    Piece,
    fill_sequences,
    pack_documents,
    piece_lengths,
    unpack_pieces,
)
from starmart.llm.queries import packed_documents
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    unpack_token_ids,
    collect_dicts,
)
from tests.support import get_executed_plan


@settings(max_examples=300)
@given(st.integers(1, 500), st.integers(1, 130), st.integers(0, 70))
def test_piece_lengths_are_within_max_slack_of_slot_size(n_tokens, capacity, max_slack):
    lengths = piece_lengths(n_tokens, capacity, max_slack)
    assert sum(lengths) == n_tokens
    assert all(
        0 <= capacity // (capacity // length) - length <= max_slack
        for length in lengths
    )
    if 2 * max_slack >= capacity >= n_tokens:
        assert lengths == [n_tokens]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_sequence_of_size_class_k_contains_k_pieces_of_that_class(lengths):
    sequences = list(
        fill_sequences(
            (Piece(i, 0, n, bytes(4 * n)) for i, n in enumerate(lengths)), 24
        )
    )
    for size_class, pieces in sequences:
        assert 0 < sum(piece.length for piece in pieces) <= 24
        assert (
            size_class is None
            or [24 // piece.length for piece in pieces] == [size_class] * size_class
        )
    mixed_lengths = [
        sum(piece.length for piece in pieces)
        for size_class, pieces in sequences
        if size_class is None
    ]
    assert set(mixed_lengths[:-1]) <= {24}
    packed_positions = [
        (p.doc_id, p.start + i)
        for _, pieces in sequences
        for p in pieces
        for i in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (doc_id, i) for doc_id, n in enumerate(lengths) for i in range(n)
    ]


def test_packs_each_token_of_edge_case_documents_exactly_once(
    spark, vocabulary, encode
):
    docs_df = make_documents_df(
        spark, EDGE_CASE_DOCS, clashing="ids pieces sequence_id start length offset"
    )
    sequences_df = pack_documents(
        docs_df, vocabulary, end_id=0, capacity=96, max_slack=3, pad_id=9
    )
    packed_tokens = Counter(
        (piece["doc_id"], piece["start"] + offset, token)
        for piece in collect_dicts(unpack_pieces(sequences_df))
        for offset, token in enumerate(unpack_token_ids(piece["ids"]))
    )
    assert packed_tokens == Counter(
        (i, *token)
        for i, text in EDGE_CASE_DOCS
        for token in enumerate([*encode(text), 0])
    )
    assert "Exchange" not in get_executed_plan(sequences_df)


@pytest.mark.parametrize("text, padding", [("a b c", 0), ("a b c d", 11)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, vocabulary, encode, text, padding
):
    (sequence,) = collect_dicts(
        pack_documents(
            make_documents_df(spark, [(1, text)]), vocabulary, 0, capacity=16, pad_id=9
        )
    )
    assert unpack_token_ids(sequence["ids"]) == [*encode(text), 0, *[9] * padding]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary, 0).count() == 0


def test_packs_entire_sample_corpus_with_little_padding(
    spark, sample_dir, sample_docs, encode
):
    ids_by_doc = {
        doc_id: np.array([*encode(doc["text"]), 0], "<u4")
        for doc_id, doc in sample_docs.items()
    }
    pieces = collect_dicts(packed_documents(spark, sample_dir))
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            tokens_per_doc[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        tokens_per_doc[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == tokens_per_sequence[piece["sequence_id"]]
        tokens_per_sequence[piece["sequence_id"]] += piece["length"]
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(tokens_per_sequence.values()) <= 1024
    assert tokens_per_sequence.total() / (1024 * len(tokens_per_sequence)) > 0.99
