import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.queries import token_file_round_trip
from starmart.llm.token_files import (
    from_planes,
    read_documents,
    read_index,
    read_span,
    to_planes,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    unpack_token_ids,
    collect_dicts,
)
from tests.support import collect_sorted


@settings(max_examples=100)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.sampled_from(["bit", "byte"]),
)
def test_plane_encoding_round_trips_token_ids(token_ids, planes):
    assert (
        from_planes(
            to_planes(np.array(token_ids, "<u4"), planes), planes, len(token_ids)
        ).tolist()
        == token_ids
    )


def test_each_plane_contains_same_byte_or_bit_of_every_id():
    assert to_planes(np.array([0x0102, 0x0304], "<u4"), "byte").tolist() == [
        [2, 4],
        [1, 3],
    ]
    assert to_planes(np.array([1, 2, 3], "<u4"), "bit").tolist() == [
        [0b10100000],
        [0b01100000],
    ]


@pytest.mark.parametrize("planes", ["bit", "byte"])
def test_edge_case_documents_round_trip_in_order(
    strained, tmp_path, vocabulary, encode, planes
):
    output_dir = str(tmp_path / "token files")
    docs_df = make_documents_df(
        strained, EDGE_CASE_DOCS, clashing="start ids file part"
    )
    write_token_files(
        docs_df, output_dir, vocabulary, 70_000, planes, chunk_ids=1_000, file_ids=10
    )
    (tmp_path / "token files" / "planes" / "left-by-a-lost-executor.bin").write_bytes(
        b"\x01"
    )

    token_stream, expected = [], []
    for doc_id, text in sorted(
        EDGE_CASE_DOCS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        expected.append((len(token_stream), doc_id, [*encode(text), 70_000]))
        token_stream += expected[-1][2]
    actual = collect_sorted(
        read_documents(strained, output_dir), "start", "doc_id", "ids"
    )
    assert [
        (start, doc_id, unpack_token_ids(ids)) for start, doc_id, ids in actual
    ] == expected

    index = collect_dicts(read_index(strained, output_dir))
    assert len(index) > 1
    assert all(
        chunk["n_ids"] == 1_000 for entry in index for chunk in entry["chunks"][:-1]
    )
    for start, stop in [(1_999, 2_001), (3, len(token_stream) + 5), (7, 7)]:
        parts = collect_sorted(read_span(strained, output_dir, start, stop))
        assert (
            unpack_token_ids(b"".join(ids for _, ids in parts))
            == token_stream[start:stop]
        )


def test_empty_input_writes_empty_index(spark, tmp_path, vocabulary):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path / "tokens"), vocabulary, 2
    )
    assert read_documents(spark, str(tmp_path / "tokens")).count() == 0


def test_reading_corrupt_file_raises_error(spark, tmp_path, vocabulary):
    write_token_files(
        make_documents_df(spark, [(1, "a few short words")]),
        str(tmp_path / "tokens"),
        vocabulary,
        2,
    )
    (file,) = (tmp_path / "tokens" / "planes").iterdir()
    # Deliberately corrupt the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(Exception, match="is damaged"):
        read_documents(spark, str(tmp_path / "tokens")).collect()


def test_sample_corpus_round_trip_matches_reference_encoding(
    spark, sample_dir, sample_docs, encode
):
    start, expected = 0, []
    for doc_id in sorted(sample_docs):
        token_ids = np.array([*encode(sample_docs[doc_id]["text"]), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert collect_sorted(token_file_round_trip(spark, sample_dir)) == expected
