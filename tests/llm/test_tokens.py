from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.batches import iter_text_slices
from starmart.llm.tokens import Encoder, tokenizer_file

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'1é日× \u0085 　\x1c\x00🙂",
    "  ",
    "a",
    "the",
    "'s",
    "'ll",
    " .",
    "<|endoftext|>",
]


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(Path(vocabulary).read_text(encoding="utf-8"))


@settings(max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_distinct_fragments_matches_full_text_encoding(encoder, encode, texts):
    assert encode_to_lists(encoder, texts) == list(map(encode, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    texts = ["Hello,  World.", "", "it's 42"]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        encode_to_lists(Encoder(Path(path).read_text(encoding="utf-8")), texts)
        == expected
    )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 30), max_size=12))
def test_slices_cover_each_text_once_and_stay_near_target_size(lengths):
    batches = [
        lengths[text_slice]
        for text_slice in iter_text_slices(
            pa.array(["x" * n for n in lengths], pa.string()), 10
        )
    ]
    assert [n for batch in batches for n in batch] == lengths
    assert all(batch and sum(batch) - max(batch) <= 10 for batch in batches)
