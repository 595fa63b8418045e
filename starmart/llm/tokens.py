"""Encode texts as token ids with the `tokenizers` library.

Most words occur many times, and byte-level BPE never merges across pre-tokenization boundaries. Texts are therefore
split at such boundaries and each distinct fragment is encoded once. The ids are identical to encoding each full text.
"""

import os
import re
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm.batches import (
    BATCH_BYTES,
    from_utf8_buffer,
    limit_arrow_batch_size,
    iter_text_slices,
    text_or_empty,
    to_utf8_buffer,
)

ID_TYPE = np.dtype("<u4")

# Allow headroom, since a batch includes the text that pushes it over the size limit.
_ENCODE_BYTES = BATCH_BYTES * 5 // 4
_MAX_CACHE_BYTES = 12 << 20
_FRAGMENTS_PER_STRING = 32
_STRINGS_PER_CALL = 512
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
# UTF-8 lead bytes of characters that cannot be whitespace. All non-ASCII whitespace starts with C2 or E1-E3.
_STARTS_WORD = _IS_LETTER | np.isin(
    _BYTES, [*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of documents. Document `i` has `ids[bounds[i]:bounds[i + 1]]`."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition to the executors. Its size does not depend on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` as input for `encode_batches`, and limit the session's Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[EncodedBatch]:
    """Encode the rows from `select_ids_and_texts` in order, appending `eos_id` to each document."""
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json)
        for row_slice in iter_text_slices(batch["text"], _ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], eos_id)
            yield EncodedBatch(
                batch["doc_id"][row_slice], ids, offsets + np.arange(len(offsets))
            )


class Encoder:
    """Encodes texts in batches, without added special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _supports_presplitting(self._tokenizer):
            self._token_bytes = _token_byte_lengths(self._tokenizer)
            # Disable the library's word cache: it would get no hits, and its threads retain it after the tokenizer is freed.
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = to_utf8_buffer(texts)
        split_offsets = _safe_split_offsets(data, text_offsets)
        fragments = from_utf8_buffer(data, split_offsets).dictionary_encode()
        cache_indices = self._remember(fragments.dictionary)
        encoded = self._known_ids.take(cache_indices[fragments.indices.to_numpy()])
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached `fragments`, which must be distinct, and return each fragment's cache index."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(fragments) + 1, -1)
        cache_indices[
            pc.index_in(self._known, fragments).fill_null(len(fragments)).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses], new_fragments = len(self._known) + np.arange(
            len(misses)
        ), fragments.take(misses)
        self._known = pa.concat_arrays([self._known, new_fragments])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_fragments(new_fragments)]
        )
        return cache_indices[:-1]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.empty(0, ID_TYPE)], [0]
        for batch in batched(texts.to_pylist(), _STRINGS_PER_CALL):
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
            lengths.extend(map(len, ids))
        return np.concatenate(id_arrays), np.cumsum(lengths)

    def _encode_fragments(self, fragments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each fragment, packing several fragments into one input string where safe.

        A fragment that starts with a space and a word can follow any other without changing the tokenization.
        """
        data, offsets = to_utf8_buffer(fragments)
        joins_previous = _is_space_before_word(data)[offsets]
        joins_previous[::_FRAGMENTS_PER_STRING] = False
        joins_previous[:-1] &= np.diff(offsets) > 1
        ids, _ = self._encode_whole(from_utf8_buffer(data, offsets[~joins_previous]))
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )


def _is_space_before_word(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & _STARTS_WORD[data[1:]]
    return mask


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, spaces before a word, and periods or commas after a letter."""
    is_split = _is_space_before_word(data)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _supports_presplitting(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE that splits at all `_safe_split_offsets` and has a token for every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths
