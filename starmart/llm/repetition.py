"""Repetition-based document quality filters, computed from a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from starmart.llm.batches import (
    add_computed_columns,
    from_utf8_buffer,
    offsets_to_segment_ids,
    to_utf8_buffer,
)
from starmart.llm.suffix_arrays import longest_repeats

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repeat_chars long,
    longest_repeat long, repeat_spans array<struct<start: long, stop: long>>"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filters. A value exactly at a threshold passes."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 100


def measure_repetition(docs: DataFrame, min_repeat_words: int = 5) -> DataFrame:
    """Add metrics for each full `text` and for its maximal repeats of at least `min_repeat_words` words.

    Words are split on ASCII whitespace and compared exactly. Characters are counted as code points.

    - `n_words`, `word_chars`, `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`, `repeat_chars`: the words covered by any occurrence of a repeat, including first and
      overlapping occurrences, and the characters in those words;
    - `longest_repeat` in words, and `repeat_spans`: the union of the occurrences, as character ranges.

    Null or empty texts get zero counts and no spans. Each row, including duplicates, is measured independently in
    O(n log² n) time for n words. Existing columns with these names are overwritten. Empty input returns no rows.
    """
    if min_repeat_words < 1:
        raise ValueError("min_repeat_words must be positive")
    return add_computed_columns(
        docs,
        "text",
        _METRICS_SCHEMA,
        lambda texts: _compute_metrics(texts, min_repeat_words),
    )


def flag_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add the `measure_repetition` metrics and three filter columns, overwriting columns with the same names.

    `base_failed` flags texts with too few words (including null texts) or too many words in repeats.
    `covered_fraction` is the fraction of word characters in repeats. `kept` is true if the base check passes and
    both `covered_fraction` and `longest_repeat` are within their limits.
    """
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_word_percent * n_words
    )
    covered_fraction = col("repeat_chars") / greatest("word_chars", lit(1))
    within_limits = (covered_fraction <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_longest_repeat
    )
    return measure_repetition(docs, limits.min_repeat_words).withColumns(
        {
            "base_failed": base_failed,
            "covered_fraction": covered_fraction,
            "kept": ~base_failed & within_limits,
        }
    )


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> list:
    data, text_offsets = to_utf8_buffer(texts)
    byte_spans = _word_offsets(data, text_offsets)
    first_word_indices = np.searchsorted(byte_spans[:, 0], text_offsets)
    text_ids = offsets_to_segment_ids(first_word_indices)

    repeat_lengths = _repeat_lengths(data, byte_spans, text_ids, first_word_indices)
    repeat_lengths[repeat_lengths < min_repeat_words] = 0
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids, repeat_lengths)
    positions = np.arange(len(byte_spans))
    in_repeat = np.maximum.accumulate(positions + repeat_lengths) > positions

    char_offsets = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    char_spans = char_offsets[byte_spans] - char_offsets[text_offsets[text_ids], None]
    word_lengths = char_spans[:, 1] - char_spans[:, 0]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[first_word_indices])

    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [
        np.diff(first_word_indices),
        sum_per_text(word_lengths),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        sum_per_text(in_repeat),
        sum_per_text(word_lengths * in_repeat),
        longest_repeat,
        _build_repeat_spans(in_repeat, char_spans, text_ids, first_word_indices),
    ]


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start and stop byte offsets of each word, one row per word."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    return np.column_stack(
        [
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        ]
    )


def _repeat_lengths(
    data: np.ndarray,
    byte_spans: np.ndarray,
    text_ids: np.ndarray,
    first_word_indices: np.ndarray,
) -> np.ndarray:
    """Return the length of the longest repeat starting at each word.

    All texts share one suffix array, but each has its own symbol range and sentinel, so they never match each other.
    """
    gaps_and_words = from_utf8_buffer(data, np.append(0, byte_spans.ravel()))
    words = gaps_and_words.take(
        np.arange(1, len(gaps_and_words), 2)
    ).dictionary_encode()
    symbols = text_ids * len(words.dictionary) + words.indices.to_numpy()
    symbols = np.insert(
        symbols, first_word_indices[1:], -np.arange(1, len(first_word_indices))
    )
    return longest_repeats(symbols)[symbols >= 0]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _build_repeat_spans(
    in_repeat: np.ndarray,
    char_spans: np.ndarray,
    text_ids: np.ndarray,
    first_word_indices: np.ndarray,
) -> pa.Array:
    continues_span = np.zeros(len(in_repeat) + 1, bool)
    continues_span[1:-1] = (
        in_repeat[:-1] & in_repeat[1:] & (text_ids[:-1] == text_ids[1:])
    )
    start_words = np.flatnonzero(in_repeat & ~continues_span[:-1])
    end_words = np.flatnonzero(in_repeat & ~continues_span[1:])
    spans = pa.StructArray.from_arrays(
        [char_spans[start_words, 0], char_spans[end_words, 1]], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(start_words, first_word_indices).astype(np.int32), spans
    )
