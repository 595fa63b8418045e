"""Convert texts to arrays of lowercase code points for feature hashing in the classifiers."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all 64 bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class LetterBuffer(NamedTuple):
    """Concatenated texts. `codes` is 0 for anything but a letter or combining mark, and at both ends of each text."""

    codes: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray


def extract_letters(texts: pa.Array) -> LetterBuffer:
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, padded)])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    lowercase = np.zeros(len(counts), np.uint64)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return LetterBuffer(
        lowercase[code_points],
        offsets,
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values. The high output bits depend on all input bits."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed
