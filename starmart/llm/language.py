"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its n-grams. The filters share the same size and hash functions and are
interleaved, so each cell is a bitmask of languages and ANDing an n-gram's cells tests it against all languages at
once. The prediction is the language with the most hits, after correcting for its filter's false positive rate.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from starmart.llm.batches import (
    add_computed_columns,
    offsets_to_segment_ids,
    iter_text_slices,
    text_or_empty,
)
from starmart.llm.fitting import stratified_sample, count_by_class
from starmart.llm.letters import GOLDEN_RATIO_64, LetterBuffer, extract_letters, mix64
from starmart.session import materialize_as_table

UNDETERMINED = "und"

_NUM_PROBES = 3
_MAX_CELL_BITS = 64 // _NUM_PROBES
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters.

    Language `i` is bit `i % 8` of row `i // 8` of `cells`; `false_rates` holds each filter's false positive rate.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_rates: np.ndarray

    def shares(self, letters: LetterBuffer) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams found in each language."""
        n_texts = len(letters.has_letter)
        n_cells = self.cells.shape[1]
        mask_counts = np.zeros((len(self.cells), n_texts * 256), np.int64)
        for text_ids, hashes in _hash_ngrams(letters, self.orders):
            probes = [
                (hashes >> shift) & (n_cells - 1)
                for shift in _probe_shifts(n_cells.bit_length() - 1)
            ]
            for row, row_counts in zip(self.cells, mask_counts):
                masks = np.bitwise_and.reduce([row.take(probe) for probe in probes])
                row_counts += np.bincount(
                    text_ids * 256 + masks, minlength=len(row_counts)
                )
        mask_counts = mask_counts.reshape(-1, n_texts, 256)
        hits = np.hstack(mask_counts @ _BITS_OF_BYTE)[:, : len(self.languages)]
        ngram_counts = np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        return (hits / ngram_counts - self.false_rates) / np.maximum(
            1 - self.false_rates, 1e-9
        )


def train_language_filters(
    docs: DataFrame,
    max_examples: int = 20_000,
    orders: Sequence[int] = (2, 3, 5),
    max_ngrams: int = 1 << 18,
    cell_bits: int = 20,
    min_relative_freq: float = 0.25,
) -> LanguageFilters:
    """Build the filters from at most `max_examples` rows of `docs` (`doc_id`, `text`, `lang`), balanced by language.

    `orders` lists the n-gram lengths. An n-gram is added to a language's filter if its frequency in that language is
    at least `1 / max_ngrams` and at least `min_relative_freq` times its frequency in any other language. This
    excludes noise from foreign quotations and mislabelled texts. The model uses `2 ** cell_bits` bytes per eight
    languages, regardless of corpus size. Rows with a null language or no letters are ignored; if no rows remain,
    the model has no languages.
    """
    if not 1 <= cell_bits <= _MAX_CELL_BITS or min(orders) < 1:
        raise ValueError(
            f"cell_bits must lie between 1 and {_MAX_CELL_BITS}, and orders be positive"
        )
    labelled_df = docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    sampled_df = stratified_sample(
        labelled_df,
        "doc_id",
        col("lang"),
        count_by_class(labelled_df, col("lang")),
        max_examples,
    )
    partial_counts_df = sampled_df.drop("doc_id").mapInArrow(
        lambda batches: _count_ngrams(batches, orders),
        "lang string, gram long, times long",
    )
    counts_df = materialize_as_table(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    )
    lang_totals = dict(sorted(counts_df.groupBy("lang").sum("times").collect()))

    cells = np.zeros((-(-len(lang_totals) // 8), 1 << cell_bits), np.uint8)
    if lang_totals:
        lang_index = (array_position(lit(list(lang_totals)), col("lang")) - 1).cast(
            "int"
        )
        freq = (
            col("times")
            / lit([float(total) for total in lang_totals.values()])[lang_index]
        )
        frequent_df = counts_df.select(
            "gram", lang_index.alias("number"), freq.alias("rate")
        ).filter(f"rate * {max_ngrams} >= 1")
        relative_freq = col("rate") / F.max("rate").over(Window.partitionBy("gram"))
        selected_df = frequent_df.withColumn("relative", relative_freq).filter(
            col("relative") >= min_relative_freq
        )
        probes_sql = ", ".join(
            f"shiftright(gram, {shift}) & {2**cell_bits - 1}"
            for shift in _probe_shifts(cell_bits)
        )
        set_bits_df = selected_df.selectExpr(
            "number div 8 AS row",
            "number % 8 AS bit",
            f"explode(array({probes_sql})) AS cell",
        )
        masks = (
            set_bits_df.groupBy("row", "cell")
            .agg(expr("bit_or(shiftleft(1, bit)) AS mask"))
            .toArrow()
        )
        cells[masks["row"].to_numpy(), masks["cell"].to_numpy()] = masks[
            "mask"
        ].to_numpy()
    fill_ratios = (
        np.ravel([np.bincount(row, minlength=256) @ _BITS_OF_BYTE for row in cells])
        / cells.shape[1]
    )
    return LanguageFilters(
        tuple(lang_totals),
        tuple(orders),
        cells,
        fill_ratios[: len(lang_totals)] ** _NUM_PROBES,
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction (0 to 1) of all n-grams in `text` found in the predicted language.

    Only `text` is used. The result is `und` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties are broken by language sort order. Rows are scored independently, including duplicates.
    Existing columns with these names are overwritten, and empty input produces empty output.
    """

    def predict_batch(texts: pa.Array) -> list:
        if not filters.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        letters = extract_letters(texts)
        scores = filters.shares(letters)
        best_indices = np.where(
            letters.has_letter, scores.argmax(axis=1), len(filters.languages)
        )
        labels = pa.array([*filters.languages, UNDETERMINED])
        return [
            labels.take(best_indices),
            scores.max(axis=1).clip(0, 1) * letters.has_letter,
        ]

    return add_computed_columns(
        docs, "text", "lang_pred string, score double", predict_batch
    )


def _probe_shifts(cell_bits: int) -> list[int]:
    """Return the shifts that give each probe its cell index from a separate bit range of the 64-bit n-gram hash."""
    return [64 - cell_bits * (probe + 1) for probe in range(_NUM_PROBES)]


def _hash_ngrams(
    letters: LetterBuffer, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every n-gram, per order. Separators between words collapse to one space."""
    keep_mask = letters.codes != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[letters.bounds[:-1]] = letters.has_letter
    codes = letters.codes[keep_mask]
    text_ids = offsets_to_segment_ids(
        np.append(
            0,
            np.cumsum(np.add.reduceat(keep_mask, letters.bounds[:-1], dtype=np.int64)),
        )
    )
    rolling_hash = np.ones(len(codes) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        rolling_hash = rolling_hash[:-1] * GOLDEN_RATIO_64 + codes[order - 1 :]
        if order in orders:
            in_same_text = text_ids[: len(rolling_hash)] == text_ids[order - 1 :]
            yield text_ids[: len(rolling_hash)][in_same_text], mix64(
                rolling_hash[in_same_text]
            ).view(np.int64)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts, 1 << 20):
                for _, hashes in _hash_ngrams(
                    extract_letters(texts[text_slice]), orders
                ):
                    hashes, counts = np.unique(hashes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(hashes)),
                            "gram": hashes,
                            "times": counts,
                        }
                    )
