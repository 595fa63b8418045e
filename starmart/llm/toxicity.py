"""Toxicity grading with cumulative-link ordinal regression (McCullagh, "Regression models for ordinal data").

Each text's score is a weighted sum of sparse features, and P(grade <= k) = sigmoid(threshold[k] - score). All grades
share the weights and differ only in their ordered thresholds. The features are word and prefix counts, normalized by
text length. Weights are non-negative, so no word can offset the toxicity of the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sqrt,
    xxhash64,
)

from starmart.llm.batches import add_computed_columns, offsets_to_segment_ids
from starmart.llm.fitting import (
    stratified_sample,
    count_by_class,
    minimize,
    sigmoid,
    softplus,
)
from starmart.llm.letters import extract_letters, mix64
from starmart.session import materialize_as_table

# Prefixes of these lengths act as stems, covering inflected forms that are missing from the labelled texts.
_STEM_LENGTHS = (4, 5, 6, 7)
_NUM_POSITIONS = 64
# Added to a text's word count so that a single word cannot dominate the score of a very short text.
_SMOOTHING_WORDS = 100
# A feature is selected only if its z-score exceeds this value or half the highest z-score, whichever is lower.
_MIN_EVIDENCE = 3.0
_TEXT_FEATURES_SCHEMA = "places array<int>, amounts array<double>, has_words boolean"


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: ascending `grades`, the `thresholds` between them, and `weights` for the hashed `features`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        text_ids, feature_indices, values = _TokenizedTexts(texts).amounts_of(
            self.features
        )
        scores = np.bincount(
            text_ids, values * self.weights[feature_indices], len(texts)
        )
        cumulative_probs = sigmoid(self.thresholds - scores[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def train_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 12_000,
    max_features: int = 20_000,
    l1_penalty: float = 0.1,
) -> ToxicityModel:
    """Train the model on the texts in `docs` (`doc_id`, `text`) that are labelled in `grades` (`doc_id`, `grade`).

    Grades are integers, where 0 means harmless. At most `max_examples` labelled texts are used, sampled evenly across
    grades and reweighted to the true class distribution. Spark selects up to `max_features` features with the most
    significant positive association with the grade. Only these are collected and fitted, with L1 regularization.

    Null ids, null grades and texts with no words are ignored. An id with several grades takes the highest, and
    duplicate texts count once. With one grade in the training data the model always predicts it; with none, 0.
    """
    labels = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    class_counts = count_by_class(labels, col("grade"))
    sampled = broadcast(
        stratified_sample(labels, "doc_id", col("grade"), class_counts, max_examples)
    )
    texts = materialize_as_table(
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .select("grade", "text")
        .distinct()
    )
    features = _select_features(texts, max_features)
    vectorized = add_computed_columns(
        texts, "text", _TEXT_FEATURES_SCHEMA, partial(_describe, features=features)
    ).filter("has_words")
    examples = (
        vectorized.withColumn("text", xxhash64("text"))
        .orderBy("text", "grade")
        .limit(max_examples)
    )
    return _fit(examples.toArrow(), class_counts, features, l1_penalty)


def grade_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_toxic_grade: int = 1,
    cutoff: float = 0.25,
) -> DataFrame:
    """Score each full `text`, adding its expected `severity`, most likely `grade`, `p_toxic` and `toxic`.

    `p_toxic` is the probability of `min_toxic_grade` or higher, and `toxic` is true when it exceeds `cutoff`. The
    default treats a false negative as three times as costly as a false positive. Ties resolve to the lower grade.
    Texts with no words, including null and empty ones, get the model's minimum severity. Rows are scored
    independently, including duplicates. Existing columns with these names are replaced. Empty input gives no rows.
    """

    def predict_batch(texts: pa.Array) -> list:
        probs = model.probabilities(texts)
        p_toxic = probs[:, model.grades >= min_toxic_grade].sum(axis=1).clip(0, 1)
        return [
            probs @ model.grades,
            model.grades[probs.argmax(axis=1)],
            p_toxic,
            p_toxic > cutoff,
        ]

    return add_computed_columns(
        docs,
        "text",
        "severity double, grade int, p_toxic double, toxic boolean",
        predict_batch,
    )


class _TokenizedTexts:
    """A batch of texts split into words. Hashes use cumulative sums, so each prefix hash takes one subtraction."""

    def __init__(self, texts: pa.Array):
        codes, text_offsets, _ = extract_letters(texts)
        in_word = codes != 0
        starts, stops = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        word_offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(word_offsets)
        self._text_of = offsets_to_segment_ids(word_offsets)
        self._lengths = stops - starts
        self._starts = np.cumsum(self._lengths) - self._lengths
        letters = codes[in_word]
        positions = (
            np.arange(len(letters)) - np.repeat(self._starts, self._lengths)
        ) & (_NUM_POSITIONS - 1)
        self._sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(
            letters
            * mix64(np.arange(1, _NUM_POSITIONS + 1, dtype=np.uint64))[positions],
            out=self._sums[1:],
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash of every occurrence, for whole words and then for each prefix length."""
        start_sums = self._sums[self._starts]
        yield self._text_of, (
            ~(self._sums[self._starts + self._lengths] - start_sums)
        ).view(np.int64)
        for length in _STEM_LENGTHS:
            word_ids = np.flatnonzero(self._lengths >= length)
            yield self._text_of[word_ids], (
                self._sums[self._starts[word_ids] + length] - start_sums[word_ids]
            ).view(np.int64)

    def amounts_of(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return COO arrays of text indices, `vocabulary` indices and length-normalized counts, sorted by text."""
        text_ids, features = map(np.concatenate, zip(*self.features()))
        indices = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
        flat_indices, counts = np.unique(
            (text_ids * len(vocabulary) + indices)[indices >= 0], return_counts=True
        )
        text_ids, indices = np.divmod(flat_indices, len(vocabulary))
        return (
            text_ids,
            indices,
            counts * _SMOOTHING_WORDS / (self.counts[text_ids] + _SMOOTHING_WORDS),
        )


def _select_features(texts: DataFrame, max_features: int) -> np.ndarray:
    """Select features found in at least two texts that are significantly more common above some grade threshold."""
    class_counts = count_by_class(texts, col("grade"))
    total = sum(class_counts.values())
    lower_grades = list(class_counts)[:-1]

    def z_score(grade: int) -> Column:
        prior = (
            sum(count for label, count in class_counts.items() if label > grade) / total
        )
        n_docs = F.count("*")
        n_above = count_if(col("grade") > grade)
        return (n_above - n_docs * prior) / sqrt(
            prior * (1 - prior) * greatest(n_docs * (1 - n_docs / total), lit(1))
        )

    with_features = add_computed_columns(
        texts, "text", "features array<long>", _distinct_features
    )
    ranked = (
        with_features.select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("texts"),
            array_max(F.array(lit(0.0), *map(z_score, lower_grades))).alias("rise"),
        )
        .filter("texts > 1 AND rise > 0")
        .orderBy(desc("rise"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = ranked["feature"].to_numpy()
    z_scores = ranked["rise"].to_numpy()
    return np.sort(features[z_scores > min(_MIN_EVIDENCE, z_scores.max(initial=0) / 2)])


def _distinct_features(texts: pa.Array) -> list:
    text_ids, features = map(np.concatenate, zip(*_TokenizedTexts(texts).features()))
    pairs = pa.table({"text": text_ids, "feature": features}).group_by(
        ["text", "feature"], use_threads=False
    )
    text_ids, features = (
        column.to_numpy() for column in pairs.aggregate([]).sort_by("text").columns
    )
    return [_group_by_text(features, text_ids, len(texts))]


def _describe(texts: pa.Array, features: np.ndarray) -> list:
    """Encode each text as a sparse vector (indices into `features` and values), and flag whether it has words."""
    tokens = _TokenizedTexts(texts)
    text_ids, indices, values = tokens.amounts_of(features)
    return [
        *(
            _group_by_text(array, text_ids, len(texts))
            for array in (indices.astype(np.int32), values)
        ),
        tokens.counts > 0,
    ]


def _group_by_text(
    values: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)).astype(np.int32), values
    )


def _fit(
    examples: pa.Table,
    class_counts: dict[int, int],
    features: np.ndarray,
    l1_penalty: float,
) -> ToxicityModel:
    grades, labels, sample_counts = np.unique(
        examples["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        constant_grade = grades if len(grades) else np.zeros(1, np.int32)
        return ToxicityModel(
            constant_grade, np.empty(0), np.empty(0, np.int64), np.empty(0)
        )
    inverse_sampling_rates = (
        np.array([class_counts[grade] for grade in grades]) / sample_counts
    )[labels]
    sample_weights = inverse_sampling_rates / inverse_sampling_rates.mean()
    rows = pc.list_parent_indices(examples["places"]).to_numpy()
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("places", "amounts")
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map unconstrained parameters to non-negative weights and increasing thresholds, so any input is valid."""
        sqrt_weights, steps = np.split(params, [len(features)])
        return sqrt_weights**2, np.cumsum([steps[0], *softplus(steps[1:])])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.bincount(rows, values * weights[columns], len(labels))
        loss, score_grad, threshold_grad = ordinal_loss(
            scores, thresholds, labels, sample_weights
        )
        weight_grad = (
            np.bincount(columns, values * score_grad[rows], len(features)) + l1_penalty
        )
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *sigmoid(params[len(features) + 1 :]),
        ]
        return loss + l1_penalty * weights.sum(), np.append(
            2 * params[: len(features)] * weight_grad, step_grad
        )

    weights, thresholds = unpack_params(
        minimize(
            objective, np.append(np.full(len(features), 0.1), np.ones(len(grades) - 1))
        )
    )
    is_active = weights > 1e-3
    return ToxicityModel(grades, thresholds, features[is_active], weights[is_active])


def ordinal_loss(
    scores: np.ndarray,
    thresholds: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood of `labels` (grade indices) and its score and threshold gradients."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[labels] - scores
    upper = cutpoints[labels + 1] - scores
    gap_factor = -np.expm1(np.minimum(lower - upper, -1e-12))
    loss = sample_weights @ (softplus(lower) + softplus(-upper) - np.log(gap_factor))
    lower_grad = sample_weights * (sigmoid(lower) + 1 / gap_factor - 1)
    upper_grad = -sample_weights * (sigmoid(-upper) + 1 / gap_factor - 1)
    cutpoint_grad = np.bincount(labels, lower_grad, len(cutpoints)) + np.bincount(
        labels + 1, upper_grad, len(cutpoints)
    )
    return loss, -(lower_grad + upper_grad), cutpoint_grad[1:-1]
