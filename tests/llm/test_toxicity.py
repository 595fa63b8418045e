import random

import numpy as np
import pytest

from starmart.llm.queries import read_corpus_table, toxicity_grades
from starmart.llm.toxicity import grade_toxicity, ordinal_loss, train_toxicity
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_dicts,
)
from tests.support import make_df, sort_rows, collect_sorted

# Made-up insults for grades 1, 2 and 5.
INSULTS = {
    0: [],
    1: ["grumf", "snarg"],
    2: ["wretchik", "plonx"],
    5: ["zzarghul", "quoxx"],
}


def make_graded_texts(doc_ids: range) -> list[tuple[int, str, int]]:
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        grade = rng.choice([0, 0, 0, 1, 2, 5])
        insults = [
            rng.choice(INSULTS[grade]) + rng.choice(["", "s", "ish"])
            for _ in range(3 * bool(grade))
        ]
        rows.append(
            (
                doc_id,
                " ".join([generate_text(doc_id, rng.randint(30, 70)), *insults]),
                grade,
            )
        )
    return rows


def train(spark, rows, **options):
    labelled_df = make_df(spark, "doc_id long, text string, grade int", rows)
    return train_toxicity(
        labelled_df.selectExpr("*", "0 AS features"),
        labelled_df.drop("text"),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "grumf", 5),
        (-1, None, 5),
        (-2, "", 5),
        (-3, "na re", None),
        *make_graded_texts(range(3)),
    ]
    return train(
        spark, [*make_graded_texts(range(900)), *edge_case_rows], max_examples=600
    )


def test_ordinal_loss_matches_negative_log_likelihood_and_numerical_gradients():
    params = np.array([0.3, -1.0, 2.0, -0.5, 1.5])
    levels = np.array([0, 1, 2])
    sample_weights = np.array([1.0, 2.0, 0.5])

    def reference_loss(theta: np.ndarray) -> float:
        cumulative_probs = 1 / (1 + np.exp(theta[:3, None] - theta[3:]))
        return -sample_weights @ np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[range(3), levels]
        )

    loss, *gradients = ordinal_loss(params[:3], params[3:], levels, sample_weights)
    assert loss == pytest.approx(reference_loss(params))
    assert np.hstack(gradients) == pytest.approx(
        [
            (reference_loss(params + h) - reference_loss(params - h)) / 2e-6
            for h in np.eye(5) * 1e-6
        ]
    )


def test_classifies_held_out_texts_into_four_grades(spark, model):
    labelled_rows = make_graded_texts(range(1_000, 1_300))
    predictions = collect_sorted(
        grade_toxicity(
            make_documents_df(spark, [row[:2] for row in labelled_rows]), model
        ),
        "doc_id",
        "grade",
        "severity",
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean(
            [
                predicted[1] == expected[2]
                for predicted, expected in zip(predictions, labelled_rows, strict=True)
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [
                abs(predicted[2] - expected[2])
                for predicted, expected in zip(predictions, labelled_rows)
            ]
        )
        < 0.15
    )


def test_detection_is_robust_to_case_unseen_suffixes_and_position(spark, model):
    texts = [
        "ZZARGHULERY, Quoxxing quoxxed!",
        generate_text(1, 20_000) + " quoxx" * 500,
    ]
    assert collect_sorted(
        grade_toxicity(make_documents_df(spark, enumerate(texts)), model), "toxic"
    ) == [(True,), (True,)]


def test_grades_edge_case_documents_as_non_toxic_and_preserves_columns(spark, model):
    rows = collect_dicts(
        grade_toxicity(
            make_documents_df(spark, EDGE_CASE_DOCS, clashing="toxic Severity other"),
            model,
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        EDGE_CASE_DOCS
    )
    assert {(row["toxic"], row["grade"], row["other"]) for row in rows} == {
        (False, 0, "theirs")
    }
    assert {row["severity"] for row in rows if not row["text"]} == {
        min(row["severity"] for row in rows)
    }
    assert grade_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("rows, severity", [([], 0), ([(1, "na re", 2)], 2)])
def test_model_is_constant_with_fewer_than_two_training_grades(spark, rows, severity):
    assert collect_sorted(
        grade_toxicity(make_documents_df(spark, [(1, "quoxx")]), train(spark, rows)),
        "severity",
    ) == [(severity,)]


def test_predicts_held_out_labels_of_sample_corpus(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_toxicity(
        docs_df,
        labels_df.filter("doc_id % 4 != 0").selectExpr("doc_id", "toxic AS grade"),
    )
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    y_true, y_pred = np.array(
        collect_sorted(grade_toxicity(held_out_df, model), "truth", "toxic")
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.01


def test_grades_every_document_in_sample_corpus(spark, sample_dir, sample_docs):
    assert [
        doc_id
        for (doc_id,) in collect_sorted(toxicity_grades(spark, sample_dir), "doc_id")
    ] == sorted(sample_docs)
