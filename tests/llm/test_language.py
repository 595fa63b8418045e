import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.language import identify_language, train_language_filters
from starmart.llm.letters import extract_letters
from starmart.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_dicts,
)
from tests.support import make_df, sort_rows, collect_sorted

# Ten synthetic languages, enough to require two-byte bitmasks. The last one uses Cyrillic script.
SYLLABLES = {
    f"l{n}": " ".join(
        "".join(random.Random(n * 100 + k).sample("abcdefghiklmnoprstuvé", 2))
        for k in range(14)
    )
    for n in range(9)
} | {"ru": "жи ло ва не ст ка ой"}


def train(spark, rows, **options):
    train_df = make_df(
        spark,
        "doc_id long, text string, lang string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    return train_language_filters(
        train_df.selectExpr("*", "0 AS gram", "0 AS times"), **options
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    mislabelled_row = (generate_text(0, 200, SYLLABLES["ru"]), "l0")
    return train(
        spark,
        [
            *rows,
            mislabelled_row,
            (None, "l0"),
            ("", "empty"),
            ("123", "digits"),
            ("words", None),
        ],
    )


def test_identifies_language_of_held_out_texts(spark, filters):
    rows = [
        (generate_text(seed, 12, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(50, 60)
    ]
    predictions = collect_dicts(
        identify_language(make_df(spark, "text string, lang string", rows), filters)
    )
    assert filters.languages == tuple(SYLLABLES)
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.8 for row in predictions
    )


def test_corrected_hit_rates_of_overloaded_filters_approximate_exact_rates(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return [padded[start : start + 5] for start in range(len(padded) - 4)]

    corpora = {
        "l1": generate_text(1, 6_000, SYLLABLES["l1"]),
        "l2": generate_text(1, 150, SYLLABLES["l2"]),
    }
    overloaded_filters = train(
        spark,
        [(text, lang) for lang, text in corpora.items()],
        orders=[5],
        cell_bits=13,
    )
    text = ", ".join(
        generate_text(2, 3_000, SYLLABLES[lang]) for lang in ("l2", "l3", "l4")
    )
    exact_rates = [
        np.isin(extract_ngrams(text), extract_ngrams(corpus)).mean()
        for corpus in corpora.values()
    ]
    assert overloaded_filters.false_rates[0] > 0.3 > exact_rates[1] > exact_rates[0]
    assert overloaded_filters.shares(extract_letters(pa.array([text])))[
        0
    ] == pytest.approx(exact_rates, abs=0.04)


def test_prediction_uses_full_text(spark, filters):
    text = f"{generate_text(1, 10_000, SYLLABLES['l1'])} {generate_text(1, 30_000, SYLLABLES['l2'])}"
    assert collect_sorted(
        identify_language(make_documents_df(spark, [(1, text)]), filters), "lang_pred"
    ) == [("l2",)]


def test_edge_case_documents_are_undetermined_only_when_they_have_no_letters(
    spark, filters
):
    edge_case_rows = [*EDGE_CASE_DOCS, (20, "12 + ½ ́ 🙂"), (21, "ж")]
    predictions = collect_dicts(
        identify_language(
            make_documents_df(spark, edge_case_rows, clashing="score lang_pred lang"),
            filters,
        )
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in predictions) == sort_rows(
        edge_case_rows
    )
    for row in predictions:
        assert 0 <= row["score"] <= 1 and row["lang"] == "theirs"
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert identify_language(make_documents_df(spark, []), filters).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([("same words", "b"), ("same words", "a")], "a")]
)
def test_handles_empty_training_set_and_tied_scores(spark, rows, expected):
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "same words")]), train(spark, rows)
    )
    assert collect_sorted(predictions_df, "lang_pred") == [(expected,)]


def test_accuracy_on_held_out_split_of_sample_corpus(spark, sample_dir, sample_docs):
    predictions = collect_dicts(document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in sample_docs
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == sample_docs[row["doc_id"]]["lang"]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
