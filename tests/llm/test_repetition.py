import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.queries import repetition_verdicts
from starmart.llm.repetition import flag_repetition, measure_repetition
from starmart.llm.suffix_arrays import lcp_array, longest_repeats, suffix_array
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_dicts,
)
from tests.support import get_executed_plan, collect_sorted


def reference_repetition_stats(text: str | None, ngram_size: int = 5) -> dict:
    text = text or ""
    matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
    words = [match[0] for match in matches]
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(ngram_size)
    }
    runs = [
        list(run)
        for is_repeated, run in groupby(
            range(len(words)), repeated_positions.__contains__
        )
        if is_repeated
    ]
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(words[position]) for position in repeated_positions),
        "repeat_spans": [
            {"start": matches[run[0]].start(), "stop": matches[run[-1]].end()}
            for run in runs
        ],
    }


@settings(max_examples=400)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_and_lcp_arrays_match_brute_force(values):
    values = [*values, -1]
    symbols = np.array(values)
    starts = range(len(values))
    suffix_order = sorted(starts, key=lambda start: values[start:])

    def common_prefix_length(a: int, b: int) -> int:
        return len(commonprefix([values[a:], values[b:]]))

    assert suffix_array(symbols).tolist() == suffix_order
    assert lcp_array(symbols, np.array(suffix_order)).tolist() == [
        0,
        *map(common_prefix_length, suffix_order, suffix_order[1:]),
    ]
    assert longest_repeats(symbols).tolist() == [
        max([0, *(common_prefix_length(a, b) for b in starts if b != a)])
        for a in starts
    ]


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "b ", "é|\n", "\n", "\x0b", "a "]
    repetitive_docs = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for n in range(300)
    ]
    rows = [*EDGE_CASE_DOCS, *repetitive_docs, (99, "again " * 50_000)]
    actual = collect_dicts(
        measure_repetition(
            make_documents_df(spark, rows, clashing="N_WORDS repeat_spans other"), 3
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row | reference_repetition_stats(row["text"], 3) | {"other": "theirs"}
            == row
        )
    assert max(row["longest_repeat"] for row in actual) == 49_999


def test_each_threshold_rejects_documents_independently(spark):
    def make_unique_words(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    def make_text_with_repeat(passage: str, n_words: int) -> str:
        return f"{passage} {make_unique_words('word', n_words)} {passage}"

    texts = [
        None,
        make_unique_words("word", 9),
        make_unique_words("word", 10),
        make_text_with_repeat("a b c d e", 40),
        make_text_with_repeat("a b c d e", 39),
        make_text_with_repeat(make_unique_words("extraordinarily-long-", 5), 60),
        make_text_with_repeat(make_unique_words("r", 100), 2_000),
        make_text_with_repeat(make_unique_words("r", 101), 2_000),
    ]
    flags = collect_sorted(
        flag_repetition(make_documents_df(spark, enumerate(texts), "kept")),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [doc_id for doc_id, base_failed, _ in flags if base_failed] == [0, 1, 4]
    assert [doc_id for doc_id, _, is_kept in flags if is_kept] == [2, 3, 6]


def test_ignores_cross_document_repeats_and_evaluates_udf_once(spark):
    retained_df = flag_repetition(
        make_documents_df(
            spark, [(doc_id, generate_text(1, 80)) for doc_id in range(30)]
        )
    ).filter("kept")
    assert retained_df.count() == 30
    assert get_executed_plan(retained_df).count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert flag_repetition(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_metrics_match_reference(spark, sample_dir, sample_docs):
    rows = collect_dicts(repetition_verdicts(spark, sample_dir))
    assert len(rows) == len(sample_docs)
    for row in rows:
        expected = reference_repetition_stats(sample_docs[row["doc_id"]]["text"])
        assert all(row[name] == expected[name] for name in expected.keys() & row.keys())
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["kept"] and row["base_failed"])
