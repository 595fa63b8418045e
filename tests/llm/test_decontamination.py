import re

import pyarrow.parquet as pq
import pytest

from starmart.llm.decontamination import (
    MatchRules,
    benchmark_windows,
    flag_contamination,
    find_candidate_windows,
)
from starmart.llm.queries import benchmark_contamination
from starmart.llm.templates import with_template
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_dicts,
)
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted

# These questions are synthetic test data, and the people in them are fictional.
WALK_TEMPLATE = "{} walks {} {} with {} before lunch and rests for {} minutes. How far does {} have left of a {} {} trail?"
ORIGINAL_QUESTION = WALK_TEMPLATE.format(
    "Nora", 3, "miles", "Ivo", 15, "Nora", 12, "mile"
)
SALE_QUESTION = "Last spring Ada Voss sold twenty-five hens to Ivo. Rune Berg wants to know what Ada Voss earned."
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Which river flows past the old mill?"),
    (3, "Why not?"),
    (4, "2 3 5 7 11 13 17 19 23 29 31 37 41 43"),
    (5, None),
    (6, ""),
    (None, "an item without an id is still looked for in every single document"),
    (2, "Which river flows past the old mill?"),
    (9, "Which river flows past the old mill?"),
    (10, SALE_QUESTION),
]
TEXTS = {
    "verbatim": f"{generate_text(1, 30)} {ORIGINAL_QUESTION} {generate_text(2, 30)}",
    "new values": WALK_TEMPLATE.format(
        "Edda", "4.5", "km", "Olaf", "twenty", "Edda", "1,200", "meter"
    ),
    "one name becomes two": WALK_TEMPLATE.format(
        "Edda", 4, "km", "Olaf", 20, "Rune", 9, "meter"
    ),
    "two names become one": WALK_TEMPLATE.format(
        "Edda", 4, "km", "Edda", 20, "Edda", 9, "meter"
    ),
    "two valid variants": " ".join(
        WALK_TEMPLATE.format(n, 1, "km", "Olaf", 2, n, 5, "yard")
        for n in ("Edda", "Rune")
    ),
    "longer values": WALK_TEMPLATE.format(
        "Edda Lund", "two hundred", "km", "Jan-Olaf", "forty-five", "Edda Lund", 9, "km"
    ),
    "first name later": WALK_TEMPLATE.format(
        "Edda Lund", 4, "km", "Olaf Lund", 20, "Edda", "3 million", "km"
    ),
    "last name later": WALK_TEMPLATE.format(
        "Edda Marie Lund", 4, "km", "Olaf", 20, "Lund", 9, "km"
    ),
    "one full name becomes two": WALK_TEMPLATE.format(
        "Edda Lund", 4, "km", "Olaf", 20, "Rune Berg", 9, "km"
    ),
    "full names": SALE_QUESTION,
    "shorter values": SALE_QUESTION.replace("Ada Voss", "Tom")
    .replace("twenty-five", "7")
    .replace("Rune Berg", "Eva"),
    "full names parted": SALE_QUESTION.replace(" ", "\n").replace("-", "\n"),
    "full names run together": SALE_QUESTION.replace(".", ""),
    "headline": "Which River Flows Past The Old Mill",
    "lower case": ORIGINAL_QUESTION.lower(),
    "upper case": ORIGINAL_QUESTION.upper(),
    "other spacing": ORIGINAL_QUESTION.replace(" ", " |\n"),
    "word inserted": ORIGINAL_QUESTION.replace("rests for", "rests happily for"),
    "end of a long text": f"{generate_text(3, 40_000)} {ORIGINAL_QUESTION}",
    "one common phrase": "before lunch and rests for 15 minutes. How far",
    "short item": "I wonder which river flows past the old mill today",
    "tiny item": "Why not?",
    "other numbers": " ".join(map(str, range(40))),
    "same numbers": BENCHMARK_ITEMS[3][1],
    "item without id": BENCHMARK_ITEMS[6][1],
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items).selectExpr(
        "*", "0 AS key", "0 AS doc_id"
    )


@pytest.fixture(scope="module")
def flagged(strained) -> list[dict]:
    rows = [*EDGE_CASE_DOCS, *enumerate(TEXTS.values(), 100)]
    docs_df = make_documents_df(
        strained, rows, clashing="Contaminated item_id best key tokens"
    )
    return collect_dicts(flag_contamination(docs_df, make_benchmark_df(strained)))


@pytest.fixture(scope="module")
def cases(flagged) -> dict[str, dict]:
    rows_by_id = {row["doc_id"]: row for row in flagged}
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(TEXTS, 100)}


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    (row,) = with_template(
        make_df(
            spark, "text string", [("If Zoë pays $1,200.50 for two kg, 5% is VAT!",)]
        )
    ).collect()
    assert (
        " ".join(row.template)
        == "if <name> pays <unit> <number> for <number> <unit> <number> <unit> is vat"
    )


def test_multiword_name_or_number_maps_to_single_placeholder(spark):
    text = "Does Mary Ann owe twenty-five or 3 million to Jan-Olaf Lund? Seventeen Tenants Sue"
    (row,) = with_template(make_df(spark, "text string", [(text,)])).collect()
    assert (
        " ".join(row.template)
        == "does <name> owe <number> or <number> to <name> <number> <name> <name>"
    )


def test_flags_only_copies_and_consistent_variants(cases):
    assert [name for name, row in cases.items() if not row["contaminated"]] == [
        "one name becomes two",
        "two names become one",
        "one full name becomes two",
        "one common phrase",
        "tiny item",
        "other numbers",
    ]


def test_reports_best_match_details(cases):
    def get_best_match(name: str) -> tuple:
        return tuple(
            cases[name][column]
            for column in ("n_items", "item_id", "coverage", "changed_slots")
        )

    assert get_best_match("verbatim") == (1, 1, 1.0, 0)
    assert get_best_match("new values") == (1, 1, 1.0, 8)
    assert get_best_match("longer values") == (1, 1, 1.0, 8)
    assert get_best_match("shorter values") == (1, 10, 1.0, 4)
    assert (
        get_best_match("full names")
        == get_best_match("full names parted")
        == get_best_match("full names run together")
        == (1, 10, 1.0, 0)
    )
    assert get_best_match("short item") == (2, 2, 1.0, 0)
    assert get_best_match("item without id") == (1, None, 1.0, 0)
    assert get_best_match("tiny item") == (0, None, 0.0, None)


def test_edge_case_documents_are_unflagged_with_rows_and_columns_preserved(flagged):
    edge_case_rows = [row for row in flagged if row["doc_id"] not in range(100, 200)]
    assert sort_rows(
        (row["doc_id"], row["text"]) for row in edge_case_rows
    ) == sort_rows(EDGE_CASE_DOCS)
    assert not any(row["contaminated"] for row in edge_case_rows)
    assert {row[name] for row in flagged for name in ("best", "key", "tokens")} == {
        "theirs"
    }


def test_empty_corpus_or_benchmark_yields_no_matches(spark):
    docs_df = make_documents_df(spark, [(1, ORIGINAL_QUESTION)])
    assert collect_sorted(
        flag_contamination(docs_df, make_benchmark_df(spark, [])), "contaminated"
    ) == [(False,)]
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )


def test_candidate_search_avoids_python_udfs_and_tokenises_once(spark, sample_dir):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_executed_plan(
        find_candidate_windows(
            docs_df,
            benchmark_windows(benchmark_df, MatchRules()).checkpoint(),
            MatchRules(),
        )
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert plan.count("regexp_extract_all") == 1


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_docs
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(
            normalize_text,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = {doc_id: normalize_text(doc["text"]) for doc_id, doc in sample_docs.items()}
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(contaminated for _, contaminated in expected)
    assert (
        collect_sorted(
            benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
