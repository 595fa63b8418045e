import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.session import materialize_as_table
from tests.llm.support import make_documents_df, generate_text
from tests.support import make_arrow_table, sort_rows, collect_sorted

# "Grumf" is a made-up insult.
ITEM = generate_text(999, 25)
CLEAN_DOCS = [
    *((n, generate_text(n, 120)) for n in range(40)),
    (40, generate_text(40, 20_000)),
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 120)} grumf grumf grumf") for n in range(100, 120)
]
UNKNOWN_LANGUAGE_DOCS = [
    (200, None),
    (201, ""),
    (202, "1 2 3"),
    (203, "жи ло ва не ст ка ой"),
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1].upper()),
    (301, f"{CLEAN_DOCS[40][1]} ba"),
    CLEAN_DOCS[1],
]
CONTAMINATED_DOCS = [(400, f"{generate_text(400, 60)} {ITEM} {generate_text(401, 60)}")]
NULL_ID_DOCS = [(None, generate_text(500, 120))]
ALL_DOCS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *UNKNOWN_LANGUAGE_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    *NULL_ID_DOCS,
]


def write_corpus(output_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": make_arrow_table("doc_id long, text string, lang string", docs),
        "labels": make_arrow_table("doc_id long, toxic int", labels),
        "benchmark": make_arrow_table("item_id long, text string", benchmark_items),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    docs = [(*row, None if row in UNKNOWN_LANGUAGE_DOCS else "xx") for row in ALL_DOCS]
    labels = [
        *((n, 0) for n, _ in CLEAN_DOCS[:30]),
        *((n, 1) for n, _ in TOXIC_DOCS[:15]),
        (119, None),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels, [(1, ITEM)])


def test_each_stage_removes_only_targeted_rows_and_preserves_schema(spark, corpus):
    docs_df = make_documents_df(
        spark, ALL_DOCS, clashing="toxic score document fingerprint contaminated"
    )
    expected_dtypes = docs_df.dtypes
    expected_rows = list(ALL_DOCS)
    for (name, stage), removed_rows in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, UNKNOWN_LANGUAGE_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS],
    ):
        docs_df = materialize_as_table(stage(spark, docs_df, corpus))
        for row in removed_rows:
            expected_rows.remove(row)
        assert docs_df.dtypes == expected_dtypes, name
        assert collect_sorted(docs_df) == sort_rows(
            (*row, *["theirs"] * 5) for row in expected_rows
        ), name


def test_pipeline_packs_all_tokens_of_retained_documents(spark, corpus, encode):
    token_counts_df = corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("length")
    assert collect_sorted(token_counts_df) == sort_rows(
        (doc_id, len(encode(text)) + 1) for doc_id, text in [*CLEAN_DOCS, *NULL_ID_DOCS]
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
