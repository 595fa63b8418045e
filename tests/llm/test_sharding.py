import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starmart.llm.queries import document_shards
from starmart.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, collect_dicts
from tests.support import sort_rows, collect_sorted

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree: list[Shard], new_tree: list[Shard]) -> Counter:
    """Count keys for each (old shard, new shard) pair, including keys that do not move."""
    assignments_df = spark.range(NUM_KEYS).select(
        shard_for_key(col("id"), old_tree).alias("a"),
        shard_for_key(col("id"), new_tree).alias("b"),
    )
    return Counter(collect_sorted(assignments_df))


def assert_slots_ordered_by_id(rows: list[dict]) -> None:
    for shard in {row["shard"] for row in rows}:
        shard_rows = sort_rows(
            (row["doc_id"], row["slot"]) for row in rows if row["shard"] == shard
        )
        assert [slot for _, slot in shard_rows] == list(range(len(shard_rows)))


def test_distributes_keys_in_proportion_to_shard_weights(spark):
    tree = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(1, 0, 7, 4),
        Shard(1, 0, 8, 0),
    ]
    key_fractions = {
        shard: n_keys / NUM_KEYS
        for (shard, _), n_keys in count_shard_moves(spark, tree, tree).items()
    }
    assert key_fractions == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 7: 0.4}, abs=0.01)


def test_keys_move_only_into_subtrees_that_gain_weight(spark):
    tree = build_uniform_tree(27, 3, 3)
    reweighted_shard = tree[13]
    for source, target in count_shard_moves(
        spark, tree, [*tree[:13], reweighted_shard._replace(weight=3), *tree[14:]]
    ):
        if source != target:
            level = next(
                level
                for level in range(3)
                if tree[source][level] != tree[target][level]
            )
            assert tree[target][: level + 1] == reweighted_shard[: level + 1]


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    move_counts = {
        pair: n_keys
        for pair, n_keys in count_shard_moves(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        ).items()
        if pair[0] != pair[1]
    }
    assert {target for _, target in move_counts} == {8}
    assert sum(move_counts.values()) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_assigns_slots_to_edge_case_documents_and_preserves_columns(strained):
    docs_df = make_documents_df(
        strained, EDGE_CASE_DOCS, clashing="Shard slot row key number first _place"
    )
    rows = collect_dicts(assign_shards(docs_df, build_uniform_tree(3)))
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        EDGE_CASE_DOCS
    )
    assert list(rows[0]) == [
        "doc_id",
        "text",
        "row",
        "key",
        "number",
        "first",
        "_place",
        "shard",
        "slot",
    ]
    assert {
        row[name]
        for row in rows
        for name in ("row", "key", "number", "first", "_place")
    } == {"theirs"}
    assert_slots_ordered_by_id(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(make_documents_df(spark, []), build_uniform_tree(8)).count() == 0
    )


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, [(doc_id, "text") for doc_id in range(40)])
    write_shards(docs_df, str(tmp_path / "shards"), build_uniform_tree(4))
    written_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert collect_sorted(written_df) == collect_sorted(
        assign_shards(docs_df, build_uniform_tree(4)).filter("shard = 2").drop("shard")
    )


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0, -1)], [Shard(0, 0, 0), Shard(1, 0, 0)]],
)
def test_invalid_tree_raises_value_error(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(col("doc_id"), tree)


def test_distributes_sample_corpus_across_eight_shards(spark, sample_dir, sample_docs):
    rows = collect_dicts(document_shards(spark, sample_dir))
    texts = {doc_id: doc["text"].encode() for doc_id, doc in sample_docs.items()}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {row["shard"] for row in rows} == set(range(8))
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert_slots_ordered_by_id(rows)
