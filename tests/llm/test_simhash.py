import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.pivots import (
    find_close_pairs,
    partition_into_cells,
    link_fingerprints,
)
from starmart.llm.queries import near_duplicate_groups
from starmart.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_dicts,
)
from tests.support import make_df, sort_rows, collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 2)
    )
    ids_by_component = defaultdict(list)
    for doc_id, fingerprint in doc_fingerprints:
        ids_by_component[components[fingerprint]] += [] if doc_id is None else [doc_id]
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(ids_by_component[components[fingerprint]], default=None),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def make_near_duplicate_chain(n_docs: int) -> list[tuple[int, str]]:
    """Generate documents that each differ from the previous one by one word, so the first and last are far apart."""
    words, rows = generate_text(9, 1_500).split(), []
    for step in range(n_docs):
        words[step * 11] = f"changed{step}"
        rows.append((100 + (step * 37) % n_docs, " ".join(words)))
    return rows


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster (a third of the values, varying in ten bits), a chain, and pairs near the Hamming thresholds."""
    rng = random.Random(2)
    fingerprints = {
        -(2**63) + sum(1 << 6 * bit for bit in range(10) if rng.random() < 0.5)
        for _ in range(250)
    }
    fingerprints |= {(1 << length) - 1 for length in range(0, 62, 2)}
    for i in range(200):
        centre = rng.getrandbits(63)
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(63), 1 + i % 4)),
        }
    return sorted(fingerprints)


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 255)), max_size=30),
    st.integers(0, 3),
)
def test_pivot_pruning_retains_all_close_pairs(rows, max_distance):
    cell_ids, fingerprints = np.array(rows, np.uint64).reshape(-1, 2).T
    actual = find_close_pairs(
        cell_ids,
        fingerprints,
        np.array([0b00001111, 0b01010101], np.uint64),
        max_distance,
    )
    pairs = combinations(range(len(rows)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if cell_ids[a] == cell_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert sorted(map(sorted, zip(*actual))) == expected


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_connected_components_match_brute_force_when_cells_are_split(
    spark, max_distance
):
    session = spark.newSession()
    fingerprints = make_clustered_fingerprints()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    fingerprints_df = make_df(session, "fingerprint long", zip(fingerprints))
    edges = collect_sorted(
        link_fingerprints(fingerprints_df, max_distance, max_cell=16)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_cells_do_not_exceed_max_size(spark):
    cells_df = partition_into_cells(
        make_df(spark, "fingerprint long", zip(make_clustered_fingerprints())),
        2,
        max_cell=16,
    )
    assert max(collect_sorted(cells_df.groupBy("free", "fixed").count(), "count")) <= (
        16,
    )


def test_groups_match_brute_force_on_edge_case_documents_and_chains(strained):
    duplicates = [
        (19, "the same text äö"),
        *((n, "The SAME\ttext ÄÖ") for n in range(20, 60)),
    ]
    rows = [*EDGE_CASE_DOCS, *make_near_duplicate_chain(60), *duplicates]
    actual = collect_sorted(
        group_near_duplicates(
            make_documents_df(strained, rows, clashing="fingerprint component_id _salt")
        )
    )
    expected = reference_duplicate_groups(rows)
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        )
        == expected
    )
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*EDGE_CASE_DOCS, *make_near_duplicate_chain(20)]
    deduplicated_rows = collect_dicts(
        drop_near_duplicates(
            make_documents_df(spark, rows, clashing="fingerprint id row place")
        )
    )
    assert sort_rows((row["doc_id"],) for row in deduplicated_rows) == sort_rows(
        {row[2:] for row in reference_duplicate_groups(rows)}
    )
    assert {
        row[name]
        for row in deduplicated_rows
        for name in ("fingerprint", "id", "row", "place")
    } == {"theirs"}


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir, sample_docs):
    expected = reference_duplicate_groups(
        (doc_id, doc["text"]) for doc_id, doc in sample_docs.items()
    )
    assert collect_sorted(near_duplicate_groups(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
