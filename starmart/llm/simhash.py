"""Detect near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmart.llm.batches import add_computed_columns
from starmart.llm.pivots import link_fingerprints
from starmart.operators.graph import connected_components
from starmart.operators.joins import join_salted
from starmart.session import materialize_as_table

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint`. Each bit is set if it is set in the XXH64 of more than half of the text's shingles.

    Words are split on ASCII whitespace, with ASCII letters lowercased. All shingles count, including duplicates, and
    a text shorter than `shingle_words` words is a single shingle. Null or blank texts get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> list:
        fingerprints = (
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(b"".join(fingerprints), np.int64)]

    return add_computed_columns(docs, "text", "fingerprint long", compute_fingerprints)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Fingerprints within a Hamming distance of `max_distance` are linked, and `component_id` is the lowest `doc_id` in
    the connected component. Fingerprints are deduplicated before the search, so a group can be of any size.

    Null and empty texts all have fingerprint 0 and share a component. Every row is returned, including those with
    null or duplicate ids; a component with only null ids has a null `component_id`. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    components = materialize_as_table(_assign_components(fingerprints, max_distance))
    return join_salted(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the lowest id in each `group_near_duplicates` component, preserving all columns.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id are always kept,
    because they cannot be distinguished from their duplicates after grouping.
    """
    components = _assign_components(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    canonical_ids = materialize_as_table(
        components.filter("first_id = component_id").selectExpr("component_id AS id")
    )
    keyed_docs = docs.select(col("doc_id").alias("id"), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(col("row.text").asc_nulls_last())
    )
    deduplicated = (
        keyed_docs.filter("id IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        deduplicated.join(canonical_ids, "id", "left_semi")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize_as_table(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its lowest document id (`first_id`) and its `component_id`."""
    nodes = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = connected_components(
        link_fingerprints(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked_nodes = materialize_as_table(nodes.join(labels, "fingerprint"))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    isolated_nodes = nodes.join(linked_nodes, "fingerprint", "left_anti").withColumn(
        "component_id", col("first_id")
    )
    return isolated_nodes.unionByName(
        join_salted(linked_nodes, component_ids, ["component"]).drop("component")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
