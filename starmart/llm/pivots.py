"""An exact self-join of 64-bit fingerprints by Hamming distance, using pivot distance tables.

Each fingerprint's distances to a set of reference fingerprints, the pivots, are computed once. By the triangle
inequality, the largest difference between two rows of that table is a lower bound on the distance between their
fingerprints (Micó, Oncina and Vidal, 1994). Pairs are pruned by this bound, and the exact distance is computed
only for the remaining candidates.

A single table for the whole corpus would not fit in one task and would take quadratic time to scan, so fingerprints
are partitioned into cells with one table each. The bits are split into `max_distance + 2` blocks; fingerprints within
`max_distance` match on at least two blocks and therefore share a cell. Oversized cells are split recursively on their
remaining bits, which also preserves all matching pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit

from starmart.operators.joins import join_salted
from starmart.operators.reshape import union_by_name
from starmart.session import write_and_count, materialize_as_table

_ALL_BITS = -1
# A cell contains the fingerprints that equal `fixed` once the bits in `free` are masked out.
_CELL_KEYS = ["free", "fixed"]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, n_pivots: int = 32, max_cell: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    The input `fingerprint` values must be distinct. Each task emits one edge per fingerprint instead of every
    matching pair. Each pivot table has at most `max_cell` rows.
    """
    if max_distance < 0 or n_pivots < 1 or max_cell < 2 ** (max_distance + 1):
        raise ValueError(
            "need max_distance >= 0, n_pivots >= 1 and max_cell >= 2 ** (max_distance + 1)"
        )
    pivots = np.random.default_rng(0).integers(0, 2**64, n_pivots, dtype=np.uint64)

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _iter_complete_cells(batches):
            roots = _roots(
                len(values),
                *find_close_pairs(
                    cell_ids, values.view(np.uint64), pivots, max_distance
                ),
            )
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots[is_non_root]]}
            )

    cells_df = partition_into_cells(fingerprints, max_distance, max_cell)
    return (
        cells_df.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
        .mapInArrow(build_edges, "a long, b long")
    )


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell: int
) -> DataFrame:
    """Replicate each `fingerprint` into cells (`free`, `fixed`) so every pair within `max_distance` shares a cell."""
    pending_df, masks, completed_dfs = (
        fingerprints.select("fingerprint", lit(_ALL_BITS).alias("free")),
        [_ALL_BITS],
        [],
    )
    while True:
        submasks_sql = ", ".join(
            f"{mask}L, array({', '.join(f'{submask}L' for submask in _covering_submasks(mask, max_distance))})"
            for mask in masks
        )
        cells_df = pending_df.withColumn(
            "free", expr(f"explode(map({submasks_sql})[free])")
        )
        # Deduplicate, since two oversized cells can produce the same subcell.
        cells_df = (cells_df.distinct() if completed_dfs else cells_df).withColumn(
            "fixed", expr("fingerprint & ~free")
        )
        oversized_df, n_oversized = write_and_count(
            materialize_as_table,
            cells_df.groupBy(*_CELL_KEYS).count().filter(f"count > {max_cell}"),
        )
        if not n_oversized:
            return union_by_name([*completed_dfs, cells_df])
        completed_dfs.append(
            join_salted(cells_df, oversized_df, _CELL_KEYS, "left_anti")
        )
        pending_df = materialize_as_table(
            join_salted(cells_df, oversized_df, _CELL_KEYS, "left_semi")
        )
        masks = oversized_df.agg(collect_set("free")).first()[0]


def find_close_pairs(
    cell_ids: np.ndarray, values: np.ndarray, pivots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs of `values` that share a cell and differ in at most `max_distance` bits."""
    distances = np.bitwise_count(values[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((distances[:, 0], cell_ids))
    cell_ids = cell_ids[order]
    values = values[order]
    distances = distances[order]
    pairs = [np.empty((2, 0), np.intp)]
    left = np.arange(len(values))
    for offset in count(1):
        # Rows are sorted by distance to the first pivot, so a row has no more matches once that gap is too large.
        left = left[left + offset < len(values)]
        left = left[
            (cell_ids[left] == cell_ids[left + offset])
            & (distances[left + offset, 0] - distances[left, 0] <= max_distance)
        ]
        if not len(left):
            break
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(values[candidates] ^ values[candidates + offset])
            <= max_distance
        ]
        pairs.append(order[np.stack([matches, matches + offset])])
    return tuple(np.hstack(pairs))


def _covering_submasks(mask: int, max_distance: int) -> list[int]:
    """Return submasks of `mask` such that any `max_distance` of its bits are contained in at least one submask."""
    bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if mask & value
    ]
    blocks = [sum(bits[start :: max_distance + 2]) for start in range(max_distance + 2)]
    return [sum(subset) for subset in combinations(blocks, max_distance)]


def _iter_complete_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cell ids and fingerprints per batch, buffering the last cell as it may continue in the next batch."""
    buffer = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        rows = np.vstack(
            [
                buffer,
                np.column_stack(
                    [batch[name].to_numpy() for name in (*_CELL_KEYS, "fingerprint")]
                ),
            ]
        )
        cell_ids = np.append(0, np.cumsum((rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        is_complete = cell_ids < cell_ids[-1]
        yield cell_ids[is_complete], rows[is_complete, 2]
        buffer = rows[~is_complete]
    yield np.zeros(len(buffer), np.intp), buffer[:, 2].copy()


def _roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given the edges (`left`, `right`)."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
