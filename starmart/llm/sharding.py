"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and its own name, with a
rate equal to its weight, and the lowest score is selected (Weil et al., "CRUSH", SC 2006). A child's score is
independent of its siblings, so a document only moves into a subtree that gained weight or out of one that lost weight.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    ln,
    map_entries,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from starmart.operators.numbering import number_rows


class Shard(NamedTuple):
    """A leaf of the shard tree. Rack and region weights are the sums of their children's weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    When all regions are full, an additional shard starts a new region, so documents only move to the new shard.
    """
    racks = (shard // shards_per_rack for shard in range(n_shards))
    return [
        Shard(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard for `key`. Costs one hash per child of each visited node, regardless of the shard count."""
    if len({leaf.shard for leaf in tree}) < len(tree) or any(
        leaf.weight < 0 for leaf in tree
    ):
        raise ValueError("shards need distinct numbers and weights of 0 or more")
    weights = defaultdict(Counter)
    for leaf in (leaf for leaf in tree if leaf.weight):
        path = [
            "root",
            f"region {leaf.region}",
            f"rack {leaf.region}/{leaf.rack}",
            str(leaf.shard),
        ]
        for parent, child in zip(path, path[1:]):
            weights[parent][child] += leaf.weight
    if not weights:
        raise ValueError("at least one shard needs a positive weight")
    children = from_json(lit(json.dumps(weights)), "map<string, map<string, double>>")

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["key"]), 11) + 1) / float(
            2**53
        )
        return struct(
            (-ln(uniform) / child["value"]).alias("wait"), child["key"].alias("node")
        )

    node = lit("root")
    for _level in ("region", "rack", "shard"):
        node = array_min(transform(map_entries(children[node]), score_child))["node"]
    return node.cast("int")


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a consecutive zero-based row number within the shard, ordered by `key`.

    Assignment depends only on the key, so null, empty, long and duplicate texts get no special treatment. Rows with
    the same key, including null, share a shard and get adjacent slots in unspecified order. Existing `shard` and
    `slot` columns are overwritten, and empty input returns no rows. Row numbering is distributed across tasks, so a
    shard can be of any size.
    """
    sharded = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        col(key).alias("key"),
        shard_for_key(col(key), tree).alias("shard"),
    )
    # Break ties by source partition so that even a single hot key can be numbered by multiple tasks.
    sharded = sharded.withColumn("origin", spark_partition_id())
    numbered = number_rows(sharded, "number", ["shard", "key", "origin"]).rows
    shard_offsets = broadcast(
        numbered.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return numbered.join(shard_offsets, "shard").selectExpr(
        "row.*", "shard", "number - first AS slot"
    )


def write_shards(
    docs: DataFrame, output_dir: str, tree: Sequence[Shard], key: str = "doc_id"
) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by shard. `output_dir` must not already exist."""
    assign_shards(docs, tree, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)
