"""Graph algorithms whose iteration count is logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.operators.joins import join_aggregates, join_salted
from starmart.session import write_and_count, materialize_as_table


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each `node` in `edges` (`node`, `parent`).

    A root is a parent with no outgoing edge. Both columns are null for a node that leads into a cycle.
    Uses pointer jumping: each iteration points unfinished nodes at their ancestor's ancestor, doubling the distance.
    """
    paths = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS finished"
    )
    previous_count = None
    unfinished_count = paths.count()
    # Each iteration finishes some nodes while an acyclic path remains, so no progress means only cycles are left.
    while unfinished_count and unfinished_count != previous_count:
        ancestor_paths = paths.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, finished) AS onward"
        )
        extended_paths = join_salted(
            paths.filter("NOT finished"), ancestor_paths, ["ancestor"], "left"
        ).selectExpr(
            "node",
            "coalesce(onward.ancestor, ancestor) AS ancestor",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.finished, true) AS finished",
        )
        paths = materialize_as_table(
            paths.filter("finished").unionByName(extended_paths).hint("rebalance")
        )
        previous_count = unfinished_count
        unfinished_count = paths.filter("NOT finished").count()
    return paths.selectExpr(
        "node",
        "if(finished, ancestor, null) AS root",
        "if(finished, depth, null) AS depth",
    )


def connected_components_by_value(node_values: DataFrame) -> DataFrame:
    """Group the nodes in `node_values` (`node`, `value`) that share a value, directly or transitively.

    Each node is linked only to the smallest node with the same value, which gives the same components as linking
    all pairs. See `connected_components` for the output.
    """
    hubs = node_values.groupBy("value").agg(
        expr("min(node) AS hub"), expr("max(node) AS last")
    )
    hub_edges = join_aggregates(node_values, hubs.filter("hub != last"), ["value"])
    return connected_components(hub_edges.selectExpr("node AS a", "hub AS b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another in `edges` (`a`, `b`) with a `component`, identified by an arbitrary member.

    Each iteration contracts every node into the minimum of itself and its neighbours in a pseudo-random order. A new
    order shrinks the graph by a constant factor regardless of its topology (Bögeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020). Reusing an order for a second iteration collapses a star of any size.
    Salted joins spread high-degree nodes and large components across tasks.
    """
    contractions = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        seed = len(contractions) // 2
        min_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
        representatives = materialize_as_table(
            edges.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS first")
            .groupBy("node")
            .agg(expr(f"min_by(first, xxhash64({seed}, first)) AS component"))
        )
        contractions.append(representatives)
        contracted = edges
        for end in ("a", "b"):
            contracted = join_salted(
                contracted, representatives.toDF(end, f"new_{end}"), [end], like=edges
            )
        edges, edge_count = _deduplicate_edges(
            contracted.selectExpr("new_a AS a", "new_b AS b")
        )

    labels = edges.toDF("node", "component").limit(0)
    for representatives in reversed(contractions):
        propagated = join_salted(
            representatives, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = propagated.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return write_and_count(materialize_as_table, distinct_edges)
