"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in large baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from starmart.operators.joins import join_aggregates, join_salted
from starmart.session import materialize, repartition_for_parallelism


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, chunk_items: int = 64
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least `min_support` baskets, with the count as `baskets`.

    `basket_items` has one row per `basket` and `item`. Two exact filters prune the candidates:

    - An item in fewer than `min_support` baskets cannot be part of a frequent pair.
    - The smallest basket that a frequent pair shares is not among the `min_support - 1` largest of either
      item. Each item is therefore excluded from that many of its large baskets during candidate generation, and
      the candidates are checked against those baskets afterwards. A single oversized basket yields no pairs.

    A basket is large if it has more than `chunk_items` items.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(f"count >= {min_support}")
    )
    pruned = join_aggregates(basket_items, frequent_items, ["item"], "left_semi")
    large_baskets = (
        pruned.groupBy("basket")
        .agg(expr("count(*) AS size"))
        .filter(f"size > {chunk_items}")
    )
    with_sizes = materialize(
        join_aggregates(pruned, large_baskets, ["basket"], "left", like=basket_items)
    )
    large_basket_items = with_sizes.filter("size IS NOT NULL")

    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    exclusions = materialize(
        large_basket_items.withColumn("place", row_number().over(size_window))
        .filter(f"place < {min_support}")
        .groupBy("item")
        .agg(expr("collect_list(basket) AS sat_out"))
    )
    eligible = join_salted(with_sizes, exclusions, ["item"], "left").filter(
        "array_contains(sat_out, basket) IS NOT TRUE"
    )
    candidates = materialize(
        _count_pairs(eligible, chunk_items)
        .join(exclusions.toDF("item_a", "out_a"), "item_a", "left")
        .join(exclusions.toDF("item_b", "out_b"), "item_b", "left")
        .selectExpr(
            "item_a",
            "item_b",
            "counted",
            "array_union(nvl(out_a, array()), nvl(out_b, array())) AS open",
        )
        .filter(f"counted + size(open) >= {min_support}")
    )
    excluded_basket_matches = (
        candidates.selectExpr("item_a", "item_b", "explode(open) AS basket")
        .join(
            large_basket_items.selectExpr("basket", "item AS item_a"),
            ["basket", "item_a"],
            "left_semi",
        )
        .join(
            large_basket_items.selectExpr("basket", "item AS item_b"),
            ["basket", "item_b"],
            "left_semi",
        )
        .selectExpr("item_a", "item_b", "1L AS counted")
    )
    return (
        candidates.drop("open")
        .unionByName(excluded_basket_matches)
        .groupBy("item_a", "item_b")
        .agg(expr("sum(counted) AS baskets"))
        .filter(f"baskets >= {min_support}")
    )


def _count_pairs(basket_items: DataFrame, chunk_items: int) -> DataFrame:
    """Count candidate pairs per pair of chunks, so the remaining work for a large basket is spread across tasks."""
    chunks = (
        basket_items.selectExpr(
            "basket", "item", f"int(ceil(nvl(size, 1) / {chunk_items})) AS chunks"
        )
        .groupBy("basket", "chunks", expr("int(pmod(xxhash64(item), chunks)) AS chunk"))
        .agg(expr("collect_list(item) AS items"))
    )
    replicated_chunks = chunks.selectExpr(
        "*", "explode(sequence(0, chunks - 1)) AS other"
    ).selectExpr(
        "basket",
        "chunk",
        "items",
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
    )
    chunk_pairs = (
        repartition_for_parallelism(replicated_chunks, "basket", "low", "high")
        .groupBy("basket", "low", "high")
        .agg(
            expr("first(items) FILTER (WHERE chunk = low) AS low_items"),
            expr("first(items) FILTER (WHERE chunk = high) AS high_items"),
        )
    )
    return (
        chunk_pairs.selectExpr(
            "low = high AS same_chunk", "explode(low_items) AS x", "high_items"
        )
        .selectExpr("same_chunk", "x", "explode(high_items) AS y")
        .filter("x < y OR NOT same_chunk")
        .groupBy(expr("least(x, y) AS item_a"), expr("greatest(x, y) AS item_b"))
        .agg(expr("count(*) AS counted"))
    )
