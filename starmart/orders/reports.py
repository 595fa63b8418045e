"""Sales reports over the current lines of all orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starmart.functions.money import percent_of, type_preserving_sums
from starmart.functions.text import normalize_label
from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.graph import trace_to_roots
from starmart.operators.joins import join_aggregates
from starmart.operators.reshape import aggregate_grouping_sets
from starmart.operators.versions import join_valid_version
from starmart.orders.revisions import (
    LINE_VALUE_EXPR,
    get_latest_revision_lines,
    summarize_revisions,
)
from starmart.session import materialize, materialize_as_table


def sales_by_brand(lines: DataFrame, item_feed: DataFrame) -> DataFrame:
    """Aggregate yearly sales by each item's point-in-time brand (`as_was`) and current brand (`as_is`)."""
    versions = item_feed.select(
        "stock_item_id", "valid_from", normalize_label("brand").alias("brand")
    )
    current_brands = versions.groupBy("stock_item_id").agg(
        expr("max_by(brand, valid_from) AS as_is")
    )
    current_lines = get_latest_revision_lines(lines).select(
        "stock_item_id", "last_modified_when", "order_date", "quantity", "unit_price"
    )
    item_sales = (
        join_valid_version(
            materialize_as_table(current_lines),
            versions,
            "stock_item_id",
            "last_modified_when",
        )
        .groupBy(
            "stock_item_id",
            expr("year(order_date) AS order_year"),
            expr("version.brand AS as_was"),
        )
        .agg(
            expr("count(*) AS line_count"),
            expr("nvl(sum(quantity), 0) AS total_quantity"),
            expr(f"nvl(sum({LINE_VALUE_EXPR}), 0) AS total_excluding_tax"),
        )
    )
    measures = ["line_count", "total_quantity", "total_excluding_tax"]
    return (
        item_sales.join(current_brands, "stock_item_id", "left")
        .unpivot(["order_year", *measures], ["as_was", "as_is"], "basis", "brand")
        .groupBy("basis", "order_year", "brand")
        .agg(*type_preserving_sums(item_sales, *measures))
    )


def salesperson_rollup(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Roll up orders, customers, sales and tax by salesperson, year and quarter, with subtotals and a grand total."""
    group_keys = ["salesperson_id", "order_year", "order_quarter"]
    # Pre-aggregate per order, because grouping sets and distinct counts multiply their input rows.
    order_totals = (
        get_latest_revision_lines(lines)
        .selectExpr(
            "*",
            "year(order_date) AS order_year",
            "quarter(order_date) AS order_quarter",
        )
        .groupBy(*group_keys, "order_id", "customer_id")
        .agg(
            expr(f"nvl(sum({LINE_VALUE_EXPR}), 0) AS total_excluding_tax"),
            coalesce(F.sum(percent_of(LINE_VALUE_EXPR, "tax_rate")), lit(0)).alias(
                "tax_amount"
            ),
        )
    )
    totals = aggregate_grouping_sets(
        order_totals,
        {
            "quarter": group_keys,
            "year": group_keys[:2],
            "salesperson": group_keys[:1],
            "total": [],
        },
        expr("count(DISTINCT order_id) AS order_count"),
        expr("count(DISTINCT customer_id) AS customer_count"),
        *type_preserving_sums(order_totals, "total_excluding_tax", "tax_amount"),
    )
    return totals.join(
        people.withColumnRenamed("person_id", "salesperson_id"),
        "salesperson_id",
        "left",
    ).select(
        "level",
        *group_keys,
        "full_name",
        "order_count",
        "customer_count",
        "total_excluding_tax",
        "tax_amount",
    )


def compute_item_affinities(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_orders` orders, with their lift."""
    basket_items = materialize_as_table(
        get_latest_revision_lines(lines)
        .filter("quantity > 0 AND stock_item_id IS NOT NULL")
        .selectExpr("order_id AS basket", "stock_item_id AS item")
        .distinct()
    )
    total_orders = basket_items.select("basket").distinct().count()
    item_order_counts = materialize(basket_items.groupBy("item").count())
    return (
        find_frequent_pairs(basket_items, min_orders)
        .join(item_order_counts.toDF("item_a", "orders_a"), "item_a")
        .join(item_order_counts.toDF("item_b", "orders_b"), "item_b")
        .selectExpr(
            "item_a",
            "item_b",
            "baskets AS pair_orders",
            "orders_a",
            "orders_b",
            f"double(baskets) * {total_orders} / (double(orders_a) * orders_b) AS lift",
        )
    )


def estimate_price_elasticity(lines: DataFrame, min_lines: int) -> DataFrame:
    """Estimate each item's price elasticity by least-squares regression of log quantity on log price."""
    return (
        get_latest_revision_lines(lines)
        .filter("stock_item_id IS NOT NULL AND quantity > 0 AND unit_price > 0")
        .groupBy("stock_item_id")
        .agg(
            expr("count(*) AS line_count"),
            expr("regr_slope(ln(quantity), ln(unit_price)) AS elasticity"),
            expr("regr_intercept(ln(quantity), ln(unit_price)) AS intercept"),
            expr("regr_r2(ln(quantity), ln(unit_price)) AS r_squared"),
            expr(
                "min(unit_price) < max(unit_price) AND min(quantity) < max(quantity) AS varies"
            ),
        )
        .filter(f"line_count >= {min_lines} AND varies")
        .drop("varies")
    )


def trace_backorders(lines: DataFrame) -> DataFrame:
    """Return each order's parent and root in the backorder hierarchy, and the number of orders sharing that root."""
    orders = materialize_as_table(
        summarize_revisions(lines, "min(backorder_id) AS parent")
        .groupBy(expr("order_id AS node"))
        .agg(expr("max_by(parent, last_modified_when) AS parent"))
    )
    edges = materialize_as_table(
        orders.join(orders.selectExpr("node AS parent"), "parent", "left_semi")
    )
    paths = trace_to_roots(edges)
    descendant_counts = (
        paths.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(expr("count(*) AS followers"))
    )
    order_paths = orders.select("node").join(edges.join(paths, "node"), "node", "left")
    orders_with_root = order_paths.withColumn(
        "root", expr("if(parent IS NULL, node, root)")
    )
    return join_aggregates(
        orders_with_root, descendant_counts, ["root"], "left", like=paths
    ).selectExpr(
        "node AS order_id",
        "parent AS parent_order_id",
        "root AS root_order_id",
        "int(if(parent IS NULL, 0, depth)) AS depth",
        "if(root IS NULL, null, 1 + nvl(followers, 0)) AS family_size",
        "root IS NULL AS in_cycle",
    )
