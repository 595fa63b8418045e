"""Change history reports for the item master. They use every version in the feed, without validation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lead, lit, max_by, struct

from starmart.functions.time import on_or_before
from starmart.operators.numbering import number_rows
from starmart.operators.timeline import Timeline
from starmart.operators.versions import join_valid_version
from starmart.orders.stock_items import deduplicate_versions
from starmart.session import materialize

AUDITED_ATTRIBUTES = (
    "stock_item",
    "color",
    "selling_package",
    "buying_package",
    "brand",
    "size",
    "barcode",
    "lead_time_days",
    "tax_rate",
    "unit_price",
    "recommended_retail_price",
)


def resolve_versions(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the key, start time and list price of the item version valid when each line changed; key 0 if none."""
    versions = number_rows(
        deduplicate_versions(feed, "unit_price"), "key", ["valid_from", "stock_item_id"]
    ).rows
    return join_valid_version(
        lines, versions, "stock_item_id", "last_modified_when"
    ).selectExpr(
        *lines.columns,
        "nvl(version.key, 0) AS stock_item_key",
        "version.valid_from AS version_valid_from",
        "version.unit_price AS list_price",
    )


def get_catalogue_as_of(feed: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Return each item's latest version and its version number as of the end of each report date.

    Versions are pre-aggregated to one row per item and report date to avoid fanning out every version across dates.
    """
    dates = sorted(set(report_dates))
    when_clauses = " ".join(
        f"WHEN date(valid_from) <= date '{day}' THEN {index}"
        for index, day in enumerate(dates)
    )
    attributes = ["stock_item", "brand", "unit_price", "tax_rate"]
    report_window = Window.partitionBy("stock_item_id").orderBy("report")
    return (
        deduplicate_versions(
            feed.filter(on_or_before("valid_from", dates[-1])), *attributes
        )
        .groupBy("stock_item_id", expr(f"CASE {when_clauses} END AS report"))
        .agg(
            expr("count(*) AS versions"),
            max_by(struct("valid_from", *attributes), "valid_from").alias("latest"),
        )
        .withColumns(
            {
                "version_number": F.sum("versions").over(report_window),
                "replaced_at": lead("report", default=len(dates)).over(report_window),
            }
        )
        .select(
            explode(
                F.slice(lit(dates), expr("report + 1"), expr("replaced_at - report"))
            ).alias("as_of_date"),
            "stock_item_id",
            "version_number",
            "latest.*",
        )
    )


def find_attribute_changes(
    feed: DataFrame, attributes: Sequence[str] = AUDITED_ATTRIBUTES
) -> DataFrame:
    """Return one row per attribute changed between consecutive versions, with the old and new values as strings."""
    timeline = Timeline(["stock_item_id"], "valid_from")
    versions = timeline.with_columns(
        deduplicate_versions(feed, *attributes), previous=timeline.previous(*attributes)
    )
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in attributes
    )
    unpivot_expr = (
        f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)"
    )
    return (
        versions.filter("previous IS NOT NULL")
        .selectExpr("stock_item_id", "valid_from", unpivot_expr)
        .filter("NOT old_value <=> new_value")
    )


def build_price_periods(feed: DataFrame) -> DataFrame:
    """Collapse each item's consecutive versions with the same price and tax rate into one row per period."""
    timeline = Timeline(["stock_item_id"], "valid_from")
    versions = timeline.with_columns(
        deduplicate_versions(feed, "unit_price", "tax_rate"),
        number=timeline.running_sum(lit(1)),
        previous=timeline.previous("unit_price", "tax_rate"),
        next=timeline.next("valid_from"),
    )
    # Keep only the versions that start a period, plus each item's last version, which ends its final period.
    boundaries = materialize(
        versions.selectExpr(
            "* EXCEPT (previous, next)",
            "next IS NULL AS is_last",
            "NOT previous <=> struct(unit_price, tax_rate) AS begins_run",
            "cast(unit_price - previous.unit_price AS decimal(28,2)) AS price_change",
        ).filter("begins_run OR is_last")
    )
    periods = timeline.with_columns(
        boundaries, next=timeline.next("valid_from", "number", "begins_run")
    )
    return periods.filter("begins_run").selectExpr(
        "stock_item_id",
        "valid_from",
        "if(next.begins_run, next.valid_from, null) AS valid_to",
        "unit_price",
        "tax_rate",
        "nvl(next.number, number) - number + if(next.begins_run, 0, 1) AS version_count",
        "price_change",
    )
