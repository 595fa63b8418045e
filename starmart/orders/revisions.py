"""Order revisions.

Each time an order is saved, the source resends all its lines with the same `last_modified_when`, forming a revision.
Lines have no primary key and identical rows are separate lines, so an order is always loaded or replaced as a whole.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.functions.money import percent_of
from starmart.operators.conform import (
    REJECT_REASONS_COLUMN,
    ValidationRule,
    filter_rejected,
    with_reject_reasons,
)
from starmart.operators.joins import join_salted
from starmart.operators.timeline import Timeline
from starmart.session import materialize, materialize_as_table

REVISION_KEY = ["order_id", "last_modified_when"]
LINE_VALUE_EXPR = "quantity * unit_price"


def filter_valid_revision_keys(lines: DataFrame) -> DataFrame:
    """Return the lines with no nulls in their revision key."""
    return lines.filter("order_id IS NOT NULL AND last_modified_when IS NOT NULL")


def filter_missing_revision_keys(lines: DataFrame) -> DataFrame:
    """Return the lines missing an order id or modification timestamp, with `reject_reasons`."""
    rules = [
        ValidationRule(column, "missing", f"{column} IS NULL")
        for column in REVISION_KEY
    ]
    return filter_rejected(
        with_reject_reasons(
            lines.filter(" OR ".join(rule.broken for rule in rules)), rules
        )
    )


def split_revisions(
    lines: DataFrame, rules: Sequence[ValidationRule]
) -> tuple[DataFrame, DataFrame]:
    """Split lines into accepted and rejected (with `reject_reasons`). One invalid line rejects its whole revision."""
    lines = filter_valid_revision_keys(lines)
    rejected_keys = materialize_as_table(
        filter_rejected(with_reject_reasons(lines, rules))
        .select(*REVISION_KEY)
        .distinct()
    )
    rejects = with_reject_reasons(
        join_salted(lines, rejected_keys, REVISION_KEY, "left_semi").select(
            *lines.columns
        ),
        rules,
    )
    reasons = expr(
        f"nvl(nullif({REJECT_REASONS_COLUMN}, ''), 'revision:other_line_rejected')"
    )
    return join_salted(
        lines, rejected_keys, REVISION_KEY, "left_anti"
    ), rejects.withColumn(REJECT_REASONS_COLUMN, reasons)


def get_latest_revision_lines(
    lines: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return the lines of each order's latest revision, considering only the revisions in `among` if given.

    Uses an aggregation and a salted join to spread a skewed order over many tasks, which a window function cannot do.
    """
    revisions = filter_valid_revision_keys(lines) if among is None else among
    latest_keys = revisions.groupBy("order_id").agg(
        expr("max(last_modified_when) AS last_modified_when")
    )
    return join_salted(lines, latest_keys, REVISION_KEY, "left_semi").selectExpr(
        *lines.columns
    )


def with_totals(lines: DataFrame) -> DataFrame:
    """Add each line's tax and totals before and after tax. Overflow yields null, which propagates to derived totals."""
    return (
        lines.withColumn(
            "total_excluding_tax", expr(f"try_cast({LINE_VALUE_EXPR} AS decimal(18,2))")
        )
        .withColumn(
            "tax_amount",
            percent_of("total_excluding_tax", "tax_rate").try_cast("decimal(18,2)"),
        )
        .withColumn(
            "total_including_tax",
            expr("try_cast(total_excluding_tax + tax_amount AS decimal(18,2))"),
        )
    )


def summarize_revisions(lines: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row per revision with its `line_count`, its `amount` and the SQL aggregates in `extra_aggs`."""
    measures = [
        "count(*) AS line_count",
        f"nvl(sum({LINE_VALUE_EXPR}), 0) AS amount",
        *extra_aggs,
    ]
    return (
        filter_valid_revision_keys(lines)
        .groupBy(*REVISION_KEY)
        .agg(*map(expr, measures))
    )


def build_order_lifecycles(lines: DataFrame) -> DataFrame:
    """Return when each order was entered, first fully picked and last modified, with its first and final amounts."""
    revisions = summarize_revisions(
        lines,
        "if(every(picker_id IS NOT NULL), last_modified_when, null) AS picked",
        "min(picker_id) AS picker",
    )
    return revisions.groupBy("order_id").agg(
        expr("min(last_modified_when) AS entered_when"),
        expr("min(picked) AS picked_when"),
        expr("max(last_modified_when) AS last_modified_when"),
        expr("count(*) AS revision_count"),
        expr("min_by(picker, picked) AS picker_id"),
        expr("bigint(min(picked) - min(last_modified_when)) AS seconds_to_pick"),
        expr("min_by(amount, last_modified_when) AS first_amount"),
        expr("max_by(amount, last_modified_when) AS final_amount"),
    )


def diff_revisions(lines: DataFrame) -> DataFrame:
    """Return the items added, removed or changed in quantity between consecutive revisions of each order."""
    order_timeline = Timeline(["order_id"], "last_modified_when")
    adjacent_revisions = order_timeline.with_columns(
        materialize(filter_valid_revision_keys(lines).select(*REVISION_KEY).distinct()),
        previous=order_timeline.previous("last_modified_when"),
        next=order_timeline.next("last_modified_when"),
    )
    # Emit each line twice: as the new state of its own revision and as the old state of the next one.
    line_states = join_salted(
        lines,
        adjacent_revisions.filter("previous IS NOT NULL OR next IS NOT NULL"),
        REVISION_KEY,
    ).selectExpr(
        "order_id",
        "stock_item_id",
        """stack(2, if(previous IS NULL, null, last_modified_when), null, nvl(quantity, 0),
                    next.last_modified_when, nvl(quantity, 0), null) AS (last_modified_when, old, new)""",
    )
    return (
        line_states.filter("last_modified_when IS NOT NULL")
        .groupBy(*REVISION_KEY, "stock_item_id")
        .agg(expr("sum(old) AS old_quantity"), expr("sum(new) AS new_quantity"))
        .filter("NOT old_quantity <=> new_quantity")
        .selectExpr(
            *REVISION_KEY,
            "stock_item_id",
            """CASE WHEN old_quantity IS NULL THEN 'added'
                    WHEN new_quantity IS NULL THEN 'removed'
                    ELSE 'changed' END AS change""",
            "old_quantity",
            "new_quantity",
        )
    )
