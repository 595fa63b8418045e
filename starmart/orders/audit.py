"""Post-load reconciliation of the order feed against the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starmart.functions.time import timestamp_ntz_literal
from starmart.operators.integrity import IntegrityError
from starmart.operators.joins import join_salted
from starmart.operators.reshape import union_by_name
from starmart.orders.revisions import (
    LINE_VALUE_EXPR,
    REVISION_KEY,
    filter_valid_revision_keys,
    filter_missing_revision_keys,
)
from starmart.orders.tables import FACT_ORDER
from starmart.session import materialize_as_table
from starmart.sources.warehouse import Warehouse


def reconcile_order_lines(
    warehouse: Warehouse, feed: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the row count, order count and total amount per change month and disposition.

    `stored` rows come from the fact table, and `incomplete` and `too_long` rows from its quarantine. A `feed` row is
    `pending` if it is after the cutoff, and `superseded` if it was not rejected and the fact table has a later revision
    of its order. Raises `IntegrityError` if the total differs from the feed's row count, e.g. when a backfill is due.
    """
    fact = warehouse.table(FACT_ORDER).read()
    rejects = warehouse.quarantine(FACT_ORDER).read()
    latest_stored = fact.groupBy("order_id").agg(
        expr("max(last_modified_when) AS stored_when")
    )
    older_lines = join_salted(feed, latest_stored, ["order_id"]).filter(
        "last_modified_when < stored_when"
    )
    dispositions = {
        "pending": feed.filter(
            coalesce("last_modified_when", "received_at")
            > timestamp_ntz_literal(cutoff)
        ),
        "incomplete": filter_missing_revision_keys(rejects),
        "too_long": filter_valid_revision_keys(rejects),
        "stored": fact,
        "superseded": join_salted(
            older_lines,
            rejects.select(*REVISION_KEY).distinct(),
            REVISION_KEY,
            "left_anti",
            like=feed,
        ),
    }
    lines = union_by_name(
        df.selectExpr(
            *REVISION_KEY, f"{LINE_VALUE_EXPR} AS amount", f"'{name}' AS disposition"
        )
        for name, df in dispositions.items()
    )
    totals = materialize_as_table(
        lines.groupBy(
            expr("last_day(last_modified_when) AS change_month"), "disposition"
        ).agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT order_id) AS order_count"),
            expr("nvl(sum(amount), 0) AS total_amount"),
        )
    )
    reconciled_count = totals.agg(F.sum("row_count")).first()[0] or 0
    feed_count = feed.count()
    if reconciled_count != feed_count:
        raise IntegrityError(
            f"the loads account for {reconciled_count} order lines, but the feed has {feed_count}"
        )
    return totals
