"""Table loads that assign gapless surrogate keys in a specified order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import (
    REJECT_REASONS_COLUMN,
    filter_accepted,
    check_schema,
    filter_rejected,
)
from starmart.operators.integrity import require_primary_key
from starmart.operators.numbering import Ordering, number_rows
from starmart.session import run_concurrently
from starmart.sources.warehouse import Table, TableSpec, Warehouse


def get_max_surrogate_key(table: Table) -> int:
    """Return the highest surrogate key issued, even if its row was deleted, or 0 if none has been issued."""
    if "highest_key" in table.notes:
        return table.notes["highest_key"]
    if not table.has_files:
        return 0
    return table.read().agg(F.max(table.spec.surrogate_key)).first()[0] or 0


def truncate(table: Table) -> None:
    """Delete all rows and restart the surrogate key sequence at 1."""
    table.clear(highest_key=0)


def delete_rows(table: Table) -> None:
    """Delete all rows but preserve the surrogate key sequence, so a key is never reused for a different member."""
    table.clear(highest_key=get_max_surrogate_key(table))


def append_with_surrogate_keys(table: Table, df: DataFrame, order_by: Ordering) -> int:
    """Append `df` with the next available surrogate keys and return the number of rows appended."""
    max_key = get_max_surrogate_key(table)
    keyed, row_count = number_rows(
        df, table.spec.surrogate_key, order_by, start=max_key + 1
    )
    if row_count:
        table.append(keyed, highest_key=max_key + row_count)
    return row_count


def append_new_members(table: Table, members: DataFrame) -> int:
    """Append the `members` (one row per business key) not yet in the table. Existing members are never updated."""
    business_key = list(table.spec.business_key)
    new_members = members.join(table.read(), business_key, "left_anti")
    return (
        0
        if table.has_files and new_members.isEmpty()
        else append_with_surrogate_keys(table, new_members, business_key)
    )


def validate_and_assign_keys(
    df: DataFrame, spec: TableSpec, order_by: Ordering
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that conform to `spec`, with surrogate keys from 1, and rejects with their reasons."""
    # Valid rows have empty reject reasons and sort first, so one numbering pass computes `df` once for both outputs.
    numbered = number_rows(
        check_schema(df, spec.declared),
        spec.surrogate_key,
        [REJECT_REASONS_COLUMN, *order_by],
    ).rows
    return filter_accepted(numbered), filter_rejected(numbered).drop(spec.surrogate_key)


def full_load(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    order_by: Ordering,
    finish: Callable[[DataFrame], DataFrame] = lambda keyed: keyed,
    check_key: bool = True,
) -> DataFrame:
    """Overwrite a table and its quarantine, restarting surrogate keys at 1, and return the stored rows.

    `finish` is a final transform applied to the accepted rows after key assignment. With `check_key`, they are
    published only if their business key is unique, since duplicates would fan out downstream joins.
    """
    audit = (
        partial(require_primary_key, key=spec.business_key)
        if check_key and spec.business_key
        else None
    )
    keyed, rejects = validate_and_assign_keys(df, spec, order_by)
    stored, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(spec).replace(finish(keyed), audit),
        lambda: warehouse.quarantine(spec).replace(rejects.hint("rebalance")),
    )
    return stored
