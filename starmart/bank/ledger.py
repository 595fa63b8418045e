"""Shared definitions of transactions, flow measures and ATM withdrawals for all bank jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from starmart.operators.portions import repartition_by_row_count

# Zero and null amounts are neither inflow nor outflow. Outflows stay negative. Groups with no matching rows yield 0.
FLOWS = {
    "inflow_transactions_quantity": "count_if(amount > 0)",
    "inflow_amount": "sum(if(amount > 0, amount, 0))",
    "outflow_transactions_quantity": "count_if(amount < 0)",
    "outflow_amount": "sum(if(amount < 0, amount, 0))",
    "outflow_transactions_quantity_atm": "count_if(amount < 0 AND is_atm)",
    "outflow_amount_atm": "sum(if(amount < 0 AND is_atm, amount, 0))",
}

MONTH_END = "last_day(transaction_date) AS date_key"
ON_CALENDAR_AGG = "bool_or(on_calendar) AS on_calendar"
YEAR = "year(transaction_date) AS year"


def flow_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the named flow measures."""
    return [expr(f"{FLOWS[name]} AS {name}") for name in names]


def filter_valid_rows(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with a non-null account and transaction date, without deduplicating."""
    return ledger.filter("account_id IS NOT NULL AND transaction_date IS NOT NULL")


def deduplicate_transactions(
    ledger: DataFrame, *columns: str, portion_by: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Return distinct valid transactions with `transaction_id`, `account_id` and the SQL expressions in `columns`.

    The ledger is exported in overlapping batches, so a transaction can appear many times, always as an exact
    duplicate. Only the selected columns are shuffled, partitioned by id to avoid skew from high-volume accounts.
    Set `portion_by` to partition by other columns, so a downstream aggregation on them needs no extra shuffle.
    """
    valid_rows = filter_valid_rows(ledger).selectExpr(
        "transaction_id", "account_id", *columns
    )
    return repartition_by_row_count(valid_rows, *portion_by).distinct()


def with_atm_flag(ledger: DataFrame, atms: DataFrame) -> DataFrame:
    """Add `is_atm`, which is false for null or unknown locations."""
    flagged = ledger.join(
        atms.selectExpr("location_id", "true AS is_atm"), "location_id", "left"
    )
    return flagged.fillna({"is_atm": False})


def with_calendar_flag(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `on_calendar`: whether the transaction date appears in the first column of `calendar`."""
    days = calendar.select(calendar[0].cast("date").alias("_day"))
    flagged = ledger.join(days, expr("date(transaction_date) = _day"), "left")
    return flagged.withColumn("on_calendar", isnotnull("_day")).drop("_day")


def filter_atm_withdrawals(ledger: DataFrame, atms: DataFrame) -> DataFrame:
    """Return ledger rows with a negative amount at an ATM location."""
    return ledger.filter("amount < 0").join(atms, "location_id", "left_semi")
