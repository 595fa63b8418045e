"""Load, filter and roll up the monthly account fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.bank.ledger import FLOWS
from starmart.bank.tables import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    FACT_ACCOUNT_MONTHLY,
)
from starmart.dates.dimension import DIM_DATE, add_missing_days
from starmart.functions.money import type_preserving_sums
from starmart.functions.time import period_end
from starmart.operators.integrity import find_key_violations, assert_no_violations
from starmart.operators.joins import join_salted
from starmart.operators.keyed_loads import full_load
from starmart.operators.series import fill_missing_periods
from starmart.session import materialize_as_table, run_concurrently
from starmart.sources.warehouse import Warehouse

# Dimensions looked up by an account's `<name>_id`; the fact table stores their surrogate `<name>_key`.
KEYED_DIMENSIONS = {
    "customer": DIM_CUSTOMER,
    "currency": DIM_CURRENCY,
    "employee": DIM_EMPLOYEE,
    "account": DIM_ACCOUNT,
}
DIMENSIONS = {**KEYED_DIMENSIONS, "date": DIM_DATE}


def load_fact(
    warehouse: Warehouse, snapshot: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Overwrite the fact table with snapshot rows for known accounts and add missing dates to the date dimension.

    Surrogate keys come from the stored dimensions. Rows with a missing key or a column overflow are quarantined.
    The caller must run `audit_fact` before publishing the warehouse to readers.
    """
    # The balance calculation already partitioned the snapshot by account, so this join does not reshuffle it.
    keyed = materialize_as_table(
        snapshot.join(account_keys(warehouse, accounts), "account_id")
    )

    def cluster_by_month(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "date_key").sortWithinPartitions(
            "date_key", "account_key"
        )

    order_by = ["account_id", "date_key"]
    fact, _ = run_concurrently(
        warehouse.spark,
        lambda: full_load(
            warehouse,
            FACT_ACCOUNT_MONTHLY,
            keyed,
            order_by,
            finish=cluster_by_month,
            check_key=False,
        ),
        # A date dimension that ends mid-month is missing the month-end date that the fact rows reference.
        lambda: add_missing_days(warehouse, keyed.select("date_key").distinct()),
    )
    return fact


def audit_fact(warehouse: Warehouse, fact: DataFrame) -> None:
    """Raise `IntegrityError` unless the surrogate and business keys are unique and all five foreign keys resolve."""
    unique_keys = [
        [FACT_ACCOUNT_MONTHLY.surrogate_key],
        FACT_ACCOUNT_MONTHLY.business_key,
    ]
    parent_tables = {
        f"{name}_key": warehouse.table(spec).read() for name, spec in DIMENSIONS.items()
    }
    assert_no_violations(
        find_key_violations(fact, unique_keys, parent_tables), "a key of the fact"
    )


def slice_fact(warehouse: Warehouse, **filters: int | date | Column) -> DataFrame:
    """Read the fact table, filtered by any of `customer`, `currency`, `employee`, `account` and `date`.

    Each filter is either a dimension key value or a predicate on the dimension's attributes:

        slice_fact(warehouse, currency=1, customer=F.col("is_active"), date=F.expr("year = 2024"))
    """
    warehouse = warehouse.pinned()
    df = fact = warehouse.table(FACT_ACCOUNT_MONTHLY).read()
    for name, criterion in filters.items():
        if name not in DIMENSIONS:
            raise ValueError(
                f"the fact has no dimension {name!r}; choose from {', '.join(DIMENSIONS)}"
            )
        if isinstance(criterion, Column):
            df = df.join(
                warehouse.table(DIMENSIONS[name]).read().filter(criterion),
                f"{name}_key",
                "left_semi",
            )
        else:
            df = df.filter(col(f"{name}_key") == criterion)
    return df.select(*fact.columns)


def slice_with_ids(warehouse: Warehouse, **filters: int | date | Column) -> DataFrame:
    """Return `slice_fact` with the four source ids added, reading one consistent version even during a reload."""
    warehouse = warehouse.pinned()
    df = fact = slice_fact(warehouse, **filters)
    for name, spec in KEYED_DIMENSIONS.items():
        id_lookup = warehouse.table(spec).read().select(f"{name}_key", f"{name}_id")
        df = join_salted(df, id_lookup, [f"{name}_key"], like=fact)
    n_keys = fact.columns.index("date_key")
    return df.select(
        *fact.columns[:n_keys],
        *(f"{name}_id" for name in KEYED_DIMENSIONS),
        *fact.columns[n_keys:],
    )


def roll_up_fact(
    fact: DataFrame, period: str, dimensions: Sequence[str], end_date: date
) -> DataFrame:
    """Aggregate the fact table by currency, `dimensions` and `period` (month, quarter, half or year).

    Flows are additive over time. The closing balance sums each account's latest balance, including inactive accounts.
    """
    group_cols = list(
        dict.fromkeys(f"{name}_key" for name in ["currency", *dimensions])
    )
    account_periods = (
        fact.filter(col("date_key") <= end_date)
        .groupBy(
            *(f"{name}_key" for name in KEYED_DIMENSIONS),
            period_end("date_key", period).alias("period_end"),
        )
        .agg(
            expr("max_by(current_balance, date_key) AS balance"),
            *(F.sum(flow).alias(flow) for flow in FLOWS),
        )
    )
    return (
        fill_missing_periods(
            account_periods,
            ["account_key"],
            "period_end",
            period,
            end_date,
            list(FLOWS),
        )
        .groupBy(*group_cols, "period_end")
        .agg(
            expr("nvl(sum(balance), 0) AS closing_balance"),
            expr("count_if(NOT is_idle) AS active_accounts"),
            *type_preserving_sums(account_periods, *FLOWS),
        )
    )


def account_keys(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Look up the four surrogate keys per account, which avoids four joins on the much larger fact table."""
    keyed = accounts
    for name, spec in KEYED_DIMENSIONS.items():
        keyed = keyed.join(
            warehouse.table(spec).read().select(f"{name}_id", f"{name}_key"),
            f"{name}_id",
            "left",
        )
    return keyed.select("account_id", *(f"{name}_key" for name in KEYED_DIMENSIONS))
