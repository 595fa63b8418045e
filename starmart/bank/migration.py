"""Reconcile the snapshot against the legacy fact table it replaces."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from starmart.bank.fact import KEYED_DIMENSIONS, account_keys
from starmart.bank.ledger import (
    FLOWS,
    MONTH_END,
    flow_aggregates,
    deduplicate_transactions,
    filter_valid_rows,
    with_atm_flag,
    with_calendar_flag,
)
from starmart.bank.tables import FACT_ACCOUNT_MONTHLY, FACT_LEGACY
from starmart.dates.dimension import DIM_DATE
from starmart.operators.conform import filter_accepted, check_schema, filter_rejected
from starmart.operators.joins import join_salted
from starmart.operators.series import running_total
from starmart.session import materialize_as_table, run_concurrently
from starmart.sources.warehouse import Warehouse

_AFTER_LEGACY_MONTH_END = (
    "transaction_date > cast(last_day(transaction_date) AS timestamp_ntz)"
)


class LegacyQuirks(NamedTuple):
    """Flags for legacy behaviors that differ from the snapshot. Disable them one at a time to isolate a discrepancy."""

    row_per_transaction: bool = True
    month_ends_at_midnight: bool = True
    flows_lose_cents: bool = True
    copies_count: bool = True


def legacy_fact(
    ledger: DataFrame,
    accounts: DataFrame,
    atms: DataFrame,
    calendar: DataFrame,
    quirks: LegacyQuirks = LegacyQuirks(),
) -> DataFrame:
    """Reproduce the legacy fact table for the given calendar and accounts, including all columns of `accounts`.

    Transactions after 00:00 on the last day of a month are excluded from all flows and only affect later balances.
    """
    if quirks.copies_count:
        transactions = filter_valid_rows(ledger)
    else:
        transactions = deduplicate_transactions(
            ledger, "transaction_date", "amount", "location_id"
        )
    amount_expr = (
        f"if({_AFTER_LEGACY_MONTH_END}, null, amount)"
        if quirks.month_ends_at_midnight
        else "amount"
    )
    prior_months = (
        Window.partitionBy("account_id")
        .orderBy("date_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_totals = (
        with_atm_flag(transactions, atms)
        .selectExpr(
            "account_id",
            MONTH_END,
            "is_atm",
            "amount AS booked",
            f"{amount_expr} AS amount",
        )
        .groupBy("account_id", "date_key")
        .agg(
            expr("sum(booked) AS whole_month"),
            expr("sum(amount) AS in_time"),
            *flow_aggregates(*FLOWS),
        )
        .withColumn(
            "opening", F.sum("whole_month").over(prior_months).cast("decimal(28,2)")
        )
        .join(accounts.distinct(), "account_id")
        .selectExpr(
            *accounts.columns,
            "date_key",
            "cast(coalesce(opening + in_time, opening, in_time) AS decimal(28,2)) AS current_balance",
            *(
                f"bigint({flow}) AS {flow}" if quirks.flows_lose_cents else flow
                for flow in FLOWS
            ),
        )
    )
    calendar_rows = with_calendar_flag(ledger, calendar).filter("on_calendar")
    join_keys = ["account_id", "date_key"]
    if not quirks.row_per_transaction:
        active_months = calendar_rows.selectExpr("account_id", MONTH_END).distinct()
        return monthly_totals.join(active_months, join_keys, "left_semi").select(
            *monthly_totals.columns
        )
    ledger_keys = ledger.selectExpr("account_id", MONTH_END)
    joined = join_salted(
        deduplicate_transactions(calendar_rows, MONTH_END),
        monthly_totals,
        join_keys,
        like=ledger_keys,
    )
    return joined.selectExpr("transaction_id", *monthly_totals.columns)


def load_legacy_fact(
    warehouse: Warehouse, ledger: DataFrame, accounts: DataFrame, atms: DataFrame
) -> None:
    """Load the legacy fact table using the same dimension keys as the new one. Rerun after each warehouse reload.

    Rows that have a missing key or overflow the legacy table's narrower columns are quarantined.
    """
    pinned = warehouse.pinned()
    legacy_rows = legacy_fact(
        ledger, account_keys(pinned, accounts), atms, pinned.table(DIM_DATE).read()
    )
    validated = materialize_as_table(check_schema(legacy_rows, FACT_LEGACY.declared))
    run_concurrently(
        pinned.spark,
        lambda: pinned.table(FACT_LEGACY).replace(filter_accepted(validated)),
        lambda: pinned.quarantine(FACT_LEGACY).replace(filter_rejected(validated)),
    )


def compare_facts(warehouse: Warehouse) -> DataFrame:
    """Return the match status and measure differences (new minus old) for each account-month in either fact table."""
    pinned = warehouse.pinned()
    join_keys = [*(f"{name}_key" for name in KEYED_DIMENSIONS), "date_key"]
    measures = ["current_balance", *FLOWS]
    new_fact = (
        pinned.table(FACT_ACCOUNT_MONTHLY)
        .read()
        .select(*join_keys, struct(*measures).alias("new"))
    )
    old_fact = (
        pinned.table(FACT_LEGACY)
        .read()
        .groupBy(*join_keys)
        .agg(
            expr("count(*) AS old_rows"),
            struct(*(F.max(name).alias(name) for name in measures)).alias("old"),
        )
    )
    all_equal = " AND ".join(f"new.{name} <=> old.{name}" for name in measures)
    truncated_flows_equal = " AND ".join(
        f"bigint(new.{name}) = old.{name}" for name in FLOWS
    )
    return new_fact.join(old_fact, join_keys, "full").selectExpr(
        *join_keys,
        f"""CASE WHEN old IS NULL THEN 'only_new' WHEN new IS NULL THEN 'only_old' WHEN {all_equal} THEN 'equal'
                 WHEN new.current_balance <=> old.current_balance AND {truncated_flows_equal} THEN 'cents'
                 ELSE 'different' END AS status""",
        "nvl(old_rows, 0) AS old_rows",
        *(
            f"cast(new.{name} - old.{name} AS {'bigint' if 'quantity' in name else 'decimal(28,2)'}) AS {name}_diff"
            for name in measures
        ),
    )


def misstated_months(ledger: DataFrame) -> DataFrame:
    """Return account-months with flows after 00:00 on the last day, with both the legacy and corrected balances."""
    monthly_totals = (
        deduplicate_transactions(
            ledger, MONTH_END, "amount", f"{_AFTER_LEGACY_MONTH_END} AS is_late"
        )
        .filter("amount != 0")
        .groupBy("account_id", "date_key")
        .agg(
            expr("sum(amount) AS net"),
            expr("count_if(is_late) AS missed_count"),
            expr("sum(if(is_late AND amount > 0, amount, 0)) AS missed_inflow"),
            expr("sum(if(is_late AND amount < 0, amount, 0)) AS missed_outflow"),
        )
        .withColumn(
            "whole_day_balance", running_total("net", ["account_id"], "date_key")
        )
    )
    return monthly_totals.filter("missed_count > 0").selectExpr(
        "* EXCEPT (net, whole_day_balance)",
        "cast(whole_day_balance - missed_inflow - missed_outflow AS decimal(28,2)) AS midnight_balance",
        "whole_day_balance",
    )
