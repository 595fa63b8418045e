"""Monthly snapshot of each account's month-end balance and flows.

The ledger is read once and aggregated to account-months before any window function, so even an account with a
third of all transactions contributes only one row per month to the running balance.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, last, lead, lit

from starmart.bank.ledger import (
    FLOWS,
    MONTH_END,
    ON_CALENDAR_AGG,
    deduplicate_transactions,
    with_atm_flag,
    with_calendar_flag,
)
from starmart.functions.money import type_preserving_sums
from starmart.functions.time import year_month
from starmart.operators.joins import match_on_condition
from starmart.operators.portions import (
    estimate_row_count,
    repartition_by_row_count,
    get_partition_count,
)
from starmart.operators.reshape import union_by_name
from starmart.operators.series import fill_missing_periods, running_total
from starmart.sources.warehouse import Table, periods_from

_NET = "if(amount_count > 0, cast(inflow_amount + outflow_amount AS decimal(28,2)), null) AS net"
# Enough salt buckets to spread an account-month across many tasks, but few enough for one task to sum the subtotals.
_SALT = "pmod(xxhash64(transaction_id), 4096) AS _lot"
_SALTED_KEYS = ("account_id", "date_key", "_lot")


def monthly_flows(ledger: DataFrame, atms: DataFrame) -> DataFrame:
    """Return all six flow measures and `net` per account and active month. `net` is null if all amounts are null."""
    return aggregate_flows_by_month(
        _salt_transactions(with_atm_flag(ledger, atms), "is_atm")
    )


def aggregate_flows_by_month(transactions: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compute the `monthly_flows` measures and `extra_aggs` from deduplicated transactions.

    `transactions` must have `date_key` and `is_atm`. Each SQL aggregate in `extra_aggs` is also applied to its
    own partial results, so it must be re-aggregatable, such as `max(x) AS x`.
    """
    account_months = _aggregate_by_month(transactions, FLOWS, *extra_aggs)
    return account_months.selectExpr(
        "account_id", "date_key", _NET, "* EXCEPT (account_id, date_key, amount_count)"
    )


def monthly_turnover(ledger: DataFrame) -> DataFrame:
    """Like `monthly_flows`, but needs only the ledger and returns `net`, transaction count, inflow and outflow."""
    additive_aggs = {
        "transaction_count": "count(*)",
        **{name: FLOWS[name] for name in ("inflow_amount", "outflow_amount")},
    }
    return _aggregate_by_month(_salt_transactions(ledger), additive_aggs).selectExpr(
        "* EXCEPT (amount_count)", _NET
    )


def _salt_transactions(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated transactions with month, salt, amount and `columns`, partitioned for `_aggregate_by_month`."""
    return deduplicate_transactions(
        ledger, MONTH_END, _SALT, "amount", *columns, portion_by=_SALTED_KEYS
    )


def _aggregate_by_month(
    transactions: DataFrame, additive_aggs: Mapping[str, str], *extra_aggs: str
) -> DataFrame:
    """Compute `amount_count`, the SQL sums and counts in `additive_aggs`, and `extra_aggs` per account and month.

    A plain groupBy uses the session's shuffle partition count regardless of the number of account-months. Large
    inputs are therefore aggregated in two stages: first by salted key, then again after repartitioning by account.
    """
    additive_aggs = {"amount_count": "count(amount)", **additive_aggs}
    additive_exprs = [expr(sql).alias(name) for name, sql in additive_aggs.items()]
    extra_exprs = list(map(expr, extra_aggs))
    row_count = estimate_row_count(transactions)
    if get_partition_count(transactions.sparkSession, row_count) <= 1:
        return transactions.groupBy("account_id", "date_key").agg(
            *additive_exprs, *extra_exprs
        )
    salted = (
        transactions
        if "_lot" in transactions.columns
        else transactions.selectExpr("*", _SALT)
    )
    subtotals = (
        repartition_by_row_count(salted, *_SALTED_KEYS, row_count=row_count)
        .groupBy(*_SALTED_KEYS)
        .agg(*additive_exprs, *extra_exprs)
    )
    repartitioned = repartition_by_row_count(
        subtotals.drop("_lot"), "account_id", row_count=row_count
    )
    return repartitioned.groupBy("account_id", "date_key").agg(
        *type_preserving_sums(subtotals, *additive_aggs), *extra_exprs
    )


def with_balance(account_months: DataFrame) -> DataFrame:
    """Replace `net` with `current_balance`, the account's running total through each month."""
    balance = running_total("net", ["account_id"], "date_key").alias("current_balance")
    repartitioned = repartition_by_row_count(account_months, "account_id")
    return repartitioned.select(
        *(balance if column == "net" else column for column in account_months.columns)
    )


def monthly_snapshot(ledger: DataFrame, atms: DataFrame) -> DataFrame:
    """Return one row per account and active month, dated at month end and including the entire last day."""
    return with_balance(monthly_flows(ledger, atms))


def calendar_snapshot(
    ledger: DataFrame, atms: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return snapshot rows with a transaction on a date in `calendar`. Measures still cover the whole month."""
    flagged = with_calendar_flag(with_atm_flag(ledger, atms), calendar)
    account_months = aggregate_flows_by_month(
        _salt_transactions(flagged, "is_atm", "on_calendar"), ON_CALENDAR_AGG
    )
    return with_balance(account_months).filter("on_calendar").drop("on_calendar")


def dense_snapshot(snapshot: DataFrame, end_date: date) -> DataFrame:
    """Fill in inactive months from each account's first month through `end_date`, forward-filling the balance."""
    return fill_missing_periods(
        snapshot, ["account_id"], "date_key", "month", end_date, list(FLOWS)
    )


def merge_months(
    snapshot: Table, updates: DataFrame, load: int, batch: int | None = None, **metadata
) -> None:
    """Merge account-month totals of previously unprocessed transactions into a stored snapshot.

    A backdated transaction changes its own month's flows and all later balances. Stored rows are partitioned by
    the month of the account's `next_date_key`, with each account's latest row in the open partitions. The
    partitions from the earliest month in `updates` onward therefore hold both the rows to restate and their
    opening balances, however long an account was inactive. `changed_in_load` is set to `load` on every inserted
    or updated row. `updates` is read several times and should be materialized.
    """
    earliest_month = updates.agg(expr(f"min({year_month('date_key')})")).first()[0]
    measures = [
        column for column in updates.columns if column not in ("account_id", "date_key")
    ]
    first_changed_months = updates.groupBy(expr("account_id AS _account")).agg(
        expr("min(date_key) AS _since")
    )
    account_window = Window.partitionBy("account_id").orderBy("date_key")

    def restate(existing: DataFrame) -> DataFrame:
        unioned = union_by_name(
            [existing, updates.withColumn("changed_in_load", lit(load))]
        )
        combined = (
            repartition_by_row_count(unioned.repartition("account_id"), "account_id")
            .groupBy("account_id", "date_key")
            .agg(
                *type_preserving_sums(updates, *measures),
                expr("max(current_balance) AS old_balance"),
                expr("max(changed_in_load) AS changed_in_load"),
            )
        )
        carried_balance = last("old_balance", True).over(account_window)
        balance_delta = running_total("net", ["account_id"], "date_key")
        return combined.withColumns(
            {
                "current_balance": coalesce(
                    carried_balance + balance_delta, carried_balance, balance_delta
                ),
                "next_date_key": lead("date_key").over(account_window),
            }
        ).withColumn(
            "changed_in_load",
            expr(f"if(current_balance <=> old_balance, changed_in_load, {load})"),
        )

    affected = match_on_condition(
        "account_id = _account AND (next_date_key IS NULL OR next_date_key >= _since)",
        first_changed_months,
    )
    snapshot.merge(affected, restate, periods_from(earliest_month), batch, **metadata)
