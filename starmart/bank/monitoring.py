"""Monitoring checks that flag accounts and transactions for review."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lit

from starmart.bank.ledger import (
    MONTH_END,
    deduplicate_transactions,
    filter_atm_withdrawals,
)
from starmart.bank.statements import daily_balances
from starmart.functions.time import on_or_before
from starmart.operators.timeline import Timeline


def find_overdraft_breaches(
    ledger: DataFrame, accounts: DataFrame, report_date: date
) -> DataFrame:
    """Return each run of consecutive days on which an account's closing balance breached its overdraft limit."""
    account_window = Window.partitionBy("account_id").orderBy("day")
    return (
        daily_balances(ledger.filter(on_or_before("transaction_date", report_date)))
        .join(accounts, "account_id")
        .withColumn("in_breach", expr("balance + nvl(allowed_overdraft, 0) < 0"))
        .withColumn("spell", count_if(~col("in_breach")).over(account_window))
        .filter("in_breach")
        .groupBy("account_id", "spell", "customer_id", "currency_id")
        .agg(
            expr("min(day) AS start_date"),
            expr(f"max(nvl(next_day - 1, date '{report_date}')) AS end_date"),
            expr("min(balance) AS lowest_balance"),
        )
        .selectExpr(
            "account_id",
            "start_date",
            "end_date",
            "datediff(end_date, start_date) + 1 AS day_count",
            "lowest_balance",
            f"end_date = date '{report_date}' AS is_open",
            "customer_id",
            "currency_id",
        )
    )


def find_dormant_accounts(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    since: date,
    report_date: date,
) -> DataFrame:
    """Return accounts with no transactions from `since` through `report_date`, with their remaining balances."""
    account_activity = (
        deduplicate_transactions(
            ledger.filter(on_or_before("transaction_date", report_date)),
            "transaction_date",
            "amount",
        )
        .groupBy("account_id")
        .agg(
            expr("max(transaction_date) AS last_transaction_date"),
            expr("sum(amount) AS balance"),
        )
    )
    return (
        accounts.join(account_activity, "account_id", "left")
        .filter(
            f"last_transaction_date IS NULL OR date(last_transaction_date) < date '{since}'"
        )
        .join(customers, "customer_id", "left")
        .selectExpr(
            "account_id",
            "customer_id",
            "currency_id",
            "is_active AS customer_is_active",
            "last_transaction_date",
            f"datediff(date '{report_date}', date(last_transaction_date)) AS idle_days",
            "nvl(balance, 0) AS balance",
        )
    )


def find_duplicate_postings(ledger: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return transactions that follow another with the same account, amount and location by at most `max_gap`."""
    transactions = deduplicate_transactions(
        ledger.filter("amount != 0"), "transaction_date", "amount", "location_id"
    )
    timeline = Timeline(
        ["account_id", "amount", "location_id"],
        "transaction_date",
        ties=["transaction_id"],
    )
    return (
        timeline.with_columns(
            transactions,
            previous=timeline.previous("transaction_id", "transaction_date"),
        )
        .filter(
            col("transaction_date") <= col("previous.transaction_date") + lit(max_gap)
        )
        .selectExpr(
            "transaction_id",
            "previous.transaction_id AS previous_transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            "location_id",
        )
    )


def rolling_atm_outflow(
    ledger: DataFrame, atms: DataFrame, window: timedelta
) -> DataFrame:
    """Return each ATM withdrawal with the account's withdrawal count and total over the trailing `window`.

    Both window bounds are inclusive. A sliding frame would re-aggregate the whole window for every row, so each
    withdrawal is instead added to a running total at its timestamp and subtracted just after the window expires.
    """
    expiry_micros = window // timedelta(microseconds=1) + 1
    events = (
        deduplicate_transactions(
            filter_atm_withdrawals(ledger, atms), "transaction_date", "amount"
        )
        .selectExpr("*", "explode(array(1, -1)) AS step")
        .selectExpr(
            "transaction_id",
            "account_id",
            f"if(step = 1, transaction_date, transaction_date + INTERVAL {expiry_micros} MICROSECONDS) AS transaction_date",
            "if(step = 1, amount, -amount) AS amount",
            "step",
        )
    )
    timeline = Timeline(["account_id"], "transaction_date", ties=["transaction_id"])
    running_totals = timeline.with_columns(
        events,
        window_count=timeline.running_sum("step", whole_instant=True),
        window_amount=timeline.running_sum("amount", whole_instant=True),
    )
    withdrawals = running_totals.filter("step = 1").drop("step")
    return withdrawals.withColumn(
        "window_amount", col("window_amount").cast("decimal(28,2)")
    )


def find_outlier_months(
    ledger: DataFrame, min_months: int, threshold: int
) -> DataFrame:
    """Return months whose spend exceeds the account's median by more than `threshold` median absolute deviations.

    Medians are computed as exact decimals from each account's sorted array of monthly spend.
    """

    def median_sql(sorted_array: str) -> str:
        return f"({sorted_array}[(size({sorted_array}) - 1) div 2] + {sorted_array}[size({sorted_array}) div 2]) * 0.5BD"

    return (
        deduplicate_transactions(ledger.filter("amount < 0"), MONTH_END, "amount")
        .groupBy("account_id", "date_key")
        .agg(expr("-sum(amount) AS spend"))
        .groupBy("account_id")
        .agg(expr("sort_array(collect_list(struct(spend, date_key))) AS months"))
        .filter(f"size(months) >= {min_months}")
        .withColumn("usual", expr(median_sql("months.spend")))
        .withColumn(
            "distances",
            expr("sort_array(transform(months, month -> abs(month.spend - usual)))"),
        )
        .selectExpr(
            "account_id", "months", "usual", f"{median_sql('distances')} AS deviation"
        )
        .selectExpr("account_id", "inline(months)", "usual", "deviation")
        .filter(f"spend - usual > {threshold}BD * nullif(deviation, 0)")
        .selectExpr(
            "account_id",
            "date_key",
            "spend",
            "double(usual) AS median_spend",
            "double(deviation) AS median_deviation",
            "double(spend - usual) / double(deviation) AS score",
        )
    )
