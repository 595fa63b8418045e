"""Detailed account balances: per transaction, per day and with overdraft interest."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead

from starmart.bank.ledger import MONTH_END, deduplicate_transactions, filter_valid_rows
from starmart.bank.snapshot import monthly_turnover
from starmart.operators.series import fill_missing_periods, running_total
from starmart.operators.timeline import Timeline


def first_transactions(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each known account's earliest transaction per month, with its customer, currency and employee."""
    return (
        filter_valid_rows(ledger)
        .groupBy("account_id", expr(MONTH_END))
        .agg(expr("min(struct(transaction_date, transaction_id, amount)) AS earliest"))
        .join(accounts, "account_id")
        .select(
            "account_id",
            "date_key",
            "earliest.transaction_id",
            "earliest.transaction_date",
            "earliest.amount",
            "customer_id",
            "currency_id",
            "employee_id",
        )
    )


def running_balances(ledger: DataFrame) -> DataFrame:
    """Return each transaction with the balance as of its timestamp and immediately after it, breaking ties by ID."""
    timeline = Timeline(["account_id"], "transaction_date", ties=["transaction_id"])
    balance_columns = {
        "balance_at_time": timeline.running_sum("amount", whole_instant=True),
        "balance_after": timeline.running_sum("amount"),
    }
    statement = timeline.with_columns(
        deduplicate_transactions(ledger, "transaction_date", "amount"),
        **balance_columns,
    )
    return statement.withColumns(
        {name: col(name).cast("decimal(28,2)") for name in balance_columns}
    )


def daily_balances(ledger: DataFrame) -> DataFrame:
    """Return `net`, closing `balance` and the next active day (`next_day`) per account and active `day`.

    The balance is valid until `next_day`, so days without transactions need no rows.
    """
    return (
        deduplicate_transactions(ledger, "date(transaction_date) AS day", "amount")
        .groupBy("account_id", "day")
        .agg(expr("nvl(sum(amount), 0) AS net"))
        .withColumns(
            {
                "balance": running_total("net", ["account_id"], "day"),
                "next_day": lead("day").over(
                    Window.partitionBy("account_id").orderBy("day")
                ),
            }
        )
    )


def average_daily_balances(ledger: DataFrame) -> DataFrame:
    """Return the average, minimum and maximum closing balance over all days of each active account-month."""
    account_months = (
        daily_balances(ledger)
        .withColumn(
            "days_held", expr("datediff(least(next_day, last_day(day) + 1), day)")
        )
        .groupBy("account_id", expr("last_day(day) AS date_key"))
        .agg(
            expr(
                "cast(sum(cast(days_held AS decimal(2)) * balance) AS decimal(31,2)) AS balance_days"
            ),
            expr("min(balance) AS lowest"),
            expr("max(balance) AS highest"),
            expr("sum(if(balance < 0, days_held, 0)) AS days_below"),
            # The opening balance applies through the day before the month's first transaction.
            expr("cast(day(min(day)) - 1 AS decimal(2)) AS opening_days"),
            expr("cast(min_by(balance - net, day) AS decimal(28,2)) AS opening"),
        )
    )
    return account_months.selectExpr(
        "account_id",
        "date_key",
        "cast((balance_days + opening * opening_days) / day(date_key) AS decimal(28,2)) AS average_balance",
        "if(opening_days > 0, least(lowest, opening), lowest) AS min_balance",
        "if(opening_days > 0, greatest(highest, opening), highest) AS max_balance",
        "int(days_below + if(opening < 0, opening_days, 0)) AS negative_days",
    )


def balances_with_interest(
    ledger: DataFrame, end_date: date, monthly_percent: Decimal
) -> DataFrame:
    """Return month-end balances with compound interest charged on overdrawn balances.

    Each month depends on the previous month's rounded balance, which a window function cannot express. Each
    account's months are therefore collected into a sorted array, bounded by the calendar length, and folded
    with `aggregate`.
    """
    net_flows = monthly_turnover(ledger).selectExpr(
        "account_id", "date_key", "nvl(net, 0) AS net_flow"
    )
    dense_months = fill_missing_periods(
        net_flows, ["account_id"], "date_key", "month", end_date, ["net_flow"]
    )
    pre_interest_sql = (
        "cast(element_at(closings, -1) + month.net_flow AS decimal(28,2))"
    )
    interest_sql = f"cast(round(least({pre_interest_sql}, 0) * {Decimal(monthly_percent):f}BD) * 0.01BD AS decimal(28,2))"
    closing_balances_sql = f"""
        aggregate(months, array(cast(0 AS decimal(28,2))),
                  (closings, month) -> closings || array(cast({pre_interest_sql} + {interest_sql} AS decimal(28,2))))"""
    return (
        dense_months.groupBy("account_id")
        .agg(expr("sort_array(collect_list(struct(date_key, net_flow))) AS months"))
        .withColumn("closings", expr(closing_balances_sql))
        .selectExpr(
            "account_id",
            """inline(transform(months, (month, i) -> struct(
                month.date_key AS date_key,
                month.net_flow AS net_flow,
                cast(closings[i + 1] - closings[i] - month.net_flow AS decimal(28,2)) AS interest,
                closings[i + 1] AS closing_balance)))""",
        )
    )
