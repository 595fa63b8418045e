"""Convert monthly measures to the reporting currency so reports can aggregate across currencies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from starmart.bank.ledger import deduplicate_transactions, with_atm_flag
from starmart.bank.snapshot import with_balance
from starmart.functions.money import multiply_money
from starmart.functions.time import on_or_before
from starmart.operators.joins import join_salted
from starmart.operators.series import fill_missing_periods

_FLOWS = {
    "reporting_inflow": "amount > 0",
    "reporting_outflow": "amount < 0",
    "reporting_outflow_atm": "amount < 0 AND is_atm",
}


def daily_rates(quotes: DataFrame, end_date: date) -> DataFrame:
    """Return a `rate` per currency and `day`, forward-filled from the first positive quote through `end_date`."""
    valid_quotes = quotes.filter(
        (col("rate") > 0) & (col("rate_date") <= end_date)
    ).distinct()
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency_id").orderBy("rate_date")
    )
    rate_intervals = valid_quotes.withColumn(
        "last_day", coalesce(next_rate_date - 1, lit(end_date))
    )
    return rate_intervals.selectExpr(
        "currency_id", "explode(sequence(rate_date, last_day)) AS day", "rate"
    )


def reporting_currency_snapshot(
    ledger: DataFrame,
    accounts: DataFrame,
    atms: DataFrame,
    quotes: DataFrame,
    end_date: date,
) -> DataFrame:
    """Build the monthly snapshot of known accounts in the reporting currency, including inactive months.

    Balances are converted at the month's closing rate, so they change with the rate even without account activity.
    Each transaction is converted at its daily rate and rounded; those without a rate only add to `unconverted_count`.
    """
    rates = daily_rates(quotes, end_date)
    postings = with_atm_flag(
        ledger.filter(on_or_before("transaction_date", end_date)), atms
    )
    transactions = deduplicate_transactions(
        postings, "date(transaction_date) AS day", "amount", "is_atm"
    )
    monthly_totals = (
        join_salted(
            transactions,
            accounts.select("account_id", "currency_id"),
            ["account_id"],
            like=ledger,
        )
        .join(rates, ["currency_id", "day"], "left")
        .withColumn("converted", multiply_money("amount", "rate"))
        .groupBy("account_id", "currency_id", expr("last_day(day) AS date_key"))
        .agg(
            expr("sum(amount) AS net"),
            *(
                expr(f"nvl(sum(converted) FILTER (WHERE {cond}), 0) AS {flow}")
                for flow, cond in _FLOWS.items()
            ),
            expr("count_if(amount != 0 AND rate IS NULL) AS unconverted_count"),
        )
    )
    flows = [*_FLOWS, "unconverted_count"]
    return (
        fill_missing_periods(
            with_balance(monthly_totals),
            ["account_id"],
            "date_key",
            "month",
            end_date,
            flows,
        )
        .join(
            rates.toDF("currency_id", "date_key", "closing_rate"),
            ["currency_id", "date_key"],
            "left",
        )
        .withColumn(
            "reporting_balance", multiply_money("current_balance", "closing_rate")
        )
        .select(
            "account_id",
            "date_key",
            "currency_id",
            "current_balance",
            "closing_rate",
            "reporting_balance",
            *flows,
        )
    )
