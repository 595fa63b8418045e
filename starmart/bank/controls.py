"""Audit controls for verifying the completeness and accuracy of a ledger load."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number, xxhash64

from starmart.bank.ledger import YEAR, deduplicate_transactions
from starmart.functions.money import type_preserving_sums
from starmart.operators.joins import join_null_safe, join_salted
from starmart.operators.numbering import number_rows
from starmart.operators.portions import repartition_by_row_count


def assign_transaction_keys(ledger: DataFrame) -> DataFrame:
    """Deduplicate all transactions, valid or not, and assign a gap-free `transaction_key` by date, nulls first."""
    columns = ["transaction_id", "account_id", "transaction_date", "amount"]
    deduplicated = repartition_by_row_count(
        ledger.select(*columns), "transaction_id"
    ).distinct()
    numbered = number_rows(
        deduplicated, "transaction_key", ["transaction_date", "transaction_id"]
    )
    return numbered.rows.select("transaction_key", *columns)


def control_totals(
    ledger: DataFrame, accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return row counts and amounts by posting month, currency and load disposition for the given calendar range.

    Every ledger row is counted exactly once, under the first disposition that applies to it.
    """
    disposition_expr = f"""
        CASE WHEN account_id IS NULL OR transaction_date IS NULL THEN 'incomplete'
             WHEN date(transaction_date) NOT BETWEEN date '{start_date}' AND date '{end_date}' THEN 'outside_calendar'
             WHEN amount > 0 THEN 'inflow'
             WHEN amount < 0 THEN 'outflow'
             ELSE 'no_flow' END"""
    postings = ledger.selectExpr(
        "transaction_id",
        "account_id",
        "amount",
        "last_day(posted_at) AS posted_month",
        f"{disposition_expr} AS fate",
    )
    account_totals = (
        repartition_by_row_count(postings, "transaction_id")
        .groupBy(*postings.columns)
        .agg(expr("count(*) - 1 AS copies"))
        .groupBy("account_id", "posted_month", "fate")
        .agg(
            expr("count(*) AS originals"),
            expr("sum(copies) AS copies"),
            expr("nvl(sum(amount), 0) AS original_amount"),
            expr(
                "cast(nvl(sum(amount * copies) FILTER (WHERE copies > 0), 0) AS decimal(28,2)) AS copied_amount"
            ),
        )
        .join(
            accounts.selectExpr("account_id", "currency_id", "true AS is_known"),
            "account_id",
            "left",
        )
    )
    dispositions = account_totals.selectExpr(
        "posted_month",
        "currency_id",
        """stack(2, if(is_known OR fate = 'incomplete', fate, 'unknown_account'), originals, original_amount,
                    'copy', copies, copied_amount) AS (disposition, row_count, total_amount)""",
    )
    return (
        dispositions.filter("row_count > 0")
        .groupBy("posted_month", "currency_id", "disposition")
        .agg(*type_preserving_sums(dispositions, "row_count", "total_amount"))
    )


def audit_sample(
    ledger: DataFrame, accounts: DataFrame, rows_per_stratum: int, seed: int
) -> DataFrame:
    """Return a stratified random sample of `rows_per_stratum` transactions per currency and year.

    Selects the transactions with the lowest hash of seed and id, so the sample is independent of input
    partitioning and each task only needs to shuffle its local top-k rows.
    """
    stratum_cols = ["currency_id", "year"]
    transactions = deduplicate_transactions(
        ledger, "transaction_date", "amount"
    ).selectExpr("*", YEAR)
    population = join_salted(
        transactions,
        accounts.select("account_id", "currency_id"),
        ["account_id"],
        like=ledger,
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    hash_window = stratum_window.orderBy(
        xxhash64(lit(seed), "transaction_id"), "transaction_id"
    )
    sampled = (
        population.withColumn("place", row_number().over(hash_window))
        .filter(f"place <= {rows_per_stratum}")
        .withColumn("draw", row_number().over(stratum_window.orderBy("transaction_id")))
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        expr("count(*) AS stratum_size")
    )
    return join_null_safe(sampled, stratum_sizes, stratum_cols).select(
        *stratum_cols,
        "draw",
        "stratum_size",
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
    )
