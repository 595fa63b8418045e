"""Check that partition sizes stay bounded as tables grow, even with few shuffle partitions configured."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.bank.controls import control_totals
from starmart.bank.ledger import MONTH_END, deduplicate_transactions
from starmart.bank.snapshot import (
    _salt_transactions,
    calendar_snapshot,
    dense_snapshot,
    aggregate_flows_by_month,
    merge_months,
    monthly_snapshot,
    monthly_turnover,
)
from starmart.operators.portions import ROWS_PER_TASK, repartition_by_row_count
from starmart.payroll.salaries import build_salary_grid
from starmart.session import materialize_as_table
from starmart.streaming.journals import SeenTransactions
from tests.support import (
    assert_same_table,
    get_executed_plan,
    collect_sorted,
    get_partition_sizes,
)

TARGET_PARTITION_ROWS = 500
NUM_ACCOUNTS = 8000
NUM_TRANSACTIONS = 3 * NUM_ACCOUNTS


@pytest.fixture(scope="module")
def cramped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK, str(TARGET_PARTITION_ROWS))
    return session


@pytest.fixture(scope="module")
def ledger(cramped):
    """Return a ledger with a 1.00 deposit per account in each of three months, plus 100 duplicates."""
    df = cramped.range(NUM_TRANSACTIONS + 100).selectExpr(
        f"id % {NUM_TRANSACTIONS} AS transaction_id",
        f"id % {NUM_ACCOUNTS} AS account_id",
        f"make_timestamp_ntz(2024, int(transaction_id div {NUM_ACCOUNTS}) + 1, 5, 0, 0, 0) AS transaction_date",
        "cast(1 AS decimal(18,2)) AS amount",
        "xxhash64(transaction_id) AS location_id",
        "transaction_date AS posted_at",
    )
    return materialize_as_table(df)


def assert_partition_sizes(
    sizes: list[int], total_rows: int, target_rows: int = TARGET_PARTITION_ROWS
) -> None:
    assert sum(sizes) == total_rows and max(sizes) < 2 * target_rows


def test_small_input_is_not_repartitioned(cramped):
    df = cramped.range(10)
    assert repartition_by_row_count(df, "id") is df


def test_checkpointed_join_is_repartitioned_by_actual_row_count(cramped):
    joined = cramped.range(8000).join(cramped.range(8000), "id").checkpoint()
    assert repartition_by_row_count(joined, "id").rdd.getNumPartitions() == max(
        16, cramped.sparkContext.defaultParallelism
    )


def test_large_batch_is_deduplicated_in_bounded_partitions(ledger, warehouse):
    seen = SeenTransactions(warehouse, "test", "month")
    seen.admit(ledger.filter("transaction_id < 50"), 0)
    rows_per_file = seen.admit(ledger, 1).groupBy("_metadata.file_path").count()
    assert_partition_sizes(
        [size for _, size in rows_per_file.collect()], NUM_TRANSACTIONS - 50
    )


def test_balances_are_restated_in_bounded_partitions(ledger):
    months = ledger.filter("account_id >= 100").selectExpr(
        "account_id", "last_day(posted_at) date_key", "amount net"
    )
    snapshot = Mock()
    merge_months(snapshot, months, load=1)
    restate = snapshot.merge.call_args.args[1]
    restated = restate(months.withColumnRenamed("net", "current_balance"))
    assert_partition_sizes(
        get_partition_sizes(restated.filter("current_balance = 1 + month(date_key)")),
        NUM_TRANSACTIONS - 300,
    )


def test_control_totals_detect_duplicates_in_bounded_partitions(cramped, ledger):
    accounts = cramped.range(NUM_ACCOUNTS).selectExpr(
        "id AS account_id", "1L AS currency_id"
    )
    totals = control_totals(ledger, accounts, date(2024, 1, 1), date(2024, 2, 29))
    [num_partitions] = re.findall(
        r"Exchange hashpartitioning\(transaction_id[^)]*, (\d+)\)",
        get_executed_plan(totals),
    )
    assert NUM_TRANSACTIONS / int(num_partitions) < 2 * TARGET_PARTITION_ROWS
    counts = totals.groupBy("disposition").agg(F.sum("row_count"))
    assert collect_sorted(counts) == [
        ("copy", 100),
        ("inflow", 2 * NUM_ACCOUNTS),
        ("outside_calendar", NUM_ACCOUNTS),
    ]


@pytest.mark.parametrize("staff", [400, 1200])
def test_salary_grid_is_built_in_bounded_partitions(cramped, staff):
    employees = cramped.range(1, staff + 1).toDF("employee_id")
    assert_partition_sizes(
        get_partition_sizes(build_salary_grid(employees, range(2001, 2003), seed=1)),
        staff * 24,
    )


def test_hot_account_transactions_are_deduplicated_in_bounded_partitions(ledger):
    assert_partition_sizes(
        get_partition_sizes(
            deduplicate_transactions(ledger.withColumn("account_id", lit(7)), "amount")
        ),
        NUM_TRANSACTIONS,
    )


def test_running_balances_are_computed_in_bounded_partitions(cramped, ledger):
    snapshot = monthly_snapshot(ledger, cramped.range(1).toDF("location_id"))
    assert_partition_sizes(
        get_partition_sizes(snapshot.filter("current_balance = month(date_key)")),
        NUM_TRANSACTIONS,
    )


def test_idle_months_are_forward_filled_in_bounded_partitions(cramped, ledger):
    dense = dense_snapshot(
        monthly_snapshot(ledger, cramped.range(1).toDF("location_id")),
        date(2024, 6, 30),
    )
    forward_filled = dense.filter(
        "current_balance = least(month(date_key), 3) AND is_idle = (month(date_key) > 3)"
    )
    assert_partition_sizes(
        get_partition_sizes(forward_filled),
        2 * NUM_TRANSACTIONS,
        2 * TARGET_PARTITION_ROWS,
    )


def build_monthly_aggregates(ledger):
    """Return the DataFrame of each job that aggregates transactions by account and month, keyed by job name."""
    atms = ledger.sparkSession.range(1).toDF("location_id")
    calendar = ledger.sparkSession.sql("SELECT date'2024-01-05'")
    return {
        "dense": dense_snapshot(monthly_snapshot(ledger, atms), date(2024, 6, 30)),
        "calendar": calendar_snapshot(ledger, atms, calendar),
        "turnover": monthly_turnover(ledger),
        "flows": aggregate_flows_by_month(
            ledger.selectExpr("*", MONTH_END, "location_id <=> 0 AS is_atm")
        ),
    }


@pytest.mark.parametrize("job", ["dense", "calendar", "turnover", "flows"])
def test_monthly_aggregates_are_computed_in_bounded_partitions(ledger, job):
    shuffles = re.findall(
        r"Exchange hashpartitioning\([^)]*, (\d+)\)",
        get_executed_plan(build_monthly_aggregates(ledger)[job]),
    )
    assert NUM_TRANSACTIONS / min(map(int, shuffles)) < 2 * TARGET_PARTITION_ROWS
    assert len(shuffles) == 2


def test_salting_distributes_hot_account_month_across_partitions(ledger):
    skewed = ledger.withColumns(
        {"account_id": lit(7), "transaction_date": lit(date(2024, 1, 5))}
    )
    assert_partition_sizes(
        get_partition_sizes(_salt_transactions(materialize_as_table(skewed))),
        NUM_TRANSACTIONS,
    )


@pytest.mark.parametrize("job", ["dense", "calendar", "turnover", "flows"])
def test_repartitioning_preserves_monthly_aggregates(spark, cramped, job):
    """Cover a hot key (account 0), all-null amounts (account 1), duplicates, zero amounts and invalid rows."""

    def run_job(session):
        df = session.range(9000).selectExpr(
            "id % 8000 AS transaction_id",
            "if(transaction_id % 2 = 0, 0, nullif(transaction_id % 401, 2)) AS account_id",
            "timestamp_ntz'2024-01-01' + make_dt_interval(int(nullif(transaction_id % 223, 9))) AS transaction_date",
            "cast(if(account_id = 1, null, nullif(transaction_id % 11 - 5, 3) / 4) AS decimal(18,2)) AS amount",
            "nullif(transaction_id % 3, 2) AS location_id",
        )
        return build_monthly_aggregates(df)[job].toArrow()

    assert_same_table(run_job(cramped), run_job(spark))
