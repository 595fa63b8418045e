from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from starmart.bank.fact import audit_fact, roll_up_fact, slice_fact
from starmart.bank.tables import DIM_CUSTOMER, DIM_EMPLOYEE, FACT_ACCOUNT_MONTHLY
from starmart.cli import main
from starmart.dates.dimension import DIM_DATE, days_between, build_date_dimension
from starmart.definitions import read_sql_definition
from starmart.operators.integrity import IntegrityError
from starmart.plans.bank_load import load_bank
from starmart.sources.raw import Sources
from starmart.sources.warehouse import Warehouse
from tests.support import (
    parse_ts,
    get_executed_plan,
    collect_sorted,
    run_sql,
    write_sources,
)


@pytest.fixture(scope="module")
def bank(spark, odd_dir, tmp_path_factory):
    """Load the bank mart with a calendar that covers only 2023."""
    root = str(tmp_path_factory.mktemp("bank"))
    main(
        [
            "bank-load",
            "--source",
            odd_dir,
            "--warehouse",
            root,
            "--years",
            "2023",
            "2023",
        ]
    )
    return Warehouse(spark, root)


@pytest.fixture(scope="module")
def fact(bank):
    return bank.table(FACT_ACCOUNT_MONTHLY).read()


def test_calendar_filters_months_without_changing_balances(fact, odd_dir):
    expected = run_sql(
        odd_dir,
        f"FROM ({read_sql_definition('load_fact_account_monthly')}) WHERE year(date_key) = 2023",
    )
    assert collect_sorted(fact, *fact.columns[1:]) == collect_sorted(
        expected, *fact.columns[1:]
    )


def test_missing_city_quarantines_customer_but_drops_employee(spark, bank, odd_dir):
    sources = Sources(spark, odd_dir)

    def collect_processed_ids(spec, key):
        return collect_sorted(
            bank.table(spec)
            .read()
            .select(key)
            .union(bank.quarantine(spec).read().select(key))
        )

    employees_with_city = sources["bank_employees"].join(sources["cities"], "city_id")
    assert collect_processed_ids(DIM_CUSTOMER, "customer_id") == collect_sorted(
        sources["bank_customers"], "customer_id"
    )
    assert collect_processed_ids(DIM_EMPLOYEE, "employee_id") == collect_sorted(
        employees_with_city, "employee_id"
    )


def test_overflowing_month_is_quarantined_with_exact_balance(bank):
    rejected_df = bank.quarantine(FACT_ACCOUNT_MONTHLY).read().filter("account_id = 2")
    assert collect_sorted(
        rejected_df.selectExpr("date_key", "string(current_balance)", "reject_reasons")
    ) == [
        (
            date(2023, 5, 31),
            "19999999999999999.98",
            "current_balance:overflow,inflow_amount:overflow",
        )
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("account_details_key", 1),
        ("customer_key", 999),
        ("currency_key", 3),
        ("employee_key", 999),
        ("account_key", 0),
        ("date_key", date(2024, 1, 31)),
    ],
)
def test_audit_detects_key_violations(bank, fact, column, value):
    with pytest.raises(IntegrityError, match=column):
        audit_fact(bank, fact.withColumn(column, lit(value)))


def test_slices_by_key_and_by_attribute(bank, fact):
    active_keys = [
        key
        for (key,) in collect_sorted(
            bank.table(DIM_CUSTOMER).read().filter("is_active"), "customer_key"
        )
    ]
    expected = collect_sorted(
        fact.filter("currency_key = 2 AND month(date_key) > 9").filter(
            col("customer_key").isin(active_keys)
        )
    )
    assert expected
    assert (
        collect_sorted(
            slice_fact(
                bank, currency=2, customer=col("is_active"), date=expr("quarter = 4")
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="branch"):
        slice_fact(bank, branch=1)


def test_key_filters_are_pushed_down(bank):
    plan = get_executed_plan(slice_fact(bank, account=1, date=date(2023, 1, 31)))
    assert (
        "EqualTo(account_key,1)" in plan
        and "PartitionFilters: [isnotnull(date_key" in plan
    )


def test_yearly_rollup_sums_monthly_flows_and_uses_december_balance(fact):
    monthly_df, yearly_df = (
        roll_up_fact(fact, period, [], date(2023, 12, 31))
        for period in ("month", "year")
    )
    expected_df = monthly_df.groupBy("currency_key").agg(
        max_by("closing_balance", "period_end"), F.sum("outflow_amount")
    )
    assert collect_sorted(
        yearly_df, "currency_key", "closing_balance", "outflow_amount"
    ) == collect_sorted(expected_df)


def test_cli_slices_stored_fact_without_source(spark, bank, odd_dir, tmp_path):
    filters = [
        "--currency",
        "1",
        "--customer",
        "is_active",
        "--employee",
        "1",
        "--account",
        "1",
        "--date",
        "month > 6",
    ]
    main(
        [
            "slice-fact",
            "--warehouse",
            bank.root,
            "--output",
            str(tmp_path / "slice"),
            *filters,
        ]
    )
    actual_df = spark.read.parquet(str(tmp_path / "slice")).drop("account_details_key")
    predicate = (
        "account_id = 1 AND date_key BETWEEN DATE '2023-07-01' AND DATE '2023-12-31'"
    )
    expected = collect_sorted(
        run_sql(
            odd_dir,
            f"FROM ({read_sql_definition('fact_with_source_ids')}) WHERE {predicate}",
        ),
        *actual_df.columns,
    )
    assert expected and collect_sorted(actual_df) == expected


def test_interrupted_reload_or_failed_audit_keeps_customer_keys_consistent(
    spark, warehouse, tmp_path
):
    def make_sources(*balances: tuple[int, int]) -> Sources:
        # All personal data is synthetic.
        source_dir = write_sources(
            tmp_path / str(len(balances)),
            cities=[(1, "Ost", "North", 5)],
            currencies=[(1,)],
            bank_employees=[
                {"employee_id": 1, "first_name": "Cy", "last_name": "Ek", "city_id": 1}
            ],
            bank_customers=[
                (n, "Bo", "Ek", None, None, None, None, None, True, 1)
                for n, _ in balances
            ],
            bank_accounts=[(n, None, None, n, 1, 1) for n, _ in balances],
            ledger=[
                (
                    n * 10 + month,
                    n,
                    parse_ts(f"2024-0{month}-05"),
                    Decimal(amount * (month - 1)),
                    None,
                    parse_ts("2024-03-01"),
                )
                for n, amount in balances
                for month in (1, 2)
            ],
        )
        return Sources(spark, source_dir)

    def get_customer_10_balances() -> list[tuple]:
        df = slice_fact(warehouse, customer=col("customer_id") == 10)
        return collect_sorted(df, "customer_key", "date_key", "current_balance")

    # The calendar starts after the January transactions and ends mid-February, after the February transactions.
    calendar = build_date_dimension(
        days_between(spark, date(2024, 1, 10), date(2024, 2, 10))
    )
    load_bank(make_sources((10, 100), (20, 999)), warehouse, calendar)
    assert get_customer_10_balances() == [(1, date(2024, 2, 29), 100)]
    assert collect_sorted(warehouse.table(DIM_DATE).read(), "date_key")[-2:] == [
        (date(2024, 2, 10),),
        (date(2024, 2, 29),),
    ]

    updated_sources = make_sources((5, 1), (10, 100), (20, 999))
    with pytest.raises(ConnectionError):
        load_bank(
            updated_sources,
            warehouse,
            calendar,
            after_dimensions=Mock(side_effect=ConnectionError),
        )
    with pytest.raises(IntegrityError), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "starmart.plans.bank_load.audit_fact",
            lambda mart, fact: audit_fact(mart, fact.union(fact)),
        )
        load_bank(updated_sources, warehouse, calendar)
    assert get_customer_10_balances() == [(1, date(2024, 2, 29), 100)]
    load_bank(updated_sources, warehouse, calendar)
    assert get_customer_10_balances() == [(2, date(2024, 2, 29), 100)]


def test_load_aborted_after_dimensions_does_not_read_ledger(spark, odd_dir, warehouse):
    ledger = Sources(spark, odd_dir)["ledger"].filter(
        "assert_true(transaction_id IS NULL) IS NULL"
    )
    sources = Sources(spark, odd_dir, {"ledger": ledger})
    calendar = build_date_dimension(
        days_between(spark, date(2023, 1, 1), date(2023, 1, 31))
    )
    with pytest.raises(InterruptedError):
        load_bank(
            sources,
            warehouse,
            calendar,
            after_dimensions=Mock(side_effect=InterruptedError),
        )
