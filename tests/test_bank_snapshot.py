from datetime import date, datetime
from decimal import Decimal as D
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.bank.migration import LegacyQuirks, legacy_fact
from starmart.bank.snapshot import dense_snapshot, monthly_snapshot
from starmart.bank.statements import balances_with_interest
from starmart.bank.tables import ACCOUNT_BALANCES
from starmart.dates.dimension import days_between
from starmart.plans.bank_load import BALANCES, merge_postings, refresh_balances
from starmart.sources.run_log import RunLog
from tests.support import parse_ts, make_df, collect_sorted

ATM, BRANCH = 1, 2
JANUARY = date(2020, 1, 31)
FEBRUARY = date(2020, 2, 29)
MARCH = date(2020, 3, 31)


@pytest.fixture(scope="module")
def ledger(spark):
    return make_df(
        spark,
        "ledger",
        [
            (1, 1, parse_ts("2020-01-05 09:00"), D("1000.75"), BRANCH),
            (2, 1, parse_ts("2020-01-10 12:00"), D("-200.50"), ATM),
            (3, 1, parse_ts("2020-01-20 12:00"), D("-50.25"), None),
            (4, 1, parse_ts("2020-01-31 15:00"), D("-100.00"), ATM),
            (5, 1, parse_ts("2020-03-02 08:00"), D("0.00"), BRANCH),
            (6, 1, parse_ts("2020-03-15 08:00"), D("10.99"), ATM),
            (7, 2, parse_ts("2020-02-29 18:00"), D("500.00"), BRANCH),
        ],
    )


@pytest.fixture(scope="module")
def atms(spark):
    return make_df(spark, "location_id bigint", [(ATM,)])


def test_snapshot_includes_full_last_day_and_deduplicates(ledger, atms):
    assert collect_sorted(monthly_snapshot(ledger.union(ledger), atms)) == [
        (1, JANUARY, D("650.00"), 1, D("1000.75"), 3, D("-350.75"), 2, D("-300.50")),
        (1, MARCH, D("660.99"), 1, D("10.99"), 0, 0, 0, 0),
        (2, FEBRUARY, 500, 1, 500, 0, 0, 0, 0),
    ]


def test_idle_months_forward_fill_balance(ledger, atms):
    idle_df = dense_snapshot(monthly_snapshot(ledger, atms), MARCH).filter("is_idle")
    assert collect_sorted(idle_df.drop("is_idle")) == [
        (1, FEBRUARY, 650, *[0] * 6),
        (2, MARCH, 500, *[0] * 6),
    ]


def test_legacy_fact_differs_from_snapshot_only_with_quirks_enabled(
    spark, ledger, atms
):
    accounts = ledger.select("account_id")
    calendar = days_between(spark, date(2020, 1, 1), MARCH)
    assert collect_sorted(
        legacy_fact(ledger, accounts, atms, calendar).drop("transaction_id")
    ) == [
        *[(1, JANUARY, 750, 1, 1000, 2, -250, 1, -200)] * 4,
        *[(1, MARCH, D("660.99"), 1, 10, 0, 0, 0, 0)] * 2,
        (2, FEBRUARY, None, *[0] * 6),
    ]
    no_quirks_df = legacy_fact(
        ledger.union(ledger),
        accounts,
        atms,
        calendar,
        LegacyQuirks(False, False, False, False),
    )
    assert collect_sorted(no_quirks_df) == collect_sorted(
        monthly_snapshot(ledger, atms)
    )


@given(
    movements=st.lists(
        st.tuples(
            st.integers(1, 2),
            st.datetimes(datetime(2019, 11, 1), datetime(2020, 4, 1)),
            st.none() | st.decimals(-999, 999, places=2),
            st.sampled_from([None, ATM, BRANCH]),
        ),
        min_size=10,
    )
)
def test_balance_equals_previous_balance_plus_net_flow(spark, atms, movements):
    snapshot = collect_sorted(
        monthly_snapshot(
            make_df(spark, "ledger", [(n, *m) for n, m in enumerate(movements)]), atms
        )
    )
    for _, monthly_rows in groupby(snapshot, key=lambda row: row[0]):
        previous_balance = 0
        for (
            _,
            _,
            balance,
            _,
            inflow,
            outflow_count,
            outflow,
            withdrawal_count,
            withdrawal_amount,
        ) in monthly_rows:
            assert (balance or 0) == previous_balance + inflow + outflow
            assert (
                withdrawal_count <= outflow_count and outflow <= withdrawal_amount <= 0
            )
            previous_balance = balance or 0


def test_interest_compounds_and_rounds_half_away_from_zero(spark):
    ledger = make_df(
        spark,
        "ledger",
        [
            (1, 1, parse_ts("2020-01-09"), D("-100.20")),
            (2, 1, parse_ts("2020-03-09"), D(200)),
        ],
    )
    assert collect_sorted(
        balances_with_interest(ledger, MARCH, D("2.5")),
        "date_key",
        "interest",
        "closing_balance",
    ) == [
        (JANUARY, D("-2.51"), D("-102.71")),
        (FEBRUARY, D("-2.57"), D("-105.28")),
        (MARCH, 0, D("94.72")),
    ]


def test_refresh_is_idempotent_after_unlogged_merge(spark, warehouse):
    postings = [
        (1, 1, parse_ts("2020-01-05"), D(100), None, parse_ts("2020-01-05")),
        (2, 1, parse_ts("2020-03-05"), D(10), None, parse_ts("2020-03-05")),
        (3, 1, parse_ts("2020-02-05"), D(-1), None, parse_ts("2020-04-05")),
    ]
    sources = {"ledger": make_df(spark, "ledger", postings)}
    refresh_balances(sources, warehouse, parse_ts("2020-02-01"))
    merge_postings(
        sources["ledger"],
        warehouse,
        RunLog(warehouse).begin(BALANCES, parse_ts("2020-04-01")),
    )
    for _ in range(2):
        refresh_balances(sources, warehouse, parse_ts("2020-05-01"))
    balances = warehouse.table(ACCOUNT_BALANCES).read()
    assert collect_sorted(
        balances, "date_key", "transaction_count", "current_balance", "changed_in_load"
    ) == [
        (JANUARY, 1, 100, 1),
        (FEBRUARY, 1, 99, 2),
        (MARCH, 1, 109, 2),
    ]
    assert RunLog(warehouse).entries().count() == 2
