"""Entry points for bank jobs that read from a directory of source tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.bank import (
    atm_forecast,
    controls,
    conversion,
    customers,
    dimensions,
    dormancy,
    migration,
    monitoring,
    reports,
    segments,
    snapshot,
    statements,
)
from starmart.bank.locations import read_atm_locations
from starmart.bank.tables import DIM_LEDGER_ACCOUNT
from starmart.dates.dimension import days_between
from starmart.functions.text import matches_label
from starmart.functions.time import in_window
from starmart.operators.joins import join_aggregates
from starmart.session import materialize
from starmart.sources.raw import Sources
from starmart.sources.warehouse import Warehouse

# Default calendar range. LAST_DAY is also the default report date.
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 12, 31)


def load_dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load of the currency dimension and return it."""
    return dimensions.load_currencies(
        Warehouse.scratch(spark), Sources(spark, source_dir)["currencies"]
    )


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load of the customer dimension and return it."""
    sources = Sources(spark, source_dir)
    return dimensions.load_customers(
        Warehouse.scratch(spark), sources["bank_customers"], sources["cities"]
    )


def load_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load of the employee dimension and return it."""
    sources = Sources(spark, source_dir)
    return dimensions.load_employees(
        Warehouse.scratch(spark), sources["bank_employees"], sources["cities"]
    )


def load_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load of the account dimension and return it."""
    return dimensions.load_accounts(
        Warehouse.scratch(spark), Sources(spark, source_dir)["bank_accounts"]
    )


def append_new_dimension_members(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2023, 1, 1), datetime(2024, 1, 1)),
) -> DataFrame:
    """Incrementally load the ledger account dimension: one batch of postings per cutoff, then one for the rest."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for batch, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *cutoffs, None]), start=1
    ):
        postings = sources["ledger"].filter(
            in_window("posted_at", lower_bound, upper_bound)
        )
        dimensions.add_ledger_accounts(
            warehouse, postings, sources["bank_accounts"], batch
        )
    return warehouse.table(DIM_LEDGER_ACCOUNT).read()


def account_monthly_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's month-end balance and monthly inflow, outflow and ATM outflow."""
    sources = Sources(spark, source_dir)
    return snapshot.monthly_snapshot(sources["ledger"], read_atm_locations(sources))


def fact_account_monthly_dense(
    spark: SparkSession, source_dir: str, through: date = LAST_DAY
) -> DataFrame:
    """Return the monthly snapshot with rows filled in for inactive months."""
    return snapshot.dense_snapshot(account_monthly_snapshot(spark, source_dir), through)


def fact_in_reporting_currency(
    spark: SparkSession, source_dir: str, through: date = LAST_DAY
) -> DataFrame:
    """Return the monthly snapshot in the reporting currency, with balances at closing rates and flows at daily rates."""
    sources = Sources(spark, source_dir)
    return conversion.reporting_currency_snapshot(
        sources["ledger"],
        sources["bank_accounts"],
        read_atm_locations(sources),
        sources["exchange_rates"],
        through,
    )


def fact_account_monthly_as_written(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Reproduce the legacy monthly fact table, including its quirks, for migration reconciliation."""
    sources = Sources(spark, source_dir)
    accounts = sources["bank_accounts"].select("account_id")
    calendar = days_between(spark, first_day, last_day)
    return migration.legacy_fact(
        sources["ledger"], accounts, read_atm_locations(sources), calendar
    )


def month_end_cutoff_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return account-months misstated by the legacy load's cutoff at 00:00 on the last day of the month."""
    return migration.misstated_months(Sources(spark, source_dir)["ledger"])


def fact_slice_by_attributes(
    spark: SparkSession,
    source_dir: str,
    customer_is_active: bool = True,
    job_title: str = "Account adviser",
    months: tuple[date, date] = (date(2024, 7, 1), LAST_DAY),
) -> DataFrame:
    """Return monthly account measures filtered by customer status, employee job title and month-end date."""
    sources = Sources(spark, source_dir)
    return reports.slice_by_attributes(
        sources["ledger"],
        sources["bank_accounts"],
        sources["bank_customers"].filter(col("is_active") == customer_is_active),
        sources["bank_employees"].filter(matches_label("job_title", job_title)),
        months,
    )


def fact_period_rollup(
    spark: SparkSession, source_dir: str, through: date = LAST_DAY
) -> DataFrame:
    """Roll up balances and flows per currency by month, quarter, half-year and year."""
    sources = Sources(spark, source_dir)
    return reports.period_rollup(
        sources["ledger"],
        sources["bank_accounts"],
        read_atm_locations(sources),
        through,
    )


def customer_quarter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's quarterly balance and flows per currency."""
    sources = Sources(spark, source_dir)
    return reports.customer_quarterly_totals(
        sources["ledger"], sources["bank_accounts"]
    )


def employee_half_year_portfolio(
    spark: SparkSession, source_dir: str, through: date = LAST_DAY
) -> DataFrame:
    """Rank employees by portfolio balance per currency and half-year."""
    sources = Sources(spark, source_dir)
    return reports.employee_portfolios(
        sources["ledger"], sources["bank_accounts"], sources["bank_employees"], through
    )


def region_flow_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate flows per currency by customer region and year, with all subtotals."""
    sources = Sources(spark, source_dir)
    return reports.region_flows(
        sources["ledger"],
        sources["bank_accounts"],
        sources["bank_customers"],
        sources["cities"],
    )


def channel_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly outflow by location type."""
    sources = Sources(spark, source_dir)
    return reports.channel_mix(
        sources["ledger"],
        sources["bank_accounts"],
        sources["bank_locations"],
        sources["location_types"],
    )


def top_customers_by_atm_outflow(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Return the top customers by ATM outflow per currency and year."""
    sources = Sources(spark, source_dir)
    return reports.top_atm_customers(
        sources["ledger"],
        sources["bank_accounts"],
        sources["bank_customers"],
        read_atm_locations(sources),
        places,
    )


def account_balance_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign accounts to balance deciles within each currency."""
    sources = Sources(spark, source_dir)
    return reports.balance_deciles(sources["ledger"], sources["bank_accounts"])


def first_transaction_per_account_month(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return the earliest transaction per account and month."""
    sources = Sources(spark, source_dir)
    return statements.first_transactions(sources["ledger"], sources["bank_accounts"])


def transaction_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each transaction with the account's running balance."""
    return statements.running_balances(Sources(spark, source_dir)["ledger"])


def average_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average, minimum and maximum daily balance per account and month."""
    return statements.average_daily_balances(Sources(spark, source_dir)["ledger"])


def overdraft_interest_accrual(
    spark: SparkSession,
    source_dir: str,
    through: date = LAST_DAY,
    monthly_percent: Decimal = Decimal(1),
) -> DataFrame:
    """Restate monthly balances with compound interest charged on overdrawn months."""
    return statements.balances_with_interest(
        Sources(spark, source_dir)["ledger"], through, monthly_percent
    )


def overdraft_breach_spells(
    spark: SparkSession, source_dir: str, report_date: date = LAST_DAY
) -> DataFrame:
    """Return each run of consecutive days on which an account exceeded its overdraft limit."""
    sources = Sources(spark, source_dir)
    return monitoring.find_overdraft_breaches(
        sources["ledger"], sources["bank_accounts"], report_date
    )


def dormant_accounts(
    spark: SparkSession,
    source_dir: str,
    since: date = date(2024, 7, 1),
    report_date: date = LAST_DAY,
) -> DataFrame:
    """Return accounts with no recent transactions, with their remaining balances."""
    sources = Sources(spark, source_dir)
    return monitoring.find_dormant_accounts(
        sources["ledger"],
        sources["bank_accounts"],
        sources["bank_customers"],
        since,
        report_date,
    )


def double_postings(
    spark: SparkSession, source_dir: str, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return duplicate postings booked under a new transaction ID."""
    return monitoring.find_duplicate_postings(
        Sources(spark, source_dir)["ledger"], within
    )


def atm_rolling_day_outflow(
    spark: SparkSession, source_dir: str, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each ATM withdrawal with the account's ATM outflow over the trailing `window`."""
    sources = Sources(spark, source_dir)
    return monitoring.rolling_atm_outflow(
        sources["ledger"], read_atm_locations(sources), window
    )


def unusual_account_months(
    spark: SparkSession, source_dir: str, min_months: int = 6, threshold: int = 5
) -> DataFrame:
    """Return outlier months in which an account's spend was far above its median."""
    return monitoring.find_outlier_months(
        Sources(spark, source_dir)["ledger"], min_months, threshold
    )


def ledger_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gap-free surrogate keys to transactions in chronological order."""
    return controls.assign_transaction_keys(Sources(spark, source_dir)["ledger"])


def ledger_control_totals(
    spark: SparkSession,
    source_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute control totals that account for every ledger row."""
    sources = Sources(spark, source_dir)
    return controls.control_totals(
        sources["ledger"], sources["bank_accounts"], first_day, last_day
    )


def ledger_audit_sample(
    spark: SparkSession, source_dir: str, per_stratum: int = 50, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of transactions, stratified by currency and year."""
    sources = Sources(spark, source_dir)
    return controls.audit_sample(
        sources["ledger"], sources["bank_accounts"], per_stratum, seed
    )


def account_segments(
    spark: SparkSession, source_dir: str, segment_count: int = 4, seed: int = 42
) -> DataFrame:
    """Return each account's behavioural features and assigned segment."""
    sources = Sources(spark, source_dir)
    return segments.with_segments(
        segments.build_account_features(sources["ledger"], read_atm_locations(sources)),
        segment_count,
        seed,
    )


def account_dormancy_model(
    spark: SparkSession, source_dir: str, half_end: date = date(2024, 6, 30)
) -> DataFrame:
    """Predict the probability that each active account has no transactions in the next half-year."""
    return dormancy.score_dormancy(Sources(spark, source_dir)["ledger"], half_end)


def atm_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2024, 10, 1),
    days: int = 28,
    freak_day_factor: float | None = 3,
) -> DataFrame:
    """Forecast the number of withdrawals per ATM and day."""
    sources = Sources(spark, source_dir)
    return atm_forecast.forecast_withdrawals(
        sources["ledger"], read_atm_locations(sources), start, days, freak_day_factor
    )


def customer_link_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of customers linked by shared national ID or phone numbers."""
    sources = Sources(spark, source_dir)
    return customers.find_linked_groups(
        sources["bank_customers"], sources["bank_accounts"]
    )


def customer_record_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer record with the merged dimension member it resolves to."""
    sources = Sources(spark, source_dir)
    matches = materialize(customers.match_records(sources["bank_customers"]))
    members = customers.merge_records(
        sources["bank_customers"], sources["cities"], matches
    )
    return join_aggregates(matches, members, ["member_id"])
