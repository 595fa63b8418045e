"""Management reports by period, customer, employee, region and channel.

Amounts are never added across currencies, and balances never across time. Each report reduces the ledger to
one row per account and period before it joins anything to it, so a busy account cannot skew a join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, row_number

from starmart.bank.ledger import (
    FLOWS,
    MONTH_END,
    YEAR,
    flow_aggregates,
    deduplicate_transactions,
    filter_atm_withdrawals,
)
from starmart.bank.locations import with_channel
from starmart.bank.snapshot import monthly_flows, monthly_turnover, with_balance
from starmart.functions.money import type_preserving_sums
from starmart.functions.time import (
    PERIOD_MONTHS,
    enclosing_periods,
    month_index,
    on_or_before,
    period_end,
)
from starmart.operators.joins import join_salted
from starmart.operators.numbering import with_descending_rank, with_ntile
from starmart.operators.reshape import aggregate_grouping_sets
from starmart.operators.series import fill_missing_periods, running_total

_AMOUNTS = ("inflow_amount", "outflow_amount")


def slice_by_attributes(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    months: tuple[date, date],
) -> DataFrame:
    """Monthly figures of the accounts that belong to one of `customers` and one of `employees`.

    `months` bounds `date_key`. Other accounts and later transactions are dropped before anything is shuffled;
    earlier months only after the running sum, so that filtering never changes a balance.
    """
    chosen = accounts.join(customers, "customer_id", "left_semi").join(
        employees, "employee_id", "left_semi"
    )
    owners = ["customer_id", "employee_id", "currency_id"]
    so_far = ledger.filter(on_or_before("transaction_date", months[1]))
    theirs = join_salted(
        so_far, chosen.select("account_id"), ["account_id"], "left_semi"
    )
    return (
        with_balance(monthly_turnover(theirs))
        .filter(col("date_key").between(*months))
        .join(chosen.select("account_id", *owners), "account_id")
        .select(
            "account_id",
            "date_key",
            *owners,
            "current_balance",
            "inflow_amount",
            "outflow_amount",
        )
    )


def period_rollup(
    ledger: DataFrame, accounts: DataFrame, atms: DataFrame, through: date
) -> DataFrame:
    """Balance, flows and active accounts per currency for every month, quarter, half and year to `through`."""
    # An account counts once per period, in its first active month there. These counts add up like flows.
    newcomers = {
        f"first_in_{period}": expr(
            f"count_if(NOT month div {length} <=> month_before div {length})"
        )
        for period, length in PERIOD_MONTHS.items()
    }
    account_months = (
        monthly_flows(ledger.filter(on_or_before("transaction_date", through)), atms)
        .withColumn("month", month_index("date_key"))
        .withColumn(
            "month_before",
            lag("month").over(Window.partitionBy("account_id").orderBy("month")),
        )
        .join(accounts.select("account_id", "currency_id"), "account_id")
    )
    currency_months = (
        account_months.groupBy("currency_id", "date_key")
        .agg(
            *type_preserving_sums(account_months, "net", *FLOWS),
            *(count.alias(name) for name, count in newcomers.items()),
        )
        .withColumn(
            "balance", running_total(expr("nvl(net, 0)"), ["currency_id"], "date_key")
        )
    )
    all_months = fill_missing_periods(
        currency_months,
        ["currency_id"],
        "date_key",
        "month",
        through,
        [*FLOWS, *newcomers],
    )
    newcomers_of_type = " ".join(
        f"WHEN '{period}' THEN first_in_{period}" for period in PERIOD_MONTHS
    )
    return (
        all_months.select("*", enclosing_periods("date_key"))
        .groupBy("currency_id", "period_type", "period_end")
        .agg(
            expr("max_by(balance, date_key) AS closing_balance"),
            expr(f"sum(CASE period_type {newcomers_of_type} END) AS active_accounts"),
            *type_preserving_sums(all_months, *FLOWS),
        )
    )


def customer_quarterly_totals(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each customer's balance and flows per currency and active quarter, with the balance a year before."""
    group = ["customer_id", "currency_id"]
    by_account = _aggregate_by_account_period(ledger, "quarter", "quarter_end").join(
        accounts, "account_id"
    )
    quarters = by_account.groupBy(*group, "quarter_end").agg(
        *type_preserving_sums(by_account, *_AMOUNTS),
        expr("count(*) AS active_accounts"),
    )
    by_month = Window.partitionBy(*group).orderBy("month")

    def balance(months_back: int) -> Column:
        by_then = by_month.rangeBetween(Window.unboundedPreceding, -months_back)
        return (
            expr("sum(inflow_amount + outflow_amount)")
            .over(by_then)
            .cast("decimal(28,2)")
        )

    return quarters.withColumn("month", month_index("quarter_end")).select(
        *group,
        "quarter_end",
        balance(0).alias("closing_balance"),
        "inflow_amount",
        "outflow_amount",
        "active_accounts",
        balance(12).alias("balance_year_ago"),
    )


def employee_portfolios(
    ledger: DataFrame, accounts: DataFrame, employees: DataFrame, through: date
) -> DataFrame:
    """The balance that each employee looks after per currency and half-year, ranked among the employees."""
    group = ["employee_id", "currency_id"]
    halves = (
        _aggregate_by_account_period(
            ledger.filter(on_or_before("transaction_date", through)), "half", "half_end"
        )
        .join(accounts.filter("employee_id IS NOT NULL"), "account_id")
        .groupBy(*group, "half_end")
        .agg(
            expr("cast(sum(net) AS decimal(28,2)) AS net_flow"),
            expr("count(DISTINCT customer_id) AS active_customers"),
        )
        .withColumn("closing_balance", running_total("net_flow", group, "half_end"))
    )
    portfolios = (
        fill_missing_periods(
            halves, group, "half_end", "half", through, ["net_flow", "active_customers"]
        )
        .join(employees, "employee_id")
        .select(
            *group,
            "half_end",
            "job_title",
            "closing_balance",
            "net_flow",
            "active_customers",
        )
    )
    return with_descending_rank(
        portfolios,
        "balance_rank",
        "closing_balance",
        row_id="employee_id",
        partition_by=["currency_id", "half_end"],
    )


def region_flows(
    ledger: DataFrame, accounts: DataFrame, customers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Flows and active customers per currency by the customer's region and year, with all subtotals."""
    measures = ["transaction_count", *_AMOUNTS]
    by_account = _aggregate_by_account_period(ledger, "year", "year_end").join(
        accounts, "account_id"
    )
    regions = customers.join(cities, "city_id").select("customer_id", "region")
    by_customer = (
        by_account.groupBy("customer_id", "currency_id", expr("year(year_end) AS year"))
        .agg(*type_preserving_sums(by_account, *measures))
        .join(regions, "customer_id", "left")
    )
    levels = {
        "region_year": ["currency_id", "region", "year"],
        "region": ["currency_id", "region"],
        "year": ["currency_id", "year"],
        "total": ["currency_id"],
    }
    active_customers = expr("count(DISTINCT customer_id) AS active_customers")
    return aggregate_grouping_sets(
        by_customer,
        levels,
        active_customers,
        *type_preserving_sums(by_customer, *measures),
    ).select(
        "currency_id",
        "level",
        "region",
        "year",
        "transaction_count",
        "active_customers",
        *_AMOUNTS,
    )


def channel_mix(
    ledger: DataFrame,
    accounts: DataFrame,
    locations: DataFrame,
    location_types: DataFrame,
) -> DataFrame:
    """Each currency's monthly outflow split by the type of location, with each type's share."""
    measures = ["outflow_transactions_quantity", "outflow_amount"]
    payments = deduplicate_transactions(
        ledger.filter("amount < 0"), MONTH_END, "amount", "location_id"
    )
    by_account = (
        with_channel(payments, locations, location_types)
        .groupBy("account_id", "date_key", "channel")
        .agg(*flow_aggregates(*measures))
        .join(accounts, "account_id")
    )
    month_total = F.sum("outflow_amount").over(
        Window.partitionBy("currency_id", "date_key")
    )
    return (
        by_account.groupBy("currency_id", "date_key", "channel")
        .agg(
            *type_preserving_sums(by_account, *measures),
            expr("count(*) AS account_count"),
        )
        .withColumn(
            "outflow_share",
            col("outflow_amount").cast("double") / month_total.cast("double"),
        )
    )


def top_atm_customers(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    atms: DataFrame,
    places: int,
) -> DataFrame:
    """The customers who withdrew most at ATMs in each currency and year."""
    by_account = (
        deduplicate_transactions(filter_atm_withdrawals(ledger, atms), YEAR, "amount")
        .groupBy("account_id", "year")
        .agg(
            expr("count(*) AS withdrawal_count"),
            expr("sum(amount) AS outflow_amount_atm"),
        )
        .join(accounts, "account_id")
    )
    measures = ["withdrawal_count", "outflow_amount_atm"]
    # With a filter on the row number, each task passes only its own best rows on to the window.
    most_first = Window.partitionBy("currency_id", "year").orderBy(
        "outflow_amount_atm", "customer_id"
    )
    return (
        by_account.groupBy("customer_id", "currency_id", "year")
        .agg(*type_preserving_sums(by_account, *measures))
        .join(customers, "customer_id")
        .withColumn("place", row_number().over(most_first))
        .filter(f"place <= {places}")
        .select(
            "currency_id",
            "year",
            "place",
            "customer_id",
            "first_name",
            "last_name",
            *measures,
        )
    )


def balance_deciles(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's balance and its tenth, from the lowest, among the accounts in its currency."""
    totals = (
        deduplicate_transactions(ledger, "amount")
        .groupBy("account_id")
        .agg(expr("sum(amount) AS balance"))
    )
    balances = accounts.join(totals, "account_id", "left").selectExpr(
        "account_id", "currency_id", "nvl(balance, 0) AS balance"
    )
    tiled = with_ntile(
        balances, "decile", 10, ["balance", "account_id"], partition_by=["currency_id"]
    )
    return tiled.withColumn("decile", col("decile").cast("int"))


def _aggregate_by_account_period(
    ledger: DataFrame, period: str, period_column: str
) -> DataFrame:
    """One row of totals per account and period with a transaction."""
    return (
        deduplicate_transactions(ledger, MONTH_END, "amount")
        .groupBy("account_id", period_end("date_key", period).alias(period_column))
        .agg(
            expr("count(*) AS transaction_count"),
            expr("nvl(sum(amount), 0) AS net"),
            *flow_aggregates(*_AMOUNTS),
        )
    )
