"""Table definitions for the bank mart's star schema."""

from starmart.functions.time import year_month
from starmart.sources.warehouse import TableSpec

DIM_CURRENCY = TableSpec(
    "dimension/dim_currency",
    """currency_key bigint NOT NULL, currency_id bigint NOT NULL, code varchar(100), name varchar(100),
    short_name varchar(20), country_name varchar(100)""",
    surrogate_key="currency_key",
    business_key=("currency_id",),
)

DIM_CUSTOMER = TableSpec(
    "dimension/dim_customer",
    """customer_key bigint NOT NULL, customer_id bigint NOT NULL, first_name varchar(100) NOT NULL,
    last_name varchar(100) NOT NULL, gender varchar(1), national_id_number varchar(15), date_of_birth date,
    region_name varchar(100), phone_number varchar(200), is_active boolean NOT NULL,
    city_name varchar(50) NOT NULL, region varchar(50) NOT NULL, population int""",
    surrogate_key="customer_key",
    business_key=("customer_id",),
)

DIM_EMPLOYEE = TableSpec(
    "dimension/dim_employee",
    """employee_key bigint NOT NULL, employee_id bigint NOT NULL, first_name varchar(100) NOT NULL,
    last_name varchar(100) NOT NULL, national_id_number varchar(50), job_title varchar(50), date_of_birth date,
    marital_status varchar(1), gender varchar(1), hire_date date, city_name varchar(50) NOT NULL,
    region varchar(50) NOT NULL, population int""",
    surrogate_key="employee_key",
    business_key=("employee_id",),
)

DIM_ACCOUNT = TableSpec(
    "dimension/dim_account",
    """account_key bigint NOT NULL, account_id bigint NOT NULL, account_number varchar(20),
    allowed_overdraft decimal(18,2)""",
    surrogate_key="account_key",
    business_key=("account_id",),
)

# Accounts referenced by the ledger, including inferred members not yet in the account master.
DIM_LEDGER_ACCOUNT = TableSpec(
    "dimension/dim_ledger_account",
    """account_key bigint NOT NULL, account_id bigint NOT NULL, account_number string,
    allowed_overdraft decimal(18,2), is_inferred boolean NOT NULL, added_in_batch int NOT NULL""",
    surrogate_key="account_key",
    business_key=("account_id",),
)

FACT_ACCOUNT_MONTHLY = TableSpec(
    "fact/fact_account_monthly",
    """account_details_key bigint NOT NULL, customer_key bigint NOT NULL, currency_key bigint NOT NULL,
    employee_key bigint NOT NULL, account_key bigint NOT NULL, date_key date NOT NULL,
    current_balance decimal(18,2),
    inflow_transactions_quantity bigint NOT NULL, inflow_amount decimal(18,2) NOT NULL,
    outflow_transactions_quantity bigint NOT NULL, outflow_amount decimal(18,2) NOT NULL,
    outflow_transactions_quantity_atm bigint NOT NULL, outflow_amount_atm decimal(18,2) NOT NULL""",
    surrogate_key="account_details_key",
    business_key=("account_key", "date_key"),
    partition_by="date_key",
)

# Legacy fact table superseded by FACT_ACCOUNT_MONTHLY: one row per transaction, with its month's flows as integers.
FACT_LEGACY = TableSpec(
    "fact/fact_account_legacy",
    """transaction_id bigint NOT NULL, customer_key bigint NOT NULL, currency_key bigint NOT NULL,
    employee_key bigint NOT NULL, account_key bigint NOT NULL, date_key date NOT NULL,
    current_balance decimal(18,2),
    inflow_transactions_quantity int NOT NULL, inflow_amount int NOT NULL,
    outflow_transactions_quantity int NOT NULL, outflow_amount int NOT NULL,
    outflow_transactions_quantity_atm int NOT NULL, outflow_amount_atm int NOT NULL""",
)

# Snapshot updated by scheduled incremental refreshes between full loads.
ACCOUNT_BALANCES = TableSpec(
    "fact/account_balances",
    """account_id bigint, date_key date, transaction_count bigint, inflow_amount decimal(28,2),
    outflow_amount decimal(28,2), current_balance decimal(28,2), changed_in_load int, next_date_key date""",
    period=year_month("next_date_key"),
)
