"""Load the bank's dimension tables. Full loads quarantine rows that violate the declared schema."""

from pyspark.sql import DataFrame

from starmart.bank.tables import (
    DIM_ACCOUNT,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_LEDGER_ACCOUNT,
)
from starmart.operators.keyed_loads import append_new_members, full_load
from starmart.sources.warehouse import Warehouse


def load_currencies(warehouse: Warehouse, currencies: DataFrame) -> DataFrame:
    """Overwrite the currency dimension, assigning surrogate keys in id order."""
    return full_load(warehouse, DIM_CURRENCY, currencies, ["currency_id"])


def load_customers(
    warehouse: Warehouse, customers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Overwrite the customer dimension. Customers without a matching city are quarantined."""
    return full_load(
        warehouse, DIM_CUSTOMER, with_city(customers, cities, "left"), ["customer_id"]
    )


def load_employees(
    warehouse: Warehouse, employees: DataFrame, cities: DataFrame
) -> DataFrame:
    """Overwrite the employee dimension. Employees without a matching city are dropped, not quarantined."""
    return full_load(
        warehouse, DIM_EMPLOYEE, with_city(employees, cities, "inner"), ["employee_id"]
    )


def load_accounts(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Overwrite the account dimension, assigning surrogate keys in id order."""
    members = accounts.select("account_id", "account_number", "allowed_overdraft")
    return full_load(warehouse, DIM_ACCOUNT, members, ["account_id"])


def add_ledger_accounts(
    warehouse: Warehouse, postings: DataFrame, accounts: DataFrame, batch_id: int
) -> int:
    """Append accounts first referenced in `postings` and return the number added.

    Accounts missing from `accounts` become inferred members with null attributes, so their postings still get a key.
    """
    account_ids = postings.select("account_id").dropna().distinct()
    members = account_ids.join(
        accounts.selectExpr("*", "true AS is_known"), "account_id", "left"
    ).selectExpr(
        "account_id",
        "account_number",
        "allowed_overdraft",
        "is_known IS NULL AS is_inferred",
        f"{batch_id} AS added_in_batch",
    )
    return append_new_members(warehouse.table(DIM_LEDGER_ACCOUNT), members)


def with_city(persons: DataFrame, cities: DataFrame, how: str) -> DataFrame:
    """Add `city_name`, `region` and `population` from `cities`, using join type `how`."""
    return persons.join(cities.withColumnRenamed("name", "city_name"), "city_id", how)
