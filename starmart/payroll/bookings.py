"""Load payroll bookings into the salary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.operators.conform import (
    REJECT_REASONS_COLUMN,
    ValidationRule,
    filter_accepted,
    filter_rejected,
    with_reject_reasons,
)
from starmart.operators.joins import join_salted
from starmart.operators.keyed_loads import validate_and_assign_keys
from starmart.payroll.reports import NET_LESS_COMPONENTS, require_reconciled
from starmart.payroll.tables import BOOKED_SALARY, EMPLOYEE
from starmart.session import run_concurrently
from starmart.sources.warehouse import Warehouse

_EMPLOYEE_MONTH_KEY = ["year", "employee_id", "month"]
_RULES = [
    ValidationRule("person_id", "no_employee", "employee_id IS NULL"),
    ValidationRule("net_amount", "unreconciled", f"{NET_LESS_COMPONENTS} != 0"),
]


def load_bookings(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Overwrite the salary table with `bookings` aggregated by employee and month, and return it.

    A booking is quarantined if it has no matching employee or its net is not the sum of its components, as are all
    bookings of an employee-month in which a sum overflows. Bookings are not deduplicated, and reversals subtract.
    """
    employees = warehouse.table(EMPLOYEE).read().select("person_id", "employee_id")
    validated = with_reject_reasons(
        join_salted(bookings, employees, ["person_id"], "left"), _RULES
    )
    measures = bookings.drop("salary_id", "person_id", *_EMPLOYEE_MONTH_KEY).columns
    monthly_totals = (
        filter_accepted(validated)
        .groupBy(*_EMPLOYEE_MONTH_KEY)
        .agg(
            *(F.sum(measure).alias(measure) for measure in measures),
            expr("count(*) AS booking_count"),
        )
    )
    salaries, overflowed_totals = validate_and_assign_keys(
        monthly_totals, BOOKED_SALARY, _EMPLOYEE_MONTH_KEY
    )
    rejects = filter_rejected(validated).unionByName(
        filter_accepted(validated).join(
            overflowed_totals.select(*_EMPLOYEE_MONTH_KEY, REJECT_REASONS_COLUMN),
            _EMPLOYEE_MONTH_KEY,
        )
    )
    loaded_salaries, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(BOOKED_SALARY).replace(salaries, require_reconciled),
        lambda: warehouse.quarantine(BOOKED_SALARY).replace(
            rejects.select(*bookings.columns, REJECT_REASONS_COLUMN)
        ),
    )
    return loaded_salaries
