"""Build and validate the payroll mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.payroll import reports
from starmart.payroll.bookings import load_bookings
from starmart.payroll.employees import load_employees
from starmart.payroll.lookups import load_lookups
from starmart.payroll.salaries import build_salary_grid, with_pay_components, with_leave
from starmart.payroll.tables import (
    BOOKED_SALARY,
    DEPARTMENT,
    EMPLOYEE,
    LOCATION,
    SALARY,
    SENIORITY_LEVEL,
)
from starmart.session import run_concurrently
from starmart.sources.raw import Sources
from starmart.sources.warehouse import Warehouse

YEARS = range(2001, 2021)


def build_payroll(
    sources: Sources, warehouse: Warehouse, seed: int, years: range = YEARS
) -> DataFrame:
    """Atomically replace the lookup, employee and monthly salary tables, and return the stored salaries.

    The tables are committed only if every row's net amount reconciles with its components. Reports on the gross
    pay range and on vacation days per employee and year are then written.
    """

    def load_tables(staging_warehouse: Warehouse) -> None:
        employees, _ = run_concurrently(
            staging_warehouse.spark,
            lambda: load_employees(staging_warehouse, sources["people"]),
            lambda: load_lookups(
                staging_warehouse, sources["nation"], sources["region"]
            ),
        )
        salary_grid = with_leave(
            with_pay_components(build_salary_grid(employees, years, seed)),
            "employee_id",
        )
        staging_warehouse.table(SALARY).replace(salary_grid, reports.require_reconciled)

    warehouse.replace_together(
        [LOCATION, SENIORITY_LEVEL, DEPARTMENT, EMPLOYEE, SALARY], load_tables
    )
    salaries = warehouse.table(SALARY).read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report("gross_range").replace(
            reports.summarize_gross_range(salaries)
        ),
        lambda: warehouse.report("yearly_vacation").replace(
            reports.yearly_vacation(salaries, "employee_id")
        ),
    )
    return salaries


def load_booked_payroll(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Replace the employee and booked salary tables in one atomic commit, since employee IDs may change."""

    def load_tables(staging_warehouse: Warehouse) -> None:
        load_employees(staging_warehouse, sources["people"])
        load_bookings(staging_warehouse, sources["salaries"])

    warehouse.replace_together([EMPLOYEE, BOOKED_SALARY], load_tables)
    return warehouse.table(BOOKED_SALARY).read()


def run_closing_checks(warehouse: Warehouse) -> DataFrame:
    """Return the gross pay range, unreconciled row count, employee count and vacation day range for each year."""
    salaries = warehouse.table(SALARY).read()
    vacation_totals = salaries.groupBy("employee_id", "year").agg(
        expr("sum(vacation_days) AS vacation_days")
    )
    pay_stats = salaries.groupBy("year").agg(
        expr("min(gross_amount) AS min_gross"),
        expr("max(gross_amount) AS max_gross"),
        expr(f"count_if({reports.NET_LESS_COMPONENTS} != 0) AS unreconciled_rows"),
    )
    vacation_stats = vacation_totals.groupBy("year").agg(
        expr("count(*) AS employee_count"),
        expr("min(vacation_days) AS min_vacation_days"),
        expr("max(vacation_days) AS max_vacation_days"),
    )
    return pay_stats.join(vacation_stats, "year")
