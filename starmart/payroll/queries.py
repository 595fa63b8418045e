"""Payroll job entry points that read from a directory of source tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.keyed_loads import (
    append_with_surrogate_keys,
    delete_rows,
    truncate,
    validate_and_assign_keys,
)
from starmart.operators.reshape import union_by_name
from starmart.payroll import employees, reports, salaries
from starmart.session import run_concurrently
from starmart.sources.raw import Sources
from starmart.sources.warehouse import Table, Warehouse


def load_hr_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load and return the payroll employees with their assignments."""
    return employees.load_employees(
        Warehouse.scratch(spark), Sources(spark, source_dir)["people"]
    )


def salary_gross_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum and maximum booked gross pay and the number of rows outside the expected range."""
    return reports.summarize_gross_range(Sources(spark, source_dir)["salaries"])


def salary_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bookings whose net pay differs from the sum of its components."""
    return reports.find_unreconciled_salaries(Sources(spark, source_dir)["salaries"])


def vacation_by_employee_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return booked vacation days per person and year, ranked in descending order."""
    return reports.yearly_vacation(Sources(spark, source_dir)["salaries"], "person_id")


def payroll_grid_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the missing or duplicated months in each person's payroll bookings."""
    return reports.find_salary_month_gaps(Sources(spark, source_dir)["salaries"])


def payroll_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each person's yearly gross pay with its year-over-year growth and percentile."""
    return reports.compute_year_over_year(Sources(spark, source_dir)["salaries"])
