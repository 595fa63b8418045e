"""Build employees from person records, distributed evenly over seniority levels, locations and departments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import upper

from starmart.operators.keyed_loads import full_load
from starmart.operators.numbering import number_rows, ntile_from_row_number, with_ntile
from starmart.payroll.lookups import DEPARTMENTS, SENIORITY_LEVELS
from starmart.payroll.tables import EMPLOYEE
from starmart.sources.warehouse import Warehouse

SYSTEM_USER_ID = 1
NUM_LOCATIONS = 190


def exclude_system_user(people: DataFrame) -> DataFrame:
    """Filter out the system user account."""
    return people.filter(f"person_id > {SYSTEM_USER_ID}")


def split_names(people: DataFrame, keep_space: bool = False) -> DataFrame:
    """Split `full_name` at its first space. A name without a space is treated as the last name.

    With `keep_space`, the first name retains the trailing space to match legacy employee tables.
    """
    space_position = "locate(' ', full_name)"
    return people.selectExpr(
        "*",
        f"left(full_name, {space_position} - {0 if keep_space else 1}) AS first_name",
        f"rtrim(substring(full_name, {space_position} + 1)) AS last_name",
    )


def with_assignments(
    employees: DataFrame,
    seniority_levels: int = len(SENIORITY_LEVELS),
    locations: int = NUM_LOCATIONS,
    departments: int = len(DEPARTMENTS),
) -> DataFrame:
    """Assign ntile buckets: location by first name, department by last name and seniority level by `employee_id`.

    `employee_id` must be contiguous from 1, because it is used as a row number to avoid a sort.
    """
    with_location = with_ntile(
        employees, "location_id", locations, [upper("first_name"), "employee_id"]
    )
    ranked, row_count = number_rows(
        with_location, "department_id", [upper("last_name"), "employee_id"]
    )
    return ranked.withColumns(
        {
            "department_id": ntile_from_row_number(
                "department_id", f"{row_count}L", departments
            ),
            "seniority_level_id": ntile_from_row_number(
                "employee_id", f"{row_count}L", seniority_levels
            ),
        }
    )


def load_employees(
    warehouse: Warehouse, people: DataFrame, locations: int = NUM_LOCATIONS
) -> DataFrame:
    """Overwrite the employee table, assigning keys in `person_id` order. Missing or overlong names are quarantined."""
    return full_load(
        warehouse,
        EMPLOYEE,
        split_names(exclude_system_user(people)),
        ["person_id"],
        finish=lambda employees: with_assignments(employees, locations=locations),
    )
