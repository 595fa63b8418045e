"""Data quality checks and reports for booked or generated salary rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead

from starmart.functions.money import type_preserving_sums
from starmart.operators.integrity import assert_no_violations
from starmart.operators.numbering import number_rows, with_cumulative_share
from starmart.operators.reshape import aggregate_grouping_sets
from starmart.payroll.salaries import GROSS_RANGE

NOT_ASSIGNED = 0
NET_LESS_COMPONENTS = (
    "net_amount - regular_work_amount - bonus_amount - overtime_amount"
)


def summarize_gross_range(
    salaries: DataFrame, expected_range: tuple[int, int] = GROSS_RANGE
) -> DataFrame:
    """Return the minimum and maximum gross pay and the number of rows outside `expected_range`."""
    return salaries.selectExpr(
        "min(gross_amount) AS min_gross",
        "max(gross_amount) AS max_gross",
        "count(*) AS row_count",
        f"count_if(gross_amount NOT BETWEEN {expected_range[0]} AND {expected_range[1]}) AS outside_count",
    )


def find_unreconciled_salaries(salaries: DataFrame) -> DataFrame:
    """Return the rows whose net pay is not the sum of regular pay, bonus and overtime, with the difference."""
    return salaries.selectExpr(
        "* EXCEPT (vacation_days, sick_leave_days)",
        f"cast({NET_LESS_COMPONENTS} AS decimal(28,2)) AS difference",
    ).filter("difference != 0")


def require_reconciled(salaries: DataFrame) -> None:
    """Raise `IntegrityError` if `find_unreconciled_salaries` returns any rows."""
    assert_no_violations(
        find_unreconciled_salaries(salaries), "net = regular + bonus + overtime"
    )


def yearly_vacation(salaries: DataFrame, id_column: str) -> DataFrame:
    """Sum vacation days by `id_column` and year; `report_position` ranks the totals in descending order."""
    totals = salaries.groupBy(id_column, "year").agg(
        expr("sum(vacation_days) AS vacation_days")
    )
    return number_rows(
        totals, "report_position", [desc("vacation_days"), id_column, "year"]
    ).rows


def build_cost_cube(salaries: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate yearly pay, leave and headcount by department and seniority level, with subtotals."""
    measures = [
        "gross_amount",
        "net_amount",
        "bonus_amount",
        "overtime_amount",
        "vacation_days",
        "sick_leave_days",
    ]
    dimension_keys = ["department_id", "seniority_level_id"]
    yearly_totals = (
        salaries.groupBy("person_id", "year")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .join(employees.select("person_id", *dimension_keys), "person_id", "left")
        .fillna(NOT_ASSIGNED, dimension_keys)
    )
    grouping_sets = {
        "department_seniority": ["year", *dimension_keys],
        "department": ["year", "department_id"],
        "seniority": ["year", "seniority_level_id"],
        "total": ["year"],
    }
    cube = aggregate_grouping_sets(
        yearly_totals,
        grouping_sets,
        expr("count(*) AS headcount"),
        *type_preserving_sums(yearly_totals, *measures),
    )
    return cube.select("year", "level", *dimension_keys, "headcount", *measures)


def find_salary_month_gaps(salaries: DataFrame) -> DataFrame:
    """Return the months with missing or duplicate salary rows between each person's first and last booked month."""
    monthly_totals = (
        salaries.filter("month BETWEEN 1 AND 12")
        .groupBy("person_id", expr("int(year) * 12 + month - 1 AS booked_month"))
        .agg(expr("count(*) AS row_count"), expr("sum(gross_amount) AS gross_amount"))
        .withColumn(
            "next_booked",
            lead("booked_month").over(
                Window.partitionBy("person_id").orderBy("booked_month")
            ),
        )
    )
    return (
        monthly_totals.selectExpr(
            "*",
            "explode(sequence(booked_month, nvl(next_booked - 1, booked_month))) AS due_month",
        )
        .filter("due_month > booked_month OR row_count > 1")
        .selectExpr(
            "person_id",
            "smallint(floor(due_month / 12)) AS year",
            "smallint(pmod(due_month, 12) + 1) AS month",
            "if(due_month > booked_month, 'missing', 'repeated') AS problem",
            "if(due_month > booked_month, 0, row_count) AS row_count",
            "if(due_month > booked_month, 0, gross_amount) AS gross_amount",
        )
    )


def compute_year_over_year(salaries: DataFrame) -> DataFrame:
    """Compute each person's yearly gross pay, its year-over-year growth and its percentile within the year."""
    previous_year_window = (
        Window.partitionBy("person_id")
        .orderBy(col("year").cast("int"))
        .rangeBetween(-1, -1)
    )
    growth_expr = "if(previous_gross > 0, double(gross_amount - previous_gross) / double(previous_gross), null)"
    yearly_totals = (
        salaries.groupBy("person_id", "year")
        .agg(
            expr("sum(gross_amount) AS gross_amount"),
            # Count distinct months with a bitmask to avoid a second shuffle.
            expr(
                "bit_count(bit_or(if(month BETWEEN 1 AND 12, shiftleft(1, month), 0))) AS months_paid"
            ),
        )
        .withColumn("previous_gross", F.max("gross_amount").over(previous_year_window))
        .withColumn("growth", expr(growth_expr))
    )
    return with_cumulative_share(
        yearly_totals, "pay_percentile", "gross_amount", "person_id", ["year"]
    )
