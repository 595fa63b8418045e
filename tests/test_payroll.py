from decimal import Decimal as D

import pytest
from starmart.payroll.employees import split_names
from starmart.payroll.salaries import build_salary_grid, with_pay_components, with_leave
from starmart.plans.payroll_build import build_payroll, run_closing_checks
from tests.support import make_df, collect_sorted


def test_names_split_at_first_space(spark):
    names = make_df(
        spark,
        "full_name string",
        [("Ana Lee ",), ("Ana de Silva",), ("Ana",), (" Ana",), (None,)],
    )
    assert [row[1:] for row in split_names(names).collect()] == [
        ("Ana", "Lee"),
        ("Ana", "de Silva"),
        ("", "Ana"),
        ("", "Ana"),
        (None, None),
    ]
    assert [
        row.first_name for row in split_names(names, keep_space=True).collect()
    ] == ["Ana ", "Ana ", "", " ", None]


def test_pay_components_and_leave_for_one_employee_year(spark):
    base_row = {
        "person_id": 5,
        "year": 2005,
        "gross_amount": D(33_333),
        "vacation_days": 0,
        "sick_leave_days": 0,
    }
    salaries = make_df(
        spark, "salaries", [base_row | {"month": month} for month in range(1, 13)]
    )
    rows = with_leave(with_pay_components(salaries), "person_id").collect()
    assert {(row.net_amount, row.regular_work_amount) for row in rows} == {
        (D("29999.70"), D("23999.76"))
    }
    assert [(row.bonus_amount, row.overtime_amount) for row in rows] == [
        (D("5999.94"), 0),
        (0, D("5999.94")),
    ] * 6
    assert [row.vacation_days for row in rows] == [1, 2, 0, 0, 0, 1, 12, 0, 0, 0, 1, 12]
    assert [row.sick_leave_days for row in rows] == [0, 5, 0, 0, 0, 0, 5, 0, 0, 0, 0, 5]


def test_gross_salary_depends_on_seed_not_partitioning(spark):
    employees = spark.range(1, 6).toDF("employee_id")
    years = range(2001, 2003)
    salaries = collect_sorted(build_salary_grid(employees, years, seed=1))
    assert salaries == collect_sorted(
        build_salary_grid(employees.repartition(3), years, seed=1)
    )
    assert salaries != collect_sorted(build_salary_grid(employees, years, seed=2))


def test_leave_handles_max_bigint_id(spark):
    row = {
        "person_id": 2**63 - 1,
        "year": 2024,
        "month": 1,
        "vacation_days": 0,
        "sick_leave_days": 0,
    }
    leave = with_leave(make_df(spark, "salaries", [row]), "person_id")
    assert collect_sorted(leave, "vacation_days", "sick_leave_days") == [(1, 7)]
