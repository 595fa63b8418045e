"""Build, extend and copy the date dimension."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.conform import check_schema, filter_rejected
from starmart.operators.integrity import (
    find_primary_key_violations,
    assert_no_violations,
)
from starmart.operators.reshape import union_by_name
from starmart.sources.warehouse import TableSpec, Warehouse

# Column name -> (declared type, SQL expression). Weeks start on Sunday, except for the ISO week.
_COLUMNS = {
    "date_key": ("date NOT NULL", "date_key"),
    "day": ("smallint NOT NULL", "day(date_key)"),
    "day_suffix": (
        "varchar(2) NOT NULL",
        """CASE WHEN day(date_key) IN (1, 21, 31) THEN 'st' WHEN day(date_key) IN (2, 22) THEN 'nd'
                WHEN day(date_key) IN (3, 23) THEN 'rd' ELSE 'th' END""",
    ),
    "weekday": ("smallint NOT NULL", "dayofweek(date_key)"),
    "week_day_name": ("varchar(10) NOT NULL", "date_format(date_key, 'EEEE')"),
    "is_weekend": ("boolean NOT NULL", "dayofweek(date_key) IN (1, 7)"),
    "is_holiday": ("boolean NOT NULL", "is_holiday IS TRUE"),
    "holiday_text": ("varchar(64)", "holiday_text"),
    "dow_in_month": ("smallint NOT NULL", "(day(date_key) + 6) div 7"),
    "day_of_year": ("smallint NOT NULL", "dayofyear(date_key)"),
    "week_of_month": (
        "smallint NOT NULL",
        "(day(date_key) - dayofweek(date_key) + 13) div 7",
    ),
    "week_of_year": (
        "smallint NOT NULL",
        "(dayofyear(date_key) - dayofweek(date_key) + 13) div 7",
    ),
    "iso_week_of_year": ("smallint NOT NULL", "weekofyear(date_key)"),
    "month": ("smallint NOT NULL", "month(date_key)"),
    "month_name": ("varchar(10) NOT NULL", "date_format(date_key, 'MMMM')"),
    "quarter": ("smallint NOT NULL", "quarter(date_key)"),
    "quarter_name": (
        "varchar(6) NOT NULL",
        "elt(quarter(date_key), 'First', 'Second', 'Third', 'Fourth')",
    ),
    "year": ("int NOT NULL", "year(date_key)"),
    "mmyyyy": ("varchar(6) NOT NULL", "date_format(date_key, 'MMyyyy')"),
    "month_year": ("varchar(7) NOT NULL", "date_format(date_key, 'MMMyyyy')"),
    "first_day_of_month": ("date NOT NULL", "trunc(date_key, 'month')"),
    "last_day_of_month": ("date NOT NULL", "last_day(date_key)"),
    "first_day_of_quarter": ("date NOT NULL", "trunc(date_key, 'quarter')"),
    "last_day_of_quarter": (
        "date NOT NULL",
        "add_months(trunc(date_key, 'quarter'), 3) - 1",
    ),
    "first_day_of_year": ("date NOT NULL", "trunc(date_key, 'year')"),
    "last_day_of_year": ("date NOT NULL", "make_date(year(date_key), 12, 31)"),
    "first_day_of_next_month": ("date NOT NULL", "last_day(date_key) + 1"),
    "first_day_of_next_year": ("date NOT NULL", "make_date(year(date_key) + 1, 1, 1)"),
}

DIM_DATE = TableSpec(
    "dimension/dim_date",
    ", ".join(f"{name} {sql_type}" for name, (sql_type, _) in _COLUMNS.items()),
)


def days_between(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one `date_key` per day from `start_date` to `end_date`, inclusive."""
    return spark.sql(
        f"SELECT explode(sequence(date '{start_date}', date '{end_date}')) AS date_key"
    )


def days_of_years(df: DataFrame, date_column: str) -> DataFrame:
    """Return one `date_key` per day of every year in `date_column`. Years outside 1-9999 raise an error."""
    return _explode_years_to_days(
        df.selectExpr(f"year({date_column}) AS year").dropna().distinct()
    )


def build_date_dimension(
    dates_df: DataFrame, holidays_df: DataFrame | None = None
) -> DataFrame:
    """Build date dimension rows for `dates_df`. `holidays_df` has one `holiday_text` per holiday `date_key`."""
    if holidays_df is None:
        dates_df = dates_df.selectExpr(
            "date_key", "false AS is_holiday", "string(null) AS holiday_text"
        )
    else:
        dates_df = dates_df.join(
            holidays_df.selectExpr("date_key", "true AS is_holiday", "holiday_text"),
            "date_key",
            "left",
        )
    return dates_df.selectExpr(
        *(
            f"cast({_COLUMNS[f.name][1]} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in DIM_DATE.schema
        )
    )


def add_missing_days(
    warehouse: Warehouse, dates_df: DataFrame, holidays_df: DataFrame | None = None
) -> DataFrame:
    """Append any dates in `dates_df` that are missing from the date dimension, and return the full dimension."""
    dim_table = warehouse.table(DIM_DATE)
    missing_df = dates_df.join(dim_table.read(), "date_key", "left_anti")
    if not missing_df.isEmpty():
        dim_table.append(
            build_date_dimension(missing_df, holidays_df), audit=_validate_calendar
        )
    return dim_table.read()


def get_loaded_years(warehouse: Warehouse) -> list[int]:
    """Return the years requested by earlier loads, as recorded in the date dimension's metadata."""
    return warehouse.table(DIM_DATE).notes.get("whole_years", [])


def add_years(warehouse: Warehouse, years: Iterable[int]) -> None:
    """Add all missing dates for `years`. Table metadata tracks the loaded years, so this is usually a no-op."""
    loaded_years = get_loaded_years(warehouse)
    if missing_years := sorted({*years} - {*loaded_years}):
        years_df = warehouse.spark.sql(
            f"SELECT explode(array({', '.join(map(str, missing_years))})) AS year"
        )
        add_missing_days(warehouse, _explode_years_to_days(years_df))
        warehouse.table(DIM_DATE).note(
            whole_years=sorted([*loaded_years, *missing_years])
        )


def copy_calendar(warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    """Overwrite the date dimension with another warehouse's calendar, matching its 28 columns by position."""
    return warehouse.table(DIM_DATE).replace(
        calendar.toDF(*_COLUMNS), audit=_validate_calendar
    )


def _explode_years_to_days(years_df: DataFrame) -> DataFrame:
    checked_year = "if(year BETWEEN 1 AND 9999, year, raise_error('the calendar cannot hold the year ' || year))"
    return years_df.selectExpr(
        f"explode(sequence(make_date({checked_year}, 1, 1), make_date(year, 12, 31))) AS date_key"
    )


def _validate_calendar(calendar: DataFrame) -> None:
    rejected_df = filter_rejected(check_schema(calendar, DIM_DATE.declared)).select(
        "date_key", "reject_reasons"
    )
    assert_no_violations(
        union_by_name(
            [find_primary_key_violations(calendar, ["date_key"]), rejected_df]
        ),
        "the calendar's declaration",
    )
