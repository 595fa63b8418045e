from datetime import date

import pytest

from starmart.dates.dimension import (
    DIM_DATE,
    add_missing_days,
    copy_calendar,
    days_between,
    days_of_years,
    build_date_dimension,
)
from starmart.operators.integrity import IntegrityError
from tests.support import make_df, collect_sorted


def test_week_numbers_at_year_boundary(spark):
    days = make_df(spark, "date_key date", [(date(2000, 12, 31),), (date(2021, 1, 1),)])
    assert collect_sorted(
        build_date_dimension(days),
        "year",
        "weekday",
        "week_of_year",
        "iso_week_of_year",
        "month_year",
    ) == [
        (2000, 1, 54, 52, "Dec2000"),
        (2021, 6, 1, 53, "Jan2021"),
    ]


def test_adds_only_missing_days_and_preserves_existing_holidays(spark, warehouse):
    holidays = make_df(
        spark, "date_key date, holiday_text string", [(date(2024, 1, 1), "New Year")]
    )
    add_missing_days(
        warehouse, days_between(spark, date(2024, 1, 1), date(2024, 1, 2)), holidays
    )
    extended_days = days_between(spark, date(2023, 12, 31), date(2024, 1, 2))
    calendar = add_missing_days(warehouse, extended_days)
    assert collect_sorted(calendar, "day", "is_holiday", "holiday_text") == [
        (1, True, "New Year"),
        (2, False, None),
        (31, False, None),
    ]
    assert (
        add_missing_days(warehouse, extended_days).inputFiles() == calendar.inputFiles()
    )


def test_copy_calendar_maps_columns_by_position_and_rejects_invalid_input(
    spark, warehouse
):
    calendar = build_date_dimension(
        days_between(spark, date(2024, 2, 28), date(2024, 3, 1))
    )
    copy_calendar(warehouse, calendar.toDF(*(f"c{n}" for n in range(28))))
    for invalid_df in (calendar.union(calendar), calendar.replace("March", None)):
        with pytest.raises(IntegrityError):
            copy_calendar(warehouse, invalid_df)
    assert collect_sorted(warehouse.table(DIM_DATE).read()) == collect_sorted(calendar)


def test_out_of_range_year_raises(spark):
    with pytest.raises(Exception, match="cannot hold the year 10000"):
        days_of_years(
            spark.sql("SELECT make_date(10000, 1, 1) AS day"), "day"
        ).collect()
