"""Arithmetic on dates and wall-clock timestamps (`timestamp_ntz`).

Several built-in functions convert `timestamp_ntz` values through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. The expressions here avoid those functions.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, inline, lit, struct

# Length of each reporting period in months.
PERIOD_MONTHS = {"month": 1, "quarter": 3, "half": 6, "year": 12}


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def in_window(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether `column` is in the half-open interval `(start, end]`, so adjacent windows have no overlap or gap.

    A bound of None leaves that side unbounded. Null timestamps never match.
    """
    condition = col(column).isNotNull()
    if start is not None:
        condition &= col(column) > timestamp_ntz_literal(start)
    if end is not None:
        condition &= col(column) <= timestamp_ntz_literal(end)
    return condition


def on_or_before(column: str, day: date) -> Column:
    """Check whether a timestamp is at or before the end of `day`. Supports Parquet predicate pushdown."""
    return in_window(column, None, datetime.combine(day, time.max))


def epoch_micros(column: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return expr(
        f"bigint(cast({column} - timestamp_ntz '1970-01-01' AS decimal(20, 6)) * 1000000)"
    )


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"cast(date({column}) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def format_timestamp(column: str) -> Column:
    """Format a timestamp with six fractional digits, e.g. `2024-03-05 07:08:09.000000`."""
    string_expr = f"string({column})"
    return expr(
        f"split_part({string_expr}, '.', 1) || '.' || rpad(split_part({string_expr}, '.', 2), 6, '0')"
    )


def month_index(column: str) -> Column:
    """Return months since the start of year 0, so consecutive months differ by one."""
    return expr(f"year({column}) * 12 + month({column}) - 1")


def year_month(column: str) -> str:
    """Return a SQL expression for a sortable YYYYMM integer, e.g. 202403."""
    return f"year({column}) * 100 + month({column})"


def period_end(column: str, period: str) -> Column:
    """Return the last day of the calendar month, quarter, half or year containing `column`."""
    return expr(
        f"last_day(add_months(date({column}), (12 - month({column})) % {PERIOD_MONTHS[period]}))"
    )


def enclosing_periods(column: str) -> Column:
    """Explode `column` into one (`period_type`, `period_end`) row per reporting period that contains it."""
    periods = (
        struct(
            lit(period).alias("period_type"),
            period_end(column, period).alias("period_end"),
        )
        for period in PERIOD_MONTHS
    )
    return inline(array(*periods))
