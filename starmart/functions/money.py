"""Exact decimal arithmetic for monetary amounts. Floating-point types are never used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr


def type_preserving_sums(df: DataFrame, *columns: str) -> list[Column]:
    """Return sums of subtotals that keep each column's name and type; a plain `sum` widens decimals every time."""
    dtypes = dict(df.dtypes)
    return [
        expr(f"cast(sum({column}) AS {dtypes[column]}) AS {column}")
        for column in columns
    ]


def multiply_money(amount: str, factor: str) -> Column:
    """Multiply `amount` by a `factor` of up to six decimal places, rounding once to cents, half away from zero.

    The full product can exceed decimal precision, so the integer and fractional parts are multiplied separately.
    """
    integer_part = f"cast(({factor}) div 1 AS decimal(13,0))"
    fractional_part = f"cast(({factor}) % 1 AS decimal(6,6))"
    return expr(
        f"({amount}) * {integer_part} + round(({amount}) * {fractional_part}, 2)"
    )


def percent_of(amount: str, percent: str) -> Column:
    """Return `percent` percent of `amount`, rounded like `multiply_money`, which is the fallback on overflow."""
    direct_result = expr(f"round(try_multiply({amount}, {percent})) * 0.01BD")
    return coalesce(direct_result, multiply_money(amount, f"({percent}) * 0.01BD"))
