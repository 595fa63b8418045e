"""Generate monthly salary rows and apply the business rules for pay and leave."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starmart.operators.portions import get_partition_count

# Standard monthly gross pay range (inclusive) and default rates.
GROSS_RANGE = (30_000, 60_000)
NET_RATE = Decimal("0.9")
REGULAR_RATE = Decimal("0.8")


def build_salary_grid(employees: DataFrame, years: range, seed: int) -> DataFrame:
    """Generate one row per employee and month of `years`, with a random integer gross in `GROSS_RANGE` and no leave.

    Gross pay is derived from a hash of the seed and row key, so it is deterministic across task retries and rebuilds.
    Employee ids are contiguous from 1, and so is `salary_id`, which is computed from them without a sort.
    """
    min_gross, max_gross = GROSS_RANGE
    spark = employees.sparkSession
    # Limit rows per task, because a write partitioned by year first sorts each task's rows in memory.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_partition_count(spark, employees.count() * len(years) * 12),
    )
    return (
        employees.selectExpr(
            "employee_id",
            f"posexplode(array({', '.join(map(str, years))})) AS (year_index, year)",
        )
        # Range-partition before the 12x explode, so that each task writes to few year partitions.
        .repartitionByRange(num_partitions, "year", "employee_id")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .selectExpr(
            f"((employee_id - 1) * {len(years)} + year_index) * 12 + month AS salary_id",
            "employee_id",
            "month",
            "year",
            f"""cast({min_gross} + pmod(xxhash64({seed}L, employee_id, year, month), {max_gross - min_gross + 1})
                AS decimal(18,2)) AS gross_amount""",
            "0 AS vacation_days",
            "0 AS sick_leave_days",
        )
    )


def with_pay_components(
    salaries: DataFrame,
    net_rate: Decimal = NET_RATE,
    regular_rate: Decimal = REGULAR_RATE,
) -> DataFrame:
    """Derive net from gross and regular pay from net, each rounded to cents.

    The remainder is bonus in odd months and overtime in even months, so the components always sum exactly to net.
    """
    return (
        salaries.withColumn(
            "net_amount", (col("gross_amount") * lit(net_rate)).cast("decimal(18,2)")
        )
        .withColumn(
            "regular_work_amount",
            (col("net_amount") * lit(regular_rate)).cast("decimal(18,2)"),
        )
        .withColumns(
            {
                "bonus_amount": expr(
                    "cast(if(month % 2 = 1, net_amount - regular_work_amount, 0) AS decimal(18,2))"
                ),
                "overtime_amount": expr(
                    "cast(if(month % 2 = 0, net_amount - regular_work_amount, 0) AS decimal(18,2))"
                ),
            }
        )
    )


def with_leave(salaries: DataFrame, id_column: str) -> DataFrame:
    """Apply the leave rules in order, using `id_column` to vary the leave days per employee."""
    period_expr = "(int(month) + year)"
    bucket_expr = f"nvl(try_add({id_column}, {period_expr}) % 5, bigint((cast({id_column} AS decimal(20,0)) + {period_expr}) % 5))"
    with_base_vacation = _update_where(
        salaries, "month IN (7, 12)", {"vacation_days": "10"}
    )
    with_extra_vacation = _update_where(
        with_base_vacation,
        f"{bucket_expr} = 1",
        {"vacation_days": f"vacation_days + {id_column} % 2"},
    )
    return _update_where(
        with_extra_vacation,
        f"{bucket_expr} = 2",
        {
            "vacation_days": f"vacation_days + {id_column} % 3",
            "sick_leave_days": f"{id_column} % 8",
        },
    )


def _update_where(
    df: DataFrame, condition: str, updates: Mapping[str, str]
) -> DataFrame:
    """Update columns on the rows matching `condition`. Chained updates run in a single pass over the data."""
    return df.withColumns(
        {
            column: expr(f"if({condition}, {value}, {column})")
            for column, value in updates.items()
        }
    )
