"""Predefined date dimension queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.dates.dimension import add_missing_days, days_of_years
from starmart.sources.raw import Sources
from starmart.sources.warehouse import Warehouse


def dim_date_for_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a date dimension covering every ledger year, so the bank load drops no months from its fact table."""
    dates_df = days_of_years(Sources(spark, source_dir)["ledger"], "transaction_date")
    return add_missing_days(Warehouse.scratch(spark), dates_df)
