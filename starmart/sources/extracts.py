"""Read and write headerless CSV extracts with positional columns.

An empty field is null and `""` is an empty string. Quotes are escaped by doubling, and quoted values may span lines.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from starmart.operators.conform import (
    ValidationRule,
    filter_accepted,
    filter_rejected,
    build_schema_rules,
    with_reject_reasons,
)
from starmart.session import materialize, run_concurrently
from starmart.sources.warehouse import TableSpec, Warehouse

_CSV_OPTIONS = {
    "escape": '"',
    # Defaults to NUL, which would cause a NUL character before a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, path: str, records_per_file: int = 1_000_000) -> None:
    """Write `df` as CSV to a new directory so that every value round-trips through `read_extract`.

    Multiline CSV files are not splittable, so the number of records per file is capped.
    """
    string_df = df.selectExpr(
        *(f"string({column}) AS {column}" for column in df.columns)
    )
    string_df.write.option("maxRecordsPerFile", records_per_file).csv(
        path, **_CSV_OPTIONS
    )


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract as raw strings using the column names in `schema`, adding reject reasons for any violations.

    A record with too few or too many fields is also preserved in full in `raw_record`.
    """
    records = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in [*schema.names, "raw_record"]),
        columnNameOfCorruptRecord="raw_record",
        multiLine=True,
        # Empty fields are always read as null. The default `nullValue` would also turn quoted empty strings into null.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    rules = [ValidationRule("record", "wrong_field_count", "raw_record IS NOT NULL")]
    for rule in build_schema_rules(records, schema):
        if rule.name == "wrong_type" and (
            pattern := _get_lossless_pattern(schema[rule.column].dataType)
        ):
            rule = rule._replace(
                broken=f"{rule.column} NOT RLIKE '^{pattern}$' OR {rule.broken}"
            )
        rules.append(rule)
    return with_reject_reasons(records, rules)


def land_extract(warehouse: Warehouse, spec: TableSpec, path: str) -> DataFrame:
    """Overwrite a staging table with the extract's valid records, and its quarantine table with the rejected ones."""
    records = materialize(read_extract(warehouse.spark, path, spec.declared))
    staged_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(spec).replace(filter_accepted(records)),
        lambda: warehouse.quarantine(spec).replace(filter_rejected(records)),
    )
    return staged_df


def _get_lossless_pattern(data_type: DataType) -> str | None:
    """Return a regex for strings that cast losslessly to `data_type`, or None if the type has no pattern.

    A cast alone would round `1.005` and accept `2024` as a date.
    """
    date_pattern = "[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
    match data_type:
        case IntegralType():
            return "[+-]?[0-9]+"
        case DecimalType():
            return f"[+-]?[0-9]*([.][0-9]{{0,{data_type.scale}}}0*)?"
        case DateType():
            return date_pattern
        case TimestampNTZType():
            return date_pattern + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6}0*)?"
    return None
