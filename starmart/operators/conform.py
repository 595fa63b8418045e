"""Row validation against a declared schema, which Parquet does not enforce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType, VarcharType

REJECT_REASONS_COLUMN = "reject_reasons"


class ValidationRule(NamedTuple):
    """A validation rule for one column. `broken` is a SQL predicate that is true when the rule is violated."""

    column: str
    name: str
    broken: str


def build_schema_rules(df: DataFrame, schema: StructType) -> list[ValidationRule]:
    """Build validation rules for the columns of `schema` that are present in `df`.

    The rules are `missing` for `NOT NULL`, `too_long` for `varchar(n)` (measured in code points), and `overflow`
    for values that cannot be cast to the declared type (`wrong_type` if the source column is a string).
    """
    source_types = {field.name: field.dataType for field in df.schema}
    rules = []
    for field in schema:
        name = field.name
        if name not in source_types:
            continue
        if not field.nullable:
            rules.append(ValidationRule(name, "missing", f"{name} IS NULL"))
        if isinstance(field.dataType, VarcharType):
            rules.append(
                ValidationRule(
                    name, "too_long", f"length({name}) > {field.dataType.length}"
                )
            )
        elif field.dataType != source_types[name]:
            cast_fails = f"{name} IS NOT NULL AND try_cast({name} AS {field.dataType.simpleString()}) IS NULL"
            rules.append(
                ValidationRule(
                    name,
                    (
                        "wrong_type"
                        if isinstance(source_types[name], StringType)
                        else "overflow"
                    ),
                    cast_fails,
                )
            )
    return rules


def with_reject_reasons(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add `reject_reasons`: every broken rule, like `color:missing,size:too_long`; empty for a sound row."""
    reasons = "".join(
        f", if({rule.broken}, '{rule.column}:{rule.name}', null)" for rule in rules
    )
    return df.withColumn(REJECT_REASONS_COLUMN, expr(f"concat_ws(','{reasons})"))


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` against `schema` and add `reject_reasons`. Input values are left unchanged."""
    return with_reject_reasons(df, build_schema_rules(df, schema))


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that pass every rule."""
    return validated.filter(f"{REJECT_REASONS_COLUMN} = ''").drop(REJECT_REASONS_COLUMN)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that violate at least one rule, with their reject reasons."""
    return validated.filter(f"{REJECT_REASONS_COLUMN} != ''")


def count_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Count quarantined rows per column and rule, both in total and where that rule is the only one violated."""
    return (
        rejects.selectExpr(
            f"explode(split({REJECT_REASONS_COLUMN}, ',')) AS reason",
            REJECT_REASONS_COLUMN,
        )
        .groupBy(
            expr("split_part(reason, ':', 1) AS column_name"),
            expr("split_part(reason, ':', 2) AS rule"),
        )
        .agg(
            expr("count(*) AS rejected_count"),
            expr(f"count_if(reason = {REJECT_REASONS_COLUMN}) AS sole_reason_count"),
        )
    )


def count_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Count violations per column and rule, with the maximum value length for `too_long` violations."""
    result_structs = ", ".join(
        f"""named_struct(
            'column_name', '{rule.column}', 'rule', '{rule.name}', 'broken', {rule.broken},
            'length', {f"length({rule.column})" if rule.name == "too_long" else "int(null)"})"""
        for rule in rules
    )
    return (
        df.selectExpr(f"inline(array({result_structs}))")
        .filter("broken")
        .groupBy("column_name", "rule")
        .agg(expr("count(*) AS violation_count"), expr("max(length) AS max_length"))
    )
