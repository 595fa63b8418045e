"""String comparison and normalization."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_replace, rtrim, upper


def normalize_label(column: str) -> Column:
    """Normalize a label for grouping by uppercasing it and trimming trailing spaces."""
    return upper(rtrim(column))


def matches_label(column: str, label: str) -> Column:
    """Check whether `column` equals `label`, ignoring case and trailing spaces."""
    return col(column).rlike(rf"(?iu)\A{re.escape(label.rstrip(' '))} *\z")


def extract_digits(column: str) -> Column:
    """Extract the digits 0-9 from a formatted number, preserving leading zeros. Return null if there are none."""
    return nullif(regexp_replace(column, "[^0-9]", ""), lit(""))
