"""Conversions between numbers and decimal strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, regexp_replace, when

# Stricter than a cast, which also accepts '1d', '0x1p3' and 'Infinity'.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def decimal_text(number: Column) -> Column:
    """Format a double as its shortest fixed-point string, with at least one decimal place."""
    text = number.cast("string")
    # 340 decimal places cover the last significant digit of the smallest double.
    fixed_point = regexp_replace(format_string("%.340f", number), r"(?<!\.)0++\z", "")
    return when(text.contains("E"), fixed_point).otherwise(text)
