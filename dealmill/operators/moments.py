"""Collect a DataFrame's timestamp bounds and keys as literals for file skipping in later scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

MAX_IN_LIST_VALUES = 10_000


def _collect_timestamp_literal(
    df: DataFrame, agg_expr: Column, offset_seconds: int
) -> Column:
    micros = df.agg(unix_micros(agg_expr) + offset_seconds * 1_000_000).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


def earliest(
    df: DataFrame, time_column: Column | str, offset_seconds: int = 0
) -> Column:
    """Return the minimum timestamp plus ``offset_seconds`` as a literal; null if there is none."""
    return _collect_timestamp_literal(df, F.min(time_column), offset_seconds)


def latest(df: DataFrame, time_column: Column | str, offset_seconds: int = 0) -> Column:
    """Return the maximum timestamp plus ``offset_seconds`` as a literal; null if there is none."""
    return _collect_timestamp_literal(df, F.max(time_column), offset_seconds)


def build_time_range_filter(df: DataFrame, time_column: str) -> Column:
    """Build an inclusive range predicate from the min and max of ``time_column`` in ``df``."""
    bounds = df.agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    return col(time_column).between(
        *(timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    )


def build_in_list_filter(df: DataFrame, key: str) -> Column:
    """Build an IN predicate from the non-null values of ``key``, a bigint or string column.

    Above :data:`MAX_IN_LIST_VALUES` distinct values the predicate is always true, so use it only
    for pruning, not as an exact filter.
    """
    values = [
        value
        for (value,) in df.select(key).dropna().distinct().take(MAX_IN_LIST_VALUES + 1)
    ]
    if not 0 < len(values) <= MAX_IN_LIST_VALUES:
        return lit(bool(values))
    if isinstance(values[0], int):
        # Sending one SQL string to the JVM is much faster than sending thousands of literals.
        return expr(f"`{key}` in ({', '.join(f'{value}L' for value in values)})")
    return col(key).isin(values)
