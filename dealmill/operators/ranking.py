"""Top-N selection and deduplication.

``order_by`` is a sequence of column names; a leading ``-`` means descending. Spark applies window
group limits before and after the shuffle, so each map task shuffles at most ``limit`` rows per
group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from dealmill.operators.groups import Groups, sort_columns

_RANK_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in the int column ``rank_col``."""
    if limit <= int(df.sparkSession.conf.get(_RANK_LIMIT_SETTING)):
        window = Window.partitionBy(*group_by).orderBy(*sort_columns(order_by))
        return df.withColumn(rank_col, row_number().over(window)).filter(
            f"{rank_col} <= {limit:d}"
        )
    ranked = Groups.measure(df, *group_by).number(df, order_by, rank_col)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, key, order_by, 1, "_rank").drop("_rank")


def top_n_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with ``position`` as the first column."""
    sort_exprs = sort_columns(order_by)
    # This unpartitioned window runs in a single task, but processes at most ``limit`` rows.
    position = row_number().over(Window.orderBy(*sort_exprs))
    return df.orderBy(*sort_exprs).limit(limit).select(position.alias("position"), "*")
