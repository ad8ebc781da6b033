"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters reuse its result.

    Predicate pushdown inlines projected expressions into each filter, which would parse the same
    text once per filter. Spark cannot push these filters through a generator.
    """
    return explode(array(expr))
