"""Frequent itemset mining for bundles of categories that are often bought together.

Uses Apriori: only frequent bundles are extended, one category at a time (Agrawal and Srikant, "Fast
algorithms for mining association rules", 1994). Each pass shuffles only partially aggregated
counts, not the baskets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_remove,
    broadcast,
    col,
    concat,
    element_at,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from dealmill.operators.groups import fits_broadcast
from dealmill.operators.stacking import union_by_name
from dealmill.operators.subscriptions import mentioned_categories
from dealmill.session import checkpoint, materialize_to_parquet

MIN_SUPPORT = 0.01
MIN_BASKETS = 5


def _extend_bundles(prefixes: DataFrame) -> DataFrame:
    """Extend each ``bundle`` with each subsequent category in its ``basket``."""
    next_positions = sequence(col("taken") + 1, size("basket"))
    return (
        prefixes.filter(col("taken") < size("basket"))
        .withColumn("taken", explode(next_positions))
        .withColumn(
            "bundle", concat("bundle", array(element_at("basket", col("taken"))))
        )
    )


def frequent_bundles(
    events: DataFrame, min_support: float = MIN_SUPPORT, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return every frequent itemset of two or more categories, with its support and lift.

    A basket is the distinct categories of one event. ``lift`` is the ratio of a bundle's
    ``support`` to its expected support if its categories were bought independently.
    """
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    basket = array_distinct(mentioned_categories()).alias("basket")
    baskets = events.select(basket).filter(size("basket") > 0)
    # Append a null sentinel to every basket to count both categories and baskets in one pass.
    items = baskets.selectExpr("explode(array_append(basket, null)) as category")
    category_counts = checkpoint(items.groupBy("category").count())
    n_baskets = category_counts.agg(F.max("count")).first()[0] or 0
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * n_baskets))

    # At most (mean basket size / min_support) categories are frequent, regardless of event volume.
    frequent_counts = dict(
        sorted(category_counts.dropna().filter(col("count") >= min_count).collect())
    )
    names = lit(list(frequent_counts)).cast("array<string>")
    supports = lit([count / n_baskets for count in frequent_counts.values()]).cast(
        "array<double>"
    )

    # Encode categories as indices into ``names``, and merge equal baskets into one weighted row.
    indices = transform("basket", lambda name: array_position(names, name).cast("int"))
    encoded = baskets.select(sort_array(array_remove(indices, 0)).alias("basket"))
    weighted = checkpoint(encoded.groupBy("basket").agg(F.count("*").alias("weight")))
    empty_bundle = {"bundle": array().cast("array<int>"), "taken": lit(0)}
    prefixes = _extend_bundles(weighted.withColumns(empty_bundle))
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = _extend_bundles(prefixes)
        bundle_counts = candidates.groupBy("bundle").agg(
            F.sum("weight").alias("baskets")
        )
        levels.append(checkpoint(bundle_counts.filter(col("baskets") >= min_count)))
        frequent = levels[-1].select("bundle")
        frequent = broadcast(frequent) if fits_broadcast(frequent) else frequent
        prefixes = materialize_to_parquet(
            candidates.join(frequent, "bundle", "left_semi")
        )

    support = col("baskets") / max(n_baskets, 1)
    expected_support = aggregate(
        "bundle", lit(1.0), lambda acc, index: acc * element_at(supports, index)
    )
    return union_by_name(levels).select(
        transform("bundle", lambda index: element_at(names, index)).alias("bundle"),
        size("bundle").alias("size"),
        "baskets",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )
