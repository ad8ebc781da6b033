"""User-category affinity scores derived from interactions.

A score is the highest level reached, never a sum. Any interaction reaches the first level and a
favorite the second. The top level requires a purchase at or after a favorite.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from dealmill.functions.times import explode_time_buckets
from dealmill.operators.groups import join_lookup_table
from dealmill.session import checkpoint

# The score of each level in tenths, so that sums are exact.
SCORE_TENTHS = {"view": 1, "favorite": 5, "purchase": 10}
HOT_DEAL_SHARE = 0.01


def usable_interactions(interactions: DataFrame) -> DataFrame:
    """Return views, favorites and purchases with a user, category and time, keeping duplicates."""
    known_actions = interactions.filter(col("action_type").isin(*SCORE_TENTHS))
    valid = known_actions.filter(
        "user_id is not null and category is not null and event_time is not null"
    )
    return valid.select(
        "event_id", "event_time", "user_id", "deal_id", "category", "action_type"
    )


def action_event_time(action: str) -> Column:
    """Return ``event_time`` where ``action_type`` equals ``action``, and null otherwise."""
    return when(col("action_type") == action, col("event_time"))


def action_score_tenths() -> Column:
    """Map a single interaction's ``action_type`` to its score, in tenths."""
    score_map = map_from_arrays(
        lit(list(SCORE_TENTHS)), lit(list(SCORE_TENTHS.values()))
    )
    return try_element_at(score_map, "action_type")


def group_score_tenths() -> Column:
    """Return an aggregate expression for the score of a group of interactions, in tenths."""
    first_favorite = F.min(action_event_time("favorite"))
    last_purchase = F.max(action_event_time("purchase"))
    return (
        when(last_purchase >= first_favorite, SCORE_TENTHS["purchase"])
        .when(first_favorite.isNotNull(), SCORE_TENTHS["favorite"])
        .otherwise(SCORE_TENTHS["view"])
    )


def category_scores(interactions: DataFrame) -> DataFrame:
    """Return each user's ``score`` per category. Duplicate events do not affect the score."""
    return interactions.groupBy("user_id", "category").agg(
        (group_score_tenths() / 10).alias("score")
    )


def affinity_scores(interactions: DataFrame) -> DataFrame:
    """Return each user's ``score`` per category, with the count of distinct ``interactions``."""
    return (
        interactions.drop("deal_id")
        .distinct()
        .groupBy("user_id", "category")
        .agg(
            (group_score_tenths() / 10).alias("score"), count("*").alias("interactions")
        )
    )


def affinity_trends(interactions: DataFrame) -> DataFrame:
    """Sum scores per category by minute and by hour. Each time bucket is scored independently."""
    group_keys = ["grain", "bucket_start", "category"]
    return (
        interactions.drop("deal_id")
        .distinct()
        .select("*", explode_time_buckets("event_time"))
        .groupBy(*group_keys, "user_id")
        .agg(group_score_tenths().alias("tenths"), count("*").alias("interactions"))
        .groupBy(*group_keys)
        .agg(
            (F.sum("tenths") / 10).alias("total_score"),
            count("*").alias("users"),
            F.sum("interactions").alias("interactions"),
        )
    )


def affinity_funnel(interactions: DataFrame) -> DataFrame:
    """Return per-category counts of users reaching each level, and conversion rates to the next."""
    user_scores = interactions.groupBy("category", "user_id").agg(
        group_score_tenths().alias("tenths")
    )
    counts = user_scores.groupBy("category").agg(
        count("*").alias("users"),
        count_if(col("tenths") >= SCORE_TENTHS["favorite"]).alias("fans"),
        count_if(col("tenths") == SCORE_TENTHS["purchase"]).alias("buyers"),
    )
    return counts.selectExpr(
        "*", "fans / users as fan_rate", "try_divide(buyers, fans) as buy_rate"
    )


def hot_deals(interactions: DataFrame, min_share: float = HOT_DEAL_SHARE) -> DataFrame:
    """Return the deals that account for at least ``min_share`` of their category's interactions.

    Counting is cheaper than deduplicating the redelivered events, so ``estimate`` is exact.
    """
    events = (
        interactions.filter("deal_id is not null")
        .select("event_id", "category", "deal_id")
        .distinct()
    )
    counts = checkpoint(
        events.groupBy("category", "deal_id").agg(count("*").alias("estimate"))
    )
    totals = counts.groupBy("category").agg(F.sum("estimate").alias("category_total"))
    with_totals = join_lookup_table(counts, totals, ["category"], ["deal_id"], "inner")
    return with_totals.filter(col("estimate") / col("category_total") >= min_share)
