"""Rule-based deal recommendations by proximity, item similarity and category affinity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from dealmill.functions.geo import is_valid_coordinate
from dealmill.operators.affinity import category_scores
from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.moments import latest
from dealmill.operators.proximity import nearest_join
from dealmill.operators.ranking import top_n_per_group
from dealmill.operators.similarity import find_similar_items
from dealmill.session import checkpoint, get_shuffle_partitions

NEARBY_RADIUS_KM = 25.0

_RANKS_PER_ROW = 10_000


def is_in_store() -> Column:
    """Check whether a cleaned deal is in-store with a known location. (0, 0) means unknown."""
    latitude = col("merchant_latitude")
    longitude = col("merchant_longitude")
    has_location = is_valid_coordinate(latitude, longitude) & (
        (latitude != 0) | (longitude != 0)
    )
    return ~col("online") & has_location


def find_nearby_deals(
    users: DataFrame,
    catalogue: DataFrame,
    limit: int = 3,
    radius_km: float = NEARBY_RADIUS_KM,
) -> DataFrame:
    """Return the nearest in-store deals within ``radius_km`` of each active user."""
    user_locations = users.filter("active").select("user_id", "latitude", "longitude")
    in_store_deals = catalogue.filter(is_in_store()).selectExpr(
        "id as deal_id",
        "merchant_id",
        "title",
        "merchant_latitude as latitude",
        "merchant_longitude as longitude",
    )
    nearest = nearest_join(user_locations, in_store_deals, "deal_id", limit, radius_km)
    return nearest.select(
        "user_id", "position", "deal_id", "merchant_id", "title", "distance_km"
    )


def find_similar_deals(valid_actions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each deal's top matches by cosine similarity of user favorites and purchases."""
    positive_actions = valid_actions.filter(
        "action_type != 'view' and deal_id is not null"
    )
    ratings = positive_actions.selectExpr(
        "user_id as user", "deal_id as item", "1 as weight"
    ).distinct()
    return find_similar_items(ratings, limit).selectExpr(
        "item as deal_id",
        "position",
        "other as other_deal_id",
        "overlap as shared_users",
        "similarity",
    )


def join_top_entries(
    requests: DataFrame,
    entries: DataFrame,
    join_keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Join each request to the top ``depth`` entries for its ``join_keys``, ranked by ``order_by``.

    To get k results after excluding n entries, request a depth of n + k. The result is exact, and
    the cost per request scales with its exclusions rather than with the size of the group.
    """
    requests = checkpoint(requests)
    max_depth = requests.agg(F.max("depth")).first()[0] or 0
    ranked = top_n_per_group(entries, join_keys, order_by, max_depth, "rank")
    chunks = requests.withColumn(
        "_from",
        explode(sequence(lit(1), col("depth").cast("int"), lit(_RANKS_PER_ROW))),
    )
    if max_depth > _RANKS_PER_ROW:
        chunks = chunks.repartition(
            get_shuffle_partitions(requests.sparkSession), *chunks.columns
        )
    ranks = expr(f"sequence(_from, int(least(_from + {_RANKS_PER_ROW - 1}, depth)))")
    requested_ranks = chunks.withColumn("rank", explode(ranks))
    joined = join_lookup_table(
        requested_ranks, ranked, [*join_keys, "rank"], requests.columns, "inner"
    )
    return joined.drop("_from", "rank", "depth")


def recommend_personalised_deals(
    valid_actions: DataFrame, catalogue: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top active deals in each user's preferred categories, excluding past purchases."""
    active_deals = checkpoint(
        catalogue.filter(
            col("expires_at") > latest(valid_actions, "event_time")
        ).selectExpr("id as deal_id", "category", "price", "discount_percentage")
    )
    purchases = valid_actions.filter("action_type = 'purchase' and deal_id is not null")
    purchased_deals = purchases.select("user_id", "deal_id").distinct()
    exclusion_counts = (
        Groups.measure(purchases, "deal_id")
        .join(purchased_deals, active_deals.select("deal_id", "category"), ["user_id"])
        .groupBy("user_id", "category")
        .agg(count("*").alias("skipped"))
    )
    requests = (
        category_scores(valid_actions)
        .join(exclusion_counts, ["user_id", "category"], "left")
        .selectExpr(
            "user_id", "category", "score", f"coalesce(skipped, 0) + {limit:d} as depth"
        )
    )
    deal_order = ["-discount_percentage", "price", "deal_id"]
    candidates = join_top_entries(requests, active_deals, ["category"], deal_order)
    unpurchased_deals = candidates.join(
        purchased_deals, ["user_id", "deal_id"], "left_anti"
    )
    return top_n_per_group(
        unpurchased_deals, ["user_id"], ["-score", *deal_order], limit
    ).select(
        "user_id",
        "position",
        "deal_id",
        "category",
        "score",
        "price",
        "discount_percentage",
    )
