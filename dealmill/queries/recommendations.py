"""Queries for rule-based and model-based deal and category recommendations.

Model-based queries log their evaluation metrics on held-out data.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealmill.learning import categoriser, recommenders, segments
from dealmill.operators import suggestions
from dealmill.operators.affinity import usable_interactions
from dealmill.operators.subscriptions import valid_events
from dealmill.queries.catalogue import current_deals
from dealmill.queries.search import attach_user_location
from dealmill.sources.tables import read_table

_log = logging.getLogger(__name__)


def _read_usable_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_interactions(read_table(spark, data_dir, "interactions"))


def nearby_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest in-store deals within 25 km of each geocoded user."""
    users = attach_user_location(spark, data_dir)
    return suggestions.find_nearby_deals(users, current_deals(spark, data_dir))


def personalised_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five active deals per user from their highest-affinity categories."""
    catalogue = current_deals(spark, data_dir)
    return suggestions.recommend_personalised_deals(
        _read_usable_interactions(spark, data_dir), catalogue
    )


def similar_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each liked deal, find the ten deals most often liked by the same users."""
    return suggestions.find_similar_deals(_read_usable_interactions(spark, data_dir))


def _recommend_with_model(
    model_cls: type,
    interactions: DataFrame,
    rating_fn: Callable[[DataFrame], DataFrame],
    item_col: str,
    top_k: int,
) -> DataFrame:
    train_ratings, test_ratings = map(
        rating_fn, recommenders.split_by_last_day(interactions)
    )
    recommendations, metrics = recommenders.recommend_and_evaluate(
        model_cls, train_ratings, test_ratings, top_k
    )
    _log.info("Recommendations by %s on the held-out day: %s", item_col, metrics)
    return recommendations.toDF("user_id", "position", item_col, "score")


def recommend_categories_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new categories per user, training on affinity scores before the latest day."""
    interactions = _read_usable_interactions(spark, data_dir)
    rating_fn = recommenders.category_ratings
    return _recommend_with_model(
        recommenders.NeighbourModel, interactions, rating_fn, "category", 5
    )


def recommend_deals_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new deals per user.

    The model is trained on views, favorites and purchases before the latest day.
    """
    deal_interactions = _read_usable_interactions(spark, data_dir).filter(
        "deal_id is not null"
    )
    return _recommend_with_model(
        recommenders.AspectModel,
        deal_interactions,
        recommenders.deal_ratings,
        "deal_id",
        10,
    )


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current deal's category, training on the text of deals with valid labels."""
    categories = read_table(spark, data_dir, "categories")
    predictions, accuracy = categoriser.predict_categories(
        current_deals(spark, data_dir), categories
    )
    _log.info("Category accuracy on the test deals: %s", accuracy)
    return predictions


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subscriber to one of ten segments based on their preferences."""
    return segments.segment_shoppers(
        valid_events(read_table(spark, data_dir, "subscriptions"))
    )
