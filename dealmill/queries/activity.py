"""Queries on user subscriptions, purchases and views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealmill.functions.times import compact_time, display_time, iso_time
from dealmill.operators import affinity, bundles, subscriptions, trends
from dealmill.queries.catalogue import current_deals
from dealmill.queries.search import attach_user_location
from dealmill.sources.tables import read_table


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriptions.valid_events(read_table(spark, data_dir, "subscriptions"))


def _read_usable_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.usable_interactions(read_table(spark, data_dir, "interactions"))


def explode_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid subscription event into one row per category."""
    return subscriptions.mentions(_read_valid_events(spark, data_dir))


def compact_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's time in all formats, and its received time as a compact number."""
    return _read_valid_events(spark, data_dir).select(
        "message_id",
        "sent_time",
        "event_time",
        display_time("event_time").alias("time_text"),
        iso_time("event_time").alias("iso_time"),
        compact_time("received_at").alias("received_time"),
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention count and first-seen time for each category."""
    return subscriptions.category_counts(_read_valid_events(spark, data_dir))


def describe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each purchase with readable timestamps and a list of category labels."""
    categories = read_table(spark, data_dir, "categories")
    formatted = subscriptions.format_purchases(
        _read_valid_events(spark, data_dir), categories
    )
    return formatted.select(
        "message_id", "full_name", "time_text", "iso_time", "categories_text"
    )


def categories_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's categories, ordered by first subscription."""
    return subscriptions.collect_user_categories(_read_valid_events(spark, data_dir))


def users_of_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's subscribers, earliest first."""
    return subscriptions.rank_category_subscribers(_read_valid_events(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per category, by minute and by hour."""
    return subscriptions.estimate_category_reach(_read_valid_events(spark, data_dir))


def purchases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by the state each user is located in."""
    users = attach_user_location(spark, data_dir)
    return subscriptions.aggregate_purchases_by_state(
        _read_valid_events(spark, data_dir), users
    )


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories purchased together, with support and lift."""
    return bundles.frequent_bundles(_read_valid_events(spark, data_dir))


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpired trend counts and purchases as of the latest event time."""
    events = _read_valid_events(spark, data_dir)
    return trends.get_live_activity(events, trends.latest_event_time(events))


def trending_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest category counts for the live trend chart."""
    events = _read_valid_events(spark, data_dir)
    live_trends = trends.get_live_trends(events, trends.latest_event_time(events))
    return trends.build_trending_feed(
        live_trends, read_table(spark, data_dir, "categories")
    )


def purchase_timeline(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = trends.TIMELINE_PHRASES
) -> DataFrame:
    """Format the 15 latest purchases as sentences for the live timeline."""
    events = _read_valid_events(spark, data_dir)
    live_purchases = trends.get_live_purchases(events, trends.latest_event_time(events))
    return trends.build_purchase_timeline(
        live_purchases, read_table(spark, data_dir, "categories"), phrases
    )


def recommend_most_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 20 categories by purchase count over the last 30 seconds."""
    events = _read_valid_events(spark, data_dir)
    as_of = trends.latest_event_time(events)
    recent_trends = trends.get_live_trends(events, as_of, trends.RECOMMENDATION_SECONDS)
    return trends.recommend_categories(
        recent_trends, read_table(spark, data_dir, "categories")
    )


def trending_deal_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three active deals in each category with recent purchases."""
    events = _read_valid_events(spark, data_dir)
    as_of = trends.latest_event_time(events)
    recent_trends = trends.get_live_trends(events, as_of, trends.RECOMMENDATION_SECONDS)
    return trends.recommend_trending_deals(
        recent_trends, current_deals(spark, data_dir), as_of
    )


def affinity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user-category affinity: view 0.1, favorite 0.5, subsequent purchase 1."""
    return affinity.affinity_scores(_read_usable_interactions(spark, data_dir))


def affinity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate affinity scores and interactions per category, by minute and by hour."""
    return affinity.affinity_trends(_read_usable_interactions(spark, data_dir))


def affinity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per category at each funnel stage: view, favorite, subsequent purchase."""
    return affinity.affinity_funnel(_read_usable_interactions(spark, data_dir))


def approx_hot_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals that account for at least 1% of their category's interactions."""
    return affinity.hot_deals(_read_usable_interactions(spark, data_dir))
