"""Live trend aggregations and the feeds and rankings derived from them.

This module never reads the system clock. The ``as_of`` column supplies the reference time: either
a timestamp literal or :func:`latest_event_time`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    timestamp_seconds,
    unix_seconds,
)

from dealmill.functions.text import pick_phrase
from dealmill.functions.times import compact_time, display_time
from dealmill.operators.moments import latest
from dealmill.operators.ranking import top_n_per_group, top_n_rows
from dealmill.operators.search import BEST_DISCOUNT_ORDER
from dealmill.operators.subscriptions import (
    format_purchases,
    mentions,
    build_purchase_log,
)
from dealmill.operators.taxonomy import with_label

WINDOW_SECONDS = 3
TREND_RETENTION_SECONDS = 120
PURCHASE_RETENTION_SECONDS = 30
RECOMMENDATION_SECONDS = 30
MAX_RECOMMENDED_CATEGORIES = 20
TIMELINE_PHRASES = ("Just bought: ", "Saved on: ", "New finds: ")


def latest_event_time(events: DataFrame) -> Column:
    """Return the maximum ``event_time``, used as the reference time for stored events."""
    return latest(events, "event_time")


def _filter_by_sent_time(events: DataFrame, as_of: Column, seconds: int) -> DataFrame:
    """Filter on the stored ``sent_time``, so that older events are neither read nor parsed."""
    cutoff = timestamp_seconds(unix_seconds(as_of) - (seconds - 1))
    return events.filter(
        col("sent_time").between(compact_time(cutoff), compact_time(as_of))
    )


def filter_by_age(
    df: DataFrame, time_col: str, as_of: Column, seconds: int
) -> DataFrame:
    """Add ``age_seconds`` (``as_of`` minus ``time_col``) and keep ages in ``[0, seconds)``."""
    with_age = df.withColumn(
        "age_seconds", unix_seconds(as_of) - unix_seconds(time_col)
    )
    return with_age.filter(f"age_seconds >= 0 and age_seconds < {seconds:d}")


def count_mentions_by_window(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count ``mentions`` per category and tumbling window, for batch or streaming input."""
    return (
        mentions(events)
        .groupBy(F.window("event_time", f"{window_seconds} seconds"), "category")
        .agg(count("*").alias("mentions"))
        .select(col("window.start").alias("window_start"), "category", "mentions")
    )


def get_live_trends(
    events: DataFrame, as_of: Column, retention_seconds: int = TREND_RETENTION_SECONDS
) -> DataFrame:
    """Return the trend counts within the retention period."""
    counts = count_mentions_by_window(
        _filter_by_sent_time(events, as_of, retention_seconds)
    )
    return filter_by_age(counts, "window_start", as_of, retention_seconds)


def get_live_purchases(
    events: DataFrame,
    as_of: Column,
    retention_seconds: int = PURCHASE_RETENTION_SECONDS,
) -> DataFrame:
    """Return the purchase log rows within the retention period."""
    purchase_log = build_purchase_log(
        _filter_by_sent_time(events, as_of, retention_seconds)
    )
    return filter_by_age(purchase_log, "event_time", as_of, retention_seconds)


def get_live_activity(events: DataFrame, as_of: Column) -> DataFrame:
    """Union live trends and live purchases, with ``kind`` as the discriminator column."""
    trends = get_live_trends(events, as_of).selectExpr(
        "'trend' as kind",
        "category as subject",
        "window_start as row_time",
        "age_seconds",
        "mentions",
    )
    purchases = get_live_purchases(events, as_of).selectExpr(
        "'purchase' as kind",
        "full_name as subject",
        "event_time as row_time",
        "age_seconds",
        "purchased",
    )
    return trends.unionByName(purchases, allowMissingColumns=True)


def build_trending_feed(
    trends: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top trends by recency and then mention count, with labels and display times."""
    latest_trends = top_n_rows(
        trends, ["-window_start", "-mentions", "category"], limit
    )
    time_text = display_time("window_start").alias("time_text")
    return with_label(latest_trends, categories).select(
        "position", time_text, "category", "label", "mentions"
    )


def build_purchase_timeline(
    purchases: DataFrame,
    categories: DataFrame,
    phrases: Sequence[str] = TIMELINE_PHRASES,
    limit: int = 15,
) -> DataFrame:
    """Return the latest purchases, each with a ``comment`` prefixed by one of ``phrases``."""
    latest_purchases = top_n_rows(purchases, ["-event_time", "full_name"], limit)
    comment = concat(pick_phrase(phrases, "full_name", "event_time"), "categories_text")
    return format_purchases(latest_purchases, categories).select(
        "position",
        "full_name",
        "time_text",
        "categories_text",
        comment.alias("comment"),
    )


def most_purchased(
    trends: DataFrame, limit: int = MAX_RECOMMENDED_CATEGORIES
) -> DataFrame:
    """Return the top categories by total ``purchases`` across the given trend counts."""
    totals = trends.groupBy("category").agg(F.sum("mentions").alias("purchases"))
    return top_n_rows(totals, ["-purchases", "category"], limit)


def recommend_categories(trends: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the :func:`most_purchased` categories with their display labels."""
    labelled = with_label(most_purchased(trends), categories)
    return labelled.select("position", "category", "label", "purchases")


def explode_sliding_windows(
    trends: DataFrame, span_seconds: int = RECOMMENDATION_SECONDS
) -> DataFrame:
    """Repeat each trend row for every sliding ``window`` of ``span_seconds`` that covers it."""
    window = F.window(
        "window_start", f"{span_seconds} seconds", f"{WINDOW_SECONDS} seconds"
    )
    return trends.withColumn("window", window).drop("window_start")


def rank_categories_per_window(
    windowed: DataFrame, limit: int = MAX_RECOMMENDED_CATEGORIES
) -> DataFrame:
    """Return the most purchased categories in each window from :func:`explode_sliding_windows`."""
    totals = windowed.groupBy(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "category",
    ).agg(F.sum("mentions").alias("purchases"))
    ranked = top_n_per_group(
        totals, ["window_start"], ["-purchases", "category"], limit
    )
    return ranked.select(
        "window_start", "window_end", "position", "category", "purchases"
    )


def recommend_trending_deals(
    trends: DataFrame, catalogue: DataFrame, as_of: Column, deals_per_category: int = 3
) -> DataFrame:
    """Return the top deals active at ``as_of`` in each of the most purchased categories."""
    top_categories = most_purchased(trends).withColumnRenamed(
        "position", "category_position"
    )
    active_deals = catalogue.filter(
        (col("created_at") <= as_of) & (col("expires_at") > as_of)
    )
    # Safe to broadcast: the ranking has at most MAX_RECOMMENDED_CATEGORIES rows.
    candidates = active_deals.join(broadcast(top_categories), "category")
    top_deals = top_n_per_group(
        candidates,
        ["category"],
        BEST_DISCOUNT_ORDER,
        deals_per_category,
        "deal_position",
    )
    return top_deals.select(
        *top_categories.columns,
        "deal_position",
        "id",
        "title",
        "price",
        "discount_percentage",
    )
