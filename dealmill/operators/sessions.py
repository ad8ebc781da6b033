"""Sessionize user interactions based on an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_micros, when

from dealmill.operators.affinity import action_event_time
from dealmill.operators.groups import Groups

SESSION_GAP_SECONDS = 30 * 60
SESSION_KEY = ("user_id", "started_at")

_EVENT_COUNT_COLUMNS = {
    "view": "views",
    "favorite": "favorites",
    "purchase": "purchases",
}


def to_single_event_sessions(interactions: DataFrame) -> DataFrame:
    """Convert each validated interaction into a single-event session."""
    return interactions.select(
        "user_id",
        col("event_time").alias("started_at"),
        col("event_time").alias("ended_at"),
        *(
            expr(f"bigint(action_type = '{action}') as {count_col}")
            for action, count_col in _EVENT_COUNT_COLUMNS.items()
        ),
        col("category").alias("entry_category"),
        action_event_time("purchase").alias("first_purchase_at"),
        col("event_id").alias("entry_event_id"),
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap_seconds`` apart.

    Merging incrementally gives the same result as merging all interactions at once, so a
    late-arriving interaction can extend a stored session or bridge two of them.
    """
    user_groups = Groups.measure(sessions, "user_id")
    order_by = ["started_at", "entry_event_id"]
    with_previous_end = user_groups.running(
        sessions, order_by, "reached", F.max, col("ended_at"), False
    )
    gap_micros = unix_micros("started_at") - unix_micros("reached")
    session_start = when(gap_micros <= gap_seconds * 1_000_000, None).otherwise(
        col("started_at")
    )
    first_event = F.min(struct(*order_by, "entry_category"))
    return (
        user_groups.running(
            with_previous_end, order_by, "opened_at", F.max, session_start
        )
        .groupBy("user_id", "opened_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in _EVENT_COUNT_COLUMNS.values()
            ),
            first_event["entry_category"].alias("entry_category"),
            F.min("first_purchase_at").alias("first_purchase_at"),
            first_event["entry_event_id"].alias("entry_event_id"),
        )
        .withColumnRenamed("opened_at", "started_at")
    )
