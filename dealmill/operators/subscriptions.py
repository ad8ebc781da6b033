"""Parse and aggregate subscription events, which the platform also treats as purchases.

A valid event has a ``full_name`` and an ``event_time``. Each non-empty entry of its
``subscribed_to`` list is one mention of a category. Categories are not checked against the taxonomy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    posexplode,
    sort_array,
    struct,
)

from dealmill.functions.evaluation import with_pushdown_barrier
from dealmill.functions.json_values import (
    json_integer,
    json_text,
    parse_json_with_fallback,
)
from dealmill.functions.text import spoken_list
from dealmill.functions.times import (
    bucket_start,
    compact_time,
    display_time,
    explode_time_buckets,
    iso_time,
    parse_compact_time,
)
from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.operators.taxonomy import with_label_list
from dealmill.session import checkpoint

PURCHASE_KEY = ("full_name", "purchase_time")
LATEST_EVENT_ORDER = ("-received_at", "-message_id")

_VALID_EVENT_CONDITION = "coalesce(full_name != '' and event_time is not null, false)"
# 2**14 registers give a standard error of 0.8%.
_REACH_SKETCH_BITS = 14


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse topic messages into subscription rows. Missing scalar ``payload`` fields are null."""
    payload_schema = (
        "struct<name variant, subscribed_to array<variant>, timestamp variant>"
    )
    slugs = col("event.subscribed_to").try_cast("array<string>")
    return parse_json_with_fallback(
        messages, "event", col("payload"), payload_schema
    ).select(
        "message_id",
        col("produced_at").alias("received_at"),
        json_text(col("event.name")).alias("full_name"),
        coalesce(slugs, array()).alias("subscribed_to"),
        json_integer(col("event.timestamp")).alias("sent_time"),
        "payload",
    )


def _with_event_time(subscriptions: DataFrame) -> DataFrame:
    event_time = parse_compact_time(col("sent_time"))
    return subscriptions.withColumn("event_time", with_pushdown_barrier(event_time))


def valid_events(subscriptions: DataFrame) -> DataFrame:
    """Return rows with a name and a valid ``sent_time``, which is parsed into ``event_time``."""
    return _with_event_time(subscriptions).filter(_VALID_EVENT_CONDITION)


def filter_invalid_events(subscriptions: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`valid_events`."""
    return (
        _with_event_time(subscriptions)
        .filter(f"not {_VALID_EVENT_CONDITION}")
        .drop("event_time")
    )


def mentioned_categories() -> Column:
    """Return ``subscribed_to`` in order, without null or empty entries. The array is never null."""
    return coalesce(array_compact(array_remove("subscribed_to", "")), array())


def mentions(events: DataFrame) -> DataFrame:
    """Explode events into one row per mention, with its 1-based array position as ``slot``."""
    exploded = events.select(
        "*", posexplode("subscribed_to").alias("index", "category")
    )
    return exploded.filter("category != ''").selectExpr(
        "message_id", "index + 1 as slot", "full_name", "event_time", "category"
    )


def with_purchase_columns(events: DataFrame) -> DataFrame:
    """Add the purchase log columns ``purchase_time`` and ``purchased`` (space-separated slugs)."""
    purchased = concat_ws(" ", array_remove("subscribed_to", ""))
    return events.withColumns(
        {"purchase_time": col("sent_time"), "purchased": purchased}
    )


def build_purchase_log(events: DataFrame) -> DataFrame:
    """Deduplicate events to one purchase per name and second, keeping the latest received."""
    return deduplicate_by_key(
        with_purchase_columns(events), PURCHASE_KEY, LATEST_EVENT_ORDER
    )


def format_purchases(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the display columns ``time_text``, ``iso_time`` and ``categories_text``."""
    with_slugs = events.withColumn("_slugs", mentioned_categories())
    return with_label_list(
        with_slugs, categories, "_slugs", "_names", row_key="message_id"
    ).select(
        *events.columns,
        display_time("event_time").alias("time_text"),
        iso_time("event_time").alias("iso_time"),
        spoken_list(col("_names")).alias("categories_text"),
    )


def category_counts(events: DataFrame) -> DataFrame:
    """Count mentions per category, with the earliest event time as the compact timestamp ``ts``."""
    first_ts = compact_time(F.min("event_time")).alias("ts")
    return (
        mentions(events).groupBy("category").agg(first_ts, count("*").alias("mentions"))
    )


def interests(events: DataFrame) -> DataFrame:
    """Aggregate ``mentions``, ``first_time`` and ``last_time`` per category and name."""
    return (
        mentions(events)
        .groupBy("category", "full_name")
        .agg(
            count("*").alias("mentions"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def collect_user_categories(events: DataFrame) -> DataFrame:
    """Collect the distinct ``categories`` for each name, ordered by first mention.

    Mentions are pre-aggregated per category, so array size is bounded by the number of categories.
    """
    sorted_categories = sort_array(collect_list(struct("first_time", "category")))[
        "category"
    ]
    return (
        interests(events)
        .groupBy("full_name")
        .agg(
            sorted_categories.alias("categories"),
            F.sum("mentions").alias("mentions"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def rank_category_subscribers(events: DataFrame) -> DataFrame:
    """Rank the subscribers within each category by first mention, earliest first."""
    subscribers = interests(events).select("category", "full_name", "first_time")
    by_category = Groups.measure(mentions(events), "category")
    return by_category.number(subscribers, ["first_time", "full_name"])


def estimate_category_reach(events: DataFrame) -> DataFrame:
    """Count mentions and approximate distinct names per category, by minute and by hour.

    Hourly estimates merge the per-minute HyperLogLog sketches, so events are scanned only once.
    """
    minute_sketches = (
        mentions(events)
        .groupBy(bucket_start("event_time", 60).alias("minute"), "category")
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg("full_name", _REACH_SKETCH_BITS).alias("names"),
        )
    )
    buckets = (
        minute_sketches.select("*", explode_time_buckets("minute"))
        .groupBy("grain", "bucket_start", "category")
        .agg(F.sum("mentions").alias("mentions"), hll_union_agg("names").alias("names"))
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input order.
    reach = hll_sketch_estimate(hll_union("names", "names"))
    return buckets.withColumn("reach", reach).drop("names")


def aggregate_purchases_by_state(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and share of state purchases per state and category.

    Events identify users only by name, so duplicate names resolve to the lowest ``user_id``.
    """
    user_states = deduplicate_by_key(users, ["full_name"], ["user_id"]).select(
        "full_name", "state"
    )
    counts = checkpoint(
        interests(events)
        .join(user_states, "full_name", "left")
        .groupBy(coalesce("state", lit("unknown")).alias("state"), "category")
        .agg(F.sum("mentions").alias("purchases"), count("*").alias("buyers"))
    )
    state_totals = counts.groupBy("state").agg(F.sum("purchases").alias("total"))
    with_totals = join_lookup_table(
        counts, state_totals, ["state"], ["category"], "inner"
    )
    return with_totals.withColumn("share", col("purchases") / col("total")).drop(
        "total"
    )
