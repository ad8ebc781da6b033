"""Deal catalogue operators: version history, current state and source reconciliation.

``messages`` are wide deals as read from the deal topic, with ``message_id`` and ``ingested_at``.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
)

from dealmill.operators.cleaning import strip_markup, typed_deals
from dealmill.operators.decoding import decode_records
from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.operators.stacking import union_by_name
from dealmill.schemas import CLEAN_DEAL_SCHEMA
from dealmill.session import checkpoint

VERSION_KEY = ("id", "updated_at")
LATEST_MESSAGE_ORDER = ("-ingested_at", "-message_id")


def deal_versions(messages: DataFrame) -> DataFrame:
    """Return one cleaned row per deal and update time, keeping the latest message."""
    versions = deduplicate_by_key(
        typed_deals(messages), VERSION_KEY, LATEST_MESSAGE_ORDER
    )
    return strip_markup(versions).select(*CLEAN_DEAL_SCHEMA)


def deal_history(messages: DataFrame) -> DataFrame:
    """Return :func:`deal_versions` with each deal's versions numbered from oldest to newest."""
    deal_groups = Groups.measure(messages.filter(col("id").isNotNull()), "id")
    return deal_groups.number(deal_versions(messages), ["updated_at"])


def current_deals(messages: DataFrame) -> DataFrame:
    """Return each deal's latest cleaned version, even if an older version arrives later."""
    latest = deduplicate_by_key(
        typed_deals(messages), ["id"], ["-updated_at", *LATEST_MESSAGE_ORDER]
    )
    return strip_markup(latest).select(*CLEAN_DEAL_SCHEMA)


def with_current_deal(hits: DataFrame, messages: DataFrame) -> DataFrame:
    """Join a small set of ``hits`` to current deals on ``id``, shuffling only matching messages."""
    hits = checkpoint(hits)
    matched_messages = join_lookup_table(
        messages, hits, ["id"], ["message_id"], "left_semi"
    )
    return hits.join(current_deals(matched_messages), "id")


def with_first_last_seen(deals: DataFrame) -> DataFrame:
    """Initialise ``first_seen`` and ``last_seen`` from each row's ``ingested_at``."""
    return deals.selectExpr(
        "*", "ingested_at as first_seen", "ingested_at as last_seen"
    )


def merge_sightings(
    deals: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``recency``, with the key's first and last seen times.

    The merge is associative, so it can be used to update stored tables incrementally.
    """
    value_columns = [
        name for name in deals.columns if name not in (*key, "first_seen", "last_seen")
    ]
    merged = deals.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*recency)).alias("winner"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(*key, "winner.*", "first_seen", "last_seen")


def unify_sources(
    messages: DataFrame, archive_lines: DataFrame, index_hits: DataFrame
) -> DataFrame:
    """Return the latest version of each deal across all sources, and the sources it appears in.

    Ties on update time are broken by source priority: topic, then archive, then index.
    """
    sources_by_ascending_priority = {
        "index": decode_records(index_hits, "message").drop("message", "encoding"),
        "archive": decode_records(archive_lines, "raw_line")
        .withColumnRenamed("line_id", "message_id")
        .drop("raw_line", "file_name", "encoding"),
        "topic": messages,
    }
    tagged_dfs = [
        typed_deals(deals).withColumns({"source": lit(source), "trust": lit(priority)})
        for priority, (source, deals) in enumerate(
            sources_by_ascending_priority.items()
        )
    ]
    recency = struct(
        "updated_at", "trust", "ingested_at", "message_id", "index_name", "hit_id"
    )
    latest = (
        union_by_name(tagged_dfs)
        .groupBy("id")
        .agg(
            max_by(struct(*CLEAN_DEAL_SCHEMA, "source"), recency).alias("winner"),
            sort_array(collect_set("source")).alias("found_in"),
        )
    )
    return strip_markup(latest.select("winner.*", "found_in"))


def content_keys(df: DataFrame, text_column: str) -> DataFrame:
    """Return the distinct non-null texts, each with its SHA-256 digest as ``content_key``."""
    contents = df.select(col(text_column).alias("content")).dropna().distinct()
    return contents.select(sha2("content", 256).alias("content_key"), "content")


def lookup_by_id(ids: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join the distinct non-null ``ids`` to ``lookup_df`` and add a ``found`` flag."""
    requested_ids = ids.select("id").dropna().distinct()
    joined = requested_ids.join(lookup_df.withColumn("found", lit(True)), "id", "left")
    return joined.fillna({"found": False})


def run_sql(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temp views and run ``statement``, binding its ``:name`` parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
