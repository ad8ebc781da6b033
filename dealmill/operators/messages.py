"""Filters and metrics for message logs."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    floor,
    sort_array,
    unix_micros,
    when,
)


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Filter a multi-topic broker log to the messages of one topic."""
    return messages.filter(col("topic") == topic)


def ingest_metrics(messages: DataFrame) -> DataFrame:
    """Compute produced and consumed counts, consumed partitions and startup delay per topic."""
    consumed_partition = when(col("consumed_at").isNotNull(), col("partition_no"))
    delay_micros = unix_micros("started_at") - unix_micros("first_produced")
    return (
        messages.groupBy("topic")
        .agg(
            count("*").alias("produced"),
            count("consumed_at").alias("consumed"),
            sort_array(collect_set(consumed_partition)).alias("partitions_seen"),
            F.min("produced_at").alias("first_produced"),
            F.min("consumed_at").alias("started_at"),
        )
        .withColumn("startup_seconds", floor(delay_micros / 1_000_000))
    )


def consumer_lag(messages: DataFrame) -> DataFrame:
    """Compute the message count, unconsumed backlog and consumer latency per topic partition."""
    is_unconsumed = col("consumed_at").isNull()
    latency_seconds = (
        unix_micros("consumed_at") - unix_micros("produced_at")
    ) / 1_000_000
    return messages.groupBy("topic", "partition_no").agg(
        count("*").alias("produced"),
        count_if(is_unconsumed).alias("unread"),
        F.min(when(is_unconsumed, col("produced_at"))).alias("oldest_unread"),
        avg(latency_seconds).alias("mean_wait_seconds"),
        F.max(latency_seconds).alias("longest_wait_seconds"),
    )


def filter_by_sender_and_date(
    mailbox: DataFrame, sender_id: str, date: datetime.date
) -> DataFrame:
    """Return the messages sent by ``sender_id`` on ``date``."""
    matched_messages = mailbox.filter((col("id") == sender_id) & (col("date") == date))
    return matched_messages.select(
        "message_id", "fname", "lname", "id", "message", "time"
    )
