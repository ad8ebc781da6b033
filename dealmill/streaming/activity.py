"""Streaming jobs for subscription events: validation, trends, the purchase log and live rankings.

Jobs that count arbitrarily late events are stateless. They write each micro-batch's counts to a
table that sums them by key, so memory usage does not grow over time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealmill.operators.moments import earliest, latest
from dealmill.operators.subscriptions import (
    LATEST_EVENT_ORDER,
    PURCHASE_KEY,
    with_purchase_columns,
    filter_invalid_events,
    parse_messages,
    valid_events,
)
from dealmill.operators.trends import (
    PURCHASE_RETENTION_SECONDS,
    RECOMMENDATION_SECONDS,
    TREND_RETENTION_SECONDS,
    rank_categories_per_window,
    explode_sliding_windows,
    count_mentions_by_window,
)
from dealmill.session import cached, checkpoint, run_concurrently
from dealmill.sources.files import AppendLog
from dealmill.sources.keyed_table import KeyedTable, Transform, unchanged
from dealmill.streaming.job import StreamJob

ALLOWED_LATENESS = "30 seconds"
TREND_KEY = ("window_start", "category")


def _sum_mentions(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*TREND_KEY).agg(F.sum("mentions").alias("mentions"))


def _retention_filter(time_col: str, retention_seconds: int) -> Transform:
    return lambda df: df.filter(
        col(time_col) > latest(df, time_col, -retention_seconds)
    )


def open_trend_table(
    spark: SparkSession, path: str, expire: bool = False
) -> KeyedTable:
    """Open a table that sums mention counts across writes, by window and category."""
    retain = (
        _retention_filter("window_start", TREND_RETENTION_SECONDS)
        if expire
        else unchanged
    )
    return KeyedTable(
        spark, path, TREND_KEY, combine=_sum_mentions, replace=False, retain=retain
    )


def open_purchase_table(
    spark: SparkSession, path: str, expire: bool = False
) -> KeyedTable:
    """Open a purchase log that keeps the most recently received event per name and second."""
    retain = (
        _retention_filter("event_time", PURCHASE_RETENTION_SECONDS)
        if expire
        else unchanged
    )
    return KeyedTable(
        spark, path, PURCHASE_KEY, LATEST_EVENT_ORDER, replace=False, retain=retain
    )


def _select_rejects(parsed: DataFrame) -> DataFrame:
    return filter_invalid_events(parsed).select("message_id", "received_at", "payload")


class SubscriptionJob(StreamJob):
    """Validates subscription messages and splits them into typed ``events`` and ``rejects``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = AppendLog(spark, f"{self.folder}/events")
        self.rejects = AppendLog(spark, f"{self.folder}/rejects")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream)

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            run_concurrently(
                self.spark,
                partial(
                    self.events.append, valid_events(batch).drop("payload"), write_id
                ),
                partial(self.rejects.append, _select_rejects(batch), write_id),
            )


class UserActivityJob(StreamJob):
    """Updates ``trends`` and ``purchases`` in real time from one read of the subscription topic.

    If ``expire`` is set, compaction drops rows older than the live charts' retention period.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trends_path: str | None = None,
        purchases_path: str | None = None,
        expire: bool = False,
    ):
        super().__init__(spark, folder)
        self.trends = open_trend_table(
            spark, trends_path or f"{self.folder}/trends", expire
        )
        self.purchases = open_purchase_table(
            spark, purchases_path or f"{self.folder}/purchases", expire
        )
        self.rejects = AppendLog(spark, f"{self.folder}/rejects")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream)

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            events = valid_events(batch).drop("payload")
            run_concurrently(
                self.spark,
                partial(self.trends.upsert, count_mentions_by_window(events), write_id),
                partial(self.purchases.upsert, with_purchase_columns(events), write_id),
                partial(self.rejects.append, _select_rejects(batch), write_id),
            )


class TrendJob(StreamJob):
    """Counts trends, finalizing each window and evicting its state after ``watermark_delay``.

    Updated counts are written after every micro-batch, so the table includes open windows. Events
    are aggregated map-side and the state holds only one row per open window and category, so a few
    ``state_partitions`` are enough at any event rate.
    """

    output_mode = "update"
    ordered_input = (
        "received_at",
        "message_id",
        "full_name",
        "subscribed_to",
        "sent_time",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watermark_delay: str = ALLOWED_LATENESS,
        state_partitions: int = 4,
    ):
        super().__init__(spark, folder, state_partitions)
        self.lateness = watermark_delay
        self.trends = KeyedTable(spark, f"{self.folder}/trends", TREND_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_mentions_by_window(
            valid_events(stream).withWatermark("event_time", self.lateness)
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        if self.trends.has_write(write_id):
            # State is only updated when the batch is evaluated, so force evaluation on replay.
            batch.write.format("noop").mode("append").save()
        self.trends.upsert(batch, write_id)


class PurchaseLogJob(StreamJob):
    """Upserts subscription events into ``purchases``, deduplicated by name and second."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.purchases = open_purchase_table(spark, f"{self.folder}/purchases")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_purchase_columns(valid_events(stream))

    def write(self, batch: DataFrame, write_id: str) -> None:
        self.purchases.upsert(batch, write_id)


class MostPurchasedJob(StreamJob):
    """Maintains ``rankings`` of the most purchased categories in each sliding window.

    Events are counted once, in tumbling windows. The sliding windows affected by a micro-batch are
    then re-aggregated from those counts and re-ranked.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trends = open_trend_table(spark, f"{self.folder}/trends")
        self.rankings = KeyedTable(
            spark, f"{self.folder}/rankings", ["window_start", "position"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_events(stream)

    def write(self, batch: DataFrame, write_id: str) -> None:
        counts = checkpoint(count_mentions_by_window(batch))
        self.trends.upsert(counts, write_id)
        start_time = earliest(counts, "window_start", -RECOMMENDATION_SECONDS)
        end_time = latest(counts, "window_start", RECOMMENDATION_SECONDS)
        counts_in_range = self.trends.read().filter(
            col("window_start").between(start_time, end_time)
        )
        affected_windows = explode_sliding_windows(
            counts.select("window_start").distinct()
        )
        affected_counts = explode_sliding_windows(counts_in_range).join(
            affected_windows, "window", "left_semi"
        )
        self.rankings.upsert(rank_categories_per_window(affected_counts), write_id)
