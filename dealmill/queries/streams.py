"""Queries that run a streaming job over stored tables and return its final sink contents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmill.functions.times import compact_time, start_of_day
from dealmill.learning.appeal import AppealModel
from dealmill.operators.affinity import usable_interactions
from dealmill.operators.catalogue import current_deals
from dealmill.operators.messages import filter_by_topic
from dealmill.operators.sessions import SESSION_GAP_SECONDS
from dealmill.operators.subscriptions import interests, valid_events
from dealmill.plans.catalogue import split_at_latest_day
from dealmill.queries.search import attach_user_location
from dealmill.session import create_scratch_dir
from dealmill.sources.archive import RawArchive
from dealmill.sources.tables import read_table, stream_table, table_path
from dealmill.sources.topics import FolderTopic
from dealmill.streaming import activity, affinity, alerts, ingestion, sessions
from dealmill.streaming.job import StreamJob

SUBSCRIPTION_TOPIC = "user_subscription"

_log = logging.getLogger(__name__)


def _stream_subscription_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_topic(
        stream_table(spark, data_dir, "topic_messages"), SUBSCRIPTION_TOPIC
    )


def _backfill(job: StreamJob, data_dir: str, table_name: str) -> None:
    job.backfill(table_path(data_dir, table_name), table_name)


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw deal messages and return the lines in the history and cached zones."""
    scratch_dir = create_scratch_dir(spark, "archive")
    archive = RawArchive(spark, f"{scratch_dir}/history", f"{scratch_dir}/cached")
    job = ingestion.ArchiveJob(spark, scratch_dir, archive)
    job.drain(stream_table(spark, data_dir, "archive_lines"))
    history = archive.history().selectExpr(
        "'history' as zone", "ingest_date", "raw_line"
    )
    return history.union(
        archive.cached().selectExpr("'cached'", "ingest_date", "raw_line")
    )


def stream_clean_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish search index hits as plain-text deals to a topic, the archive and a backup."""
    scratch_dir = create_scratch_dir(spark, "republish")
    archive = RawArchive(spark, f"{scratch_dir}/history", f"{scratch_dir}/cached")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    job = ingestion.RepublishJob(
        spark, scratch_dir, topic, archive, f"{scratch_dir}/backup"
    )
    job.drain(stream_table(spark, data_dir, "index_hits"))
    return job.backup()


def stream_current_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue directly from the deal topic, with first-seen and last-seen times."""
    job = ingestion.CatalogueJob(spark, create_scratch_dir(spark, "catalogue"))
    _backfill(job, data_dir, "wide_deals")
    return job.catalogue()


def stream_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the subscription topic into typed events, storing invalid messages as rejects."""
    job = activity.SubscriptionJob(spark, create_scratch_dir(spark, "subscriptions"))
    job.drain(_stream_subscription_topic(spark, data_dir))
    return job.events.read().select(
        "message_id", "full_name", "event_time", "subscribed_to"
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trends and purchase log from the subscription topic, and return the trends."""
    job = activity.UserActivityJob(spark, create_scratch_dir(spark, "activity"))
    job.drain(_stream_subscription_topic(spark, data_dir))
    ts = compact_time("window_start").alias("ts")
    return job.trends.read().select("window_start", "category", ts, "mentions")


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category mentions per three-second window, with bounded state and a watermark."""
    job = activity.TrendJob(spark, create_scratch_dir(spark, "trends"))
    _backfill(job, data_dir, "subscriptions")
    return job.trends.read()


def stream_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase log from the event stream, with one row per user name and second."""
    job = activity.PurchaseLogJob(spark, create_scratch_dir(spark, "purchases"))
    job.drain(stream_table(spark, data_dir, "subscriptions"))
    return job.purchases.read().select("full_name", "purchase_time", "purchased")


def stream_most_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most purchased categories per 30-second window, sliding every 3 seconds."""
    job = activity.MostPurchasedJob(spark, create_scratch_dir(spark, "rankings"))
    job.drain(stream_table(spark, data_dir, "subscriptions"))
    return job.rankings.read()


def stream_affinity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affinity scores from the interaction stream, with the time each was earned."""
    job = affinity.AffinityJob(spark, create_scratch_dir(spark, "affinity"))
    _backfill(job, data_dir, "interactions")
    return job.scores()


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each user's shopping sessions, with their activity and first purchase time."""
    job = sessions.SessionJob(spark, create_scratch_dir(spark, "sessions"), gap_seconds)
    _backfill(job, data_dir, "interactions")
    return job.sessions()


def stream_deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per subscriber and category, when the first deal at least 70% off arrives."""
    subscriber_interests = interests(
        valid_events(read_table(spark, data_dir, "subscriptions"))
    )
    job = alerts.DealAlertJob(
        spark, create_scratch_dir(spark, "alerts"), subscriber_interests
    )
    _backfill(job, data_dir, "wide_deals")
    return job.alerts.read()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each favorite whose deal dropped in price within a day."""
    job = alerts.PriceDropJob(spark, create_scratch_dir(spark, "alerts"))
    interactions = stream_table(spark, data_dir, "interactions")
    job.drain(
        alerts.build_price_watch_events(
            interactions, stream_table(spark, data_dir, "wide_deals")
        )
    )
    return job.alerts()


def stream_learned_deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the appeal model on earlier days, then alert users to the latest day's new deals."""
    latest_day, earlier_deals, _ = split_at_latest_day(
        read_table(spark, data_dir, "wide_deals")
    )
    valid_interactions = usable_interactions(
        read_table(spark, data_dir, "interactions")
    )
    training_interactions = valid_interactions.filter(
        col("event_time") < start_of_day(latest_day)
    )
    model = AppealModel.train(
        training_interactions,
        current_deals(earlier_deals),
        attach_user_location(spark, data_dir),
    )
    _log.info("Appeal weights %s; held-out AUC %s", model.weights, model.held_out_auc)
    job = alerts.LearnedAlertJob(
        spark, create_scratch_dir(spark, "alerts"), model, earlier_deals.select("id")
    )
    job.drain(
        stream_table(spark, data_dir, "wide_deals").filter(
            col("ingested_at") >= start_of_day(latest_day)
        )
    )
    return job.alerts()
