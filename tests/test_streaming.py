"""Streaming results match batch results with chunked input, out-of-order arrival and a crash."""

import json
import re

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, lit, unix_seconds

from dealmill.operators.messages import filter_by_topic
from dealmill.operators.subscriptions import (
    interests,
    parse_messages,
    build_purchase_log,
    valid_events,
)
from dealmill.queries import cleaning
from dealmill.schemas import WIDE_DEAL_SCHEMA
from dealmill.sources.archive import RawArchive
from dealmill.sources.feed import RecordedFeed
from dealmill.sources.tables import read_table, stream_table
from dealmill.sources.topics import FolderTopic
from dealmill.streaming import activity, affinity, alerts, ingestion, sessions
from dealmill.streaming.job import StreamJob
from tests.rough_runs import feed_and_run, run_with_restarts
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    run_reference_sql,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


@pytest.fixture
def expected(odd_dir):
    return lambda name: run_reference_sql(odd_dir, name)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


def open_archive(spark, folder: str) -> RawArchive:
    return RawArchive(spark, f"{folder}/history", f"{folder}/cached")


def test_fetch_job(spark, table, expected, folder):
    feed = RecordedFeed(table("feed_pages"))
    topic = FolderTopic(spark, f"{folder}/topic")
    messages = filter_by_topic(table("topic_messages"), "deal_urls")
    run_with_restarts(lambda: ingestion.FetchJob(spark, folder, feed, topic), messages)
    published = [
        tuple(json.loads(line).values())
        for (line,) in collect_sorted_rows(topic.read(), "payload")
    ]
    assert_rows(
        expected("crawl_feed_to_topic").select(list(WIDE_DEAL_SCHEMA)), published
    )


def test_archive_job(spark, table, expected, folder):
    lines = table("archive_lines")
    job = run_with_restarts(
        lambda: ingestion.ArchiveJob(spark, folder, open_archive(spark, folder)), lines
    )
    zones = {"history": job.archive.history(), "cached": job.archive.cached()}
    stored = [
        (zone, *row)
        for zone, zone_df in zones.items()
        for row in collect_sorted_rows(zone_df, "ingest_date", "raw_line")
    ]
    assert_rows(expected("stream_archive"), stored)


def test_republish_job_writes_to_each_sink_exactly_once(spark, table, odd_dir, folder):
    def create_job():
        topic = FolderTopic(spark, f"{folder}/topic")
        return ingestion.RepublishJob(
            spark, folder, topic, open_archive(spark, folder), f"{folder}/backup"
        )

    job = run_with_restarts(create_job, table("index_hits"))
    deals = cleaning.merge_index_exports(spark, odd_dir).toArrow()
    assert_same_rows(job.backup(), deals)
    for lines in (
        collect_sorted_rows(job.topic.read(), "payload"),
        collect_sorted_rows(job.archive.history(), "raw_line"),
    ):
        assert_rows(deals, [tuple(json.loads(line).values()) for (line,) in lines])
    latest_day_df = job.archive.history(since=job.archive.cached_date())
    assert collect_sorted_rows(job.archive.cached(), "raw_line") == collect_sorted_rows(
        latest_day_df, "raw_line"
    )
    assert job.rejects.read().count() == table("index_hits").count() - deals.num_rows


def test_catalogue_job(spark, table, expected, folder):
    job = run_with_restarts(
        lambda: ingestion.CatalogueJob(spark, folder), table("wide_deals")
    )
    assert_same_rows(job.catalogue(), expected("stream_current_deals"))


def test_each_subscription_message_is_accepted_or_rejected_once(
    spark, table, expected, folder
):
    messages = filter_by_topic(table("topic_messages"), "user_subscription")
    job = run_with_restarts(lambda: activity.SubscriptionJob(spark, folder), messages)
    expected_events = expected("stream_subscriptions")
    assert_same_rows(
        job.events.read().select(*expected_events.column_names), expected_events
    )
    rejected_df = messages.join(job.events.read(), "message_id", "left_anti")
    assert collect_sorted_rows(
        job.rejects.read(), "message_id", "payload"
    ) == collect_sorted_rows(rejected_df, "message_id", "payload")


def test_user_activity_job(spark, table, expected, folder):
    messages = filter_by_topic(table("topic_messages"), "user_subscription")
    job = run_with_restarts(lambda: activity.UserActivityJob(spark, folder), messages)
    assert_same_rows(
        job.trends.read(), expected("stream_user_activity").drop_columns("ts")
    )
    log_columns = ("full_name", "purchase_time", "purchased")
    assert collect_sorted_rows(
        job.purchases.read(), *log_columns
    ) == collect_sorted_rows(
        build_purchase_log(valid_events(parse_messages(messages))), *log_columns
    )


def test_expiry_drops_only_rows_outside_chart_windows(spark, folder):
    job = activity.UserActivityJob(spark, folder, expire=True)
    for time_offsets in ([0, 3], [130, 131, 200]):
        events = [
            {"name": "A", "subscribed_to": ["spa"], "timestamp": 20240229000000 + n}
            for n in time_offsets
        ]
        feed_and_run(
            job,
            create_df(
                spark, "topic_messages", [{"payload": json.dumps(e)} for e in events]
            ),
        )
    job.trends.compact()
    job.purchases.compact()
    window_starts = [
        f"{start:%M:%S}"
        for (start,) in collect_sorted_rows(job.trends.read(), "window_start")
    ]
    assert window_starts == ["00:03", "01:30", "02:00"]
    assert collect_sorted_rows(job.purchases.read(), "purchase_time") == [
        (20240229000131,),
        (20240229000200,),
    ]


def test_purchase_log_job(spark, table, expected, folder):
    job = run_with_restarts(
        lambda: activity.PurchaseLogJob(spark, folder), table("subscriptions")
    )
    expected_log = expected("stream_purchase_log")
    assert_same_rows(
        job.purchases.read().select(*expected_log.column_names), expected_log
    )


def test_most_purchased_job(spark, table, expected, folder):
    job = run_with_restarts(
        lambda: activity.MostPurchasedJob(spark, folder), table("subscriptions")
    )
    assert_same_rows(job.rankings.read(), expected("stream_most_purchased"))


def thirds(time: Column) -> Column:
    """Bucket the four days of edge-case data into chronological chunks 0, 1 and 2."""
    seconds = unix_seconds(time) - unix_seconds(
        expr("timestamp '2024-02-25T00:00:00Z'")
    )
    return coalesce(floor(seconds / (37 * 3600)), lit(0))


ARRIVAL_ORDERS = {
    "in order": thirds,
    "backwards": lambda time: 2 - thirds(time),
    "shuffled": lambda time: None,
}


@pytest.mark.parametrize("arrival", ARRIVAL_ORDERS)
def test_affinity_job(spark, table, expected, folder, arrival):
    chunk_id = ARRIVAL_ORDERS[arrival](col("event_time"))
    job = run_with_restarts(
        lambda: affinity.AffinityJob(spark, folder), table("interactions"), chunk_id
    )
    assert_same_rows(job.scores(), expected("stream_affinity_scores"))


@pytest.mark.parametrize("arrival", ["backwards", "shuffled"])
def test_session_job(spark, table, expected, folder, arrival):
    chunk_id = ARRIVAL_ORDERS[arrival](col("event_time"))
    job = run_with_restarts(
        lambda: sessions.SessionJob(spark, folder), table("interactions"), chunk_id
    )
    assert_same_rows(job.sessions(), expected("stream_shopping_sessions"))


def test_late_interaction_merges_sessions_and_duplicates_count_once(spark, folder):
    def create_views(*minutes: int) -> DataFrame:
        times = [at(f"2024-02-28 12:{minute}") for minute in minutes]
        rows = [(t.minute, t, t, 1, None, f"at {t.minute}", "view") for t in times]
        return create_df(spark, "interactions", rows)

    job = feed_and_run(
        sessions.SessionJob(spark, folder, gap_seconds=600),
        create_views(10, 30, 30, 41),
    )
    assert job.sessions().count() == 3
    merged = collect_sorted_rows(
        feed_and_run(job, create_views(20, 10)).sessions(), "entry_category", "views"
    )
    assert merged == [("at 10", 3), ("at 41", 1)]


class RecordingJob(StreamJob):
    """Test job that records the arrival times in each micro-batch."""

    def __init__(self, spark, folder, ordered_input):
        super().__init__(spark, folder)
        self.ordered_input = ordered_input
        self.batches = []

    def write(self, batch: DataFrame, write_id: str) -> None:
        self.batches.append(collect_sorted_rows(batch, "received_at"))


@pytest.mark.parametrize("ordered_input", [(), ("received_at",)])
@pytest.mark.parametrize("files", [1, 12])
def test_backfill_batches_are_bounded_by_bytes(
    spark, data_dir, tmp_path, files, ordered_input
):
    history = read_table(spark, data_dir, "interactions")
    history.repartition(files).write.parquet(f"{tmp_path}/history")
    batch_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob("history/part-*")) // 5 + 1
    )
    job = RecordingJob(spark, f"{tmp_path}/job", ordered_input)
    for _ in range(2):
        job.backfill(f"{tmp_path}/history", "interactions", batch_bytes=batch_bytes)
    arrival_times = sum(job.batches, [])
    assert (
        arrival_times if ordered_input else sorted(arrival_times)
    ) == collect_sorted_rows(history, "received_at")
    assert max(map(len, job.batches)) < len(arrival_times) / 3
    assert any(tmp_path.glob("job/**/*.parquet")) == bool(ordered_input)


def test_affinity_query_is_stateless(spark, odd_dir, folder):
    query = affinity.AffinityJob(spark, folder).start(
        stream_table(spark, odd_dir, "interactions")
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []


def get_pushed_filters(df: DataFrame, capsys) -> list[str]:
    df.explain("formatted")
    return re.findall(r"PushedFilters: (.*)", capsys.readouterr().out)


def test_deal_alerts_push_down_due_interest_filters(spark, table, folder, capsys):
    job = alerts.DealAlertJob(
        spark, folder, interests(valid_events(table("subscriptions")))
    )
    watermarks = create_df(
        spark, "category string, served_until timestamp", [("spa", at("2024-02-27"))]
    )
    (filters,) = get_pushed_filters(job._due(watermarks), capsys)
    assert (
        "EqualTo(category,spa)" in filters and "LessThanOrEqual(first_time" in filters
    )


def test_price_drop_alerts_push_down_deal_and_date_filters(
    spark, table, folder, capsys, monkeypatch
):
    pushed_filters = []
    original_price_drops = alerts.price_drops

    def price_drops_spy(watches, price_history, seconds):
        pushed_filters.extend(
            get_pushed_filters(watches, capsys)
            + get_pushed_filters(price_history, capsys)
        )
        return original_price_drops(watches, price_history, seconds)

    monkeypatch.setattr(alerts, "price_drops", price_drops_spy)
    events = alerts.build_price_watch_events(table("interactions"), table("wide_deals"))
    alerts.PriceDropJob(spark, folder).write(events, "first")
    range_predicates = [
        "GreaterThanOrEqual(favorited_at",
        "GreaterThanOrEqual(day",
        "LessThan(day",
    ]
    assert all(
        "In(deal_id" in filters and predicate in filters
        for filters, predicate in zip(pushed_filters, range_predicates, strict=True)
    )


def test_deal_alerts_are_sent_once(spark, table, expected, folder):
    interests_df = interests(valid_events(table("subscriptions")))
    chunk_id = thirds(col("ingested_at"))
    job = run_with_restarts(
        lambda: alerts.DealAlertJob(spark, folder, interests_df),
        table("wide_deals"),
        chunk_id,
    )
    assert_same_rows(job.alerts.read(), expected("stream_deal_alerts"))


@pytest.mark.parametrize("arrival", ["in order", "shuffled"])
def test_price_drop_alerts(spark, table, expected, folder, arrival):
    chunk_id = ARRIVAL_ORDERS[arrival](coalesce("favorited_at", "ingested_at"))
    events = alerts.build_price_watch_events(table("interactions"), table("wide_deals"))
    job = run_with_restarts(
        lambda: alerts.PriceDropJob(spark, folder), events, chunk_id
    )
    assert_same_rows(job.alerts(), expected("stream_price_drop_alerts"))


def test_late_favorite_can_retract_price_drop_alert(spark, folder):
    def create_events(favorite_day: int, *prices: tuple[int, float]) -> DataFrame:
        favorite = {
            "user_id": 1,
            "deal_id": 7,
            "category": "spa",
            "action_type": "favorite",
        }
        deals = [
            {"id": 7, "message_id": day, "price": price}
            | {
                "ingested_at": at(f"2024-02-{day}"),
                "updated_at": f"2024-02-{day}T00:00:00Z",
            }
            for day, price in prices
        ]
        favorites = create_df(
            spark,
            "interactions",
            [favorite | {"event_time": at(f"2024-02-{favorite_day}")}],
        )
        return alerts.build_price_watch_events(
            favorites, create_df(spark, "wide_deals", deals)
        )

    job = feed_and_run(
        alerts.PriceDropJob(spark, folder), create_events(20, (10, 9.0), (21, 5.0))
    )
    assert collect_sorted_rows(job.alerts(), "old_price", "new_price") == [(9.0, 5.0)]
    assert feed_and_run(job, create_events(19)).alerts().isEmpty()


def test_closed_trend_windows_are_final_and_evicted_from_state(spark, folder):
    def create_events(*seconds: int) -> DataFrame:
        rows = [
            {
                "full_name": "A",
                "subscribed_to": ["spa"],
                "sent_time": 20240229000000 + s,
            }
            for s in seconds
        ]
        return create_df(spark, "subscriptions", rows)

    feed_and_run(activity.TrendJob(spark, folder), create_events(0, 2, 3, 30, 59))
    feed_and_run(activity.TrendJob(spark, folder), create_events(1, 31), crash=True)
    job = activity.TrendJob(spark, folder)
    query = job.start(
        spark.readStream.schema(create_events().schema).parquet(f"{folder}/input")
    )
    query.awaitTermination()
    counts = [
        (start.second, n)
        for start, n in collect_sorted_rows(
            job.trends.read(), "window_start", "mentions"
        )
    ]
    assert counts == [(0, 2), (3, 1), (30, 2), (57, 1)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert collect_sorted_rows(
        feed_and_run(job, create_events(32))
        .trends.read()
        .filter("second(window_start) = 30"),
        "mentions",
    ) == [(3,)]
