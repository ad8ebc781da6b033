"""Run the platform's batch and streaming jobs.

A topic is kafka://host:port/name or a directory. A feed is the http(s) URL of the live feed, or a
Parquet table of recorded responses. Other inputs are Parquet unless a command says otherwise.
A stream stops after processing all available input, or keeps running if given a trigger --interval
such as "3 seconds". Its checkpoint, and any tables without their own option, go under --output.
"""

import ast
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dealmill.learning.appeal import AppealModel
from dealmill.operators import search
from dealmill.operators import trends as trend_charts
from dealmill.operators.affinity import usable_interactions
from dealmill.operators.catalogue import current_deals, run_sql
from dealmill.operators.crawl import SWEEP_PAGES, latest_visits, sweep_feeds
from dealmill.operators.decoding import decode_messages
from dealmill.operators.groups import sort_columns
from dealmill.operators.messages import filter_by_topic
from dealmill.operators.query_tables import DEAL_TABLES
from dealmill.operators.sessions import SESSION_GAP_SECONDS
from dealmill.operators.stacking import union_by_name
from dealmill.operators.subscriptions import interests, parse_messages, valid_events
from dealmill.operators.taxonomy import FOCUS_PARENTS
from dealmill.operators.trends import (
    PURCHASE_RETENTION_SECONDS,
    RECOMMENDATION_SECONDS,
    TREND_RETENTION_SECONDS,
)
from dealmill.operators.users import MAX_MAP_USERS, get_map_users
from dealmill.plans import catalogue as catalogue_jobs
from dealmill.plans import crawl as crawl_jobs
from dealmill.plans import datasets as dataset_jobs
from dealmill.plans.sweep import read_category_tree, sweep_to_query_tables
from dealmill.plans.users import load_user_profiles, open_users_table
from dealmill.queries import all_queries
from dealmill.schemas import TABLE_SCHEMAS
from dealmill.sources.archive import RawArchive, expired_folders, read_archive_folder
from dealmill.sources.feed import Feed, HttpFeed, RecordedFeed
from dealmill.sources.files import AppendLog, stream_index_export
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.tables import read_parquet, read_table, stream_parquet
from dealmill.sources.topics import open_topic
from dealmill.streaming import activity, affinity, alerts, ingestion, sessions
from dealmill.streaming.job import StreamJob

_OFFER_TABLES = (*dataset_jobs.SHARED_TABLES, *dataset_jobs.ADDITIONAL_TABLES)


def _create_string_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(pa.table({name: pa.array(values, pa.string())}))


def _is_http_feed(feed: str) -> bool:
    return feed.startswith(("http://", "https://"))


def _open_feed(spark: SparkSession, feed: str) -> Feed:
    return (
        HttpFeed()
        if _is_http_feed(feed)
        else RecordedFeed(read_parquet(spark, feed, "feed_pages"))
    )


def _read_category_responses(spark: SparkSession, category_feed: str) -> DataFrame:
    if _is_http_feed(category_feed):
        return HttpFeed().fetch(_create_string_df(spark, "url", [category_feed]))
    return read_parquet(spark, category_feed, "feed_pages")


def _fetch_probe_responses(
    feed: str,
    categories: DataFrame,
    slugs: Sequence[str] | None = None,
    seen_deals_topic: str | None = None,
) -> DataFrame:
    spark = categories.sparkSession
    if not _is_http_feed(feed):
        return read_parquet(spark, feed, "feed_pages")
    visits_df = (
        latest_visits(decode_messages(open_topic(spark, seen_deals_topic).read()))
        if seen_deals_topic
        else None
    )
    return crawl_jobs.fetch_category_totals(
        HttpFeed(), feed, categories, slugs, visits_df
    )


def _messages(spark: SparkSession, topic: str, broker_log: str | None) -> DataFrame:
    if broker_log:
        return filter_by_topic(
            stream_parquet(spark, broker_log, "topic_messages"), topic
        )
    return open_topic(spark, topic).stream()


def _deals(spark: SparkSession, topic: str) -> DataFrame:
    return decode_messages(open_topic(spark, topic).stream())


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, interval: str | None
) -> None:
    if interval:
        job.run_live(stream_df, interval)
    else:
        job.drain(stream_df)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _parse_typed_parameters(pairs: Sequence[str]) -> dict[str, object]:
    def parse_value(text: str) -> object:
        try:
            return ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return text

    return {
        name: parse_value(text) for name, text in _parse_key_value_pairs(pairs).items()
    }


def query(
    spark: SparkSession, name: str, data_dir: str, params: Sequence[str] = ()
) -> DataFrame:
    """Run a predefined query on a data directory. Pass parameters as NAME=VALUE."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"No query is called {name}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir, **_parse_typed_parameters(params))


def sql(
    spark: SparkSession,
    statement: str,
    data_dir: str,
    views: Sequence[str] = ("deals=current_deals", "categories=categories"),
    params: Sequence[str] = (),
) -> DataFrame:
    """Run SQL over named views of a data directory.

    Pass views as NAME=SOURCE, where the source is an input table or a predefined query. Bind the
    statement's :name parameter markers as NAME=VALUE.
    """
    queries = all_queries()
    datasets = {
        name: (
            read_table(spark, data_dir, source)
            if source in TABLE_SCHEMAS
            else queries[source](spark, data_dir)
        )
        for name, source in _parse_key_value_pairs(views).items()
    }
    return run_sql(spark, datasets, statement, _parse_typed_parameters(params))


def find_deals(
    spark: SparkSession,
    catalogue: str,
    categories: str,
    label: str,
    budget: float | None = None,
    limit: int = search.RESULTS_PER_SEARCH,
) -> DataFrame:
    """Search the stream-catalogue output by lowest price within --budget, else highest discount."""
    deals_df = ingestion.CatalogueJob(spark, catalogue).catalogue()
    categories_df = read_parquet(spark, categories, "categories")
    if budget is not None:
        results_df = search.search_by_price(
            deals_df, categories_df, budget, label, limit
        )
    else:
        results_df = search.search_by_discount(
            deals_df, categories_df, label, limit=limit
        )
    return search.format_search_results(results_df, categories_df).orderBy("position")


def find_merchants(
    spark: SparkSession, catalogue: str, categories: str, label: str
) -> DataFrame:
    """List each provider's top merchant for a label, from the stream-catalogue output."""
    deals_df = ingestion.CatalogueJob(spark, catalogue).catalogue()
    categories_df = read_parquet(spark, categories, "categories")
    return search.get_top_merchants(deals_df, categories_df, label).orderBy("position")


def show_users(
    spark: SparkSession, users: str, limit: int = MAX_MAP_USERS
) -> DataFrame:
    """Show the user map data from the table written by load-users."""
    return get_map_users(open_users_table(spark, users).read(), limit).orderBy(
        "position"
    )


def show_live(
    spark: SparkSession, activity_output: str, categories: str, chart: str
) -> DataFrame:
    """Feed a live chart from the output of stream-activity: trends, timeline or most-purchased."""
    activity_job = activity.UserActivityJob(spark, activity_output)
    categories_df = read_parquet(spark, categories, "categories")
    trends_df = activity_job.trends.read()
    purchases_df = activity_job.purchases.read()
    as_of = trend_charts.latest_event_time(purchases_df)
    if chart == "trends":
        recent_df = trend_charts.filter_by_age(
            trends_df, "window_start", as_of, TREND_RETENTION_SECONDS
        )
        return trend_charts.build_trending_feed(recent_df, categories_df).orderBy(
            "position"
        )
    if chart == "timeline":
        recent_df = trend_charts.filter_by_age(
            purchases_df, "event_time", as_of, PURCHASE_RETENTION_SECONDS
        )
        return trend_charts.build_purchase_timeline(recent_df, categories_df).orderBy(
            "position"
        )
    if chart == "most-purchased":
        recent_df = trend_charts.filter_by_age(
            trends_df, "window_start", as_of, RECOMMENDATION_SECONDS
        )
        return trend_charts.recommend_categories(recent_df, categories_df).orderBy(
            "position"
        )
    raise SystemExit("The chart must be trends, timeline or most-purchased")


def show_table(
    spark: SparkSession, database: str, name: str, where: str = "true"
) -> DataFrame:
    """Show a stored query table in its sort order, optionally filtered by a SQL predicate."""
    tables = {table.name: table for table in (*DEAL_TABLES, *_OFFER_TABLES)}
    if name not in tables:
        raise SystemExit(
            f"No query table is called {name}. Choose from: {', '.join(tables)}"
        )
    table = tables[name]
    filtered_df = dataset_jobs.read_stored_table(spark, database, table).filter(where)
    return filtered_df.orderBy(*sort_columns([*table.group, *table.order]))


def list_expired(
    spark: SparkSession, cached: str | None = None, tables: Sequence[str] = ()
) -> DataFrame:
    """List the cached-zone and keyed-table directories that are no longer read."""
    folders = expired_folders(spark, cached) if cached else []
    for path in tables:
        folders += KeyedTable(spark, path, key=()).superseded_folders()
    return _create_string_df(spark, "folder", folders)


def compact_catalogue(spark: SparkSession, catalogue: str) -> None:
    """Compact the stream-catalogue output so searches need only a scan. Stop the stream first."""
    ingestion.CatalogueJob(spark, catalogue).table.compact()


def fetch_categories(spark: SparkSession, category_feed: str) -> DataFrame:
    """Read the category tree from its feed. Save it to use as --categories in other commands."""
    return read_category_tree(_read_category_responses(spark, category_feed))


def sweep(
    spark: SparkSession,
    category_feed: str,
    feeds: Sequence[str],
    files: str,
    database: str,
    focus: Sequence[str] = FOCUS_PARENTS,
    pages: int = SWEEP_PAGES,
) -> DataFrame:
    """Crawl all-category feeds into deal files, then load three query tables from those files."""
    if all(map(_is_http_feed, feeds)):
        source = HttpFeed()
        urls_df = _create_string_df(spark, "url", feeds)
    else:
        responses_df = union_by_name(
            read_parquet(spark, feed, "feed_pages") for feed in feeds
        )
        source = RecordedFeed(responses_df, all_passes=True)
        urls_df = sweep_feeds(responses_df)
    category_responses_df = _read_category_responses(spark, category_feed)
    return sweep_to_query_tables(
        category_responses_df, urls_df, source, files, database, focus, pages
    )


def plan_crawl(
    spark: SparkSession,
    feed: str,
    categories: str,
    fetch_topic: str,
    slugs: Sequence[str] | None = None,
    after_deals_of: str | None = None,
    rejects: str | None = None,
) -> None:
    """Probe the feed's totals and publish fetch messages.

    With --after-deals-of TOPIC, crawl a live feed incrementally, requesting only changes since the
    deals in that topic. Probes that yield no plan are quarantined in the --rejects directory.
    """
    categories_df = read_parquet(spark, categories, "categories")
    probes_df = _fetch_probe_responses(feed, categories_df, slugs, after_deals_of)
    quarantine = AppendLog(spark, rejects) if rejects else None
    crawl_jobs.plan_crawl(
        probes_df, categories_df, open_topic(spark, fetch_topic), slugs, quarantine
    )


def fetch_deals(
    spark: SparkSession,
    fetch_topic: str,
    feed: str,
    deal_topic: str,
    output: str,
    broker_log: str | None = None,
    interval: str | None = None,
) -> None:
    """Consume fetch messages and publish the deals from the requested pages.

    With --broker-log, read the fetch topic by name from that multi-topic Parquet log.
    """
    job = ingestion.FetchJob(
        spark, output, _open_feed(spark, feed), open_topic(spark, deal_topic)
    )
    _run_streaming_job(job, _messages(spark, fetch_topic, broker_log), interval)


def crawl_to_files(
    spark: SparkSession,
    responses: str,
    categories: str,
    output: str,
    focus: Sequence[str] = FOCUS_PARENTS,
) -> None:
    """Append crawled deals, split by parent category, and their merchants to JSON Lines files."""
    pages_df = read_parquet(spark, responses, "feed_pages")
    categories_df = read_parquet(spark, categories, "categories")
    crawl_jobs.crawl_to_category_files(pages_df, categories_df, output, focus)


def feed_to_catalogue(
    spark: SparkSession,
    feed: str,
    categories: str,
    fetch_topic: str,
    history: str,
    cached: str,
    catalogue: str,
) -> DataFrame:
    """Plan, fetch, archive and clean one crawl, and merge it into the catalogue."""
    categories_df = read_parquet(spark, categories, "categories")
    return crawl_jobs.feed_to_catalogue(
        _fetch_probe_responses(feed, categories_df),
        categories_df,
        _open_feed(spark, feed),
        open_topic(spark, fetch_topic),
        RawArchive(spark, history, cached),
        catalogue,
    )


def load_deal_tables(
    spark: SparkSession,
    archive: str,
    database: str,
    rejects: str,
    parquet: bool = False,
) -> None:
    """Load the price, discount and provider tables from a text archive (Parquet with --parquet)."""
    lines_df = (
        read_parquet(spark, archive, "archive_lines")
        if parquet
        else read_archive_folder(spark, archive)
    )
    tables = catalogue_jobs.load_deal_tables(
        lines_df, database, AppendLog(spark, rejects)
    )
    for table in tables.values():
        table.compact()


def refresh_versions(
    spark: SparkSession, history: str, cached: str, view: str, rebuild: bool = False
) -> None:
    """Refresh the deal versions table from the archive: incrementally, or fully with --rebuild."""
    catalogue_jobs.DealVersionView(spark, view).catch_up(
        RawArchive(spark, history, cached), rebuild
    )


def load_datasets(
    spark: SparkSession, datasets: Sequence[str], merchants: str, database: str
) -> DataFrame:
    """Load JSON Lines deal datasets, given as NAME=PATH, and merchants into keyed tables."""
    paths = _parse_key_value_pairs(datasets)
    return dataset_jobs.load_category_datasets(
        spark, paths, merchants, database, _OFFER_TABLES
    )


def load_users(
    spark: SparkSession, profiles: str, locations: str, users: str, rejects: str
) -> None:
    """Load user profiles into the users table, geocoding them from a zip code CSV file."""
    profiles_df = read_parquet(spark, profiles, "user_profiles")
    load_user_profiles(profiles_df, locations, users, AppendLog(spark, rejects))


def stream_archive(
    spark: SparkSession,
    deal_topic: str,
    history: str,
    cached: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Copy the deal topic into the history and cached zones of the archive."""
    messages_df = open_topic(spark, deal_topic).stream()
    lines_df = messages_df.selectExpr(
        "payload as raw_line", "produced_at as ingested_at"
    )
    _run_streaming_job(
        ingestion.ArchiveJob(spark, output, RawArchive(spark, history, cached)),
        lines_df,
        interval,
    )


def republish_indexes(
    spark: SparkSession,
    exports: str,
    deal_topic: str,
    history: str,
    cached: str,
    backup: str,
    output: str,
    file_format: str = "json",
    interval: str | None = None,
) -> None:
    """Stream a directory of search index exports to a topic, the archive and a backup."""
    topic = open_topic(spark, deal_topic)
    archive = RawArchive(spark, history, cached)
    job = ingestion.RepublishJob(spark, output, topic, archive, backup)
    _run_streaming_job(job, stream_index_export(spark, exports, file_format), interval)


def stream_catalogue(
    spark: SparkSession,
    deal_topic: str,
    output: str,
    backfill: str | None = None,
    interval: str | None = None,
) -> None:
    """Maintain the catalogue of current deals from the deal topic.

    With --backfill, first ingest a table of older deal messages that the topic no longer retains.
    """
    job = ingestion.CatalogueJob(spark, output)
    if backfill:
        job.backfill(backfill, "wide_deals")
    _run_streaming_job(job, _deals(spark, deal_topic), interval)


def stream_subscriptions(
    spark: SparkSession,
    topic: str,
    output: str,
    broker_log: str | None = None,
    interval: str | None = None,
) -> None:
    """Split the subscription topic into typed events and rejected records."""
    _run_streaming_job(
        activity.SubscriptionJob(spark, output),
        _messages(spark, topic, broker_log),
        interval,
    )


def stream_activity(
    spark: SparkSession,
    topic: str,
    output: str,
    trends: str | None = None,
    purchases: str | None = None,
    expire: bool = False,
    broker_log: str | None = None,
    interval: str | None = None,
) -> None:
    """Maintain the category trends and the purchase log from the subscription topic.

    With --expire, remove rows older than the retention periods of the live charts.
    """
    job = activity.UserActivityJob(spark, output, trends, purchases, expire)
    _run_streaming_job(job, _messages(spark, topic, broker_log), interval)


def stream_trends(
    spark: SparkSession,
    topic: str,
    output: str,
    lateness: str = activity.ALLOWED_LATENESS,
    broker_log: str | None = None,
    interval: str | None = None,
) -> None:
    """Maintain category trends, finalising each window after the allowed lateness."""
    events_df = parse_messages(_messages(spark, topic, broker_log))
    _run_streaming_job(activity.TrendJob(spark, output, lateness), events_df, interval)


def stream_rankings(
    spark: SparkSession,
    topic: str,
    output: str,
    broker_log: str | None = None,
    interval: str | None = None,
) -> None:
    """Rank the most purchased categories in each sliding window."""
    events_df = parse_messages(_messages(spark, topic, broker_log))
    _run_streaming_job(activity.MostPurchasedJob(spark, output), events_df, interval)


def stream_affinity(
    spark: SparkSession, interactions: str, output: str, interval: str | None = None
) -> None:
    """Update affinity scores as interactions arrive in a directory."""
    events_df = stream_parquet(spark, interactions, "interactions")
    _run_streaming_job(affinity.AffinityJob(spark, output), events_df, interval)


def stream_sessions(
    spark: SparkSession,
    interactions: str,
    output: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> None:
    """Group interactions into shopping sessions as they arrive in a directory."""
    events_df = stream_parquet(spark, interactions, "interactions")
    _run_streaming_job(
        sessions.SessionJob(spark, output, gap_seconds), events_df, interval
    )


def alert_discounts(
    spark: SparkSession,
    deal_topic: str,
    subscriptions: str,
    output: str,
    threshold: float = search.HIGH_DISCOUNT_THRESHOLD,
    interval: str | None = None,
) -> None:
    """Alert subscribers to the first high-discount deal in each category that they follow."""
    interests_df = interests(
        valid_events(read_parquet(spark, subscriptions, "subscriptions"))
    )
    job = alerts.DealAlertJob(spark, output, interests_df, threshold)
    _run_streaming_job(job, _deals(spark, deal_topic), interval)


def alert_price_drops(
    spark: SparkSession,
    deal_topic: str,
    interactions: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Alert users when the price of a favorite deal drops within a day."""
    interactions_df = stream_parquet(spark, interactions, "interactions")
    events_df = alerts.build_price_watch_events(
        interactions_df, _deals(spark, deal_topic)
    )
    _run_streaming_job(alerts.PriceDropJob(spark, output), events_df, interval)


def alert_by_taste(
    spark: SparkSession,
    deal_topic: str,
    past_deals: str,
    interactions: str,
    users: str,
    output: str,
    threshold: float = alerts.APPEAL_THRESHOLD,
    interval: str | None = None,
) -> None:
    """Train a preference model on past interactions and alert users to high-scoring new deals."""
    past_deals_df = read_parquet(spark, past_deals, "wide_deals")
    interactions_df = usable_interactions(
        read_parquet(spark, interactions, "interactions")
    )
    model = AppealModel.train(
        interactions_df,
        current_deals(past_deals_df),
        open_users_table(spark, users).read(),
    )
    job = alerts.LearnedAlertJob(
        spark, output, model, past_deals_df.select("id"), threshold
    )
    _run_streaming_job(job, _deals(spark, deal_topic), interval)
