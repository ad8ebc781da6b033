"""Queries on crawl plans, feed responses, and the deals and merchants extracted from them."""

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators import crawl, messages, pages
from dealmill.operators.cleaning import typed_deals
from dealmill.plans import crawl as crawl_jobs
from dealmill.session import create_scratch_dir
from dealmill.sources.archive import RawArchive
from dealmill.sources.feed import RecordedFeed
from dealmill.sources.tables import read_for_parsing, read_table
from dealmill.sources.topics import FolderTopic

FETCH_TOPIC = "deal_urls"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "feed_pages")


def _open_recorded_feed(spark: SparkSession, data_dir: str) -> RecordedFeed:
    return RecordedFeed(read_table(spark, data_dir, "feed_pages"))


def _read_fetch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.filter_by_topic(
        read_table(spark, data_dir, "topic_messages"), FETCH_TOPIC
    )


def plan_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ten-page fetch messages covering the total reported by each subcategory's probe."""
    topic = FolderTopic(spark, create_scratch_dir(spark, "fetch-topic"))
    categories = read_table(spark, data_dir, "categories")
    return crawl_jobs.plan_crawl(_responses(spark, data_dir), categories, topic)


def expand_fetch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each well-formed fetch message into one download request per page."""
    return crawl.expand_fetch_messages(_read_fetch_messages(spark, data_dir))


def scan_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recorded response for each requested page."""
    feed = _open_recorded_feed(spark, data_dir)
    return crawl_jobs.fetch_pages(expand_fetch_messages(spark, data_dir), feed)


def pages_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested pages that still have no valid response, with the failure reason."""
    requests = expand_fetch_messages(spark, data_dir)
    return pages.pages_to_retry(requests, scan_paged_feed(spark, data_dir))


def crawl_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the requested pages and publish each of their deals as a flat JSON message."""
    feed = _open_recorded_feed(spark, data_dir)
    topic = FolderTopic(spark, create_scratch_dir(spark, "deal-topic"))
    return crawl_jobs.crawl_to_topic(_read_fetch_messages(spark, data_dir), feed, topic)


def crawl_to_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write merchant files and deal files for each focus category, then read the deals back."""
    categories = read_table(spark, data_dir, "categories")
    output_dir = create_scratch_dir(spark, "category-files")
    return crawl_jobs.crawl_to_category_files(
        _responses(spark, data_dir), categories, output_dir
    )


def feed_to_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline, from the probes to the stored catalogue of current deals."""
    scratch_dir = create_scratch_dir(spark, "crawl")
    return crawl_jobs.feed_to_catalogue(
        _responses(spark, data_dir),
        read_table(spark, data_dir, "categories"),
        _open_recorded_feed(spark, data_dir),
        FolderTopic(spark, f"{scratch_dir}/fetch-topic"),
        RawArchive(spark, f"{scratch_dir}/history", f"{scratch_dir}/cached"),
        f"{scratch_dir}/catalogue",
    )


def filter_usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed response, including its deal count and reported total."""
    return pages.classify_pages(_responses(spark, data_dir))


def flatten_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each deal on a usable page into a row that includes its merchant fields."""
    return pages.flatten_deals(_responses(spark, data_dir))


def extract_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the merchant from each crawled deal, normalizing missing values to blanks."""
    return pages.extract_entry_merchants(
        pages.extract_deal_entries(_responses(spark, data_dir))
    )


def split_deals_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawled focus-category deals in the narrow schema, which references merchants by id.

    Join to :func:`extract_merchants` on response and entry to get the merchant records.
    """
    categories = read_table(spark, data_dir, "categories")
    return pages.extract_focus_entries(_responses(spark, data_dir), categories).drop(
        "merchant"
    )


def merge_crawl_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deal records across crawls, recording how often and when each was seen."""
    return pages.merge_snapshots(_responses(spark, data_dir))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's reported deal count with the distinct deals received in each crawl."""
    return pages.audit_crawls(_responses(spark, data_dir))


def filter_updated_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to deal messages updated since their category's previous crawl.

    All messages from a category's first crawl are kept.
    """
    return crawl.updated_since_last_visit(
        typed_deals(read_table(spark, data_dir, "wide_deals"))
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer lag for each topic partition."""
    return messages.consumer_lag(read_table(spark, data_dir, "topic_messages"))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute produced and consumed message counts and time to first consumption per topic."""
    return messages.ingest_metrics(read_table(spark, data_dir, "topic_messages"))
