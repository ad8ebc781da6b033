"""Crawl jobs: probe the feed, plan and fetch its pages, and publish the deals downstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline

from dealmill.functions.json_values import LOSSLESS_JSON_OPTIONS, to_json_line
from dealmill.operators.cleaning import strip_markup, typed_deals
from dealmill.operators.crawl import (
    crawl_targets,
    expand_fetch_messages,
    plan_page_fetches,
    probe_urls,
    find_failed_probes,
)
from dealmill.operators.decoding import encode_messages
from dealmill.operators.groups import Groups
from dealmill.operators.pages import (
    extract_deal_entries,
    extract_entry_merchants,
    extract_focus_entries,
)
from dealmill.operators.taxonomy import FOCUS_PARENTS
from dealmill.schemas import (
    CLEAN_DEAL_SCHEMA,
    MERCHANT_SCHEMA,
    NARROW_DEAL_SCHEMA,
    WIDE_DEAL_SCHEMA,
    to_ddl,
)
from dealmill.session import cached, checkpoint, run_concurrently
from dealmill.sources.archive import RawArchive, read_archive_folder
from dealmill.sources.feed import Feed
from dealmill.sources.files import AppendLog, append_json_lines, read_json_lines
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.topics import Topic

# Archived crawl records include source metadata, which breaks ties during deduplication.
_CRAWLED_DEAL_SCHEMA = WIDE_DEAL_SCHEMA | {
    "fetched_at": "timestamp",
    "response_id": "bigint",
    "entry_no": "int",
}
_LATEST_ENTRY_ORDER = ("-updated_at", "-fetched_at", "-response_id", "-entry_no")


def fetch_category_totals(
    feed: Feed,
    base_url: str,
    categories: DataFrame,
    slugs: Sequence[str] | None = None,
    last_visits: DataFrame | None = None,
) -> DataFrame:
    """Probe the feed for the deal count of every sub-category, or only of those in ``slugs``."""
    return feed.fetch(
        probe_urls(crawl_targets(categories, slugs), base_url, last_visits)
    )


def plan_crawl(
    probes: DataFrame,
    categories: DataFrame,
    fetch_topic: Topic,
    slugs: Sequence[str] | None = None,
    quarantine: AppendLog | None = None,
) -> DataFrame:
    """Build fetch messages from the probes, publish them keyed by partition, and return them.

    Probes that yield no plan are appended to ``quarantine``, if provided.
    """
    targets = crawl_targets(categories, slugs)
    plan = checkpoint(plan_page_fetches(probes, targets))
    if quarantine:
        quarantine.append(find_failed_probes(probes, targets, plan))
    fetch_topic.publish(
        plan.selectExpr("string(partition_key) as message_key", "payload")
    )
    return plan


def fetch_pages(requests: DataFrame, feed: Feed) -> DataFrame:
    """Fetch the feed's response for each distinct ``page_url`` in ``requests``."""
    return feed.fetch(requests.selectExpr("page_url as url"))


def crawl_to_topic(
    fetch_messages: DataFrame,
    feed: Feed,
    deal_topic: Topic,
    write_id: str | None = None,
) -> DataFrame:
    """Publish a JSON message for each deal on each requested page, and return those deals.

    Each page is fetched and parsed once, but its deals are emitted once per request.
    """
    requests = expand_fetch_messages(fetch_messages)
    entries = extract_deal_entries(fetch_pages(requests, feed))
    joined = Groups.measure(requests, "page_url").join(
        requests, entries, ["message_id", "slot"]
    )
    deals = checkpoint(
        joined.select("message_id", "slot", "page", "entry_no", *WIDE_DEAL_SCHEMA)
    )
    deal_topic.publish(encode_messages(deals), write_id)
    return deals


def crawl_to_category_files(
    responses: DataFrame,
    categories: DataFrame,
    folder: str,
    focus: Sequence[str] = FOCUS_PARENTS,
) -> DataFrame:
    """Append narrow-schema deals to ``folder``/deals and merchants to ``folder``/merchants.

    Deals are partitioned by parent category. Returns all stored deals after the append.
    """
    spark = responses.sparkSession
    deals_path = f"{folder}/deals"
    with cached(extract_focus_entries(responses, categories, focus)) as entries:
        deals = entries.select(*NARROW_DEAL_SCHEMA)
        merchants = extract_entry_merchants(entries).select(*MERCHANT_SCHEMA)
        run_concurrently(
            spark,
            lambda: append_json_lines(deals, deals_path, folder_per="category"),
            lambda: append_json_lines(merchants, f"{folder}/merchants"),
        )
    return read_json_lines(spark, deals_path, NARROW_DEAL_SCHEMA)


def feed_to_catalogue(
    probes: DataFrame,
    categories: DataFrame,
    feed: Feed,
    fetch_topic: Topic,
    archive: RawArchive,
    catalogue_path: str,
) -> DataFrame:
    """Plan, fetch, archive and clean one crawl, upsert it, and return the updated catalogue."""
    spark = probes.sparkSession
    plan = plan_crawl(probes, categories, fetch_topic)
    requests = expand_fetch_messages(
        plan.selectExpr("response_id as message_id", "payload")
    )
    lines = extract_deal_entries(fetch_pages(requests, feed)).select(
        to_json_line(_CRAWLED_DEAL_SCHEMA).alias("raw_line"),
        col("fetched_at").alias("ingested_at"),
    )
    archived = read_archive_folder(spark, archive.append(checkpoint(lines)))
    records = archived.select(
        inline(
            array(
                from_json(
                    "raw_line", to_ddl(_CRAWLED_DEAL_SCHEMA), LOSSLESS_JSON_OPTIONS
                )
            )
        )
    )
    catalogue = KeyedTable(
        spark,
        catalogue_path,
        ["id"],
        _LATEST_ENTRY_ORDER,
        replace=False,
        finish=strip_markup,
    )
    catalogue.upsert(typed_deals(records))
    return catalogue.read().select(*CLEAN_DEAL_SCHEMA)
