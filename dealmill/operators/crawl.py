"""Crawl planning for the paginated deal feed.

A probe requests a category's total deal count. The pages to fetch are then published as fetch
messages like ``2024-02-16T08:00:00 => URL => [1, 2, 3]``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lag,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    when,
)

from dealmill.functions.times import iso_time, utc_date, integer_divide
from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.pages import PAGE_SUFFIX, with_reported_total
from dealmill.operators.taxonomy import filter_subcategories

DEALS_PER_PAGE = 100
# Totals can change during a crawl, so request this many extra pages after the last full one.
SPARE_PAGES = 10
PAGES_PER_MESSAGE = 10
TOPIC_PARTITIONS = 4
SWEEP_PAGES = 100

_PAGE_LIST_PATTERN = r"\A\[ *+\d{1,9} *+(?:, *+\d{1,9} *+)*+\]\z"


def crawl_targets(
    categories: DataFrame,
    slugs: Sequence[str] | None = None,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Assign subcategories to topic partitions round-robin, then filter to ``slugs`` if given."""
    subcategories = filter_subcategories(categories).select("slug")
    ranked = Groups.measure(subcategories).number(subcategories, ["slug"], "rank")
    targets = ranked.selectExpr(
        "slug", f"int((rank - 1) % {num_partitions:d}) as partition_key"
    )
    return targets if slugs is None else targets.filter(col("slug").isin(*slugs))


def _with_page_size(url: Column) -> Column:
    """Append the page size that crawl plans assume, unless the URL already sets ``per_page``."""
    url_with_page_size = concat(url, lit(f";per_page={DEALS_PER_PAGE}"))
    return when(url.rlike("[?;]per_page="), url).otherwise(url_with_page_size)


def sweep_feeds(responses: DataFrame) -> DataFrame:
    """Return the distinct feed URLs of recorded page responses that have no category filter."""
    url = col("url")
    pages = responses.filter(url.rlike(PAGE_SUFFIX) & ~url.contains(";category_slug="))
    return pages.select(regexp_replace(url, PAGE_SUFFIX, "").alias("url")).distinct()


def sweep_urls(feeds: DataFrame, num_pages: int = SWEEP_PAGES) -> DataFrame:
    """Build URLs for each feed's first ``num_pages`` pages, regardless of its reported total."""
    pages = feeds.select("url", explode(sequence(lit(1), lit(num_pages), lit(1))))
    return pages.select(
        concat_ws(";page=", _with_page_size(col("url")), "col").alias("url")
    )


def probe_urls(
    targets: DataFrame, base_url: str, last_visits: DataFrame | None = None
) -> DataFrame:
    """Build the ``url`` that requests each target's total deal count.

    Categories in ``last_visits`` request only deals updated since their own last visit.
    """
    url = concat(_with_page_size(lit(base_url)), lit(";category_slug="), "slug")
    if last_visits is not None:
        targets = targets.join(
            last_visits.withColumnRenamed("category", "slug"), "slug", "left"
        )
        url = concat_ws(";updated_after=", url, iso_time("last_visit"))
    return targets.select(url.alias("url"))


def _probe_totals(responses: DataFrame, targets: DataFrame) -> DataFrame:
    url = col("url")
    probes = responses.filter(url.contains(";category_slug=") & ~url.contains(";page="))
    slug = regexp_extract(url, ";category_slug=([^;]*)", 1)
    return with_reported_total(probes).withColumn("slug", slug).join(targets, "slug")


def find_failed_probes(
    responses: DataFrame, targets: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return probes that failed, could not be parsed, or whose page count overflows an int."""
    probes = _probe_totals(responses, targets).filter(
        "reported_total is distinct from 0"
    )
    return probes.join(
        plan.select("response_id").distinct(), "response_id", "left_anti"
    )


def plan_page_fetches(
    responses: DataFrame,
    targets: DataFrame,
    deals_per_page: int = DEALS_PER_PAGE,
    spare_pages: int = SPARE_PAGES,
    pages_per_message: int = PAGES_PER_MESSAGE,
) -> DataFrame:
    """Build one fetch message per chunk of pages for each target probe with a positive total."""
    last_page = integer_divide(col("reported_total"), deals_per_page) + spare_pages
    nonempty_probes = (
        _probe_totals(responses, targets)
        .withColumn("last_page", last_page.try_cast("int"))
        .filter("reported_total > 0 and last_page > 0")
    )
    chunk_starts = sequence(lit(1), "last_page", lit(pages_per_message))
    chunk_end = least(col("first_page") + (pages_per_message - 1), "last_page")
    payload = concat_ws(
        " => ", iso_time("fetched_at"), "url", col("pages").cast("string")
    )
    return (
        nonempty_probes.select(
            "*", posexplode(chunk_starts).alias("index", "first_page")
        )
        .withColumn("pages", sequence("first_page", chunk_end))
        .select(
            "response_id",
            (col("index") + 1).alias("chunk_no"),
            "slug",
            "partition_key",
            "pages",
            payload.alias("payload"),
        )
    )


def expand_fetch_messages(messages: DataFrame) -> DataFrame:
    """Explode each message's ``payload`` into one request per page, skipping malformed messages."""
    parsed = messages.select(
        "message_id", split("payload", "=>").alias("pieces")
    ).selectExpr(
        "message_id",
        "size(pieces) as piece_count",
        "trim(get(pieces, 1)) as url",
        "trim(get(pieces, 2)) as page_list",
    )
    valid = parsed.filter("piece_count = 3 and url != ''").filter(
        col("page_list").rlike(_PAGE_LIST_PATTERN)
    )
    pages = regexp_extract_all("page_list", lit(r"\d+"), 0).try_cast("array<int>")
    return valid.select("*", posexplode(pages).alias("index", "page")).selectExpr(
        "message_id",
        "index + 1 as slot",
        "page",
        "concat(url, ';page=', page) as page_url",
    )


def latest_visits(deals: DataFrame) -> DataFrame:
    """Return each category's latest ``ingested_at`` as its ``last_visit`` watermark."""
    return deals.groupBy("category").agg(F.max("ingested_at").alias("last_visit"))


def updated_since_last_visit(deals: DataFrame) -> DataFrame:
    """Return the typed deal messages that an incremental crawl would have fetched.

    A visit is the crawl of one category on one day. The first is a full load; later visits include
    only deals updated after the previous visit ended.
    """
    messages = deals.select("message_id", "ingested_at", "id", "category", "updated_at")
    dated_messages = messages.withColumn("visit_date", utc_date("ingested_at"))
    visit_key = ["category", "visit_date"]
    previous_end = lag("ended_at").over(
        Window.partitionBy("category").orderBy("visit_date")
    )
    visits = (
        dated_messages.groupBy(*visit_key)
        .agg(F.max("ingested_at").alias("ended_at"))
        .select(*visit_key, previous_end.alias("last_visit"))
    )
    return (
        join_lookup_table(
            dated_messages.distinct(), visits, visit_key, ["message_id"], "inner"
        )
        .filter("last_visit is null or updated_at > last_visit")
        .select(*messages.columns, "last_visit")
    )
