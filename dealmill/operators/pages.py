"""Parse the feed's nested JSON pages into flat deal and merchant records.

``responses`` DataFrames contain ``response_id``, ``url``, ``fetched_at``, ``status`` and ``body``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    when,
)

from dealmill.functions.json_values import json_integer, parse_json_with_fallback
from dealmill.functions.numbers import decimal_text
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.operators.taxonomy import FOCUS_PARENTS, assign_parent_category
from dealmill.schemas import (
    INLINED_MERCHANT_FIELDS,
    MERCHANT_SCHEMA,
    NARROW_DEAL_SCHEMA,
    WIDE_DEAL_SCHEMA,
    to_ddl,
)

# Maps deal column names to source feed fields, where the two differ.
_FEED_FIELD_MAPPING = {
    "category": "category_slug",
    "sub_category": "category_slug",
    "title": "short_title",
    "url": "untracked_url",
    "merchant_id": "merchant.id",
}
_FEED_DEAL_SCHEMA = {
    _FEED_FIELD_MAPPING.get(name, name): data_type
    for name, data_type in NARROW_DEAL_SCHEMA.items()
    if name != "merchant_id"
} | {"merchant": f"struct<{to_ddl(MERCHANT_SCHEMA)}>"}

PAGE_SUFFIX = r";page=\d+\z"


def _parse_responses(
    responses: DataFrame, deal_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse ``body`` into ``page`` (null for failed or malformed responses) and ``reported_total``.

    Most pages match the feed schema and are parsed directly. The rest are reparsed with a slower
    fallback that discards only the values that do not match.
    """
    page_fields = {"query": "struct<total variant>"}
    if deal_fields:
        page_fields["deals"] = f"array<struct<deal struct<{to_ddl(deal_fields)}>>>"
    schema = f"struct<{to_ddl(page_fields)}>"
    body = when(col("status") < 400, col("body"))
    parsed = parse_json_with_fallback(responses, "page", body, schema)
    return parsed.withColumn(
        "reported_total", json_integer(col("page.query.total"))
    ).drop("body")


def with_reported_total(responses: DataFrame) -> DataFrame:
    """Add the total deal count reported by each response, or null if it cannot be parsed."""
    return _parse_responses(responses).drop("page")


def _with_page_status(responses: DataFrame) -> DataFrame:
    """Add each response's page status (``verdict``), ``reported_total`` and ``deal_ids``."""
    deal_ids = coalesce(array_compact("page.deals.deal")["id"], array())
    page_status = (
        when(col("status").isNull() | (col("status") >= 400), "failed")
        .when(col("page").isNull(), "bad_json")
        .when(size("deal_ids") == 0, "empty")
        .otherwise("usable")
    )
    parsed = _parse_responses(responses, {"id": "bigint"})
    return parsed.withColumn("deal_ids", deal_ids).withColumn("verdict", page_status)


def classify_pages(responses: DataFrame) -> DataFrame:
    """Classify each response as 'failed', 'bad_json', 'empty' or 'usable', and count its deals."""
    return _with_page_status(responses).select(
        "response_id", "verdict", size("deal_ids").alias("deal_count"), "reported_total"
    )


def pages_to_retry(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requested pages whose response is missing, failed or malformed, with the ``reason``.

    Expects at most one response per page. Empty pages are not retried because crawls intentionally
    request extra pages.
    """
    page_statuses = _with_page_status(responses).selectExpr(
        "url as page_url", "verdict as reason", "status"
    )
    return (
        requests.groupBy("page_url")
        .agg(count("*").alias("requests"))
        .join(page_statuses, "page_url", "left")
        .fillna({"reason": "no_response"})
        .filter("reason not in ('usable', 'empty')")
    )


def _normalize_merchant_field(field: str, value: Column) -> Column:
    if field == "id":
        return nullif(value, lit(0))
    if MERCHANT_SCHEMA[field] == "double":
        value = when(value != 0, decimal_text(value))
    return coalesce(value, lit(""))


def normalize_merchant_fields(merchants: DataFrame) -> DataFrame:
    """Normalize missing merchant values (null or zero) to null for the id and '' otherwise."""
    return merchants.withColumns(
        {
            field: _normalize_merchant_field(field, col(field))
            for field in MERCHANT_SCHEMA
        }
    )


def extract_deal_entries(responses: DataFrame) -> DataFrame:
    """Explode usable pages into one row per deal, with wide-schema fields and nested ``merchant``.

    ``response_id``, ``page_url``, ``fetched_at`` and ``entry_no`` identify each row's source.
    """
    entries = _parse_responses(responses, _FEED_DEAL_SCHEMA).select(
        "response_id",
        "url",
        "fetched_at",
        posexplode("page.deals.deal").alias("index", "deal"),
    )
    merchant_columns = {
        f"merchant_{field}": _normalize_merchant_field(field, col(f"merchant.{field}"))
        for field in INLINED_MERCHANT_FIELDS
    }
    return (
        entries.filter("deal is not null")
        .selectExpr(
            "response_id",
            "url as page_url",
            "fetched_at",
            "index + 1 as entry_no",
            "deal.merchant",
            *[
                f"deal.{_FEED_FIELD_MAPPING.get(name, name)} as {name}"
                for name in NARROW_DEAL_SCHEMA
            ],
        )
        .withColumns(merchant_columns)
    )


def flatten_deals(responses: DataFrame) -> DataFrame:
    """Return usable entries in the wide deal schema, keyed by ``response_id`` and ``entry_no``."""
    return extract_deal_entries(responses).select(
        "response_id", "entry_no", *WIDE_DEAL_SCHEMA
    )


def extract_entry_merchants(entries: DataFrame) -> DataFrame:
    """Extract and normalize the non-null merchants from :func:`extract_deal_entries` output."""
    with_merchant = entries.filter("merchant is not null")
    return normalize_merchant_fields(
        with_merchant.select("response_id", "entry_no", "merchant.*")
    )


def extract_focus_entries(
    responses: DataFrame,
    categories: DataFrame,
    focus_parents: Sequence[str] = FOCUS_PARENTS,
) -> DataFrame:
    """Return narrow-schema deals in the given parent categories, with their nested ``merchant``."""
    entries = extract_deal_entries(responses).select(
        "response_id", "entry_no", *NARROW_DEAL_SCHEMA, "merchant"
    )
    return assign_parent_category(entries, categories, focus_parents)


def merge_snapshots(responses: DataFrame) -> DataFrame:
    """Deduplicate deal records across crawls, with occurrence counts and first/last seen times."""
    return (
        extract_deal_entries(responses)
        .groupBy(*WIDE_DEAL_SCHEMA)
        .agg(
            count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def audit_crawls(responses: DataFrame) -> DataFrame:
    """Reconcile each crawl's reported total with the number of distinct deals received.

    Pagination shifts during a crawl, so some deals are duplicated and others are missed.
    """
    pages = _with_page_status(responses.filter(col("url").rlike(PAGE_SUFFIX)))
    entries = pages.select(
        regexp_replace("url", PAGE_SUFFIX, "").alias("crawl_url"),
        col("verdict").isin("failed", "bad_json").alias("bad"),
        "reported_total",
        "deal_ids",
    ).select("*", posexplode_outer("deal_ids").alias("index", "id"))
    is_first_row_of_page = coalesce("index", lit(0)) == 0
    missing_count = col("highest_total") - col("unique_deals")
    return (
        entries.groupBy("crawl_url")
        .agg(
            count_if(is_first_row_of_page).alias("responses"),
            count_if(is_first_row_of_page & col("bad")).alias("bad_responses"),
            F.min("reported_total").alias("lowest_total"),
            F.max("reported_total").alias("highest_total"),
            count("id").alias("entries"),
            count_distinct("id").alias("unique_deals"),
        )
        .withColumn("duplicates", col("entries") - col("unique_deals"))
        .withColumn("missing", when(missing_count < 0, 0).otherwise(missing_count))
    )


def parse_feed_categories(responses: DataFrame) -> DataFrame:
    """The category tree in responses like ``{"categories": [{"category": {"slug": ...}}]}``.

    A slug that is listed twice counts by its last entry. Its ``name``, if any, is its ``label``.
    """
    category_schema = "struct<slug string, parent_slug string, name string>"
    schema = f"struct<categories array<struct<category {category_schema}>>>"
    body = when(col("status") < 400, col("body"))
    entries = parse_json_with_fallback(responses, "feed", body, schema).select(
        "fetched_at", posexplode("feed.categories.category").alias("index", "category")
    )
    valid_entries = entries.select("*", "category.*").filter("slug is not null")
    latest = deduplicate_by_key(valid_entries, ["slug"], ["-fetched_at", "-index"])
    return latest.selectExpr("slug", "parent_slug", "name as label")
