"""Merchant deduplication, deal enrichment and entity resolution.

``records`` are raw merchant records, where a higher ``line_no`` means a later write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from dealmill.operators.components import connected_components
from dealmill.operators.groups import Groups
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.session import checkpoint

DIRECTORY_COLUMNS = ("id", "name", "address", "postal_code", "country", "phone_number")
MERCHANT_TABLE_COLUMNS = (*DIRECTORY_COLUMNS, "region", "longitude", "latitude", "url")
MIN_PHONE_DIGITS = 7

_ENRICHMENT_FIELDS = (
    "name",
    "address",
    "postal_code",
    "region",
    "country",
    "phone_number",
    "latitude",
    "longitude",
)


def _filter_valid_ids(records: DataFrame) -> DataFrame:
    return records.filter(col("id") != 0)


def latest_merchants(records: DataFrame) -> DataFrame:
    """Return each merchant's latest record without merging fields, excluding null and zero ids."""
    return deduplicate_by_key(_filter_valid_ids(records), ["id"], ["-line_no"]).select(
        *MERCHANT_TABLE_COLUMNS
    )


def merchant_directory(merchants: DataFrame) -> DataFrame:
    """Select the contact details from the merchant table."""
    return merchants.select(*DIRECTORY_COLUMNS)


def enrich_with_merchants(
    deals: DataFrame, merchants: DataFrame, merchant_groups: Groups | None = None
) -> DataFrame:
    """Left join merchant details onto deals and add a ``merchant_found`` flag.

    ``merchant_groups`` may be precomputed from a DataFrame that is cheaper to scan than ``deals``.
    """
    details = merchants.selectExpr(
        "id as merchant_id",
        "true as merchant_found",
        *[f"{field} as merchant_{field}" for field in _ENRICHMENT_FIELDS],
    )
    merchant_groups = merchant_groups or Groups.measure(deals, "merchant_id")
    joined = merchant_groups.join(deals, details, deals.columns, "left")
    return joined.select(*deals.columns, *details.columns[1:]).fillna(
        {"merchant_found": False}
    )


def _normalise_contacts(records: DataFrame) -> DataFrame:
    """Return distinct (``id``, ``contact``) pairs with normalised phone numbers and URLs."""
    digits = regexp_replace("phone_number", "[^0-9]+", "")
    normalised = records.select(
        "id", digits.alias("phone"), lower(trim("url")).alias("site")
    )
    phone = when(length("phone") >= MIN_PHONE_DIGITS, concat(lit("phone "), "phone"))
    site = when(col("site") != "", concat(lit("site "), "site"))
    return (
        normalised.select("id", explode(array(phone, site)).alias("contact"))
        .dropna()
        .distinct()
    )


def resolve_merchant_identities(records: DataFrame) -> DataFrame:
    """Group merchant ids that are transitively linked by shared phone numbers or URLs.

    ``group_id`` is the smallest id in the group. Ids that share a contact are each linked to the
    smallest of them, which connects them without generating every pair.
    """
    records = _filter_valid_ids(records)
    contacts = checkpoint(_normalise_contacts(records))
    contact_stats = contacts.groupBy("contact").agg(
        F.min("id").alias("right"), count("*").alias("ids")
    )
    edges = Groups.measure(contacts, "contact").join(
        contacts, contact_stats.filter("ids > 1"), ["id"]
    )
    components = connected_components(edges.withColumnRenamed("id", "left"))
    groups = components.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    memberships = Groups.measure(components, "leader").join(
        components, groups, ["node"]
    )
    return (
        records.select("id")
        .distinct()
        .join(memberships.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) as group_id",
            "coalesce(group_size, 1) as group_size",
        )
    )
