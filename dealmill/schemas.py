"""Record schemas for the platform, as ordered mappings from field name to Spark SQL type."""

from collections.abc import Mapping

DEAL_TIMESTAMP_COLUMNS = ("expires_at", "created_at", "updated_at")
DEAL_COORDINATE_COLUMNS = ("merchant_latitude", "merchant_longitude")

# A deal that references its merchant by id. Timestamps are strings, as sent by the feed.
NARROW_DEAL_SCHEMA = {
    "id": "bigint",
    "category": "string",
    "sub_category": "string",
    "title": "string",
    "description": "string",
    "fine_print": "string",
    "number_sold": "bigint",
    "url": "string",
    "price": "double",
    "discount_percentage": "double",
    "provider_name": "string",
    "online": "boolean",
    "expires_at": "string",
    "created_at": "string",
    "updated_at": "string",
    "merchant_id": "bigint",
}

MERCHANT_SCHEMA = {
    "id": "bigint",
    "name": "string",
    "address": "string",
    "locality": "string",
    "region": "string",
    "postal_code": "string",
    "country": "string",
    "country_code": "string",
    "latitude": "double",
    "longitude": "double",
    "phone_number": "string",
    "url": "string",
}

INLINED_MERCHANT_FIELDS = tuple(
    f for f in MERCHANT_SCHEMA if f not in ("id", "country_code", "url")
)

# A deal denormalized with its merchant. Coordinates are strings because a missing value is ''.
WIDE_DEAL_SCHEMA = NARROW_DEAL_SCHEMA | {
    f"merchant_{field}": "string" for field in INLINED_MERCHANT_FIELDS
}

# A wide deal decoded from the archive or a search index.
DECODED_DEAL_SCHEMA = WIDE_DEAL_SCHEMA | dict.fromkeys(
    DEAL_COORDINATE_COLUMNS, "double"
)

# A cleaned catalogue row: plain text, defaults applied and timestamps parsed.
CLEAN_DEAL_SCHEMA = {
    name: "timestamp" if name in DEAL_TIMESTAMP_COLUMNS else data_type
    for name, data_type in DECODED_DEAL_SCHEMA.items()
    if name != "merchant_postal_code"
}

# Raw input schemas, keyed by Parquet table name.
TABLE_SCHEMAS = {
    "wide_deals": {"message_id": "bigint", "ingested_at": "timestamp"}
    | WIDE_DEAL_SCHEMA,
    "narrow_deals": NARROW_DEAL_SCHEMA | {"dataset": "string"},
    "merchant_records": {"line_no": "bigint"} | MERCHANT_SCHEMA,
    "feed_pages": {
        "response_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    "topic_messages": {
        "message_id": "bigint",
        "topic": "string",
        "partition_no": "int",
        "produced_at": "timestamp",
        "consumed_at": "timestamp",
        "payload": "string",
    },
    "archive_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "ingested_at": "timestamp",
        "raw_line": "string",
    },
    "index_hits": {"hit_id": "string", "index_name": "string", "message": "string"},
    "subscriptions": {
        "message_id": "bigint",
        "received_at": "timestamp",
        "full_name": "string",
        "subscribed_to": "array<string>",
        "sent_time": "bigint",
    },
    "interactions": {
        "event_id": "bigint",
        "received_at": "timestamp",
        "event_time": "timestamp",
        "user_id": "bigint",
        "deal_id": "bigint",
        "category": "string",
        "action_type": "string",
    },
    "user_profiles": {
        "user_id": "bigint",
        "full_name": "string",
        "time_of_creation": "string",
        "zip_code": "string",
    },
    "zip_locations": {
        "line_no": "bigint",
        "zipcodes": "string",
        "latitude": "double",
        "longitude": "double",
        "state": "string",
        "town": "string",
    },
    "categories": {"slug": "string", "parent_slug": "string", "label": "string"},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string, for use as a reader schema or inside ``struct<...>``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
