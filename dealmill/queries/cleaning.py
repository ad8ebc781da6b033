"""Queries that profile, decode, clean and publish raw records."""

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators import catalogue, cleaning, decoding, pages, profiling
from dealmill.plans.catalogue import clean_messages, decode_archive
from dealmill.schemas import DECODED_DEAL_SCHEMA, TABLE_SCHEMAS
from dealmill.session import create_scratch_dir
from dealmill.sources.files import (
    AppendLog,
    append_json_lines,
    read_index_export,
    read_json_lines,
)
from dealmill.sources.tables import read_for_parsing, read_table, table_path
from dealmill.sources.topics import FolderTopic


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five sample lines from the archive, with its row count and partition count."""
    lines = read_table(spark, data_dir, "archive_lines")
    return profiling.profile_dataset(lines.select("line_id", "raw_line"))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the archive's JSON fields and types, and report how often each field is populated."""
    lines = read_for_parsing(spark, data_dir, "archive_lines")
    return profiling.infer_json_fields(lines, "raw_line")


def decode_mixed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode deals from archive lines with mixed encodings, quarantining invalid lines."""
    quarantine = AppendLog(spark, create_scratch_dir(spark, "rejects"))
    deals = decode_archive(
        read_for_parsing(spark, data_dir, "archive_lines"), quarantine
    )
    return deals.select("line_id", "encoding", *DECODED_DEAL_SCHEMA)


def scan_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw message of each hit in the search index exports."""
    return read_index_export(spark, table_path(data_dir, "index_hits"), "parquet")


def merge_index_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all search index deals and strip HTML, without deduplicating or filling defaults."""
    decoded = decoding.decode_records(
        read_for_parsing(spark, data_dir, "index_hits"), "message"
    )
    deals = cleaning.strip_markup(decoding.get_valid_deals(decoded))
    return deals.select("index_name", "hit_id", *DECODED_DEAL_SCHEMA)


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML from the description and fine print of each deal message."""
    stripped = cleaning.strip_markup(read_table(spark, data_dir, "wide_deals"))
    return stripped.select("message_id", "id", *cleaning.HTML_FIELDS)


def fill_deal_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast timestamps and coordinates in deal messages and fill missing values with defaults."""
    return cleaning.fill_defaults(read_table(spark, data_dir, "wide_deals"))


def conform_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform deal messages to the clean schema, quarantining messages without an id."""
    quarantine = AppendLog(spark, create_scratch_dir(spark, "rejects"))
    return clean_messages(read_table(spark, data_dir, "wide_deals"), quarantine)


def distinct_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals on the topic, dropping exact duplicates produced by crawls."""
    return cleaning.distinct_deals(read_table(spark, data_dir, "wide_deals"))


def blank_merchant_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize missing values in merchant records to a single representation."""
    return pages.normalize_merchant_fields(
        read_table(spark, data_dir, "merchant_records")
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop narrow deals with any missing value."""
    return cleaning.drop_incomplete_rows(read_table(spark, data_dir, "narrow_deals"))


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows and the complete, distinct rows in each narrow deal dataset."""
    return cleaning.unique_counts(read_table(spark, data_dir, "narrow_deals"))


def union_category_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, deduplicated, typed rows across all narrow deal datasets."""
    return cleaning.distinct_offers(read_table(spark, data_dir, "narrow_deals"))


def content_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct deal description with its SHA-256 digest, for a key-value store."""
    return catalogue.content_keys(
        read_table(spark, data_dir, "wide_deals"), "description"
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each wide deal as a JSON message keyed by its id."""
    messages = decoding.encode_messages(read_table(spark, data_dir, "wide_deals"))
    FolderTopic(spark, create_scratch_dir(spark, "deal-topic")).publish(messages)
    return messages.select("message_id", "message_key", "payload")


def sink_json_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write narrow deals as JSON Lines partitioned by parent category, and read them back."""
    output_dir = create_scratch_dir(spark, "category-files")
    append_json_lines(
        read_table(spark, data_dir, "narrow_deals"), output_dir, folder_per="category"
    )
    return read_json_lines(spark, output_dir, TABLE_SCHEMAS["narrow_deals"])
