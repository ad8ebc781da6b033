"""Streaming ingestion: fetch and archive deals, republish search hits and update the catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnotnull, isnull, when

from dealmill.functions.json_values import to_json_line
from dealmill.operators.catalogue import merge_sightings, with_first_last_seen
from dealmill.operators.cleaning import strip_markup, typed_deals
from dealmill.operators.decoding import (
    get_valid_deals,
    decode_records,
    get_rejected_records,
)
from dealmill.plans.crawl import crawl_to_topic
from dealmill.schemas import CLEAN_DEAL_SCHEMA, DECODED_DEAL_SCHEMA
from dealmill.session import cached, run_concurrently
from dealmill.sources.archive import RawArchive
from dealmill.sources.feed import Feed
from dealmill.sources.files import AppendLog, read_json_lines
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.storage import Storage
from dealmill.sources.topics import Topic
from dealmill.streaming.job import StreamJob

REPUBLISHED_DEAL_SCHEMA = {
    "index_name": "string",
    "hit_id": "string",
} | DECODED_DEAL_SCHEMA


class FetchJob(StreamJob):
    """Consumes fetch requests and publishes the deals found on the requested pages."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed, deal_topic: Topic):
        super().__init__(spark, folder)
        self.feed = feed
        self.deal_topic = deal_topic

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            crawl_to_topic(batch, self.feed, self.deal_topic, write_id)


class ArchiveJob(StreamJob):
    """Copies raw messages (``raw_line``, ``ingested_at``) into both zones of the archive."""

    def __init__(self, spark: SparkSession, folder: str, archive: RawArchive):
        super().__init__(spark, folder)
        self.archive = archive

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr("coalesce(raw_line, '') as raw_line", "ingested_at")

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            self.archive.append(batch, write_id)


class RepublishJob(StreamJob):
    """Decodes search index hits, strips HTML and writes them to the topic, archive and backup."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        archive: RawArchive,
        backup_path: str,
    ):
        super().__init__(spark, folder)
        self.topic = topic
        self.archive = archive
        self.backup_path = backup_path
        self.rejects = AppendLog(spark, f"{self.folder}/rejects")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        return stream.withColumn("ingested_at", current_timestamp())

    def write(self, batch: DataFrame, write_id: str) -> None:
        decoded = decode_records(batch, "message")
        # Keep only the new payload for valid deals and only the original message for rejects.
        records = strip_markup(decoded).select(
            *batch.drop("message").columns,
            "encoding",
            "id",
            when(isnull("id"), col("message")).alias("message"),
            when(isnotnull("id"), to_json_line(REPUBLISHED_DEAL_SCHEMA)).alias(
                "payload"
            ),
        )
        with cached(records):
            messages = get_valid_deals(records).selectExpr(
                "string(id) as message_key", "payload"
            )
            lines = get_valid_deals(records).selectExpr(
                "payload as raw_line", "ingested_at"
            )
            write_backup = lines.select("raw_line").write.text
            run_concurrently(
                self.spark,
                partial(self.topic.publish, messages, write_id),
                partial(self.archive.append, lines, write_id),
                partial(
                    Storage(self.spark).append, self.backup_path, write_id, write_backup
                ),
                partial(
                    self.rejects.append,
                    get_rejected_records(records).drop("payload"),
                    write_id,
                ),
            )

    def backup(self) -> DataFrame:
        """Read the deals from the backup directory."""
        return read_json_lines(self.spark, self.backup_path, REPUBLISHED_DEAL_SCHEMA)


class CatalogueJob(StreamJob):
    """Maintains the latest cleaned version of each deal, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        recency_columns = ("updated_at", "ingested_at", "message_id")
        merge_fn = partial(merge_sightings, key=["id"], recency=recency_columns)
        path = f"{self.folder}/catalogue"
        self.table = KeyedTable(
            spark, path, ["id"], combine=merge_fn, replace=False, finish=strip_markup
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_first_last_seen(typed_deals(stream))

    def write(self, batch: DataFrame, write_id: str) -> None:
        self.table.upsert(batch, write_id)

    def catalogue(self) -> DataFrame:
        """Return the current deals with their first-seen and last-seen timestamps."""
        return self.table.read().select(*CLEAN_DEAL_SCHEMA, "first_seen", "last_seen")
