"""Message topics backed by Kafka or a directory.

Producers supply ``message_key`` and ``payload``. Consumers also receive ``message_id`` and
``produced_at``.
"""

from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from dealmill.sources.files import AppendLog
from dealmill.sources.storage import Storage
from dealmill.sources.tables import create_file_stream_reader

MAX_OFFSETS_PER_BATCH = 50_000_000


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Publish messages. Implementations may use ``write_id`` to deduplicate retried writes."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest in each partition."""


class FolderTopic:
    """A topic backed by a directory of Parquet files, with exactly-once publishing."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = AppendLog(spark, path)

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        self._log.append(messages.select("message_key", "payload"), write_id)

    def read(self) -> DataFrame:
        return self._messages(self._spark.read)

    def stream(self) -> DataFrame:
        # A consumer may start before any producer has created the directory.
        Storage(self._spark).make_folder(self._log.path)
        return self._messages(create_file_stream_reader(self._spark))

    def _messages(self, reader) -> DataFrame:
        reader = reader.schema("message_key string, payload string")
        records = reader.option("recursiveFileLookup", "true").parquet(self._log.path)
        # Message IDs are consecutive within a file, starting from a hash of its path.
        base_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
        return records.select(
            (base_id + col("_metadata.row_index")).alias("message_id"),
            col("_metadata.file_modification_time").alias("produced_at"),
            "message_key",
            "payload",
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once writes."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self._spark = spark
        self.servers = bootstrap_servers
        self.name = name

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        writer = messages.selectExpr(
            "message_key as key", "payload as value"
        ).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def read(self) -> DataFrame:
        return self._messages(self._spark.read)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.option(
            "maxOffsetsPerTrigger", MAX_OFFSETS_PER_BATCH
        )
        return self._messages(reader)

    def _messages(self, reader) -> DataFrame:
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return parse_kafka_records(
            reader.options(subscribe=self.name, startingOffsets="earliest").load()
        )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID packs the partition above a 48-bit offset."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset as message_id",
        "timestamp as produced_at",
        "string(key) as message_key",
        "string(value) as payload",
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a topic from a ``kafka://host:port,host:port/name`` URI or a directory path."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        return KafkaTopic(spark, parts.netloc, parts.path.strip("/"))
    return FolderTopic(spark, uri)
