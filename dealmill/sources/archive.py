"""The text archive of raw deal messages: a permanent history zone and a short-lived cached zone."""

import datetime
import math
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    substr,
    timestamp_seconds,
    try_url_decode,
    unix_date,
    url_encode,
    when,
    xxhash64,
)

from dealmill.functions.times import DAY_SECONDS, utc_date
from dealmill.sources.storage import Storage, new_write_id

TARGET_FILE_BYTES = 100_000_000

_DATE_PARTITION_GLOB = "write=*/ingest_date=*"
# An empty marker directory with this name tells readers that a zone retains only its latest date.
_CACHED_ZONE_MARKER = "_latest_day_only"
_LINE_SCHEMA = (
    "line_id bigint, file_name string, ingested_at timestamp, raw_line string"
)

# A text line cannot contain a line feed, and readers strip a file's leading byte order mark.
# Only affected messages are percent-encoded, prefixed with the ASCII record separator.
_ENCODED_PREFIX = "\x1e"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _encode_line(message: Column) -> Column:
    needs_encoding = message.contains("\n") | left(message, lit(1)).isin(
        _ENCODED_PREFIX, _BYTE_ORDER_MARK
    )
    return when(
        needs_encoding, concat(lit(_ENCODED_PREFIX), url_encode(message))
    ).otherwise(message)


def _decode_line(line: Column) -> Column:
    decoded = when(
        line.startswith(_ENCODED_PREFIX), try_url_decode(substr(line, lit(2)))
    )
    return coalesce(decoded, line)


def _get_latest_date_per_write(
    spark: SparkSession, zone_path: str
) -> dict[str, datetime.date]:
    """Map each write directory in a zone to its latest ``ingest_date`` partition."""
    partitions = (
        path.split("/ingest_date=")
        for path in Storage(spark).find(zone_path, _DATE_PARTITION_GLOB)
    )
    return {
        write_dir: datetime.date.fromisoformat(date) for write_dir, date in partitions
    }


def _read_zone(
    spark: SparkSession,
    zone_path: str,
    writes: Sequence[str],
    since: datetime.date | None = None,
) -> DataFrame:
    """Read the lines of the given writes from a zone.

    Metadata is derived only from the stored data, so a copy of the zone reads the same way.
    ``ingested_at`` is the start of the ``ingest_date``, ``stored_order`` sorts a day's lines in
    write order, and ``line_id`` is a hash of the line.
    """
    if not writes:
        return spark.createDataFrame(
            [], f"{_LINE_SCHEMA}, stored_order string, ingest_date date"
        )
    reader = spark.read.schema("value string, write string, ingest_date date")
    lines = reader.option("basePath", zone_path).text(
        [f"{zone_path}/{write_dir}" for write_dir in writes], lineSep="\n"
    )
    if since:
        lines = lines.filter(col("ingest_date") >= since)
    sort_keys = [col("_metadata.file_block_start"), monotonically_increasing_id()]
    padded_keys = [lpad(F.hex(sort_key), 16, "0") for sort_key in sort_keys]
    day_start = timestamp_seconds(unix_date("ingest_date").cast("bigint") * DAY_SECONDS)
    return lines.select(
        xxhash64("value").alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        day_start.alias("ingested_at"),
        _decode_line(col("value")).alias("raw_line"),
        concat_ws("/", "write", "_metadata.file_name", *padded_keys).alias(
            "stored_order"
        ),
        "ingest_date",
    )


def _read_cached_zone(spark: SparkSession, zone_path: str) -> DataFrame:
    date_by_write = _get_latest_date_per_write(spark, zone_path)
    latest_date = max(date_by_write.values(), default=None)
    return _read_zone(
        spark,
        zone_path,
        [write_dir for write_dir, date in date_by_write.items() if date == latest_date],
    )


def expired_folders(spark: SparkSession, cached_path: str) -> list[str]:
    """List the cached zone's directories that predate its latest date and are no longer read."""
    date_by_write = _get_latest_date_per_write(spark, cached_path)
    latest_date = max(date_by_write.values(), default=None)
    return [
        f"{cached_path}/{write_dir}"
        for write_dir, date in date_by_write.items()
        if date < latest_date
    ]


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a :class:`RawArchive` zone, or every text file under ``path`` if it is not a zone.

    The result follows the ``archive_lines`` schema. For plain files, ``ingested_at`` is the file
    modification time, and ``line_id`` increases in line order.
    """
    path = path.rstrip("/")
    if Storage(spark).find(path, _CACHED_ZONE_MARKER):
        return _read_cached_zone(spark, path)
    if writes := _get_latest_date_per_write(spark, path):
        return _read_zone(spark, path, list(writes))
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("ingested_at"),
        _decode_line(col("value")).alias("raw_line"),
    )


def with_stored_order(lines: DataFrame) -> DataFrame:
    """Add ``stored_order`` if it is missing, as a constant that does not affect ordering."""
    return (
        lines
        if "stored_order" in lines.columns
        else lines.withColumn("stored_order", lit(""))
    )


class RawArchive:
    """Stores every message permanently in ``history``, and the latest day's in ``cached`` too.

    A date expires from the cached zone as soon as a later one arrives. Its files are deleted if
    this run wrote them; files from earlier runs are ignored and listed by :meth:`expired_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        history: str,
        cached: str,
        file_bytes: int = TARGET_FILE_BYTES,
    ):
        self.history_path = history.rstrip("/")
        self.cached_path = cached.rstrip("/")
        if self.history_path == self.cached_path:
            raise ValueError("The history and cached zones need separate folders")
        self._spark = spark
        self._file_bytes = file_bytes
        self._storage = Storage(spark)

    def append(self, messages: DataFrame, write_id: str | None = None) -> str:
        """Append each ``raw_line``, partitioned by the date of its ``ingested_at``.

        Idempotent per ``write_id``. Returns this write's directory in the history zone.
        """
        write_id = self._in_order(write_id)
        lines = messages.select(
            _encode_line(col("raw_line")).alias("value"),
            utc_date("ingested_at").alias("ingest_date"),
        )
        latest_date, avg_line_bytes = lines.agg(
            F.max("ingest_date"), avg(octet_length("value"))
        ).first()
        lines_per_file = math.ceil(self._file_bytes / ((avg_line_bytes or 0) + 1))

        def write_to_zone(zone_path: str, df: DataFrame) -> str:
            writer = df.write.partitionBy("ingest_date")
            writer = writer.options(lineSep="\n", maxRecordsPerFile=lines_per_file)
            return self._storage.append(zone_path, write_id, writer.text)

        # Write history first, because a retry looks up its timestamped write id there.
        history_dir = write_to_zone(self.history_path, lines)
        if latest_date and latest_date >= (self.cached_date() or latest_date):
            self._storage.make_folder(f"{self.cached_path}/{_CACHED_ZONE_MARKER}")
            write_to_zone(
                self.cached_path, lines.filter(col("ingest_date") == latest_date)
            )
        for expired_dir in self.expired_folders():
            self._storage.withdraw(expired_dir)
        return history_dir

    def _in_order(self, write_id: str | None) -> str:
        """Prefix a write id with its first attempt's timestamp, so ids sort chronologically."""
        if write_id and (
            existing_dirs := self._storage.find(
                self.history_path, f"write=*_{write_id}"
            )
        ):
            return existing_dirs[0].removeprefix("write=")
        return f"{time.time_ns():020d}_{write_id or new_write_id()}"

    def writes(self) -> list[str]:
        """List the names of the history zone's non-empty write directories, oldest first."""
        return list(_get_latest_date_per_write(self._spark, self.history_path))

    def history(
        self, since: datetime.date | None = None, writes: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the history zone, or only the given ``writes``, pruning dates before ``since``."""
        writes = self.writes() if writes is None else writes
        return _read_zone(self._spark, self.history_path, writes, since)

    def cached(self) -> DataFrame:
        """Read the lines for the latest ingest date from the cached zone."""
        return _read_cached_zone(self._spark, self.cached_path)

    def cached_date(self) -> datetime.date | None:
        """Return the latest ingest date in the cached zone, or ``None`` if it is empty."""
        return max(
            _get_latest_date_per_write(self._spark, self.cached_path).values(),
            default=None,
        )

    def expired_folders(self) -> list[str]:
        """List the cached zone's directories that predate its latest date."""
        return expired_folders(self._spark, self.cached_path)
