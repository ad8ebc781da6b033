"""Batch jobs that load raw deal messages and archived records into tables."""

import datetime
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, when

from dealmill.functions.times import start_of_day, utc_date
from dealmill.operators.catalogue import (
    VERSION_KEY,
    merge_sightings,
    with_first_last_seen,
)
from dealmill.operators.cleaning import (
    conform_deals,
    deals_without_id,
    strip_markup,
    typed_deals,
)
from dealmill.operators.decoding import (
    get_valid_deals,
    decode_records,
    get_rejected_records,
)
from dealmill.operators.query_tables import DEAL_TABLES, QueryTable
from dealmill.schemas import CLEAN_DEAL_SCHEMA
from dealmill.session import run_concurrently, materialize_to_parquet
from dealmill.sources.archive import RawArchive, with_stored_order
from dealmill.sources.files import AppendLog
from dealmill.sources.keyed_table import KeyedTable

LATEST_LINE_ORDER = ("-ingested_at", "-updated_at", "-id", "-stored_order", "-line_id")
_LINE_ORDER = ("ingested_at", "stored_order", "line_id")


def clean_messages(messages: DataFrame, quarantine: AppendLog) -> DataFrame:
    """Conform the deal topic's messages, quarantining those without an id."""
    quarantine.append(deals_without_id(messages))
    return conform_deals(messages)


def decode_archive(lines: DataFrame, quarantine: AppendLog) -> DataFrame:
    """Decode archive lines once, quarantining rejected records with their source file name."""
    decoded = decode_records(lines, "raw_line")
    # Keep the raw text only for rejected records, which halves the materialized size.
    decoded = materialize_to_parquet(
        decoded.withColumn("raw_line", expr("nvl2(id, null, raw_line)"))
    )
    quarantine.append(get_rejected_records(decoded))
    return get_valid_deals(decoded).drop("raw_line")


def read_query_table(spark: SparkSession, db_path: str, table: QueryTable) -> DataFrame:
    """Read a query table from the ``db_path`` directory."""
    return KeyedTable(spark, f"{db_path}/{table.name}", table.key).read()


def publish_query_tables(
    deals: DataFrame,
    db_path: str,
    tables: Sequence[QueryTable],
    prefer: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> Mapping[str, KeyedTable]:
    """Upsert ``deals`` into each table under ``db_path``, creating any missing tables.

    Deals are deduplicated by table key, keeping the first in ``prefer`` order. The tables are
    written concurrently, so ``deals`` should be materialized or cheap to read.
    """
    spark, keyed_tables = deals.sparkSession, {}
    for table in tables:
        combine_fn = partial(table.fill, prefer=prefer, extra_columns=extra_columns)
        keyed_tables[table.name] = KeyedTable(
            spark, f"{db_path}/{table.name}", table.key, combine=combine_fn
        )
    run_concurrently(
        spark, *[partial(target.upsert, deals) for target in keyed_tables.values()]
    )
    return keyed_tables


def load_deal_tables(
    lines: DataFrame, db_path: str, quarantine: AppendLog
) -> Mapping[str, KeyedTable]:
    """Run the main batch job: decode and clean archive lines, and load the three deal tables."""
    deals = typed_deals(decode_archive(with_stored_order(lines), quarantine))
    return publish_query_tables(
        deals, db_path, DEAL_TABLES, LATEST_LINE_ORDER, ["line_id"]
    )


def upsert_weekly(df: DataFrame, table: KeyedTable, quarantine: AppendLog) -> None:
    """Backfill a table with one upsert per calendar week of ``ingested_at``."""
    # Only the week start dates are collected to the driver: 52 for a year's backlog.
    week_starts = df.select(trunc(utc_date("ingested_at"), "week")).distinct().collect()
    weekly_batches = [
        df.filter(col("ingested_at") >= start_of_day(week_start)).filter(
            col("ingested_at") < start_of_day(week_start + datetime.timedelta(weeks=1))
        )
        for (week_start,) in sorted(week_starts)
    ]
    for batch in weekly_batches or [df]:
        table.upsert(batch)
    quarantine.append(table.refused(df))


class DealVersionView:
    """Materialized view of deal versions, incrementally refreshed from the archive.

    Conflicting records for a version resolve to the latest one, regardless of load order.
    Daily refreshes are therefore idempotent and together equivalent to a full rebuild.
    """

    def __init__(self, spark: SparkSession, path: str):
        merge_fn = partial(merge_sightings, key=VERSION_KEY, recency=_LINE_ORDER)
        self.table = KeyedTable(
            spark,
            path,
            VERSION_KEY,
            combine=merge_fn,
            replace=False,
            finish=strip_markup,
        )
        self._spark = spark
        self._taken_writes = KeyedTable(spark, f"{self.table.path}/taken", ["write"])

    @staticmethod
    def _versions(lines: DataFrame) -> DataFrame:
        deals = typed_deals(decode_records(with_stored_order(lines), "raw_line"))
        return with_first_last_seen(deals.select(*CLEAN_DEAL_SCHEMA, *_LINE_ORDER))

    def catch_up(self, archive: RawArchive, rebuild: bool = False) -> None:
        """Load only the unprocessed archive writes, regardless of their ingest dates.

        Writes are marked as processed only after loading, so an interrupted run can be retried.
        """
        writes = archive.writes()
        if rebuild or not self._taken_writes.exists():
            self.rebuild(archive.history(writes=writes))
        else:
            # Safe to collect: these directory names are bounded by the archive listing above.
            processed_writes = {
                write for (write,) in self._taken_writes.read().collect()
            }
            if not (writes := sorted(set(writes) - processed_writes)):
                return
            self.refresh(archive.history(writes=writes))
        write_names = pa.table({"write": pa.array(writes, pa.string())})
        self._taken_writes.upsert(self._spark.createDataFrame(write_names))

    def rebuild(self, history_lines: DataFrame) -> None:
        """Overwrite the view with a full rebuild from all lines in the history zone."""
        self.table.overwrite(self._versions(history_lines))

    def refresh(self, new_lines: DataFrame) -> None:
        """Upsert new lines without reading older lines or the existing view."""
        self.table.upsert(self._versions(new_lines))

    def changes_since(self, day: datetime.date) -> DataFrame:
        """Return all versions with their ``outcome`` since ``day``: inserted, replaced or kept."""
        outcome = (
            when(col("first_seen") >= start_of_day(day), "inserted")
            .when(col("last_seen") >= start_of_day(day), "replaced")
            .otherwise("kept")
        )
        return self.table.read().select(
            *CLEAN_DEAL_SCHEMA, "line_id", outcome.alias("outcome")
        )


def split_at_latest_day(lines: DataFrame) -> tuple[datetime.date, DataFrame, DataFrame]:
    """Return the latest ingest date, the archive lines before it, and the lines on that date."""
    latest_day = lines.agg(utc_date(F.max("ingested_at"))).first()[0] or datetime.date(
        1970, 1, 1
    )
    is_latest_day = col("ingested_at") >= start_of_day(latest_day)
    return latest_day, lines.filter(~is_latest_day), lines.filter(is_latest_day)
