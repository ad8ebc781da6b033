"""Base class for streaming jobs, with live, available-now and backfill run modes."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from dealmill.session import SHUFFLE_PARTITIONS_SETTING, settings
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.storage import Storage
from dealmill.sources.tables import (
    MAX_BYTES_PER_BATCH,
    create_file_stream_reader,
    read_parquet,
    stream_parquet,
)

# Even a small backfill commits its progress at least this many times.
MIN_BACKFILL_BATCHES = 3
# How often a live job checks whether a large compaction is due.
UPKEEP_SECONDS = 60

_SORTED_FILE_BYTES = 256 * 2**20

# Spark sets this on the streaming thread. It is stored in the checkpoint and survives restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_SCHEDULER_POOL_PROPERTY = "spark.scheduler.pool"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and, by default, its outputs under ``folder``.

    After a crash, Spark replays the uncommitted micro-batch with the same write ID. Sinks
    deduplicate writes by this ID, which gives each of them exactly-once semantics.
    """

    output_mode = "append"
    # Jobs that require ordered input list their input columns here, arrival time first.
    ordered_input: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.state_partitions = state_partitions
        self.folder = folder.rstrip("/")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, write_id: str) -> None:
        """Write one prepared micro-batch to the job's sinks."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        return self._start(stream, f"{self.folder}/checkpoint", interval)

    def run_live(self, stream: DataFrame, interval: str) -> None:
        """Run a micro-batch every ``interval`` until the query is stopped.

        Meanwhile, the calling thread runs large compactions of the job's keyed tables in a
        separate scheduler pool, so micro-batch latency does not increase as the tables grow.
        """
        tables = [
            table for table in vars(self).values() if isinstance(table, KeyedTable)
        ]
        for table in tables:
            table.defers_long_runs = True
        query = self.start(stream, interval)
        sc = self.spark.sparkContext
        previous_pool = sc.getLocalProperty(_SCHEDULER_POOL_PROPERTY)
        try:
            sc.setLocalProperty(_SCHEDULER_POOL_PROPERTY, "upkeep")
            while not query.awaitTermination(UPKEEP_SECONDS):
                for table in tables:
                    table.merge_long_runs()
        finally:
            query.stop()
            sc.setLocalProperty(_SCHEDULER_POOL_PROPERTY, previous_pool)
            for table in tables:
                table.defers_long_runs = False

    def drain(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def backfill(
        self, path: str, table_name: str, batch_bytes: int = MAX_BYTES_PER_BATCH
    ) -> None:
        """Backfill from a stored table in micro-batches of up to roughly ``batch_bytes``.

        Rerunning on the same table resumes the backfill. Backfills use separate checkpoints, so a
        stateless job can then switch to a live source and keep updating the same outputs.
        """
        files = self.spark.read.format("binaryFile").load(path)
        total_bytes, max_file_bytes = (
            files.agg(F.sum("length"), F.max("length")).fillna(1).first()
        )
        batch_bytes = min(batch_bytes, math.ceil(total_bytes / MIN_BACKFILL_BATCHES))
        if self.ordered_input:
            history = read_parquet(self.spark, path, table_name).select(
                *self.ordered_input
            )
            self._replay_in_order(
                history, math.ceil(total_bytes / batch_bytes), batch_bytes
            )
            return
        # A file source reads whole files, so process oversized files one hash shard at a time.
        num_shards = math.ceil(max_file_bytes / batch_bytes)
        for shard in range(num_shards):
            stream = stream_parquet(
                self.spark, path, table_name, num_shards * batch_bytes
            )
            shard_stream = stream.filter(
                pmod(xxhash64(stream.columns[0]), num_shards) == shard
            )
            checkpoint_dir = (
                f"{self.folder}/backfill/checkpoint-{shard}-of-{num_shards}"
            )
            self._start(shard_stream, checkpoint_dir).awaitTermination()

    def _replay_in_order(
        self, history: DataFrame, num_batches: int, batch_bytes: int
    ) -> None:
        """Range-partition by arrival time and replay in order, since source files are unordered."""
        storage = Storage(self.spark)
        arrival_col = self.ordered_input[0]
        pending_dir, input_dir = (
            f"{self.folder}/backfill/{name}" for name in ("waiting", "inbox")
        )
        files_per_batch = math.ceil(batch_bytes / _SORTED_FILE_BYTES)
        partitioned = history.repartitionByRange(
            num_batches * files_per_batch, arrival_col
        )
        storage.publish(pending_dir, partitioned.write.parquet)
        storage.make_folder(input_dir)
        files = storage.find(pending_dir, "part-*")
        for offset in range(0, max(len(files), 1), files_per_batch):
            for name in files[offset : offset + files_per_batch]:
                storage.move(f"{pending_dir}/{name}", input_dir)
            stream = (
                create_file_stream_reader(self.spark, None)
                .schema(history.schema)
                .parquet(input_dir)
            )
            self._start(stream, f"{self.folder}/backfill/checkpoint").awaitTermination()

    def _start(
        self, stream: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            self.write(batch, f"{batch_id:010d}-{query_id}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        # A query captures its settings at startup and commits each state partition on every batch.
        num_partitions = self.state_partitions
        with settings(
            self.spark,
            {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)} if num_partitions else {},
        ):
            return writer.start()
