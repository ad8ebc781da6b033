"""Incremental sessionization of the shopping interaction stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators.affinity import usable_interactions
from dealmill.operators.moments import build_time_range_filter
from dealmill.operators.sessions import (
    SESSION_GAP_SECONDS,
    SESSION_KEY,
    to_single_event_sessions,
    merge_sessions,
)
from dealmill.session import cached
from dealmill.sources.keyed_table import KeyedTable
from dealmill.streaming.job import StreamJob

_EVENT_KEY = ["event_time", "event_id"]


class SessionJob(StreamJob):
    """Maintains each user's sessions, handling late, out-of-order and duplicate interactions.

    A watermark would drop late interactions, so the job uses no streaming state. Each micro-batch
    writes sessions for its new interactions, and the table merges those within the session gap.
    Redelivered events are deduplicated against a table of processed event IDs, which each batch
    scans only for its own time range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        merge_fn = partial(merge_sessions, gap_seconds=gap_seconds)
        path = f"{self.folder}/sessions"
        self.table = KeyedTable(
            spark, path, SESSION_KEY, combine=merge_fn, replace=False
        )
        self._counted = KeyedTable(spark, f"{self.folder}/counted", _EVENT_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable_interactions(stream).drop("deal_id")

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            new_events = batch.distinct()
            if self._counted.exists():
                processed_events = self._counted.scan().filter(
                    build_time_range_filter(batch, "event_time")
                )
                new_events = new_events.join(processed_events, _EVENT_KEY, "left_anti")
            # Write sessions first, so a replay either finds them written or sees the same new events.
            self.table.upsert(to_single_event_sessions(new_events), write_id)
            self._counted.upsert(batch.select(_EVENT_KEY), write_id)

    def sessions(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return self.table.read().drop("entry_event_id")
