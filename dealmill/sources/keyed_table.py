"""Merge-on-read upserts on plain Parquet, which has no MERGE.

Each write adds its own directory, so its cost scales with the batch rather than the table, and a
failed write cannot corrupt existing data. Reads merge the directories by key. Writes are compacted
in runs of 8, 64, 512 and so on, which keeps the directory count low. A live stream compacts only
the short runs inline, so no micro-batch has to rewrite the table.
"""

import threading
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dealmill.operators.ranking import deduplicate_by_key
from dealmill.operators.stacking import union_by_name
from dealmill.sources.storage import Storage, new_write_id

MERGE_FACTOR = 8
SHORT_RUN_WRITES = MERGE_FACTOR**2
# How long a superseded directory is retained, so in-flight queries can finish reading it.
READER_GRACE_SECONDS = 60 * 60

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is (the identity transform)."""
    return rows


def _longest_run_length(write_number: int) -> int:
    """Return the length of the longest compaction run that ends at ``write_number``."""
    run_length = 1
    while write_number % (run_length * MERGE_FACTOR) == 0:
        run_length *= MERGE_FACTOR
    return run_length


class _Part(NamedTuple):
    """A directory containing the writes numbered ``first`` to ``last``, inclusive."""

    first: int
    last: int
    write_id: str

    @classmethod
    def parse(cls, folder: str) -> "_Part":
        _, first, last, write_id = folder.split("-", 3)
        return cls(int(first), int(last), write_id)

    @property
    def folder(self) -> str:
        return f"writes-{self.first:010d}-{self.last:010d}-{self.write_id}"


class KeyedTable:
    """A Parquet table with one row per ``key``. Supports a single writer and concurrent readers.

    ``combine`` reduces each write to one row per key; by default it deduplicates, keeping the first
    row in ``prefer`` order. With ``replace``, an incoming row then replaces the existing row.
    Otherwise, existing and incoming rows are combined too, so write order does not matter.
    ``finish`` runs on each write after ``combine``, avoiding expensive work on discarded rows.
    ``retain`` selects the rows to keep during compaction. A writer that sets ``defers_long_runs``
    must call :meth:`merge_long_runs` periodically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        prefer: Sequence[str] = (),
        combine: Transform | None = None,
        replace: bool = True,
        finish: Transform = unchanged,
        retain: Transform = unchanged,
    ):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.defers_long_runs = False
        self._spark = spark
        self._has_key = " and ".join(f"`{name}` is not null" for name in key)
        self._combine = combine or (
            lambda rows: deduplicate_by_key(rows, key, prefer or key)
        )
        self._replace = replace
        self._finish = finish
        self._retain = retain
        self._storage = Storage(spark)
        self._schema: StructType | None = None
        self._retired_at: dict[_Part, float] = {}
        self._retiring = threading.Lock()

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._live_parts())

    def write_count(self) -> int:
        """Return the number of writes committed so far."""
        return max((part.last for part in self._live_parts()), default=0)

    def has_write(self, write_id: str) -> bool:
        """Return whether ``write_id`` is the latest write, in which case a retry is a no-op."""
        return [part.write_id for part in self._live_parts()[-1:]] == [write_id]

    def upsert(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Upsert ``rows``, skipping null keys (see :meth:`refused`). Create the table if needed.

        Replaying the latest ``write_id``, as a restarted stream does, adds no rows.
        """
        parts = self._live_parts()
        if not parts or parts[-1].write_id != write_id:
            prepared_rows = self._stored_form(rows)
            if parts:
                self._check_columns(prepared_rows, parts[-1])
            write_number = parts[-1].last + 1 if parts else 1
            parts.append(
                self._write(
                    _Part(write_number, write_number, write_id or new_write_id()),
                    prepared_rows,
                )
            )
        self._merge_completed_run(parts)

    def refused(self, rows: DataFrame) -> DataFrame:
        """Return the rows that a write rejects because a key column is null."""
        return rows.filter(f"not ({self._has_key})")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Readers see the old data until the write commits."""
        parts = self._live_parts()
        snapshot_part = _Part(1, parts[-1].last + 1 if parts else 1, new_write_id())
        self._write(snapshot_part, self._stored_form(rows))
        self._schema = None
        self._retire(parts)

    def read(self) -> DataFrame:
        """Read the table, merged by key. Filters on key columns are pushed down below the merge."""
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self._read(parts)

    def scan(self) -> DataFrame:
        """Read all writes without merging them, for callers that tolerate stale rows."""
        paths = [self._path_of(part) for part in self._live_parts()]
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*paths)

    def compact(self) -> None:
        """Compact all writes into one directory, so that a read is a plain scan."""
        self._merge(self._live_parts())

    def merge_long_runs(self) -> None:
        """Compact the deferred long runs. Safe to call while another thread is writing."""
        parts = self._live_parts()
        # The latest write may still be compacting a short run, so skip any run that ends with it.
        run_end = parts[-1].last - 1 if parts else 0
        while run_end:
            run_length = _longest_run_length(run_end)
            if run_length > SHORT_RUN_WRITES:
                self._merge(
                    [
                        part
                        for part in parts
                        if run_end - run_length < part.first and part.last <= run_end
                    ]
                )
            run_end -= run_length

    def superseded_folders(self) -> list[str]:
        """List superseded directories that are no longer read, for a retention policy to delete."""
        superseded_parts = set(self._all_parts()) - set(self._live_parts())
        return [self._path_of(part) for part in sorted(superseded_parts)]

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        return self._finish(self._combine(rows.filter(self._has_key)))

    def _path_of(self, part: _Part) -> str:
        return f"{self.path}/{part.folder}"

    def _all_parts(self) -> list[_Part]:
        return [
            _Part.parse(folder) for folder in self._storage.find(self.path, "writes-*")
        ]

    def _live_parts(self) -> list[_Part]:
        live_parts: list[_Part] = []
        for part in sorted(
            self._all_parts(), key=lambda part: (part.first, -part.last)
        ):
            if live_parts and part[:2] == live_parts[-1][:2]:
                raise RuntimeError(
                    f"Two jobs wrote {self.path} at once: see {part.folder}"
                )
            if not live_parts or part.first > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _scan(self, part: _Part) -> DataFrame:
        if self._schema is None:
            self._schema = self._spark.read.parquet(self._path_of(part)).schema
        return self._spark.read.schema(self._schema).parquet(self._path_of(part))

    def _check_columns(self, rows: DataFrame, existing_part: _Part) -> None:
        schema_diff = set(rows.dtypes) ^ set(self._scan(existing_part).dtypes)
        if schema_diff:
            raise ValueError(
                f"Columns differ from those of {self.path}: {sorted(schema_diff)}"
            )

    def _read(self, parts: list[_Part]) -> DataFrame:
        rows = union_by_name(
            self._scan(part).withColumn("_write", lit(part.last)) for part in parts
        )
        if len(parts) > 1 and self._replace:
            rows = deduplicate_by_key(rows, self.key, ["-_write"])
        elif len(parts) > 1:
            rows = self._combine(rows.drop("_write"))
        return rows.select(*self._schema.names)

    def _write(self, part: _Part, rows: DataFrame) -> _Part:
        # Sort by key so that lookups can use Parquet statistics to skip most of the table.
        sorted_rows = rows.sortWithinPartitions(*self.key)
        self._storage.publish(self._path_of(part), sorted_rows.write.parquet)
        self._schema = self._schema or rows.schema
        return part

    def _merge_completed_run(self, parts: list[_Part]) -> None:
        run_end, run_length = parts[-1].last, _longest_run_length(parts[-1].last)
        if self.defers_long_runs:
            run_length = min(run_length, SHORT_RUN_WRITES)
        self._merge([part for part in parts if part.first > run_end - run_length])

    def _merge(self, parts: list[_Part]) -> None:
        if len(parts) > 1:
            self._write(
                parts[-1]._replace(first=parts[0].first),
                self._retain(self._read(parts)),
            )
            self._retire(parts)

    def _retire(self, parts: list[_Part]) -> None:
        with self._retiring:
            self._retired_at |= dict.fromkeys(parts, time.monotonic())
            for part, retired_at in list(self._retired_at.items()):
                if time.monotonic() - retired_at >= READER_GRACE_SECONDS:
                    self._storage.withdraw(self._path_of(part))
                    del self._retired_at[part]
