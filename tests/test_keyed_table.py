import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from dealmill.sources import keyed_table
from dealmill.sources.keyed_table import KeyedTable
from dealmill.streaming.job import StreamJob
from tests.support import assert_rows, create_df


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key int, version int, note string", values)


def test_upsert_replaces_entire_row(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["-version"])
    assert not table.exists()
    table.upsert(rows((1, 1, "old"), (1, 2, "new"), (2, 1, "untouched")))
    table.upsert(rows((1, 0, None), (3, 1, "added")))
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"])
    assert_rows(
        reopened_table.read(), [(1, 0, None), (2, 1, "untouched"), (3, 1, "added")]
    )


def test_upsert_without_replace_is_order_independent(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["-version"], replace=False)
    table.upsert(rows((1, 2, "newer"), (2, 1, "older")))
    table.upsert(rows((1, 1, "older"), (2, 2, "newer")))
    assert_rows(table.read(), [(1, 2, "newer"), (2, 2, "newer")])
    assert_rows(table.scan().filter("key = 2"), [(2, 1, "older"), (2, 2, "newer")])


def test_rejects_null_keys_and_schema_mismatch(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key", "version"])
    input_df = rows((1, 1, None), (1, None, "no version"))
    table.upsert(input_df)
    assert_rows(table.read(), [(1, 1, None)])
    assert_rows(table.refused(input_df), [(1, None, "no version")])
    with pytest.raises(ValueError, match="note"):
        table.upsert(input_df.drop("note"))


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows((1, 1, "safe")))
    failing_df = rows((1, 2, "x"), (2, 2, "y")).withColumn(
        "note", raise_error("note").cast("string")
    )
    for write in (table.upsert, table.overwrite):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert_rows(table.read(), [(1, 1, "safe")])
    table.upsert(rows((1, 2, "second try")))
    assert_rows(table.read(), [(1, 2, "second try")])


def test_upsert_is_idempotent_per_write_id_across_compactions(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)

    def reopen_table() -> KeyedTable:
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("version").alias("version"))

        return KeyedTable(
            spark, str(tmp_path), ["key"], combine=sum_by_key, replace=False
        )

    for batch_id in range(1, 6):
        for _ in range(2):
            reopen_table().upsert(
                rows((0, 1, ""), (batch_id, 1, "")), f"batch-{batch_id}"
            )
    assert_rows(
        reopen_table().read(), [(0, 5)] + [(batch_id, 1) for batch_id in range(1, 6)]
    )
    assert len({Path(file).parent for file in reopen_table().read().inputFiles()}) == 2


def create_sum_table(spark, path) -> KeyedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("version").alias("version"))

    return KeyedTable(spark, str(path), ["key"], combine=sum_by_key, replace=False)


def get_write_ranges(table: KeyedTable) -> list[tuple[int, ...]]:
    """Return the first and last write number of each directory read by a table scan."""
    dir_names = {Path(file).parent.name for file in table.scan().inputFiles()}
    return sorted(tuple(map(int, dir_name.split("-")[1:3])) for dir_name in dir_names)


@pytest.fixture
def runs_of_two(monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_FACTOR", 2)
    monkeypatch.setattr(keyed_table, "SHORT_RUN_WRITES", 2)


def test_writes_continue_during_deferred_compaction(spark, rows, tmp_path, runs_of_two):
    table = create_sum_table(spark, tmp_path)
    table.defers_long_runs = True

    def write_batches(count: int) -> None:
        for _ in range(count):
            table.upsert(rows((0, 1, "")))

    def sum_with_interleaved_writes(df):
        write_batches(3)
        return df.groupBy("key").agg(F.sum("version").alias("version"))

    compactor = KeyedTable(
        spark, table.path, ["key"], combine=sum_with_interleaved_writes, replace=False
    )
    compactor.merge_long_runs()
    write_batches(4)
    compactor.merge_long_runs()
    assert get_write_ranges(table) == [(1, 2), (3, 4)]
    write_batches(1)
    compactor.merge_long_runs()
    assert get_write_ranges(table) == [(1, 4), (5, 6), (7, 8)]
    assert_rows(table.read(), [(0, 8)])


def test_streaming_job_runs_deferred_compaction_in_background(
    spark, rows, tmp_path, runs_of_two, monkeypatch
):
    class SummingJob(StreamJob):
        def __init__(self):
            super().__init__(spark, f"{tmp_path}/job")
            self.table = create_sum_table(spark, f"{self.folder}/sums")

        def write(self, batch, write_id):
            self.table.upsert(batch, write_id)
            ranges_per_batch.append(get_write_ranges(self.table))
            if len(ranges_per_batch) == 5:
                all_written.set()

    monkeypatch.setattr("dealmill.streaming.job.UPKEEP_SECONDS", 0.2)
    for _ in range(5):
        rows((0, 1, "")).coalesce(1).write.parquet(f"{tmp_path}/input", "append")
    reader = spark.readStream.schema(rows().schema).option("maxFilesPerTrigger", 1)
    job = SummingJob()
    ranges_per_batch = []
    all_written = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            job.run_live, reader.parquet(f"{tmp_path}/input"), "0.1 seconds"
        )
        try:
            assert all_written.wait(120)
            deadline = time.monotonic() + 60
            while len(get_write_ranges(job.table)) > 2 and time.monotonic() < deadline:
                time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        job_future.result()
    assert ranges_per_batch[3] == [(1, 2), (3, 4)]
    assert get_write_ranges(job.table) == [(1, 4), (5, 5)]
    assert_rows(job.table.read(), [(0, 5)])


def test_overwrite_replaces_all_rows_and_preserves_reader_snapshot(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows((1, 1, "gone")))
    snapshot_df = table.read()
    table.overwrite(rows((2, 1, "fresh")))
    assert_rows(table.read(), [(2, 1, "fresh")])
    assert_rows(snapshot_df, [(1, 1, "gone")])


def test_compaction_deletes_only_directories_from_current_run(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "READER_GRACE_SECONDS", 0)
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        rows((1, 1, "earlier run")), "earlier"
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows((2, 1, "this run")), "later")
    table.compact()
    assert [path.rsplit("-", 1)[1] for path in table.superseded_folders()] == [
        "earlier"
    ]
    assert_rows(table.read(), [(1, 1, "earlier run"), (2, 1, "this run")])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path / "missing"), ["key"]).read()
