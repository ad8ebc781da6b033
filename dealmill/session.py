"""Spark session setup, shared scratch space and checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dealmill.sources.storage import Storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site per column expression dominates planning time for wide schemas.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoints: WeakSet[DataFrame] = WeakSet()


def build_session(
    app_name: str = "dealmill",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session tuned for these jobs. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, set by ``spark.checkpoint.dir``.

    If the setting is missing, fall back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder shared by the cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dealmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(
    spark: SparkSession, purpose: str, storage: Storage | None = None
) -> str:
    """Create a scratch directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )
    (storage or Storage(spark)).make_temporary(scratch_dir)
    return scratch_dir


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new shared scratch directory and delete it when the context exits."""
    storage = Storage(spark)
    scratch_dir = create_scratch_dir(spark, purpose, storage)
    try:
        yield scratch_dir
    finally:
        storage.withdraw(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage for reuse, unless it is already checkpointed."""
    if rows not in _checkpoints:
        get_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpoints.add(rows)
    return rows


def materialize_to_parquet(rows: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet, enabling column pruning and predicate pushdown.

    Use this instead of :func:`checkpoint` in loops: a checkpoint inherits its plan's size estimate,
    which each join then multiplies. Filters on ``sorted_by`` columns skip non-matching row groups.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    if sorted_by:
        rows = rows.orderBy(*sorted_by)
    # Timestamps need this encoding to get the statistics used for data skipping.
    timestamp_conf = (
        {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        if sorted_by
        else {}
    )
    with settings(rows.sparkSession, timestamp_conf):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings, restoring the previous values when the context exits."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple sinks, and unpersist when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
