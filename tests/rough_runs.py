"""Helpers for testing streaming jobs with incremental input, restarts and pre-commit failures."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from dealmill.streaming.job import StreamJob


def feed_and_run(job: StreamJob, df: DataFrame, crash: bool = False) -> StreamJob:
    """Append ``df`` to the job's input and run it. If ``crash``, fail between write and commit."""
    input_path = f"{job.folder}/input"
    df.write.mode("append").parquet(input_path)
    stream_df = job.spark.readStream.schema(df.schema).parquet(input_path)
    if not crash:
        job.drain(stream_df)
        return job
    original_write = job.write

    def write_then_crash(batch_df: DataFrame, write_id: str) -> None:
        original_write(batch_df, write_id)
        raise ConnectionError("lost before the commit")

    job.write = write_then_crash
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        job.drain(stream_df)
    return job


def run_with_restarts(
    job_factory: Callable[[], StreamJob], df: DataFrame, batch_index=None
) -> StreamJob:
    """Run three batches, restarting the job for each. The second fails between write and commit."""
    batch_index = (
        pmod(xxhash64(*df.columns), lit(3)) if batch_index is None else batch_index
    )
    return [
        feed_and_run(job_factory(), df.filter(batch_index == n), crash=n == 1)
        for n in range(3)
    ][-1]
