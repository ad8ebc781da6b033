"""Batch and streaming readers that apply the declared schema to each raw input table."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dealmill.schemas import TABLE_SCHEMAS, to_ddl
from dealmill.sources.storage import Storage

# Prevents a stream that starts on a large backlog from reading it all in one micro-batch.
MAX_BYTES_PER_BATCH = 64 * 2**30
PARSE_TASKS_SETTING = "spark.dealmill.parseTasks"

# By default Spark silently skips any file that is a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def create_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader with no file age limit and an optional micro-batch size limit."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    if max_bytes_per_batch is None:
        return reader
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``path`` using the schema of the input table ``table_name``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read ``path`` as a stream using the schema of the input table ``table_name``."""
    if Storage(spark).file_size(path) is not None:
        # The file source expects a directory or glob, so pass a single file as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return (
        create_file_stream_reader(spark, max_bytes_per_batch)
        .schema(to_ddl(TABLE_SCHEMAS[table_name]))
        .parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table like :func:`read_table`, optionally repartitioning it for expensive parsing.

    A table with fewer row groups than available cores leaves cores idle. In that case, set
    ``spark.dealmill.parseTasks`` to the number of partitions to use for parsing.
    """
    df = read_table(spark, data_dir, table_name)
    num_partitions = spark.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_partitions), df.columns[0]) if num_partitions else df


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, table_name), table_name)
