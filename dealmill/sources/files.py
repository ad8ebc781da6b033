"""Readers and writers for external files: JSON lines, CSV, index exports and rejects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    monotonically_increasing_id,
    struct,
    when,
)

from dealmill.functions.json_values import LOSSLESS_JSON_OPTIONS
from dealmill.schemas import TABLE_SCHEMAS, to_ddl
from dealmill.sources.storage import Storage
from dealmill.sources.tables import create_file_stream_reader

# An unquoted empty field is null and a quoted one is ''. Quotes are doubled, as in spreadsheets.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": r"\N",
}


def read_json_lines(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Read every JSON-lines file under ``path``. Without ``schema``, an extra pass infers it."""
    reader = spark.read.options(recursiveFileLookup="true", encoding="UTF-8")
    return (reader.schema(to_ddl(schema)) if schema else reader).json(path)


def read_json_lines_with_errors(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Like :func:`read_json_lines`, but add a ``fault`` column that is null for valid records.

    For malformed records and schema mismatches, it holds ``file_name`` and ``raw_line``.
    """
    corrupt_record_col = spark.conf.get("spark.sql.columnNameOfCorruptRecord")
    records = read_json_lines(spark, path, {**schema, corrupt_record_col: "string"})
    error_details = struct(
        col("_metadata.file_path").alias("file_name"),
        records[corrupt_record_col].alias("raw_line"),
    )
    return records.select(
        *schema, when(isnotnull(corrupt_record_col), error_details).alias("fault")
    )


def append_json_lines(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Append ``df`` as JSON lines under ``path``, optionally partitioned by ``folder_per``.

    That column is also kept in the records, so each partition can be read on its own.
    """
    writer = df.write
    if folder_per:
        writer = df.withColumn("folder", col(folder_per)).write.partitionBy("folder")
    writer.mode("append").options(**LOSSLESS_JSON_OPTIONS).json(path)


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read zip code locations from CSV with a header, keeping zip codes as strings.

    Columns are resolved by name. If ``line_no`` is missing, it is generated in read order.
    """
    locations = spark.read.options(**_CSV_DIALECT).csv(path)
    has_line_no = "line_no" in locations.columns
    line_no = (
        col("line_no").try_cast("bigint")
        if has_line_no
        else monotonically_increasing_id()
    )
    return locations.select(
        line_no.alias("line_no"),
        "zipcodes",
        col("latitude").try_cast("double").alias("latitude"),
        col("longitude").try_cast("double").alias("longitude"),
        "state",
    )


def read_index_export(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read exported search index hits: ``hit_id``, ``index_name`` and ``message``."""
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS["index_hits"]))
        .format(file_format)
        .load(path)
    )


def stream_index_export(
    spark: SparkSession, folder: str, file_format: str = "json"
) -> DataFrame:
    """Stream search index exports as they arrive in ``folder``."""
    return (
        create_file_stream_reader(spark)
        .schema(to_ddl(TABLE_SCHEMAS["index_hits"]))
        .format(file_format)
        .load(folder)
    )


class AppendLog:
    """An append-only Parquet log for rejects and alerts. Appends are idempotent per write id."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._storage = Storage(spark)

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append ``df``, unless ``write_id`` has already been committed."""
        self._storage.append(self.path, write_id, df.write.parquet)

    def read(self) -> DataFrame:
        """Read the rows from all committed writes."""
        return self._spark.read.option("recursiveFileLookup", "true").parquet(self.path)
