"""Helpers for building small inputs and comparing results."""

import datetime
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.operators.groups import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from dealmill.queries import sql
from dealmill.schemas import TABLE_SCHEMAS, to_ddl

# Force small inputs through the code paths for hot keys and tables too large to broadcast.
LARGE_SCALE_CONF = {
    HOT_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def at(text: str) -> datetime.datetime:
    """Parse a UTC timestamp into the naive form returned by :func:`collect_sorted_rows`."""
    return datetime.datetime.fromisoformat(text)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with an input table's schema or a DDL schema. Omitted fields are null."""
    struct = StructType.fromDDL(
        to_ddl(TABLE_SCHEMAS[schema]) if schema in TABLE_SCHEMAS else schema
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    unknown_fields = {name for record in records for name in record} - set(struct.names)
    assert not unknown_fields, f"no such fields: {unknown_fields}"
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    return (
        connect_duckdb(data_dir).sql(sql.build_statement(query_name)).to_arrow_table()
    )


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact = [
        (1, 0) if value is None or isinstance(value, float) else (0, value)
        for value in row
    ]
    exact = [
        (rank, repr(value) if isinstance(value, list) else value)
        for rank, value in exact
    ]
    return exact + [
        f"{value + 0.0:030.7f}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    rows = [
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    ]
    return sorted(rows, key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a result contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_equal(*pair)
        ]
        assert (
            not differences
        ), f"{differences} in {actual_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns and rows."""
    assert result.schema.names == expected.schema.names, f"{result.schema.names}"
    assert_rows(result, collect_sorted_rows(expected))
