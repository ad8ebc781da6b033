"""DataFrame utilities shared by the corpus operators.

Operators pass all input columns through. Output columns replace input columns of the same name,
and temporary columns never collide with input columns.
"""

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.llm.arrays import flatten_bytes, chunk_by_size, rebatch_by_key
from dealmill.operators.groups import Groups
from dealmill.session import create_scratch_dir, settings, working_folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20
# Text chunk size that keeps array operations within the CPU cache.
CACHE_SIZED_BYTES = 2**18

_MATERIALISE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_ID_SENTINEL = 2**63 - 1

Materialiser = Callable[[DataFrame], DataFrame]
Columns = Sequence[pa.Array | np.ndarray | list]


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage, clean up shuffle files and read the data back.

    This truncates the lineage, so recovery from executor loss never recomputes upstream stages.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    with settings(spark, _MATERIALISE_SETTINGS):
        rows.write.option("parquet.block.size", 16 * 2**20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a version of :func:`stored` whose tables are deleted when the context exits."""
    with working_folder(spark, "interim") as folder:
        yield partial(stored, folder=folder)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> dict[str, Column]:
    """Return a composite key of two non-null bigints that identifies and orders documents.

    Rows with the same ``doc_id`` and text are one document. Different texts with the same ID are
    distinct documents, ordered by text hash. Documents with a null ID sort last.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID_SENTINEL))
    return {"doc": doc_id, "variant": xxhash64(text_or_empty())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def unused_column_prefix(rows: DataFrame) -> str:
    """Return a prefix that no column name in ``rows`` starts with."""
    prefix = "_working"
    while any(column.lower().startswith(prefix) for column in rows.columns):
        prefix += "_"
    return prefix


def left_join_as_struct(
    rows: DataFrame,
    key: Mapping[str, Column],
    lookup: DataFrame,
    once_per_key: bool = False,
) -> tuple[DataFrame, str]:
    """Left-join ``lookup`` on computed keys as one struct; return the result and the column name.

    Keys are computed before the shuffle, so columns needed only to derive them are not shuffled.
    """
    struct_name = unused_column_prefix(rows)
    join_keys = {f"{struct_name}_{field}": value for field, value in key.items()}
    wrapped = lookup.select(*key, struct("*")).toDF(*join_keys, struct_name)
    joined = rows.withColumns(join_keys).join(wrapped, list(join_keys), "left")
    return (joined.dropDuplicates(list(join_keys)) if once_per_key else joined).drop(
        *join_keys
    ), struct_name


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with few rows per key, salting hot keys in ``rows`` by ``salt_cols``."""
    return Groups.measure(rows, *key).join(rows, lookup, salt_cols, how)


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, which each Python worker caches across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    """Convert a DDL ``schema`` to Arrow, and set the session's Arrow batch size limit if unset."""
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    use_large_types = conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, arrow_schema)


def _chunk_by_text_bytes(
    first_column: pa.Array, chunk_bytes: int | None
) -> list[slice]:
    if chunk_bytes is None:
        return [slice(None)]
    return chunk_by_size(np.diff(flatten_bytes(first_column)[1]), chunk_bytes)


def extend(
    rows: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``inputs`` as an Arrow UDF.

    If ``chunk_bytes`` is set, each call receives roughly that many bytes of the first input.
    """
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def process_arrays(*arrays: pa.Array) -> pa.Array:
        chunks = _chunk_by_text_bytes(arrays[0], chunk_bytes)
        results = [
            _to_record_batch(func(*(array[chunk] for array in arrays)), arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not duplicate the call in filters on its output.
    udf = arrow_udf(process_arrays, schema).asNondeterministic()
    struct_name = unused_column_prefix(rows)
    computed = rows.withColumn(struct_name, udf(*inputs))
    return computed.withColumns(
        {field: col(struct_name)[field] for field in arrow_schema.names}
    ).drop(struct_name)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Map each Arrow batch to any number of rows. See :func:`extend` for ``chunk_bytes``."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in _chunk_by_text_bytes(batch[0], chunk_bytes):
                yield _to_record_batch(func(batch[chunk]), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_rows: int = 1,
) -> DataFrame:
    """Like :func:`map_batches`, but each batch holds complete groups of a bigint ``key``.

    Small groups are combined until a batch reaches ``batch_rows``. The caller must ensure that
    every group is bounded in size.
    """
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, key, batch_rows):
            yield _to_record_batch(func(batch), arrow_schema)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
