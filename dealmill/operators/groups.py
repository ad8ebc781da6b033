"""Skew-aware joins and ordered window functions.

A standard join or window sends all rows of a key to one task. :class:`Groups` first estimates
group sizes in a pass that reads only the key columns. Rows of hot keys are then distributed over
many tasks, while other keys use the standard join or window. The results are the same either way.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from dealmill.session import checkpoint, get_shuffle_partitions

HOT_ROWS_SETTING = "spark.dealmill.hotGroupRows"
BROADCAST_BYTES_SETTING = "spark.dealmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_MIN_ROWS_TO_SPLIT = 50_000
# Only the largest keys are split. Any other key holds less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# Group sizes are estimated from a sample just large enough to contain this many rows per hot key.
_SAMPLES_PER_HOT_KEY = 200
# Identifies one group's rows within one slice (range partition) of the sorted hot rows.
_SLICE_KEY = ["_group", "_slice"]
_HELPER_COLUMNS = (*_SLICE_KEY, "_row")
_ROW_OVERHEAD_BYTES = 24
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp")

Aggregate = Callable[[Column], Column]


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert column names to sort expressions, where a leading ``-`` means descending."""
    return [desc(term[1:]) if term.startswith("-") else asc(term) for term in order_by]


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_exprs = [
        (
            "8"
            if dtype in _FIXED_WIDTH_TYPES
            else f"8 + coalesce(octet_length(string(`{name}`)), 0)"
        )
        for name, dtype in df.dtypes
    ]
    total_bytes = df.selectExpr(
        f"sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)})"
    ).first()[0]
    return (total_bytes or 0) <= max_bytes


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    fan_out: int = 1,
) -> DataFrame:
    """Broadcast join ``lookup_df`` if it is small enough, otherwise use :meth:`Groups.join`."""
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(key), how)
    return Groups.measure(df, *key, fan_out=fan_out).join(
        df, lookup_df, salt_columns, how
    )


def _estimate_group_sizes(
    keys_df: DataFrame, threshold: int
) -> dict[int | None, float]:
    """Estimate row counts of the largest groups above ``threshold``, by key hash (None: total)."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hashes = keys_df.sample(fraction, seed=0).select(
        xxhash64(lit(0), *keys_df.columns).alias("hash")
    )
    large_groups = (
        hashes.rollup("hash").count().filter(f"count > {threshold * fraction}")
    )
    top_groups = large_groups.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    return {key_hash: count / fraction for key_hash, count in top_groups}


def _row_number_across_slices(hot_df: DataFrame, output_column: str) -> DataFrame:
    """Number sorted, tagged rows consecutively across all slices of their group."""
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    offsets = hot_df.groupBy(*_SLICE_KEY).agg(
        (cumulative_count - F.max("_row")).alias("_shift")
    )
    joined = join_lookup_table(hot_df, offsets, _SLICE_KEY, ["_row"])
    return joined.withColumn(output_column, expr("_row + _shift")).drop("_shift")


@dataclass(frozen=True)
class Groups:
    """Skew statistics for rows grouped by ``key``: the hashes of keys too large for one task.

    An instance can be reused for any DataFrame derived from the measured one. It only affects how
    the work is partitioned, never the result.
    """

    key: tuple[str, ...]
    hot: tuple[int, ...] = ()
    ways: int = 1
    # Data types of the leading key columns used to compute the hashes in ``hot``.
    hashed_types: tuple[str, ...] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, *key: str, fan_out: int = 1, at_most: int | None = None
    ) -> "Groups":
        """Detect hot keys, assuming each input row produces up to ``fan_out`` output rows.

        A key is hot if it exceeds both half the average rows per task and the minimum split size.
        ``spark.dealmill.hotGroupRows`` overrides that rule with a fixed threshold. ``at_most`` is
        a known upper bound on group size; if it is small enough, the sampling pass is skipped.
        """
        fixed_threshold = df.sparkSession.conf.get(HOT_ROWS_SETTING, None)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        threshold = max(int(fixed_threshold or _MIN_ROWS_TO_SPLIT) // fan_out, 1)
        if at_most is not None and at_most <= threshold:
            return cls(key)
        keys_df = df.select(*key)
        sizes = _estimate_group_sizes(keys_df, threshold)
        total_rows = sizes.pop(None, 0)
        threshold = (
            threshold
            if fixed_threshold
            else max(threshold, total_rows / num_partitions / 2)
        )
        hot_hashes = tuple(
            key_hash for key_hash, size in sizes.items() if size > threshold
        )
        # Use several salts per task to balance the load when salts hash to the same partition.
        num_salts = 4 * min(
            math.ceil(max(sizes.values(), default=1) / threshold), num_partitions
        )
        return cls(
            key, hot_hashes, num_salts, tuple(dtype for _, dtype in keys_df.dtypes)
        )

    def renamed(self, *key: str) -> "Groups":
        """Return a copy with the key columns renamed."""
        return replace(self, key=key)

    def refined(self, *columns: str) -> "Groups":
        """Return a copy with ``columns`` added to the key. Subgroups of a hot group remain hot."""
        return replace(self, key=(*self.key, *columns))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_columns: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left or left semi join to ``lookup_df``, which has few rows per key.

        Rows of hot keys are salted with a hash of ``salt_columns``, which is deterministic across
        task retries. The matching ``lookup_df`` rows are replicated for each salt value.
        """
        if not self.hot:
            return df.join(lookup_df, list(self.key), how)
        num_salts = when(self._is_hot(), self.ways).otherwise(1)
        salted = df.withColumn(
            "_salt", pmod(xxhash64(*salt_columns), num_salts).cast("int")
        )
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.key, "_salt"], how).drop("_salt")

    def number(
        self, df: DataFrame, order_by: Sequence[str], output_column: str = "position"
    ) -> DataFrame:
        """Add a consecutive, 1-based bigint row number within each group as ``output_column``."""
        row_number = F.row_number().over(self._window(order_by)).cast("bigint")
        if not self.hot:
            return df.withColumn(output_column, row_number)
        regular_df, hot_df = self._slice_hot_groups(df, order_by)
        numbered = _row_number_across_slices(hot_df, output_column).drop(
            *_HELPER_COLUMNS
        )
        return regular_df.withColumn(output_column, row_number).unionByName(numbered)

    def number_both_ways(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        output_column: str,
        reverse_column: str,
    ) -> DataFrame:
        """Apply :meth:`number`, and again in ``reverse_column`` with the first sort key reversed.

        Hot groups are sorted only once. Rows tied on the first sort key form a peer group, and
        reversing that key shifts each peer group by an offset derived from its first and last row
        numbers.
        """
        first_sort_key = order_by[0].lstrip("-")
        reverse_order = [
            first_sort_key if order_by[0].startswith("-") else f"-{first_sort_key}",
            *order_by[1:],
        ]
        unskewed = Groups(self.key)
        if not self.hot:
            return unskewed.number(
                unskewed.number(df, order_by, output_column),
                reverse_order,
                reverse_column,
            )
        regular_df, hot_df = self._slice_hot_groups(df, order_by)
        numbered = _row_number_across_slices(hot_df, output_column).withColumn(
            "_step", struct("_group", first_sort_key)
        )
        bounds = F.min(output_column).alias("first"), F.max(output_column).alias("last")
        peer_groups = checkpoint(numbered.groupBy("_group", "_step").agg(*bounds))
        group_sizes = peer_groups.groupBy("_group").agg(F.max("last").alias("size"))
        offsets = join_lookup_table(
            peer_groups, group_sizes, ["_group"], ["first"]
        ).selectExpr("_step", "size + 1 - first - last as _move")
        joined = join_lookup_table(numbered, offsets, ["_step"], [output_column])
        joined = joined.withColumn(reverse_column, col(output_column) + col("_move"))
        regular_df = unskewed.number_both_ways(
            regular_df, order_by, output_column, reverse_column
        )
        return regular_df.unionByName(joined.drop(*_HELPER_COLUMNS, "_step", "_move"))

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        output_column: str,
        agg_func: Aggregate,
        value: Column,
        include_current: bool = True,
    ) -> DataFrame:
        """Add the running ``agg_func`` (``F.min`` or ``F.max``) of ``value`` within each group."""
        frame = (Window.unboundedPreceding, 0 if include_current else -1)
        running_value = agg_func(value).over(self._window(order_by).rowsBetween(*frame))
        if not self.hot:
            return df.withColumn(output_column, running_value)
        regular_df, hot_df = self._slice_hot_groups(df, order_by)
        preceding_slices = (
            Window.partitionBy("_group").orderBy("_slice").rowsBetween(frame[0], -1)
        )
        # At most one row per slice, as only its first group can continue from an earlier slice.
        carryover = (
            hot_df.groupBy(*_SLICE_KEY)
            .agg(agg_func(agg_func(value)).over(preceding_slices).alias("_carried"))
            .filter("_carried is not null")
        )
        slice_window = (
            Window.partitionBy(*_SLICE_KEY).orderBy("_row").rowsBetween(*frame)
        )
        combine = {F.min: least, F.max: greatest}[agg_func]
        filled = hot_df.join(broadcast(carryover), _SLICE_KEY, "left").withColumn(
            output_column, combine(agg_func(value).over(slice_window), "_carried")
        )
        return regular_df.withColumn(output_column, running_value).unionByName(
            filled.drop(*_HELPER_COLUMNS, "_carried")
        )

    def as_of(
        self,
        probes: DataFrame,
        history: DataFrame,
        order_column: str,
        value_column: str,
        agg_func: Aggregate = F.max,
        strict: bool = False,
    ) -> DataFrame:
        """As-of join each probe row to the ``agg_func`` of ``value_column`` in its key's history.

        Both inputs must have the key and ``order_column``; prefix the latter with ``-`` to look
        forward instead of backward. With ``strict``, history rows tied with the probe are excluded.
        The inputs are unioned and sorted once, to avoid joining each probe to its full history.
        """
        tagged_probes = probes.withColumns(
            {"_probe": lit(True), "_spread": xxhash64(*probes.columns)}
        )
        tagged_history = history.selectExpr(
            *self.key,
            order_column.lstrip("-"),
            value_column,
            "false as _probe",
            f"xxhash64({value_column}) as _spread",
        )
        merged = tagged_probes.unionByName(tagged_history, allowMissingColumns=True)
        # The hash is a tiebreaker that lets tied rows be split across slices.
        order_by = [order_column, "-_probe" if strict else "_probe", "_spread"]
        filled = self.running(
            merged, order_by, value_column, agg_func, col(value_column)
        )
        return filled.filter("_probe").select(*probes.columns, value_column)

    def _window(self, order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*sort_columns(order_by))

    def _is_hot(self) -> Column:
        cast_exprs = [
            f"try_cast(`{name}` as {dtype})"
            for name, dtype in zip(self.key, self.hashed_types)
        ]
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot)
        return expr(f"xxhash64({', '.join(['0', *cast_exprs])}) in ({hashes})")

    def _slice_hot_groups(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular rows and range-partitioned, sorted hot rows tagged by position.

        Range boundaries come from sampling, so the checkpoint keeps them stable for later reads.
        """
        sort_exprs = sort_columns([*self.key, *order_by])
        partitioned = df.filter(self._is_hot()).repartitionByRange(*sort_exprs)
        group_key = struct(*self.key) if self.key else lit(0)
        helper_columns = dict(
            zip(
                _HELPER_COLUMNS,
                (group_key, spark_partition_id(), monotonically_increasing_id()),
            )
        )
        hot_df = checkpoint(
            partitioned.sortWithinPartitions(*sort_exprs).withColumns(helper_columns)
        )
        return df.filter(~self._is_hot()), hot_df
