"""Exact top-k maximum inner product search over vectors bucketed by norm.

An inner product is bounded by the product of the two norms. Once a query has k results, its k-th
score is a threshold that prunes all low-norm vectors and sets a minimum cosine similarity for each
remaining bucket. If that minimum is high, a few coordinates prune most of the bucket; otherwise
only norm-based pruning applies. The remaining candidates are scored exactly (Teflioudi, Gemulla
and Mykytiuk, "LEMP", 2015).

Spark partitions the vectors into shards by norm, and the queries into blocks. Every query searches
the highest-norm shard first, and then only the shards that can still improve its results. A shard
is replicated once per block of queries that search it, so a shard with no queries is not shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dealmill.llm import frames
from dealmill.llm.arrays import run_start_mask, concat_ranges

# Norms within one band, and within one bucket, differ by at most this factor.
_LENGTH_RATIO = 1.1
_ZERO_BAND = -10_000
_BUCKET_VECTORS = range(32, 1024)
_COORDINATE_PRUNING_COSINE = 0.9
_FOCUS_COORDINATES = 4
# Relative tolerance on the bounds, so that rounding errors never prune a result or a tie.
_TOLERANCE = 1e-9

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors stored as matrix rows, with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int) -> "Vectors":
        """Read ``id``, ``vector`` and ``norm``, zero-padding the vectors to ``dimension``."""
        list_array = table["vector"].combine_chunks()
        flat = list_array.flatten().to_numpy()
        values = np.zeros((len(table), dimension), flat.dtype)
        values[
            np.arange(dimension) < pc.list_value_length(list_array).to_numpy()[:, None]
        ] = flat
        return cls(table["id"].to_numpy(), values, table["norm"].to_numpy())

    def __getitem__(self, rows) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def buckets(self) -> Iterator["Vectors"]:
        """Yield buckets of vectors with similar norms, in descending norm order."""
        ordered = self[np.lexsort((self.ids, -self.norms))]
        start = 0
        while start < len(ordered.ids):
            n_similar = np.count_nonzero(
                ordered.norms[start:] * _LENGTH_RATIO >= ordered.norms[start]
            )
            size = min(max(n_similar, _BUCKET_VECTORS.start), _BUCKET_VECTORS.stop)
            yield ordered[start : start + size]
            start += size

    def times(self, other: "Vectors") -> np.ndarray:
        """Return all pairwise inner products. Integer results are exact and saturate at 64 bits."""
        float_products = self.values.astype(float) @ other.values.astype(float).T
        if (
            self.values.dtype.kind == "f"
            or self.norms.max() * other.norms.max() < 2**52
        ):
            return float_products.astype(self.values.dtype, copy=False)
        limits = np.iinfo(np.int64)
        overflow_masks = [float_products >= limits.max, float_products <= limits.min]
        return np.select(
            overflow_masks, [limits.max, -limits.max], self.values @ other.values.T
        )


def prune_by_coordinates(
    queries: Vectors, min_cosines: np.ndarray, bucket: Vectors
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the bucket vectors that may meet its minimum cosine.

    The angles of two vectors to any axis differ by at most the angle between the vectors.
    """

    def compute_axis_angles(vectors: Vectors) -> np.ndarray:
        safe_norms = np.where(vectors.norms > 0, vectors.norms, 1)[:, None]
        return np.arccos(np.clip(vectors.values / safe_norms, -1, 1))

    angles = compute_axis_angles(bucket).T
    order = np.argsort(angles, axis=1)
    sorted_angles = np.take_along_axis(angles, order, axis=1)
    radii = np.arccos(np.minimum(min_cosines, 1)) + math.sqrt(_TOLERANCE)
    focus_axes = np.argsort(-np.abs(queries.values), axis=1)[:, :_FOCUS_COORDINATES]
    for query_angles, radius, axes in zip(
        compute_axis_angles(queries), radii, focus_axes
    ):
        low, high = np.searchsorted(
            sorted_angles[axes[0]], query_angles[axes[0]] + np.array([-radius, radius])
        )
        candidates = order[axes[0], low:high]
        yield candidates[
            (
                np.abs(angles[np.ix_(axes, candidates)] - query_angles[axes, None])
                <= radius
            ).all(axis=0)
        ]


def _search_bucket(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors, k: int
) -> Iterator[ScoredPairs]:
    """Yield query rows, vector ids and scores covering each query's top k within its threshold."""
    upper_bounds = queries.norms * bucket.norms[0] * (1 + _TOLERANCE)
    min_cosines = np.divide(
        thresholds,
        upper_bounds,
        out=np.zeros(len(upper_bounds)),
        where=upper_bounds > 0,
    )
    is_selective = min_cosines >= _COORDINATE_PRUNING_COSINE

    if len(rows := np.flatnonzero((thresholds <= upper_bounds) & is_selective)):
        for row, indices in zip(
            rows, prune_by_coordinates(queries[rows], min_cosines[rows], bucket)
        ):
            if len(indices):
                (scores,) = queries[[row]].times(bucket[indices])
                yield np.full(len(indices), row), bucket.ids[indices], scores

    if len(rows := np.flatnonzero((thresholds <= upper_bounds) & ~is_selective)):
        candidates = bucket[
            bucket.norms >= max(min_cosines[rows].min(), 0) * bucket.norms[0]
        ]
        candidates = candidates[np.argsort(candidates.ids)]
        scores = queries[rows].times(candidates)
        mask = scores >= thresholds[rows, None]
        dense_rows = np.flatnonzero(np.count_nonzero(mask, axis=1) > 4 * k)
        mask[dense_rows] = False
        mask[
            dense_rows[:, None],
            np.argsort(-scores[dense_rows], axis=1, kind="stable")[:, :k],
        ] = True
        row, column = np.nonzero(mask)
        yield rows[row], candidates.ids[column], scores[row, column]


def search_shard(
    queries: Vectors, thresholds: np.ndarray, shard: Vectors, k: int, exclude_self: bool
) -> ScoredPairs:
    """Return query ids, vector ids and scores for each query's top k at or above its threshold."""
    thresholds = thresholds.copy()
    top_k = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, shard.values.dtype),
    )
    for bucket in shard.buckets():
        candidates = _search_bucket(queries, thresholds, bucket, k + exclude_self)
        rows, ids, scores = map(np.concatenate, zip(top_k, *candidates))
        eligible = (scores >= thresholds[rows]) & (
            (ids != queries.ids[rows]) | (not exclude_self)
        )
        order = np.flatnonzero(eligible)
        order = order[np.lexsort((ids[order], -scores[order], rows[order]))]
        rank = concat_ranges(
            1, np.diff(np.flatnonzero(run_start_mask(rows[order])), append=len(order))
        )
        top_k = tuple(column[order[rank <= k]] for column in (rows, ids, scores))
        thresholds[rows[order[rank == k]]] = scores[order[rank == k]]
    return queries.ids[top_k[0]], top_k[1], top_k[2]


def _get_valid_embeddings(df: DataFrame, value_type: str) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) id", f"cast(embedding as array<{value_type}>) vector"
    )
    norm = expr(
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    valid = vectors.withColumn("norm", norm).filter(
        "id is not null and norm < double('inf')"
    )
    deduplicated = valid.groupBy("id").agg(
        F.min(struct("vector", "norm")).alias("first")
    )
    return deduplicated.select("id", "first.*")


def _plan_shards(
    band_sizes: dict[int, int], shard_vectors: int
) -> list[tuple[int, int, int]]:
    """Return each band's first and last shard. Small bands share a shard; large ones are split."""
    plan, shard, shard_size = [], 0, 0
    for band, size in sorted(band_sizes.items(), reverse=True):
        # The first shard sets every query's score threshold, so it must not be nearly empty.
        if shard_size >= shard_vectors / 2 and shard_size + size > shard_vectors:
            shard, shard_size = shard + 1, 0
        n_splits = math.ceil(size / shard_vectors)
        plan.append((band, shard, shard + n_splits - 1))
        shard = shard + n_splits - 1
        shard_size = (shard_size if n_splits == 1 else 0) + size / n_splits
    return plan


def replicate_to_tiles(
    queries: DataFrame, sharded: DataFrame, first_shard: int, block_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and vectors to each (``shard``, ``block``) tile that compares them.

    A query searches the shards from ``first_shard`` to its ``last``, the last shard of some band.
    """
    queries = queries.filter(col("last") >= first_shard)
    last_shards, counts = np.reshape(
        sorted(queries.groupBy("last").count().collect()), (-1, 2)
    ).T
    query_counts = np.cumsum(counts[::-1])[::-1]

    def to_array_literal(values: np.ndarray) -> Column:
        return lit(values.tolist()).cast("array<bigint>")

    range_index = F.size(
        F.filter(to_array_literal(last_shards), lambda last: last < col("shard"))
    )
    n_blocks = get(to_array_literal(-(-query_counts // block_queries)), range_index)
    shard_queries = queries.withColumn(
        "shard", expr(f"explode(sequence({first_shard}L, last))")
    )
    active_shards = sharded.filter(
        col("shard").between(first_shard, int(last_shards.max(initial=-1)))
    )
    return (
        shard_queries.withColumn("block", pmod(xxhash64("id", lit(1)), n_blocks)),
        active_shards.withColumn("block", explode(sequence(lit(0), n_blocks - 1))),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_vectors: int = 8192,
    block_queries: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    id, and ``exclude_self`` prevents a query from matching its own id. Integer vectors give exact
    bigint scores. A row is dropped if its id or vector is null, or a component is null or not
    finite. Rows are deduplicated by id, keeping the smallest vector, and missing components are
    treated as zero.

    A task holds about ``shard_vectors`` vectors and ``block_queries`` queries at a time.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, vectors)
    ]
    value_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    band = coalesce(ceil(log(_LENGTH_RATIO, "norm")), lit(_ZERO_BAND))
    vectors = frames.stored(
        _get_valid_embeddings(vectors, value_type).withColumn("band", band)
    )
    queries = frames.stored(_get_valid_embeddings(queries, value_type))

    # Doubles span fewer than 8,000 bands, which bounds the data collected and broadcast here.
    plan = _plan_shards(dict(vectors.groupBy("band").count().collect()), shard_vectors)
    bands, first_shards, last_shards = np.array(plan or [(_ZERO_BAND, 0, 0)]).T
    layout = spark.createDataFrame(
        pa.table({"band": bands, "first": first_shards, "last": last_shards})
    )
    sharded = vectors.join(broadcast(layout), "band").selectExpr(
        "first + pmod(xxhash64(id), last - first + 1) as shard", "id", "vector", "norm"
    )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        dims = [
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_block, shard)
        ]
        query_vectors, candidates = (
            Vectors.of(table, max(filter(None, [1, *dims])))
            for table in (query_block, shard)
        )
        matches = search_shard(
            query_vectors, query_block["floor"].to_numpy(), candidates, k, exclude_self
        )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    def run_search_pass(active_queries: DataFrame, first_shard: int) -> DataFrame:
        query_blocks, shards = replicate_to_tiles(
            active_queries, sharded, first_shard, block_queries
        )
        tiles = query_blocks.groupBy("block", "shard").cogroup(
            shards.groupBy("block", "shard")
        )
        return tiles.applyInArrow(
            search_tile, f"query_id bigint, vec_id bigint, score {value_type}"
        )

    seed_queries = queries.withColumns(
        {"last": lit(0).cast("bigint"), "floor": lit(-math.inf)}
    )
    seed_results = frames.stored(run_search_pass(seed_queries, first_shard=0))
    threshold = when(count("*") == k, F.min("score").cast("double")).alias("floor")
    thresholds = seed_results.groupBy(col("query_id").alias("id")).agg(threshold)
    max_norms = lit((_LENGTH_RATIO ** bands.astype(float) * (1 + _TOLERANCE)).tolist())
    n_candidate_bands = F.size(
        F.filter(max_norms, lambda max_norm: max_norm * col("norm") >= col("floor"))
    )
    bounded_queries = (
        queries.join(thresholds, "id", "left")
        .fillna({"floor": -math.inf})
        .withColumn(
            "last",
            get(lit([0, *last_shards.tolist()]), n_candidate_bands).cast("bigint"),
        )
    )
    results = seed_results.unionByName(run_search_pass(bounded_queries, first_shard=1))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
