"""Tests for top-k search against a brute-force inner product reference."""

import math

import numpy as np
import pytest

from dealmill.llm import queries
from dealmill.llm.top_k import (
    Vectors,
    replicate_to_tiles,
    prune_by_coordinates,
    top_inner_products,
)
from tests.llm.corpora import read_sample_rows
from tests.support import assert_rows, create_df

SCHEMA = "vec_id bigint, embedding array<{}>"


def brute_force_top_k(
    vectors: dict, query_ids, k: int, exclude_self: bool = True
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not exclude_self
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows}
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert_rows(queries.top_k_search(spark, data_dir), expected)


@pytest.mark.parametrize("dimensions, spread", [(3, 0.05), (3, 2.0), (24, 0.5)])
def test_sharded_search_handles_ties_zero_vectors_and_skew(spark, dimensions, spread):
    rng = np.random.default_rng(dimensions)
    values = rng.normal(size=(900, dimensions))
    values *= (
        30
        * rng.lognormal(0, spread, (900, 1))
        / np.linalg.norm(values, axis=1)[:, None]
    )
    values[::3], values[10:30] = values[1], 0
    vectors = dict(zip(rng.permutation(900).tolist(), values.astype(int).tolist()))
    df = create_df(spark, SCHEMA.format("bigint"), vectors.items())
    result_df = top_inner_products(df.filter("vec_id % 7 = 0"), df, 5, True, 150, 50)
    assert_rows(result_df, brute_force_top_k(vectors, range(0, 900, 7), 5))


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    vectors = {1: [1.5, -2.0], 2: [-1.0], 3: [], 4: [0.5, 0.25, 8.0]}
    bad_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (2, [3.0]),
    ]
    df = create_df(
        spark, SCHEMA.format("double"), [*vectors.items(), *vectors.items(), *bad_rows]
    )
    result_df = top_inner_products(df, df, 10, exclude_self=False)
    assert_rows(result_df, brute_force_top_k(vectors, vectors, 10, exclude_self=False))


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    vectors = {vec_id: [2**30, vec_id] for vec_id in range(1, 6)}
    df = create_df(spark, SCHEMA.format("bigint"), vectors.items())
    assert_rows(
        top_inner_products(df, df, 2, shard_vectors=2),
        brute_force_top_k(vectors, vectors, 2),
    )


def test_coordinate_pruning_drops_most_candidates_without_false_negatives():
    values = np.random.default_rng(0).normal(size=(1000, 6))
    bucket = Vectors(np.arange(1000), values, np.linalg.norm(values, axis=1))
    unit_vectors = values / bucket.norms[:, None]
    for query_id, candidates in enumerate(
        prune_by_coordinates(bucket[:20], np.full(20, 0.92), bucket)
    ):
        assert set(
            np.flatnonzero(unit_vectors @ unit_vectors[query_id] >= 0.92)
        ) <= set(candidates)
        assert len(candidates) < 150


def test_shards_are_replicated_only_for_query_blocks_that_probe_them(spark):
    queries_df = spark.range(100).selectExpr(
        "id", "if(id < 5, 3L, if(id < 35, 1L, 0L)) as last"
    )
    shards_df = spark.range(6).selectExpr("id as shard")
    probes_df, replicas_df = replicate_to_tiles(
        queries_df, shards_df, first_shard=1, block_queries=10
    )
    assert_rows(probes_df.groupBy("shard").count(), [(1, 35), (2, 5), (3, 5)])
    assert_rows(replicas_df, [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (3, 0)])
    assert probes_df.join(replicas_df, ["shard", "block"], "left_anti").isEmpty()
