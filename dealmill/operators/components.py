"""Connected components by iterative graph contraction.

Each iteration merges every node into its leader, the highest-priority node it can reach locally,
which shrinks the graph by a constant factor. Priorities are hashes that change every iteration, so
even a long chain of consecutive ids converges in a logarithmic number of iterations. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from dealmill.operators.groups import Groups
from dealmill.session import materialize_to_parquet

# Pickle the batch helper by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-rank node reachable within the same batch of edges."""
    for batch in batches:
        left, right, left_rank, right_rank = (
            column.to_numpy() for column in batch.columns
        )
        nodes, first_indices, inverse_indices = np.unique(
            np.concatenate([left, right]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([left_rank, right_rank])[first_indices]
        rank_order = np.argsort(ranks, kind="stable")
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        left_indices, right_indices = np.argsort(rank_order)[inverse_indices].reshape(
            2, -1
        )
        parent = np.arange(len(nodes))
        while (parent[left_indices] != parent[right_indices]).any():
            min_roots, max_roots = np.sort(
                [parent[left_indices], parent[right_indices]], axis=0
            )
            np.minimum.at(parent, max_roots, min_roots)
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "rank": ranks[parent]}
        )


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    ranks = [
        xxhash64(side, lit(iteration)).alias(f"{side}_rank")
        for side in ("left", "right")
    ]
    candidates = edges.select("left", "right", *ranks).mapInArrow(
        _find_local_leaders, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _replace_with_leader(
    df: DataFrame, column: str, leaders: DataFrame, max_rows: int
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup_df = leaders.selectExpr(f"node as `{column}`", "leader as _next")
    joined = Groups.measure(df, column, at_most=max_rows).join(
        df, lookup_df, df.columns, "left"
    )
    return joined.withColumn(column, coalesce("_next", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the bigint edges (``left``, ``right``) to its component's ``leader``.

    The leader is an arbitrary member of the component. Nodes with only self-loops are excluded.
    """
    edges = materialize_to_parquet(
        edges.select("left", "right").filter("left != right").distinct()
    )
    contractions = []
    while edge_count := edges.count():
        leaders = materialize_to_parquet(_elect_leaders(edges, len(contractions)))
        contractions.append((leaders, 2 * edge_count))
        for side in ("left", "right"):
            edges = _replace_with_leader(edges, side, leaders, edge_count)
        edges = edges.selectExpr(
            "least(left, right) as left", "greatest(left, right) as right"
        )
        edges = materialize_to_parquet(edges.filter("left != right").distinct())
    # Resolve leaders from the last, smallest iteration back, so the full node set is joined once.
    components = contractions.pop()[0] if contractions else edges.toDF("node", "leader")
    for leaders, max_rows in reversed(contractions):
        components = materialize_to_parquet(
            _replace_with_leader(leaders, "leader", components, max_rows)
        )
    return components
