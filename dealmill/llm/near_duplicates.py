"""Near-duplicate detection using a Chosen Path set similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated into one set.
2. Each set is assigned to nodes of a :class:`ChosenPathForest`. Nodes with one set are pruned.
3. Each set is compared with one *pivot*, the most central set it shares a node with. Sets similar
   to a pivot form its cluster (the ``family`` column) and need no pairwise comparison. A group of
   near-duplicates therefore costs one comparison per member, regardless of its size.
4. A node with few *outliers*, sets outside its largest cluster, becomes a leaf. Other nodes are
   expanded again, as in step 2.
5. Leaves are compared exhaustively. Each pivot's sets are partitioned into blocks, and each block
   pair is compared once, using only the sets that share a leaf with the other block.

Every edge is verified on the full sets, and the groups are the connected components of the graph.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from dealmill.llm import frames
from dealmill.llm.arrays import run_start_mask, counts_to_offsets
from dealmill.llm.chosen_paths import (
    ChosenPathForest,
    children,
    similar_pairs,
    find_spanning_edges,
)
from dealmill.llm.words import Words
from dealmill.operators.components import connected_components
from dealmill.operators.groups import Groups

# Fixed cost added to each set's shingle count when sizing blocks. Also bounds the sets per block.
_SET_OVERHEAD = 1024


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, counts = Words.of(pc.ascii_lower(texts)).shingles(shingle_words)
    sorted_hashes = map(
        np.sort, np.split(hashes.view(np.int64), counts_to_offsets(counts)[1:-1])
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def _compute_sketches(
    texts: pa.Array, shingle_words: int, forest: ChosenPathForest
) -> frames.Columns:
    sets = _build_shingle_sets(texts, shingle_words)
    seeds = forest.hash_functions(forest.roots())
    digests = [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
    nodes = [children(shingles, seeds) if len(shingles) else None for shingles in sets]
    return [list(map(len, sets)), digests, nodes]


def _expand_nodes(batch: pa.RecordBatch, forest: ChosenPathForest) -> frames.Columns:
    nodes = [
        children(
            shingles.values.to_numpy(), forest.hash_functions(parents.values.to_numpy())
        )
        for shingles, parents in zip(batch["shingles"], batch["parents"])
    ]
    return [
        np.concatenate(nodes),
        np.repeat(batch["set"].to_numpy(), list(map(len, nodes))),
    ]


def _compare_blocks(meeting: pa.RecordBatch, threshold: Fraction) -> frames.Columns:
    block_ids = meeting["block"].to_numpy()
    cluster_ids = meeting["name"].to_numpy()
    left = np.flatnonzero(block_ids == block_ids.min())
    right = np.flatnonzero(block_ids == block_ids.max())
    sizes = pc.list_value_length(meeting["shingles"]).to_numpy().astype(np.int64)
    shingles = meeting["shingles"].flatten().to_numpy()
    left_matches, right_matches = similar_pairs(shingles, sizes, left, right, threshold)
    return find_spanning_edges(cluster_ids[left_matches], cluster_ids[right_matches])


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity join stages that operate on ``members``, a table of (``node``, ``set``) rows."""

    forest: ChosenPathForest
    shingles: DataFrame
    leaf_sets: int
    block_shingles: int
    store: frames.Materialiser

    def links(self, members: DataFrame) -> DataFrame:
        """Return verified edges (``left``, ``right``) connecting similar sets under the nodes."""
        pivots, leaves = None, []
        for level in range(1, self.forest.depth + 1):
            node_groups = Groups.measure(members, "node")
            pivots = self._try_pivots(members, node_groups, pivots)
            members = self._count_strangers(members, node_groups, pivots)
            oversized = members.filter(col("strangers") > self.leaf_sets)
            if level == self.forest.depth or oversized.isEmpty():
                leaves.append(members)
                break
            leaves.append(members.filter(col("strangers") <= self.leaf_sets))
            members = self._descend(oversized)
        pivot_edges = pivots.filter("similar").selectExpr(
            "set as left", "pivot as right"
        )
        return pivot_edges.unionByName(
            self._compare(reduce(DataFrame.unionByName, leaves), pivots)
        )

    def _try_pivots(
        self, members: DataFrame, node_groups: Groups, previous_pivots: DataFrame | None
    ) -> DataFrame:
        """Assign each unclustered set a new ``pivot`` and flag whether the two are ``similar``."""
        if previous_pivots is not None:
            members = members.join(
                previous_pivots.filter("not similar"), "set", "left_semi"
            )
        with_centrality = members.join(self.shingles.select("set", "centrality"), "set")
        node_pivots = with_centrality.groupBy("node").agg(
            F.max("centrality").alias("best")
        )
        candidates = node_groups.join(members, node_pivots, ["set"])
        assignments = self.store(
            candidates.groupBy("set").agg(F.max("best")["set"].alias("pivot"))
        )

        pivot_shingles = self.shingles.selectExpr("set as pivot", "shingles as theirs")
        set_shingles = assignments.join(self.shingles, "set")
        pairs = Groups.measure(assignments, "pivot").join(
            set_shingles, pivot_shingles, ["set"]
        )
        numerator, denominator = self.forest.threshold.as_integer_ratio()
        overlap = size(array_intersect("shingles", "theirs")).cast("bigint")
        total_size = size("shingles").cast("bigint") + size("theirs")
        is_similar = (
            overlap * (denominator + numerator) >= total_size * numerator
        ).alias("similar")
        pivots = pairs.select(
            "set", "pivot", is_similar, size("shingles").alias("size")
        )
        if previous_pivots is not None:
            pivots = pivots.unionByName(
                previous_pivots.join(assignments, "set", "left_anti")
            )
        return self.store(pivots)

    def _count_strangers(
        self, members: DataFrame, node_groups: Groups, pivots: DataFrame
    ) -> DataFrame:
        """Count sets outside each node's largest cluster (``strangers``); drop nodes with none."""
        clusters = pivots.selectExpr("set", "if(similar, pivot, set) as family")
        cluster_sizes = members.join(clusters, "set").groupBy("node", "family").count()
        node_stats = cluster_sizes.groupBy("node").agg(
            expr("sum(count) - max(count) as strangers"),
            expr("max(struct(count, family)).family as largest"),
        )
        return self.store(
            node_groups.join(members, node_stats.filter("strangers > 0"), ["set"])
        )

    def _descend(self, oversized: DataFrame) -> DataFrame:
        parents = oversized.groupBy("set").agg(collect_list("node").alias("parents"))
        sets = parents.join(self.shingles.select("set", "shingles"), "set")
        expand = partial(_expand_nodes, forest=self.forest)
        return self.store(frames.map_batches(sets, expand, "node bigint, set bigint"))

    def _blocks(self, pivots: DataFrame) -> DataFrame:
        """Assign each set a block (``own``). Sets in a block share ``pivot`` and ``similar``."""
        group_keys = ["pivot", "similar"]
        total_size = F.sum(col("size") + _SET_OVERHEAD)
        block_counts = pivots.groupBy(group_keys).agg(
            ceil(total_size / self.block_shingles).alias("blocks")
        )
        bucket = pmod(xxhash64("set"), col("blocks"))
        block = struct(
            xxhash64(*group_keys, bucket).alias("id"),
            expr("if(similar, pivot, null)").alias("family"),
        )
        return frames.salted_join(pivots, block_counts, group_keys, ["set"]).select(
            "set", block.alias("own")
        )

    def _visits(self, leaves: DataFrame, pivots: DataFrame) -> DataFrame:
        """Pair each set with every candidate block (``other``) it must be compared against.

        All sets in a leaf are paired with the few blocks that hold its outliers. Only the outliers
        are paired with the blocks of its largest cluster, whose number is unbounded.
        """
        with_blocks = self.store(leaves.join(self._blocks(pivots), "set"))
        node_groups = Groups.measure(with_blocks, "node")
        in_largest_cluster = "coalesce(own.family, set) = largest"
        outliers = with_blocks.filter(f"not {in_largest_cluster}")
        outlier_blocks = outliers.groupBy("node").agg(
            collect_set("own").alias("present")
        )
        outlier_pairs = (
            node_groups.join(with_blocks, outlier_blocks, ["set"])
            .groupBy("set", "own")
            .agg(
                explode(array_distinct(flatten(collect_list("present")))).alias("other")
            )
        )
        cluster_blocks = (
            with_blocks.filter(in_largest_cluster)
            .selectExpr("node", "own as other")
            .distinct()
        )
        cluster_pairs = node_groups.join(cluster_blocks, outliers, ["other"]).select(
            "set", "own", "other"
        )
        return outlier_pairs.union(cluster_pairs).filter(
            "(own.family = other.family) is not true"
        )

    def _compare(self, leaves: DataFrame, pivots: DataFrame) -> DataFrame:
        candidates = self._visits(leaves, pivots).distinct().join(self.shingles, "set")
        block_pairs = candidates.selectExpr(
            "xxhash64(least(own.id, other.id), greatest(own.id, other.id)) as meeting",
            "own.id as block",
            "coalesce(own.family, set) as name",
            "shingles",
        )
        compare = partial(_compare_blocks, threshold=self.forest.threshold)
        return frames.map_groups(
            block_pairs, "meeting", compare, "left bigint, right bigint"
        )


def _assign_component_ids(
    sets: DataFrame, edges: DataFrame, store: frames.Materialiser
) -> DataFrame:
    """Return the ``component_id`` for each ``digest``."""
    components = connected_components(edges).withColumnRenamed("node", "set")
    connected_sets = store(
        sets.select("set", "digest", "first_id").join(components, "set")
    )
    min_ids = connected_sets.groupBy("leader").agg(F.min("first_id").alias("smallest"))
    digest_min_ids = frames.salted_join(
        connected_sets, min_ids, ["leader"], ["set"]
    ).select("digest", "smallest")
    return sets.join(digest_min_ids, "digest", "left").selectExpr(
        "digest", "coalesce(smallest, first_id) as component_id"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    depth: int = 3,
    leaf_sets: int = 250,
    block_shingles: int = 2**19,
    seed: int = 0,
    fold_repeated_rows: bool = False,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, which is true for one id per group.

    Each document is represented by the 64-bit hashes of its distinct ``shingle_words``-word
    shingles, after ASCII lowercasing. A shorter text yields one shingle, and a text that is null or
    has no words matches nothing. Documents match if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the minimum ``doc_id`` in the connected component. A document
    with a null id is kept only if all ids in its group are null. Rows with the same id and text get
    the same result, or are deduplicated if ``fold_repeated_rows`` is set.

    There are no false positives. A pair exactly at the threshold is found with probability at least
    ``recall``, and more similar pairs with higher probability. Nodes with more than ``leaf_sets``
    outliers are expanded up to ``depth`` levels. Nodes that are still oversized are compared
    exhaustively, in blocks of about ``block_shingles`` shingles, so no candidate is ever dropped.
    """
    forest = ChosenPathForest(
        Fraction(threshold).limit_denominator(10**6), recall, depth, seed
    )
    key = frames.document_key()
    texts = documents.select(
        col("doc_id").cast("bigint"),
        *frames.alias_columns(key),
        frames.text_or_empty().alias("text"),
    )

    def transform_text(df: DataFrame, compute, schema: str) -> DataFrame:
        extended = frames.extend(
            df, compute, [col("text")], schema, frames.CACHE_SIZED_BYTES
        )
        return extended.drop("text")

    with frames.interim_tables(documents.sparkSession) as store:
        compute_sketches = partial(
            _compute_sketches, shingle_words=shingle_words, forest=forest
        )
        schema = "n_shingles bigint, digest binary, nodes array<bigint>"
        sketches = store(transform_text(texts, compute_sketches, schema))
        sets = store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min(struct(*key, "nodes")).alias("holder"),
                F.min("doc_id").alias("first_id"),
            )
            .select(
                "digest",
                "first_id",
                "holder.*",
                monotonically_increasing_id().alias("set"),
            )
        )

        set_nodes = sets.select("set", explode("nodes").alias("node"))
        shared_nodes = set_nodes.groupBy("node").count().filter("count > 1")
        members = store(frames.salted_join(set_nodes, shared_nodes, ["node"], ["set"]))
        collision_counts = members.groupBy("set").agg(F.sum("count").alias("company"))
        centrality = struct("company", *key, "set").alias("centrality")
        representatives = sets.join(collision_counts, "set").select(
            *key, "set", centrality
        )
        shingles = transform_text(
            texts.drop("doc_id")
            .join(representatives, list(key))
            .dropDuplicates(list(key))
            .drop(*key),
            lambda batch: [_build_shingle_sets(batch, shingle_words)],
            "shingles array<bigint>",
        )
        similarity_join = _SimilarityJoin(
            forest, store(shingles), leaf_sets, block_shingles, store
        )
        components = _assign_component_ids(
            sets, similarity_join.links(members.drop("count")), store
        )

        with_components = frames.salted_join(
            sketches.drop("nodes"), components, ["digest"], list(key), "left"
        )
        results = frames.stored(
            with_components.select(*key, "n_shingles", "component_id").distinct()
        )
    joined, result_col = frames.left_join_as_struct(
        documents, key, results, once_per_key=fold_repeated_rows
    )
    component_id = coalesce(
        col(result_col)["component_id"], col("doc_id").cast("bigint")
    )
    return joined.withColumns(
        {
            "n_shingles": col(result_col)["n_shingles"],
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc_id")),
        }
    ).drop(result_col)
