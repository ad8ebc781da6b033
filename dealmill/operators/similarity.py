"""Exact item-item nearest neighbours by cosine similarity, without self-joining heavy users.

Regular users rate few items, so their item pairs are aggregated directly. For heavy users, items
are first grouped into equivalence classes with identical heavy-user ratings. Heavy users contribute
the same dot product to every item pair from two given classes, so it is computed per class pair.
Within a class, among items that share only heavy users with a given item, the most similar have the
smallest squared norm (``mass``). Each class therefore needs only its ``limit + 1`` lowest-norm
items as candidates, and no neighbour is missed.

The full set of class pairs is materialized only inside tasks, as a block matrix product of rating
vectors. Each task returns the top matches per class, plus the pairs co-rated by regular users.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.ranking import top_n_per_group
from dealmill.session import checkpoint, materialize_to_parquet, get_shuffle_partitions

# Pickle the block helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAVY_USER_THRESHOLD = 100

_CLASSES_PER_TILE = 2000
_USER_BATCH_SIZE = 1024
_SIMILARITY_ORDER = ("-closeness", "other")


def _with_similarity_sort_key(pairs: DataFrame) -> DataFrame:
    """Add ``closeness``, a sort key that ranks an item's neighbours in cosine similarity order.

    It uses a single division of integer values, so mathematically equal similarities tie exactly.
    """
    return pairs.withColumn("closeness", expr("double(overlap) * overlap / other_mass"))


def _compute_dot_products(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Join on the ``on`` columns and sum the weight products per ``item`` and ``other``."""
    others = right.select(
        *on, col("item").alias("other"), col("weight").alias("other_weight")
    )
    dot_product = F.sum(col("weight") * col("other_weight"))
    return (
        left.join(others, on).groupBy("item", "other").agg(dot_product.alias("overlap"))
    )


def _multiply_blocks(
    left: pa.Table, right: pa.Table
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return each rating block's classes, sorted by ID, and their pairwise dot product matrix."""
    users = pc.unique(left["user"])
    classes = []
    coo_blocks = []
    for block in (left, right):
        classes.append(
            block.group_by("class").aggregate([("mass", "min")]).sort_by("class")
        )
        indices = pc.index_in(block["user"], users), pc.index_in(
            block["class"], classes[-1]["class"]
        )
        entries = np.array(
            [column.to_numpy() for column in (*indices, block["weight"])]
        )
        coo_blocks.append(entries[:, np.argsort(entries[0])])

    def to_dense(side: int, offset: int) -> np.ndarray:
        start, end = np.searchsorted(
            coo_blocks[side][0], [offset, offset + _USER_BATCH_SIZE]
        )
        user_idx, class_idx, weights = coo_blocks[side][:, start:end]
        matrix = np.zeros(
            (min(len(users) - offset, _USER_BATCH_SIZE), len(classes[side]))
        )
        matrix[user_idx - offset, class_idx] = weights
        return matrix

    offsets = range(0, len(users), _USER_BATCH_SIZE)
    return *classes, sum(
        to_dense(0, offset).T @ to_dense(1, offset) for offset in offsets
    )


def _compute_tile_dot_products(
    ratings: pa.Table, required_pairs: pa.Table, keep: int
) -> pa.Table:
    """Return dot products for each left class's top ``keep`` matches and all ``required_pairs``."""
    pairs = required_pairs.select(["class", "other_class"])
    if not len(ratings):
        empty_metrics = dict.fromkeys(
            ("other_mass", "overlap"), pa.array([], pa.int64())
        )
        return pa.table(
            {name: pairs[name][:0] for name in pairs.column_names} | empty_metrics
        )
    is_left = ratings["on_left"]
    left, right, dot_products = _multiply_blocks(
        ratings.filter(is_left), ratings.filter(pc.invert(is_left))
    )
    scores = dot_products * dot_products / right["mass_min"].to_numpy()
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
    pair_indices = pa.table(
        [
            pc.index_in(ids, side["class"])
            for ids, side in zip(pairs.columns, (left, right))
        ],
        ["row", "column"],
    ).drop_null()
    rows = np.concatenate(
        [np.indices(top_indices.shape)[0].ravel(), pair_indices["row"].to_numpy()]
    )
    columns = np.concatenate([top_indices.ravel(), pair_indices["column"].to_numpy()])
    squared_norms = pa.array(
        right["mass_min"].to_numpy()[columns],
        mask=np.arange(len(rows)) >= top_indices.size,
    )
    result = {
        "class": left["class"].take(rows),
        "other_class": right["class"].take(columns),
        "other_mass": squared_norms,
        "overlap": dot_products[rows, columns].astype(np.int64),
    }
    return pa.table(result).filter(result["overlap"] > 0)


def compute_class_dot_products(
    class_ratings: DataFrame, required_pairs: DataFrame, keep: int
) -> DataFrame:
    """Compute ``overlap`` for the top ``keep`` matches per ``class`` and all ``required_pairs``.

    Classes are hash-partitioned into blocks. Two blocks are multiplied only if they share a user.
    """
    num_blocks = (
        class_ratings.select("class").distinct().count() // _CLASSES_PER_TILE + 1
    )
    block_id, other_block_id = (
        pmod(xxhash64(name), num_blocks) for name in ("class", "other_class")
    )
    user_blocks = class_ratings.groupBy("user").agg(
        collect_set(block_id).alias("blocks")
    )
    tiled = (
        Groups.measure(class_ratings, "user", fan_out=num_blocks)
        .join(class_ratings, user_blocks, ["class"])
        .select(
            *class_ratings.columns,
            block_id.alias("own"),
            explode("blocks").alias("met"),
        )
        .selectExpr(
            "*", "stack(2, own, met, true, met, own, false) as (row, column, on_left)"
        )
        .drop("own", "met")
    )
    # These tasks are compute-heavy with small inputs, so Spark must not coalesce them by size.
    tile_key = ["row", "column"]
    num_partitions = get_shuffle_partitions(class_ratings.sparkSession)
    grouped_ratings, grouped_pairs = (
        df.repartition(num_partitions, *tile_key).groupBy(*tile_key)
        for df in (
            tiled,
            required_pairs.withColumns({"row": block_id, "column": other_block_id}),
        )
    )
    schema = required_pairs.selectExpr(
        "class", "other_class", "0L as other_mass", "0L as overlap"
    ).schema
    dot_products = grouped_ratings.cogroup(grouped_pairs).applyInArrow(
        lambda block, pairs: _compute_tile_dot_products(block, pairs, keep),
        schema.toNullable(),
    )
    # Required pairs have a null other_mass. Each is ranked in its own group, so it is always kept.
    candidates = _with_similarity_sort_key(dot_products).selectExpr(
        "*", "nvl2(other_mass, null, other_class) as alone"
    )
    top_pairs = top_n_per_group(
        candidates, ["class", "alone"], ["-closeness", "other_class"], keep
    )
    return top_pairs.select("class", "other_class", "overlap").distinct()


def _assign_item_classes(ratings: DataFrame, squared_norms: DataFrame) -> DataFrame:
    """Return each item's ``mass`` and ``class`` (the lowest-norm item with identical ratings)."""
    # Group by two independent 64-bit hashes, since an item's list of ratings may be long.
    hashes = [
        bit_xor(xxhash64(lit(n), "user", "weight")).alias(f"d{n}") for n in (1, 2)
    ]
    items = checkpoint(ratings.groupBy("item").agg(*hashes).join(squared_norms, "item"))
    classes = items.groupBy("d1", "d2").agg(
        expr("min(struct(mass, item)).item as class")
    )
    return (
        Groups.measure(items, "d1", "d2")
        .join(items, classes, ["item"])
        .drop("d1", "d2")
    )


def _add_heavy_user_ratings(
    pairs: DataFrame, ratings: DataFrame, squared_norms: DataFrame, limit: int
) -> DataFrame:
    """Merge the contribution of heavy users' ``ratings`` into the regular users' item ``pairs``."""
    classes = checkpoint(_assign_item_classes(ratings, squared_norms))
    pairs = checkpoint(pairs)
    by_item = Groups.measure(pairs, "item")
    classified_pairs = by_item.join(pairs, classes.select("item", "class"), ["other"])
    other_classes = classes.selectExpr("item as other", "class as other_class")
    classified_pairs = materialize_to_parquet(
        by_item.renamed("other").join(classified_pairs, other_classes, ["item"])
    )

    representative_ratings = Groups.measure(ratings, "item").join(
        ratings, classes.filter("item = class"), ["user"]
    )
    class_ratings = materialize_to_parquet(
        representative_ratings.select("user", "class", "weight", "mass")
    )
    required_pairs = classified_pairs.select("class", "other_class").distinct()
    class_dot_products = materialize_to_parquet(
        compute_class_dot_products(class_ratings, required_pairs, limit + 1)
    )

    lowest_norm_items = top_n_per_group(classes, ["class"], ["mass", "item"], limit + 1)
    candidates = lowest_norm_items.selectExpr(
        "class as other_class", "item as other", "mass as other_mass"
    )
    candidate_pairs = join_lookup_table(
        class_dot_products,
        candidates,
        ["other_class"],
        ["class"],
        "inner",
        fan_out=limit + 1,
    )
    top_candidates = top_n_per_group(
        _with_similarity_sort_key(candidate_pairs),
        ["class"],
        _SIMILARITY_ORDER,
        limit + 1,
    )
    heavy_user_pairs = join_lookup_table(
        classes, top_candidates, ["class"], ["item"], "inner", fan_out=limit + 1
    )

    combined_pairs = (
        Groups.measure(classified_pairs, "class", "other_class")
        .join(
            classified_pairs,
            class_dot_products.withColumnRenamed("overlap", "added"),
            ["item", "other"],
        )
        .withColumn("overlap", col("overlap") + col("added"))
    )
    # A pair may appear in several inputs; the maximum overlap is its complete dot product.
    return (
        pairs.unionByName(heavy_user_pairs.select(*pairs.columns))
        .unionByName(combined_pairs.select(*pairs.columns))
        .filter("item != other")
        .groupBy("item", "other")
        .agg(F.max("overlap").alias("overlap"))
    )


def find_similar_items(
    ratings: DataFrame, limit: int, heavy_user_threshold: int = HEAVY_USER_THRESHOLD
) -> DataFrame:
    """Return the ``limit`` most similar ``other`` items per ``item``, breaking ties by lowest ID.

    ``ratings`` has one row per ``user`` and ``item``, with a positive integer ``weight``. ``mass``
    is the squared L2 norm of an item's weights, and ``overlap`` is the dot product of a pair.
    """
    ratings = checkpoint(ratings.selectExpr("user", "item", "bigint(weight) as weight"))
    squared_norms = ratings.groupBy("item").agg(expr("sum(weight * weight) as mass"))
    heavy_users = (
        ratings.groupBy("user").count().filter(col("count") > heavy_user_threshold)
    )
    heavy_users = checkpoint(heavy_users.selectExpr("user", "true as busy"))
    if heavy_users.isEmpty():
        pairs = _compute_dot_products(ratings, ratings, ["user"]).filter(
            "item != other"
        )
    else:
        flagged_ratings = checkpoint(
            Groups.measure(ratings, "user").join(ratings, heavy_users, ["item"], "left")
        )
        regular_ratings = flagged_ratings.filter("busy is null")
        pairs = _compute_dot_products(
            regular_ratings, regular_ratings, ["user"]
        ).filter("item != other")
        pairs = _add_heavy_user_ratings(
            pairs, flagged_ratings.filter("busy"), squared_norms, limit
        )

    by_other = Groups.measure(ratings, "item", fan_out=heavy_user_threshold).renamed(
        "other"
    )
    pairs_with_norms = by_other.join(
        pairs, squared_norms.toDF("other", "other_mass"), ["item"]
    )
    neighbours = top_n_per_group(
        _with_similarity_sort_key(pairs_with_norms), ["item"], _SIMILARITY_ORDER, limit
    )
    return neighbours.join(squared_norms, "item").selectExpr(
        "item",
        "position",
        "other",
        "overlap",
        "mass",
        "overlap / sqrt(double(mass) * other_mass) as similarity",
    )
