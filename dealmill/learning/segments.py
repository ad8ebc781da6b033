"""Shopper segmentation: cluster shoppers who subscribe to a similar mix of categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.subscriptions import mentions
from dealmill.session import checkpoint, materialize_to_parquet

NUM_SEGMENTS = 10


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(column.alias(name) for name, column in fields.items()))
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def build_preference_vectors(events: DataFrame) -> DataFrame:
    """Return total ``mentions`` and L2-normalised category counts (``features``) per shopper name.

    Each category gets its own dimension, which is cheap because the vectors are sparse.
    """
    mention_counts = materialize_to_parquet(
        mentions(events).groupBy("full_name", "category").count()
    )
    categories = mention_counts.select("category").distinct()
    category_index = checkpoint(
        Groups.measure(categories).number(categories, ["category"])
    )
    entries = expr(
        "sort_array(collect_list(struct(position - 1 as slot, count))) as entries"
    )
    profiles = (
        join_lookup_table(
            mention_counts, category_index, ["category"], ["full_name"], "inner"
        )
        .groupBy("full_name")
        .agg(F.sum("count").alias("mentions"), entries)
    )
    counts = _sparse_vector(
        category_index.count(), col("entries.slot"), col("entries.count")
    )
    normaliser = Normalizer(inputCol="counts", outputCol="features")
    return normaliser.transform(profiles.withColumn("counts", counts)).drop(
        "entries", "counts"
    )


def segment_shoppers(
    events: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each shopper name with its mention count and zero-based k-means ``segment``."""
    profiles = checkpoint(build_preference_vectors(events))
    if profiles.isEmpty():
        return profiles.selectExpr("full_name", "mentions", "0 as segment")
    model = KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        profiles
    )
    return model.transform(profiles).drop("features")
