"""Data profiling and JSON schema inference for unfamiliar datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    lit,
    map_from_arrays,
    schema_of_variant,
    size,
    sort_array,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from dealmill.functions.json_values import explode_json_members

SAMPLE_ROWS = 5

# Maps a VARIANT schema's top-level type name to the inferred JSON type. JSON null has no entry.
_JSON_TYPES = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "struct",
}


def profile_dataset(
    df: DataFrame, sample_size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Return sample rows annotated with the dataset's ``row_count`` and ``partition_count``.

    Rows with the lowest hashes are selected, so the sample is independent of partitioning.
    """
    partition_numbers = df.selectExpr("spark_partition_id() + 1 as piece")
    row_count, partition_count = partition_numbers.selectExpr(
        "count(*)", "coalesce(max(piece), 1)"
    ).first()
    sample = df.orderBy(xxhash64(lit(seed), *df.columns), *df.columns).limit(
        sample_size
    )
    return sample.selectExpr(
        "*", f"{row_count}L as row_count", f"{partition_count} as partition_count"
    )


def infer_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Infer the top-level JSON field types in ``json_col``, with occurrence and non-null counts.

    Unlike the JSON reader's schema inference, this counts fields and ignores non-object rows.
    """
    candidates = df.select(json_col).filter(col(json_col).rlike(r'\A\s*+\{\s*+"'))
    variant_type = substring_index(
        substring_index(schema_of_variant("value"), "<", 1), "(", 1
    )
    type_counts = (
        explode_json_members(candidates, col(json_col))
        .groupBy(col("key").alias("field_name"), variant_type.alias("word"))
        .count()
    )
    json_types = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    field_stats = (
        type_counts.withColumn("type", try_element_at(json_types, "word"))
        .groupBy("field_name")
        .agg(
            sort_array(collect_set("type")).alias("types"),
            F.sum("count").alias("present"),
            expr("sum(if(type is null, 0, count)) as filled"),
        )
    )
    field_type = (
        when(size("types") == 1, get("types", 0))
        .when(col("types") == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return field_stats.select(
        "field_name", field_type.alias("field_type"), "present", "filled"
    )
