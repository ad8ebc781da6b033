"""The category tree and its display labels.

``categories`` has one row per ``slug``, with its ``parent_slug`` and ``label``. Joins use no hint:
Spark broadcasts the table if its file size is within the threshold, and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from dealmill.operators.groups import Groups, fits_broadcast

# The parent categories that the per-category deal files cover.
FOCUS_PARENTS = ("product", "dining-nightlife", "activities-events")


def build_category_tree(
    categories: DataFrame, focus: Sequence[str] = FOCUS_PARENTS
) -> DataFrame:
    """Return each root or parent with its sorted direct ``children`` and an ``in_focus`` flag."""
    child_slug = when(col("parent_slug").isNotNull(), col("slug"))
    return (
        categories.groupBy(coalesce("parent_slug", "slug").alias("parent"))
        .agg(sort_array(collect_list(child_slug)).alias("children"))
        .withColumn("in_focus", col("parent").isin(*focus))
    )


def filter_subcategories(categories: DataFrame) -> DataFrame:
    """Return the categories that have a parent. Only these are crawled."""
    return categories.filter(col("parent_slug").isNotNull())


def filter_focus_categories(
    categories: DataFrame, focus: Sequence[str] = FOCUS_PARENTS
) -> DataFrame:
    """Return the direct children of the ``focus`` parent categories."""
    return categories.filter(col("parent_slug").isin(*focus))


def assign_parent_category(
    deals: DataFrame, categories: DataFrame, focus: Sequence[str] = FOCUS_PARENTS
) -> DataFrame:
    """Set ``category`` to the focus parent of ``sub_category``, dropping deals that have none."""
    parents = filter_focus_categories(categories, focus).selectExpr(
        "slug as sub_category", "parent_slug as category"
    )
    return deals.drop("category").join(parents, "sub_category").select(*deals.columns)


def count_deals(categories: DataFrame, deals: DataFrame) -> DataFrame:
    """Add a ``deals`` count to each category, matching deals on ``sub_category``."""
    counts = deals.groupBy(col("sub_category").alias("slug")).agg(
        count("*").alias("deals")
    )
    return categories.join(counts, "slug", "left").fillna({"deals": 0})


def with_label(
    df: DataFrame,
    categories: DataFrame,
    slug_col: str = "category",
    name: str = "label",
) -> DataFrame:
    """Add the display label for ``slug_col`` as column ``name``, falling back to the slug."""
    labels = categories.selectExpr(f"slug as {slug_col}", "label as _label")
    joined = df.join(labels, slug_col, "left")
    return joined.select(*df.columns, coalesce("_label", slug_col).alias(name))


def with_label_list(
    df: DataFrame, categories: DataFrame, slugs_col: str, name: str, row_key: str
) -> DataFrame:
    """Add labels for an array of slugs, like :func:`with_label`. ``row_key`` must be unique.

    If the label table is small enough, it is broadcast as a single map to avoid a shuffle.
    """
    labels = categories.filter(col("label").isNotNull()).select("slug", "label")
    if fits_broadcast(labels):
        label_map = labels.agg(map_from_entries(collect_list(struct("slug", "label"))))
        label_array = transform(
            slugs_col, lambda slug: coalesce(try_element_at("_labels", slug), slug)
        )
        return (
            df.withColumn("_labels", label_map.scalar())
            .withColumn(name, label_array)
            .drop("_labels")
        )
    exploded = df.select(row_key, posexplode(slugs_col).alias("slot", "category"))
    ordered_labels = sort_array(collect_list(struct("slot", "label")))["label"]
    label_lists = (
        with_label(exploded, labels).groupBy(row_key).agg(ordered_labels.alias(name))
    )
    return df.join(label_lists, row_key, "left").withColumn(
        name, coalesce(name, slugs_col)
    )


def filter_by_label(
    df: DataFrame, categories: DataFrame, slug_col: str, label: str | None = None
) -> DataFrame:
    """Keep rows whose ``slug_col`` maps to ``label`` (any label if None), and add that label."""
    condition = col("label").isNotNull() if label is None else col("label") == label
    return df.join(
        categories.filter(condition).selectExpr(f"slug as {slug_col}", "label"),
        slug_col,
    )


def get_typeahead_labels(categories: DataFrame) -> DataFrame:
    """Return the distinct display labels, each with its ``position`` in code point order."""
    labels = categories.select("label").dropna().distinct()
    numbered = Groups.measure(categories).number(labels, ["label"])
    return numbered.selectExpr("int(position) as position", "label")
