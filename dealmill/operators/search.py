"""User-facing searches over the catalogue, which has one clean row per deal.

Each search takes a display ``label`` and matches all category slugs with that label. If omitted,
results are computed for every label so they can be stored for serving. Deal searches return
catalogue rows with ``label`` and ``position``. Formatting runs last so it cannot affect ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealmill.functions.text import discount_text, price_text
from dealmill.operators.groups import Groups
from dealmill.operators.ranking import deduplicate_by_key, top_n_per_group
from dealmill.operators.taxonomy import filter_by_label, with_label
from dealmill.session import checkpoint

HIGH_DISCOUNT_THRESHOLD = 0.7
RESULTS_PER_SEARCH = 10
BEST_DISCOUNT_ORDER = ("-discount_percentage", "price", "id")
LOWEST_PRICE_ORDER = ("price", "-discount_percentage", "id")

_MERCHANT_DETAIL_COLUMNS = (
    "merchant_address",
    "merchant_country",
    "merchant_latitude",
    "merchant_longitude",
    "merchant_locality",
    "merchant_name",
    "merchant_phone_number",
    "merchant_region",
)


def format_search_results(results: DataFrame, categories: DataFrame) -> DataFrame:
    """Format deal search results for display."""
    return with_label(results, categories, name="category_label").select(
        "label",
        "position",
        "id",
        "title",
        "category_label",
        price_text(col("price")).alias("price_text"),
        discount_text(col("discount_percentage")).alias("discount_text"),
        "description",
        "fine_print",
    )


def search_by_discount(
    catalogue: DataFrame,
    categories: DataFrame,
    label: str | None = None,
    threshold: float = HIGH_DISCOUNT_THRESHOLD,
    limit: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Return the top deals by discount (at least ``threshold``) in the label's sub-categories."""
    discounted_deals = catalogue.filter(col("discount_percentage") >= threshold)
    candidates = filter_by_label(discounted_deals, categories, "sub_category", label)
    return top_n_per_group(candidates, ["label"], BEST_DISCOUNT_ORDER, limit)


def search_by_price(
    catalogue: DataFrame,
    categories: DataFrame,
    max_price: float,
    label: str | None = None,
    limit: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Return the cheapest deals priced at or below ``max_price`` in the label's categories."""
    affordable_deals = catalogue.filter(col("price") <= max_price)
    candidates = filter_by_label(affordable_deals, categories, "category", label)
    return top_n_per_group(candidates, ["label"], LOWEST_PRICE_ORDER, limit)


def get_top_merchants(
    catalogue: DataFrame, categories: DataFrame, label: str | None = None
) -> DataFrame:
    """Return the merchant of each provider's best-selling deal per label, ranked by units sold."""
    candidates = filter_by_label(
        catalogue.filter("provider_name != ''"), categories, "category", label
    )
    output_cols = (
        "provider_name",
        "category",
        *_MERCHANT_DETAIL_COLUMNS,
        "number_sold",
    )
    best_sellers = deduplicate_by_key(
        candidates, ["label", "provider_name"], ["-number_sold", "id"]
    )
    best_sellers = checkpoint(best_sellers.select("label", *output_cols))
    ranked = Groups.measure(best_sellers, "label").number(
        best_sellers, ["-number_sold", "provider_name"]
    )
    return ranked.selectExpr("label", "int(position) as position", *output_cols)
