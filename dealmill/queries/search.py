"""Queries behind the search pages and the user map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealmill.functions.text import discount_text, price_text
from dealmill.operators import search, taxonomy, users
from dealmill.operators.catalogue import with_current_deal
from dealmill.queries.catalogue import current_deals
from dealmill.sources.tables import read_table


def _read_catalogue_and_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return current_deals(spark, data_dir), read_table(spark, data_dir, "categories")


def _build_result_page(data_dir: str, hits: DataFrame) -> DataFrame:
    """Join ranked hits to their deal details and format them as search results.

    Ranking needs only numeric columns, so text columns are fetched afterwards, for the hits only.
    """
    spark = hits.sparkSession
    ranks = hits.select("label", "position", "id")
    deals = with_current_deal(ranks, read_table(spark, data_dir, "wide_deals"))
    return search.format_search_results(
        deals, read_table(spark, data_dir, "categories")
    )


def search_by_discount(
    spark: SparkSession,
    data_dir: str,
    label: str | None = None,
    threshold: float = search.HIGH_DISCOUNT_THRESHOLD,
    limit: int = search.RESULTS_PER_SEARCH,
) -> DataFrame:
    """Return the top ``limit`` deals by discount, for one category label or for each.

    Only discounts of at least ``threshold`` (70% by default) qualify.
    """
    tables = _read_catalogue_and_categories(spark, data_dir)
    return _build_result_page(
        data_dir, search.search_by_discount(*tables, label, threshold, limit)
    )


def search_by_price(
    spark: SparkSession,
    data_dir: str,
    label: str | None = None,
    budget: float = 100,
    limit: int = search.RESULTS_PER_SEARCH,
) -> DataFrame:
    """Return the ``limit`` cheapest deals within ``budget``, for one category label or for each."""
    tables = _read_catalogue_and_categories(spark, data_dir)
    return _build_result_page(
        data_dir, search.search_by_price(*tables, budget, label, limit)
    )


def top_merchants(
    spark: SparkSession, data_dir: str, label: str | None = None
) -> DataFrame:
    """Return each provider's best-selling merchant, for one category label or for each."""
    return search.get_top_merchants(
        *_read_catalogue_and_categories(spark, data_dir), label
    )


def category_typeahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category display labels for the search box typeahead."""
    return taxonomy.get_typeahead_labels(read_table(spark, data_dir, "categories"))


def label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current deal with its category's display label."""
    deals, categories = _read_catalogue_and_categories(spark, data_dir)
    return taxonomy.with_label(deals.select("id", "category"), categories)


def resolve_category_label(
    spark: SparkSession, data_dir: str, label: str | None = None
) -> DataFrame:
    """Return the current deals whose category slug maps to ``label``."""
    deals, categories = _read_catalogue_and_categories(spark, data_dir)
    return taxonomy.filter_by_label(deals, categories, "category", label).select(
        "label", "category", "id"
    )


def format_price_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each current deal's price and discount for display."""
    return current_deals(spark, data_dir).select(
        "id",
        price_text(col("price")).alias("price_text"),
        discount_text(col("discount_percentage")).alias("discount_text"),
    )


def user_join_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sign-up time, extracted from the account's time-based UUID."""
    profiles = users.with_join_time(read_table(spark, data_dir, "user_profiles"))
    return profiles.select("user_id", "full_name", "joined")


def attach_user_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid user profile with the coordinates and state of its zip code."""
    profiles = read_table(spark, data_dir, "user_profiles")
    return users.geocode_users(profiles, read_table(spark, data_dir, "zip_locations"))


def user_locations(
    spark: SparkSession, data_dir: str, limit: int = users.MAX_MAP_USERS
) -> DataFrame:
    """Return the first ``limit`` geocoded users for the map."""
    return users.get_map_users(attach_user_location(spark, data_dir), limit)
