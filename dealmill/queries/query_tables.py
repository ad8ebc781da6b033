"""Queries that build the query tables, each sorted for one price or discount access pattern."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealmill.operators import query_tables as tables
from dealmill.operators.cleaning import typed_deals
from dealmill.operators.stacking import union_by_name
from dealmill.plans import catalogue as catalogue_jobs
from dealmill.plans.datasets import publish_offer_tables, read_ranked_table
from dealmill.schemas import CLEAN_DEAL_SCHEMA
from dealmill.session import create_scratch_dir, materialize_to_parquet
from dealmill.sources.files import AppendLog
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.tables import read_for_parsing, read_table


def _build_deal_table(
    spark: SparkSession, data_dir: str, table: tables.QueryTable
) -> DataFrame:
    return tables.rank_deals(read_table(spark, data_dir, "wide_deals"), table)


def _build_offer_table(
    spark: SparkSession, data_dir: str, table: tables.QueryTable
) -> DataFrame:
    return tables.rank_offers(read_table(spark, data_dir, "narrow_deals"), table)


def _union_tables(
    keyed_tables: Mapping[str, KeyedTable], columns: Sequence[str]
) -> DataFrame:
    tagged_dfs = (
        table.read().withColumn("table_name", lit(name))
        for name, table in keyed_tables.items()
    )
    return union_by_name(tagged_dfs).select("table_name", *columns)


def archive_to_query_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price, discount and provider tables from the raw archive and return their union."""
    database = create_scratch_dir(spark, "database")
    lines = read_for_parsing(spark, data_dir, "archive_lines")
    keyed_tables = catalogue_jobs.load_deal_tables(
        lines, database, AppendLog(spark, f"{database}/rejects")
    )
    return _union_tables(keyed_tables, ["line_id", *CLEAN_DEAL_SCHEMA])


def publish_query_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price, discount and provider tables from the deal topic and return their union."""
    deals = typed_deals(read_table(spark, data_dir, "wide_deals"))
    keyed_tables = catalogue_jobs.publish_query_tables(
        deals,
        create_scratch_dir(spark, "database"),
        tables.DEAL_TABLES,
        tables.LATEST_DEAL_ORDER,
    )
    return _union_tables(keyed_tables, list(CLEAN_DEAL_SCHEMA))


def deals_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deals at each price by descending discount, keeping one deal per category."""
    return _build_deal_table(spark, data_dir, tables.DEALS_BY_PRICE)


def deals_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deals at each discount by ascending price."""
    return _build_deal_table(spark, data_dir, tables.DEALS_BY_DISCOUNT)


def provider_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one merchant per provider and category."""
    return _build_deal_table(spark, data_dir, tables.PROVIDER_BY_CATEGORY)


def cheapest_category_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers in each subcategory by both ascending and descending price."""
    return tables.rank_offers_by_price(read_table(spark, data_dir, "narrow_deals"))


def price_discount_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers for each price and discount pair by descending units sold."""
    return _build_offer_table(spark, data_dir, tables.PRICE_DISCOUNT_GRID)


def price_matters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants' offers at each price by descending discount."""
    return _build_offer_table(spark, data_dir, tables.PRICE_MATTERS)


def discount_matters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants' offers at each discount by ascending price."""
    return _build_offer_table(spark, data_dir, tables.DISCOUNT_MATTERS)


def category_discount_matters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers for each subcategory and discount by ascending price."""
    return _build_offer_table(spark, data_dir, tables.CATEGORY_DISCOUNT_MATTERS)


def products_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offers for each subcategory and price by descending discount."""
    return _build_offer_table(spark, data_dir, tables.PRODUCTS_BY_PRICE)


def offer_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the updates to each merchant's offer, latest first."""
    return _build_offer_table(spark, data_dir, tables.OFFER_UPDATE_HISTORY)


def best_sellers_by_price_point(
    spark: SparkSession, data_dir: str, min_price: float = 10, max_price: float = 100
) -> DataFrame:
    """Store offers in a price range per parent category, and rank each price's best sellers."""
    deals = read_table(spark, data_dir, "narrow_deals")
    offers = materialize_to_parquet(
        tables.filter_offers_by_price(deals, min_price, max_price)
    )
    database = create_scratch_dir(spark, "database")
    table = tables.BEST_SELLERS_BY_PRICE_POINT
    publish_offer_tables(offers, database, [table])
    return read_ranked_table(spark, database, table)


def unique_deal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct deal ids for each subcategory, price and discount."""
    return tables.collect_distinct_deal_ids(read_table(spark, data_dir, "narrow_deals"))
