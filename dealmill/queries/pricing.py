"""Queries on prices and discounts."""

from pyspark.sql import DataFrame, SparkSession

from dealmill.operators import pricing
from dealmill.operators.affinity import usable_interactions
from dealmill.queries.catalogue import current_deals
from dealmill.sources.tables import read_table


def deal_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's history as periods of constant price and discount."""
    return pricing.build_price_periods(read_table(spark, data_dir, "wide_deals"))


def cross_provider_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices and implied list prices for offers available from multiple providers."""
    return pricing.compare_provider_prices(current_deals(spark, data_dir))


def price_discount_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dispersion and covariation of prices and discounts within each category."""
    return pricing.price_discount_variation(current_deals(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each category."""
    return pricing.compute_price_quantiles(current_deals(spark, data_dir))


def purchase_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's cost and savings using the deal version as of the purchase time."""
    interactions = usable_interactions(read_table(spark, data_dir, "interactions"))
    return pricing.compute_purchase_savings(
        interactions, read_table(spark, data_dir, "wide_deals")
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals sold, units and revenue by day, category and provider."""
    return pricing.compute_daily_sales(read_table(spark, data_dir, "wide_deals"))
