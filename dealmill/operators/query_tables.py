"""Query tables: denormalized deals, grouped and sorted for one access pattern per table.

Each table holds one row per key, which consists of its grouping and sort columns. Keys exclude the
deal id, so different deals with the same key are deduplicated to a single row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from dealmill.operators.cleaning import complete_offers, strip_markup, typed_deals
from dealmill.operators.groups import Groups
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.schemas import CLEAN_DEAL_SCHEMA, NARROW_DEAL_SCHEMA
from dealmill.session import checkpoint


@dataclass(frozen=True)
class QueryTable:
    """A query table definition. A leading ``-`` in ``order`` means descending."""

    name: str
    group: tuple[str, ...]
    order: tuple[str, ...]
    columns: tuple[str, ...] = tuple(NARROW_DEAL_SCHEMA)
    condition: str | Column = "true"
    plain_text: bool = False

    @property
    def key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.group, *(sort_key.lstrip("-") for sort_key in self.order))

    def fill(
        self, df: DataFrame, prefer: Sequence[str], extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Filter by ``condition`` and keep the first row per key in ``prefer`` order."""
        deduplicated = deduplicate_by_key(df.filter(self.condition), self.key, prefer)
        deduplicated = strip_markup(deduplicated) if self.plain_text else deduplicated
        return deduplicated.select(*extra_columns, *self.columns)


# Clean deal tables, built from typed deals.
LATEST_DEAL_ORDER = ("-updated_at", "-id", "-ingested_at", "-message_id")
_MERCHANT_COLUMNS = tuple(
    name for name in CLEAN_DEAL_SCHEMA if name.startswith("merchant_")
)

DEALS_BY_PRICE = QueryTable(
    "deals_by_price",
    ("price",),
    ("-discount_percentage", "category"),
    tuple(CLEAN_DEAL_SCHEMA),
    plain_text=True,
)
DEALS_BY_DISCOUNT = QueryTable(
    "deals_by_discount",
    ("discount_percentage",),
    ("price",),
    tuple(CLEAN_DEAL_SCHEMA),
    plain_text=True,
)
PROVIDER_BY_CATEGORY = QueryTable(
    "provider_by_category",
    ("provider_name",),
    ("category",),
    ("provider_name", "category", *_MERCHANT_COLUMNS, "number_sold"),
    condition="provider_name != ''",
)
DEAL_TABLES = (DEALS_BY_PRICE, DEALS_BY_DISCOUNT, PROVIDER_BY_CATEGORY)

# Offer tables, built from complete narrow-schema deals. Keys distinguish merchants and versions.
HIGHEST_ID_ORDER = (
    "-id",
    "sub_category",
    "title",
    "description",
    "fine_print",
    "url",
    "provider_name",
)
_OFFER_COLUMNS = (
    "category",
    "merchant_id",
    "updated_at",
    "created_at",
    "expires_at",
    "online",
)

CHEAPEST_CATEGORY_SELECTION = QueryTable(
    "cheapest_category_selection",
    ("sub_category",),
    ("-price", "-discount_percentage", "number_sold", *_OFFER_COLUMNS),
)
PRICE_DISCOUNT_GRID = QueryTable(
    "price_discount_grid",
    ("price", "discount_percentage"),
    ("-number_sold", "sub_category", *_OFFER_COLUMNS),
)
PRICE_MATTERS = QueryTable(
    "price_matters",
    ("price",),
    ("-discount_percentage", "number_sold", "sub_category", *_OFFER_COLUMNS),
)
DISCOUNT_MATTERS = QueryTable(
    "discount_matters",
    ("discount_percentage",),
    ("price", "number_sold", "sub_category", *_OFFER_COLUMNS),
)
CATEGORY_DISCOUNT_MATTERS = QueryTable(
    "category_discount_matters",
    ("sub_category", "discount_percentage"),
    ("price", "number_sold", *_OFFER_COLUMNS),
)
PRODUCTS_BY_PRICE = QueryTable(
    "products_by_price",
    ("sub_category", "price"),
    ("-discount_percentage", "number_sold", *_OFFER_COLUMNS),
)
BEST_SELLERS_BY_PRICE_POINT = QueryTable(
    "best_sellers_by_price_point",
    ("sub_category", "price", "discount_percentage"),
    ("-number_sold", *_OFFER_COLUMNS),
)
OFFER_UPDATE_HISTORY = QueryTable(
    "offer_update_history",
    ("category", "price", "discount_percentage", "number_sold", "merchant_id"),
    ("-updated_at", "created_at", "expires_at", "online"),
)


def rank_deals(messages: DataFrame, table: QueryTable) -> DataFrame:
    """Build a deal table from deal topic messages, with each row's ``position`` in its group."""
    # Deduplication removes most messages, so measure group sizes on the deduplicated rows.
    deals = checkpoint(table.fill(typed_deals(messages), LATEST_DEAL_ORDER))
    return Groups.measure(deals, *table.group).number(deals, table.order)


def rank_offers(narrow_deals: DataFrame, table: QueryTable) -> DataFrame:
    """Build an offer table, with each row's ``position`` in its group."""
    offers = table.fill(complete_offers(narrow_deals), HIGHEST_ID_ORDER)
    return Groups.measure(narrow_deals, *table.group).number(offers, table.order)


def rank_offers_by_price(narrow_deals: DataFrame) -> DataFrame:
    """Rank offers by descending price per sub-category; ``cheapest_rank`` is the reverse rank."""
    table = CHEAPEST_CATEGORY_SELECTION
    offers = table.fill(complete_offers(narrow_deals), HIGHEST_ID_ORDER)
    groups = Groups.measure(narrow_deals, *table.group)
    return groups.number_both_ways(offers, table.order, "position", "cheapest_rank")


def filter_offers_by_price(
    narrow_deals: DataFrame, min_price: float, max_price: float
) -> DataFrame:
    """Return complete offers priced between ``min_price`` and ``max_price``, inclusive."""
    return complete_offers(
        narrow_deals.filter(col("price").between(min_price, max_price))
    )


def collect_distinct_deal_ids(
    narrow_deals: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect distinct deal ids in ascending order for each sub-category, price and discount.

    Each row holds all ids for its key, at 8 bytes each. If one price point has tens of millions of
    deals, set ``page_size`` to split each array across rows numbered by ``page``.
    """
    key = ["sub_category", "price", "discount_percentage"]
    deal_ids = complete_offers(narrow_deals).select(*key, "id").distinct()
    if page_size:
        numbered = Groups.measure(narrow_deals, *key).number(deal_ids, ["id"])
        deal_ids = numbered.withColumn(
            "page", expr(f"(position - 1) div {page_size:d} + 1")
        )
        key.append("page")
    return deal_ids.groupBy(*key).agg(
        sort_array(collect_list("id")).alias("unique_deals"),
        count("*").alias("deal_count"),
    )
