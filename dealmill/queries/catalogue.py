"""Queries on the deal catalogue, categories and merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealmill.operators import catalogue, merchants, taxonomy
from dealmill.operators.cleaning import distinct_offers
from dealmill.operators.groups import Groups
from dealmill.plans.catalogue import DealVersionView, split_at_latest_day, upsert_weekly
from dealmill.session import create_scratch_dir
from dealmill.sources.files import AppendLog
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.tables import read_for_parsing, read_table

DISCOUNTED_DEALS_BY_PROVIDER = """
    SELECT provider_name,
           coalesce(parent_slug, category) AS parent,
           count(*) AS deals,
           sum(number_sold) AS total_sold,
           min(price) AS lowest_price
    FROM deals LEFT JOIN categories ON category = slug
    WHERE discount_percentage >= :least_discount AND provider_name IS NOT NULL
    GROUP BY ALL
"""


def deal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's history as one cleaned row per version, numbered from the oldest."""
    return catalogue.deal_history(read_table(spark, data_dir, "wide_deals"))


def current_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue: the latest cleaned version of each deal."""
    return catalogue.current_deals(read_table(spark, data_dir, "wide_deals"))


def unified_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic, archive and indexes into one catalogue, recording each deal's sources."""
    return catalogue.unify_sources(
        read_table(spark, data_dir, "wide_deals"),
        read_for_parsing(spark, data_dir, "archive_lines"),
        read_for_parsing(spark, data_dir, "index_hits"),
    )


def refresh_batch_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version table from older archive lines, then refresh it with the latest day."""
    latest_day, older_lines, latest_lines = split_at_latest_day(
        read_for_parsing(spark, data_dir, "archive_lines")
    )
    view = DealVersionView(spark, create_scratch_dir(spark, "versions"))
    view.rebuild(older_lines)
    view.refresh(latest_lines)
    return view.changes_since(latest_day)


def sink_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw deal messages in weekly batches into a table keyed by deal id."""
    scratch_dir = create_scratch_dir(spark, "raw-deals")
    table = KeyedTable(
        spark, f"{scratch_dir}/deals", ["id"], catalogue.LATEST_MESSAGE_ORDER
    )
    quarantine = AppendLog(spark, f"{scratch_dir}/rejects")
    upsert_weekly(read_table(spark, data_dir, "wide_deals"), table, quarantine)
    return table.read()


def sql_over_views(
    spark: SparkSession, data_dir: str, min_discount: float = 0.5
) -> DataFrame:
    """Aggregate discounted deals by provider and parent category using SQL over named views."""
    views = {
        "deals": current_deals(spark, data_dir),
        "categories": read_table(spark, data_dir, "categories"),
    }
    parameters = {"least_discount": min_discount}
    return catalogue.run_sql(spark, views, DISCOUNTED_DEALS_BY_PROVIDER, parameters)


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name of each user and the title of each deal referenced by a purchase."""
    purchases = read_table(spark, data_dir, "interactions").filter(
        "action_type = 'purchase'"
    )

    def lookup_display_names(kind: str, lookup_df: DataFrame) -> DataFrame:
        ids = purchases.selectExpr(f"{kind}_id as id")
        results = catalogue.lookup_by_id(ids, lookup_df.toDF("id", "display_name"))
        return results.select(lit(kind).alias("kind"), "id", "found", "display_name")

    users = read_table(spark, data_dir, "user_profiles").select("user_id", "full_name")
    deals = current_deals(spark, data_dir).select("id", "title")
    return lookup_display_names("user", users).unionByName(
        lookup_display_names("deal", deals)
    )


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent category with its children, flagging the focus categories."""
    return taxonomy.build_category_tree(read_table(spark, data_dir, "categories"))


def list_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all subcategories with their current deal counts."""
    subcategories = taxonomy.filter_subcategories(
        read_table(spark, data_dir, "categories")
    )
    return taxonomy.count_deals(subcategories, current_deals(spark, data_dir))


def focus_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories under the focus parents with their current deal counts."""
    categories = taxonomy.filter_focus_categories(
        read_table(spark, data_dir, "categories")
    )
    return taxonomy.count_deals(categories, current_deals(spark, data_dir))


def assign_parent_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to deal messages under a focus parent and set their category to that parent."""
    deals = read_table(spark, data_dir, "wide_deals")
    deal_categories = deals.select("message_id", "id", "category", "sub_category")
    return taxonomy.assign_parent_category(
        deal_categories, read_table(spark, data_dir, "categories")
    )


def merchants_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently written record for each merchant."""
    return merchants.latest_merchants(read_table(spark, data_dir, "merchant_records"))


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's contact details."""
    return merchants.merchant_directory(merchants_by_id(spark, data_dir))


def attach_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich complete narrow deals with merchant details, flagging unmatched deals."""
    deals = read_table(spark, data_dir, "narrow_deals")
    return merchants.enrich_with_merchants(
        distinct_offers(deals),
        merchants_by_id(spark, data_dir),
        Groups.measure(deals, "merchant_id"),
    )


def merchant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchant ids belonging to the same business by shared phone numbers and websites."""
    return merchants.resolve_merchant_identities(
        read_table(spark, data_dir, "merchant_records")
    )
