"""Simple end-to-end crawl: from the category feed, through deal files, to query tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dealmill.operators.cleaning import distinct_offers
from dealmill.operators.crawl import SWEEP_PAGES, sweep_urls
from dealmill.operators.pages import parse_feed_categories
from dealmill.operators.stacking import union_by_name
from dealmill.operators.taxonomy import FOCUS_PARENTS
from dealmill.plans import datasets
from dealmill.plans.crawl import crawl_to_category_files
from dealmill.session import materialize_to_parquet
from dealmill.sources.feed import Feed
from dealmill.sources.files import AppendLog


def read_category_tree(responses: DataFrame) -> DataFrame:
    """Parse the category tree from feed responses, raising ``OSError`` if none succeeded."""
    category_tree = materialize_to_parquet(parse_feed_categories(responses))
    if category_tree.isEmpty() and responses.filter("status < 400").isEmpty():
        raise OSError("The category feed gave no successful response")
    return category_tree


def sweep_to_query_tables(
    category_responses: DataFrame,
    feeds: DataFrame,
    source: Feed,
    output_dir: str,
    database: str,
    focus_parents: Sequence[str] = FOCUS_PARENTS,
    num_pages: int = SWEEP_PAGES,
) -> DataFrame:
    """Crawl the first pages of each feed ``url`` into deal files, then load all deal files.

    Invalid or missing pages are skipped without stopping the crawl. Returns the union of the
    discount, update history and best-seller tables, tagged with ``table_name``. The table loads
    are idempotent.
    """
    spark = feeds.sparkSession
    category_tree = read_category_tree(category_responses)
    crawl_to_category_files(
        source.fetch(sweep_urls(feeds, num_pages)),
        category_tree,
        output_dir,
        focus_parents,
    )
    lines = datasets.read_datasets(spark, {"swept": f"{output_dir}/deals"})
    deals = datasets.without_faults(lines, AppendLog(spark, f"{database}/rejects"))
    offers = materialize_to_parquet(distinct_offers(deals))
    datasets.publish_offer_tables(offers, database, datasets.ADDITIONAL_TABLES)
    return union_by_name(
        datasets.read_ranked_table(spark, database, table).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in datasets.ADDITIONAL_TABLES
    )
