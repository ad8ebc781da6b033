"""Load the per-category deal files and the merchant file into a database of keyed tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from dealmill.operators import query_tables
from dealmill.operators.catalogue import VERSION_KEY
from dealmill.operators.cleaning import distinct_offers, drop_incomplete_rows
from dealmill.operators.groups import Groups
from dealmill.operators.merchants import MERCHANT_TABLE_COLUMNS
from dealmill.operators.query_tables import (
    BEST_SELLERS_BY_PRICE_POINT,
    HIGHEST_ID_ORDER,
    QueryTable,
)
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.operators.stacking import union_by_name
from dealmill.plans.catalogue import read_query_table, publish_query_tables
from dealmill.schemas import (
    DEAL_TIMESTAMP_COLUMNS,
    MERCHANT_SCHEMA,
    NARROW_DEAL_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
)
from dealmill.session import run_concurrently, materialize_to_parquet
from dealmill.sources.files import AppendLog, read_json_lines_with_errors
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.storage import Storage

SHARED_TABLES = (
    query_tables.CHEAPEST_CATEGORY_SELECTION,
    query_tables.PRICE_DISCOUNT_GRID,
    query_tables.PRICE_MATTERS,
    query_tables.CATEGORY_DISCOUNT_MATTERS,
    query_tables.PRODUCTS_BY_PRICE,
)
# Unlike the other query tables, best sellers are stored as one table per parent category.
ADDITIONAL_TABLES = (
    query_tables.DISCOUNT_MATTERS,
    query_tables.OFFER_UPDATE_HISTORY,
    BEST_SELLERS_BY_PRICE_POINT,
)

# Files have no write order, so keep the best offer among rows with the same version key.
_BEST_OFFER_ORDER = (
    "price",
    "-discount_percentage",
    "-number_sold",
    *NARROW_DEAL_SCHEMA,
)


def read_datasets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union JSON Lines datasets of narrow deals, adding ``dataset`` and ``fault``."""
    dataset_dfs = (
        read_json_lines_with_errors(spark, path, NARROW_DEAL_SCHEMA).withColumn(
            "dataset", lit(name)
        )
        for name, path in paths.items()
    )
    schema = TABLE_SCHEMAS["narrow_deals"] | {
        "fault": "struct<file_name string, raw_line string>"
    }
    empty_df = spark.createDataFrame([], to_ddl(schema)).limit(0)
    return union_by_name([empty_df, *dataset_dfs])


def read_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Read merchants from JSON Lines, with parse errors in ``fault``. ``line_no`` is optional.

    Coordinates may be numbers or strings (as written by the crawler); '' is parsed as zero.
    """
    coordinate_columns = ("latitude", "longitude")
    schema = TABLE_SCHEMAS["merchant_records"] | dict.fromkeys(
        coordinate_columns, "string"
    )
    casts = {
        c: expr(f"if({c} = '', 0d, try_cast({c} as double))")
        for c in coordinate_columns
    }
    return (
        read_json_lines_with_errors(spark, path, schema)
        .withColumns(casts)
        .fillna({"line_no": 0})
    )


def _deduplicate_merchants(merchants: DataFrame) -> DataFrame:
    return deduplicate_by_key(merchants, ["id"], ["-line_no", *MERCHANT_SCHEMA]).select(
        *MERCHANT_TABLE_COLUMNS
    )


def without_faults(lines: DataFrame, quarantine: AppendLog) -> DataFrame:
    """Parse JSON lines once, quarantine rows with a ``fault``, and return the valid rows."""
    parsed = materialize_to_parquet(lines)
    quarantine.append(parsed.filter("fault is not null").select("fault.*"))
    return parsed.filter("fault is null").drop("fault")


def _summarise_table_load(
    kind: str, name: str, input_count: int, table: KeyedTable
) -> DataFrame:
    return table.read().agg(
        lit(kind).alias("kind"),
        lit(name).alias("table_name"),
        lit(input_count).cast("bigint").alias("unique_rows"),
        count("*").alias("stored_rows"),
    )


def load_category_datasets(
    spark: SparkSession,
    dataset_paths: Mapping[str, str],
    merchants_path: str,
    database: str,
    tables: Sequence[QueryTable] = SHARED_TABLES,
) -> DataFrame:
    """Upsert complete, deduplicated rows into the per-dataset, merchant and query tables.

    Malformed lines are quarantined in the database's ``rejects``. Returns a report with one row
    per table: the input count (``unique_rows``) and the count after the upsert (``stored_rows``).
    """
    quarantine_malformed = partial(
        without_faults, quarantine=AppendLog(spark, f"{database}/rejects")
    )

    def read_distinct_merchants() -> DataFrame:
        complete_rows = drop_incomplete_rows(
            quarantine_malformed(read_merchants(spark, merchants_path))
        )
        return materialize_to_parquet(
            complete_rows.groupBy(*MERCHANT_SCHEMA).agg(
                F.max("line_no").alias("line_no")
            )
        )

    offers, merchants = run_concurrently(
        spark,
        lambda: materialize_to_parquet(
            distinct_offers(quarantine_malformed(read_datasets(spark, dataset_paths)))
        ),
        read_distinct_merchants,
    )
    merchant_table = KeyedTable(
        spark, f"{database}/merchants", ["id"], combine=_deduplicate_merchants
    )
    dataset_tables = {
        name: KeyedTable(
            spark,
            f"{database}/dataset_{quote(name, '')}",
            VERSION_KEY,
            _BEST_OFFER_ORDER,
        )
        for name in dataset_paths
    }
    shared_tables, dataset_counts, merchant_count, *_ = run_concurrently(
        spark,
        partial(publish_offer_tables, offers, database, tables),
        lambda: dict(offers.groupBy("dataset").count().collect()),
        merchants.count,
        partial(merchant_table.upsert, merchants),
        *[
            partial(table.upsert, offers.filter(col("dataset") == name).drop("dataset"))
            for name, table in dataset_tables.items()
        ],
    )
    loads = [("merchants", "merchants", merchant_count, merchant_table)]
    loads += [
        ("dataset", name, dataset_counts.get(name, 0), table)
        for name, table in dataset_tables.items()
    ]
    loads += [
        ("query", name, sum(dataset_counts.values()), table)
        for name, table in shared_tables.items()
    ]
    return union_by_name(_summarise_table_load(*load) for load in loads)


def _parent_category_table(parent: str) -> QueryTable:
    name = f"{BEST_SELLERS_BY_PRICE_POINT.name}/{quote(f'of_{parent}', '')}"
    return replace(
        BEST_SELLERS_BY_PRICE_POINT, name=name, condition=col("category") == parent
    )


def publish_offer_tables(
    offers: DataFrame, database: str, tables: Sequence[QueryTable]
) -> Mapping[str, KeyedTable]:
    """Upsert complete offers into query tables, with one best-seller table per parent category."""
    target_tables = [
        table for table in tables if table is not BEST_SELLERS_BY_PRICE_POINT
    ]
    if len(target_tables) < len(tables):
        # Safe to collect to the driver: there are only a few parent categories.
        parents = sorted(offers.select("category").distinct().collect())
        target_tables += [_parent_category_table(parent) for (parent,) in parents]
    return publish_query_tables(offers, database, target_tables, HIGHEST_ID_ORDER)


def read_stored_table(
    spark: SparkSession, database: str, table: QueryTable
) -> DataFrame:
    """Read a query table. For best sellers, union the tables of all parent categories."""
    if table is not BEST_SELLERS_BY_PRICE_POINT:
        return read_query_table(spark, database, table)
    table_names = Storage(spark).find(database, f"{table.name}/of_*")
    category_dfs = (
        read_query_table(spark, database, replace(table, name=name))
        for name in table_names
    )
    schema = NARROW_DEAL_SCHEMA | dict.fromkeys(DEAL_TIMESTAMP_COLUMNS, "timestamp")
    return union_by_name(
        [spark.createDataFrame([], to_ddl(schema)).limit(0), *category_dfs]
    )


def read_ranked_table(
    spark: SparkSession, database: str, table: QueryTable
) -> DataFrame:
    """Read a query table and add each row's ``position`` within its group."""
    df = read_stored_table(spark, database, table)
    return Groups.measure(df, *table.group).number(df, table.order)
