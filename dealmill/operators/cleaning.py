"""Cleaning rules that repair invalid values in wide deals and filter out invalid narrow deals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct

from dealmill.functions.evaluation import with_pushdown_barrier
from dealmill.functions.numbers import parse_decimal
from dealmill.functions.text import strip_html
from dealmill.functions.times import parse_feed_time
from dealmill.schemas import (
    CLEAN_DEAL_SCHEMA,
    DEAL_COORDINATE_COLUMNS,
    DEAL_TIMESTAMP_COLUMNS,
    WIDE_DEAL_SCHEMA,
)

HTML_FIELDS = ("description", "fine_print")
_FREE_TEXT_FIELDS = ("title", *HTML_FIELDS)

UNKNOWN_MERCHANT_ID = 9999999999999

# Catalogue defaults for missing, empty, zero or unparseable values.
DEFAULTS = {
    "category": "invalid category",
    "number_sold": 0,
    "price": 0.0,
    "discount_percentage": 0.0,
    "expires_at": "2040-12-31T00:00:00Z",
    "created_at": "2015-12-31T00:00:00Z",
    "updated_at": "2016-01-15T00:00:00Z",
    "merchant_id": UNKNOWN_MERCHANT_ID,
    "merchant_postal_code": "00000",
    "merchant_latitude": 0.0,
    "merchant_longitude": 0.0,
}

# SQL templates that fill missing values, by column type. NaN fails the finiteness check.
_FILL_RULES = {
    "string": "if({name} != '', {name}, '{default}')",
    "bigint": "if({name} != 0, {name}, {default}L)",
    "double": "if({name} != 0 and abs({name}) < double('inf'), {name}, {default}d)",
    "timestamp": "coalesce({name}, timestamp '{default}')",
}


def strip_markup(deals: DataFrame) -> DataFrame:
    """Strip HTML from the description and the fine print."""
    return deals.withColumns({name: strip_html(col(name)) for name in HTML_FIELDS})


def fill_defaults(deals: DataFrame) -> DataFrame:
    """Parse the timestamps and coordinates of wide or decoded deals and apply :data:`DEFAULTS`.

    ``deals`` may have any subset of the deal columns.
    """
    string_columns = [name for name, dtype in deals.dtypes if dtype == "string"]
    typed = deals.withColumns(
        {
            name: parse_feed_time(col(name))
            for name in string_columns
            if name in DEAL_TIMESTAMP_COLUMNS
        }
        | {
            name: parse_decimal(col(name))
            for name in string_columns
            if name in DEAL_COORDINATE_COLUMNS
        }
    )
    return typed.withColumns(
        {
            name: expr(_FILL_RULES[dtype].format(name=name, default=DEFAULTS[name]))
            for name, dtype in (WIDE_DEAL_SCHEMA | CLEAN_DEAL_SCHEMA).items()
            if name in DEFAULTS and name in deals.columns
        }
    )


def typed_deals(deals: DataFrame) -> DataFrame:
    """Clean deals like :func:`conform_deals`, but without stripping markup.

    Stripping is the expensive step and does not affect ranking, so jobs that keep few rows rank
    first and call :func:`strip_markup` only on the rows they keep.
    """
    return fill_defaults(deals.filter(col("id").isNotNull())).drop(
        "merchant_postal_code"
    )


def conform_deals(deals: DataFrame) -> DataFrame:
    """Conform deals to the clean schema, dropping null ids. Extra columns pass through."""
    return strip_markup(typed_deals(deals))


def deals_without_id(deals: DataFrame) -> DataFrame:
    """Return the null-id rows that :func:`conform_deals` drops, so they can be quarantined."""
    return deals.filter(col("id").isNull())


def distinct_deals(deals: DataFrame) -> DataFrame:
    """Remove exact duplicates from wide deals, keeping every version of each deal."""
    # distinct() shuffles the fields in an arbitrary order. Keeping related fields adjacent and
    # free text last makes the row layout more uniform, so the shuffle compresses better.
    short_fields = [name for name in WIDE_DEAL_SCHEMA if name not in _FREE_TEXT_FIELDS]
    return (
        deals.groupBy(*short_fields, *_FREE_TEXT_FIELDS)
        .count()
        .select(*WIDE_DEAL_SCHEMA)
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing a null or NaN. Empty strings do not count as missing."""
    return df.dropna(how="any")


def complete_offers(narrow_deals: DataFrame) -> DataFrame:
    """Parse the three timestamp columns and drop deals with missing or unparseable values."""
    timestamps = struct(
        *[parse_feed_time(col(name)).alias(name) for name in DEAL_TIMESTAMP_COLUMNS]
    )
    parsed = narrow_deals.withColumn("_times", with_pushdown_barrier(timestamps))
    typed = parsed.withColumns(
        {name: col(f"_times.{name}") for name in DEAL_TIMESTAMP_COLUMNS}
    )
    return drop_incomplete_rows(typed.drop("_times"))


def distinct_offers(narrow_deals: DataFrame) -> DataFrame:
    """Return :func:`complete_offers` with exact duplicates removed."""
    return complete_offers(narrow_deals).distinct()


def unique_counts(df: DataFrame, dataset_column: str = "dataset") -> DataFrame:
    """Count the total rows and the distinct complete rows in each dataset."""
    deduplicated = drop_incomplete_rows(df).distinct()
    return (
        df.groupBy(dataset_column)
        .agg(count("*").alias("rows_read"))
        .join(
            deduplicated.groupBy(dataset_column).agg(count("*").alias("unique_rows")),
            dataset_column,
            "left",
        )
        .fillna({"unique_rows": 0})
    )
