"""Price history, discount analysis, purchase savings and sales metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_samp,
    explode,
    expr,
    getbit,
    isnull,
    length,
    lit,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_subtract,
    try_sum,
    unix_micros,
    var_samp,
    when,
)

from dealmill.functions.times import DAY_SECONDS, utc_date
from dealmill.operators.catalogue import deal_versions
from dealmill.operators.cleaning import DEFAULTS, UNKNOWN_MERCHANT_ID
from dealmill.operators.groups import Groups
from dealmill.operators.stacking import union_by_name
from dealmill.session import checkpoint

_VALID_DISCOUNT_CONDITION = "discount_percentage >= 0 and discount_percentage < 1"


def build_price_periods(messages: DataFrame) -> DataFrame:
    """Split each deal's history into periods of constant price and discount (SCD Type 2).

    Versions priced at zero are skipped, because zero can mean unknown.
    """
    deal_groups = Groups.measure(messages.filter("id is not null"), "id")
    tracked_cols = ["price", "discount_percentage"]
    versions = (
        deal_versions(messages)
        .filter("price > 0")
        .select("id", "updated_at", *tracked_cols)
    )
    with_previous = deal_groups.running(
        versions,
        ["updated_at"],
        "previous",
        F.max,
        struct("updated_at", *tracked_cols),
        False,
    )
    is_unchanged = "price <=> previous.price and discount_percentage <=> previous.discount_percentage"
    period_start = struct(
        col("updated_at").alias("valid_from"),
        col("previous.price").alias("previous_price"),
    )
    with_period = deal_groups.running(
        with_previous,
        ["updated_at"],
        "period",
        F.max,
        when(~expr(is_unchanged), period_start),
    )
    periods = (
        with_period.select("id", *tracked_cols, "period.*")
        .groupBy("id", "valid_from", *tracked_cols, "previous_price")
        .agg(count("*").alias("versions"))
    )
    with_valid_to = deal_groups.running(
        periods, ["-valid_from"], "valid_to", F.min, col("valid_from"), False
    )
    return with_valid_to.select(
        "id", "valid_from", "valid_to", *tracked_cols, "previous_price", "versions"
    )


def compare_provider_prices(catalogue: DataFrame) -> DataFrame:
    """Compare prices for offers listed by multiple providers.

    Offers are keyed by merchant and title. ``markup`` is the ratio of a listing's implied
    ``list_price`` to the lowest for that offer; a high markup indicates an inflated discount.
    """
    valid_deals = catalogue.filter(
        f"merchant_id != {UNKNOWN_MERCHANT_ID} and price > 0 and {_VALID_DISCOUNT_CONDITION}"
        " and provider_name != '' and trim(title) != ''"
    )
    listings = checkpoint(
        valid_deals.selectExpr(
            "id",
            "merchant_id",
            "lower(trim(title)) as offer_title",
            "provider_name",
            "price",
            "price / (1 - discount_percentage) as list_price",
        )
    )
    offer_key = ("merchant_id", "offer_title")
    multi_provider_offers = (
        listings.groupBy(*offer_key)
        .agg(
            F.min("price").alias("best_price"),
            F.min("list_price").alias("lowest_list_price"),
            (F.min("provider_name") != F.max("provider_name")).alias(
                "several_providers"
            ),
        )
        .filter("several_providers")
    )
    joined = Groups.measure(listings, *offer_key).join(
        listings, multi_provider_offers, ["id"]
    )
    return joined.selectExpr(
        *listings.columns, "best_price", "list_price / lowest_list_price as markup"
    )


def price_discount_variation(catalogue: DataFrame) -> DataFrame:
    """Compute the mean, variance and correlation of price and discount per category."""
    price = col("price")
    discount = col("discount_percentage")
    both_vary = (F.min(price) < F.max(price)) & (F.min(discount) < F.max(discount))
    stddev_product = stddev_samp(price) * stddev_samp(discount)
    correlation = when(
        both_vary, try_divide(covar_samp(price, discount), stddev_product)
    )
    return (
        catalogue.filter(price > 0)
        .groupBy("category")
        .agg(
            count("*").alias("deals"),
            avg(price).alias("mean_price"),
            avg(discount).alias("mean_discount"),
            var_samp(price).alias("price_variance"),
            var_samp(discount).alias("discount_variance"),
            correlation.alias("correlation"),
        )
    )


def compute_price_quantiles(catalogue: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 prices per category, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (
        catalogue.filter("price > 0")
        .groupBy("category")
        .agg(count("*").alias("deals"), quantiles.alias("q"))
        .selectExpr("category", "deals", "q[0] as p10", "q[1] as p50", "q[2] as p90")
    )


def _measure_deal_groups(*dfs: DataFrame) -> Groups:
    left_ids, right_ids = (df.select("deal_id").dropna() for df in dfs)
    return Groups.measure(left_ids.union(right_ids), "deal_id")


def compute_purchase_savings(interactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each purchase to the deal version as of its event time and compute the ``saving``."""
    purchases = interactions.filter(
        "action_type = 'purchase' and deal_id is not null"
    ).select("event_id", "user_id", "deal_id", "event_time")
    versions = deal_versions(messages).selectExpr(
        "id as deal_id",
        "updated_at as event_time",
        "struct(updated_at as version_at, price, discount_percentage) as version",
    )
    deal_groups = _measure_deal_groups(purchases, messages.selectExpr("id as deal_id"))
    priced_purchases = deal_groups.as_of(
        purchases.distinct(), versions, "event_time", "version"
    )
    saving = expr("price * discount_percentage / (1 - discount_percentage)")
    return priced_purchases.select(*purchases.columns, "version.*").withColumn(
        "saving", when(expr(_VALID_DISCOUNT_CONDITION), saving)
    )


def _explode_version_bits(df: DataFrame, bit: Column) -> DataFrame:
    """Explode each row into one row per bit of its ``version`` that equals ``bit``.

    ``level`` is the bit position and ``branch`` is the prefix of higher-order bits. Version a is
    greater than version b if and only if they share a branch at a level where a has 1 and b has 0.
    """
    bit_positions = explode(sequence(lit(0), length(F.bin("last_version")) - 1))
    return (
        df.withColumn("level", bit_positions)
        .filter(getbit("version", "level") == bit)
        .withColumn("branch", expr("shiftright(version, level + 1)"))
        .drop("last_version")
    )


def _seconds_between(start_col: str, end_col: str) -> Column:
    return (unix_micros(end_col) - unix_micros(start_col)) / 1_000_000


def price_drops(
    watches: DataFrame, sightings: DataFrame, within_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return watches whose deal dropped in price within ``within_seconds`` of being favorited.

    ``watches`` contains ``user_id``, ``deal_id`` and ``favorited_at``. ``sightings`` contains price
    observations: ``deal_id``, ``message_id``, ``ingested_at``, ``updated_at`` and ``price``. The
    baseline price comes from the latest version known at ``favorited_at``, so any later version
    was ingested after that time.

    Joining watches to sightings would be quadratic in the rows per deal. Instead they are unioned
    and sorted together, and bisecting the version range reduces the search for a later, cheaper
    version to one running minimum ordered by price per version bit. This takes a single shuffle
    unless a deal is a hot key.
    """
    deal_groups = _measure_deal_groups(watches, sightings)
    price_events = sightings.selectExpr(
        "deal_id",
        "ingested_at as time",
        "struct(updated_at, ingested_at, message_id, price) as own",
    )
    events = union_by_name(
        [watches.withColumn("time", col("favorited_at")), price_events]
    )
    events = events.withColumn("is_watch", isnull("own"))
    with_baseline = deal_groups.running(
        events, ["time", "is_watch"], "base", F.max, col("own")
    )
    offers = (
        with_baseline.withColumn("offer", coalesce("own", "base"))
        .select(*watches.columns, "is_watch", "offer.*")
        .filter("price > 0")
    )
    # Sort each watch after the sightings of its baseline version so they do not count as later.
    numbered = deal_groups.number(
        offers, ["updated_at", "is_watch", "message_id", "user_id"], "version"
    )
    numbered = deal_groups.running(
        numbered, ["-version"], "last_version", F.max, col("version")
    )
    drop_candidate = when(
        ~col("is_watch"), struct("ingested_at", "message_id", "price")
    )
    matches = deal_groups.refined("level", "branch").running(
        _explode_version_bits(numbered, expr("int(not is_watch)")),
        ["price", "-is_watch", "version"],
        "drop",
        F.min,
        drop_candidate,
    )
    return (
        matches.filter("is_watch")
        .groupBy(*watches.columns, "price")
        .agg(F.min("drop").alias("drop"))
        .filter(_seconds_between("favorited_at", "drop.ingested_at") <= within_seconds)
        .selectExpr(
            *watches.columns,
            "price as old_price",
            "drop.price as new_price",
            "drop.ingested_at as dropped_at",
        )
    )


def compute_daily_sales(messages: DataFrame) -> DataFrame:
    """Compute units and revenue per day, category and provider from cumulative sold counts.

    A version's units are its increase over the previous maximum count, which avoids double counting
    when a count dips and recovers. A deal's first version contributes no sales, and undated
    versions are ignored.
    """
    default_timestamp = expr(f"timestamp '{DEFAULTS['updated_at']}'")
    versions = deal_versions(messages).filter(col("updated_at") != default_timestamp)
    versions = versions.select(
        "id", "updated_at", "category", "provider_name", "price", "number_sold"
    )
    with_previous_max = Groups.measure(messages.filter("id is not null"), "id").running(
        versions,
        ["updated_at"],
        "sold_before",
        F.max,
        col("number_sold"),
        include_current=False,
    )
    return (
        with_previous_max.withColumn(
            "units", try_subtract("number_sold", "sold_before")
        )
        .filter("units > 0")
        .groupBy(utc_date("updated_at").alias("sale_date"), "category", "provider_name")
        .agg(
            count_distinct("id").alias("deals"),
            try_sum("units").alias("units"),
            F.sum(col("units") * col("price")).alias("revenue"),
        )
    )
