"""Real-time alerts for high discounts, price drops and deals with high predicted appeal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct

from dealmill.functions.times import DAY_SECONDS, utc_date
from dealmill.learning.appeal import (
    DEAL_BUCKET_COLUMNS,
    AppealModel,
    add_bucket_columns,
)
from dealmill.operators.affinity import usable_interactions
from dealmill.operators.catalogue import LATEST_MESSAGE_ORDER
from dealmill.operators.cleaning import typed_deals
from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.moments import build_in_list_filter, earliest, latest
from dealmill.operators.pricing import price_drops
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.operators.search import HIGH_DISCOUNT_THRESHOLD
from dealmill.operators.stacking import union_by_name
from dealmill.session import (
    cached,
    checkpoint,
    run_concurrently,
    materialize_to_parquet,
)
from dealmill.sources.files import AppendLog
from dealmill.sources.keyed_table import KeyedTable
from dealmill.streaming.job import StreamJob

# An appeal score of 0.5 is neutral: the deal suits this user no better than any other user.
APPEAL_THRESHOLD = 0.6

_ARRIVAL_ORDER = ("ingested_at", "message_id")
_LATEST_VERSION_ORDER = ("-updated_at", *LATEST_MESSAGE_ORDER)
_DAILY_DEAL_GROUP_KEY = ["alert_date", *DEAL_BUCKET_COLUMNS]
_ALERT_DEAL_COLUMNS = ("id as deal_id", "title", "price", "discount_percentage")


class DealAlertJob(StreamJob):
    """Emits one alert per interest, for the next high-discount deal to arrive in its category.

    An interest is a ``full_name``, a ``category`` and the ``first_time`` it was mentioned. Deals
    are expected in arrival order, so a per-category high-water mark (the latest high-discount
    arrival) identifies the interests already alerted without reading past alerts. Interests are
    stored by category and time, so a micro-batch reads only those between the old and new marks.
    """

    ordered_input = (
        *_ARRIVAL_ORDER,
        "id",
        "category",
        "title",
        "price",
        "discount_percentage",
        "expires_at",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interests: DataFrame,
        threshold: float = HIGH_DISCOUNT_THRESHOLD,
    ):
        super().__init__(spark, folder)
        sort_columns = ("category", "first_time")
        self.interests = materialize_to_parquet(
            interests.select("full_name", *sort_columns), sort_columns
        )
        self.threshold = threshold
        self.alerts = AppendLog(spark, f"{self.folder}/alerts")
        path = f"{self.folder}/marks"
        self._marks = KeyedTable(
            spark, path, ["category"], ["-served_until"], replace=False
        )
        self._by_category = Groups.measure(self.interests, "category")

    def prepare(self, stream: DataFrame) -> DataFrame:
        high_discount_deals = typed_deals(stream).filter(
            col("discount_percentage") >= self.threshold
        )
        active_deals = high_discount_deals.filter("expires_at > ingested_at")
        return active_deals.selectExpr(
            "category", *_ARRIVAL_ORDER, *_ALERT_DEAL_COLUMNS
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            high_water_marks = batch.groupBy("category").agg(
                F.max("ingested_at").alias("served_until")
            )
            self.alerts.append(
                self._first_matches(self._due(high_water_marks), batch), write_id
            )
            self._marks.upsert(high_water_marks, write_id)

    def _due(self, high_water_marks: DataFrame) -> DataFrame:
        """Return the interests between their category's stored and new high-water marks."""
        stored_marks = (
            self._marks.read() if self._marks.exists() else high_water_marks.limit(0)
        )
        time_ranges = checkpoint(
            high_water_marks.join(
                stored_marks.toDF("category", "served_before"), "category", "left"
            )
        )
        lower_bound = coalesce(
            "served_before", expr("timestamp '0001-01-01T00:00:00Z'")
        )
        category_filter, start_time, end_time = run_concurrently(
            self.spark,
            lambda: build_in_list_filter(time_ranges, "category"),
            lambda: earliest(time_ranges, lower_bound),
            lambda: latest(time_ranges, "served_until"),
        )
        candidates = self.interests.filter(
            category_filter & col("first_time").between(start_time, end_time)
        )
        return (
            join_lookup_table(
                candidates, time_ranges, ["category"], ["full_name"], "inner"
            )
            .filter(
                "first_time < served_until and coalesce(first_time >= served_before, true)"
            )
            .select(*self.interests.columns)
        )

    def _first_matches(self, interests: DataFrame, deals: DataFrame) -> DataFrame:
        arrivals = deduplicate_by_key(
            deals, ["category", "ingested_at"], ["message_id"]
        ).selectExpr(
            "category",
            "ingested_at as first_time",
            "struct(* except (category)) as deal",
        )
        groups = (
            self._by_category
            if self._by_category.hot
            else Groups.measure(deals, "category")
        )
        matched = groups.as_of(
            interests, arrivals, "-first_time", "deal", F.min, strict=True
        )
        return matched.select("full_name", "category", "deal.*").selectExpr(
            "* except (ingested_at, message_id)", "ingested_at as alerted_at"
        )


def build_price_watch_events(interactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Union favorites and price observations into the input stream for :class:`PriceDropJob`."""
    favorites = (
        usable_interactions(interactions)
        .filter("action_type = 'favorite' and deal_id is not null")
        .selectExpr("deal_id", "user_id", "event_time as favorited_at")
    )
    prices = typed_deals(messages).selectExpr(
        "id as deal_id", "message_id", "ingested_at", "updated_at", "price"
    )
    return favorites.unionByName(prices, allowMissingColumns=True)


class PriceDropJob(StreamJob):
    """Alerts users when a deal's price drops within a day after they favorite it.

    Favorites and prices can both arrive arbitrarily late, so they are stored in narrow,
    time-ordered tables. A micro-batch only affects favorites of its own deals, starting one day
    before its earliest row. Only those are read and recomputed, which may also correct or retract
    an alert. For earlier days, only each deal's latest version is needed, from a separate table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

        def open_table(
            name: str, key: list[str], order_by: tuple[str, ...] = ()
        ) -> KeyedTable:
            return KeyedTable(
                spark, f"{self.folder}/{name}", key, order_by, replace=False
            )

        self._favorites = open_table(
            "favorites", ["favorited_at", "deal_id", "user_id"]
        )
        self._sightings = open_table("sightings", ["day", *_ARRIVAL_ORDER, "deal_id"])
        self._daily_bases = open_table(
            "bases", ["deal_id", "day"], _LATEST_VERSION_ORDER
        )
        # Every favorite has a result. Keep the earliest favorite's latest revision for each key.
        self._alerts = open_table(
            "alerts", ["deal_id", "user_id"], ("favorited_at", "-revision")
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            # Each table drops rows of the other event type because they have null key columns.
            day = utc_date("ingested_at").alias("day")
            prices = batch.select(
                day, *_ARRIVAL_ORDER, "deal_id", "updated_at", "price"
            )
            deal_filter, lookback_start, *_ = run_concurrently(
                self.spark,
                lambda: build_in_list_filter(batch, "deal_id"),
                lambda: earliest(
                    batch, coalesce("favorited_at", "ingested_at"), -DAY_SECONDS
                ),
                lambda: self._favorites.upsert(
                    batch.select(self._favorites.key), write_id
                ),
                lambda: self._sightings.upsert(prices, write_id),
                lambda: self._daily_bases.upsert(prices, write_id),
            )
        is_recent = col("day") >= utc_date(lookback_start)
        favorites = self._favorites.scan().filter(
            deal_filter & (col("favorited_at") >= lookback_start)
        )
        price_history = union_by_name(
            [
                self._sightings.scan().filter(is_recent),
                self._daily_bases.scan().filter(~is_recent),
            ]
        )
        drops = price_drops(favorites, price_history.filter(deal_filter), DAY_SECONDS)
        # A row without a price drop retracts any earlier alert.
        alert_updates = deduplicate_by_key(
            union_by_name([drops, favorites]),
            self._alerts.key,
            ["favorited_at", "-dropped_at"],
        )
        revision = lit(self._alerts.write_count()).cast("bigint")
        self._alerts.upsert(alert_updates.withColumn("revision", revision), write_id)

    def alerts(self) -> DataFrame:
        """Return the active alerts, at most one per user and deal."""
        active_alerts = self._alerts.read().filter("dropped_at is not null")
        return active_alerts.select(
            "user_id", "deal_id", "favorited_at", "old_price", "new_price", "dropped_at"
        )


class LearnedAlertJob(StreamJob):
    """Alerts users to new deals that ``model`` predicts will appeal to them.

    Deals in the same bucket share an appeal score, so a user gets one alert per bucket and day,
    when its first new deal arrives. :meth:`new_deals` lists each bucket's deals, which preserves
    every match without storing a row per user and deal. Deals in ``known_ids`` are excluded; any
    other deal counts as new for the day and bucket in which it is first seen.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: AppealModel,
        known_ids: DataFrame,
        threshold: float = APPEAL_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.threshold = threshold
        self.sent = AppendLog(spark, f"{self.folder}/alerts")
        self._known = materialize_to_parquet(
            known_ids.toDF("deal_id").distinct(), ["deal_id"]
        )
        path = f"{self.folder}/new_deals"
        self._deals = KeyedTable(
            spark, path, ["deal_id"], _ARRIVAL_ORDER, replace=False
        )
        self._announced = KeyedTable(
            spark, f"{self.folder}/announced", _DAILY_DEAL_GROUP_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        active_deals = typed_deals(stream).filter("expires_at > ingested_at")
        bucketed_deals = add_bucket_columns(active_deals).withColumn(
            "alert_date", utc_date("ingested_at")
        )
        return bucketed_deals.selectExpr(
            *_DAILY_DEAL_GROUP_KEY, *_ARRIVAL_ORDER, *_ALERT_DEAL_COLUMNS
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            deal_filter = build_in_list_filter(batch, "deal_id")
            first_arrivals = deduplicate_by_key(batch, ["deal_id"], _ARRIVAL_ORDER)
            new_deals = first_arrivals.join(
                self._known.filter(deal_filter), "deal_id", "left_anti"
            )
            self._deals.upsert(new_deals, write_id)
            date_filter = col("alert_date") >= utc_date(earliest(batch, "ingested_at"))
        buckets = (
            self.new_deals()
            .filter(deal_filter & date_filter)
            .select(_DAILY_DEAL_GROUP_KEY)
            .distinct()
        )
        if self._announced.exists():
            alerted_buckets = self._announced.scan().filter(date_filter)
            buckets = buckets.join(alerted_buckets, _DAILY_DEAL_GROUP_KEY, "left_anti")
        buckets = checkpoint(buckets)
        matches = self.model.match(buckets, self.threshold)
        self.sent.append(
            matches.select("user_id", *_DAILY_DEAL_GROUP_KEY, "appeal"), write_id
        )
        self._announced.upsert(buckets, write_id)

    def new_deals(self) -> DataFrame:
        """Return each new deal as first seen, joinable to alerts on ``alert_date`` and bucket."""
        return self._deals.read()

    def alerts(self) -> DataFrame:
        """Return one row per user, bucket and day, with the ``new_deals`` count and best deal."""
        deal = struct("deal_id", "title", "price", "discount_percentage")
        best_deal = min_by(
            deal, struct(-col("discount_percentage"), "price", "deal_id")
        )
        bucket_stats = (
            self.new_deals()
            .groupBy(_DAILY_DEAL_GROUP_KEY)
            .agg(
                F.min("ingested_at").alias("alerted_at"),
                count("*").alias("new_deals"),
                best_deal.alias("best"),
            )
        )
        return join_lookup_table(
            self.sent.read(), bucket_stats, _DAILY_DEAL_GROUP_KEY, ["user_id"], "inner"
        ).select(
            "user_id",
            *_DAILY_DEAL_GROUP_KEY,
            "appeal",
            "alerted_at",
            "new_deals",
            "best.*",
        )
