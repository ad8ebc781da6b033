"""Incremental affinity scoring over the interaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from dealmill.operators.affinity import (
    SCORE_TENTHS,
    action_event_time,
    usable_interactions,
)
from dealmill.operators.groups import Groups
from dealmill.operators.moments import build_in_list_filter, earliest
from dealmill.operators.stacking import union_by_name
from dealmill.session import cached
from dealmill.sources.keyed_table import KeyedTable
from dealmill.streaming.job import StreamJob

_AFFINITY_KEY = ("user_id", "category")


def _score(milestones: DataFrame) -> DataFrame:
    merged = milestones.groupBy(*_AFFINITY_KEY).agg(
        *[
            F.min(column).alias(column)
            for column in ("first_seen", "first_favorite", "top_level_at")
        ],
        F.max("last_seen").alias("last_seen"),
    )
    score_tenths = (
        when(col("top_level_at").isNotNull(), SCORE_TENTHS["purchase"])
        .when(col("first_favorite").isNotNull(), SCORE_TENTHS["favorite"])
        .otherwise(SCORE_TENTHS["view"])
    )
    reached_at = coalesce("top_level_at", "first_favorite", "first_seen")
    return merged.withColumns({"score": score_tenths / 10, "reached_at": reached_at})


class AffinityJob(StreamJob):
    """Maintains affinity scores, handling late, out-of-order and duplicate interactions.

    There is no streaming state. Each micro-batch writes its milestone timestamps, which the table
    merges using min and max. Only the top score requires a history lookup: new purchases are joined
    to their users' stored favorites, and new favorites to subsequent purchases.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        path = f"{self.folder}/scores"
        self.table = KeyedTable(
            spark, path, _AFFINITY_KEY, combine=_score, replace=False
        )
        self._purchases = KeyedTable(
            spark, f"{self.folder}/purchases", ["event_time", *_AFFINITY_KEY]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable_interactions(stream).select(
            *_AFFINITY_KEY, "action_type", "event_time"
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            purchases = batch.filter("action_type = 'purchase'").select(
                *self._purchases.key
            )
            self._purchases.upsert(purchases, write_id)
            milestones = batch.groupBy(*_AFFINITY_KEY).agg(
                F.min("event_time").alias("first_seen"),
                F.min(action_event_time("favorite")).alias("first_favorite"),
                F.max("event_time").alias("last_seen"),
            )
            known_milestones = milestones
            if self.table.exists():
                known_milestones = union_by_name(
                    [
                        milestones,
                        self.table.scan().filter(
                            build_in_list_filter(purchases, "user_id")
                        ),
                    ]
                )
            favorites = known_milestones.groupBy(*_AFFINITY_KEY).agg(
                F.min("first_favorite").alias("first_favorite")
            )
            min_event_time = earliest(
                batch.filter("action_type != 'view'"), "event_time"
            )
            recent_purchases = self._purchases.scan().filter(
                col("event_time") >= min_event_time
            )
            purchases_after_favorite = (
                Groups.measure(recent_purchases, *_AFFINITY_KEY)
                .join(recent_purchases, favorites, ["event_time"])
                .filter("event_time >= first_favorite")
                .withColumnRenamed("event_time", "top_level_at")
            )
            self.table.upsert(
                union_by_name([milestones, purchases_after_favorite]), write_id
            )

    def scores(self) -> DataFrame:
        """Return each user-category score, when it was reached, and the last interaction time."""
        return self.table.read().select(
            *_AFFINITY_KEY, "score", "reached_at", "last_seen"
        )
