"""Score a new deal's appeal to a user from category preference, location, price and discount.

Deals are bucketed by category, area, price band and discount band. All deals in a bucket get the
same score for a given user, so users are matched to buckets regardless of how many deals arrive.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    exp,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from dealmill.functions.geo import grid_cell_id, neighbour_cell_ids, to_cartesian
from dealmill.operators.affinity import action_score_tenths
from dealmill.operators.groups import Groups, join_lookup_table
from dealmill.operators.moments import build_in_list_filter
from dealmill.operators.ranking import deduplicate_by_key
from dealmill.operators.suggestions import NEARBY_RADIUS_KM, is_in_store
from dealmill.session import checkpoint, materialize_to_parquet

DEAL_BUCKET_COLUMNS = ("category", "area", "price_band", "discount_band")
# Sentinel area IDs for online deals and deals without a location, which can match users anywhere.
# All other area IDs are 3D grid cells.
EVERYWHERE, UNPLACED = 0, 1

# A user's home areas cover every shop within NEARBY_RADIUS_KM, and some up to five times as far.
_AREA_SIDE_KM = 2 * NEARBY_RADIUS_KM
_VALIDATION_FOLDS = 5
_CATEGORY_AREA_KEY = ("category", "area")
# Approximate number of (price band, discount band) combinations.
_BUCKETS_PER_CATEGORY_AREA = 50
_FEATURES = {
    "taste": "sqrt(coalesce(try_divide(category_weight, user_weight), 0))",
    "price_gap": "coalesce(abs(price_band - try_divide(price_sum, deal_weight)), 0)",
    "discount_gain": "coalesce(discount_band - try_divide(discount_sum, deal_weight), 0)",
    "is_online": f"double(area <=> {EVERYWHERE})",
    "is_near": "double(coalesce(array_contains(home_areas, area), false))",
}
# Each choice's contribution to the per-user aggregates. Category page choices have null bands.
_USER_STAT_EXPRS = {
    "user_weight": "own.weight",
    "deal_weight": "if(own.price_band is null, 0, own.weight)",
    "price_sum": "coalesce(own.weight * own.price_band, 0)",
    "discount_sum": "coalesce(own.weight * own.discount_band, 0)",
}


def add_bucket_columns(deals: DataFrame) -> DataFrame:
    """Add the bucket columns to typed deals. Every deal is assigned a bucket."""
    location = to_cartesian(col("merchant_latitude"), col("merchant_longitude"))
    area = when(col("online"), EVERYWHERE).when(
        is_in_store(), grid_cell_id(location, _AREA_SIDE_KM)
    )
    return deals.withColumns(
        {
            "area": area.otherwise(UNPLACED),
            "price_band": expr("floor(log2(1 + greatest(price, 0)))"),
            "discount_band": expr(
                "floor(5 * least(greatest(discount_percentage, 0), 1))"
            ),
        }
    )


def _aggregate_user_choices(interactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per user, category and deal, with its bucket and weight in ``own``."""
    group_keys = ["user_id", "category", "deal_id"]
    weights = interactions.groupBy(*group_keys).agg(
        F.max(action_score_tenths()).alias("weight")
    )
    buckets = (
        add_bucket_columns(catalogue)
        .selectExpr("id as deal_id", *DEAL_BUCKET_COLUMNS)
        .drop("category")
    )
    bucketed = Groups.measure(interactions, "deal_id").join(
        weights, buckets, ["user_id"], "left"
    )
    choice = struct("deal_id", *DEAL_BUCKET_COLUMNS, "weight").alias("own")
    return bucketed.select("user_id", xxhash64(*group_keys).alias("draw"), choice)


def _build_user_profiles(
    choices: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each user's category weights, and their overall statistics with ``home_areas``."""
    by_user_category = choices.select("user_id", "own.*").groupBy("user_id", "category")
    sum_exprs = [
        expr(f"sum({term}) as {name}") for name, term in _USER_STAT_EXPRS.items()
    ]
    home_cells = neighbour_cell_ids(
        to_cartesian(col("latitude"), col("longitude")), _AREA_SIDE_KM
    )
    user_areas = users.filter("active").select(
        "user_id", home_cells.alias("home_areas")
    )
    return (
        by_user_category.agg(F.sum("weight").alias("category_weight")),
        choices.groupBy("user_id").agg(*sum_exprs).join(user_areas, "user_id", "left"),
    )


def _build_training_examples(
    choices: DataFrame, category_weights: DataFrame, user_stats: DataFrame
) -> DataFrame:
    """Pair each chosen deal (label 1) with a negative sample only other users chose (label 0).

    Features for both use a leave-one-out user profile that excludes the choice, to prevent label
    leakage. Popular deals appear under both labels, so the model learns personal preference.
    """
    positives = choices.filter("own.price_band is not null")
    # Negative sampling: hash choices into groups of about eight, then rehash each choice to pick a
    # group and take that group's first row.
    num_groups = positives.count() // 8 + 1
    candidates = positives.selectExpr(
        "own as other", "draw", f"pmod(draw, {num_groups}) as lot"
    )
    pairs = (
        positives.withColumn("lot", expr(f"pmod(xxhash64(draw), {num_groups})"))
        .join(
            deduplicate_by_key(candidates, ["lot"], ["draw"]).select(
                "lot", "other", "other.deal_id"
            ),
            "lot",
        )
        .join(
            positives.select("user_id", "own.deal_id"),
            ["user_id", "deal_id"],
            "left_anti",
        )
    )
    labelled = pairs.selectExpr("*", "posexplode(array(other, own)) as (label, shelf)")
    labelled = labelled.select("user_id", "draw", "own", "label", "shelf.*")

    by_user = Groups.measure(positives, "user_id")
    enriched = by_user.join(labelled, user_stats, ["draw"])
    enriched = by_user.refined("category").join(
        enriched, category_weights, ["draw"], "left"
    )
    contributions = _USER_STAT_EXPRS | {
        "category_weight": "if(category = own.category, own.weight, 0)"
    }
    leave_one_out = {
        name: expr(f"{name} - {term}") for name, term in contributions.items()
    }
    features = [f"{formula} as {name}" for name, formula in _FEATURES.items()]
    examples = enriched.withColumns(leave_one_out).selectExpr(
        "user_id", "label", *features
    )
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        examples
    )


@dataclass(frozen=True)
class AppealModel:
    """Logistic regression model whose ``audience`` holds user profiles by category and area.

    ``held_out_auc`` is the area under the ROC curve for users held out from training.
    """

    intercept: float
    weights: Mapping[str, float]
    audience: DataFrame
    held_out_auc: float | None = None

    @classmethod
    def train(
        cls, interactions: DataFrame, catalogue: DataFrame, users: DataFrame
    ) -> "AppealModel":
        """Fit the model on past interactions. With no training examples, every deal scores 0.5."""
        choices = checkpoint(_aggregate_user_choices(interactions, catalogue))
        category_weights, user_stats = map(
            checkpoint, _build_user_profiles(choices, users)
        )
        areas = array_union(
            coalesce("home_areas", array()), lit([EVERYWHERE, UNPLACED])
        )
        audience = category_weights.join(user_stats, "user_id").withColumn(
            "area", explode(areas)
        )
        matching_area = array_intersect("home_areas", array("area"))
        audience = materialize_to_parquet(
            audience.withColumn("home_areas", matching_area),
            sorted_by=_CATEGORY_AREA_KEY,
        )

        examples = checkpoint(
            _build_training_examples(choices, category_weights, user_stats)
        )
        is_held_out = pmod(xxhash64("user_id"), lit(_VALIDATION_FOLDS)) == 0
        if examples.filter(~is_held_out).isEmpty():
            return cls(0.0, dict.fromkeys(_FEATURES, 0.0), audience)
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
            examples.filter(~is_held_out)
        )
        auc = BinaryClassificationEvaluator().evaluate(
            model.transform(examples.filter(is_held_out))
        )
        weights = dict(zip(_FEATURES, model.coefficients.tolist()))
        return cls(model.intercept, weights, audience, auc)

    def appeal(self) -> Column:
        """Return the predicted probability that a deal is this user's choice, not another's."""
        terms = (
            expr(_FEATURES[name]) * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def match(self, buckets: DataFrame, threshold: float) -> DataFrame:
        """Match deal buckets to eligible users whose ``appeal`` is at least ``threshold``.

        The audience is sorted by category and area on disk, so the scan skips unrelated data.
        """
        buckets = checkpoint(buckets)
        audience = self.audience.filter(
            build_in_list_filter(buckets, "category")
            & build_in_list_filter(buckets, "area")
        )
        candidates = join_lookup_table(
            audience,
            buckets,
            _CATEGORY_AREA_KEY,
            ["user_id"],
            "inner",
            _BUCKETS_PER_CATEGORY_AREA,
        )
        return candidates.withColumn("appeal", self.appeal()).filter(
            col("appeal") >= threshold
        )
