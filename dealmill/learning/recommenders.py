"""Collaborative filtering: recommend items chosen by users with similar histories.

There are few categories, so they use an item-based nearest-neighbour model (Deshpande and Karypis,
"Item-based top-N recommendation algorithms", 2004). Deals are numerous and short-lived, so they use
an aspect model (Hofmann and Puzicha, "Latent class models for collaborative filtering", 1999),
which avoids pairwise deal comparisons. Both models are sparse, so scoring cost scales with the
interaction history rather than with users times items.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, expr, lit

from dealmill.functions.times import DAY_SECONDS, bucket_start
from dealmill.operators.affinity import action_score_tenths, group_score_tenths
from dealmill.operators.groups import join_lookup_table
from dealmill.operators.moments import latest
from dealmill.operators.ranking import deduplicate_by_key, top_n_per_group
from dealmill.operators.similarity import find_similar_items
from dealmill.operators.stacking import union_by_name
from dealmill.operators.suggestions import join_top_entries
from dealmill.session import checkpoint, run_concurrently

NUM_NEIGHBOURS = 20
# Shrinkage halves the similarity scores of an item rated by this many users.
SHRINKAGE_USERS = 100
# Base rating for any interaction with a category, weighted the same as the top score.
_ENCOUNTER_TENTHS = 10
# Number of ratings at which a user's own preferences weigh as much as the popularity prior.
COMMON_TASTE_RATINGS = 30


def split_by_last_day(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split interactions into those before the latest date and those on it."""
    on_last_day = col("event_time") >= bucket_start(
        latest(usable, "event_time"), DAY_SECONDS
    )
    return usable.filter(~on_last_day), usable.filter(on_last_day)


def category_ratings(usable: DataFrame) -> DataFrame:
    """Derive implicit user-category ratings from affinity scores."""
    pairs = usable.groupBy(col("user_id").alias("user"), col("category").alias("item"))
    return pairs.agg((group_score_tenths() + _ENCOUNTER_TENTHS).alias("weight"))


def deal_ratings(on_deals: DataFrame) -> DataFrame:
    """Rate each user-deal pair by its strongest action: view 0.1, favorite 0.5, purchase 1."""
    pairs = on_deals.groupBy(col("user_id").alias("user"), col("deal_id").alias("item"))
    return pairs.agg(
        F.max(action_score_tenths()).alias("weight"), F.min("category").alias("aspect")
    )


def _aggregate_item_ratings(ratings: DataFrame, divisor: float) -> DataFrame:
    """Return each item's ``users`` count and ``popularity`` (total weight over ``divisor``)."""
    agg_exprs = [
        (F.sum("weight") / divisor).alias("popularity"),
        count("*").alias("users"),
    ]
    return ratings.groupBy("item").agg(*agg_exprs)


@dataclass(frozen=True)
class NeighbourModel:
    """Item-based nearest-neighbour model.

    ``links`` holds each item's similarity (``pull``) to a neighbour (``other``), and ``items``
    holds each item's ``popularity``.
    """

    links: DataFrame
    items: DataFrame
    neighbours: int

    @classmethod
    def train(
        cls, ratings: DataFrame, neighbours: int = NUM_NEIGHBOURS
    ) -> "NeighbourModel":
        """Fit on one row per ``user`` and ``item``, each with a positive integer ``weight``."""
        num_users, mean_squared_weight = ratings.selectExpr(
            "count(distinct user)", "avg(weight * weight)"
        ).first()
        items = checkpoint(_aggregate_item_ratings(ratings, max(num_users, 1)))
        similarity = col("overlap") / (
            col("mass") + SHRINKAGE_USERS * (mean_squared_weight or 0)
        )
        nearest = find_similar_items(ratings, neighbours).select(
            "item", "other", similarity.alias("pull")
        )
        popularity = items.selectExpr("item as other", "popularity")
        links = join_lookup_table(
            checkpoint(nearest), popularity, ["other"], ["item"], "inner"
        )
        return cls(checkpoint(links), items, neighbours)

    def recommend(self, ratings: DataFrame, limit: int) -> DataFrame:
        """Return each user's top unseen items by rating-weighted similarity plus popularity."""
        candidates = join_lookup_table(
            ratings, self.links, ["item"], ["user"], "inner", self.neighbours
        )
        votes = candidates.selectExpr(
            "user", "other as item", "weight * pull as vote", "popularity"
        )
        return _rank_unseen_items(ratings, self.items.drop("users"), limit, votes)


@dataclass(frozen=True)
class AspectModel:
    """Aspect model with per-user aspect preferences and a shared item distribution per aspect.

    ``items`` holds each item's ``aspect``, ``share`` of that aspect's weight, and ``popularity``.
    """

    items: DataFrame

    @classmethod
    def train(cls, ratings: DataFrame) -> "AspectModel":
        """Fit on ratings with an ``aspect``, assigning each item its highest-weighted aspect."""
        aspect_weights = ratings.groupBy("item", "aspect").agg(
            F.sum("weight").alias("weight")
        )
        aspects = deduplicate_by_key(
            aspect_weights, ["item"], ["-weight", "aspect"]
        ).drop("weight")
        item_stats = _aggregate_item_ratings(
            ratings, max(ratings.count(), 1) / COMMON_TASTE_RATINGS
        )
        items = checkpoint(item_stats.join(aspects, "item"))
        totals = items.groupBy("aspect").agg(F.sum("popularity").alias("total"))
        joined = join_lookup_table(items, totals, ["aspect"], ["item"], "inner")
        return cls(
            checkpoint(
                joined.selectExpr("* except (total)", "popularity / total as share")
            )
        )

    def recommend(self, ratings: DataFrame, limit: int) -> DataFrame:
        """Return each user's top unseen items by aspect weight times share, plus popularity."""
        aspects = self.items.select("item", "aspect")
        weights = ratings.drop("aspect")
        preferences = (
            join_lookup_table(weights, aspects, ["item"], ["user"], "inner")
            .groupBy("user", "aspect")
            .agg(F.sum("weight").alias("taste"), (count("*") + limit).alias("depth"))
        )
        candidates = join_top_entries(
            preferences, self.items, ["aspect"], ["-popularity", "item"]
        )
        votes = candidates.selectExpr(
            "user", "item", "taste * share as vote", "popularity"
        )
        return _rank_unseen_items(
            ratings, self.items.select("item", "popularity"), limit, votes
        )


def _rank_unseen_items(
    ratings: DataFrame, items: DataFrame, limit: int, votes: DataFrame | None = None
) -> DataFrame:
    """Rank each user's unseen candidates together with enough popular items to reach ``limit``."""
    user_depths = ratings.groupBy("user").agg((count("*") + limit).alias("depth"))
    constant_key = {"list": lit(0)}
    popular = join_top_entries(
        user_depths.withColumns(constant_key),
        items.withColumns(constant_key),
        ["list"],
        ["-popularity", "item"],
    )
    candidates = popular.selectExpr("user", "item", "0d as vote", "popularity")
    if votes is not None:
        candidates = candidates.unionByName(votes)
    seen = ratings.selectExpr("user", "item", "true as seen")
    scored = (
        candidates.unionByName(seen, allowMissingColumns=True)
        .groupBy("user", "item")
        .agg(expr("sum(vote) + max(popularity) as score"), count("seen").alias("seen"))
        .filter("seen = 0")
    )
    top_items = top_n_per_group(scored, ["user"], ["-score", "item"], limit)
    return top_items.select("user", "position", "item", "score")


@dataclass(frozen=True)
class Evaluation:
    """Hit rate metrics: the fraction of test users who later chose a recommended item."""

    test_users: int
    hit_rate: float | None
    baseline_hit_rate: float | None


def evaluate(
    recommended: DataFrame,
    baseline: DataFrame,
    training: DataFrame,
    held_out: DataFrame,
) -> Evaluation:
    """Compute hit rates over training users with at least one unseen item in the held-out set."""
    sources = {
        "model": recommended,
        "baseline": baseline,
        "old": training,
        "later": held_out,
    }
    tagged = [
        df.select("user", "item", lit(source).alias("role"))
        for source, df in sources.items()
    ]
    pairs = (
        union_by_name(tagged)
        .groupBy("user", "item")
        .agg(*[bool_or(col("role") == source).alias(source) for source in sources])
    )
    user_hits = pairs.groupBy("user").agg(
        expr("bool_or(old) and bool_or(later and not old) as tested"),
        expr("int(bool_or(later and model)) as hit"),
        expr("int(bool_or(later and baseline)) as baseline_hit"),
    )
    metrics = user_hits.filter("tested").agg(
        count("*"), avg("hit"), avg("baseline_hit")
    )
    return Evaluation(*metrics.first())


def recommend_and_evaluate(
    model_cls: type[NeighbourModel | AspectModel],
    training: DataFrame,
    held_out: DataFrame,
    limit: int,
) -> tuple[DataFrame, Evaluation]:
    """Fit on ``training``, recommend ``limit`` items per user, and evaluate on ``held_out``.

    The popularity baseline ranks each user's unseen items by how many users rated them.
    """
    training = checkpoint(training)
    model = model_cls.train(training)
    rating_counts = model.items.selectExpr("item", "users as popularity")
    recommended, baseline = run_concurrently(
        training.sparkSession,
        lambda: checkpoint(model.recommend(training, limit)),
        lambda: _rank_unseen_items(training, rating_counts, limit),
    )
    return recommended, evaluate(recommended, baseline, training, held_out)
