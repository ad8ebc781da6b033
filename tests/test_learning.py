"""Evaluate the ML models on held-out data in plain Python, independently of Spark."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dealmill.learning import categoriser, recommenders, segments
from dealmill.learning.appeal import DEAL_BUCKET_COLUMNS, AppealModel
from dealmill.operators.affinity import usable_interactions
from dealmill.operators.catalogue import current_deals
from dealmill.queries import recommendations, streams
from dealmill.queries.search import attach_user_location
from dealmill.sources.tables import read_parquet, read_table, table_path
from dealmill.streaming.alerts import APPEAL_THRESHOLD, LearnedAlertJob
from tests.brute_force import group_rows, fetch_sql_rows, table, values
from tests.rough_runs import feed_and_run
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_records,
    collect_sorted_rows,
)

EVENT = "message_id bigint, full_name string, subscribed_to array<string>, event_time timestamp"


def items_by_user(rows, item_col: str) -> dict[int, set]:
    return {
        group[0]["user_id"]: {row[item_col] for row in group}
        for group in group_rows(rows, "user_id")
    }


@pytest.mark.parametrize(
    ("query", "item", "limit", "share_of_baseline"),
    [
        (recommendations.recommend_categories_learned, "category", 5, 1.1),
        (recommendations.recommend_deals_learned, "deal_id", 10, 1.0),
    ],
)
def test_recommendations_are_unseen_complete_and_meet_baseline(
    spark, any_dir, query, item, limit, share_of_baseline
):
    interactions = [
        row
        for row in fetch_sql_rows(any_dir, "usable_interactions")
        if row[item] is not None
    ]
    last_day = max(row["event_time"] for row in interactions).date()
    seen = items_by_user(
        [row for row in interactions if row["event_time"].date() < last_day], item
    )
    held_out = items_by_user(
        [row for row in interactions if row["event_time"].date() == last_day], item
    )
    popularity = Counter(
        item_id for seen_items in seen.values() for item_id in seen_items
    )

    recs = sorted(collect_records(query(spark, any_dir)), key=values("position"))
    recommended = items_by_user(recs, item)
    assert set(recommended) <= set(seen)
    for user, seen_items in seen.items():
        candidates = set(popularity) - seen_items
        assert recommended.get(user, set()) <= candidates and len(
            recommended.get(user, ())
        ) == min(limit, len(candidates))
    for user_recs in group_rows(recs, "user_id"):
        scores = [rec["score"] for rec in user_recs]
        assert [rec["position"] for rec in user_recs] == list(
            range(1, len(recommended[user_recs[0]["user_id"]]) + 1)
        )
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)

    test_users = [user for user in seen if held_out.get(user, set()) - seen[user]]
    if len(test_users) >= 200:
        popular = sorted(
            popularity, key=lambda item_id: (-popularity[item_id], item_id)
        )
        baseline = {
            user: [i for i in popular if i not in seen[user]][:limit]
            for user in test_users
        }
        hits, baseline_hits = (
            sum(bool(held_out[u] & set(top_k[u])) for u in test_users)
            for top_k in (recommended, baseline)
        )
        assert hits >= share_of_baseline * baseline_hits


def test_evaluation_counts_only_training_users_with_unseen_items(spark):
    def create_pairs_df(*rows):
        return create_df(spark, "user int, item string", rows)

    training_df = create_pairs_df((1, "a"), (2, "a"), (3, "a"))
    held_out_df = create_pairs_df((1, "b"), (1, "c"), (2, "c"), (3, "a"), (4, "b"))
    metrics = recommenders.evaluate(
        create_pairs_df((1, "b"), (2, "b")),
        create_pairs_df((1, "c"), (2, "c")),
        training_df,
        held_out_df,
    )
    assert metrics == recommenders.Evaluation(
        test_users=2, hit_rate=0.5, baseline_hit_rate=1.0
    )


def test_category_prediction_accuracy_on_held_out_deals(spark, data_dir):
    subcategories = {
        row["slug"]
        for row in table(data_dir, "categories")
        if row["parent_slug"] is not None
    }
    predictions = collect_sorted_rows(
        recommendations.predict_missing_category(spark, data_dir)
    )
    assert [row[:2] for row in predictions] == sorted(
        map(values("id", "category"), fetch_sql_rows(data_dir, "current_deals"))
    )
    for deal_id, category, split, _ in predictions:
        assert split == (
            "unlabelled"
            if category not in subcategories
            else "train" if deal_id % 5 else "test"
        )
    assert {row[3] for row in predictions} <= {
        row[1] for row in predictions if row[2] == "train"
    }
    assert np.mean([row[1] == row[3] for row in predictions if row[2] == "test"]) > 0.75


@pytest.mark.parametrize(("first_id", "predicted"), [(1, "spa"), (5, None)])
def test_predictions_with_one_or_zero_training_deals(spark, first_id, predicted):
    schema = "id bigint, category string, title string, description string"
    deals_df = create_df(
        spark, schema, [(first_id, "spa", None, None), (2, "?", "words", "")]
    )
    predictions_df, _ = categoriser.predict_categories(
        deals_df, create_df(spark, "categories", [("spa", "body", None)])
    )
    assert collect_sorted_rows(predictions_df, "predicted") == [(predicted,)] * 2


def test_segments_explain_at_least_a_quarter_of_the_variance(spark, data_dir):
    mentions = fetch_sql_rows(data_dir, "explode_subscriptions")
    counts = Counter(map(values("full_name", "category"), mentions))
    assignments = collect_sorted_rows(recommendations.shopper_segments(spark, data_dir))
    assert [name for name, *_ in assignments] == sorted({name for name, _ in counts})
    categories = sorted({category for _, category in counts})
    count_matrix = np.array(
        [
            [counts[name, category] for category in categories]
            for name, *_ in assignments
        ]
    )
    assert [total for _, total, _ in assignments] == count_matrix.sum(axis=1).tolist()
    profiles = count_matrix / np.linalg.norm(count_matrix, axis=1, keepdims=True)
    labels = np.array([segment for *_, segment in assignments])
    assert set(labels) <= set(range(10))

    def sum_squared_errors(points) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(
        sum_squared_errors(profiles[labels == label]) for label in set(labels)
    ) <= 0.75 * sum_squared_errors(profiles)


def test_identical_profiles_share_a_segment_on_small_input(spark):
    events_df = create_df(
        spark, EVENT, [(1, "a", ["spa"]), (2, "b", ["spa"] * 3), (3, "c", ["gym"])]
    )
    a, b, c = (
        segment
        for *_, segment in collect_sorted_rows(segments.segment_shoppers(events_df))
    )
    assert a == b != c


def test_each_category_has_a_unique_feature_index(spark):
    events_df = create_df(
        spark, EVENT, [(n, f"name{n}", [f"category{n}"] * 2) for n in range(600)]
    )
    vectors = [
        row["features"]
        for row in segments.build_preference_vectors(events_df).collect()
    ]
    assert sorted(tuple(vector.indices) for vector in vectors) == [
        (n,) for n in range(600)
    ]
    assert {tuple(vector.values) for vector in vectors} == {(1.0,)}


def test_categoriser_uses_requested_feature_count_with_many_categories(spark):
    training_df = create_df(
        spark, "category string, text string", [(f"c{n}", f"w{n}") for n in range(260)]
    )
    assert (
        categoriser.train_categoriser(training_df, 2**14).stages[1].getNumFeatures()
        == 2**14
    )


def test_appeal_model_learns_price_and_location_preferences(spark, data_dir):
    catalogue_df = current_deals(read_table(spark, data_dir, "wide_deals"))
    model, taste_only_model = (
        AppealModel.train(
            usable_interactions(
                read_parquet(spark, table_path(data_dir, table_name), "interactions")
            ),
            catalogue_df,
            attach_user_location(spark, data_dir),
        )
        for table_name in ("deal_reactions", "interactions")
    )
    assert model.held_out_auc > taste_only_model.held_out_auc > 0.5
    assert (
        model.weights["taste"] > 0
        and model.weights["is_near"] > 0 > model.weights["price_gap"]
    )


def test_learned_alerts_match_category_location_and_price_preferences(spark, tmp_path):
    # Synthetic users, each interacting with a single category, location and price level.
    profiles = [
        (slug, latitude, price)
        for slug in ("spa", "gym")
        for latitude in (10.0, 50.0)
        for price in (5.0, 500.0)
    ]
    rng = random.Random(0)

    def create_deals_df(ids, ingested_at: str):
        rows = [
            dict(zip(("category", "merchant_latitude", "price"), profiles[n % 8]))
            | {
                "id": n,
                "message_id": n,
                "ingested_at": at(ingested_at),
                "online": False,
                "merchant_longitude": "1",
            }
            for n in ids
        ]
        return create_df(
            spark,
            "wide_deals",
            [r | {"merchant_latitude": str(r["merchant_latitude"])} for r in rows],
        )

    views = [
        (user, user % 8 + 8 * rng.randrange(50))
        for user in range(80)
        for _ in range(12)
    ]
    interactions = [
        (
            n,
            at("2024-02-01"),
            at("2024-02-01") + datetime.timedelta(hours=n % 12),
            user,
            deal_id,
            profiles[deal_id % 8][0],
            "view",
        )
        for n, (user, deal_id) in enumerate(views)
    ]
    user_locations = [(user, profiles[user % 8][1], 1.0, True) for user in range(80)]
    known_deals_df = create_deals_df(range(400), "2024-01-01")
    model = AppealModel.train(
        usable_interactions(create_df(spark, "interactions", interactions)),
        current_deals(known_deals_df),
        create_df(
            spark,
            "user_id bigint, latitude double, longitude double, active boolean",
            user_locations,
        ),
    )
    assert model.held_out_auc > 0.8
    assert (
        model.weights["taste"] > 0
        and model.weights["is_near"] > 0 > model.weights["price_gap"]
    )

    def run_job(folder: str, input_df, crash=False):
        job = LearnedAlertJob(
            spark, f"{tmp_path}/{folder}", model, known_deals_df.select("id"), 0
        )
        return feed_and_run(job, input_df, crash)

    invalid_location_df = create_deals_df([416], "2024-02-02").withColumn(
        "merchant_latitude", lit("999")
    )
    early_df = create_deals_df(range(392, 408), "2024-02-02").union(invalid_location_df)
    late_df = create_deals_df(range(408, 416), "2024-02-02 09:00").union(
        create_deals_df(range(392, 408), "2024-02-03")
    )
    run_job("pieces", late_df, crash=True)
    job = run_job("pieces", early_df)
    assert_same_rows(job.alerts(), run_job("whole", early_df.union(late_df)).alerts())
    assert collect_sorted_rows(job.new_deals(), "deal_id") == [
        (deal_id,) for deal_id in range(400, 417)
    ]
    assert job.alerts().filter("deal_id = 416").count() == 40
    located_alerts_df = job.alerts().filter("deal_id < 416")
    assert located_alerts_df.count() == 160
    assert collect_sorted_rows(
        located_alerts_df.filter("appeal >= 0.4"), "user_id", "deal_id", "new_deals"
    ) == [(user, 400 + user % 8, 2) for user in range(80)]


def test_learned_alerts_on_sample_data_are_for_new_deals_in_seen_categories(
    spark, data_dir
):
    messages = table(data_dir, "wide_deals")
    last_day = max(message["ingested_at"] for message in messages).date()
    known_ids = {
        message["id"]
        for message in messages
        if message["ingested_at"].date() < last_day
    }
    history = [
        row
        for row in fetch_sql_rows(data_dir, "usable_interactions")
        if row["event_time"].date() < last_day
    ]
    seen_categories = items_by_user(history, "category")
    alerts = collect_records(streams.stream_learned_deal_alerts(spark, data_dir))
    assert (
        0
        < len(alerts)
        == len(set(map(values("user_id", *DEAL_BUCKET_COLUMNS), alerts)))
    )
    for alert in alerts:
        assert (
            alert["deal_id"] not in known_ids
            and alert["category"] in seen_categories[alert["user_id"]]
        )
        assert (
            APPEAL_THRESHOLD <= alert["appeal"] < 1
            and alert["alerted_at"].date() == last_day
        )
