"""Tests for subquadratic join algorithms against brute-force reference implementations."""

import datetime
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from dealmill.operators import suggestions
from dealmill.operators.bundles import frequent_bundles
from dealmill.operators.components import connected_components
from dealmill.operators.pricing import price_drops
from dealmill.operators.proximity import nearest_join
from dealmill.operators.similarity import compute_class_dot_products, find_similar_items
from dealmill.session import settings
from tests.support import assert_rows, at, create_df, collect_sorted_rows


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(600)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges = chain + star + [(-5, 2**62), (2**62, -5), (7000, 7000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assignments = collect_sorted_rows(
            connected_components(create_df(spark, "left bigint, right bigint", edges))
        )
    components: dict[int, list] = {}
    for node, component_id in assignments:
        components.setdefault(component_id, []).append(node)
    assert sorted(components.values()) == [
        [-5, 2**62],
        list(range(601)),
        list(range(1000, 1300)),
    ]


@pytest.mark.parametrize("busy_user_items", [6, 1000])
def test_similar_items_match_brute_force(
    spark, either_plan, busy_user_items, monkeypatch
):
    monkeypatch.setattr("dealmill.operators.similarity._CLASSES_PER_TILE", 7)
    rng = random.Random(1)
    item_counts = [60, 45, 45, 20, 8] + [rng.randint(1, 5) for _ in range(60)]
    ratings = [
        (user, item, rng.choice([1, 1, 1, 5]))
        for user, item_count in enumerate(item_counts)
        for item in rng.sample(range(80), item_count)
    ]
    vectors = {
        item: {u: w for u, i, w in ratings if i == item} for _, item, _ in ratings
    }

    def dot(left, right) -> int:
        return sum(
            weight * vectors[right].get(user, 0)
            for user, weight in vectors[left].items()
        )

    expected = []
    for item in vectors:
        neighbours = [other for other in vectors if other != item and dot(item, other)]
        neighbours.sort(
            key=lambda other: (
                -Fraction(dot(item, other) ** 2, dot(other, other)),
                other,
            )
        )
        for rank, other in enumerate(neighbours[:4], 1):
            cosine = dot(item, other) / math.sqrt(dot(item, item) * dot(other, other))
            expected.append(
                (item, rank, other, dot(item, other), dot(item, item), cosine)
            )
    ratings_df = create_df(spark, "user bigint, item bigint, weight int", ratings)
    assert_rows(find_similar_items(ratings_df, 4, busy_user_items), expected)


def test_users_who_rate_every_item_do_not_cause_quadratic_join(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "id % 2 as user", "id div 2 as item", "1 as weight"
    )
    neighbour_counts_df = (
        find_similar_items(ratings_df, 2).groupBy("other", "overlap").count()
    )
    assert_rows(neighbour_counts_df, [(0, 2, 99_999), (1, 2, 99_999), (2, 2, 2)])


def test_retained_class_pairs_scale_linearly_with_class_count(spark):
    rng = random.Random(0)
    empty_pairs_df = create_df(spark, "class bigint, other_class bigint", [])
    for num_classes in (500, 1000):
        ratings = [
            (user, n, 1, 8)
            for n in range(num_classes)
            for user in rng.sample(range(16), 8)
        ]
        ratings_df = create_df(
            spark, "user bigint, class bigint, weight bigint, mass bigint", ratings
        )
        assert (
            compute_class_dot_products(ratings_df, empty_pairs_df, keep=11).count()
            == 11 * num_classes
        )


def haversine_km(origin, target) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *target))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))


def test_nearest_join_matches_brute_force(spark, either_plan):
    rng = random.Random(2)

    def generate_points(count: int) -> list[tuple]:
        regions = [
            (48.0, 0.3, 11.0, 0.4),
            (48.1, 0.004, 11.1, 0.004),
            (0, 0.2, 180, 0.3),
            (89.9, 0.1, 0, 180),
        ]
        return [
            (
                rng.uniform(lat - lat_delta, lat + lat_delta),
                (rng.uniform(lon - lon_delta, lon + lon_delta) + 180) % 360 - 180,
            )
            for lat, lat_delta, lon, lon_delta in rng.choices(regions, k=count)
        ]

    shops = list(enumerate(generate_points(400) + [(48.1, 11.1)] * 9 + [(20.0, 20.2)]))
    users = list(
        enumerate(
            generate_points(120) + [(48.1, 11.1)] * 5 + [(20.0, 20.0), (-40.0, 3.0)]
        )
    )
    expected = []
    for user, origin in users:
        nearest = sorted(
            (haversine_km(origin, target), shop) for shop, target in shops
        )[:3]
        expected += [
            (user, shop, km, rank)
            for rank, (km, shop) in enumerate(nearest, 1)
            if km <= 25
        ]
    origins_df, targets_df = (
        create_df(
            spark,
            f"{id_column} int, latitude double, longitude double",
            [(n, *p) for n, p in rows],
        )
        for id_column, rows in (("user", users), ("shop", shops))
    )
    assert_rows(
        nearest_join(origins_df, targets_df, "shop", 3, 25, crowded_above=20), expected
    )


def test_price_drops_for_deals_with_many_versions(spark, either_plan):
    rng = random.Random(3)

    def generate_timestamp(max_hours: int = 100):
        return at("2024-02-01") + datetime.timedelta(hours=rng.randrange(max_hours))

    price_history = []
    for message_id in range(500):
        ingested_at = generate_timestamp()
        updated_at = ingested_at - datetime.timedelta(hours=rng.choice([0, 1, 2, 30]))
        deal_id = rng.choice([0] * 10 + list(range(30)))
        price_history.append(
            (deal_id, message_id, ingested_at, updated_at, float(rng.randrange(12)))
        )
    favorites = [
        (user_id, deal_id, generate_timestamp(110))
        for user_id in range(25)
        for deal_id in range(32)
    ]
    expected = []
    for user_id, deal_id, favorited_at in favorites:
        versions = [row[1:] for row in price_history if row[0] == deal_id]
        baseline = max(
            ((u, i, m, price) for m, i, u, price in versions if i <= favorited_at),
            default=None,
        )
        window_end = favorited_at + datetime.timedelta(days=1)
        drops = [
            (i, m, price)
            for m, i, u, price in versions
            if baseline
            and favorited_at < i <= window_end
            and u > baseline[0]
            and 0 < price < baseline[3]
        ]
        if drops:
            expected.append(
                (
                    user_id,
                    deal_id,
                    favorited_at,
                    baseline[3],
                    min(drops)[2],
                    min(drops)[0],
                )
            )
    schema = (
        "deal_id bigint, message_id bigint, ingested_at timestamp, updated_at timestamp,"
        " price double"
    )
    favorites_df = create_df(
        spark, "user_id bigint, deal_id bigint, favorited_at timestamp", favorites
    )
    assert len(expected) > 100
    assert_rows(
        price_drops(favorites_df, create_df(spark, schema, price_history)), expected
    )


def test_finds_frequent_bundles_of_any_size(spark):
    rng = random.Random(4)
    baskets = [list("abcdef")] * 7 + [
        rng.choices("abcdefghijk", k=3) for _ in range(93)
    ]
    counts = Counter(
        bundle
        for items in baskets
        for size in range(1, 7)
        for bundle in combinations(sorted(set(items)), size)
    )
    # A count of 7 must meet min_support, although 0.07 * 100 slightly exceeds 7 in floating point.
    expected = [
        (
            list(bundle),
            len(bundle),
            n,
            n / 100,
            n / 100 / math.prod(counts[item,] / 100 for item in bundle),
        )
        for bundle, n in counts.items()
        if n >= 7 and len(bundle) > 1
    ]
    events_df = create_df(
        spark,
        "subscribed_to array<string>",
        [(items,) for items in [*baskets, [], [""], None]],
    )
    assert_rows(frequent_bundles(events_df, min_support=0.07), expected)


def test_join_top_entries_respects_per_reader_depth(spark, either_plan):
    entries_df = spark.range(30_000).selectExpr("id % 2 as list", "id as entry")
    readers_df = create_df(
        spark,
        "reader string, list bigint, depth bigint",
        [("a", 0, 2), ("b", 1, 12_345), ("c", 9, 3)],
    )
    top_entries_df = suggestions.join_top_entries(
        readers_df, entries_df, ["list"], ["entry"]
    )
    expected = [("a", 0), ("a", 2)] + [("b", 2 * n + 1) for n in range(12_345)]
    assert collect_sorted_rows(top_entries_df, "reader", "entry") == expected


def test_mathematically_equal_similarities_tie(spark):
    # 1 / sqrt(3 * 1) and 3 / sqrt(3 * 9) differ in floating point.
    for rare_item, popular_item in permutations([10, 20]):
        ratings = [(user, 1, 1) for user in range(3)] + [(0, rare_item, 1)]
        ratings += [(user, popular_item, 1) for user in range(9)]
        ranked_df = find_similar_items(
            create_df(spark, "user int, item int, weight int", ratings), 2
        )
        assert collect_sorted_rows(
            ranked_df.filter("item = 1"), "position", "other"
        ) == [(1, 10), (2, 20)]
