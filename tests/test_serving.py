"""Test search, scoring and retention on hand-written rows. All names are fictional."""

import datetime

import pytest
from pyspark.sql.functions import expr

from dealmill.operators import (
    affinity,
    query_tables,
    search,
    subscriptions,
    taxonomy,
    trends,
)
from dealmill.operators.catalogue import current_deals, run_sql
from dealmill.operators.messages import filter_by_sender_and_date
from dealmill.sources.tables import read_table
from tests.brute_force import group_rows, values
from tests.support import (
    assert_rows,
    at,
    create_df,
    collect_records,
    collect_sorted_rows,
)


@pytest.fixture
def categories(spark):
    rows = [
        ("gym", "sport", "Fitness"),
        ("gear", "product", "Fitness"),
        ("spa", "gym", None),
        ("sport", None, "Sport"),
    ]
    return create_df(spark, "categories", [*rows, ("empty", None, None)])


@pytest.fixture
def catalogue(spark):
    columns = (
        "id",
        "category",
        "price",
        "discount_percentage",
        "provider_name",
        "number_sold",
    )
    rows = [
        (1, "gym", 10.0, 0.69, "A", 9),
        (2, "gear", 4.0, 0.7, "B", 100),
        (3, "gym", 101.0, 0.9, "A", 2),
    ]
    rows += [(4, "gym", 100.0, 1.0, "", 500), (5, "spa", 1.0, 1.0, "A", 1)]
    deals = [dict(zip(columns, row)) | {"sub_category": row[1]} for row in rows]
    return current_deals(create_df(spark, "wide_deals", deals))


def test_searches_sort_numerically_and_include_all_slugs_for_a_label(
    catalogue, categories
):
    by_discount_df = search.format_search_results(
        search.search_by_discount(catalogue, categories, "Fitness"), categories
    )
    assert collect_sorted_rows(by_discount_df, "position", "discount_text") == [
        (1, "100.00%"),
        (2, "90.00%"),
        (3, "70.00%"),
    ]
    by_price_df = search.format_search_results(
        search.search_by_price(catalogue, categories, 100, "Fitness"), categories
    )
    assert collect_sorted_rows(by_price_df, "position", "price_text") == [
        (1, "$4.00"),
        (2, "$10.00"),
        (3, "$100.00"),
    ]
    providers_df = search.get_top_merchants(catalogue, categories, "Fitness")
    assert collect_sorted_rows(
        providers_df, "position", "provider_name", "number_sold"
    ) == [(1, "B", 100), (2, "A", 9)]


def test_search_parameters(catalogue, categories):
    assert search.search_by_discount(catalogue, categories, "fitness").isEmpty()
    assert search.search_by_discount(catalogue, categories, threshold=0.1).count() == 4
    assert collect_sorted_rows(
        search.search_by_price(catalogue, categories, 1000, limit=1), "id"
    ) == [(2,)]


def test_category_tree(categories):
    expected = [
        ("sport", ["gym"], False),
        ("gym", ["spa"], False),
        ("product", ["gear"], True),
        ("empty", [], False),
    ]
    assert_rows(taxonomy.build_category_tree(categories), expected)


def test_sql_parameter_binding_prevents_injection(spark, categories):
    statement = "SELECT slug FROM my_tree WHERE label = :wanted"
    for label, expected in [("Sport", [("sport",)]), ("' OR true --", [])]:
        assert_rows(
            run_sql(spark, {"my_tree": categories}, statement, {"wanted": label}),
            expected,
        )


def test_paginated_deal_ids_match_unpaginated_result(spark, odd_dir, either_plan):
    deals_df = read_table(spark, odd_dir, "narrow_deals")
    key_cols = ("sub_category", "price", "discount_percentage")
    pages = sorted(
        collect_records(query_tables.collect_distinct_deal_ids(deals_df, page_size=2)),
        key=values("page"),
    )
    assert max(page["deal_count"] for page in pages) == 2 and pages[-1]["page"] > 1
    merged_pages = [
        (*values(*key_cols)(g[0]), [i for page in g for i in page["unique_deals"]])
        for g in group_rows(pages, *key_cols)
    ]
    assert_rows(
        query_tables.collect_distinct_deal_ids(deals_df).drop("deal_count"),
        merged_pages,
    )


def test_affinity_levels(spark):
    cases = [
        ([("view", 1), ("view", 2)], 0.1),
        ([("purchase", 1)], 0.1),
        ([("favorite", 1), ("PURCHASE", 2)], 0.5),
        ([("purchase", 1), ("favorite", 2)], 0.5),
        ([("purchase", 1), ("favorite", 1)], 1.0),
        ([("purchase", 1), ("favorite", 2), ("purchase", 3), ("favorite", 4)], 1.0),
    ]
    events = [
        {
            "user_id": user,
            "category": "spa",
            "action_type": action,
            "event_time": at(f"2024-02-0{day}"),
        }
        for user, (history, _) in enumerate(cases)
        for action, day in history
    ]
    scores_df = affinity.affinity_scores(
        affinity.usable_interactions(create_df(spark, "interactions", events))
    )
    assert collect_sorted_rows(scores_df, "user_id", "score") == [
        (user, score) for user, (_, score) in enumerate(cases)
    ]


def test_rows_expire_exactly_at_the_retention_boundary(spark):
    sent_times = [20240229000000, 20240229000130, 20240229000131, 20240229000500]
    rows = [
        {"full_name": "Ada", "subscribed_to": ["spa"], "sent_time": time}
        for time in sent_times
    ]
    events_df = subscriptions.valid_events(create_df(spark, "subscriptions", rows))
    for now, trend_ages, purchase_ages in [
        ("01:59", [29, 119], [28, 29]),
        ("02:00", [30], [29]),
    ]:
        live_df = trends.get_live_activity(
            events_df, expr(f"timestamp '2024-02-29T00:{now}Z'")
        )
        expected = [("purchase", age) for age in purchase_ages] + [
            ("trend", age) for age in trend_ages
        ]
        assert collect_sorted_rows(live_df, "kind", "age_seconds") == expected


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    events_df = spark.range(60_000).selectExpr(
        "id as message_id",
        "string(id) as full_name",
        "array('spa') as subscribed_to",
        "timestamp(0) as event_time",
    )
    estimates = collect_sorted_rows(
        subscriptions.estimate_category_reach(events_df.coalesce(1)), "reach"
    )
    assert estimates == collect_sorted_rows(
        subscriptions.estimate_category_reach(
            events_df.union(events_df).repartition(3)
        ),
        "reach",
    )
    assert estimates[0][0] == pytest.approx(60_000, rel=0.05)


def test_filters_messages_by_sender_and_date(spark):
    day = datetime.date(2024, 2, 29)
    schema = (
        "message_id int, id string, date date, fname string, lname string,"
        " message string, time string"
    )
    messages_df = create_df(
        spark,
        schema,
        [
            (1, "ada", day),
            (2, "Ada", day),
            (3, "ada", day.replace(day=28)),
            (4, None, day),
        ],
    )
    assert collect_sorted_rows(
        filter_by_sender_and_date(messages_df, "ada", day), "message_id"
    ) == [(1,)]
