"""Tests for crawl planning, fetching and flattening. URLs and malformed pages are synthetic."""

import json

from dealmill.operators import crawl, pages
from dealmill.operators.decoding import decode_messages
from dealmill.plans import crawl as jobs
from dealmill.schemas import MERCHANT_SCHEMA, WIDE_DEAL_SCHEMA
from dealmill.sources.archive import RawArchive
from dealmill.sources.feed import RecordedFeed
from dealmill.sources.files import AppendLog, read_json_lines
from dealmill.sources.topics import FolderTopic
from tests.support import assert_rows, at, create_df, collect_sorted_rows

CATEGORIES = [
    ("product", None, None),
    *[(slug, "product", None) for slug in "abcde"],
    ("x", "other", None),
]


def responses(spark, *url_body_pairs):
    rows = [
        (
            index,
            url,
            at("2024-02-16 08:00:00"),
            200,
            body if isinstance(body, str) else json.dumps(body),
        )
        for index, (url, body) in enumerate(url_body_pairs)
    ]
    return create_df(spark, "feed_pages", rows)


def make_probe_response(slug: str, total) -> tuple:
    return f"feed;category_slug={slug}", {"query": {"total": total}}


def page(url: str, *deals: dict) -> tuple:
    return url, {"deals": [{"deal": deal} for deal in deals]}


def test_planned_messages_cover_every_page_once(spark, tmp_path):
    probes_df = responses(
        spark,
        make_probe_response("a", 0),
        make_probe_response("b", 1),
        make_probe_response("c", 100),
        make_probe_response("e", 250),
        make_probe_response("product", 5),
    )
    topic = FolderTopic(spark, str(tmp_path))
    plan_df = jobs.plan_crawl(
        probes_df, create_df(spark, "categories", CATEGORIES), topic
    )
    assert collect_sorted_rows(
        plan_df.filter("chunk_no = 2"), "partition_key", "payload"
    ) == [
        (0, "2024-02-16T08:00:00 => feed;category_slug=e => [11, 12]"),
        (2, "2024-02-16T08:00:00 => feed;category_slug=c => [11]"),
    ]
    page_counts = {"b": 10, "c": 11, "e": 12}
    expected_urls = [
        (f"feed;category_slug={slug};page={n + 1}",)
        for slug, page_count in page_counts.items()
        for n in range(page_count)
    ]
    assert_rows(
        crawl.expand_fetch_messages(topic.read()).select("page_url"), expected_urls
    )
    assert set(collect_sorted_rows(topic.read(), "message_key")) == {
        ("0",),
        ("1",),
        ("2",),
    }


def test_selected_slugs_keep_partition_key_and_last_crawl_time(spark):
    targets_df = crawl.crawl_targets(
        create_df(spark, "categories", CATEGORIES), ["b", "d", "product"]
    )
    assert_rows(targets_df, [("b", 1), ("d", 3)])
    crawl_history = [
        ("b", at("2024-02-15")),
        ("b", at("2024-02-16 08:00:00")),
        ("a", at("2024-02-17")),
    ]
    last_crawls_df = crawl.latest_visits(
        create_df(spark, "category string, ingested_at timestamp", crawl_history)
    )
    expected = [
        ("feed;per_page=100;category_slug=b;updated_after=2024-02-16T08:00:00",),
        ("feed;per_page=100;category_slug=d",),
    ]
    assert_rows(crawl.probe_urls(targets_df, "feed", last_crawls_df), expected)


def test_probes_with_invalid_totals_are_quarantined(spark, tmp_path):
    probes_df = responses(
        spark,
        make_probe_response("a", 0),
        make_probe_response("b", 1),
        make_probe_response("c", 10**15),
        make_probe_response("d", "many"),
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = AppendLog(spark, f"{tmp_path}/rejects")
    jobs.plan_crawl(
        probes_df,
        create_df(spark, "categories", CATEGORIES),
        topic,
        quarantine=quarantine,
    )
    assert collect_sorted_rows(quarantine.read(), "slug", "reported_total") == [
        ("c", 10**15),
        ("d", None),
    ]


def test_page_body_must_be_a_single_valid_json_object(spark):
    valid_body = (
        '{"query": {"total": 7}, "deals": [null, {"deal": {}}, {"deal": []}, 5]}'
    )
    cases = {
        f" {valid_body}\n": ("usable", 1, 7),
        valid_body.replace(', {"deal": []}, 5', ""): ("usable", 1, 7),
        valid_body[:-1]: ("bad_json", 0, None),
        valid_body + valid_body: ("bad_json", 0, None),
        f"{valid_body},{valid_body}": ("bad_json", 0, None),
        valid_body + "]}": ("bad_json", 0, None),
        f"[{valid_body}]": ("bad_json", 0, None),
        valid_body.replace('"', "'"): ("bad_json", 0, None),
        "null": ("bad_json", 0, None),
        valid_body.replace("deals", "Deals"): ("empty", 0, 7),
        '{"query": {"total": "7"}, "deals": {"deal": {}}}': ("empty", 0, None),
        '{"query": [], "deals": "[{\\"deal\\": {}}]"}': ("empty", 0, None),
    }
    classified_rows = collect_sorted_rows(
        pages.classify_pages(responses(spark, *[("u", body) for body in cases]))
    )
    assert dict(zip(cases, (row[1:] for row in classified_rows))) == cases


def test_type_mismatch_does_not_affect_other_fields(spark):
    merchant = {"id": 0, "name": None, "latitude": 35, "longitude": -0.0}
    malformed_deal = {
        "id": [1, 2],
        "price": {"x": 1},
        "online": "maybe",
        "short_title": "kept",
        "merchant": merchant,
    }
    flattened_df = pages.flatten_deals(
        responses(spark, page("u", malformed_deal, {"id": 2**63 - 1, "merchant": []}))
    )
    columns = (
        "entry_no",
        "id",
        "price",
        "title",
        "merchant_id",
        "merchant_latitude",
        "merchant_longitude",
    )
    assert collect_sorted_rows(flattened_df, *columns) == [
        (1, None, None, "kept", 0, "35.0", ""),
        (2, 2**63 - 1, None, None, None, "", ""),
    ]


def test_published_messages_match_crawled_deals(spark, tmp_path):
    feed = RecordedFeed(
        responses(
            spark, page("f;page=1", {"id": 1, "price": 2.5}, {}), ("f;page=2", "{")
        )
    )
    messages_df = create_df(
        spark,
        "message_id bigint, payload string",
        [(1, "t => f => [1, 2, 3, 1]"), (2, "junk")],
    )
    topic = FolderTopic(spark, str(tmp_path))
    deals_df = jobs.crawl_to_topic(messages_df, feed, topic)
    assert collect_sorted_rows(deals_df, "slot", "entry_no", "id") == [
        (1, 1, 1),
        (1, 2, None),
        (4, 1, 1),
        (4, 2, None),
    ]
    assert collect_sorted_rows(
        decode_messages(topic.read()), *WIDE_DEAL_SCHEMA
    ) == collect_sorted_rows(deals_df, *WIDE_DEAL_SCHEMA)
    assert all(
        list(json.loads(payload)) == list(WIDE_DEAL_SCHEMA)
        for (payload,) in collect_sorted_rows(topic.read(), "payload")
    )


def test_each_crawl_appends_files_for_selected_categories(spark, tmp_path):
    deals = [
        {"id": n, "category_slug": slug, "merchant": {"id": n}}
        for n, slug in enumerate(["x", "a", "other"])
    ]
    responses_df = responses(spark, page("u", *deals))
    categories_df = create_df(spark, "categories", CATEGORIES)
    jobs.crawl_to_category_files(responses_df, categories_df, str(tmp_path))
    stored_df = jobs.crawl_to_category_files(
        responses_df, categories_df, str(tmp_path), focus=["other"]
    )
    assert collect_sorted_rows(stored_df, "id", "category", "sub_category") == [
        (0, "other", "x"),
        (1, "product", "a"),
    ]
    assert {partition_dir.name for partition_dir in tmp_path.glob("deals/*=*")} == {
        "folder=other",
        "folder=product",
    }
    merchants_df = read_json_lines(spark, str(tmp_path / "merchants")).select(
        *MERCHANT_SCHEMA
    )
    assert_rows(merchants_df, [(merchant_id, *[""] * 11) for merchant_id in (1, None)])


def test_repeated_crawl_leaves_catalogue_unchanged(spark, tmp_path):
    latest_deal = {
        "id": 1,
        "description": "<b>new</b>",
        "updated_at": "2024-02-02T00:00:00Z",
    }
    responses_df = responses(
        spark,
        make_probe_response("a", 5),
        page("feed;category_slug=a;page=1", latest_deal, {"id": None}),
        page(
            "feed;category_slug=a;page=2",
            {"id": 1, "updated_at": "2024-02-01T00:00:00Z"},
        ),
        page("feed;category_slug=a;page=11", {"id": 2}),
    )
    archive = RawArchive(spark, str(tmp_path / "history"), str(tmp_path / "cached"))
    pipeline_args = (
        RecordedFeed(responses_df),
        FolderTopic(spark, str(tmp_path / "topic")),
        archive,
        str(tmp_path / "deals"),
    )
    for run_number in (1, 2):
        catalogue_df = jobs.feed_to_catalogue(
            responses_df, create_df(spark, "categories", CATEGORIES), *pipeline_args
        )
        assert collect_sorted_rows(catalogue_df, "id", "description", "category") == [
            (1, "new", "invalid category")
        ]
        assert archive.history().count() == 3 * run_number
