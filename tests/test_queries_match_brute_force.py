"""Check queries with no SQL equivalent against plain Python references or their error bounds."""

import bisect
import datetime
import json
import math
from collections import Counter

from dealmill.operators.trends import TIMELINE_PHRASES
from dealmill.queries import (
    activity,
    catalogue,
    cleaning,
    feed,
    pricing,
    query_tables,
    streams,
)
from dealmill.schemas import CLEAN_DEAL_SCHEMA, DECODED_DEAL_SCHEMA, WIDE_DEAL_SCHEMA
from tests.brute_force import (
    cleaned,
    decode_rows,
    group_rows,
    fetch_sql_rows,
    stripped,
    table,
    values,
)
from tests.support import assert_rows, collect_records, collect_sorted_rows


def load_archived_deals(data_dir: str) -> list[dict]:
    return [
        cleaned(deal)
        for deal in decode_rows(table(data_dir, "archive_lines"), "raw_line")
    ]


def test_decode_mixed_records(spark, any_dir):
    deals = decode_rows(table(any_dir, "archive_lines"), "raw_line")
    assert {deal["encoding"] for deal in deals} == {"json", "ordered", "quoted", "dict"}
    expected = map(values("line_id", "encoding", *DECODED_DEAL_SCHEMA), deals)
    assert_rows(cleaning.decode_mixed_records(spark, any_dir), expected)


def test_index_exports_in_batch_and_streaming(spark, any_dir):
    deals = map(stripped, decode_rows(table(any_dir, "index_hits"), "message"))
    expected = list(map(values("index_name", "hit_id", *DECODED_DEAL_SCHEMA), deals))
    assert_rows(cleaning.merge_index_exports(spark, any_dir), expected)
    assert_rows(streams.stream_clean_republish(spark, any_dir), expected)


def test_archive_to_query_tables(spark, any_dir):
    deals = load_archived_deals(any_dir)
    provider_cols = ("provider_name", "category", "number_sold")
    expected = []
    for table_name, key_cols, rows in [
        ("deals_by_price", ("price", "discount_percentage", "category"), deals),
        ("deals_by_discount", ("discount_percentage", "price"), deals),
        (
            "provider_by_category",
            provider_cols[:2],
            [deal for deal in deals if deal["provider_name"]],
        ),
    ]:
        for group in group_rows(rows, *key_cols):
            latest = max(
                group, key=values("ingested_at", "updated_at", "id", "line_id")
            )
            if table_name == "provider_by_category":
                null_cols = [
                    c
                    for c in CLEAN_DEAL_SCHEMA
                    if c not in provider_cols and not c.startswith("merchant_")
                ]
                latest = latest | dict.fromkeys(null_cols)
            expected.append(
                (table_name, *values("line_id", *CLEAN_DEAL_SCHEMA)(latest))
            )
    assert_rows(query_tables.archive_to_query_tables(spark, any_dir), expected)


def test_refresh_batch_view(spark, any_dir):
    last_day = max(
        line["ingested_at"] for line in table(any_dir, "archive_lines")
    ).date()
    expected = []
    for lines in group_rows(load_archived_deals(any_dir), "id", "updated_at"):
        last_day_flags = {line["ingested_at"].date() == last_day for line in lines}
        outcome = (
            "replaced"
            if len(last_day_flags) == 2
            else "inserted" if True in last_day_flags else "kept"
        )
        latest = max(lines, key=values("ingested_at", "line_id"))
        expected.append((*values(*CLEAN_DEAL_SCHEMA, "line_id")(latest), outcome))
    assert {row[-1] for row in expected} == {"inserted", "replaced", "kept"}
    assert_rows(catalogue.refresh_batch_view(spark, any_dir), expected)


def test_unified_catalogue(spark, any_dir):
    index_deals = map(cleaned, decode_rows(table(any_dir, "index_hits"), "message"))
    sources = [
        ("index", index_deals, ("index_name", "hit_id")),
        ("archive", load_archived_deals(any_dir), ("ingested_at", "line_id")),
        (
            "topic",
            fetch_sql_rows(any_dir, "conform_deals"),
            ("ingested_at", "message_id"),
        ),
    ]
    records = [
        deal
        | {
            "source": source,
            "rank": (deal["updated_at"], priority, *values(*order_cols)(deal)),
        }
        for priority, (source, deals, order_cols) in enumerate(sources)
        for deal in deals
    ]
    expected = [
        (
            *values(*CLEAN_DEAL_SCHEMA, "source")(max(versions, key=values("rank"))),
            sorted({version["source"] for version in versions}),
        )
        for versions in group_rows(records, "id")
    ]
    assert_rows(catalogue.unified_catalogue(spark, any_dir), expected)


def test_feed_to_catalogue(spark, any_dir):
    requested_urls = {
        f"{message['payload'].split(' => ')[1]};page={page}"
        for message in fetch_sql_rows(any_dir, "plan_page_fetches")
        for page in message["pages"]
    }
    responses = fetch_sql_rows(any_dir, "latest_responses")
    fetched_at = {
        r["response_id"]: r["fetched_at"]
        for r in responses
        if r["url"] in requested_urls
    }
    entries = [
        cleaned(entry) | {"fetched_at": fetched_at[entry["response_id"]]}
        for entry in fetch_sql_rows(any_dir, "flatten_deals")
        if entry["response_id"] in fetched_at and entry["id"] is not None
    ]
    recency_key = values("updated_at", "fetched_at", "response_id", "entry_no")
    expected = [
        values(*CLEAN_DEAL_SCHEMA)(max(versions, key=recency_key))
        for versions in group_rows(entries, "id")
    ]
    assert expected
    assert_rows(feed.feed_to_catalogue(spark, any_dir), expected)


def test_infer_json_schema(spark, any_dir):
    spark_types = {
        int: "bigint",
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "struct",
    }
    values_by_field: dict[str, list] = {}
    for line in table(any_dir, "archive_lines"):
        try:
            record = json.loads(line["raw_line"])
        except ValueError:
            continue
        for field, value in record.items() if isinstance(record, dict) else ():
            values_by_field.setdefault(field, []).append(value)
    expected = []
    for field, field_values in values_by_field.items():
        non_null_types = [type(value) for value in field_values if value is not None]
        distinct_types = (
            {float} if set(non_null_types) == {int, float} else set(non_null_types)
        )
        inferred_type = (
            spark_types.get(distinct_types.pop(), "string")
            if len(distinct_types) == 1
            else "string"
        )
        expected.append((field, inferred_type, len(field_values), len(non_null_types)))
    assert_rows(cleaning.infer_json_schema(spark, any_dir), expected)


def test_encode_messages_round_trip(spark, any_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    deals = table(any_dir, "wide_deals")
    deals_by_message_id = {deal["message_id"]: deal for deal in deals}
    messages = collect_records(cleaning.encode_messages(spark, any_dir))
    assert len(messages) == len(deals)
    for message in messages:
        deal = deals_by_message_id[message["message_id"]]
        assert "\n" not in message["payload"]
        assert message["message_key"] == (
            None if deal["id"] is None else str(deal["id"])
        )
        payload_items = list(json.loads(message["payload"]).items())
        assert payload_items == [
            (name, nullify_non_finite(deal[name])) for name in WIDE_DEAL_SCHEMA
        ]


def test_profile_dataset(spark, any_dir):
    lines = {
        line["line_id"]: line["raw_line"] for line in table(any_dir, "archive_lines")
    }
    sample = collect_sorted_rows(cleaning.profile_dataset(spark, any_dir))
    assert len({line_id for line_id, *_ in sample}) == 5
    for line_id, raw_line, row_count, partition_count in sample:
        assert (raw_line, row_count) == (
            lines[line_id],
            len(lines),
        ) and partition_count >= 1


def test_purchase_timeline(spark, any_dir):
    timeline = activity.purchase_timeline(spark, any_dir).toArrow()
    expected = [
        tuple(row.values()) for row in fetch_sql_rows(any_dir, "newest_purchases")
    ]
    assert_rows(timeline.drop_columns("comment"), expected)
    for categories_text, comment in collect_sorted_rows(
        timeline, "categories_text", "comment"
    ):
        assert comment in [phrase + categories_text for phrase in TIMELINE_PHRASES]


def test_category_reach_is_within_five_percent(spark, any_dir):
    names_by_bucket: dict[tuple, list] = {}
    for mention in fetch_sql_rows(any_dir, "explode_subscriptions"):
        minute = mention["event_time"].replace(second=0)
        for bucket in [("minute", minute), ("hour", minute.replace(minute=0))]:
            names_by_bucket.setdefault((*bucket, mention["category"]), []).append(
                mention["full_name"]
            )
    estimates = collect_sorted_rows(activity.approx_category_reach(spark, any_dir))
    assert sorted(row[:3] for row in estimates) == sorted(names_by_bucket)
    for *bucket, mentions, reach in estimates:
        exact_reach = len(set(names_by_bucket[tuple(bucket)]))
        assert mentions == len(names_by_bucket[tuple(bucket)])
        assert reach >= 1 and abs(reach - exact_reach) <= max(3, 0.05 * exact_reach)


def test_price_quantiles_are_within_one_percent(spark, any_dir):
    priced_deals = [
        deal for deal in fetch_sql_rows(any_dir, "current_deals") if deal["price"] > 0
    ]
    prices_by_category = {
        g[0]["category"]: sorted(deal["price"] for deal in g)
        for g in group_rows(priced_deals, "category")
    }
    estimates = collect_sorted_rows(pricing.approx_price_quantiles(spark, any_dir))
    assert {row[:2] for row in estimates} == {
        (name, len(prices)) for name, prices in prices_by_category.items()
    }
    for category, count, *quantiles in estimates:
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = prices_by_category[category].index(price) + 1
            max_rank = bisect.bisect_right(prices_by_category[category], price)
            tolerance = 0.01 * count + 1
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_trending_categories_drop_only_late_events(spark, any_dir):
    total_counts = Counter()
    on_time_counts = Counter()
    events = sorted(
        fetch_sql_rows(any_dir, "valid_events"), key=values("event_time"), reverse=True
    )
    max_event_time = datetime.datetime.min
    for event in sorted(events, key=values("received_at")):
        event_time = event["event_time"]
        max_event_time = max(max_event_time, event_time)
        window = event_time.replace(second=event_time.second - event_time.second % 3)
        keys = [(window, category) for category in event["mentioned"]]
        total_counts.update(keys)
        on_time_counts.update(
            keys if max_event_time - event_time < datetime.timedelta(seconds=30) else []
        )
    rows = collect_sorted_rows(streams.stream_trending_categories(spark, any_dir))
    actual_counts = Counter(
        {(window, category): mentions for window, category, mentions in rows}
    )
    assert len(actual_counts) == len(rows) and min(actual_counts.values()) > 0
    assert on_time_counts <= actual_counts <= total_counts
