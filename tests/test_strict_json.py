"""Tests for strict JSON object parsing, using synthetic injection and malformed payloads."""

import pytest

from dealmill.operators import pages
from dealmill.operators.decoding import decode_records
from dealmill.operators.profiling import infer_json_fields
from dealmill.operators.subscriptions import parse_messages
from tests.support import assert_rows, at, create_df, collect_sorted_rows

INJECTION_SUFFIXES = [
    '],"closed":true} junk',
    '],"x":[1',
    ',{"_seal":"0"}]} junk',
    '],"values":[{},{"id":1}',
    ",{}",
    "]}",
]


@pytest.fixture(autouse=True)
def with_sparks_own_settings(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def responses(spark, *bodies: str):
    rows = [(n, "url", at("2024-02-16"), 200, body) for n, body in enumerate(bodies)]
    return create_df(spark, "feed_pages", rows)


def test_injected_suffix_cannot_escape_json_wrapper(spark):
    valid_json = '{"id":1,"name":"A","deals":[{"deal":{"id":1}}]}'
    payloads = [
        f" {valid_json}\n",
        *(valid_json + suffix for suffix in INJECTION_SUFFIXES),
    ]
    verdicts = collect_sorted_rows(
        pages.classify_pages(responses(spark, *payloads)), "response_id", "verdict"
    )
    assert verdicts == list(
        enumerate(["usable"] + ["bad_json"] * len(INJECTION_SUFFIXES))
    )
    assert collect_sorted_rows(
        pages.flatten_deals(responses(spark, *payloads)), "response_id"
    ) == [(0,)]

    messages = create_df(
        spark, "topic_messages", [{"payload": payload} for payload in payloads]
    )
    assert collect_sorted_rows(
        decode_records(messages, "payload").filter("id = 1"), "payload"
    ) == [(payloads[0],)]
    assert collect_sorted_rows(
        parse_messages(messages).filter("full_name = 'A'"), "payload"
    ) == [(payloads[0],)]
    assert set(
        collect_sorted_rows(infer_json_fields(messages, "payload"), "present")
    ) == {(1,)}


def test_page_parsing_tolerates_duplicate_keys_and_type_mismatches(spark):
    responses_df = responses(
        spark,
        '{"deals":[{"deal":{"id":1,"price":"x","a":1,"a":2}},{"deal":{"id":2,"price":2.5}}]}',
        '{"query":{"total":9},"deals":[7,{"deal":{"id":0,"id":3,"short_title":"\\"s\\\\"}}]}',
        '{"query":{"total":{"a":1,"a":2}},"deals":["{\\"deal\\":{}}",{"deal":"{}"},{"deal":{}}]}',
    )
    expected_verdicts = [
        (0, "usable", 2, None),
        (1, "usable", 1, 9),
        (2, "usable", 1, None),
    ]
    assert_rows(pages.classify_pages(responses_df), expected_verdicts)
    assert collect_sorted_rows(
        pages.flatten_deals(responses_df),
        "response_id",
        "entry_no",
        "id",
        "price",
        "title",
    ) == [
        (0, 1, 1, None, None),
        (0, 2, 2, 2.5, None),
        (1, 2, 3, None, '"s\\'),
        (2, 3, None, None, None),
    ]


def test_line_parsing_tolerates_nested_duplicate_keys(spark):
    nested = '{"a":1,"a":2}'
    line = '{"id":"x","id":2,"name":"A","subscribed_to":["b"],'
    line += f'"title":{nested},"timestamp":[{nested}]}}'
    messages = create_df(spark, "topic_messages", [{"payload": line}])
    expected_types = {"id": "bigint", "title": "struct", "name": "string"}
    expected_types |= {"subscribed_to": "array", "timestamp": "array"}
    assert (
        dict(
            collect_sorted_rows(
                infer_json_fields(messages, "payload"), "field_name", "field_type"
            )
        )
        == expected_types
    )
    assert collect_sorted_rows(
        parse_messages(messages), "full_name", "subscribed_to"
    ) == [("A", ["b"])]
    assert collect_sorted_rows(
        decode_records(messages, "payload"), "encoding", "id", "title"
    ) == [("json", 2, None)]


def test_parses_category_feed(spark):
    entries = (
        '{"slug":"a","name":"A"}',
        '{"slug":"b"}',
        '{"slug":"b","parent_slug":"a"}',
        "{}",
        "7",
    )
    body = (
        '{"categories":['
        + ",".join(f'{{"category":{entry}}}' for entry in entries)
        + "]}"
    )
    categories_df = pages.parse_feed_categories(responses(spark, body, body[:-1], None))
    assert_rows(categories_df, [("a", None, "A"), ("b", "a", None)])


def test_infers_field_types_from_literal_syntax(spark):
    line = '{"a":1,"b":1.0,"c":-1e999,"d":99999999999999999999,"e":"1","f":"{}","g":true,"h":null}'
    fields = infer_json_fields(create_df(spark, "line string", [(line,)]), "line")
    expected_types = [
        "bigint",
        *["double"] * 3,
        "string",
        "string",
        "boolean",
        "string",
    ]
    assert collect_sorted_rows(fields, "field_name", "field_type") == list(
        zip("abcdefgh", expected_types)
    )
