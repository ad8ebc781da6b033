"""Tests for decoding mixed-format archives. Malformed and code-like records are synthetic."""

import json
import random

from dealmill.operators.decoding import (
    get_valid_deals,
    decode_records,
    get_rejected_records,
)
from dealmill.operators.profiling import infer_json_fields, profile_dataset
from tests.odd_tables import serialize_record
from tests.support import assert_rows, create_df, collect_sorted_rows

ENCODINGS = ("json", "ordered", "quoted", "dict")


def lines(spark, raw_lines):
    return create_df(spark, "n int, line string", enumerate(raw_lines))


def decode(spark, raw_lines, *columns: str) -> list[tuple]:
    deals_df = get_valid_deals(decode_records(lines(spark, raw_lines), "line"))
    return [row[1:] for row in collect_sorted_rows(deals_df, "n", *columns)]


def test_random_text_round_trips_through_all_encodings(spark):
    rng = random.Random(0)
    tokens = [
        "'",
        '"',
        "\\",
        "\\x41",
        "\\u0041",
        "\n",
        "\t",
        "\x00",
        "\x7f",
        "é",
        "€",
        "\U0001f600",
    ]
    tokens += ["None", "True", "u'", "5L", "), (", ": ", "}", "])", "$1", "/", " "]
    titles = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(400)]
    cases = [(encoding, title) for title in titles for encoding in ENCODINGS]
    raw_lines = [
        serialize_record({"title": title, "id": 1, "online": False, "url": None}, e)
        for e, title in cases
    ]
    assert decode(spark, raw_lines, "encoding", "title", "online") == [
        (*case, False) for case in cases
    ]


def test_decodes_python_2_literals(spark):
    cases = {
        "{u'id': 5000000000L, 'title': u'5L'}": ("dict", 5000000000, "5L"),
        r"{'id': -1, 'title': '\xe9€😀\101\a'}": ("dict", -1, "é€\U0001f600A\a"),
        r"{'id': 1, 'title': 'a\/b\q'}": ("dict", 1, r"a\/b\q"),
        '{"id": 1, "online": True, "title": "x"}': ("dict", 1, "x"),
        "{'id': 1, 'id': 2, 3: 4, 'extra': [(1, {2: None})], }": ("dict", 2, None),
        "\x0c OrderedDict([ ('id',1), ('title', u''), ])\t": ("ordered", 1, ""),
    }
    assert decode(spark, cases, "encoding", "id", "title") == list(cases.values())


def test_values_incompatible_with_schema_become_null(spark):
    columns = ("number_sold", "price", "online", "title")
    cases = [
        (("7", "2.5", True, "7"), (7, 2.5, True, "7")),
        ((7.0, 3, "true", 7), (7, 3.0, None, None)),
        ((7.5, "", 1, ["x"]), (None, None, None, None)),
        ((2**63, "NaN", None, {}), (None, None, None, None)),
        ((True, False, 0, True), (None, None, None, None)),
        ((str(2**63 - 1), 1e-7, False, ""), (2**63 - 1, 1e-7, False, "")),
    ]
    raw_lines = [
        serialize_record({"id": 1} | dict(zip(columns, inputs)), e)
        for inputs, _ in cases
        for e in ENCODINGS
    ]
    assert decode(spark, raw_lines, *columns) == [
        expected for _, expected in cases for _ in ENCODINGS
    ]


def test_code_is_rejected_without_being_executed(spark, tmp_path):
    injected_code = f"open({str(tmp_path / 'ran')!r}, 'w')"
    malformed_lines = [
        injected_code,
        f"{{'id': 1, 'title': {injected_code}}}",
        f"OrderedDict([('id', 1), ('title', {injected_code})])",
        json.dumps(f"OrderedDict([('id', 1)]) or {injected_code}"),
        "OrderedDict([('id', 1)]) + OrderedDict([('id', 2)])",
        "OrderedDict([('id', 1, 2)])",
        "{'id': 40 + 2}",
        "{'id': 1, 'online': true}",
        "{'id': 1} {'id': 2}",
        "{'id': 1 'title': 'x'}",
        '{"id": 1, "price": NaN}',
        '{"id": 1, "title": "cut',
        json.dumps('{"id": 1}'),
        "{'id': " + "[" * 5000 + "]" * 5000 + "}",
        "{1, 2}",
        "",
        None,
    ]
    lines_without_id = ["{}", '{"id": null}', "{'id': 'x'}", '{"ID": 1}']
    rejected_df = get_rejected_records(
        decode_records(lines(spark, malformed_lines + lines_without_id), "line")
    )
    expected = [(line, "unreadable") for line in malformed_lines] + [
        (line, "no id") for line in lines_without_id
    ]
    assert_rows(rejected_df.select("line", "reason"), expected)
    assert not (tmp_path / "ran").exists()


def test_long_records_are_not_truncated(spark):
    record = {"description": "é'\"\\ " * 100_000, "id": 1} | {
        f"extra{n}": n for n in range(5000)
    }
    raw_lines = [serialize_record(record, encoding) for encoding in ENCODINGS]
    assert decode(spark, raw_lines, "description") == [(record["description"],)] * 4


def test_schema_inference_uses_all_records(spark):
    raw_lines = [
        '{"whole": 1, "mixed": 1, "quoted": 1, "Whole": [], "void": null}'
    ] * 50 + [
        '{"mixed": 1.0, "quoted": "1", "huge": 9223372036854775808, "nested": {"a": 1}}',
        ' {"twice": "x", "twice": true, "whole": "x", "whole": null} ',
        "{'single': 1}",
        '{"cut": 1',
        '[{"listed": 1}]',
    ]
    expected = [
        ("whole", "bigint", 51, 50),
        ("mixed", "double", 51, 51),
        ("quoted", "string", 51, 51),
        ("Whole", "array", 50, 50),
        ("void", "string", 50, 0),
        ("huge", "double", 1, 1),
        ("nested", "struct", 1, 1),
        ("twice", "boolean", 1, 1),
    ]
    assert_rows(infer_json_fields(lines(spark, raw_lines), "line"), expected)


def test_profile_sample_is_independent_of_partitioning(spark):
    df = spark.range(100)
    assert collect_sorted_rows(
        profile_dataset(df.repartition(7)), "id"
    ) == collect_sorted_rows(profile_dataset(df), "id")
    assert collect_sorted_rows(profile_dataset(spark.range(2)), "id", "row_count") == [
        (0, 2),
        (1, 2),
    ]
