"""Edge-case tests for the column functions. The malformed HTML is synthetic."""

import datetime
import math
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from dealmill.functions import geo, numbers, text, times
from tests import brute_force
from tests.support import at, create_df, collect_records


def apply_column_function(spark, function, data_type: str, inputs) -> list:
    df = create_df(spark, f"n int, value {data_type}", enumerate(inputs)).orderBy("n")
    return [
        row["out"]
        for row in collect_records(df.select(function(col("value")).alias("out")))
    ]


def assert_function_outputs(spark, function, data_type: str, cases: dict) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_strip_html(spark):
    cases = {
        None: "",
        "<p>a</p><p>b</p>": "ab",
        "1 < 2 > 0": "1 < 2 > 0",
        "x &amp; y": "x &amp; y",
        '<a title="x>y">z</a>': "z",
        "a<SCRIPT\ntype='x'>1<2</script >b<style>p{}</STYLE>c": "abc",
        "<!-- <b> -->a<!-- open>b": "ab",
        "<script>open": "open",
        "<scripture>a</script>": "a",
        "cut <a href='x": "cut <a href='x",
        "<<b>i>": "<i>",
        "<é>": "<é>",
    }
    assert_function_outputs(spark, text.strip_html, "string", cases)


@pytest.mark.parametrize("long_text_bytes", [0, 1024])
def test_strip_html_matches_reference_implementation(
    spark, monkeypatch, long_text_bytes
):
    monkeypatch.setattr(text, "_LONG_TEXT_BYTES", long_text_bytes)
    tokens = [
        *"<>'\"a \n/\0me-",
        "<b",
        "<!--",
        "-->",
        "<script>",
        "</script>",
        "<style ",
        "</STYLE >",
    ]
    rng = random.Random(0)
    pages = ["".join(rng.choices(tokens, k=rng.randrange(24))) for _ in range(20_000)]
    assert apply_column_function(spark, text.strip_html, "string", pages) == list(
        map(brute_force.strip_html, pages)
    )


def test_strip_html_does_not_truncate_long_input(spark):
    long_tag = "<a " + "x='1' " * 200_000
    pages = [f"{long_tag}>kept", f"{long_tag}cut", "<b>x</b>" * 100_000]
    assert apply_column_function(spark, text.strip_html, "string", pages) == [
        "kept",
        pages[1],
        "x" * 100_000,
    ]


def test_strip_html_is_not_quadratic_on_unclosed_tags(spark):
    pages = ["<a " * 500_000, "<!--" * 500_000, "<script>x<!-- >y<STYLE>" * 200_000]
    assert apply_column_function(spark, text.strip_html, "string", pages) == [
        *pages[:2],
        "xy" * 200_000,
    ]


def test_strip_html_is_linear_with_quoted_or_preceding_closing_delimiters(spark):
    def make_pages(repeats: int) -> list[str]:
        unclosed_tags = ["<a " * repeats, "<a 'x' " * repeats, "<a \"'" * repeats]
        quoted_pages = [
            tags + suffix for tags in unclosed_tags for suffix in ("'>", '">')
        ]
        return [
            *quoted_pages,
            "-->" + "<!--" * repeats,
            "</script>" + "<script " * repeats,
        ]

    assert apply_column_function(
        spark, text.strip_html, "string", make_pages(400)
    ) == list(map(brute_force.strip_html, make_pages(400)))
    start_time = time.monotonic()
    assert (
        apply_column_function(spark, text.strip_html, "string", make_pages(350_000))[:2]
        == make_pages(350_000)[:2]
    )
    assert time.monotonic() - start_time < 60


def test_parse_feed_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_inputs = [
        "2024-02-30T00:00:00Z",
        "2024-02-16T24:00:00Z",
        "2024-02-16T23:59:60Z",
        "2024-02-16T08:00:00",
        "2024-02-16T08:00:00Z\n",
        " 2024-02-16T08:00:00Z",
        "2024-2-16T08:00:00Z",
        "2024-02-16T8:00:00 Z",
        "2024-02-16T08:00:0.Z",
        "2024-02-16T08:00:0 Z",
        "+024-02-16T08:00:00Z",
        "2024-02-16 08:00:00Z",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    cases = {"2024-02-29T08:00:01Z": at("2024-02-29 08:00:01")} | dict.fromkeys(
        invalid_inputs
    )
    assert_function_outputs(spark, times.parse_feed_time, "string", cases)


def test_parse_compact_time_requires_valid_14_digit_timestamp(spark):
    invalid_inputs = [
        20230229000000,
        20241301000000,
        20240101240000,
        20240101006000,
        20240101000060,
    ]
    invalid_inputs += [
        20240100000000,
        19000229000000,
        9990101000000,
        100000101000000,
        -20240101000000,
        0,
    ]
    cases = {
        20160216232746: at("2016-02-16 23:27:46"),
        20000229000000: at("2000-02-29"),
    }
    assert_function_outputs(
        spark,
        times.parse_compact_time,
        "bigint",
        cases | dict.fromkeys([*invalid_inputs, 2**63 - 1, None]),
    )


@pytest.mark.parametrize(
    ("spell", "pattern"),
    [
        (times.iso_time, "%Y-%m-%dT%H:%M:%S"),
        (times.display_time, "%H:%M:%S %Y-%m-%d"),
        (times.compact_time, "%Y%m%d%H%M%S"),
        (times.utc_date, "%Y-%m-%d"),
    ],
)
def test_timestamps_are_formatted_in_utc(spark, spell, pattern):
    # The last two fall in the session time zone's daylight saving gap and overlap.
    timestamps = [
        "2016-02-16 23:27:46.9",
        "1969-12-31 23:59:59.5",
        "2024-09-29 03:00",
        "2024-04-06 14:10",
    ]
    formatted = apply_column_function(spark, spell, "timestamp", map(at, timestamps))
    assert list(map(str, formatted)) == [at(ts).strftime(pattern) for ts in timestamps]


def test_buckets_are_aligned_to_the_epoch(spark):
    start = at("2024-02-28 23:59:57")
    cases = {start + datetime.timedelta(seconds=offset): start for offset in (0, 2.999)}
    cases[at("2024-02-29")] = at("2024-02-29")
    assert_function_outputs(
        spark, lambda ts: times.bucket_start(ts, 3), "timestamp", cases
    )


def test_uuid_time(spark):
    uuid_v1 = "e26c4500-d504-11e5-8000-000000000000"
    cases = {
        uuid_v1: at("2016-02-16 23:27:46"),
        uuid_v1.upper(): at("2016-02-16 23:27:46"),
        "00004e1f-0000-1000-8000-000000000000": at("1582-10-15 00:00:00.001"),
    }
    invalid_inputs = [
        uuid_v1.replace("-11e5", "-41e5"),
        uuid_v1[:-1],
        f"{uuid_v1}\n",
        "z" * 36,
        None,
    ]
    assert_function_outputs(
        spark, times.uuid_time, "string", cases | dict.fromkeys(invalid_inputs)
    )


def test_decimal_text_avoids_scientific_notation(spark):
    doubles = [35.0, -97.25, 0.0001, -0.00012345, 1e-12, 12345678.0, 1e20]
    expected = [format(Decimal(repr(number)), "f") for number in doubles[:-1]] + [
        f"{10**20}.0"
    ]
    assert (
        apply_column_function(spark, numbers.decimal_text, "double", doubles)
        == expected
    )


def test_invalid_decimals_and_non_finite_values_become_null(spark):
    invalid_inputs = [
        "",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1,5",
        "1 2",
        ".",
        "-",
        None,
    ]
    cases = {" -1.5 ": -1.5, "7": 7.0, ".5": 0.5, "1e-05": 1e-05} | dict.fromkeys(
        invalid_inputs
    )
    assert_function_outputs(spark, numbers.parse_decimal, "string", cases)
    assert apply_column_function(
        spark, numbers.finite, "double", [1.0, math.nan, -math.inf]
    ) == [1.0, None, None]


def test_formats_prices_discounts_and_lists(spark):
    assert_function_outputs(
        spark, text.price_text, "double", {4.0: "$4.00", 1234.5: "$1234.50"}
    )
    assert_function_outputs(
        spark,
        text.discount_text,
        "double",
        {0.7: "70.00%", 0.07: "7.00%", 1.0: "100.00%"},
    )
    lists = [[], ["A"], ["A", "B"], ["A", "B, b", "C"]]
    formatted = apply_column_function(spark, text.spoken_list, "array<string>", lists)
    assert formatted == ["", "A", "A, and B", "A, B, b, and C"]


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    def compute_distance(coords):
        start = geo.to_cartesian(coords[0], coords[1])
        end = geo.to_cartesian(coords[2], coords[3])
        return geo.chord_to_great_circle_km(
            geo.euclidean_norm([a - b for a, b in zip(start, end)])
        )

    point_pairs = [
        [10.0, 5.0, 11.0, 5.0],
        [0.0, 179.5, 0.0, -179.5],
        [89.5, 0.0, 89.5, 180.0],
    ]
    one_degree_km = pytest.approx(math.radians(geo.EARTH_RADIUS_KM))
    assert (
        apply_column_function(spark, compute_distance, "array<double>", point_pairs)
        == [one_degree_km] * 3
    )
