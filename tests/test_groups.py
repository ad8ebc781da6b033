"""Tests that skew-safe joins and windows match naive results and split hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealmill.operators.groups import (
    HOT_ROWS_SETTING,
    Groups,
    fits_broadcast,
    join_lookup_table,
)
from dealmill.operators.ranking import deduplicate_by_key, top_n_per_group, top_n_rows
from dealmill.session import settings
from tests.support import LARGE_SCALE_CONF, assert_rows, create_df, collect_sorted_rows

draw = random.Random(0)
ROWS = [
    (
        draw.choice(["hot"] * 20 + [None] * 5 + list("abcdefghijklmnopqrstuvwxyz")),
        n,
        draw.randrange(500),
    )
    for n in range(300)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "key string, time int, value int", ROWS).repartition(5)


def test_row_numbers_per_group(rows, either_plan):
    def get_row_number(row) -> int:
        return sum(o[0] == row[0] and (-o[2], o[1]) <= (-row[2], row[1]) for o in ROWS)

    numbered_df = Groups.measure(rows, "key").number(rows, ["-value", "time"])
    assert_rows(numbered_df, [(*row, get_row_number(row)) for row in ROWS])


@pytest.mark.parametrize(("leading", "sign"), [("value", 1), ("-value", -1)])
def test_row_numbers_in_both_sort_directions(spark, either_plan, leading, sign):
    tied_rows = [(key, time, value % 7 or None) for key, time, value in ROWS]

    def get_row_number(row, sign: int) -> int:
        sort_key = (sign * (row[2] or 0), row[1])
        return sum(
            o[0] == row[0] and (sign * (o[2] or 0), o[1]) <= sort_key for o in tied_rows
        )

    df = create_df(spark, "key string, time int, value int", tied_rows).repartition(5)
    numbered_df = Groups.measure(df, "key").number_both_ways(
        df, [leading, "time"], "one", "other"
    )
    assert_rows(
        numbered_df,
        [
            (*row, get_row_number(row, sign), get_row_number(row, -sign))
            for row in tied_rows
        ],
    )


def test_global_row_numbers(rows, either_plan):
    assert_rows(
        Groups.measure(rows).number(rows, ["time"]),
        [(*row, row[1] + 1) for row in ROWS],
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_min(rows, either_plan, include_current):
    def get_running_min(key, time):
        return min(
            (v for k, t, v in ROWS if k == key and t < time + include_current),
            default=None,
        )

    groups = Groups.measure(rows, "key")
    result_df = groups.running(
        rows, ["time"], "lowest", F.min, col("value"), include_current
    )
    assert_rows(result_df, [(*row, get_running_min(*row[:2])) for row in ROWS])


@pytest.mark.parametrize(("along", "strict"), [("time", False), ("-time", True)])
def test_as_of_join(spark, rows, either_plan, along, strict):
    probe_rows = (
        [(key, time) for key, time, _ in ROWS[::3]]
        + [("hot", 150)] * 30
        + [("unknown", 5)]
    )

    def get_max_as_of(key, time):
        in_range = (
            v for k, t, v in ROWS if k == key and (t > time if strict else t <= time)
        )
        return max(in_range, default=None)

    probes_df = create_df(spark, "key string, time int", probe_rows)
    result_df = Groups.measure(rows, "key").as_of(
        probes_df, rows, along, "value", F.max, strict
    )
    assert_rows(result_df, [(*probe, get_max_as_of(*probe)) for probe in probe_rows])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, rows, either_plan, how):
    lookup_df = create_df(
        spark,
        "key string, name string",
        [("hot", "H"), ("hot", "h"), ("a", "A"), (None, "N")],
    )
    assert_rows(
        join_lookup_table(rows, lookup_df, ["key"], ["time"], how),
        collect_sorted_rows(rows.join(lookup_df, "key", how)),
    )


def test_salted_join_matches_int_and_bigint_keys(spark):
    df = create_df(spark, "key int, n int", [(1, n) for n in range(50)])
    lookup_df = create_df(spark, "key bigint, name string", [(1, "one")])
    with settings(spark, LARGE_SCALE_CONF):
        assert Groups.measure(df, "key").join(df, lookup_df, ["n"]).count() == 50


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) as key", "id as time")
    lookup_df = df.select("key").distinct()
    skew_conf = LARGE_SCALE_CONF | {
        HOT_ROWS_SETTING: "500",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, skew_conf):
        groups = Groups.measure(df, "key")
        assert len(groups.hot) == 1
        for result_df in (
            groups.join(df, lookup_df, ["time"]),
            groups.number(df, ["time"]),
            groups.running(df, ["time"], "first", F.min, col("time")),
        ):
            partition_sizes = result_df.rdd.glom().map(len).collect()
            assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_detects_hot_keys_with_default_threshold(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id % 10) as key")
        assert len(Groups.measure(df, "key").hot) == 1
        assert not Groups.measure(df.limit(30_000), "key").hot


def test_broadcast_check_counts_bytes_not_rows(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(40).selectExpr("repeat(string(id), 1000000)"))


def test_top_n_per_group_above_window_group_limit_threshold(spark, rows):
    expected = collect_sorted_rows(top_n_per_group(rows, ["key"], ["time"], 50))
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.optimizer.windowGroupLimitThreshold": "10"},
    ):
        assert_rows(top_n_per_group(rows, ["key"], ["time"], 50), expected)


def test_deduplicate_by_key_and_top_n_rows(rows):
    assert_rows(
        deduplicate_by_key(rows, ["key"], ["-time"]),
        {row[0]: row for row in ROWS}.values(),
    )
    assert_rows(top_n_rows(rows, ["-time"], 2), [(1, *ROWS[-1]), (2, *ROWS[-2])])
