"""Tests for removing exact duplicate deals in a single shuffle. All deals are synthetic."""

import math
import re

from dealmill.operators.cleaning import distinct_deals
from dealmill.schemas import WIDE_DEAL_SCHEMA
from tests.support import assert_same_rows, create_df, collect_sorted_rows

# Each deal differs from every other deal in at least one field.
DEALS = [
    {},
    {"title": "tea"},
    *(
        {"id": 1, "title": title}
        for title in (None, "", "tea", "Tea", "tea ", "é", "é")
    ),
    *(
        {"id": 2, name: "tea"}
        for name, data_type in WIDE_DEAL_SCHEMA.items()
        if data_type == "string"
    ),
    *({"id": 3, "price": price} for price in (None, 0.0, 1.5, math.nan)),
]


def test_single_shuffle_has_only_deal_columns_with_free_text_last(spark, capsys):
    distinct_deals(create_df(spark, "wide_deals", DEALS)).explain("formatted")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    (shuffle_columns,) = re.findall(r"\) Exchange\nInput \[25\]: \[(.*)\]", plan)
    assert shuffle_columns.endswith("title, description, fine_print")
    assert (
        plan.index(") HashAggregate") < plan.index(") Exchange") and "Sort" not in plan
    )


def test_removes_only_exact_duplicates(spark):
    duplicated_deals = [*DEALS, *DEALS, {"id": 3, "price": -0.0}]
    message_rows = [
        deal | {"message_id": index} for index, deal in enumerate(duplicated_deals)
    ]
    messages_df = create_df(spark, "wide_deals", message_rows).repartition(3)
    result_df = distinct_deals(messages_df)
    assert result_df.count() == len(DEALS)
    assert_same_rows(result_df, messages_df.select(*WIDE_DEAL_SCHEMA).distinct())
    assert_same_rows(distinct_deals(result_df), result_df)


def test_empty_input_returns_no_deals(spark):
    assert collect_sorted_rows(distinct_deals(create_df(spark, "wide_deals", []))) == []
