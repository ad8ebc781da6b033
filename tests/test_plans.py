"""Check physical plans for scans, shuffles and repeated computation."""

import re

import pytest

from dealmill.operators.groups import HOT_ROWS_SETTING
from dealmill.plans.datasets import load_category_datasets
from dealmill.queries import all_queries
from dealmill.session import settings
from dealmill.sources.tables import read_table

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, data_dir, capsys, monkeypatch):
    """Return a function that captures a query's checkpoint and write plans, then its final plan."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    original_write = dataframe_class.write

    def explain_then_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    def explain_then_write(df):
        df.explain("formatted")
        return original_write.fget(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", explain_then_checkpoint)
    monkeypatch.setattr(dataframe_class, "write", property(explain_then_write))

    def capture_plan(query_name: str) -> str:
        QUERIES[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("conform_deals", 0),
        ("flatten_deals", 0),
        ("filter_usable_pages", 0),
        ("explode_subscriptions", 0),
        ("current_deals", 1),
        ("category_counts", 1),
        ("merchants_by_id", 1),
        ("price_matters", 2),
        ("cheapest_category_selection", 2),
        ("deal_price_changes", 2),
        ("deals_by_price", 2),
    ],
)
def test_plans_stay_in_the_jvm_with_few_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert operators(plan, "Exchange") <= shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["current_deals", "merchants_by_id", "deals_by_price", "search_by_price"]
)
def test_window_group_limit_is_applied_before_the_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_search_shuffles_text_columns_only_for_matching_rows(plan_of):
    _, ranking_plan, lookup_plan = plan_of("search_by_discount").split(
        "== Physical Plan =="
    )
    assert (
        "description" not in ranking_plan and operators(ranking_plan, "Exchange") <= 2
    )
    tree = lookup_plan.split("\n\n")[0]
    assert operators(lookup_plan, "Exchange") == 1
    assert tree.index(" Exchange") < tree.index("BroadcastHashJoin LeftSemi")


def test_skewed_price_groups_are_range_partitioned_once(spark, plan_of):
    with settings(spark, {HOT_ROWS_SETTING: "3"}):
        assert (
            plan_of("cheapest_category_selection").count("Arguments: rangepartitioning")
            == 1
        )


def test_unused_columns_are_pruned(plan_of):
    plan = plan_of("price_discount_variation")
    assert "description" not in plan and "IsNotNull(id)" in plan


def test_pages_have_one_parser_and_one_fallback(plan_of):
    typed, fallback = re.findall(
        r"from_json\(StructField\(values.*", plan_of("flatten_deals")
    )
    assert "isnull(" not in typed and "isnull(" in fallback
    assert (typed + fallback).count("from_json(") == 2


def test_archive_is_decoded_once_for_all_query_tables(plan_of):
    plan = plan_of("archive_to_query_tables")
    assert operators(plan, "ArrowEvalPython") == 1 and "ExistingRDD" not in plan


def test_datasets_are_parsed_once_and_the_report_scans_each_table_once(
    spark, odd_dir, tmp_path, plan_of, capsys
):
    paths = {
        name: f"{tmp_path}/{name}" for name in ("narrow_deals", "merchant_records")
    }
    for name, path in paths.items():
        read_table(spark, odd_dir, name).write.json(path)
    capsys.readouterr()
    report_df = load_category_datasets(
        spark,
        {"all": paths["narrow_deals"]},
        paths["merchant_records"],
        f"{tmp_path}/database",
    )
    assert operators(capsys.readouterr().out, "Scan json") == 2
    report_df.explain("formatted")
    assert operators(capsys.readouterr().out, "Scan") == report_df.count() == 7


def test_index_exports_are_decoded_in_one_pass(plan_of):
    plan = plan_of("merge_index_exports")
    assert (operators(plan, "Scan parquet"), operators(plan, "ArrowEvalPython")) == (
        1,
        1,
    )
