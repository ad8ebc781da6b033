"""Tests for batch loaders on small files of synthetic deals, merchants, users and bad records."""

import datetime
import json

from dealmill.plans import catalogue, datasets, users
from dealmill.schemas import MERCHANT_SCHEMA, NARROW_DEAL_SCHEMA
from dealmill.sources.archive import read_archive_folder
from dealmill.sources.files import AppendLog
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.tables import read_table
from tests.odd_tables import serialize_record
from tests.support import (
    assert_rows,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
)

DEFAULT_VALUES_BY_TYPE = {
    "bigint": 1,
    "double": 1.0,
    "boolean": True,
    "string": "2024-02-16T08:00:00Z",
}


def write_json_file(path, schema: dict, *overrides: dict) -> str:
    defaults = {
        name: DEFAULT_VALUES_BY_TYPE[data_type] for name, data_type in schema.items()
    }
    path.write_text(
        "".join(json.dumps(defaults | override) + "\n" for override in overrides)
        + "{cut\n"
    )
    return str(path)


def test_loading_deal_tables_from_text_files_is_idempotent(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    deal = {"id": 1, "price": 5, "category": "spa", "provider_name": "Acme"}
    lines = [
        serialize_record(deal | {"title": "first"}, "dict"),
        "abs(-4)",
        serialize_record(deal | {"title": "last"}, "quoted"),
    ]
    (tmp_path / "archive" / "block.dat").write_text("\r\n".join([*lines, '{"id": 2}']))
    quarantine = AppendLog(spark, str(tmp_path / "rejects"))
    for _ in range(2):
        archive_df = read_archive_folder(spark, str(tmp_path / "archive"))
        tables = catalogue.load_deal_tables(
            archive_df, str(tmp_path / "database"), quarantine
        )
        assert collect_sorted_rows(tables["deals_by_price"].read(), "id", "title") == [
            (1, "last"),
            (2, None),
        ]
        assert collect_sorted_rows(
            tables["provider_by_category"].read(), "provider_name"
        ) == [("Acme",)]
    ((file_name, line),) = set(
        collect_sorted_rows(quarantine.read(), "file_name", "raw_line")
    )
    assert file_name.endswith("block.dat") and line.strip() == "abs(-4)"


def test_out_of_order_daily_refreshes_match_full_rebuild(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "archive_lines")
    latest_day, history_df, latest_df = catalogue.split_at_latest_day(lines_df)
    rebuilt_view, refreshed_view = (
        catalogue.DealVersionView(spark, str(tmp_path / name)) for name in "ab"
    )
    rebuilt_view.rebuild(lines_df)
    for batch_df in (latest_df, history_df, latest_df):
        refreshed_view.refresh(batch_df)
    assert latest_day == datetime.date(2024, 2, 28)
    assert_same_rows(
        refreshed_view.changes_since(latest_day), rebuilt_view.changes_since(latest_day)
    )


def test_weekly_upsert_splits_on_monday_and_quarantines_null_keys(spark, tmp_path):
    rows = [
        (1, at("2024-02-18 23:59:59")),
        (1, at("2024-02-19")),
        (None, at("2024-02-25 23:59:59")),
    ]
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], ["ingested_at"])
    quarantine = AppendLog(spark, str(tmp_path / "rejects"))
    catalogue.upsert_weekly(
        create_df(spark, "id bigint, ingested_at timestamp", rows), table, quarantine
    )
    assert len(list(tmp_path.glob("table/writes-*"))) == 2
    assert_rows(table.read(), [rows[1]])
    assert_rows(quarantine.read(), [rows[2]])


def test_messages_without_an_id_are_quarantined(spark, tmp_path):
    messages_df = create_df(
        spark,
        "wide_deals",
        [{"message_id": 1, "id": 7, "merchant_id": 0}, {"message_id": 2}],
    )
    quarantine = AppendLog(spark, str(tmp_path))
    cleaned_df = catalogue.clean_messages(messages_df, quarantine)
    assert collect_sorted_rows(
        cleaned_df, "merchant_id", "category", "sub_category", "price", "expires_at"
    ) == [(9999999999999, "invalid category", None, 0.0, at("2040-12-31"))]
    assert collect_sorted_rows(quarantine.read(), "message_id") == [(2,)]


def test_loading_category_datasets_is_idempotent(spark, tmp_path):
    overrides = [
        {},
        {},
        {"title": ""},
        {"id": 2},
        {"id": 3, "price": 9.0},
        {"id": 4, "expires_at": None},
    ]
    dataset_paths = {
        "products": write_json_file(
            tmp_path / "products.json", NARROW_DEAL_SCHEMA, *overrides
        ),
        "events": write_json_file(
            tmp_path / "events.json", NARROW_DEAL_SCHEMA, {"created_at": "soon"}
        ),
    }
    merchants_path = write_json_file(
        tmp_path / "merchants.json",
        MERCHANT_SCHEMA,
        {},
        {},
        {"name": "B"},
        {"id": 2, "url": None},
    )
    expected = [
        ("dataset", "products", 4, 3),
        ("dataset", "events", 0, 0),
        ("merchants", "merchants", 2, 1),
    ]
    expected += [("query", table.name, 4, 2) for table in datasets.SHARED_TABLES]
    for _ in range(2):
        report_df = datasets.load_category_datasets(
            spark, dataset_paths, merchants_path, str(tmp_path / "database")
        )
        assert_rows(report_df, expected)
    rejected_rows = collect_sorted_rows(
        AppendLog(spark, f"{tmp_path}/database/rejects").read()
    )
    assert {(name.rpartition("/")[2], line) for name, line in rejected_rows} == {
        (f"{name}.json", "{cut") for name in ("products", "events", "merchants")
    }


def test_loading_user_profiles_is_idempotent(spark, tmp_path):
    time_uuid = "e26c4500-d504-11e5-8000-000000000000"
    created_at = at("2016-02-16 23:27:46")
    zip_codes_path = tmp_path / "zips.csv"
    zip_codes_path.write_text(
        "zipcodes,latitude,longitude,state\n00123,1,-999,Bad\n00123,1,2,First\n00123,3,4,Second\n"
    )
    profiles = [
        (1, "Ada", time_uuid, "00123"),
        (2, "Ada", time_uuid, "123"),
        (3, "", time_uuid, None),
        (4, "Bo", "x", None),
    ]
    quarantine = AppendLog(spark, str(tmp_path / "rejects"))
    expected = [
        (*profiles[0], created_at, 1.0, 2.0, "First", True),
        (*profiles[1], created_at, None, None, None, False),
    ]
    for _ in range(2):
        profiles_df = create_df(spark, "user_profiles", profiles)
        assert_rows(
            users.load_user_profiles(
                profiles_df, str(zip_codes_path), str(tmp_path / "users"), quarantine
            ),
            expected,
        )
    assert set(collect_sorted_rows(quarantine.read())) == set(profiles[2:])
