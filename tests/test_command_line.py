"""End-to-end tests that chain CLI commands as an operator would."""

import json
import shlex
import shutil
from functools import partial

import pytest
from pyspark.sql.functions import col

from dealmill import cli, commands
from dealmill.operators import trends
from dealmill.operators.decoding import decode_messages, encode_messages
from dealmill.operators.messages import filter_by_topic
from dealmill.operators.subscriptions import parse_messages, valid_events
from dealmill.plans.catalogue import DealVersionView
from dealmill.queries import search
from dealmill.queries.cleaning import merge_index_exports
from dealmill.queries.feed import feed_to_catalogue
from dealmill.sources.archive import RawArchive
from dealmill.sources.feed import HttpFeed
from dealmill.sources.files import AppendLog
from dealmill.sources.keyed_table import KeyedTable
from dealmill.sources.tables import read_table
from dealmill.sources.topics import FolderTopic
from dealmill.streaming import activity, affinity, alerts, ingestion, sessions
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    create_df,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        shlex.split(command.format(data=odd_dir, out=tmp_path))
    )


def test_feed_to_search_pipeline(spark, run, tmp_path):
    feed_arg = "--feed {data}/feed_pages.parquet"
    categories_arg = "--categories {data}/categories.parquet"
    archive_args = "--history {out}/history --cached {out}/cached"
    run(
        f"plan-crawl {feed_arg} {categories_arg} --fetch-topic {{out}}/fetches --slugs spa hats"
    )
    run(
        f"fetch-deals {feed_arg} --fetch-topic {{out}}/fetches --deal-topic {{out}}/deals"
        " --output {out}/fetch"
    )
    run(
        f"stream-archive {archive_args} --deal-topic {{out}}/deals --output {{out}}/archive"
    )
    run(
        "load-deal-tables --archive {out}/history --database {out}/database --rejects {out}/rejects"
    )
    run(f"refresh-versions {archive_args} --view {{out}}/versions")
    run("stream-catalogue --deal-topic {out}/deals --output {out}/live")
    run(
        f"find-deals {categories_arg} --catalogue {{out}}/live --label 'Well, being'"
        " --budget 9999 --limit 1 --save {out}/hit"
    )

    crawled_ids = set(
        collect_sorted_rows(
            decode_messages(FolderTopic(spark, f"{tmp_path}/deals").read()), "id"
        )
    ) - {(None,)}
    assert (
        set(
            collect_sorted_rows(
                DealVersionView(spark, f"{tmp_path}/versions").table.read(), "id"
            )
        )
        == crawled_ids
    )
    assert (
        set(
            collect_sorted_rows(
                ingestion.CatalogueJob(spark, f"{tmp_path}/live").catalogue(), "id"
            )
        )
        == crawled_ids
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/hit"), "label", "position"
    ) == [("Well, being", 1)]
    run(
        "show-table --database {out}/database --name deals_by_price"
        " --where price=10 --save {out}/ten"
    )
    assert set(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ten"), "price")) == {
        (10.0,)
    }


def test_feed_to_files_to_tables_pipeline(spark, run, odd_dir, tmp_path):
    categories_arg = "--categories {data}/categories.parquet"
    run(
        f"crawl-to-files {categories_arg} --responses {{data}}/feed_pages.parquet --output {{out}}/files"
    )
    run(
        "load-datasets --datasets events={out}/files/deals/folder=activities-events"
        " --merchants {out}/files/merchants --database {out}/database --save {out}/report"
    )
    crawled_df = run_reference_sql(odd_dir, "split_deals_merchants")
    merchant_ids = set(collect_sorted_rows(crawled_df, "merchant_id")) - {(None,), (0,)}
    row_counts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/report"), "table_name", "stored_rows"
        )
    )
    assert row_counts["merchants"] == len(merchant_ids) and row_counts["events"] > 0
    for name in (
        "discount_matters",
        "offer_update_history",
        "best_sellers_by_price_point",
    ):
        run(
            f"show-table --database {{out}}/database --name {name} --save {{out}}/{name}"
        )
        assert not spark.read.parquet(f"{tmp_path}/{name}").isEmpty()


def test_one_step_crawl_and_index_republishing(spark, run, odd_dir, tmp_path):
    archive_args = "--history {out}/history --cached {out}/cached"
    run(
        f"feed-to-catalogue {archive_args} --fetch-topic {{out}}/fetches --catalogue {{out}}/catalogue"
        " --feed {data}/feed_pages.parquet --categories {data}/categories.parquet --save {out}/copy"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/copy"), feed_to_catalogue(spark, odd_dir)
    )
    read_table(spark, odd_dir, "index_hits").write.json(f"{tmp_path}/exports")
    run(
        f"republish-indexes {archive_args} --exports {{out}}/exports --deal-topic {{out}}/deals"
        " --backup {out}/backup --output {out}/republish"
    )
    published_df = decode_messages(FolderTopic(spark, f"{tmp_path}/deals").read())
    assert collect_sorted_rows(published_df, "id") == collect_sorted_rows(
        merge_index_exports(spark, odd_dir), "id"
    )


def test_user_profiles_to_personalized_alerts_pipeline(spark, run, odd_dir, tmp_path):
    (tmp_path / "zips.csv").write_text(
        "zipcodes,latitude,longitude,state\n00123,10,179.9,East\n"
    )
    run(
        "load-users --profiles {data}/user_profiles.parquet --locations {out}/zips.csv"
        " --users {out}/users --rejects {out}/rejects"
    )
    incoming_df = read_table(spark, odd_dir, "wide_deals").withColumn(
        "id", -col("message_id") - 1
    )
    FolderTopic(spark, f"{tmp_path}/deals").publish(encode_messages(incoming_df))
    run(
        "alert-by-taste --deal-topic {out}/deals --past-deals {data}/wide_deals.parquet"
        " --interactions {data}/interactions.parquet --users {out}/users --output {out}/taste"
        " --threshold 0"
    )
    new_deals_df = KeyedTable(spark, f"{tmp_path}/taste/new_deals", ["deal_id"]).read()
    assert max(collect_sorted_rows(new_deals_df, "deal_id")) < (0,)
    assert not AppendLog(spark, f"{tmp_path}/taste/alerts").read().isEmpty()
    run("show-users --users {out}/users --limit 1 --save {out}/map")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/map"), "position", "longitude"
    ) == [(1, 179.9)]


def test_catalogue_streams_new_deals_after_backfill(spark, run, odd_dir, tmp_path):
    command = (
        "stream-catalogue --deal-topic {out}/deals --output {out}/live"
        " --backfill {data}/wide_deals.parquet"
    )
    run(command)
    new_deals_df = create_df(spark, "wide_deals", [{"id": -1}])
    FolderTopic(spark, f"{tmp_path}/deals").publish(encode_messages(new_deals_df))
    run(command)
    catalogue_df = ingestion.CatalogueJob(spark, f"{tmp_path}/live").catalogue()
    assert_same_rows(
        catalogue_df.filter("id != -1"),
        run_reference_sql(odd_dir, "stream_current_deals"),
    )
    assert catalogue_df.filter("id = -1").count() == 1

    run("compact-catalogue --catalogue {out}/live")
    run("list-expired --tables {out}/live/catalogue --save {out}/expired")
    assert spark.read.parquet(f"{tmp_path}/expired").count() >= 4
    search_args = (
        "--catalogue {out}/live --categories {data}/categories.parquet --label Goods"
    )
    run(f"find-deals {search_args} --budget 0 --save {{out}}/free")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/free"),
        search.search_by_price(spark, odd_dir, "Goods", 0),
    )
    run(f"find-merchants {search_args} --save {{out}}/merchants")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/merchants"),
        search.top_merchants(spark, odd_dir, "Goods"),
    )


def test_incremental_refresh_matches_rebuild_with_late_data(spark, run, tmp_path):
    def archive_after_restart(*records: tuple[int, str, int]) -> None:
        rows = [
            (json.dumps({"id": n, "title": t}), at(f"2024-02-{day}"))
            for n, t, day in records
        ]
        messages_df = create_df(spark, "raw_line string, ingested_at timestamp", rows)
        RawArchive(spark, f"{tmp_path}/history", f"{tmp_path}/cached").append(
            messages_df
        )

    refresh_command = (
        "refresh-versions --history {out}/history --cached {out}/cached --view {out}/"
    )
    archive_after_restart((1, "first", 16), (2, "outdated", 16))
    run(refresh_command + "refreshed")
    archive_after_restart((2, "outdated too", 16), (2, "after the refresh", 16))
    archive_after_restart((3, "on a skipped day", 17))
    archive_after_restart((4, "latest", 18))
    run(refresh_command + "refreshed")
    archive_after_restart((3, "late and older", 16), (5, "late", 16))
    for _ in range(2):
        run(refresh_command + "refreshed")
    shutil.copytree(tmp_path / "history", tmp_path / "copy", copy_function=shutil.copy)
    run(refresh_command.replace("/history", "/copy") + "rebuilt --rebuild")

    refreshed, rebuilt = (
        DealVersionView(spark, f"{tmp_path}/{name}").table
        for name in ("refreshed", "rebuilt")
    )
    titles = ["first", "after the refresh", "on a skipped day", "latest", "late"]
    assert collect_sorted_rows(refreshed.read(), "id", "title") == list(
        enumerate(titles, 1)
    )
    assert_same_rows(
        refreshed.read().drop("stored_order"), rebuilt.read().drop("stored_order")
    )
    assert refreshed.write_count() == 3
    run("list-expired --cached {out}/cached --save {out}/expired")
    assert spark.read.parquet(f"{tmp_path}/expired").count() == 3


def test_http_sweep_is_repeatable(spark, run, tmp_path, monkeypatch):
    # The feed and its deals are synthetic test data.
    def fake_download(url: str) -> tuple[int, str]:
        if url == "https://feed.test/categories":
            categories = [
                ("hats", "product"),
                ("bars", "dining-nightlife"),
                ("spa", "body"),
            ]
            entries = [
                {"category": {"slug": slug, "parent_slug": parent}}
                for slug, parent in categories
            ]
            return 200, json.dumps({"categories": entries})
        page = int(url.removeprefix("https://feed.test/deals?all;per_page=100;page="))
        text_fields = (
            "short_title description fine_print untracked_url provider_name".split()
        )
        timestamps = dict.fromkeys(
            ["expires_at", "created_at", "updated_at"], "2024-02-16T08:00:00Z"
        )
        numeric_values = dict.fromkeys(
            ["id", "number_sold", "price", "discount_percentage"], page
        )
        deal = (
            dict.fromkeys(text_fields, "text")
            | timestamps
            | numeric_values
            | {"online": True}
        )
        deal |= {
            "merchant": {"id": 7},
            "category_slug": ["spa", "hats", "", "bars"][page % 4],
        }
        return 404 if page == 2 else 200, json.dumps({"deals": [{"deal": deal}] * 2})

    monkeypatch.setattr(
        commands, "HttpFeed", partial(HttpFeed, 2, download=fake_download)
    )
    run(
        "fetch-categories --category-feed https://feed.test/categories --save {out}/tree"
    )
    assert spark.read.parquet(f"{tmp_path}/tree").count() == 3
    for output_name in ("once", "twice"):
        run(
            "sweep --category-feed https://feed.test/categories --feeds https://feed.test/deals?all"
            f" --pages 4 --files {{out}}/files --database {{out}}/database --save {{out}}/{output_name}"
        )
        actual = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{output_name}"),
            "id",
            "category",
            "position",
        )
        assert actual == [(1, "product", 1)] * 3 + [(3, "dining-nightlife", 1)] * 3
    assert len(list(tmp_path.glob("database/best_sellers_by_price_point/*"))) == 2


def test_activity_streams(spark, run, odd_dir, tmp_path):
    source_args = "--topic user_subscription --broker-log {data}/topic_messages.parquet"
    for name in ("subscriptions", "activity", "trends", "rankings"):
        run(f"stream-{name} {source_args} --output {{out}}/{name}")
    run(
        "stream-affinity --interactions {data}/interactions.parquet --output {out}/affinity"
    )
    run(
        "stream-sessions --interactions {data}/interactions.parquet --output {out}/sessions"
    )
    sessions_df = sessions.SessionJob(spark, f"{tmp_path}/sessions").sessions()
    assert_same_rows(
        sessions_df, run_reference_sql(odd_dir, "stream_shopping_sessions")
    )
    expected_counts = run_reference_sql(odd_dir, "stream_user_activity").drop_columns(
        "ts"
    )
    assert_same_rows(
        activity.UserActivityJob(spark, f"{tmp_path}/activity").trends.read(),
        expected_counts,
    )
    assert_same_rows(
        activity.TrendJob(spark, f"{tmp_path}/trends").trends.read(), expected_counts
    )
    show_command = "show-live --activity-output {out}/activity --categories {data}/categories.parquet"
    messages_df = filter_by_topic(
        read_table(spark, odd_dir, "topic_messages"), "user_subscription"
    )
    events_df = valid_events(parse_messages(messages_df))
    categories_df = read_table(spark, odd_dir, "categories")
    now = trends.latest_event_time(events_df)
    expected_by_chart = {
        "trends": trends.build_trending_feed(
            trends.get_live_trends(events_df, now), categories_df
        ),
        "timeline": trends.build_purchase_timeline(
            trends.get_live_purchases(events_df, now), categories_df
        ),
        "most-purchased": trends.recommend_categories(
            trends.get_live_trends(events_df, now, 30), categories_df
        ),
    }
    for chart, expected_df in expected_by_chart.items():
        run(f"{show_command} --chart {chart} --save {{out}}/chart-{chart}")
        assert_same_rows(spark.read.parquet(f"{tmp_path}/chart-{chart}"), expected_df)
    assert (
        not activity.SubscriptionJob(spark, f"{tmp_path}/subscriptions")
        .events.read()
        .isEmpty()
    )
    assert (
        not activity.MostPurchasedJob(spark, f"{tmp_path}/rankings")
        .rankings.read()
        .isEmpty()
    )
    assert not affinity.AffinityJob(spark, f"{tmp_path}/affinity").scores().isEmpty()


def test_alert_streams(spark, run, odd_dir, tmp_path):
    FolderTopic(spark, f"{tmp_path}/deals").publish(
        encode_messages(read_table(spark, odd_dir, "wide_deals"))
    )
    run(
        "alert-discounts --deal-topic {out}/deals --subscriptions {data}/subscriptions.parquet"
        " --output {out}/a"
    )
    run(
        "alert-price-drops --deal-topic {out}/deals --interactions {data}/interactions.parquet"
        " --output {out}/b"
    )
    assert min(
        collect_sorted_rows(
            AppendLog(spark, f"{tmp_path}/a/alerts").read(), "discount_percentage"
        )
    ) >= (0.7,)
    # No alerts are expected: the deals were just published, long after the favorite events.
    assert alerts.PriceDropJob(spark, f"{tmp_path}/b").alerts().isEmpty()


def test_query_and_sql_commands_accept_parameters(run, capsys):
    run("query --name search_by_price --data-dir {data} --params label=Goods limit=1")
    assert capsys.readouterr().out.count("|Goods|") == 1
    run(
        "sql --data-dir {data} --statement 'SELECT max(id) + :more AS n FROM deals' --params more=1"
    )
    assert str(2**62 + 2) in capsys.readouterr().out
    with pytest.raises(SystemExit, match="current_deals"):
        run("query --name nonsense --data-dir {data}")
