"""Test the file, topic, archive and feed sources. The edge-case strings are synthetic."""

import datetime
import os
import time
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from dealmill import session
from dealmill.sources.archive import RawArchive, read_archive_folder
from dealmill.sources.feed import HttpFeed, RecordedFeed, http_get
from dealmill.sources.files import (
    append_json_lines,
    read_index_export,
    read_json_lines,
    read_locations_csv,
    stream_index_export,
)
from dealmill.sources.storage import Storage
from dealmill.sources.topics import FolderTopic, parse_kafka_records, open_topic
from tests.support import assert_rows, at, create_df, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " padded\t",
    'q"\\',
    "two\nlines\r",
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
    "\x1e%41+",
    "é\U0001f600",
]


def create_messages_df(spark, *rows):
    return create_df(
        spark,
        "raw_line string, ingested_at timestamp",
        [(line, at(timestamp)) for line, timestamp in rows],
    )


def open_archive(spark, folder: Path, **options) -> RawArchive:
    return RawArchive(spark, str(folder / "history"), str(folder / "cached"), **options)


def test_json_lines_round_trip_preserves_values(spark, tmp_path):
    fields = {"id": "bigint", "text": "string", "price": "double", "time": "timestamp"}
    rows = [
        (2**63 - 1, text, 0.1 + 0.2, at("2024-02-16 08:00:00.123456"))
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(None, None, math.nan, None)]
    input_df = create_df(
        spark, "id bigint, text string, price double, time timestamp", rows
    )
    for _ in range(2):
        append_json_lines(input_df, str(tmp_path), folder_per="id")
    assert_rows(read_json_lines(spark, str(tmp_path), fields), rows * 2)
    assert read_json_lines(
        spark, str(tmp_path / f"folder={2**63 - 1}")
    ).columns == sorted(fields)


def test_locations_csv_reads_zip_codes_as_strings(spark, tmp_path):
    path = tmp_path / "zips.csv"
    path.write_text(
        'state,zipcodes,town,latitude,longitude\n"A, ""B""",00123,x,1.5,2\n"",00123,,n/a,\n'
    )
    rows = collect_sorted_rows(read_locations_csv(spark, str(path)))
    assert [row[1:] for row in rows] == [
        ("00123", 1.5, 2.0, 'A, "B"'),
        ("00123", None, None, ""),
    ]


def test_index_exports_are_json_lines_by_default(spark, tmp_path):
    (tmp_path / "hits.json").write_text(
        '{"hit_id": "1", "index_name": "a", "message": "m", "x": 1}\n'
    )
    assert_rows(read_index_export(spark, str(tmp_path)), [("1", "a", "m")])


def test_archive_stores_any_message_as_one_line(spark, tmp_path):
    archive = open_archive(spark, tmp_path, file_bytes=1)
    archive.append(
        create_messages_df(
            spark, *[(text, "2024-02-16 23:59:59") for text in EDGE_CASE_TEXTS * 2]
        )
    )
    for lines_df in (
        archive.history(),
        archive.cached(),
        read_archive_folder(spark, archive.history_path),
    ):
        assert_rows(
            lines_df.select("raw_line"), [(text,) for text in EDGE_CASE_TEXTS * 2]
        )


def test_archive_rotates_files_at_the_size_limit(spark, tmp_path):
    archive = open_archive(spark, tmp_path, file_bytes=100)
    archive.append(
        create_messages_df(spark, *[("x" * 9, "2024-02-16")] * 25).coalesce(1)
    )
    assert sorted(
        file.stat().st_size for file in tmp_path.glob("history/*/*/*.txt")
    ) == [50, 100, 100]


def test_cached_zone_contains_only_the_latest_day(spark, tmp_path):
    assert open_archive(spark, tmp_path).cached().isEmpty()
    open_archive(spark, tmp_path).append(
        create_messages_df(spark, ("a", "2024-02-16")), "earlier-run"
    )
    archive = open_archive(spark, tmp_path)
    archive.append(create_messages_df(spark, ("b", "2024-02-17")), "b")
    for _ in range(2):
        archive.append(
            create_messages_df(spark, ("c", "2024-02-17"), ("d", "2024-02-18")), "cd"
        )
    archive.append(create_messages_df(spark, ("late", "2024-02-16")), "late")
    assert collect_sorted_rows(archive.cached(), "raw_line", "ingest_date") == [
        ("d", datetime.date(2024, 2, 18))
    ]
    assert [line for (line,) in collect_sorted_rows(archive.history(), "raw_line")] == [
        "a",
        "b",
        "c",
        "d",
        "late",
    ]
    assert archive.history(since=datetime.date(2024, 2, 17)).count() == 3
    (expired_path,) = archive.expired_folders()
    assert expired_path.startswith(archive.cached_path) and expired_path.endswith(
        "_earlier-run"
    )
    assert collect_sorted_rows(
        read_archive_folder(spark, archive.cached_path), "raw_line"
    ) == [("d",)]


def test_streams_read_files_of_any_age(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for hit_id, age_days in (("new", 0), ("old", 400)):
        export_path = tmp_path / "exports" / f"{hit_id}.json"
        export_path.write_text(f'{{"hit_id": "{hit_id}"}}')
        os.utime(export_path, (time.time() - age_days * 86_400,) * 2)
        writer = stream_index_export(spark, f"{tmp_path}/exports").writeStream
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/state"
        )
        writer.start(f"{tmp_path}/read").awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/read"), "hit_id") == [
        ("new",),
        ("old",),
    ]


def test_writes_are_atomic_and_idempotent(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = create_df(
        spark, "message_key string, payload string", [("k", "one"), (None, "two")]
    )

    def write_then_fail(path: str) -> None:
        messages_df.write.parquet(path)
        raise ConnectionError

    with pytest.raises(ConnectionError):
        Storage(spark).append(str(tmp_path), "first", write_then_fail)
    assert topic.read().isEmpty()
    for write_id in ("first", "first", "second"):
        topic.publish(messages_df, write_id)
    assert (
        collect_sorted_rows(topic.read(), "message_key", "payload")
        == [("k", "one")] * 2 + [(None, "two")] * 2
    )
    assert len(set(collect_sorted_rows(topic.read(), "message_id"))) == 4


def test_storage_does_not_delete_directories_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    Storage(spark).withdraw(str(tmp_path / "theirs"))
    assert (tmp_path / "theirs").exists()
    with pytest.raises(OSError):
        Storage(spark).make_temporary(str(tmp_path / "theirs"))


def test_parses_kafka_urls_and_records(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/deals")
    assert (topic.servers, topic.name) == ("one.example:9092,two.example:9092", "deals")
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = create_df(
        spark, schema, [(b"7", "é".encode(), 2, 5, at("2024-02-16"))]
    )
    assert_rows(
        parse_kafka_records(records_df), [(2 * 2**48 + 5, at("2024-02-16"), "7", "é")]
    )


def test_recorded_feed_returns_the_latest_response(spark):
    recorded = [
        (1, "a", at("2024-02-17"), 200, "good"),
        (2, "a", at("2024-02-17"), 500, None),
    ]
    recorded += [
        (3, "a", at("2024-02-16"), 200, "old"),
        (4, "b", at("2024-02-16"), 200, "unasked"),
    ]
    urls_df = create_df(spark, "url string", [("a",), ("a",), ("missing",)])
    responses_df = RecordedFeed(create_df(spark, "feed_pages", recorded)).fetch(urls_df)
    assert collect_sorted_rows(responses_df, "response_id", "status") == [(2, 500)]


def test_http_feed_retries_and_deduplicates_urls(spark, tmp_path):
    def fake_download(url: str):
        log_path = tmp_path / url
        with log_path.open("a") as calls:
            calls.write("x")
        is_busy = url == "busy" and log_path.read_text() == "x"
        return {"down": (None, None), "gone": (404, None)}.get(
            url, (503 if is_busy else 200, url)
        )

    urls_df = create_df(
        spark, "url string", [("fine",), ("fine",), ("busy",), ("down",), ("gone",)]
    )
    responses_df = HttpFeed(
        connections=2, backoff_seconds=0, download=fake_download
    ).fetch(urls_df)
    expected = [
        ("busy", 200, "busy"),
        ("down", None, None),
        ("fine", 200, "fine"),
        ("gone", 404, None),
    ]
    assert collect_sorted_rows(responses_df, "url", "status", "body") == expected
    assert responses_df.select("response_id").distinct().count() == 4
    call_counts = {
        log_path.name: len(log_path.read_text()) for log_path in tmp_path.iterdir()
    }
    assert call_counts == {"fine": 1, "busy": 2, "down": 3, "gone": 1}


def test_http_get_rejects_file_urls():
    assert http_get(Path(__file__).as_uri()) == (None, None)


def test_scratch_dir_is_under_the_checkpoint_dir(spark):
    assert session.create_scratch_dir(spark, "test").startswith(
        session.get_checkpoint_dir(spark)
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
