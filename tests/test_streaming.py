"""Test that streams handle late-arriving data and process redelivered batches idempotently."""

from __future__ import annotations

import os
from datetime import date, timedelta
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from marketloom.functions.rules import RuleBook
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources import schemas
from marketloom.streaming.arrivals import (
    read_file_stream,
    split_days_into_batches,
    replay,
    start_available_now_query,
)
from marketloom.streaming.banner_changes import BannerStream
from marketloom.streaming.campaign_results import CampaignStream
from marketloom.streaming.daily_traffic import DailyTrafficStream
from marketloom.streaming.logs import FAN_IN, SortedLog, segments_before
from marketloom.streaming.review_store import ReviewStream
from marketloom.streaming.session_store import SessionStream
from tests.support.comparing import list_data_files, read_json_records, collect_tuples
from tests.support.rows import DAY, make_event, make_purchase


def test_review_deduplication_keeps_first_occurrence_on_batch_retry(
    spark, table, tmp_path
):
    def make_reviews(*rows):
        return table(
            schemas.PRODUCT_REVIEWS,
            *(
                {"row_id": row_id, "review_id": review_id, "text": text}
                for row_id, review_id, text in rows
            ),
        )

    stream = ReviewStream(spark, str(tmp_path))
    stream.apply_batch(
        make_reviews((2, "a", "copy"), (1, "a", "first"), (3, " ", "no key")), 0
    )
    for _ in range(2):
        stream.apply_batch(make_reviews((4, "a", "edited"), (5, "b", "new")), 1)
    assert collect_tuples(stream.reviews(), "review_id", "text", "skipped") == [
        ("a", "first", 2),
        ("b", "new", 0),
    ]
    assert collect_tuples(stream.batch_counts(), "batch", "added", "skipped") == [
        (0, 1, 1),
        (1, 1, 1),
    ]


def test_totals_count_batch_once_when_stream_fails_after_write(
    spark, table, tmp_path, monkeypatch
):
    batches = [
        table(schemas.WEB_EVENTS, make_purchase("t", 5, 1)),
        table(schemas.WEB_EVENTS, make_purchase("u", 4)),
    ]
    original_store_totals = DailyTrafficStream.store_totals

    def write_then_fail(stream, df, batch_id):
        original_store_totals(stream, df, batch_id)
        if batch_id == 1:
            raise OSError("made up for the test")

    stream = DailyTrafficStream(spark, str(tmp_path))
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(DailyTrafficStream, "store_totals", write_then_fail)
        replay(batches, str(tmp_path), stream.catch_up)
    replay(batches, str(tmp_path), stream.catch_up)
    assert collect_tuples(stream.totals()) == [(DAY, "purchase", 2, 3, 3, 10)]


def test_late_file_with_old_mtime_is_processed(spark, table, tmp_path):
    stream = DailyTrafficStream(spark, str(tmp_path))
    input_dir = tmp_path / "inbox"
    for name, mtime in (("recent", 10**9), ("old", 10**8)):
        table(schemas.WEB_EVENTS, make_event()).write.parquet(str(input_dir / name))
        for file in list_data_files(input_dir / name):
            os.utime(file, (mtime, mtime))
        stream.catch_up(str(input_dir))
    assert collect_tuples(stream.totals(), "events") == [(2,)]


def test_replay_batches_preserve_late_arrivals():
    days = [date(2025, 3, day) for day in (1, 2, 3, 5, 4, 6)]
    assert split_days_into_batches(days, 3) == [days[:2], days[2:4], days[4:]]
    assert split_days_into_batches(days, 2) == [days[:4], days[4:]]


def test_late_events_reattribute_sessions_and_retract_previous_counts(
    spark, table, tmp_path
):
    unaffected_day = date(2025, 3, 1)
    previous_day = DAY - timedelta(1)
    on_time_events = [
        make_purchase("t", 5, session=1, at=9, campaign="edm_a"),
        make_event(session=2, at=9, campaign="edm_a"),
        make_event(session=3, day=unaffected_day, campaign="edm_a"),
    ]
    late_events = [
        make_event(session=1, day=previous_day, campaign="lms_b"),
        make_event(session=2, campaign="paid"),
        make_purchase("t", 5, at=9),
    ]
    stream = CampaignStream(spark, str(tmp_path))
    stream.apply_batch(table(schemas.WEB_EVENTS, *on_time_events), 0)
    assert collect_tuples(stream.results(), "day", "sessions", "users") == [
        (unaffected_day, 1, 1),
        (DAY, 2, 1),
    ]

    files_before = list_data_files(tmp_path / "results" / f"day={unaffected_day}")
    for _ in range(2):
        stream.apply_batch(table(schemas.WEB_EVENTS, *late_events), 1)
    results = collect_tuples(
        stream.results(), "day", "campaign", "sessions", "purchases", "revenue"
    )
    assert results == [
        (unaffected_day, "edm_a", 1, 0, 0),
        (previous_day, "lms_b", 1, 1, 10),
    ]
    assert (
        list_data_files(tmp_path / "results" / f"day={unaffected_day}") == files_before
    )


def test_late_snapshot_retracts_changes_between_surrounding_snapshots(
    spark, table, tmp_path
):
    def make_snapshot(day, *links):
        common_fields = {"snapshot_date": date(2025, 3, day), "brand_key": "site"}
        return [
            {"banner_id": 10 * day + n, "href": link, **common_fields}
            for n, link in enumerate(links)
        ]

    stream = BannerStream(spark, str(tmp_path), RuleBook({}))
    stream.apply_batch(
        table(
            schemas.BANNER_SNAPSHOTS, *make_snapshot(1, "old"), *make_snapshot(3, "new")
        ),
        0,
    )
    assert collect_tuples(stream.site_days(), "snapshot_date", "events", "alert") == [
        (date(2025, 3, 3), 2, True)
    ]
    for _ in range(2):
        stream.apply_batch(table(schemas.BANNER_SNAPSHOTS, *make_snapshot(2, "new")), 1)
    assert collect_tuples(stream.site_days(), "snapshot_date", "events", "alert") == [
        (date(2025, 3, 2), 2, True)
    ]
    assert not read_json_records(tmp_path / "changes" / "snapshot_date=2025-03-03")


def test_new_snapshot_reads_only_batch_containing_previous_snapshot(
    spark, table, tmp_path
):
    stream = BannerStream(spark, str(tmp_path), RuleBook({}))
    for batch_id in range(3):
        if batch_id == 2:
            for file in list_data_files(tmp_path / "snapshots" / "batch=0"):
                file.write_text("corrupted for the test")
        banner = {
            "snapshot_date": DAY + timedelta(batch_id),
            "brand_key": "site",
            "href": str(batch_id),
        }
        stream.apply_batch(table(schemas.BANNER_SNAPSHOTS, banner), batch_id)
    assert collect_tuples(stream.site_days(), "added", "removed") == [(1, 1), (1, 1)]


def test_late_events_update_sessions_without_rewriting_other_partitions(
    spark, table, tmp_path
):
    unaffected_day = date(2025, 3, 20)
    late_event_day = DAY - timedelta(weeks=5)
    stream = SessionStream(spark, str(tmp_path))
    on_time_events = [
        make_purchase("t", 5, at=9, source="b"),
        make_event(session=2, day=unaffected_day),
    ]
    stream.apply_batch(table(schemas.WEB_EVENTS, *on_time_events), 0)
    files_before = list_data_files(tmp_path / "sessions" / f"day={unaffected_day}")
    for _ in range(2):
        stream.apply_batch(
            table(schemas.WEB_EVENTS, make_event(day=late_event_day, source="a")), 1
        )
    assert collect_tuples(
        stream.sessions(), "session_key", "day", "source", "events", "revenue"
    ) == [
        ("device-1", late_event_day, "a", 2, 5),
        ("device-2", unaffected_day, None, 1, 0),
    ]
    assert (
        list_data_files(tmp_path / "sessions" / f"day={unaffected_day}") == files_before
    )


def test_compacted_segments_cover_each_prior_batch_exactly_once():
    for batch_id in range(600):
        assert [
            prior_id for segment in segments_before(batch_id) for prior_id in segment
        ] == list(range(batch_id))
    assert [len(segment) for segment in segments_before(4096 + 2 * 64 + 1)] == [
        4096,
        64,
        64,
        1,
    ]


def test_compacted_batches_are_not_reread_and_interrupted_compaction_is_retried(
    spark, tmp_path
):
    log = SortedLog(spark, str(tmp_path), "numbers", "id", fan_in=2)
    for batch_id in range(5):
        log.write(spark.range(batch_id, 20, 5, 1), batch_id)
    spark.range(100, 103, 1, 1).write.parquet(
        str(tmp_path / "numbers_segments" / "0-3")
    )
    assert [row.id for row in log.before(4, "id bigint").collect()] == [
        n for n in range(20) if n % 5 < 4
    ]

    for batch_id in range(4):
        for file in list_data_files(tmp_path / "numbers" / f"batch={batch_id}"):
            file.write_text("corrupted for the test")
    history_df = log.before(5, "id bigint")
    assert len(history_df.inputFiles()) == 2
    assert sorted(row.id for row in history_df.collect()) == list(range(20))


def test_streams_retain_state_after_compaction(spark, table, tmp_path):
    review_stream = ReviewStream(spark, str(tmp_path))
    campaign_stream = CampaignStream(spark, str(tmp_path))
    for batch_id, text, event in (
        (0, "first", make_event(campaign="edm_a")),
        (FAN_IN, "copy", make_purchase("t", 5, at=9)),
    ):
        review_stream.apply_batch(
            table(schemas.PRODUCT_REVIEWS, {"review_id": "a", "text": text}), batch_id
        )
        campaign_stream.apply_batch(table(schemas.WEB_EVENTS, event), batch_id)
    assert collect_tuples(review_stream.reviews(), "text", "skipped") == [("first", 1)]
    assert collect_tuples(
        campaign_stream.results(), "campaign", "sessions", "revenue"
    ) == [("edm_a", 1, 5)]
    assert len(list(tmp_path.glob(f"*_segments/0-{FAN_IN - 1}"))) == 3


def test_batch_cleans_up_only_its_own_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "inbox"))
    unrelated_df = materialize(spark.range(2))
    staged_files = []

    def on_batch(batch_df, batch_id):
        run_concurrently(
            spark, lambda: staged_files.extend(materialize(batch_df).inputFiles())
        )

    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "id bigint")
    start_available_now_query(stream_df, str(tmp_path), on_batch).awaitTermination()
    assert staged_files and not any(
        os.path.exists(urlparse(file).path) for file in staged_files
    )
    assert unrelated_df.count() == 2
