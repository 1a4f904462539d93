"""Tests that each CLI command passes its options to the corresponding job."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from marketloom import cli
from marketloom.functions.dates import DateRange
from marketloom.sources import schemas
from tests.support.comparing import read_csv_records, read_json_records, collect_tuples
from tests.support.rows import DAY, make_event

LAST_DAY_OPTION = f"--last-day {DAY}"


@pytest.fixture
def run(spark, small_dir, tmp_path):
    return lambda command: cli.main(
        [*command.split(), "--data", small_dir, "--out", str(tmp_path / "out")]
    )


@pytest.mark.parametrize(
    ("line", "job", "expected"),
    [
        (
            f"traffic-digest {LAST_DAY_OPTION} --days 3 --year-shift 21",
            "publish_digests",
            {
                "last_day": DAY,
                "day_count": 3,
                "year_shift": 21,
                "stored_sessions": None,
            },
        ),
        (
            f"owned-campaigns {LAST_DAY_OPTION} --recent-days 3 --overwrite",
            "publish_campaigns",
            {"days": DateRange.ending(DAY, 3), "overwrite": True},
        ),
        ("owned-campaigns", "publish_campaigns", {"days": None, "overwrite": False}),
        (f"kpi-summary {LAST_DAY_OPTION}", "publish_cards", {"target_day": DAY}),
        (
            f"review-backfill {LAST_DAY_OPTION}",
            "backfill_reviews",
            {"days": DateRange(DAY, DAY), "resume": True},
        ),
        (
            f"review-backfill --first-day 2025-03-01 {LAST_DAY_OPTION} --chunk-days 7 --max-chunks 2 --no-resume",
            "backfill_reviews",
            {
                "days": DateRange.ending(DAY, 31),
                "chunk_days": 7,
                "max_chunks": 2,
                "resume": False,
            },
        ),
        (
            "review-merge --marketplace-out elsewhere",
            "publish_merged_reviews",
            {"marketplace_dir": "elsewhere"},
        ),
        (
            f"review-dashboard {LAST_DAY_OPTION} --days 30",
            "publish_dashboard",
            {"report_day": DAY, "window_days": 30},
        ),
        (
            "brand-mentions --oldest-day 2025-03-01",
            "publish_mentions",
            {"oldest_day": date(2025, 3, 1)},
        ),
        (
            "price-monitor --min-price 1 --max-price 9 --exclude A B",
            "publish_price_runs",
            {"min_price": 1, "max_price": 9, "excluded_codes": ["A", "B"]},
        ),
        ("banner-capture --limit 3", "publish_captures", {"limit": 3}),
        (
            f"banner-monitor {LAST_DAY_OPTION} --days 5",
            "monitor_snapshots",
            {"report_day": DAY, "window_days": 5},
        ),
    ],
)
def test_options_are_passed_to_job(run, monkeypatch, line, job, expected):
    signature = inspect.signature(getattr(cli, job))
    captured_args = {}
    monkeypatch.setattr(
        cli, job, lambda *args: captured_args.update(signature.bind(*args).arguments)
    )
    run(line)
    assert {name: captured_args[name] for name in expected} == expected


def test_report_is_written_in_requested_format(run, tmp_path):
    run("report --name complaint_aspects --format csv --as-of 2020-01-01")
    assert [
        row["complaints"]
        for row in read_csv_records(tmp_path / "out" / "complaint_aspects")
    ] == ["0"] * 7
    with pytest.raises(ValueError, match="covers all days"):
        run("report --name campaign_kpis --as-of 2020-01-01")


def test_spend_ledger_is_built_from_drop_folder(run, tmp_path):
    spend_dir = tmp_path / "drop" / "spend"
    spend_dir.mkdir(parents=True)
    (spend_dir / "report_250331.xlsx.csv").write_text(
        'date,media,cost\n2025-03-31,Seekora,"1,200"\n'
    )
    run(f"spend-ledger --sheets {spend_dir.parent}")
    assert [row["spend"] for row in read_csv_records(tmp_path / "out" / "ledger")] == [
        "1200.00"
    ]


def test_refresh_writes_days_from_session_table_or_events(run, table, tmp_path):
    table(schemas.WEB_EVENTS, make_event()).write.parquet(str(tmp_path / "inbox"))
    run(f"stream --name sessions --inbox {tmp_path / 'inbox'}")
    run(f"refresh-days {LAST_DAY_OPTION} --days 2 --sessions {tmp_path / 'out'}")
    assert [
        row["sessions"] for row in read_json_records(tmp_path / "out" / "days")
    ] == [1]
    run(f"refresh-days {LAST_DAY_OPTION} --days 2")
    assert [row["run"] for row in read_json_records(tmp_path / "out" / "days")] == [
        f"refresh of {DAY}"
    ] * 2


def test_spend_falls_back_to_manual_sheet_when_drop_folder_is_empty(run, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "manual.csv").write_text("Channel,Budget\nRadio,5\n")
    run(
        f"spend-by-channel {LAST_DAY_OPTION} --manual {tmp_path / 'manual.csv'} --sheets {tmp_path / 'drop'}"
    )
    assert [
        row["spend"] for row in read_json_records(tmp_path / "out" / "channel_spend")
    ] == [5, 5]


def test_saved_responses_are_added_to_the_archive(run, tmp_path):
    for feed in ("widget", "market"):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "page.json").write_text('{"reviews": [{"id": "7"}]}')
    run(f"review-archive --run-number 2 --responses {tmp_path} --store-url elsewhere")
    assert {
        row["source"] for row in read_json_records(tmp_path / "out" / "source_counts")
    } == {"Official", "Market"}
    assert [
        row["product_url"]
        for row in read_json_records(tmp_path / "out" / "marketplace_reviews")
    ] == ["elsewhere"]


def test_stream_respects_files_per_batch(spark, run, table, tmp_path):
    for name in ("first", "second"):
        table(schemas.WEB_EVENTS, make_event()).coalesce(1).write.parquet(
            str(tmp_path / "inbox" / name)
        )
    run(f"stream --name traffic --inbox {tmp_path / 'inbox'} --files-per-batch 1")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out" / "totals")), "events", "batch"
    ) == [(2, 1)]


def test_rejects_reversed_date_range(run):
    with pytest.raises(ValueError, match="before it starts"):
        run("owned-campaigns --first-day 2025-03-31 --last-day 2025-03-01")
