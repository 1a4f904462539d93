"""Tests for owned campaign transformations on hand-written rows and for the campaign job's output."""

from __future__ import annotations

import json
from datetime import date

from marketloom.functions.dates import DateRange
from marketloom.jobs.owned_campaigns import publish_campaigns, publish_workbook
from marketloom.operators.campaigns import attribution, history, messages, sends
from marketloom.operators.campaigns.channel_rules import ChannelRules, KeywordCondition
from marketloom.operators.periods import select_distinct_days
from marketloom.operators.traffic.sessions import build_sessions
from marketloom.plans import campaigns
from marketloom.sources import schemas
from marketloom.sources.csv_files import read_workbook_csv
from tests.support.comparing import list_data_files, read_json_records, collect_tuples
from tests.support.rows import DAY, make_event, make_purchase, make_sheet

YEAR_AGO = date(2024, 3, 31)


def test_owned_sessions_require_keyword_prefix_but_channel_matches_anywhere(table):
    events = table(
        schemas.WEB_EVENTS,
        make_event(session=1, campaign="spring_lms", medium="cpc"),
        make_event(session=2, campaign="edm_films"),
        make_event(session=3, campaign="Sale", term="TLK_1"),
    )
    owned_df = attribution.label_owned_sessions(build_sessions(events))
    assert collect_tuples(owned_df, "channel", "send_id", "term") == [
        ("LMS", "edm_films", "-"),
        ("TALK", "TLK_1", "TLK_1"),
    ]


def test_channel_labels_depend_on_channel_rules(table):
    utm_params = [("EDM_films", "email"), ("spring_lms", "cpc"), ("app", "Push")]
    rows = (
        make_event(session=i, campaign=name, medium=medium)
        for i, (name, medium) in enumerate(utm_params)
    )
    sessions = build_sessions(table(schemas.WEB_EVENTS, *rows))
    assert collect_tuples(
        attribution.audit_channels(sessions),
        "channel",
        "medium_first_channel",
        "agrees",
    ) == [
        ("LMS", "EDM", False),
        ("OTHER", "LMS", False),
        ("OTHER", "OTHER", True),
    ]
    push_df = attribution.label_owned_sessions(
        sessions, ChannelRules((("PUSH", KeywordCondition(("PUSH",))),))
    )
    assert collect_tuples(push_df, "channel", "send_id") == [("PUSH", "app")]


def test_send_date_prefers_campaign_over_term(table):
    campaign_terms = [
        ("lms_0115", "20230301"),
        ("x_0115_240230", "-"),
        ("x_1301_10115", "t_250301"),
        ("x", "-"),
    ]
    rows = [
        {"day": YEAR_AGO, "campaign": campaign, "term": term}
        for campaign, term in campaign_terms
    ]
    result_df = sends.with_send_date(
        table("id int, day date, campaign string, term string", *rows)
    )
    expected = [
        (1, 2024, "0115"),
        (2, 2024, "0230"),
        (3, 2025, "0301"),
        (4, None, None),
    ]
    assert collect_tuples(result_df, "id", "send_year", "mmdd") == expected


def test_leap_day_has_no_year_over_year_match(table):
    days = [date(2023, 2, 28), date(2024, 2, 28), date(2024, 2, 29), date(2025, 2, 28)]
    facts = table("id int, day date", *({"day": day} for day in days))
    prior_year_df = history.with_prior_year(facts, select_distinct_days(facts)).filter(
        "bundle_day != day"
    )
    assert collect_tuples(prior_year_df, "day", "bundle_day") == [
        (days[0], days[1]),
        (days[1], days[3]),
    ]


def test_workbook_sync_is_idempotent(spark, shop, tmp_path):
    kpis = campaigns.campaign_kpis(spark, shop.folder)
    titles = messages.aggregate_schedule_titles(shop.sheets)
    first = publish_workbook(
        messages.sync_workbook(kpis, shop.message_edits.drop("note"), titles),
        str(tmp_path),
    )
    edits = read_workbook_csv(spark, str(tmp_path / "message_workbook"))
    second = publish_workbook(
        messages.sync_workbook(kpis, edits, titles), str(tmp_path)
    )
    assert collect_tuples(second.drop("origin")) == collect_tuples(first.drop("origin"))
    assert {row.note for row in first.collect()} == {""}


def test_bundles_are_preserved_unless_overwritten_and_include_prior_year(
    spark, table, tmp_path
):
    calendar = table(
        schemas.SHEET_ROWS,
        *make_sheet("schedule", "2025.xlsx", [None, None, "Planned", "3월 31일"]),
    )
    edit = {
        "day": DAY,
        "channel": "TALK",
        "send_id": "talk_a",
        "campaign": " talk_a",
        "term": "-",
    }
    edits = table(schemas.MESSAGE_EDITS, edit | {"message_body": "Edited"})
    events = [
        make_purchase("t", 5, campaign="talk_a"),
        make_event(session=2, day=YEAR_AGO, campaign="talk_old"),
    ]
    late_event = make_event(session=3, campaign="talk_a")

    def run_job(rows, **options):
        published = publish_campaigns(
            table(schemas.WEB_EVENTS, *rows), edits, calendar, str(tmp_path), **options
        )
        return collect_tuples(published, "sessions", "message_title", "message_body")

    assert run_job(events) == [(1, "", ""), (1, "Planned", "Edited")]
    files = list_data_files(tmp_path / "bundles")
    assert run_job([*events, late_event]) == [(1, "", ""), (1, "Planned", "Edited")]
    assert list_data_files(tmp_path / "bundles") == files
    assert run_job(
        [*events, late_event], days=DateRange.ending(DAY, 3), overwrite=True
    ) == [(2, "Planned", "Edited")]

    bundle = read_json_records(tmp_path / "bundles" / f"bundle_day={DAY}")
    assert sorted(row["row_type"] for row in bundle) == [
        "CAMPAIGN",
        "CAMPAIGN",
        "PRODUCT",
        "PRODUCT_USER",
        "SCHEDULE",
    ]
    assert json.loads((tmp_path / "manifest.json").read_text()) == {
        "available_days": [str(YEAR_AGO), str(DAY)]
    }
    ytd_df = campaigns.owned_year_to_date(spark, "unused", bundle_dir=str(tmp_path))
    assert collect_tuples(
        ytd_df.filter("channel = 'Total' AND metric = 'sessions'")
    ) == [("Total", "sessions", 2, 1, 1)]
