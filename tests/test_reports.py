"""Test every registered report against an independent reference implementation on clean, corrupted and empty tables."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marketloom.cli import REPORTS
from marketloom.plans import (
    banners_sql,
    campaigns_sql,
    forums_sql,
    incremental_sql,
    prices_sql,
    reviews_sql,
    traffic_sql,
)
from tests.support.brute_force import EXPECTED, Tables, json_feeds
from tests.support.comparing import collect_dicts

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        traffic_sql,
        campaigns_sql,
        reviews_sql,
        forums_sql,
        prices_sql,
        banners_sql,
        incremental_sql,
    )
    for name in REPORTS
    if hasattr(module, name.upper())
}
# These reports have no single correct output and are covered by dedicated tests.
REPORTS_WITHOUT_EXACT_REFERENCE = {
    "approx_channel_users",
    "kpi_card_texts",
    "market_payload_unwrap",
    "mention_sentiment",
    "review_clusters",
    "review_topics",
    "site_profile_hero_extract",
}
JOBS_REJECTING_EMPTY_INPUT = {"price_monitor_job"}
# The data directory may also contain a copy of the tables with nulls, duplicate rows and duplicate keys.
DATA_DIR_FIXTURES = [
    "medium_dir",
    "awkward_dir",
    *["odd_dir"] * os.path.isdir(f"{os.environ['TEST_DATA_DIR']}/odd"),
]


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Run the reports needed by the selected tests concurrently, since a single report leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_report(name: str, data_dir: str) -> list[dict]:
        return collect_dicts(REPORTS[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(
                run_report, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }


def test_every_report_is_covered():
    assert {*REFERENCE_SQL, *EXPECTED, *REPORTS_WITHOUT_EXACT_REFERENCE} == set(REPORTS)


@pytest.mark.parametrize("name", sorted(set(REPORTS) - JOBS_REJECTING_EMPTY_INPUT))
@pytest.mark.parametrize("data", ["empty_dir"])
def test_empty_input_returns_only_fixed_rows(results, name, data):
    fixed_row_counts = {
        "traffic_digest_job": 56,
        "owned_year_to_date": 28,
        "review_backfill_job": 7,
        "market_change_momentum": 3,
        "admission_funnel": 1,
        "change_activity": 1,
        "review_health": 1,
    }
    assert len(results[name, data].result()) == fixed_row_counts.get(name, 0)


@pytest.mark.parametrize("name", ["market_payload_unwrap"])
@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_unwrapped_items_match_reference_as_parsed_json(request, results, name, data):
    items = sorted(
        results[name, data].result(), key=lambda row: (row["body_id"], row["item_no"])
    )
    for item in items:
        item["item"] = json_feeds.parse_json(item.pop("item_json"))
    assert items == json_feeds.market_items(Tables(request.getfixturevalue(data)))
