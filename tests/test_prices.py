"""Tests for offer filtering on hand-written rows and for the price history."""

from __future__ import annotations

import json
from datetime import date

import pytest

from marketloom.functions.rules import RuleBook
from marketloom.jobs.price_monitor import publish_price_runs
from marketloom.operators.prices.gaps import filter_gaps
from marketloom.operators.prices.offers import screen_offers
from marketloom.sources import schemas
from tests.support.comparing import (
    read_csv_records,
    list_data_files,
    read_json_records,
    collect_tuples,
)

EMPTY_RULES = RuleBook({})
RUN_DATES = [date(2025, 3, day) for day in (1, 2, 3)]


def make_offer(code: str, price: object, run_date: date = RUN_DATES[0]) -> dict:
    return {
        "run_date": run_date,
        "code": code,
        "title": f"<b>{code}</b>",
        "lprice": str(price),
        "image": "picture",
    }


@pytest.fixture
def monitor(table, tmp_path):
    def run_monitor(*offers, codes="ABC", **options):
        products = (
            {"code": code, "name_en": f"Tent {code}", "list_price": "₩100"}
            for code in codes
        )
        inputs = (
            table(schemas.PRODUCT_CATALOG, *products),
            table(schemas.MALL_OFFERS, *offers),
            table(schemas.SHEET_ROWS),
        )
        return publish_price_runs(*inputs, EMPTY_RULES, str(tmp_path), **options)

    return run_monitor


def test_unparseable_price_is_filtered_only_by_min_price(table):
    offers = table(
        schemas.MALL_OFFERS,
        make_offer("A", "1,000"),
        make_offer("A", 5),
        make_offer("A", 50),
    )
    assert collect_tuples(
        screen_offers(offers, EMPTY_RULES, max_price=10), "price"
    ) == [(5,), (None,)]
    assert collect_tuples(
        screen_offers(offers, EMPTY_RULES, min_price=0, max_price=None), "price"
    ) == [(5,), (50,)]


def test_price_change_is_null_when_previous_run_has_no_price(monitor):
    gaps = monitor(
        make_offer("A", 90, RUN_DATES[0]),
        make_offer("B", 70, RUN_DATES[1]),
        make_offer("A", 80, RUN_DATES[2]),
        make_offer("B", 75, RUN_DATES[2]),
    )
    latest_gaps = gaps.filter(f"run_date = '{RUN_DATES[2]}'")
    assert collect_tuples(latest_gaps, "code", "gap", "move") == [
        ("A", 20, None),
        ("B", 25, 5),
        ("C", None, None),
    ]


def test_new_run_compares_with_stored_run_and_overwrites_only_its_partition(
    monitor, tmp_path
):
    monitor(make_offer("A", 90))
    first_run_files = list_data_files(tmp_path / "runs")
    for price in (70, 80):
        gaps = monitor(
            make_offer("A", price, RUN_DATES[1]),
            make_offer("A", 99, RUN_DATES[1]),
            excluded_codes=["B"],
        )
        assert collect_tuples(gaps.filter("code = 'A'"), "previous", "move") == [
            (90, price - 90)
        ]
    assert first_run_files < list_data_files(tmp_path / "runs")

    [stored_row] = (
        row
        for row in read_csv_records(tmp_path / "runs" / f"run_date={RUN_DATES[1]}")
        if row["code"] == "A"
    )
    assert [offer["price"] for offer in json.loads(stored_row["top_offers"])] == [
        80,
        99,
    ]
    first_counts, second_counts = (
        read_json_records(tmp_path / "status_counts" / f"run_date={run_date}")
        for run_date in RUN_DATES[:2]
    )
    assert {row["status"]: row["count"] for row in first_counts} == {
        "kept": 1,
        "no_price": 2,
    }
    assert {row["status"]: row["count"] for row in second_counts} == {
        "kept": 1,
        "excluded": 1,
        "no_price": 1,
    }


def test_gaps_can_be_searched_and_filtered(monitor):
    gaps = monitor(make_offer("A", 90), make_offer("B", 110))
    assert collect_tuples(filter_gaps(gaps, search="TENT b"), "code") == [("B",)]
    assert collect_tuples(filter_gaps(gaps, undercut=True), "code") == [("A",)]
    assert collect_tuples(filter_gaps(gaps, missing=True), "code") == [("C",)]


def test_rejects_empty_catalog(monitor):
    with pytest.raises(ValueError, match="no products"):
        monitor(make_offer("A", 90), codes=[" ", "nan"])
