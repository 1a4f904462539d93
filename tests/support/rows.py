"""Factory functions for test input rows."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

DAY = date(2025, 3, 31)


def make_event(
    name: str = "page_view",
    session: int = 1,
    day: date = DAY,
    at: int = 1,
    **params: str,
) -> dict:
    """Build an event for a fixed device ID, with ``params`` as its string-valued event parameters."""
    string_params = [
        {"key": key, "value": {"string_value": value}} for key, value in params.items()
    ]
    return {
        "event_date": day,
        "event_timestamp": at,
        "event_name": name,
        "user_pseudo_id": "device",
        "event_params": [
            {"key": "ga_session_id", "value": {"int_value": session}},
            *string_params,
        ],
    }


def make_purchase(transaction_id: str, *prices: int, **event_kwargs) -> dict:
    """Build a purchase event with one single-unit item per price, with IDs 'item-0', 'item-1' and so on."""
    items = [
        {"item_id": f"item-{n}", "quantity": 1, "item_revenue": Decimal(price)}
        for n, price in enumerate(prices)
    ]
    return make_event("purchase", **event_kwargs) | {
        "ecommerce": {"transaction_id": transaction_id},
        "items": items,
    }


def make_sheet(folder: str, name: str, *rows: list, hour: int = 0) -> list[dict]:
    """Build the rows of one spreadsheet. ``hour`` sets the UTC hour of its modification time."""
    metadata = {
        "folder": folder,
        "source_file": name,
        "source_mtime": datetime(2025, 4, 1, hour, tzinfo=timezone.utc),
    }
    return [
        {**metadata, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, 1)
    ]
