"""Compute gaps between list and marketplace prices, and price changes between runs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    all_of,
    any_of,
    array_literal,
    is_in,
    literal,
    aliased_columns,
)
from marketloom.functions.text import contains
from marketloom.operators.prices.catalog import clean_code
from marketloom.operators.prices.offers import SEARCH_KEY
from marketloom.operators.ranking import top_per_order

STATUSES = ("kept", "excluded", "no_price", "no_image")

RANKED_COLUMNS = ("code", "list_price", "lowest", "gap", "move", "confidence")
GAP_ORDERS = {
    "abs_gap_desc": "abs(gap) DESC",
    "gap_desc": "gap DESC",
    "gap_asc": "gap",
    "lowest_asc": "lowest",
    "lowest_desc": "lowest DESC",
    "list_price_desc": "list_price DESC",
    "code_asc": "code",
    "move_asc": "move",
    "move_desc": "move DESC",
    "confidence_desc": "confidence DESC",
}

_KEPT_PRICE = "if(status = 'kept', lowest, NULL)"


def compute_price_gaps(
    catalog: DataFrame,
    cheapest_offers: DataFrame,
    images: DataFrame,
    run_dates: Sequence[date],
    excluded_codes: Iterable[str],
) -> DataFrame:
    """Compute each product's status, gap to the list price and price change for each of the ordered ``run_dates``.

    The price change (``move``) is relative to the previous run and is null unless the status is 'kept' in both.
    """
    status = f"""CASE WHEN {is_in('code', excluded_codes)} THEN 'excluded'
        WHEN lowest IS NULL THEN 'no_price' WHEN image IS NULL THEN 'no_image' ELSE 'kept' END"""
    return (
        catalog.join(
            images.selectExpr("code", "image_url AS official_image"), "code", "left"
        )
        .selectExpr("*", f"explode({array_literal(run_dates, 'date')}) AS run_date")
        .join(cheapest_offers, list(SEARCH_KEY), "left")
        .selectExpr(
            *SEARCH_KEY,
            "name_en",
            "name_ko",
            "list_price",
            "lowest",
            "mall",
            "coalesce(confidence, 0) AS confidence",
            "coalesce(official_image, image) AS image",
            "top_offers",
        )
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "*",
            f"if(lowest > 0, list_price - {_KEPT_PRICE}, NULL) AS gap",
            f"lag({_KEPT_PRICE}) OVER (PARTITION BY code ORDER BY run_date) AS previous",
        )
        .selectExpr("*", f"{_KEPT_PRICE} - previous AS move")
    )


def fill_first_run_price_changes(
    gaps: DataFrame, first_run_date: date, previous_run: DataFrame
) -> DataFrame:
    """Fill in the price changes for ``first_run_date`` from the stored result of the previous run."""
    kept_products = previous_run.filter("status = 'kept'")
    previous_prices = kept_products.selectExpr(
        f"{literal(first_run_date)} AS run_date", "code", "lowest AS stored"
    )
    return (
        gaps.join(previous_prices, list(SEARCH_KEY), "left")
        .selectExpr(
            "* EXCEPT (previous, move, stored)",
            "coalesce(previous, stored) AS previous",
        )
        .selectExpr("*", f"{_KEPT_PRICE} - previous AS move")
    )


def summarize_runs(gaps: DataFrame) -> DataFrame:
    """Aggregate counts by run and product line (the first two characters of the code), plus a total per run."""
    count_exprs = {
        "products": "count(*)",
        **{status: f"count_if(status = '{status}')" for status in STATUSES},
        "undercut": "count_if(gap > 0)",
        "cheaper": "count_if(move < 0)",
        "dearer": "count_if(move > 0)",
    }
    with_prefix = gaps.selectExpr(
        "*", "explode(array(left(code, 2), 'Total')) AS prefix"
    )
    return with_prefix.groupBy("run_date", "prefix").agg(
        *aliased_columns(**count_exprs)
    )


def filter_gaps(
    gaps: DataFrame, search: str = "", undercut: bool = False, missing: bool = False
) -> DataFrame:
    """Filter to status 'kept' ('no_price' if ``missing``), and optionally by search term and to undercut products."""
    conditions = ["status = 'no_price'" if missing else "status = 'kept'"]
    if search:
        conditions.append(
            any_of(
                contains(f"lower({name})", search.lower())
                for name in ("code", "name_en", "name_ko")
            )
        )
    if undercut:
        conditions.append("gap > 0")
    return gaps.filter(all_of(conditions))


def rank_gaps(
    gaps: DataFrame, sort_names: Iterable[str] = tuple(GAP_ORDERS), k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per run for each sort order in ``sort_names``."""
    sort_orders = {name: [GAP_ORDERS[name], "code"] for name in sort_names}
    ranked = top_per_order(
        gaps.select("run_date", *RANKED_COLUMNS), ["run_date"], sort_orders, k
    )
    return ranked.select("run_date", "sort_order", "place", *RANKED_COLUMNS)


def get_offer_cache_states(
    catalog: DataFrame,
    offers: DataFrame,
    now: datetime,
    time_to_live: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Classify each product's latest search as of ``now`` as 'fresh', 'stale' or 'missing'."""
    latest_searches = (
        offers.filter(f"fetched_at <= {literal(now)}")
        .groupBy(*aliased_columns(code=clean_code("code")), "fetched_at")
        .count()
        .groupBy("code")
        .agg(
            *aliased_columns(
                last_fetched="max(fetched_at)", found="max_by(count, fetched_at)"
            )
        )
    )
    is_fresh = f"last_fetched >= {literal(now - time_to_live)}"
    return (
        catalog.select("code")
        .join(latest_searches, "code", "left")
        .selectExpr(
            "code",
            "last_fetched",
            f"CASE WHEN last_fetched IS NULL THEN 'missing' WHEN {is_fresh} THEN 'fresh' ELSE 'stale' END AS state",
            f"if({is_fresh}, found, 0) AS cached_offers",
        )
    )
