"""Look up cached landing pages for top-ranked banners, so that only stale or missing pages are fetched."""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import DataFrame

from marketloom.defaults import TIME_ZONE
from marketloom.functions.dates import to_local_date, make_local_timestamp
from marketloom.functions.expressions import aliased_columns
from marketloom.functions.rules import RuleBook
from marketloom.functions.urls import normalize_url
from marketloom.operators.combining import join_lookup, union_all
from marketloom.operators.pages.landing import (
    filter_landing_pages,
    with_landing_texts,
    with_promo_period,
)
from marketloom.runtime import materialize

RUN_TIME = time(9, 0)
TIME_TO_LIVE = timedelta(hours=168)

_NEEDS_PAGE = "banner_rank = 1 AND link != ''"


def with_landing_details(
    banners: DataFrame,
    pages: DataFrame,
    rules: RuleBook,
    run_time: time = RUN_TIME,
    time_to_live: timedelta = TIME_TO_LIVE,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Add each banner's cache ``state`` and, if it is 'fresh', its landing page details.

    Reads ``banners`` twice. Only pages used in the result are parsed.
    """
    run_minutes = str(60 * run_time.hour + run_time.minute)
    fetch_date = to_local_date("fetched_at", time_zone)
    effective_date = f"date_add({fetch_date}, int(fetched_at > {make_local_timestamp(fetch_date, time_zone, run_minutes)}))"
    fetches = filter_landing_pages(pages).selectExpr(
        "*",
        f"{normalize_url('url', rules.terms('tracking'))} AS link",
        f"{effective_date} AS capture_date",
    )
    age_micros = f"unix_micros({make_local_timestamp('capture_date', time_zone, run_minutes)}) - unix_micros(fetched_at)"
    is_fresh = f"{age_micros} <= {time_to_live // timedelta(microseconds=1)}"
    latest_fetches = materialize(
        get_latest_fetches(banners.filter(_NEEDS_PAGE), fetches, "link").selectExpr(
            "link",
            "capture_date",
            "true AS is_wanted",
            "true AS is_cached",
            f"if({is_fresh}, page_id, NULL) AS page_id",
        )
    )
    fresh_fetches = latest_fetches.filter("page_id IS NOT NULL")
    used_pages = filter_landing_pages(pages).join(fresh_fetches, "page_id", "left_semi")
    details = with_promo_period(with_landing_texts(used_pages, rules)).selectExpr(
        "page_id",
        *(
            f"{name} AS landing_{name}"
            for name in ("title", "subtitle", "summary", "status")
        ),
        "plan_start",
        "plan_end",
    )
    cache_entries = union_all(
        fresh_fetches.join(details, "page_id"), latest_fetches.filter("page_id IS NULL")
    )
    state = """CASE WHEN banner_rank > 1 THEN 'skipped' WHEN link = '' THEN 'no_href'
        WHEN is_cached IS NULL THEN 'missing' WHEN page_id IS NULL THEN 'stale' ELSE 'fresh' END"""
    flagged_banners = banners.selectExpr("*", f"{_NEEDS_PAGE} AS is_wanted")
    return join_lookup(
        flagged_banners, cache_entries, ["link", "capture_date", "is_wanted"]
    ).selectExpr("* EXCEPT (is_wanted, is_cached)", f"{state} AS state")


def get_latest_fetches(
    lookups: DataFrame, fetches: DataFrame, join_key: str
) -> DataFrame:
    """Return the latest ``fetched_at`` and its ``page_id`` for each ``join_key`` and ``capture_date`` in ``lookups``.

    A fetch is effective from its own ``capture_date`` onward. This is an as-of join on a shared timeline with one row
    per key and day, so frequently fetched or requested pages do not cause skew.
    """
    timeline = union_all(
        fetches.selectExpr(
            join_key, "capture_date", "struct(fetched_at, page_id) AS fetch"
        ),
        lookups.selectExpr(join_key, "capture_date", "true AS is_wanted"),
    )
    return (
        timeline.groupBy(join_key, "capture_date")
        .agg(*aliased_columns(fetch="max(fetch)", is_wanted="bool_or(is_wanted)"))
        .selectExpr(
            "* EXCEPT (fetch)",
            f"max(fetch) OVER (PARTITION BY {join_key} ORDER BY capture_date) AS fetch",
        )
        .filter("is_wanted AND fetch IS NOT NULL")
        .select(join_key, "capture_date", "fetch.*")
    )


def get_links_to_fetch(enriched_banners: DataFrame) -> DataFrame:
    """Return the distinct links whose landing page is stale or missing."""
    return (
        enriched_banners.filter("state IN ('stale', 'missing')")
        .select("link")
        .distinct()
    )
