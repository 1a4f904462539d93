"""Banner collection health metrics per site and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    any_of,
    array_literal,
    case_when,
    is_in,
    aliased_columns,
)
from marketloom.functions.numbers import safe_divide
from marketloom.functions.text import trim
from marketloom.operators.banners.capture import SITE_DAY_KEYS
from marketloom.operators.combining import union_all

# Each image status is counted under the first matching condition.
IMAGE_OUTCOMES = {
    "img_ok": "status = 'ok'",
    "img_cached": "status = 'cached'",
    "img_no_url": "status = 'no_url'",
    "img_blocked": "status IN ('http_403', 'http_429', 'blocked_html')",
    "img_transport_fail": "status IN ('download_fail', 'exception') OR startswith(status, 'http_5')",
    "img_other_fail": "status != ''",
}
MIN_CONFIDENCE = 0.7
WARNING_THRESHOLDS = {
    "fallback_share": 0.6,
    "low_confidence_share": 0.5,
    "landing_fail_share": 0.5,
}


def check_collection_health(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute failure counts and rates for every known site on each of ``dates``, plus an overall row per date."""
    outcome = case_when(
        ((condition, f"'{name}'") for name, condition in IMAGE_OUTCOMES.items()), "NULL"
    )
    landing_attempted = "landing_text_status NOT IN ('', 'skipped', 'no_href')"
    count_conditions = {
        "banners": "banner_id IS NOT NULL",
        **{name: f"outcome = '{name}'" for name in IMAGE_OUTCOMES},
        "fallbacks": "is_fallback",
        "confident": f"nanvl(confidence_score, 0) >= {MIN_CONFIDENCE}",
        "landings": landing_attempted,
        "failed_landings": f"{landing_attempted} AND landing_text_status != 'ok'",
    }
    date_array = array_literal(dates, "date")
    banners = (
        snapshots.filter(is_in("snapshot_date", dates))
        .selectExpr("*", f"lower({trim('img_status')}) AS status")
        .selectExpr("*", f"{outcome} AS outcome")
    )
    site_date_spine = (
        snapshots.select("brand_key")
        .distinct()
        .selectExpr("brand_key", f"explode({date_array}) AS snapshot_date")
    )
    exceeds_threshold = any_of(
        f"{metric} > {threshold}" for metric, threshold in WARNING_THRESHOLDS.items()
    )
    return (
        union_all(banners, site_date_spine)
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in count_conditions.items()
                }
            )
        )
        .selectExpr(
            "* EXCEPT (brand_key)",
            "stack(2, 'brand', brand_key, 'all', '') AS (scope, brand_key)",
        )
        .groupBy("snapshot_date", "scope", "brand_key")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in count_conditions},
                empty_brands="count_if(banners = 0)",
            )
        )
        .selectExpr(
            "snapshot_date",
            "scope",
            "brand_key",
            "banners",
            "empty_brands",
            *IMAGE_OUTCOMES,
            f"{safe_divide('fallbacks', 'banners')} AS fallback_share",
            f"{safe_divide('banners - confident', 'banners')} AS low_confidence_share",
            f"{safe_divide('failed_landings', 'landings')} AS landing_fail_share",
        )
        .selectExpr("*", f"empty_brands > 0 OR {exceeds_threshold} AS warn")
    )
