"""KPI cards for multiple shops, built from each shop's historical report bundles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.dates import YEAR_PATTERN
from marketloom.functions.display import (
    show_change,
    show_count,
    show_currency,
    show_percent,
    show_points,
)
from marketloom.functions.expressions import literal
from marketloom.functions.json_values import (
    FALSY_VALUES,
    as_number,
    get_field,
    coalesce_fields,
    with_parsed_json,
)
from marketloom.functions.numbers import MONEY_TYPE, growth_or_null
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import extract
from marketloom.operators.periods import WEEK_SHIFT, YEAR_SHIFT
from marketloom.operators.ranking import first_per_group

BUNDLE_FILE_NAME = (
    rf"^[^/]+/(?:daily/|weekly/END_)({YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}})\.json\z"
)
BUNDLE_KEY = ("shop", "mode", "day")
KPIS = ("sessions", "orders", "revenue", "signups", "cvr")
COMPARISONS = {"wow": WEEK_SHIFT, "yoy": YEAR_SHIFT}


def read_bundle_kpis(stored_json: DataFrame, rules: RuleBook) -> DataFrame:
    """Extract the five KPIs from the latest copy of each bundle, supporting all historical schemas."""
    bundles = (
        stored_json.filter("feed = 'digest'")
        .selectExpr(
            "*",
            "split_part(file_name, '/', 1) AS shop",
            "split_part(file_name, '/', 2) AS mode",
            f"try_cast({extract('file_name', BUNDLE_FILE_NAME)} AS date) AS day",
        )
        .filter("day IS NOT NULL")
    )
    # Parse before deduplicating to shuffle five numbers per bundle instead of the whole JSON body.
    parsed_kpis = with_parsed_json(bundles, "body", "bundle").selectExpr(
        *BUNDLE_KEY,
        "fetched_at",
        "body_id",
        *(f"{_extract_kpi(rules.terms_of('kpi_path', kpi))} AS {kpi}" for kpi in KPIS),
    )
    return first_per_group(
        parsed_kpis, BUNDLE_KEY, ["fetched_at DESC", "body_id DESC"]
    ).selectExpr(
        *BUNDLE_KEY,
        "try_cast(bround(sessions) AS bigint) AS sessions",
        "try_cast(bround(orders) AS bigint) AS orders",
        f"try_cast(bround(revenue, 2) AS {MONEY_TYPE}) AS revenue",
        "try_cast(bround(signups) AS bigint) AS signups",
        # Some schemas stored the conversion rate as a percentage.
        "double(cvr) / if(cvr > 1, 100, 1) AS cvr",
    )


def build_cards(kpis: DataFrame, target_day: date) -> DataFrame:
    """Return KPIs with WoW and YoY changes per shop and mode for ``target_day``, falling back to the latest day.

    The history has gaps, and a missing baseline day is never replaced with a nearby one.
    """
    kpi_struct = f"struct({', '.join(KPIS)})"
    history_window = "PARTITION BY shop, mode ORDER BY unix_date(day)"
    baseline_exprs = [
        f"first({kpi_struct}) OVER ({history_window} RANGE BETWEEN {lag_days} PRECEDING AND {lag_days} PRECEDING) AS {name}"
        for name, lag_days in COMPARISONS.items()
    ]
    change_exprs = [
        f"{f'cvr - {name}.cvr' if kpi == 'cvr' else growth_or_null(kpi, f'{name}.{kpi}')} AS {kpi}_{name}"
        for name in COMPARISONS
        for kpi in KPIS
    ]
    order_by = [f"day = {literal(target_day)} DESC", "day DESC"]
    return first_per_group(
        kpis.selectExpr("*", *baseline_exprs), ["shop", "mode"], order_by
    ).selectExpr(
        *BUNDLE_KEY, *KPIS, *change_exprs, f"{show_currency('revenue')} AS revenue_text"
    )


def format_cards(cards: DataFrame) -> DataFrame:
    """Format each card's KPI values and changes as display strings."""
    value_formatters = {"revenue": show_currency, "cvr": show_percent}
    display_exprs = []
    for kpi in KPIS:
        display_exprs.append(f"{value_formatters.get(kpi, show_count)(kpi)} AS {kpi}")
        format_change = show_points if kpi == "cvr" else show_change
        display_exprs.extend(
            f"{format_change(f'{kpi}_{name}')} AS {kpi}_{name}" for name in COMPARISONS
        )
    return cards.selectExpr(*BUNDLE_KEY, *display_exprs)


def _extract_kpi(paths: list[str]) -> str:
    # Older schemas wrote 0 for values stored elsewhere, so 0 is only accepted from the last path.
    fallback_expr = get_field("bundle", paths[-1]) if paths else "NULL"
    return as_number(
        f"coalesce({coalesce_fields('bundle', paths, FALSY_VALUES)}, {fallback_expr})",
        allow_commas=True,
    )
