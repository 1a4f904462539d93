"""Send-level counts and totals. A send spans many campaign rows, so its totals are stored on exactly one of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketloom.functions.expressions import computed_once, aliased_columns
from marketloom.functions.numbers import to_money
from marketloom.functions.text import extract
from marketloom.operators.campaigns.attribution import CAMPAIGN_KEY

MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"
# Year patterns, longest first, mapped to the SQL prefix that expands each to four digits.
YEAR_PREFIX_BY_PATTERN = {
    "20[0-9]{2}": "''",
    "[0-9]{2}": "'20'",
    "": "lpad(string(year(day)), 4, '0')",
}


def with_send_totals(campaigns: DataFrame) -> DataFrame:
    """Add totals to the first row of each day, channel and send ID. User counts are summed, not deduplicated."""
    aggregations = {
        "send_sessions": "sum(sessions)",
        "send_users": "sum(users)",
        "send_purchases": "sum(purchases)",
        "send_revenue": to_money("sum(revenue)"),
        "send_items": "sum(items_purchased)",
    }
    return _with_totals_on_first_row(campaigns, campaigns, ["send_id"], aggregations)


def with_send_date(campaigns: DataFrame) -> DataFrame:
    """Add ``send_year`` and ``mmdd`` parsed from the campaign name, falling back to the link term."""
    date_candidates = [
        f"concat({year_prefix}, nullif({extract(name, f'(?<![0-9]){year_pattern}{MONTH_DAY_PATTERN}(?![0-9])', 0)}, ''))"
        for name in ("campaign", "term")
        for year_pattern, year_prefix in YEAR_PREFIX_BY_PATTERN.items()
    ]
    parsed = computed_once(
        campaigns.selectExpr("*", f"coalesce({', '.join(date_candidates)}) AS _sent"),
        "_sent",
    )
    return parsed.selectExpr(
        "* EXCEPT (_sent)",
        "int(left(_sent, 4)) AS send_year",
        "substr(_sent, 5) AS mmdd",
    )


def with_send_date_totals(campaigns: DataFrame) -> DataFrame:
    """Add the send date, and store total sessions on the first row of each day, channel and send date."""
    dated_campaigns = with_send_date(campaigns)
    aggregations = {"send_sessions": "sum(sessions)"}
    return _with_totals_on_first_row(
        dated_campaigns,
        dated_campaigns.filter("mmdd IS NOT NULL"),
        ["send_year", "mmdd"],
        aggregations,
    )


def _with_totals_on_first_row(
    df: DataFrame,
    eligible_rows: DataFrame,
    send_keys: Sequence[str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    # Aggregate and join back on the unique key, because a window would shuffle a large send into a single task.
    send_totals = (
        eligible_rows.groupBy("day", "channel", *send_keys)
        .agg(
            *aliased_columns(
                leader="min(struct(campaign, term, send_id))", **aggregations
            )
        )
        .selectExpr("day", "channel", "leader.*", "1 AS send_count", *aggregations)
    )
    total_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in ("send_count", *aggregations)
    )
    return df.join(send_totals, list(CAMPAIGN_KEY), "left").selectExpr(
        *df.columns, *total_exprs
    )
