"""Marketing channel classification and performance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    array_literal,
    columns,
    is_in,
    literal,
    aliased_columns,
)
from marketloom.functions.numbers import growth, to_money
from marketloom.functions.rules import RuleBook, first_matching_label
from marketloom.functions.text import (
    contains_any,
    first_non_empty,
    normalize_whitespace,
    trim,
)
from marketloom.operators.combining import union_all
from marketloom.operators.periods import (
    REPORT_KEY,
    YEAR_SHIFT,
    compare_periods,
    explode_to_periods,
    filter_by_days,
    expand_report_modes,
)
from marketloom.operators.ranking import top_per_group
from marketloom.operators.traffic.kpis import TRAFFIC_METRICS, aggregate_daily_totals

PAID, OTHER, TOTAL = "Paid AD", "Other", "Total"
NAMED_BUCKETS = ("Organic", PAID, "Owned", "Awareness", "SNS")

SOURCE_MEDIUM = (
    "concat(coalesce(source, '(not set)'), ' / ', coalesce(medium, '(not set)'))"
)

_SESSION_CHANGES = (
    f"{growth('sessions', 'previous_sessions')} AS sessions_wow",
    f"{growth('sessions', 'year_ago_sessions')} AS sessions_yoy",
)
_REVENUE = f"{to_money('revenue')} AS revenue"

# 2^13 registers keep the standard error of a visitor estimate near 1%.
_SKETCH_BITS = 13


def with_source_medium(sessions: DataFrame) -> DataFrame:
    """Add ``source_medium`` and default null campaigns to '(not set)', as the channel rules expect."""
    return sessions.withColumns(
        columns(source_medium=SOURCE_MEDIUM, campaign="coalesce(campaign, '(not set)')")
    )


def classify_traffic(traffic: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the ``bucket`` of the first matching channel rule, and the ``sub_channel`` for paid traffic."""
    source_name = first_non_empty(
        normalize_whitespace("substring_index(_source, '/', 1)"), "'other'"
    )
    bucket = first_matching_label(
        rules["channel"], "_source", "_campaign", otherwise=literal(OTHER)
    )
    sub_channel = first_matching_label(
        rules["paid_sub"], "_source", "_campaign", otherwise=source_name
    )
    return (
        traffic.selectExpr(
            "*", "lower(source_medium) AS _source", "lower(campaign) AS _campaign"
        )
        .selectExpr("*", f"{bucket} AS bucket")
        .selectExpr(
            "* EXCEPT (_source, _campaign)",
            f"if(bucket = '{PAID}', {sub_channel}, NULL) AS sub_channel",
        )
    )


def aggregate_daily_traffic(sessions: DataFrame, rules: RuleBook) -> DataFrame:
    """Return classified daily totals per source and campaign, the small base table for all channel reports.

    The rules run after the aggregation, once per distinct source and day rather than once per session.
    """
    return classify_traffic(
        aggregate_daily_totals(
            with_source_medium(sessions), ["source_medium", "campaign"]
        ),
        rules,
    )


def compare_channels(
    traffic: DataFrame, report_days: DataFrame, year_shift: int = YEAR_SHIFT
) -> DataFrame:
    """Compare the six buckets and their total across periods for each report, including buckets with no traffic."""
    report_bucket = f"if({is_in('bucket', NAMED_BUCKETS)}, bucket, '{OTHER}')"
    bucket_traffic = traffic.selectExpr(
        "day", f"explode(array({report_bucket}, '{TOTAL}')) AS bucket", *TRAFFIC_METRICS
    )
    bucket_spine = expand_report_modes(report_days).selectExpr(
        "*", f"explode({array_literal([*NAMED_BUCKETS, OTHER, TOTAL])}) AS bucket"
    )
    # Refunds can make revenue in the 'Other' bucket negative, so clamp it to zero.
    revenue_expr = to_money(f"if(bucket = '{OTHER}', greatest(revenue, 0), revenue)")
    comparison = compare_periods(
        union_all(explode_to_periods(bucket_traffic), bucket_spine),
        report_days,
        ["bucket"],
        TRAFFIC_METRICS,
        year_shift,
    )
    return comparison.selectExpr(
        *REPORT_KEY,
        "bucket",
        "sessions",
        "orders",
        f"{revenue_expr} AS revenue",
        "previous_sessions",
        "year_ago_sessions",
        *_SESSION_CHANGES,
    )


def break_down_paid(
    traffic: DataFrame,
    report_days: DataFrame,
    rules: RuleBook,
    max_extras: int = 6,
    year_shift: int = YEAR_SHIFT,
) -> DataFrame:
    """Report paid traffic for every core sub-channel, the top ``max_extras`` others, and the overall total."""
    core_sub_channels = rules.terms("paid_core")
    # A null sub-channel marks the total row.
    paid_traffic = traffic.filter("sub_channel IS NOT NULL").selectExpr(
        "day", "explode(array(sub_channel, NULL)) AS sub_channel", "sessions", "revenue"
    )
    sub_channel_spine = expand_report_modes(report_days).selectExpr(
        "*", f"explode({array_literal([*core_sub_channels, None])}) AS sub_channel"
    )
    kind_expr = f"CASE WHEN sub_channel IS NULL THEN 'total' WHEN {is_in('sub_channel', core_sub_channels)} THEN 'core' ELSE 'extra' END"
    comparison = compare_periods(
        union_all(explode_to_periods(paid_traffic), sub_channel_spine),
        report_days,
        ["sub_channel"],
        ["sessions", "revenue"],
        year_shift,
    ).selectExpr("*", f"{kind_expr} AS kind")
    # The top-k limit only affects 'extra' rows; each core or total row has its own partition.
    partition_keys = [*REPORT_KEY, "kind", "if(kind = 'core', sub_channel, NULL)"]
    return top_per_group(
        comparison,
        partition_keys,
        ["sessions DESC", "revenue DESC", "sub_channel"],
        max_extras,
    ).selectExpr(
        *REPORT_KEY,
        "kind",
        f"coalesce(sub_channel, '{TOTAL}') AS sub_channel",
        "sessions",
        _REVENUE,
        *_SESSION_CHANGES,
        "year_ago_sessions > 0 AS has_yoy",
    )


def rank_paid_sources(traffic: DataFrame, rules: RuleBook, k: int = 3) -> DataFrame:
    """Return each day's top ``k`` paid sources by revenue, with their subtotal at ``place`` 0."""
    paid_sources = (
        traffic.filter(
            contains_any("lower(source_medium)", rules.lowered_terms("paid_group"))
        )
        .groupBy("day", "source_medium")
        .agg(*aliased_columns(sessions="sum(sessions)", revenue="sum(revenue)"))
    )
    return (
        top_per_group(paid_sources, ["day"], ["revenue DESC", "source_medium"], k)
        .selectExpr(
            "day",
            f"stack(2, place, source_medium, 0, '{TOTAL}') AS (place, source_medium)",
            "sessions",
            "revenue",
        )
        .groupBy("day", "place", "source_medium")
        .agg(
            *aliased_columns(sessions="sum(sessions)", revenue=to_money("sum(revenue)"))
        )
    )


def rank_unclassified_sources(
    traffic: DataFrame,
    report_days: DataFrame,
    k: int = 12,
    year_shift: int = YEAR_SHIFT,
) -> DataFrame:
    """Return the top ``k`` sources by sessions that match no channel rule, so that rules can be added for them."""
    unclassified = traffic.filter(f"bucket = '{OTHER}'").selectExpr(
        "day", f"{trim('source_medium')} AS source_medium", *TRAFFIC_METRICS
    )
    comparison = compare_periods(
        explode_to_periods(unclassified),
        report_days,
        ["source_medium"],
        TRAFFIC_METRICS,
        year_shift,
    )
    return top_per_group(
        comparison, REPORT_KEY, ["sessions DESC", "revenue DESC", "source_medium"], k
    ).selectExpr(
        *REPORT_KEY,
        "place",
        "source_medium",
        "sessions",
        "orders",
        _REVENUE,
        *_SESSION_CHANGES,
    )


def build_daily_visitor_sketches(classified_sessions: DataFrame) -> DataFrame:
    """Aggregate daily session counts and mergeable HyperLogLog visitor sketches, per bucket and in total."""
    return (
        classified_sessions.selectExpr(
            "day", f"explode(array(bucket, '{TOTAL}')) AS bucket", "user_pseudo_id"
        )
        .groupBy("day", "bucket")
        .agg(
            *aliased_columns(
                sessions="count(*)",
                visitors=f"hll_sketch_agg(xxhash64(user_pseudo_id), {_SKETCH_BITS})",
            )
        )
    )


def estimate_visitors(
    sketches: DataFrame, report_days: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact session counts and estimated distinct visitors per bucket for each span ending on a report day."""
    # The date spine gives a bucket a row on report days when it had no sessions.
    covered_days = (
        f"transform(sequence(0, {max(spans) - 1}), age -> date_add(day, age))"
    )
    date_spine = filter_by_days(
        sketches.selectExpr("bucket", f"explode({covered_days}) AS day"), report_days
    ).distinct()

    def build_span_struct(span: int) -> str:
        window = f"OVER (PARTITION BY bucket ORDER BY unix_date(day) RANGE {span - 1} PRECEDING)"
        users_expr = f"hll_sketch_estimate(hll_union_agg(visitors) {window})"
        return f"struct({span} AS span, sum(sessions) {window} AS sessions, {users_expr} AS users)"

    estimates = date_spine.join(sketches, ["bucket", "day"], "full").selectExpr(
        "day", "bucket", f"array({', '.join(map(build_span_struct, spans))}) AS spans"
    )
    return filter_by_days(
        estimates.selectExpr("day", "bucket", "inline(spans)").filter("sessions > 0"),
        report_days,
    ).select("day", "span", "bucket", "sessions", "users")
