"""The headline KPIs of the shop: sessions, orders, revenue, conversion and sign-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import array_literal, is_in, aliased_columns
from marketloom.functions.numbers import growth, to_money, safe_divide
from marketloom.operators.combining import union_all
from marketloom.operators.periods import (
    REPORT_KEY,
    YEAR_SHIFT,
    compare_periods,
    explode_to_periods,
    expand_report_modes,
)

SIGNUP_EVENTS = ("signup", "signup_complete")
TRAFFIC_METRICS = ("sessions", "orders", "revenue")
TREND_SPANS = (7, 14, 30)


def aggregate_daily_totals(
    sessions: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate sessions, events, orders and revenue by day and ``group_keys``."""
    return sessions.groupBy("day", *group_keys).agg(
        *aliased_columns(
            sessions="count(*)",
            events="sum(events)",
            orders="sum(orders)",
            revenue=to_money("sum(revenue)"),
        )
    )


def compute_overstated_revenue(
    sessions: DataFrame, corrected_sessions: DataFrame
) -> DataFrame:
    """Compare daily revenue before and after deduplicating purchase events, and count the affected sessions."""
    corrected_revenue = corrected_sessions.selectExpr(
        "session_key", "revenue AS corrected"
    )
    return (
        sessions.join(corrected_revenue, "session_key")
        .groupBy("day")
        .agg(
            *aliased_columns(
                revenue=to_money("sum(revenue)"),
                corrected_revenue=to_money("sum(corrected)"),
                overstated_by=to_money("sum(revenue - corrected)"),
                affected_sessions="count_if(revenue != corrected)",
            )
        )
    )


def count_signups_per_period(
    events: DataFrame, event_names: Sequence[str] = SIGNUP_EVENTS
) -> DataFrame:
    """Count distinct (sign-up event, visitor) pairs per period; a visitor with both events counts twice."""
    visitor_days = (
        events.filter(
            f"{is_in('event_name', event_names)} AND user_pseudo_id IS NOT NULL"
        )
        .selectExpr("event_date AS day", "event_name", "user_pseudo_id")
        .distinct()
    )
    return (
        explode_to_periods(visitor_days)
        .groupBy(*REPORT_KEY)
        .agg(*aliased_columns(signups="count(DISTINCT event_name, user_pseudo_id)"))
    )


def compare_kpis(
    daily_totals: DataFrame,
    signups: DataFrame,
    report_days: DataFrame,
    year_shift: int = YEAR_SHIFT,
) -> DataFrame:
    """Return one row per report day, mode and KPI, with its WoW and YoY changes.

    The change is an absolute difference for conversion rate and relative growth for all other KPIs.
    """
    additive_metrics = (*TRAFFIC_METRICS, "signups")
    period_metrics = union_all(
        explode_to_periods(daily_totals.select("day", *TRAFFIC_METRICS)),
        signups,
        expand_report_modes(report_days),
    )
    period_prefixes = ("", "previous_", "year_ago_")
    metric_exprs = {
        metric: [f"double({prefix}{metric})" for prefix in period_prefixes]
        for metric in additive_metrics
    }
    metric_exprs["cvr"] = [
        safe_divide(f"{prefix}orders", f"{prefix}sessions")
        for prefix in period_prefixes
    ]
    stack_args = ", ".join(
        f"'{metric}', {', '.join(exprs)}" for metric, exprs in metric_exprs.items()
    )

    def build_change_expr(baseline: str) -> str:
        return f"if(metric = 'cvr', current_value - {baseline}, {growth('current_value', baseline)})"

    return (
        compare_periods(period_metrics, report_days, [], additive_metrics, year_shift)
        .selectExpr(
            *REPORT_KEY,
            f"stack({len(metric_exprs)}, {stack_args}) AS (metric, current_value, previous_value, year_ago_value)",
        )
        .selectExpr(
            "*",
            f"{build_change_expr('previous_value')} AS wow",
            f"{build_change_expr('year_ago_value')} AS yoy",
        )
    )


def build_indexed_trends(
    daily_totals: DataFrame, report_days: DataFrame, spans: Sequence[int] = TREND_SPANS
) -> DataFrame:
    """Build a zero-filled daily series for each span ending on a report day, indexed to 100 on the first day."""
    totals = daily_totals.groupBy("day").agg(
        *aliased_columns(**{metric: f"sum({metric})" for metric in TRAFFIC_METRICS})
    )
    date_spine = report_days.selectExpr(
        "day AS report_day", f"explode({array_literal(spans, 'int')}) AS span"
    ).selectExpr(
        "*",
        "explode(transform(sequence(0, span - 1), age -> date_sub(report_day, age))) AS day",
    )
    series = date_spine.join(
        F.broadcast(totals), "day", "left"
    ).selectExpr(  # safe to broadcast: one row per calendar day
        "report_day",
        "span",
        "day",
        "coalesce(sessions, 0) AS sessions",
        f"{to_money('revenue')} AS revenue",
        "coalesce(try_divide(orders, sessions), 0D) AS cvr",
    )

    def build_index_expr(metric: str) -> str:
        baseline = (
            f"first(double({metric})) OVER (PARTITION BY report_day, span ORDER BY day)"
        )
        return f"100 * double({metric}) / if({baseline} = 0, 1D, {baseline}) AS {metric}_index"

    return series.selectExpr(
        "*",
        build_index_expr("sessions"),
        build_index_expr("revenue"),
        build_index_expr("cvr"),
    )
