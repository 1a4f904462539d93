"""Competitor banner activity metrics: change counts, period-over-period trends and alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import (
    array_literal,
    is_in,
    literal,
    aliased_columns,
)
from marketloom.functions.numbers import divide_half_even, growth_percent
from marketloom.operators.banners.capture import SITE_DAY_KEYS
from marketloom.operators.banners.changes import KINDS, OTHER_SUBTYPE, SUBTYPE_FIELDS
from marketloom.operators.combining import union_all
from marketloom.operators.ranking import number_rows, top_per_group

COUNT_COLUMNS = (*KINDS, "events")
ACTIVITY_ORDER = ("events DESC", "changed DESC", "brand_key")
HEATMAP_LEVELS = 4

_KIND_COUNT_EXPRS = {
    **{kind: f"count_if(kind = '{kind}')" for kind in KINDS},
    "events": "count(*)",
}


@dataclass(frozen=True)
class AlertThresholds:
    """Daily change count thresholds per site. Reaching either one triggers an alert."""

    events: int = 2
    changed: int = 2

    def condition(self) -> str:
        """Return the SQL alert predicate over the columns of :func:`count_daily_site_changes`."""
        return f"(events >= {self.events} OR changed >= {self.changed})"


def include_previous_window(window: DateRange) -> DateRange:
    """Extend ``window`` to include the preceding window of the same length."""
    return DateRange.ending(window.end, 2 * len(window.days()))


def count_daily_site_changes(changes: DataFrame) -> DataFrame:
    """Count added, removed and changed banners per site and day, with the total in ``events``."""
    return changes.groupBy(*SITE_DAY_KEYS).agg(*aliased_columns(**_KIND_COUNT_EXPRS))


def count_at_all_levels(changes: DataFrame) -> DataFrame:
    """Count changes by kind and subtype per site and day, per site, per day and overall."""
    subtype_exprs = {
        name: f"count_if(array_contains(subtypes, '{name}'))"
        for name in (*SUBTYPE_FIELDS, OTHER_SUBTYPE)
    }
    levels = "'brand_day', site, day, 'brand', site, date(NULL), 'day', string(NULL), day, 'all', string(NULL), date(NULL)"
    daily_counts = (
        changes.groupBy(*aliased_columns(site="brand_key", day="snapshot_date"))
        .agg(*aliased_columns(**_KIND_COUNT_EXPRS, **subtype_exprs))
        .selectExpr("*", f"stack(4, {levels}) AS (level, brand_key, snapshot_date)")
    )

    def build_sum_exprs(names: Sequence[str]) -> dict[str, str]:
        return {name: f"coalesce(sum({name}), 0)" for name in names}

    return (
        union_all(daily_counts, changes.sparkSession.sql("SELECT 'all' AS level"))
        .groupBy("level", "brand_key", "snapshot_date")
        .agg(
            *aliased_columns(
                **build_sum_exprs(COUNT_COLUMNS),
                brands="count(DISTINCT site)",
                **build_sum_exprs(subtype_exprs),
            )
        )
    )


def compare_activity_windows(
    daily_counts: DataFrame, window: DateRange, keys: Sequence[str] = ("brand_key",)
) -> DataFrame:
    """Compare each site's counts in ``window`` with the preceding window of equal length, and find its busiest day."""
    in_window = window.holds("snapshot_date")
    current_aggs = {
        name: f"coalesce(sum(if({in_window}, {name}, 0)), 0)" for name in COUNT_COLUMNS
    }
    previous_aggs = {
        f"previous_{name}": f"coalesce(sum(if({in_window}, 0, {name})), 0)"
        for name in ("events", "changed")
    }
    return (
        daily_counts.filter(include_previous_window(window).holds("snapshot_date"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                **current_aggs,
                **previous_aggs,
                busiest=f"min(if({in_window}, struct(-events, snapshot_date), NULL))",
            )
        )
        .selectExpr(
            "* EXCEPT (busiest)",
            f"{growth_percent('events', 'previous_events')} AS event_delta_pct",
            f"{growth_percent('changed', 'previous_changed')} AS changed_delta_pct",
            "busiest.snapshot_date AS busiest_day",
        )
    )


def summarize_market(daily_counts: DataFrame, window: DateRange) -> DataFrame:
    """Run :func:`compare_activity_windows` on market-wide totals and add the number of ``sites`` with changes."""
    daily_totals = daily_counts.groupBy("snapshot_date").agg(
        *aliased_columns(**{name: f"sum({name})" for name in COUNT_COLUMNS})
    )
    num_sites = (
        daily_counts.filter(window.holds("snapshot_date"))
        .select("brand_key")
        .distinct()
        .count()
    )
    return compare_activity_windows(daily_totals, window, keys=[]).selectExpr(
        f"{literal(window.start)} AS first_day",
        f"{literal(window.end)} AS last_day",
        f"{num_sites}L AS sites",
        "*",
    )


def summarize_sites(changes: DataFrame, window: DateRange) -> DataFrame:
    """Return the last day's counts, the window total and the latest change for each site with changes in ``window``.

    ``changes`` must have a chronological ``step`` and a ``touched_rank``, whose latest non-null value is ``last_rank``.
    """
    last_day_aggs = {
        kind: f"count_if(kind = '{kind}' AND snapshot_date = {literal(window.end)})"
        for kind in KINDS
    }
    last_rank = "max_by(touched_rank, if(touched_rank IS NULL, NULL, step))"
    return (
        changes.filter(window.holds("snapshot_date"))
        .groupBy("brand_key")
        .agg(
            *aliased_columns(
                **last_day_aggs,
                week_events="count(*)",
                last_changed="max(snapshot_date)",
                last_rank=last_rank,
            )
        )
        .selectExpr(f"{literal(window.end)} AS capture_date", "*")
    )


def rank_sites(site_activity: DataFrame) -> DataFrame:
    """Rank sites with at least one change by activity, storing the rank in ``place``."""
    return number_rows(site_activity.filter("events > 0"), [], ACTIVITY_ORDER, "place")


def get_top_alerts(
    daily_counts: DataFrame,
    window: DateRange,
    thresholds: AlertThresholds = AlertThresholds(),
    k: int = 50,
) -> DataFrame:
    """Return the top ``k`` alerts in ``window``, with the total count in ``alerts``. Reads ``daily_counts`` twice."""
    alerts = daily_counts.filter(
        f"{window.holds('snapshot_date')} AND {thresholds.condition()}"
    )
    top_alerts = top_per_group(
        alerts, [], ["changed DESC", "events DESC", "brand_key", "snapshot_date"], k
    )
    return top_alerts.selectExpr(
        "place",
        "brand_key",
        "snapshot_date",
        *COUNT_COLUMNS,
        f"{alerts.count()}L AS alerts",
    )


def build_heatmap(
    daily_counts: DataFrame, days: Sequence[date], max_sites: int = 10
) -> DataFrame:
    """Return events and intensity ``level`` for the ``max_sites`` most active sites, zero-filled across ``days``."""
    events_by_day = "map_from_entries(collect_list(struct(snapshot_date, events)))"
    totals = (
        daily_counts.filter(is_in("snapshot_date", days))
        .groupBy("brand_key")
        .agg(
            *aliased_columns(
                events="sum(events)", changed="sum(changed)", by_day=events_by_day
            )
        )
    )
    level = f"greatest(1, int({divide_half_even(f'{HEATMAP_LEVELS} * events', 'most_events')}))"
    return (
        top_per_group(totals, [], ACTIVITY_ORDER, max_sites)
        .selectExpr(
            "brand_key",
            "by_day",
            "max(array_max(map_values(by_day))) OVER () AS most_events",
        )
        .selectExpr("*", f"explode({array_literal(days, 'date')}) AS snapshot_date")
        .selectExpr("*", "coalesce(by_day[snapshot_date], 0) AS events")
        .selectExpr(
            "brand_key",
            "snapshot_date",
            "events",
            f"if(events = 0, 0, {level}) AS level",
        )
    )
