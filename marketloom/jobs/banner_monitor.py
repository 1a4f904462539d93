"""Rank competitors by their number of banner changes.

Writes the day's ``changes``, the ``window_summary``, ``ranking``, ``alerts`` and ``health`` as JSON under the output
directory, and updates the shared summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import literal
from marketloom.functions.rules import RuleBook
from marketloom.operators.banners import activity
from marketloom.operators.banners.changes import (
    CHANGE_ORDER,
    SnapshotIndex,
    format_change_records,
    find_changes,
)
from marketloom.operators.banners.health import check_collection_health
from marketloom.operators.periods import list_days
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import publish
from marketloom.sources.summary_store import SummaryStore

REPORT_KEY = "banner_changes"
WINDOW_DAYS = 7


def monitor_snapshots(
    snapshots: DataFrame,
    rules: RuleBook,
    out_dir: str,
    report_date: date,
    window_days: int = WINDOW_DAYS,
    summary_dir: str | None = None,
) -> DataFrame:
    """Publish the report for the window ending on ``report_date`` and return the sites ranked by change count."""
    window = DateRange.ending(report_date, window_days)
    changes = get_recent_changes(
        snapshots, rules, window, list_days(snapshots, "snapshot_date")
    )
    return publish_changes(changes, snapshots, out_dir, window, summary_dir)


def get_recent_changes(
    snapshots: DataFrame,
    rules: RuleBook,
    window: DateRange,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Return the change records for ``window`` and the previous window, with ``step`` and ``touched_rank`` columns.

    ``snapshot_dates`` must cover all snapshots. Only those in the two windows and the latest earlier one are read.
    """
    comparison_range = activity.include_previous_window(window)
    baseline_date = max(
        (day for day in snapshot_dates if day < comparison_range.start),
        default=comparison_range.start,
    )
    index = SnapshotIndex.of(
        snapshots.filter(
            DateRange(baseline_date, comparison_range.end).holds("snapshot_date")
        )
    )
    touched_rank = "if(kind = 'removed', previous.banner_rank, current.banner_rank) AS touched_rank"
    return materialize(
        format_change_records(
            find_changes(snapshots, rules, index),
            f"{CHANGE_ORDER} AS step",
            touched_rank,
        )
    )


def publish_changes(
    changes: DataFrame,
    snapshots: DataFrame,
    out_dir: str,
    window: DateRange,
    summary_dir: str | None = None,
) -> DataFrame:
    """Publish the report for ``window`` from the output of :func:`get_recent_changes` and return the ranked sites."""
    spark = snapshots.sparkSession
    report_date = window.end
    changes = changes.drop("step", "touched_rank")
    daily_site_counts = activity.count_daily_site_changes(changes)

    def publish_ranking() -> DataFrame:
        ranking = materialize(
            activity.rank_sites(
                activity.compare_activity_windows(daily_site_counts, window)
            )
        )
        publish(ranking, out_dir, "ranking")
        metrics = ranking.selectExpr("brand_key AS metric", "events AS value")
        SummaryStore(spark, summary_dir or out_dir).update(
            REPORT_KEY, metrics, report_date
        )
        return ranking

    ranking, *_ = run_concurrently(
        spark,
        publish_ranking,
        lambda: publish(
            changes.filter(f"snapshot_date = {literal(report_date)}"),
            out_dir,
            "changes",
        ),
        lambda: publish(
            activity.summarize_market(daily_site_counts, window),
            out_dir,
            "window_summary",
        ),
        lambda: publish(
            activity.get_top_alerts(daily_site_counts, window), out_dir, "alerts"
        ),
        lambda: publish(
            check_collection_health(snapshots, [report_date]), out_dir, "health"
        ),
    )
    return ranking
