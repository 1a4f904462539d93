"""Incremental owned-channel campaign metrics that stay exact as late events extend and re-attribute sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import any_of, is_in, aliased_columns
from marketloom.functions.numbers import to_money
from marketloom.operators.campaigns.attribution import (
    CAMPAIGN_KEY,
    CAMPAIGN_METRICS,
    label_owned_sessions,
)
from marketloom.operators.combining import union_all
from marketloom.operators.periods import list_days
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable, cluster_by
from marketloom.streaming.arrivals import read_file_stream, start_available_now_query
from marketloom.streaming.logs import SortedLog
from marketloom.streaming.session_store import PartialSessionStore

RESULTS_SCHEMA = """
    channel string, send_id string, campaign string, term string,
    sessions bigint, users bigint, purchases bigint, revenue decimal(18,2), items_purchased bigint, day date
"""

_VISITOR_KEY = (*CAMPAIGN_KEY, "user_pseudo_id")
_SESSION_METRICS = {
    "sessions": "1L",
    "purchases": "orders",
    "revenue": "revenue",
    "items_purchased": "quantity",
}
_METRIC_SUMS = {name: f"sum({name})" for name in _SESSION_METRICS}


class CampaignStream:
    """Updates campaign metrics by retracting each affected session's old contribution and adding its new one.

    Maintains three tables: mergeable partial sessions, which avoid rereading old events; signed deltas per campaign
    and visitor, which allow exact distinct user counts; and the results, partitioned by day.
    """

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark, self._store_dir = spark, store_dir
        self._parts = PartialSessionStore(spark, store_dir)
        self._bookings = SortedLog(spark, store_dir, "bookings", "day")
        self._results = StoredTable(spark, store_dir, "results", "json", ["day"])

    def catch_up(self, inbox_dir: str, files_per_batch: int | None = None) -> None:
        """Process all event files added since the last checkpoint."""
        stream = read_file_stream(
            self._spark, inbox_dir, schemas.WEB_EVENTS, files_per_batch
        )
        start_available_now_query(
            stream, self._store_dir, self.apply_batch
        ).awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the metric deltas for a batch of events and overwrite the results for the affected days."""
        old_sessions, updated_sessions = self._parts.extend(batch_df, batch_id)
        deltas = (
            union_all(
                _compute_signed_deltas(old_sessions, sign=-1),
                _compute_signed_deltas(updated_sessions, sign=1),
            )
            .groupBy(*_VISITOR_KEY)
            .agg(*aliased_columns(**_METRIC_SUMS))
            .filter(any_of(f"{name} != 0" for name in _METRIC_SUMS))
        )
        new_deltas = self._bookings.write(deltas, batch_id)
        days = list_days(new_deltas, "day")
        if days:
            day_filter = (
                f"{DateRange(days[0], days[-1]).holds('day')} AND {is_in('day', days)}"
            )
            all_deltas = union_all(
                self._bookings.before(batch_id, new_deltas.schema), new_deltas
            ).filter(day_filter)
            self._results.replace_days(
                cluster_by(materialize(_aggregate_deltas(all_deltas)), "day"), days
            )

    def results(self) -> DataFrame:
        """Return the current metrics per day, send, campaign and term."""
        return self._results.read(RESULTS_SCHEMA).select(
            *CAMPAIGN_KEY, *CAMPAIGN_METRICS
        )


def _compute_signed_deltas(sessions: DataFrame, sign: int) -> DataFrame:
    signed_metrics = (
        f"{sign} * {expr} AS {name}" for name, expr in _SESSION_METRICS.items()
    )
    return label_owned_sessions(sessions).selectExpr(*_VISITOR_KEY, *signed_metrics)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    visitor_totals = (
        deltas.groupBy(*_VISITOR_KEY)
        .agg(*aliased_columns(**_METRIC_SUMS))
        .filter("sessions > 0")
    )
    agg_exprs = _METRIC_SUMS | {
        "users": "count(*)",
        "revenue": to_money("sum(revenue)"),
    }
    return visitor_totals.groupBy(*CAMPAIGN_KEY).agg(*aliased_columns(**agg_exprs))
