"""Sessions and daily totals partitioned by day, with an incremental refresh for late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import is_in, literal
from marketloom.operators.traffic.kpis import aggregate_daily_totals
from marketloom.operators.traffic.sessions import (
    SESSION_COLUMNS,
    build_sessions,
    get_sessions_started_on,
)
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable, cluster_by, write_manifest
from marketloom.sources.tables import session_table

DAILY_TOTALS_SCHEMA = "run string, sessions bigint, events bigint, orders bigint, revenue decimal(18,2), day date"


def publish_sessions(events: DataFrame, out_dir: str) -> DataFrame:
    """Write the session table to ``sessions/day=…``, then read it back and return it."""
    table = session_table(events.sparkSession, out_dir)
    table.replace(build_sessions(events).hint("rebalance", "day"))
    return table.read(schemas.SESSIONS).select(*SESSION_COLUMNS)


def compute_daily_totals(
    events: DataFrame,
    run_name: str,
    days: DateRange | None = None,
    stored_sessions: DataFrame | None = None,
) -> DataFrame:
    """Return materialised daily session totals for ``days`` (default: all), tagged with ``run_name``.

    If both ``days`` and ``stored_sessions`` are given, the stored sessions are read instead of the events.
    """
    sessions = (
        get_sessions_started_on(events, days.days(), stored_sessions)
        if days
        else build_sessions(events)
    )
    return materialize(
        aggregate_daily_totals(sessions).selectExpr(f"{literal(run_name)} AS run", "*")
    )


class DailyStore:
    """The results of :func:`total_days` under ``days/day=…``, and ``manifest.json``.

    A day's folder is swapped in only once it is complete, so a stopped write can simply be run again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = StoredTable(spark, folder, "days", "json", ["day"])

    def load(self, totals: DataFrame) -> None:
        """Write a partition for every day in ``totals``."""
        self._write(totals, replacing=[])

    def refresh(self, totals: DataFrame, days: DateRange, overwrite: bool) -> None:
        """Write the partitions for ``days``, replacing existing ones only if ``overwrite`` is set. Others are unchanged."""
        days_to_write = sorted(
            set(days.days()).difference([] if overwrite else self._table.days())
        )
        self._write(totals.filter(is_in("day", days_to_write)), replacing=days_to_write)

    def read(self) -> DataFrame:
        """Read the totals for all stored days."""
        return self._table.read(DAILY_TOTALS_SCHEMA).selectExpr("day", "* EXCEPT (day)")

    def _write(self, totals: DataFrame, replacing: Sequence[date]) -> None:
        self._table.replace_days(cluster_by(totals, "day"), replacing)
        write_manifest(self._table, self._folder)
