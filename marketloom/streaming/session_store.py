"""Exact incremental sessionisation, so daily jobs only need to read their own date partitions of the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import is_in
from marketloom.operators.combining import union_all
from marketloom.operators.periods import list_days
from marketloom.operators.traffic.sessions import (
    SESSION_KEY,
    build_partial_sessions,
    merge_partial_sessions,
)
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.stores import cluster_by
from marketloom.sources.tables import session_table
from marketloom.streaming.arrivals import read_file_stream, start_available_now_query
from marketloom.streaming.logs import BucketedLog


class PartialSessionStore:
    """Stores mergeable partial sessions per batch, so sessions can be rebuilt without rereading old events."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._log = BucketedLog(spark, store_dir, "session_parts", SESSION_KEY)

    def extend(self, events: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store a batch's partial sessions and return the affected sessions before and after the update."""
        new_partials = self._log.write(build_partial_sessions(events), batch_id)
        old_partials = materialize(
            self._log.find(new_partials, new_partials.schema, before=batch_id)
        )
        return merge_partial_sessions(old_partials), merge_partial_sessions(
            union_all(old_partials, new_partials)
        )


class SessionStream:
    """Maintains the session table, rewriting only partitions for the old and new start dates of affected sessions."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark, self._store_dir = spark, store_dir
        self._parts = PartialSessionStore(spark, store_dir)
        self._table = session_table(spark, store_dir)

    def catch_up(self, inbox_dir: str, files_per_batch: int | None = None) -> None:
        """Process all event files added since the last checkpoint."""
        stream = read_file_stream(
            self._spark, inbox_dir, schemas.WEB_EVENTS, files_per_batch
        )
        start_available_now_query(
            stream, self._store_dir, self.apply_batch
        ).awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the sessions that a batch of events starts or extends."""
        old_sessions, updated_sessions = self._parts.extend(batch_df, batch_id)
        updated_sessions = materialize(updated_sessions)
        days = list_days(
            old_sessions.select("day").union(updated_sessions.select("day")), "day"
        )
        unchanged = (
            self.sessions()
            .filter(is_in("day", days))
            .join(updated_sessions, "session_key", "left_anti")
        )
        self._table.replace_days(
            cluster_by(materialize(union_all(updated_sessions, unchanged)), "day"), days
        )

    def sessions(self) -> DataFrame:
        """Return the current sessions."""
        return self._table.read(schemas.SESSIONS)
