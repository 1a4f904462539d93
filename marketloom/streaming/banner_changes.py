"""Incremental banner change detection and alerting for snapshots that may arrive out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import is_in
from marketloom.functions.rules import RuleBook
from marketloom.operators.banners.activity import (
    COUNT_COLUMNS,
    AlertThresholds,
    count_daily_site_changes,
)
from marketloom.operators.banners.capture import SITE_DAY_KEYS
from marketloom.operators.banners.changes import (
    SnapshotIndex,
    format_change_records,
    find_changes,
)
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable, cluster_by, read_record, write_record
from marketloom.streaming.arrivals import read_file_stream, start_available_now_query
from marketloom.streaming.logs import BatchLog

SITE_DAYS_SCHEMA = """
    brand_key string, added bigint, removed bigint, changed bigint, events bigint, alert boolean, snapshot_date date
"""


class BannerStream:
    """Diffs consecutive snapshots and stores the changes under the later snapshot date.

    A late snapshot is diffed against its predecessor, and its successor's diff is recomputed. This retracts the
    changes and alerts of the pair that previously spanned the gap. A small index of stored dates determines which
    earlier batches must be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        rules: RuleBook,
        thresholds: AlertThresholds = AlertThresholds(),
    ) -> None:
        self._spark = spark
        self._store_dir = store_dir
        self._rules = rules
        self._thresholds = thresholds
        self._snapshots = BatchLog(spark, store_dir, "snapshots")
        self._changes = StoredTable(
            spark, store_dir, "changes", "json", ["snapshot_date"]
        )
        self._alerts = StoredTable(
            spark, store_dir, "alerts", "json", ["snapshot_date"]
        )

    def catch_up(self, inbox_dir: str, files_per_batch: int | None = None) -> None:
        """Process all snapshot files added since the last checkpoint."""
        stream = read_file_stream(
            self._spark, inbox_dir, schemas.BANNER_SNAPSHOTS, files_per_batch
        )
        start_available_now_query(
            stream, self._store_dir, self.apply_batch
        ).awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch of snapshots and recompute changes and alerts for every affected date pair."""
        new_snapshots = self._snapshots.write(
            batch_df.sortWithinPartitions("snapshot_date"), batch_id
        )
        batch_index = SnapshotIndex.of(new_snapshots)
        entries = self._index_days(batch_index, batch_id)
        max_list_length = max(
            (entry["longest_list"] for entry in entries.values()), default=0
        )
        index = SnapshotIndex(
            {day: entry["banners"] for day, entry in entries.items()}, max_list_length
        )
        date_pairs = [
            pair for pair in index.pairs() if batch_index.banners.keys() & pair
        ]
        if not date_pairs:
            return
        affected_days = [later_day for _, later_day in date_pairs]
        source_batch_ids = sorted(
            {
                id_
                for pair in date_pairs
                for day in pair
                for id_ in entries[day]["batches"]
            }
        )
        snapshots = self._snapshots.read(schemas.BANNER_SNAPSHOTS).filter(
            is_in("batch", source_batch_ids)
        )
        changes = materialize(
            format_change_records(
                find_changes(snapshots, self._rules, index, affected_days)
            )
        )
        daily_counts = count_daily_site_changes(changes).selectExpr(
            "*", f"{self._thresholds.condition()} AS alert"
        )
        run_concurrently(
            self._spark,
            lambda: self._changes.replace_days(
                cluster_by(changes, "snapshot_date"), affected_days
            ),
            lambda: self._alerts.replace_days(daily_counts, affected_days),
        )

    def site_days(self) -> DataFrame:
        """Return the current change counts and ``alert`` flag per site and day."""
        return self._alerts.read(SITE_DAYS_SCHEMA).select(
            *SITE_DAY_KEYS, *COUNT_COLUMNS, "alert"
        )

    def _index_days(
        self, batch_index: SnapshotIndex, batch_id: int
    ) -> dict[date, dict]:
        """Merge a batch into the previous index. ``longest_list`` is an upper bound for days split across batches."""
        index_dir = f"{self._store_dir}/index"
        entries = (
            read_record(self._spark, index_dir, str(batch_id - 1)) if batch_id else {}
        )
        if entries is None:
            raise FileNotFoundError(
                f"{index_dir} has no index for batch {batch_id - 1}"
            )
        for day, banner_count in batch_index.banners.items():
            entry = entries.setdefault(
                str(day), {"banners": 0, "longest_list": 0, "batches": []}
            )
            entry["banners"] += banner_count
            entry["longest_list"] += batch_index.longest_list
            entry["batches"].append(batch_id)
        write_record(self._spark, index_dir, str(batch_id), entries)
        return {date.fromisoformat(day): entry for day, entry in entries.items()}
