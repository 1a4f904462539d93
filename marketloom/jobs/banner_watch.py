"""Daily competitor banner pipeline, from captured page elements to a change report.

Writes ``history/snapshot_date=…``, ``assets/capture_date=…``, ``reports/<day>`` and the shared summary
under its base directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import literal
from marketloom.functions.rules import RuleBook
from marketloom.jobs.banner_capture import to_snapshot_rows
from marketloom.jobs.banner_monitor import (
    WINDOW_DAYS,
    publish_changes,
    get_recent_changes,
)
from marketloom.operators.banners.activity import summarize_sites
from marketloom.operators.banners.assets import (
    ASSET_SCHEMA,
    index_assets,
    get_new_assets,
)
from marketloom.operators.banners.capture import (
    CAPTURE_KEYS,
    SCAN_PROFILES,
    merge_scans,
    select_candidates,
    with_title,
)
from marketloom.operators.banners.landing_cache import with_landing_details
from marketloom.operators.ranking import has_oversized_group
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources import schemas
from marketloom.sources.stores import (
    StoredTable,
    cluster_by,
    create_empty_df,
    read_record,
    write_record,
)

SITE_SUMMARY_SCHEMA = """
    capture_date date, brand_key string, added bigint, removed bigint, changed bigint,
    week_events bigint, last_changed date, last_rank int
"""

# Columns used only to filter and order candidates. Drop them early to keep them out of downstream shuffles.
_FILTER_COLUMNS = (
    "page_url",
    "y",
    "width",
    "height",
    "slide_index",
    "classes",
    "href",
    "img",
    "basis",
)


class BannerWatch:
    """Daily banner pipeline. Run dates in order; a rerun is idempotent and overwrites only that day's output."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleBook,
        summary_dir: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._summary_dir = summary_dir or folder
        self._history = StoredTable(
            spark, folder, "history", partition_by=["snapshot_date"]
        )
        self._assets = StoredTable(
            spark, folder, "assets", partition_by=["capture_date"]
        )

    def start_from(self, snapshots: DataFrame) -> None:
        """Seed the history table with ``snapshots``, unless an earlier run already completed the initial load."""
        if not read_record(self._spark, self._folder, "copied"):
            self._history.replace_partitions(cluster_by(snapshots, "snapshot_date"))
            write_record(self._spark, self._folder, "copied", True)

    def run_day(
        self,
        nodes: DataFrame,
        pages: DataFrame,
        day: date,
        window_days: int = WINDOW_DAYS,
    ) -> DataFrame:
        """Write the snapshot and images for ``day``, publish its report, and summarise each recently changed site.

        A day with no banners is treated as a failed capture rather than an empty snapshot, so nothing is written.
        """
        nodes = nodes.filter(f"capture_date = {literal(day)}")
        is_skewed = has_oversized_group(nodes, CAPTURE_KEYS)
        candidates = materialize(
            select_candidates(nodes, self._rules, is_skewed).drop(*_FILTER_COLUMNS)
        )
        if candidates.isEmpty():
            return create_empty_df(self._spark, SITE_SUMMARY_SCHEMA)

        def build_banners() -> DataFrame:
            merged = merge_scans(
                candidates, list(SCAN_PROFILES), is_skewed, stored=True
            )
            return with_landing_details(
                materialize(with_title(merged, self._rules)), pages, self._rules
            )

        banners, asset_index = run_concurrently(
            self._spark,
            build_banners,
            lambda: self._store_assets(candidates, nodes, day),
        )
        snapshot = to_snapshot_rows(
            banners.join(asset_index.select("node_id", "status"), "node_id"),
            img_status="status",
        )
        self._history.replace_partitions(snapshot)

        snapshots = self._history.read(schemas.BANNER_SNAPSHOTS)
        window = DateRange.ending(day, window_days)
        changes = get_recent_changes(
            snapshots, self._rules, window, self._history.days()
        )
        publish_changes(
            changes,
            snapshots,
            f"{self._folder}/reports/{day}",
            window,
            self._summary_dir,
        )
        return summarize_sites(changes, window)

    def _store_assets(
        self, candidates: DataFrame, nodes: DataFrame, day: date
    ) -> DataFrame:
        asset_index = materialize(
            index_assets(
                candidates,
                self._assets.read(ASSET_SCHEMA).filter(
                    f"capture_date < {literal(day)}"
                ),
            )
        )
        self._assets.partition(day).replace(
            get_new_assets(asset_index, nodes).drop("capture_date")
        )
        return asset_index
