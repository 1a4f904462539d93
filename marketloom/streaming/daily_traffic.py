"""Running daily totals per event name, updated as event files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.numbers import array_sum, to_money
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable
from marketloom.streaming.arrivals import read_file_stream, start_available_now_query

TOTALS_SCHEMA = "day date, event_name string, events bigint, item_lines bigint, quantity bigint, revenue decimal(18,2)"

# Keep this low: state is small, events are pre-aggregated map-side, and each partition writes a state file per batch.
STATE_PARTITIONS = 4


def aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate event count, line items, quantity and revenue by day and event name, for batch or streaming input."""
    return events.groupBy(*aliased_columns(day="event_date"), "event_name").agg(
        *aliased_columns(
            events="count(*)",
            item_lines="coalesce(sum(array_size(items.quantity)), 0)",
            quantity=f"sum({array_sum('items.quantity', 'bigint')})",
            revenue=to_money(
                f"sum({array_sum('items.item_revenue', 'decimal(28,2)')})"
            ),
        )
    )


class DailyTrafficStream:
    """Stateful aggregation with one state row per day and event name, and no watermark so late events always count."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark, self._store_dir = spark, store_dir
        self._totals = StoredTable(spark, store_dir, "totals", partition_by=["year"])

    def catch_up(self, inbox_dir: str, files_per_batch: int | None = None) -> None:
        """Process all event files added since the last checkpoint, updating the stored totals after each batch."""
        isolated_spark = self._spark.newSession()
        isolated_spark.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
        totals = aggregate_events(
            read_file_stream(
                isolated_spark, inbox_dir, schemas.WEB_EVENTS, files_per_batch
            )
        )
        start_available_now_query(
            totals, self._store_dir, self.store_totals, mode="complete"
        ).awaitTermination()

    def store_totals(self, totals: DataFrame, batch_id: int) -> None:
        """Write the totals as of ``batch_id``, replacing each year partition only once it is fully written."""
        self._totals.replace_partitions(
            totals.selectExpr("*", f"{batch_id}L AS batch", "year(day) AS year")
        )

    def totals(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read(TOTALS_SCHEMA).drop("year")
