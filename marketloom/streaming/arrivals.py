"""Shared streaming helpers for file sources, available-now queries and historical replay.

Spark may reprocess a micro-batch after a failure, so all writes are idempotent: each is keyed by batch ID or date and
overwrites the output of any previous attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketloom.runtime import run_concurrently, temporary_stages
from marketloom.sources.stores import StoredTable, read_record, write_record


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories, oldest first."""
    # Raise maxFileAge; by default Spark skips files modified more than a week before the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_available_now_query(
    stream: DataFrame,
    store_dir: str,
    on_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes all new data since the checkpoint in ``store_dir`` and then stops.

    Intermediate tables are cleaned up after each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            on_batch(batch_df, batch_id)

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{store_dir}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(run_batch)
        .start()
    )


def split_by_position(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` contiguous value ranges of ``column``."""
    min_value, max_value = df.selectExpr(
        f"coalesce(min({column}), 0)", f"coalesce(max({column}), 0)"
    ).first()
    bounds = [
        min_value + (max_value + 1 - min_value) * i // num_splits
        for i in range(num_splits + 1)
    ]
    return [
        df.filter(f"{column} >= {lower} AND {column} < {upper}")
        for lower, upper in pairwise(bounds)
    ]


def split_days_into_batches(
    days: Sequence[date], num_batches: int
) -> list[Sequence[date]]:
    """Split ``days``, given in arrival order, into ``num_batches`` consecutive batches.

    The first out-of-order day starts the last batch, so it also arrives late during a replay.
    """
    late_index = next(
        (
            i
            for i, (previous_day, day) in enumerate(pairwise(days), 1)
            if day < previous_day
        ),
        None,
    )
    if late_index and num_batches > 1:
        return [
            *split_days_into_batches(days[:late_index], num_batches - 1),
            days[late_index:],
        ]
    return [
        days[len(days) * i // num_batches : len(days) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def replay(
    batches: Sequence[DataFrame], folder: str, run_job: Callable[[str], None]
) -> None:
    """Replay historical data by moving each batch into an inbox under ``folder`` and running the streaming job.

    The job restarts from its checkpoint for every batch. Batches are staged once, concurrently, so rerunning a replay
    in the same directory resumes with the pending batches.
    """
    spark = batches[0].sparkSession
    staging_tables = [
        StoredTable(spark, f"{folder}/outbox", f"delivery-{i}")
        for i in range(len(batches))
    ]
    if not read_record(spark, folder, "deliveries_written"):
        run_concurrently(
            spark,
            *(partial(table.replace, df) for table, df in zip(staging_tables, batches)),
        )
        write_record(spark, folder, "deliveries_written", True)
    for table in staging_tables:
        if table.exists():
            table.move_into(f"{folder}/inbox")
        run_job(f"{folder}/inbox")
