"""Append-only tables that persist streaming job state across micro-batches.

Entries are keyed by batch ID, so a retried batch overwrites the output of its previous attempt.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.operators.combining import BucketedKey, union_all
from marketloom.sources.stores import (
    StoredTable,
    create_empty_df,
    read_record,
    write_record,
    estimate_write_tasks,
)

# Number of batches compacted into a segment, and of segments compacted into one at the next level.
FAN_IN = 8


class BatchLog:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, store_dir: str, name: str) -> None:
        self._table = StoredTable(spark, store_dir, name, partition_by=["batch"])

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the partition for ``batch_id`` with ``df`` and read it back."""
        self._table.partition(batch_id).replace(df)
        return self.entry(df.schema, batch_id)

    def entry(self, schema: StructType | str, batch_id: int) -> DataFrame:
        """Read a single batch without listing the other partitions."""
        return self._table.partition(batch_id).read(schema)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        return self._table.read(_add_schema_field(schema, "batch", "long"))


class SortedLog:
    """A :class:`BatchLog` with tiered compaction for efficient lookups on ``sort_column``.

    Completed batches are compacted into segments sorted by that column, and segments into larger ones. Both the
    number of tables read per lookup and the number of rewrites per row therefore grow logarithmically with the
    number of batches. Compaction copies rows and never deletes its inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        name: str,
        sort_column: str,
        fan_in: int = FAN_IN,
    ) -> None:
        if fan_in < 2:
            raise ValueError("A segment is merged from at least two parts")
        self._spark = spark
        self._column = sort_column
        self._fan_in = fan_in
        self._log = BatchLog(spark, store_dir, name)
        self._segment_dir = f"{store_dir}/{name}_segments"

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the partition for ``batch_id`` with ``df`` and read it back."""
        return self._log.write(df.sortWithinPartitions(self._column), batch_id)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all batches."""
        return self._log.read(schema).drop("batch")

    def before(self, batch_id: int, schema: StructType | str) -> DataFrame:
        """Read the immutable batches preceding the current ``batch_id``, running any pending compaction first.

        ``schema`` must include all stored columns, because new segments retain only the columns it lists.
        """
        segments = (
            self._segment(batch_ids, schema)
            for batch_ids in segments_before(batch_id, self._fan_in)
        )
        return union_all(create_empty_df(self._spark, schema), *segments)

    def _segment(self, batch_ids: range, schema: StructType | str) -> DataFrame:
        if len(batch_ids) == 1:
            return self._log.entry(schema, batch_ids[0])
        name = f"{batch_ids[0]}-{batch_ids[-1]}"
        table = StoredTable(self._spark, self._segment_dir, name)
        # The commit marker is written last, so an interrupted compaction is retried.
        if not read_record(self._spark, self._segment_dir, name):
            size = len(batch_ids) // self._fan_in
            df = union_all(
                *(
                    self._segment(range(start, start + size), schema)
                    for start in batch_ids[::size]
                )
            )
            repartitioned = df.repartitionByRange(
                estimate_write_tasks(df), self._column, F.xxhash64(*df.columns)
            )
            table.replace(repartitioned.sortWithinPartitions(self._column))
            write_record(self._spark, self._segment_dir, name, True)
        return table.read(schema)


class BucketedLog:
    """A :class:`SortedLog` sorted by key bucket, so key lookups can skip most of the data."""

    def __init__(
        self, spark: SparkSession, store_dir: str, name: str, key: BucketedKey
    ) -> None:
        self._log = SortedLog(spark, store_dir, name, "bucket")
        self._key = key

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the partition for ``batch_id`` with ``df`` and read it back."""
        return self._log.write(self._key.with_bucket(df), batch_id).drop("bucket")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all batches."""
        return self._log.read(schema)

    def find(
        self, keys_df: DataFrame, schema: StructType | str, before: int
    ) -> DataFrame:
        """Return full rows matching a key in the materialised ``keys_df``, from batches with IDs below ``before``."""
        history = self._log.before(
            before, _add_schema_field(schema, "bucket", "integer")
        )
        join_keys = list(self._key.columns)
        return self._key.narrow(history, keys_df).join(
            keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )


def segments_before(batch_id: int, fan_in: int = FAN_IN) -> Iterator[range]:
    """Split the IDs below ``batch_id`` into the fewest ranges whose lengths are powers of ``fan_in``, longest first."""
    start = 0
    while start < batch_id:
        size = 1
        while start + size * fan_in <= batch_id:
            size *= fan_in
        yield range(start, start + size)
        start += size


def _add_schema_field(
    schema: StructType | str, name: str, data_type: str
) -> StructType:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(struct_type.fields[:]).add(name, data_type)
