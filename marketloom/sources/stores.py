"""Tables and JSON metadata files that jobs write under an output directory, on any Hadoop file system.

A job only overwrites the tables it names, never the output directory itself.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StructField, StructType

from marketloom.runtime import resolve_hadoop_path, session_setting, stored_bytes

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    },
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Marks a date partition whose rows were all deleted. Readers ignore files that start with an underscore.
_EMPTY_MARKER = "_emptied"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_BYTES_PER_WRITE_TASK = 64 * 1024 * 1024
_MAX_WRITE_TASKS = 100_000


class StoredTable:
    """A table stored at ``folder/name`` as Parquet, JSON Lines or CSV files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = f"{str(folder).rstrip('/')}/{name}"
        self.file_format = file_format
        self.partition_by = list(partition_by)
        self._options = FORMAT_OPTIONS[file_format]

    def exists(self) -> bool:
        """Return whether the table path exists."""
        filesystem, path = resolve_hadoop_path(self.spark, self.path)
        return filesystem.exists(path)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        # Cap listing parallelism; by default Spark starts one listing task per partition.
        with session_setting(
            self.spark,
            _LISTING_PARALLELISM_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return self.spark.read.load(
                self.path, self.file_format, schema, **self._options
            )

    def days(self) -> list[date]:
        """Return the sorted dates of non-empty partitions. The first partition column must be a date."""
        return sorted(
            self._days_matching("*") - self._days_matching(f"*/{_EMPTY_MARKER}.json")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df).option("partitionOverwriteMode", "static").save(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(self.path)

    def partition(self, value: object) -> StoredTable:
        """Return one partition as a standalone table, which can be overwritten even with an empty DataFrame."""
        column, *subpartition_columns = self.partition_by
        return StoredTable(
            self.spark,
            self.path,
            f"{column}={value}",
            self.file_format,
            subpartition_columns,
        )

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, truncating existing ones that have no rows in ``df``.

        ``df`` may be evaluated twice, so it should read directly from materialised tables.
        """
        column = self.partition_by[0]
        existing_days = set(self.days()).intersection(days)
        self.replace_partitions(df)
        if existing_days:
            written_days = {row[0] for row in df.select(column).distinct().collect()}
            for day in existing_days - written_days:
                self.partition(day).replace(df.drop(column).limit(0))
                write_record(self.spark, self.partition(day).path, _EMPTY_MARKER, True)

    def move_into(self, folder: str) -> None:
        """Move the table into ``folder`` with a single rename, so consumers see all of its files at once."""
        filesystem, path = resolve_hadoop_path(self.spark, self.path)
        _, target = resolve_hadoop_path(self.spark, f"{folder}/{path.getName()}")
        if not (
            filesystem.mkdirs(target.getParent()) and filesystem.rename(path, target)
        ):
            raise OSError(f"Could not move {self.path} into {folder}")

    def _days_matching(self, pattern: str) -> set[date]:
        column = self.partition_by[0]
        filesystem, glob = resolve_hadoop_path(
            self.spark, f"{self.path}/{column}={pattern}"
        )
        # Fetch all paths as one string; iterating over them would cost three JVM calls per partition.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            filesystem.globStatus(glob)
        )
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return set(
            map(date.fromisoformat, re.findall(rf"/{column}=([0-9-]{{10}})", listing))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.file_format == "csv":
            df = df.selectExpr(*map(_as_csv_cell, df.schema.fields))
        writer = (
            df.write.format(self.file_format).mode("overwrite").options(**self._options)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def publish(df: DataFrame, folder: str, name: str, file_format: str = "json") -> None:
    """Write ``df`` to the table ``name``, overwriting any existing data."""
    StoredTable(df.sparkSession, folder, name, file_format).replace(df)


def publish_and_read(
    df: DataFrame, folder: str, name: str, file_format: str = "json"
) -> DataFrame:
    """Publish ``df`` as JSON or Parquet and read it back from the written files."""
    table = StoredTable(df.sparkSession, folder, name, file_format)
    table.replace(df)
    return table.read(df.schema)


def cluster_by(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a materialised DataFrame for a partitioned write, limiting small files and task skew.

    Range partitioning on a hash of the partition column mixes sparse days, which cost one file each, with large ones.
    A row hash as the secondary key lets a skewed day span as many tasks as it needs.
    """
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, estimate_write_tasks(df)
    )
    return df.repartitionByRange(
        num_tasks, F.xxhash64(partition_column), F.xxhash64(*df.columns)
    )


def estimate_write_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed to rewrite a stored DataFrame at the target file size."""
    return max(1, min(stored_bytes(df) // _BYTES_PER_WRITE_TASK, _MAX_WRITE_TASKS))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    null_exprs = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def write_record(
    spark: SparkSession, folder: str, name: str, record: Any, overwrite: bool = True
) -> None:
    """Write a small metadata record, such as a manifest or run progress, to a single JSON file.

    The record is written to a temporary file and then renamed, so a crash leaves the previous record readable.
    Fails if the record exists and ``overwrite`` is false.
    """
    filesystem, temp_path = resolve_hadoop_path(
        spark, f"{folder}/_draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(json.dumps(record, ensure_ascii=False, default=str).encode())
    finally:
        stream.close()
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    _, path = resolve_hadoop_path(spark, f"{folder}/{name}.json")
    file_context_cls.getFileContext(filesystem.getUri(), filesystem.getConf()).rename(
        temp_path, path, rename_options
    )


def read_record(spark: SparkSession, folder: str, name: str) -> Any:
    """Read a record written by :func:`write_record`. Return ``None`` if it is missing or is not valid JSON."""
    filesystem, path = resolve_hadoop_path(spark, f"{folder}/{name}.json")
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


def write_manifest(table: StoredTable, folder: str) -> None:
    """List the days that ``table`` holds in ``manifest.json``, for readers that cannot list folders."""
    write_record(table.spark, folder, "manifest", {"available_days": table.days()})


def _as_csv_cell(column: StructField) -> str:
    name = f"`{column.name}`"
    if isinstance(column.dataType, (ArrayType, MapType, StructType)):
        return f"to_json({name}) AS {name}"
    return (
        f"int({name}) AS {name}" if isinstance(column.dataType, BooleanType) else name
    )
