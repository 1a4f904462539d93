"""Daily banner snapshots stored as dated files. ``banner_id`` must be unique across the whole folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.functions.dates import DateRange
from marketloom.functions.text import extract
from marketloom.sources import schemas
from marketloom.sources.stores import FORMAT_OPTIONS, StoredTable

_LAST_DATE_IN_PATH = ".*([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9a-f])"


def snapshot_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the snapshot table, stored as CSV and partitioned by ``snapshot_date``."""
    return StoredTable(spark, folder, "snapshots", "csv", ["snapshot_date"])


def read_snapshots(
    spark: SparkSession,
    folder: str,
    file_format: str = "csv",
    date_range: DateRange | None = None,
) -> DataFrame:
    """Read the snapshots under ``folder``, parsing ``snapshot_date`` from each file path and skipping undated files.

    Boolean columns accept 0/1 or words such as true/false. Files outside ``date_range``, if given, are not opened.
    A CSV file is rejected if its header does not match the expected column names and order.
    """
    schema = StructType.fromDDL(schemas.BANNER_SNAPSHOTS)
    column_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name != "snapshot_date"
    }
    read_schema = ", ".join(
        f"{name} {'string' if dtype == 'boolean' else dtype}"
        for name, dtype in column_types.items()
    )
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*.{file_format}",
        **FORMAT_OPTIONS[file_format],
    }
    id_expr, *value_exprs = (
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    date_expr = f"try_cast({extract('_metadata.file_path', _LAST_DATE_IN_PATH)} AS date) AS snapshot_date"
    return (
        spark.read.load(
            folder, file_format, read_schema, enforceSchema="false", **options
        )
        .selectExpr(id_expr, date_expr, *value_exprs)
        .filter(
            date_range.holds("snapshot_date")
            if date_range
            else "snapshot_date IS NOT NULL"
        )
    )
