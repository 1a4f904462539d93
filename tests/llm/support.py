"""Shared helpers for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "_record",
    "_original",
    "_host",
    "_paths",
    "_features",
    "_grams",
    "_copy",
    "_before",
    "block",
    "a.b",
)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns`` to ``df``, each set to the sentinel value 'mine'."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: list[dict], *extra_columns: str) -> bool:
    """Return whether ``rows`` is non-empty and the columns from :func:`with_conflicting_columns` are unchanged."""
    return bool(rows) and all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
