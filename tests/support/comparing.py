"""Helpers for comparing results regardless of row order, with a tolerance for floating-point values only."""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as plain dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def read_json_records(directory: Path) -> list[dict]:
    """Read the records of all JSON part files under ``directory``, in file order."""
    files = sorted(directory.rglob("part-*.json"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").split("\n")
        if line
    ]


def read_csv_records(directory: Path) -> list[dict]:
    """Read the records of all CSV part files under ``directory``, in file order."""
    files = sorted(directory.rglob("part-*.csv"))
    return [
        record
        for file in files
        for record in csv.DictReader(io.StringIO(file.read_text("utf-8")))
    ]


def list_data_files(directory: Path) -> set[Path]:
    """Return the part files under ``directory``. Spark generates new file names on every write."""
    return set(directory.rglob("part-*"))


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> list[dict]:
    """Run DuckDB SQL over views of the tables in ``data_dir``. ``overrides`` replaces tables by name."""
    with duckdb.connect() as conn:
        conn.execute("SET enable_progress_bar = false")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        for name, table in overrides.items():
            conn.from_arrow(table).create_view(name)
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(
            got, wanted
        ), f"{len(actual)} rows against {len(expected)}; got\n{got}\nexpected\n{wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def _normalize_value(value):
    if isinstance(value, Mapping):
        return {key: _normalize_value(value[key]) for key in sorted(value)}
    if isinstance(value, (list, tuple)):
        return [_normalize_value(element) for element in value]
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    return value.normalize() + 0 if isinstance(value, Decimal) else value


def _sort_key(row: dict) -> tuple:
    non_floats = [str(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
