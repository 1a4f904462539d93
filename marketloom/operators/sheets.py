"""Parse spreadsheet rows into named columns, detecting the header among the first rows of each file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marketloom.functions.expressions import all_of, literal
from marketloom.functions.text import trim
from marketloom.operators.combining import join_lookup
from marketloom.operators.ranking import first_per_group

FILE_KEY = ("folder", "source_file", "source_mtime")


def filter_by_folder(sheets: DataFrame, folder: str) -> DataFrame:
    """Return the rows of the spreadsheets in ``folder``."""
    return sheets.filter(f"folder = {literal(folder)}")


def cell(position: int | str) -> str:
    """Build an expression for the cell at a 1-based position, or null if it is out of range."""
    return f"get(cells, int({position}) - 1)"


def find_headers(
    rows: DataFrame,
    position_exprs: Mapping[str, str],
    required_columns: Sequence[str],
    max_row_no: int,
) -> DataFrame:
    """Find each file's first row containing all ``required_columns``; return its ``header_row`` and column positions.

    ``position_exprs`` maps each column to an expression over ``cells`` giving its label's position, or 0 if absent.
    """
    candidates = (
        rows.filter(f"row_no <= {max_row_no}")
        .selectExpr(
            *FILE_KEY,
            "row_no AS header_row",
            "line_id",
            *(f"{expr} AS {name}_at" for name, expr in position_exprs.items()),
        )
        .filter(all_of(f"{name}_at > 0" for name in required_columns))
    )
    return first_per_group(candidates, FILE_KEY, ["header_row", "line_id"]).drop(
        "line_id"
    )


def extract_data_rows(
    rows: DataFrame,
    headers: DataFrame,
    column_names: Sequence[str],
    fallback: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the rows below each file's header, with ``column_names`` extracted as trimmed columns.

    Files without a header are skipped unless ``fallback`` positions are given, which are read from the second row on.
    """
    position_exprs = {
        name: f"coalesce({name}_at, {(fallback or {}).get(name, 0)})"
        for name in column_names
    }
    return (
        join_lookup(rows, headers, FILE_KEY, "left" if fallback else "inner")
        .filter("row_no > coalesce(header_row, 1)")
        .selectExpr(
            "line_id",
            *FILE_KEY,
            "row_no",
            *(f"{trim(cell(expr))} AS {name}" for name, expr in position_exprs.items()),
        )
    )
