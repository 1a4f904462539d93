"""Readers for manually maintained CSVs: spreadsheet exports, the product catalog, message workbook and spend sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.functions.expressions import any_of, array_literal
from marketloom.functions.text import replace_all, trim
from marketloom.operators.combining import join_lookup
from marketloom.operators.ranking import first_per_group, number_rows
from marketloom.operators.sheets import cell
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.stores import FORMAT_OPTIONS

# Accepted header aliases for each product catalog column.
CATALOG_ALIASES = {
    "code": ("code", "product_code", "style_code", "상품코드", "코드"),
    "name_en": ("name_en", "product_name_en", "상품명(영문)", "상품명"),
    "name_ko": ("name_ko", "product_name_ko", "상품명(한글)"),
    "list_price": ("list_price", "official_price", "price", "판매가", "정가"),
    "product_url": ("product_url",),
    "image_url": ("image_url",),
}
# Fallback column positions (1-based) for unrecognized headers; the first column is a line number.
CATALOG_POSITIONS = {"code": 2, "name_en": 3, "name_ko": 4, "list_price": 5}
# Accepted header aliases for each column of the manually maintained spend sheets.
SPEND_ALIASES = {
    "media": ("channel", "media", "매체", "채널"),
    "amount": ("spend", "budget", "cost"),
    "date": ("date", "일자"),
    "year": ("year", "연도"),
}

_EXPORT_SUFFIX = r"(?i)(?<=\.xls[xm]?)\.csv\z"
_QUOTED_CELL = r'(?<![^,])"(?:[^"]++|"")*+"(?=,|\s*\z)'
_LINE_ORDER = ("_file", "_position")


def read_sheet_files(
    spark: SparkSession, path: str, pattern: str = "*.csv", newest_only: bool = False
) -> DataFrame:
    """Read all spreadsheet rows under ``path``, with any number of columns, into the ``SHEET_ROWS`` schema.

    ``folder`` is the file's parent folder. A workbook exported as 'name.xlsx.csv' keeps its original name. With
    ``newest_only``, return only rows from the most recently modified file in each folder.
    """
    folder_expr, file_name_expr = (
        f"split_part(url_decode(replace(_file, '+', '%2B')), '/', {index})"
        for index in (-2, -1)
    )
    rows_df = _read_raw_records(
        spark, path, recursiveFileLookup="true", pathGlobFilter=pattern
    ).selectExpr(
        "*",
        f"{folder_expr} AS folder",
        f"{replace_all(file_name_expr, _EXPORT_SUFFIX)} AS source_file",
    )
    if newest_only:
        latest_files_df = first_per_group(
            rows_df, ["folder"], ["source_mtime DESC", "_file DESC"]
        )
        rows_df = join_lookup(
            rows_df, latest_files_df.select("_file"), ["_file"], "left_semi"
        )
    numbered_df = number_rows(
        number_rows(rows_df, ["_file"], _LINE_ORDER, "row_no"),
        [],
        _LINE_ORDER,
        "line_id",
    )
    return numbered_df.selectExpr(
        "line_id",
        "folder",
        "source_file",
        "source_mtime",
        "int(row_no) AS row_no",
        "cells",
    )


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, Sequence[str]] = CATALOG_ALIASES,
    fallback_positions: Mapping[str, int] = CATALOG_POSITIONS,
) -> DataFrame:
    """Read a CSV into the ``PRODUCT_CATALOG`` schema. Raise ``ValueError`` if it has no rows or no code column."""
    rows_df = _read_columns(spark, path, aliases, fallback_positions, required=["code"])
    if rows_df.isEmpty():
        raise ValueError(f"The catalog {path} is empty")
    return number_rows(rows_df, [], _LINE_ORDER, "row_id").select("row_id", *aliases)


def read_workbook_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the message workbook into the ``MESSAGE_EDITS`` schema."""
    id_column, *columns = StructType.fromDDL(schemas.MESSAGE_EDITS).names
    rows_df = number_rows(
        _read_columns(spark, path, {name: (name,) for name in columns}),
        [],
        _LINE_ORDER,
        id_column,
    )
    return rows_df.select(id_column, *columns).selectExpr(
        "* EXCEPT (day)", "try_cast(day AS date) AS day"
    )


def read_spend_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``media``, ``amount``, ``date`` and ``year`` columns from manually maintained spend sheets.

    ``dated_by`` is 'date' if the row's sheet has a date column, 'year' if it only has a year column, and 'nothing'
    otherwise. Sheets missing a channel or amount column are skipped.
    """
    dated_by_expr = "CASE WHEN date_at > 0 THEN 'date' WHEN year_at > 0 THEN 'year' ELSE 'nothing' END"
    rows_df = _read_columns(spark, path, SPEND_ALIASES).filter(
        "media_at > 0 AND amount_at > 0"
    )
    return rows_df.selectExpr(*SPEND_ALIASES, f"{dated_by_expr} AS dated_by")


def _read_raw_records(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read each record as a ``cells`` array, materialized so row order is stable and source files can be replaced."""
    options = (
        FORMAT_OPTIONS["csv"]
        | {"header": "false", "columnNameOfCorruptRecord": "record"}
        | options
    )
    # With a single-column schema, Spark puts the raw text of every wider record in the corrupt record column.
    raw_df = spark.read.load(path, "csv", "first string, record string", **options)
    delimiter_count_expr = f"regexp_count({replace_all('record', _QUOTED_CELL)}, ',')"
    num_columns, _ = raw_df.selectExpr(
        f"coalesce(max({delimiter_count_expr}), 0) + 1", "count(first)"
    ).first()
    cell_columns = [f"cell_{index}" for index in range(num_columns)]
    parsed_df = spark.read.load(
        path, "csv", ", ".join(f"{name} string" for name in cell_columns), **options
    )
    # A multiline CSV file is read sequentially by one task, so monotonically increasing IDs preserve its row order.
    return materialize(
        parsed_df.selectExpr(
            "_metadata.file_path AS _file",
            "monotonically_increasing_id() AS _position",
            "_metadata.file_modification_time AS source_mtime",
            f"array({', '.join(cell_columns)}) AS cells",
        )
    )


def _read_columns(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, Sequence[str]],
    fallback_positions: Mapping[str, int] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Resolve each file's columns by case-insensitive header, then by position, leaving unresolved columns blank.

    ``<name>_at`` holds the column's 1-based position, or 0 if it was not found.
    """

    def resolve_by_header(name: str) -> str:
        alias_positions = f"transform({array_literal(aliases[name])}, spelling -> array_position(labels, lower(spelling)))"
        return f"coalesce(get(array_remove({alias_positions}, 0), 0), 0) AS {name}_at"

    def apply_position_fallback(name: str) -> str:
        position = (fallback_positions or {}).get(name, 0)
        used_positions = ", ".join(f"{column}_at" for column in aliases)
        is_available = (
            f"{position} <= size(labels) AND {position} NOT IN ({used_positions})"
        )
        return (
            f"if({name}_at = 0 AND {is_available}, {position}, {name}_at) AS {name}_at"
        )

    raw_df = _read_raw_records(spark, path)
    normalized_label = "lower(" + trim(replace_all("label", r"^\x{FEFF}")) + ")"
    headers_df = materialize(
        first_per_group(raw_df, ["_file"], ["_position"])
        .selectExpr(
            "_file",
            "_position AS _header",
            f"transform(cells, label -> {normalized_label}) AS labels",
        )
        .selectExpr("*", *map(resolve_by_header, aliases))
        .selectExpr("_file", "_header", *map(apply_position_fallback, aliases))
    )
    if invalid_header := headers_df.filter(
        any_of(f"{name}_at = 0" for name in required)
    ).first():
        raise ValueError(
            f"{invalid_header['_file']} is empty or lacks a column for one of: {', '.join(required)}"
        )
    rows_df = raw_df.join(headers_df, "_file").filter("_position > _header")
    return rows_df.selectExpr(
        "* EXCEPT (cells)", *(f"{cell(f'{name}_at')} AS {name}" for name in aliases)
    )
