"""Readers for folders of saved responses, review exports and downloaded images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import literal
from marketloom.functions.text import replace_all
from marketloom.operators.combining import join_lookup, union_all
from marketloom.operators.ranking import number_rows

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_JSON_FILES = "*.{json,jsonl}"
_FILE_PATH_EXPR = "_metadata.file_path AS _file"


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read the files under ``folder`` whose names match the glob ``pattern``, as binary content."""
    return spark.read.load(
        folder,
        "binaryFile",
        FILES_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup="true",
    )


def read_json_files(
    spark: SparkSession, folder: str, feed: str = "export"
) -> DataFrame:
    """Read JSON and JSON Lines files into the ``STORED_JSON`` schema.

    Files are numbered by modification time, then by path, so ``body_id`` follows fetch order. For KPI bundles,
    ``file_name`` includes the two parent folders, which identify the shop and mode.
    """
    return _to_json_bodies(
        read_files(spark, folder, _JSON_FILES).selectExpr(
            _FILE_PATH_EXPR, "string(content) AS body"
        ),
        folder,
        feed,
    )


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_json_files`, but read JSON Lines files as one row per line so they can be split across tasks.

    ``piece`` is the sort key within a file. Every file produces at least one row.
    """
    lines_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.jsonl", recursiveFileLookup="true"
    )
    sort_key_expr = "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line) AS piece"
    contents_df = union_all(
        read_files(spark, folder, "*.json").selectExpr(
            _FILE_PATH_EXPR, "string(content) AS body"
        ),
        read_files(spark, folder, "*.jsonl").selectExpr(_FILE_PATH_EXPR, "'' AS body"),
        lines_df.selectExpr(_FILE_PATH_EXPR, "value AS body", sort_key_expr),
    )
    return _to_json_bodies(contents_df, folder, "export")


def with_downloaded_images(
    nodes_df: DataFrame, folder: str, file_name_column: str = "img_file"
) -> DataFrame:
    """Left join the files in ``folder`` on ``file_name_column``, adding their bytes as ``img_data``."""
    files_df = nodes_df.sparkSession.read.load(folder, "binaryFile", FILES_SCHEMA)
    images_df = files_df.selectExpr(
        f"substring_index(path, '/', -1) AS {file_name_column}", "content AS img_data"
    )
    return nodes_df.join(images_df, file_name_column, "left")


def _to_json_bodies(contents_df: DataFrame, folder: str, feed: str) -> DataFrame:
    file_metadata_df = read_files(
        contents_df.sparkSession, folder, _JSON_FILES
    ).selectExpr(
        _FILE_PATH_EXPR,
        f"substring_index(path, '/', {-3 if feed == 'digest' else -1}) AS file_name",
        "modificationTime AS fetched_at",
    )
    body_expr = replace_all("make_valid_utf8(body)", r"^\x{FEFF}")
    return join_lookup(
        contents_df,
        number_rows(file_metadata_df, [], ["fetched_at", "_file"], "body_id"),
        ["_file"],
        "inner",
    ).selectExpr(
        "body_id",
        f"{literal(feed)} AS feed",
        "file_name",
        "fetched_at",
        f"{body_expr} AS body",
        *contents_df.drop("_file", "body").columns,
    )
