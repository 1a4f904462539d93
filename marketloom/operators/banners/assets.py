"""Deduplicate downloaded banner images and assign them filesystem-safe names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    array_literal,
    case_when,
    literal,
    aliased_columns,
)
from marketloom.functions.text import contains, sanitize_filename
from marketloom.operators.banners.capture import SCAN_PROFILES
from marketloom.operators.combining import join_lookup, union_all

ASSET_SCHEMA = "image_key string, file_name string, img_data binary, capture_date date"
# Use the first listed extension that appears in the image URL, defaulting to the first entry.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".webp")

_CANDIDATE_SORT_KEY = f"struct(capture_date, brand_key, array_position({array_literal(SCAN_PROFILES)}, scan) AS scan_no, place)"


def index_assets(
    candidates: DataFrame, existing_assets: DataFrame | None = None
) -> DataFrame:
    """Return the image ``status`` and ``file_name`` for each row of the materialized ``candidates``.

    Candidates are ordered by day, site, scan and ``place``. The first one with image data for an ``image_key`` supplies
    the asset and is 'ok'. Later ones are 'cached', as are those whose key is in ``existing_assets`` from earlier days.
    The rest are 'download_fail' and have an empty file name.
    """
    extension = case_when(
        ((contains("lower(image_url)", ext), literal(ext)) for ext in IMAGE_EXTENSIONS),
        literal(IMAGE_EXTENSIONS[0]),
    )
    stem = sanitize_filename(
        "concat_ws('_', brand_key, place, left(sha1(image_key), 10))"
    )
    sources = candidates.filter("img_bytes > 0").select(
        "image_key",
        *aliased_columns(
            turn=_CANDIDATE_SORT_KEY, file_name=f"concat({stem}, {extension})"
        ),
    )
    if existing_assets is not None:
        # Existing assets take precedence because their sort key (turn) is null, which sorts first.
        sources = union_all(
            sources,
            existing_assets.select("image_key", "file_name").join(
                candidates, "image_key", "left_semi"
            ),
        )
    first_sources = sources.groupBy("image_key").agg(
        *aliased_columns(keeper="min(struct(turn, file_name))")
    )
    status = f"""CASE WHEN keeper IS NULL OR {_CANDIDATE_SORT_KEY} < keeper.turn THEN 'download_fail'
        WHEN {_CANDIDATE_SORT_KEY} = keeper.turn THEN 'ok' ELSE 'cached' END"""
    return (
        join_lookup(candidates, first_sources, ["image_key"])
        .selectExpr("node_id", "image_key", f"{status} AS status", "keeper")
        .selectExpr(
            "* EXCEPT (keeper)",
            "if(status = 'download_fail', '', keeper.file_name) AS file_name",
        )
    )


def get_new_assets(index: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the image data, file name and capture date of each new asset in ``index``."""
    new_assets = index.filter("status = 'ok'").join(
        nodes.select("node_id", "img_data", "capture_date"), "node_id"
    )
    return new_assets.select("image_key", "file_name", "img_data", "capture_date")
