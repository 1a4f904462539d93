"""Compute banner lifetimes by chaining matches across snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.expressions import array_literal, literal, aliased_columns
from marketloom.operators.banners.changes import differing_fields
from marketloom.operators.combining import union_all


def compute_lifetimes(
    snapshots: DataFrame, matches: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return one row per chain of matched banners across the sorted snapshot ``dates``.

    Each banner starts as a single-snapshot segment. Each pass doubles the date block size and merges segments that
    meet at a block's midpoint. A year of snapshots therefore takes nine aggregations over progressively fewer rows,
    with at most two rows per group.
    """
    date_array = array_literal(dates, "date")
    first_snapshot = snapshots.filter(
        f"snapshot_date = {literal(dates[0] if dates else None)}"
    )
    banners = union_all(
        first_snapshot.selectExpr(
            "brand_key", "snapshot_date", "banner_id", "banner_rank", "0L AS edits"
        ),
        matches.filter("current_id IS NOT NULL").selectExpr(
            "brand_key",
            "snapshot_date",
            "current_id AS banner_id",
            "current.banner_rank",
            f"bigint(size({differing_fields()}) > 0) AS edits",
            "previous_id",
        ),
    ).selectExpr(
        "*", f"int(array_position({date_array}, snapshot_date)) - 1 AS position"
    )
    segments = banners.select(
        "brand_key",
        "previous_id",
        "edits",
        *aliased_columns(
            first_id="banner_id", last_id="banner_id", best_rank="banner_rank"
        ),
        *aliased_columns(first_at="position", last_at="position"),
    )
    merge_aggs = aliased_columns(
        previous_id="min_by(previous_id, first_at)",
        edits="sum(edits)",
        first_id="min_by(first_id, first_at)",
        last_id="max_by(last_id, last_at)",
        first_at="min(first_at)",
        last_at="max(last_at)",
        best_rank="min(best_rank)",
    )
    half_block_size = 1
    while half_block_size < len(dates):
        merge_key = f"coalesce(if(first_at % {2 * half_block_size} = {half_block_size}, previous_id, NULL), last_id)"
        segments = segments.groupBy("brand_key", *aliased_columns(joint=merge_key)).agg(
            *merge_aggs
        )
        half_block_size *= 2
    return segments.selectExpr(
        "first_id",
        "last_id",
        "brand_key",
        f"get({date_array}, first_at) AS first_date",
        f"get({date_array}, last_at) AS last_date",
        "bigint(last_at - first_at + 1) AS snapshots",
        "edits",
        "best_rank",
        f"last_at = {len(dates) - 1} AS running",
    )
