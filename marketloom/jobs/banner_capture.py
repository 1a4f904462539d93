"""Daily banner snapshots per competitor. Writes ``snapshots/snapshot_date=…`` as CSV, and ``empty_sites``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.rules import RuleBook
from marketloom.operators.banners.capture import CAPTURE_KEYS, capture_banners
from marketloom.operators.banners.landing_cache import with_landing_details
from marketloom.operators.periods import list_days
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.snapshot_files import snapshot_table
from marketloom.sources.stores import publish


def publish_captures(
    nodes: DataFrame,
    pages: DataFrame,
    rules: RuleBook,
    snapshot_dir: str,
    limit: int | None = None,
) -> DataFrame:
    """Write a snapshot for each capture date, with at most ``limit`` banners per site, and return the banners.

    Partitions for other dates are left unchanged.
    """
    spark = nodes.sparkSession
    banners = materialize(capture_banners(nodes, rules, limit))
    empty_sites = (
        nodes.select(*CAPTURE_KEYS)
        .distinct()
        .join(banners.filter("banner_rank = 1"), list(CAPTURE_KEYS), "left_anti")
    )

    def write_snapshots() -> None:
        snapshots = to_snapshot_rows(with_landing_details(banners, pages, rules))
        snapshot_table(spark, snapshot_dir).replace_days(
            snapshots, list_days(nodes, "capture_date")
        )

    run_concurrently(
        spark,
        write_snapshots,
        lambda: publish(empty_sites, snapshot_dir, "empty_sites"),
    )
    return banners


def to_snapshot_rows(
    banners: DataFrame, img_status: str = "if(basis = 'content', 'ok', 'download_fail')"
) -> DataFrame:
    """Map captured banners and their landing page details to the snapshot table schema."""
    return banners.select(
        *aliased_columns(
            banner_id="node_id",
            snapshot_date="capture_date",
            brand_key="brand_key",
            banner_rank="banner_rank",
            title="title",
            href="link",
            img_url="image_url",
            img_status=img_status,
            img_signature="signature",
            plan_start="plan_start",
            plan_end="plan_end",
            extract_source="scan",
            confidence_score="confidence",
            is_fallback="is_fallback",
            is_primary_hero="is_primary",
            landing_title="landing_title",
            landing_subtitle="landing_subtitle",
            landing_summary="landing_summary",
            landing_text_status="coalesce(landing_status, state)",
        )
    )
