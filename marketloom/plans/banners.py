"""Reports on competitors' home page banners."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.defaults import REPORT_DAY
from marketloom.functions.dates import DateRange
from marketloom.functions.html import FieldExtractor
from marketloom.jobs.banner_capture import publish_captures
from marketloom.jobs.banner_monitor import WINDOW_DAYS, monitor_snapshots
from marketloom.jobs.banner_watch import SITE_SUMMARY_SCHEMA, BannerWatch
from marketloom.operators.banners import (
    activity,
    assets,
    capture,
    changes,
    health,
    landing_cache,
    wording,
)
from marketloom.operators.banners.activity import AlertThresholds
from marketloom.operators.banners.capture import (
    CAPTURE_KEYS,
    SCAN_PROFILES,
    SITE_DAY_KEYS,
    ScanProfile,
)
from marketloom.operators.banners.changes import SnapshotIndex
from marketloom.operators.banners.lifetimes import compute_lifetimes
from marketloom.operators.banners.profiles import profile_sites
from marketloom.operators.banners.site_profiles import extract_heroes
from marketloom.operators.combining import union_all
from marketloom.operators.pages import landing
from marketloom.operators.pages.slides import SlideSelectors, extract_slides
from marketloom.operators.periods import list_days
from marketloom.operators.ranking import has_oversized_group
from marketloom.runtime import materialize, new_staging_path, repartition_small_scan
from marketloom.sources.snapshot_files import read_snapshots
from marketloom.sources.stores import create_empty_df, publish, publish_and_read
from marketloom.sources.tables import ShopTables

_CANDIDATE = ("link", "image_url", "confidence", "is_fallback", "is_primary")


def banner_capture_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Publish a snapshot of ranked, deduplicated banners for each site and capture date."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "capture")
    banners = publish_captures(
        shop.page_nodes, shop.site_pages, shop.rules, output_path, limit
    )
    return banners.select(
        *CAPTURE_KEYS,
        "banner_rank",
        "node_id",
        "scan",
        *_CANDIDATE,
        "title",
        "signature",
    )


def banner_monitor_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
    window_days: int = WINDOW_DAYS,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Publish competitors ranked by recent banner changes, from stored snapshots or the files in ``snapshot_dir``."""
    shop = ShopTables(spark, data_dir)
    snapshots = read_snapshots(spark, snapshot_dir) if snapshot_dir else shop.snapshots
    return monitor_snapshots(
        snapshots,
        shop.rules,
        out_dir or new_staging_path(spark, "monitor"),
        as_of,
        window_days,
    )


def banner_daily_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Load captures day by day into a copy of the snapshot history; return each site's changes and latest rank."""
    shop = ShopTables(spark, data_dir)
    watch = BannerWatch(spark, out_dir or new_staging_path(spark, "watch"), shop.rules)
    watch.start_from(shop.snapshots)
    days = list_days(shop.page_nodes, "capture_date")
    summaries = [
        watch.run_day(shop.page_nodes, shop.site_pages, day, window_days)
        for day in days
    ]
    return union_all(create_empty_df(spark, SITE_SUMMARY_SCHEMA), *summaries)


def canonical_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absolute link and image URLs for each captured element, with tracking parameters removed."""
    shop = ShopTables(spark, data_dir)
    nodes = capture.with_canonical_urls(
        repartition_small_scan(shop.page_nodes, "node_id"), shop.rules
    )
    return nodes.select("node_id", "link", "image_url", "image_key")


def banner_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a readable title for each captured element, avoiding file names and navigation labels."""
    shop = ShopTables(spark, data_dir)
    return capture.with_title(
        repartition_small_scan(shop.page_nodes, "node_id"), shop.rules
    ).select("node_id", "title", "is_default")


def image_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each captured image so that it can be matched across URLs."""
    nodes = capture.with_image_url(ShopTables(spark, data_dir).page_nodes)
    return capture.with_fingerprint(nodes).select(
        "node_id", "img_bytes", "signature", "basis"
    )


def banner_candidates(
    spark: SparkSession,
    data_dir: str,
    profiles: Mapping[str, ScanProfile] = SCAN_PROFILES,
) -> DataFrame:
    """Return the captured elements within their scan profile's size and position limits, ranked in scan order."""
    shop = ShopTables(spark, data_dir)
    is_skewed = has_oversized_group(shop.page_nodes, CAPTURE_KEYS)
    candidates = capture.select_candidates(
        shop.page_nodes, shop.rules, is_skewed, profiles
    )
    return candidates.select("node_id", *CAPTURE_KEYS, "scan", "place", *_CANDIDATE)


def banner_asset_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each distinct downloaded image under a sanitized file name and return the candidate-to-image index."""
    shop = ShopTables(spark, data_dir)
    candidates = capture.select_candidates(
        shop.page_nodes, shop.rules, has_oversized_group(shop.page_nodes, CAPTURE_KEYS)
    )
    index = materialize(assets.index_assets(materialize(candidates)))
    publish(
        assets.get_new_assets(index, shop.page_nodes),
        out_dir or new_staging_path(spark, "assets"),
        "assets",
        "parquet",
    )
    return index


def banner_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored banners by link and image, then re-rank them per site and day."""
    shop = ShopTables(spark, data_dir)
    deduped_banners = capture.dedupe_snapshots(shop.snapshots, shop.rules)
    return deduped_banners.select(
        "banner_id", *SITE_DAY_KEYS, "new_rank", "link", "image_key"
    )


def slide_extract(
    spark: SparkSession, data_dir: str, selectors: SlideSelectors = SlideSelectors()
) -> DataFrame:
    """Extract the link, image, alt text, caption and index of each carousel slide on the stored home pages."""
    slides = extract_slides(ShopTables(spark, data_dir).site_pages, selectors)
    return slides.select(
        "page_id", "slide_no", "slide_index", "href", "image", "alt", "caption"
    )


def site_profile_hero_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hero banners using each site's profile, trying its preferred containers before broader scans."""
    shop = ShopTables(spark, data_dir)
    return extract_heroes(
        shop.home_captures,
        shop.site_profiles,
        shop.site_pages,
        shop.page_nodes,
        shop.rules,
    )


def landing_page_meta(
    spark: SparkSession,
    data_dir: str,
    picks: Mapping[str, FieldExtractor] | None = None,
) -> DataFrame:
    """Extract the title, subtitle and summary of each stored landing page, flagging blocked and empty pages."""
    shop = ShopTables(spark, data_dir)
    pages = landing.with_landing_texts(
        landing.filter_landing_pages(shop.site_pages), shop.rules, picks
    )
    return pages.select("page_id", "title", "subtitle", "summary", "status")


def landing_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six keywords for each stored landing page."""
    shop = ShopTables(spark, data_dir)
    pages = landing.with_landing_texts(
        landing.filter_landing_pages(shop.site_pages), shop.rules
    )
    return wording.rank_page_keywords(pages, shop.rules)


def promo_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the promotion start and end dates from each stored landing page."""
    pages = landing.with_promo_period(
        landing.filter_landing_pages(ShopTables(spark, data_dir).site_pages)
    )
    return pages.select("page_id", "form", "plan_start", "plan_end")


def landing_cache_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each site's top banner with recently cached landing page details and publish the links to refresh."""
    shop = ShopTables(spark, data_dir)
    banners = materialize(
        capture.capture_banners(shop.page_nodes, shop.rules).select(
            *CAPTURE_KEYS, "banner_rank", "link"
        )
    )
    enriched_banners = landing_cache.with_landing_details(
        banners, shop.site_pages, shop.rules
    )
    publish(
        landing_cache.get_links_to_fetch(enriched_banners),
        out_dir or new_staging_path(spark, "landing"),
        "refresh_list",
        "csv",
    )
    detail_columns = (
        "state",
        "page_id",
        "landing_title",
        "landing_status",
        "plan_start",
        "plan_end",
    )
    return enriched_banners.select(*banners.columns, *detail_columns)


def banner_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site's banners one-to-one between consecutive snapshots."""
    shop = ShopTables(spark, data_dir)
    matches = changes.match_snapshots(
        shop.snapshots, shop.rules, SnapshotIndex.of(shop.snapshots), fields=()
    )
    return matches.select(*SITE_DAY_KEYS, "previous_id", "current_id", "outcome")


def banner_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return added, removed and changed banners, and publish the change records with their old and new values."""
    records = changes.format_change_records(_changes(ShopTables(spark, data_dir)))
    return publish_and_read(
        records, out_dir or new_staging_path(spark, "changes"), "changes", "parquet"
    ).drop("differences")


def banner_rank_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots by site and rank, reporting added, removed and changed banners."""
    shop = ShopTables(spark, data_dir)
    return changes.diff_by_rank(
        shop.snapshots, shop.rules, list_days(shop.snapshots, "snapshot_date")
    )


def banner_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each banner's lifetime and edit count."""
    shop = ShopTables(spark, data_dir)
    index = SnapshotIndex.of(shop.snapshots)
    return compute_lifetimes(
        shop.snapshots,
        changes.match_snapshots(shop.snapshots, shop.rules, index),
        index.dates,
    )


def change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count banner changes by type and subtype per site and day, per site, per day and overall."""
    return activity.count_at_all_levels(_changes(ShopTables(spark, data_dir)))


def market_change_momentum(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    window_days: Sequence[int] = (1, 3, 7),
) -> DataFrame:
    """Compare market-wide banner changes in each trailing window (default 1, 3 and 7 days) with the prior period."""
    windows = [DateRange.ending(as_of, num_days) for num_days in window_days]
    lookback_dates = DateRange.ending(as_of, 2 * max(window_days)).days()
    daily_site_counts = materialize(
        activity.count_daily_site_changes(
            _changes(ShopTables(spark, data_dir), lookback_dates)
        )
    )
    return union_all(
        *(activity.summarize_market(daily_site_counts, window) for window in windows)
    )


def change_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Publish the past week's top 50 (site, day) pairs by banner change count for a downstream notifier."""
    week = DateRange.ending(as_of, WINDOW_DAYS)
    daily_site_counts = materialize(
        activity.count_daily_site_changes(
            _changes(ShopTables(spark, data_dir), week.days())
        )
    )
    alerts = activity.get_top_alerts(daily_site_counts, week, thresholds)
    return publish_and_read(
        alerts, out_dir or new_staging_path(spark, "alerts"), "alerts"
    )


def change_heatmap(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build a dense site-by-day matrix of the past week's banner changes for the ten most active competitors."""
    shop = ShopTables(spark, data_dir)
    index = SnapshotIndex.of(shop.snapshots)
    days = [
        current_day
        for _, current_day in index.pairs(DateRange.ending(as_of, WINDOW_DAYS).days())
    ]
    daily_site_counts = activity.count_daily_site_changes(
        changes.find_changes(shop.snapshots, shop.rules, index, days)
    )
    return activity.build_heatmap(daily_site_counts, days)


def banner_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top banner keywords, per site and market-wide."""
    shop = ShopTables(spark, data_dir)
    return wording.rank_keywords(
        repartition_small_scan(shop.snapshots, "banner_id"), shop.rules
    )


def banner_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each banner with its campaign themes and landing page category."""
    shop = ShopTables(spark, data_dir)
    labeled_banners = wording.with_themes(
        repartition_small_scan(shop.snapshots, "banner_id"), shop.rules
    )
    return labeled_banners.select("banner_id", "themes", "landing_category")


def banner_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display headline, byline and blurb for each stored banner, with fallbacks for missing text fields."""
    cards = wording.with_card_texts(ShopTables(spark, data_dir).snapshots)
    return cards.select("banner_id", *SITE_DAY_KEYS, "headline", "byline", "blurb")


def brand_profiles(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Build a profile of each competitor, optionally filtered to one ``segment``."""
    shop = ShopTables(spark, data_dir)
    return profile_sites(
        shop.snapshots, shop.rules, DateRange.ending(as_of, WINDOW_DAYS), segment
    )


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics per snapshot: image failures, fallbacks, landing page failures and empty sites."""
    snapshots = ShopTables(spark, data_dir).snapshots
    return health.check_collection_health(
        snapshots, list_days(snapshots, "snapshot_date")
    )


def _changes(shop: ShopTables, days: list[date] | None = None) -> DataFrame:
    return changes.find_changes(
        shop.snapshots, shop.rules, SnapshotIndex.of(shop.snapshots), days
    )
