"""Reports on sessions, channels, products, search and ad spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.defaults import REPORT_DAY
from marketloom.functions.dates import DateRange
from marketloom.jobs import daily_store, kpi_summary, spend_ledger, traffic_digest
from marketloom.operators.periods import select_distinct_days
from marketloom.operators.traffic import (
    categories,
    channels,
    kpi_cards,
    kpis,
    products,
    search,
    spend,
)
from marketloom.operators.traffic.metric_report import report_metrics
from marketloom.operators.traffic.sessions import (
    IS_PURCHASE,
    build_sessions,
    flatten_events,
    deduplicate_purchases,
)
from marketloom.runtime import materialize, new_staging_path, run_concurrently
from marketloom.sources.csv_files import read_sheet_files
from marketloom.sources.tables import ShopTables, events_in


def traffic_digest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Publish daily and weekly digests for the last two weeks and a year earlier; return their headline metrics."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "digest")
    return traffic_digest.publish_digests(
        shop.events, shop.sheets, shop.rules, output_path, as_of
    )


def spend_ledger_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Publish a spend ledger from stored agency reports or ``drop_dir``; newer reports supersede older ones."""
    shop = ShopTables(spark, data_dir)
    sheets = read_sheet_files(spark, drop_dir) if drop_dir else shop.sheets
    return spend_ledger.publish_ledger(
        sheets, shop.rules, out_dir or new_staging_path(spark, "ledger")
    )


def kpi_summary_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Publish each shop's daily and weekly KPI cards with week-over-week and year-over-year comparisons."""
    shop = ShopTables(spark, data_dir)
    return kpi_summary.publish_cards(
        shop.stored_json, shop.rules, out_dir or new_staging_path(spark, "cards"), as_of
    )


def event_flatten(
    spark: SparkSession, data_dir: str, days: DateRange | None = None
) -> DataFrame:
    """Flatten nested events into rows with a session key and acquisition fields, optionally filtered to ``days``."""
    return flatten_events(events_in(ShopTables(spark, data_dir).events, days))


def session_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per session with its first acquisition values, orders and revenue."""
    return daily_store.publish_sessions(
        ShopTables(spark, data_dir).events,
        out_dir or new_staging_path(spark, "sessions"),
    )


def repeated_purchase_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate purchase events overstate revenue on each day with purchases."""
    shop = ShopTables(spark, data_dir)
    deduplicated_sessions = build_sessions(
        deduplicate_purchases(shop.events.filter(IS_PURCHASE))
    )
    return kpis.compute_overstated_revenue(shop.sessions, deduplicated_sessions)


def session_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session by marketing channel, with a sub-channel for paid sessions."""
    classified = _classify_sessions(ShopTables(spark, data_dir))
    return classified.select(
        "session_key", "day", "source_medium", "campaign", "bucket", "sub_channel"
    )


def kpi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five headline KPIs for each day and week, week over week and year over year."""
    shop = ShopTables(spark, data_dir)
    daily_totals = materialize(kpis.aggregate_daily_totals(shop.sessions))
    return kpis.compare_kpis(
        daily_totals,
        kpis.count_signups_per_period(shop.events),
        select_distinct_days(daily_totals),
    )


def kpi_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-filled KPI series over each day's trailing 7, 14 and 30 days, indexed to the window's first day."""
    daily_totals = materialize(
        kpis.aggregate_daily_totals(ShopTables(spark, data_dir).sessions)
    )
    return kpis.build_indexed_trends(daily_totals, select_distinct_days(daily_totals))


def channel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each marketing channel's daily and weekly performance, week over week and year over year."""
    traffic = _build_daily_traffic(ShopTables(spark, data_dir))
    return channels.compare_channels(traffic, select_distinct_days(traffic))


def paid_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down paid traffic by core sub-channel and the six largest others, with a total over all sub-channels."""
    shop = ShopTables(spark, data_dir)
    traffic = _build_daily_traffic(shop)
    return channels.break_down_paid(traffic, select_distinct_days(traffic), shop.rules)


def top_paid_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top three paid sources by revenue, and their total."""
    shop = ShopTables(spark, data_dir)
    source_totals = kpis.aggregate_daily_totals(
        channels.with_source_medium(shop.sessions), ["source_medium"]
    )
    return channels.rank_paid_sources(source_totals, shop.rules)


def top_unclassified_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 largest sources that match no channel rule, for each day and week."""
    traffic = _build_daily_traffic(ShopTables(spark, data_dir))
    return channels.rank_unclassified_sources(traffic, select_distinct_days(traffic))


def approx_channel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per channel over each day's trailing 1, 7 and 30 days."""
    sketches = materialize(
        channels.build_daily_visitor_sketches(
            _classify_sessions(ShopTables(spark, data_dir))
        )
    )
    return channels.estimate_visitors(sketches, select_distinct_days(sketches))


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product views, searches and purchases by month and source for paid search, organic and email sessions."""
    return report_metrics(
        ShopTables(spark, data_dir).events,
        dimensions=["month", "source", "medium", "event_name"],
        metrics=["events", "sessions", "users"],
        filters={
            "event_name": ["view_item", "view_search_results", "purchase"],
            "medium": ["cpc", "organic", "email"],
        },
    )


def item_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, units sold and revenue by product and day."""
    return products.aggregate_daily_items(ShopTables(spark, data_dir).events)


def sku_image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's image link from the content team's spreadsheets."""
    return products.extract_image_links(ShopTables(spark, data_dir).sheets)


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products for each day and week, preferring those with an image."""
    return products.rank_best_sellers(
        *_build_product_tables(ShopTables(spark, data_dir))
    )


def rising_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by week-over-week gain in units, views and revenue, excluding best sellers."""
    items, image_links, days = _build_product_tables(ShopTables(spark, data_dir))
    return products.rank_rising_products(
        items, products.select_best_sellers(items, image_links, days), days
    )


def missing_image_skus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the products that appear in reports without an image."""
    items, image_links, days = _build_product_tables(ShopTables(spark, data_dir))
    top_sellers = materialize(products.select_best_sellers(items, image_links, days))
    rising = products.rank_rising_products(items, top_sellers, days, bases=["quantity"])
    reported_skus = top_sellers.select("day", "sku").union(rising.select("day", "sku"))
    missing_images = materialize(
        products.find_products_missing_images(reported_skus, image_links)
    )
    traffic_digest.publish_missing_images(
        missing_images, out_dir or new_staging_path(spark, "images")
    )
    return missing_images


def category_view_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product page views per merchandising category over each day's trailing seven days."""
    shop = ShopTables(spark, data_dir)
    return categories.count_category_views(
        shop.events, select_distinct_days(shop.events, "event_date"), shop.rules
    )


def search_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten new and ten fastest-rising site search terms."""
    return search.rank_search_terms(ShopTables(spark, data_dir).events)


def spend_sheet_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse agency reports into typed spend lines and publish the list of skipped files with reasons."""
    sheets = ShopTables(spark, data_dir).sheets
    output_path = out_dir or new_staging_path(spark, "spend")
    spend_lines, _ = run_concurrently(
        spark,
        lambda: spend.parse_spend_lines(sheets),
        lambda: spend_ledger.report_skipped_files(sheets, output_path),
    )
    return spend_lines


def spend_totals(
    spark: SparkSession,
    data_dir: str,
    days: DateRange = DateRange.ending(REPORT_DAY, 365),
    level: str = "sub_channel",
) -> DataFrame:
    """Aggregate ad spend by sub-channel or channel over ``days``."""
    return spend.aggregate_spend(
        _build_spend_ledger(ShopTables(spark, data_dir)), days, level
    )


def media_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare return on ad spend (ROAS) with its target, per sub-channel for each day and week."""
    shop = ShopTables(spark, data_dir)
    rules = shop.rules
    traffic, ledger = run_concurrently(
        spark,
        lambda: _build_daily_traffic(shop),
        lambda: materialize(_build_spend_ledger(shop)),
    )
    return spend.compute_roas(
        traffic,
        ledger,
        spend.parse_roas_targets(shop.sheets),
        select_distinct_days(traffic),
        rules,
    )


def bundle_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read five KPIs per shop, mode and day from stored bundles, handling several historical schemas."""
    shop = ShopTables(spark, data_dir)
    return kpi_cards.read_bundle_kpis(shop.stored_json, shop.rules)


def kpi_card_texts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Format each shop's KPI cards for display: thousands separators, currency, signed percentages and points."""
    return kpi_cards.format_cards(
        kpi_cards.build_cards(bundle_kpis(spark, data_dir), as_of)
    )


def _classify_sessions(shop: ShopTables) -> DataFrame:
    return channels.classify_traffic(
        channels.with_source_medium(shop.sessions), shop.rules
    )


def _build_daily_traffic(shop: ShopTables) -> DataFrame:
    return materialize(channels.aggregate_daily_traffic(shop.sessions, shop.rules))


def _build_spend_ledger(shop: ShopTables) -> DataFrame:
    return spend.build_ledger(spend.parse_spend_lines(shop.sheets), shop.rules)


def _build_product_tables(shop: ShopTables) -> list[DataFrame]:
    """Materialize the daily item metrics, image links and report dates concurrently."""
    events = shop.events
    return run_concurrently(
        shop.spark,
        lambda: materialize(products.aggregate_daily_items(events)),
        lambda: materialize(products.extract_image_links(shop.sheets)),
        lambda: materialize(select_distinct_days(events, "event_date")),
    )
