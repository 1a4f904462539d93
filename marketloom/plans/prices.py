"""Reports on the catalog and on marketplace prices."""

from __future__ import annotations

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from marketloom.defaults import REPORT_DAY, TIME_ZONE
from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import literal
from marketloom.jobs.price_monitor import compare_prices, publish_price_runs
from marketloom.operators.periods import list_days
from marketloom.operators.prices import gaps, offers
from marketloom.operators.prices.catalog import load_catalog, extract_official_images
from marketloom.operators.product_signals import combine_signals
from marketloom.operators.reviews.archive import RECENT_DAYS, normalize_reviews
from marketloom.operators.reviews.wording import analyze_reviews
from marketloom.operators.traffic.products import aggregate_daily_items
from marketloom.runtime import materialize, new_staging_path
from marketloom.sources.csv_files import read_catalog_csv
from marketloom.sources.stores import publish
from marketloom.sources.tables import ShopTables, events_in

EVENING_CHECK = datetime.combine(REPORT_DAY, time(18), ZoneInfo(TIME_ZONE))


def price_monitor_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each product's lowest marketplace offer with its list price and the previous run; publish the results."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "prices")
    runs_df = publish_price_runs(
        shop.catalog, shop.offers, shop.sheets, shop.rules, output_path
    )
    return runs_df.drop("name_en", "name_ko", "top_offers")


def catalog_load(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load one typed row per product code from the catalog table, or from ``csv_path`` if given."""
    return load_catalog(
        read_catalog_csv(spark, csv_path)
        if csv_path
        else ShopTables(spark, data_dir).catalog
    )


def official_image_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's official image from the scraped images."""
    return extract_official_images(ShopTables(spark, data_dir).sheets)


def matched_offers(
    spark: SparkSession,
    data_dir: str,
    min_price: int | None = None,
    max_price: int | None = offers.MAX_PRICE,
) -> DataFrame:
    """Return the valid offers in the best match tier for each product and run."""
    shop = ShopTables(spark, data_dir)
    output_columns = ["offer_id", "run_date", "code", "title", "price", "mall", "tier"]
    screened_df = offers.screen_offers(shop.offers, shop.rules, min_price, max_price)
    return offers.filter_best_matches(
        materialize(screened_df.select(*output_columns))
    ).select(*output_columns)


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's lowest price and three cheapest offers per run, with a match confidence score."""
    shop = ShopTables(spark, data_dir)
    screened_df = materialize(offers.screen_offers(shop.offers, shop.rules))
    cheapest_df = offers.pick_cheapest(screened_df).drop("top_offers")
    return offers.count_best_matches(screened_df).join(
        cheapest_df, list(offers.SEARCH_KEY)
    )


def price_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count included, skipped and undercut products per run and product line."""
    return gaps.summarize_runs(
        _compare_prices_for_all_runs(ShopTables(spark, data_dir))
    )


def price_gap_ranking(
    spark: SparkSession,
    data_dir: str,
    search: str = "",
    undercut: bool = False,
    missing: bool = False,
) -> DataFrame:
    """Filter products and return each run's top ten by price gap, price change and eight other sort orders."""
    filtered_df = gaps.filter_gaps(
        _compare_prices_for_all_runs(ShopTables(spark, data_dir)),
        search,
        undercut,
        missing,
    )
    return gaps.rank_gaps(
        materialize(filtered_df.select("run_date", *gaps.RANKED_COLUMNS))
    )


def offer_refresh_due(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = EVENING_CHECK,
) -> DataFrame:
    """Return each product's offer cache state and publish the products that need a refresh."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "offers")
    cache_states_df = materialize(
        gaps.get_offer_cache_states(load_catalog(shop.catalog), shop.offers, now)
    )
    publish(
        cache_states_df.filter("state != 'fresh'").select("code", "state"),
        output_path,
        "refresh_list",
        "csv",
    )
    return cache_states_df


def product_signals(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Join each product's sales and review complaints from the last 90 days with its latest price gap."""
    shop = ShopTables(spark, data_dir)
    lookback_range = DateRange.ending(as_of, RECENT_DAYS)
    latest_run_date = max(list_days(shop.offers, "run_date"), default=as_of)
    latest_offers_df = shop.offers.filter(f"run_date = {literal(latest_run_date)}")
    return combine_signals(
        compare_prices(
            load_catalog(shop.catalog),
            latest_offers_df,
            shop.sheets,
            shop.rules,
            [latest_run_date],
        ),
        aggregate_daily_items(events_in(shop.events, lookback_range)),
        analyze_reviews(normalize_reviews(shop.reviews, lookback_range), shop.rules),
    )


def _compare_prices_for_all_runs(shop: ShopTables) -> DataFrame:
    run_dates = list_days(shop.offers, "run_date")
    return compare_prices(
        load_catalog(shop.catalog), shop.offers, shop.sheets, shop.rules, run_dates
    )
