"""Reports that replay the full history of a data directory into incrementally updated stores."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketloom.defaults import REPORT_DAY
from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import is_in, literal, aliased_columns
from marketloom.jobs.daily_store import DailyStore, compute_daily_totals
from marketloom.runtime import materialize, new_staging_path, run_concurrently
from marketloom.sources.summary_store import SummaryStore
from marketloom.sources.tables import ShopTables
from marketloom.streaming.arrivals import (
    split_days_into_batches,
    replay,
    split_by_position,
)
from marketloom.streaming.banner_changes import BannerStream
from marketloom.streaming.campaign_results import CampaignStream
from marketloom.streaming.daily_traffic import DailyTrafficStream
from marketloom.streaming.review_store import ReviewStream

DELIVERIES = 3
REFRESHED_DAYS = 7


def stream_review_accumulate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream the review archive in arrival order into a deduplicated store, keeping the first record per review."""
    stream_dir = out_dir or new_staging_path(spark, "review-stream")
    stream = ReviewStream(spark, stream_dir)
    replay(
        split_by_position(ShopTables(spark, data_dir).reviews, "row_id", deliveries),
        stream_dir,
        stream.catch_up,
    )
    return stream.reviews()


def stream_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream the events in arrival order into running daily totals per event name."""
    stream_dir = out_dir or new_staging_path(spark, "traffic-stream")
    stream = DailyTrafficStream(spark, stream_dir)
    replay(
        split_by_position(ShopTables(spark, data_dir).events, "event_id", deliveries),
        stream_dir,
        stream.catch_up,
    )
    return stream.totals()


def stream_campaign_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream the events in arrival order into owned campaign results, updating them as late events arrive."""
    stream_dir = out_dir or new_staging_path(spark, "campaign-stream")
    stream = CampaignStream(spark, stream_dir)
    replay(
        split_by_position(ShopTables(spark, data_dir).events, "event_id", deliveries),
        stream_dir,
        stream.catch_up,
    )
    return stream.results()


def stream_banner_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream complete banner snapshots in collection order to produce change counts and alerts."""
    shop = ShopTables(spark, data_dir)
    stream_dir = out_dir or new_staging_path(spark, "banner-stream")
    min_id_by_date = dict(
        shop.snapshots.groupBy("snapshot_date").min("banner_id").collect()
    )
    batches = split_days_into_batches(
        sorted(min_id_by_date, key=min_id_by_date.get), deliveries
    )
    stream = BannerStream(spark, stream_dir, shop.rules)
    replay(
        [shop.snapshots.filter(is_in("snapshot_date", days)) for days in batches],
        stream_dir,
        stream.catch_up,
    )
    return stream.site_days()


def refresh_recent_days(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Load a new daily store up to three days before ``as_of``, then refresh the last seven days.

    Return the store's contents after an insert-only refresh and again after an overwrite refresh.
    """
    events_df = ShopTables(spark, data_dir).events
    recent_events_df = events_df.filter(
        f"event_date >= {literal(as_of - timedelta(2))}"
    )
    cutoff_id = recent_events_df.selectExpr("min(event_id)").first()[0]
    initial_events_df = (
        events_df if cutoff_id is None else events_df.filter(f"event_id < {cutoff_id}")
    )
    refresh_range = DateRange.ending(as_of, REFRESHED_DAYS)
    initial_totals_df, refreshed_totals_df = run_concurrently(
        spark,
        lambda: compute_daily_totals(initial_events_df, "earlier"),
        lambda: compute_daily_totals(events_df, "refresh", refresh_range),
    )

    store = DailyStore(spark, new_staging_path(spark, "daily-store"))
    store.load(initial_totals_df)
    store.refresh(refreshed_totals_df, refresh_range, overwrite=False)
    insert_only_df = materialize(store.read().selectExpr("false AS overwrite", "*"))
    store.refresh(refreshed_totals_df, refresh_range, overwrite=True)
    return insert_only_df.union(store.read().selectExpr("true AS overwrite", "*"))


def report_summary_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the shared summary after upserting counts for the first banner snapshot, forums and latest snapshot."""
    shop = ShopTables(spark, data_dir)
    summary = SummaryStore(spark, out_dir or new_staging_path(spark, "summary"))

    def upsert_banner_counts(day: date | None) -> None:
        snapshot_df = shop.snapshots.filter(f"snapshot_date = {literal(day)}")
        summary.update(
            "banners",
            snapshot_df.groupBy(*aliased_columns(metric="brand_key")).agg(
                *aliased_columns(value="count(*)")
            ),
            day,
        )

    first_day, latest_day = shop.snapshots.selectExpr(
        "min(snapshot_date)", "max(snapshot_date)"
    ).first()
    upsert_banner_counts(first_day)
    summary.update(
        "forums",
        shop.forum_posts.groupBy(*aliased_columns(metric="platform")).agg(
            *aliased_columns(value="count(*)")
        ),
    )
    upsert_banner_counts(latest_day)
    return summary.read()
