"""Reports on owned-channel campaigns (SMS, email and messenger)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.defaults import REPORT_DAY
from marketloom.jobs import owned_campaigns
from marketloom.operators.campaigns import attribution, history, messages, sends
from marketloom.operators.campaigns.attribution import CAMPAIGN_KEY, CAMPAIGN_METRICS
from marketloom.operators.campaigns.channel_rules import (
    CAMPAIGN_FIRST,
    MEDIUM_FIRST,
    ChannelRules,
)
from marketloom.operators.periods import select_distinct_days
from marketloom.runtime import materialize, new_staging_path
from marketloom.sources.tables import ShopTables


def owned_campaign_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily bundles of sends with their metrics and manually edited message text."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "campaigns")
    return owned_campaigns.publish_campaigns(
        shop.events, shop.message_edits, shop.sheets, output_path
    )


def owned_sessions(
    spark: SparkSession, data_dir: str, rules: ChannelRules = CAMPAIGN_FIRST
) -> DataFrame:
    """Return the sessions attributed to owned channels, labeled with their channel and send."""
    labeled_sessions = attribution.label_owned_sessions(
        ShopTables(spark, data_dir).sessions, rules
    )
    return labeled_sessions.select("session_key", "user_pseudo_id", *CAMPAIGN_KEY)


def owned_channel_audit(
    spark: SparkSession,
    data_dir: str,
    rules: ChannelRules = CAMPAIGN_FIRST,
    alternative: ChannelRules = MEDIUM_FIRST,
) -> DataFrame:
    """Summarize the sessions and revenue that ``rules`` miss or attribute differently from ``alternative``."""
    return attribution.audit_channels(
        ShopTables(spark, data_dir).sessions, rules, alternative
    )


def campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, users, purchases and revenue by day, send, campaign and UTM term."""
    return attribution.aggregate_campaigns(
        _get_owned_sessions(ShopTables(spark, data_dir))
    )


def send_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign rows with each send's totals on a single row, so sends aggregate without double counting."""
    return sends.with_send_totals(materialize(campaign_kpis(spark, data_dir))).drop(
        *CAMPAIGN_METRICS
    )


def campaign_send_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the send date from each campaign name and count each dated send once per day."""
    session_counts = materialize(
        campaign_kpis(spark, data_dir).select(*CAMPAIGN_KEY, "sessions")
    )
    return sends.with_send_date_totals(session_counts).drop("sessions")


def campaign_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by campaign, product and buyer."""
    shop = ShopTables(spark, data_dir)
    return attribution.aggregate_buyers(_get_owned_sessions(shop), shop.events)


def campaign_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by campaign and product."""
    return attribution.aggregate_products(campaign_buyers(spark, data_dir))


def campaign_facts_with_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily campaign, product and buyer facts, along with those for the same day of the prior year."""
    labeled_sessions, *aggregates = _aggregate_all_grains(ShopTables(spark, data_dir))
    return history.with_prior_year(
        history.union_facts(*aggregates), select_distinct_days(labeled_sessions)
    ).select(
        "bundle_day",
        "row_type",
        *CAMPAIGN_KEY,
        "item_id",
        "buyer",
        "sessions",
        "purchases",
        "quantity",
        "revenue",
    )


def campaign_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile campaign revenue against the product and buyer tables and break down any discrepancies."""
    return attribution.reconcile_revenue(
        *_aggregate_all_grains(ShopTables(spark, data_dir))
    )


def send_schedule_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message titles scheduled in the send calendar for each day and channel."""
    return messages.aggregate_schedule_titles(ShopTables(spark, data_dir).sheets)


def message_edit_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the message workbook with a row for every campaign, preserving all manual edits."""
    shop = ShopTables(spark, data_dir)
    titles = messages.aggregate_schedule_titles(shop.sheets)
    workbook = messages.sync_workbook(
        campaign_kpis(spark, data_dir), shop.message_edits, titles
    )
    return owned_campaigns.publish_workbook(
        workbook, out_dir or new_staging_path(spark, "workbook")
    )


def owned_year_to_date(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Compare year-to-date metrics with the same period last year, using the daily bundles in ``bundle_dir``.

    If ``bundle_dir`` is omitted, the campaign rows for both periods are first written to a new staging directory.
    """
    if bundle_dir is None:
        bundle_dir = new_staging_path(spark, "year-to-date")
        campaigns = sends.with_send_date(
            campaign_kpis(spark, data_dir).filter(history.in_year_to_date("day", as_of))
        )
        owned_campaigns.store_bundles(
            materialize(history.build_campaign_facts(campaigns)), bundle_dir
        )
    bundles = owned_campaigns.read_campaigns(spark, bundle_dir).filter(
        history.in_year_to_date("bundle_day", as_of)
    )
    return history.compare_year_to_date(bundles, as_of)


def _get_owned_sessions(shop: ShopTables) -> DataFrame:
    return attribution.label_owned_sessions(shop.sessions)


def _aggregate_all_grains(
    shop: ShopTables,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return owned-channel sessions and their campaign, product and buyer aggregates, scanning sessions only once."""
    labeled_sessions = materialize(_get_owned_sessions(shop))
    buyers = materialize(attribution.aggregate_buyers(labeled_sessions, shop.events))
    return (
        labeled_sessions,
        attribution.aggregate_campaigns(labeled_sessions),
        attribution.aggregate_products(buyers),
        buyers,
    )
