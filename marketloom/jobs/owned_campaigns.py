"""Daily bundles that attribute sessions and purchases to campaign sends.

Writes ``bundles/bundle_day=…``, ``manifest.json`` and ``message_workbook`` under the output directory. A bundle is a
JSON Lines partition with a ``row_type`` discriminator, because one day's buyers may not fit in a single record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import is_in, literal
from marketloom.operators.campaigns import attribution, history, messages, sends
from marketloom.operators.combining import union_all
from marketloom.operators.periods import create_days_table, list_days
from marketloom.operators.traffic.sessions import (
    build_sessions,
    get_sessions_started_on,
)
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import StoredTable, cluster_by, publish, write_manifest

BUNDLE_SCHEMA = """
    row_type string, day date, channel string, send_id string, campaign string, term string,
    sessions bigint, users bigint, purchases bigint, quantity bigint, revenue decimal(18,2),
    send_year int, mmdd string, send_count int, send_sessions bigint, message_title string, message_body string,
    item_id string, item_name string, buyer string, bundle_day date
"""
_SEND_COLUMNS = (
    "send_year",
    "mmdd",
    "send_count",
    "send_sessions",
    "message_title",
    "message_body",
)


def publish_campaigns(
    events: DataFrame,
    edits: DataFrame,
    sheets: DataFrame,
    out_dir: str,
    days: DateRange | None = None,
    overwrite: bool = False,
    stored_sessions: DataFrame | None = None,
) -> DataFrame:
    """Write the bundles for ``days`` (default: all), then read back and return their campaign rows.

    For a trailing window, pass ``DateRange.ending(last_day, count)``. Existing partitions are retained
    unless ``overwrite`` is set. If ``stored_sessions`` is given, the events are read only for purchase details.
    """
    spark = events.sparkSession
    if days:
        sessions = get_sessions_started_on(events, days.days(), stored_sessions)
        # A session has no events before its start date, so earlier events can be filtered out.
        events = events.filter(f"event_date >= {literal(days.start)}")
    else:
        sessions = (
            build_sessions(events) if stored_sessions is None else stored_sessions
        )
    owned_sessions, titles = run_concurrently(
        spark,
        lambda: materialize(attribution.label_owned_sessions(sessions)),
        lambda: materialize(messages.aggregate_schedule_titles(sheets)),
    )

    def build_campaigns() -> DataFrame:
        campaigns = materialize(attribution.aggregate_campaigns(owned_sessions))
        workbook = publish_workbook(
            messages.sync_workbook(campaigns, edits, titles), out_dir
        )
        return materialize(
            messages.attach_messages(
                sends.with_send_date_totals(campaigns), workbook, titles
            )
        )

    campaigns, buyers = run_concurrently(
        spark,
        build_campaigns,
        lambda: materialize(attribution.aggregate_buyers(owned_sessions, events)),
    )
    schedule = titles.selectExpr(
        "'SCHEDULE' AS row_type", "day", "channel", "titles AS message_title"
    )
    facts = history.union_facts(
        campaigns, attribution.aggregate_products(buyers), buyers
    )
    store_bundles(union_all(facts, schedule), out_dir, days, overwrite)

    same_day_campaigns = read_campaigns(spark, out_dir).filter("day = bundle_day")
    return (
        same_day_campaigns.filter(days.holds("bundle_day"))
        if days
        else same_day_campaigns
    ).drop("bundle_day")


def publish_workbook(workbook: DataFrame, out_dir: str) -> DataFrame:
    """Write the merged workbook back for further editing, materialising it before overwriting the previous copy."""
    merged = materialize(workbook)
    publish(
        merged.select(*messages.WORKBOOK_COLUMNS), out_dir, "message_workbook", "csv"
    )
    return merged


def store_bundles(
    facts: DataFrame,
    out_dir: str,
    days: DateRange | None = None,
    overwrite: bool = False,
) -> None:
    """Write a bundle for each day with campaigns, including that date's prior-year rows, and update the manifest."""
    table = _bundle_store(facts.sparkSession, out_dir)
    stored_days = set(table.days())
    days_to_replace = (
        stored_days.intersection(days.days() if days else stored_days)
        if overwrite
        else set()
    )
    retained_days = stored_days - days_to_replace
    days_to_write = sorted(
        set(list_days(facts.filter("row_type = 'CAMPAIGN'"), "day")) - retained_days
    )

    # Read only the retained partitions dated exactly one year before a day being written.
    prior_year_keys = {(day.year - 1, day.month, day.day) for day in days_to_write}
    prior_year_days = sorted(
        day
        for day in retained_days
        if (day.year, day.month, day.day) in prior_year_keys
    )
    prior_year_facts = table.read(BUNDLE_SCHEMA).filter(
        f"{is_in('bundle_day', prior_year_days)} AND day = bundle_day"
    )
    all_facts = union_all(
        prior_year_facts.drop("bundle_day"), facts.filter(is_in("day", days_to_write))
    )
    bundles = materialize(
        history.with_prior_year(
            all_facts, create_days_table(facts.sparkSession, days_to_write)
        )
    )
    table.replace_days(cluster_by(bundles, "bundle_day"), days_to_replace)
    write_manifest(table, out_dir)


def read_campaigns(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the campaign rows from all bundles. Prior-year rows are repeated under the next year's ``bundle_day``."""
    return (
        _bundle_store(spark, out_dir)
        .read(BUNDLE_SCHEMA)
        .filter("row_type = 'CAMPAIGN'")
        .withColumnRenamed("quantity", "items_purchased")
        .select(
            "bundle_day",
            *attribution.CAMPAIGN_KEY,
            *attribution.CAMPAIGN_METRICS,
            *_SEND_COLUMNS,
        )
    )


def _bundle_store(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, out_dir, "bundles", "json", ["bundle_day"])
