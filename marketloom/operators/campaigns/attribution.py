"""Attribute sessions and purchases to their originating campaign send."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import computed_once, aliased_columns
from marketloom.functions.numbers import to_money
from marketloom.operators.campaigns.channel_rules import (
    CAMPAIGN_FIRST,
    LOWERCASE_FIELDS,
    MEDIUM_FIRST,
    ChannelRules,
)
from marketloom.operators.combining import union_all
from marketloom.operators.traffic.sessions import (
    IS_PURCHASE,
    flatten_events,
    project_item_fields,
)

CAMPAIGN_KEY = ("day", "channel", "send_id", "campaign", "term")
CAMPAIGN_METRICS = ("sessions", "users", "purchases", "revenue", "items_purchased")

# Text messages, email and messenger.
CHANNELS = ("LMS", "EDM", "TALK")
NOT_OWNED = "OTHER"

_ITEM_TOTALS = {
    "item_name": "min(item_name)",
    "quantity": "coalesce(sum(quantity), 0)",
    "revenue": to_money("sum(revenue)"),
}


def label_owned_sessions(
    sessions: DataFrame, rules: ChannelRules = CAMPAIGN_FIRST
) -> DataFrame:
    """Filter to owned-channel sessions and add their ``channel`` and ``send_id``."""
    return (
        sessions.select("*", *aliased_columns(**LOWERCASE_FIELDS))
        .selectExpr("*", f"{rules.channel()} AS channel")
        .transform(computed_once, "channel")
        .filter("channel IS NOT NULL")
        .selectExpr(
            f"* EXCEPT (campaign, term, {', '.join(LOWERCASE_FIELDS)})",
            f"coalesce(if({rules.term_names_send()}, term, NULL), campaign, term, '(not_set)') AS send_id",
            "coalesce(campaign, '(not_set)') AS campaign",
            "coalesce(term, '-') AS term",
        )
    )


def audit_channels(
    sessions: DataFrame,
    rules: ChannelRules = CAMPAIGN_FIRST,
    alternative_rules: ChannelRules = MEDIUM_FIRST,
) -> DataFrame:
    """Compare two channel rule sets by aggregating sessions, orders and revenue per day and pair of labels."""
    labels = aliased_columns(
        channel=f"coalesce({rules.channel()}, '{NOT_OWNED}')",
        medium_first_channel=f"coalesce({alternative_rules.channel()}, '{NOT_OWNED}')",
    )
    return (
        sessions.select("*", *aliased_columns(**LOWERCASE_FIELDS))
        .groupBy("day", *labels)
        .agg(
            *aliased_columns(
                sessions="count(*)",
                orders="sum(orders)",
                revenue=to_money("sum(revenue)"),
            )
        )
        .selectExpr("*", "channel = medium_first_channel AS agrees")
    )


def aggregate_campaigns(owned_sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, users, purchases, revenue and units per day, send, campaign and link term."""
    return owned_sessions.groupBy(*CAMPAIGN_KEY).agg(
        *aliased_columns(
            sessions="count(*)",
            users="count(DISTINCT user_pseudo_id)",
            purchases="sum(orders)",
            revenue=to_money("sum(revenue)"),
            items_purchased="sum(quantity)",
        )
    )


def aggregate_buyers(owned_sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate units and revenue per campaign, product and buyer (member ID, falling back to device ID)."""
    items_expr = project_item_fields("item_id", "item_name", "quantity", "item_revenue")
    purchased_items = (
        flatten_events(
            events.filter(IS_PURCHASE).selectExpr("*", f"{items_expr} AS entries"),
            keep=["entries"],
        )
        .selectExpr(
            "session_key",
            "coalesce(user_id, user_pseudo_id) AS buyer",
            "inline(entries) AS (item_id, item_name, quantity, revenue)",
        )
        .groupBy("session_key", "item_id", "buyer")
        .agg(*aliased_columns(**_ITEM_TOTALS))
    )
    attributed = purchased_items.join(
        owned_sessions.select("session_key", *CAMPAIGN_KEY), "session_key"
    )
    return attributed.groupBy(*CAMPAIGN_KEY, "item_id", "buyer").agg(
        *aliased_columns(**_ITEM_TOTALS)
    )


def aggregate_products(buyers: DataFrame) -> DataFrame:
    """Aggregate units and revenue per campaign and product."""
    return buyers.groupBy(*CAMPAIGN_KEY, "item_id").agg(
        *aliased_columns(**_ITEM_TOTALS)
    )


def reconcile_revenue(
    owned_sessions: DataFrame,
    campaigns: DataFrame,
    products: DataFrame,
    buyers: DataFrame,
) -> DataFrame:
    """Compare campaign, product and buyer revenue per day and channel, and count the sessions behind any difference.

    Campaign revenue falls back to the event-level amount when a purchase lists no priced items; product
    and buyer revenue have no such fallback.
    """
    fallback_sessions = owned_sessions.filter("revenue != item_revenue")
    amounts = union_all(
        campaigns.selectExpr("day", "channel", "revenue AS kpi"),
        products.selectExpr("day", "channel", "revenue AS product"),
        buyers.selectExpr("day", "channel", "revenue AS buyer"),
        fallback_sessions.selectExpr(
            "day", "channel", "revenue - item_revenue AS fallback"
        ),
    )
    return (
        amounts.groupBy("day", "channel")
        .agg(
            *aliased_columns(
                kpi_revenue=to_money("sum(kpi)"),
                product_revenue=to_money("sum(product)"),
                buyer_revenue=to_money("sum(buyer)"),
                fallback_sessions="count(fallback)",
                fallback_difference=to_money("sum(fallback)"),
            )
        )
        .selectExpr("*", "kpi_revenue = product_revenue AS balanced")
    )
