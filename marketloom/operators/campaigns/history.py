"""Year-over-year comparison of campaign results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import array_literal, aliased_columns
from marketloom.functions.numbers import growth_or_null, safe_divide
from marketloom.operators.campaigns.attribution import CHANNELS
from marketloom.operators.combining import union_all
from marketloom.operators.ranking import first_per_group


def build_campaign_facts(campaigns: DataFrame) -> DataFrame:
    """Convert campaign totals to fact table rows."""
    return campaigns.selectExpr(
        "'CAMPAIGN' AS row_type",
        "* EXCEPT (items_purchased)",
        "items_purchased AS quantity",
    )


def union_facts(
    campaigns: DataFrame, products: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Union the campaign, product and buyer facts into one table, with ``row_type`` identifying the grain."""
    return union_all(
        build_campaign_facts(campaigns),
        products.selectExpr("'PRODUCT' AS row_type", "*"),
        buyers.selectExpr("'PRODUCT_USER' AS row_type", "*"),
    )


def with_prior_year(facts: DataFrame, bundle_days: DataFrame) -> DataFrame:
    """Return the facts for each of ``bundle_days`` and for the same month and day a year earlier.

    29 February has no counterpart in adjacent years.
    """
    next_year = "if(month(day) = 2 AND dayofmonth(day) = 29, NULL, add_months(day, 12))"
    return facts.selectExpr(
        f"explode(array(day, {next_year})) AS bundle_day", "*"
    ).join(
        F.broadcast(bundle_days.selectExpr("day AS bundle_day")),
        "bundle_day",
        "left_semi",  # Small: one row per day
    )


def in_year_to_date(day: str, as_of: date) -> str:
    """Return a SQL predicate for ``day`` being in the year to ``as_of`` (inclusive) or the same prior-year period."""
    month_and_day = f"month({day}) * 100 + dayofmonth({day})"
    return f"(year({day}) IN ({as_of.year}, {as_of.year - 1}) AND {month_and_day} <= {as_of.month * 100 + as_of.day})"


def compare_year_to_date(dated_campaigns: DataFrame, as_of: date) -> DataFrame:
    """Compare each channel's metrics from 1 January to ``as_of`` with the same period of the prior year.

    Rows repeated across bundles are deduplicated. Rows whose parsed ``send_year`` differs from the year of
    ``day`` are excluded.
    """
    in_scope = dated_campaigns.filter(
        f"{in_year_to_date('day', as_of)} AND coalesce(send_year = year(day), true)"
    )
    deduplicated = first_per_group(
        in_scope, ["day", "channel", "campaign", "term"], ["send_id"]
    ).selectExpr(
        "explode(array(channel, 'Total')) AS shown_as",
        f"year(day) = {as_of.year} AS is_current",
        "*",
    )
    aggregations = {
        "sessions": "sum(sessions)",
        "users": "sum(users)",
        "purchases": "sum(purchases)",
        "revenue": "sum(revenue)",
        "send_count": "count(*)",
        "distinct_sends": "count(DISTINCT channel, coalesce(int(mmdd), month(day) * 100 + dayofmonth(day)))",
        "cvr": safe_divide("sum(purchases)", "sum(sessions)", on_zero="NULL"),
    }
    metrics = (
        deduplicated.groupBy("shown_as", "is_current")
        .agg(
            *aliased_columns(
                **{metric: f"double({expr})" for metric, expr in aggregations.items()}
            )
        )
        .unpivot(["shown_as", "is_current"], list(aggregations), "metric", "value")
    )
    report_channels = dated_campaigns.sparkSession.sql(
        f"SELECT explode({array_literal([*CHANNELS, 'Total'])}) AS shown_as"
    )
    channel_metric_grid = report_channels.selectExpr(
        "*", f"explode({array_literal(aggregations)}) AS metric"
    )

    def build_value_expr(condition: str) -> str:
        return (
            f"coalesce(max(if({condition}, value, NULL)), if(metric = 'cvr', NULL, 0D))"
        )

    yoy_change = f"if(metric = 'cvr', current_value - previous_value, {growth_or_null('current_value', 'previous_value')})"
    return (
        union_all(metrics, channel_metric_grid)
        .groupBy("shown_as", "metric")
        .agg(
            *aliased_columns(
                current_value=build_value_expr("is_current"),
                previous_value=build_value_expr("NOT is_current"),
            )
        )
        .selectExpr(
            "shown_as AS channel",
            "metric",
            "current_value",
            "previous_value",
            f"{yoy_change} AS yoy",
        )
    )
