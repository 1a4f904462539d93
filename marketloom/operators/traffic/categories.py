"""Product page views per merchandising category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    array_literal,
    case_when,
    literal,
    aliased_columns,
)
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import trim
from marketloom.operators.combining import union_all
from marketloom.operators.periods import (
    explode_to_trailing_days,
    filter_by_days,
    trailing_series,
)
from marketloom.operators.traffic.sessions import project_item_fields

SERIES_DAYS = 7
LOOKBACK_DAYS = 30


def count_category_views(
    events: DataFrame, report_days: DataFrame, rules: RuleBook
) -> DataFrame:
    """Count daily views per taxonomy label over the seven days ending on each report day, including zeros.

    View events often lack categories, so each item is assigned the lexicographically smallest category pair
    found in any of its events within the lookback window.
    """
    taxonomy = [rule for rule in rules["taxonomy"] if rule.and_term is not None]
    category_pairs = sorted({(rule.term, rule.and_term) for rule in taxonomy})
    labels_per_pair = [
        sorted({rule.label for rule in taxonomy if (rule.term, rule.and_term) == pair})
        for pair in category_pairs
    ]
    labels_expr = case_when(
        (
            (f"pair_code = {2 * index + 1}", array_literal(labels))
            for index, labels in enumerate(labels_per_pair)
        ),
        array_literal([]),
    )

    # An item has one row per calendar day, so this window stays small even for the most viewed item.
    lookback_window = (
        f"PARTITION BY item_id ORDER BY unix_date(day) RANGE {LOOKBACK_DAYS} PRECEDING"
    )
    item_series = (
        explode_to_trailing_days(
            _aggregate_daily_item_views(events, category_pairs).repartition("item_id"),
            SERIES_DAYS,
        )
        .filter("views > 0 OR age = 0")
        .groupBy("item_id", "day")
        .agg(
            *aliased_columns(
                series=trailing_series("views", SERIES_DAYS),
                pair_code="min(if(age = 0, pair_code, NULL))",
            )
        )
        .selectExpr(
            "day", "series", f"min(pair_code) OVER ({lookback_window}) AS pair_code"
        )
    )
    labelled_series = filter_by_days(item_series, report_days).selectExpr(
        "day", f"explode({labels_expr}) AS label", "series"
    )
    label_spine = report_days.selectExpr(
        "day", f"explode({array_literal(rules.by_label('taxonomy'))}) AS label"
    )
    daily_sums = [
        f"coalesce(sum(series[{position}]), 0)" for position in range(SERIES_DAYS)
    ]
    aggregations = aliased_columns(
        series=f"array({', '.join(daily_sums)})",
        last_views=daily_sums[-1],
        average_views=f"({' + '.join(daily_sums)}) / {SERIES_DAYS}",
    )
    return (
        union_all(labelled_series, label_spine)
        .groupBy("day", "label")
        .agg(*aggregations)
    )


def _aggregate_daily_item_views(
    events: DataFrame, category_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Aggregate views per item and day, encoding the item's smallest category pair that day as ``pair_code``.

    The codes preserve sort order and are much cheaper to compare than the pairs. Odd codes represent the sorted
    ``category_pairs`` of the taxonomy, and even codes represent the ranges around them.
    """
    # Under 'SALE', the actual categories are nested one level deeper.
    category = trim("if(level1 = 'SALE', level2, level1)")
    subcategory = trim("if(level1 = 'SALE', level3, level2)")
    pair_literals = [
        f"array({literal(term)}, {literal(and_term)})"
        for term, and_term in category_pairs
    ]
    pair_code_expr = case_when(
        (
            (f"pair <= {pair}", f"{2 * index} + int(pair = {pair})")
            for index, pair in enumerate(pair_literals)
        ),
        otherwise=str(2 * len(pair_literals)),
    )
    items_expr = project_item_fields(
        "item_id", "item_category", "item_category2", "item_category3"
    )
    return (
        events.selectExpr(
            "event_date AS day",
            "event_name",
            f"inline({items_expr}) AS (item_id, level1, level2, level3)",
        )
        .filter("item_id IS NOT NULL")
        .groupBy("item_id", "day", "level1", "level2", "level3")
        .agg(*aliased_columns(views="count_if(event_name = 'view_item')"))
        .selectExpr("*", f"array(upper({category}), {subcategory}) AS pair")
        .groupBy("item_id", "day")
        .agg(
            *aliased_columns(
                views="sum(views)",
                pair_code=f"min(if(coalesce(level1, level2, level3) IS NULL, NULL, {pair_code_expr}))",
            )
        )
    )
