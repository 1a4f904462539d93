"""Product views and sales, derived from the nested ``items`` array of each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import is_in, aliased_columns
from marketloom.functions.numbers import to_money
from marketloom.functions.text import replace_all, trim
from marketloom.operators.periods import (
    MODE_DAYS,
    PERIOD_DAYS,
    REPORT_KEY,
    WEEK_SHIFT,
    explode_to_periods,
    filter_by_days,
    trailing_series,
)
from marketloom.operators.ranking import first_per_group, top_per_group
from marketloom.operators.sheets import (
    extract_data_rows,
    find_headers,
    filter_by_folder,
)
from marketloom.operators.traffic.sessions import IS_PURCHASE, project_item_fields

ITEM_METRICS = ("quantity", "views", "revenue")
PLACEHOLDER_NAMES = ("", "(not set)", "not set")
SKU_LABELS = ("sku", "itemid", "item_id")
# Fallback column positions for image sheets without a recognised header.
IMAGE_SHEET_POSITIONS = {"sku": 3, "image_url": 5}

SERIES_DAYS = MODE_DAYS["weekly"]


def normalize_sku(item_id: str) -> str:
    """Build an expression that trims and uppercases a SKU and strips the '.0' that spreadsheets add to numbers."""
    stripped_sku = replace_all(trim(item_id), r"\.0+\z")
    return f"upper({stripped_sku})"


def aggregate_daily_items(events: DataFrame) -> DataFrame:
    """Aggregate views, units sold and revenue by day, SKU and product name."""
    items_expr = project_item_fields("item_id", "item_name", "quantity", "item_revenue")
    # Normalise SKUs and names between the two aggregations, once per distinct raw value instead of once per row.
    raw_totals = (
        events.filter("event_name IN ('view_item', 'purchase')")
        .selectExpr("event_date AS day", "event_name", f"inline({items_expr})")
        .groupBy("day", "item_id", "item_name")
        .agg(
            *aliased_columns(
                views=f"count_if(NOT {IS_PURCHASE})",
                quantity=f"sum(if({IS_PURCHASE}, quantity, 0))",
                revenue=f"sum(if({IS_PURCHASE}, item_revenue, NULL))",
            )
        )
    )
    return (
        raw_totals.groupBy(
            "day",
            *aliased_columns(sku=normalize_sku("item_id"), item_name=trim("item_name")),
        )
        .agg(
            *aliased_columns(
                views="sum(views)",
                quantity="coalesce(sum(quantity), 0)",
                revenue=to_money("sum(revenue)"),
            )
        )
        .filter("sku != ''")
        .selectExpr("*", f"NOT {is_in('lower(item_name)', PLACEHOLDER_NAMES)} AS named")
    )


def extract_image_links(sheets: DataFrame, max_header_row: int = 50) -> DataFrame:
    """Return the latest image URL for each SKU from the image spreadsheets."""
    rows = filter_by_folder(sheets, "images")
    normalized_label = f"lower({trim('label')})"
    position_exprs = {
        "sku": f"array_position(transform(cells, label -> {is_in(normalized_label, SKU_LABELS)}), true)",
        "image_url": f"array_position(transform(cells, label -> contains({normalized_label}, 'image_url')), true)",
    }
    headers = find_headers(rows, position_exprs, list(position_exprs), max_header_row)
    image_links = (
        extract_data_rows(
            rows, headers, list(position_exprs), fallback=IMAGE_SHEET_POSITIONS
        )
        .selectExpr("* EXCEPT (sku)", f"{normalize_sku('sku')} AS sku")
        .filter("sku != '' AND startswith(lower(image_url), 'http')")
    )
    latest_first = [
        "source_mtime DESC",
        "source_file DESC",
        "row_no DESC",
        "line_id DESC",
    ]
    return first_per_group(image_links, ["sku"], latest_first).select(
        "sku", "image_url"
    )


def attach_images(
    products: DataFrame, image_links: DataFrame, placeholder: str | None = None
) -> DataFrame:
    """Left-join ``image_url`` on ``sku``, filling missing URLs with ``placeholder`` if given."""
    products_with_images = products.join(image_links, "sku", "left")
    return (
        products_with_images
        if placeholder is None
        else products_with_images.fillna(placeholder, ["image_url"])
    )


def select_best_sellers(
    items: DataFrame,
    image_links: DataFrame,
    report_days: DataFrame,
    pool_size: int = 50,
    k: int = 5,
) -> DataFrame:
    """Select ``k`` named products per report from the top ``pool_size`` by units sold, preferring those with an image."""
    order_by = ["quantity DESC", "sku", "item_name"]
    period_sales = filter_by_days(_sum_units_per_period(items), report_days).filter(
        "quantity > 0"
    )
    candidates = attach_images(
        top_per_group(
            period_sales, REPORT_KEY, order_by, pool_size, "_pool_place"
        ).filter("named"),
        image_links,
    )
    return top_per_group(
        candidates, REPORT_KEY, ["image_url IS NULL", "_pool_place"], k
    )


def rank_best_sellers(
    items: DataFrame,
    image_links: DataFrame,
    report_days: DataFrame,
    pool_size: int = 50,
    k: int = 5,
) -> DataFrame:
    """Return the best sellers with views and a seven-day sales trend, both summed across all names of a SKU."""
    report_columns = [*REPORT_KEY, "place", "sku", "item_name", "quantity", "image_url"]
    best_sellers = select_best_sellers(
        items, image_links, report_days, pool_size, k
    ).select(*report_columns)
    return (
        _with_daily_totals(best_sellers, items, ages=f"sequence(0, {SERIES_DAYS - 1})")
        .groupBy(*report_columns)
        .agg(
            *aliased_columns(
                views=f"sum(if(age < {PERIOD_DAYS}, day_views, 0))",
                trend=trailing_series("day_quantity", SERIES_DAYS),
            )
        )
        .select(
            *REPORT_KEY,
            "place",
            "sku",
            "item_name",
            "quantity",
            "views",
            "image_url",
            "trend",
        )
    )


def rank_rising_products(
    items: DataFrame,
    best_sellers: DataFrame,
    report_days: DataFrame,
    bases: Sequence[str] = ITEM_METRICS,
    k: int = 5,
) -> DataFrame:
    """Rank products with WoW growth in units sold by their gain in each metric in ``bases``.

    Products must have sold in the prior-week period. Best sellers are excluded because they are already reported.
    Sales are sparse, so candidates are selected from sales alone, and views and revenue are joined only for those.
    """
    join_keys = [*REPORT_KEY, "sku"]
    period_sales = _sum_units_per_period(items)
    previous_sales = (
        period_sales.groupBy(
            *aliased_columns(day=f"date_add(day, {WEEK_SHIFT})"), "mode", "sku"
        )
        .agg(*aliased_columns(previous_quantity="sum(quantity)"))
        .filter("previous_quantity > 0")
    )
    candidates = (
        filter_by_days(period_sales.filter("named AND quantity > 1"), report_days)
        .join(previous_sales, join_keys)
        .filter("quantity > previous_quantity")
        .join(
            F.broadcast(best_sellers.select(*join_keys)), join_keys, "left_anti"
        )  # safe to broadcast: a few rows per report
    )
    day_offsets = f"concat(sequence(0, {PERIOD_DAYS} - 1), sequence({WEEK_SHIFT}, {WEEK_SHIFT} + {PERIOD_DAYS} - 1))"
    sum_exprs = {
        prefix + metric: f"sum(if(age {operator} {WEEK_SHIFT}, day_{metric}, 0))"
        for prefix, operator in (("", "<"), ("previous_", ">="))
        for metric in ("views", "revenue")
    }
    stack_args = ", ".join(
        f"'{metric}', {to_money(f'{metric} - previous_{metric}')}" for metric in bases
    )
    comparison = (
        _with_daily_totals(candidates, items, ages=day_offsets)
        .groupBy(*candidates.columns)
        .agg(*aliased_columns(**sum_exprs))
        .selectExpr("*", f"stack({len(bases)}, {stack_args}) AS (basis, gain)")
    )
    return top_per_group(
        comparison, [*REPORT_KEY, "basis"], ["gain DESC", "sku", "item_name"], k
    ).selectExpr(
        *REPORT_KEY,
        "basis",
        "place",
        "sku",
        "item_name",
        "quantity",
        "views",
        f"{to_money('revenue')} AS revenue",
        "gain",
    )


def find_products_missing_images(
    reported_products: DataFrame, image_links: DataFrame
) -> DataFrame:
    """Return the SKUs among the reported ``(day, sku)`` rows that have no image."""
    return (
        reported_products.groupBy("sku")
        .agg(
            *aliased_columns(
                appearances="count(*)", first_day="min(day)", last_day="max(day)"
            )
        )
        .join(image_links, "sku", "left_anti")
    )


def _sum_units_per_period(items: DataFrame) -> DataFrame:
    sales = explode_to_periods(items.filter("quantity != 0"))
    return sales.groupBy(*REPORT_KEY, "sku", "item_name", "named").agg(
        *aliased_columns(quantity="sum(quantity)")
    )


def _with_daily_totals(products: DataFrame, items: DataFrame, ages: str) -> DataFrame:
    """Explode each product over ``ages`` (days before the report day) and join its daily totals across all names."""
    daily_totals = items.groupBy("sku", *aliased_columns(item_day="day")).agg(
        *aliased_columns(
            **{f"day_{metric}": f"sum({metric})" for metric in ITEM_METRICS}
        )
    )
    return (
        products.selectExpr("*", f"explode({ages}) AS age")
        .selectExpr("*", "date_sub(day, age) AS item_day")
        .join(daily_totals, ["sku", "item_day"], "left")
        .fillna(0, [f"day_{metric}" for metric in ITEM_METRICS])
    )
