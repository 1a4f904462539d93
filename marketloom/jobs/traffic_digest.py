"""Build the daily and weekly traffic digests: one nested JSON bundle per mode and report day.

Writes ``bundles/mode=<mode>/day=<date>`` and the ``missing_images`` list under the output directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import (
    any_of,
    array_literal,
    is_in,
    aliased_columns,
)
from marketloom.functions.numbers import array_sum, to_money
from marketloom.functions.rules import RuleBook
from marketloom.operators.combining import union_all
from marketloom.operators.periods import (
    MODE_DAYS,
    REPORT_KEY,
    WEEK_SHIFT,
    YEAR_SHIFT,
    create_days_table,
    explode_to_periods,
    filter_by_days,
)
from marketloom.operators.traffic import (
    categories,
    channels,
    kpis,
    products,
    search,
    spend,
)
from marketloom.operators.traffic.sessions import get_sessions_started_on
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import StoredTable, publish


def publish_digests(
    events: DataFrame,
    sheets: DataFrame,
    rules: RuleBook,
    out_dir: str,
    last_day: date,
    day_count: int = 14,
    year_shift: int = YEAR_SHIFT,
    stored_sessions: DataFrame | None = None,
) -> DataFrame:
    """Write digests for the last ``day_count`` days and the same days a year earlier, and return their headlines.

    Existing bundles are reused, but ``last_day`` is always recomputed to pick up late-arriving events.
    All pending days are computed in one batch. With ``stored_sessions``, only the days in those reports'
    lookback windows are read.
    """
    bundle_table = StoredTable(
        events.sparkSession, out_dir, "bundles", "json", ["mode", "day"]
    )
    recent_range = DateRange.ending(last_day, day_count)
    requested_days = {*recent_range.days(), *recent_range.shifted(-year_shift).days()}
    completed_days = requested_days.intersection(
        *(bundle_table.partition(mode).days() for mode in MODE_DAYS)
    )
    pending_days = sorted((requested_days - completed_days) | {last_day})

    image_links = materialize(products.extract_image_links(sheets))
    bundles = build_bundles(
        events, sheets, image_links, rules, pending_days, year_shift, stored_sessions
    )
    bundle_table.replace_partitions(
        bundles.repartition(
            events.sparkSession.sparkContext.defaultParallelism, *REPORT_KEY
        )
    )

    headlines = read_headlines(
        bundle_table.read(bundles.schema).filter(is_in("day", sorted(requested_days)))
    )
    reported_skus = headlines.selectExpr(
        "day", "explode(concat(best_skus, rising_skus)) AS sku"
    )
    publish_missing_images(
        products.find_products_missing_images(reported_skus, image_links), out_dir
    )
    return headlines


def build_bundles(
    events: DataFrame,
    sheets: DataFrame,
    image_links: DataFrame,
    rules: RuleBook,
    report_days: Sequence[date],
    year_shift: int = YEAR_SHIFT,
    stored_sessions: DataFrame | None = None,
) -> DataFrame:
    """Build one row per report day and mode, with each digest section as an array of structs."""
    spark = events.sparkSession
    days = create_days_table(spark, report_days)
    # Each section reads only the days in its lookback window.
    two_week_offsets = range(WEEK_SHIFT + MODE_DAYS["weekly"])
    comparison_offsets = [
        *two_week_offsets,
        *range(year_shift, year_shift + MODE_DAYS["weekly"]),
    ]

    def get_lookback_days(offsets: Sequence[int]) -> list[date]:
        return [day - timedelta(offset) for day in report_days for offset in offsets]

    def filter_events(offsets: Sequence[int]) -> DataFrame:
        return events.filter(
            any_of(
                date_range.holds("event_date")
                for date_range in DateRange.covering(get_lookback_days(offsets))
            )
        )

    sessions = get_sessions_started_on(
        events,
        get_lookback_days([*comparison_offsets, *range(max(kpis.TREND_SPANS))]),
        stored_sessions,
    )

    def compute_sales() -> tuple[DataFrame, DataFrame]:
        items = materialize(
            products.aggregate_daily_items(filter_events(two_week_offsets))
        )
        return items, materialize(products.rank_best_sellers(items, image_links, days))

    traffic, ledger, (items, best_sellers) = run_concurrently(
        spark,
        lambda: materialize(channels.aggregate_daily_traffic(sessions, rules)),
        lambda: materialize(spend.build_ledger(spend.parse_spend_lines(sheets), rules)),
        compute_sales,
    )
    sections = {
        "kpis": lambda: kpis.compare_kpis(
            traffic,
            kpis.count_signups_per_period(filter_events(comparison_offsets)),
            days,
            year_shift,
        ),
        "channels": lambda: channels.compare_channels(traffic, days, year_shift),
        "paid_detail": lambda: channels.break_down_paid(
            traffic, days, rules, year_shift=year_shift
        ),
        "top_paid_sources": lambda: channels.rank_paid_sources(
            traffic, rules
        ).selectExpr("*", "'daily' AS mode"),
        "media_return": lambda: spend.compute_roas(
            traffic, ledger, spend.parse_roas_targets(sheets), days, rules
        ),
        "spend": lambda: explode_to_periods(ledger)
        .groupBy(*REPORT_KEY, "channel")
        .agg(*aliased_columns(spend=to_money("sum(spend)"))),
        "trend": lambda: kpis.build_indexed_trends(traffic, days).withColumnsRenamed(
            {"day": "date", "report_day": "day"}
        ),
        "best_sellers": lambda: best_sellers,
        "rising_products": lambda: products.rank_rising_products(
            items, best_sellers, days
        ),
        "categories": lambda: categories.count_category_views(
            filter_events(range(categories.LOOKBACK_DAYS + 1)), days, rules
        ),
        "search_terms": lambda: search.rank_search_terms(
            filter_events(range(search.BASELINE_DAYS + 1))
        ),
    }
    packed = run_concurrently(
        spark,
        *(
            partial(_pack_section, name, section, days)
            for name, section in sections.items()
        ),
    )
    agg_exprs = {name: f"sort_array(collect_list({name}))" for name in sections}
    return union_all(*packed).groupBy(*REPORT_KEY).agg(*aliased_columns(**agg_exprs))


def unpack_section(bundles: DataFrame, section: str) -> DataFrame:
    """Explode one section of the bundles into a flat table."""
    return bundles.selectExpr(*REPORT_KEY, f"inline({section})")


def read_headlines(bundles: DataFrame) -> DataFrame:
    """Extract the headline metrics, SKU lists and new search terms from each bundle."""

    def kpi_expr(metric: str, field: str = "current_value") -> str:
        return f"filter(kpis, row -> row.metric = '{metric}')[0].{field}"

    def channel_expr(bucket: str, field: str) -> str:
        return f"filter(channels, row -> row.bucket = '{bucket}')[0].{field}"

    return bundles.select(
        *REPORT_KEY,
        *aliased_columns(
            **{
                metric: channel_expr(channels.TOTAL, metric)
                for metric in kpis.TRAFFIC_METRICS
            },
            signups=f"bigint({kpi_expr('signups')})",
            sessions_wow=kpi_expr("sessions", "wow"),
            sessions_yoy=kpi_expr("sessions", "yoy"),
            paid_sessions=channel_expr(channels.PAID, "sessions"),
            spend=to_money(array_sum("spend.spend", "decimal(28,2)")),
            best_skus="best_sellers.sku",
            rising_skus="filter(rising_products, row -> row.basis = 'quantity').sku",
            new_terms="filter(search_terms, row -> row.kind = 'new').term",
        ),
    )


def publish_missing_images(missing_images: DataFrame, out_dir: str) -> None:
    """Publish the sorted SKUs of reported products without an image, for the content team."""
    publish(
        missing_images.select("sku").orderBy("sku"), out_dir, "missing_images", "csv"
    )


def _pack_section(
    name: str, section: Callable[[], DataFrame], days: DataFrame
) -> DataFrame:
    """Pack a section's rows into structs keyed by report. Without a ``mode`` column, rows are copied to both modes."""
    section_df = filter_by_days(section(), days)
    mode_expr = (
        "mode"
        if "mode" in section_df.columns
        else f"explode({array_literal(MODE_DAYS)}) AS mode"
    )
    struct_fields = ", ".join(
        column for column in section_df.columns if column not in REPORT_KEY
    )
    return materialize(
        section_df.selectExpr("day", mode_expr, f"struct({struct_fields}) AS {name}")
    )
