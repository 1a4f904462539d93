"""Site search term analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.text import is_blank
from marketloom.operators.ranking import top_per_group
from marketloom.operators.traffic.sessions import get_event_param

BASELINE_DAYS = 7


def rank_search_terms(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` new terms by search count and top ``k`` existing terms by growth over baseline.

    The baseline is a term's mean daily count over the previous ``BASELINE_DAYS`` days, excluding days with no searches.
    """
    baseline_window = f"OVER (PARTITION BY term ORDER BY unix_date(day) RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING)"
    term_stats = (
        events.filter("event_name = 'view_search_results'")
        .groupBy(
            *aliased_columns(day="event_date", term=get_event_param("search_term"))
        )
        .agg(*aliased_columns(searches="count(*)"))
        .filter(f"NOT {is_blank('term')}")
        .selectExpr(
            "*",
            f"sum(searches) {baseline_window} AS earlier",
            f"count(*) {baseline_window} AS earlier_days",
        )
        .selectExpr(
            "*",
            "if(earlier_days = 0, 'new', 'rising') AS kind",
            "try_divide(earlier, earlier_days) AS baseline",
            # Divide integers only once so that floating-point error cannot break ties between equal growth rates.
            "100 * (searches * earlier_days - earlier) / earlier AS pct",
        )
    )
    return top_per_group(
        term_stats, ["day", "kind"], ["coalesce(pct, searches) DESC", "term"], k
    ).select("day", "kind", "place", "term", "searches", "baseline", "pct")
