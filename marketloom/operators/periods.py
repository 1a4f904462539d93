"""Daily and trailing-week reporting periods, with week-over-week and year-over-year comparisons.

To avoid a range join, each pre-aggregated daily row is exploded to the few report days it contributes to.
Any number of report days then needs only one aggregation. Date tables are bounded by the calendar, so they
are safe to broadcast or collect.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.expressions import (
    array_literal,
    columns,
    case_when,
    aliased_columns,
    struct_array_literal,
)

MODE_DAYS = {"daily": 1, "weekly": 7}
REPORT_KEY = ("day", "mode")
PERIOD_DAYS = case_when(
    ((f"mode = '{mode}'", str(days)) for mode, days in MODE_DAYS.items()), "NULL"
)
WEEK_SHIFT = 7
# 52 weeks, so that the year-ago period has the same weekdays.
YEAR_SHIFT = 364


def select_distinct_days(df: DataFrame, column: str = "day") -> DataFrame:
    """Return the distinct dates in ``column`` as a DataFrame with a single ``day`` column."""
    return df.selectExpr(f"{column} AS day").distinct()


def create_days_table(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a single ``day`` column from the given dates."""
    return spark.sql(
        f"SELECT explode({array_literal(sorted(set(days)), 'date')}) AS day"
    )


def list_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates in ``column`` into a sorted list."""
    return sorted(
        row.day for row in select_distinct_days(df, column).collect() if row.day
    )


def filter_by_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Keep the rows whose ``day`` is in ``days``."""
    return df.join(F.broadcast(days), "day", "left_semi")


def expand_report_modes(days: DataFrame) -> DataFrame:
    """Return one row per day and report mode."""
    return days.selectExpr("day", f"explode({array_literal(MODE_DAYS)}) AS mode")


def explode_to_periods(daily: DataFrame) -> DataFrame:
    """Explode each row to every period that contains its ``day``, replacing ``day`` with the period's end date."""
    mode_offsets = [
        (mode, offset)
        for mode, num_days in MODE_DAYS.items()
        for offset in range(num_days)
    ]
    return _explode_day_offsets(
        daily, struct_array_literal(mode_offsets, "mode string, _offset int")
    )


def compare_periods(
    period_rows: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    year_shift: int = YEAR_SHIFT,
) -> DataFrame:
    """Sum ``metrics`` by report day, mode and keys, along with their ``previous_`` and ``year_ago_`` totals.

    A key is included if it has rows in any of the periods; its totals for the other periods are 0.
    """
    shifts = {"": 0, "previous_": WEEK_SHIFT, "year_ago_": year_shift}
    sum_exprs = {
        prefix + metric: f"coalesce(sum(if(_period = '{prefix}', {metric}, NULL)), 0)"
        for prefix in shifts
        for metric in metrics
    }
    shifted = _explode_day_offsets(
        period_rows, struct_array_literal(shifts.items(), "_period string, _offset int")
    )
    return (
        filter_by_days(shifted, days)
        .groupBy(*REPORT_KEY, *keys)
        .agg(*aliased_columns(**sum_exprs))
    )


def explode_to_trailing_days(daily: DataFrame, num_days: int) -> DataFrame:
    """Explode each row to the end ``day`` of every ``num_days`` window containing it; ``age`` is the offset in days."""
    with_age = daily.selectExpr("*", f"explode(sequence(0, {num_days - 1})) AS age")
    return with_age.withColumns(columns(day="date_add(day, age)"))


def trailing_series(value: str, num_days: int) -> str:
    """Aggregate :func:`explode_to_trailing_days` rows into daily sums of ``value``, oldest first, 0 if missing."""
    return f"array({', '.join(f'sum(if(age = {age}, {value}, 0))' for age in reversed(range(num_days)))})"


def _explode_day_offsets(df: DataFrame, offsets: str) -> DataFrame:
    exploded = df.selectExpr("*", f"inline({offsets})")
    return exploded.selectExpr(
        "date_add(day, _offset) AS day", "* EXCEPT (day, _offset)"
    )
