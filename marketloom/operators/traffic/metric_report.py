"""A configurable report of metrics by dimensions, computed directly from raw events."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import all_of, is_in, aliased_columns
from marketloom.functions.numbers import array_sum, to_money
from marketloom.operators.ranking import sort_columns
from marketloom.operators.traffic.channels import SOURCE_MEDIUM
from marketloom.operators.traffic.sessions import (
    IS_PURCHASE,
    build_sessions,
    flatten_events,
    get_event_param,
)
from marketloom.sources.tables import events_in

EVENT_DIMENSIONS = {
    "day": "event_date",
    "month": "trunc(event_date, 'month')",
    "event_name": "event_name",
    "search_term": get_event_param("search_term"),
}
# Using an item dimension explodes the items array, so each item counts as a separate event.
ITEM_DIMENSIONS = {
    name: f"items[0].{name}" for name in ("item_id", "item_name", "item_category")
}
SESSION_DIMENSIONS = {
    "source": "coalesce(source, '(not set)')",
    "medium": "coalesce(medium, '(not set)')",
    "campaign": "coalesce(campaign, '(not set)')",
    "source_medium": SOURCE_MEDIUM,
}

ADDITIVE_METRICS = {
    "events": "1L",
    "items_viewed": "if(event_name = 'view_item', coalesce(array_size(items), 0), 0)",
    "items_purchased": f"if({IS_PURCHASE}, {array_sum('items.quantity', 'bigint')}, 0)",
    "item_revenue": f"if({IS_PURCHASE}, {array_sum('items.item_revenue', 'decimal(28,2)')}, 0)",
}
DISTINCT_METRICS = {
    "sessions": "session_key",
    "users": "user_pseudo_id",
    "transactions": f"if({IS_PURCHASE}, nullif(ecommerce.transaction_id, ''), NULL)",
}


def report_metrics(
    events: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    days: DateRange | None = None,
    filters: Mapping[str, object] | None = None,
    order: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Aggregate ``metrics`` for each combination of ``dimensions`` that occurs within ``days``.

    ``filters`` maps a dimension to its allowed value or list of values. ``order`` lists the report columns to
    sort by, each optionally followed by ``DESC``. Session attribution uses all of a session's events, including
    those outside ``days``.
    """
    allowed_values = {
        name: value if isinstance(value, (list, tuple)) else [value]
        for name, value in (filters or {}).items()
    }
    _validate_names(
        "dimensions",
        [*dimensions, *allowed_values],
        EVENT_DIMENSIONS | ITEM_DIMENSIONS | SESSION_DIMENSIONS,
    )
    _validate_names("metrics", metrics, ADDITIVE_METRICS | DISTINCT_METRICS)
    _validate_names(
        "sort columns",
        (sort_key.removesuffix(" DESC") for sort_key in order),
        [*dimensions, *metrics],
    )
    if not metrics:
        raise ValueError("A report needs at least one metric")

    session_metrics = _aggregate_per_session(
        events_in(events, days), dimensions, metrics, allowed_values
    )
    if SESSION_DIMENSIONS.keys() & {*dimensions, *allowed_values}:
        session_metrics = session_metrics.join(
            _filter_and_select(
                build_sessions(events), SESSION_DIMENSIONS, dimensions, allowed_values
            ),
            "session_key",
        )

    report = session_metrics.groupBy(*dimensions).agg(
        *aliased_columns(**{name: _sum_metric(name) for name in metrics})
    )
    if order or (dimensions and limit is not None):
        report = report.orderBy(*sort_columns([*order, *dimensions]))
    return report if limit is None else report.limit(limit)


def _aggregate_per_session(
    events: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    allowed_values: Mapping[str, Sequence],
) -> DataFrame:
    """Pre-aggregate events to a few rows per session, so that a very long session cannot skew the join."""
    flat_events = flatten_events(events, keep=["event_params", "ecommerce", "items"])
    if ITEM_DIMENSIONS.keys() & {*dimensions, *allowed_values}:
        flat_events = flat_events.selectExpr(
            "* EXCEPT (items)",
            "explode(transform(items, item -> array(item))) AS items",
        )
    metric_exprs = {
        name: (ADDITIVE_METRICS | DISTINCT_METRICS)[name]
        for name in ("events", *metrics)
    }
    filtered_events = _filter_and_select(
        flat_events,
        EVENT_DIMENSIONS | ITEM_DIMENSIONS | metric_exprs,
        [*dimensions, *metric_exprs],
        allowed_values,
    )
    sum_exprs = {
        name: f"sum({name})" for name in metric_exprs if name in ADDITIVE_METRICS
    }
    return filtered_events.groupBy(
        *(name for name in filtered_events.columns if name not in sum_exprs)
    ).agg(*aliased_columns(**sum_exprs))


def _filter_and_select(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    column_names: Sequence[str],
    allowed_values: Mapping[str, Sequence],
) -> DataFrame:
    condition = all_of(
        is_in(column_exprs[name], values)
        for name, values in allowed_values.items()
        if name in column_exprs
    )
    select_exprs = (
        f"{column_exprs[name]} AS {name}"
        for name in column_names
        if name in column_exprs
    )
    return df.filter(condition).selectExpr("session_key", *select_exprs)


def _sum_metric(metric: str) -> str:
    if metric in DISTINCT_METRICS:
        return f"count(DISTINCT {metric})"
    return (
        to_money(f"sum({metric})")
        if metric == "item_revenue"
        else f"coalesce(sum({metric}), 0)"
    )


def _validate_names(
    kind: str, names: Iterable[str], valid_names: Iterable[str]
) -> None:
    unknown_names = sorted(set(names).difference(valid_names))
    if unknown_names:
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown_names)}. Choose from: {', '.join(valid_names)}"
        )
