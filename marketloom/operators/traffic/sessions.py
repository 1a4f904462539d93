"""Sessionize the nested event export into one attributed row per session."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import (
    any_of,
    computed_once,
    literal,
    aliased_columns,
)
from marketloom.functions.numbers import array_sum, to_money
from marketloom.operators.combining import BucketedKey, union_all
from marketloom.operators.ranking import first_per_group
from marketloom.runtime import materialize

# Maps each acquisition field to its field names in (collected_traffic_source, traffic_source).
ACQUISITION = {
    "source": ("manual_source", "source"),
    "medium": ("manual_medium", "medium"),
    "campaign": ("manual_campaign_name", "name"),
    "term": ("manual_term", None),
}
SESSION_COLUMNS = (
    "session_key",
    "user_pseudo_id",
    "day",
    *ACQUISITION,
    "events",
    "orders",
    "revenue",
    "quantity",
)

# A session ID is usually its start time in seconds, so IDs within a few hours differ only in their last digits.
SESSION_KEY = BucketedKey(
    ("session_key",), "regexp_extract(session_key, '([0-9]*)[0-9]{4}$')"
)

IS_PURCHASE = "event_name = 'purchase'"

_TEXT_PARAMS = ("user_id", *ACQUISITION, *(f"utm_{name}" for name in ACQUISITION))
_SESSION_GROUP_KEYS = ["_hash", "session_key"]

# Use only min and sum so that partial aggregates of a visit can be merged, whether they are computed map-side
# before a shuffle or in separate streaming micro-batches.
_VISIT_AGGREGATIONS = {
    "user_pseudo_id": ("min", "user_pseudo_id"),
    "day": ("min", "event_date"),
    **{
        f"first_{name}": (
            "min",
            f"if({name} IS NULL, NULL, struct(event_timestamp, event_id, {name} AS value))",
        )
        for name in ACQUISITION
    },
    "events": ("sum", "1"),
}


def get_event_param(key: str, value_field: str = "string_value") -> str:
    """Return SQL for the value of the first event parameter named ``key``. Other value fields are not scanned."""
    return f"get(event_params.value.{value_field}, {_param_position(key)} - 1)"


def project_item_fields(*fields: str) -> str:
    """Return SQL that projects the items array to ``fields``, so that other fields are pruned from the scan."""
    return f"arrays_zip({', '.join(f'items.{name}' for name in fields)})"


def flatten_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract each event's session key, user ID and acquisition fields, dropping events without a session.

    ``keep`` lists additional raw event columns to pass through.
    """
    session_key = f"concat(user_pseudo_id, '-', string({get_event_param('ga_session_id', 'int_value')}))"
    return (
        computed_once(
            events.selectExpr("*", f"{session_key} AS session_key"), "session_key"
        )
        .filter("session_key IS NOT NULL")
        # Compute all positions in one projection so that they share a single pass over the parameter array.
        .selectExpr(
            "*", *(f"{_param_position(key)} AS _{key}_at" for key in _TEXT_PARAMS)
        )
        .selectExpr(
            "event_id",
            "event_date",
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            "session_key",
            f"nullif(if(user_id != '', user_id, {_param_value_at_position('user_id')}), '') AS user_id",
            *(f"{_acquisition_expr(name)} AS {name}" for name in ACQUISITION),
            *keep,
        )
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Build one row per session with the first non-null value of each acquisition field and its purchase totals.

    Totals use item-level amounts, falling back to event-level amounts when the item sum is null or not positive.
    The output contains the session columns plus ``item_revenue`` for reconciliation.
    """
    return _with_purchase_totals(
        _aggregate_visits(flatten_events(events)), _extract_purchases(events)
    )


def get_sessions_started_on(
    events: DataFrame, days: Iterable[date], stored_sessions: DataFrame | None = None
) -> DataFrame:
    """Return the complete sessions that started on one of ``days``, regardless of how long they lasted.

    If ``stored_sessions`` is given, only those days are read from it. Otherwise, the events on those days supply the
    candidate session keys. This still needs a full event scan, but other sessions are filtered out before any sort
    or shuffle.
    """
    date_ranges = DateRange.covering(days)

    def build_date_filter(column: str) -> str:
        return any_of(date_range.holds(column) for date_range in date_ranges)

    if stored_sessions is not None:
        return stored_sessions.filter(build_date_filter("day"))
    active_session_keys = materialize(
        flatten_events(events.filter(build_date_filter("event_date")))
        .select("session_key")
        .distinct()
    )
    flat_events = SESSION_KEY.narrow(
        SESSION_KEY.with_bucket(flatten_events(events)), active_session_keys
    )
    purchases = SESSION_KEY.narrow(
        SESSION_KEY.with_bucket(_extract_purchases(events)), active_session_keys
    )
    return _with_purchase_totals(_aggregate_visits(flat_events), purchases).filter(
        build_date_filter("day")
    )


def deduplicate_purchases(events: DataFrame) -> DataFrame:
    """Keep only the first purchase event per session and transaction ID, to avoid double-counting revenue."""
    is_dedup_candidate = (
        f"coalesce({IS_PURCHASE} AND ecommerce.transaction_id != '', false)"
    )
    dedup_keys = [
        "user_pseudo_id",
        get_event_param("ga_session_id", "int_value"),
        "ecommerce.transaction_id",
    ]
    first_purchases = first_per_group(
        events.filter(is_dedup_candidate), dedup_keys, ["event_timestamp", "event_id"]
    )
    return events.filter(f"NOT {is_dedup_candidate}").union(first_purchases)


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Build mergeable rows from a batch of events: one partial aggregate per session and one row per purchase."""
    return union_all(
        _aggregate_visits(flatten_events(events)).drop("_hash"),
        _extract_purchases(events),
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions. Equivalent to running :func:`build_sessions` on all their source events."""
    merge_exprs = {
        name: f"{agg_func}({name})"
        for name, (agg_func, _) in _VISIT_AGGREGATIONS.items()
    }
    return _with_purchase_totals(
        _group_by_session(partial_sessions).agg(*aliased_columns(**merge_exprs)),
        partial_sessions.filter("events IS NULL"),
    )


def _param_position(key: str) -> str:
    return f"int(array_position(event_params.key, {literal(key)}))"


def _param_value_at_position(key: str) -> str:
    return (
        f"if(_{key}_at > 0, get(event_params, _{key}_at - 1).value.string_value, NULL)"
    )


def _acquisition_expr(name: str) -> str:
    collected_field, first_touch_field = ACQUISITION[name]
    candidate_exprs = [
        f"collected_traffic_source.{collected_field}",
        _param_value_at_position(f"utm_{name}"),
        _param_value_at_position(name),
    ]
    if first_touch_field:
        candidate_exprs.append(f"traffic_source.{first_touch_field}")
    # An empty string was set explicitly, so it stops the fallback chain and only then is converted to null.
    return f"nullif(coalesce({', '.join(candidate_exprs)}), '')"


def _group_by_session(df: DataFrame) -> GroupedData:
    # min() on strings uses sort-based aggregation, and a leading hash compares much faster than near-identical keys.
    return df.selectExpr("*", "xxhash64(session_key) AS _hash").groupBy(
        *_SESSION_GROUP_KEYS
    )


def _aggregate_visits(flat_events: DataFrame) -> DataFrame:
    agg_exprs = {
        name: f"{agg_func}({expr})"
        for name, (agg_func, expr) in _VISIT_AGGREGATIONS.items()
    }
    return _group_by_session(flat_events).agg(*aliased_columns(**agg_exprs))


def _extract_purchases(events: DataFrame) -> DataFrame:
    purchase_exprs = {
        "transaction_id": "nullif(ecommerce.transaction_id, '')",
        "item_revenue": array_sum("items.item_revenue", "decimal(28,2)"),
        "item_quantity": array_sum("items.quantity", "bigint"),
        "event_revenue": "ecommerce.purchase_revenue",
        "event_quantity": "ecommerce.total_item_quantity",
    }
    purchases = events.filter(IS_PURCHASE).select(
        "*", *aliased_columns(**purchase_exprs)
    )
    return flatten_events(purchases, keep=list(purchase_exprs)).select(
        "session_key", *purchase_exprs
    )


def _with_purchase_totals(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    # Counting distinct transactions needs a second shuffle, so aggregate the much smaller purchase set separately.
    totals = _group_by_session(purchases).agg(
        *aliased_columns(
            orders="if(count(transaction_id) > 0, count(DISTINCT transaction_id), count(*))",
            revenue="if(sum(item_revenue) > 0, sum(item_revenue), sum(event_revenue))",
            quantity="if(sum(item_quantity) > 0, sum(item_quantity), sum(event_quantity))",
            item_revenue="sum(item_revenue)",
        )
    )
    return visits.join(totals, _SESSION_GROUP_KEYS, "left").selectExpr(
        "session_key",
        "user_pseudo_id",
        "day",
        *(f"first_{name}.value AS {name}" for name in ACQUISITION),
        "events",
        "coalesce(orders, 0) AS orders",
        f"{to_money('revenue')} AS revenue",
        "coalesce(quantity, 0) AS quantity",
        f"{to_money('item_revenue')} AS item_revenue",
    )
