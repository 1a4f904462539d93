"""Build one profile per competitor: segment, activity, keywords, themes and recently changed titles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import literal, aliased_columns
from marketloom.functions.rules import RuleBook, lookup_label
from marketloom.operators.banners.activity import (
    count_daily_site_changes,
    compare_activity_windows,
    include_previous_window,
)
from marketloom.operators.banners.capture import SITE_DAY_KEYS
from marketloom.operators.banners.changes import (
    CHANGE_ORDER,
    SnapshotIndex,
    find_changes,
)
from marketloom.operators.banners.wording import rank_keywords, with_themes
from marketloom.operators.ranking import (
    first_per_group,
    list_by_place,
    max_group_rows,
    number_rows,
)
from marketloom.runtime import materialize

MAX_RECENT_TITLES = 6

_EMPTY_TITLES = "cast(array() AS array<string>)"


def profile_sites(
    snapshots: DataFrame, rules: RuleBook, window: DateRange, segment: str | None = None
) -> DataFrame:
    """Profile each site from its changes in ``window`` and its last-day banners, optionally filtered by ``segment``."""
    index = SnapshotIndex.of(snapshots)
    changed_titles = materialize(
        _get_changed_titles(
            find_changes(
                snapshots, rules, index, include_previous_window(window).days()
            )
        )
    )
    activity = compare_activity_windows(
        count_daily_site_changes(changed_titles), window
    ).filter("events > 0")
    max_events = 2 * index.longest_list * len(index.pairs(window.days()))
    title_events = changed_titles.filter(
        f"{window.holds('snapshot_date')} AND title IS NOT NULL"
    )
    titles = track_recent_titles(
        title_events, split=max_events > max_group_rows(snapshots)
    )

    latest_snapshots = snapshots.filter(f"snapshot_date = {literal(window.end)}")
    brand_keywords = rank_keywords(latest_snapshots, rules).filter("scope = 'brand'")
    keywords = brand_keywords.groupBy("brand_key").agg(
        *aliased_columns(keywords=list_by_place("keyword"))
    )
    top_banners = first_per_group(
        latest_snapshots, ["brand_key"], ["banner_rank", "banner_id"]
    )
    themes = with_themes(top_banners, rules).select("brand_key", "themes")

    segment_expr = lookup_label(rules["segment"], "brand_key", otherwise="'other'")
    profiles = (
        snapshots.select("brand_key")
        .distinct()
        .selectExpr("*", f"{segment_expr} AS segment")
    )
    if segment is not None:
        profiles = profiles.filter(f"segment = {literal(segment)}")
    for attributes in (activity, keywords, themes, titles):
        profiles = profiles.join(attributes, "brand_key", "left")
    return profiles.selectExpr(
        "brand_key",
        "segment",
        "coalesce(events, 0) AS events",
        "coalesce(event_delta_pct, 0) AS event_delta_pct",
        *(
            f"coalesce({name}, array()) AS {name}"
            for name in ("keywords", "themes", "recent_titles")
        ),
        "coalesce(last_title, '') AS last_title",
    )


def track_recent_titles(title_events: DataFrame, split: bool) -> DataFrame:
    """Fold each site's ``title`` values, in ``step`` order, into a bounded FIFO buffer, skipping titles already in it.

    Returns the final buffer as ``recent_titles``, along with ``last_title``. With ``split``, long sequences are divided
    into chunks and folded in parallel. Each pass seeds a chunk with the preceding chunk's state from the previous
    pass, until the states converge. A few new titles replace the whole buffer, so very few passes are needed.
    """
    if split:
        numbered = number_rows(title_events, ["brand_key"], ["step"], "number")
        title_events = numbered.selectExpr(
            "*", f"(number - 1) DIV {max_group_rows(title_events)} AS stretch"
        )
    else:
        title_events = title_events.selectExpr("*", "0L AS stretch")
    chunks = title_events.groupBy("brand_key", "stretch").agg(
        *aliased_columns(titles="sort_array(collect_list(struct(step, title))).title")
    )
    states = (
        _propagate_chunk_state(materialize(chunks))
        if split
        else _fold_title_chunks(chunks, _EMPTY_TITLES)
    )
    return states.groupBy("brand_key").agg(
        *aliased_columns(
            recent_titles="max_by(memory, stretch)",
            last_title="max_by(last_title, stretch)",
        )
    )


def _get_changed_titles(changes: DataFrame) -> DataFrame:
    title = """CASE kind WHEN 'added' THEN current.title WHEN 'removed' THEN previous.title
        ELSE coalesce(current.landing_title, current.title) END"""
    return changes.selectExpr(
        *SITE_DAY_KEYS, "kind", f"{CHANGE_ORDER} AS step", f"{title} AS title"
    )


def _fold_title_chunks(chunks: DataFrame, initial_state: str) -> DataFrame:
    append_expr = f"slice(array_append(held, title), if(size(held) < {MAX_RECENT_TITLES}, 1, 2), {MAX_RECENT_TITLES})"
    final_state = f"aggregate(titles, {initial_state}, (held, title) -> if(array_contains(held, title), held, {append_expr}))"
    return chunks.selectExpr(
        "brand_key",
        "stretch",
        f"{final_state} AS memory",
        "element_at(titles, -1) AS last_title",
    )


def _propagate_chunk_state(chunks: DataFrame) -> DataFrame:
    states = materialize(_fold_title_chunks(chunks, _EMPTY_TITLES))
    while True:
        initial_states = states.selectExpr(
            "brand_key", "stretch + 1 AS stretch", "memory AS start"
        )
        seeded_chunks = chunks.join(initial_states, ["brand_key", "stretch"], "left")
        previous_states = states
        states = materialize(
            _fold_title_chunks(seeded_chunks, f"coalesce(start, {_EMPTY_TITLES})")
        )
        if states.subtract(previous_states).isEmpty():
            return states
