"""Detect added, removed and changed banners between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    array_literal,
    columns,
    computed_once,
    is_in,
    let,
    aliased_columns,
)
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import normalize_whitespace, trim
from marketloom.functions.urls import normalize_url, strip_query
from marketloom.operators.banners.capture import SITE_DAY_KEYS, UNRANKED
from marketloom.operators.matching import (
    ROWS_PER_BUCKET,
    choose_bucket_count,
    match_in_order,
)
from marketloom.operators.ranking import max_group_rows
from marketloom.runtime import repartition_small_scan

IDENTITIES = ("link", "signature", "name_image", "name", "subtitle", "image")
KINDS = ("added", "removed", "changed")

# Ordered from most to least significant.
SUBTYPE_FIELDS = {
    "image_changed": ("img_url", "img_signature"),
    "link_changed": ("href",),
    "landing_text_changed": ("landing_title", "landing_subtitle", "landing_summary"),
    "title_changed": ("title",),
    "date_changed": ("plan_start", "plan_end"),
    "rank_shift": ("banner_rank",),
    "extractor_changed": (
        "extract_source",
        "confidence_score",
        "is_fallback",
        "is_primary_hero",
    ),
}
OTHER_SUBTYPE = "content_changed"
COMPARED_FIELDS = sorted(
    {"img_status", "landing_text_status"}.union(*SUBTYPE_FIELDS.values())
)
SLOT_FIELDS = ("href", "img_status", "img_url", "plan_end", "plan_start", "title")

# Sort key that defines the assumed chronological order of a site's changes.
CHANGE_ORDER = f"""struct(
    snapshot_date, array_position({array_literal(KINDS)}, kind),
    coalesce(if(kind = 'added', current.banner_rank, previous.banner_rank), {UNRANKED}),
    coalesce(previous_id, current_id))"""


@dataclass(frozen=True)
class SnapshotIndex:
    """Banner counts per snapshot date, and the maximum count for any single site and day."""

    banners: Mapping[date, int]
    longest_list: int

    @classmethod
    def of(cls, snapshots: DataFrame) -> SnapshotIndex:
        """Build the index in a single job over the snapshot key columns."""
        site_counts = snapshots.groupBy(*SITE_DAY_KEYS).count()
        daily_stats = (
            site_counts.groupBy("snapshot_date")
            .agg(*aliased_columns(banners="sum(count)", longest="max(count)"))
            .collect()
        )
        return cls(
            {row.snapshot_date: row.banners for row in daily_stats},
            max((row.longest for row in daily_stats), default=0),
        )

    @property
    def dates(self) -> list[date]:
        """The snapshot dates in ascending order."""
        return sorted(self.banners)

    def pairs(self, days: Iterable[date] | None = None) -> list[tuple[date, date]]:
        """Return consecutive snapshot date pairs, spanning any gaps, optionally only those ending on ``days``."""
        target_dates = set(self.banners if days is None else days)
        return [
            (earlier, later)
            for earlier, later in pairwise(self.dates)
            if later in target_dates
        ]


def match_snapshots(
    snapshots: DataFrame,
    rules: RuleBook,
    index: SnapshotIndex,
    days: Iterable[date] | None = None,
    fields: Sequence[str] = COMPARED_FIELDS,
) -> DataFrame:
    """Match each site's banners one-to-one against the previous snapshot, optionally limited to ``days``.

    ``outcome`` is the name of the key that matched, or 'added' or 'removed'. The ``previous`` and ``current`` structs
    contain the banner ID and its normalized ``fields``.
    """
    pairs = index.pairs(days)
    total_rows = sum(index.banners[day] for pair in pairs for day in pair)
    max_group_size = 2 * index.longest_list
    if fits_in_task := max_group_size <= max_group_rows(snapshots):
        banners = _repartition_by_bucket(
            _with_pair_dates(snapshots, pairs), pairs, total_rows, max_group_size
        )
    else:
        banners = _with_pair_dates(
            repartition_small_scan(snapshots, "banner_id"), pairs
        )
    match_input = _expand_to_current_and_previous(
        _with_match_keys(_normalize_banners(banners, rules))
    ).selectExpr(
        "concat(string(unix_date(snapshot_date)), ' ', brand_key) AS group",
        "is_current AS is_right",
        f"coalesce(banner_rank, {UNRANKED}) AS rank",
        "banner_id AS id",
        "identities",
        f"struct({', '.join([*SITE_DAY_KEYS, 'banner_id', *fields])}) AS payload",
        *(["bucket"] if fits_in_task else []),
    )
    return match_in_order(match_input, total_rows, max_group_size).selectExpr(
        *(f"coalesce(left.{name}, right.{name}) AS {name}" for name in SITE_DAY_KEYS),
        "left.banner_id AS previous_id",
        "right.banner_id AS current_id",
        f"coalesce({array_literal(IDENTITIES)}[level], if(left IS NULL, 'added', 'removed')) AS outcome",
        "left AS previous",
        "right AS current",
    )


def differing_fields(fields: Sequence[str] = COMPARED_FIELDS) -> str:
    """Build a SQL array of the ``fields`` that differ between ``previous`` and ``current``; empty if either is null."""
    diff_exprs = ", ".join(
        f"if(previous.{name} <=> current.{name}, '', '{name}')" for name in fields
    )
    return f"if(previous IS NULL OR current IS NULL, array(), array_remove(array({diff_exprs}), ''))"


def describe_changes(matches: DataFrame) -> DataFrame:
    """Drop unchanged matches and add the change ``kind``, differing ``fields`` and ``subtypes``."""
    subtype_exprs = ", ".join(
        f"if(arrays_overlap(fields, {array_literal(fields)}), '{subtype}', '')"
        for subtype, fields in SUBTYPE_FIELDS.items()
    )
    subtypes = let(
        f"array_remove(array({subtype_exprs}), '')",
        lambda matched: f"if(kind = 'changed' AND size({matched}) = 0, array('{OTHER_SUBTYPE}'), {matched})",
    )
    changes = _filter_changes(matches, COMPARED_FIELDS).selectExpr(
        "*", f"{subtypes} AS subtypes"
    )
    return changes.selectExpr("*", "get(subtypes, 0) AS subtype")


def find_changes(
    snapshots: DataFrame,
    rules: RuleBook,
    index: SnapshotIndex,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Return all added, removed and changed banners, optionally limited to ``days``."""
    return describe_changes(match_snapshots(snapshots, rules, index, days))


def format_change_records(changes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the published columns and ``extra_exprs``. ``differences`` has each changed field's old and new value."""
    field_structs = ", ".join(
        f"struct('{name}' AS field, string(previous.{name}) AS previous, string(current.{name}) AS current)"
        for name in COMPARED_FIELDS
    )
    differences = f"if(kind = 'changed', filter(array({field_structs}), pair -> array_contains(fields, pair.field)), array())"
    change_cols = ("previous_id", "current_id", "kind", "fields", "subtypes", "subtype")
    return changes.selectExpr(
        *SITE_DAY_KEYS, *change_cols, f"{differences} AS differences", *extra_exprs
    )


def diff_by_rank(
    snapshots: DataFrame, rules: RuleBook, dates: Sequence[date]
) -> DataFrame:
    """Return additions, removals and changes per site and rank between consecutive ``dates``."""
    pairs = list(pairwise(dates))
    banner_struct = f"struct(banner_id, {', '.join(SLOT_FIELDS)})"
    slots = (
        _expand_to_current_and_previous(
            _normalize_banners(
                _with_pair_dates(repartition_small_scan(snapshots, "banner_id"), pairs),
                rules,
            )
        )
        .groupBy(*SITE_DAY_KEYS, "banner_rank")
        .agg(
            *aliased_columns(
                previous=f"max(if(is_current, NULL, {banner_struct}))",
                current=f"max(if(is_current, {banner_struct}, NULL))",
            )
        )
    )
    return _filter_changes(slots, SLOT_FIELDS).select(
        *SITE_DAY_KEYS, "banner_rank", "kind", "fields"
    )


def _with_pair_dates(
    snapshots: DataFrame, pairs: Sequence[tuple[date, date]]
) -> DataFrame:
    """Filter banners to the dates in ``pairs`` and add their comparison dates.

    A banner is the current record on ``own_date`` and the previous record on ``next_date``. Either is null if there
    is no corresponding pair.
    """
    earlier_dates, later_dates = (
        array_literal((pair[side] for pair in pairs), "date") for side in (0, 1)
    )
    own_date, next_date = (
        f"get({later_dates}, int(array_position({dates}, snapshot_date)) - 1)"
        for dates in (later_dates, earlier_dates)
    )
    fields = (name for name in snapshots.columns if name in COMPARED_FIELDS)
    paired = snapshots.filter(
        is_in("snapshot_date", sorted({day for pair in pairs for day in pair}))
    )
    return paired.select(
        "banner_id",
        "brand_key",
        *fields,
        *aliased_columns(own_date=own_date, next_date=next_date),
    )


def _repartition_by_bucket(
    banners: DataFrame,
    pairs: Sequence[tuple[date, date]],
    total_rows: int,
    max_group_size: int,
) -> DataFrame:
    """Repartition banners by ``bucket`` for matching, before rows are duplicated and match keys are added.

    Each site's date pairs are colocated in batches sized to fit a bucket, so only snapshots on a batch boundary are
    shuffled twice. Larger groups produce smaller batches, down to a single pair.
    """
    num_buckets = choose_bucket_count(banners.sparkSession, total_rows)
    date_cols = ("own_date", "next_date")
    pairs_per_batch = max(1, ROWS_PER_BUCKET // max(1, max_group_size))
    later_dates = array_literal((day for _, day in pairs), "date")
    batch_exprs = {
        name: f"(array_position({later_dates}, {name}) - 1) DIV {pairs_per_batch}"
        for name in date_cols
    }
    return (
        banners.selectExpr(
            "*",
            f"explode(array_distinct(array({', '.join(batch_exprs.values())}))) AS stretch",
        )
        .filter("stretch IS NOT NULL")
        .withColumns(
            columns(
                **{
                    name: f"if({batch_exprs[name]} = stretch, {name}, NULL)"
                    for name in date_cols
                }
            )
        )
        .selectExpr(
            "* EXCEPT (stretch)",
            f"int(pmod(xxhash64(brand_key, stretch), {num_buckets})) AS bucket",
        )
        .repartitionById(num_buckets, "bucket")
    )


def _normalize_banners(banners: DataFrame, rules: RuleBook) -> DataFrame:
    """Normalize links and convert empty strings and NaNs in the compared fields to null."""
    null_templates = {
        "string": "nullif({0}, '') AS {0}",
        "double": "nanvl({0}, NULL) AS {0}",
    }
    field_exprs = (
        null_templates.get(dtype, "{0}").format(name)
        for name, dtype in banners.dtypes
        if name in COMPARED_FIELDS
    )
    normalized = banners.selectExpr(
        "* EXCEPT (href)", f"{normalize_url('href', rules.terms('tracking'))} AS href"
    )
    return normalized.selectExpr(
        *(name for name in banners.columns if name not in COMPARED_FIELDS), *field_exprs
    )


def _with_match_keys(banners: DataFrame) -> DataFrame:
    """Add an ``identities`` array of match keys in ``IDENTITIES`` order, with null for missing keys."""
    key_exprs = {
        "signature": trim("img_signature"),
        "name": normalize_whitespace("coalesce(landing_title, title)"),
        "subtitle": normalize_whitespace("landing_subtitle"),
        "image": strip_query(trim("img_url")),
    }
    return (
        banners.selectExpr(
            "*",
            *(
                f"nullif(lower({expr}), '') AS {name}"
                for name, expr in key_exprs.items()
            ),
        )
        .selectExpr("*", "href AS link", "concat(name, '\\n', image) AS name_image")
        .selectExpr(*banners.columns, f"array({', '.join(IDENTITIES)}) AS identities")
    )


def _expand_to_current_and_previous(banners: DataFrame) -> DataFrame:
    """Emit each banner as the current record for its own date and the previous record for the next snapshot date."""
    return banners.selectExpr(
        "* EXCEPT (own_date, next_date)",
        "stack(2, true, own_date, false, next_date) AS (is_current, snapshot_date)",
    ).filter("snapshot_date IS NOT NULL")


def _filter_changes(matches: DataFrame, fields: Sequence[str]) -> DataFrame:
    kind = "CASE WHEN previous IS NULL THEN 'added' WHEN current IS NULL THEN 'removed' ELSE 'changed' END"
    compared = matches.selectExpr(
        "*", f"{kind} AS kind", f"{differing_fields(fields)} AS fields"
    )
    return computed_once(compared, "fields").filter(
        "kind != 'changed' OR size(fields) > 0"
    )
