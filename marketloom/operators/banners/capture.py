"""Extract a ranked, deduplicated list of banners per site from browser-captured elements."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    columns,
    computed_once,
    case_when,
    is_in,
    literal,
)
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import trim
from marketloom.functions.titles import choose_title
from marketloom.functions.urls import normalize_url, resolve_url, strip_query
from marketloom.operators.ranking import (
    first_per_group,
    has_oversized_group,
    number_rows,
)
from marketloom.runtime import materialize, repartition_small_scan

CAPTURE_KEYS = ("capture_date", "brand_key")
SITE_DAY_KEYS = ("snapshot_date", "brand_key")
DEFAULT_TITLE = "Main banner"
UNRANKED = 9999
SIGNATURE_BYTES = 65_536


@dataclass(frozen=True)
class ScanProfile:
    """Banner detection settings for one page scanning strategy.

    ``accepts`` is a SQL predicate and ``order`` lists numeric sort expressions, both over ``y``, ``width``, ``height``,
    ``slide_index`` and ``classes``. If ``finds_hero`` is set, the scan's first banner is the page's primary banner.
    """

    accepts: str
    order: tuple[str, ...]
    confidence: float
    is_fallback: bool = True
    finds_hero: bool = False


_IS_SLIDE = "height > 160 AND y < 1200 AND array_contains(classes, 'clone') IS NOT TRUE"
_SLIDE_ORDER = (f"coalesce(slide_index, {UNRANKED})", "y")

# Scan results are merged in this order.
SCAN_PROFILES = {
    "slider": ScanProfile(
        f"width > 420 AND {_IS_SLIDE}",
        _SLIDE_ORDER,
        0.88,
        is_fallback=False,
        finds_hero=True,
    ),
    "broad": ScanProfile(
        f"width > 400 AND {_IS_SLIDE}", _SLIDE_ORDER, 0.72, finds_hero=True
    ),
    "generic": ScanProfile(
        "width >= 403.2 AND height >= 90 AND y >= -120 AND y <= 1600", (), 0.55
    ),
    "section": ScanProfile(
        "width >= 220 AND height >= 90 AND y >= -120 AND y <= 6000",
        ("y", "-width * height"),
        0.68,
    ),
}
# Section banners appear further down the page, so they are merged even when a site has reached its banner limit.
ALWAYS_MERGED = ("section",)


def with_canonical_urls(nodes: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the absolute ``link`` without tracking parameters, plus ``image_url`` and ``image_key``."""
    link = normalize_url(resolve_url("href", "page_url"), rules.terms("tracking"))
    return with_image_url(nodes.selectExpr("*", f"{link} AS link"))


def with_image_url(nodes: DataFrame) -> DataFrame:
    """Add the absolute ``image_url`` and an ``image_key`` that omits the query string, which only controls sizing."""
    resolved = nodes.selectExpr("*", f"{resolve_url('img', 'page_url')} AS image_url")
    return resolved.selectExpr("*", f"{strip_query('image_url')} AS image_key")


def with_title(nodes: DataFrame, rules: RuleBook) -> DataFrame:
    """Add a ``title`` from the caption or alt text. If neither is usable, use the default and set ``is_default``."""
    return nodes.selectExpr(
        "*", f"{choose_title('array(txt, alt)', rules)} AS _chosen"
    ).selectExpr(
        "* EXCEPT (_chosen)",
        f"if(_chosen = '', '{DEFAULT_TITLE}', _chosen) AS title",
        "_chosen = '' AS is_default",
    )


def with_fingerprint(nodes: DataFrame) -> DataFrame:
    """Add the image's size and a ``signature`` hash of its content, or of ``image_key`` if it was not downloaded."""
    signature = f"""CASE basis WHEN 'content' THEN left(sha1(substring(img_data, 1, {SIGNATURE_BYTES})), 16)
        WHEN 'url' THEN left(sha1(image_key), 10) ELSE '' END"""
    return nodes.selectExpr(
        "*",
        "bigint(coalesce(octet_length(img_data), 0)) AS img_bytes",
        "CASE WHEN octet_length(img_data) > 0 THEN 'content' WHEN image_key != '' THEN 'url' ELSE 'none' END AS basis",
    ).selectExpr("*", f"{signature} AS signature")


def repartition_by_site(
    banners: DataFrame, site_keys: Sequence[str], split_groups: bool
) -> DataFrame:
    """Repartition by site so that downstream window functions share one shuffle, unless ``split_groups`` is set."""
    return banners if split_groups else banners.repartition(*site_keys)


def deduplicate_banners(
    banners: DataFrame,
    site_keys: Sequence[str],
    order_by: Sequence[str],
    id_col: str,
    split_groups: bool,
    condition: str = "true",
) -> DataFrame:
    """Deduplicate by link and then by image, keeping the first row, and number the remaining rows as ``new_rank``.

    The two passes matter: a row dropped in the image pass has already eliminated later rows with the same link.
    Rows with an empty key or outside ``condition`` are grouped by ``id_col``, so they never count as duplicates.
    """
    for key in ("link", "image_key"):
        banners = first_per_group(
            banners,
            [*site_keys, key, f"if({key} != '' AND {condition}, NULL, {id_col})"],
            order_by,
        )
    ranked = number_rows(
        banners, [*site_keys, condition], order_by, "new_rank", split_groups
    )
    return ranked.selectExpr("* EXCEPT (new_rank)", "int(new_rank) AS new_rank")


def select_candidates(
    nodes: DataFrame,
    rules: RuleBook,
    split_groups: bool,
    profiles: Mapping[str, ScanProfile] = SCAN_PROFILES,
) -> DataFrame:
    """Filter elements by scan profile, deduplicate on (link, image) and rank them within each scan as ``place``.

    ``split_groups`` is passed to :func:`~marketloom.operators.ranking.number_rows`.
    """

    def case_by_scan(get_expr: Callable[[ScanProfile], str]) -> str:
        return case_when(
            (
                (f"scan = {literal(scan)}", get_expr(profile))
                for scan, profile in profiles.items()
            ),
            "NULL",
        )

    geometry_cols = columns(
        **{name: f"nanvl({name}, NULL)" for name in ("y", "width", "height")}
    )
    sort_key = case_by_scan(
        lambda profile: f"cast(array({', '.join(profile.order)}) AS array<double>)"
    )
    image_nodes = (
        repartition_small_scan(nodes, "node_id")
        .withColumns(geometry_cols)
        .filter(case_by_scan(lambda profile: profile.accepts))
        .transform(with_canonical_urls, rules)
        .transform(computed_once, "image_url")
        .filter("image_url != ''")
        .transform(with_fingerprint)
        .selectExpr("* EXCEPT (img_data)", f"{sort_key} AS _sort_key")
    )
    scan_keys = [*CAPTURE_KEYS, "scan"]
    order_by = ["_sort_key", "node_id"]
    deduplicated = first_per_group(
        repartition_by_site(image_nodes, CAPTURE_KEYS, split_groups),
        [*scan_keys, "link", "image_key"],
        order_by,
    )
    return number_rows(
        deduplicated, scan_keys, order_by, "place", split_groups
    ).selectExpr(
        "* EXCEPT (_sort_key, place)",
        "int(place) AS place",
        f"{case_by_scan(lambda profile: literal(profile.confidence))} AS confidence",
        f"{case_by_scan(lambda profile: literal(profile.is_fallback))} AS is_fallback",
        f"place = 1 AND {case_by_scan(lambda profile: literal(profile.finds_hero))} AS is_primary",
    )


def merge_scans(
    candidates: DataFrame,
    scans: Sequence[str],
    split_groups: bool,
    limit: int | None = None,
    always_merged: Collection[str] = ALWAYS_MERGED,
    stored: bool = False,
) -> DataFrame:
    """Merge each site's ``scans`` in order, deduplicating after each one, and assign ``banner_rank``.

    Each site keeps at most ``limit`` banners. Once it reaches the limit, further scans are skipped unless listed in
    ``always_merged``. Set ``stored`` if the candidates come from a table and so are no longer partitioned by site.
    Each scan is then read at its own merge step, and the window functions in that step share one shuffle.
    """
    order_by = [
        "banner_rank",
        "is_primary DESC",
        "is_fallback",
        "confidence DESC",
        "node_id",
    ]
    unmerged = candidates.selectExpr("*", "place AS banner_rank")
    banners = unmerged.filter(f"NOT {is_in('scan', scans)}") if stored else unmerged
    for step, scan in enumerate(scans):
        is_merged = is_in("scan", scans[: step + 1])
        if stored:
            banners = repartition_by_site(
                banners.unionByName(unmerged.filter(f"scan = {literal(scan)}")),
                CAPTURE_KEYS,
                split_groups,
            )
        if limit and step and scan not in always_merged:
            banners = materialize(banners)
            sites_at_limit = banners.filter(
                f"{is_in('scan', scans[:step])} AND banner_rank = {limit}"
            )
            skipped_scans = sites_at_limit.selectExpr(
                *CAPTURE_KEYS, f"{literal(scan)} AS scan"
            )
            banners = repartition_by_site(
                banners.join(skipped_scans, [*CAPTURE_KEYS, "scan"], "left_anti"),
                CAPTURE_KEYS,
                split_groups,
            )
        banners = deduplicate_banners(
            banners, CAPTURE_KEYS, order_by, "node_id", split_groups, is_merged
        ).selectExpr(
            "* EXCEPT (banner_rank, new_rank)",
            f"if({is_merged}, new_rank, banner_rank) AS banner_rank",
        )
        if limit:
            banners = banners.filter(f"banner_rank <= {limit} OR NOT {is_merged}")
    return banners


def capture_banners(
    nodes: DataFrame,
    rules: RuleBook,
    limit: int | None = None,
    profiles: Mapping[str, ScanProfile] = SCAN_PROFILES,
) -> DataFrame:
    """Return the banners for each site and capture date, ranked from 1, with their titles and signatures."""
    split_groups = has_oversized_group(nodes, CAPTURE_KEYS)
    candidates = select_candidates(nodes, rules, split_groups, profiles)
    return with_title(
        merge_scans(candidates, list(profiles), split_groups, limit), rules
    )


def dedupe_snapshots(snapshots: DataFrame, rules: RuleBook) -> DataFrame:
    """Deduplicate stored banners by link and then by image within each site and day, and assign ``new_rank``."""
    order_by = [
        f"coalesce(nullif(banner_rank, 0), {UNRANKED})",
        "is_primary_hero IS NOT TRUE",
        "is_fallback IS TRUE",
        "coalesce(nanvl(confidence_score, NULL), 0) DESC",
        "banner_id",
    ]
    keyed = repartition_small_scan(snapshots, "banner_id").selectExpr(
        "*",
        f"{normalize_url('href', rules.terms('tracking'))} AS link",
        f"{strip_query(trim('img_url'))} AS image_key",
    )
    split_groups = has_oversized_group(snapshots, SITE_DAY_KEYS)
    return deduplicate_banners(
        repartition_by_site(keyed, SITE_DAY_KEYS, split_groups),
        SITE_DAY_KEYS,
        order_by,
        "banner_id",
        split_groups,
    )
