"""Extract hero banners using per-site profiles: the carousel first, then broader scans until enough are found."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.defaults import TIME_ZONE
from marketloom.functions.dates import to_local_date
from marketloom.functions.expressions import (
    array_literal,
    computed_once,
    let,
    literal,
    aliased_columns,
)
from marketloom.functions.rules import RuleBook
from marketloom.functions.urls import url_host
from marketloom.operators.banners.capture import (
    CAPTURE_KEYS,
    SCAN_PROFILES,
    UNRANKED,
    deduplicate_banners,
    repartition_by_site,
    select_candidates,
    with_canonical_urls,
    with_title,
)
from marketloom.operators.banners.landing_cache import get_latest_fetches
from marketloom.operators.combining import join_lookup, union_all
from marketloom.operators.pages.slides import extract_profiled_slides
from marketloom.operators.ranking import (
    first_per_group,
    has_oversized_group,
    number_rows,
)
from marketloom.runtime import materialize

CAROUSEL = "carousel"
SLIDER_CLASSES = (
    "slider",
    "carousel",
    "carousel-inner",
    "swiper-wrapper",
    "slick-track",
)
HERO_CONTAINERS = 2

# SQL defaults for sites without a profile. ``wanted`` stays null, so no fallback scan is skipped.
DEFAULT_PROFILE = {
    "slide_class": "'slide'",
    "clone_class": "'clone'",
    "index_attr": "'data-index'",
    "confidence": literal(SCAN_PROFILES["slider"].confidence),
    "fallback_scans": array_literal(SCAN_PROFILES),
}

_CANDIDATE = (
    *CAPTURE_KEYS,
    "scan",
    "place",
    "link",
    "image_url",
    "image_key",
    "txt",
    "alt",
    "confidence",
)


def extract_heroes(
    captures: DataFrame,
    profiles: DataFrame,
    pages: DataFrame,
    nodes: DataFrame,
    rules: RuleBook,
    max_containers: int = HERO_CONTAINERS,
) -> DataFrame:
    """Return ranked hero banners per captured site and day, with the ``profile_id`` and ``scan`` that produced each.

    The site's latest profile defines how slides are parsed from its home page, which is the day's last rendered capture
    or, failing that, the latest stored page. The profile's fallback scans of ``nodes`` follow, narrowest first. A scan
    is included in full if fewer than ``wanted`` distinct banners were found before it, and skipped otherwise.
    """
    sites = materialize(
        _join_site_profiles(
            union_all(captures.select(*CAPTURE_KEYS), nodes.select(*CAPTURE_KEYS)),
            profiles,
        )
    )
    split = has_oversized_group(nodes, CAPTURE_KEYS)
    home_pages = _select_home_pages(captures, pages, nodes).join(
        sites, list(CAPTURE_KEYS)
    )
    allowed_scans = sites.selectExpr(
        *CAPTURE_KEYS, "explode(array_distinct(fallback_scans)) AS scan"
    )
    candidates = union_all(
        _extract_carousel_slides(home_pages, rules, max_containers).select(*_CANDIDATE),
        select_candidates(nodes, rules, split)
        .join(allowed_scans, [*CAPTURE_KEYS, "scan"], "left_semi")
        .select(*_CANDIDATE),
    )
    order = [
        f"array_position({array_literal([CAROUSEL, *SCAN_PROFILES])}, scan)",
        "place",
    ]
    deduplicated = materialize(
        deduplicate_banners(
            repartition_by_site(candidates, CAPTURE_KEYS, split),
            CAPTURE_KEYS,
            order,
            "struct(scan, place)",
            split,
        )
    )
    scans = (
        deduplicated.groupBy(*CAPTURE_KEYS, "scan")
        .agg(*aliased_columns(found_before="min(new_rank) - 1"))
        .join(sites, list(CAPTURE_KEYS))
    )
    selected_scans = scans.filter(
        f"scan = '{CAROUSEL}' OR wanted IS NULL OR found_before < wanted"
    )
    heroes = join_lookup(
        deduplicated,
        selected_scans.select(*CAPTURE_KEYS, "scan", "profile_id"),
        [*CAPTURE_KEYS, "scan"],
        "inner",
    )
    return with_title(heroes, rules).selectExpr(
        *CAPTURE_KEYS,
        "profile_id",
        "new_rank AS banner_rank",
        "scan",
        "title",
        "link",
        "image_url",
        "confidence",
        f"scan != '{CAROUSEL}' AS is_fallback",
        "new_rank = 1 AS is_primary",
    )


def _join_site_profiles(site_days: DataFrame, profiles: DataFrame) -> DataFrame:
    latest_profiles = first_per_group(profiles, ["brand_key"], ["profile_id DESC"])
    defaults = (
        f"if(profile_id IS NULL, {value}, {name}) AS {name}"
        for name, value in DEFAULT_PROFILE.items()
    )
    joined = site_days.distinct().join(latest_profiles, "brand_key", "left")
    return joined.selectExpr(
        *CAPTURE_KEYS, "profile_id", "root_class", "wanted", *defaults
    )


def _select_home_pages(
    captures: DataFrame, pages: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Select the last rendered page per site and day, or else the host's latest stored home page as of that day."""
    home_pages = pages.filter("kind = 'home' AND html IS NOT NULL")
    hosts = nodes.groupBy(*CAPTURE_KEYS).agg(
        *aliased_columns(host=url_host("min(page_url)"))
    )
    fetches = home_pages.select(
        "*",
        *aliased_columns(
            host=url_host("url"), capture_date=to_local_date("fetched_at", TIME_ZONE)
        ),
    )
    latest_fetches = hosts.join(
        get_latest_fetches(hosts, fetches, "host"), ["host", "capture_date"]
    )
    stored_pages = join_lookup(
        home_pages,
        latest_fetches.select(*CAPTURE_KEYS, "page_id"),
        ["page_id"],
        "inner",
    )
    versions = union_all(
        captures.filter("html IS NOT NULL"),
        stored_pages.selectExpr(*CAPTURE_KEYS, "url AS page_url", "html"),
    )
    return first_per_group(versions, CAPTURE_KEYS, ["capture_id DESC"])


def _box_metrics(ref: str) -> str:
    """Build an expression for the ``area`` and ``y`` of bounding box ``ref``; unmeasured values are null."""
    matching_box = f"get(filter(boxes, measured -> measured.ref = {ref}), 0)"
    return let(
        matching_box,
        lambda box: f"struct(nanvl({box}.width * {box}.height, NULL) AS area, nanvl({box}.y, NULL) AS y)",
    )


def _slide_container() -> str:
    """Build an expression for a slide's container: the nearest profile root, else ancestor with positive area, else parent."""
    is_root = "array_contains(above.classes, root_class) IS TRUE AS is_root"
    is_slider = (
        f"arrays_overlap(above.classes, {array_literal(SLIDER_CLASSES)}) AS is_slider"
    )
    ancestor_struct = f"struct(above.number, {is_root}, {is_slider}, {_box_metrics('above.box')} AS size)"

    def select_container(ancestors: str) -> str:
        candidates = (
            f"get(filter({ancestors}, one -> {predicate}), 0)"
            for predicate in ("one.is_root", "one.size.area > 0", "true")
        )
        return f"coalesce({', '.join(candidates)})"

    return let(f"transform(ancestors, above -> {ancestor_struct})", select_container)


def _extract_carousel_slides(
    home_pages: DataFrame, rules: RuleBook, max_containers: int
) -> DataFrame:
    """Extract visible slides with images from each page's top containers: roots first, then sliders, largest, topmost.

    Each window partition is bounded: it holds the slides of one page, which came from a single input row.
    """
    container_order = (
        "is_root DESC",
        "is_slider DESC",
        "size.area DESC",
        "size.y NULLS LAST",
        "number",
    )
    window = f"PARTITION BY {', '.join(CAPTURE_KEYS)} ORDER BY {', '.join(f'container.{term}' for term in container_order)}"
    slides = extract_profiled_slides(home_pages).withColumnsRenamed(
        {"image": "img", "caption": "txt"}
    )
    top_container_slides = (
        computed_once(with_canonical_urls(slides, rules), "image_url")
        .filter(f"image_url != '' AND ({_box_metrics('box')}.area <= 0) IS NOT TRUE")
        .selectExpr("* EXCEPT (ancestors, boxes)", f"{_slide_container()} AS container")
        .repartition(*CAPTURE_KEYS)
        .selectExpr("*", f"dense_rank() OVER ({window}) AS container_rank")
        .filter(f"container_rank <= {max_containers}")
    )
    order = ["container_rank", f"coalesce(slide_index, {UNRANKED})", "slide_no"]
    deduplicated = first_per_group(
        top_container_slides, [*CAPTURE_KEYS, "link", "image_key"], order
    )
    return number_rows(deduplicated, CAPTURE_KEYS, order, "place", split=False).select(
        "*", *aliased_columns(scan=literal(CAROUSEL))
    )
