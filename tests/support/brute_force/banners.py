"""Reference implementations of banner capture, matching and downstream reports, computed per site."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from datetime import date, datetime, time, timedelta
from fractions import Fraction
from itertools import pairwise
from urllib.parse import parse_qsl, urlencode, urljoin

from marketloom.plans import banners_sql
from tests.support.brute_force import pages
from tests.support.brute_force.tables import (
    SEOUL,
    Tables,
    deduplicate_by_key,
    group_rows,
    select_fields,
    squeeze,
    trim,
)
from tests.support.comparing import run_sql

LAST_DAY = date(2025, 3, 31)
KINDS = ("added", "removed", "changed")
CONFIDENCE = {"slider": 0.88, "broad": 0.72, "generic": 0.55, "section": 0.68}
SUBTYPES = {
    "image_changed": {"img_url", "img_signature"},
    "link_changed": {"href"},
    "landing_text_changed": {"landing_title", "landing_subtitle", "landing_summary"},
    "title_changed": {"title"},
    "date_changed": {"plan_start", "plan_end"},
    "rank_shift": {"banner_rank"},
    "extractor_changed": {
        "extract_source",
        "confidence_score",
        "is_fallback",
        "is_primary_hero",
    },
}


def resolve_url(value: str | None, page_url: str) -> str:
    value = trim(value)
    if value.startswith("//"):
        return f"https:{value}"
    if not value or re.match("[A-Za-z][A-Za-z0-9+.-]*:", value):
        return value
    # urljoin drops an empty query, which RFC 3986 keeps.
    return urljoin(page_url, value) + "?" * (value.find("?") == len(value) - 1)


def strip_tracking_params(link: str | None, tracking_params: list[str]) -> str:
    base_url, _, query = trim(link).partition("#")[0].partition("?")
    params = [
        param
        for param in parse_qsl(query, True)
        if not param[0].startswith("utm_") and param[0] not in tracking_params
    ]
    return f"{base_url}?{urlencode(params)}" if params else trim(base_url)


def bare(url: str | None) -> str:
    return re.split("[?#]", trim(url))[0]


def fill_missing(value, default):
    return default if value is None or value != value else value


def canonical_urls(tables: Tables) -> list[dict]:
    tracking_params = tables.terms("tracking")
    return [
        {
            "node_id": node["node_id"],
            "link": strip_tracking_params(
                resolve_url(node["href"], node["page_url"]), tracking_params
            ),
            "image_url": resolve_url(node["img"], node["page_url"]),
            "image_key": bare(resolve_url(node["img"], node["page_url"])),
        }
        for node in tables["page_nodes"]
    ]


def nodes_with_canonical_urls(tables: Tables) -> list[dict]:
    return [
        node | urls for node, urls in zip(tables["page_nodes"], canonical_urls(tables))
    ]


def image_fingerprints(tables: Tables) -> list[dict]:
    def compute_fingerprint(node):
        if node["img_data"]:
            return {
                "signature": hashlib.sha1(node["img_data"][:65536]).hexdigest()[:16],
                "basis": "content",
            }
        if node["image_key"]:
            return {
                "signature": hashlib.sha1(node["image_key"].encode()).hexdigest()[:10],
                "basis": "url",
            }
        return {"signature": "", "basis": "none"}

    return [
        {"node_id": n["node_id"], "img_bytes": len(n["img_data"] or b"")}
        | compute_fingerprint(n)
        for n in nodes_with_canonical_urls(tables)
    ]


def banner_candidates(tables: Tables) -> list[dict]:
    def sort_key(node):
        y, width, height = (
            fill_missing(node[name], float("nan")) for name in ("y", "width", "height")
        )
        is_slide = height > 160 and y < 1200 and "clone" not in (node["classes"] or [])
        is_eligible, key = {
            "slider": (
                is_slide and width > 420,
                (fill_missing(node["slide_index"], 9999), y),
            ),
            "broad": (
                is_slide and width > 400,
                (fill_missing(node["slide_index"], 9999), y),
            ),
            "generic": (width >= 403.2 and height >= 90 and -120 <= y <= 1600, (0,)),
            "section": (
                width >= 220 and height >= 90 and -120 <= y <= 6000,
                (y, -width * height),
            ),
        }.get(node["scan"], (False, None))
        return is_eligible and node["image_url"] and key

    return [
        select_fields(
            node, "node_id", "capture_date", "brand_key", "scan", "link", "image_url"
        )
        | {
            "place": rank,
            "confidence": CONFIDENCE[scan],
            "is_fallback": scan != "slider",
        }
        | {"is_primary": rank == 1 and scan in ("slider", "broad")}
        for (scan, *_), nodes in group_rows(
            filter(sort_key, nodes_with_canonical_urls(tables)),
            "scan",
            "capture_date",
            "brand_key",
        ).items()
        for rank, node in enumerate(
            deduplicate_by_key(
                sorted(nodes, key=sort_key), lambda n: (n["link"], n["image_key"])
            ),
            1,
        )
    ]


def deduplicate_banners(banners: list[dict]) -> list[dict]:
    sorted_banners = sorted(
        banners,
        key=lambda b: (
            b["rank"] or 9999,
            not b["is_primary"],
            b["is_fallback"],
            -b["confidence"],
        ),
    )
    unique_banners = deduplicate_by_key(
        deduplicate_by_key(sorted_banners, lambda b: b["link"]),
        lambda b: bare(b["image_url"]),
    )
    return [banner | {"rank": rank} for rank, banner in enumerate(unique_banners, 1)]


def banner_dedupe(tables: Tables) -> list[dict]:
    tracking_params = tables.terms("tracking")
    banners = [
        row
        | {
            "rank": row["banner_rank"],
            "is_primary": row["is_primary_hero"],
            "is_fallback": bool(row["is_fallback"]),
        }
        | {
            "confidence": fill_missing(row["confidence_score"], 0),
            "image_url": row["img_url"],
        }
        | {
            "link": strip_tracking_params(row["href"], tracking_params),
            "image_key": bare(row["img_url"]),
        }
        for row in tables["banner_snapshots"]
    ]
    return [
        select_fields(
            banner, "banner_id", "snapshot_date", "brand_key", "link", "image_key"
        )
        | {"new_rank": banner["rank"]}
        for site_banners in group_rows(banners, "snapshot_date", "brand_key").values()
        for banner in deduplicate_banners(site_banners)
    ]


def banner_capture_job(tables: Tables) -> list[dict]:
    select_title = pages.make_title_selector(tables)
    metadata_by_node = {
        node["node_id"]: {
            "title": select_title(node["txt"], node["alt"]) or "Main banner",
            "signature": fingerprint["signature"],
        }
        for node, fingerprint in zip(tables["page_nodes"], image_fingerprints(tables))
    }
    captured_rows = []
    for candidates in group_rows(
        banner_candidates(tables), "capture_date", "brand_key"
    ).values():
        site_banners = []
        for scan in CONFIDENCE:
            site_banners = deduplicate_banners(
                site_banners
                + [
                    row | {"rank": row["place"]}
                    for row in candidates
                    if row["scan"] == scan
                ]
            )
        for banner in site_banners:
            base_fields = select_fields(banner, *(banner.keys() - {"rank", "place"}))
            captured_rows.append(
                base_fields
                | metadata_by_node[banner["node_id"]]
                | {"banner_rank": banner["rank"]}
            )
    return captured_rows


def landing_cache_enrich(tables: Tables) -> list[dict]:
    tracking_params = tables.terms("tracking")
    landing_pages = [
        row | {"link": strip_tracking_params(row["url"], tracking_params)}
        for row in tables["site_pages"]
        if row["kind"] == "landing"
    ]
    for page, meta, period in zip(
        landing_pages, pages.landing_page_meta(tables), pages.promo_periods(tables)
    ):
        page["details"] = select_fields(period, "page_id", "plan_start", "plan_end")
        page["details"] |= {
            "landing_title": meta["title"],
            "landing_status": meta["status"],
        }

    def get_cache_entry(banner):
        run_at = datetime.combine(banner["capture_date"], time(9), SEOUL)
        cached_pages = [
            page
            for page in landing_pages
            if page["link"] == banner["link"] and page["fetched_at"] <= run_at
        ]
        if banner["banner_rank"] > 1 or not banner["link"] or not cached_pages:
            return {
                "state": (
                    "skipped"
                    if banner["banner_rank"] > 1
                    else "missing" if banner["link"] else "no_href"
                )
            }
        page = max(cached_pages, key=lambda page: (page["fetched_at"], page["page_id"]))
        return (
            {"state": "stale"}
            if run_at - page["fetched_at"] > timedelta(7)
            else {"state": "fresh"} | page["details"]
        )

    null_fields = dict.fromkeys(
        ("page_id", "landing_title", "landing_status", "plan_start", "plan_end")
    )
    return [
        select_fields(banner, "capture_date", "brand_key", "banner_rank", "link")
        | null_fields
        | get_cache_entry(banner)
        for banner in banner_capture_job(tables)
    ]


def match_greedily(left_rows: list[dict], right_rows: list[dict]) -> list[tuple]:
    """Greedily match presorted rows on their ``identities`` lists and return ``(left, right, level)`` tuples."""
    unmatched_rows, matches = list(right_rows), []
    for left in left_rows:
        candidates = (
            (right, level)
            for level, match_key in enumerate(left["identities"])
            for right in unmatched_rows
            if match_key and match_key == right["identities"][level]
        )
        right, level = next(candidates, (None, None))
        unmatched_rows = [row for row in unmatched_rows if row is not right]
        matches.append((left, right, level))
    return matches + [(None, right, None) for right in unmatched_rows]


def snapshots(tables: Tables) -> dict[int, dict]:
    tracking_params = tables.terms("tracking")
    return {
        row["banner_id"]: row
        | {"href": strip_tracking_params(row["href"], tracking_params)}
        for row in tables["banner_snapshots"]
    }


def dates(tables: Tables) -> list[date]:
    return sorted({row["snapshot_date"] for row in tables["banner_snapshots"]})


def rank_order(banner: dict) -> tuple:
    return fill_missing(banner["banner_rank"], 9999), banner["banner_id"]


def banner_matches(tables: Tables) -> list[dict]:
    def build_match_keys(row):
        name = squeeze(row["landing_title"] or row["title"]).lower()
        image = bare(row["img_url"]).lower()
        signature = trim(row["img_signature"]).lower()
        subtitle = squeeze(row["landing_subtitle"]).lower()
        return [
            row["href"],
            signature,
            name and image and (name, image),
            name,
            subtitle,
            image,
        ]

    key_names = ("link", "signature", "name_image", "name", "subtitle", "image")
    rows = [
        row | {"identities": build_match_keys(row)}
        for row in sorted(snapshots(tables).values(), key=rank_order)
    ]
    rows_by_snapshot = group_rows(rows, "snapshot_date", "brand_key")
    return [
        {"snapshot_date": current_date, "brand_key": site}
        | {
            "previous_id": left and left["banner_id"],
            "current_id": right and right["banner_id"],
        }
        | {
            "outcome": (
                key_names[level] if left and right else "removed" if left else "added"
            )
        }
        for previous_date, current_date in pairwise(dates(tables))
        for site in {row["brand_key"] for row in rows}
        for left, right, level in match_greedily(
            rows_by_snapshot[previous_date, site], rows_by_snapshot[current_date, site]
        )
    ]


def differences(before: dict | None, after: dict | None, names) -> dict:
    if not before or not after:
        return {"kind": "removed" if before else "added", "fields": []}
    changed_fields = [
        name
        for name in sorted(names)
        if fill_missing(before[name], "") != fill_missing(after[name], "")
    ]
    return {"kind": "changed" if changed_fields else None, "fields": changed_fields}


def banner_changes(tables: Tables) -> list[dict]:
    banners, changes = snapshots(tables), []
    for match in banner_matches(tables):
        before = banners.get(match["previous_id"])
        after = banners.get(match["current_id"])
        change = differences(
            before,
            after,
            (before or after).keys() - {"banner_id", "snapshot_date", "brand_key"},
        )
        subtypes = [
            name for name, fields in SUBTYPES.items() if fields & set(change["fields"])
        ]
        subtypes = subtypes or ["content_changed"] * bool(change["fields"])
        if change["kind"]:
            change |= {
                "subtypes": subtypes,
                "subtype": subtypes[0] if subtypes else None,
            }
            changes.append(
                select_fields(
                    match, "snapshot_date", "brand_key", "previous_id", "current_id"
                )
                | change
            )
    return changes


def banner_rank_diff(tables: Tables) -> list[dict]:
    slots = {
        (row["snapshot_date"], row["brand_key"], row["banner_rank"]): row
        for row in snapshots(tables).values()
    }
    compared_fields = (
        "title",
        "href",
        "img_url",
        "img_status",
        "plan_start",
        "plan_end",
    )
    diffs = [
        {"snapshot_date": current_date, "brand_key": site, "banner_rank": rank}
        | differences(
            slots.get((previous_date, site, rank)),
            slots.get((current_date, site, rank)),
            compared_fields,
        )
        for previous_date, current_date in pairwise(dates(tables))
        for site, rank in {
            slot[1:] for slot in slots if slot[0] in (previous_date, current_date)
        }
    ]
    return [diff for diff in diffs if diff["kind"]]


def count_changes_by_kind(changes: list[dict]) -> dict:
    return {
        kind: sum(change["kind"] == kind for change in changes) for kind in KINDS
    } | {"events": len(changes)}


def filter_to_window(
    rows: list[dict], days: int = 7, windows_ago: int = 0
) -> list[dict]:
    return [
        row
        for row in rows
        if (LAST_DAY - row["snapshot_date"]).days // days == windows_ago
    ]


def change_activity(tables: Tables) -> list[dict]:
    changes = banner_changes(tables)
    grouping_sets = {
        "brand_day": ("brand_key", "snapshot_date"),
        "brand": ("brand_key",),
        "day": ("snapshot_date",),
        "all": (),
    }
    return [
        {
            "level": level,
            "brand_key": None,
            "snapshot_date": None,
            **dict(zip(keys, values)),
        }
        | count_changes_by_kind(group)
        | {"brands": len({change["brand_key"] for change in group})}
        | {
            name: sum(name in change["subtypes"] for change in group)
            for name in (*SUBTYPES, "content_changed")
        }
        for level, keys in grouping_sets.items()
        for values, group in (
            group_rows(changes, *keys) if keys else {(): changes}
        ).items()
    ]


def stream_banner_changes(tables: Tables) -> list[dict]:
    return [
        {"snapshot_date": day, "brand_key": site, "alert": len(changes) >= 2}
        | count_changes_by_kind(changes)
        for (day, site), changes in group_rows(
            banner_changes(tables), "snapshot_date", "brand_key"
        ).items()
    ]


def change_alerts(tables: Tables) -> list[dict]:
    alerts = [
        row
        for row in filter_to_window(stream_banner_changes(tables))
        if row.pop("alert")
    ]
    alerts.sort(
        key=lambda row: (
            -row["changed"],
            -row["events"],
            row["brand_key"],
            row["snapshot_date"],
        )
    )
    return [
        row | {"place": rank, "alerts": len(alerts)}
        for rank, row in enumerate(alerts[:50], 1)
    ]


def compare_with_previous_window(changes: list[dict], days: int = 7) -> dict:
    def pct_change(after, before):
        return float(
            round(Fraction(100 * (after - before), before), 1)
            if before
            else 100 * bool(after)
        )

    current, previous = (
        count_changes_by_kind(filter_to_window(changes, days, windows_ago))
        for windows_ago in (0, 1)
    )
    daily_counts = Counter(
        change["snapshot_date"] for change in filter_to_window(changes, days)
    )
    return current | {
        "previous_events": previous["events"],
        "previous_changed": previous["changed"],
        "event_delta_pct": pct_change(current["events"], previous["events"]),
        "changed_delta_pct": pct_change(current["changed"], previous["changed"]),
        "busiest_day": max(sorted(daily_counts), key=daily_counts.get, default=None),
    }


def market_change_momentum(tables: Tables) -> list[dict]:
    changes = banner_changes(tables)
    return [
        {"first_day": LAST_DAY - timedelta(days - 1), "last_day": LAST_DAY}
        | {"sites": len(group_rows(filter_to_window(changes, days), "brand_key"))}
        | compare_with_previous_window(changes, days)
        for days in (1, 3, 7)
    ]


def banner_monitor_job(tables: Tables) -> list[dict]:
    changes_by_site = group_rows(banner_changes(tables), "brand_key")
    sites = [
        {"brand_key": site} | compare_with_previous_window(changes)
        for (site,), changes in changes_by_site.items()
        if filter_to_window(changes)
    ]
    sites.sort(key=lambda site: (-site["events"], -site["changed"], site["brand_key"]))
    return [site | {"place": rank} for rank, site in enumerate(sites, 1)]


def change_heatmap(tables: Tables) -> list[dict]:
    event_counts = Counter(
        (change["brand_key"], change["snapshot_date"])
        for change in banner_changes(tables)
    )
    days = dates(tables)[1:]
    cells = filter_to_window(
        [
            {
                "brand_key": site["brand_key"],
                "snapshot_date": day,
                "events": event_counts[site["brand_key"], day],
            }
            for site in banner_monitor_job(tables)[:10]
            for day in days
        ]
    )
    max_events = max((cell["events"] for cell in cells), default=0)
    return [
        cell
        | {
            "level": cell["events"]
            and max(1, round(Fraction(4 * cell["events"], max_events)))
        }
        for cell in cells
    ]


def build_title_history(titles: list[str]) -> list[str]:
    history = []
    for title in titles:
        if title not in history:
            history = [*history, title][-6:]
    return history


def step(change: dict, banners: dict[int, dict]) -> tuple:
    banner = banners[
        change["current_id" if change["kind"] == "added" else "previous_id"]
    ]
    return change["snapshot_date"], KINDS.index(change["kind"]), rank_order(banner)


def brand_profiles(tables: Tables) -> list[dict]:
    banners = snapshots(tables)
    changes_by_site = group_rows(filter_to_window(banner_changes(tables)), "brand_key")
    metrics_by_site = {site["brand_key"]: site for site in banner_monitor_job(tables)}
    segments = {
        rule["term"]: rule["label"] for rule in reversed(tables.rules("segment"))
    }
    themes = {
        row["banner_id"]: row["themes"]
        for row in run_sql(banners_sql.BANNER_THEMES, tables.data_dir)
    }
    keyword_rows = sorted(
        run_sql(banners_sql.BANNER_KEYWORDS, tables.data_dir),
        key=lambda row: row["place"],
    )
    keywords = group_rows(keyword_rows, "snapshot_date", "scope", "brand_key")

    def get_title(change):
        banner = banners[
            change["previous_id" if change["kind"] == "removed" else "current_id"]
        ]
        return (change["kind"] == "changed" and banner["landing_title"]) or banner[
            "title"
        ]

    profiles = []
    for (site,), site_banners in group_rows(banners.values(), "brand_key").items():
        titles = list(
            filter(
                None,
                map(
                    get_title,
                    sorted(
                        changes_by_site[site,], key=lambda change: step(change, banners)
                    ),
                ),
            )
        )
        latest_banners = [
            banner for banner in site_banners if banner["snapshot_date"] == LAST_DAY
        ]
        top_banner = min(
            latest_banners,
            key=lambda banner: fill_missing(banner["banner_rank"], float("inf")),
            default=None,
        )
        profiles.append(
            {"brand_key": site, "segment": segments.get(site, "other")}
            | select_fields(
                metrics_by_site.get(site, {"events": 0, "event_delta_pct": 0.0}),
                "events",
                "event_delta_pct",
            )
            | {
                "keywords": [
                    row["keyword"] for row in keywords[LAST_DAY, "brand", site]
                ]
            }
            | {"themes": themes[top_banner["banner_id"]] if top_banner else []}
            | {
                "recent_titles": build_title_history(titles),
                "last_title": titles[-1] if titles else "",
            }
        )
    return profiles


def banner_lifetimes(tables: Tables) -> list[dict]:
    banners = snapshots(tables)
    latest_date = max(dates(tables), default=None)
    matched_pairs = [
        match for match in banner_matches(tables) if match["outcome"] not in KINDS
    ]
    successors = {match["previous_id"]: match["current_id"] for match in matched_pairs}
    changed_ids = {
        change["current_id"]
        for change in banner_changes(tables)
        if change["kind"] == "changed"
    }
    lifetimes = []
    for first_id in banners.keys() - successors.values():
        chain = [first_id]
        while chain[-1] in successors:
            chain.append(successors[chain[-1]])
        first = banners[first_id]
        last = banners[chain[-1]]
        ranks = {banners[banner_id]["banner_rank"] for banner_id in chain} - {None}
        lifetimes.append(
            {
                "first_id": first_id,
                "last_id": chain[-1],
                "brand_key": first["brand_key"],
                "snapshots": len(chain),
            }
            | {"first_date": first["snapshot_date"], "last_date": last["snapshot_date"]}
            | {
                "edits": len(changed_ids & set(chain)),
                "best_rank": min(ranks, default=None),
            }
            | {"running": last["snapshot_date"] == latest_date}
        )
    return lifetimes


def banner_asset_index(tables: Tables) -> list[dict]:
    def sort_key(candidate):
        scan_index = list(CONFIDENCE).index(candidate["scan"])
        return (
            candidate["capture_date"],
            candidate["brand_key"],
            scan_index,
            candidate["place"],
        )

    downloads = {node["node_id"]: node["img_data"] for node in tables["page_nodes"]}
    file_names = {}
    index = []
    for candidate in sorted(banner_candidates(tables), key=sort_key):
        key = re.split("[?#]", candidate["image_url"])[0]
        status = (
            "cached"
            if key in file_names
            else "ok" if downloads[candidate["node_id"]] else "download_fail"
        )
        if status == "ok":
            stem = f"{candidate['brand_key']}_{candidate['place']}_{hashlib.sha1(key.encode()).hexdigest()[:10]}"
            extensions = [
                ext
                for ext in (".jpg", ".jpeg", ".png", ".webp")
                if ext in candidate["image_url"].lower()
            ]
            file_names[key] = (
                re.sub("[^A-Za-z0-9가-힣._-]+", "_", stem).strip("_")[:110]
                + [*extensions, ".jpg"][0]
            )
        index.append(
            {
                "node_id": candidate["node_id"],
                "image_key": key,
                "status": status,
                "file_name": file_names.get(key, ""),
            }
        )
    return index


def captured_snapshots(tables: Tables) -> list[dict]:
    statuses = {row["node_id"]: row["status"] for row in banner_asset_index(tables)}
    metadata_by_page = {
        page["page_id"]: page for page in pages.landing_page_meta(tables)
    }
    column_mapping = {
        "banner_id": "node_id",
        "snapshot_date": "capture_date",
        "href": "link",
        "img_url": "image_url",
    }
    column_mapping |= {
        "img_signature": "signature",
        "extract_source": "scan",
        "confidence_score": "confidence",
    }
    return [
        {
            target_column: banner[source_column]
            for target_column, source_column in column_mapping.items()
        }
        | select_fields(banner, "brand_key", "banner_rank", "title", "is_fallback")
        | {
            "is_primary_hero": banner["is_primary"],
            "img_status": statuses[banner["node_id"]],
        }
        | {
            f"landing_{name}": metadata_by_page.get(cache_entry["page_id"], {}).get(
                name
            )
            for name in ("title", "subtitle", "summary")
        }
        | {"landing_text_status": cache_entry["landing_status"] or cache_entry["state"]}
        | select_fields(cache_entry, "plan_start", "plan_end")
        for banner, cache_entry in zip(
            banner_capture_job(tables), landing_cache_enrich(tables)
        )
    ]


def banner_daily_job(tables: Tables) -> list[dict]:
    captured_rows = captured_snapshots(tables)
    days = {row["snapshot_date"] for row in captured_rows}
    retained_rows = [
        row for row in tables["banner_snapshots"] if row["snapshot_date"] not in days
    ]
    rekeyed_rows = [
        row | {"banner_id": 10**12 + row["banner_id"]} for row in captured_rows
    ]
    history = Tables(tables.data_dir, banner_snapshots=retained_rows + rekeyed_rows)
    banners, summaries = snapshots(history), []
    changes = sorted(banner_changes(history), key=lambda change: step(change, banners))
    for day in days:
        recent_changes = [
            change
            for change in changes
            if 0 <= (day - change["snapshot_date"]).days < 7
        ]
        for (site,), site_changes in group_rows(recent_changes, "brand_key").items():
            affected_banners = [
                banners[
                    change[
                        "previous_id" if change["kind"] == "removed" else "current_id"
                    ]
                ]
                for change in site_changes
            ]
            ranks = [
                banner["banner_rank"]
                for banner in affected_banners
                if banner["banner_rank"] is not None
            ]
            summaries.append(
                {
                    "capture_date": day,
                    "brand_key": site,
                    "week_events": len(site_changes),
                }
                | select_fields(
                    count_changes_by_kind(
                        [
                            change
                            for change in site_changes
                            if change["snapshot_date"] == day
                        ]
                    ),
                    *KINDS,
                )
                | {
                    "last_changed": site_changes[-1]["snapshot_date"],
                    "last_rank": ranks[-1] if ranks else None,
                }
            )
    return summaries


REPORTS = (
    banner_asset_index,
    banner_daily_job,
    canonical_urls,
    image_fingerprints,
    banner_candidates,
    banner_dedupe,
    banner_capture_job,
    landing_cache_enrich,
    banner_matches,
    banner_changes,
    banner_rank_diff,
    change_activity,
    stream_banner_changes,
    change_alerts,
    banner_monitor_job,
    market_change_momentum,
    change_heatmap,
    brand_profiles,
    banner_lifetimes,
)
