"""Tests for banner capture on hand-written rows, and for the pipeline from captures to snapshots to change reports."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from marketloom.functions.dates import DateRange
from marketloom.functions.rules import Rule, RuleBook
from marketloom.jobs.banner_capture import publish_captures
from marketloom.jobs.banner_monitor import monitor_snapshots
from marketloom.jobs.banner_watch import BannerWatch
from marketloom.operators.banners import capture, changes, wording
from marketloom.operators.banners.activity import AlertThresholds
from marketloom.operators.banners.assets import index_assets
from marketloom.operators.banners.capture import ScanProfile
from marketloom.operators.banners.profiles import profile_sites
from marketloom.operators.banners.site_profiles import extract_heroes
from marketloom.operators.pages.landing import with_landing_texts
from marketloom.operators.pages.slides import extract_slides
from marketloom.plans import banners
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.snapshot_files import read_snapshots
from marketloom.sources.summary_store import SummaryStore
from tests.support.brute_force import EXPECTED, Tables
from tests.support.brute_force.tables import group_rows
from tests.support.comparing import (
    assert_same_rows,
    read_csv_records,
    list_data_files,
    read_json_records,
    collect_dicts,
    collect_tuples,
)

EMPTY_RULES = RuleBook({})
FIRST, SECOND = date(2025, 4, 1), date(2025, 4, 2)
FETCHED_AT = datetime(2025, 3, 31, tzinfo=timezone.utc)


def make_node(
    name: str, scan: str = "slider", site: str = "site", day: date = FIRST, **overrides
) -> dict:
    page_fields = {
        "capture_date": day,
        "brand_key": site,
        "page_url": f"https://{site}.example/",
        "scan": scan,
    }
    defaults = {
        "y": 0.0,
        "width": 1000.0,
        "height": 400.0,
        "href": name,
        "img": f"{name}.png",
        "txt": f"About {name}",
    }
    return page_fields | defaults | overrides


@pytest.fixture
def nodes(table):
    return lambda *rows: table(schemas.PAGE_NODES, *rows)


def test_link_of_banner_dropped_for_duplicate_image_still_counts_as_seen(table):
    rows = (
        {"snapshot_date": FIRST, "brand_key": "s", "href": link, "img_url": image}
        for link, image in ("ax", "bx", "by")
    )
    assert collect_tuples(
        capture.dedupe_snapshots(table(schemas.BANNER_SNAPSHOTS, *rows), EMPTY_RULES),
        "banner_id",
    ) == [(1,)]


def test_canonical_url_strips_fragment_and_preceding_space(nodes):
    assert (
        capture.with_canonical_urls(nodes(make_node("b #c")), EMPTY_RULES).first().link
        == "https://site.example/b"
    )


def test_site_at_limit_skips_fallback_scans_but_includes_sections(nodes):
    at_limit = [
        make_node("a"),
        make_node("b"),
        make_node("c", "broad"),
        make_node("d", "section"),
    ]
    below_limit = [
        make_node("e", site="short"),
        make_node("f", "broad", "short"),
        make_node("g", "generic", "short"),
    ]
    captured_df = capture.capture_banners(
        nodes(*at_limit, *below_limit), EMPTY_RULES, limit=2
    )
    assert collect_tuples(captured_df, "title", "banner_rank") == [
        ("About a", 1),
        ("About d", 2),
        ("About e", 1),
        ("About f", 2),
    ]


@pytest.mark.parametrize("split, limit", [(False, None), (True, None), (False, 2)])
def test_merge_scans_returns_same_rows_regardless_of_stored_flag(nodes, split, limit):
    nodes_df = nodes(
        *(make_node(name, "broad") for name in "ab"),
        make_node("b", img="other.png"),
        make_node("c", href=None, txt=None),
        make_node("d", "generic", href=None, img="c.png"),
        make_node("e", "section", brand_key=None),
        *[make_node("f", "section", node_id=99)] * 2,
    )
    candidates_df = materialize(capture.select_candidates(nodes_df, EMPTY_RULES, False))
    scans = ["slider", "broad", "generic"]
    stored_df, unstored_df = (
        capture.merge_scans(candidates_df, scans, split, limit, stored=flag)
        for flag in (True, False)
    )
    assert_same_rows(collect_dicts(stored_df), collect_dicts(unstored_df))


@pytest.mark.parametrize("rows_per_bucket", [1, 16, 50_000])
def test_match_snapshots_emits_each_match_once_for_any_bucket_size(
    table, monkeypatch, rows_per_bucket
):
    monkeypatch.setattr(changes, "ROWS_PER_BUCKET", rows_per_bucket)
    days = [date(2025, 4, day) for day in (1, 2, 4, 5, 6, 9)]
    daily_banners = (("a", 1), ("a", 1), ("a", 2), (None, 3))
    rows = (
        {"snapshot_date": day, "href": href, "banner_id": key}
        for day in days
        for href, key in daily_banners
    )
    snapshots_df = table(
        schemas.BANNER_SNAPSHOTS, *(banner | {"brand_key": "site"} for banner in rows)
    )
    index = changes.SnapshotIndex.of(snapshots_df)
    target_days = [*days[1:4], days[5]]
    matches_df = changes.match_snapshots(snapshots_df, EMPTY_RULES, index, target_days)
    daily_matches = [
        (1, 1, "link"),
        (1, 1, "link"),
        (2, 2, "link"),
        (3, None, "removed"),
        (None, 3, "added"),
    ]
    actual = matches_df.select(
        "snapshot_date", "previous_id", "current_id", "outcome"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (day, *match) for day in target_days for match in daily_matches
    )
    assert changes.match_snapshots(snapshots_df, EMPTY_RULES, index, []).isEmpty()


def test_scan_profiles_are_configurable(nodes):
    profiles = {"footer": ScanProfile("y > 100", ("-y",), 0.3)}
    nodes_df = nodes(
        make_node("a"),
        *(
            make_node(name, "footer", y=y)
            for name, y in (("b", 0.0), ("c", 200.0), ("d", 300.0))
        ),
    )
    candidates_df = capture.select_candidates(nodes_df, EMPTY_RULES, False, profiles)
    assert collect_tuples(candidates_df, "href", "place", "confidence") == [
        ("c", 2, 0.3),
        ("d", 1, 0.3),
    ]


def test_theme_matching_includes_ocr_text(table):
    df = table(f"{schemas.BANNER_SNAPSHOTS}, seen string", {"seen": "RAIN"})
    rules = RuleBook({"theme": [Rule("wet", "rain")]})
    assert [
        wording.with_themes(df, rules, column).first().themes
        for column in (None, "seen")
    ] == [[], ["wet"]]


def make_slides_html(*names: str, kind: str = "slide") -> str:
    return "".join(
        f'<li class="{kind}" data-box={n}><a href="{n}"><img src="{n}.png"></a></li>'
        for n in names
    )


@pytest.fixture
def heroes(table, nodes):
    def run_extraction(
        captures=(), profiles=(), pages=(), page_nodes=()
    ) -> dict[str, str]:
        capture_defaults = {"capture_date": FIRST, "page_url": "https://site.example/"}
        heroes_df = extract_heroes(
            table(schemas.HOME_CAPTURES, *(capture_defaults | row for row in captures)),
            table(
                schemas.SITE_PROFILES,
                *(
                    {"slide_class": "slide", "confidence": 0.9} | row
                    for row in profiles
                ),
            ),
            table(schemas.SITE_PAGES, *pages),
            nodes(*page_nodes),
            EMPTY_RULES,
        )
        by_site = group_rows(
            collect_dicts(heroes_df.orderBy("banner_rank")), "brand_key"
        )
        return {
            site: " ".join(hero["link"].split("/")[-1] for hero in rows)
            for (site,), rows in by_site.items()
        }

    return run_extraction


def test_extract_heroes_uses_latest_profile_and_top_two_containers_per_site(heroes):
    containers = {"small": ["no"], "large": ["c", "hidden", "d"], "lower": ["nor"]}
    html = "".join(
        f"<div data-box={box}><ul>{make_slides_html(*names, kind='pane')}</ul></div>"
        for box, names in containers.items()
    )
    root_html = (
        make_slides_html("b", kind="pane")
        + make_slides_html("copy", kind="pane twin")
        + make_slides_html("a", kind='pane" at="0')
    )
    geometry = {
        "small": (0.0, 10.0),
        "large": (50.0, 99.0),
        "lower": (60.0, 99.0),
        "hidden": (50.0, 0.0),
    }
    boxes = [
        {"ref": ref, "y": y, "width": 100.0, "height": height}
        for ref, (y, height) in geometry.items()
    ]
    selectors = {
        "root_class": "stage",
        "slide_class": "pane",
        "clone_class": "twin",
        "index_attr": "AT",
    }
    page = {
        "kind": "home",
        "url": "https://www.plain.example/",
        "fetched_at": FETCHED_AT,
        "html": make_slides_html(*"0123456789"),
    }
    assert heroes(
        captures=[
            {"brand_key": "own", "html": make_slides_html("earlier", kind="pane")},
            {
                "brand_key": "own",
                "html": f"{html}<div class=stage><ul>{root_html}</ul></div>",
                "boxes": boxes,
            },
        ],
        profiles=[
            {"brand_key": "own", "wanted": 0},
            {"brand_key": "own", "wanted": 0, **selectors},
        ],
        pages=[
            page,
            page
            | {
                "fetched_at": datetime(2025, 4, 5, tzinfo=timezone.utc),
                "html": make_slides_html("later"),
            },
        ],
        page_nodes=[make_node("more", "generic", "plain")],
    ) == {"own": "a b c d", "plain": "0 1 2 3 4 5 6 7 8 9 more"}


def test_fallback_scan_is_added_in_full_only_while_site_is_below_target(heroes):
    targets = {"full": 1, "short": 3, "hungry": 9}
    scans = {"b": "broad", "c": "broad", "d": "broad", "e": "generic", "f": "section"}
    home = {"html": make_slides_html("a", "b")}
    assert heroes(
        captures=[
            home | {"brand_key": site, "page_url": f"https://{site}.example/"}
            for site in targets
        ],
        profiles=[
            {
                "brand_key": key,
                "wanted": targets[key],
                "fallback_scans": ["section", "broad"],
            }
            for key in targets
        ],
        page_nodes=[
            make_node(name, scan, site)
            for site in targets
            for name, scan in scans.items()
        ],
    ) == {"full": "a b", "short": "a b c d", "hungry": "a b c d f"}


def test_slide_urls_preserve_parentheses_and_commas(table):
    cases = {
        """style="background-image: url( '/img/hero(1).jpg' )">""": "/img/hero(1).jpg",
        """style='background-image:url("/it&#39;s).jpg")'>""": "/it's).jpg",
        """style="background-image:url( /a(2).jpg ), url(b.jpg)">""": "/a(2).jpg",
        '><source srcset="//cdn.example/w_800,h_400/a.jpg 800w, b.jpg 2x">': "//cdn.example/w_800,h_400/a.jpg",
        '><img srcset=" a.jpg, b.jpg 2x">': "a.jpg",
    }
    page = {
        "kind": "home",
        "html": "".join(f"<div class=slide {markup}</div>" for markup in cases),
    }
    assert [
        row.image for row in extract_slides(table(schemas.SITE_PAGES, page)).collect()
    ] == list(cases.values())


def test_parses_pages_with_missing_body_or_invalid_character_references(table):
    # Synthetic test data, deliberately malformed.
    pages = [
        "<h1>Request refused</h1>",
        "request refused",
        f"<h1>Big &#{'9' * 5000}; sale</h1><![x",
    ]
    rules = RuleBook({"blocked_page": ["request refused"]})
    rows = with_landing_texts(
        table(schemas.SITE_PAGES, *({"html": html} for html in pages)), rules
    ).collect()
    assert [row.status for row in rows] == ["blocked", "blocked", "ok"] and rows[
        2
    ].title == "Big \ufffd sale"


def test_index_assets_uses_first_successful_download_and_sanitizes_file_name(nodes):
    common_fields = {
        "page_url": "https://site.example/",
        "img": "a.PNG?x",
        "site": "/산 & sea",
    }
    downloads = [b"", b"first", None, b"again"]
    nodes_df = nodes(
        *(
            make_node(str(i), img_data=data, **common_fields)
            for i, data in enumerate(downloads)
        )
    )
    file_name = (
        f"산_sea_2_{hashlib.sha1(b'https://site.example/a.PNG').hexdigest()[:10]}.png"
    )
    index_df = index_assets(capture.select_candidates(nodes_df, EMPTY_RULES, False))
    assert collect_tuples(index_df, "node_id", "status", "file_name") == [
        (1, "download_fail", ""),
        (2, "ok", file_name),
        (3, "cached", file_name),
        (4, "cached", file_name),
    ]


def test_banner_watch_stores_images_once_and_reruns_are_idempotent(
    spark, table, nodes, tmp_path
):
    watch = BannerWatch(spark, str(tmp_path), EMPTY_RULES)
    pages_df = table(schemas.SITE_PAGES)
    nodes_df = nodes(
        make_node("a", img_data=b"a"),
        make_node("b"),
        make_node("a", day=SECOND, img_data=b"later"),
    )
    assert watch.run_day(nodes_df, pages_df, FIRST).isEmpty()
    first_day_files = list_data_files(tmp_path / "history")
    for _ in range(2):
        assert collect_tuples(watch.run_day(nodes_df, pages_df, SECOND)) == [
            (SECOND, "site", 0, 1, 1, 2, SECOND, 1)
        ]
    assert first_day_files < list_data_files(tmp_path / "history")
    assert collect_tuples(spark.read.parquet(str(tmp_path / "assets")), "img_data") == [
        (b"a",)
    ]
    assert len(read_json_records(tmp_path / "reports" / str(SECOND) / "changes")) == 2


def test_hero_ranks_are_contiguous_and_links_are_unique(spark, awkward_dir):
    groups = group_rows(
        collect_dicts(banners.site_profile_hero_extract(spark, awkward_dir)),
        "capture_date",
        "brand_key",
    )
    assert groups
    for heroes in groups.values():
        links = [hero["link"] for hero in heroes if hero["link"]]
        assert sorted(hero["banner_rank"] for hero in heroes) == list(
            range(1, len(heroes) + 1)
        )
        assert len(links) == len(set(links))


def test_monitor_detects_changes_between_published_snapshots(
    spark, table, nodes, tmp_path
):
    landing_page = {
        "kind": "landing",
        "url": "https://site.example/a?utm_x=1",
        "fetched_at": FETCHED_AT,
        "html": "<h1>Sale</h1>",
    }
    pages_df = table(schemas.SITE_PAGES, landing_page)
    capture_dir = tmp_path / "captures"
    out_dir = tmp_path / "report"
    publish_captures(
        nodes(
            make_node("a"), make_node("b"), make_node("icon", site="bare", width=9.0)
        ),
        pages_df,
        EMPTY_RULES,
        str(capture_dir),
    )
    assert [
        row["brand_key"] for row in read_json_records(capture_dir / "empty_sites")
    ] == ["bare"]
    by_rank = {
        row["banner_rank"]: (row["is_primary_hero"], row["landing_title"])
        for row in read_csv_records(capture_dir)
    }
    assert by_rank == {"1": ("1", "Sale"), "2": ("0", "")}

    first_day_files = list_data_files(capture_dir / "snapshots")
    for caption in ("Draft", 'Now, "new" too'):
        publish_captures(
            nodes(make_node("a", day=SECOND, txt=caption, node_id=9)),
            pages_df,
            EMPTY_RULES,
            str(capture_dir),
        )
    assert first_day_files < list_data_files(capture_dir / "snapshots")

    ranking_df = monitor_snapshots(
        read_snapshots(spark, str(capture_dir)), EMPTY_RULES, str(out_dir), SECOND
    )
    assert collect_tuples(ranking_df, "brand_key", "added", "removed", "changed") == [
        ("site", 0, 1, 1)
    ]
    [changed] = (
        row
        for row in read_json_records(out_dir / "changes")
        if row["kind"] == "changed"
    )
    assert changed["differences"] == [
        {"field": "title", "previous": "About a", "current": 'Now, "new" too'}
    ]
    assert [
        read_json_records(out_dir / name)[0]["events"]
        for name in ("alerts", "ranking", "window_summary")
    ] == [2, 2, 2]
    assert {row["scope"] for row in read_json_records(out_dir / "health")} == {
        "brand",
        "all",
    }
    assert collect_tuples(SummaryStore(spark, str(out_dir)).read()) == [
        ("banner_changes", "site", 2, SECOND)
    ]


def test_profile_of_site_without_recent_changes_has_zero_event_delta(table):
    links = {date(2025, 3, 20): "old", date(2025, 3, 21): "new", FIRST: "new"}
    rows = (
        {"snapshot_date": day, "brand_key": "site", "href": link}
        for day, link in links.items()
    )
    profiles_df = profile_sites(
        table(schemas.BANNER_SNAPSHOTS, *rows), EMPTY_RULES, DateRange.ending(FIRST, 7)
    )
    assert collect_tuples(
        profiles_df, "events", "event_delta_pct", "recent_titles"
    ) == [(0, 0.0, [])]


def test_reports_apply_alert_thresholds_and_segment_filter(spark, small_dir):
    tables = Tables(small_dir)
    expected_alerts = [
        row
        for row in EXPECTED["change_alerts"](tables)
        if row["events"] >= 6 or row["changed"] >= 3
    ]
    alerts_df = banners.change_alerts(
        spark, small_dir, thresholds=AlertThresholds(events=6, changed=3)
    )
    assert [row.alerts for row in alerts_df.collect()] == [len(expected_alerts)] * len(
        expected_alerts
    )

    technical_brands = sorted(
        (row["brand_key"],)
        for row in EXPECTED["brand_profiles"](tables)
        if row["segment"] == "technical"
    )
    assert (
        collect_tuples(
            banners.brand_profiles(spark, small_dir, "technical"), "brand_key"
        )
        == technical_brands
    )
