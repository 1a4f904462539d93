"""Generate a small dataset of malformed records and edge cases.

All data is synthetic: the smallest shared tables are injected with corrupted values, key skew and duplicate rows,
then extended with hand-written rows that cover rare cases.
"""

from __future__ import annotations

import copy
import json
import random
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, skewed column in which about a third of the rows will share one value).
TABLES = {
    "web_events": (("event_date", "event_name", "event_timestamp"), "user_pseudo_id"),
    "product_catalog": ((), "code"),
    "sheet_rows": (("folder", "row_no", "source_file", "source_mtime"), None),
    "message_edits": ((), "day"),
    "product_reviews": ((), "product_code"),
    "stored_json": (("feed", "fetched_at", "file_name"), None),
    "forum_posts": (("platform",), "link"),
    "mall_offers": (("code", "fetched_at", "run_date"), "code"),
    "banner_snapshots": (("brand_key", "snapshot_date"), "brand_key"),
    "page_nodes": (("brand_key", "capture_date", "page_url", "scan"), "brand_key"),
    "site_pages": (("fetched_at", "kind", "url"), None),
    "site_profiles": (
        ("brand_key", "confidence", "slide_class", "wanted"),
        "brand_key",
    ),
    "home_captures": (("brand_key", "capture_date", "page_url"), "brand_key"),
}

NOON = datetime(2025, 3, 31, 3, tzinfo=timezone.utc)

TIMESTAMP_STRINGS = (
    "2025-03-31T15:00:00Z",
    "2025-03-31T14:59:59.999999Z",
    "2024-12-31T10:00:00-05:00",
    "2025-02-30",
    "20250229",
    "2025-03-01T24:00:00",
    "2025-03-01 10:00",
    "2025-3-1",
    "2025.03-01",
    "2025-03-01T10:00:00.1234567",
    "\t20250301\n",
)
REVIEW_TEXTS = (
    "Leak never, leaknever, warm not at all and light nope. #awful https://x.example/torn WWW.broken.example",
    "주머니가 10도 123 가방으로 포근하네요 이로 __ a1 ２３ é😀x",
    f"As expected, the zipper is sturdy。 {'A very warm and soft lining ' * 8}end! Short one. ",
    "too\xa0small but toosmall; please  add a re fund",
)
LINKS = (
    "../../../up/./x/../y/..",
    "?a=1&&b&utm_x=1&%75tm_y=2&UTM_z=3#top",
    "#only",
    "./",
    "..",
    "a b/ü?q=%zz%2&r=%FF+*~",
    "//cdn.example/p?clickid=1",
    "HTTP://Upper.example/A?=&a==b&PtRef",
    "/p&utm_a=1?",
    "mailto:x@y.example",
    "?é=😀",
)
FORUM_LINKS = (
    "https://cafe.example/app/cafes/70100/articles/5?menuid=&menuid=2#clubid=1",
    "https://cafe.example//Xapadoclub//7/",
    "https://cafe.example/xapadoclub/12x?articleid=",
    "https://cafe.example/app",
    "::not a link?clubid=70113",
    "https://cafe.example/?next=http://cafe.example/cafes/1/menus/2",
    "http://cafe.example/apple/1001",
)
REVIEW_ITEM = {"id": 7, "text": " so\xa0 warm ", "rating": " 4.9 "}
JSON_BODIES = (
    (
        "market",
        "a.json",
        json.dumps(
            {
                "data": {
                    "result": {
                        "payload": {"data": {"data": {"data": [REVIEW_ITEM, 3]}}}
                    }
                }
            }
        ),
    ),
    (
        "market",
        "b.json",
        json.dumps(
            {
                "data": {"items": [], "data": [REVIEW_ITEM]},
                "result": [1],
                "payload": {"list": [REVIEW_ITEM]},
            }
        ),
    ),
    (
        "market",
        "c.json",
        json.dumps(
            {
                "reviews": {"x": 1},
                "content": [{"id": 1.0, "productName": "x", "options": " L "}],
            }
        ),
    ),
    (
        "market",
        "d.json",
        json.dumps(
            [
                {
                    "id": 10**20,
                    "rating": -1.5,
                    "options": [None, {"name": "S"}, 2, {"name": 3}],
                }
            ]
        ),
    ),
    (
        "market",
        "e.json",
        json.dumps(
            [{"id": True, "text": "t", "rating": 10**12}, {"id": 0, "rating": True}, {}]
        ),
    ),
    (
        "market",
        "f.json",
        '{"list": [{"id": 1, "id": 2}], "list": [{"id": 3, "id": 4}]}',
    ),
    ("market", "escaped.json", r'{"d\u0061ta": {"\u0072esult": [{"id": 5}]}}'),
    ("market", "g.json", '[{"id": 1}] [{"id": 2}]'),
    ("export", "h.json", '{"reviews": [{"id": 1}]}, {"reviews": [{"id": 2}]}'),
    (
        "export",
        "i.jsonl",
        '{"id": 1, "rating": "1e1"}\r\n\n{"id": 2} junk\n[{"id": 3}]\nnull\n{"id": 4.5, "rating": 2e0}',
    ),
    (
        "export",
        "j.json",
        '{"reviews": {"id": 1}, "items": [{"id": "x", "text": {"a": 1}, "source": 5}]}',
    ),
    (
        "widget",
        "k.json",
        json.dumps(
            {
                "reviews": [
                    [],
                    {"id": " 9 ", "score": 4.5, "images": [None], "product_options": 3},
                ]
            }
        ),
    ),
    (
        "widget",
        "l.json",
        json.dumps(
            {"reviews": [{"review_options": [{"name": " fit ", "value": 5}, None]}]}
        ),
    ),
    (
        "digest",
        "z/daily/2025-03-31.json",
        '{"kpis": {"sessions": 2.5, "orders": "3.5", "revenue": 0.125, "cvr": true}}',
    ),
    (
        "digest",
        "z/daily/2025-03-24.json",
        '{"kpis": {"sessions": "0", "orders": [], "revenue": -1e3, "signups": 1e30}}',
    ),
    (
        "digest",
        "z/weekly/END_2025-04-02.json",
        '{"overall": {"current": {"sessions": 0, "cvr": " 1,0.5 "}}, "kpis": 5}',
    ),
    ("digest", "z/daily/2025-02-30.json", "{}"),
    ("digest", "y/z/daily/2025-03-31.json", "{}"),
)
PAGES = (
    (
        "article",
        '<DIV CLASS="content_box">a<3 b<!-- c -->d<p>&lt;e&gt;</span></DIV><i class=date>2025/2/30 9:05</i>',
    ),
    (
        "article",
        '<p id="post_content">one<p class="article_body">two</p></p><time datetime="2025-03-01 9:05"></time>',
    ),
    (
        "home",
        '<ul><li class="slide" data-index="99999999999"><a>x</a><a href="">y</a><li class=slide><p>inner</ul>',
    ),
    (
        "home",
        '<div class="slide" data-bg="data:x" data-index=" 07 "><b style="color:red"></b><img srcset="/a.png 2x">',
    ),
    (
        "landing",
        "<body><main><h1>'Big Sale'</h1><h2>BIG SALE</h2><h2>x</h2><p>Robot <b>check</b></main>2025.13.1 ~ 1.2",
    ),
    ("landing", "<p>2025-03-01 10h 부터 until 2025/2/3</p>"),
)
SHEETS = (
    (
        "spend",
        "REPORT_20250301.XLS",
        ["title"],
        [" da\nte ", "media", "cost", "cost"],
        ["2025-03-01 25:00:00", "x", "1"],
    ),
    (
        "spend",
        "x_report_250301.xlsx",
        ["date", "media", "cost"],
        ["2025/03/02", "Seekora", " -1,000.005 "],
        None,
    ),
    (
        "spend",
        "y_report_250301.xlsx",
        ["date", "media", "cost"],
        ["2025.03.02", "Seekora", "1" * 16],
        ["2025.03.03"],
    ),
    (
        "images",
        "odd.xlsx",
        ["a"],
        [None, None, "x.00", None, " HTTP://x "],
        [None, None, ".0", None, "http://y"],
    ),
    (
        "schedule",
        "plan.xlsx",
        [None, None, "no year", "3월 5일"],
        [None, None, "t", "x2025년3월5일"],
    ),
    (
        "schedule",
        "2025 plan.xlsx",
        [None, None, "NaN", "20250305"],
        [None, None, "u", "120250305 3 월 6 일"],
    ),
    (
        "photos",
        "p.csv",
        ["h"],
        ["(h62am0000001) (H62AM0000002)", "/DATA/product/x.jpg", "1"],
    ),
    ("targets", "t.xlsx", [" RETARGO ", "10.5"], ["pixagro", "1e2"]),
)

EXTRA_ROWS = {
    "product_reviews": [
        {
            "review_id": "r",
            "rating": rating,
            "created_at": timestamp,
            "text": text,
            "tags": [None, "req"],
        }
        for timestamp in TIMESTAMP_STRINGS
        for rating, text in zip((3, 3, 5, -1), REVIEW_TEXTS)
    ],
    "stored_json": [
        {"feed": feed, "file_name": name, "fetched_at": NOON, "body": body}
        for feed, name, body in JSON_BODIES
    ],
    "site_pages": [
        {"kind": kind, "url": "https://x.example/", "fetched_at": NOON, "html": html}
        for kind, html in PAGES
    ],
    "forum_posts": [
        {
            "platform": "cafe",
            "query_brand": "J9",
            "link": link,
            "title": "J9",
            "snippet": "&amp;lt; &lt;b&gt;j9 hike<>",
        }
        for link in FORUM_LINKS * 2
    ]
    + [
        {
            "platform": "board",
            "title": "j9",
            "comments": "😀 j9 😀\r\nJ90 only. j9😀😀",
            "article_time": NOON,
        }
    ],
    "page_nodes": [
        {
            "capture_date": date(2025, 4, 1),
            "brand_key": "odd",
            "page_url": page_url,
            "scan": "section",
        }
        | {
            "y": 0.0,
            "width": 500.0,
            "height": 100.0,
            "href": link,
            "img": link,
            "txt": "'\"",
            "alt": "a" * 18,
        }
        for link in LINKS
        for page_url in ("https://odd.example", "https://odd.example/a/b.html?x=1")
    ],
    "sheet_rows": [
        {
            "folder": folder,
            "source_file": name,
            "source_mtime": NOON,
            "row_no": row_no,
            "cells": cells,
        }
        for folder, name, *rows in SHEETS
        for row_no, cells in enumerate(rows, 1)
    ],
    "product_catalog": [
        {"code": " x ", "list_price": "1" * 19},
        {"code": "nAn"},
        {"code": "y", "name_en": " NAN "},
    ],
}


def write_corrupted_tables(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    """Write corrupted copies of the tables in ``source_dir`` to ``target_dir``."""
    rng = random.Random(seed)
    pq.write_table(
        pq.read_table(f"{source_dir}/rule_book.parquet"),
        target_dir / "rule_book.parquet",
    )
    for name, (non_null_columns, skew_column) in TABLES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        id_column, *data_columns = table.column_names
        rows = table.to_pylist()
        for row in rows:
            for column in data_columns:
                if column not in non_null_columns and rng.random() < 0.06:
                    row[column] = _corrupt(row[column], rng)
            if skew_column and rng.random() < 1 / 3:
                row[skew_column] = rows[0][skew_column]
        rows += copy.deepcopy(
            rng.sample(rows, len(rows) // 10) + EXTRA_ROWS.get(name, [])
        )
        for index, row in enumerate(rows):
            row[id_column] = index - 5
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: str, target_dir: Path) -> None:
    """Write schema-only copies of the tables, including ``rule_book``, to ``target_dir``."""
    for name in (*TABLES, "rule_book"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )


def _corrupt(value, rng: random.Random):
    if isinstance(value, str):
        padded = f"\N{IDEOGRAPHIC SPACE}\t{value}\xa0\n"
        return rng.choice(
            [
                None,
                "",
                " ",
                "nan",
                value.upper(),
                padded,
                f"{value} 😀'\\${{x}}",
                value[:-3],
            ]
        )
    if isinstance(value, float):
        return rng.choice([None, float("nan"), 0.0, -value])
    if isinstance(value, dict):
        return {
            key: _corrupt(field_value, rng) if rng.random() < 0.4 else field_value
            for key, field_value in value.items()
        }
    if isinstance(value, list) and value:
        return rng.choice(
            [None, [], [None, *value], value * 2, [_corrupt(value[0], rng), *value[1:]]]
        )
    if type(value) is int or hasattr(value, "quantize"):
        return rng.choice([None, value - value, -value])
    return None
