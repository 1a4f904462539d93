"""Reference implementations of the JSON feed reports, and of the traffic digest built from its sections' SQL."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.plans import prices_sql, reviews_sql, traffic_sql
from tests.support.brute_force.tables import (
    SEOUL,
    Tables,
    group_rows,
    select_fields,
    squeeze,
    trim,
)
from tests.support.comparing import run_sql

LAST_DAY = date(2025, 3, 31)
KPIS = ("sessions", "orders", "revenue", "signups", "cvr")
TIME = r"\d{4}\.\d\d\.\d\d|\d{8}|\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"


def parse_json(text: str | None):
    try:
        return json.loads(text or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None


def at(value, path: str):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def filter_objects(values) -> list[dict]:
    return (
        [value for value in values if isinstance(value, dict)]
        if isinstance(values, list)
        else []
    )


def as_text(value) -> str | None:
    return str(value) if type(value) in (str, int) else None


def as_number(value) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(
        r"-?[0-9]{1,15}(\.[0-9]+)?", trim(value)
    ):
        return Decimal(trim(value))
    return Decimal(value) if type(value) in (int, Decimal) else None


def as_rating(value) -> int:
    rating = int(as_number(value) or 0)
    return rating if abs(rating) < 2**31 else 0


def as_timestamp(text: str | None) -> datetime | None:
    text = trim(text)
    if not re.fullmatch(TIME, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text[:10].replace(".", "-") + text[10:])
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=SEOUL)


def bodies(tables: Tables, feed: str) -> list[dict]:
    return [row for row in tables["stored_json"] if row["feed"] == feed]


def bundle_kpis(tables: Tables) -> list[dict]:
    latest_bundles = {}
    for row in sorted(
        bodies(tables, "digest"), key=lambda row: (row["fetched_at"], row["body_id"])
    ):
        match = re.fullmatch(
            r"([^/]+)/(daily/|weekly/END_)(\d{4}-\d\d-\d\d)\.json", row["file_name"]
        )
        if match and as_timestamp(match[3]):
            latest_bundles[
                match[1], match[2].split("/")[0], date.fromisoformat(match[3])
            ] = parse_json(row["body"])
    paths = {kpi: tables.terms("kpi_path", kpi) for kpi in KPIS}

    def extract_kpi(bundle, kpi):
        value = None
        for path in paths[kpi]:
            value = value or at(bundle, path)
        number = as_number(value.replace(",", "") if isinstance(value, str) else value)
        if number is None:
            return None
        if kpi == "cvr":
            return float(number / 100 if number > 1 else number)
        if kpi == "revenue":
            return (
                number.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
                if abs(number) < 10**16
                else None
            )
        return round(number) if abs(number) < 2**63 else None

    return [
        {"shop": shop, "mode": mode, "day": day}
        | {kpi: extract_kpi(bundle, kpi) for kpi in KPIS}
        for (shop, mode, day), bundle in latest_bundles.items()
    ]


def kpi_summary_job(tables: Tables) -> list[dict]:
    cards = []
    for history in group_rows(bundle_kpis(tables), "shop", "mode").values():
        by_day = {row["day"]: row for row in history}
        card = dict(by_day.get(LAST_DAY) or by_day[max(by_day)])
        for suffix, lag_days in (("wow", 7), ("yoy", 364)):
            for kpi in KPIS:
                current = card[kpi]
                prior = by_day.get(card["day"] - timedelta(lag_days), {}).get(kpi)
                if current is None or prior is None or (prior == 0 and kpi != "cvr"):
                    card[f"{kpi}_{suffix}"] = None
                else:
                    card[f"{kpi}_{suffix}"] = (
                        current - prior
                        if kpi == "cvr"
                        else float((current - prior) / prior)
                    )
        cards.append(
            card
            | {
                "revenue_text": (
                    "-" if card["revenue"] is None else f"₩{round(card['revenue']):,}"
                )
            }
        )
    return cards


def review_files_read(tables: Tables) -> list[dict]:
    reviews = []
    for row in bodies(tables, "export"):
        if row["file_name"].endswith(".jsonl"):
            entries = [parse_json(line) for line in (row["body"] or "").split("\n")]
        else:
            entries = parse_json(row["body"])
            if isinstance(entries, dict):
                raw_reviews = entries.get("reviews")
                entries = (
                    raw_reviews
                    if isinstance(raw_reviews, list) and raw_reviews
                    else entries.get("items")
                )
        for item_no, entry in enumerate(filter_objects(entries), 1):
            reviews.append(
                {
                    "body_id": row["body_id"],
                    "item_no": item_no,
                    "review_id": as_text(entry.get("id")),
                }
                | {
                    name: as_text(entry.get(name))
                    for name in ("source", "product_code", "created_at", "text")
                }
                | {"rating": as_rating(entry.get("rating"))}
            )
    return reviews


def widget_review_flatten(tables: Tables) -> list[dict]:
    catalog = {
        row["code"]: row for row in run_sql(prices_sql.CATALOG_LOAD, tables.data_dir)
    }
    reviews = []
    for row in bodies(tables, "widget"):
        for item_no, review in enumerate(
            filter_objects(at(parse_json(row["body"]), "reviews")), 1
        ):
            text_fields = {name: trim(as_text(value)) for name, value in review.items()}
            product_options, review_options = (
                {
                    trim(option.get("name")): trim(as_text(option.get("value")))
                    for option in filter_objects(review.get(name))
                }
                for name in ("product_options", "review_options")
            )
            catalog_entry = catalog.get(text_fields.get("product_code", "").upper(), {})
            rating = review["score"] if type(review.get("score")) is int else 0
            reviews.append(
                {
                    "body_id": row["body_id"],
                    "item_no": item_no,
                    "review_id": text_fields.get("id", ""),
                    "product_code": text_fields.get("product_code", ""),
                    "product_name": text_fields.get("product_name")
                    or catalog_entry.get("name_en", ""),
                    "product_url": text_fields.get("product_url")
                    or catalog_entry.get("product_url", ""),
                    "rating": rating,
                    "created_at": text_fields.get("created_at", ""),
                    "text": text_fields.get("filtered_message", ""),
                    "option_size": product_options.get("size")
                    or review_options.get("chosen size", ""),
                    "option_color": product_options.get("color", ""),
                    "fit_q": review_options.get("fit", ""),
                    "height": review_options.get("height", ""),
                    "weight": review_options.get("weight", ""),
                    "image_url": trim(at((review.get("images") or [None])[0], "url")),
                    "tags": ["low"] if rating <= 2 else ["pos"] if rating >= 4 else [],
                }
            )
    return reviews


def find_items(value, path=()) -> tuple[tuple, list[dict]]:
    if not isinstance(value, dict):
        return path, filter_objects(value)
    for key in ("reviews", "items", "content", "list", "results"):
        if isinstance(value.get(key), list):
            return (*path, key), filter_objects(value[key])
    nested_results = (
        find_items(value.get(key), (*path, key))
        for key in ("data", "result", "payload")
    )
    return next((result for result in nested_results if result[1]), (path, []))


def market_items(tables: Tables) -> list[dict]:
    parsed_bodies = [
        (row["body_id"], *find_items(parse_json(row["body"])))
        for row in bodies(tables, "market")
    ]
    return [
        {
            "body_id": body_id,
            "item_no": item_no,
            "found_at": ".".join(path),
            "fields": sorted(item),
            "item": item,
        }
        for body_id, path, items in parsed_bodies
        for item_no, item in enumerate(items, 1)
    ]


def market_review_conform(tables: Tables) -> list[dict]:
    fields = (
        "review_id",
        "product_code",
        "product_name",
        "created_at",
        "text",
        "option_size",
        "option_color",
    )
    paths = {name: tables.terms("market_path", name) for name in (*fields, "rating")}
    reviews = []
    for row in market_items(tables):
        candidates = {
            name: [at(row["item"], path) for path in paths[name]] for name in paths
        }
        values = {
            name: next(
                (v for v in candidates[name] if v not in (None, "", [], {})), None
            )
            for name in paths
        }
        review = {name: trim(as_text(values[name])) for name in fields} | {
            "text": squeeze(as_text(values["text"]))
        }
        if not review["option_size"] and not review["option_color"]:
            options = row["item"].get("options")
            if isinstance(options, list):
                pair = [option.get("name") for option in filter_objects(options)] + [
                    None,
                    None,
                ]
            else:
                pair = (
                    [options, None]
                    if isinstance(options, str)
                    else [at(options, "size"), at(options, "color")]
                )
            review["option_size"], review["option_color"] = (
                squeeze(as_text(value)) for value in pair[:2]
            )
        rating = as_rating(values["rating"])
        tags = (
            ["pos"] if rating >= 4 else ["neg", "low"] if rating and rating <= 2 else []
        )
        if review["review_id"] or review["product_name"] or review["text"]:
            reviews.append(
                select_fields(row, "body_id", "item_no")
                | review
                | {"rating": rating, "tags": tags}
            )
    return reviews


def review_merge_job(tables: Tables) -> list[dict]:
    rows = [row | {"origin": "archive"} for row in tables["product_reviews"]]
    rows += [
        row | {"origin": "fetched", "source": "Market"}
        for row in market_review_conform(tables)
    ]
    merged = {}
    for row in rows:
        review = {
            "source": trim(row["source"]) or "Unknown",
            "text": squeeze(row["text"]),
        }
        review |= {
            name: trim(row[name])
            for name in ("review_id", "product_code", "created_at")
        }
        dedup_key = (
            (review["source"], review["review_id"])
            if review["review_id"]
            else tuple(review.values())
        )
        attrs = {
            "rating": row["rating"] or 0,
            "created_ts": as_timestamp(row["created_at"]),
            "origin": row["origin"],
        }
        merged.setdefault(dedup_key, review | attrs | {"copies": 0})["copies"] += 1
    return list(merged.values())


def review_archive_job(tables: Tables) -> list[dict]:
    def get_product_url(row):
        candidates = (at(row["item"], path) for path in ("productUrl", "product.url"))
        return next(
            (url for url in candidates if url and isinstance(url, str)),
            "https://market.example/store",
        )

    cutoffs = [datetime(2025, 4, 1, hour, tzinfo=SEOUL) for hour in (3, 5)]
    run_by_body = {
        row["body_id"]: 1 + sum(row["fetched_at"] >= ts for ts in cutoffs)
        for row in tables["stored_json"]
    }
    product_urls = {
        (row["body_id"], row["item_no"]): get_product_url(row)
        for row in market_items(tables)
    }
    fetched = [
        row | {"source": "Official"}
        for row in widget_review_flatten(tables)
        if row["review_id"]
    ]
    for row in market_review_conform(tables):
        fetched.append(
            row
            | {
                "source": "Market",
                "product_url": product_urls[row["body_id"], row["item_no"]],
            }
        )
    rows = [
        row | {"run": run_by_body.get(row.get("body_id"), 0)}
        for row in tables["product_reviews"] + fetched
    ]
    archive = {}
    for row in sorted(rows, key=lambda row: row["run"]):
        review = {
            "source": trim(row["source"]) or "Unknown",
            "text": squeeze(row["text"]),
        }
        review |= {
            name: trim(row[name])
            for name in ("review_id", "product_code", "created_at")
        }
        dedup_key = (
            (review["source"], review["review_id"])
            if review["review_id"]
            else tuple(review.values())
        )
        for name in (
            "product_name",
            "product_url",
            "option_size",
            "option_color",
            "fit_q",
        ):
            review[name] = trim(row.get(name))
        tags = [tag for tag in row["tags"] or [] if tag is not None]
        archive.setdefault(
            dedup_key,
            review | {"rating": row["rating"] or 0, "tags": tags, "run": row["run"]},
        )
    indexed_rows = [
        review | {"row_id": row_id} for row_id, review in enumerate(archive.values())
    ]
    archive_table = pa.Table.from_pylist(
        indexed_rows, pq.read_schema(f"{tables.data_dir}/product_reviews.parquet")
    )
    labelled = run_sql(
        f"{reviews_sql.REVIEW_LABELS} ORDER BY row_id",
        tables.data_dir,
        product_reviews=archive_table,
    )
    return [
        review | select_fields(row, "label")
        for review, row in zip(archive.values(), labelled)
    ]


def review_backfill_job(tables: Tables) -> list[dict]:
    existing = run_sql(reviews_sql.REVIEW_NORMALIZE, tables.data_dir)
    seen_ids = {row["review_id"] for row in existing if row["source"] == "Official"}
    row_count = len(existing)
    fetched = [
        (row["review_id"], as_timestamp(row["created_at"]))
        for row in widget_review_flatten(tables)
    ]
    chunk_stats = []
    for offset in range(0, 90, 14):
        start = date(2025, 1, 1) + timedelta(offset)
        end = min(start + timedelta(13), LAST_DAY)
        ids = [
            key
            for key, ts in fetched
            if key and ts and start <= ts.astimezone(SEOUL).date() <= end
        ]
        new_ids = set(ids) - seen_ids
        seen_ids |= new_ids
        row_count += len(new_ids)
        counts = {
            "fetched": len(ids),
            "added": len(new_ids),
            "skipped": len(set(ids) - new_ids),
            "store_rows": row_count,
        }
        chunk_stats.append({"chunk_start": start, "chunk_end": end} | counts)
    return chunk_stats


def traffic_digest_job(tables: Tables) -> list[dict]:
    days = [
        LAST_DAY - timedelta(days_ago + lag_days)
        for days_ago in range(14)
        for lag_days in (0, 364)
    ]
    # Add a placeholder event per digest day so the product rankings cover every day without affecting any metric.
    padding_sql = " UNION ALL BY NAME ".join(
        f"SELECT DATE '{day}' AS event_date" for day in days
    )
    query_prefix = f"WITH web_events AS (SELECT * FROM main.web_events UNION ALL BY NAME {padding_sql}) SELECT * FROM "
    best_sellers, rising_products, search_terms = (
        sorted(
            run_sql(f"{query_prefix} ({sql})", tables.data_dir),
            key=lambda row: row["place"],
        )
        for sql in (
            traffic_sql.BEST_SELLERS,
            traffic_sql.RISING_PRODUCTS,
            traffic_sql.SEARCH_TERM_TRENDS,
        )
    )
    sessions = run_sql(traffic_sql.CLASSIFIED_SESSIONS, tables.data_dir)
    ledger = run_sql(traffic_sql.SPEND_LEDGER_JOB, tables.data_dir)
    signups = [
        event | {"day": event["event_date"]}
        for event in tables["web_events"]
        if event["event_name"] in ("signup", "signup_complete")
        and event["user_pseudo_id"] is not None
    ]

    def build_digest_row(day, mode, window_days):
        def filter_to_window(rows, lag_days=0):
            return [
                row
                for row in rows
                if 0 <= (day - row["day"]).days - lag_days < window_days
            ]

        def compute_session_growth(lag_days):
            baseline = len(filter_to_window(sessions, lag_days))
            return (
                (len(current_sessions) - baseline) / baseline
                if baseline
                else float(bool(current_sessions))
            )

        def filter_by_day_and_mode(rows):
            return [
                row
                for row in rows
                if (row["day"], row.get("mode", mode)) == (day, mode)
            ]

        current_sessions = filter_to_window(sessions)
        return {
            "day": day,
            "mode": mode,
            "sessions": len(current_sessions),
            "orders": sum(row["orders"] for row in current_sessions),
            "revenue": sum((row["revenue"] for row in current_sessions), Decimal()),
            "signups": len(
                {
                    (row["event_name"], row["user_pseudo_id"])
                    for row in filter_to_window(signups)
                }
            ),
            "sessions_wow": compute_session_growth(7),
            "sessions_yoy": compute_session_growth(364),
            "paid_sessions": sum(
                row["bucket"] == "Paid AD" for row in current_sessions
            ),
            "spend": sum((row["spend"] for row in filter_to_window(ledger)), Decimal()),
            "best_skus": [row["sku"] for row in filter_by_day_and_mode(best_sellers)],
            "rising_skus": [
                row["sku"]
                for row in filter_by_day_and_mode(rising_products)
                if row["basis"] == "quantity"
            ],
            "new_terms": [
                row["term"]
                for row in filter_by_day_and_mode(search_terms)
                if row["kind"] == "new"
            ],
        }

    return [
        build_digest_row(day, mode, n_days)
        for day in days
        for mode, n_days in (("daily", 1), ("weekly", 7))
    ]


REPORTS = (
    bundle_kpis,
    kpi_summary_job,
    review_files_read,
    widget_review_flatten,
    market_review_conform,
    review_merge_job,
    review_archive_job,
    review_backfill_job,
    traffic_digest_job,
)
