"""Review wording on hand-written rows, and what the review jobs store. All reviews here are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from marketloom.functions.dates import DateRange
from marketloom.functions.rules import Rule, RuleBook
from marketloom.jobs import review_archive, review_backfill
from marketloom.jobs.review_archive import ReviewArchive, AppendOnlyReviewTable
from marketloom.jobs.review_backfill import BackfillArchive, backfill_reviews
from marketloom.jobs.review_dashboard import publish_dashboard
from marketloom.jobs.review_merge import publish_merged_reviews, read_merged_reviews
from marketloom.operators.prices.catalog import load_catalog
from marketloom.operators.reviews import archive, keywords, wording
from marketloom.operators.reviews.archive import ReviewSearch
from marketloom.plans import reviews_sql
from marketloom.runtime import CHECKPOINT_SETTING
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable
from tests.support.brute_force import EXPECTED, Tables
from tests.support.comparing import (
    assert_same_rows,
    list_data_files,
    read_json_records,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.support.rows import DAY
from tests.test_physical_plans import sum_plan_metric

LAST_90_DAYS = DateRange.ending(DAY, 90)
MARKET_PATH_RULES = RuleBook(
    {
        "market_path": map(
            Rule, ("review_id", "product_name", "created_at"), ("id", "name", "at")
        )
    }
)


@pytest.fixture
def texts(table):
    return lambda *values: table(
        schemas.PRODUCT_REVIEWS, *({"text": value} for value in values)
    )


def test_suffixes_are_stripped_in_rule_order_regardless_of_length(texts):
    rng = random.Random(5)
    words = ["".join(rng.choices("ab1", k=rng.randint(1, 6))) for _ in range(300)]
    particles = ["ab", "bab", "b1a", "a", "aa", "x y"]
    endings = ["1b", "b", "1"]

    def stem(word):
        for suffixes in (particles, endings):
            word = next(
                (
                    word[: -len(suffix)]
                    for suffix in suffixes
                    if word.endswith(suffix) and len(word) - len(suffix) >= 2
                ),
                word,
            )
        return word

    tokenized = wording.with_tokens(
        texts(" ".join(words)), RuleBook({"particle": particles, "ending": endings})
    )
    assert tokenized.first().tokens == [
        stem(word) for word in words if len(word) >= 2 and not word.isdigit()
    ]


def test_negator_flips_seed_word_polarity(texts):
    rules = RuleBook({"pos": ["warm"], "neg": ["냄새"], "negator": ["없", "never"]})
    scored = wording.with_polarity(
        wording.with_tokens(
            texts("냄새 없어요", "WARM, never!", "warm warm", None), rules
        ),
        rules,
    )
    assert collect_tuples(scored, "row_id", "pos_score", "neg_score") == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 1, 0),
        (4, 0, 0),
    ]


def test_review_search_applies_every_filter(table):
    matching_row = {
        "source": "official",
        "created_at": "2025-03-31",
        "product_code": "P",
        "option_size": "M",
        "rating": 2,
    }
    matching_row["text"] = "On the TRAIL"
    mismatches = {
        "source": "market",
        "created_at": "20250330",
        "product_code": "Q",
        "option_size": "L",
        "rating": 3,
        "text": "",
    }
    reviews = table(
        schemas.PRODUCT_REVIEWS,
        matching_row,
        *(matching_row | {name: value} for name, value in mismatches.items()),
    )
    search = ReviewSearch("Official", DAY, "P", "M", low_rating=True, text="Trail")
    assert collect_tuples(
        archive.normalize_reviews(reviews).filter(search.condition()), "row_id"
    ) == [(1,)]


def test_backfill_resumes_after_stop_and_crash_without_duplicates(
    spark, shop, tmp_path, monkeypatch
):
    def run_backfill(**options):
        return collect_dicts(
            backfill_reviews(
                shop.stored_json,
                shop.reviews,
                shop.catalog,
                str(tmp_path),
                LAST_90_DAYS,
                **options,
            )
        )

    def simulate_crash(*args):
        raise OSError("made up for the test")

    assert len(run_backfill(max_chunks=2)) == 2
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(review_backfill, "write_record", simulate_crash)
        run_backfill(max_chunks=3, chunks_per_commit=3)
    log = run_backfill()
    assert_same_rows(log, EXPECTED["review_backfill_job"](Tables(shop.folder)))
    assert json.loads((tmp_path / "progress.json").read_text()) == {}
    assert (
        json.loads((tmp_path / "health.json").read_text())["added"]
        == sum(chunk["added"] for chunk in log)
        > 0
    )
    assert len(read_json_records(tmp_path / "snapshots")) == sum(
        chunk["added"] + chunk["skipped"] for chunk in log
    )

    assert {chunk["added"] for chunk in run_backfill(chunks_per_commit=7)} == {0}
    archive_df = BackfillArchive(spark, str(tmp_path)).read()
    assert (
        archive_df.count()
        == archive_df.select("row_id").distinct().count()
        == log[-1]["store_rows"]
    )


def test_backfill_crash_loses_only_current_chunk(shop, tmp_path, monkeypatch):
    monkeypatch.setattr(
        BackfillArchive,
        "append",
        Mock(side_effect=[None, OSError("made up for the test")]),
    )
    with pytest.raises(OSError):
        backfill_reviews(
            shop.stored_json, shop.reviews, shop.catalog, str(tmp_path), LAST_90_DAYS
        )
    assert len(json.loads((tmp_path / "progress.json").read_text())["done"]) == 1


def test_backfill_rejects_catalog_without_code_column(shop, tmp_path):
    with pytest.raises(ValueError, match="code"):
        backfill_reviews(
            shop.stored_json,
            shop.reviews,
            shop.catalog.drop("code"),
            str(tmp_path),
            LAST_90_DAYS,
        )


def test_merge_writes_reviews_newest_first_and_ignores_invalid_responses(
    table, shop, tmp_path
):
    timestamps = ["2025-03-31T08:00:00+09:00", "never", "2025-03-31T01:00:00Z"]
    base_df = table(
        schemas.PRODUCT_REVIEWS,
        *({"source": "Market", "review_id": ts, "created_at": ts} for ts in timestamps),
    )
    responses = table(
        schemas.STORED_JSON,
        {"feed": "market", "body": '{"error": "slow down"}'},
        {"feed": "market"},
    )
    publish_merged_reviews(base_df, responses, shop.rules, str(tmp_path))
    assert [row["created_at"] for row in read_json_records(tmp_path / "reviews")] == [
        timestamps[2],
        timestamps[0],
        "never",
    ]
    assert len(read_json_records(tmp_path / "marketplace_reviews")) == 3
    assert read_json_records(tmp_path / "source_counts") == [
        {"source": "Market", "reviews": 3, "added": 0}
    ]


def make_reviews_response(feed: str, *reviews: dict) -> dict:
    return {"feed": feed, "body": json.dumps({"reviews": reviews})}


def test_merged_reviews_accumulate_over_runs_and_feed_the_dashboard(
    spark, table, tmp_path
):
    base_df = table(
        schemas.PRODUCT_REVIEWS,
        {"row_id": 7, "source": "Official", "review_id": "o1", "tags": ["size"]},
    )

    def run_merge(review_id, product_name):
        response = make_reviews_response(
            "market", {"id": review_id, "name": product_name, "at": str(DAY)}
        )
        merged = publish_merged_reviews(
            base_df,
            table(schemas.STORED_JSON, response),
            MARKET_PATH_RULES,
            str(tmp_path),
        )
        return collect_tuples(merged, "row_id", "review_id", "product_name", "copies")

    run_merge("m1", "Tent")
    assert run_merge("m2", "Boot") == [
        (7, "o1", "", 1),
        (8, "m1", "Tent", 1),
        (9, "m2", "Boot", 1),
    ]
    files_before = list_data_files(tmp_path / "marketplace_reviews")
    assert run_merge("m2", "Renamed") == [
        (7, "o1", "", 1),
        (8, "m1", "Tent", 1),
        (9, "m2", "Boot", 1),
    ]
    assert list_data_files(tmp_path / "marketplace_reviews") == files_before
    published = publish_dashboard(
        read_merged_reviews(spark, str(tmp_path)),
        MARKET_PATH_RULES,
        str(tmp_path / "shown"),
        DAY,
    )
    assert collect_tuples(published, "review_id", "product_name") == [
        ("m1", "Tent"),
        ("m2", "Boot"),
    ]


def test_archive_keeps_first_occurrence_and_rerun_is_idempotent(spark, table, tmp_path):
    store = ReviewArchive(spark, str(tmp_path))
    catalog = load_catalog(table(schemas.PRODUCT_CATALOG))
    responses_by_run = {
        1: [
            make_reviews_response(
                "market", {"id": "1", "productUrl": 5, "product": {"url": " a"}}
            ),
            make_reviews_response("widget", {"id": 1}),
        ],
        2: [
            make_reviews_response(
                "market", {"id": "1", "productUrl": "edited"}, {"id": "2"}
            ),
            {"feed": "market", "body": "{cut"},
        ],
    }
    for run_id in (1, 2, 1):
        files_before = list_data_files(tmp_path / "archive")
        store.add_responses(
            run_id,
            table(schemas.STORED_JSON, *responses_by_run[run_id]),
            catalog,
            MARKET_PATH_RULES,
            "shop",
        )
    assert list_data_files(tmp_path / "archive") == files_before
    assert collect_tuples(
        store.read(), "row_id", "source", "review_id", "product_url", "run"
    ) == [
        (1, "Official", "1", "", 1),
        (2, "Market", "1", "a", 1),
        (3, "Market", "2", "shop", 2),
    ]
    assert sorted(
        row["product_url"]
        for row in read_json_records(tmp_path / "marketplace_reviews")
    ) == ["a", "shop"]
    assert [
        row["reviews"]
        for row in read_json_records(tmp_path / "source_counts" / "run=1")
    ] == [1, 1]


def test_append_only_table_assigns_row_ids_without_staging_full_rows(
    spark, table, tmp_path
):
    schema = "row_id bigint, source string, review_id string, product_code string, created_at string, text string"
    review_table = AppendOnlyReviewTable(spark, str(tmp_path), "shelf", "json", schema)
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.glob("stage-*/*.parquet"))
    for batch in (
        [("9", "a"), ("", "b")],
        [("", "c"), ("9", "edited"), ("", "b"), ("1", "d")],
    ):
        reviews = (
            {"source": "Market", "review_id": review_id, "text": text}
            for review_id, text in batch
        )
        review_table.add(table(schema, *reviews), "row_id")
    assert collect_tuples(review_table.read(), "row_id", "text") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]
    staged_files = set(checkpoint_dir.glob("stage-*/*.parquet")) - files_before
    assert staged_files and not any(
        "text" in pq.read_schema(path).names for path in staged_files
    )


def test_run_scans_full_archive_once_and_counts_edge_case_rows(
    spark, table, tmp_path, monkeypatch
):
    store = ReviewArchive(spark, str(tmp_path))
    catalog = load_catalog(table(schemas.PRODUCT_CATALOG))
    duplicates = [{"source": "Market", "review_id": "1", "row_id": 1}] * 2
    store.start_from(
        table(
            schemas.PRODUCT_REVIEWS,
            *duplicates,
            {},
            {},
            {"source": "Market", "text": "no id"},
        )
    )
    dataframe_cls, files_per_call = type(catalog), []

    def spy_on_input_files(target, name, arg_index):
        original = getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args: files_per_call.append(args[arg_index].inputFiles())
            or original(*args),
        )

    for spy_args in (
        (review_archive, "materialize", 0),
        (dataframe_cls, "first", 0),
        (StoredTable, "replace", 1),
    ):
        spy_on_input_files(*spy_args)
    responses = table(
        schemas.STORED_JSON,
        make_reviews_response("market", {"id": "1"}, {"id": "2"}),
        {"feed": "market"},
    )
    store.add_responses(2, responses, catalog, MARKET_PATH_RULES)
    # The two other scans of the archive are for the run's own marketplace reviews, and skip the files of earlier runs.
    assert (
        sum(any("/archive/" in file for file in files) for files in files_per_call)
        == 1 + 2
    )

    store.add_responses(1, responses, catalog, MARKET_PATH_RULES)
    store.add_responses(3, responses.limit(0), catalog, MARKET_PATH_RULES)
    expected = {0: (2, 2, 1), 1: (2, 0, 0), 2: (3, 1, 0), 3: (3, 0, 0)}
    for run_id, (market_total, market_added, unknown_added) in expected.items():
        rows = read_json_records(tmp_path / "source_counts" / f"run={run_id}")
        counts = sorted((row["source"], row["reviews"], row["added"]) for row in rows)
        assert counts == [
            ("Market", market_total, market_added),
            ("Unknown", 1, unknown_added),
        ]
    assert collect_tuples(store.read(), "row_id", "review_id", "run") == [
        (1, "1", 0),
        (2, "", 0),
        (3, "", 0),
        (4, "2", 2),
    ]


def test_dashboard_summary_sections_match_reference_sql(shop, tmp_path):
    published = publish_dashboard(shop.reviews, shop.rules, str(tmp_path), DAY)
    [summary] = read_json_records(tmp_path / "summary")
    assert (
        summary["totals"]["reviews"] == published.count()
        and summary["empty_reason"] is None
    )
    sql_by_section = {
        "stopwords": reviews_sql.NEUTRAL_STOPWORDS,
        "top_terms": reviews_sql.REVIEW_TOP_TERMS,
        "aspects": reviews_sql.COMPLAINT_ASPECTS,
        "keyword_graph": reviews_sql.KEYWORD_GRAPH,
        "highlights": reviews_sql.PRODUCT_HIGHLIGHTS,
        "daily_trend": f"SELECT * REPLACE (CAST(day AS TEXT) AS day) FROM ({reviews_sql.REVIEW_DAILY_TREND})",
    }
    for section, sql in sql_by_section.items():
        assert_same_rows(summary[section], run_sql(sql, shop.folder))
    evidence = run_sql(reviews_sql.KEYWORD_EVIDENCE, shop.folder)
    assert sorted(row["snippet"] for row in summary["evidence"]) == sorted(
        row["snippet"] for row in evidence
    )
    assert summary["topics"]["enabled"] and len(summary["clusters"]["groups"]) == 10
    assert_same_rows(
        read_json_records(tmp_path / "filters"),
        run_sql(reviews_sql.REVIEW_FACETS, shop.folder),
    )


def test_date_window_scan_skips_older_reviews_and_totals_count_edge_case_rows(
    table, tmp_path, monkeypatch
):
    stopwords_spy = Mock(wraps=keywords.learn_stopwords)
    monkeypatch.setattr(keywords, "learn_stopwords", stopwords_spy)
    timestamps = (
        "2025-01-01",
        "2024-12-31",
        "2020-01-01",
        "2025-04-01",
        "unreadable",
        None,
    )
    rows = [{"created_at": ts, "rating": 5, "text": "fine"} for ts in timestamps]
    rows += [{"row_id": 9, "created_at": "2025-03-31"}] * 2
    single_partition_df = table(schemas.PRODUCT_REVIEWS, *rows).coalesce(1)
    published = publish_dashboard(single_partition_df, RuleBook({}), str(tmp_path), DAY)
    assert collect_tuples(published, "row_id", "label") == [
        (1, "positive"),
        (9, "complaint"),
        (9, "complaint"),
    ]
    [summary] = read_json_records(tmp_path / "summary")
    expected_totals = {
        "reviews": 3,
        "complaints": 2,
        "positives": 1,
        "stored_reviews": 8,
        "unreadable_times": 2,
    }
    assert summary["totals"] == expected_totals and len(summary["daily_trend"]) == 3
    assert (
        sum_plan_metric(
            stopwords_spy.call_args.args[0].groupBy("label").count(),
            "Scan",
            "numOutputRows",
        )
        == 3
    )


def test_empty_dashboard_reports_reason(shop, tmp_path):
    assert publish_dashboard(
        shop.reviews, shop.rules, str(tmp_path), date(2020, 1, 1)
    ).isEmpty()
    [summary] = read_json_records(tmp_path / "summary")
    assert (
        "2020-01-01" in summary["empty_reason"]
        and summary["totals"]["unreadable_times"] > 0
    )
    assert all(
        "0 usable reviews" in summary[model]["reason"]
        for model in ("topics", "clusters")
    )


def test_dashboard_rejects_reviews_without_required_columns(shop, tmp_path):
    with pytest.raises(ValueError, match="rating"):
        publish_dashboard(shop.reviews.drop("rating"), shop.rules, str(tmp_path), DAY)
