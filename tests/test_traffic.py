"""Tests for sessionization, channel and spend logic, and the outputs of the traffic jobs."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from marketloom.functions.dates import DateRange
from marketloom.functions.rules import Rule, RuleBook
from marketloom.jobs.daily_store import (
    DailyStore,
    publish_sessions,
    compute_daily_totals,
)
from marketloom.jobs.kpi_summary import publish_cards
from marketloom.jobs.spend_ledger import channel_spend, publish_ledger
from marketloom.jobs.traffic_digest import publish_digests, unpack_section
from marketloom.operators.periods import select_distinct_days
from marketloom.operators.traffic import channels, kpis, spend
from marketloom.operators.traffic.metric_report import report_metrics
from marketloom.operators.traffic.search import rank_search_terms
from marketloom.operators.traffic.sessions import (
    build_sessions,
    get_sessions_started_on,
    deduplicate_purchases,
)
from marketloom.plans import campaigns, campaigns_sql, traffic, traffic_sql
from marketloom.sources import schemas
from marketloom.sources.tables import SESSION_DIR_SETTING, read_events
from tests.support.comparing import (
    assert_same_rows,
    read_csv_records,
    list_data_files,
    read_json_records,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.support.rows import DAY, make_event, make_purchase, make_sheet

SPEND_RULES = RuleBook({"spend_medium": [Rule("search", "search")]})
SPEND_HEADER = ["date", "media", "cost"]


@pytest.fixture
def events(table):
    return lambda *rows: table(schemas.WEB_EVENTS, *rows)


def test_acquisition_fields_independently_use_first_non_null_value(events):
    events_df = events(
        make_event(at=2, source="s", medium="b"), make_event(at=1, medium="a")
    )
    assert collect_tuples(build_sessions(events_df), "source", "medium") == [("s", "a")]


def test_empty_collected_source_prevents_utm_fallback(events):
    events_df = events(
        make_event(utm_source="x") | {"collected_traffic_source": {"manual_source": ""}}
    )
    assert collect_tuples(build_sessions(events_df), "source") == [(None,)]


def test_duplicate_purchase_counts_as_one_order_but_inflates_revenue_unless_deduplicated(
    events,
):
    events_df = events(make_purchase("t", 10), make_purchase("t", 10), make_event())
    assert collect_tuples(build_sessions(events_df), "orders", "revenue") == [(1, 20)]
    assert collect_tuples(
        build_sessions(deduplicate_purchases(events_df)), "orders", "revenue", "events"
    ) == [(1, 10, 2)]


def test_multi_day_session_is_fully_attributed_to_start_date(events):
    earlier_day = DAY - timedelta(weeks=5)
    later_day = DAY + timedelta(weeks=5)
    events_df = events(
        make_event(day=earlier_day),
        make_event(),
        make_event(session=2),
        make_purchase("t", 5, session=2, day=later_day),
    )
    assert collect_tuples(
        get_sessions_started_on(events_df, [DAY]), "session_key", "events", "revenue"
    ) == [("device-2", 2, 5)]


def test_reports_can_read_materialized_sessions_instead_of_events(
    spark, small_dir, tmp_path
):
    traffic.session_facts(spark, small_dir, str(tmp_path))
    reader_spark = spark.newSession()
    reader_spark.conf.set(SESSION_DIR_SETTING, str(tmp_path))
    for build_report, sql in (
        (traffic.kpi_trend_index, traffic_sql.KPI_TREND_INDEX),
        (campaigns.campaign_kpis, campaigns_sql.CAMPAIGN_KPIS),
    ):
        assert_same_rows(
            collect_dicts(build_report(reader_spark, "a folder without events")),
            run_sql(sql, small_dir),
        )


def test_refunds_do_not_make_other_bucket_negative(events):
    refund = make_event("purchase") | {"ecommerce": {"purchase_revenue": Decimal(-5)}}
    daily_df = channels.aggregate_daily_traffic(
        build_sessions(events(refund)), RuleBook({})
    )
    comparison_df = channels.compare_channels(
        daily_df, select_distinct_days(daily_df)
    ).filter("mode = 'daily' AND sessions > 0")
    assert collect_tuples(comparison_df, "bucket", "revenue") == [
        ("Other", 0),
        ("Total", -5),
    ]


def test_visitor_with_both_signup_event_types_counts_twice(events):
    signups_df = kpis.count_signups_per_period(
        events(
            make_event("signup"), make_event("signup"), make_event("signup_complete")
        )
    )
    assert {row.signups for row in signups_df.collect()} == {2}


def test_search_baseline_excludes_days_without_term(events):
    baseline_events = [
        make_event("view_search_results", day=DAY - timedelta(5), search_term="tent")
    ] * 10
    events_df = events(
        *baseline_events, *[make_event("view_search_results", search_term="tent")] * 15
    )
    assert collect_tuples(rank_search_terms(events_df), "kind", "pct") == [
        ("new", None),
        ("rising", 50.0),
    ]


def test_metric_report_by_item_applies_date_range_filter_order_and_limit(events):
    events_df = events(
        make_event(day=DAY - timedelta(1), medium="cpc"),
        make_purchase("t1", 5, 7),
        make_purchase("t2", 1, 9),
        make_purchase("t3", 100, session=2),
    )
    report_df = report_metrics(
        events_df,
        ["item_id"],
        ["item_revenue", "transactions"],
        DateRange(DAY, DAY),
        {"medium": "cpc"},
        ["item_revenue DESC"],
        1,
    )
    assert collect_tuples(report_df) == [("item-1", 16, 2)]
    assert collect_tuples(
        report_metrics(events_df, [], ["sessions", "items_purchased"])
    ) == [(2, 5)]


@pytest.mark.parametrize(
    "arguments",
    [
        {"dimensions": ["colour"], "metrics": ["events"]},
        {"dimensions": ["day"], "metrics": ["luck"]},
        {"dimensions": ["day"], "metrics": ["events"], "filters": {"colour": "red"}},
        {"dimensions": ["day"], "metrics": ["events"], "order": ["users DESC"]},
    ],
)
def test_metric_report_rejects_unknown_fields(events, arguments):
    with pytest.raises(ValueError, match="Unknown"):
        report_metrics(events(), **arguments)


def test_read_events_raises_on_missing_required_columns(spark, events, tmp_path):
    events(make_event()).drop("event_params").write.parquet(str(tmp_path / "events"))
    with pytest.raises(ValueError, match="event_params"):
        read_events(spark, str(tmp_path / "events"))


def test_approximate_user_counts_match_exact_counts_within_tolerance(spark, medium_dir):
    exact_counts, approx_counts = (
        {
            (row["day"], row["span"], row["bucket"], row["sessions"]): row["users"]
            for row in rows
        }
        for rows in (
            run_sql(traffic_sql.EXACT_CHANNEL_USERS, medium_dir),
            collect_dicts(traffic.approx_channel_users(spark, medium_dir)),
        )
    )
    assert approx_counts == pytest.approx(exact_counts, rel=0.04, abs=1)


def test_digest_reuses_existing_bundles_and_recomputes_latest_partition(
    spark, shop, tmp_path
):
    def run_digest_job():
        return collect_tuples(
            publish_digests(
                shop.events, shop.sheets, shop.rules, str(tmp_path), DAY, day_count=2
            )
        )

    initial_rows = run_digest_job()
    initial_files = list_data_files(tmp_path / "bundles")
    assert run_digest_job() == initial_rows and len(initial_rows) == 8
    assert {
        file.parent.name
        for file in initial_files - list_data_files(tmp_path / "bundles")
    } == {f"day={DAY}"}

    bundles_df = spark.read.json(str(tmp_path / "bundles"))
    channels_df, paid_detail_df, kpis_df = (
        unpack_section(bundles_df, name) for name in ("channels", "paid_detail", "kpis")
    )
    report_columns = ("day", "mode", "sessions")
    assert collect_tuples(
        channels_df.filter("bucket = 'Paid AD'"), *report_columns
    ) == collect_tuples(paid_detail_df.filter("kind = 'total'"), *report_columns)
    sessions_kpi_df = kpis_df.filter("metric = 'sessions'").selectExpr(
        "day", "mode", "bigint(current_value)"
    )
    assert collect_tuples(
        channels_df.filter("bucket = 'Total'"), *report_columns
    ) == collect_tuples(sessions_kpi_df)

    section_queries = {
        "categories": (traffic_sql.CATEGORY_VIEW_TREND, "day"),
        "search_terms": (traffic_sql.SEARCH_TERM_TRENDS, "day"),
        "trend": (
            f"SELECT report_day, span, sessions, cvr_index FROM ({traffic_sql.KPI_TREND_INDEX})",
            "report_day",
        ),
    }
    latest_bundle_df = bundles_df.filter(f"day = '{DAY}' AND mode = 'weekly'")
    for name, (sql, date_column) in section_queries.items():
        expected = run_sql(
            f"SELECT * EXCLUDE ({date_column}) FROM ({sql}) WHERE {date_column} = DATE '{DAY}'",
            shop.folder,
        )
        assert_same_rows(
            collect_dicts(unpack_section(latest_bundle_df, name).select(*expected[0])),
            expected,
        )

    skus_without_images = {
        row.sku
        for row in unpack_section(bundles_df, "best_sellers")
        .filter("image_url IS NULL")
        .collect()
    }
    reported_skus = [
        record["sku"] for record in read_csv_records(tmp_path / "missing_images")
    ]
    assert reported_skus == sorted(reported_skus) and skus_without_images <= set(
        reported_skus
    )


def test_ledger_uses_latest_report_and_is_unchanged_by_invalid_batch(table, tmp_path):
    key_cells = ["2025-03-31", "Search"]
    older_report = make_sheet(
        "spend",
        "b_report_250330.xlsx",
        SPEND_HEADER,
        [*key_cells, "5"],
        [*key_cells, "5"],
        ["2025-03-30", "Search", "1"],
    )
    newer_report = make_sheet(
        "spend",
        "a_report_250331.xlsx",
        ["title"],
        SPEND_HEADER,
        [*key_cells, "7"],
        hour=9,
    )
    invalid_rows = [
        *make_sheet("spend", "~$report_250331.xlsx", SPEND_HEADER, [*key_cells, "9"]),
        *make_sheet("spend", "draft.xlsx", SPEND_HEADER),
        *make_sheet("spend", "c_report_250331.xlsx", [*key_cells, "9"]),
    ]
    for rows in ([*older_report, *newer_report, *invalid_rows], invalid_rows):
        ledger_df = publish_ledger(
            table(schemas.SHEET_ROWS, *rows), SPEND_RULES, str(tmp_path)
        )
        assert collect_tuples(ledger_df, "day", "spend") == [
            (date(2025, 3, 30), 1),
            (DAY, 7),
        ]
    assert {
        record["reason"] for record in read_csv_records(tmp_path / "skipped_files")
    } == {
        "lock_file",
        "not_a_report",
        "no_header",
    }
    assert collect_tuples(spend.aggregate_spend(ledger_df, DateRange(DAY, DAY))) == [
        ("search", 7)
    ]


def test_valid_report_without_known_media_clears_ledger(table, tmp_path):
    for media, expected_count in (("Search", 1), ("Radio", 0)):
        report = make_sheet(
            "spend", "report_250331.xlsx", SPEND_HEADER, ["2025-03-31", media, "5"]
        )
        assert (
            publish_ledger(
                table(schemas.SHEET_ROWS, *report), SPEND_RULES, str(tmp_path)
            ).count()
            == expected_count
        )
        assert len(read_csv_records(tmp_path / "ledger")) == expected_count


def test_dated_yearly_and_undated_manual_spend_applies_only_without_ledger(
    table, tmp_path
):
    csv_contents = {
        "dated": 'MEDIA, date ,year,cost\nMy Search,2025-01-02,1999,"1,000"\nsearch,2024.12.30,,-1\nsearch,,2025,9\n',
        "yearly": "Year,Channel,Budget\n2024, Radio ,20\n2025.0,radio,30\n,radio,9\n2025, ,9\n",
        "plain": "Spend,채널\n7,TV\n7,TV\nunknown,TV\n",
        "without amounts": "Channel,Clicks\nPrint,9\n",
    }
    (manual_dir := tmp_path / "manual").mkdir()
    for name, text in csv_contents.items():
        (manual_dir / f"{name}.csv").write_text(text, "utf-8")

    def collect_channel_spend(*rows):
        date_range = DateRange.ending(date(2025, 1, 2), 1)
        totals_df = channel_spend(
            table(schemas.SHEET_ROWS, *rows),
            SPEND_RULES,
            str(tmp_path),
            str(manual_dir),
            date_range,
        )
        return {(row.mode, row.channel): row.spend for row in totals_df.collect()}

    expected_daily = {
        ("daily", "search"): 1000,
        ("daily", "radio"): 30,
        ("daily", "tv"): 14,
    }
    assert collect_channel_spend() == expected_daily | {
        ("weekly", "search"): 999,
        ("weekly", "radio"): 20,
        ("weekly", "tv"): 14,
    }
    report = make_sheet(
        "spend", "report_250331.xlsx", SPEND_HEADER, ["2025-01-01", "Search", "5"]
    )
    assert (
        collect_channel_spend(*report)
        == collect_channel_spend()
        == {("weekly", "search"): 5}
    )


def test_kpi_cards_are_written_with_formatted_display_values(
    spark, table, shop, tmp_path
):
    fetch_metadata = {
        "feed": "digest",
        "fetched_at": datetime(2025, 4, 1, tzinfo=timezone.utc),
    }
    payloads = {
        "a/daily/2025-03-31.json": '{"kpis": {"sessions": "1,500", "revenue": 2500.5, "cvr": 3}}',
        "a/daily/2025-03-24.json": '{"overview": {"sessions": 1000, "cvr": 0.035}}',
        "a/weekly/END_2025-03-30.json": "{cut off",
    }
    stored_json_df = table(
        schemas.STORED_JSON,
        *(
            {"file_name": name, "body": body, **fetch_metadata}
            for name, body in payloads.items()
        ),
    )
    publish_cards(stored_json_df, shop.rules, str(tmp_path), DAY)
    assert [card["sessions"] for card in read_json_records(tmp_path / "cards")] == [
        1500,
        None,
    ]
    display_columns = (
        "sessions",
        "sessions_wow",
        "sessions_yoy",
        "revenue",
        "cvr",
        "cvr_wow",
    )
    assert {
        record["mode"]: [record[name] for name in display_columns]
        for record in read_csv_records(tmp_path / "cards_display")
    } == {
        "daily": ["1,500", "+50.0%", "-", "₩2,500", "3.00%", "-0.50%p"],
        "weekly": ["-"] * 6,
    }
    revenue_texts = collect_tuples(
        traffic.kpi_summary_job(spark, shop.folder), "shop", "mode", "revenue_text"
    )
    assert (
        collect_tuples(
            traffic.kpi_card_texts(spark, shop.folder), "shop", "mode", "revenue"
        )
        == revenue_texts
    )


def test_session_table_is_partitioned_by_day(events, tmp_path):
    publish_sessions(
        events(make_event(), make_event(session=2, day=date(2025, 3, 1))), str(tmp_path)
    )
    assert {file.parent.name for file in list_data_files(tmp_path)} == {
        "day=2025-03-01",
        f"day={DAY}",
    }


def test_refresh_overwrites_only_partitions_in_range_and_drops_empty_ones(
    spark, events, tmp_path
):
    historical_day = date(2025, 3, 1)
    previous_day = DAY - timedelta(1)
    store = DailyStore(spark, str(tmp_path))
    initial_events = [make_event(day=historical_day), make_event(session=2)]
    store.load(compute_daily_totals(events(*initial_events), "first"))
    historical_files = list_data_files(tmp_path / "days" / f"day={historical_day}")
    with_late_events_df = events(
        *initial_events,
        make_event(session=3, day=historical_day),
        make_event(session=2, day=previous_day),
    )
    refresh_range = DateRange(previous_day, DAY)
    for _ in range(2):
        store.refresh(
            compute_daily_totals(with_late_events_df, "second", refresh_range),
            refresh_range,
            overwrite=True,
        )
        assert collect_tuples(store.read(), "day", "run", "sessions") == [
            (historical_day, "first", 1),
            (previous_day, "second", 1),
        ]
    assert (
        list_data_files(tmp_path / "days" / f"day={historical_day}") == historical_files
    )
    assert json.loads((tmp_path / "manifest.json").read_text()) == {
        "available_days": [str(historical_day), str(previous_day)]
    }
