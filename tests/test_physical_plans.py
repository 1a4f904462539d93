"""Tests for the physical plan properties that the reports need in order to scale."""

from __future__ import annotations

import re
from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from marketloom import runtime
from marketloom.cli import REPORTS
from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import computed_once
from marketloom.jobs.daily_store import publish_sessions
from marketloom.operators.banners.capture import (
    SCAN_PROFILES,
    merge_scans,
    select_candidates,
)
from marketloom.operators.banners.changes import SnapshotIndex, match_snapshots
from marketloom.operators.combining import join_lookup
from marketloom.operators.ranking import top_per_group
from marketloom.operators.reviews import clusters
from marketloom.operators.traffic.sessions import SESSION_KEY, get_sessions_started_on
from marketloom.runtime import (
    checkpoint,
    materialize,
    session_setting,
    get_shared_folder,
    temporary_stages,
)
from marketloom.sources import schemas
from marketloom.sources.stores import cluster_by
from marketloom.sources.tables import read_events, session_table
from marketloom.streaming.logs import BucketedLog


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over the plan nodes whose name starts with ``node_prefix``."""

    def sum_subtree(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value()
            if plan.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(i)) for i in range(plan.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "name",
    [
        "session_channels",
        "metric_report",
        "category_view_trend",
        "campaign_buyers",
        "bundle_kpis",
        "market_review_conform",
        "review_labels",
        "daily_review_samples",
        "brand_mentions",
        "canonical_urls",
        "banner_keywords",
        "collection_health",
    ],
)
def test_no_cross_joins_or_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        get_physical_plan(REPORTS[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name", ["event_flatten", "review_labels", "forum_post_clean", "banner_themes"]
)
def test_row_level_reports_do_not_shuffle_tables_with_enough_input_splits(
    spark, small_dir, name, monkeypatch
):
    monkeypatch.setattr(runtime, "stored_bytes", lambda scan: 10**12)
    assert "Exchange" not in get_physical_plan(REPORTS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    ["event_flatten", "campaign_kpis", "review_sentence_scores", "brand_mentions"],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, small_dir, name):
    with session_setting(spark, "spark.sql.adaptive.enabled", False):
        code = get_physical_plan(REPORTS[name](spark, small_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_event_scan_prunes_unused_fields(spark, small_dir):
    [read_schema] = re.findall(
        "ReadSchema: .*", get_physical_plan(REPORTS["owned_sessions"](spark, small_dir))
    )
    assert "items" not in read_schema and "ecommerce" not in read_schema
    [read_schema] = re.findall(
        "ReadSchema: .*",
        get_physical_plan(REPORTS["item_daily_metrics"](spark, small_dir)),
    )
    assert "item_category" not in read_schema and "event_params" not in read_schema


def test_date_range_prunes_partitions(spark, shop, tmp_path):
    shop.events.filter("event_date > '2025-03-28'").write.partitionBy(
        "event_date"
    ).parquet(str(tmp_path / "events"))
    last_day_df = read_events(
        spark, str(tmp_path / "events"), DateRange.ending(date(2025, 3, 31), 1)
    )
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ >= 2025-03-31",
        get_physical_plan(last_day_df),
    )


def test_daily_session_lookup_prunes_session_table_partitions(spark, shop, tmp_path):
    publish_sessions(shop.events.filter("event_date > '2025-03-28'"), str(tmp_path))
    stored_sessions = session_table(spark, str(tmp_path)).read(schemas.SESSIONS)
    plan = get_physical_plan(
        get_sessions_started_on(shop.events, [date(2025, 3, 31)], stored_sessions)
    )
    assert (
        re.search(r"PartitionFilters: .*day#\d+ >= 2025-03-31", plan)
        and "web_events" not in plan
    )


def test_daily_session_lookup_without_session_table_shuffles_only_requested_day(shop):
    shuffled_rows = sum_plan_metric(
        get_sessions_started_on(shop.events, [date(2025, 3, 31)]),
        "Exchange",
        "shuffleRecordsWritten",
    )
    assert 0 < shuffled_rows < shop.sessions.count() / 5


def test_small_batch_lookup_avoids_full_scan_and_shuffle_of_bucketed_log(
    spark, tmp_path
):
    log = BucketedLog(spark, str(tmp_path), "parts", SESSION_KEY)
    for batch in range(4):
        ids_df = spark.range(10**6 * batch, 10**6 * (batch + 1), 50)
        log.write(ids_df.selectExpr("concat('device-', id) AS session_key"), batch)
    lookup_keys = materialize(
        spark.range(1).selectExpr(
            "explode(array('device-3000050', 'other-3000051')) AS session_key"
        )
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        matched_df = log.find(lookup_keys, "session_key string", before=4)
        assert sum_plan_metric(matched_df, "Scan", "numOutputRows") < 20_000
        assert sum_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten") < 10
    assert matched_df.collect() == [("device-3000050",)]


def test_banner_is_shuffled_once_to_match_both_adjacent_days(shop):
    matches = match_snapshots(
        shop.snapshots, shop.rules, SnapshotIndex.of(shop.snapshots)
    )
    assert (
        sum_plan_metric(matches, "Exchange", "shuffleRecordsWritten")
        == shop.snapshots.count()
    )


def test_materialized_candidates_are_shuffled_at_most_once_per_remaining_scan(shop):
    candidates = materialize(select_candidates(shop.page_nodes, shop.rules, False))
    scans = list(SCAN_PROFILES)
    max_shuffled_rows = sum(
        len(scans) - scans.index(row.scan)
        for row in candidates.select("scan").collect()
    )
    merged = merge_scans(candidates, scans, False, stored=True)
    assert (
        0
        < sum_plan_metric(merged, "Exchange", "shuffleRecordsWritten")
        <= max_shuffled_rows
    )


def test_kmeans_does_not_rescan_or_reshuffle_input_per_iteration(spark, monkeypatch):
    original_fit, plans = clusters.KMeans.fit, []
    monkeypatch.setattr(
        clusters.KMeans,
        "fit",
        lambda self, points: plans.append(get_physical_plan(points))
        or original_fit(self, points),
    )
    embedding = "transform(sequence(1, 16), n -> float(hash(id, n))) AS embedding"
    reviews = spark.range(60).selectExpr(
        "id AS row_id", "DATE'2025-03-31' AS day", "'long enough' AS text", embedding
    )
    assert clusters.find_clusters(reviews).skipped_because is None
    assert plans and not any(re.search("Exchange|Scan parquet", plan) for plan in plans)


def test_checkpoint_preserves_partitioning_and_order_and_is_deleted_on_context_exit(
    spark,
):
    partitioned_df = spark.range(50).repartition(4, "id").sortWithinPartitions("id")
    with temporary_stages():
        checkpointed_df = checkpoint(partitioned_df)
        assert (
            checkpointed_df.rdd.glom().collect() == partitioned_df.rdd.glom().collect()
        )
        checkpoint_dirs = set(Path(get_shared_folder(spark)).rglob("rdd-*"))
    assert (
        len(checkpoint_dirs - set(Path(get_shared_folder(spark)).rglob("rdd-*"))) == 1
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    scores = spark.range(100).selectExpr("id % 2 AS key", "id AS score")
    assert "3, Partial" in get_physical_plan(
        top_per_group(scores, ["key"], ["score DESC"], 3)
    )
    assert "TakeOrdered" in get_physical_plan(
        top_per_group(scores, [], ["score DESC"], 3)
    )


def test_filter_does_not_reevaluate_computed_once_column(spark):
    hashed_df = spark.range(9).selectExpr("sha1(string(id)) AS digest")
    assert (
        get_physical_plan(
            computed_once(hashed_df, "digest").filter("digest < 'a' OR digest > 'c'")
        ).count("sha1")
        == 1
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "md5(string(id))"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        joined = join_lookup(facts, facts.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined)


def test_skewed_day_is_written_by_multiple_tasks(spark):
    skewed_df = materialize(
        spark.range(3000).selectExpr("if(id % 10 = 0, id % 7, 99) AS day", "id")
    )
    tasks = (
        cluster_by(skewed_df, "day")
        .selectExpr("day", "spark_partition_id() AS task")
        .distinct()
        .collect()
    )
    assert (
        sum(row.day == 99 for row in tasks) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )
