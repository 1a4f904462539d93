"""Merge fetched marketplace reviews into the archive.

Writes ``reviews`` (newest first) and ``source_counts``, and appends to ``marketplace_reviews``, all as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.rules import RuleBook
from marketloom.jobs.review_archive import WHOLE_REVIEWS, AppendOnlyReviewTable
from marketloom.operators.ranking import sort_columns
from marketloom.operators.reviews.archive import MARKET, merge_reviews
from marketloom.operators.reviews.feeds import (
    STORE_URL,
    extract_market_items,
    parse_market_reviews,
)
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import StoredTable, publish


def publish_merged_reviews(
    base_reviews: DataFrame,
    stored_json: DataFrame,
    rules: RuleBook,
    out_dir: str,
    marketplace_dir: str | None = None,
    store_url: str = STORE_URL,
) -> DataFrame:
    """Publish and return the deduplicated union of base, previously fetched and new reviews, as full records.

    Marketplace reviews accumulate in ``marketplace_dir``, which defaults to the output directory. Invalid responses
    are ignored and do not affect existing reviews.
    """
    spark = base_reviews.sparkSession
    marketplace_table = AppendOnlyReviewTable(
        spark, marketplace_dir or out_dir, "marketplace_reviews", "json", WHOLE_REVIEWS
    )
    fetched = parse_market_reviews(extract_market_items(stored_json), rules, store_url)
    merged = materialize(merge_reviews(base_reviews, marketplace_table.read(), fetched))
    newest_first = sort_columns(["created_ts DESC", "source", "review_id", "row_id"])
    counts = merged.groupBy("source").agg(
        *aliased_columns(reviews="count(*)", added="count_if(origin = 'fetched')")
    )
    run_concurrently(
        spark,
        lambda: publish(merged.orderBy(*newest_first), out_dir, "reviews"),
        lambda: marketplace_table.add(merged.filter(f"source = '{MARKET}'"), "row_id"),
        lambda: publish(counts, out_dir, "source_counts"),
    )
    return merged


def read_merged_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the published reviews with the schema the dashboard expects."""
    return StoredTable(spark, out_dir, "reviews", "json").read(WHOLE_REVIEWS)
