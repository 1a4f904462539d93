"""Count brand mentions in forum posts.

Writes ``rejected``, ``mentions``, ``activity`` and ``ranking`` as JSON under the output directory, and updates the
shared summary.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.rules import RuleBook
from marketloom.operators.forums import mentions, posts
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import publish
from marketloom.sources.summary_store import SummaryStore

REPORT_KEY = "brand_mentions"


def publish_mentions(
    forum_posts: DataFrame,
    rules: RuleBook,
    out_dir: str,
    cutoff_date: date | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    """Publish the mentions and return the brand ranking. Posts dated before ``cutoff_date`` are rejected."""
    spark = forum_posts.sparkSession
    screened_posts = materialize(posts.screen_posts(forum_posts, rules, cutoff_date))

    def publish_and_rank_mentions() -> DataFrame:
        accepted_posts = posts.get_accepted_posts(screened_posts)
        brand_hits = materialize(mentions.find_brand_hits(accepted_posts, rules))
        unique_mentions = materialize(mentions.deduplicate_mentions(brand_hits))
        ranking, *_ = run_concurrently(
            spark,
            lambda: materialize(
                mentions.rank_brands(brand_hits, unique_mentions, rules)
            ),
            lambda: publish(unique_mentions, out_dir, "mentions"),
            lambda: publish(
                mentions.aggregate_daily_activity(accepted_posts, unique_mentions),
                out_dir,
                "activity",
            ),
        )
        return ranking

    ranking, _ = run_concurrently(
        spark,
        publish_and_rank_mentions,
        lambda: publish_rejections(
            posts.flag_duplicates(posts.select_audit_columns(screened_posts)), out_dir
        ),
    )
    brand_totals = ranking.groupBy(*aliased_columns(metric="brand")).agg(
        *aliased_columns(value="sum(mentions)")
    )
    run_concurrently(
        spark,
        lambda: publish(ranking, out_dir, "ranking"),
        lambda: SummaryStore(spark, summary_dir or out_dir).update(
            REPORT_KEY, brand_totals
        ),
    )
    return ranking


def publish_rejections(screened_posts: DataFrame, out_dir: str) -> None:
    """Publish rejected posts with their rejection reasons, for tuning the allowlists and blocklists."""
    publish(posts.get_rejected_posts(screened_posts), out_dir, "rejected")
