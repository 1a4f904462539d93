"""Reports on forum mentions of the tracked brands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.html import FieldExtractor
from marketloom.jobs.brand_mentions import publish_mentions, publish_rejections
from marketloom.operators.forums import mentions, posts, sentiment
from marketloom.operators.pages.articles import extract_articles
from marketloom.runtime import materialize, new_staging_path
from marketloom.sources.stores import publish
from marketloom.sources.tables import ShopTables


def brand_mention_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish mentions, daily activity and rejected hits; return the brands ranked per platform."""
    shop = ShopTables(spark, data_dir)
    return publish_mentions(
        shop.forum_posts, shop.rules, out_dir or new_staging_path(spark, "mentions")
    )


def forum_post_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post as plain text with its timestamp, preferring fetched articles over search snippets."""
    return posts.clean_posts(ShopTables(spark, data_dir).forum_posts).select(
        "post_id",
        "platform",
        "title",
        "content",
        "comments",
        "community_name",
        "hollow",
        "posted_at",
    )


def forum_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the community, article and menu IDs from each post's URL."""
    keyed_df = posts.with_link_keys(ShopTables(spark, data_dir).forum_posts)
    return keyed_df.select(
        "post_id", "url", "cafe_id", "article_id", "menu_id", "community"
    )


def forum_admission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each post with 'ok' or its first rejection reason, and publish the rejected posts."""
    shop = ShopTables(spark, data_dir)
    audit_df = posts.flag_duplicates(
        materialize(
            posts.select_audit_columns(posts.screen_posts(shop.forum_posts, shop.rules))
        )
    )
    publish_rejections(audit_df, out_dir or new_staging_path(spark, "admission"))
    return audit_df.select("post_id", "platform", "reason")


def admission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and accepted search hits and rejections by reason, per result page, per brand query and overall."""
    shop = ShopTables(spark, data_dir)
    screened_df = posts.screen_posts(
        shop.forum_posts.filter(posts.IS_SEARCH_HIT), shop.rules
    )
    return posts.count_funnel(
        posts.flag_duplicates(
            materialize(posts.select_audit_columns(screened_df).drop("url", "preview"))
        )
    )


def brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated titles, sentences and comments that mention a tracked brand by any alias."""
    shop = ShopTables(spark, data_dir)
    return mentions.deduplicate_mentions(
        mentions.find_brand_hits(_get_admitted_posts(shop), shop.rules)
    )


def mention_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts, mentions, brands and communities per platform, with rolling totals over seven active dates."""
    return mentions.aggregate_daily_activity(
        *_get_posts_and_mentions(ShopTables(spark, data_dir))
    )


def community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post, mention and brand counts and the most mentioned brand for each community."""
    return mentions.aggregate_communities(
        *_get_posts_and_mentions(ShopTables(spark, data_dir))
    )


def mention_feed(
    spark: SparkSession, data_dir: str, community: str | None = None
) -> DataFrame:
    """Return the first 40 mentions per platform and brand, optionally filtered by ``community``."""
    return mentions.list_top_mentions(
        materialize(brand_mentions(spark, data_dir)), community
    )


def sentence_seed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence of the accepted posts with its keyword-based weak sentiment label."""
    shop = ShopTables(spark, data_dir)
    return sentiment.label_seed_sentences(_get_admitted_posts(shop), shop.rules)


def mention_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each mention's sentiment using one model per platform, and publish the counts per brand."""
    shop = ShopTables(spark, data_dir)
    accepted_df, mentions_df = _get_posts_and_mentions(shop)
    classified_df = sentiment.classify_mentions(
        materialize(mentions_df),
        sentiment.label_seed_sentences(accepted_df, shop.rules),
        shop.rules,
    )
    publish(
        sentiment.count_sentiments(classified_df),
        out_dir or new_staging_path(spark, "sentiment"),
        "tones",
    )
    return classified_df


def article_extract(
    spark: SparkSession,
    data_dir: str,
    picks: Mapping[str, FieldExtractor] | None = None,
) -> DataFrame:
    """Extract the title, community, timestamp, body and comments from the stored article pages."""
    return extract_articles(ShopTables(spark, data_dir).site_pages, picks)


def _get_admitted_posts(shop: ShopTables) -> DataFrame:
    return posts.get_accepted_posts(posts.screen_posts(shop.forum_posts, shop.rules))


def _get_posts_and_mentions(shop: ShopTables) -> tuple[DataFrame, DataFrame]:
    accepted_df = materialize(_get_admitted_posts(shop))
    return accepted_df, mentions.deduplicate_mentions(
        mentions.find_brand_hits(accepted_df, shop.rules)
    )
