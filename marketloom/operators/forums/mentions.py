"""Extract and aggregate mentions of tracked brands in accepted forum posts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    array_literal,
    computed_once,
    is_in,
    literal,
    aliased_columns,
)
from marketloom.functions.rules import RuleBook, all_matching_labels
from marketloom.functions.text import WHITESPACE_CHAR_CLASS, extract_all
from marketloom.operators.combining import union_all
from marketloom.operators.ranking import first_per_group, top_per_group

ORIGINS = ("title", "content", "comment", "boosted")
MENTION_KEY = ("platform", "brand", "url", "text", "origin")
BRAND_KEY = ("platform", "brand")

MIN_TITLE_LENGTH = 4
MIN_SENTENCE_LENGTH = 6
ACTIVITY_DATES = 7


def split_sentences(
    posts: DataFrame, min_length: int, keep_cols: list[str]
) -> DataFrame:
    """Return one row, with ``keep_cols``, per non-empty title and per sentence of ``min_length`` or more characters."""
    # Match from a sentence's first to last non-whitespace character, so one regex trims it and checks its length.
    boundary_char = f"[^.!?{WHITESPACE_CHAR_CLASS}]"
    sentence_pattern = f"{boundary_char}[^.!?\\n]{{{min_length - 2},}}{boundary_char}"
    sentences_by_origin = f"""map(
        'title', array_remove(array(title), ''),
        'content', {extract_all('content', sentence_pattern)},
        'comment', {extract_all('comments', sentence_pattern)})"""
    return (
        posts.selectExpr(
            *keep_cols, f"explode({sentences_by_origin}) AS (origin, sentences)"
        )
        .selectExpr(
            *keep_cols, "origin", "posexplode(sentences) AS (position, sentence)"
        )
        .selectExpr(*keep_cols, "origin", "position + 1 AS sentence_no", "sentence")
    )


def find_brand_hits(posts: DataFrame, rules: RuleBook) -> DataFrame:
    """Return one row per brand matched in each title or sentence of the accepted ``posts``, including duplicates.

    A comment match is emitted again with origin 'boosted' when the title matches the same brand.
    """
    post_cols = ["post_id", "platform", "url", "community", "day"]
    tagged_posts = posts.selectExpr("*", "lower(title) AS lowered").selectExpr(
        "* EXCEPT (lowered)",
        f"{all_matching_labels(rules['brand'], 'lowered')} AS title_brands",
    )
    origins = "if(origin = 'comment' AND array_contains(title_brands, brand), array(origin, 'boosted'), array(origin))"
    return (
        split_sentences(tagged_posts, MIN_SENTENCE_LENGTH, [*post_cols, "title_brands"])
        .selectExpr("*", "lower(sentence) AS lowered")
        .selectExpr(
            "*",
            f"if(origin = 'title', title_brands, {all_matching_labels(rules['brand'], 'lowered')}) AS brands",
        )
        .transform(computed_once, "brands")
        .selectExpr("*", "explode(brands) AS brand")
        .selectExpr(
            *post_cols, "brand", "sentence AS text", f"explode({origins}) AS origin"
        )
    )


def deduplicate_mentions(brand_hits: DataFrame) -> DataFrame:
    """Deduplicate hits on ``MENTION_KEY``, keeping the lowest ``post_id``. Very short titles are excluded."""
    valid_hits = brand_hits.filter(f"length(text) >= {MIN_TITLE_LENGTH}")
    return first_per_group(valid_hits, MENTION_KEY, ["post_id"]).select(
        *MENTION_KEY, "post_id", "community", "day"
    )


def rank_brands(
    brand_hits: DataFrame, mentions: DataFrame, rules: RuleBook
) -> DataFrame:
    """Rank brands per platform by mention and post counts, with the shop's own brand first.

    Each window partition is bounded by the number of brands in ``rules``.
    """
    post_counts = brand_hits.groupBy(*BRAND_KEY).agg(
        *aliased_columns(
            posts="count(DISTINCT post_id)", title_hits="count_if(origin = 'title')"
        )
    )
    mention_counts = mentions.groupBy(*BRAND_KEY).agg(
        *aliased_columns(
            mentions="count(*)",
            comment_mentions="count_if(origin IN ('comment', 'boosted'))",
        )
    )
    order_by = f"{is_in('brand', rules.by_label('own_brand'))} DESC, mentions DESC, posts DESC, brand"
    return (
        post_counts.join(mention_counts, list(BRAND_KEY), "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY platform ORDER BY {order_by}) AS place",
        )
    )


def aggregate_daily_activity(posts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count posts, mentions, brands and communities per platform and day.

    Rolling totals cover the last ``ACTIVITY_DATES`` dates that have data.
    """
    counts = union_all(
        posts.groupBy("platform", "day").agg(*aliased_columns(posts="count(*)")),
        mentions.groupBy("platform", "day", "brand", "community").agg(
            *aliased_columns(mentions="count(*)")
        ),
    )
    window = (
        f"OVER (PARTITION BY platform ORDER BY day ROWS {ACTIVITY_DATES - 1} PRECEDING)"
    )
    return (
        counts.filter("day IS NOT NULL")
        .groupBy("platform", "day")
        .agg(
            *aliased_columns(
                posts="sum(posts)",
                mentions="coalesce(sum(mentions), 0)",
                brands="count(DISTINCT brand)",
                communities="count(DISTINCT if(community = '', NULL, community))",
            )
        )
        .selectExpr(
            "*",
            f"sum(posts) {window} AS week_posts",
            f"sum(mentions) {window} AS week_mentions",
        )
    )


def aggregate_communities(posts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return post, mention and brand counts and the most mentioned brand per platform and community."""
    brand_counts = mentions.groupBy("platform", "community", "brand").agg(
        *aliased_columns(mentions="count(*)")
    )
    agg_exprs = aliased_columns(
        posts="sum(posts)",
        mentions="coalesce(sum(mentions), 0)",
        brands="count(brand)",
        top_brand="min(if(brand IS NULL, NULL, struct(-mentions, brand))).brand",
    )
    post_counts = posts.groupBy("platform", "community").agg(
        *aliased_columns(posts="count(*)")
    )
    return (
        union_all(post_counts, brand_counts)
        .groupBy("platform", "community")
        .agg(*agg_exprs)
    )


def list_top_mentions(
    mentions: DataFrame, community: str | None = None, k: int = 40
) -> DataFrame:
    """Return the first ``k`` mentions per platform and brand. The ``community`` filter is applied after ranking."""
    order_by = ["post_id", f"array_position({array_literal(ORIGINS)}, origin)", "text"]
    mention_counts = mentions.groupBy(*BRAND_KEY).agg(
        *aliased_columns(mentions="count(*)")
    )
    top_mentions = (
        top_per_group(mentions, BRAND_KEY, order_by, k)
        .join(mention_counts, list(BRAND_KEY))
        .select(
            *BRAND_KEY,
            "place",
            "post_id",
            "origin",
            "text",
            "url",
            "community",
            "day",
            "mentions",
        )
    )
    return (
        top_mentions
        if community is None
        else top_mentions.filter(f"community = {literal(community)}")
    )
