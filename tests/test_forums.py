"""Forum screening and mentions on posts that are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from marketloom.functions.html import FieldExtractor, Selector
from marketloom.functions.rules import Rule, RuleBook
from marketloom.jobs.brand_mentions import publish_mentions
from marketloom.operators.forums import mentions, posts
from marketloom.operators.pages.articles import extract_articles
from marketloom.plans import forums
from marketloom.sources import schemas
from marketloom.sources.summary_store import SummaryStore
from tests.support.comparing import read_json_records, collect_tuples
from tests.support.rows import DAY

RULES = RuleBook(
    {
        "brand": [Rule("Pebble", "pebble")],
        "ambiguous": ["Pebble"],
        "brand_context": [Rule("Pebble", "boots"), Rule("Other", "beach")],
        "allow": ["club"],
    }
)
SEARCH_HIT = {
    "platform": "cafe",
    "query_brand": "Pebble",
    "link": "https://cafe.example/club/1",
    "post_date": "20250331",
}
POST = {
    "platform": "board",
    "link": "b/1",
    "article_time": datetime(2025, 3, 31, tzinfo=timezone.utc),
}


def test_comment_counts_twice_when_title_mentions_brand(table):
    posts_df = table(
        schemas.FORUM_POSTS,
        POST
        | {"title": "PEBBLE", "comments": "My pebble shoes. Nothing\nMy pebble shoes"},
    )
    mentions_df = mentions.deduplicate_mentions(
        mentions.find_brand_hits(posts.screen_posts(posts_df, RULES), RULES)
    )
    assert collect_tuples(mentions_df, "origin") == [
        ("boosted",),
        ("comment",),
        ("title",),
    ]


def test_screening_supports_per_brand_context_terms_and_article_dedup_key(table):
    posts_df = table(
        schemas.FORUM_POSTS,
        *(
            SEARCH_HIT | {"title": title}
            for title in ("pebble beach", "pebble boots", "Pebble boots!")
        ),
    )
    by_content, by_article = (
        collect_tuples(
            posts.flag_duplicates(
                posts.screen_posts(posts_df, RULES, same_hit=dedup_key)
            ),
            "post_id",
            "reason",
        )
        for dedup_key in (posts.CONTENT_DEDUP_KEY, posts.ARTICLE_DEDUP_KEY)
    )
    assert by_content == [(1, "ambiguous_no_context"), (2, "ok"), (3, "ok")]
    assert by_article == [(1, "ambiguous_no_context"), (2, "ok"), (3, "dup")]


def test_job_rejects_old_posts_and_preserves_other_reports_in_summary(
    spark, table, tmp_path
):
    summary = SummaryStore(spark, str(tmp_path))
    summary.update("prices", spark.sql("SELECT 'kept' AS metric, 7 AS value"))
    old_post = SEARCH_HIT | {
        "title": "pebble boots",
        "snippet": "long " * 99,
        "post_date": "2025.03.30",
    }
    ranking = publish_mentions(
        table(schemas.FORUM_POSTS, old_post, POST | {"title": "Pebble"}),
        RULES,
        str(tmp_path),
        DAY,
    )

    assert collect_tuples(ranking, "platform", "brand", "mentions") == [
        ("board", "Pebble", 1)
    ]
    [rejected] = read_json_records(tmp_path / "rejected")
    assert (rejected["reason"], rejected["link"], len(rejected["preview"])) == (
        "too_old",
        SEARCH_HIT["link"],
        250,
    )
    assert (
        len(read_json_records(tmp_path / "mentions"))
        == len(read_json_records(tmp_path / "activity"))
        == 1
    )
    assert collect_tuples(summary.read(), "report_key", "value") == [
        ("brand_mentions", 1),
        ("prices", 7),
    ]


def test_community_filter_preserves_ranks_from_full_feed(spark, small_dir):
    feed = forums.mention_feed(spark, small_dir).collect()
    community = max(row.community for row in feed)
    assert set(forums.mention_feed(spark, small_dir, community).collect()) == {
        row for row in feed if row.community == community
    }


def test_article_extraction_supports_custom_selectors_and_tolerates_malformed_html(
    table,
):
    pages = [
        '<main><em itemprop="who">Club</em>',
        None,
        "<![broken",
        "<b>" * 3000,
        "<a href='cut off",
    ]
    pages_df = table(
        schemas.SITE_PAGES, *({"kind": "article", "html": page} for page in pages)
    )
    extractors = {
        "community": FieldExtractor(
            (Selector("em", attribute="itemprop", value="who", inside="main"),)
        )
    }
    assert collect_tuples(extract_articles(pages_df, extractors), "community") == [
        ("",)
    ] * 4 + [("Club",)]
