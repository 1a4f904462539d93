"""Clean, screen and deduplicate forum search hits and crawled posts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketloom.defaults import TIME_ZONE
from marketloom.functions.dates import to_local_date, make_local_timestamp, parse_date
from marketloom.functions.expressions import (
    any_of,
    columns,
    computed_once,
    case_when,
    is_in,
    let,
    literal,
    aliased_columns,
)
from marketloom.functions.rules import Rule, RuleBook, matches_any_rule
from marketloom.functions.text import (
    extract,
    first_non_empty,
    join_texts,
    strip_markup,
    trim,
)
from marketloom.functions.urls import get_query_param, url_path, url_query
from marketloom.operators.combining import union_all
from marketloom.operators.ranking import first_per_group

CAFE_BASE_URL = "https://cafe.example/"
REJECTION_REASONS = (
    "empty",
    "blocked_menu",
    "cafe_not_allowed",
    "brand_miss",
    "ambiguous_no_context",
    "dup",
)
PREVIEW_LENGTH = 250

# Alternative deduplication keys for search hits.
CONTENT_DEDUP_KEY = ("query_brand", "url", "title", "content")
ARTICLE_DEDUP_KEY = ("query_brand", "cafe_id", "if(article_id = '', url, article_id)")

IS_SEARCH_HIT = "platform = 'cafe'"

_ARTICLE_PATH = "/cafes/([0-9]+)/articles/([0-9]+)"
_MENU_PATH = "/cafes/([0-9]+)/menus/([0-9]+)"
_NAMED_PATH = r"^/++(?!app(?:/|\z))([^/]+)(?:/+([0-9]+)(?:/|\z))?"


def clean_posts(posts: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Normalize ``title``, ``content`` and ``comments`` to plain text and derive ``posted_at``.

    For search hits, the fetched article takes precedence over the snippet, and ``hollow`` flags hits whose community
    name, title and snippet are all empty.
    """

    def clean_text(hit_expr: str, post_expr: str) -> str:
        return f"if({IS_SEARCH_HIT}, {strip_markup(hit_expr)}, {trim(post_expr)})"

    is_empty = f"forall(array(community_name, title, snippet), text -> {strip_markup('text')} = '')"
    fallback_timestamp = make_local_timestamp(parse_date("_post_date"), time_zone)
    cleaned_cols = columns(
        title=clean_text("if(article_title != '', article_title, title)", "title"),
        content=clean_text(
            "if(article_text != '', article_text, snippet)", "article_text"
        ),
        comments=f"if({IS_SEARCH_HIT}, '', {trim('comments')})",
        community_name=clean_text("community_name", "community_name"),
        hollow=f"{IS_SEARCH_HIT} AND {is_empty}",
        posted_at=f"coalesce(article_time, {fallback_timestamp})",
    )
    return (
        posts.selectExpr("*", f"{trim('post_date')} AS _post_date")
        .withColumns(cleaned_cols)
        .selectExpr(
            "* EXCEPT (_post_date, post_date, snippet, article_title, article_text, article_time)",
            f"{to_local_date('posted_at', time_zone)} AS day",
        )
    )


def with_link_keys(posts: DataFrame, cafe_base_url: str = CAFE_BASE_URL) -> DataFrame:
    """Add the HTTPS ``url`` and the cafe, article and menu IDs parsed from any supported URL format."""

    def to_https(link: str) -> str:
        return f"replace({trim(link)}, 'http://', 'https://')"

    community_id = (
        f"({_parse_link_keys(to_https('community_url'), cafe_base_url)}).cafe_id"
    )
    return (
        posts.selectExpr("*", f"{to_https('link')} AS url")
        .selectExpr("*", f"{_parse_link_keys('url', cafe_base_url)} AS _keys")
        .selectExpr(
            "* EXCEPT (_keys)",
            "_keys.*",
            f"{first_non_empty(community_id, '_keys.cafe_id')} AS community",
        )
    )


def screen_posts(
    posts: DataFrame,
    rules: RuleBook,
    min_date: date | None = None,
    same_hit: Sequence[str] = CONTENT_DEDUP_KEY,
) -> DataFrame:
    """Clean the posts and set ``reason`` to the first failed row-level check, or 'ok' if all checks pass.

    Search hits that pass get a ``fingerprint``, a hash of the ``same_hit`` columns used for downstream deduplication.
    If ``min_date`` is set, earlier posts are 'too_old'. An ambiguous brand requires a match in the 'context' rule set,
    or a brand-specific match in the optional 'brand_context' rule set.
    """
    matches_brand = _matches_query_brand(rules, "brand")
    is_blocked = f"{_matches_cafe_rules(rules['block_menu'], 'menu_id')} OR {_matches_cafe_rules(rules['block_article'], 'article_id')}"
    has_context = any_of(
        [
            matches_any_rule(rules["context"], "_text"),
            _matches_query_brand(rules, "brand_context"),
        ]
    )
    lacks_context = (
        f"{is_in('query_brand', rules.terms('ambiguous'))} AND NOT {has_context}"
    )
    recency_reason = f"if(day < {literal(min_date)}, 'too_old', 'ok')"
    reason = f"""CASE
        WHEN NOT {IS_SEARCH_HIT} THEN if(posted_at IS NULL, 'undated', {recency_reason})
        WHEN hollow THEN 'empty'
        WHEN {is_blocked} THEN 'blocked_menu'
        WHEN NOT {is_in('community', rules.terms('allow'))} THEN 'cafe_not_allowed'
        WHEN NOT {matches_brand} THEN 'brand_miss'
        WHEN {lacks_context} THEN 'ambiguous_no_context'
        ELSE {recency_reason} END"""
    fingerprint = f"unhex(sha2(to_json(array({', '.join(same_hit)})), 256))"
    return (
        with_link_keys(clean_posts(posts))
        .selectExpr(
            "*", f"lower({join_texts('title', 'content', 'community_name')}) AS _text"
        )
        .selectExpr("* EXCEPT (_text)", f"{reason} AS reason")
        .transform(computed_once, "reason")
        .selectExpr(
            "*",
            f"if({IS_SEARCH_HIT} AND reason = 'ok', {fingerprint}, NULL) AS fingerprint",
        )
    )


def get_accepted_posts(screened_posts: DataFrame) -> DataFrame:
    """Return the posts that passed screening, deduplicated in a single pass by keeping the lowest ``post_id``."""
    dedup_key = ["fingerprint", "if(fingerprint IS NULL, post_id, NULL)"]
    return first_per_group(
        screened_posts.filter("reason = 'ok'"), dedup_key, ["post_id"]
    )


def flag_duplicates(screened_posts: DataFrame) -> DataFrame:
    """Return all posts, with reason 'dup' on later duplicates of an accepted hit. Scans ``screened_posts`` twice."""
    first_occurrences = (
        screened_posts.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(*aliased_columns(post_id="min(post_id)"))
        .selectExpr("post_id", "true AS is_first")
    )
    return screened_posts.join(first_occurrences, "post_id", "left").selectExpr(
        "* EXCEPT (reason, fingerprint, is_first)",
        "if(fingerprint IS NULL OR is_first, reason, 'dup') AS reason",
    )


def select_audit_columns(screened_posts: DataFrame) -> DataFrame:
    """Select the columns needed to audit screening: search metadata, the outcome and a truncated text preview."""
    preview = (
        f"left(trim({join_texts('title', 'content')}), {PREVIEW_LENGTH}) AS preview"
    )
    return screened_posts.selectExpr(
        "post_id",
        "platform",
        "query_brand",
        "result_page",
        "reason",
        "fingerprint",
        "url",
        preview,
    )


def get_rejected_posts(audit_df: DataFrame) -> DataFrame:
    """Return the audit records of rejected posts."""
    return audit_df.filter("reason != 'ok'").selectExpr(
        "post_id", "reason", "query_brand AS brand", "url AS link", "preview"
    )


def count_funnel(audit_df: DataFrame) -> DataFrame:
    """Count total, accepted and rejected (by reason) search hits per result page, per brand query and overall."""
    count_exprs = {"seen": "count(reason)", "kept": "count_if(reason = 'ok')"}
    count_exprs |= {
        reason: f"count_if(reason = '{reason}')" for reason in REJECTION_REASONS
    }
    rollup_levels = "'page', query_brand, result_page, 'query', query_brand, int(NULL), 'all', string(NULL), int(NULL)"
    page_counts = (
        audit_df.filter(IS_SEARCH_HIT)
        .groupBy("query_brand", "result_page")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr(
            f"stack(3, {rollup_levels}) AS (level, query_brand, result_page)",
            *count_exprs,
        )
    )
    return (
        union_all(page_counts, audit_df.sparkSession.sql("SELECT 'all' AS level"))
        .groupBy("level", "query_brand", "result_page")
        .agg(
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in count_exprs}
            )
        )
    )


def _parse_link_keys(url: str, cafe_base_url: str) -> str:
    """Parse ``url`` into a struct of IDs, trying the query string, then a numeric path, then a cafe-name path."""

    def extract_ids(parsed_url: str) -> str:
        path = f"{parsed_url}.path"
        query = f"{parsed_url}.query"
        cafe_id = first_non_empty(
            get_query_param(query, "clubid"),
            extract(path, _ARTICLE_PATH),
            extract(path, _MENU_PATH),
        )
        cafe_name = (
            f"if({parsed_url}.on_cafe_site, lower({extract(path, _NAMED_PATH)}), '')"
        )
        fallback_article_id = f"if({parsed_url}.on_cafe_site AND {cafe_id} = '', {extract(path, _NAMED_PATH, 2)}, '')"
        return f"""struct(
            {first_non_empty(cafe_id, cafe_name)} AS cafe_id,
            {first_non_empty(get_query_param(query, 'articleid'), extract(path, _ARTICLE_PATH, 2), fallback_article_id)} AS article_id,
            {first_non_empty(get_query_param(query, 'menuid'), extract(path, _MENU_PATH, 2))} AS menu_id)"""

    def split_url(url_expr: str) -> str:
        on_cafe_site = f"startswith({url_expr}, {literal(cafe_base_url)})"
        return f"struct({url_path(url_expr)} AS path, {url_query(url_expr)} AS query, {on_cafe_site} AS on_cafe_site)"

    return let(let(url, split_url), extract_ids)


def _matches_query_brand(rules: RuleBook, rule_set: str) -> str:
    by_brand = rules.by_label(rule_set).items()
    return case_when(
        (
            (f"query_brand = {literal(brand)}", matches_any_rule(brand_rules, "_text"))
            for brand, brand_rules in by_brand
        ),
        "false",
    )


def _matches_cafe_rules(rules: Iterable[Rule], id_col: str) -> str:
    return any_of(
        f"(cafe_id = {literal(rule.term)} AND {id_col} <=> {literal(rule.and_term)})"
        for rule in rules
    )
