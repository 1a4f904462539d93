"""Text analysis of competitor banners: keywords, themes and landing categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketloom.functions.expressions import is_in, aliased_columns
from marketloom.functions.rules import (
    RuleBook,
    all_matching_labels,
    first_matching_label,
)
from marketloom.functions.text import (
    extract_all,
    first_non_empty,
    join_texts,
    normalize_whitespace,
)
from marketloom.operators.ranking import top_per_group

LANDING_TEXTS = ("landing_title", "landing_subtitle", "landing_summary")
KEYWORD_PATTERN = "[A-Za-z][A-Za-z0-9'/&-]{2,}|[가-힣]{2,}"

KEYWORD_ORDER = ("uses DESC", "keyword")
KEYWORDS_PER_SITE = 6
MARKET_POOL, MARKET_KEYWORDS = 40, 14
MAX_THEMES = 6


def rank_keywords(snapshots: DataFrame, rules: RuleBook) -> DataFrame:
    """Rank each day's top keywords per site and market-wide, dropping generic terms from the market's top candidates."""
    group_keys = ["snapshot_date", "scope", "brand_key"]
    keyword_counts = (
        _words(
            snapshots, [*LANDING_TEXTS, "title"], keep=["snapshot_date", "brand_key"]
        )
        .selectExpr(
            "snapshot_date",
            "stack(2, 'brand', brand_key, 'market', '') AS (scope, brand_key)",
            "keyword",
        )
        .transform(_count_keywords, group_keys, rules)
    )
    candidates = top_per_group(
        keyword_counts, group_keys, KEYWORD_ORDER, MARKET_POOL, "_pool_place"
    ).filter(
        f"scope = 'brand' OR NOT {is_in('keyword', rules.terms('keyword_exclude'))}"
    )
    return (
        top_per_group(candidates, group_keys, KEYWORD_ORDER, MARKET_KEYWORDS)
        .filter(f"scope = 'market' OR place <= {KEYWORDS_PER_SITE}")
        .select(*group_keys, "place", "keyword", "uses")
    )


def rank_page_keywords(
    landing_pages: DataFrame, rules: RuleBook, k: int = 6
) -> DataFrame:
    """Return the ``k`` most frequent keywords in the title, subtitle and summary of each landing page."""
    words = _words(landing_pages, ["title", "subtitle", "summary"], keep=["page_id"])
    ranked = top_per_group(
        _count_keywords(words, ["page_id"], rules), ["page_id"], KEYWORD_ORDER, k
    )
    return ranked.select("page_id", "place", "keyword", "uses")


def with_themes(
    snapshots: DataFrame, rules: RuleBook, image_text_column: str | None = None
) -> DataFrame:
    """Add ``themes`` and a single ``landing_category`` to each banner.

    ``image_text_column`` optionally names a column of text extracted from the image, to include in theme matching.
    """
    text_columns = [
        *LANDING_TEXTS,
        "title",
        "href",
        "img_url",
        *([image_text_column] if image_text_column else []),
    ]
    category = first_matching_label(
        rules["landing_category"], "_landing", otherwise="''"
    )
    return snapshots.selectExpr(
        "*",
        f"lower({join_texts(*text_columns)}) AS _everything",
        f"lower({join_texts(*LANDING_TEXTS)}) AS _landing",
    ).selectExpr(
        "* EXCEPT (_everything, _landing)",
        f"slice({all_matching_labels(rules['theme'], '_everything')}, 1, {MAX_THEMES}) AS themes",
        f"{category} AS landing_category",
    )


def with_card_texts(snapshots: DataFrame) -> DataFrame:
    """Add the ``headline``, ``byline`` and ``blurb`` display columns to each banner.

    Landing texts are preferred to the banner's own caption, and the byline never repeats the headline.
    """
    headline = first_non_empty("landing_title", "landing_subtitle", "title", "'-'")
    candidates = f"array({normalize_whitespace('title')}, {normalize_whitespace('landing_subtitle')})"
    bylines = (
        f"array_except({candidates}, array('', {normalize_whitespace('headline')}))"
    )
    return (
        snapshots.selectExpr("*", f"{headline} AS headline")
        .selectExpr("*", f"coalesce(get({bylines}, 0), '') AS byline")
        .selectExpr(
            "*", f"{first_non_empty('landing_summary', 'byline', 'title')} AS blurb"
        )
    )


def _words(
    df: DataFrame, text_columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    tokens = df.selectExpr(
        *keep,
        f"explode({extract_all(join_texts(*text_columns), KEYWORD_PATTERN)}) AS word",
    )
    return tokens.selectExpr(*keep, "upper(trim(TRAILING '-/' FROM word)) AS keyword")


def _count_keywords(
    words: DataFrame, keys: Sequence[str], rules: RuleBook
) -> DataFrame:
    is_valid_keyword = f"length(keyword) >= 2 AND NOT {is_in('lower(keyword)', rules.terms('banner_stop'))}"
    return (
        words.groupBy(*keys, "keyword")
        .agg(*aliased_columns(uses=f"count_if({is_valid_keyword})"))
        .filter("uses > 0")
    )
