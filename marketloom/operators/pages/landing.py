"""Extract text and promotion periods from competitors' campaign landing pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import make_date
from marketloom.functions.expressions import case_when, let
from marketloom.functions.html import (
    FieldExtractor,
    Selector,
    meta_content,
    extract_html_fields,
)
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import (
    contains_any,
    extract,
    matches,
    normalize_whitespace,
    strip_tags,
    replace_all,
)
from marketloom.functions.titles import MIN_TITLE_LENGTH, choose_title

LANDING_PICKS = {
    "shared_title": meta_content("og:title"),
    "card_title": meta_content("card:title"),
    "page_title": FieldExtractor((Selector("title"),)),
    "headings": FieldExtractor((Selector("h1"),), every=True),
    "subheadings": FieldExtractor((Selector("h2", inside="main"),), every=True),
    "description": meta_content("description"),
    "paragraphs": FieldExtractor((Selector("p", inside="main"),), every=True),
    # The body tag is optional in HTML.
    "body": FieldExtractor((Selector("body"),), or_enclosing=True),
}
TITLE_LENGTH = 120
SUBTITLE_LENGTH = 160
SUMMARY_LENGTH = 220

_MONTH_DAY = "([0-9]{1,2})[./-]([0-9]{1,2})"
_FULL_DATE = f"([0-9]{{4}})[./-]{_MONTH_DAY}"
_DASH = "[~∼–—-]"
# Date range formats, most reliable first. Each has six capture groups; an empty end year defaults to the start year.
PERIOD_PATTERNS = (
    f"{_FULL_DATE} *{_DASH} *{_FULL_DATE}",
    f"{_FULL_DATE} *{_DASH} *(){_MONTH_DAY}",
    f"{_FULL_DATE}.{{0,12}}?(?:{_DASH}|부터).{{0,12}}?{_FULL_DATE}",
)


def filter_landing_pages(pages: DataFrame) -> DataFrame:
    """Filter the stored pages to landing pages."""
    return pages.filter("kind = 'landing'")


def with_landing_texts(
    pages: DataFrame,
    rules: RuleBook,
    extractors: Mapping[str, FieldExtractor] | None = None,
) -> DataFrame:
    """Add a ``title``, ``subtitle`` and ``summary``, skipping duplicate candidates, and the page's ``status``.

    ``extractors`` overrides the default field extractors.
    """

    def first_distinct_text(candidates: str, max_length: int, *excluded: str) -> str:
        is_distinct = "".join(
            f" AND lower(text) != lower({other})" for other in excluded
        )
        truncated = f"transform({candidates}, text -> left(text, {max_length}))"
        return f"get(filter({truncated}, text -> length(text) >= {MIN_TITLE_LENGTH}{is_distinct}), 0)"

    titles = (
        "concat(found.shared_title, found.card_title, found.page_title, found.headings)"
    )
    description = first_distinct_text(
        "concat(found.description, found.paragraphs)",
        SUMMARY_LENGTH,
        "title",
        "subtitle",
    )
    headline = f"left(if(title != '' AND subtitle != '', concat(title, ' - ', subtitle), title), {SUMMARY_LENGTH})"
    visible_texts = (
        "transform(concat(found.page_title, found.body), text -> lower(text))"
    )
    status = f"""CASE WHEN exists({visible_texts}, text -> {contains_any('text', rules.terms('blocked_page'))}) THEN 'blocked'
        WHEN concat(title, subtitle, summary) != '' THEN 'ok' ELSE 'no_text' END"""
    return (
        pages.withColumn(
            "found",
            F.explode_outer(
                extract_html_fields("html", {**LANDING_PICKS, **(extractors or {})})
            ),
        )
        .selectExpr(
            "*",
            f"{choose_title(f'transform({titles}, text -> left(text, {TITLE_LENGTH}))', rules)} AS title",
        )
        .selectExpr(
            "*",
            f"coalesce({first_distinct_text('found.subheadings', SUBTITLE_LENGTH, 'title')}, '') AS subtitle",
        )
        .selectExpr("*", f"coalesce({description}, {headline}) AS summary")
        .selectExpr("* EXCEPT (found)", f"{status} AS status")
    )


def with_promo_period(pages: DataFrame) -> DataFrame:
    """Add ``plan_start``, ``plan_end`` and ``form``, the 1-based index of the matching date pattern (0 if none)."""

    def extract_parts(form: int, pattern: str) -> str:
        return f"split({replace_all(extract('_text', pattern, 0), pattern, f'{form} $1 $2 $3 $4 $5 $6')}, ' ')"

    def build_period(parts: str) -> str:
        form, year, month, day, end_year, end_month, end_day = (
            f"get({parts}, {index})" for index in range(7)
        )
        end_date = make_date(
            f"if({end_year} = '', {year}, {end_year})", end_month, end_day
        )
        return f"struct(int({form}) AS form, {make_date(year, month, day)} AS plan_start, {end_date} AS plan_end)"

    branches = (
        (matches("_text", pattern), extract_parts(form, pattern))
        for form, pattern in enumerate(PERIOD_PATTERNS, 1)
    )
    first_match = case_when(branches, otherwise="array('0')")
    return (
        pages.selectExpr("*", f"{normalize_whitespace(strip_tags('html'))} AS _text")
        .selectExpr("* EXCEPT (_text)", f"{let(first_match, build_period)} AS _period")
        .selectExpr("* EXCEPT (_period)", "_period.*")
    )
