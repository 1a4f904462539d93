"""Extract forum articles from stored HTML pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.defaults import TIME_ZONE
from marketloom.functions.dates import make_local_timestamp, make_date
from marketloom.functions.html import (
    FieldExtractor,
    Selector,
    meta_content,
    extract_html_fields,
)
from marketloom.functions.text import extract

ARTICLE_PICKS = {
    "bodies": FieldExtractor(
        (
            Selector(css_class="article_body"),
            Selector(css_class="content_box"),
            Selector(attribute="id", value="post_content"),
        ),
        every=True,
    ),
    "heading": FieldExtractor((Selector(css_class="title_text"),)),
    "shared_title": meta_content("og:title"),
    "page_title": FieldExtractor((Selector("title"),)),
    "community": FieldExtractor((Selector(css_class="cafe_name"),)),
    "comments": FieldExtractor((Selector(css_class="comment_text"),), every=True),
    "shown_time": FieldExtractor((Selector(css_class="date"),)),
    "machine_time": FieldExtractor((Selector("time"),), "datetime"),
}

POSTED_AT_PATTERN = (
    "([0-9]{4})[./-]([0-9]{1,2})[./-]([0-9]{1,2})(?:[^0-9]+([0-9]{1,2}):([0-9]{2}))?"
)


def extract_articles(
    pages: DataFrame,
    extractors: Mapping[str, FieldExtractor] | None = None,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Extract each article's title, community, post time, body and comments; ``extractors`` overrides the defaults."""
    longest_body = "aggregate(bodies, '', (best, body) -> if(length(body) > length(best), body, best))"
    shown_time, machine_time = (
        _parse_posted_at(f"get({field}, 0)", time_zone)
        for field in ("shown_time", "machine_time")
    )
    return (
        pages.filter("kind = 'article'")
        .select(
            "page_id",
            F.inline_outer(
                extract_html_fields("html", {**ARTICLE_PICKS, **(extractors or {})})
            ),
        )
        .selectExpr(
            "page_id",
            "coalesce(get(array_remove(concat(heading, shared_title, page_title), ''), 0), '') AS title",
            "coalesce(get(community, 0), '') AS community",
            f"coalesce({shown_time}, {machine_time}) AS posted_at",
            f"{longest_body} AS body",
            "array_join(array_remove(comments, ''), '\\n') AS comments",
        )
    )


def _parse_posted_at(text: str, time_zone: str) -> str:
    year, month, day, *time_parts = (
        extract(text, POSTED_AT_PATTERN, group) for group in range(1, 6)
    )
    hour, minute = (f"int(concat('0', {part}))" for part in time_parts)
    minute_of_day = f"if({hour} < 24 AND {minute} < 60, 60 * {hour} + {minute}, NULL)"
    return make_local_timestamp(make_date(year, month, day), time_zone, minute_of_day)
