"""Build the review dashboard data: recent labelled reviews and a summary of positive feedback and complaints.

Writes ``reviews``, ``summary`` and ``filters`` as JSON under the output directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import literal, aliased_columns
from marketloom.functions.rules import RuleBook
from marketloom.operators.combining import union_all
from marketloom.operators.reviews import archive, keywords, quotes, summaries
from marketloom.operators.reviews.clusters import find_clusters
from marketloom.operators.reviews.groupings import Grouping
from marketloom.operators.reviews.topics import find_topics
from marketloom.operators.reviews.wording import analyze_reviews
from marketloom.runtime import materialize, materialize_partitioned, run_concurrently
from marketloom.sources.stores import publish, publish_and_read
from marketloom.sources.tables import REQUIRED_REVIEW_COLUMNS, require_columns

_PUBLISHED_COLUMNS = (
    "row_id",
    "review_id",
    "source",
    "product_code",
    "product_name",
    "rating",
    "day",
    "text",
    "label",
    "size_direction",
)
_ANALYSIS_COLUMNS = (
    *_PUBLISHED_COLUMNS,
    "tags",
    "tokens",
    "category",
    "created_ts",
    "option_size",
    "embedding",
)


def publish_dashboard(
    reviews: DataFrame,
    rules: RuleBook,
    out_dir: str,
    report_day: date,
    window_days: int = archive.RECENT_DAYS,
) -> DataFrame:
    """Publish the dashboard for the ``window_days`` ending on ``report_day`` and read back the published reviews.

    Trend, highlights, topics and clusters cover a full year. Reviews are analyzed once for all sections, and
    sections limited to the reporting window do not scan older reviews.
    """
    require_columns(reviews, REQUIRED_REVIEW_COLUMNS, "The review archive")
    window = DateRange.ending(report_day, window_days)
    normalized = archive.normalize_reviews(
        reviews, DateRange.ending(report_day, max(window_days, archive.YEAR_DAYS))
    )
    analyzed = analyze_reviews(normalized, rules).select(
        *_ANALYSIS_COLUMNS, "clean_text"
    )
    year_reviews = materialize_partitioned(
        analyzed.selectExpr("*", f"{window.holds('day')} AS is_recent"), "is_recent"
    )
    recent_reviews = year_reviews.filter("is_recent")
    trend = materialize(summaries.daily_trend(year_reviews))
    tags_expr = "if(label = 'positive', sort_array(array_union(tags, array('pos'))), tags) AS tags"

    published, _, *sections = run_concurrently(
        reviews.sparkSession,
        lambda: publish_and_read(
            recent_reviews.selectExpr(*_PUBLISHED_COLUMNS, tags_expr),
            out_dir,
            "reviews",
        ),
        lambda: publish(archive.list_facets(recent_reviews), out_dir, "filters"),
        lambda: _build_overview(reviews, trend, window),
        lambda: _build_keyword_sections(recent_reviews, rules),
        lambda: _build_sections(
            aspects=summaries.count_aspects(recent_reviews, rules), daily_trend=trend
        ),
        lambda: _build_highlight_section(year_reviews, rules),
        lambda: _build_model_section("topics", find_topics(year_reviews)),
        lambda: _build_model_section("clusters", find_clusters(year_reviews)),
    )
    combined = union_all(*sections)
    publish(
        combined.agg(
            *aliased_columns(
                **{name: f"any_value({name}, true)" for name in combined.columns}
            )
        ),
        out_dir,
        "summary",
    )
    return published


def _build_sections(**tables: DataFrame) -> DataFrame:
    """Aggregate each table into one row holding an array of structs. The tables must be small and bounded."""
    aggregated = (
        table.agg(*aliased_columns(**{name: "sort_array(collect_list(struct(*)))"}))
        for name, table in tables.items()
    )
    return materialize(union_all(*aggregated))


def _build_keyword_sections(recent_reviews: DataFrame, rules: RuleBook) -> DataFrame:
    stopwords = materialize(keywords.learn_stopwords(recent_reviews))
    without_stopwords = keywords.drop_stopwords(recent_reviews, stopwords)
    top_terms = materialize(keywords.rank_terms(without_stopwords, rules))
    return _build_sections(
        stopwords=stopwords,
        top_terms=top_terms,
        evidence=keywords.find_example_reviews(without_stopwords, top_terms),
        keyword_graph=keywords.build_cooccurrence_graph(without_stopwords),
    )


def _build_highlight_section(year_reviews: DataFrame, rules: RuleBook) -> DataFrame:
    products = materialize(quotes.get_most_reviewed_products(year_reviews))
    return _build_sections(
        highlights=quotes.pick_highlights(
            quotes.filter_reviews_by_products(year_reviews, products), products, rules
        )
    )


def _build_model_section(name: str, grouping: Grouping) -> DataFrame:
    return materialize(grouping.record().selectExpr(f"struct(*) AS {name}"))


def _build_overview(
    reviews: DataFrame, trend: DataFrame, window: DateRange
) -> DataFrame:
    stored_count, null_ts_count = (
        archive.with_created_ts(reviews)
        .selectExpr("count(*)", "count_if(created_ts IS NULL)")
        .first()
    )
    empty_reason = f"None of the {stored_count} stored reviews has a readable time from {window.start} to {window.end}"
    totals = {
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("reviews", "complaints", "positives")
        },
        "stored_reviews": f"{stored_count}L",
        "unreadable_times": f"{null_ts_count}L",
    }
    return trend.filter(window.holds("day")).agg(
        *aliased_columns(
            period=f"struct({literal(window.start)} AS first_day, {literal(window.end)} AS last_day)",
            totals=f"struct({', '.join(f'{total} AS {name}' for name, total in totals.items())})",
            empty_reason=f"if(count(*) = 0, {literal(empty_reason)}, NULL)",
        )
    )
