"""Reports on product reviews."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from marketloom.defaults import REPORT_DAY, TIME_ZONE
from marketloom.functions.dates import DateRange
from marketloom.functions.expressions import literal
from marketloom.functions.json_values import keys
from marketloom.jobs import review_backfill, review_dashboard, review_merge
from marketloom.jobs.review_archive import ReviewArchive
from marketloom.operators.prices.catalog import load_catalog
from marketloom.operators.reviews import (
    archive,
    clusters,
    feeds,
    keywords,
    quotes,
    summaries,
    topics,
    wording,
)
from marketloom.operators.reviews.archive import (
    OFFICIAL,
    RECENT_DAYS,
    YEAR_DAYS,
    ReviewSearch,
)
from marketloom.runtime import materialize, new_staging_path
from marketloom.sources.file_folders import read_review_files
from marketloom.sources.stores import publish
from marketloom.sources.tables import ShopTables

TRAIL_SEARCH = ReviewSearch(source=OFFICIAL, text="trail")
# Boundaries between consecutive ingestion runs, as local times on the day after the report date.
RUN_CHANGES = (time(3), time(5))

_REVIEW = ("source", "review_id", "product_code", "created_at", "text", "rating")


def review_backfill_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Backfill the last 90 days of widget reviews into a copy of the archive and return per-chunk counts."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "backfill")
    days = DateRange.ending(as_of, RECENT_DAYS)
    return review_backfill.backfill_reviews(
        shop.stored_json, shop.reviews, shop.catalog, output_path, days
    )


def review_merge_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the archive merged with fetched marketplace reviews, keeping the first of any duplicates."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "merge")
    merged = review_merge.publish_merged_reviews(
        shop.reviews, shop.stored_json, shop.rules, output_path
    )
    return merged.select(*_REVIEW, "created_ts", "origin", "copies")


def review_archive_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
    run_changes: Sequence[time] = RUN_CHANGES,
) -> DataFrame:
    """Load the nightly ingestion runs into the archive in order, publish its dashboard and return labelled reviews."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "archive")
    store = ReviewArchive(spark, output_path)
    catalog = materialize(load_catalog(shop.catalog))
    store.start_from(shop.reviews)
    boundaries = (
        datetime.combine(as_of + timedelta(1), local_time, ZoneInfo(TIME_ZONE))
        for local_time in run_changes
    )
    run_number_expr = " + ".join(
        ["1", *(f"int(fetched_at >= {literal(boundary)})" for boundary in boundaries)]
    )
    for run in range(1, len(run_changes) + 2):
        store.add_responses(
            run,
            shop.stored_json.filter(f"{run_number_expr} = {run}"),
            catalog,
            shop.rules,
        )

    archived = store.read()
    review_dashboard.publish_dashboard(
        archived, shop.rules, f"{output_path}/dashboard", as_of
    )
    output_columns = (
        *_REVIEW,
        "product_name",
        "product_url",
        "option_size",
        "option_color",
        "fit_q",
        "tags",
        "run",
    )
    normalized = archive.normalize_reviews(
        archived.selectExpr("*", f"struct({', '.join(output_columns)}) AS as_stored")
    )
    return wording.analyze_reviews(normalized, shop.rules).select(
        "as_stored.*", "label"
    )


def review_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Publish the last 90 days of labelled reviews and a summary of positive reviews and complaints."""
    shop = ShopTables(spark, data_dir)
    output_path = out_dir or new_staging_path(spark, "dashboard")
    return review_dashboard.publish_dashboard(
        shop.reviews, shop.rules, output_path, as_of
    )


def review_files_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Read reviews from the stored export files, or from ``files_dir`` if given, and publish skip counts."""
    raw_json = (
        read_review_files(spark, files_dir)
        if files_dir
        else ShopTables(spark, data_dir).stored_json
    )
    parsed_files = materialize(
        feeds.parse_review_files(raw_json.filter("feed = 'export'"))
    )
    publish(
        feeds.count_skipped(parsed_files),
        out_dir or new_staging_path(spark, "review-files"),
        "read_counts",
    )
    return feeds.explode_exported_reviews(parsed_files)


def widget_review_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the shop's review widget pages into one row per review."""
    shop = ShopTables(spark, data_dir)
    return feeds.parse_widget_reviews(shop.stored_json, load_catalog(shop.catalog))


def market_payload_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the items from stored marketplace responses, wherever they are nested in the payload."""
    items = feeds.extract_market_items(ShopTables(spark, data_dir).stored_json)
    return items.selectExpr(
        "body_id",
        "item_no",
        "found_at",
        f"{keys('item')} AS fields",
        "to_json(item) AS item_json",
    )


def market_review_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform marketplace reviews to the common review schema."""
    shop = ShopTables(spark, data_dir)
    return feeds.parse_market_reviews(
        feeds.extract_market_items(shop.stored_json), shop.rules
    )


def review_normalize(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Normalize all stored reviews, parse their timestamps and flag those within the last 90 and 365 days."""
    is_recent, is_in_year = (
        DateRange.ending(as_of, days).holds("day") for days in (RECENT_DAYS, YEAR_DAYS)
    )
    columns = (
        "row_id",
        "review_id",
        "source",
        "product_code",
        "product_name",
        "rating",
        "text",
        "option_size",
    )
    return archive.normalize_reviews(ShopTables(spark, data_dir).reviews).selectExpr(
        *columns,
        "created_ts",
        "day",
        f"{is_recent} IS TRUE AS recent",
        f"{is_in_year} IS TRUE AS in_year",
    )


def review_health(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Check the archive for missing fields, duplicate keys, bad timestamps and freshness at the end of ``as_of``."""
    end_of_day = datetime.combine(as_of + timedelta(1), time(), ZoneInfo(TIME_ZONE))
    return archive.check_archive(ShopTables(spark, data_dir).reviews, end_of_day)


def review_feed(
    spark: SparkSession,
    data_dir: str,
    search: ReviewSearch = TRAIL_SEARCH,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Return the first 60 recent reviews matching ``search`` for each of four sort orders."""
    matches = _get_recent_reviews(ShopTables(spark, data_dir), as_of).filter(
        search.condition()
    )
    return archive.order_feed(
        materialize(
            matches.select("row_id", "product_code", "rating", "created_ts", "text")
        )
    )


def review_facets(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the product and size facets of recent reviews, with their review counts."""
    return archive.list_facets(_get_recent_reviews(ShopTables(spark, data_dir), as_of))


def review_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tags, size direction and product category."""
    shop = ShopTables(spark, data_dir)
    tagged = wording.with_tags(archive.normalize_reviews(shop.reviews), shop.rules)
    return tagged.select("row_id", "tags", "size_direction", "category")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned text and tokens."""
    shop = ShopTables(spark, data_dir)
    return wording.with_tokens(shop.reviews, shop.rules).select(
        "row_id", "clean_text", "tokens"
    )


def review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's positive and negative sentiment, inverting the polarity of negated terms."""
    shop = ShopTables(spark, data_dir)
    scored = wording.with_polarity(
        wording.with_tokens(shop.reviews, shop.rules), shop.rules
    )
    return scored.select("row_id", "pos_score", "neg_score")


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review as complaint, positive or neutral based on its rating and text."""
    shop = ShopTables(spark, data_dir)
    labelled = wording.analyze_reviews(
        archive.normalize_reviews(shop.reviews), shop.rules
    )
    return labelled.select("row_id", "rating", "label")


def review_sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review sentence as both a positive and a negative quote candidate."""
    shop = ShopTables(spark, data_dir)
    return quotes.score_sentences(shop.reviews.select("row_id", "text"), shop.rules)


def review_daily_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute the daily review count, complaint rate and positive rate over the last year."""
    shop = ShopTables(spark, data_dir)
    return summaries.daily_trend(
        wording.analyze_reviews(_get_recent_reviews(shop, as_of, YEAR_DAYS), shop.rules)
    )


def complaint_aspects(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count recent complaints by aspect."""
    shop = ShopTables(spark, data_dir)
    return summaries.count_aspects(
        wording.analyze_reviews(_get_recent_reviews(shop, as_of), shop.rules),
        shop.rules,
    )


def product_issue_rates(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Rank all products by their rates of size issues and low ratings in recent reviews."""
    shop = ShopTables(spark, data_dir)
    return summaries.rank_issue_rates(
        wording.with_tags(_get_recent_reviews(shop, as_of), shop.rules)
    )


def product_scorecards(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the 20 products with the highest recent share of low ratings, with sample texts."""
    return summaries.build_scorecards(
        _get_recent_reviews(ShopTables(spark, data_dir), as_of)
    )


def daily_review_samples(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each recent day's review count with its latest two negative and two positive texts."""
    shop = ShopTables(spark, data_dir)
    return summaries.build_daily_samples(
        wording.with_tags(_get_recent_reviews(shop, as_of), shop.rules)
    )


def product_highlights(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the top two positive and top two complaint sentences for the last year's 24 most reviewed products."""
    shop = ShopTables(spark, data_dir)
    reviews = _get_recent_reviews(shop, as_of, YEAR_DAYS)
    products = materialize(quotes.get_most_reviewed_products(reviews))
    labelled = wording.analyze_reviews(
        quotes.filter_reviews_by_products(reviews, products), shop.rules
    )
    return quotes.pick_highlights(labelled, products, shop.rules)


def neutral_stopwords(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find frequent, sentiment-neutral tokens in recent reviews, globally and per category."""
    return keywords.learn_stopwords(
        _get_labelled_reviews(ShopTables(spark, data_dir), as_of)
    )


def review_top_terms(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the most frequent terms in recent positive reviews, complaints and size complaints."""
    shop = ShopTables(spark, data_dir)
    return keywords.rank_terms(
        _remove_stopwords(_get_labelled_reviews(shop, as_of, "tags")), shop.rules
    )


def keyword_evidence(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the three latest example reviews for each top positive and complaint term."""
    shop = ShopTables(spark, data_dir)
    reviews = _remove_stopwords(
        _get_labelled_reviews(
            shop, as_of, "tags", "row_id", "rating", "created_ts", "text"
        )
    )
    return keywords.find_example_reviews(
        reviews, keywords.rank_terms(reviews, shop.rules)
    )


def keyword_graph(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build a co-occurrence graph of the most frequent terms in recent reviews, with each term's sentiment."""
    return keywords.build_cooccurrence_graph(
        _remove_stopwords(_get_labelled_reviews(ShopTables(spark, data_dir), as_of))
    )


def review_tfidf(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute TF-IDF weights for the last year of reviews."""
    shop = ShopTables(spark, data_dir)
    return topics.Corpus.of(
        wording.with_tokens(_get_recent_reviews(shop, as_of, YEAR_DAYS), shop.rules)
    ).tfidf()


def review_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Assign each review from the last year to one of eight fitted topics; publish topic terms and daily volumes."""
    shop = ShopTables(spark, data_dir)
    result = topics.find_topics(
        wording.with_tokens(_get_recent_reviews(shop, as_of, YEAR_DAYS), shop.rules)
    )
    publish(result.record(), out_dir or new_staging_path(spark, "topics"), "topics")
    return result.reviews


def review_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Assign each review from the last year to one of ten embedding clusters; publish samples and daily volumes."""
    result = clusters.find_clusters(
        _get_recent_reviews(ShopTables(spark, data_dir), as_of, YEAR_DAYS)
    )
    publish(result.record(), out_dir or new_staging_path(spark, "clusters"), "clusters")
    return result.reviews


def _get_recent_reviews(
    shop: ShopTables, as_of: date, days: int = RECENT_DAYS
) -> DataFrame:
    return archive.normalize_reviews(shop.reviews, DateRange.ending(as_of, days))


def _get_labelled_reviews(
    shop: ShopTables, as_of: date, *extra_columns: str
) -> DataFrame:
    """Return labelled recent reviews, materialized because the keyword reports scan them several times."""
    labelled = wording.analyze_reviews(_get_recent_reviews(shop, as_of), shop.rules)
    return materialize(
        labelled.select("product_code", "category", "label", "tokens", *extra_columns)
    )


def _remove_stopwords(labelled: DataFrame) -> DataFrame:
    return keywords.drop_stopwords(labelled, keywords.learn_stopwords(labelled))
