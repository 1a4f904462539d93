"""Normalise, validate, merge and search the review archive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from marketloom.defaults import TIME_ZONE
from marketloom.functions.dates import DateRange, to_local_date, parse_timestamp
from marketloom.functions.expressions import (
    all_of,
    any_of,
    computed_once,
    literal,
    aliased_columns,
)
from marketloom.functions.text import (
    contains,
    first_non_empty,
    is_blank,
    normalize_whitespace,
    trim,
)
from marketloom.operators.combining import union_all
from marketloom.operators.ranking import number_rows, top_per_order
from marketloom.runtime import materialize
from marketloom.sources import schemas
from marketloom.sources.stores import create_empty_df

RECENT_DAYS = 90
YEAR_DAYS = 365
OFFICIAL, MARKET = "Official", "Market"
NO_PRODUCT = "-"

# A missing rating is stored as 0 and counts as neither low nor high.
RATED_LOW = "rating IN (1, 2)"
RATED_HIGH = "rating >= 4"

FEED_ORDERS = {
    "arrival": ["row_id"],
    "newest": ["created_ts DESC", "row_id"],
    "longest": ["length(text) DESC", "row_id"],
    "lowest": ["rating", "created_ts DESC", "row_id"],
}

REVIEW_KEY = ("source", "review_id", "content")

_TRIMMED_COLUMNS = (
    "product_code",
    "product_name",
    "product_url",
    "created_at",
    "option_size",
    "option_color",
    "fit_q",
)
_ARCHIVE_COLUMN_EXPRS = {name: trim(name) for name in _TRIMMED_COLUMNS} | {
    "text": normalize_whitespace("text"),
    "rating": "coalesce(rating, 0)",
    "tags": "array_compact(coalesce(tags, array()))",
    "size_direction": "size_direction",
    "embedding": "embedding",
}
_REQUIRED_TEXTS = {
    "id": "review_id",
    "code": "product_code",
    "name": "product_name",
    "time": "created_at",
    "text": "text",
}


def normalize_source(source: str) -> str:
    """Build an expression that standardises official and marketplace source names and trims all others."""
    return f"""CASE WHEN contains(lower({source}), 'market') THEN '{MARKET}'
        WHEN contains(lower({source}), 'official') OR {is_blank(source)} THEN '{OFFICIAL}' ELSE {trim(source)} END"""


def normalize_reviews(
    reviews: DataFrame, date_range: DateRange | None = None, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Trim review fields, fill in defaults, and add the ``created_ts`` timestamp and local ``day``.

    If ``date_range`` is given, keep only reviews created within it. Other columns pass through.
    """
    product_code = first_non_empty(trim("product_code"), literal(NO_PRODUCT))
    column_exprs = {
        "review_id": trim("review_id"),
        "source": normalize_source("source"),
        "product_code": product_code,
        "product_name": first_non_empty(trim("product_name"), product_code),
        "rating": "coalesce(rating, 0)",
        "text": trim("text"),
        "option_size": trim("option_size"),
    }
    timestamped = with_created_ts(reviews, time_zone).selectExpr(
        "*", f"{to_local_date('created_ts', time_zone)} AS day"
    )
    if date_range:
        timestamped = computed_once(timestamped, "day").filter(date_range.holds("day"))
    return timestamped.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in timestamped.columns)
    )


def with_created_ts(reviews: DataFrame, time_zone: str = TIME_ZONE) -> DataFrame:
    """Add ``created_ts`` by parsing ``created_at`` in any supported format; unparseable values become null."""
    return reviews.selectExpr("*", f"{trim('created_at')} AS _created").selectExpr(
        "* EXCEPT (_created)", f"{parse_timestamp('_created', time_zone)} AS created_ts"
    )


def check_archive(reviews: DataFrame, now: datetime) -> DataFrame:
    """Report missing fields, duplicate keys, invalid timestamps and freshness, per source and overall."""
    missing_checks = {
        f"missing_{name}": is_blank(column) for name, column in _REQUIRED_TEXTS.items()
    }
    missing_checks["missing_rating"] = "rating IS NULL"
    count_conditions = {
        "reviews": "true",
        **{name: name for name in missing_checks},
        "bad_times": "created_ts IS NULL",
        "last_24h": f"created_ts >= {literal(now - timedelta(hours=24))}",
    }
    per_key = (
        normalize_reviews(reviews.select("*", *aliased_columns(**missing_checks)))
        .groupBy("source", "review_id")
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in count_conditions.items()
                }
            ),
            *aliased_columns(first_ts="min(created_ts)", last_ts="max(created_ts)"),
        )
        .selectExpr(
            "stack(2, 'source', source, 'all', '') AS (scope, source)",
            "* EXCEPT (source)",
        )
    )
    placeholder_row = reviews.sparkSession.sql("SELECT 'all' AS scope, '' AS source")
    return (
        union_all(per_key, placeholder_row)
        .groupBy("scope", "source")
        .agg(
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in count_conditions}
            ),
            *aliased_columns(
                distinct_keys="count(review_id)",
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
            ),
        )
        .selectExpr(
            "scope",
            "source",
            "reviews",
            *missing_checks,
            "reviews - distinct_keys AS repeated",
            "bad_times",
            "first_ts",
            "last_ts",
            "last_24h",
            "if(reviews > 0 AND bad_times < greatest(1, reviews DIV 20), 'ok', 'check') AS status",
        )
    )


def with_review_key(reviews: DataFrame) -> DataFrame:
    """Add the ``content`` column of ``REVIEW_KEY``, which identifies reviews without an id by product, time and text."""
    return reviews.selectExpr(
        "*",
        "if(review_id = '', to_json(array(product_code, created_at, text)), '') AS content",
    )


def deduplicate_reviews(*inputs: DataFrame) -> DataFrame:
    """Return the cleaned first record of each review, with its ``arrival`` order and per-input counts in ``copies``.

    Inputs take precedence in the order given. Their rows are ordered by ``row_id``, or else ``body_id`` and ``item_no``.
    """
    schema = (
        f"{schemas.PRODUCT_REVIEWS}, product_url string, body_id bigint, item_no int"
    )
    indexed_inputs = (
        df.selectExpr("*", f"{index} AS input") for index, df in enumerate(inputs)
    )
    cleaned = union_all(
        create_empty_df(inputs[0].sparkSession, schema), *indexed_inputs
    ).select(
        *aliased_columns(
            arrival="struct(input, coalesce(row_id, body_id) AS position, item_no)",
            source=first_non_empty(trim("source"), "'Unknown'"),
            review_id=trim("review_id"),
            **_ARCHIVE_COLUMN_EXPRS,
        )
    )
    count_exprs = ", ".join(
        f"count_if(arrival.input = {index})" for index in range(len(inputs))
    )
    return (
        with_review_key(cleaned)
        .groupBy(*REVIEW_KEY)
        .agg(
            *aliased_columns(
                kept=f"min(struct(arrival, {', '.join(_ARCHIVE_COLUMN_EXPRS)}))",
                copies=f"array({count_exprs})",
            )
        )
        .select("source", "review_id", "kept.*", "copies")
    )


def merge_reviews(
    archive: DataFrame, previously_fetched: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Merge fetched marketplace reviews into the archive, keeping the entire first record of each review.

    Archived reviews keep their ``row_id`` and new reviews continue the sequence. ``copies`` counts a review's rows in
    ``archive`` and ``fetched``, with a minimum of one, so merging the same responses is idempotent.
    """
    deduplicated = materialize(
        deduplicate_reviews(
            archive,
            previously_fetched,
            fetched.selectExpr("*", f"'{MARKET}' AS source"),
        )
    )
    existing_reviews = deduplicated.filter("arrival.input = 0").selectExpr(
        "*", "arrival.position AS row_id", "'archive' AS origin"
    )
    max_row_id = existing_reviews.selectExpr("coalesce(max(row_id), 0)").first()[0]
    new_reviews = number_rows(
        deduplicated.filter("arrival.input > 0"), [], ["arrival"], "number"
    ).selectExpr(
        "* EXCEPT (number)", f"{max_row_id}L + number AS row_id", "'fetched' AS origin"
    )
    return with_created_ts(union_all(existing_reviews, new_reviews)).selectExpr(
        "* EXCEPT (arrival, copies)", "greatest(1, copies[0] + copies[2]) AS copies"
    )


@dataclass(frozen=True)
class ReviewSearch:
    """Search filters for normalised reviews. Unset filters match all rows."""

    source: str | None = None
    day: date | None = None
    product_code: str | None = None
    option_size: str | None = None
    low_rating: bool = False
    text: str = ""

    def condition(self) -> str:
        """Combine the filters into one predicate. Text search is case-insensitive over review text and product name."""
        equality_filters = {
            name: getattr(self, name)
            for name in ("source", "day", "product_code", "option_size")
        }
        conditions = [
            f"{name} = {literal(value)}"
            for name, value in equality_filters.items()
            if value is not None
        ]
        if self.low_rating:
            conditions.append("rating <= 2")
        if self.text:
            conditions.append(
                any_of(
                    contains(f"lower({name})", self.text.lower())
                    for name in ("text", "product_name")
                )
            )
        return all_of(conditions)


def order_feed(
    reviews: DataFrame, sort_orders: Iterable[str] = tuple(FEED_ORDERS), k: int = 60
) -> DataFrame:
    """Return the top ``k`` reviews for each of the named ``sort_orders``."""
    ranked = top_per_order(
        reviews, [], {name: FEED_ORDERS[name] for name in sort_orders}, k
    )
    return ranked.select("sort_order", "place", *reviews.columns)


def list_facets(
    reviews: DataFrame, facets: Sequence[str] = ("product", "size")
) -> DataFrame:
    """Return product and size facet values with review counts, labelling each product with its first-seen name."""
    facet_columns = {
        "product": "product_code, product_name",
        "size": "option_size, option_size",
    }
    stack_args = ", ".join(f"'{facet}', {facet_columns[facet]}" for facet in facets)
    return (
        reviews.selectExpr(
            "row_id", f"stack({len(facets)}, {stack_args}) AS (facet, value, label)"
        )
        .filter("value != ''")
        .groupBy("facet", "value")
        .agg(*aliased_columns(label="min_by(label, row_id)", reviews="count(*)"))
    )
