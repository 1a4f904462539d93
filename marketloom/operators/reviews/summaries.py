"""Review counts and sample texts per day, product and complaint aspect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import array_literal, literal, aliased_columns
from marketloom.functions.numbers import rounded_percent
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import contains_any, normalize_whitespace
from marketloom.operators.combining import union_all
from marketloom.operators.ranking import (
    first_per_group,
    list_by_place,
    number_rows,
    top_per_group,
)
from marketloom.operators.reviews.archive import NO_PRODUCT, RATED_HIGH, RATED_LOW
from marketloom.operators.reviews.wording import LABEL_COUNTS, remove_spaces
from marketloom.runtime import materialize

FIRST_PRODUCT_NAME = "min_by(product_name, row_id)"

# Sample texts that share a prefix of this length look identical to readers, so they count as duplicates.
SAMPLE_DEDUP_PREFIX_LENGTH = 120


def daily_trend(labelled: DataFrame) -> DataFrame:
    """Compute total, complaint and positive review counts and rates for each day that has reviews."""
    return (
        labelled.groupBy("day")
        .agg(*aliased_columns(reviews="count(*)", **LABEL_COUNTS))
        .selectExpr(
            "*",
            "complaints / reviews AS complaint_rate",
            "positives / reviews AS positive_rate",
        )
    )


def count_aspects(labelled: DataFrame, rules: RuleBook) -> DataFrame:
    """Count complaints per aspect, including zero counts. A complaint can match several aspects or none."""
    aspects = rules.by_label("aspect")
    aspect_exprs = "".join(
        f", if({contains_any('compact', remove_spaces(rules.terms_of('aspect', name)))}, {literal(name)}, NULL)"
        for name in aspects
    )
    matched_aspects = (
        labelled.filter("label = 'complaint'")
        .selectExpr("replace(clean_text, ' ', '') AS compact")
        .selectExpr(
            f"explode(array(string(NULL){aspect_exprs})) AS aspect", "1 AS found"
        )
        .filter("aspect IS NOT NULL")
    )
    all_aspects = labelled.sparkSession.sql(
        f"SELECT explode({array_literal(aspects)}) AS aspect"
    )
    return (
        union_all(matched_aspects, all_aspects)
        .groupBy("aspect")
        .agg(*aliased_columns(complaints="count(found)"))
    )


def rank_issue_rates(tagged: DataFrame) -> DataFrame:
    """Compute size-mention and low-rating rates per product, and rank products by each rate and by their sum."""
    rate_exprs = {
        f"{tag}_rate": rounded_percent(
            f"count_if(array_contains(tags, '{tag}'))", "count(*)"
        )
        for tag in ("size", "low")
    }
    rates = tagged.groupBy("product_code").agg(
        *aliased_columns(
            product_name=FIRST_PRODUCT_NAME, reviews="count(*)", **rate_exprs
        )
    )
    scores = {"size": "size_rate", "low": "low_rate", "both": "size_rate + low_rate"}
    stack_args = ", ".join(f"'{name}', {score}" for name, score in scores.items())
    unpivoted = rates.selectExpr(
        "*", f"stack({len(scores)}, {stack_args}) AS (ranking, score)"
    )
    order_by = ["score DESC", "reviews DESC", "product_code"]
    return (
        number_rows(unpivoted, ["ranking"], order_by, "place")
        .groupBy(*rates.columns)
        .agg(
            *aliased_columns(
                **{
                    f"{name}_place": f"max(if(ranking = '{name}', place, NULL))"
                    for name in scores
                }
            )
        )
    )


def sample_texts(
    reviews: DataFrame, key: str, order_by: Sequence[str], k: int = 2
) -> DataFrame:
    """Collect the first ``k`` deduplicated texts per ``key`` and rating band into ``low_texts`` and ``high_texts``."""
    texts = reviews.filter(f"({RATED_LOW} OR {RATED_HIGH}) AND text != ''").selectExpr(
        key,
        "row_id",
        "created_ts",
        f"{RATED_HIGH} AS is_high",
        f"{normalize_whitespace('text')} AS text",
    )
    deduplicated = first_per_group(
        texts, [key, "is_high", f"left(text, {SAMPLE_DEDUP_PREFIX_LENGTH})"], order_by
    )
    return (
        top_per_group(deduplicated, [key, "is_high"], order_by, k)
        .groupBy(key)
        .agg(
            *aliased_columns(
                low_texts=list_by_place("text", "NOT is_high"),
                high_texts=list_by_place("text", "is_high"),
            )
        )
    )


def build_scorecards(
    reviews: DataFrame, min_reviews: int = 3, k: int = 20
) -> DataFrame:
    """Return the ``k`` products with the highest share of low ratings, with low- and high-rated sample texts."""
    products = (
        reviews.filter(f"product_code != '{NO_PRODUCT}'")
        .groupBy("product_code")
        .agg(
            *aliased_columns(
                product_name=FIRST_PRODUCT_NAME,
                reviews="count(*)",
                low_reviews=f"count_if({RATED_LOW})",
                high_reviews=f"count_if({RATED_HIGH})",
            )
        )
        .filter(f"reviews >= {min_reviews}")
        .selectExpr("*", f"{rounded_percent('low_reviews', 'reviews')} AS low_rate")
    )
    worst_products = materialize(
        top_per_group(
            products, [], ["low_rate DESC", "reviews DESC", "product_code"], k
        )
    )
    product_reviews = reviews.join(
        F.broadcast(worst_products), "product_code", "left_semi"
    )  # Safe to broadcast: at most k rows
    return _with_samples(
        worst_products.select("place", *products.columns),
        sample_texts(product_reviews, "product_code", ["row_id"]),
    )


def build_daily_samples(tagged: DataFrame) -> DataFrame:
    """Return each day's review counts with its latest low- and high-rated sample texts."""
    counts = tagged.groupBy("day").agg(
        *aliased_columns(
            reviews="count(*)", low_tagged="count_if(array_contains(tags, 'low'))"
        )
    )
    return _with_samples(
        counts, sample_texts(tagged, "day", ["created_ts DESC", "row_id"])
    )


def _with_samples(df: DataFrame, samples: DataFrame) -> DataFrame:
    join_key, *sample_columns = samples.columns
    sample_exprs = (f"coalesce({name}, array()) AS {name}" for name in sample_columns)
    return df.join(samples, join_key, "left").selectExpr(*df.columns, *sample_exprs)
