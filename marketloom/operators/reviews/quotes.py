"""Score review sentences and select the best ones as quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import literal, aliased_columns
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import (
    contains_any,
    count_matching_terms,
    matches,
    normalize_whitespace,
)
from marketloom.operators.ranking import first_per_group, list_by_place, top_per_group
from marketloom.operators.reviews.summaries import FIRST_PRODUCT_NAME
from marketloom.operators.reviews.wording import normalize_review_text

SENTENCE_BREAK = " (?<=[.?!。？！] )"
MIN_SENTENCE_LENGTH = 15
MAX_SENTENCE_LENGTH = 160
MIN_QUOTE_SCORE = 2


def score_sentences(reviews: DataFrame, rules: RuleBook) -> DataFrame:
    """Explode ``text`` into sentences and score each as a positive and a negative quote. Other columns pass through.

    Specific and longer sentences score higher; generic phrases are penalised.
    """
    all_sentences = f"split({normalize_whitespace('text')}, {literal(SENTENCE_BREAK)})"
    sentences = (
        f"filter({all_sentences}, piece -> length(piece) >= {MIN_SENTENCE_LENGTH})"
    )
    truncated = f"concat(rtrim(left(piece, {MAX_SENTENCE_LENGTH})), '…')"
    display_text = f"if(length(piece) > {MAX_SENTENCE_LENGTH}, {truncated}, piece)"
    bonus_conditions = [
        matches("sentence", "[0-9]"),
        contains_any("sentence", rules.terms("detail")),
        "length(sentence) >= 40",
        "length(sentence) >= 70",
    ]
    generic_phrase_count = count_matching_terms("sentence", rules.terms("trivial"))
    bonus = f"{' + '.join(f'int({condition})' for condition in bonus_conditions)} - 3 * {generic_phrase_count}"
    return (
        reviews.selectExpr(
            "* EXCEPT (text)", f"posexplode({sentences}) AS (position, piece)"
        )
        .selectExpr(
            "* EXCEPT (position, piece)",
            "position + 1 AS sentence_no",
            f"{display_text} AS sentence",
        )
        .selectExpr("*", f"{normalize_review_text('sentence')} AS _words")
        .select(
            "*",
            *aliased_columns(
                _praise=count_matching_terms("_words", rules.terms("pos")),
                _blame=count_matching_terms("_words", rules.terms("neg")),
                _aspects=count_matching_terms(
                    "_words", (rule.term for rule in rules["aspect"])
                ),
                _bonus=bonus,
            ),
        )
        .selectExpr(
            "* EXCEPT (_words, _praise, _blame, _aspects, _bonus)",
            "2 * _praise - 2 * _blame + _bonus AS pos_score",
            "2 * _blame - _praise + _aspects + _bonus AS neg_score",
        )
    )


def get_most_reviewed_products(reviews: DataFrame, k: int = 24) -> DataFrame:
    """Return the top ``k`` products by review count."""
    products = reviews.groupBy("product_code").agg(
        *aliased_columns(product_name=FIRST_PRODUCT_NAME, reviews="count(*)")
    )
    return top_per_group(products, [], ["reviews DESC", "product_code"], k).select(
        "place", *products.columns
    )


def filter_reviews_by_products(
    reviews: DataFrame, top_products: DataFrame
) -> DataFrame:
    """Filter reviews to the small set of products returned by :func:`get_most_reviewed_products`."""
    return reviews.join(F.broadcast(top_products), "product_code", "left_semi")


def pick_highlights(
    labelled: DataFrame, top_products: DataFrame, rules: RuleBook, k: int = 2
) -> DataFrame:
    """Add the top ``k`` distinct positive (``praise``) and negative (``blame``) sentences to ``top_products``."""
    non_neutral = labelled.filter("label != 'neutral'").select(
        "product_code", "label", "row_id", "created_ts", "text"
    )
    candidates = (
        score_sentences(non_neutral, rules)
        .selectExpr(
            "*", "explode(array(if(label = 'positive', pos_score, neg_score))) AS score"
        )
        .filter(f"score >= {MIN_QUOTE_SCORE}")
    )
    group_keys = ["product_code", "label"]
    order_by = ["score DESC", "created_ts DESC", "row_id", "sentence_no"]
    positive_quotes, negative_quotes = (
        list_by_place("sentence", f"label = '{label}'")
        for label in ("positive", "complaint")
    )
    quotes = (
        top_per_group(
            first_per_group(candidates, [*group_keys, "sentence"], order_by),
            group_keys,
            order_by,
            k,
        )
        .groupBy("product_code")
        .agg(*aliased_columns(praise=positive_quotes, blame=negative_quotes))
    )
    return top_products.join(quotes, "product_code", "left").selectExpr(
        *top_products.columns,
        "coalesce(praise, array()) AS praise",
        "coalesce(blame, array()) AS blame",
    )
