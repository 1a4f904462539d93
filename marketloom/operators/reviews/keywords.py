"""Extract keywords from positive reviews and complaints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import (
    any_of,
    array_literal,
    is_in,
    literal,
    aliased_columns,
)
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import truncate, normalize_whitespace
from marketloom.operators.combining import union_all
from marketloom.operators.ranking import top_per_group
from marketloom.operators.reviews.wording import LABEL_COUNTS
from marketloom.runtime import materialize

GLOBAL = "global"
MIN_CATEGORY_REVIEWS = 12
MIN_LABELLED_USES = 6

TOP_TERMS = {"pos": 5, "neg": 5, "size": 10}
SNIPPET_LENGTH = 140


@dataclass(frozen=True)
class StopwordThresholds:
    """Minimum frequency and sentiment balance, in percent, for a token to count as a stop word."""

    of_reviews: int
    of_products: int
    least_on_either_side: int
    kept: int

    def on_uses(self) -> str:
        """Build the review frequency and sentiment balance predicate, using integer arithmetic for exact bounds."""
        return (
            f"100 * reviews >= {self.of_reviews} * scope_reviews"
            f" AND 100 * least(pos_uses, neg_uses) >= {self.least_on_either_side} * (pos_uses + neg_uses)"
        )

    def on_products(self) -> str:
        """Build the product coverage predicate, using integer arithmetic for exact bounds."""
        return f"100 * products >= {self.of_products} * scope_products"


GLOBAL_LIMITS = StopwordThresholds(
    of_reviews=30, of_products=25, least_on_either_side=30, kept=120
)
CATEGORY_LIMITS = StopwordThresholds(
    of_reviews=35, of_products=30, least_on_either_side=28, kept=80
)


def learn_stopwords(labelled: DataFrame) -> DataFrame:
    """Find frequent, sentiment-neutral tokens, globally and per product category.

    Products are counted last, so product-token pairs are shuffled only for the few tokens that meet the other
    thresholds.
    """
    scope_expr = f"explode(array('{GLOBAL}', category)) AS scope"
    scope_totals = (
        labelled.selectExpr(scope_expr, "product_code")
        .groupBy("scope")
        .agg(
            *aliased_columns(
                scope_reviews="count(*)", scope_products="count(DISTINCT product_code)"
            )
        )
        .filter(f"scope = '{GLOBAL}' OR scope_reviews >= {MIN_CATEGORY_REVIEWS}")
    )
    # Prepend each review's distinct tokens to its full token list to count document and term frequency in one pass.
    per_category = (
        labelled.selectExpr("*", "array_distinct(tokens) AS held")
        .selectExpr(
            "category",
            "label",
            "size(held) AS held_count",
            "concat(held, tokens) AS listed",
        )
        .selectExpr(
            "* EXCEPT (listed)", "posexplode_outer(listed) AS (position, token)"
        )
        .groupBy("category", "token")
        .agg(
            *aliased_columns(
                holders="count_if(position < held_count)",
                labelled_holders="count_if(position < held_count AND label != 'neutral')",
                pos_uses="count_if(position >= held_count AND label = 'positive')",
                neg_uses="count_if(position >= held_count AND label = 'complaint')",
            )
        )
    )
    candidates = materialize(
        per_category.selectExpr("*", scope_expr)
        .groupBy("scope", "token")
        .agg(
            *aliased_columns(
                reviews=f"sum(if(scope = '{GLOBAL}', labelled_holders, holders))",
                pos_uses="sum(pos_uses)",
                neg_uses="sum(neg_uses)",
            )
        )
        .join(
            F.broadcast(scope_totals), "scope"
        )  # Safe to broadcast: one row per rule book category
        .filter(
            f"pos_uses + neg_uses >= {MIN_LABELLED_USES}"
            f" AND if(scope = '{GLOBAL}', {GLOBAL_LIMITS.on_uses()}, {CATEGORY_LIMITS.on_uses()})"
        )
    )
    stopwords = (
        labelled.selectExpr(
            "category", "product_code", "explode_outer(tokens) AS token"
        )
        .join(candidates, "token")
        .filter(f"scope IN ('{GLOBAL}', category)")
        .groupBy(*candidates.columns)
        .agg(*aliased_columns(products="count(DISTINCT product_code)"))
        .filter(
            f"if(scope = '{GLOBAL}', {GLOBAL_LIMITS.on_products()}, {CATEGORY_LIMITS.on_products()})"
        )
    )
    return (
        top_per_group(
            stopwords,
            ["scope"],
            ["reviews DESC", "token"],
            max(GLOBAL_LIMITS.kept, CATEGORY_LIMITS.kept),
        )
        .filter(
            f"place <= if(scope = '{GLOBAL}', {GLOBAL_LIMITS.kept}, {CATEGORY_LIMITS.kept})"
        )
        .select("scope", "token", "reviews", "products", "pos_uses", "neg_uses")
    )


def drop_stopwords(labelled: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove the learned global and category-specific stop words from ``tokens``.

    Each scope has a short, capped list, so the lists are inlined in the filter expression.
    """
    stopwords_by_scope = dict(
        stopwords.groupBy("scope")
        .agg(F.expr("sort_array(collect_list(token))"))
        .collect()
    )
    is_stopword = any_of(
        (
            is_in("token", tokens)
            if scope == GLOBAL
            else f"(category = {literal(scope)} AND {is_in('token', tokens)})"
        )
        for scope, tokens in sorted(stopwords_by_scope.items())
    )
    return labelled.withColumn(
        "tokens", F.expr(f"filter(tokens, token -> NOT {is_stopword})")
    )


def rank_terms(labelled: DataFrame, rules: RuleBook) -> DataFrame:
    """Rank the top tokens in positive reviews, complaints and size complaints, excluding opposite-sentiment seeds."""
    sides_expr = "if(label = 'positive', array('pos'), if(array_contains(tags, 'size'), array('neg', 'size'), array('neg')))"
    is_positive_seed, is_negative_seed = (
        is_in("token", rules.terms(sentiment)) for sentiment in ("pos", "neg")
    )
    term_counts = (
        labelled.filter("label != 'neutral'")
        .selectExpr(f"explode({sides_expr}) AS side", "tokens")
        .selectExpr("side", "explode_outer(tokens) AS token")
        .groupBy("side", "token")
        .agg(*aliased_columns(uses="count(token)"))
        .filter(
            f"uses > 0 AND NOT if(side = 'pos', {is_negative_seed}, {is_positive_seed})"
        )
    )
    return (
        top_per_group(
            term_counts, ["side"], ["uses DESC", "token"], max(TOP_TERMS.values())
        )
        .filter(
            any_of(
                f"(side = '{side}' AND place <= {k})" for side, k in TOP_TERMS.items()
            )
        )
        .select("side", "place", "token", "uses")
    )


def find_example_reviews(
    labelled: DataFrame, top_terms: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` latest reviews containing each top positive or negative term."""
    terms = top_terms.collect()
    positive_terms, negative_terms = (
        array_literal(sorted(row.token for row in terms if row.side == side))
        for side in ("pos", "neg")
    )
    output_columns = ["row_id", "product_code", "rating", "created_ts"]
    matching_reviews = labelled.filter("label != 'neutral'").selectExpr(
        "if(label = 'positive', 'pos', 'neg') AS side",
        f"explode(array_intersect(tokens, if(label = 'positive', {positive_terms}, {negative_terms}))) AS token",
        *output_columns,
        "text",
    )
    return top_per_group(
        matching_reviews, ["side", "token"], ["created_ts DESC", "row_id"], k
    ).selectExpr(
        "side",
        "token",
        "place",
        *output_columns,
        f"{truncate(normalize_whitespace('text'), SNIPPET_LENGTH)} AS snippet",
    )


def build_cooccurrence_graph(
    labelled: DataFrame,
    tokens_per_review: int = 20,
    max_nodes: int = 28,
    max_edges: int = 80,
) -> DataFrame:
    """Build a graph with the most frequent tokens as sentiment-labelled nodes and their top co-occurrences as edges.

    Nodes are selected first, so each review generates pairs only among its few tokens that are nodes.
    """
    review_tokens = f"slice(array_distinct(tokens), 1, {tokens_per_review})"
    counts = (
        labelled.selectExpr("label", f"explode({review_tokens}) AS token")
        .groupBy("token")
        .agg(*aliased_columns(weight="count(*)", **LABEL_COUNTS))
        .filter("weight >= 3")
    )
    sentiment_expr = """CASE WHEN complaints >= 2 AND complaints > positives THEN 'neg'
        WHEN positives >= 2 AND positives > complaints THEN 'pos' ELSE 'neutral' END"""
    node_rows = materialize(
        top_per_group(counts, [], ["weight DESC", "token"], max_nodes).selectExpr(
            "'node' AS kind",
            "token",
            "'' AS partner",
            "weight",
            "positives",
            "complaints",
            f"{sentiment_expr} AS leaning",
        )
    )
    node_tokens = array_literal(sorted(row.token for row in node_rows.collect()))
    pairs = (
        labelled.selectExpr(
            f"sort_array(array_intersect({review_tokens}, {node_tokens})) AS held"
        )
        .selectExpr("held", "posexplode_outer(held) AS (position, token)")
        .selectExpr(
            "token", f"explode(slice(held, position + 2, {max_nodes})) AS partner"
        )
        .groupBy("token", "partner")
        .agg(*aliased_columns(weight="count(*)"))
        .filter("weight >= 2")
    )
    edge_rows = top_per_group(pairs, [], ["weight DESC", "token", "partner"], max_edges)
    return union_all(
        node_rows, edge_rows.selectExpr("'edge' AS kind", "token", "partner", "weight")
    )
