"""Review text analysis: tokens, tags, polarity and label. Each step is a projection, with no shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    array_literal,
    columns,
    computed_once,
    is_in,
)
from marketloom.functions.rules import RuleBook, first_matching_label
from marketloom.functions.text import (
    WHITESPACE_CHAR_CLASS,
    contains_any,
    extract_all,
    join_texts,
    quoted,
    replace_all,
)

SIZE_DIRECTIONS = ("too_small", "too_big", "other")
LABEL_COUNTS = {
    "complaints": "count_if(label = 'complaint')",
    "positives": "count_if(label = 'positive')",
}

URL_PATTERN = rf"(?i)(?:https?://|www\.)[^{WHITESPACE_CHAR_CLASS}]+"
HASHTAG_PATTERN = "#[A-Za-z0-9_가-힣]+"
TOKEN_CHARACTER = "[a-z0-9가-힣]"

# Matches runs of symbols and whitespace, except a single plain space.
_SEPARATORS = r"[^\p{L}\p{N}_](?:[^\p{L}\p{N}_]+|(?<! ))"


def normalize_review_text(text_expr: str) -> str:
    """Build an expression that lowercases text, removes URLs, hashtags and symbols, and collapses whitespace."""
    cleaned = replace_all(
        replace_all(
            replace_all(f"coalesce({text_expr}, '')", URL_PATTERN, " "),
            HASHTAG_PATTERN,
            " ",
        ),
        _SEPARATORS,
        " ",
    )
    return f"lower(trim({cleaned}))"


def remove_spaces(terms: Iterable[str]) -> list[str]:
    """Remove spaces from terms to match against space-stripped text, since Korean spacing varies by writer."""
    return [term.replace(" ", "") for term in terms]


def with_tokens(reviews: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``clean_text`` and ``tokens``, stripping up to one particle and one ending per token and removing stop words."""
    stems = replace_all(
        "clean_text", f"[0-9](?<!{TOKEN_CHARACTER}.)[0-9]*+(?!{TOKEN_CHARACTER})"
    )
    for suffixes in (rules.terms("particle"), rules.terms("ending")):
        stems = _strip_suffix(stems, suffixes)
    words = extract_all(stems, TOKEN_CHARACTER + "{2,}")
    tokens = f"filter({words}, token -> NOT {is_in('token', rules.terms('stop'))})"
    return reviews.selectExpr(
        "*", f"{normalize_review_text('text')} AS clean_text"
    ).selectExpr("*", f"{tokens} AS tokens")


def with_tags(reviews: DataFrame, rules: RuleBook) -> DataFrame:
    """Extend the ``tags`` of normalised reviews, fill in ``size_direction`` and add the product ``category``."""
    tag_conditions = {
        "low": "rating <= 2",
        "size": f"{_contains_rule_terms(rules, 'size')} OR {is_in('fit_q', rules.terms('off_fit'))}",
        "req": f"{_contains_rule_terms(rules, 'ask')} OR {_contains_rule_terms(rules, 'demand')}",
    }
    inferred_tags = ", ".join(
        f"if({condition}, '{tag}', NULL)" for tag, condition in tag_conditions.items()
    )
    derived_columns = columns(
        tags=f"sort_array(array_except(concat(coalesce(tags, array()), array({inferred_tags})), array(string(NULL))))",
        size_direction=f"""CASE WHEN {is_in('size_direction', SIZE_DIRECTIONS)} THEN size_direction
            WHEN {_contains_rule_terms(rules, 'small')} THEN 'too_small' WHEN {_contains_rule_terms(rules, 'big')} THEN 'too_big'
            ELSE 'other' END""",
        category=first_matching_label(
            rules["category"], "_product", otherwise="'other'"
        ),
    )
    product_expr = f"lower({join_texts('product_name', 'product_code')}) AS _product"
    return (
        _with_compact_text(reviews, product_expr)
        .withColumns(derived_columns)
        .drop("_compact", "_product")
    )


def with_polarity(reviews: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``pos_score`` and ``neg_score`` from ``clean_text``. A negator right after a seed word flips its polarity."""

    def match_terms(rule_name: str) -> str:
        return f"filter({array_literal(rules.terms(rule_name))}, term -> contains(clean_text, term)) AS _{rule_name}"

    def count_negations(seeds_column: str) -> str:
        is_negated = "contains(clean_text, concat(seed, negator)) OR contains(clean_text, concat(seed, ' ', negator))"
        return f"aggregate({seeds_column}, 0, (pairs, seed) -> pairs + size(filter(_negator, negator -> {is_negated})))"

    return (
        reviews.selectExpr(
            "*", match_terms("pos"), match_terms("neg"), match_terms("negator")
        )
        .selectExpr(
            "*",
            f"{count_negations('_pos')} AS _pos_turned",
            f"{count_negations('_neg')} AS _neg_turned",
        )
        .selectExpr(
            *reviews.columns,
            "greatest(0, size(_pos) - _pos_turned) + _neg_turned AS pos_score",
            "greatest(0, size(_neg) + _pos_turned - _neg_turned) AS neg_score",
        )
    )


def with_label(reviews: DataFrame, rules: RuleBook) -> DataFrame:
    """Add a ``label`` of 'complaint', 'positive' or 'neutral' to tagged and scored reviews.

    Three-star reviews are classified by their text, which can also mark a highly rated review as a complaint.
    """
    has_complaint_hint = _contains_rule_terms(rules, "hint")
    is_hidden_complaint = (
        f"({_contains_rule_terms(rules, 'defect')} AND {_contains_rule_terms(rules, 'action')})"
        f" OR ({has_complaint_hint} AND {contains_any('clean_text', rules.terms('severe'))})"
    )
    is_urgent_request = f"array_contains(tags, 'req') AND ({_contains_rule_terms(rules, 'demand')} OR neg_score > pos_score)"
    is_mostly_negative = "neg_score >= 2 AND neg_score > pos_score"
    has_complaint_text = f"neg_score >= 1 AND ({has_complaint_hint} OR ({is_mostly_negative}) OR ({is_urgent_request}))"
    label_expr = f"""CASE
        WHEN rating <= 2 THEN 'complaint'
        WHEN rating >= 4 THEN if({is_hidden_complaint}, 'complaint', 'positive')
        WHEN {has_complaint_text} THEN 'complaint'
        WHEN pos_score >= 2 AND pos_score > neg_score THEN 'positive'
        ELSE 'neutral' END"""
    return computed_once(
        _with_compact_text(reviews).selectExpr(
            "* EXCEPT (_compact)", f"{label_expr} AS label"
        ),
        "label",
    )


def analyze_reviews(reviews: DataFrame, rules: RuleBook) -> DataFrame:
    """Add tokens, tags, scores and a label to normalised reviews. Spark prunes the columns a report does not use."""
    return with_label(
        with_polarity(with_tags(with_tokens(reviews, rules), rules), rules), rules
    )


def _with_compact_text(reviews: DataFrame, *extra_exprs: str) -> DataFrame:
    return reviews.selectExpr("*", "replace(text, ' ', '') AS _compact", *extra_exprs)


def _contains_rule_terms(rules: RuleBook, rule_name: str) -> str:
    return contains_any("_compact", remove_spaces(rules.terms(rule_name)))


def _strip_suffix(text_expr: str, suffixes: Iterable[str]) -> str:
    """Strip from each token the first matching suffix that leaves at least two characters.

    A suffix that ends with an earlier one is unreachable. With those removed, the first match is also the
    longest, so a single left-to-right pass over the text finds it.
    """
    reachable_suffixes: list[str] = []
    for suffix in suffixes:
        if not suffix.endswith(tuple(reachable_suffixes)) and re.fullmatch(
            TOKEN_CHARACTER + "*", suffix
        ):
            reachable_suffixes.append(suffix)
    alternation = "|".join(quoted(suffix) for suffix in reachable_suffixes if suffix)
    # A one-character lookahead rejects most positions without trying every suffix.
    first_chars = "".join(sorted({suffix[:1] for suffix in reachable_suffixes}))
    suffix_pattern = f"(?=[{first_chars}])(?<={TOKEN_CHARACTER}{{2}})(?:{alternation})(?!{TOKEN_CHARACTER})"
    return replace_all(text_expr, suffix_pattern) if alternation else text_expr
