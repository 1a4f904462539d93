"""Detect and redact credentials in text using only Spark SQL functions.

Regex patterns detect secrets in known formats. Randomness tests detect keys in unknown formats among long alphanumeric
tokens, using a significance level calibrated on the whole corpus for each encoding and length class.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import case_when, let, literal
from marketloom.llm.frames import with_struct_fields
from marketloom.llm.randomness import (
    SIGNIFICANCE_LEVELS,
    select_significance_level,
    score_randomness,
)
from marketloom.llm.spans import locate_matches, prefix_max_ends, replace_spans

SignificanceLevels = Mapping[tuple[str, int], float]


@dataclass(frozen=True)
class SecretPattern:
    """A secret detection rule: a ``regex`` match, or its trailing ``group``, of at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Shorter tokens have too few characters for any test to distinguish a key from an identifier.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"


def calibrate_levels(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> SignificanceLevels:
    """Return the p-value threshold for each encoding and length class that needs more than the lowest level.

    Candidate tokens are deduplicated across all ``text`` values. The driver collects only one row of counts for each
    of the few hundred possible classes.
    """
    tokens_df = docs.selectExpr(
        f"explode(regexp_extract_all(text, {literal(CANDIDATE_PATTERN)}, 0)) AS token"
    )
    scored_df = tokens_df.selectExpr(
        "xxhash64(token) AS token", f"inline(array({score_randomness('token')}))"
    )
    pass_count_exprs = ", ".join(
        f"count_if(p_value >= {literal(level)})" for level in SIGNIFICANCE_LEVELS
    )
    grouped_scores = (
        scored_df.filter(f"p_value >= {literal(SIGNIFICANCE_LEVELS[0])}")
        .distinct()
        .groupBy("encoding", "length_class")
    )
    levels = {
        (encoding, length_class): select_significance_level(
            pass_counts, false_discovery_rate
        )
        for encoding, length_class, pass_counts in grouped_scores.agg(
            F.expr(f"array({pass_count_exprs})")
        ).collect()
    }
    return {
        key: level for key, level in levels.items() if level > SIGNIFICANCE_LEVELS[0]
    }


def find_secrets(
    docs: DataFrame,
    levels: SignificanceLevels | None = None,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full ``text``, without a shuffle.

    Spans use code point offsets and are sorted by start, then by pattern order. Patterns match independently, so their
    spans may overlap. A token that passes the randomness tests is added as ``random_<encoding>`` unless a pattern's
    span covers it. ``levels`` come from :func:`calibrate_levels`, which is run on ``docs`` by default.
    Null and empty texts have no secrets, and duplicate rows are preserved.

    If a pattern specifies a capture group, the span covers only that group, such as the value in ``token = ...``. With
    ``whole_matches`` it covers the full match, including the name; the minimum length still applies to the group.
    """
    return with_struct_fields(
        docs,
        F.struct(
            F.expr(_secret_spans_expr(docs, levels, patterns, whole_matches)).alias(
                "secrets"
            )
        ),
    )


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    levels: SignificanceLevels | None = None,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` in ``text``. All rows are kept, and null text stays null."""
    redacted_expr = let(
        _secret_spans_expr(docs, levels, patterns),
        lambda spans: replace_spans("text", spans, replacement),
    )
    return with_struct_fields(docs, F.struct(F.expr(redacted_expr).alias("text")))


def _secret_spans_expr(
    docs: DataFrame,
    levels: SignificanceLevels | None,
    patterns: Sequence[SecretPattern],
    whole_matches: bool = False,
) -> str:
    text = "coalesce(text, '')"
    detectors = [
        (
            locate_matches(text, pattern.regex, pattern.group, whole_matches),
            f"if(length(found.value) >= {pattern.min_length}, {literal(pattern.kind)}, NULL)",
        )
        for pattern in patterns
    ]
    detectors.append(
        (
            locate_matches(text, CANDIDATE_PATTERN),
            _random_token_kind_expr(
                calibrate_levels(docs) if levels is None else levels
            ),
        )
    )
    span_arrays = ", ".join(
        f"transform({matches}, found -> struct(found.start, {index} AS number, found.end, {kind} AS kind))"
        for index, (matches, kind) in enumerate(detectors)
    )

    def drop_covered_random_spans(spans: str) -> str:
        predicate_prefix = f"span.number < {len(patterns)} OR span.end >"
        return let(
            prefix_max_ends(spans),
            lambda max_ends: f"filter({spans}, (span, i) -> {predicate_prefix} {max_ends}[i])",
        )

    sorted_spans = let(
        f"sort_array(filter(concat({span_arrays}), span -> span.kind IS NOT NULL))",
        drop_covered_random_spans,
    )
    return f"transform({sorted_spans}, span -> struct(span.kind, span.start, span.end))"


def _random_token_kind_expr(levels: SignificanceLevels) -> str:
    def classify_token(score: str) -> str:
        level_overrides = (
            (
                f"{score}.encoding = {literal(encoding)} AND {score}.length_class = {length_class}",
                literal(level),
            )
            for (encoding, length_class), level in sorted(levels.items())
        )
        return f"if({score}.p_value >= {case_when(level_overrides, literal(SIGNIFICANCE_LEVELS[0]))}, 'random_' || {score}.encoding, NULL)"

    return let(score_randomness("found.value"), classify_token)
