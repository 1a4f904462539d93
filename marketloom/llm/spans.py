"""Spark SQL expressions for locating and replacing text spans.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive). No expression is
quadratic in the number of spans or rescans the text for each span, so they scale to long texts with many spans.
"""

from __future__ import annotations

from marketloom.functions.expressions import let, literal


def cumulative_sums(values: str) -> str:
    """Return the inclusive prefix sums of an array."""
    return _prefix_scan(values, "{} + {}")


def locate_matches(
    text: str, pattern: str, group: int = 0, whole_matches: bool = False
) -> str:
    """Return the span and ``value`` of each leftmost, non-overlapping match, or of its capture ``group``.

    The group must end where the match ends. With ``whole_matches``, the span always covers the full match.
    """
    regex = literal(pattern)
    value_expr = f"regexp_extract(matched, {regex}, {group})" if group else "matched"

    def build_span(value: str) -> str:
        return f"named_struct('start', stop - length({'matched' if whole_matches else value}), 'end', stop, 'value', {value})"

    def build_match_spans(matches: str) -> str:
        gaps = f"if(size({matches}) = 0, array(), slice(split({text}, {regex}), 1, size({matches})))"
        ends = cumulative_sums(
            f"zip_with({gaps}, {matches}, (gap, matched) -> length(gap) + length(matched))"
        )
        return f"zip_with({matches}, {ends}, (matched, stop) -> {let(value_expr, build_span)})"

    return let(f"regexp_extract_all({text}, {regex}, 0)", build_match_spans)


def prefix_max_ends(spans: str) -> str:
    """Return the running maximum end offset of spans sorted by start, with a leading 0."""
    return _prefix_scan(f"array_prepend({spans}.end, 0)", "greatest({}, {})")


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace ``spans`` in ``text``, merging overlapping or adjacent ones. The spans must be sorted by start."""
    # UTF-32 is fixed-width, so code points map directly to byte offsets. The BOM preserves a leading U+FEFF.
    encoded = f"encode(concat(' ', {text}), 'UTF-32')"
    starts = f"array_append({spans}.start, length({text}))"
    gaps = f"zip_with({prefix_max_ends(spans)}, {starts}, (reach, next) -> struct(reach AS start, next - reach AS size))"
    filtered_gaps = let(
        gaps,
        lambda all_gaps: f"filter({all_gaps}, (gap, i) -> gap.size > 0 OR i IN (0, size({all_gaps}) - 1))",
    )

    def join_gaps(utf32_bytes: str) -> str:
        gap_text = f"decode(concat(X'0000FEFF', substring({utf32_bytes}, 4 * gap.start + 5, 4 * gap.size)), 'UTF-32')"
        return f"array_join(transform({filtered_gaps}, gap -> {gap_text}), {literal(replacement)})"

    return f"if(size({spans}) > 0, {let(encoded, join_gaps)}, {text})"


def _prefix_scan(values: str, combine_template: str) -> str:
    """Build a Hillis-Steele prefix scan. Appending to an array in ``aggregate`` would copy it for every element."""
    combine_expr = combine_template.format("own", "done[i - shiftleft(1, level)]")
    step = f"(done, level) -> transform(done, (own, i) -> if(i < shiftleft(1, level), own, {combine_expr}))"
    return let(
        values,
        lambda array: f"aggregate(sequence(0, int(log2(size({array}) + 1))), {array}, {step})",
    )
