"""Shared SQL fragments for the DuckDB reference queries.

The reference queries use straightforward SQL, with range joins and subqueries over ``rule_book``, and share no logic
with the Spark code. The tests check that both implementations return the same results.
"""

from __future__ import annotations

SPACE = r"[\t-\r\x{85}\p{Z}]"
NOT_SPACE = r"[^\t-\r\x{85}\p{Z}]"
NUMBER = r"-?[0-9]{1,15}(\.[0-9]+)?"

MODES = "(VALUES ('daily', 1), ('weekly', 7)) AS modes(mode, length)"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``, treating null as ''."""
    return f"regexp_replace(coalesce({text}, ''), '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    """Trim ``text`` and collapse consecutive whitespace into a single space."""
    return f"regexp_replace({trim_whitespace(text)}, '{SPACE}+', ' ', 'g')"


def clean_cell(text: str) -> str:
    """Trim ``text`` and replace a 'nan' value (case-insensitive) with ''."""
    return f"CASE WHEN lower({trim_whitespace(text)}) = 'nan' THEN '' ELSE {trim_whitespace(text)} END"


def total(value: str, where: str = "true") -> str:
    """Sum ``value`` as a BIGINT, defaulting to 0 when there are no values."""
    return f"CAST(coalesce(sum({value}) FILTER (WHERE {where}), 0) AS BIGINT)"


def sum_money(value: str, where: str = "true") -> str:
    """Sum ``value`` as a DECIMAL(18,2), defaulting to 0 when there are no values."""
    return f"CAST(coalesce(sum({value}) FILTER (WHERE {where}), 0) AS DECIMAL(18,2))"


def row_number(order_by: str, partition_by: str = "") -> str:
    """Build a 1-based row number expression over an optionally partitioned window."""
    return f"CAST(row_number() OVER ({partition_by and f'PARTITION BY {partition_by} '}ORDER BY {order_by}) AS INTEGER)"


def relative_change(current: str, baseline: str) -> str:
    """Compute the relative change; a zero baseline gives 0 if ``current`` is also zero, otherwise 1."""
    return f"CASE WHEN {baseline} <> 0 THEN ({current} - {baseline}) / {baseline} WHEN {current} = 0 THEN 0 ELSE 1 END"


def terms(rule_set: str) -> str:
    """Build a subquery that selects the terms in ``rule_set``."""
    return f"(SELECT term FROM rule_book WHERE rule_set = '{rule_set}')"


def holds(text: str, rule_set: str, term: str = "r.term") -> str:
    """Build a predicate that checks whether ``text`` contains any term in ``rule_set``."""
    return f"EXISTS (SELECT 1 FROM rule_book r WHERE r.rule_set = '{rule_set}' AND contains({text}, {term}))"


def rule_matches(text: str, campaign: str | None = None) -> str:
    """Build a predicate that matches the rule aliased as ``r`` against ``text`` and, if given, ``campaign``."""

    def term_matches(column: str, term: str) -> str:
        whole_word_pattern = (
            f"'(^|[^a-z0-9])' || regexp_escape(lower({term})) || '([^a-z0-9]|$)'"
        )
        return f"""CASE WHEN coalesce({term}, '') = '' THEN true
            WHEN NOT contains(lower({column}), lower({term})) THEN false
            WHEN r.whole_word THEN regexp_matches(lower({column}), {whole_word_pattern}) ELSE true END"""

    conditions = [term_matches(text, "r.term"), term_matches(text, "r.and_term")]
    return " AND ".join(
        [*conditions, term_matches(campaign, "r.campaign_term")]
        if campaign
        else conditions
    )


def first_matching_label(rule_set: str, text: str, campaign: str | None = None) -> str:
    """Build a subquery that selects the label of the first matching rule in ``rule_set``, ordered by rule ID."""
    condition = f"r.rule_set = '{rule_set}' AND {rule_matches(text, campaign)}"
    return f"(SELECT arg_min(r.label, r.rule_id) FROM rule_book r WHERE {condition})"
