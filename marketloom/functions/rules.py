"""Compile user-defined ordered rules and keyword lists into Spark SQL expressions.

Inlining the rules allows rows to be classified without a join or a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import all_of, any_of, case_when, literal
from marketloom.functions.text import contains, matches, quoted

# Maximum number of rules to collect and compile. Exceeding it raises an error instead of truncating the rule book.
MAX_RULES_CONFIG_KEY = "spark.marketloom.maxRules"
DEFAULT_MAX_RULES = 20_000


@dataclass(frozen=True)
class Rule:
    """Assigns ``label`` to text containing ``term`` and ``and_term``, if its campaign contains ``campaign_term``.

    Terms are matched literally. With ``whole_word``, a match must not be adjacent to an ASCII letter or digit.
    """

    label: str
    term: str
    and_term: str | None = None
    campaign_term: str | None = None
    whole_word: bool = False


class RuleBook:
    """Named rule sets, each in priority order. An unknown rule set is treated as empty."""

    def __init__(self, rule_sets: Mapping[str, Iterable[Rule | str]]) -> None:
        """Store the rule sets. A plain string is shorthand for a rule with that term, labelled with its set's name."""
        self._sets = {
            name: tuple(
                Rule(name, rule) if isinstance(rule, str) else rule for rule in rules
            )
            for name, rules in rule_sets.items()
        }

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> RuleBook:
        """Collect a rule configuration table to the driver, raising ``ValueError`` if it exceeds the rule limit."""
        limit = int(
            rules_df.sparkSession.conf.get(MAX_RULES_CONFIG_KEY, str(DEFAULT_MAX_RULES))
        )
        rows = rules_df.limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(
                f"The rule book has more than {limit} rules; {MAX_RULES_CONFIG_KEY} sets that limit"
            )
        rule_sets = defaultdict(list)
        for row in sorted(rows, key=lambda row: row.rule_id):
            rule_sets[row.rule_set].append(
                Rule(
                    row.label, row.term, row.and_term, row.campaign_term, row.whole_word
                )
            )
        return cls(rule_sets)

    def __getitem__(self, name: str) -> tuple[Rule, ...]:
        return self._sets.get(name, ())

    def terms(self, name: str) -> list[str]:
        """Return the distinct terms of a rule set, in priority order."""
        return list(dict.fromkeys(rule.term for rule in self[name]))

    def lowered_terms(self, name: str) -> list[str]:
        """Return the distinct lowercased terms of a rule set, for matching against lowercased text."""
        return list(dict.fromkeys(rule.term.lower() for rule in self[name]))

    def by_label(self, name: str) -> dict[str, list[Rule]]:
        """Group the rules of a rule set by label."""
        groups = defaultdict(list)
        for rule in self[name]:
            groups[rule.label].append(rule)
        return dict(groups)

    def terms_of(self, name: str, label: str) -> list[str]:
        """Return the terms for ``label`` in a rule set, in priority order."""
        return [rule.term for rule in self[name] if rule.label == label]


def matches_rule(rule: Rule, text: str, campaign: str | None = None) -> str:
    """Build a predicate that checks whether ``rule`` matches the lowercased ``text`` and optional ``campaign``."""
    search_pairs = [
        (text, rule.term),
        (text, rule.and_term),
        (campaign, rule.campaign_term),
    ]
    conditions = []
    for expression, term in search_pairs:
        if expression and term:
            conditions.append(contains(expression, term.lower()))
            if rule.whole_word:
                conditions.append(
                    matches(
                        expression, f"(?<![a-z0-9]){quoted(term.lower())}(?![a-z0-9])"
                    )
                )
    return all_of(conditions)


def matches_any_rule(rules: Iterable[Rule], text: str) -> str:
    """Build a predicate that checks whether any of ``rules`` matches the lowercased ``text``."""
    return any_of(matches_rule(rule, text) for rule in rules)


def first_matching_label(
    rules: Iterable[Rule],
    text: str,
    campaign: str | None = None,
    otherwise: str = "string(NULL)",
) -> str:
    """Return the label of the first rule that matches the lowercased ``text``, or ``otherwise``."""
    return case_when(
        ((matches_rule(rule, text, campaign), literal(rule.label)) for rule in rules),
        otherwise,
    )


def all_matching_labels(rules: Iterable[Rule], text: str) -> str:
    """Return the distinct labels of all rules that match the lowercased ``text``, in rule order."""
    labels = "".join(
        f", if({matches_rule(rule, text)}, {literal(rule.label)}, NULL)"
        for rule in rules
    )
    return f"array_except(array(string(NULL){labels}), array(string(NULL)))"


def lookup_label(rules: Iterable[Rule], value: str, otherwise: str) -> str:
    """Return the label of the first rule whose term equals ``value``, or ``otherwise``."""
    return case_when(
        ((f"{value} = {literal(rule.term)}", literal(rule.label)) for rule in rules),
        otherwise,
    )
