"""Select a readable title from captions, alt text and headings."""

from __future__ import annotations

from marketloom.functions.expressions import is_in, let, literal
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import contains_any, matches, normalize_whitespace

MIN_TITLE_LENGTH = 2
MAX_TITLE_LENGTH = 90
# Shorter text that contains a UI term is treated as a button label rather than a headline.
MIN_HEADLINE_LENGTH = 25
FILE_HASH_PATTERN = r"^[a-f0-9_-]{18,}\z"
QUOTES_AND_SPACE = " '\""


def choose_title(candidates: str, rules: RuleBook) -> str:
    """Return the longest non-navigation text in the ``candidates`` array, or ''. File names rank last."""
    is_valid = (
        f"length(_text) >= {MIN_TITLE_LENGTH} AND NOT {contains_any('_text', rules.terms('excluded_code'))}"
        f" AND NOT {is_in('lower(_text)', rules.terms('nav'))}"
    )
    junk_terms = rules.terms("junk")
    is_junk = let(
        "lower(_text)",
        lambda text: f"{contains_any(text, junk_terms)} OR {matches(text, FILE_HASH_PATTERN)}",
    )
    valid_texts = f"filter(transform({candidates}, _text -> {normalize_whitespace('_text')}), _text -> {is_valid})"
    best_title = f"array_max(transform({valid_texts}, _text -> struct(NOT {is_junk}, length(_text), _text AS text))).text"

    def finalize_title(title: str) -> str:
        is_button = f"length({title}) < {MIN_HEADLINE_LENGTH} AND {contains_any(f'lower({title})', rules.terms('ui'))}"
        return f"if({is_button}, '', left({title}, {MAX_TITLE_LENGTH}))"

    return let(
        f"btrim(coalesce({best_title}, ''), {literal(QUOTES_AND_SPACE)})",
        finalize_title,
    )
