"""Text cleaning and search expressions. Whitespace means any Unicode White_Space character."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

from marketloom.functions.expressions import any_of, literal

WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters, for use inside a regex character class.
WHITESPACE_CHAR_CLASS = (
    r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Decode the ampersand last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}


def matches(text: str, pattern: str) -> str:
    """Check whether the Java regex ``pattern`` matches anywhere in ``text``."""
    return f"regexp_like({text}, {literal(pattern)})"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or return '' if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def extract_all(text: str, pattern: str, group: int = 0) -> str:
    """Extract a capture group from every match, left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def replace_all(text: str, pattern: str, replacement: str = "") -> str:
    """Replace every match. ``replacement`` can reference capture groups, e.g. ``$1``."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def quoted(term: str) -> str:
    """Escape ``term`` so that a regex matches it literally."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def or_empty(text: str) -> str:
    """Return ``text``, or '' if it is null."""
    return f"coalesce({text}, '')"


def trim(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``; null becomes ''."""
    return f"btrim({or_empty(text)}, {literal(WHITESPACE_CHARS)})"


def normalize_whitespace(text: str) -> str:
    """Trim ``text`` like :func:`trim` and collapse each internal run of whitespace to a single space."""
    # A single ASCII space is already normalised, and skipping it avoids most replacements.
    whitespace_pattern = (
        f"[{WHITESPACE_CHAR_CLASS}](?:[{WHITESPACE_CHAR_CLASS}]+|(?<! ))"
    )
    return f"trim({or_empty(replace_all(text, whitespace_pattern, ' '))})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only whitespace."""
    return f"({trim(text)} = '')"


def clean_cell(text: str) -> str:
    """Trim a spreadsheet cell and replace 'nan', the export placeholder for empty cells, with ''."""
    return replace_all(trim(text), r"(?i)^nan\z")


def first_non_empty(*texts: str) -> str:
    """Return the first of ``texts`` that is neither null nor empty, or '' if there is none."""
    return f"coalesce(get(array_remove(array({', '.join(map(or_empty, texts))}), ''), 0), '')"


def join_texts(*texts: str) -> str:
    """Concatenate ``texts`` with single spaces, treating null as ''."""
    return f"concat_ws(' ', {', '.join(map(or_empty, texts))})"


def truncate(text: str, length: int) -> str:
    """Truncate ``text`` to ``length`` characters for display, appending an ellipsis if it was longer."""
    return f"if(length({text}) > {length}, concat(left({text}, {length}), '…'), {text})"


def sanitize_filename(text: str, length: int = 110) -> str:
    """Build a file name, replacing runs of anything but ASCII letters, digits, Hangul, '.', '_' and '-' with one '_'."""
    return (
        f"left(btrim({replace_all(text, '[^A-Za-z0-9가-힣._-]+', '_')}, '_'), {length})"
    )


def strip_tags(text: str, replacement: str = " ") -> str:
    """Replace anything that looks like a markup tag. The result may end with an extra ``replacement``."""
    # Stop at the first unclosed '<'; retrying from every later one would take quadratic time.
    return replace_all(text, r"<[^>]++>|(<[^>]*+\z)", f"$1{replacement}")


def strip_markup(text: str) -> str:
    """Convert an HTML fragment to plain text: decode common entities, strip tags and normalise whitespace."""
    for entity, character in HTML_ENTITIES.items():
        text = f"replace({text}, {literal(entity)}, {literal(character)})"
    return normalize_whitespace(strip_tags(text))


def contains(text: str, term: str) -> str:
    """Check whether ``text`` contains the literal ``term``."""
    return f"contains({text}, {literal(term)})"


def contains_any(text: str, terms: Iterable[str]) -> str:
    """Check whether ``text`` contains any of the literal ``terms``."""
    return any_of(contains(text, term) for term in terms)


def count_matching_terms(text: str, terms: Iterable[str]) -> str:
    """Count how many of the literal ``terms`` occur in ``text``."""
    counts = [f"int({contains(text, term)})" for term in terms] or ["0"]
    # Sum pairwise, because a long chain of additions nests too deeply for Spark's parser.
    while len(counts) > 1:
        counts = [f"({' + '.join(pair)})" for pair in batched(counts, 2)]
    return counts[0]
