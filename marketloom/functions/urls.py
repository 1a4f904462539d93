"""Resolve and normalise URLs so that equivalent links compare equal.

URL components are extracted with regexes, because captured links are often too malformed for a strict parser.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import quote_plus

from marketloom.functions.expressions import let
from marketloom.functions.text import extract, matches, quoted, replace_all, trim

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = f"^(?:{_SCHEME_PATTERN})?(?://[^/?#]*)?"


def strip_query(url: str) -> str:
    """Remove the query string and fragment from ``url``."""
    return f"substring_index(substring_index({url}, '#', 1), '?', 1)"


def url_host(url: str) -> str:
    """Extract the lowercase host from an absolute URL, without a leading 'www.'."""
    return extract(f"lower({url})", rf"^(?:{_SCHEME_PATTERN})?//(?:www\.)?([^/?#]*)")


def url_path(url: str) -> str:
    """Extract the path component of ``url``."""
    return extract(url, f"{_ORIGIN_PATTERN}([^?#]*)")


def url_query(url: str) -> str:
    """Extract the query string without its leading '?', or return '' if there is none."""
    return extract(url, r"^[^?#]*\?([^#]*)")


def get_query_param(query: str, key: str) -> str:
    """Return the first non-empty value of ``key`` in a query string, undecoded, or '' if there is none."""
    return extract(query, f"(?:^|&){quoted(key)}=([^&]+)")


def resolve_url(href: str, base_url: str) -> str:
    """Resolve ``href`` against ``base_url`` to an absolute URL per RFC 3986. Blank links become ''."""
    return let(
        trim(href),
        lambda link: f"""CASE
            WHEN {link} = '' OR {matches(link, '^' + _SCHEME_PATTERN)} THEN {link}
            WHEN startswith({link}, '//') THEN concat('https:', {link})
            WHEN startswith({link}, '#') THEN concat(substring_index({base_url}, '#', 1), {link})
            WHEN startswith({link}, '?') THEN concat({strip_query(base_url)}, {link})
            ELSE {_resolve_path(link, base_url)} END""",
    )


def normalize_url(url: str, tracking_keys: Iterable[str]) -> str:
    """Remove the fragment and tracking parameters, and canonicalise the encoding of the remaining query string."""
    tracking_pattern = "|".join(
        ["utm_[^=]*", *(quoted(quote_plus(key)) for key in tracking_keys)]
    )

    def normalize_query(link: str) -> str:
        # Prefix the query with '&' so that every key-value pair has the same leading delimiter.
        pairs = let(f"concat('&', {url_query(link)})", _canonicalize_query_params)
        query = replace_all(
            replace_all(pairs, f"&(?:{tracking_pattern})=[^&]*"), "^&", "?"
        )
        return f"if(contains({link}, '?'), concat(substring_index({link}, '?', 1), {query}), {link})"

    return trim(let(f"substring_index({trim(url)}, '#', 1)", normalize_query))


def _resolve_path(link: str, base_url: str) -> str:
    base_dir = replace_all(url_path(base_url), r"/?[^/]*\z")
    merged_path = f"concat(if(startswith({link}, '/'), '', concat({base_dir}, '/')), {strip_query(link)})"
    query_and_fragment = extract(link, "(?s)[?#].*", 0)
    return f"concat({extract(base_url, _ORIGIN_PATTERN, 0)}, {let(merged_path, _remove_dot_segments)}, {query_and_fragment})"


def _remove_dot_segments(path: str) -> str:
    # A path ending in '.' or '..' refers to a directory, so it needs a trailing slash.
    padded_path = replace_all(path, r"/\.\.?\z", "$0/")
    resolved_segments = f"""aggregate(split(substr({padded_path}, 2), '/'), cast(array() AS array<string>), (_kept, _segment) ->
        CASE _segment
            WHEN '.' THEN _kept
            WHEN '..' THEN slice(_kept, 1, greatest(size(_kept) - 1, 0))
            ELSE concat(_kept, array(_segment)) END)"""
    return f"if(contains({path}, '/.'), concat('/', array_join({resolved_segments}, '/')), {path})"


def _canonicalize_query_params(pairs: str) -> str:
    needs_reencoding = matches(pairs, r"&(?![\w.~+-]*+=[\w.~+-]*+(?:&|\z))")
    key = _reencode_component("substring_index(_piece, '=', 1)")
    value = _reencode_component(extract("_piece", "(?s)=(.*)"))
    encoded_pairs = f"transform(array_remove(split({pairs}, '&'), ''), _piece -> concat('&', {key}, '=', {value}))"
    return f"if({needs_reencoding}, array_join({encoded_pairs}, ''), {pairs})"


def _reencode_component(text: str) -> str:
    # Treat a percent sign as a literal unless it starts a valid escape sequence.
    decoded = f"url_decode({replace_all(text, '%(?![0-9A-Fa-f]{2})', '%25')})"
    return f"replace(replace(url_encode({decoded}), '*', '%2A'), '%7E', '~')"
