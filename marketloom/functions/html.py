"""Arrow UDFs that extract text and attributes from HTML, the only page extraction step with no Spark built-in.

The UDFs return raw values only. Selecting, cleaning and casting them is left to Spark expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marketloom.functions.text import WHITESPACE_CHAR_CLASS
from marketloom.runtime import register_module_by_value

# Void elements, which the HTML standard defines as having no content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CODE_TAGS = frozenset(("script", "style"))
BOX_ATTRIBUTE = "data-box"

_STRING_LIST_TYPE = pa.list_(pa.string())
_WHITESPACE_PATTERN = re.compile(f"[{WHITESPACE_CHAR_CLASS}]+")
# Eight significant digits already exceed the maximum code point, so further digits can be safely truncated.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Selector:
    """Matches elements that satisfy all of the specified conditions."""

    tag: str | None = None
    css_class: str | None = None
    not_class: str | None = None
    attribute: str | None = None
    value: str | None = None
    inside: str | None = None

    def matches(self, element: _Element) -> bool:
        """Check for a match. ``attribute`` must exist and equal ``value`` if set; ``inside`` is an ancestor tag."""
        return (
            self.tag in (None, element.tag)
            and (self.css_class is None or self.css_class in element.classes)
            and self.not_class not in element.classes
            and (self.attribute is None or self.attribute in element.attributes)
            and (
                self.value is None
                or self.value
                == _normalize_whitespace(element.attributes[self.attribute])
            )
            and (self.inside is None or self.inside in element.enclosing_tags)
        )


@dataclass(frozen=True)
class FieldExtractor:
    """Extracts the text or an ``attribute`` from the first (or ``every``) descendant matching any of ``selectors``.

    Reads the enclosing element itself if there are no selectors, or if ``or_enclosing`` is set and nothing matches.
    """

    selectors: tuple[Selector, ...] = ()
    attribute: str | None = None
    every: bool = False
    or_enclosing: bool = False


def meta_content(name: str) -> FieldExtractor:
    """Build an extractor for the content of a meta tag, matched by its ``property`` or ``name`` attribute."""
    return FieldExtractor(
        tuple(
            Selector("meta", attribute=key, value=name) for key in ("property", "name")
        ),
        "content",
    )


def extract_html_fields(
    html: str, extractors: Mapping[str, FieldExtractor], scope: Selector | None = None
) -> Column:
    """Return an array with one struct per element matching ``scope``, or one for the whole page if it is unset.

    Each struct has an array of whitespace-normalized values per extractor. Null pages are treated as empty, and
    malformed HTML is parsed on a best-effort basis.
    """
    result_type = pa.list_(pa.struct(dict.fromkeys(extractors, _STRING_LIST_TYPE)))

    def extract_page(page: _Page) -> list[dict]:
        return [page.pick(extractors, root) for root in page.roots(scope)]

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(_Page(page or "")) for page in pages.to_pylist()], result_type
        )

    return F.arrow_udf(extract_batch, from_arrow_type(result_type))(html)


def extract_html_fields_by_profile(
    html: str,
    profile: Column,
    field_names: Iterable[str],
    configure: Callable[..., tuple[Mapping[str, FieldExtractor], Selector]],
) -> Column:
    """Like :func:`extract_html_fields`, but ``configure`` builds the extractors and scope from each row's ``profile``.

    Each struct also lists its element's ``ancestors``, nearest first, with their index in document order
    (``number``), their ``classes``, and a reference to their browser-measured bounding ``box``.
    """
    ancestor_type = pa.struct(
        {"number": pa.int32(), "classes": _STRING_LIST_TYPE, "box": pa.string()}
    )
    result_type = pa.list_(
        pa.struct(
            {
                "ancestors": pa.list_(ancestor_type),
                **dict.fromkeys(field_names, _STRING_LIST_TYPE),
            }
        )
    )

    def extract_page(
        page: _Page, extractors: Mapping[str, FieldExtractor], scope: Selector
    ) -> list[dict]:
        return [
            page.pick(extractors, root) | {"ancestors": list(root.ancestors())}
            for root in page.roots(scope)
        ]

    def extract_batch(pages: pa.Array, profiles: pa.Array) -> pa.Array:
        rows = zip(pages.to_pylist(), profiles.to_pylist())
        return pa.array(
            [
                extract_page(_Page(page or ""), *configure(**fields))
                for page, fields in rows
            ],
            result_type,
        )

    return F.arrow_udf(extract_batch, from_arrow_type(result_type))(html, profile)


def normalize_char_refs(html: str) -> str:
    """Replace decimal character references that are too long for ``int`` with equivalent shorter ones."""
    return _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)


def _normalize_whitespace(text: str | None) -> str:
    return _WHITESPACE_PATTERN.sub(" ", text or "").strip(" ")


class _Element:
    """An HTML element, with the index ranges of its descendants and text fragments within the page."""

    def __init__(
        self,
        tag: str,
        attributes: dict,
        parent: _Element | None,
        number: int,
        first_piece: int,
    ) -> None:
        self.tag, self.attributes, self.parent = tag, attributes, parent or self
        self.classes = (attributes.get("class") or "").split()
        self.enclosing_tags = (
            parent.enclosing_tags | {parent.tag} if parent else frozenset()
        )
        self.number = number
        self.first_piece = first_piece
        self.end_number = self.end_piece = None

    def ancestors(self) -> Iterator[tuple]:
        node = self
        while node.number:
            node = node.parent
            yield node.number, node.classes, node.attributes.get(BOX_ATTRIBUTE)


class _Page(HTMLParser):
    """Parses a page into elements and text fragments in document order. An unclosed element ends with its parent."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("", {}, None, 0, 0)]
        self.pieces: list[str] = []
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        # HTMLParser raises on unknown marked sections, so rewrite them to parse as comments, as in browsers. On any
        # other parse error, keep the content parsed so far.
        with suppress(AssertionError, ValueError):
            self.feed(normalize_char_refs(html).replace("<![", "<!"))
            self.close()

    def roots(self, scope: Selector | None) -> Iterable[_Element]:
        return filter(scope.matches, self.elements[1:]) if scope else self.elements[:1]

    def pick(
        self, extractors: Mapping[str, FieldExtractor], root: _Element
    ) -> dict[str, list[str]]:
        return {
            name: self._values(extractor, root)
            for name, extractor in extractors.items()
        }

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.pieces.append(" ")
        element = _Element(
            tag,
            dict(reversed(attrs)),
            self._open[-1],
            len(self.elements),
            len(self.pieces),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.pieces.append(" ")
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end_number, element.end_piece = len(self.elements), len(self.pieces)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_comment(self, data: str) -> None:
        self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag not in CODE_TAGS:
            self.pieces.append(data)

    def _values(self, extractor: FieldExtractor, root: _Element) -> list[str]:
        descendants = self.elements[root.number + 1 : root.end_number]
        matched = (
            element
            for element in descendants
            for selector in extractor.selectors
            if selector.matches(element)
        )
        selected = (
            dict.fromkeys(islice(matched, None if extractor.every else 1))
            if extractor.selectors
            else [root]
        )
        if extractor.or_enclosing and not selected:
            selected = [root]
        if extractor.attribute:
            return [
                _normalize_whitespace(element.attributes.get(extractor.attribute))
                for element in selected
            ]
        return [
            _normalize_whitespace(
                "".join(self.pieces[element.first_piece : element.end_piece])
            )
            for element in selected
        ]


register_module_by_value(__name__)
