"""Parse an HTML page into text blocks and candidate containers for its main content."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from marketloom.functions.html import VOID_TAGS, normalize_char_refs
from marketloom.runtime import register_module_by_value

CONTAINER_TAGS = frozenset("article center div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Per the HTML standard, these elements are implicitly closed by the next start tag of the same type.
ITEM_TAGS = frozenset("dd dt li td th tr".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS | ITEM_TAGS).union(
    "address aside blockquote br caption details dialog dl fieldset figcaption figure footer form header hgroup hr "
    "menu nav ol p pre summary table tbody tfoot thead ul".split()
)

# Boilerplate is detected by tag, by ARIA role, and by the words in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disclaimer disqus foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# These must match a whole class name or id: "side" is a sidebar, "side-by-side" is not.
BOILERPLATE_NAMES = frozenset(
    "alert aside bottom discussion legal login rail search side tags".split()
)
ARTICLE_WORDS = frozenset("article content entry post story".split())
# Modifier classes such as "has-sidebar" or "category-social" do not describe the element's own role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Text has full weight in its nearest container and decays by this factor for each ancestor container.
SCORE_DECAY = 0.7
# Score multiplier, applied once for being an article element and once for containing the headline.
SCORE_BONUS = 2.0
MAX_PATH_DEPTH = 6

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile("[0-9][A-Za-z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names that contain digits or are very long tend to be page-specific rather than part of the site template.
_STABLE_CLASS_PATTERN = re.compile("[^0-9]{1,40}")


class Element:
    """An HTML element with flags derived from its markup and statistics about its text."""

    is_container = is_furniture = is_hidden = is_header = is_dropped = False
    holds_main = holds_headline = owns_headline = False
    chars = link_chars = links = own_chars = 0
    weight = score = 0.0
    classes = ()
    end_piece = None

    def __init__(
        self, tag: str, attributes: str, parent: Element | None, first_piece: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first_piece = first_piece
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        self.in_article = tag in ("article", "main") or bool(
            parent and parent.in_article
        )
        self.block_tag = tag if tag in BLOCK_TAGS or not parent else parent.block_tag
        self.is_furniture = tag in BOILERPLATE_TAGS
        self.is_header = tag == "header"
        if attributes and not self.in_code:
            self._read(attributes)
        self.in_header = self.is_header or bool(parent and parent.in_header)
        self.steps = parent.steps if parent else ()
        if tag in CONTAINER_TAGS or not parent:
            self.is_container = True
            self.steps = (*self.steps, ".".join((tag, *self.classes)))[-MAX_PATH_DEPTH:]

    @property
    def path(self) -> str:
        """The tags and stable classes of the innermost ``MAX_PATH_DEPTH`` containers, e.g. ``body/div.page/article``."""
        return "/".join(self.steps)

    def _read(self, attributes: str) -> None:
        values = {
            name.lower(): value.strip("\"'")
            for name, value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
        }
        self.is_hidden = (
            "hidden" in values
            or values.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        )
        self.holds_main = values.get("role") == "main"
        self.is_furniture |= values.get("role") in BOILERPLATE_ROLES
        if self.tag in ("thead", "tr", "th") or not (
            "class" in values or "id" in values
        ):
            return
        classes = [
            name
            for name in values.get("class", "").split()
            if MODIFIER_WORDS.isdisjoint(_words(name))
        ]
        self.classes = sorted(set(filter(_STABLE_CLASS_PATTERN.fullmatch, classes)))[:3]
        # Ignore heading ids, which are usually generated from the heading text.
        names = (
            classes if self.tag in HEADING_TAGS else [*classes, values.get("id", "")]
        )
        words = {word for name in names for word in _words(name)}
        self.is_furniture |= not (
            BOILERPLATE_WORDS.isdisjoint(words) and BOILERPLATE_NAMES.isdisjoint(names)
        )
        self.is_header |= "header" in words and self.tag not in HEADING_TAGS
        self.in_article |= not words.isdisjoint(ARTICLE_WORDS)


class Page:
    """A parsed HTML page.

    Any string is accepted: unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str) -> None:
        self._elements = [Element("body", "", None, 0)]
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        # Text nodes as (parent element, text) pairs. None marks a block boundary.
        self._pieces: list[tuple[Element, str] | None] = []
        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0].removeprefix("\ufeff"))
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._drop_furniture()
        self._score()
        self.containers = [
            element
            for element in self._elements
            if element.is_container and not element.is_dropped
        ]

    def text(self, containers: list[Element]) -> str:
        """Return the non-boilerplate text of ``containers``, one block per line. They must be in document order."""
        blocks, cursor = [], 0
        for container in containers:
            blocks.append([])
            for node in self._pieces[
                max(cursor, container.first_piece) : container.end_piece
            ]:
                if node is None:
                    blocks.append([])
                elif _is_content(node[0]):
                    blocks[-1].append(node[1])
            cursor = max(cursor, container.end_piece or len(self._pieces))
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        text = unescape(normalize_char_refs(text)) if "&" in text else text
        parent.own_chars += len(text.strip())
        self._pieces.append((parent, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(None)
        elif tag in BLOCK_TAGS:
            self._end("p")
            if tag in ITEM_TAGS and self._open[-1].block_tag == tag:
                self._end(tag)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            element = Element(tag, attributes, self._open[-1], len(self._pieces))
            self._elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        ends_block = tag in BLOCK_TAGS
        while self._open_tags[tag]:
            closed = self._open.pop()
            closed.end_piece = len(self._pieces)
            self._open_tags[closed.tag] -= 1
            ends_block |= closed.tag in BLOCK_TAGS
            if closed.tag == tag:
                break
        if ends_block:
            self._pieces.append(None)

    def _drop_furniture(self) -> None:
        root, *descendants = self._elements
        root.chars = root.own_chars
        for element in reversed(descendants):
            parent = element.parent
            element.chars += 0 if element.in_link else element.own_chars
            element.link_chars += element.own_chars if element.in_link else 0
            element.holds_main |= element.tag == "main"
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links + (element.tag == "a")
            parent.holds_main |= element.holds_main
            parent.holds_headline |= element.holds_headline or element.tag == "h1"
        for element in descendants:
            # A form that wraps the whole page, or a wrapper named after its sidebar, is not itself boilerplate.
            min_text_ratio = (
                0.5
                if element.holds_headline
                else 0.9 if element.tag == "form" and element.links else 1
            )
            wraps_article = (
                element.holds_main or element.chars > min_text_ratio * root.chars
            )
            is_menu = (
                element.links >= 3
                and element.link_chars > 4 * element.chars
                and element.tag in ("div", "ul")
            )
            element.is_dropped = (
                element.parent.is_dropped
                or element.is_hidden
                or (
                    element.is_header
                    and not element.in_article
                    and not element.holds_main
                )
                or ((element.is_furniture or is_menu) and not wraps_article)
            )

    def _score(self) -> None:
        for element in reversed(self._elements):
            if _is_content(element) and not element.in_link:
                element.weight += element.own_chars
            element.owns_headline |= element.tag == "h1" and element.weight > 0
            element.score = element.weight * SCORE_BONUS ** (
                element.owns_headline + (element.tag == "article")
            )
            if element.parent:
                element.parent.weight += element.weight * (
                    SCORE_DECAY if element.is_container else 1
                )
                propagates_headline = element.in_header or not element.is_container
                element.parent.owns_headline |= (
                    element.owns_headline and propagates_headline
                )


def _is_content(element: Element) -> bool:
    """Return whether the element's text is content. Within an article header, only headings qualify."""
    return not element.is_dropped and (
        not element.in_header or element.block_tag in HEADING_TAGS
    )


def _words(name: str) -> list[str]:
    return (
        []
        if _GENERATED_NAME_PATTERN.search(name)
        else [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    )


register_module_by_value(__name__)
