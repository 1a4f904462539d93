"""Reference implementations of the HTML reports, using a regex-built DOM tree instead of the library's parser."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import accumulate

from tests.support.brute_force.tables import SEOUL, Tables, squeeze

TAG = r"""<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*)>"""
MARKUP = re.compile(
    rf"<!--.*?-->|<(script|style)\b.*?</\1>|{TAG}|<![^>]*>", re.S | re.I
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
CHILDLESS = {"meta", "img", "br", "source", "link", "input", "hr"}


@dataclass
class Node:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def __getitem__(self, name: str) -> str:
        return self.attributes.get(name, "")

    @property
    def classes(self) -> list[str]:
        return self["class"].split()

    @property
    def text(self) -> str:
        return squeeze(
            " ".join(
                child if isinstance(child, str) else child.text
                for child in self.children
            )
        )

    def all(self, wanted) -> list[Node]:
        nodes = [child for child in self.children if isinstance(child, Node)]
        return [
            match
            for node in nodes
            for match in [node] * bool(wanted(node)) + node.all(wanted)
        ]

    def first(self, wanted) -> Node:
        return [*self.all(wanted), Node()][0]

    def meta(self, name: str) -> str:
        return self.first(
            lambda node: node.tag == "meta" and name in (node["name"], node["property"])
        )["content"]


def has_tag(*tags: str):
    return lambda node: node.tag in tags


def has_class(name: str):
    return lambda node: name in node.classes


def build_tree(page_html: str) -> Node:
    stack, position = [Node()], 0
    for match in MARKUP.finditer(page_html):
        stack[-1].children.append(html.unescape(page_html[position : match.start()]))
        position, tag = match.end(), (match[3] or "").lower()
        if match[2]:
            depths = [depth for depth, node in enumerate(stack) if node.tag == tag]
            stack = stack[: max(depths, default=None)]
        elif tag:
            raw_attrs = reversed(ATTRIBUTE.findall(match[4]))
            node = Node(
                tag,
                {
                    name.lower(): squeeze(html.unescape("".join(values)))
                    for name, *values in raw_attrs
                },
            )
            stack[-1].children.append(node)
            if tag not in CHILDLESS and not match[4].endswith("/"):
                stack.append(node)
    stack[-1].children.append(html.unescape(page_html[position:]))
    return stack[0]


def parse_pages(tables: Tables, kind: str) -> list[tuple[int, Node]]:
    return [
        (row["page_id"], build_tree(row["html"] or ""))
        for row in tables["site_pages"]
        if row["kind"] == kind
    ]


def try_construct(kind, *parts, **options):
    try:
        return kind(*(int(part or 0) for part in parts), **options)
    except ValueError:
        return None


def article_extract(tables: Tables) -> list[dict]:
    def parse_timestamp(text):
        match = re.search(
            r"(\d{4})[./-](\d\d?)[./-](\d\d?)(?:\D+(\d\d?):(\d\d))?", text
        )
        return match and try_construct(datetime, *match.groups(), tzinfo=SEOUL)

    def is_body(node):
        return {"article_body", "content_box"} & set(node.classes) or node[
            "id"
        ] == "post_content"

    return [
        {
            "page_id": page_id,
            "title": page.first(has_class("title_text")).text
            or page.meta("og:title")
            or page.first(has_tag("title")).text,
            "community": page.first(has_class("cafe_name")).text,
            "posted_at": parse_timestamp(page.first(has_class("date")).text)
            or parse_timestamp(page.first(has_tag("time"))["datetime"]),
            "body": max((node.text for node in page.all(is_body)), key=len, default=""),
            "comments": "\n".join(
                node.text for node in page.all(has_class("comment_text")) if node.text
            ),
        }
        for page_id, page in parse_pages(tables, "article")
    ]


def slide_extract(tables: Tables) -> list[dict]:
    def get_background_url(node):
        _, *rest = re.split(
            r"background-image\s*:\s*url\( *", node["style"], maxsplit=1, flags=re.I
        )
        raw_url = "".join(rest)
        if raw_url.startswith(("'", '"')):
            return raw_url.split(raw_url[0])[1]
        depths = accumulate({"(": 1, ")": -1}.get(char, 0) for char in raw_url)
        return raw_url[: [*depths, -1].index(-1)].rstrip(" ")

    def get_first_srcset_url(node):
        return node["srcset"].lstrip(" ,").split(" ")[0].rstrip(",")

    slides = []
    for page_id, page in parse_pages(tables, "home"):
        for slide_no, slide in enumerate(
            page.all(lambda n: "slide" in n.classes and "clone" not in n.classes), 1
        ):
            image = slide.first(has_tag("img"))
            candidate_urls = [
                get_background_url(slide),
                slide.first(lambda node: "poster" in node.attributes)["poster"],
                slide["data-bg"],
                slide["data-src"],
                get_background_url(slide.first(get_background_url)),
                get_first_srcset_url(slide.first(has_tag("source"))),
                image["src"],
                image["data-src"],
                get_first_srcset_url(image),
            ]
            slides.append(
                {
                    "page_id": page_id,
                    "slide_no": slide_no,
                    "slide_index": (
                        int(slide["data-index"])
                        if re.fullmatch(r"\d{1,9}", slide["data-index"])
                        else None
                    ),
                    "href": slide.first(
                        lambda node: node.tag == "a" and "href" in node.attributes
                    )["href"],
                    "image": next(
                        (
                            url
                            for url in candidate_urls
                            if url and not url.startswith("data:")
                        ),
                        "",
                    ),
                    "alt": image["alt"],
                    "caption": slide.first(
                        has_tag("h1", "h2", "h3", "strong", "p")
                    ).text,
                }
            )
    return slides


def make_title_selector(tables: Tables):
    excluded_codes, nav_terms, junk_terms, ui_terms = map(
        tables.terms, ("excluded_code", "nav", "junk", "ui")
    )

    def is_clean(text):
        return not any(
            word in text.lower() for word in junk_terms
        ) and not re.fullmatch("[a-f0-9_-]{18,}", text.lower())

    def select_title(*candidates):
        texts = [
            text
            for text in map(squeeze, candidates)
            if len(text) >= 2 and text.lower() not in nav_terms
        ]
        texts = [
            text for text in texts if not any(code in text for code in excluded_codes)
        ]
        best = max(
            texts, key=lambda text: (is_clean(text), len(text), text), default=""
        ).strip(" '\"")
        return (
            ""
            if len(best) < 25 and any(word in best.lower() for word in ui_terms)
            else best[:90]
        )

    return select_title


def landing_page_meta(tables: Tables) -> list[dict]:
    select_title = make_title_selector(tables)
    blocked_terms = tables.terms("blocked_page")

    def get_first_unused(texts, max_length, *used_texts):
        truncated = (text[:max_length] for text in texts if len(text) >= 2)
        return next(
            (
                text
                for text in truncated
                if text.lower() not in map(str.lower, used_texts)
            ),
            "",
        )

    pages = []
    for page_id, page in parse_pages(tables, "landing"):
        main_nodes, doc_title = (
            page.all(has_tag("main")),
            page.first(has_tag("title")).text,
        )
        main_texts = {
            tag: [node.text for main in main_nodes for node in main.all(has_tag(tag))]
            for tag in ("h2", "p")
        }
        headings = [node.text for node in page.all(has_tag("h1"))]
        title = select_title(
            *(
                t[:120]
                for t in (
                    page.meta("og:title"),
                    page.meta("card:title"),
                    doc_title,
                    *headings,
                )
            )
        )
        subtitle = get_first_unused(main_texts["h2"], 160, title)
        summary = get_first_unused(
            [page.meta("description"), *main_texts["p"]], 220, title, subtitle
        )
        summary = (
            summary or (f"{title} - {subtitle}" if title and subtitle else title)[:220]
        )
        body = [*page.all(has_tag("body")), page][0]
        is_blocked = any(
            word in text.lower()
            for word in blocked_terms
            for text in (doc_title, body.text)
        )
        status = (
            "blocked"
            if is_blocked
            else "ok" if title or subtitle or summary else "no_text"
        )
        pages.append(
            {
                "page_id": page_id,
                "title": title,
                "subtitle": subtitle,
                "summary": summary,
                "status": status,
            }
        )
    return pages


def landing_keywords(tables: Tables) -> list[dict]:
    stop_words = tables.terms("banner_stop")
    ranked = []
    for page in landing_page_meta(tables):
        tokens = re.findall(
            "[A-Za-z][A-Za-z0-9'/&-]{2,}|[가-힣]{2,}",
            "{title} {subtitle} {summary}".format(**page),
        )
        words = [token.rstrip("-/").upper() for token in tokens]
        word_counts = Counter(
            sorted(
                word
                for word in words
                if len(word) >= 2 and word.lower() not in stop_words
            )
        )
        for rank, (keyword, count) in enumerate(word_counts.most_common(6), 1):
            ranked.append(
                {
                    "page_id": page["page_id"],
                    "place": rank,
                    "keyword": keyword,
                    "uses": count,
                }
            )
    return ranked


def promo_periods(tables: Tables) -> list[dict]:
    month_day = r"(\d\d?)[./-](\d\d?)"
    dash = "[~∼–—-]"
    ymd = rf"(\d\d\d\d)[./-]{month_day}"
    gap = ".{0,12}?"
    patterns = [
        f"{ymd} ?{dash} ?{ymd}",
        f"{ymd} ?{dash} ?{month_day}",
        f"{ymd}{gap}(?:{dash}|부터){gap}{ymd}",
    ]

    def parse_period(text):
        for pattern_no, pattern in enumerate(patterns, 1):
            if match := re.search(pattern, text, re.ASCII):
                start = match.groups()[:3]
                end = (match[1], *match.groups()[3:])[-3:]
                return {
                    "form": pattern_no,
                    "plan_start": try_construct(date, *start),
                    "plan_end": try_construct(date, *end),
                }
        return {"form": 0, "plan_start": None, "plan_end": None}

    return [
        {"page_id": row["page_id"]}
        | parse_period(squeeze(re.sub("<[^>]+>", " ", row["html"] or "")))
        for row in tables["site_pages"]
        if row["kind"] == "landing"
    ]


REPORTS = (
    article_extract,
    slide_extract,
    landing_page_meta,
    landing_keywords,
    promo_periods,
)
