"""Extract carousel slides from stored home pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.html import (
    BOX_ATTRIBUTE,
    FieldExtractor,
    Selector,
    extract_html_fields_by_profile,
    extract_html_fields,
)
from marketloom.functions.text import extract

# A quoted URL ends at its closing quote; an unquoted URL may contain paired parentheses.
_CSS_URL_PATTERN = r"""(?<=')[^']*|(?<=")[^"]*|(?:[^() ]++| ++(?!\))|\([^()]*+\))*+"""
BACKGROUND_URL_PATTERN = (
    rf"""(?i)background-image *:[^;]*?url\( *+['"]?+({_CSS_URL_PATTERN})"""
)
# Only whitespace terminates a URL in a srcset, and trailing commas are not part of the URL.
SRCSET_FIRST_URL_PATTERN = "^[ ,]*([^ ]*[^ ,])"


@dataclass(frozen=True)
class SlideSelectors:
    """Selectors for a site's carousel slide markup."""

    slide: Selector = Selector(css_class="slide", not_class="clone")
    index_attribute: str = "data-index"
    captions: tuple[Selector, ...] = tuple(
        map(Selector, ("h1", "h2", "h3", "strong", "p"))
    )

    def picks(self) -> dict[str, FieldExtractor]:
        """Return the field extractors applied to each slide."""
        image_selectors = (Selector("img"),)
        return {
            "index": FieldExtractor(attribute=self.index_attribute),
            "box": FieldExtractor(attribute=BOX_ATTRIBUTE),
            "href": FieldExtractor((Selector("a", attribute="href"),), "href"),
            "alt": FieldExtractor(image_selectors, "alt"),
            "caption": FieldExtractor(self.captions),
            "own_style": FieldExtractor(attribute="style"),
            "poster": FieldExtractor((Selector(attribute="poster"),), "poster"),
            "own_lazy_background": FieldExtractor(attribute="data-bg"),
            "own_lazy_source": FieldExtractor(attribute="data-src"),
            "inner_styles": FieldExtractor(
                (Selector(attribute="style"),), "style", every=True
            ),
            "source_set": FieldExtractor((Selector("source"),), "srcset"),
            "image_source": FieldExtractor(image_selectors, "src"),
            "image_lazy_source": FieldExtractor(image_selectors, "data-src"),
            "image_set": FieldExtractor(image_selectors, "srcset"),
        }


def extract_slides(
    pages: DataFrame, selectors: SlideSelectors = SlideSelectors()
) -> DataFrame:
    """Return one row per home page slide, in document order.

    Sites specify slide images in many ways; ``image`` is the first URL that is not an inline ``data:`` placeholder.
    All columns of ``pages`` except ``html`` are preserved.
    """
    return _explode_slides(
        pages.filter("kind = 'home'"),
        extract_html_fields("html", selectors.picks(), selectors.slide),
    )


def extract_profiled_slides(pages: DataFrame) -> DataFrame:
    """Extract slides using each page's own ``slide_class``, ``clone_class`` and ``index_attr``.

    Returns the columns of :func:`extract_slides` plus ``ancestors`` and ``box``, a reference to the measured bounding box.
    """

    def resolve_profile(
        slide_class: str, clone_class: str | None, index_attr: str | None
    ) -> tuple[dict, Selector]:
        index_extractor = (
            FieldExtractor(attribute=index_attr.lower())
            if index_attr
            else FieldExtractor((Selector(""),))
        )
        return extractors | {"index": index_extractor}, Selector(
            css_class=slide_class, not_class=clone_class
        )

    extractors = SlideSelectors().picks()
    profile = F.struct("slide_class", "clone_class", "index_attr")
    slides = extract_html_fields_by_profile(
        "html", profile, extractors, resolve_profile
    )
    return _explode_slides(
        pages, slides, "slide.ancestors", "nullif(slide.box[0], '') AS box"
    )


def _explode_slides(pages: DataFrame, slides: Column, *extra_exprs: str) -> DataFrame:
    def extract_first_match(field: str, pattern: str) -> str:
        return f"slice(array_remove(transform(slide.{field}, value -> {extract('value', pattern)}), ''), 1, 1)"

    url_candidates = [
        extract_first_match("own_style", BACKGROUND_URL_PATTERN),
        "slide.poster",
        "slide.own_lazy_background",
        "slide.own_lazy_source",
        extract_first_match("inner_styles", BACKGROUND_URL_PATTERN),
        extract_first_match("source_set", SRCSET_FIRST_URL_PATTERN),
        "slide.image_source",
        "slide.image_lazy_source",
        extract_first_match("image_set", SRCSET_FIRST_URL_PATTERN),
    ]
    image_urls = f"filter(concat({', '.join(url_candidates)}), address -> address != '' AND NOT startswith(address, 'data:'))"
    text_fields = {
        "href": "slide.href",
        "image": image_urls,
        "alt": "slide.alt",
        "caption": "slide.caption",
    }
    index_digits = extract("get(slide.index, 0)", r"^[0-9]+\z", 0)
    passthrough_columns = [name for name in pages.columns if name != "html"]
    return pages.select(
        *passthrough_columns, F.posexplode(slides).alias("position", "slide")
    ).selectExpr(
        *passthrough_columns,
        "position + 1 AS slide_no",
        f"try_cast({index_digits} AS int) AS slide_index",
        *(
            f"coalesce(get({values}, 0), '') AS {name}"
            for name, values in text_fields.items()
        ),
        *extra_exprs,
    )
