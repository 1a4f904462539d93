"""Load the shop's product catalog and official product images."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.numbers import parse_price
from marketloom.functions.text import (
    clean_cell,
    contains,
    contains_any,
    extract,
    first_non_empty,
    trim,
)
from marketloom.operators.sheets import cell, filter_by_folder

# One letter, two digits, two letters and seven digits.
CODE_PATTERN = "[A-Z][0-9]{2}[A-Z]{2}[0-9]{7}"
PRODUCT_IMAGE_FOLDER = "/data/product/"
DECORATION_WORDS = ("icon", "banner")


def clean_code(code: str) -> str:
    """Normalize a product code by trimming and uppercasing it."""
    return f"upper({trim(code)})"


def load_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Deduplicate by product code, keeping and parsing the last row; ``versions`` counts each code's source rows."""
    latest_record = (
        "max_by(struct(name_en, name_ko, list_price, product_url, image_url), row_id)"
    )
    return (
        raw_catalog.groupBy(*aliased_columns(code=clean_code("code")))
        .agg(*aliased_columns(line=latest_record, versions="count(*)"))
        .filter("code NOT IN ('', 'NAN')")
        .selectExpr(
            "code",
            *(
                f"{clean_cell(f'line.{name}')} AS {name}"
                for name in ("name_en", "name_ko")
            ),
            f"{parse_price('line.list_price')} AS list_price",
            *(
                f"{clean_cell(f'line.{name}')} AS {name}"
                for name in ("product_url", "image_url")
            ),
            "versions",
        )
    )


def extract_official_images(
    sheets: DataFrame, code_pattern: str = CODE_PATTERN
) -> DataFrame:
    """Return the first scraped image per product, parsing the code from the file name or else the product name."""
    code_from_url = extract(
        "url", rf"(?i)/({code_pattern})\.(?:jpg|jpeg|png|webp)(?:\?|\z)"
    )
    code_from_name = extract("name", rf"\(({code_pattern})\)")
    return (
        filter_by_folder(sheets, "photos")
        .filter("row_no > 1")
        .selectExpr(
            "line_id",
            f"{cell(1)} AS name",
            f"{cell(2)} AS url",
            f"{trim(cell(3))} AS image_hash",
        )
        .filter(
            f"{contains('lower(url)', PRODUCT_IMAGE_FOLDER)} AND NOT {contains_any('lower(url)', DECORATION_WORDS)}"
            " AND image_hash NOT IN ('', '0')"
        )
        .selectExpr(
            "line_id",
            "url",
            f"upper({first_non_empty(code_from_url, code_from_name)}) AS code",
        )
        .filter("code != ''")
        .groupBy("code")
        .agg(*aliased_columns(image_url="min_by(url, line_id)"))
    )
