"""Filter raw marketplace search results and select each product's cheapest valid offers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    all_of,
    computed_once,
    literal,
    aliased_columns,
)
from marketloom.functions.numbers import parse_digits
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import contains_any, strip_tags, trim
from marketloom.operators.combining import join_lookup
from marketloom.operators.prices.catalog import clean_code
from marketloom.operators.ranking import list_by_place, top_per_group
from marketloom.runtime import repartition_small_scan

MAX_PRICE = 5_000_000
SEARCH_KEY = ("run_date", "code")
NAMES_CODE, NAMES_BRAND = 1, 2


def screen_offers(
    offers: DataFrame,
    rules: RuleBook,
    min_price: int | None = None,
    max_price: int | None = MAX_PRICE,
) -> DataFrame:
    """Return the valid offers, with ``tier`` 1 if the title contains the product code and 2 if only the brand.

    An unparseable price is compared as -1, so it passes unless ``min_price`` is set.
    """
    is_valid = all_of(
        [
            "code != ''",
            f"(coalesce(price, -1) < {literal(min_price)} OR coalesce(price, -1) > {literal(max_price)}) IS NOT TRUE",
            f"NOT {contains_any('_mall', rules.lowered_terms('excluded_mall'))}",
            f"NOT {contains_any('_title', rules.lowered_terms('banned'))}",
        ]
    )
    title_has_code = "contains(_title, lower(code))"
    title_has_brand = contains_any("_title", rules.lowered_terms("own_brand"))
    is_trusted_mall = contains_any("_mall", rules.lowered_terms("trusted_mall"))
    return (
        repartition_small_scan(offers, "offer_id")
        .selectExpr(
            "offer_id",
            "run_date",
            f"{clean_code('code')} AS code",
            f"coalesce({strip_tags('title', '')}, '') AS title",
            f"{parse_digits('lprice')} AS price",
            "coalesce(mall, '') AS mall",
            "link",
            "image",
        )
        .selectExpr("*", "lower(title) AS _title", "lower(mall) AS _mall")
        .selectExpr(
            "* EXCEPT (_title, _mall)",
            f"""CASE WHEN NOT {is_valid} THEN NULL
                WHEN {title_has_code} THEN {NAMES_CODE} WHEN {title_has_brand} THEN {NAMES_BRAND} END AS tier""",
            f"2 * int({title_has_code}) + int({title_has_brand}) + int({is_trusted_mall}) AS confidence",
        )
        .transform(computed_once, "tier")
        .filter("tier IS NOT NULL")
    )


def filter_best_matches(valid_offers: DataFrame) -> DataFrame:
    """Keep only the offers in the best available tier for each run and product."""
    best_tiers = valid_offers.groupBy(*SEARCH_KEY).agg(
        *aliased_columns(tier="min(tier)")
    )
    return join_lookup(valid_offers, best_tiers, [*SEARCH_KEY, "tier"], "left_semi")


def pick_cheapest(valid_offers: DataFrame, k: int = 3) -> DataFrame:
    """Return the cheapest best-tier offer per run and product, with the ``k`` cheapest as ``top_offers``.

    Each product is limited to ``k`` offers before the shuffle, so products with many offers do not cause skew.
    """
    offer_struct = (
        f"struct(offer_id, price, mall, link, {trim('image')} AS image, confidence)"
    )
    best_tier_limit = f"coalesce(nullif(count_if(tier = {NAMES_CODE}), 0), {k})"
    return (
        top_per_group(valid_offers, SEARCH_KEY, ["tier", "price", "offer_id"], k)
        .groupBy(*SEARCH_KEY)
        .agg(
            *aliased_columns(
                top_offers=f"slice({list_by_place(offer_struct)}, 1, int({best_tier_limit}))"
            )
        )
        .selectExpr(
            *SEARCH_KEY,
            "top_offers[0].offer_id AS offer_id",
            "top_offers[0].price AS lowest",
            "top_offers[0].mall AS mall",
            "top_offers.offer_id AS top_offer_ids",
            "get(array_remove(top_offers.image, ''), 0) AS image",
            "top_offers[0].confidence AS confidence",
            "top_offers",
        )
    )


def count_best_matches(valid_offers: DataFrame) -> DataFrame:
    """Count the ``offers`` in the best available tier for each run and product."""
    code_match_count = f"nullif(count_if(tier = {NAMES_CODE}), 0)"
    return valid_offers.groupBy(*SEARCH_KEY).agg(
        *aliased_columns(offers=f"coalesce({code_match_count}, count(*))")
    )
