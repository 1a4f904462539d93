"""Compare catalog list prices with marketplace offers.

Writes ``runs/run_date=…`` as CSV and ``status_counts/run_date=…`` as JSON under the history directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.rules import RuleBook
from marketloom.operators.periods import list_days
from marketloom.operators.prices.catalog import load_catalog, extract_official_images
from marketloom.operators.prices.gaps import (
    fill_first_run_price_changes,
    compute_price_gaps,
)
from marketloom.operators.prices.offers import MAX_PRICE, pick_cheapest, screen_offers
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import StoredTable

# Schema of the stored CSV files, where the cheapest offers are serialised as a JSON string.
PRICE_RUN_SCHEMA = """
    code string, name_en string, name_ko string, list_price bigint, lowest bigint, mall string, confidence int,
    image string, top_offers string, status string, gap bigint, previous bigint, move bigint
"""


def compare_prices(
    catalog: DataFrame,
    offers: DataFrame,
    sheets: DataFrame,
    rules: RuleBook,
    run_dates: Sequence[date],
    min_price: int | None = None,
    max_price: int | None = MAX_PRICE,
    excluded_codes: Iterable[str] = (),
) -> DataFrame:
    """Compute each catalog product's price gap and price change per run date. ``rules`` extends ``excluded_codes``."""
    cheapest_offers = pick_cheapest(screen_offers(offers, rules, min_price, max_price))
    all_excluded_codes = [*rules.terms("excluded_code"), *excluded_codes]
    return compute_price_gaps(
        catalog,
        cheapest_offers,
        extract_official_images(sheets),
        run_dates,
        all_excluded_codes,
    )


def publish_price_runs(
    catalog_lines: DataFrame,
    offers: DataFrame,
    sheets: DataFrame,
    rules: RuleBook,
    history_dir: str,
    min_price: int | None = None,
    max_price: int | None = MAX_PRICE,
    excluded_codes: Iterable[str] = (),
) -> DataFrame:
    """Write and return the results for each run date in ``offers``, leaving other partitions unchanged.

    The earliest of these runs is compared with the latest stored run that precedes it.
    """
    spark = offers.sparkSession
    catalog, run_dates = run_concurrently(
        spark,
        lambda: materialize(load_catalog(catalog_lines)),
        lambda: list_days(offers, "run_date"),
    )
    if catalog.isEmpty():
        raise ValueError("The catalog has no products")
    gaps = compare_prices(
        catalog, offers, sheets, rules, run_dates, min_price, max_price, excluded_codes
    )

    history_table = StoredTable(spark, history_dir, "runs", "csv", ["run_date"])
    prior_dates = [
        run_date
        for run_date in history_table.days()
        if run_dates and run_date < run_dates[0]
    ]
    if prior_dates:
        gaps = fill_first_run_price_changes(
            gaps,
            run_dates[0],
            history_table.partition(prior_dates[-1]).read(PRICE_RUN_SCHEMA),
        )
    gaps = materialize(gaps)
    counts_table = StoredTable(
        spark, history_dir, "status_counts", "json", ["run_date"]
    )
    run_concurrently(
        spark,
        lambda: history_table.replace_partitions(gaps),
        lambda: counts_table.replace_partitions(
            gaps.groupBy("run_date", "status").count()
        ),
    )
    return gaps
