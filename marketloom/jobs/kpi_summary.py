"""KPI cards for all shops. Writes ``cards/mode=…`` as JSON and the formatted ``cards_display`` as CSV."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from marketloom.functions.rules import RuleBook
from marketloom.operators.traffic.kpi_cards import (
    build_cards,
    format_cards,
    read_bundle_kpis,
)
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import StoredTable, publish


def publish_cards(
    stored_json: DataFrame, rules: RuleBook, out_dir: str, target_date: date
) -> DataFrame:
    """Publish and return each shop's daily and weekly cards. An unparseable bundle produces a card with no metrics."""
    spark = stored_json.sparkSession
    cards = materialize(build_cards(read_bundle_kpis(stored_json, rules), target_date))
    run_concurrently(
        spark,
        lambda: StoredTable(spark, out_dir, "cards", "json", ["mode"]).replace(cards),
        lambda: publish(format_cards(cards), out_dir, "cards_display", "csv"),
    )
    return cards
