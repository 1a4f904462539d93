"""Build the spend ledger from the agencies' drop folder. Writes ``ledger`` and ``skipped_files`` as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.dates import DateRange
from marketloom.functions.rules import RuleBook
from marketloom.operators.periods import create_days_table
from marketloom.operators.traffic import spend
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.csv_files import read_spend_sheet
from marketloom.sources.stores import StoredTable, publish


def publish_ledger(sheets: DataFrame, rules: RuleBook, out_dir: str) -> DataFrame:
    """Rebuild the ledger from all reports and return it. If no report is usable, return the stored ledger unchanged."""
    spark = sheets.sparkSession
    ledger, _ = run_concurrently(
        spark,
        lambda: materialize(spend.build_ledger(spend.parse_spend_lines(sheets), rules)),
        lambda: report_skipped_files(sheets, out_dir),
    )
    ledger_table = StoredTable(spark, out_dir, "ledger", "csv")
    if ledger.isEmpty() and not spend.has_usable_report(sheets):
        return ledger_table.read(ledger.schema)
    ledger_table.replace(ledger)
    return ledger


def channel_spend(
    sheets: DataFrame,
    rules: RuleBook,
    out_dir: str,
    manual_sheet_path: str,
    days: DateRange,
) -> DataFrame:
    """Compute daily and trailing-week spend per channel for each of ``days``, using the first non-empty source.

    Source priority: agency reports, the ledger stored under ``out_dir``, then the manual CSV at ``manual_sheet_path``.
    """
    spark = sheets.sparkSession
    amounts = publish_ledger(sheets, rules, out_dir).selectExpr(
        "string(day) AS span", "channel", "spend"
    )
    if amounts.isEmpty():
        amounts = spend.aggregate_manual_spend(
            read_spend_sheet(spark, manual_sheet_path), rules
        )
    return spend.aggregate_spend_per_report(
        amounts, create_days_table(spark, days.days())
    )


def report_skipped_files(sheets: DataFrame, out_dir: str) -> None:
    """Publish the list of skipped files: lock files, non-report files and files without a valid header."""
    publish(spend.find_skipped_spend_files(sheets), out_dir, "skipped_files", "csv")
