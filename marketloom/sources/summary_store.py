"""The summary table shared by all reports, in which each report owns its metrics."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import literal
from marketloom.sources.stores import StoredTable


class SummaryStore:
    """Summary metrics partitioned by report, so updating one report never reads or rewrites another's metrics."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = StoredTable(
            spark, folder, "shared_summary", "json", ["report_key"]
        )

    def update(
        self, report_key: str, metrics: DataFrame, as_of: date | None = None
    ) -> None:
        """Overwrite a report's partition with the given ``metric`` and ``value`` rows, creating the table if needed."""
        if not re.fullmatch(r"[A-Za-z][\w-]*", report_key):
            raise ValueError(f"A report key must be a plain name, not {report_key!r}")
        summary = metrics.selectExpr(
            "metric", "bigint(value) AS value", f"date({literal(as_of)}) AS as_of"
        )
        self._table.partition(report_key).replace(summary)

    def read(self) -> DataFrame:
        """Return the current metrics for all reports."""
        summary = self._table.read(
            "metric string, value bigint, as_of date, report_key string"
        )
        return summary.select("report_key", "metric", "value", "as_of")
