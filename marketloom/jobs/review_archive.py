"""Cumulative archive of full shop and marketplace review records, from which the dashboard can be built.

Writes ``archive`` as Parquet, and ``marketplace_reviews`` and ``source_counts/run=…`` as JSON, under its base directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.rules import RuleBook
from marketloom.operators.ranking import number_rows
from marketloom.operators.reviews.archive import (
    REVIEW_KEY,
    MARKET,
    OFFICIAL,
    deduplicate_reviews,
    with_review_key,
)
from marketloom.operators.reviews.feeds import (
    STORE_URL,
    extract_market_items,
    parse_market_reviews,
    parse_widget_reviews,
)
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable

WHOLE_REVIEWS = f"{schemas.PRODUCT_REVIEWS}, product_url string"


class AppendOnlyReviewTable:
    """Append-only table of full review records. Each batch is committed atomically as a new directory."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, file_format: str, schema: str
    ) -> None:
        self._table = StoredTable(spark, folder, name, file_format)
        self._drafts = f"{folder}/_drafts"
        self._schema = schema

    def read(self) -> DataFrame:
        """Read all stored reviews."""
        return self._table.read(f"{self._schema}, addition string").drop("addition")

    def add(
        self, reviews: DataFrame, order: str, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Append the ``reviews`` that are not already stored, assigning the next row IDs by ``order``.

        ``reviews`` must be materialised and deduplicated. Only review keys are compared, sorted and numbered, so
        full records are shuffled at most once. Returns the table's ``reviews`` count after the append, grouped by
        ``source`` and ``group_columns``.
        """
        stored = self.read()
        reviews = with_review_key(reviews)
        comparison = materialize(
            _compare_with_stored(with_review_key(stored), reviews, order, group_columns)
        )
        last_row_id, has_new_reviews = comparison.selectExpr(
            "coalesce(max(last_row_id), 0)", "bool_or(is_new)"
        ).first()
        if has_new_reviews:
            new_keys = comparison.filter("is_new").select(*REVIEW_KEY, "_order")
            numbered_keys = number_rows(new_keys, [], ["_order"], "number").drop(
                "_order"
            )
            new_reviews = reviews.join(numbered_keys, list(REVIEW_KEY))
            staging_table = StoredTable(
                self._table.spark,
                self._drafts,
                f"addition={uuid.uuid4()}",
                self._table.file_format,
            )
            staging_table.replace(
                new_reviews.selectExpr(
                    f"{last_row_id}L + number AS row_id", *stored.drop("row_id").columns
                )
            )
            staging_table.move_into(self._table.path)
        return comparison.groupBy("source", *group_columns).agg(
            *aliased_columns(reviews="sum(reviews)")
        )


class ReviewArchive:
    """Review archive that never updates or deletes records, so completed and interrupted runs are safe to rerun."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{WHOLE_REVIEWS}, run int"
        self._reviews = AppendOnlyReviewTable(
            spark, folder, "archive", "parquet", schema
        )
        self._marketplace = AppendOnlyReviewTable(
            spark, folder, "marketplace_reviews", "json", schema
        )
        self._counts = StoredTable(spark, folder, "source_counts", "json", ["run"])

    def start_from(self, reviews: DataFrame) -> None:
        """Seed the archive with previously collected reviews as run 0."""
        self._add(0, reviews)

    def add_responses(
        self,
        run: int,
        responses: DataFrame,
        catalog: DataFrame,
        rules: RuleBook,
        store_url: str = STORE_URL,
    ) -> None:
        """Ingest a run's new widget reviews, followed by its new marketplace reviews. Invalid responses are skipped.

        ``store_url`` is the fallback for marketplace reviews that have no product URL.
        """
        official = (
            parse_widget_reviews(responses, catalog)
            .filter("review_id != ''")
            .selectExpr("*", f"'{OFFICIAL}' AS source")
        )
        market = parse_market_reviews(
            extract_market_items(responses), rules, store_url
        ).selectExpr("*", f"'{MARKET}' AS source")
        self._add(run, official, market)

    def read(self) -> DataFrame:
        """Read all reviews, each with a unique ``row_id`` and the ``run`` that first ingested it."""
        return self._reviews.read()

    def _add(self, run: int, *inputs: DataFrame) -> None:
        incoming = materialize(
            deduplicate_reviews(*inputs).selectExpr("*", f"{run} AS run")
        )
        counts = (
            self._reviews.add(incoming, "arrival", ["run"])
            .filter(f"run <= {run}")
            .groupBy("source")
        )
        counts = counts.agg(
            *aliased_columns(
                reviews="sum(reviews)", added=f"sum(if(run = {run}, reviews, 0))"
            )
        )
        stored = self.read()
        run_concurrently(
            stored.sparkSession,
            lambda: self._marketplace.add(
                stored.filter(f"source = '{MARKET}' AND run = {run}"), "row_id"
            ),
            lambda: self._counts.partition(run).replace(counts),
        )


def _compare_with_stored(
    stored: DataFrame, reviews: DataFrame, order: str, group_columns: Sequence[str]
) -> DataFrame:
    """Identify new reviews and aggregate existing ones in a single pass over ``stored``.

    Each new review gets its own row, flagged ``is_new``, with its key and ``_order``. Stored reviews are aggregated
    by source and ``group_columns`` into a count and ``last_row_id``.
    """
    stored_keys = stored.selectExpr(
        *REVIEW_KEY, *group_columns, "row_id", "true AS is_known"
    ).alias("known")
    incoming_keys = reviews.selectExpr(
        *REVIEW_KEY, *group_columns, f"{order} AS _order"
    ).alias("arriving")
    group_exprs = {
        name: f"if(is_known, known.{name}, arriving.{name})" for name in group_columns
    }
    new_review_exprs = {
        name: f"if(is_known, NULL, {name})"
        for name in ("review_id", "content", "_order")
    }
    return (
        stored_keys.join(incoming_keys, list(REVIEW_KEY), "full")
        .groupBy(
            "source",
            *aliased_columns(
                is_new="is_known IS NULL", **group_exprs, **new_review_exprs
            ),
        )
        .agg(*aliased_columns(reviews="count(*)", last_row_id="max(row_id)"))
    )
