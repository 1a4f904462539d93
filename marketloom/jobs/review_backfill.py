"""Backfill review widget pages into a copy of the archive, in resumable date chunks.

Writes ``archive``, ``snapshots/chunk_start=<date>``, ``progress.json`` and ``health.json`` under the output directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from marketloom.defaults import TIME_ZONE
from marketloom.functions.dates import DateRange, to_local_date
from marketloom.functions.expressions import (
    computed_once,
    literal,
    aliased_columns,
    struct_array_literal,
)
from marketloom.functions.text import trim
from marketloom.operators.combining import flag_known_keys, union_all
from marketloom.operators.prices.catalog import load_catalog
from marketloom.operators.ranking import number_rows
from marketloom.operators.reviews.archive import (
    OFFICIAL,
    normalize_source,
    with_created_ts,
)
from marketloom.operators.reviews.feeds import parse_widget_reviews
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources import schemas
from marketloom.sources.stores import StoredTable, read_record, write_record
from marketloom.sources.tables import require_columns

CHUNK_LOG = "chunk_start date, chunk_end date, fetched bigint, added bigint, skipped bigint, store_rows bigint"

_COUNTS = {
    "fetched": "sum(copies)",
    "added": "count_if(is_new)",
    "skipped": "count_if(NOT is_new)",
}
_REVIEW_FIELDS = (
    "product_code",
    "product_name",
    "rating",
    "created_at",
    "text",
    "option_size",
    "option_color",
    "fit_q",
    "tags",
)


class BackfillArchive:
    """A base copy of the review archive plus appended reviews, partitioned by load and chunk."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        self._folder = f"{out_dir}/archive"
        self._base = StoredTable(spark, self._folder, "base")
        self._added = StoredTable(
            spark, self._folder, "added", partition_by=["load", "chunk_start"]
        )

    def start_from(self, reviews: DataFrame) -> None:
        """Copy ``reviews`` to the base table, unless a previous run completed the copy."""
        if not read_record(self._spark, self._folder, "copied"):
            self._base.replace(reviews)
            write_record(self._spark, self._folder, "copied", True)

    def read(self) -> DataFrame:
        """Return all reviews. Only appended rows have ``load`` and ``chunk_start`` set."""
        added = self._added.read(
            f"{schemas.PRODUCT_REVIEWS}, load string, chunk_start date"
        )
        return union_all(self._base.read(schemas.PRODUCT_REVIEWS), added)

    def append(self, reviews: DataFrame, load: str) -> None:
        """Append reviews idempotently: rewriting a chunk of the same load overwrites its partition."""
        self._added.replace_partitions(
            reviews.selectExpr("*", f"{literal(load)} AS load")
        )


def backfill_reviews(
    stored_json: DataFrame,
    reviews: DataFrame,
    catalog_lines: DataFrame,
    out_dir: str,
    days: DateRange,
    chunk_days: int = 14,
    resume: bool = True,
    max_chunks: int | None = None,
    chunks_per_commit: int = 1,
) -> DataFrame:
    """Append new reviews created in ``days`` and return the fetched, added and skipped counts per completed chunk.

    The daily run is a single-day backfill. ``max_chunks`` limits the chunks per run; with ``resume``, the next run for
    the same range continues from there. Progress is checkpointed after each chunk. Raising ``chunks_per_commit`` lets
    several chunks share one archive scan, at the cost of reprocessing the whole batch after a crash.
    """
    require_columns(catalog_lines, ["code"], "The catalog")
    spark = reviews.sparkSession
    archive = BackfillArchive(spark, out_dir)
    chunks = days.chunks(chunk_days)
    request = [str(days.start), str(days.end), chunk_days]
    progress = read_record(spark, out_dir, "progress") if resume else None
    if not progress or progress["request"] != request:
        progress = {"request": request, "load": uuid.uuid4().hex, "done": []}
        write_record(spark, out_dir, "progress", progress)

    def fetch_reviews() -> DataFrame:
        return materialize(
            _deduplicate_per_chunk(
                parse_widget_reviews(stored_json, load_catalog(catalog_lines)),
                days,
                chunk_days,
            )
        )

    fetched, _ = run_concurrently(
        spark, fetch_reviews, lambda: archive.start_from(reviews)
    )
    completed_chunks = progress["done"]
    pending_chunks = chunks[len(completed_chunks) :][:max_chunks]
    for batch in batched(pending_chunks, chunks_per_commit):
        completed_chunks += _load_chunks(
            batch, fetched, archive, progress["load"], out_dir
        )
        write_record(spark, out_dir, "progress", progress)

    totals = {name: sum(chunk[name] for chunk in completed_chunks) for name in _COUNTS}
    is_complete = len(completed_chunks) == len(chunks)
    write_record(
        spark,
        out_dir,
        "health",
        {"start": days.start, "end": days.end, "complete": is_complete, **totals},
    )
    if is_complete:
        write_record(spark, out_dir, "progress", {})
    return spark.sql(
        f"SELECT inline({struct_array_literal((list(chunk.values()) for chunk in completed_chunks), CHUNK_LOG)})"
    )


def _deduplicate_per_chunk(
    reviews: DataFrame, days: DateRange, chunk_days: int
) -> DataFrame:
    """Keep the first occurrence of each review per chunk, with its occurrence count in ``copies``."""
    chunk_start = f"date_sub(day, datediff(day, {literal(days.start)}) % {chunk_days})"
    return (
        computed_once(
            with_created_ts(reviews).selectExpr(
                "*", f"{to_local_date('created_ts', TIME_ZONE)} AS day"
            ),
            "day",
        )
        .filter(f"review_id != '' AND {days.holds('day')}")
        .groupBy(*aliased_columns(chunk_start=chunk_start), "review_id")
        .agg(
            *aliased_columns(
                first=f"min(struct(body_id, item_no, {', '.join(_REVIEW_FIELDS)}))",
                copies="count(*)",
            )
        )
        .select("chunk_start", "review_id", "first.*", "copies")
    )


def _flag_new_reviews(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Flag each review as ``is_new`` in its earliest chunk, unless its id is already in the archive."""
    existing_ids = stored.filter(
        f"{normalize_source('source')} = '{OFFICIAL}'"
    ).selectExpr(f"{trim('review_id')} AS review_id")
    is_first_chunk = "chunk_start = min(chunk_start) OVER (PARTITION BY review_id)"
    flagged = flag_known_keys(fetched, existing_ids, ["review_id"])
    return flagged.selectExpr(
        "* EXCEPT (is_known)", f"NOT is_known AND {is_first_chunk} AS is_new"
    )


def _load_chunks(
    chunks: Sequence[DateRange],
    fetched: DataFrame,
    archive: BackfillArchive,
    load: str,
    out_dir: str,
) -> list[dict]:
    spark = fetched.sparkSession
    date_range = DateRange(chunks[0].start, chunks[-1].end)
    # Ignore rows from an interrupted attempt at these chunks; they are about to be overwritten.
    stored = archive.read().filter(
        f"(load = {literal(load)} AND chunk_start >= {literal(date_range.start)}) IS NOT TRUE"
    )
    flagged = materialize(
        _flag_new_reviews(fetched.filter(date_range.holds("chunk_start")), stored)
    )
    counts, (store_rows, max_row_id) = run_concurrently(
        spark,
        flagged.groupBy("chunk_start").agg(*aliased_columns(**_COUNTS)).collect,
        stored.selectExpr("count(*)", "coalesce(max(row_id), 0)").first,
    )

    numbered = number_rows(
        flagged.filter("is_new"), [], ["chunk_start", "body_id", "item_no"], "number"
    )
    new_reviews = numbered.selectExpr(
        f"{max_row_id}L + number AS row_id",
        "review_id",
        f"'{OFFICIAL}' AS source",
        *_REVIEW_FIELDS,
        "chunk_start",
    )
    snapshots = StoredTable(spark, out_dir, "snapshots", "json", ["chunk_start"])
    run_concurrently(
        spark,
        lambda: archive.append(new_reviews, load),
        lambda: snapshots.replace_partitions(flagged),
    )

    counts_by_start = {row.chunk_start: row[1:] for row in counts}
    chunk_log = []
    for chunk in chunks:
        chunk_counts = dict(zip(_COUNTS, counts_by_start.get(chunk.start, (0, 0, 0))))
        store_rows += chunk_counts["added"]
        chunk_log.append(
            {
                "chunk_start": str(chunk.start),
                "chunk_end": str(chunk.end),
                **chunk_counts,
                "store_rows": store_rows,
            }
        )
    return chunk_log
