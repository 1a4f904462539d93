"""An append-only, deduplicated review store that keeps the first occurrence of each review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import aliased_columns
from marketloom.operators.combining import BucketedKey
from marketloom.operators.reviews.archive import normalize_reviews
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources import schemas
from marketloom.streaming.arrivals import read_file_stream, start_available_now_query
from marketloom.streaming.logs import BatchLog, BucketedLog

REVIEW_KEY = ["source", "review_id"]
STORED_REVIEWS_SCHEMA = "source string, review_id string, row_id bigint, product_code string, rating int, text string"
DUPLICATES_SCHEMA = "source string, review_id string, skipped bigint"
BATCH_COUNTS_SCHEMA = "added bigint, skipped bigint"

# Bucket by ID prefix: sources assign sequential IDs, so IDs within a batch differ mostly in their last characters.
_BUCKETED_KEY = BucketedKey(
    tuple(REVIEW_KEY), "struct(source, left(review_id, length(review_id) - 3))"
)


class ReviewStream:
    """Deduplicates against stored reviews, since a watermark would evict keys and state without one is unbounded."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark, self._store_dir = spark, store_dir
        self._reviews = BucketedLog(spark, store_dir, "reviews", _BUCKETED_KEY)
        self._repeats = BatchLog(spark, store_dir, "repeats")
        self._counts = BatchLog(spark, store_dir, "counts")

    def catch_up(self, inbox_dir: str, files_per_batch: int | None = None) -> None:
        """Process all review files added since the last checkpoint."""
        stream = read_file_stream(
            self._spark, inbox_dir, schemas.PRODUCT_REVIEWS, files_per_batch
        )
        start_available_now_query(
            stream, self._store_dir, self.apply_batch
        ).awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append reviews with new keys and count the skipped duplicates."""
        deduped = materialize(
            normalize_reviews(batch_df)
            .filter("review_id != ''")
            .groupBy(*REVIEW_KEY)
            .agg(
                *aliased_columns(
                    first="min(struct(row_id, product_code, rating, text))",
                    copies="count(*)",
                )
            )
        )
        existing_keys = self._reviews.find(
            deduped, STORED_REVIEWS_SCHEMA, before=batch_id
        ).selectExpr(*REVIEW_KEY, "true AS is_known")
        joined = deduped.join(existing_keys, REVIEW_KEY, "left").fillna(
            False, ["is_known"]
        )
        flagged = materialize(
            joined.selectExpr(
                "*", "NOT is_known AS is_new", "copies - int(NOT is_known) AS skipped"
            )
        )
        counts = flagged.agg(
            *aliased_columns(
                added="count_if(is_new)", skipped="coalesce(sum(skipped), 0)"
            )
        )
        run_concurrently(
            self._spark,
            lambda: self._reviews.write(
                flagged.filter("is_new").select(*REVIEW_KEY, "first.*"), batch_id
            ),
            lambda: self._repeats.write(
                flagged.filter("skipped > 0").select(*REVIEW_KEY, "skipped"), batch_id
            ),
            lambda: self._counts.write(counts, batch_id),
        )

    def reviews(self) -> DataFrame:
        """Return the stored reviews, each with its duplicate count in ``skipped``."""
        duplicates = (
            self._repeats.read(DUPLICATES_SCHEMA)
            .groupBy(*REVIEW_KEY)
            .agg(*aliased_columns(skipped="sum(skipped)"))
        )
        return (
            self._reviews.read(STORED_REVIEWS_SCHEMA)
            .join(duplicates, REVIEW_KEY, "left")
            .fillna(0, ["skipped"])
        )

    def batch_counts(self) -> DataFrame:
        """Return the number of reviews added and skipped per batch."""
        return self._counts.read(BATCH_COUNTS_SCHEMA)
