"""Result type and daily volume aggregations shared by review topics and clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.expressions import literal, aliased_columns
from marketloom.sources.stores import create_empty_df


@dataclass(frozen=True)
class Grouping:
    """Group assignments per review, one summary row per group, and a skip reason if the input was too small."""

    reviews: DataFrame
    groups: DataFrame
    skipped_because: str | None = None

    @classmethod
    def skipped(
        cls, spark: SparkSession, reason: str, review_schema: str, group_schema: str
    ) -> Grouping:
        """Create an empty result with the given skip reason."""
        return cls(
            create_empty_df(spark, review_schema),
            create_empty_df(spark, group_schema),
            reason,
        )

    def record(self) -> DataFrame:
        """Return a single row for publishing, containing all groups or the skip reason."""
        return self.groups.agg(
            *aliased_columns(
                enabled=literal(self.skipped_because is None),
                reason=f"string({literal(self.skipped_because)})",
                groups="sort_array(collect_list(struct(*)))",
            )
        )


def with_day_volume(assignments: DataFrame, group_column: str) -> DataFrame:
    """Add ``day_volume``, the number of reviews with the same day and group."""
    volumes = assignments.groupBy("day", group_column).agg(
        *aliased_columns(day_volume="count(*)")
    )
    return assignments.join(
        F.broadcast(volumes), ["day", group_column]
    )  # Safe to broadcast: a few groups per day


def collect_daily_volumes(assignments: DataFrame, group_column: str) -> DataFrame:
    """Collect each group's daily review counts into the ``volumes`` array."""
    per_day = assignments.groupBy(group_column, "day").agg(
        *aliased_columns(reviews="count(*)")
    )
    return per_day.groupBy(group_column).agg(
        *aliased_columns(volumes="sort_array(collect_list(struct(day, reviews)))")
    )
