"""Rank rows within groups that may be heavily skewed.

A sort order is a list of SQL expressions, each optionally ending in ``DESC``. Nulls always sort last, and the
order must be total (no ties) so that results are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import columns, literal, aliased_columns
from marketloom.runtime import materialize

# Maximum number of rows per group that a single task should process; larger groups are split.
MAX_GROUP_ROWS_SETTING = "spark.marketloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    alias: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in column ``alias``.

    Spark limits every group to ``k`` rows per map task before the shuffle, so a skewed group shuffles no
    more rows than any other. Without keys this is a distributed top-k.
    """
    return df.selectExpr(
        "*", f"row_number() OVER ({_window_spec(keys, order_by)}) AS {alias}"
    ).filter(f"{alias} <= {k}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_per_order(
    df: DataFrame,
    keys: Sequence[str],
    sort_orders: Mapping[str, Sequence[str]],
    k: int,
    alias: str = "sort_order",
) -> DataFrame:
    """Union the :func:`top_per_group` results for each named sort order; ``df`` is scanned once per order."""
    ranked_dfs = (
        top_per_group(df, keys, order_by, k).selectExpr(
            f"{literal(label)} AS {alias}", "*"
        )
        for label, order_by in sort_orders.items()
    )
    return reduce(DataFrame.union, ranked_dfs)


def list_by_place(value: str, condition: str = "true") -> str:
    """Build an aggregate that collects ``value`` into an array sorted by ``place``. Expects rows limited to a top k."""
    return f"sort_array(collect_list(if({condition}, struct(place, {value} AS entry), NULL))).entry"


def max_group_rows(df: DataFrame) -> int:
    """Return the session's limit on rows per group in a single task."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def has_oversized_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any group is too large for one task. This triggers a Spark job over the key columns."""
    return (
        not df.groupBy(*keys).count().filter(f"count > {max_group_rows(df)}").isEmpty()
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    alias: str,
    split: bool = True,
) -> DataFrame:
    """Add a 1-based bigint row number within each group, splitting groups across tasks as needed.

    If :func:`has_oversized_group` is false, ``split=False`` saves a pass and gives the same result.
    """
    if split:
        return running_total(df, keys, order_by, "1", alias)
    return df.withColumns(
        columns(
            **{alias: f"bigint(row_number() OVER ({_window_spec(keys, order_by)}))"}
        )
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, alias: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, for groups of any size.

    The data is range-partitioned evenly and each partition computes a local cumulative sum. A group that continues
    from the previous partition is offset by its total over all preceding partitions.
    """
    partitioned = materialize(
        df.selectExpr("*", f"struct({', '.join(keys) or '0'}) AS _group")
        .repartitionByRange("_group", *sort_columns(order_by))
        .selectExpr("*", "spark_partition_id() AS _range")
    )
    preceding_window = "PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*aliased_columns(_total=f"sum({value})"))
        .selectExpr(
            "_group", "_range", f"sum(_total) OVER ({preceding_window}) AS _carried"
        )
        .filter("_carried IS NOT NULL")
    )
    local_sum = f"sum({value}) OVER ({_window_spec(['_range', '_group'], order_by)} ROWS UNBOUNDED PRECEDING)"
    return (
        partitioned.join(
            F.broadcast(offsets), ["_group", "_range"], "left"
        )  # at most one offset per partition
        .withColumns(columns(**{alias: f"coalesce(_carried, 0) + {local_sum}"}))
        .drop("_group", "_range", "_carried")
    )


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to columns for ``orderBy`` and ``repartitionByRange``."""
    directions = (
        F.desc_nulls_last if expr.endswith(" DESC") else F.asc_nulls_last
        for expr in order_by
    )
    return [
        direction(F.expr(expr.removesuffix(" DESC")))
        for direction, expr in zip(directions, order_by)
    ]


def _window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(f'{expr} NULLS LAST' for expr in order_by)}"
