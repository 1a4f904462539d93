"""Greedy one-to-one matching between the two sides of each group, without generating candidate pairs.

Left rows are processed in order. Each tries its match keys by priority and takes the first unmatched right row
with the same key. A row can be matched only once, so joining and keeping the best candidate is not equivalent.

Input columns are ``group``, ``is_right``, ``rank`` and ``id`` (together the sort order within a side of the
group), ``identities`` (an array of string match keys, null where a key is missing) and a ``payload`` struct.
An existing ``bucket`` column is reused for partitioning and must keep each group in a single bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import aliased_columns
from marketloom.operators.combining import join_lookup, union_all
from marketloom.operators.components import connected_components
from marketloom.operators.ranking import max_group_rows, number_rows, running_total
from marketloom.runtime import materialize, register_module_by_value

ROWS_PER_BUCKET = 50_000

_BUCKETS_PER_CORE = 4
_QUEUE = ["level", "queue"]
_MEMBER = [*_QUEUE, "is_right", "rank", "id", "levels"]


def match_in_order(
    rows: DataFrame, total_rows: int, largest_group_size: int
) -> DataFrame:
    """Return the ``left`` and ``right`` payloads of matched and unmatched rows, with the match key's ``level``.

    Groups that fit in one task are hashed into buckets of bounded size and matched in linear time. Larger
    groups use :func:`match_large_groups`. ``largest_group_size`` may be an upper bound.
    """
    limit = max_group_rows(rows)
    if largest_group_size <= limit:
        return _match_within_tasks(rows, total_rows)
    oversized_groups = materialize(
        rows.groupBy("group").count().filter(f"count > {limit}")
    )
    return union_all(
        _match_within_tasks(
            rows.join(oversized_groups, "group", "left_anti"), total_rows
        ),
        match_large_groups(rows.join(oversized_groups, "group", "left_semi"), limit),
    )


def choose_bucket_count(spark: SparkSession, total_rows: int) -> int:
    """Return a bucket count that uses all cores and averages at most ``ROWS_PER_BUCKET`` rows per bucket."""
    return max(
        _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism,
        math.ceil(total_rows / ROWS_PER_BUCKET),
    )


def match_large_groups(rows: DataFrame, max_task_rows: int) -> DataFrame:
    """Compute the same matching as :func:`match_in_order` for groups of any size.

    Rows that share a match key form a queue, and only rows in a queue with both sides are candidates. Rows affect
    each other only through shared queues, so a group splits into connected components, most of them a single pair.
    Components of up to ``max_task_rows`` rows are matched within a task in one pass, regardless of the length of
    their displacement chains. Only larger components use distributed bidding, where no task holds the whole component.
    """
    numbered = number_rows(rows, [], ["group", "is_right", "rank", "id"], "number")
    rows = materialize(numbered.selectExpr("* EXCEPT (id, number)", "number AS id"))
    members = _build_queue_members(rows)
    candidates = _group_by_component(members)
    pair_aggs = aliased_columns(
        left_id="min(if(is_right, NULL, id))",
        right_id="min(if(is_right, id, NULL))",
        level="min(node.level)",
    )
    components = materialize(
        candidates.groupBy("group").agg(*aliased_columns(size="count(*)"), *pair_aggs)
    )
    matches = [components.filter("size = 2").select("left_id", "right_id", "level")]

    small_components = components.filter(f"size > 2 AND size <= {max_task_rows}")
    if row_count := small_components.selectExpr("sum(size)").first()[0]:
        matches.append(
            _match_small_components(
                candidates.join(small_components, "group", "left_semi"), row_count
            )
        )
    large_components = components.filter(f"size > greatest(2, {max_task_rows})")
    if not large_components.isEmpty():
        large_members = members.join(
            candidates.join(large_components, "group", "left_semi"), "id", "left_semi"
        )
        matches.append(_match_large_components(large_members, max_task_rows))
    matches = materialize(union_all(*matches))

    left_rows = rows.filter("NOT is_right").selectExpr(
        "id AS left_id", "payload AS left"
    )
    right_rows = rows.filter("is_right").selectExpr(
        "id AS right_id", "payload AS right"
    )
    return union_all(
        matches.join(left_rows, "left_id").join(right_rows, "right_id"),
        left_rows.join(matches, "left_id", "left_anti"),
        right_rows.join(matches, "right_id", "left_anti"),
    ).select("left", "right", "level")


def _build_queue_members(rows: DataFrame) -> DataFrame:
    """Return the members of each queue that has both sides. Within a level, a queue's ID is its lowest left ID."""
    join_keys = ["group", "level", "identity"]
    exploded = rows.selectExpr(
        "*", "size(identities) AS levels", "posexplode(identities) AS (level, identity)"
    )
    queues = (
        exploded.filter("identity IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                queue="min(if(is_right, NULL, id))", has_right="bool_or(is_right)"
            )
        )
        .filter("queue IS NOT NULL AND has_right")
    )
    return materialize(
        join_lookup(exploded, queues, join_keys, "inner").select(*_MEMBER)
    )


def _build_candidates(members: DataFrame) -> DataFrame:
    """Collect each row's ``queues``, with their IDs as ``identities`` and the first queue as its graph ``node``."""
    queue_aggs = aliased_columns(
        queues="collect_list(struct(level, queue))", node="min(struct(level, queue))"
    )
    identities = "transform(sequence(0, levels - 1), level -> string(map_from_entries(queues)[level])) AS identities"
    return (
        members.groupBy("is_right", "rank", "id", "levels")
        .agg(*queue_aggs)
        .selectExpr("*", identities)
    )


def _group_by_component(members: DataFrame) -> DataFrame:
    """Return the candidate rows, each with its connected component as ``group``."""
    candidates = materialize(_build_candidates(members))
    roots = connected_components(candidates.selectExpr("node", "explode(queues)"))
    with_roots = candidates.join(roots, "node", "left")
    return materialize(
        with_roots.selectExpr(
            "* EXCEPT (queues, root)", "string(coalesce(root, node)) AS group"
        )
    )


def _match_small_components(candidates: DataFrame, total_rows: int) -> DataFrame:
    matched = _match_within_tasks(
        candidates.selectExpr("*", "struct(id) AS payload"), total_rows
    )
    return matched.selectExpr(
        "left.id AS left_id", "right.id AS right_id", "level"
    ).dropna()


def _match_large_components(members: DataFrame, max_task_rows: int) -> DataFrame:
    """Match components that are too large for one task using iterative bidding.

    In each queue, the n-th active left row bids for the n-th available right row. A right row is assigned to its
    earliest bidder and leaves its other queues; a left row stays in its queues up to the first with a right row for it.
    Iterating resolves matches in sequential greedy order, with independent matches resolved in parallel, and the only
    fixed point is the greedy result. A displacement chain would advance by only one row per iteration, so each
    iteration also finalizes a task-sized batch of the earliest rows.
    """
    is_first_choice = "level = min(level) OVER (PARTITION BY is_right, id)"
    members = members.selectExpr(*_MEMBER, f"is_right OR {is_first_choice} AS present")
    final_matches = []
    while True:
        members = materialize(_with_queue_positions(materialize(members)))
        matches = materialize(_winning_bids(members))
        members = materialize(_update_queue_membership(members, matches))
        if members.filter("changed").isEmpty():
            return union_all(matches, *final_matches)
        earliest_matches, members = _match_earliest_rows(members, max_task_rows)
        final_matches.append(earliest_matches)


def _match_earliest_rows(
    members: DataFrame, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the final matches for the earliest left rows, and the remaining queue members.

    The first n left rows can only match the first n right rows in each of their queues.
    """
    left_rows = members.filter("NOT is_right")
    batch_size = max(1, max_rows // 2)
    first_id = left_rows.selectExpr("coalesce(min(id), 0)").first()[0]
    right_rows = materialize(
        number_rows(members.filter("is_right"), _QUEUE, ["rank", "id"], "place")
    )
    while True:
        left_batch = left_rows.filter(f"id < {first_id + batch_size}")
        right_batch = right_rows.filter(f"place <= {batch_size}").join(
            left_batch, _QUEUE, "left_semi"
        )
        batch = materialize(
            _build_candidates(union_all(left_batch, right_batch)).selectExpr(
                "*", "'' AS group"
            )
        )
        if batch_size == 1 or batch.count() <= max_rows:
            break
        batch_size //= 2
    matches = materialize(_match_small_components(batch, max_rows))
    remaining = members.filter(f"is_right OR id >= {first_id + batch_size}")
    return matches, remaining.join(
        matches.selectExpr("right_id AS id"), "id", "left_anti"
    )


def _with_queue_positions(members: DataFrame) -> DataFrame:
    # Rows removed from a queue still get the position they would have in it, so they can rejoin later.
    with_counts = running_total(
        members, [*_QUEUE, "is_right"], ["rank", "id"], "int(present)", "so_far"
    )
    return with_counts.selectExpr(
        *_MEMBER, "present", "so_far + int(NOT present) AS turn"
    )


def _update_queue_membership(members: DataFrame, matches: DataFrame) -> DataFrame:
    """Recompute each member's ``present`` flag after a bidding round and record whether it ``changed``."""
    right_rows = materialize(
        members.filter("is_right")
        .join(matches.selectExpr("right_id AS id", "level AS taken_at"), "id", "left")
        .selectExpr("*", "coalesce(level = taken_at, true) AS stays")
    )
    available_counts = right_rows.groupBy(*_QUEUE).agg(
        *aliased_columns(available="count_if(stays)")
    )
    first_available_level = (
        "min(if(turn <= available, level, NULL)) OVER (PARTITION BY id)"
    )
    left_rows = join_lookup(
        members.filter("NOT is_right"), available_counts, _QUEUE
    ).selectExpr("*", f"coalesce(level <= {first_available_level}, true) AS stays")
    return union_all(left_rows, right_rows).selectExpr(
        *_MEMBER, "stays AS present", "stays != present AS changed"
    )


def _winning_bids(members: DataFrame) -> DataFrame:
    bids = members.filter("NOT is_right AND present").selectExpr(
        *_QUEUE, "turn", "struct(rank, id, level) AS bid"
    )
    right_rows = members.filter("is_right").selectExpr(
        *_QUEUE, "turn", "id AS right_id"
    )
    return (
        right_rows.join(bids, [*_QUEUE, "turn"])
        .groupBy("right_id")
        .agg(*aliased_columns(bid="min(bid)"))
        .selectExpr("right_id", "bid.id AS left_id", "bid.level")
    )


def _match_within_tasks(rows: DataFrame, total_rows: int) -> DataFrame:
    if "bucket" not in rows.columns:
        rows = rows.selectExpr(
            "*",
            f"pmod(xxhash64(group), {choose_bucket_count(rows.sparkSession, total_rows)}) AS bucket",
        )
    payload_type = rows.schema["payload"].dataType.simpleString()
    return rows.groupBy("bucket").applyInArrow(
        _match_bucket, f"left {payload_type}, right {payload_type}, level int"
    )


def _match_bucket(rows: pa.Table) -> pa.Table:
    """Sort the right rows by queue, then match each left row to the first unmatched right row in its queues."""
    order = np.lexsort((rows["id"].to_numpy(), rows["rank"].to_numpy()))
    is_right = rows["is_right"].to_numpy()[order]
    left_indices = order[~is_right]
    right_indices = order[is_right]
    queue_ids = _assign_queue_ids(rows)
    num_levels = queue_ids.shape[1]

    queue_order = np.argsort(queue_ids[right_indices].ravel(), kind="stable")
    right_queue_ids = queue_ids[right_indices].ravel()[queue_order]
    left_queue_ids = queue_ids[left_indices].ravel()
    queue_entries = memoryview(np.repeat(right_indices, num_levels)[queue_order])
    starts = memoryview(np.searchsorted(right_queue_ids, left_queue_ids, "left"))
    ends = memoryview(
        np.where(
            left_queue_ids < 0,
            0,
            np.searchsorted(right_queue_ids, left_queue_ids, "right"),
        )
    )
    heads = memoryview(np.arange(len(queue_entries) + 1))
    is_matched = bytearray(len(rows))

    def match_left_row(left_pos: int) -> tuple[int | None, int | None]:
        for level in range(num_levels):
            start = starts[left_pos * num_levels + level]
            end = ends[left_pos * num_levels + level]
            while heads[start] < end:
                right_idx = queue_entries[heads[start]]
                heads[start] += 1
                if not is_matched[right_idx]:
                    is_matched[right_idx] = True
                    return right_idx, level
        return None, None

    matches = list(map(match_left_row, range(len(left_indices))))
    unmatched_right = [
        right_idx for right_idx in right_indices.tolist() if not is_matched[right_idx]
    ]
    padding = [None] * len(unmatched_right)
    payloads = rows["payload"].combine_chunks()
    return pa.table(
        {
            "left": payloads.take(
                pa.array(left_indices.tolist() + padding, pa.int64())
            ),
            "right": payloads.take(
                pa.array(
                    [right_idx for right_idx, _ in matches] + unmatched_right,
                    pa.int64(),
                )
            ),
            "level": pa.array([level for _, level in matches] + padding, pa.int32()),
        }
    )


def _assign_queue_ids(rows: pa.Table) -> np.ndarray:
    """Return a queue ID for each row and level, unique per (group, level, match key), or -1 if the key is null."""
    identities = rows["identities"].combine_chunks().flatten().dictionary_encode()
    key_codes = (
        identities.indices.fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        .reshape(len(rows), -1)
    )
    group_codes = (
        rows["group"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    num_levels = key_codes.shape[1]
    return np.where(
        key_codes < 0,
        -1,
        (group_codes[:, None] * len(identities.dictionary) + key_codes) * num_levels
        + np.arange(num_levels),
    )


register_module_by_value(__name__)
