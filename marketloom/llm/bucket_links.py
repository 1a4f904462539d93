"""Verify SimHash join buckets within a task and reduce their near-duplicate pairs to a small set of edges.

Input rows have ``key``, ``is_home``, ``fingerprint`` and ``node``. They must be sorted by key, ``is_home`` rows first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketloom.runtime import register_module_by_value

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

# Up to this bucket size, pairwise comparison is cheaper than re-sorting the rows.
_SMALL_BUCKET_ROWS = 256


def link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each non-root ``node`` with its ``root``, the smallest node connected to it by near-duplicate pairs."""
    for buckets in _rebatch_by_key(batches):
        fingerprints = buckets["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(buckets["node"].to_numpy(), return_inverse=True)
        roots = np.arange(nodes.size)
        for left, right in generate_candidate_pairs(buckets, max_distance):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = _union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(nodes.size))
        yield pa.record_batch(
            {"node": nodes[non_roots], "root": nodes[roots[non_roots]]}
        )


def generate_candidate_pairs(buckets: pa.RecordBatch, max_distance: int) -> PairBatches:
    """Yield row indices pairing each ``is_home`` row with every row in its bucket within ``max_distance``.

    Candidates may include false positives. Large buckets are subdivided by interleaving the fingerprint bits into
    ``max_distance + 1`` bands. By the pigeonhole principle, fingerprints within that Hamming distance match in at
    least one band, so only rows with a matching band need to be compared.
    """
    keys = buckets["key"].to_numpy()
    fingerprints = buckets["fingerprint"].to_numpy().view(np.uint64)
    is_home = buckets["is_home"].to_numpy(zero_copy_only=False)
    in_small_bucket = (
        keys.searchsorted(keys, "right") - keys.searchsorted(keys) <= _SMALL_BUCKET_ROWS
    )
    small_bucket_rows = np.flatnonzero(in_small_bucket)
    large_bucket_rows = np.flatnonzero(~in_small_bucket)
    yield from _pairs_within_runs(small_bucket_rows, is_home, keys)
    for first_bit in range(max_distance + 1):
        band = fingerprints & np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        # The sort is stable, so is_home rows stay first.
        yield from _pairs_within_runs(
            large_bucket_rows[
                np.lexsort((band[large_bucket_rows], keys[large_bucket_rows]))
            ],
            is_home,
            keys,
            band,
        )


def _pairs_within_runs(
    rows: np.ndarray, is_home: np.ndarray, *columns: np.ndarray
) -> PairBatches:
    """Pair each ``is_home`` row in ``rows`` with the later rows in the same run of equal ``columns`` values."""
    is_boundary = np.logical_or.reduce(
        [column[rows[1:]] != column[rows[:-1]] for column in columns]
    )
    run_ends = np.append(np.flatnonzero(is_boundary) + 1, rows.size)
    home_positions = np.flatnonzero(is_home[rows])
    rows_after = (
        run_ends[run_ends.searchsorted(home_positions, "right")] - home_positions - 1
    )
    order = np.argsort(rows_after, kind="stable")
    home_positions = home_positions[order]
    rows_after = rows_after[order]
    home_rows = rows[home_positions]
    for offset, start in enumerate(
        rows_after.searchsorted(np.arange(rows_after.max(initial=0)), "right"), 1
    ):
        yield home_rows[start:], rows[home_positions[start:] + offset]


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no key is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["key"].to_numpy()
        if last_bucket_start := keys.searchsorted(keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_bucket_start]])
            buffered = []
        elif buffered and buffered[-1]["key"][0].as_py() != keys[0]:
            yield pa.concat_batches(buffered)
            buffered = []
        buffered.append(batch[last_bucket_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find) and return ``roots``, mapping each element to its set's smallest member."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


register_module_by_value(__name__)
