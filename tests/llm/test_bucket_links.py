"""Tests for candidate search within SimHash buckets, checked against an all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm.bucket_links import generate_candidate_pairs, link_buckets
from marketloom.llm.golay import MAX_DISTANCE


def make_sorted_buckets(
    keys: np.ndarray, is_home: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    batch = pa.record_batch(
        {
            "key": keys,
            "is_home": is_home,
            "fingerprint": fingerprints,
            "node": np.arange(keys.size),
        }
    )
    return batch.sort_by([("key", "ascending"), ("is_home", "descending")])


@pytest.mark.parametrize("distance", range(MAX_DISTANCE + 1))
def test_candidates_include_all_close_pairs_in_small_and_large_buckets(distance):
    rng = np.random.default_rng(distance)
    keys = np.tile(np.repeat([-3, 0, 1, 2, 9], [1, 400, 20, 129, 128]), 2)
    originals = rng.integers(-(2**63), 2**63, keys.size // 2)
    flip_masks = [
        np.bitwise_or.reduce(1 << rng.choice(64, distance, replace=False))
        for _ in originals
    ]
    buckets = make_sorted_buckets(
        keys,
        rng.random(keys.size) < 0.4,
        np.append(originals, originals ^ np.array(flip_masks)),
    )
    keys, is_home, fingerprints, _ = (
        column.to_numpy(zero_copy_only=False) for column in buckets.columns
    )

    is_close = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    expected = set(
        zip(
            *np.nonzero(
                np.triu(is_close & (keys[:, None] == keys) & is_home[:, None], 1)
            )
        )
    )
    candidates = {
        pair
        for left, right in generate_candidate_pairs(buckets, distance)
        for pair in zip(left, right)
    }
    assert len(expected) > 300
    assert expected <= candidates
    assert all(keys[left] == keys[right] for left, right in candidates)


def test_large_bucket_of_unrelated_fingerprints_avoids_all_pairs_comparison():
    fingerprints = np.random.default_rng(0).integers(0, 2**42, 20_000)
    bucket = make_sorted_buckets(
        np.zeros_like(fingerprints), np.full(fingerprints.size, True), fingerprints
    )
    n_comparisons = sum(left.size for left, _ in generate_candidate_pairs(bucket, 4))
    assert n_comparisons < 0.02 * fingerprints.size**2 / 2


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 4, 100])
def test_links_are_independent_of_batch_boundaries(batch_rows):
    keys = np.repeat([1, 2, 3, 4], [4, 4, 1, 6])
    rows = make_sorted_buckets(keys, np.full(keys.size, True), np.zeros_like(keys))
    batches = (
        rows[start : start + batch_rows] for start in range(0, keys.size, batch_rows)
    )
    links = [
        (link["node"], link["root"])
        for batch in link_buckets(batches, 4)
        for link in batch.to_pylist()
    ]
    assert links == [
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 4),
        (6, 4),
        (7, 4),
        *((node, 9) for node in range(10, 15)),
    ]
