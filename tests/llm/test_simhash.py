"""Tests for SimHash near-duplicate detection, checked against an all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from marketloom.llm import queries
from marketloom.llm.golay import (
    MAX_DISTANCE,
    fuzzy_keys,
    largest_bucket_share,
    nearby_codewords,
)
from marketloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
    compute_max_bucket_rows,
)
from marketloom.runtime import session_setting
from tests.llm.support import (
    preserves_conflicting_columns,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.comparing import collect_dicts, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id], doc_hash = root, fingerprints[doc_id]
                stack += [
                    other_id
                    for other_id, other_hash in fingerprints.items()
                    if (other_hash ^ doc_hash).bit_count() <= 4
                ]
    return components


@pytest.mark.parametrize(
    "text",
    [None, "", " \t\n", "One", "É a\xa0b\x1cc\x0bD", "a b c d e", "a b " * 40_000],
    ids=lambda text: repr(text)[:16],
)
def test_fingerprint_matches_reference(text):
    assert simhash(text) % 2**64 == reference_fingerprint(text)


def test_nearby_codewords_include_home_codeword_of_each_one_bit_neighbour():
    # The Golay code is linear, so one word per syndrome covers all cases.
    words = np.arange(1 << 11) | 0b101101 << 14
    codewords = nearby_codewords(words)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for bit in range(23):
        assert (
            (nearby_codewords(words ^ 1 << bit)[:, :1] == codewords).any(axis=1).all()
        )


@pytest.mark.parametrize("distance", range(MAX_DISTANCE + 1))
def test_close_fingerprints_always_share_a_home_key(distance):
    rng = np.random.default_rng(distance)
    originals = rng.integers(-(2**63), 2**63, 5000)
    flip_masks = [
        np.bitwise_or.reduce(1 << rng.choice(64, distance, replace=False))
        for _ in originals
    ]
    home_keys, matched_rows = defaultdict(set), set()
    for rows, keys, is_home in fuzzy_keys(originals, distance):
        for row, key in zip(rows[is_home].tolist(), keys[is_home].tolist()):
            home_keys[row].add(key)
    for rows, keys, _ in fuzzy_keys(originals ^ np.array(flip_masks), distance):
        matched_rows |= {
            row
            for row, key in zip(rows.tolist(), keys.tolist())
            if key in home_keys[row]
        }
    assert len(matched_rows) == len(originals)


def test_random_collisions_stay_below_bucket_size_limit_at_scale():
    codewords = nearby_codewords(np.arange(1 << 21))
    max_share = np.bincount(codewords[codewords >= 0]).max() / 2**21 / 2**10
    assert largest_bucket_share(4) == max_share
    for n_fingerprints in (0, 10**6, 10**9, 10**11):
        assert (
            max_share * n_fingerprints
            < compute_max_bucket_rows(n_fingerprints)
            <= 500_000
        )


def test_near_duplicate_groups_match_all_pairs_reference(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    }
    assert collect_tuples(queries.near_duplicate_groups(spark, medium_dir)) == sorted(
        expected, key=repr
    )


def test_splitting_skewed_buckets_preserves_connected_components(
    spark, documents, one_broadcast_key
):
    rng = random.Random(0)
    words = [str(rng.random()) for _ in range(150)]
    texts = [
        " ".join(word for word in words if rng.random() > 0.012) for _ in range(250)
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts, 1)
    }
    expected = reference_components(fingerprints)
    assert 1 < len(set(expected.values())) < len(set(fingerprints.values())) - 20
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 17):
        components_df = find_near_duplicates(documents(*texts), bucket_rows=10)
    assert dict(collect_tuples(components_df, "doc_id", "component_id")) == expected


def test_handles_nulls_duplicate_ids_and_empty_input(documents):
    rows = [
        (5, None),
        (6, ""),
        (7, "a"),
        (7, "a"),
        (8, "A"),
        (8, "b"),
        (9, "b"),
        (-1, "c"),
        (None, "c"),
        (None, "d"),
    ]
    docs = documents(*({"doc_id": doc_id, "text": text} for doc_id, text in rows))
    docs = with_conflicting_columns(docs, "fingerprint", "component_id")
    assert collect_tuples(
        find_near_duplicates(docs), "doc_id", "component_id"
    ) == sorted(
        [
            (5, 5),
            (6, 5),
            (7, 7),
            (7, 7),
            (8, 7),
            (8, 7),
            (9, 7),
            (-1, -1),
            (None, -1),
            (None, None),
        ],
        key=repr,
    )
    deduplicated_rows = collect_dicts(
        drop_near_duplicates(docs).orderBy("doc_id", "text")
    )
    assert [(row["doc_id"], row["text"]) for row in deduplicated_rows] == [
        (None, "c"),
        (None, "d"),
        (-1, "c"),
        (5, None),
        (7, "a"),
    ]
    assert preserves_conflicting_columns(
        deduplicated_rows, "fingerprint", "component_id"
    )
    assert drop_near_duplicates(documents()).isEmpty()
