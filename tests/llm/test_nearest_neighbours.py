"""Tests for collision-counting nearest neighbour search, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from marketloom.llm import queries
from marketloom.llm.nearest_neighbours import (
    CollisionIndex,
    SearchSettings,
    nearest_neighbours,
)
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support.comparing import collect_tuples

DISTRIBUTIONS = {
    "sphere": lambda points, rng: points
    / np.linalg.norm(points, axis=1, keepdims=True),
    "mixed lengths": lambda points, rng: points * rng.lognormal(0, 1, (len(points), 1)),
    "clusters": lambda points, rng: 0.1 * points
    + rng.choice(rng.normal(size=(30, 64)), len(points)),
    "narrow cone": lambda points, rng: points + 20,
    "plane": lambda points, rng: points[:, :2],
}


@pytest.fixture(scope="module")
def embeddings(table):
    return lambda *rows: table(
        queries.SCHEMAS["embeddings"], *({"vec_id": i, "embedding": v} for i, v in rows)
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_recall_on_one_full_shard(shape):
    rng = np.random.default_rng(0)
    points = DISTRIBUTIONS[shape](rng.normal(size=(8192, 64)), rng)
    index = CollisionIndex(np.arange(len(points)), points, SearchSettings())
    for radius in (0, index.usual_radius(20)):
        neighbour_ids = [
            index.search(query, 20, first_radius=radius)[0] for query in points[:100]
        ]
        assert (
            np.mean(
                [
                    np.isin(np.argsort(-points @ query)[:20], ids)
                    for query, ids in zip(points, neighbour_ids)
                ]
            )
            >= 0.95
        )


@pytest.mark.parametrize(
    "settings", [None, SearchSettings(shard_rows=100, block_rows=1)]
)
def test_recall_scores_and_order_on_stored_embeddings(spark, medium_dir, settings):
    vectors_by_id = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(medium_dir, "embeddings")
    }
    if settings:
        vectors_df = queries.read_table(spark, medium_dir, "embeddings")
        rows = nearest_neighbours(
            vectors_df.filter(queries.IS_SEARCH_QUERY), vectors_df, 20, settings
        ).collect()
    else:
        rows = queries.embedding_neighbours(spark, medium_dir).collect()
    recalls = []
    for query_id in (vec_id for vec_id in vectors_by_id if vec_id % 20 == 0):
        exact_scores = {
            vec_id: vectors_by_id[query_id] @ vector
            for vec_id, vector in vectors_by_id.items()
            if vec_id != query_id
        }
        neighbours = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbours] == list(range(1, 21))
        assert [row.score for row in neighbours] == pytest.approx(
            [exact_scores[row.vec_id] for row in neighbours], rel=1e-12
        )
        recalls.append(
            len(
                {row.vec_id for row in neighbours}.intersection(
                    sorted(exact_scores, key=exact_scores.get)[-20:]
                )
            )
            / 20
        )
    assert np.mean(recalls) >= 0.95


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(embeddings):
    valid_rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (4, [-(2.0**120), 0]),
        (5, [2.0**-120, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 1, 1],
    ]
    vectors_df = embeddings(
        *valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])
    )
    vectors_df = with_conflicting_columns(vectors_df, "shard", "score", "rank")
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"), vectors_df, 20
    )
    assert collect_tuples(neighbours_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 5, 2.0**-120),
        (1, 4, 4, -(2.0**120)),
    ]


def test_breaks_ties_by_smallest_id_across_shards(embeddings):
    vectors_df = embeddings(*((vec_id, [0.1, 0.7, 0.3]) for vec_id in range(600)))
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, 3, SearchSettings(shard_rows=300)
    )
    assert collect_tuples(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_handles_empty_inputs(embeddings):
    assert nearest_neighbours(embeddings((1, [1.0])), embeddings(), 3).isEmpty()
    assert nearest_neighbours(embeddings(), embeddings((1, [1.0])), 3).isEmpty()
