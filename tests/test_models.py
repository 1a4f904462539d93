"""Tests for the topic, clustering and sentiment models, based on goodness of fit and held-out accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from marketloom.functions.rules import RuleBook
from marketloom.operators import factorization
from marketloom.operators.factorization import factorize, solve_non_negative
from marketloom.operators.forums import sentiment
from marketloom.operators.reviews.clusters import find_clusters
from marketloom.operators.reviews.topics import find_topics
from marketloom.plans import forums, forums_sql, reviews, reviews_sql
from marketloom.runtime import materialize
from tests.support.comparing import (
    assert_same_rows,
    read_json_records,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.support.rows import DAY

DOCUMENTS_SCHEMA = (
    "row_id bigint, day date, text string, tokens array<string>, embedding array<float>"
)
MATRIX_SCHEMA = "row_id bigint, terms array<string>, values array<double>"


def assert_day_volumes(rows: list[dict], group_col: str) -> None:
    volumes = Counter((row["day"], row[group_col]) for row in rows)
    assert all(row["day_volume"] == volumes[row["day"], row[group_col]] for row in rows)


def test_topic_model_fit_is_close_to_truncated_svd(spark, medium_dir, tmp_path):
    rows = collect_dicts(reviews.review_topics(spark, medium_dir, str(tmp_path)))
    tfidf = pd.DataFrame(run_sql(reviews_sql.REVIEW_TFIDF, medium_dir)).pivot(
        index="row_id", columns="token", values="weight"
    )
    matrix = tfidf.reindex([row["row_id"] for row in rows]).fillna(0).to_numpy()
    weights = np.array([row["weights"] for row in rows])
    token_weights = np.ones((8, matrix.shape[1]))
    for _ in range(300):
        token_weights *= (
            weights.T @ matrix / (weights.T @ weights @ token_weights + 1e-12)
        )
    explained = (matrix**2).sum() - ((matrix - weights @ token_weights) ** 2).sum()
    assert explained >= 0.95 * (np.linalg.svd(matrix, compute_uv=False)[:8] ** 2).sum()

    assert (
        weights.min() >= 0
        and [row["topic"] for row in rows] == weights.argmax(axis=1).tolist()
    )
    assert_day_volumes(rows, "topic")
    [record] = read_json_records(tmp_path)
    for topic in record["groups"]:
        assert (
            tfidf.columns[token_weights[topic["topic"]].argmax()]
            in topic["topic_words"][:2]
        )


def test_factorization_is_independent_of_join_strategy_and_partitioning(table):
    rng = np.random.default_rng(1)
    low_rank_matrix = rng.random((60, 3)) ** 4 @ np.kron(np.eye(3), rng.random(4) + 0.1)
    names = [f"term {index}" for index in range(12)]
    matrix = table(
        MATRIX_SCHEMA,
        *({"terms": names, "values": row} for row in low_rank_matrix),
        {"terms": [], "values": []},
    )
    terms = table("rows bigint, term string", *({"term": name} for name in names))

    def fit_and_reconstruct(num_partitions, **options):
        model = factorize(
            materialize(matrix.repartition(num_partitions)), terms, rank=3, **options
        )
        row_factors = np.array(
            [row.factors for row in model.rows.orderBy("row_id").collect()]
        )
        term_factors = dict(model.terms.collect())
        return row_factors @ np.array([term_factors[name] for name in names]).T

    reconstructed = fit_and_reconstruct(1)
    assert (
        np.linalg.norm(reconstructed[:-1] - low_rank_matrix)
        < 0.1 * np.linalg.norm(low_rank_matrix)
        and not reconstructed[-1].any()
    )
    assert (fit_and_reconstruct(5) == reconstructed).all()
    assert (fit_and_reconstruct(2, max_broadcast_terms=5) == reconstructed).all()


def test_large_batch_is_factorized_in_chunks(table, monkeypatch):
    def solve_with_row_limit(products, gram):
        if len(products) > 5000:
            raise MemoryError(f"{len(products)} rows at once")
        return solve_non_negative(products, gram)

    monkeypatch.setattr(factorization, "solve_non_negative", solve_with_row_limit)
    sizes = [i % 3 if i < 6000 else 0 for i in range(9000)]
    sparse_rows = (
        {"terms": ["a", "b"][:size], "values": [0.6, 0.8][:size]} for size in sizes
    )
    terms = table("rows bigint, term string", {"term": "b"}, {"term": "a"})
    model = factorize(
        materialize(table(MATRIX_SCHEMA, *sparse_rows).coalesce(1)),
        terms,
        rank=2,
        max_iterations=2,
    )
    weights = np.array([row.factors for row in sorted(model.rows.collect())])
    assert (weights == weights[sizes]).all() and weights[:3].any(axis=1).tolist() == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("max_broadcast_terms", [1000, 0], ids=["broadcast", "joined"])
def test_recovers_small_topics_with_disjoint_vocabularies(table, max_broadcast_terms):
    rng = np.random.default_rng(0)
    documents = [rng.choice(300, 3, replace=False) for _ in range(5000)]
    documents += [
        300 + 4 * topic + np.arange(4) for topic in range(8) for _ in range(38)
    ]
    dense = np.zeros((len(documents), 332))
    for row, terms in zip(dense, documents):
        row[terms] = len(terms) ** -0.5
    sparse_rows = (
        {"terms": list(map(str, terms)), "values": row[terms]}
        for row, terms in zip(dense, documents)
    )
    vocabulary = table(
        "rows bigint, term string", *({"term": str(term)} for term in range(332))
    )
    model = factorize(
        materialize(table(MATRIX_SCHEMA, *sparse_rows)),
        vocabulary,
        8,
        max_broadcast_terms=max_broadcast_terms,
    )
    weights = np.array([row.factors for row in model.rows.orderBy("row_id").collect()])
    term_factors = dict(model.terms.collect())
    residual = (
        dense - weights @ np.array([term_factors[str(term)] for term in range(332)]).T
    )
    assert (dense**2).sum() - (residual**2).sum() >= 0.85 * np.linalg.eigvalsh(
        dense.T @ dense
    )[-8:].sum()


def test_topic_modeling_is_skipped_without_vocabulary(table):
    result = find_topics(
        table(
            DOCUMENTS_SCHEMA,
            *(
                {"day": DAY, "text": "long enough", "tokens": [f"t{n}"]}
                for n in range(40)
            ),
        )
    )
    assert result.reviews.isEmpty() and "vocabulary" in result.record().first().reason


def test_cluster_inertia_is_close_to_best_of_ten_restarts(spark, medium_dir):
    rows = sorted(
        collect_dicts(reviews.review_clusters(spark, medium_dir)),
        key=lambda row: (DAY - row["day"], row["row_id"]),
    )
    embeddings = {
        row["row_id"]: row["embedding"]
        for row in run_sql("SELECT * FROM product_reviews", medium_dir)
    }
    points = np.array([embeddings[row["row_id"]] for row in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)

    def compute_squared_distances(labels):
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def compute_reference_inertia(seed):
        labels = np.random.default_rng(seed).integers(10, size=len(points))
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assignments = np.array([row["cluster"] for row in rows])
    assert (
        set(assignments) == set(range(10))
        and (
            compute_squared_distances(assignments).argmin(axis=1) == assignments
        ).mean()
        >= 0.98
    )
    assert compute_squared_distances(assignments)[
        np.arange(len(assignments)), assignments
    ].sum() <= 1.5 * min(map(compute_reference_inertia, range(10)))
    assert_day_volumes(rows, "cluster")
    for cluster in range(10):
        sample_flags = [row["is_sample"] for row in rows if row["cluster"] == cluster]
        assert all(sample_flags[:3]) and not any(sample_flags[3:])


def test_rare_vectors_form_clusters_among_duplicates_regardless_of_partitioning(table):
    vectors = [*np.eye(16)[[0] * 500 + [1] * 100 + list(range(2, 10))].tolist()]
    invalid_vectors = [
        None,
        [0.0] * 16,
        [1.0] * 15,
        [float("nan")] * 16,
        [float("inf")] * 16,
        [None, *[1.0] * 15],
    ]
    documents = table(
        DOCUMENTS_SCHEMA,
        *(
            {"day": DAY, "text": "long enough", "embedding": vector}
            for vector in vectors + invalid_vectors
        ),
    )
    first, second = (
        collect_tuples(find_clusters(documents.repartition(num_partitions)).reviews)
        for num_partitions in (1, 7)
    )
    assert (
        first == second
        and len(first) == len(vectors)
        and len({row[2] for row in first}) == 10
    )


def test_sentiment_model_converges_and_generalizes_to_held_out_sentences(
    spark, medium_dir, monkeypatch
):
    original_fit = sentiment.LogisticRegression.fit
    iterations = []

    def fit_and_record_iterations(estimator, train_df):
        model = original_fit(estimator, train_df)
        iterations.append(model.summary.totalIterations)
        return model

    monkeypatch.setattr(sentiment.LogisticRegression, "fit", fit_and_record_iterations)
    sentences = materialize(
        forums.sentence_seed_labels(spark, medium_dir).where("seed IS NOT NULL")
    )
    is_held_out = "pmod(xxhash64(sentence), 5) = 0"
    mentions = sentences.where(is_held_out).selectExpr(
        "platform", "string(seed) AS brand", "'' AS url", "sentence AS text", "origin"
    )
    predictions = collect_dicts(
        sentiment.classify_mentions(
            mentions, sentences.where(f"NOT {is_held_out}"), RuleBook({})
        )
    )
    assert (
        np.mean(
            [(row["probability"] > 0.5) == (row["brand"] == "1") for row in predictions]
        )
        >= 0.9
    )
    assert 0 < max(iterations) < sentiment.MAX_ITERATIONS


def test_every_mention_gets_sentiment_from_probability_or_seed_label(
    spark, awkward_dir, tmp_path
):
    predictions = collect_dicts(
        forums.mention_sentiment(spark, awkward_dir, str(tmp_path))
    )
    key_cols = ("platform", "brand", "url", "text", "origin")
    expected = run_sql(
        f"SELECT {', '.join(key_cols)} FROM ({forums_sql.BRAND_MENTIONS})", awkward_dir
    )
    assert_same_rows(
        [{name: row[name] for name in key_cols} for row in predictions], expected
    )
    for row in predictions:
        probability = 0.5 if row["probability"] is None else row["probability"]
        if 0.4 < probability < 0.6:
            expected_prediction = {
                1: ("positive", 0.58),
                0: ("negative", 0.58),
                None: ("neutral", 0),
            }[row["seed"]]
        else:
            expected_prediction = (
                ("positive", probability)
                if probability > 0.5
                else ("negative", 1 - probability)
            )
        assert (row["sentiment"], row["score"]) == expected_prediction
    assert sum(
        row["positive"] + row["negative"] + row["neutral"]
        for row in read_json_records(tmp_path)
    ) == len(predictions)


def test_training_is_skipped_for_platform_with_one_class_or_too_few_sentences(table):
    seed_labels = [("one class", 1)] * 12 + [("few", 0), ("few", 1)] * 4
    labeled_df = table(
        "id int, platform string, seed int",
        *({"platform": name, "seed": seed} for name, seed in seed_labels),
    )
    mentions = labeled_df.selectExpr(
        "platform", "'' AS brand", "'' AS url", "'Superb' AS text", "'title' AS origin"
    ).distinct()
    predictions = sentiment.classify_mentions(
        mentions,
        labeled_df.selectExpr("*", "'any words' AS sentence"),
        RuleBook({"like": ["superb"]}),
    )
    assert (
        collect_tuples(predictions, "probability", "sentiment", "score")
        == [(None, "positive", 0.58)] * 2
    )
