"""Tests for language identification: held-out accuracy and agreement with exact kernel ridge regression."""

from __future__ import annotations

import numpy as np
import pytest

from marketloom.llm import queries
from marketloom.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.comparing import collect_dicts

LABELLED_SENTENCES = {
    "the weather is fine and the children play outside": "en",
    "she thought that nothing would change this year": "en",
    "das wetter ist schön und die kinder spielen draußen": "de",
    "sie dachte dass sich dieses jahr nichts ändern würde": "de",
}


@pytest.fixture(scope="module")
def model(documents):
    rows = [{"text": text, "lang": lang} for text, lang in LABELLED_SENTENCES.items()]
    return train_language_model(
        documents(
            *rows, rows[0], "unlabelled", {"lang": "fr"}, {"text": "12", "lang": "es"}
        )
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) >= 0.99
    assert all(0 <= row.score <= 1 for row in rows)


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    documents, model
):
    def kernel(left: str, right: str) -> float:
        a, b = (
            {f" {t} "[i : i + n] for n in range(1, 5) for i in range(len(t) + 3 - n)}
            for t in (left, right)
        )
        return len(a & b) / np.sqrt(len(a) * len(b))

    texts = ["the year is fine", "die kinder dachten nichts", "the kinder"]
    gram_matrix = np.array(
        [
            [kernel(left, right) for right in LABELLED_SENTENCES]
            for left in LABELLED_SENTENCES
        ]
    )
    dual_coef = np.linalg.solve(
        gram_matrix + 0.01 * np.eye(4),
        [1 if lang == "en" else -1 for lang in LABELLED_SENTENCES.values()],
    )
    for text, row in zip(texts, identify_languages(documents(*texts), model).collect()):
        raw_score = dual_coef @ [
            kernel(text, landmark) for landmark in LABELLED_SENTENCES
        ]
        english_score = row.score if row.lang_pred == "en" else 1 - row.score
        assert english_score == pytest.approx(
            1 / (1 + np.exp(-8 * raw_score)), abs=0.02
        )


def test_handles_edge_case_texts_without_truncation(documents, model):
    docs = documents(
        None,
        "",
        "12 + 3 ²",
        "1 " * 300_000 + "die kinder spielen",
        "THE CHILDREN",
        "THE CHILDREN",
    )
    predictions_df = identify_languages(with_conflicting_columns(docs, "score"), model)
    rows = collect_dicts(predictions_df)
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "de", "en", "en"]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0]
    assert preserves_conflicting_columns(rows) and "Exchange" not in get_physical_plan(
        predictions_df
    )


def test_filtering_returns_rows_unchanged_and_scores_them_once(documents, model):
    docs = with_conflicting_columns(
        documents(None, "the children", "die kinder", "안녕하세요"),
        "score",
        "lang_pred",
    )
    filtered_df = filter_by_language(docs, model, languages=("en",), min_score=0.7)
    assert collect_dicts(filtered_df) == collect_dicts(docs.filter("doc_id = 2"))
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_breaks_language_ties_alphabetically(documents):
    tied_model = train_language_model(
        documents({"text": "same", "lang": "b"}, {"text": "same", "lang": "a"})
    )
    assert identify_languages(documents("same"), tied_model).first().lang_pred == "a"


def test_handles_empty_training_set_and_empty_input(documents, model):
    untrained_model = train_language_model(documents())
    assert identify_languages(documents("text"), untrained_model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    assert filter_by_language(documents("text"), untrained_model).isEmpty()
    assert identify_languages(documents(), model).isEmpty()
