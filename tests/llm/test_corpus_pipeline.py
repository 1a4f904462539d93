"""Tests for the pipeline stages from raw documents to packed pieces, using synthetic cases."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketloom.runtime import materialize
from tests.llm.support import (
    preserves_conflicting_columns,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.comparing import collect_dicts


def make_random_text(seed: int) -> str:
    words = "the quick weather is fine and children play outside while nothing would change this year".split()
    return " ".join(random.Random(seed).choices(words, k=2000))


@pytest.fixture
def benchmark_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [make_random_text(9)[:200]]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(
    spark, documents, benchmark_dir, plain_ids
):
    # The password is fake.
    texts = [
        make_random_text(1),
        None,
        "",
        "12 34",
        make_random_text(1),
        make_random_text(1) + " more",
        f"{make_random_text(2)} {make_random_text(9)}",
        "password: hunter22",
    ]
    rows = [{"text": text, "lang": "en", "n_chars": -1} for text in texts]
    docs = documents(*rows, *[{"doc_id": 9, "text": make_random_text(3) * 30}] * 2)
    docs = with_conflicting_columns(docs, "score", "n_hit", "fingerprint", "secrets")
    doc_ids_by_stage, schema = {}, docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, benchmark_dir))
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
        assert docs.dtypes == schema
    assert doc_ids_by_stage == {
        "language_id": [1, 5, 6, 7, 8, 9, 9],
        "near_dedup": [1, 7, 8, 9],
        "decontamination": [1, 8, 9],
        "secret_scan": [1, 8, 9],
    }
    cleaned_rows = collect_dicts(docs.orderBy("doc_id"))
    assert [(row["text"], row["n_chars"]) for row in cleaned_rows[:2]] == [
        (make_random_text(1), -1),
        ("password: [REDACTED]", 20),
    ]
    assert preserves_conflicting_columns(
        cleaned_rows, "score", "n_hit", "fingerprint", "secrets"
    )
    pieces = corpus_pipeline.packing(spark, docs, benchmark_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(row["text"])) + 1 for row in cleaned_rows
    )


def test_pipeline_handles_empty_input(spark, documents, benchmark_dir):
    documents().write.parquet(f"{benchmark_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, benchmark_dir).isEmpty()


def test_pipeline_retains_most_stored_documents(spark, small_dir):
    n_packed_docs = (
        corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    )
    assert 0.8 < n_packed_docs / len(read_table_rows(small_dir, "documents")) < 1


def test_pipeline_handles_invalid_utf8_and_very_long_words(
    spark, documents, benchmark_dir, plain_ids
):
    # The input is deliberately corrupted.
    texts = [make_random_text(1), "the " + "weather" * 50_000]
    docs = documents(*({"text": text, "lang": "en"} for text in texts))
    docs.withColumn("text", F.expr("text || string(X'FF')")).write.parquet(
        f"{benchmark_dir}/documents.parquet"
    )
    token_counts = {
        piece.doc_id: piece.doc_tokens
        for piece in corpus_pipeline.run(spark, benchmark_dir).collect()
    }
    assert token_counts == {
        doc_id: len(plain_ids(f"{text}\ufffd")) + 1
        for doc_id, text in enumerate(texts, 1)
    }
