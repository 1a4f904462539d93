"""Tests for benchmark decontamination, checked against hand-computed results and reference SQL."""

from __future__ import annotations

import numpy as np
import pytest

from marketloom.llm import decontamination, queries, queries_sql
from marketloom.llm.decontamination import (
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.comparing import assert_same_rows, collect_dicts, run_sql

BENCHMARK_ITEMS = [
    (9, "a b c d e"),
    (10, "C, d; e f"),
    (10, "C, d; e f"),
    (3, "Éclair"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]
# (text, word count, matched word count, matched item IDs, redacted text), using three-word windows.
CASES = [
    (None, 0, 0, [], None),
    ("", 0, 0, [], ""),
    ("a b x c d", 5, 0, [], "a b x c d"),
    ("😀 A-b_C!", 4, 3, ["9"], "😀 #!"),
    ("x b c d e f y a b c", 10, 8, ["10", "9"], "x # y #"),
    ("éclair Éclairs ÉCLAIR", 3, 1, ["3"], "éclair Éclairs #"),
    ("no id", 2, 2, [], "#"),
    ("no id", 2, 2, [], "#"),
    ("z " * 200_000 + "d e f", 200_003, 3, ["10"], "z " * 200_000 + "#"),
]


@pytest.fixture(scope="module")
def benchmark(table):
    return table(
        "item_id bigint, text string",
        *({"item_id": item_id, "text": text} for item_id, text in BENCHMARK_ITEMS),
    )


@pytest.fixture(scope="module")
def docs(documents):
    return with_conflicting_columns(
        documents(*(case[0] for case in CASES)), "n_hit", "item_ids", "hit_spans"
    )


def get_contamination_results(rows: list[dict]) -> list[tuple]:
    return [
        (row["text"], row["n_words"], row["n_hit"], row["item_ids"]) for row in rows
    ]


@pytest.mark.parametrize("max_index_bytes", [1000, 12])
def test_single_pass_and_multi_pass_find_same_matches(docs, benchmark, max_index_bytes):
    rows = collect_dicts(
        find_contamination(docs, benchmark, 3, max_index_bytes).orderBy("doc_id")
    )
    assert get_contamination_results(rows) == [case[:4] for case in CASES]
    assert rows[4]["hit_spans"] == [{"start": 2, "end": 11}, {"start": 14, "end": 19}]
    assert preserves_conflicting_columns(rows)


def test_hash_collisions_do_not_cause_false_positives(docs, benchmark, monkeypatch):
    # Force collisions: with a zero multiplier, a window's hash equals the hash of its last word.
    monkeypatch.setattr(decontamination, "_GOLDEN_RATIO", np.uint64(0))
    assert get_contamination_results(
        collect_dicts(find_contamination(docs, benchmark, 3))
    ) == [case[:4] for case in CASES]


def test_redact_and_drop_remove_only_contaminated_data(docs, benchmark):
    redacted_rows = collect_dicts(
        redact_contamination(docs, benchmark, "#", window_words=3)
    )
    assert redacted_rows == [
        row | {"text": case[4]} for row, case in zip(collect_dicts(docs), CASES)
    ]
    clean_df = drop_contaminated(docs, benchmark, window_words=3)
    assert collect_dicts(clean_df) == collect_dicts(docs)[:3]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_handles_empty_inputs(docs, benchmark):
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(CASES)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()


def test_overlap_report_matches_sql(spark, medium_dir):
    rows = collect_dicts(queries.benchmark_overlap(spark, medium_dir))
    assert any(row["contaminated"] for row in rows)
    assert_same_rows(rows, run_sql(queries_sql.BENCHMARK_OVERLAP, medium_dir))
