"""Tests for incrementally maintained token totals, checked against full recounts."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from marketloom.llm import token_ledger
from marketloom.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from marketloom.sources.stores import write_record
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support.comparing import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def counts(table):
    columns = ("source", "lang", "tokenizer_version", "n_tokens")
    schema = "source string, lang string, tokenizer_version string, n_tokens bigint"
    return lambda *rows: with_conflicting_columns(
        table(schema, *(dict(zip(columns, row)) for row in rows)), "n_documents"
    )


def test_counts_match_reference_tokenizer(documents, tokenizer, plain_ids):
    texts = [None, "", "It's 안녕  twice", "It's 안녕  twice", "long text " * 50_000]
    rows = collect_dicts(
        count_tokens(with_conflicting_columns(documents(*texts), "n_tokens"), tokenizer)
    )
    assert [row["n_tokens"] for row in rows] == [len(plain_ids(text)) for text in texts]
    assert preserves_conflicting_columns(rows) and rows[0][
        "tokenizer_version"
    ].startswith("byte_bpe_50k@")
    assert count_tokens(documents(), tokenizer).isEmpty()


def test_deltas_produce_net_totals_and_commits_are_idempotent(spark, tmp_path, counts):
    ledger = TokenLedger(spark, tmp_path)
    assert ledger.rollup().isEmpty()
    web = ("web", "en", "v1", 10)
    book = ("book", "en", "v1", 7)
    unknown = (None, None, "v1", None)
    batches = {
        "takedown/early": build_delete_deltas(counts(book)),
        "load": build_insert_deltas(counts(web, web, web, book, unknown)),
        "": build_insert_deltas(counts()),
        "recount": build_update_deltas(
            counts(web, web), counts(("web", "de", "v1", 12), ("web", "en", "v2", 8))
        ),
    }
    assert all(
        ledger.commit(batch_id, deltas_df) for batch_id, deltas_df in batches.items()
    )
    reopened_ledger = TokenLedger(spark, tmp_path)
    assert not any(
        reopened_ledger.commit(batch_id, deltas_df)
        for batch_id, deltas_df in batches.items()
    )
    assert set(collect_tuples(reopened_ledger.totals())) == {
        ("web", "de", "v1", 1, 12),
        ("web", "en", "v1", 1, 10),
        ("web", "en", "v2", 1, 8),
        (None, None, "v1", 1, 0),
    }
    subtotals_df = reopened_ledger.rollup().filter(
        "level IN ('source', 'total') AND tokenizer_version = 'v1'"
    )
    assert set(
        collect_tuples(subtotals_df, "level", "source", "n_documents", "n_tokens")
    ) == {
        ("source", "web", 2, 22),
        ("source", None, 1, 0),
        ("total", None, 3, 22),
    }


@pytest.mark.parametrize("writes_before_crash", [0, 1, 2])
def test_commit_retried_after_crash_is_applied_exactly_once(
    spark, tmp_path, counts, monkeypatch, writes_before_crash
):
    ledger = TokenLedger(spark, tmp_path)
    deltas_df = build_insert_deltas(counts(("web", "en", "v1", 5)))
    ledger.commit("first", deltas_df)
    remaining_writes = [True] * writes_before_crash

    def write_or_crash(*args, **kwargs):
        if not remaining_writes:
            raise OSError("crash")
        remaining_writes.pop()
        write_record(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(token_ledger, "write_record", write_or_crash)
        ledger.commit("second", deltas_df)
    for batch_id in ("third", "second", "first"):
        ledger.commit(batch_id, deltas_df)
    assert collect_tuples(ledger.totals(), "n_documents", "n_tokens") == [(3, 15)]


def test_conflicting_concurrent_commit_fails_and_can_be_retried(
    spark, tmp_path, counts, monkeypatch
):
    ledger = TokenLedger(spark, tmp_path)
    deltas_df = build_insert_deltas(counts(("web", "en", "v1", 5)))

    def write_after_concurrent_commit(*args, **kwargs):
        monkeypatch.undo()
        TokenLedger(spark, tmp_path).commit("rival", deltas_df)
        write_record(*args, **kwargs)

    monkeypatch.setattr(token_ledger, "write_record", write_after_concurrent_commit)
    with pytest.raises(Py4JJavaError, match="already exists"):
        ledger.commit("mine", deltas_df)
    assert ledger.commit("mine", deltas_df)
    assert collect_tuples(ledger.totals(), "n_tokens") == [(10,)]
