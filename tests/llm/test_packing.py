"""Exact round-trip tests for tokenization and sequence packing, using the tokenizers library as the reference."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from marketloom.llm import queries
from marketloom.llm import tokenizer as tokenizer_module
from marketloom.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from marketloom.llm.tokenizer import BroadcastTokenizer, WordEncoder
from tests.llm.support import (
    get_physical_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.comparing import collect_dicts


def get_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist()


def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer_module, "_SLICE_BYTES", 500)
    monkeypatch.setattr(tokenizer_module, "_REMEMBERED_BYTES", 3000)
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x00\x1c\x85\xa0\u3000'sa1.,é한😀",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts = [None, "", " ", *random_texts, "x" * 50_000, ""]
    encoder = tokenizer.encoder()
    assert isinstance(encoder, WordEncoder)
    for batch in (texts, [None], []):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch, pa.string()))
        ] == list(map(plain_ids, batch))


def test_other_vocabulary_types_fall_back_to_full_text_encoding(spark):
    encoder = BroadcastTokenizer(spark, "word_bpe_49k.json").encoder()
    assert not isinstance(encoder, WordEncoder)
    assert [ids.size for ids in encoder.encode(pa.array(["A  cat", None]))] == [2, 0]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, medium_dir, plain_ids
):
    token_ids_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 1]
        for row in read_table_rows(medium_dir, "documents")
    }
    pieces_df = queries.packed_pieces(spark, medium_dir)
    position, doc_offsets = 0, defaultdict(int)
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[piece.start : piece.start + piece.length], TOKEN_ID_DTYPE
            )
        )
        position += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert "hashpartitioning" not in get_physical_plan(pieces_df)
    assert {dtype for _, dtype in pieces_df.dtypes} == {"bigint"}


def test_packs_edge_case_rows_into_padded_sequences(documents, tokenizer, plain_ids):
    rows = [
        None,
        "",
        {"doc_id": 7, "text": "twice"},
        {"doc_id": 7, "text": "twice"},
        {"doc_id": None, "text": "no id"},
    ]
    docs = with_conflicting_columns(
        documents(*rows, "long text " * 20_000), "ids", "start", "offset"
    )
    pieces_df = pack_documents(docs, tokenizer, 100, end_id=1)
    sequences = collect_dicts(
        assemble_sequences(pieces_df, 100, pad_id=258).orderBy("sequence_id")
    )
    expected_tokens = [
        token for row in docs.collect() for token in (*plain_ids(row.text), 1)
    ]
    assert [
        token for row in sequences for token in get_token_ids(row)
    ] == expected_tokens + [258] * (-len(expected_tokens) % 100)
    assert [boundary["doc_id"] for boundary in sequences[0]["boundaries"]] == [
        1,
        2,
        7,
        7,
        None,
        6,
    ]
    assert sum(row["n_tokens"] for row in sequences) == len(expected_tokens)


def test_handles_empty_input(documents, tokenizer):
    assert assemble_sequences(
        pack_documents(documents(), tokenizer, 8, end_id=1), 8
    ).isEmpty()
