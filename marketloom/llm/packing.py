"""Sequence packing: concatenate all documents' token ids and split the stream into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.expressions import let, aliased_columns
from marketloom.llm.frames import materialize_in_small_batches
from marketloom.llm.tokenizer import BroadcastTokenizer
from marketloom.runtime import register_module_by_value

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "block int, block_offset bigint, doc_tokens bigint, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer: BroadcastTokenizer, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the concatenated token ids into sequences.

    Returns one boundary record per document chunk: ``doc_id``, ``start`` (token offset within the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (within that sequence) and ``ids``, as little-endian
    unsigned 32-bit integers. Only the final sequence can be incomplete.

    The first pass encodes each partition and materializes its token ids with their partition-local offsets. A prefix
    sum of the partition totals gives the global offsets, and the second pass splits documents into chunks. No text or
    token ids are shuffled, and because the offsets are materialized, a retried task produces the same chunks.

    Input order is preserved. A null or empty text yields only ``end_id``, and a long one spans as many sequences as
    it needs. Duplicate rows and rows with a null ``doc_id`` are packed like any others, other columns are ignored,
    and empty input produces no chunks.
    """
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token")
    encoded = materialize_in_small_batches(_encode_blocks(docs, tokenizer, end_id))
    with_positions = encoded.join(
        F.broadcast(_compute_block_offsets(encoded)), "block"
    ).selectExpr(
        "doc_id", "doc_tokens", "ids", "block_start + block_offset AS position"
    )
    sequence_ids = f"sequence(position DIV {sequence_length}, (position + doc_tokens - 1) DIV {sequence_length})"
    start = f"greatest(0, number * {sequence_length} - position)"
    offset = f"greatest(0, position - number * {sequence_length})"
    length = f"least(doc_tokens - {start}, {sequence_length} - {offset})"

    def build_chunks_expr(ids: str) -> str:
        ids_slice = f"substring({ids}, {TOKEN_ID_DTYPE.itemsize} * {start} + 1, {TOKEN_ID_DTYPE.itemsize} * {length})"
        fields = f"{start} AS start, {length} AS length, number AS sequence_id, {offset} AS offset, {ids_slice} AS ids"
        return f"transform({sequence_ids}, number -> struct({fields}))"

    return with_positions.selectExpr(
        "doc_id", "doc_tokens", f"inline({let('ids', build_chunks_expr)})"
    ).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def assemble_sequences(
    chunks: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence from :func:`pack_documents`, with its padded ``ids``, ``n_tokens`` and ``boundaries``.

    A sequence has at most ``sequence_length`` chunks, so group sizes are bounded.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)",
            parts="sort_array(collect_list(struct(offset, length, doc_id, start, ids)))",
        )
    )
    concatenated_ids = "aggregate(parts.ids, X'', (done, ids) -> concat(done, ids))"
    padding = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        f"rpad({concatenated_ids}, {TOKEN_ID_DTYPE.itemsize * sequence_length}, X'{padding}') AS ids",
        "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.start)) AS boundaries",
    )


def _encode_blocks(
    docs: DataFrame, tokenizer: BroadcastTokenizer, end_id: int
) -> DataFrame:
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_ENCODED_SCHEMA)])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in batches:
            ids = [
                tokens.astype(TOKEN_ID_DTYPE, copy=False).tobytes() + eos_bytes
                for tokens in encoder.encode(batch["text"])
            ]
            token_counts = (
                np.fromiter(map(len, ids), np.int64) // TOKEN_ID_DTYPE.itemsize
            )
            offsets = batch_offset + np.cumsum(token_counts) - token_counts
            batch_offset += token_counts.sum()
            partition_ids = np.full(len(ids), partition_id, np.int32)
            yield pa.record_batch(
                [batch["doc_id"], partition_ids, offsets, token_counts, ids],
                names=schema.names,
            )

    return docs.select("doc_id", F.make_valid_utf8("text").alias("text")).mapInArrow(
        encode_partition, schema
    )


def _compute_block_offsets(encoded: DataFrame) -> DataFrame:
    """Return each input partition's start offset in the token stream, one row per partition regardless of its size."""
    totals = (
        encoded.groupBy("block")
        .agg(*aliased_columns(tokens="sum(doc_tokens)"))
        .toArrow()
        .sort_by("block")
    )
    token_counts = totals["tokens"].to_numpy()
    offsets = pa.table(
        {
            "block": totals["block"],
            "block_start": np.cumsum(token_counts) - token_counts,
        }
    )
    return encoded.sparkSession.createDataFrame(offsets)


register_module_by_value(__name__)
