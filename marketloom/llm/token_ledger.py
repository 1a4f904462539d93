"""Incrementally maintained token totals by source, language and tokenizer version.

Each delta is a row of signed counts. Because the totals are sums, the cost of a batch depends only on its own size and
that of the totals table, regardless of the size of the corpus or its history.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.expressions import aliased_columns
from marketloom.llm.frames import with_struct_fields
from marketloom.llm.tokenizer import BroadcastTokenizer
from marketloom.runtime import register_module_by_value
from marketloom.sources.stores import create_empty_df, read_record, write_record

GROUP = ("source", "lang", "tokenizer_version")
TOTALS = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"

_SUMS = {"n_documents": "sum(n_documents)", "n_tokens": "sum(n_tokens)"}


def count_tokens(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Add ``tokenizer_version`` and ``n_tokens``, the token count of the full ``text`` (0 if null or empty)."""

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer.encoder()
        for texts in batches:
            yield pa.array(
                (token_ids.size for token_ids in encoder.encode(texts)), pa.int64()
            )

    n_tokens = F.arrow_udf(count_batch_tokens, "bigint")(
        F.make_valid_utf8("text")
    ).alias("n_tokens")
    return with_struct_fields(
        docs, F.struct(F.lit(tokenizer.version).alias("tokenizer_version"), n_tokens)
    )


def build_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Build insert deltas from the grouping columns and ``n_tokens``. Null counts are 0; duplicate rows all count."""
    return _build_signed_deltas(counts_df, 1)


def build_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Build delete deltas from the same rows that were used to insert the documents."""
    return _build_signed_deltas(counts_df, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that update documents' token count, source, language or tokenizer version."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


class TokenLedger:
    """Token totals stored under ``folder`` as immutable, numbered versions that are never deleted.

    A batch is committed by the rename that publishes the next version record. A crash before the rename leaves the
    totals unchanged. If two writers race for the same version, one fails and can retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def commit(self, batch_id: str, deltas_df: DataFrame) -> bool:
        """Apply ``deltas_df`` idempotently. Return True for a new batch, False if ``batch_id`` was already committed.

        Batches may arrive out of order: a delete committed before its insert leaves negative totals in the meantime.
        Null is a valid source, language or version. Groups whose totals are both 0 are dropped.
        """
        head = self._head()
        if batch_id == head["batch_id"] or self._read(
            "batches", _hash_batch_id(batch_id)
        ):
            return False
        updated_df = (
            self._totals(head)
            .unionByName(deltas_df.select(*GROUP, *_SUMS))
            .groupBy(*GROUP)
            .agg(*aliased_columns(**_SUMS))
        )
        record = {
            "version": head["version"] + 1,
            "batch_id": batch_id,
            "table": uuid.uuid4().hex,
        }
        updated_df.filter("n_documents != 0 OR n_tokens != 0").write.parquet(
            f"{self._folder}/totals/{record['table']}"
        )
        # Index the current head by batch id before replacing it, so a replay of that batch is always detected.
        if head["version"]:
            write_record(
                self._spark,
                f"{self._folder}/batches",
                _hash_batch_id(head["batch_id"]),
                head,
            )
        write_record(
            self._spark,
            f"{self._folder}/versions",
            str(record["version"]),
            record,
            overwrite=False,
        )
        write_record(self._spark, f"{self._folder}/versions", "recent", record)
        return True

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by source, language and tokenizer version; empty before any commit."""
        return self._totals(self._head())

    def rollup(self) -> DataFrame:
        """Return totals and subtotals within each tokenizer version. ``level`` identifies each row's grouping set."""
        level_expr = (
            "elt(int(grouping_id()) + 1, 'source_lang', 'source', 'lang', 'total')"
        )
        grouping_sets = [
            ["tokenizer_version", *cols]
            for cols in (("source", "lang"), ("source",), ("lang",), ())
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *grouping_sets[0])
            .agg(*aliased_columns(level=level_expr, **_SUMS))
        )

    def _head(self) -> dict:
        """Return the latest version record, scanning forward from ``recent``, which may be stale after a crash."""
        head = self._read("versions", "recent") or {"version": 0, "batch_id": None}
        while next_record := self._read("versions", str(head["version"] + 1)):
            head = next_record
        return head

    def _totals(self, record: dict) -> DataFrame:
        if not record["version"]:
            return create_empty_df(self._spark, TOTALS)
        return self._spark.read.schema(TOTALS).parquet(
            f"{self._folder}/totals/{record['table']}"
        )

    def _read(self, kind: str, name: str) -> dict | None:
        return read_record(self._spark, f"{self._folder}/{kind}", name)


def _build_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    group_cols = (F.col(name).cast("string") for name in GROUP)
    return counts_df.select(
        *group_cols,
        *aliased_columns(
            n_documents=f"{sign}L", n_tokens=f"{sign}L * coalesce(bigint(n_tokens), 0)"
        ),
    )


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()


register_module_by_value(__name__)
