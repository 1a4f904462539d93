"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last return
rows of the documents table. Nulls, empty and very long texts, duplicate rows and empty tables are handled as
documented by each stage's operator, and extra columns pass through unchanged until packing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.decontamination import drop_contaminated
from marketloom.llm.frames import configure_small_batches, unique_column_name
from marketloom.llm.language_id import filter_by_language, train_language_model
from marketloom.llm.packing import assemble_sequences
from marketloom.llm.queries import (
    SEQUENCE_LENGTH,
    pieces_with_checksums,
    read_documents,
    read_table,
)
from marketloom.llm.secret_scan import redact_secrets
from marketloom.llm.simhash import drop_near_duplicates
from marketloom.runtime import build_session, materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or no confident match.

    Unlabelled documents can still pass the filter. If no document has a ``lang`` label, all are dropped.
    """
    configure_small_batches(spark)
    return filter_by_language(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    configure_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents, and update ``n_chars`` where the text changed."""
    original_col = unique_column_name(docs, "before")
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")))
    return redacted_df.withColumn(
        "n_chars", F.expr(f"if(text != {original_col}, length(text), n_chars)")
    ).drop(original_col)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences, returning one row per document segment with its ids."""
    return pieces_with_checksums(docs)


PIPELINE_STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the padded training sequences of a data folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the documents and benchmark tables",
    )
    parser.add_argument(
        "--out", required=True, help="the folder to write, which must not exist yet"
    )
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.data), SEQUENCE_LENGTH
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
