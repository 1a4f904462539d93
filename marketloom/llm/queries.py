"""Corpus queries that run the operators with production settings over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import is_in, literal, aliased_columns
from marketloom.llm.chat_format import render_per_participant
from marketloom.llm.decontamination import find_contamination
from marketloom.llm.html_extraction import extract_main_text
from marketloom.llm.language_id import identify_languages, train_language_model
from marketloom.llm.nearest_neighbours import nearest_neighbours
from marketloom.llm.packing import pack_documents
from marketloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from marketloom.llm.simhash import find_near_duplicates
from marketloom.llm.tokenizer import BroadcastTokenizer
from marketloom.llm.url_filter import UrlRule, classify_urls, train_url_model
from marketloom.runtime import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
NUM_NEIGHBOURS = 20

# Hold out a quarter of the documents from training so the language model's accuracy can be measured from the output.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
IS_SEARCH_QUERY = "vec_id % 20 = 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. The benchmark schema is inferred from its files because its ids may be of any type."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning so that even a single small file uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def url_verdicts(pages: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Classify each page's URL by the longest matching rule, falling back to a model trained on ``labelled_df``."""
    classified_df = classify_urls(
        pages.select("page_id", "url"), train_url_model(labelled_df), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def pieces_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` and return each piece with its token ids and their CRC-32, so a loader can verify its reads."""
    tokenizer = BroadcastTokenizer(docs.sparkSession, TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        docs, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pieces_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the ``held_out`` documents."""
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(f"NOT {IS_HELD_OUT}")
    )
    predictions_df = identify_languages(read_documents(spark, data_dir), model)
    return predictions_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item ids."""
    overlap_df = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    summary_cols = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return overlap_df.select("doc_id", "n_words", "n_hit", *summary_cols)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return counts and a digest of the pattern-matched secrets, plus the spans of all secrets.

    The span of an assignment runs from the start of its name to the end of its value.
    """

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(secrets, span -> span.kind = {literal(kind)})))"
        for kind in kinds
    }
    pattern_spans = f"filter(secrets, span -> {is_in('span.kind', kinds)})"
    summary_cols = aliased_columns(
        **count_exprs,
        base_sha256=f"sha2({serialize_spans(pattern_spans)}, 256)",
        spans=serialize_spans("secrets"),
    )
    return find_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id", *summary_cols
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(IS_SEARCH_QUERY), vectors, NUM_NEIGHBOURS)


def rotated_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with its loss mask, once per participating role."""
    return render_per_participant(
        read_table(spark, data_dir, "conversations").withColumnRenamed(
            "role", "speaker"
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
