"""Topic modelling of reviews by TF-IDF matrix factorisation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import aliased_columns
from marketloom.functions.numbers import smoothed_idf
from marketloom.operators.factorization import factorize
from marketloom.operators.ranking import list_by_place, top_per_group
from marketloom.operators.reviews.groupings import (
    Grouping,
    collect_daily_volumes,
    with_day_volume,
)
from marketloom.runtime import materialize

MIN_TEXT_LENGTH = 5
MIN_DOCUMENTS_PER_TOKEN = 3
MAX_DOCUMENT_PERCENT = 95

TOPIC_ASSIGNMENT_SCHEMA = "row_id bigint, day date, topic int, weights array<double>, topic_words array<string>, day_volume bigint"
TOPIC_SUMMARY_SCHEMA = "topic int, topic_words array<string>, volumes array<struct<day: date, reviews: bigint>>"

# Order by token so that the floating-point sum is deterministic across runs.
_DOCUMENT_WINDOW = "PARTITION BY row_id ORDER BY token ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Corpus:
    """Tokenised reviews, their count, and the vocabulary (``token`` and its document frequency ``df``)."""

    documents: DataFrame
    size: int
    vocabulary: DataFrame

    @classmethod
    def of(cls, tokenized_reviews: DataFrame) -> Corpus:
        """Build a corpus, excluding very short reviews and tokens outside the document frequency limits."""
        documents = materialize(
            tokenized_reviews.filter(f"length(text) >= {MIN_TEXT_LENGTH}").select(
                "row_id", "day", "tokens"
            )
        )
        document_count = documents.count()
        vocabulary = (
            documents.selectExpr("explode(array_distinct(tokens)) AS token")
            .groupBy("token")
            .agg(*aliased_columns(df="count(*)"))
            .filter(
                f"df >= {MIN_DOCUMENTS_PER_TOKEN} AND 100 * df <= {MAX_DOCUMENT_PERCENT * document_count}"
            )
        )
        return cls(documents, document_count, materialize(vocabulary))

    def tfidf(self) -> DataFrame:
        """Return the smoothed, L2-normalised TF-IDF ``weight`` of each vocabulary token in each document."""
        return (
            self.documents.selectExpr("row_id", "explode(tokens) AS token")
            .join(self.vocabulary, "token")
            .repartition("row_id")
            .groupBy("row_id", "token", "df")
            .agg(
                *aliased_columns(
                    tf="count(*)", raw=f"count(*) * {smoothed_idf('df', self.size)}"
                )
            )
            .selectExpr(
                "row_id",
                "token",
                "tf",
                "df",
                f"raw / sqrt(sum(raw * raw) OVER ({_DOCUMENT_WINDOW})) AS weight",
            )
        )


def find_topics(
    tokenized_reviews: DataFrame,
    num_topics: int = 8,
    words_per_topic: int = 8,
    tolerance: float = 1e-4,
) -> Grouping:
    """Assign each review its topic ``weights`` and dominant ``topic``, described by its top-weighted words.

    Fitting stops when an iteration's relative improvement falls below ``tolerance``.
    """
    corpus = Corpus.of(tokenized_reviews)
    min_documents = max(20, 4 * num_topics)
    if corpus.size < min_documents:
        reason = (
            f"There are {corpus.size} usable reviews, and topics need {min_documents}"
        )
        return Grouping.skipped(
            tokenized_reviews.sparkSession,
            reason,
            TOPIC_ASSIGNMENT_SCHEMA,
            TOPIC_SUMMARY_SCHEMA,
        )
    if corpus.vocabulary.isEmpty():
        return Grouping.skipped(
            tokenized_reviews.sparkSession,
            "The reviews share no vocabulary",
            TOPIC_ASSIGNMENT_SCHEMA,
            TOPIC_SUMMARY_SCHEMA,
        )

    sparse_vectors = (
        corpus.tfidf()
        .groupBy("row_id")
        .agg(*aliased_columns(cells="sort_array(collect_list(struct(token, weight)))"))
    )
    matrix = corpus.documents.join(sparse_vectors, "row_id", "left").selectExpr(
        "row_id",
        "day",
        "coalesce(cells.token, array()) AS terms",
        "coalesce(cells.weight, array()) AS values",
    )
    model = factorize(
        matrix,
        corpus.vocabulary.selectExpr("token AS term"),
        num_topics,
        tolerance=tolerance,
    )

    term_weights = model.terms.selectExpr(
        "term", "posexplode(factors) AS (topic, weight)"
    )
    top_terms = top_per_group(
        term_weights, ["topic"], ["weight DESC", "term"], words_per_topic
    )
    topic_words = materialize(
        top_terms.groupBy("topic").agg(
            *aliased_columns(topic_words=list_by_place("term"))
        )
    )
    assignments = materialize(
        model.rows.selectExpr(
            "row_id",
            "day",
            "int(array_position(factors, array_max(factors))) - 1 AS topic",
            "factors AS weights",
        )
    )
    review_topics = with_day_volume(assignments, "topic").join(
        F.broadcast(topic_words), "topic"
    )  # safe to broadcast: one row per topic
    return Grouping(
        review_topics.select(
            "row_id", "day", "topic", "weights", "topic_words", "day_volume"
        ),
        topic_words.join(collect_daily_volumes(assignments, "topic"), "topic", "left"),
    )
