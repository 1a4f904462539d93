"""Sentiment classification of brand mentions, trained on sentences weakly labeled by seed keywords."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.expressions import computed_once, literal, aliased_columns
from marketloom.functions.numbers import smoothed_idf
from marketloom.functions.rules import RuleBook
from marketloom.functions.text import contains_any, extract_all
from marketloom.operators.combining import join_lookup, union_all
from marketloom.operators.forums.mentions import BRAND_KEY, MENTION_KEY, split_sentences
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stores import create_empty_df

MIN_SENTENCE_LENGTH = 4
MIN_TRAINING_SENTENCES = 10
MAX_FEATURES = 8000
# Far more than a fit needs to converge.
MAX_ITERATIONS = 1000
# One model is trained per platform, so input with more platforms than this is rejected.
MAX_PLATFORMS = 1000
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Inclusive confidence thresholds for the model. Between them, fall back to the seed label with a fixed score.
SURELY_POSITIVE, SURELY_NEGATIVE = 0.60, 0.40
SEED_SCORE = 0.58

_SENTIMENT_EXPR = f"""CASE
    WHEN probability >= {SURELY_POSITIVE} THEN struct('positive' AS tone, probability AS score)
    WHEN probability <= {SURELY_NEGATIVE} THEN struct('negative' AS tone, 1 - probability AS score)
    WHEN seed IS NOT NULL THEN struct(if(seed = 1, 'positive', 'negative') AS tone, {literal(SEED_SCORE)} AS score)
    ELSE struct('neutral' AS tone, 0D AS score) END"""


@dataclass(frozen=True)
class _SeedCounts:
    """Number of seed-labeled sentences per class for one platform."""

    platform: str
    positive: int
    negative: int

    @property
    def total(self) -> int:
        return self.positive + self.negative


def with_seed_label(df: DataFrame, text_col: str, rules: RuleBook) -> DataFrame:
    """Add the weak label ``seed``: 1 if ``text_col`` matches only positive keywords, 0 if only negative, else null."""
    has_positive, has_negative = (
        contains_any("_lowered", rules.terms(name)) for name in ("like", "dislike")
    )
    return (
        df.selectExpr("*", f"lower({text_col}) AS _lowered")
        .selectExpr("*", f"{has_positive} AS _likes", f"{has_negative} AS _dislikes")
        .selectExpr(*df.columns, "if(_likes != _dislikes, int(_likes), NULL) AS seed")
    )


def label_seed_sentences(posts: DataFrame, rules: RuleBook) -> DataFrame:
    """Split the accepted ``posts`` into sentences and add a weak label to each."""
    return with_seed_label(
        split_sentences(posts, MIN_SENTENCE_LENGTH, ["post_id", "platform"]),
        "sentence",
        rules,
    )


def classify_mentions(
    mentions: DataFrame, sentences: DataFrame, rules: RuleBook
) -> DataFrame:
    """Assign ``sentiment`` and ``score`` using each platform's model, or the seed label when confidence is low."""
    examples = materialize(
        computed_once(sentences, "seed")
        .filter("seed IS NOT NULL")
        .groupBy("platform", *aliased_columns(text="sentence"), "seed")
        .agg(*aliased_columns(copies="count(*)"))
    )
    trainable = (
        examples.groupBy("platform")
        .agg(
            *aliased_columns(
                positive="sum(copies * seed)", negative="sum(copies * (1 - seed))"
            )
        )
        .filter(
            f"positive > 0 AND negative > 0 AND positive + negative >= {MIN_TRAINING_SENTENCES}"
        )
    )
    spark = mentions.sparkSession
    platforms = trainable.take(MAX_PLATFORMS + 1)
    if len(platforms) > MAX_PLATFORMS:
        raise ValueError(f"The posts come from more than {MAX_PLATFORMS} platforms")
    scoring_jobs = (
        partial(_score_platform, _SeedCounts(*row), examples, mentions)
        for row in platforms
    )
    scored_dfs = run_concurrently(spark, *scoring_jobs)
    probabilities = union_all(
        create_empty_df(spark, "platform string, text string, probability double"),
        *scored_dfs,
    )

    joined_df = join_lookup(
        with_seed_label(mentions, "text", rules), probabilities, ["platform", "text"]
    )
    return joined_df.selectExpr(
        *MENTION_KEY,
        "seed",
        "probability",
        f"inline(array({_SENTIMENT_EXPR})) AS (sentiment, score)",
    )


def count_sentiments(classified_mentions: DataFrame) -> DataFrame:
    """Count positive, negative and neutral mentions per platform and brand."""
    count_exprs = {
        label: f"count_if(sentiment = '{label}')"
        for label in ("positive", "negative", "neutral")
    }
    return classified_mentions.groupBy(*BRAND_KEY).agg(*aliased_columns(**count_exprs))


def _score_platform(
    seeds: _SeedCounts, examples: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Train a class-balanced model for one platform and score that platform's distinct mention texts."""
    platform_filter = f"platform = {literal(seeds.platform)}"
    examples = examples.filter(platform_filter)
    vocabulary = materialize(_build_vocabulary(examples, seeds.total))
    weight_expr = f"copies * {seeds.total}D / (2 * if(seed = 1, {seeds.positive}L, {seeds.negative}L)) AS weight"
    training_df = materialize(
        _with_features(
            examples.selectExpr("text", "seed", weight_expr), vocabulary
        ).drop("text")
    )
    # Standardization would under-regularize rare words, giving neutral sentences a spurious sentiment.
    model = LogisticRegression(
        labelCol="seed",
        weightCol="weight",
        regParam=1 / seeds.total,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(training_df)
    texts = mentions.filter(platform_filter).select("platform", "text").distinct()
    return model.transform(_with_features(texts, vocabulary)).select(
        "platform", "text", vector_to_array("probability")[1].alias("probability")
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    bigrams = "filter(transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))), pair -> pair IS NOT NULL)"
    tokenized_df = df.selectExpr(
        "*", f"{extract_all('lower(text)', WORD_PATTERN)} AS words"
    )
    return tokenized_df.selectExpr(*df.columns, f"concat(words, {bigrams}) AS grams")


def _build_vocabulary(examples: DataFrame, num_sentences: int) -> DataFrame:
    """Return the most frequent unigrams and bigrams, each with its ``feature`` index and ``idf``."""
    # Prepend each sentence's distinct n-grams to its full list, so one pass counts both document and term frequency.
    counts = (
        _with_ngrams(examples)
        .selectExpr("copies", "grams", "array_distinct(grams) AS held")
        .selectExpr(
            "copies", "size(held) AS held_count", "concat(held, grams) AS listed"
        )
        .selectExpr(
            "copies", "held_count", "posexplode_outer(listed) AS (position, gram)"
        )
        .filter("gram IS NOT NULL")
        .groupBy("gram")
        .agg(
            *aliased_columns(
                df="sum(if(position < held_count, copies, 0))",
                uses="sum(if(position < held_count, 0, copies))",
            )
        )
    )
    return (
        counts.orderBy(F.desc("uses"), "gram")
        .limit(MAX_FEATURES)
        .select(
            "gram",
            *aliased_columns(
                feature="row_number() OVER (ORDER BY gram) - 1",
                idf=smoothed_idf("df", num_sentences),
            ),
        )
    )


def _with_features(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the sublinear TF-IDF of each distinct ``text`` as the L2-normalized sparse vector ``features``."""
    entry_expr = (
        "if(feature IS NULL, NULL, struct(feature, (1 + ln(count)) * idf AS weight))"
    )
    tfidf_df = (
        _with_ngrams(df.repartition("text"))
        .selectExpr(*df.columns, "explode_outer(grams) AS gram")
        .join(F.broadcast(vocabulary), "gram", "left")  # at most MAX_FEATURES rows
        .groupBy(*df.columns, "feature", "idf")
        .count()
        .groupBy(*df.columns)
        .agg(*aliased_columns(cells=f"sort_array(collect_list({entry_expr}))"))
        .selectExpr(
            "*",
            "sqrt(aggregate(cells.weight, 0D, (total, x) -> total + x * x)) AS norm",
        )
    )
    # No built-in function creates a sparse vector from arrays, so round-trip the VectorUDT struct through JSON.
    values = "transform(cells.weight, x -> x / norm)"
    udt_struct = f"struct(0 AS type, {MAX_FEATURES} AS size, cells.feature AS indices, {values} AS values)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({udt_struct} AS features))"),
        StructType().add("features", VectorUDT()),
    )
    return computed_once(tfidf_df, "norm").select(
        *df.columns, parsed["features"].alias("features")
    )
