"""Classify URLs as allowed or blocked using explicit rules, with a trained model as the fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import columns, case_when, literal
from marketloom.llm.frames import unique_column_name
from marketloom.runtime import materialize

NGRAM_LENGTHS = (3, 4, 5)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class UrlRule:
    """Rule that assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.org/es/``."""
        return self.host + self.path


def url_host(url: str) -> str:
    """Build SQL that extracts the host and lowercases A-Z.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. It is empty if the URL has no ``://``.
    """
    host = f"regexp_extract({url}, '{_HOST_AND_PATH_PATTERN}', 1)"
    return f"coalesce(translate({host}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}'), '')"


def url_path(url: str) -> str:
    """Build SQL that extracts the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return f"coalesce(regexp_extract({url}, '{_HOST_AND_PATH_PATTERN}', 2), '')"


def train_url_model(
    labelled_urls: DataFrame, num_features: int = 1 << 16, regularization: float = 0.01
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on the hashed character n-grams of the host and path.

    ``labelled_urls`` must have a ``url`` column and a boolean ``blocked`` column. Duplicates and rows with a null in
    either column are dropped. Returns ``None`` if no rows remain. A model trained on one class always predicts it.
    """
    examples = materialize(
        labelled_urls.selectExpr("url", "double(blocked) AS label").dropna().distinct()
    )
    if examples.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial",
        regParam=regularization,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return estimator.fit(_with_features(examples, "features", num_features))


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``, without a shuffle.

    The longest matching rule applies, with ties broken by list order. If none matches, ``rule`` is null and the URL
    is blocked when its probability exceeds ``threshold``. Without a model, the probability is 0. Null or empty URLs
    are classified normally, with an empty host and path. URLs are never truncated, and duplicate rows are preserved.
    """
    decision_expr = case_when(
        (
            (
                f"endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})",
                f"struct({literal(rule.name)} AS name, {literal(rule.verdict)} AS verdict)",
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ),
        f"struct(string(NULL) AS name, if(block_probability > {literal(threshold)}, 'block', 'allow') AS verdict)",
    )
    parsed = _with_block_probability(pages, model).withColumns(
        columns(host=url_host("url"), path=url_path("url"))
    )
    return parsed.withColumns(
        columns(rule=f"{decision_expr}.name", verdict=f"{decision_expr}.verdict")
    )


def _with_features(pages: DataFrame, output_col: str, num_features: int) -> DataFrame:
    # A lookahead extracts overlapping n-grams in one pass; substring would rescan from the start for each n-gram.
    ngram_exprs = (
        f"transform(regexp_extract_all('^' || {part} || '$', '(?s)(?=(.{{{length}}}))', 1), gram -> '{prefix}' || gram)"
        for prefix, part in (("h", url_host("url")), ("p", f"lower({url_path('url')})"))
        for length in NGRAM_LENGTHS
    )
    ngrams_col = unique_column_name(pages, "grams")
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol=ngrams_col, outputCol=output_col
    )
    return hashing_tf.transform(
        pages.withColumn(ngrams_col, F.expr(f"concat({', '.join(ngram_exprs)})"))
    ).drop(ngrams_col)


def _with_block_probability(
    pages: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return pages.withColumn("block_probability", F.lit(0.0))
    features_col = unique_column_name(pages, "features")
    probability_col = unique_column_name(pages, "chances")
    scorer = (
        model.copy().setFeaturesCol(features_col).setProbabilityCol(probability_col)
    )
    scored = (
        scorer.setRawPredictionCol("")
        .setPredictionCol("")
        .transform(_with_features(pages, features_col, model.numFeatures))
    )
    return scored.withColumn(
        "block_probability", vector_to_array(F.col(probability_col))[1]
    ).drop(features_col, probability_col)
