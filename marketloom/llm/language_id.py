"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel: the number of character n-grams, of every length up to
``MAX_NGRAM_LENGTH``, that two texts share, normalized so that self-similarity is 1. N-grams are hashed into
``NUM_FEATURES`` features. The Nystroem method restricts the regression to the span of a few landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.frames import (
    balanced_sample,
    unique_column_name,
    with_struct_fields,
)
from marketloom.runtime import materialize, register_module_by_value

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_HASH_BITS = 16
NUM_FEATURES = 1 << FEATURE_HASH_BITS

# With targets of 1 and -1, in-distribution text scores about 0.999 and out-of-distribution text about 1 / languages.
_SOFTMAX_SCALE = 4.0
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_MATMUL_BATCH_SIZE = 16
_TRAINING_TASKS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its ``languages`` and a ``weights`` matrix with a row per feature and a column per language.

    The kernel is an inner product of presence vectors, so the landmarks and their coefficients reduce to this
    single matrix, and inference cost is independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(
    labelled: DataFrame,
    max_rows: int = 10_000,
    num_landmarks: int = 384,
    reg_param: float = 0.01,
) -> LanguageModel:
    """Fit a one-vs-rest ridge regression per ``lang`` on at most ``max_rows`` untruncated texts.

    The sample and the landmarks are split evenly across languages, so the number of languages must not exceed
    ``num_landmarks``. Rows with no language or no letters in ``text`` are dropped, and the rest are deduplicated.
    Empty input produces a model with no languages.
    """
    valid_rows = labelled.selectExpr("lang AS label", "text").filter(
        r"text RLIKE r'\p{L}'"
    )
    sample = _with_packed_ngrams(balanced_sample(valid_rows, max_rows))
    languages = tuple(
        sorted(
            row.label for row in sample.filter("place = 1").select("label").collect()
        )
    )
    if len(languages) > num_landmarks:
        raise ValueError("Every language needs at least one landmark")
    weights = np.zeros((NUM_FEATURES, len(languages)))
    if languages:
        landmark_rows = sample.filter(
            f"place <= {num_landmarks // len(languages)}"
        ).toArrow()
        landmarks = _to_bit_matrix(
            landmark_rows.sort_by([("label", "ascending"), ("place", "ascending")])[
                "grams"
            ]
        )
        gram, moments = _compute_normal_equations(sample, landmarks, languages)
        coefficients = np.linalg.lstsq(
            gram + reg_param * _cosine_kernel(landmarks, landmarks),
            moments,
            rcond=1e-12,
        )[0]
        for landmark, coefficient in zip(landmarks, coefficients):
            feature_indices = np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))
            weights[feature_indices] += coefficient / np.sqrt(feature_indices.size)
    return LanguageModel(languages, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its softmax probability ``score`` for each untruncated ``text``, without a shuffle.

    Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows are kept, and no other column is read.
    """
    # The extra column of ones counts each text's n-grams, which are used to normalize its kernel values.
    weights_bc = docs.sparkSession.sparkContext.broadcast(
        np.column_stack([model.weights, np.ones(NUM_FEATURES, np.float32)])
    )
    labels = [*model.languages, UNDETERMINED]

    def predict(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if len(labels) > 1 and has_letters.any():
            sums = np.concatenate(
                [batch @ weights_bc.value for batch in _iter_feature_batches(texts)]
            )[has_letters].astype(float)
            logits = sums[:, :-1] / np.sqrt(sums[:, -1:])
            predictions[has_letters] = logits.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                _SOFTMAX_SCALE * (logits - logits.max(axis=1, keepdims=True))
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(predictions), scores], ["lang_pred", "score"]
        )

    return with_struct_fields(
        docs,
        F.arrow_udf(predict, "lang_pred string, score double")(
            F.make_valid_utf8("text")
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    """
    original_col = unique_column_name(docs, "original")
    predictions = identify_languages(
        docs.select(F.struct("*").alias(original_col), "text"), model
    )
    is_target_language = F.col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select(f"{original_col}.*")


def _with_packed_ngrams(sample: DataFrame) -> DataFrame:
    """Replace ``text`` with ``grams``, its bit-packed n-gram presence vector."""

    def pack_ngrams(texts: pa.Array) -> pa.Array:
        rows = (
            row.tobytes()
            for batch in _iter_feature_batches(texts)
            for row in np.packbits(batch > 0, axis=1)
        )
        return pa.array(rows, pa.binary())

    ngrams = F.arrow_udf(pack_ngrams, "binary")(F.make_valid_utf8("text")).alias(
        "grams"
    )
    return materialize(
        sample.repartition(_TRAINING_TASKS).select("label", "place", ngrams)
    )


def _compute_normal_equations(
    sample: DataFrame, landmarks: np.ndarray, languages: tuple[str, ...]
) -> list[np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` for the sample-to-landmark kernel ``K``, summed over a fixed number of tasks."""
    landmarks_bc = sample.sparkSession.sparkContext.broadcast(landmarks)
    shape = (len(landmarks), len(landmarks) + len(languages))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = _cosine_kernel(_to_bit_matrix(batch["grams"]), landmarks_bc.value)
            targets = np.where(
                np.array(batch["label"].to_pylist())[:, None] == np.array(languages),
                1.0,
                -1.0,
            )
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.coalesce(_TRAINING_TASKS)
        .mapInArrow(compute_partial_sums, "total binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.total) for row in partial_sums).reshape(shape),
        [len(landmarks)],
    )


def _iter_feature_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a binary matrix of hashed n-gram features per batch of texts. Each batch overwrites the same buffer.

    Texts are lowercased, and each run of ASCII digits, punctuation and whitespace is collapsed to one space.
    """
    features = np.empty((_MATMUL_BATCH_SIZE, NUM_FEATURES), np.float32)
    for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
        batch = texts.slice(start, _MATMUL_BATCH_SIZE).to_pylist()
        for row, text in zip(features, batch):
            row.fill(0)
            words = (text or "").lower().encode().translate(_LETTERS_ONLY).split()
            code_points = np.frombuffer(
                b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), np.uint32
            )
            hashes = np.zeros(code_points.size + 1, np.uint32)
            for shift in range(MAX_NGRAM_LENGTH):
                hashes = (
                    (hashes ^ (hashes >> 15))[:-1] + code_points[shift:]
                ) * _GOLDEN_RATIO
                row[(hashes >> (32 - FEATURE_HASH_BITS)).astype(np.intp)] = 1
        yield features[: len(batch)]


def _to_bit_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint64).reshape(
        -1, NUM_FEATURES // 64
    )


def _cosine_kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    overlap_counts = np.array(
        [np.bitwise_count(landmarks & row).sum(axis=1, dtype=np.uint32) for row in rows]
    )
    return overlap_counts / np.sqrt(
        np.outer(
            *(np.bitwise_count(matrix).sum(axis=1) for matrix in (rows, landmarks))
        )
    )


register_module_by_value(__name__)
