"""Non-negative matrix factorization (NMF) of a sparse matrix, including implicit zeros, by alternating least squares.

MLlib's ALS fits only the stored entries, which suits ratings but not word counts, where an absent word is a true
zero. Here the zeros are accounted for by the small Gram matrix of the fixed factors, at no extra cost.

The matrix has one row per ``row_id``, with the parallel arrays ``terms`` and ``values``. Values are quantized to a
multiple of a power of two before summation. This makes the sums exact, so the result does not depend on the
partitioning or on whether the term factors are broadcast or joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import literal, aliased_columns
from marketloom.runtime import materialize, register_module_by_value

CELLS = ("terms", "values")

# With eight topics, the factors of this many terms take at most 32 MB.
MAX_BROADCAST_TERMS = 250_000

_SPARE_DIRECTIONS = 8
_SWEEPS = 20
# Quantization steps for sums within one row and across all rows, respectively.
_ROW_STEP, _STEP = 2.0**-36, 2.0**-22

# A (term index, value) entry. Each row's entries are packed into one binary value that the JVM need not deserialize.
_PACKED_CELL = np.dtype([("term", "<i4"), ("value", "<f8")])
# An Arrow batch may hold a task's entire input. Slicing it to this many rows keeps the working arrays in the CPU cache.
_ROWS_AT_ONCE = 4096

# A matrix transformation that processes each row independently.
RowMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Factorization:
    """The input rows with their entries replaced by ``factors``, and the ``factors`` of every ``term``.

    Each factor has unit norm over the terms, so the factor weights within a row are comparable.
    """

    rows: DataFrame
    terms: DataFrame


def factorize(
    matrix: DataFrame,
    terms: DataFrame,
    rank: int,
    max_iterations: int = 400,
    tolerance: float = 1e-4,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> Factorization:
    """Factorize ``matrix``, iterating until the relative gain in explained sum of squares is within ``tolerance``.

    ``terms`` holds each distinct ``term`` of the matrix. Up to ``max_broadcast_terms``, the terms are indexed once,
    their factors are broadcast and each iteration is one scan of the indexed matrix. Above that, row and term factors
    remain DataFrames and each iteration takes two joins. Pass materialized ``terms``; ``matrix`` is computed once
    either way.
    """
    width = rank + _SPARE_DIRECTIONS
    noise = ", ".join(f"xxhash64(term, {i}) / {literal(2.0**63)}" for i in range(width))
    initial_df = terms.selectExpr("term", f"array({noise}) AS factors")
    if terms.count() <= max_broadcast_terms:
        vocabulary, factors = (
            column.combine_chunks() for column in initial_df.toArrow().columns
        )
        model = _BroadcastTerms(
            _with_packed_cells(matrix, vocabulary),
            vocabulary,
            _as_matrix(factors, width),
        )
    else:
        model = _JoinedTerms(materialize(matrix), initial_df, width)

    model, gram = _normalize_columns(
        _initialize_factors(model, rank, max_iterations, math.sqrt(tolerance) / 10)
    )
    explained = 0.0
    for _ in range(max_iterations):
        products, row_gram = model.products(partial(solve_non_negative, gram=gram))
        fitted = products.mapped(partial(solve_non_negative, gram=row_gram))
        prev_explained = explained
        explained = (fitted.gram() * row_gram).sum()
        model, gram = _normalize_columns(fitted)
        if explained - prev_explained <= tolerance * explained:
            break
    return model.result(partial(solve_non_negative, gram=gram))


def solve_non_negative(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Minimize ``w G w - 2 p w`` subject to ``w >= 0`` for each row ``p`` of ``products``, by coordinate descent."""
    residuals = np.array(products.T, order="C")
    weights = np.zeros(residuals.shape)
    for _ in range(_SWEEPS):
        for factor in np.flatnonzero(gram.diagonal() > 0):
            updated = np.maximum(
                weights[factor] + residuals[factor] / gram[factor, factor], 0
            )
            residuals -= gram[factor, :, None] * (updated - weights[factor])
            weights[factor] = updated
    return weights.T


@dataclass(frozen=True)
class _BroadcastTerms:
    """Term factors held in an array for broadcast. Tasks compute row factors map-side and shuffle only partial sums."""

    matrix: DataFrame
    vocabulary: pa.Array
    factors: np.ndarray

    def mapped(self, func: RowMap) -> _BroadcastTerms:
        return replace(self, factors=func(self.factors))

    def gram(self) -> np.ndarray:
        return _gram(
            self.factors,
            _min_quantization_step(np.abs(self.factors).max(), len(self.factors)),
        )

    def products(self, fit_rows: RowMap) -> tuple[_BroadcastTerms, np.ndarray]:
        """Return each term's dot products with the row factors from ``fit_rows``, and those factors' Gram matrix."""
        factors_bc = self.matrix.sparkSession.sparkContext.broadcast(
            np.asfortranarray(self.factors)
        )
        num_terms, width = self.factors.shape
        factor_cols = [f"factor{i}" for i in range(width)]

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = np.zeros((num_terms + width, width), order="F")
            for batch in _slice_batches(batches):
                cells = _SparseRows(batch["cells"])
                weights = cells.row_factors(factors_bc.value, fit_rows)
                cells.add_products(acc, cells.terms, weights, cells.rows, _STEP)
                acc[num_terms:] += _gram(weights, _STEP)
            nonzero = np.flatnonzero(acc.any(axis=1))
            yield pa.record_batch(
                [nonzero, *(column[nonzero] for column in acc.T)],
                ["position", *factor_cols],
            )

        schema = ", ".join(
            ["position bigint", *(f"{name} double" for name in factor_cols)]
        )
        partials = self.matrix.select("cells").mapInArrow(sum_partition, schema)
        positions, *totals = (
            col.to_numpy()
            for col in partials.groupBy("position").sum(*factor_cols).toArrow().columns
        )
        factors_bc.unpersist()
        sums = np.zeros((num_terms + width, width))
        sums[positions] = np.column_stack(totals)
        return replace(self, factors=sums[:num_terms]), sums[num_terms:]

    def result(self, fit_rows: RowMap) -> Factorization:
        factors_bc = self.matrix.sparkSession.sparkContext.broadcast(
            np.asfortranarray(self.factors)
        )

        def compute_row_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                weights = _SparseRows(batch["cells"]).row_factors(
                    factors_bc.value, fit_rows
                )
                yield batch.drop_columns("cells").append_column(
                    "factors", _as_lists(weights)
                )

        terms = pa.table({"term": self.vocabulary, "factors": _as_lists(self.factors)})
        schema = (
            self.matrix.drop("cells")
            .selectExpr("*", "cast(NULL AS array<double>) AS factors")
            .schema
        )
        rows = self.matrix.mapInArrow(compute_row_factors, schema)
        return Factorization(rows, self.matrix.sparkSession.createDataFrame(terms))


@dataclass(frozen=True)
class _JoinedTerms:
    """Term factors held in a DataFrame and joined to the matrix. Only Gram matrices are collected to the driver."""

    matrix: DataFrame
    terms: DataFrame
    width: int

    def mapped(self, func: RowMap) -> _JoinedTerms:
        width = func(np.zeros((1, self.width))).shape[1]
        return replace(
            self, terms=materialize(self._applied(self.terms, func)), width=width
        )

    def gram(self) -> np.ndarray:
        stats = self.terms.selectExpr(
            "max(greatest(array_max(factors), -array_min(factors)))", "count(*)"
        ).first()
        return self._gram(self.terms, _min_quantization_step(*stats))

    def products(self, fit_rows: RowMap) -> tuple[_JoinedTerms, np.ndarray]:
        rows = self._row_factors(fit_rows)
        return replace(
            self, terms=materialize(self._sums("term", rows, "row_id", _STEP))
        ), self._gram(rows, _STEP)

    def result(self, fit_rows: RowMap) -> Factorization:
        rows = self.matrix.drop(*CELLS).join(
            self._row_factors(fit_rows), "row_id", "left"
        )
        zero_filled = F.expr(f"coalesce(factors, array_repeat(0D, {self.width}))")
        return Factorization(rows.withColumn("factors", zero_filled), self.terms)

    def _row_factors(self, fit_rows: RowMap) -> DataFrame:
        products = self._sums("row_id", self.terms, "term", _ROW_STEP)
        return materialize(
            self._applied(products, lambda rows: _quantize(fit_rows(rows), _STEP))
        )

    def _sums(
        self, key: str, factors_df: DataFrame, join_key: str, step: float
    ) -> DataFrame:
        cells = self.matrix.selectExpr(
            "row_id", "inline(arrays_zip(terms, values)) AS (term, value)"
        )
        sums = ", ".join(
            _quantized_sum(f"value * factors[{i}]", step) for i in range(self.width)
        )
        return (
            cells.join(factors_df, join_key)
            .groupBy(key)
            .agg(*aliased_columns(factors=f"array({sums})"))
        )

    def _gram(self, factors_df: DataFrame, step: float) -> np.ndarray:
        cells = factors_df.selectExpr(
            "posexplode(flatten(transform(factors, a -> transform(factors, b -> a * b))))"
        )
        sums = (
            cells.groupBy("pos")
            .agg(*aliased_columns(total=_quantized_sum("col", step)))
            .toArrow()
            .sort_by("pos")
        )
        return sums["total"].to_numpy().reshape(self.width, self.width)

    def _applied(self, factors_df: DataFrame, func: RowMap) -> DataFrame:
        width = self.width

        def transform_factors(factors: pa.Array) -> pa.Array:
            return _as_lists(func(_as_matrix(factors, width)))

        return factors_df.withColumn(
            "factors", F.arrow_udf(transform_factors, "array<double>")("factors")
        )


_Terms = _BroadcastTerms | _JoinedTerms


class _SparseRows:
    """A batch of packed rows, decoded into parallel arrays in coordinate (COO) format."""

    def __init__(self, packed: pa.Array) -> None:
        sizes = pc.binary_length(packed).to_numpy() // _PACKED_CELL.itemsize
        # A slice shares its parent batch's buffer, so copy it to get only the slice's bytes.
        cells = np.frombuffer(
            pa.concat_arrays([packed]).buffers()[2] or b"", _PACKED_CELL, sizes.sum()
        )
        self.row_count = len(packed)
        self.rows = np.repeat(np.arange(self.row_count), sizes)
        self.terms = cells["term"].astype(np.intp)
        self.values = cells["value"].copy()

    def row_factors(self, term_factors: np.ndarray, fit_rows: RowMap) -> np.ndarray:
        products = np.zeros((self.row_count, term_factors.shape[1]), order="F")
        self.add_products(products, self.rows, term_factors, self.terms, _ROW_STEP)
        return _quantize(fit_rows(products), _STEP)

    def add_products(
        self,
        sums: np.ndarray,
        target_indices: np.ndarray,
        factors: np.ndarray,
        source_indices: np.ndarray,
        step: float,
    ) -> None:
        """For each entry, add the quantized ``value * factors[source]`` to ``sums[target]`` in place."""
        scaled_values = self.values / step
        products = np.empty(len(self.values))
        for total, column in zip(sums.T, factors.T):
            np.rint(
                np.multiply(column[source_indices], scaled_values, out=products),
                out=products,
            )
            products *= step
            np.add.at(total, target_indices, products)


def _with_packed_cells(matrix: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace ``terms`` and ``values`` with indexed binary ``cells`` to avoid term lookups in every iteration."""
    vocabulary_bc = matrix.sparkSession.sparkContext.broadcast(vocabulary)

    def pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, values = (batch[name].flatten() for name in CELLS)
            cells = np.empty(len(terms), _PACKED_CELL)
            cells["term"], cells["value"] = (
                pc.index_in(terms, vocabulary_bc.value).to_numpy(),
                values.to_numpy(),
            )
            sizes = pc.list_value_length(batch["terms"]).fill_null(0).to_numpy()
            offsets = pa.array(
                np.append(0, sizes).cumsum() * _PACKED_CELL.itemsize, pa.int32()
            )
            buffers = [None, offsets.buffers()[1], pa.py_buffer(cells.tobytes())]
            packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            yield batch.drop_columns(list(CELLS)).append_column("cells", packed)

    schema = matrix.drop(*CELLS).selectExpr("*", "binary(NULL) AS cells").schema
    packed_df = materialize(matrix.mapInArrow(pack_cells, schema))
    vocabulary_bc.unpersist()
    return packed_df


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), _ROWS_AT_ONCE)
    )


def _initialize_factors(
    model: _Terms, rank: int, max_iterations: int, tolerance: float
) -> _Terms:
    """Initialize from the dominant-sign part of each leading singular vector (Boutsidis and Gallopoulos, 2008).

    The vectors come from subspace iteration over all terms, starting from the random factors in ``model``. Zeros are
    replaced with small positive values, because a term that starts at zero in every factor might never be updated.
    """
    spectral_sum = 0.0
    model, _ = _normalize_columns(model)
    for _ in range(max_iterations):
        products, _ = model.products(np.asarray)
        eigenvalues, eigenvectors = (
            array[..., ::-1] for array in np.linalg.eigh(products.gram())
        )
        norms = np.sqrt(
            np.where(eigenvalues > 1e-10 * eigenvalues[0], eigenvalues, np.inf)
        )
        model = products.mapped(partial(_deterministic_matmul, eigenvectors / norms))
        prev_sum = spectral_sum
        spectral_sum = np.sqrt(np.abs(eigenvalues[:rank])).sum()
        if spectral_sum - prev_sum <= tolerance * spectral_sum:
            break
    positive_shares = model.mapped(partial(np.maximum, 0)).gram().diagonal()[:rank]
    signs = np.where(positive_shares >= 0.5, 1, -1)
    return model.mapped(
        lambda vectors: np.maximum(
            vectors[:, :rank] * signs, np.abs(vectors[:, :rank]) / 100 + 1e-6
        )
    )


def _normalize_columns(model: _Terms) -> tuple[_Terms, np.ndarray]:
    gram = model.gram()
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), np.inf))
    return model.mapped(lambda factors: factors / norms), gram / np.outer(norms, norms)


def _deterministic_matmul(right: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute ``rows @ right``. Unlike with BLAS, the rounding does not depend on how the rows are batched."""
    return sum(column[:, None] * weights for column, weights in zip(rows.T, right))


def _gram(factors: np.ndarray, step: float) -> np.ndarray:
    return np.array(
        [_quantize(column[:, None] * factors, step).sum(axis=0) for column in factors.T]
    )


def _min_quantization_step(max_abs: float, count: int) -> float:
    """Return the smallest step at which ``count`` products of values up to ``max_abs`` still sum exactly."""
    return 2.0 ** (math.frexp(max_abs * max_abs * count)[1] - 52)


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step


def _quantized_sum(value: str, step: float) -> str:
    return f"sum(rint({value} / {literal(step)}) * {literal(step)})"


def _as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )


register_module_by_value(__name__)
