"""Approximate maximum inner product search by collision counting with query-aware LSH (Huang et al., 2015).

Each hash function is a random projection, and its hash table is the array of vectors sorted by projected value. A
vector collides with a query in a table if it falls in a bucket centred on the query. Vectors that collide in enough
tables become candidates and are scored exactly. If too few close neighbours are found, the buckets are widened over
the same arrays ("virtual rehashing").
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.ranking import top_per_group
from marketloom.runtime import materialize, register_module_by_value

# Sorted arrays are read in whole pages, and a page number fits in one byte.
_PAGES = 256
# A bucket extends this many search radii to either side of the query.
_BUCKET_HALF_WIDTH = 1.5
_PROBES = 8
_QUERY_BLOCKS_PER_WAVE = 16
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters for the approximate search.

    ``miss_rate`` bounds the probability of missing a vector at the top-k boundary; closer vectors are missed less
    often. More ``projections`` leave fewer candidates to score. The radius is multiplied by ``growth`` in each round.
    Each task holds an index of about ``shard_rows`` vectors and about ``block_rows`` queries.
    """

    projections: int = 128
    miss_rate: float = 0.1
    growth: float = math.sqrt(2)
    shard_rows: int = 8192
    block_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.projections < 256 and 0 < self.miss_rate < 1 and self.growth > 1
        ):
            raise ValueError(
                "Use 1 to 255 projections, a miss rate between 0 and 1, and a growth above 1"
            )

    @property
    def collisions_needed(self) -> int:
        """The collision count that a vector at exactly the search radius reaches with probability ``1 - miss_rate``."""
        prob = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
        distribution = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return min(
            self.projections, max(0, round(distribution.inv_cdf(self.miss_rate)))
        )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    exclude_self: bool = True,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, or all of them if there are fewer.

    Both inputs have an integer ``vec_id`` and an ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id.

    Every vector is indexed. Vectors are hash-partitioned into shards and queries into blocks by id, so identical
    vectors do not cause skew. Each block searches each shard, a bounded number of blocks at a time.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector. Only vectors of the same dimension are compared.
    """

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = [np.zeros(0, np.int64)]
        neighbour_ids = [np.zeros(0, np.int64)]
        scores = [np.zeros(0)]
        if query_block.num_rows and shard.num_rows:
            index = CollisionIndex(*_ids_and_matrix(shard), settings)
            radius = index.usual_radius(k)
            for query_id, query in zip(*_ids_and_matrix(query_block)):
                ids, products = index.search(
                    query, k, query_id if exclude_self else None, radius
                )
                query_ids.append(np.full(ids.size, query_id))
                neighbour_ids.append(ids)
                scores.append(products)
        return pa.table(
            list(map(np.concatenate, (query_ids, neighbour_ids, scores))),
            ["query_id", "vec_id", "score"],
        )

    if k < 1:
        raise ValueError("Ask for at least one neighbour")
    queries, vectors = _prepare_vectors(queries), _prepare_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / settings.block_rows))
    queries = queries.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_blocks})) AS block"
    )
    vectors = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard"
    )

    def search_block_range(first: int) -> DataFrame:
        last = min(first + _QUERY_BLOCKS_PER_WAVE, num_blocks) - 1
        query_rows = queries.filter(f"block BETWEEN {first} AND {last}")
        query_rows = query_rows.selectExpr(
            "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
        )
        vector_rows = vectors.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS block"
        )
        # Each (block, shard) cell is small but compute-intensive, so it gets its own task.
        cell_expr = f"(block - {first}) * {num_shards} + shard AS cell"
        num_tasks = min(num_shards * (last - first + 1), _MAX_TASKS)
        left, right = (
            df.selectExpr("*", cell_expr)
            .repartitionById(num_tasks, "cell")
            .groupBy("cell", "dimensions")
            for df in (query_rows, vector_rows)
        )
        candidates = left.cogroup(right).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        top_k = top_per_group(
            candidates, ["query_id"], ["score DESC", "vec_id"], k, "rank"
        )
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))

    return reduce(
        DataFrame.union,
        map(search_block_range, range(0, num_blocks, _QUERY_BLOCKS_PER_WAVE)),
    )


class CollisionIndex:
    """A query-aware LSH index holding the sorted projections of one shard."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._needed = settings.collisions_needed
        # An extra coordinate maps vectors onto the unit sphere, where a larger inner product means a smaller distance.
        self._longest = _l2_norms(vectors).max()
        scaled = vectors / self._longest
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )
        self._centre = scaled.mean(axis=0)
        self._directions = _directions(augmented.shape[1], settings)
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1, kind="stable")
        page_size = math.ceil(ids.size / _PAGES)
        self._page_starts = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        self._pages = np.empty(projected.shape, np.uint8)
        self._scratch = np.empty_like(self._pages)
        np.put_along_axis(self._pages, order, np.arange(ids.size) // page_size, axis=1)

    def usual_radius(self, k: int) -> float:
        """Estimate a radius that most searches need from a sample of the shard. Starting from it saves rounds."""
        probes = self._vectors[:: math.ceil(self._ids.size / _PROBES)]
        return np.quantile(
            [self._reach(probe, self.search(probe, k)[1][-1]) for probe in probes], 0.25
        )

    def search(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None = None,
        first_radius: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the top ``k`` candidates, in descending score order."""
        unit_query = query / _l2_norms(query)
        projected = self._directions[:, :-1] @ unit_query
        offsets = self._page_starts - projected[:, None]
        unvisited = (
            np.full(self._ids.size, True)
            if exclude_id is None
            else self._ids != exclude_id
        )
        ids, scores = self._ids[:0], np.zeros(0)
        radius = max(
            first_radius, _cosine_to_euclidean(self._centre @ unit_query) / 4, 1e-6
        )
        while unvisited.any():
            rows = np.flatnonzero(
                unvisited
                & (
                    self._collisions(offsets, _BUCKET_HALF_WIDTH * radius)
                    >= self._needed
                )
            )
            unvisited[rows] = False
            rows, products = self._verified(rows, query, k)
            ids = np.concatenate([ids, self._ids[rows]])
            scores = np.concatenate([scores, products])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            kth_distance = self._reach(query, scores[-1]) if ids.size == k else math.inf
            if kth_distance <= radius:
                break
            radius = min(radius * self._settings.growth, kth_distance)
        return ids, scores

    def _reach(self, query: np.ndarray, inner_product: float) -> float:
        """Convert an inner product with the query to the Euclidean distance between points on the unit sphere."""
        return _cosine_to_euclidean(inner_product / _l2_norms(query) / self._longest)

    def _collisions(self, offsets: np.ndarray, half_width: float) -> np.ndarray:
        """Count, for each vector, the hash tables in which its page overlaps the query's bucket."""
        first_page = (offsets < -half_width).sum(axis=1, dtype=np.uint8, keepdims=True)
        last_page = (offsets <= half_width).sum(axis=1, dtype=np.uint8, keepdims=True)
        # Pages before first_page wrap around to large uint8 values, so one comparison checks both bounds.
        np.subtract(self._pages, first_page, out=self._scratch)
        np.less_equal(
            self._scratch, last_page - first_page, out=self._scratch.view(bool)
        )
        return self._scratch.sum(axis=0, dtype=np.uint8)

    def _verified(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score ``rows`` exactly and return the top ``k``, including ties, with their inner products."""
        # Row-wise summation gives identical vectors identical scores, which matrix multiplication does not guarantee.
        candidates = self._vectors.take(rows, axis=0)
        products = np.multiply(candidates, query, out=candidates).sum(axis=1)
        is_top_k = products >= (
            np.partition(products, -k)[-k] if rows.size > k else -np.inf
        )
        return rows[is_top_k], products[is_top_k]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_rows = df.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return materialize(deduplicated).withColumn("dimensions", F.size("embedding"))


def _ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _directions(dimensions: int, settings: SearchSettings) -> np.ndarray:
    """Generate random projections in orthogonal sets, whose collision counts vary less than with independent ones."""
    rng = np.random.default_rng(settings.seed)
    size = min(dimensions, settings.projections)
    bases = [
        np.linalg.qr(rng.normal(size=(dimensions, size)))[0].T
        for _ in range(0, settings.projections, size)
    ]
    norms = np.sqrt(rng.chisquare(dimensions, (settings.projections, 1)))
    return np.concatenate(bases)[: settings.projections] * norms


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max()
    return max_abs * np.linalg.norm(vectors / max_abs, axis=-1)


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(0.0, 2 - 2 * cosine))


register_module_by_value(__name__)
