"""Near-duplicate detection with SimHash fingerprints, joined on Golay-code fuzzy keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from marketloom.functions.expressions import aliased_columns
from marketloom.llm.bucket_links import link_buckets
from marketloom.llm.frames import materialize_in_small_batches, unique_column_name
from marketloom.llm.golay import MAX_DISTANCE, fuzzy_keys, largest_bucket_share
from marketloom.operators.combining import join_skewed
from marketloom.operators.components import connected_components
from marketloom.runtime import materialize, register_module_by_value

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535
# Each fingerprint expands to about 35 keyed rows, so partitions sized by input bytes would be far too large.
_FINGERPRINTS_PER_TASK = 40_000
_MAX_TASKS = 100_000
# A tile is a pair of bucket slices, so a task holds at most about 25 MB of one bucket.
_MIN_SLICE_ROWS = 4096
_MAX_SLICE_ROWS = 500_000
_BUCKET_SCHEMA = "key bigint, is_home boolean, fingerprint bigint, node bigint"


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed 64-bit integer: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digest_batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digest_batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Return each row's integer ``doc_id``, the ``fingerprint`` of its full ``text`` and its ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is the
    smallest id in the connected component. The search is exact and runs on deduplicated fingerprints. Buckets larger
    than ``bucket_rows`` (default: :func:`compute_max_bucket_rows`) are split into tiles searched in separate tasks,
    and each task emits only enough edges to preserve connectivity.

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved, and rows with the
    same id count as one document. A row with a null id creates no edges: it takes the component of a document with the
    same fingerprint, or null if there is none. Other columns are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"Use shingles of at least one word and a distance of 0 to {MAX_DISTANCE} bits"
        )
    fingerprint_col = F.arrow_udf(compute_fingerprints, "bigint")(
        F.make_valid_utf8("text")
    ).alias("fingerprint")
    fingerprints_df = materialize_in_small_batches(
        docs.select(F.col("doc_id").cast("bigint"), fingerprint_col)
    )
    fingerprint_groups_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            *aliased_columns(node="min(doc_id)", copies="count(*)")
        )
    )
    components_df = connected_components(
        _build_edges(
            _build_nodes(fingerprints_df, fingerprint_groups_df),
            max_distance,
            bucket_rows,
        )
    )
    labelled_df = fingerprint_groups_df.join(components_df, "node", "left").selectExpr(
        "fingerprint", "copies", "coalesce(root, node) AS component_id"
    )
    joined_df = join_skewed(
        fingerprints_df, materialize(labelled_df), "fingerprint", "copies"
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each component of :func:`find_near_duplicates`.

    Ties are broken by ascending ``text``. All rows with a null id are kept.
    """
    canonical_ids_df = (
        find_near_duplicates(docs, **options)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    row_number_col = unique_column_name(docs, "copy")
    ranked_df = docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    deduped_df = ranked_df.filter(f"doc_id IS NOT NULL AND {row_number_col} = 1").drop(
        row_number_col
    )
    return deduped_df.join(
        canonical_ids_df, deduped_df.doc_id == canonical_ids_df.doc_id, "left_semi"
    ).union(docs.filter("doc_id IS NULL"))


def compute_max_bucket_rows(
    num_fingerprints: int, max_distance: int = MAX_HAMMING_DISTANCE
) -> int:
    """Return the tiling threshold: twice the largest expected bucket size, clamped to the slice size limits.

    Tiling replicates rows, which pays off for buckets skewed by near-duplicates. In a large corpus even random
    fingerprints fill every bucket, but those buckets are already evenly distributed across tasks.
    """
    expected_rows = num_fingerprints * largest_bucket_share(max_distance)
    return min(max(_MIN_SLICE_ROWS, round(2 * expected_rows)), _MAX_SLICE_ROWS)


def _build_nodes(
    fingerprints_df: DataFrame, fingerprint_groups_df: DataFrame
) -> DataFrame:
    """Pair each fingerprint with its smallest id and with any id that connects it to another fingerprint."""
    bridge_ids_df = (
        fingerprints_df.groupBy("doc_id")
        .agg(*aliased_columns(bridges="min(fingerprint) != max(fingerprint)"))
        .filter("bridges")
    )
    bridge_nodes_df = (
        fingerprints_df.join(bridge_ids_df, "doc_id", "left_semi")
        .select("fingerprint", "doc_id")
        .distinct()
    )
    return materialize(
        fingerprint_groups_df.select("fingerprint", "node")
        .dropna()
        .union(bridge_nodes_df)
    )


def _build_edges(
    nodes_df: DataFrame, max_distance: int, bucket_rows: int | None
) -> DataFrame:
    """Build edges that connect all nodes whose fingerprints are within ``max_distance`` of each other."""

    def explode_fuzzy_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_chunks = zip(
                *fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance)
            )
            row_indices, keys, is_home = map(np.concatenate, column_chunks)
            yield pa.record_batch(
                [keys, is_home, *batch.take(row_indices).columns],
                ["key", "is_home", *batch.column_names],
            )

    num_nodes = nodes_df.count()
    keyed_df = nodes_df.repartition(
        min(1 + num_nodes // _FINGERPRINTS_PER_TASK, _MAX_TASKS)
    ).mapInArrow(explode_fuzzy_keys, _BUCKET_SCHEMA)
    tiled_df = _split_skewed_buckets(
        keyed_df, bucket_rows or compute_max_bucket_rows(num_nodes, max_distance)
    )
    buckets_df = tiled_df.repartition("key").sortWithinPartitions(
        "key", F.desc("is_home"), "fingerprint"
    )
    find_edges = partial(link_buckets, max_distance=max_distance)
    return materialize(buckets_df.mapInArrow(find_edges, "node bigint, root bigint"))


def _split_skewed_buckets(keyed_df: DataFrame, bucket_rows: int) -> DataFrame:
    """Hash-partition each oversized bucket into slices and create a new bucket for each pair of slices."""
    skewed_keys_df = materialize(
        keyed_df.groupBy("key")
        .agg(*aliased_columns(members="count(*)"))
        .filter(f"members > {bucket_rows}")
    )
    if skewed_keys_df.isEmpty():
        return keyed_df
    sliced_df = join_skewed(keyed_df, skewed_keys_df, "key", "members").selectExpr(
        "*", f"ceil(members / {bucket_rows}) AS slices"
    )
    sliced_df = sliced_df.selectExpr("*", "pmod(xxhash64(fingerprint), slices) AS own")
    tile_key = "xxhash64(key, least(own, other), greatest(own, other))"
    tile_keys = (
        f"transform(array_remove(sequence(0, slices - 1), own), other -> {tile_key})"
    )
    return sliced_df.selectExpr(
        f"explode(coalesce({tile_keys}, array(key))) AS key",
        "is_home",
        "fingerprint",
        "node",
    )


register_module_by_value(__name__)
