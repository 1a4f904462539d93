"""Detect benchmark contamination in training documents, and redact the matching passages or drop the documents.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A window is a
fixed-length word n-gram from one benchmark item; a shorter item forms a single window. A document word is a hit if it
lies inside an occurrence of a window.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from marketloom.llm.frames import unique_column_name, with_struct_fields
from marketloom.llm.spans import replace_spans
from marketloom.runtime import materialize, register_module_by_value

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 16 * 1024 * 1024

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_WORDS_ONLY = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FINDING = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, ``n_hit``, sorted ``item_ids`` and ``hit_spans`` in code points.

    The window hashes of ``benchmark`` (``item_id``, ``text``) are broadcast and probed with every document window,
    so documents are never shuffled. Matches are verified against the words to rule out hash collisions. Each index
    holds up to ``max_index_bytes`` of items, or one larger item, and needs about six times that in memory. A larger
    benchmark takes several passes over the documents, with the same result.

    Null and empty texts have no words in either input. Duplicate documents are preserved and duplicate items are
    listed once. An item with a null id produces hits but is omitted from ``item_ids``.
    """
    annotated = docs.withColumn(
        "item_ids", F.lit(None).cast(from_arrow_type(_FINDING["item_ids"].type))
    )
    annotated = annotated.withColumn(
        "hit_spans", F.lit(None).cast(from_arrow_type(_FINDING["hit_spans"].type))
    )
    for chunk_idx, items in enumerate(_chunk_benchmark(benchmark, max_index_bytes)):
        annotated = _scan_with_index(
            materialize(annotated) if chunk_idx else annotated,
            _build_index(items, window_words),
        )
    return annotated


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Return, unchanged, the rows for which :func:`find_contamination` reports no hits."""
    original_col = unique_column_name(docs, "original")
    annotated = find_contamination(
        docs.select(F.struct("*").alias(original_col), "text"), benchmark, **settings
    )
    return annotated.where("n_hit = 0").select(f"{original_col}.*")


def redact_contamination(
    docs: DataFrame, benchmark: DataFrame, replacement: str = "", **settings: int
) -> DataFrame:
    """Replace each contaminated span in ``text``, keeping all rows. Redacted text is not rescanned for new matches."""
    original_col = unique_column_name(docs, "original")
    annotated = find_contamination(
        docs.select(F.struct("*").alias(original_col), "text"), benchmark, **settings
    )
    redacted = F.col(original_col).withField(
        "text", F.expr(replace_spans("text", "hit_spans", replacement))
    )
    return annotated.select(redacted.alias(original_col)).select(f"{original_col}.*")


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield benchmark items in chunks that each fit one index. Always yields at least one chunk, possibly empty."""
    items, chunk_bytes = [], 0
    for item_id, text in (
        benchmark.selectExpr("string(item_id)", "text")
        .where("text != ''")
        .toLocalIterator()
    ):
        encoded = text.encode()
        if items and chunk_bytes + len(encoded) > max_bytes:
            yield items
            items, chunk_bytes = [], 0
        items.append((item_id, encoded))
        chunk_bytes += len(encoded)
    yield items


def _window_hashes(
    words: list[bytes], lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``lengths`` with the hashes of all word n-grams of that length."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, min(len(words), max(lengths, default=0)) + 1):
        hashes = hashes[:-1] * _GOLDEN_RATIO + word_hashes[length - 1 :]
        if length in lengths:
            yield length, hashes


def _build_index(items: list[tuple[str | None, bytes]], window_words: int) -> dict:
    """Build flat arrays of sorted window ``hashes`` and their ``places``: item index, start and end in ``words``."""
    hashes = [np.zeros(0, np.uint64)]
    locations = [np.zeros((0, 3), np.uint32)]
    lengths = set()
    word_buffer = bytearray()
    for item_idx, (_, encoded) in enumerate(items):
        words = encoded.translate(_WORDS_ONLY).split()
        for length, item_hashes in _window_hashes(
            words, [min(window_words, len(words))]
        ):
            offsets = len(word_buffer) + np.cumsum(
                [0, *(len(word) + 1 for word in words)]
            )
            item_locations = np.column_stack(
                [
                    np.full(item_hashes.size, item_idx),
                    offsets[:-length],
                    offsets[length:] - 1,
                ]
            )
            hashes.append(item_hashes)
            locations.append(item_locations.astype(np.uint32))
            lengths.add(length)
            word_buffer += b" ".join(words) + b" "
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    # A sparse lookup table of hash prefixes filters out most windows before the binary search.
    prefix_bits = max(20, hashes.size.bit_length() + 3)
    occupied = np.zeros(1 << prefix_bits, bool)
    occupied[hashes >> (64 - prefix_bits)] = True
    return {
        "hashes": hashes[order],
        "places": np.concatenate(locations)[order],
        "occupied": occupied,
        "shift": 64 - prefix_bits,
        "words": bytes(word_buffer),
        "lengths": sorted(lengths),
        "item_ids": [item_id for item_id, _ in items],
    }


def _scan_with_index(docs: DataFrame, index: dict) -> DataFrame:
    """Scan documents against one index and merge the hits into the existing ``item_ids`` and ``hit_spans``."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def scan_batch(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> pa.Array:
        verify = _make_verifier(broadcast_index.value)
        rows = zip(texts, item_ids.to_pylist(), spans.to_pylist())
        findings = (
            _scan_document(
                text.as_py() or "", broadcast_index.value, verify, *prior_hits
            )
            for text, *prior_hits in rows
        )
        return pa.array(findings, _FINDING)

    scan_udf = F.arrow_udf(scan_batch, from_arrow_type(_FINDING))
    return with_struct_fields(
        docs, scan_udf(F.make_valid_utf8("text"), "item_ids", "hit_spans")
    )


def _make_verifier(index: dict) -> Callable[[np.uint64, bytes], frozenset]:
    """Return a function that maps a window's hash and words to the ids of items containing exactly those words."""

    # Cache results so that a prompt shared by thousands of items is verified once, not once per document.
    @lru_cache(maxsize=1024)
    def verify(window_hash: np.uint64, words: bytes) -> frozenset:
        lo, hi = (
            index["hashes"].searchsorted(window_hash, side)
            for side in ("left", "right")
        )
        locations = index["places"][lo:hi].tolist()
        return frozenset(
            index["item_ids"][item_idx]
            for item_idx, start, end in locations
            if index["words"][start:end] == words
        )

    return verify


def _scan_document(
    text: str, index: dict, verify: Callable, item_ids: list | None, spans: list | None
) -> tuple:
    words = text.encode().translate(_WORDS_ONLY).split()
    is_hit = np.zeros(len(words), bool)
    matched_ids = set(item_ids or ())
    for length, hashes in _window_hashes(words, index["lengths"]):
        candidates = np.flatnonzero(
            index["occupied"][(hashes >> index["shift"]).view(np.int64)]
        )
        nearest_hashes = index["hashes"].take(
            index["hashes"].searchsorted(hashes[candidates]), mode="clip"
        )
        for start in candidates[nearest_hashes == hashes[candidates]].tolist():
            if verified_ids := verify(
                hashes[start], b" ".join(words[start : start + length])
            ):
                is_hit[start : start + length] = True
                matched_ids |= verified_ids
    if not matched_ids and not spans:
        return len(words), 0, [], []
    word_starts, word_ends = np.array(
        [word.span() for word in _WORD.finditer(text)]
    ).T.copy()
    for span in spans or ():
        is_hit[
            word_starts.searchsorted(span["start"]) : word_starts.searchsorted(
                span["end"]
            )
        ] = True
    boundaries = np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
    merged_spans = list(
        zip(
            word_starts[boundaries[::2]].tolist(),
            word_ends[boundaries[1::2] - 1].tolist(),
        )
    )
    return len(words), int(is_hit.sum()), sorted(matched_ids - {None}), merged_spans


register_module_by_value(__name__)
