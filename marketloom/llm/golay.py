"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code, so that near duplicates always share a bucket key.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords,
its nearest codeword. Flipping one bit therefore leaves the word within distance 4 of that codeword, and no word has
more than six codewords within that radius. Words at distance 1 can thus be matched by looking up the nearest codeword
of one among the nearby codewords of the other.

A fingerprint is split into three segments. With at most five differing bits, either one segment matches exactly, or
some segment differs in one bit and the next in so few that one of its chunks matches exactly. The keys are thus each
segment itself, and each nearby codeword index of a segment combined with each chunk of the next. The chunk widens the
key to about 22 bits, which makes buckets a thousand times smaller than with the 12-bit index alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise
from math import comb

import numpy as np

from marketloom.runtime import register_module_by_value

MAX_DISTANCE = 5

WORD_BITS = 23
CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
SEGMENT_BOUNDS = (0, 22, 43, 64)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of codewords within distance 4 of each word, nearest first, padded to six with -1."""
    errors = _ERRORS_BY_SYNDROME[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield parallel arrays of row indices into ``fingerprints``, bucket keys and home-key flags.

    A home key is built from a segment itself or from its nearest codeword. Two fingerprints within Hamming distance
    ``max_distance`` share a key that is a home key of at least one of them.
    """
    segments = [
        (_extract_bits(fingerprints, low, high), high - low)
        for low, high in pairwise(SEGMENT_BOUNDS)
    ]
    num_chunks = _pieces(max_distance)
    for segment_idx, (segment, _) in enumerate(segments):
        yield np.arange(segment.size), _key(segment_idx, 0, segment), np.ones(
            segment.size, bool
        )
        next_segment, width = segments[(segment_idx + 1) % len(segments)]
        codewords = nearby_codewords(segment)
        rows, cols = np.nonzero(codewords >= 0)
        for i in range(num_chunks):
            chunk = _extract_bits(
                next_segment[rows],
                width * i // num_chunks,
                width * (i + 1) // num_chunks,
            )
            yield rows, _key(
                segment_idx, i + 1, chunk << 12 | codewords[rows, cols]
            ), cols == 0


def largest_bucket_share(max_distance: int) -> float:
    """Return the expected fraction of random fingerprints in the largest :func:`fuzzy_keys` bucket."""
    width = min(high - low for low, high in pairwise(SEGMENT_BOUNDS))
    if not (num_chunks := _pieces(max_distance)):
        return 1 / 2**width
    return sum(comb(width, weight) for weight in range(5)) / 2 ** (
        width + width // num_chunks
    )


def _pieces(max_distance: int) -> int:
    # If no segment matches exactly, a distance of 3 or 4 implies two adjacent segments that differ in one bit each.
    # A distance of 5 implies a segment that differs in one bit followed by one that differs in at most two.
    return 0 if max_distance < 3 else 2 if max_distance < 5 else 3


def _key(segment_idx: int, variant: int, values: np.ndarray) -> np.ndarray:
    return values << 4 | segment_idx << 2 | variant


def _extract_bits(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return values >> low & (1 << high - low) - 1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word, treated as a polynomial over GF(2), modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_error_table() -> np.ndarray:
    """Build the lookup table from each syndrome to its error patterns of up to four bits, ordered by Hamming weight."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    patterns = np.array(
        [
            sum(error_bits)
            for weight in range(5)
            for error_bits in combinations(bits, weight)
        ]
    )
    table = np.full((1 << CHECK_BITS, 6), -1, np.int32)
    counts = [0] * (1 << CHECK_BITS)
    for pattern, syndrome in zip(
        patterns.tolist(), _compute_syndromes(patterns).tolist()
    ):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


_ERRORS_BY_SYNDROME = _build_error_table()

register_module_by_value(__name__)
