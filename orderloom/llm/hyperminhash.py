"""Word shingles and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The high bits of a shingle's hash select a bucket. Each bucket has a 16-bit register that encodes the minimum of the
remaining hash bits as a leading-zero count and the mantissa bits after the first set bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    HASH_BASE,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    splitmix64,
    string_hashes,
)
from orderloom.llm.texts import Texts

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 31
# Marks the register of an empty bucket, which is filled from another bucket so it can be used for LSH banding.
DENSIFIED_FLAG = 1 << 15


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's sorted, distinct shingle hashes. A text with too few words is one shingle."""
    texts = Texts(column)
    words = texts.words
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    hashes = splitmix64(
        rolling_hashes(
            string_hashes(texts.lowered(), words.starts, words.ends), starts, ends
        )
    )
    sorted_shingles = (
        np.sort(shingles)
        for shingles in np.split(hashes, counts_to_offsets(counts)[1:-1])
    )
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_shingles]


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted set of hashes."""
    hashes = np.concatenate(hash_sets)
    set_ids = np.repeat(np.arange(len(hash_sets)), [len(s) for s in hash_sets])
    buckets = (hashes >> 64 - BUCKET_BITS).astype(np.int64)
    min_idx = run_offsets(set_ids, buckets)[:-1]
    fraction, exponent = np.frexp(
        ((hashes[min_idx] << BUCKET_BITS >> 11) | 1) * 2.0**-53
    )
    mantissas = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers = np.full((len(hash_sets), BUCKETS), DENSIFIED_FLAG, np.uint16)
    registers[set_ids[min_idx], buckets[min_idx]] = (
        np.minimum(-exponent, MAX_LEADING_ZEROS) << MANTISSA_BITS | mantissas
    )
    _densify_registers(registers)
    return registers


def decode_registers(column: pa.Array) -> np.ndarray:
    return Texts(column).data.view("<u2").reshape(-1, BUCKETS)


def estimated_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity as the fraction of used buckets that match, corrected for collisions."""
    n_matches = ((left == right) & (left < DENSIFIED_FLAG)).sum(axis=1)
    return (
        n_matches - expected_collisions(left_sizes, right_sizes)
    ) / count_used_buckets(left, right)


def count_used_buckets(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(((left & right) < DENSIFIED_FLAG).sum(axis=1), 1)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of the given sizes."""
    sizes, inverse = np.unique(
        np.concatenate([left_sizes, right_sizes]), return_inverse=True
    )
    survival_probs = np.exp(
        sizes[:, None] * np.log1p(-(2.0 ** -np.arange(MAX_LEADING_ZEROS + 2)) / BUCKETS)
    )
    left_probs, right_probs = np.split(np.diff(survival_probs, axis=1)[inverse], 2)
    return (
        BUCKETS * np.einsum("ij,ij->i", left_probs, right_probs) / (1 << MANTISSA_BITS)
    )


def _densify_registers(registers: np.ndarray) -> None:
    """Fill each empty bucket in place from the first used bucket in its own probe sequence (Shrivastava, ICML 2017).

    Two sketches then match in that bucket with probability equal to their Jaccard similarity, as in any other bucket.
    """
    is_used = registers < DENSIFIED_FLAG
    rows, buckets = np.nonzero(~is_used & is_used.any(axis=1, keepdims=True))
    probe_hashes = splitmix64(
        np.arange(1, BUCKETS**2 + 1, dtype=np.uint64) * HASH_BASE
    ).reshape(BUCKETS, BUCKETS)
    for probes in np.argsort(probe_hashes, axis=0):
        if not len(rows):
            break
        sources = probes[buckets]
        found = is_used[rows, sources]
        row = rows[found]
        bucket = buckets[found]
        source = sources[found]
        registers[row, bucket] = (
            DENSIFIED_FLAG
            | splitmix64(probe_hashes[source, bucket] + registers[row, source]) >> 49
        )
        rows, buckets = rows[~found], buckets[~found]
