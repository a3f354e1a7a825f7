"""Hashes and index arithmetic on numpy arrays, for the work inside tasks. All hashes are 64 bits wide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

HASH_BASE = 0x9E3779B97F4A7C15
MAX_SHORT_STRING_BYTES = 32


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of uint64 values in which every output bit depends on every input bit (SplitMix64)."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``data[start:end]``. Short strings are hashed side by side, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    lengths = ends - starts
    hashes = splitmix64(
        lengths.astype(np.uint64) * HASH_BASE
        ^ eight_bytes[starts] & masks[np.minimum(lengths, 8)]
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, MAX_SHORT_STRING_BYTES, 8):
        left = lengths[longer] - done
        hashes[longer] = splitmix64(
            hashes[longer]
            ^ eight_bytes[starts[longer] + done] & masks[np.minimum(left, 8)]
        )
        longer = longer[left > 8]
    view = memoryview(padded)
    bounds = zip(starts[longer].tolist(), ends[longer].tolist())
    hashes[longer] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in bounds), np.uint64, len(longer)
    )
    return hashes


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray | slice,
    ends: np.ndarray | slice,
    base: int = HASH_BASE,
) -> np.ndarray:
    """The Rabin-Karp hash of each ``values[start:end]``: a polynomial in the odd ``base``, modulo 2**64.

    Rolling is done through prefix sums, so a window costs the same whatever its width.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_powers(base, len(values)) * values, out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), len(values))[
        starts
    ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the position of the least by its upper half; the first of equals."""
    ranked = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered += step
    return (ranked & 0xFFFFFFFF).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of these sizes starts, followed by the end of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sliding_windows_per_group(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The start and the group of every window of ``width`` items that lies inside one group."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Offsets of the runs of consecutive rows that are equal in all ``columns``."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for column in columns:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def count_per_group(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def union_edges(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union-find on all links at once; afterwards every entry of ``roots`` points straight at its root."""
    while (apart := roots[first] != roots[second]).any():
        first = roots[first[apart]]
        second = roots[second[apart]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(skipped := roots[roots], roots):
            roots[:] = skipped


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
