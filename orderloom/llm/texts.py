"""Represent a batch of texts as one UTF-8 byte array, with word and line boundaries.

Throughout the package a word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, and lines end at line feeds.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from orderloom.llm.arrays import run_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words as a bigint, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result. Null becomes an empty string."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return trim(regexp_replace(coalesce(text, lit("")), whitespace_pattern, " "))


class ByteRanges(NamedTuple):
    """Byte ranges in a batch. The ranges of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class Texts:
    """Texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        self.column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = self.column.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(column) + 1, 8 * self.column.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.column)

    def cut_at(self, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Return a zero-copy view of the bytes, split at the given ``offsets``."""
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64, copy=False)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def lowered(self) -> np.ndarray:
        """Return the bytes with ASCII A-Z converted to lowercase."""
        return self.data | (self.data - ord("A") < 26).view(np.uint8) << 5

    def continuation_bytes(self) -> np.ndarray:
        """Return a boolean mask of the UTF-8 continuation bytes."""
        return self.data & 0xC0 == 0x80

    @cached_property
    def word_bytes(self) -> np.ndarray:
        return (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)

    @cached_property
    def words(self) -> ByteRanges:
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.word_bytes[:-1] & self.word_bytes[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(self.word_bytes & ~continues_word[:-1])
        ends = np.flatnonzero(self.word_bytes & ~continues_word[1:]) + 1
        return ByteRanges(starts, ends, np.searchsorted(starts, self.offsets))

    @cached_property
    def line_feeds(self) -> np.ndarray:
        return np.flatnonzero(self.data == 0x0A)

    @cached_property
    def lines(self) -> ByteRanges:
        """Byte ranges of the non-blank lines, excluding trailing line feeds."""
        bounds = np.sort(np.concatenate([self.offsets, self.line_feeds + 1]))
        bounds = bounds[run_offsets(bounds)[:-1]]
        has_word = np.logical_or.reduceat(self.word_bytes, bounds[:-1])
        starts = bounds[:-1][has_word]
        ends = bounds[1:][has_word]
        return ByteRanges(
            starts,
            ends - (self.data[ends - 1] == 0x0A),
            np.searchsorted(starts, self.offsets),
        )
