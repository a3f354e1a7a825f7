"""Text measures used by the quality rules. Each takes a batch and returns one count per text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from orderloom.llm.arrays import (
    count_per_group,
    rolling_hashes,
    run_offsets,
    splitmix64,
    string_hashes,
    sliding_windows_per_group,
)
from orderloom.llm.texts import Texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def n_words(texts: Texts) -> np.ndarray:
    return texts.words.counts


def word_chars(texts: Texts) -> np.ndarray:
    """Count the Unicode code points in words."""
    is_excluded_byte = ~texts.word_bytes | texts.continuation_bytes()
    return np.diff(texts.offsets) - count_per_group(is_excluded_byte, texts.offsets)


def n_symbols(texts: Texts) -> np.ndarray:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return count_per_group(is_symbol[texts.data], texts.offsets)


def n_lines(texts: Texts) -> np.ndarray:
    """Count the lines that contain at least one word."""
    return texts.lines.counts


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Count the lines that contain a word and duplicate an earlier line in the same text."""
    lines = texts.lines
    keys = _per_text_keys(
        string_hashes(texts.data, lines.starts, lines.ends), lines.owners
    )
    return count_per_group(keys.duplicated(keep="first"), lines.offsets)


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Count the words covered by any 8-gram that repeats within the text, including its first occurrence."""
    starts, text_indices = sliding_windows_per_group(texts.words.offsets, REPEAT_WINDOW)
    keys = _per_text_keys(
        rolling_hashes(_word_hashes(texts), starts, starts + REPEAT_WINDOW),
        text_indices,
    )
    is_duplicate = keys.duplicated(keep=False)
    newly_covered = np.minimum(
        np.diff(starts[is_duplicate], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(text_indices[is_duplicate], newly_covered, len(texts)).astype(
        np.int64
    )


def n_top_word(texts: Texts) -> np.ndarray:
    """Count the occurrences of the most frequent word."""
    hash_bits = 64 - max(len(texts).bit_length(), 1)
    keys = np.sort(
        texts.words.owners.astype(np.uint64) << hash_bits
        | _word_hashes(texts) >> 64 - hash_bits
    )
    offsets = run_offsets(keys)
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_counts, (keys[offsets[:-1]] >> hash_bits).astype(np.int64), np.diff(offsets)
    )
    return max_counts


def n_letter_words(texts: Texts) -> np.ndarray:
    """Count the words that contain a letter in any script."""
    return count_per_group(
        _flag_words_containing(texts, str.isalpha), texts.words.offsets
    )


def n_capital_words(texts: Texts) -> np.ndarray:
    """Count the words that contain an uppercase letter and no lowercase letters."""
    return count_per_group(
        _flag_words_containing(texts, str.isupper)
        & ~_flag_words_containing(texts, str.islower),
        texts.words.offsets,
    )


def _word_hashes(texts: Texts) -> np.ndarray:
    return string_hashes(texts.data, texts.words.starts, texts.words.ends)


def _per_text_keys(hashes: np.ndarray, text_indices: np.ndarray) -> pd.Index:
    """Combine hashes and text indices into keys for detecting duplicates within each text."""
    return pd.Index(splitmix64(hashes) + text_indices.astype(np.uint64))


def _flag_words_containing(
    texts: Texts, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Flag words with a character matching ``predicate``, which is evaluated once per distinct character."""
    is_match = np.array([code < 0x80 and predicate(chr(code)) for code in range(256)])[
        texts.data
    ]
    non_ascii_indices = np.flatnonzero(texts.data >= 0x80)
    non_ascii_text = Texts(pa.array([texts.data[non_ascii_indices].tobytes()]))
    char_starts = np.flatnonzero(~non_ascii_text.continuation_bytes())
    characters = non_ascii_text.cut_at(
        np.append(char_starts, len(non_ascii_indices))
    ).dictionary_encode()
    char_matches = [
        predicate(character.decode(errors="replace"))
        for character in characters.dictionary.to_pylist()
    ]
    is_match[non_ascii_indices[char_starts]] = np.array(char_matches, bool)[
        characters.indices.to_numpy()
    ]
    return np.logical_or.reduceat(is_match, texts.words.starts)
