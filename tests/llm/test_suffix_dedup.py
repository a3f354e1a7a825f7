import hashlib
import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import jobs
from orderloom.llm.suffix_dedup import (
    CHUNK_BYTES,
    remove_repeated_strings,
    find_duplicate_suffixes,
)
from orderloom.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def brute_force(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_hashes = {
        doc_id: [
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(itertools.chain(*window_hashes.values()))
    results = {}
    for doc_id, data in encoded.items():
        spans = []
        for start in (
            start
            for start, window_hash in enumerate(window_hashes[doc_id])
            if counts[window_hash] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + length,
                )
            )
        bounds = [0, *itertools.chain(*spans), len(data)]
        results[doc_id] = (
            b"".join(data[start:end] for start, end in itertools.batched(bounds, 2)),
            spans,
        )
    return results


@given(
    st.lists(st.text("ab\x00", max_size=60), min_size=1, max_size=6), st.integers(1, 25)
)
def test_finds_suffixes_with_duplicate_prefixes_in_sorted_order(texts, depth):
    starts = itertools.accumulate(map(len, texts), initial=0)
    prefixes = [
        (text[i : i + depth], start + i)
        for text, start in zip(texts, starts)
        for i in range(len(text))
    ]
    counts = Counter(prefix for prefix, _ in prefixes)
    expected = [
        position
        for prefix, position in sorted(prefixes)
        if len(prefix) == depth and counts[prefix] > 1
    ]
    assert find_duplicate_suffixes(Texts(pa.array(texts)), depth).tolist() == expected


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(1, 1 << 18), (11, 1 << 18), (11, 40)]
)
def test_dedup_matches_brute_force_on_random_bytes(spark, length, shard_bytes):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 90))) for _ in range(60)]
    texts = dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, "z" * 12, "y" * 11, "xw" * 9000], start=-5)
    )
    result = remove_repeated_strings(documents(spark, texts), length, shard_bytes)
    assert collect_by_id(result, "kept_bytes", "removed_spans") == brute_force(
        texts, length
    )


def test_shard_skew_from_frequent_passage_loses_no_matches(spark, nothing_is_small):
    long_text = generate_text(1, 70)
    short_text = generate_text(2, 57)[:397]
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 9)}"
        for seed in range(10, 90)
        for passage in (long_text, short_text)
    ]
    texts = dict(enumerate([*texts, *[generate_text(3, 200)] * 50]))
    result = remove_repeated_strings(documents(spark, texts), shard_bytes=3000)
    assert collect_by_id(result, "kept_bytes", "removed_spans") == brute_force(
        texts, 400
    )


def test_length_threshold_is_exact_at_end_of_long_text(spark):
    long_text, first, second = generate_text(1, 400_000), *(
        generate_text(seed, 99).replace("é", "e") for seed in (2, 3)
    )
    texts = [
        f"{long_text}<{first[:400]}>{second[:399]}",
        f"[{first[:400]}]",
        second[:399],
    ]
    result = collect_by_id(remove_repeated_strings(documents(spark, texts)), "text")
    assert result == {0: f"{long_text}<>{second[:399]}", 1: "[]", 2: second[:399]}


def test_duplicates_at_chunk_boundaries_are_found_once(spark):
    long_text = generate_text(1, 150_000).replace("é", "e")
    starts = [CHUNK_BYTES - 1, 2 * CHUNK_BYTES, 3 * CHUNK_BYTES - 200]
    texts = [long_text, *(long_text[start : start + 400] for start in starts)]
    spans = collect_by_id(
        remove_repeated_strings(documents(spark, texts)), "removed_spans"
    )
    assert spans[0] == [(start, start + 400) for start in starts]


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result = collect_by_id(
        remove_repeated_strings(documents(spark, ["abcé", "abcè"]), 4),
        "kept_bytes",
        "text",
    )
    assert result == {0: (b"\xa9", "�"), 1: (b"\xa8", "�")}


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = {}
    for doc_id, (kept_bytes, spans) in brute_force(sample_texts, 400).items():
        n_bytes = len(sample_texts[doc_id].encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    result = jobs.suffix_array_dedup(spark, sample_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
