import hashlib
import random

import pytest

from orderloom.llm import jobs
from orderloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def brute_force(texts: dict[int, str | None], width: int) -> dict[int, list[str]]:
    seen_windows, kept_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        kept_words[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
        seen_windows.update(windows)
    return kept_words


def test_merges_overlapping_windows_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d e", "x\n a  b c\td e y\nz", "p q r p q r", "A b c"]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, texts), 3),
        "n_words",
        "text",
        "removed_spans",
    )
    assert result == {
        0: (5, texts[0], []),
        1: (8, "x\n y\nz", [(1, 6)]),
        2: (6, texts[2], []),
        3: (3, texts[3], []),
    }


@pytest.mark.parametrize(
    ("width", "shape"), [(1, {}), (6, {}), (6, {"cell_bytes": 300, "fan_out": 4})]
)
def test_single_and_multi_stage_dedup_match_brute_force_on_random_words(
    spark, nothing_is_small, width, shape
):
    rng = random.Random(width)
    texts = [
        "".join(
            rng.choices(["a ", "b\n", "é\t ", "w" * 40 + " "], k=rng.randint(0, 40))
        )
        for _ in range(150)
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 300)]
    texts = dict(
        zip(
            ids,
            [*texts, *EDGE_CASE_TEXTS, *["one hot passage in many of the texts"] * 80],
        )
    )
    result = collect_by_id(
        remove_repeated_passages(documents(spark, texts), width, **shape), "text"
    )
    assert {
        doc_id: split_words(text) for doc_id, text in result.items()
    } == brute_force(texts, width)


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 600_000)
    texts = [passage, f"{long_text} {passage}", passage.rpartition(" ")[0], None]
    result = collect_by_id(remove_repeated_passages(documents(spark, texts)), "text")
    assert result == {0: passage, 1: f"{long_text} ", 2: texts[2], 3: None}


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    expected = {}
    for doc_id, kept_words in brute_force(sample_texts, 50).items():
        n_words = len(split_words(sample_texts[doc_id]))
        expected[doc_id] = (
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
    assert (
        collect_by_id(
            jobs.substring_dedup(spark, sample_dir),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )
