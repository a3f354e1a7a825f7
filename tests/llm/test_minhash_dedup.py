import itertools
import re
from collections import defaultdict

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.hyperminhash import (
    DENSIFIED_FLAG,
    estimated_jaccard,
    expected_collisions,
    build_sketches,
)
from orderloom.llm.minhash_dedup import near_duplicate_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    find_component_roots,
    split_words,
)


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = find_component_roots(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def collect_dedup_results(df):
    return collect_by_id(df, "n_shingles", "component_id", "kept")


def random_hashes(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(0, 2**64, count, np.uint64)


def test_register_encodes_leading_zeros_and_mantissa_of_bucket_min_hash():
    min_hash = 7 << 56 | 0b0001_1011001110 << 42
    registers = build_sketches([np.array([min_hash, min_hash + 2**54], np.uint64)])[0]
    assert registers[7] == 3 << 10 | 0b1011001110
    assert (np.delete(registers, 7) >= DENSIFIED_FLAG).all()


@pytest.mark.parametrize(
    ("common", "own"), [(30, 5), (600, 100), (2000, 2000), (0, 5000)]
)
def test_jaccard_estimate_and_register_match_rate_are_unbiased(common, own):
    rng, trials = np.random.default_rng(common), 400
    shared = [random_hashes(rng, common) for _ in range(trials)]
    left, right = (
        build_sketches(
            [np.sort(np.append(part, random_hashes(rng, own))) for part in shared]
        )
        for _ in range(2)
    )
    sizes = np.full(trials, common + own)
    similarity = common / (common + 2 * own)
    estimate = estimated_jaccard(left, sizes, right, sizes).mean()
    assert estimate == pytest.approx(similarity, abs=0.004 if common else 1e-4)
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    rng = np.random.default_rng(0)
    sketches = build_sketches([np.sort(random_hashes(rng, 3000)) for _ in range(300)])
    mean_collisions = (sketches[:150, None] == sketches[150:]).sum(axis=2).mean()
    assert mean_collisions == pytest.approx(
        expected_collisions(np.array([3000]), np.array([3000]))[0], rel=0.1
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 200_000)
    at_threshold = [" ".join(words[:104]), " ".join(words[:79])]
    below_threshold = [" ".join(words[200:304]), " ".join(words[200:278])]
    chain = [
        " ".join(generate_text(3, 300).split()[start : start + 104])
        for start in range(0, 190, 12)
    ]
    short_texts = [
        "a b",
        "A\tb ",
        "a b c",
        "é",
        "É",
        "a b c d e f g",
        "a b c d e f g h",
        "x " * 9,
        "x " * 5,
    ]
    texts = dict(
        enumerate(
            [
                *at_threshold,
                *below_threshold,
                *chain,
                *short_texts,
                *EDGE_CASE_TEXTS * 2,
                long_text,
                replace_random_words(long_text, 1, 999),
            ]
        )
    )
    result = collect_dedup_results(near_duplicate_documents(documents(spark, texts)))
    assert result == brute_force(texts)
    assert [result[doc_id][1] for doc_id in (1, 3, 3 + len(chain))] == [0, 3, 4]


@pytest.mark.parametrize("tile_docs", [128, 16, 1])
def test_finds_all_duplicates_in_skewed_buckets(spark, nothing_is_small, tile_docs):
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    variants = [
        replace_random_words(original, seed, 1 + seed % 6) for seed in range(120)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 14 + seed % 40)}" for seed in range(100, 220)
    ]
    paired_texts = [
        f"{passage} {generate_text(seed // 2, 22)} {generate_text(-seed, 19)}"
        for seed in range(1000, 1060)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *shared_prefix_texts,
                *paired_texts,
                *[generate_text(3, 40)] * 150,
            ]
        )
    )
    assert collect_dedup_results(
        near_duplicate_documents(documents(spark, texts), tile_docs=tile_docs)
    ) == brute_force(texts)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_dedup_results(
        jobs.minhash_near_dedup(spark, sample_dir)
    ) == brute_force(sample_texts)
