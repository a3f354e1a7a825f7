import random
from collections import Counter

import pytest

from orderloom.llm import jobs
from orderloom.llm.line_dedup import remove_repeated_lines, deduplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def brute_force(
    texts: dict[int, str | None],
    min_lines: int,
    min_bytes: int = 20,
    min_occurrences: int = 7,
) -> dict[int, str | None]:
    line_counts = Counter(
        line for text in texts.values() for line in (text or "").split("\n")
    )
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if split_words(line)
        ]
        for run_length in range(1, min_lines + 1):
            for start in range(len(nonblank_indices) - run_length + 1):
                run = nonblank_indices[start : start + run_length]
                content = tuple(lines[index] for index in run)
                is_long = len("".join(content).encode()) >= min_bytes
                is_frequent = (
                    run_length == 1 and line_counts[content[0]] >= min_occurrences
                )
                if content in seen and (
                    run_length == min_lines or is_long or is_frequent
                ):
                    removed.update(range(run[0], run[-1] + 1))
                seen.add(content)
        deduplicated[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return deduplicated


def test_removes_entire_repeated_run_and_keeps_first_occurrence(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\n\nc\nd\ne\ny", "a\nb\nz", "p\nq\nr\np\nq\nr"]
    result = collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "text", "removed_runs"
    )
    assert result == {
        0: (texts[0], []),
        1: ("x\ny", [(1, 6)]),
        2: (texts[2], []),
        3: ("p\nq\nr", [(3, 6)]),
    }


def test_finds_matches_beyond_first_document_with_same_fingerprint(spark):
    texts = [
        "a\n1\n2\nb\n3\n4\nc\n5\n6",
        "a\na\na\nb\nb\nb\nc\nc\nc",
        "a\nb\nc",
        "a\nb\nc",
    ]
    assert collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "text"
    ) == dict(enumerate([*texts[:3], ""]))


@pytest.mark.parametrize("min_lines", [1, 3, 6])
def test_random_and_edge_case_texts_match_brute_force(
    spark, nothing_is_small, min_lines
):
    rng = random.Random(min_lines)
    lines = [
        "a",
        "b",
        "é",
        "",
        " ",
        "a\r",
        "a line that is longer than the strings that are hashed side by side",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(150)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                "same\n" * 50_000,
                *["hot\nrun\nof\nlines\n"] * 100,
            ],
            start=-20,
        )
    )
    assert collect_by_id(
        remove_repeated_lines(documents(spark, texts), min_lines), "text"
    ) == brute_force(texts, min_lines)


@pytest.mark.parametrize(
    "rule", [(3, 10**6, 10**6), (6, 10**6, 10**6), (3, 20, 300), (6, 6, 10**6)]
)
def test_run_removal_matches_brute_force_when_not_masked_by_frequent_lines(
    spark, nothing_is_small, rule
):
    rng = random.Random(rule[0])
    lines = [
        "a",
        "b",
        "é",
        "",
        " ",
        "a\r",
        "a line that is longer than the strings that are hashed side by side",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(150)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                "same\n" * 50_000,
                *["hot\nrun\nof\nlines\n"] * 100,
            ],
            start=-20,
        )
    )
    assert collect_by_id(
        remove_repeated_lines(documents(spark, texts), *rule), "text"
    ) == brute_force(texts, *rule)


def test_keeps_only_first_occurrence_of_boilerplate_line(spark):
    # Synthetic pages with a shared footer.
    texts = [*(f"page {page_no}\nRead more" for page_no in range(6)), "Read more"]
    result = collect_by_id(remove_repeated_lines(documents(spark, texts)), "text")
    assert result == {
        0: texts[0],
        **{page_no: f"page {page_no}" for page_no in range(1, 6)},
        6: "",
    }


def test_keeps_only_first_occurrence_of_long_line(spark):
    passage = generate_text(1, 60)
    other = generate_text(2, 60)
    texts = [passage, f"before\n\n{passage}\nafter", f"{other}\nbetween\n{other}"]
    result = collect_by_id(
        remove_repeated_lines(documents(spark, texts)), "text", "removed_runs"
    )
    assert result == {
        0: (passage, []),
        1: ("before\n\nafter", [(2, 3)]),
        2: (f"{other}\nbetween", [(2, 3)]),
    }


def test_removes_repeated_short_lines_when_combined_length_meets_threshold(spark):
    texts = [
        "the first half\nthe other half",
        "x\nthe first half\n\nthe other half",
        "the other half",
    ]
    assert collect_by_id(remove_repeated_lines(documents(spark, texts)), "text") == {
        0: texts[0],
        1: "x",
        2: texts[2],
    }


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert (
        collect_by_id(jobs.line_dedup(spark, sample_dir), "text")
        == brute_force(sample_texts, 3)
        != sample_texts
    )


def test_drops_only_documents_emptied_by_deduplication(spark):
    deduplicated_df = deduplicate_lines(
        documents(spark, ["a\nb\nc", "a\nb\nc\n", None, " "])
    )
    assert collect_by_id(deduplicated_df, "text") == {0: "a\nb\nc", 2: None, 3: " "}
