import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import jobs, quality_measures
from orderloom.llm.quality_measures import n_symbols, n_words
from orderloom.llm.quality_rules import (
    Rule,
    judge_quality,
    plan_cascade,
    filter_by_quality,
)
from orderloom.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)

PIECES = [
    "a ",
    "a ",
    "a b ",
    "B ",
    "É",
    "é",
    "漢",
    "7",
    "#",
    "|",
    "\n",
    "\n",
    "\r",
    " ",
    "a a a a a a a a ",
]


def brute_force(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        ),
        "n_lines": len(lines),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_capital_words": sum(word.isupper() for word in words),
    }


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(PIECES), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_metrics_match_brute_force(texts):
    expected = [brute_force(text) for text in texts]
    for name in expected[0]:
        actual = getattr(quality_measures, name)(
            Texts(pa.array(["sliced off", *texts])[1:])
        )
        assert actual.tolist() == [counts[name] for counts in expected], name


def test_each_rule_rejects_its_low_quality_text_and_keeps_prose(spark):
    words = generate_text(1, 100).split()
    low_quality_texts = {
        "too_short": generate_text(1, 19),
        "repeated_phrases": " ".join(words[:25] * 2 + words[25:]),
        "repeated_lines": "\n".join(
            f"{generate_text(seed, 12)}\nread more" for seed in range(9)
        ),
        "one_word_dominates": " cheap ".join(words),
        "many_symbols": "$ ".join(words),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "odd_word_length": " ".join(word * 4 for word in words),
    }
    docs = documents(
        spark,
        [generate_text(2, 20), generate_text(3, 300_000), *low_quality_texts.values()],
    )
    assert collect_by_id(judge_quality(docs), "rejected_by") == dict(
        enumerate([None, None, *low_quality_texts])
    )
    assert collect_by_id(filter_by_quality(docs), "text").keys() == {0, 1}


def test_edge_case_texts_are_rejected(spark):
    result = collect_by_id(
        judge_quality(documents(spark, EDGE_CASE_TEXTS), report=[n_words]),
        "n_words",
        "kept",
    )
    assert result == {
        doc_id: (len(split_words(text)), False)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_cascade_orders_rules_by_marginal_rejections_per_unit_cost(spark):
    def with_cpu_cost(seconds, predicate):
        def slow_predicate(metrics):
            deadline = time.thread_time() + seconds
            while time.thread_time() < deadline:
                pass
            return predicate(metrics)

        return slow_predicate

    rules = [
        Rule("never", with_cpu_cost(0.001, lambda metrics: metrics(n_symbols) > 0)),
        Rule(
            "strong_but_slow", with_cpu_cost(0.3, lambda metrics: metrics(n_words) < 80)
        ),
        Rule(
            "covered_by_the_best",
            with_cpu_cost(0.03, lambda metrics: metrics(n_words) < 20),
        ),
        Rule("best", with_cpu_cost(0.03, lambda metrics: metrics(n_words) < 60)),
    ]
    cascade = plan_cascade(
        documents(spark, ["word " * count for count in range(100)]), rules
    )
    assert [(step.rule.name, step.selectivity) for step in cascade] == [
        ("best", 0.6),
        ("strong_but_slow", 0.5),
        ("never", 0),
        ("covered_by_the_best", 0),
    ]


def test_cascade_short_circuits_on_rejected_documents(spark):
    def raise_on_short_text(metrics):
        if (metrics(n_words) < 2).any():
            raise AssertionError("the cascade went on after a rejection")
        return np.zeros(len(metrics.texts), bool)

    rules = [
        Rule("short", lambda metrics: metrics(n_words) < 2),
        Rule("later", raise_on_short_text),
    ]
    assert collect_by_id(
        judge_quality(documents(spark, ["a", "a b"]), rules, sample_docs=0), "kept"
    ) == {0: False, 1: True}


def test_job_matches_brute_force_counts_and_quality_labels(
    spark, sample_dir, sample_texts
):
    result = jobs.quality_rules(spark, sample_dir)
    rows = result.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert (
            list(row[1:6]) == list(brute_force(sample_texts[row.doc_id]).values())[:5]
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.99
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 0 and not row.base_failed])
        < 0.05
    )
