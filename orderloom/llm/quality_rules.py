"""Reject junk documents with a cascade of rules that stops at the first rejection.

A sample shows what each rule costs and which documents it rejects. The rules then run in the order of rejections
per second, each only on the documents that the earlier ones let through. The order changes the work and the
reason given, never the verdict. Nothing is shuffled but the sample's totals.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from orderloom.llm.frames import select_id_and_text, map_slices, iter_slices, text_bytes
from orderloom.llm.quality_measures import (
    n_capital_words,
    n_dup_lines,
    n_letter_words,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_top_word,
    n_words,
    word_chars,
)
from orderloom.llm.texts import Texts

Measure = Callable[[Texts], np.ndarray]

SAMPLE_DOCS = 2000


class Measured:
    """A batch of texts that takes each measure on first use: ``measured(n_words)``."""

    def __init__(
        self, column: pa.Array, known: dict[Measure, np.ndarray] | None = None
    ):
        self.texts = Texts(column)
        self._known = known or {}

    def __call__(self, measure: Measure) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = measure(self.texts)
        return self._known[measure]

    def only(self, flags: np.ndarray) -> Measured:
        known = {measure: values[flags] for measure, values in self._known.items()}
        return Measured(self.texts.column.filter(flags), known)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measured], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU time per document, and the share it rejects of those that reach it in the cascade."""

    rule: Rule
    seconds: float
    selectivity: float


# Rules for prose in scripts that separate words by spaces, after Rae et al., "Scaling language models" (2021).
PROSE_RULES = (
    Rule("too_short", lambda of: of(n_words) < 20),
    Rule("repeated_phrases", lambda of: 100 * of(n_repeat_words) > 30 * of(n_words)),
    Rule(
        "repeated_lines",
        lambda of: (of(n_dup_lines) > 2) & (100 * of(n_dup_lines) > 30 * of(n_lines)),
    ),
    Rule("one_word_dominates", lambda of: 100 * of(n_top_word) > 30 * of(n_words)),
    Rule("many_symbols", lambda of: 100 * of(n_symbols) > 20 * of(n_words)),
    Rule("few_letters", lambda of: 100 * of(n_letter_words) < 70 * of(n_words)),
    Rule("shouting", lambda of: 100 * of(n_capital_words) > 50 * of(n_words)),
    Rule(
        "odd_word_length",
        lambda of: (of(word_chars) < 3 * of(n_words))
        | (of(word_chars) > 12 * of(n_words)),
    ),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[Measure] = (),
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """``doc_id``, a bigint column per measure in ``report``, ``kept``, and the rule it was ``rejected_by``.

    A document that breaks several rules names the first in the cascade, which may differ between runs because
    costs are timed. Each row is judged on its own, whole text, so null ids and repeated rows pass through as they
    are. A null text counts as empty. Other columns are ignored, and an empty table gives an empty result.
    """
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules, sample_docs)]

    def judge(batch: pa.RecordBatch) -> list:
        measured = Measured(batch["text"])
        reported = [measured(measure) for measure in report]
        reasons = _first_rejections(cascade, measured)
        return [batch["doc_id"], *reported, reasons.is_null(), reasons]

    measures = "".join(f"{measure.__name__} bigint, " for measure in report)
    return map_slices(
        select_id_and_text(docs),
        judge,
        f"doc_id bigint, {measures}kept boolean, rejected_by string",
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_docs: int = SAMPLE_DOCS
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules, sample_docs)]

    def passes(texts: pa.Array) -> pa.Array:
        parts = iter_slices(text_bytes(pa.record_batch({"text": texts})))
        return pa.concat_arrays(
            [
                _first_rejections(cascade, Measured(texts[part])).is_null()
                for part in parts
            ]
        )

    return docs.filter(arrow_udf(passes, "boolean")(col("text").cast("string")))


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_docs: int = SAMPLE_DOCS
) -> list[RuleEstimate]:
    """The rules in running order, estimated on about ``sample_docs`` documents drawn from the whole table.

    The next rule is always the one with the most rejections per cost among the sampled documents still left, so a
    rule that only repeats an earlier one's rejections moves to the end.
    """
    sample = (
        select_id_and_text(docs)
        .select("text")
        .sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
    )
    trials = map_slices(
        sample,
        partial(_try_all, rules),
        "rejected array<boolean>, seconds array<double>",
    )
    times = array(*[F.sum(col("seconds")[index]) for index in range(len(rules))])
    outcomes = (
        trials.groupBy("rejected")
        .agg(count("*").alias("docs"), times.alias("seconds"))
        .collect()
    )

    sampled = max(sum(outcome.docs for outcome in outcomes), 1)
    costs = {
        index: max(sum(row.seconds[index] for row in outcomes) / sampled, 1e-9)
        for index in range(len(rules))
    }
    cascade = []
    while costs:
        rejections = {
            index: sum(row.docs for row in outcomes if row.rejected[index])
            for index in costs
        }
        best = max(
            costs, key=lambda index: (rejections[index] / costs[index], -costs[index])
        )
        reaching = max(sum(row.docs for row in outcomes), 1)
        cascade.append(
            RuleEstimate(rules[best], costs.pop(best), rejections[best] / reaching)
        )
        outcomes = [row for row in outcomes if not row.rejected[best]]
    return cascade


def _try_all(rules: Sequence[Rule], batch: pa.RecordBatch) -> list:
    """Run every rule on every document, each from scratch so that it bears its own costs."""
    rejected = np.zeros((len(batch), len(rules)), bool)
    seconds = []
    for index, rule in enumerate(rules):
        began = time.thread_time()
        rejected[:, index] = rule.rejects(Measured(batch["text"]))
        seconds.append((time.thread_time() - began) / len(batch))
    return [rejected.tolist(), [seconds] * len(batch)]


def _first_rejections(cascade: Sequence[Rule], measured: Measured) -> pa.Array:
    reasons = np.full(len(measured.texts), None, object)
    left = np.arange(len(reasons))
    for rule in cascade:
        if len(left) and (rejected := rule.rejects(measured)).any():
            reasons[left[rejected]] = rule.name
            left = left[~rejected]
            measured = measured.only(~rejected)
    return pa.array(reasons, pa.string())
