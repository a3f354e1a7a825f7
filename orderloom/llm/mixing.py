"""Mix sources to target weights when a document may belong to several of them.

Word counts are aggregated by pattern, the set of sources a document belongs to. A minimum-cost flow over those totals
allocates words from each pattern to each source (``quota_flow``). Whole documents are then sampled from each pattern
in a seeded order: the required number of full passes, one partial pass, and the single swap that best closes the gap.

Texts are never shuffled, and all collected or broadcast data has one row per pattern.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderloom.llm.frames import (
    Materializer,
    intermediate_tables,
    deduplicate_by_id,
    create_local_df,
)
from orderloom.llm.quota_flow import compute_capped_targets, solve_min_cost_flow
from orderloom.llm.texts import WORD_PATTERN, word_count
from orderloom.operators.running import RunningAggregate, with_running_aggregates
from orderloom.workspace import materialize

Weights = Mapping[str | None, float]

MAX_REPEATS = 3
MAX_PATTERNS = 200_000

# A pattern's partial pass selects the documents before ``next`` in the seeded order, inverted for ids in ``flipped``.
COPY_COUNT_EXPR = "passes + CAST(((draw, doc_id) < next) != coalesce(array_contains(flipped, doc_id), false) AS int)"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan produced by ``plan_mix``.

    ``quotas`` has ``source``, ``source_size``, ``target`` and the allocated word count (``routed``), which is below
    the target only when sources compete for the same documents. ``documents`` has ``doc_id``, ``sources``, ``size`` in
    words, the number of sampled ``copies``, and the source each copy is attributed to (``credited``).
    ``rules`` has one row per pattern, from which ``apply_mix`` derives the same copy counts without a shuffle.
    """

    quotas: DataFrame
    documents: DataFrame
    rules: DataFrame
    seed: int


def cyclic_weights(*weights: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns ``weights`` round-robin to the sources, given in code point order, null last."""
    return lambda sources: dict(zip(sources, itertools.cycle(weights)))


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    total_words: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Compute each document's copy count so that ``total_words`` is split across the sources by weight.

    ``source`` is a name or an array of names. ``weights`` may be a function of the sorted names; a source without a
    weight is allocated no words. The total defaults to the corpus size. Each document is sampled at most
    ``max_repeats`` times. Sampling is deterministic and depends only on ids, sizes and ``seed``. The flow is solved on
    the driver with one row per pattern; exceeding ``max_patterns`` raises ``ValueError``.

    Null is treated as a regular source, and null or empty arrays map to it. Null and wordless texts have size 0 and
    are never sampled; long texts are counted in full. Rows with a null id are dropped, and rows with the same id are
    deduplicated by keeping the greatest text. Other columns are ignored, and empty input produces an empty mix.
    """
    if max_repeats < 1 or (total_words or 0) < 0:
        raise ValueError(
            "max_repeats must be at least 1, and total_words can't be negative"
        )
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    with intermediate_tables(spark) as store:
        doc_sizes = store(
            docs.select(
                *_sampling_columns(docs, seed), word_count("text").alias("size")
            )
        )
        pattern_totals = (
            doc_sizes.groupBy("sources").agg(F.sum("size")).take(max_patterns + 1)
        )
        if len(pattern_totals) > max_patterns:
            raise ValueError(
                f"the documents have more than {max_patterns} different sets of sources"
            )
        patterns = sorted(
            pattern_totals,
            key=lambda row: [_nulls_last_key(source) for source in row.sources],
        )

        source_sizes: Counter[str | None] = Counter()
        for sources, size in patterns:
            source_sizes.update(dict.fromkeys(sources, size))
        source_names = sorted(source_sizes, key=_nulls_last_key)
        word_budget = (
            sum(size for _, size in patterns) if total_words is None else total_words
        )
        targets = compute_capped_targets(
            source_sizes,
            weights(source_names) if callable(weights) else weights,
            word_budget,
            max_repeats,
        )
        flows = solve_min_cost_flow(
            patterns, {name: round(targets[name]) for name in source_names}, max_repeats
        )

        allocated_words: Counter[str | None] = Counter()
        for flow in flows:
            allocated_words.update(flow)
        quotas = [
            (name, source_sizes[name], targets[name], allocated_words[name])
            for name in source_names
        ]
        quotas = create_local_df(
            spark,
            quotas,
            "source string, source_size bigint, target double, routed bigint",
        )
        allocations = _build_pattern_allocations(spark, patterns, flows)
        doc_offsets = materialize(_with_cumulative_words(doc_sizes, allocations))
        rules = materialize(_build_selection_rules(doc_offsets, allocations, store))
    return MixPlan(
        quotas, _attribute_copies_to_sources(doc_offsets, rules), rules, seed
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each document by its copy count, preserving all columns. ``docs`` must be the input used for the plan."""
    docs = deduplicate_by_id(docs).filter(col("text").rlike(WORD_PATTERN))
    docs_with_rules = docs.select(
        *_sampling_columns(docs, plan.seed), struct("*").alias("row")
    ).join(broadcast(plan.rules), "sources")
    return docs_with_rules.selectExpr(
        "row", f"explode(array_repeat(0, {COPY_COUNT_EXPR}))"
    ).select("row.*")


def _nulls_last_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _sampling_columns(docs: DataFrame, seed: int) -> list[Column]:
    """Return columns for the document id, its pattern (``sources``) and its seeded sort key (``draw``)."""
    source_names = (
        col("source")
        if isinstance(docs.schema["source"].dataType, ArrayType)
        else array("source")
    )
    source_names = when(
        F.size(source_names) > 0, source_names.cast("array<string>")
    ).otherwise(array(lit(None).cast("string")))
    pattern = sort_array(array_distinct(source_names))
    return [
        col("doc_id"),
        pattern.alias("sources"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    ]


def _build_pattern_allocations(
    spark: SparkSession, patterns: Sequence, flows: Sequence[Mapping[str | None, int]]
) -> DataFrame:
    """Return each pattern's full ``passes``, remaining words (``rest``) and cumulative source allocations (``ends``)."""
    rows = []
    for pattern_id, ((sources, size), flow) in enumerate(zip(patterns, flows)):
        passes, remainder = divmod(sum(flow.values()), size or 1)
        rows.append(
            (
                pattern_id,
                sources,
                size,
                passes,
                remainder,
                list(flow),
                list(itertools.accumulate(flow.values())),
            )
        )
    columns = "passes int, rest bigint, takers array<string>, ends array<bigint>"
    return create_local_df(
        spark,
        rows,
        f"pattern int, sources array<string>, pattern_size bigint, {columns}",
    )


def _with_cumulative_words(doc_sizes: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add each document's word offset within its pattern (``before``) and whether it ``fits`` in the partial pass."""
    with_allocations = doc_sizes.join(broadcast(allocations), "sources").select(
        "doc_id", "size", "draw", "pattern", "rest"
    )
    doc_offsets = with_running_aggregates(
        with_allocations,
        ["pattern"],
        ["draw", "doc_id"],
        before=RunningAggregate.sum(col("size")),
    )
    return doc_offsets.fillna(0, "before").withColumn(
        "fits", expr("before + size <= rest")
    )


def _build_selection_rules(
    doc_offsets: DataFrame, allocations: DataFrame, store: Materializer
) -> DataFrame:
    """Build rules that narrow each partial pass's gap by adding a document or swapping one for the first unselected."""
    gaps = store(
        doc_offsets.filter("before <= rest AND NOT fits").selectExpr(
            "pattern",
            "rest - before AS gap",
            "struct(draw, doc_id) AS next",
            "size AS next_size",
        )
    )
    adjustments = doc_offsets.join(broadcast(gaps), "pattern").selectExpr(
        "*",
        "abs(gap - IF(fits, next_size - size, size)) AS miss",
        "IF(fits, array(doc_id, next.doc_id), array(doc_id)) AS flipped",
    )
    best_adjustments = (
        adjustments.filter("miss < gap")
        .groupBy("pattern")
        .agg(expr("min_by(flipped, (miss, draw)) AS flipped"))
    )
    return (
        allocations.drop("rest")
        .join(broadcast(gaps), "pattern", "left")
        .join(broadcast(best_adjustments), "pattern", "left")
    )


def _attribute_copies_to_sources(doc_offsets: DataFrame, rules: DataFrame) -> DataFrame:
    """Attribute each copy to the source whose word range contains the copy's midpoint in the concatenated passes."""
    copy_counts = doc_offsets.join(broadcast(rules), "pattern").selectExpr(
        "*", f"IF(size = 0, 0, {COPY_COUNT_EXPR}) AS copies"
    )
    midpoint_expr = "pass * pattern_size + before + size DIV 2"
    source_expr = f"takers[least(size(filter(ends, end -> end <= {midpoint_expr})), size(ends) - 1)]"
    return copy_counts.selectExpr(
        "doc_id",
        "sources",
        "size",
        "copies",
        f"transform(array_repeat(0, copies), (_, pass) -> {source_expr}) AS credited",
    )
