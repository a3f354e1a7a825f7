import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import jobs
from orderloom.llm.frames import create_local_df
from orderloom.llm.mixing import apply_mix, plan_mix, cyclic_weights
from orderloom.llm.quota_flow import (
    STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tests.llm.corpora import collect_by_id, split_words


def test_redistributes_excess_until_no_target_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.sampled_from(["a", "b", "c", "ab", "bc", "ac"]),
        st.integers(0, 2),
        max_size=3,
    ),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 4))),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    def score_flow(flow):
        used, filled = Counter(), Counter()
        for (pattern, source), n_words in flow.items():
            used[pattern] += n_words
            filled[source] += n_words
        if any(used[key] > 2 * sizes[key] for key in used) or any(
            filled[key] > quotas[key] for key in filled
        ):
            return (-1, 0)
        unit_costs = [
            -(-STEPS_PER_PASS * word_no // sizes[key])
            for key in used
            for word_no in range(1, used[key] + 1)
        ]
        return (len(unit_costs), -sum(unit_costs))

    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    flow_ranges = [
        range(min(2 * sizes[pattern], quotas[source]) + 1) for pattern, source in arcs
    ]
    best_score = max(
        score_flow(dict(zip(arcs, arc_flows)))
        for arc_flows in itertools.product(*flow_ranges)
    )
    allocations = dict(zip(sizes, solve_min_cost_flow(list(sizes.items()), quotas, 2)))
    assert (
        score_flow(
            {
                (pattern, source): allocations[pattern].get(source, 0)
                for pattern, source in arcs
            }
        )
        == best_score
    )


def test_allocates_shared_documents_to_avoid_oversampling(spark, nothing_is_small):
    sources = (
        [["web"]] * 600
        + [["web", "wiki"], ["wiki", "web", "wiki"]] * 100
        + [["wiki"]] * 100
    )
    rows = [(doc_id, "w " * 10, names) for doc_id, names in enumerate(sources)]
    df = create_local_df(
        spark, rows, "doc_id bigint, text string, source array<string>"
    )
    mix = plan_mix(df, {"web": 1, "wiki": 1}, total_words=6000)
    assert sorted(mix.quotas.collect()) == [
        ("web", 8000, 3000, 3000),
        ("wiki", 3000, 3000, 3000),
    ]
    allocations = Counter(
        (*row.sources, "for", *row.credited)
        for row in mix.documents.filter("copies > 0").collect()
    )
    assert allocations == {
        ("web", "for", "web"): 300,
        ("web", "wiki", "for", "wiki"): 200,
        ("wiki", "for", "wiki"): 100,
    }


def test_splits_shared_document_copies_by_source_weight(spark):
    rows = [(doc_id, "w w", ["a", "b"]) for doc_id in range(50)]
    df = create_local_df(spark, rows, "doc_id int, text string, source array<string>")
    credited_sources = collect_by_id(
        plan_mix(df, {"a": 1, "b": 4}, total_words=250).documents, "credited"
    )
    assert Counter(itertools.chain(*credited_sources.values())) == {"a": 25, "b": 100}


def test_sampling_depends_on_seed_not_partitioning(spark, nothing_is_small):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice(["hot", "hot", "é", "Z", None]))
        for doc_id in range(600)
    ]
    rows += [(600, None, "Z"), (601, " ", "void")]
    df = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    weights = cyclic_weights(5, 2, 1)
    mix = plan_mix(df, weights)
    repartitioned = plan_mix(df.repartition(7), weights)
    reseeded = plan_mix(df, weights, seed=1)
    copies = collect_by_id(mix.documents, "copies")
    assert (
        copies
        == collect_by_id(repartitioned.documents, "copies")
        != collect_by_id(reseeded.documents, "copies")
    )
    assert copies[600] == copies[601] == 0
    assert Counter(row.doc_id for row in apply_mix(df, mix).collect()) == Counter(
        copies
    )
    targets = collect_by_id(mix.quotas, "target")
    assert [
        targets[name] / targets["hot"] for name in ("Z", "void", "é", None)
    ] == pytest.approx([2.5, 0, 2.5, 1])


def test_job_meets_targets_within_tolerance_using_whole_documents(
    spark, sample_dir, sample_texts
):
    rows = jobs.source_mixing(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        key: len(split_words(text)) for key, text in sample_texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.03
        )
