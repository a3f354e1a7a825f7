import math

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.embedding_dedup import find_near_duplicate_vectors
from orderloom.llm.frames import create_local_df
from tests.llm.corpora import collect_by_id, find_component_roots


def run_dedup(spark, rows, element_type="double", **options):
    vectors_df = create_local_df(
        spark, list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )
    name_conflict_df = vectors_df.selectExpr(
        "*", "1 AS leader", "'x' AS n_links", "NULL AS kept"
    )
    return collect_by_id(
        find_near_duplicate_vectors(name_conflict_df, **options),
        "n_links",
        "component_id",
        "kept",
    )


def brute_force(matrix: np.ndarray) -> dict[int, tuple[int, int, bool]]:
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_component_roots(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    }


@pytest.mark.parametrize(
    ("dimensions", "decay", "tile_bytes"),
    [(48, 1, 4 << 20), (48, 0.85, 40_000), (2, 1, 2000)],
)
def test_clusters_near_threshold_match_brute_force(
    spark, nothing_is_small, dimensions, decay, tile_bytes
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(200, dimensions))[
        rng.choice(200, 1200, p=[0.303] + [0.697 / 199] * 199)
    ]
    points = (centroids + 0.35 * rng.normal(size=centroids.shape)) * decay ** np.arange(
        dimensions
    )
    matrix = np.concatenate(
        [points * rng.uniform(0.1, 9, (1200, 1)), points[[5] * 300 + [6, 6, 7]]]
    ).astype(np.float32)
    assert run_dedup(
        spark, enumerate(matrix.tolist()), "float", tile_bytes=tile_bytes
    ) == brute_force(matrix)


def test_threshold_comparison_uses_double_precision(spark):
    above, below = (
        [cosine, sign * math.sqrt(1 - cosine**2)]
        for cosine, sign in ((0.9 + 1e-12, 1), (0.9 - 1e-12, -1))
    )
    assert run_dedup(spark, enumerate([[1.0, 0.0], above, below])) == {
        0: (1, 0, True),
        1: (1, 0, False),
        2: (0, 2, True),
    }


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = {
        20: [1e300, 1e300],
        21: [1e-310, 1e-310],
        22: [1.0, 1.0, 0.0],
        23: [2.0, 2.0, -0.0],
        24: [-1.0, -1.0],
    }
    rows = [
        *enumerate(invalid),
        *valid.items(),
        (24, [-1.0, -1.0]),
        (20, None),
        (None, [1.0, 1.0]),
    ]
    expected = {
        20: (1, 20, True),
        21: (1, 20, False),
        22: (1, 22, True),
        23: (1, 22, False),
        24: (0, 24, True),
    }
    assert (
        run_dedup(spark, rows)
        == {vec_id: (0, vec_id, True) for vec_id in range(len(invalid))} | expected
    )


def test_empty_table_returns_no_rows(spark):
    assert run_dedup(spark, []) == {}


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = (
        jobs.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    result = collect_by_id(
        jobs.embedding_near_dedup(spark, sample_dir), "n_links", "component_id", "kept"
    )
    assert result == brute_force(np.array([row.embedding for row in vectors]))
