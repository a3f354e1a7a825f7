"""Graph algorithms that handle paths of any length in O(log n) iterations.

Each iteration is materialized to shared storage, which keeps query plans short and limits recomputation after
an executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize

# Once contraction leaves at most this many edges, a single task is faster than further iterations.
MAX_SINGLE_TASK_EDGES = 100_000


def find_connected_components(
    edges_df: DataFrame,
    max_single_task_edges: int = MAX_SINGLE_TASK_EDGES,
    is_reduced: bool = False,
) -> DataFrame:
    """Return ``node``, ``group_id`` (its component's smallest node) and ``group_size`` for each connected node.

    ``edges_df`` has two bigint columns; direction, duplicates, self-loops and nulls are ignored. Each iteration
    rehashes the nodes and merges each into the lowest-hashed node of its neighbourhood, which shrinks any graph by
    at least a quarter on average (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).

    Set ``is_reduced`` if the edges are a materialized, null-free table of spanning forests that tasks computed
    from a denser graph. That reduction replaces the first iteration.
    """
    edges_df = (
        edges_df.toDF("low", "high")
        if is_reduced
        else materialize(to_undirected_edges(edges_df))
    )
    leader_mappings = []
    while (
        not (leader_mappings or is_reduced) or edges_df.count() > max_single_task_edges
    ):
        leader_mappings.append(
            leaders_df := materialize(
                _elect_leaders(edges_df, seed=len(leader_mappings))
            )
        )
        edges_df = materialize(_contract_edges(edges_df, leaders_df))

    roots_df = _find_roots_in_single_task(edges_df)
    for leaders_df in reversed(leader_mappings):
        joined_df = salted_join(
            leaders_df,
            materialize(roots_df).toDF("leader", "root"),
            "leader",
            spread_by="node",
        )
        roots_df = joined_df.selectExpr("node", "coalesce(root, leader) AS root")
    roots_df = materialize(roots_df)
    components_df = roots_df.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(roots_df, components_df, "root", spread_by="node").drop("root")


def to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``low`` and ``high``, excluding self-loops."""
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    return pairs_df.selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    ).distinct()


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Return ``start``, ``end`` and ``hops`` for each node's chain; the last two are null if it enters a cycle.

    ``edges_df`` has two columns, a node and its successor, with no self-loops and at most one row per node.
    Uses pointer jumping, so the distance covered doubles with each iteration.
    """
    paths_df = materialize(
        edges_df.toDF("start", "end").selectExpr("*", "1L AS hops", "false AS arrived")
    )
    previous_count = None
    unresolved_count = paths_df.count()
    # Each iteration resolves at least the shortest finite chain; if none is resolved, the rest end in cycles.
    while unresolved_count and unresolved_count != previous_count:
        successors_df = paths_df.selectExpr(
            "start AS end", "struct(end, hops, arrived) AS onward"
        )
        extended_df = salted_join(
            paths_df.filter("NOT arrived"), successors_df, "end", spread_by="start"
        ).selectExpr(
            "start",
            "coalesce(onward.end, end) AS end",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.arrived, true) AS arrived",
        )
        paths_df = materialize(paths_df.filter("arrived").unionByName(extended_df))
        previous_count = unresolved_count
        unresolved_count = paths_df.filter("NOT arrived").count()
    return paths_df.selectExpr(
        "start", "IF(arrived, end, NULL) AS end", "IF(arrived, hops, NULL) AS hops"
    )


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    leader_expr = f"IF(xxhash64({seed}, low) < xxhash64({seed}, high), low, high)"
    candidates_df = edges_df.selectExpr(
        "explode(array(low, high)) AS node", f"{leader_expr} AS leader"
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    relabelled_df = edges_df
    for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
        labels_df = leaders_df.toDF(endpoint, f"{endpoint}_leader")
        relabelled_df = salted_join(
            relabelled_df,
            labels_df,
            endpoint,
            spread_by=other_endpoint,
            keys_from=edges_df,
        )
    return to_undirected_edges(relabelled_df.select("low_leader", "high_leader"))


def _find_roots_in_single_task(edges_df: DataFrame) -> DataFrame:
    """Run union-find in a single task. The caller must check that the edge count is small enough."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
                parents[find_root(high)] = find_root(low)
        nodes = list(parents)
        columns = [
            pa.array(values, pa.int64()) for values in (nodes, map(find_root, nodes))
        ]
        yield pa.record_batch(columns, names=["node", "root"])

    return edges_df.coalesce(1).mapInArrow(union_find, "node bigint, root bigint")
