"""Cluster near-duplicate vectors by exact cosine similarity, using tiled comparisons with PCA-based pruning.

Unit vectors are rotated so that the leading dimensions carry the most energy. The remaining dimensions can add at
most the product of the two suffix norms to a partial dot product, so a comparison exits early once that upper bound
falls below the threshold. Vectors are range-partitioned into tiles on the first principal component, and tile pairs
that are too far apart on it are pruned.

Vector pairs are never materialized as rows: each tile pair emits only link counts and a spanning forest. On data
without dominant components few tile pairs are pruned, so the cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from orderloom.llm.arrays import counts_to_offsets, union_edges
from orderloom.llm.frames import (
    Materializer,
    intermediate_tables,
    map_slices,
    deduplicate_by_id,
)
from orderloom.operators.graphs import find_connected_components
from orderloom.operators.joins import salted_join
from orderloom.workspace import create_empty_df, materialize

THRESHOLD = 0.9
TILE_BYTES = 4 << 20
BLOCK_ROWS = 512
HISTOGRAM_BINS = 1024
# Bounds are computed in single precision; this is a conservative estimate of their rounding error per dimension.
TOLERANCE_PER_DIMENSION = 1e-6
TILE_LINKS_SCHEMA = "leader bigint, n_links bigint, root bigint"

VALID_EMBEDDING_EXPR = """coalesce(
    exists(embedding, x -> x != 0) AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')), false
)"""


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` per vector.

    Two rows are linked if the cosine similarity of their ``embedding`` arrays, in double precision, is at least
    ``threshold``. ``tile_bytes`` affects performance only.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links, and vectors of
    different lengths are never linked. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the greatest vector. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vectors = deduplicate_by_id(
        vectors.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding"),
        "vec_id",
        "embedding",
    )
    valid_df = vectors.filter(VALID_EMBEDDING_EXPR)
    with intermediate_tables(vectors.sparkSession) as store:
        distinct_df = store(
            valid_df.groupBy("embedding").agg(
                F.min("vec_id").alias("leader"), F.count("*").alias("copies")
            )
        )
        tile_links = create_empty_df(vectors.sparkSession, TILE_LINKS_SCHEMA)
        for n_dims, _ in (
            distinct_df.groupBy(size("embedding")).count().filter("count > 1").collect()
        ):
            same_dim_df = distinct_df.filter(size("embedding") == n_dims)
            basis = _PcaBasis.fit(same_dim_df, n_dims, threshold)
            pairs = _candidate_tile_pairs(
                same_dim_df, basis, max(tile_bytes // (8 * n_dims), 1), store
            )
            tile_links = tile_links.union(
                map_slices(
                    pairs,
                    partial(_link_tiles, basis),
                    TILE_LINKS_SCHEMA,
                    _unit_row_sizes,
                    max_bytes=1,
                )
            )
        tile_links = store(tile_links)

        degrees = tile_links.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
        components = find_connected_components(
            tile_links.select("leader", "root")
        ).selectExpr("node AS leader", "group_id")
        assignments = (
            distinct_df.join(degrees, "leader", "left")
            .join(components, "leader", "left")
            .selectExpr(
                "embedding",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
                "coalesce(group_id, leader) AS component_id",
            )
        )
        linked_df = salted_join(
            valid_df,
            store(assignments.filter("n_links > 0")),
            "embedding",
            "inner",
            spread_by="vec_id",
        )
        linked_df = materialize(linked_df.drop("embedding"))
    return (
        vectors.join(linked_df, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


@dataclass(frozen=True)
class _PcaBasis:
    """The principal axes as columns, and the dimensions at which a comparison checks for an early exit."""

    axes: np.ndarray
    stops: tuple[int, ...]
    threshold: float

    @staticmethod
    def fit(vectors: DataFrame, n_dims: int, threshold: float) -> _PcaBasis:
        """Fit PCA on the second moments of the unit vectors. Centering is skipped because it would change cosines."""

        def compute_partial_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            normalized = (
                _normalize_rows(_to_scaled_matrix(batch["embedding"]))
                for batch in batches
            )
            if not np.isscalar(
                moments := sum(matrix.T @ matrix for matrix in normalized)
            ):
                yield pa.record_batch(
                    {"cell": np.arange(moments.size), "moment": moments.ravel()}
                )

        partial_moments = vectors.select("embedding").mapInArrow(
            compute_partial_moments, "cell bigint, moment double"
        )
        sums = (
            partial_moments.groupBy("cell")
            .agg(F.sum("moment").alias("moment"))
            .toArrow()
            .sort_by("cell")
        )
        eigenvalues, axes = np.linalg.eigh(
            sums["moment"].to_numpy().reshape(n_dims, n_dims)
        )
        # Pruning of unrelated vectors starts once the leading dimensions hold a few times 1 - threshold of the energy.
        energy_ratios = 1 - threshold ** np.array([5, 8, 14])
        stops = (
            np.searchsorted(
                np.cumsum(eigenvalues[::-1]) / eigenvalues.sum(), energy_ratios
            )
            + 1
        )
        return _PcaBasis(
            axes[:, ::-1],
            tuple(sorted({*np.minimum(stops, n_dims).tolist()})),
            threshold,
        )

    @property
    def lowest_bound(self) -> float:
        return self.threshold - TOLERANCE_PER_DIMENSION * (len(self.axes) + 8)


def _candidate_tile_pairs(
    vectors: DataFrame, basis: _PcaBasis, tile_rows: int, store: Materializer
) -> DataFrame:
    """Return the tile pairs, including self-pairs, that are close enough on the first component to contain a link."""

    def assign_bins(batch: pa.RecordBatch) -> list:
        projections = (
            _normalize_rows(_to_scaled_matrix(batch["embedding"])) @ basis.axes[:, 0]
        )
        return [
            *batch.columns,
            np.clip(
                (projections + 1) / 2 * HISTOGRAM_BINS, 0, HISTOGRAM_BINS - 1
            ).astype(np.int32),
        ]

    binned_df = store(
        map_slices(
            vectors,
            assign_bins,
            f"{vectors.schema.toDDL()}, bin int",
            _unit_row_sizes,
            tile_rows,
        )
    )
    counts = np.zeros(HISTOGRAM_BINS, np.int64)
    for bin_index, count in binned_df.groupBy("bin").count().collect():
        counts[bin_index] = count
    bin_offsets = (
        f"array({', '.join(f'{offset}L' for offset in counts_to_offsets(counts))})"
    )
    rank = f"{bin_offsets}[bin] + pmod(xxhash64(leader), {bin_offsets}[bin + 1] - {bin_offsets}[bin])"
    # Linked unit vectors are at most this many bins apart along any axis.
    max_bin_distance = math.ceil(
        math.sqrt(2 - 2 * basis.lowest_bound) / 2 * HISTOGRAM_BINS
    )
    last_tile = f"({bin_offsets}[least(max(bin) + {max_bin_distance + 1}, {HISTOGRAM_BINS})] - 1) DIV {tile_rows}"
    tiles = store(
        binned_df.groupBy(expr(f"({rank}) DIV {tile_rows} AS tile")).agg(
            expr("collect_list(struct(leader, copies, embedding)) AS members"),
            expr(f"{last_tile} AS last"),
        )
    )
    candidates = tiles.selectExpr(
        "tile", "members", "explode(sequence(tile, last)) AS partner"
    )
    pairs = candidates.join(
        tiles.selectExpr("tile AS partner", "members AS others"), "partner"
    )
    return pairs.selectExpr("members", "others", "tile = partner AS same_tile")


class _Tile:
    def __init__(self, members: pa.StructArray, basis: _PcaBasis):
        self.ids = members.field("leader").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.vectors = _to_scaled_matrix(members.field("embedding"))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.rotated = (self.vectors @ basis.axes / self.norms[:, None]).astype(
            np.float32
        )
        self.suffix_norms = {
            stop: np.linalg.norm(self.rotated[:, stop:], axis=1) for stop in basis.stops
        }

    def blocks(self) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(self.ids)), math.ceil(len(self.ids) / BLOCK_ROWS)
        )


def _link_tiles(basis: _PcaBasis, pair: pa.RecordBatch) -> list:
    """Return the id, linked row count and union-find root of each vector that has a link within this tile pair."""
    left = _Tile(pair["members"].flatten(), basis)
    same_tile = pair["same_tile"][0].as_py()
    right = left if same_tile else _Tile(pair["others"].flatten(), basis)
    ids, right_offset = (
        (left.ids, 0)
        if same_tile
        else (np.concatenate([left.ids, right.ids]), len(left.ids))
    )
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for rows, columns in itertools.product(left.blocks(), right.blocks()):
        if same_tile and columns[0] < rows[0]:
            continue
        rows, columns = _find_block_links(basis, left, rows, right, columns)
        if same_tile:
            rows, columns = rows[rows < columns], columns[rows < columns]
        np.add.at(degrees, rows, right.copies[columns])
        np.add.at(degrees, columns + right_offset, left.copies[rows])
        union_edges(roots, rows, columns + right_offset)
    return [ids[degrees > 0], degrees[degrees > 0], ids[roots[degrees > 0]]]


def _find_block_links(
    basis: _PcaBasis, left: _Tile, rows: np.ndarray, right: _Tile, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find links by accumulating dot products in stages, pruning rows and columns that cannot reach the threshold."""
    products = np.float32(0)
    for start, stop in itertools.pairwise((0, *basis.stops)):
        products = (
            products
            + left.rotated[rows, start:stop] @ right.rotated[columns, start:stop].T
        )
        upper_bounds = np.outer(
            left.suffix_norms[stop][rows], right.suffix_norms[stop][columns]
        )
        upper_bounds += products
        is_candidate = upper_bounds >= basis.lowest_bound
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        products = products[row_mask][:, column_mask]
        if not len(rows):
            return rows, columns
    cosines = (
        left.vectors[rows]
        @ right.vectors[columns].T
        / np.outer(left.norms[rows], right.norms[columns])
    )
    linked_rows, linked_columns = np.nonzero(cosines >= basis.threshold)
    return rows[linked_rows], columns[linked_columns]


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squaring."""
    matrix = (
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _unit_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return np.ones(len(batch), np.int64)
