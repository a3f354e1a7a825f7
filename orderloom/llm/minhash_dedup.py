"""Cluster near-duplicate documents using HyperMinHash LSH banding, similarity estimation and exact verification.

Documents with identical shingle sets are collapsed first. Any two remaining documents in the same LSH bucket are a
candidate pair, but a bucket may hold a third of the corpus, so pairs are compared only if they could change a group:

1. Compare each member with its bucket's hub, the member with the most neighbours across all its buckets. This is
   almost always enough for a cluster of copies.
2. If a hub's neighbours still span several groups, compare those outside the largest group with all neighbours in
   other groups. When there are very many of them, for example because of a common passage, first prune documents with
   too many unique shingles to match any other. This pruning is exact and has linear cost.

Both steps run on tiles of bounded size. Pairs are never materialized as rows: each tile emits only a spanning forest
of its matches.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from orderloom.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    union_edges,
)
from orderloom.llm.frames import (
    Materializer,
    split_by_key_filter,
    select_id_and_text,
    intermediate_tables,
    join_with_prefilter,
    map_slices,
    deduplicate_by_id,
)
from orderloom.llm.hyperminhash import (
    BUCKETS,
    estimated_jaccard,
    decode_registers,
    shingle_sets,
    build_sketches,
    count_used_buckets,
)
from orderloom.operators.graphs import find_connected_components
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialize

# Approximate documents per tile side. A side holds fewer if they have more than TYPICAL_SHINGLES shingles each.
TILE_DOCS, TYPICAL_SHINGLES = 128, 2000
# Once the documents outside a hub's largest group exceed this many tiles, counting their shingles is cheaper than
# estimating the similarity of all their pairs.
HOT_BUCKET_TILES = 32
# Skip exact verification when a pair's estimate is more than this many standard errors below the threshold.
STANDARD_ERRORS = 5
SKETCHES_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, registers binary"
TILE_ASSIGNMENTS_SCHEMA = (
    "hub bigint, i bigint, j bigint, asks boolean, doc_id bigint, group_id bigint"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    With five registers per band, the probability that a pair with similarity 0.75 shares no band is about one in a
    million. Use shorter bands for a lower threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    band_registers: int = 5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 1 <= self.band_registers <= BUCKETS
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        return BUCKETS // self.band_registers

    def is_reached(self, intersection, union):
        """Check the Jaccard threshold using integer arithmetic. Accepts scalars, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator

    def is_plausible(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ):
        """Return a mask of the pairs that could meet the threshold, based on their sketches and set sizes."""
        standard_error = np.sqrt(
            self.threshold * (1 - self.threshold) / count_used_buckets(left, right)
        )
        within_margin = (
            estimated_jaccard(left, left_sizes, right, right_sizes)
            >= self.threshold - STANDARD_ERRORS * standard_error
        )
        return within_margin & self.is_reached(
            np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
        )


def near_duplicate_documents(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_docs: int = TILE_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents match if the Jaccard similarity of their word shingles, with A-Z lowercased, meets the threshold.
    ``component_id`` is the smallest id in the connected component of matches. ``tile_docs`` only affects performance.

    A text with fewer words than a shingle yields one shingle; a null or wordless text yields none and matches nothing.
    Long texts are never truncated. Rows with a null id are dropped, and rows with the same id are deduplicated by
    keeping the greatest text. Other columns are ignored, and empty input produces an empty result.
    """
    return _classify_duplicates(
        deduplicate_by_id(select_id_and_text(docs)), likeness, tile_docs
    )


def remove_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_documents`` marks as ``kept``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize(
        _classify_duplicates(select_id_and_text(docs), likeness, TILE_DOCS)
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_with_prefilter(
        docs.select("doc_id", struct("*").alias("row")), duplicate_ids, "left_anti"
    ).select("row.*")


def _classify_duplicates(
    docs: DataFrame, likeness: SimilarityConfig, tile_docs: int
) -> DataFrame:
    def compute_sketches(batch: pa.RecordBatch) -> list:
        doc_shingles = shingle_sets(batch["text"], likeness.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles]
        return [
            batch["doc_id"],
            [len(shingles) for shingles in doc_shingles],
            digests,
            [row.tobytes() for row in build_sketches(doc_shingles)],
        ]

    with intermediate_tables(docs.sparkSession) as store:
        sketches = store(map_slices(docs, compute_sketches, SKETCHES_SCHEMA))
        representative = F.min(struct("doc_id", "n_shingles", "registers")).alias(
            "first"
        )
        by_digest = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative, count("*").alias("copies"))
        )
        distinct_sets = store(by_digest.select("digest", "copies", "first.*"))
        # If a single extra shingle would put a set below the threshold, it can only match exact duplicates.
        can_match = likeness.is_reached(col("n_shingles"), col("n_shingles") + 1)
        groups = _DuplicateClusterer(
            docs,
            distinct_sets.filter(can_match).drop("digest", "copies"),
            likeness,
            tile_docs,
            store,
        ).groups()
        digest_groups = distinct_sets.join(groups, "doc_id", "left").filter(
            "copies > 1 OR group_id IS NOT NULL"
        )
        digest_groups = store(
            digest_groups.selectExpr("digest", "coalesce(group_id, doc_id) AS group_id")
        )
        result = salted_join(
            sketches, digest_groups, "digest", spread_by="doc_id"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(group_id, doc_id) AS component_id"
        )
        return materialize(result.withColumn("kept", expr("doc_id = component_id")))


class _DuplicateClusterer:
    """Clusters documents with distinct shingle sets into near-duplicate groups."""

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        likeness: SimilarityConfig,
        tile_docs: int,
        store: Materializer,
    ):
        self.likeness = likeness
        self.tile_docs = tile_docs
        self.store = store
        self.mates = store(self._mates_of_hubs(sketches))
        self.candidates = store(
            join_with_prefilter(
                docs,
                store(join_with_prefilter(sketches, self.mates, "left_semi")),
                "inner",
            )
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id`` and ``group_id`` for every document with a match."""
        singletons = self.mates.selectExpr(
            "*",
            "doc_id AS group_id",
            "doc_id = hub AS asks",
            "doc_id != hub AS answers",
        )
        groups = self._groups_of(self._links(singletons))

        neighbours = self.mates.filter("doc_id != hub AND has_other_mates").join(
            groups, "doc_id", "left"
        )
        unresolved = self._unsettled(
            neighbours.withColumn("group_id", coalesce("group_id", "doc_id"))
        )
        is_hot_hub = col("outsiders") > HOT_BUCKET_TILES * self.tile_docs
        if not (hot_hub_neighbours := unresolved.filter(is_hot_hub)).isEmpty():
            unresolved = unresolved.filter(~is_hot_hub).unionByName(
                self._unsettled(self._able_to_link(hot_hub_neighbours))
            )
        new_edges = self._links(unresolved)
        return (
            groups if new_edges.isEmpty() else self._groups_of(groups.union(new_edges))
        )

    def _mates_of_hubs(self, sketches: DataFrame) -> DataFrame:
        """Pair each ``hub`` with every document in the buckets it represents, including itself."""
        band_bytes = 2 * self.likeness.band_registers
        postings = sketches.selectExpr(
            "*", f"explode(sequence(0, {self.likeness.bands - 1})) AS band"
        ).selectExpr(
            f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
            "doc_id",
            "n_shingles",
        )
        shared_buckets = self.store(
            postings.groupBy("bucket")
            .agg(expr("count(*) - 1 AS mates"))
            .filter("mates > 0")
        )
        postings, _ = split_by_key_filter(postings, shared_buckets, "bucket")
        members = salted_join(
            postings, shared_buckets, "bucket", "inner", spread_by="doc_id"
        )
        members = self.store(
            members.withColumn(
                "all_mates", F.sum("mates").over(Window.partitionBy("doc_id"))
            )
        )
        hubs = self.store(
            members.groupBy("bucket").agg(
                expr("min_by(doc_id, (-all_mates, doc_id)) AS hub")
            )
        )
        return (
            salted_join(members, hubs, "bucket", "inner", spread_by="doc_id")
            .groupBy("hub", "doc_id", "n_shingles")
            .agg(expr("max(mates) > 1 AS has_other_mates"))
        )

    def _groups_of(self, edges: DataFrame) -> DataFrame:
        return self.store(
            find_connected_components(edges, is_reduced=True).selectExpr(
                "node AS doc_id", "group_id"
            )
        )

    def _unsettled(self, neighbours: DataFrame) -> DataFrame:
        """Return the neighbours of hubs whose neighbours span multiple groups.

        All are comparison targets (``answers``), and those outside the largest group are also queries (``asks``).
        """
        neighbours = self.store(
            neighbours.select("hub", "doc_id", "n_shingles", "group_id")
        )
        hub_stats = (
            neighbours.groupBy("hub", "group_id")
            .count()
            .groupBy("hub")
            .agg(
                expr("max_by(group_id, (count, group_id)) AS largest"),
                expr("sum(count) - max(count) AS outsiders"),
            )
        )
        unresolved = salted_join(
            neighbours,
            self.store(hub_stats.filter("outsiders > 0")),
            "hub",
            "inner",
            spread_by="doc_id",
        )
        return self.store(
            unresolved.selectExpr("*", "group_id != largest AS asks", "true AS answers")
        )

    def _able_to_link(self, neighbours: DataFrame) -> DataFrame:
        """Prune documents that cannot meet the threshold with any of their hub's neighbours in another group.

        Only shingles that also occur in another group can contribute to the intersection; group-exclusive shingles
        only enlarge the union. The per-hub minimums are lower bounds on a partner's exclusive and total shingle counts.
        """
        shingle_words = self.likeness.shingle_words

        def explode_shingles(batch: pa.RecordBatch) -> list:
            doc_shingles = shingle_sets(batch["text"], shingle_words)
            doc_indices = np.repeat(
                np.arange(len(doc_shingles)),
                [len(shingle_set) for shingle_set in doc_shingles],
            )
            return [
                np.concatenate(doc_shingles).view(np.int64),
                batch["doc_id"].take(doc_indices),
                batch["group_id"].take(doc_indices),
            ]

        docs = (
            neighbours.select("doc_id", "group_id")
            .distinct()
            .join(self.candidates.select("doc_id", "text"), "doc_id")
        )
        shingles = self.store(
            map_slices(
                docs, explode_shingles, "shingle bigint, doc_id bigint, group_id bigint"
            )
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            expr("min(group_id) < max(group_id) AS is_common")
        )
        shared_shingles = salted_join(
            shingles,
            self.store(shingle_flags.filter("is_common")),
            "shingle",
            "inner",
            spread_by="doc_id",
        )
        shared_counts = self.store(
            neighbours.join(
                shared_shingles.groupBy("doc_id").agg(count("*").alias("common")),
                "doc_id",
            )
        )
        hub_minimums = shared_counts.groupBy("hub").agg(
            expr("min(n_shingles - common) AS own"), F.min("n_shingles").alias("size")
        )
        with_bounds = salted_join(
            shared_counts, self.store(hub_minimums), "hub", "inner", spread_by="doc_id"
        )
        min_union_size = expr("n_shingles + greatest(own, size - common)")
        return with_bounds.filter(
            self.likeness.is_reached(col("common"), min_union_size)
        )

    def _links(self, neighbours: DataFrame) -> DataFrame:
        """Find edges between the groups of each hub's queries (``asks``) and targets (``answers``).

        Tile (i, j) holds hash partition i of the queries and hash partition j of the targets. Sketches are compared
        first, and texts are joined only for documents that have a candidate match in the tile.
        """
        tile_fraction = (
            f"greatest(n_shingles / {TYPICAL_SHINGLES}, 1) / {self.tile_docs}"
        )
        grid_shapes = neighbours.groupBy("hub").agg(
            expr(f"ceil(sum(IF(asks, {tile_fraction}, 0))) AS height"),
            expr(f"ceil(sum(IF(answers, {tile_fraction}, 0))) AS width"),
        )
        query_tiles = "transform(sequence(0, width - 1), j -> (pmod(xxhash64(doc_id), height) AS i, j, true AS asks))"
        target_tiles = "transform(sequence(0, height - 1), i -> (i, pmod(xxhash64(doc_id), width) AS j, false AS asks))"
        with_shapes = salted_join(
            neighbours.drop("n_shingles"),
            self.store(grid_shapes),
            "hub",
            "inner",
            spread_by="doc_id",
        )
        assignments = with_shapes.join(self.candidates, "doc_id").selectExpr(
            "hub",
            f"inline(IF(asks, {query_tiles}, array()) || IF(answers, {target_tiles}, array()))",
            "struct(doc_id, group_id, n_shingles, registers) AS doc",
        )
        assignments = self.store(
            map_slices(
                _build_tiles(assignments),
                partial(_filter_candidate_assignments, self.likeness),
                TILE_ASSIGNMENTS_SCHEMA,
                _tile_bytes,
            )
        )
        assigned_docs, _ = split_by_key_filter(self.candidates, assignments, "doc_id")
        with_texts = salted_join(
            assignments, assigned_docs, "doc_id", "inner", spread_by=["i", "j"]
        ).withColumn(
            "doc", struct("doc_id", "group_id", "n_shingles", "registers", "text")
        )
        verify = partial(_verify_and_link_candidates, self.likeness)
        return self.store(
            map_slices(
                _build_tiles(with_texts),
                verify,
                "group_id bigint, root bigint",
                _tile_bytes,
            )
        )


def _build_tiles(assignments: DataFrame) -> DataFrame:
    return (
        assignments.repartition("hub", "i", "j")
        .groupBy("hub", "i", "j")
        .agg(
            expr("collect_list(IF(asks, doc, NULL)) AS asking"),
            expr("collect_list(IF(asks, NULL, doc)) AS answering"),
            expr(
                f"count_if(asks) * count_if(NOT asks) * {BUCKETS} + 8 * sum(doc.n_shingles) AS bytes"
            ),
        )
    )


def _tile_bytes(tiles: pa.RecordBatch) -> np.ndarray:
    return tiles["bytes"].to_numpy()


def _find_candidate_pairs(
    likeness: SimilarityConfig, tiles: pa.RecordBatch
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return the tiles' documents, queries first, and the indices of the cross-group candidate pairs."""
    query_counts, target_counts = (
        tiles[side].value_lengths().to_numpy() for side in ("asking", "answering")
    )
    docs = pa.concat_arrays([tiles["asking"].flatten(), tiles["answering"].flatten()])
    tile_indices = np.repeat(np.arange(len(tiles)), query_counts)
    left = np.repeat(np.arange(len(tile_indices)), target_counts[tile_indices])
    right = len(tile_indices) + concat_ranges(
        counts_to_offsets(target_counts)[tile_indices], target_counts[tile_indices]
    )
    groups = docs.field("group_id").to_numpy()
    sizes = docs.field("n_shingles").to_numpy()
    is_cross_group = groups[left] != groups[right]
    registers = decode_registers(docs.field("registers"))
    left = left[is_cross_group]
    right = right[is_cross_group]
    is_candidate = likeness.is_plausible(
        registers[left], sizes[left], registers[right], sizes[right]
    )
    return docs, left[is_candidate], right[is_candidate]


def _filter_candidate_assignments(
    likeness: SimilarityConfig, tiles: pa.RecordBatch
) -> list:
    docs, left, right = _find_candidate_pairs(likeness, tiles)
    lengths = np.concatenate(
        [tiles[side].value_lengths() for side in ("asking", "answering")]
    )
    candidate_indices = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    side, tile_indices = np.divmod(
        np.repeat(np.arange(len(lengths)), lengths)[candidate_indices], len(tiles)
    )
    ids = [docs.field(name).take(candidate_indices) for name in ("doc_id", "group_id")]
    return [
        *tiles.select(["hub", "i", "j"]).take(tile_indices).columns,
        side == 0,
        *ids,
    ]


def _verify_and_link_candidates(
    likeness: SimilarityConfig, tiles: pa.RecordBatch
) -> list:
    """Verify candidate pairs on their full shingle sets, and return an edge from each merged group to its root."""
    docs, left, right = _find_candidate_pairs(likeness, tiles)
    doc_shingles = shingle_sets(docs.field("text"), likeness.shingle_words)
    sizes = docs.field("n_shingles").to_numpy()
    intersection_sizes = np.zeros(len(left), np.int64)
    for start, end in itertools.pairwise(run_offsets(left)):
        query_shingles, targets = doc_shingles[left[start]], right[start:end]
        target_shingles = np.concatenate([doc_shingles[target] for target in targets])
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, target_shingles), mode="clip"
            )
            == target_shingles
        )
        intersection_sizes[start:end] = np.add.reduceat(
            is_shared, counts_to_offsets(sizes[targets])[:-1]
        )
    is_match = likeness.is_reached(
        intersection_sizes, sizes[left] + sizes[right] - intersection_sizes
    )
    groups, group_indices = np.unique(
        docs.field("group_id").to_numpy(), return_inverse=True
    )
    roots = np.arange(len(groups))
    union_edges(roots, group_indices[left[is_match]], group_indices[right[is_match]])
    is_merged = groups[roots] != groups
    return [groups[is_merged], groups[roots[is_merged]]]
