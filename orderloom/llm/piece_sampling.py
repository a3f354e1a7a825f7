"""Encode texts as several distinct SentencePiece segmentations, sampled without replacement, and decode them.

Adding Gumbel noise to each segmentation's log probability and taking the top k samples k without replacement (Kool,
van Hoof and Welling, ICML 2019). An A* search over the lattice finds them without enumerating the rest: a prefix is
ranked by the maximum perturbed score in its subtree, which can be sampled exactly from its probability (Maddison,
Tarlow and Minka, "A* sampling", 2014). The highest remaining score then gives each sample's inclusion probability.

No shuffle is required.
"""

from __future__ import annotations

import heapq
import itertools
import math
import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from orderloom.llm.arrays import to_list_array, counts_to_offsets
from orderloom.llm.frames import select_id_and_text, map_slices
from orderloom.llm.piece_lattice import Lattice, Vocabulary

SAMPLES = 2
ALPHA = 0.2
SEGMENTATIONS_SCHEMA = (
    "doc_id bigint, sample_no int, ids array<int>, log_prob double, perturbed_score double, log_inclusion double,"
    " round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text (or all, if it has fewer), one per output row.

    The columns are ``doc_id``, ``sample_no`` (1-based, by descending ``perturbed_score``), the piece ``ids``, their
    ``log_prob``, and ``log_inclusion``, the log inclusion probability. Weighting each sample by
    ``exp(log_prob - log_inclusion)`` makes a sum over the samples unbiased. ``round_trip`` indicates whether the ids
    decode to the original text. A lower ``alpha`` produces more diverse segmentations.

    The noise is seeded by ``seed`` and ``doc_id``, so reruns, task retries and duplicate rows give the same samples;
    a null id is treated like any other key. An empty text has one empty segmentation, and a null text produces one
    row with null ``ids``. Other columns are ignored, and empty input returns an empty result.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha can't be negative")

    def encode_batch(batch: pa.RecordBatch) -> list:
        lattice = Lattice(vocabulary, batch["text"], alpha)
        searches = top_segmentations(lattice, batch["key"].to_pylist(), samples)
        row_indices = np.repeat(
            np.arange(len(batch)), [len(search.found) for search in searches]
        )
        results = [
            (rank, sample, search)
            for search in searches
            for rank, sample in enumerate(search.found, 1)
        ]
        paths = [sample.arcs for _, sample, _ in results]
        ids = to_list_array(
            counts_to_offsets([len(path) for path in paths]),
            lattice.pieces[np.concatenate(paths)],
        )
        texts = batch["text"].take(row_indices).cast(pa.large_binary())
        return [
            batch["doc_id"].take(row_indices),
            [rank for rank, _, _ in results],
            (
                pc.if_else(texts.is_valid(), ids, pa.scalar(None, ids.type))
                if texts.null_count
                else ids
            ),
            [sample.log_prob for _, sample, _ in results],
            [sample.score for _, sample, _ in results],
            [search.log_inclusion(sample) for _, sample, search in results],
            pc.equal(vocabulary.decode(ids), texts).fill_null(True),
        ]

    keyed_df = select_id_and_text(docs).withColumn("key", xxhash64(lit(seed), "doc_id"))
    return map_slices(keyed_df, encode_batch, SEGMENTATIONS_SCHEMA)


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null, unknown and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists).cast(pa.binary())

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


class Sample(NamedTuple):
    arcs: np.ndarray
    log_prob: float
    score: float


class _Node(NamedTuple):
    """All segmentations that start with ``prefix``, excluding the one with the suffix ``emitted``, if set."""

    negated_score: float
    age: int
    prefix: np.ndarray
    log_prob: float
    emitted: np.ndarray | None


def top_segmentations(lattice: Lattice, keys: list[int], samples: int) -> list[Search]:
    """Run one search per text, in lockstep so that all searches share each pass over the lattice."""
    searches = [Search(lattice, key) for key in keys]
    for _ in range(samples):
        nodes = {
            row: node
            for row, search in enumerate(searches)
            if (node := search.best_unvisited())
        }
        if not nodes:
            break
        seeds = np.array(
            [searches[row].random.getrandbits(64) for row in nodes], np.uint64
        )
        # A child inherits its parent's score with the child's probability, so the descent is ancestral sampling.
        suffixes = lattice.complete(
            np.array(list(nodes)), [node.prefix for node in nodes.values()], seeds
        )
        for (row, node), suffix in zip(nodes.items(), suffixes):
            searches[row].emit(node, suffix)
    return searches


class Search:
    """A* search state for one text. The agenda covers each segmentation not yet in ``found`` exactly once."""

    def __init__(self, lattice: Lattice, key: int):
        self.lattice = lattice
        self.random = random.Random(key % 2**64)
        self.ages = itertools.count()
        self.found: list[Sample] = []
        self.agenda: list[_Node] = []
        self._push(self._gumbel(0.0), np.zeros(0, np.int64), 0.0)

    def best_unvisited(self) -> _Node | None:
        """Pop the highest-scoring node with no emitted path. Its subtree contains the next sample."""
        while self.agenda:
            node = heapq.heappop(self.agenda)
            if node.emitted is None:
                return node
            self._expand(node)
        return None

    def emit(self, node: _Node, suffix: np.ndarray) -> None:
        """Record the node's best segmentation and push its remaining segmentations back onto the agenda."""
        score = -node.negated_score
        suffix_log_prob = float(self.lattice.log_probs[suffix].sum())
        self.found.append(
            Sample(
                np.concatenate([node.prefix, suffix]),
                node.log_prob + suffix_log_prob,
                score,
            )
        )
        if suffix_log_prob < 0:
            remaining_log_prob = node.log_prob + _log1mexp(suffix_log_prob)
            self._push(
                self._gumbel(remaining_log_prob, below=score),
                node.prefix,
                node.log_prob,
                suffix,
            )

    def log_inclusion(self, sample: Sample) -> float:
        """Return the log probability that the sample's perturbed score exceeds the highest unsampled score."""
        margin = (
            sample.log_prob + self.agenda[0].negated_score if self.agenda else math.inf
        )
        return margin if margin < -40 else _log1mexp(-math.exp(min(margin, 40)))

    def _expand(self, node: _Node) -> None:
        """Split the node where its emitted path first branches. One child inherits its score; the rest score lower."""
        log_probs = self.lattice.log_probs
        path_log_probs = log_probs[node.emitted]
        branch_index = int((path_log_probs < 0).argmax())
        emitted_arc = int(node.emitted[branch_index])
        tail_log_prob = float(path_log_probs[branch_index + 1 :].sum())
        log_masses = {
            arc: float(log_probs[arc])
            for arc in self.lattice.siblings(emitted_arc)
            if arc != emitted_arc
        }
        if tail_log_prob < 0:
            log_masses[emitted_arc] = float(log_probs[emitted_arc]) + _log1mexp(
                tail_log_prob
            )
        best_arc = max(log_masses, key=lambda arc: self._gumbel(log_masses[arc]))
        for arc, mass in log_masses.items():
            score = (
                -node.negated_score
                if arc == best_arc
                else self._gumbel(node.log_prob + mass, -node.negated_score)
            )
            prefix = np.concatenate([node.prefix, node.emitted[:branch_index], [arc]])
            emitted = node.emitted[branch_index + 1 :] if arc == emitted_arc else None
            self._push(score, prefix, node.log_prob + float(log_probs[arc]), emitted)

    def _push(
        self,
        score: float,
        prefix: np.ndarray,
        log_prob: float,
        emitted: np.ndarray | None = None,
    ) -> None:
        heapq.heappush(
            self.agenda, _Node(-score, next(self.ages), prefix, log_prob, emitted)
        )

    def _gumbel(self, location: float, below: float = math.inf) -> float:
        """Sample from a Gumbel distribution truncated at the upper bound ``below``."""
        untruncated = location - math.log(self.random.expovariate(1.0) or 2.0**-53)
        return min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))


def _log1mexp(log_prob: float) -> float:
    """Compute ``log(1 - exp(log_prob))``."""
    return math.log(-math.expm1(log_prob))
