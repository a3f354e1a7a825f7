"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from orderloom.llm.arrays import (
    HASH_BASE,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from orderloom.llm.texts import Texts

SPACE_MARK = "▁"


class Vocabulary:
    """Pieces stored in a UTF-8 byte trie. As in SentencePiece, texts are encoded with a leading space (dummy prefix)."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        """``pieces`` maps ids to text and log weight; ``byte_ids`` are the fallback for characters with no piece."""
        surfaces = [b""] * (max(*pieces, *byte_ids) + 1)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.log_weights = np.full(
            len(surfaces), min(weight for _, weight in pieces.values()), np.float64
        )
        # Flags the byte pairs that are adjacent in at least one piece.
        self.neighbours = np.zeros((256, 256), bool)
        edges: dict[int, int] = {}
        piece_id_by_node: dict[int, int] = {}
        for piece_id, (text, weight) in pieces.items():
            surfaces[piece_id], self.log_weights[piece_id], node = (
                text.encode(),
                weight,
                0,
            )
            for byte in surfaces[piece_id]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            piece_id_by_node[node] = piece_id
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        for pair in {
            pair for surface in surfaces for pair in itertools.pairwise(surface)
        }:
            self.neighbours[pair] = True
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.edges = pd.Index(list(edges))
        self.piece_at = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Load a lossless model, meaning one with byte fallback and no normalisation.

        A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so they are weighted by
        Zipf's law instead.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " ﬁ  A\n"
        if not all(map(model.is_byte, byte_ids)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{model_file} must have byte fallback and a dummy prefix, and must not normalise text"
            )
        special_piece_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_piece_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            ranks = np.arange(1, len(ids) + 1)
            scores = -np.log(ranks * np.sum(1 / ranks))
        texts = [
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ") for piece_id in ids
        ]
        return Vocabulary(dict(zip(ids, zip(texts, scores))), byte_ids)

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of ids to bytes, skipping null, unknown and control ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        decoded_pieces = Texts(
            self.surfaces.take(
                pa.array(
                    flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces))
                )
            )
        )
        texts = decoded_pieces.cut_at(
            decoded_pieces.offsets[
                counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ]
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
        return pc.if_else(ids.is_valid(), texts, pa.scalar(None, texts.type))

    def matches(
        self, units: Texts, remaining_bytes: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Find all piece matches, grouped as tuples of (byte length, start positions, piece ids)."""
        is_lead_byte = ~units.continuation_bytes()
        is_lead_byte[units.offsets[:-1]] = True
        char_starts = np.flatnonzero(is_lead_byte)
        char_widths = np.diff(char_starts, append=len(units.data))
        has_piece = np.zeros(len(char_starts), bool)
        match_groups = []
        active = np.arange(len(char_starts))
        nodes = np.zeros(len(char_starts), np.int64)
        while len(active):
            length = len(match_groups) + 1
            starts = char_starts[active]
            nodes = (
                self.edges.get_indexer(nodes << 8 | units.data[starts + length - 1]) + 1
            )
            pieces = self.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            match_groups.append((length, starts[matched], pieces[matched]))
            has_piece[active[matched]] |= char_widths[active[matched]] == length
            still_active = np.flatnonzero(
                (nodes > 0) & (remaining_bytes[starts] > length)
            )
            active = active[still_active]
            nodes = nodes[still_active]
        fallback_positions = concat_ranges(
            char_starts[~has_piece], char_widths[~has_piece]
        )
        return [
            *reversed(match_groups),
            (1, fallback_positions, self.byte_ids[units.data[fallback_positions]]),
        ]


class Lattice:
    """Segmentation lattice whose states are text positions and whose arcs are the pieces that match there.

    Texts are split into *units*, mostly words, at boundaries that no piece can span. The lattice is built once per
    distinct unit, and state 0 is the shared final state. Each arc has a probability conditional on its source state.
    A segmentation's probability is the product over its arcs, and is proportional to the product of its pieces'
    weights, each raised to the power of ``alpha``.
    """

    def __init__(self, vocabulary: Vocabulary, column: pa.Array, alpha: float):
        column = Texts(column).column
        is_empty = pc.equal(pc.binary_length(column), 0)
        texts = Texts(
            pc.if_else(is_empty, column, pc.binary_replace_slice(column, 0, 0, " "))
        )
        boundaries = np.ones(len(texts.data) + 1, bool)
        byte_pairs = texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        boundaries[1:-1] = ~(
            vocabulary.neighbours.ravel().take(byte_pairs)
            | texts.continuation_bytes()[1:]
        )
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = texts.cut_at(boundaries).dictionary_encode()
        units = Texts(encoded.dictionary)
        states = self._add_arcs(vocabulary, units, alpha)
        self.unit_offsets = np.searchsorted(boundaries, texts.offsets)
        self.entries = states[units.offsets[:-1]][encoded.indices.to_numpy()]

    def _add_arcs(
        self, vocabulary: Vocabulary, units: Texts, alpha: float
    ) -> np.ndarray:
        """Build the arcs and return the state for each byte position.

        States are numbered by distance from the end of their unit, so arcs always lead to lower-numbered states.
        """
        remaining_bytes = np.repeat(
            units.offsets[1:], np.diff(units.offsets)
        ) - np.arange(len(units.data))
        match_groups = vocabulary.matches(units, remaining_bytes)
        out_degrees = np.bincount(
            np.concatenate([starts for _, starts, _ in match_groups]),
            minlength=len(remaining_bytes),
        )
        positions = np.flatnonzero(out_degrees)
        positions = positions[
            np.argsort(
                remaining_bytes[positions].astype(
                    np.min_scalar_type(remaining_bytes.max(initial=0))
                ),
                kind="stable",
            )
        ]
        states = np.zeros(len(remaining_bytes) + 1, np.int32)
        states[positions] = np.arange(1, len(positions) + 1)
        arc_counts = np.concatenate([[0], out_degrees[positions]])
        self.first_arcs = counts_to_offsets(arc_counts)
        self.sources = np.repeat(np.arange(len(arc_counts), dtype=np.int32), arc_counts)
        self.pieces, self.targets = np.zeros((2, len(self.sources)), np.int32)
        next_slots = self.first_arcs[states]
        for length, starts, pieces in match_groups:
            slots = next_slots[starts]
            self.pieces[slots], self.targets[slots] = pieces, states[
                starts + length
            ] * (remaining_bytes[starts] > length)
            next_slots[starts] = slots + 1

        scores = alpha * vocabulary.log_weights[self.pieces]
        backward_scores = np.zeros(len(arc_counts))
        for low, high in itertools.pairwise(
            (run_offsets(remaining_bytes[positions]) + 1).tolist()
        ):
            arcs = slice(self.first_arcs[low], self.first_arcs[high])
            scores[arcs] += backward_scores[self.targets[arcs]]
            backward_scores[low:high] = np.logaddexp.reduceat(
                scores[arcs], self.first_arcs[low:high] - arcs.start
            )
        self.log_probs = scores - backward_scores[self.sources]
        # Each state's last arc absorbs the remaining probability mass, so rounding errors can't push a sample past it.
        self._shares = np.exp(self.log_probs)
        self._shares[self.first_arcs[2:] - 1] = np.inf
        return states

    def siblings(self, arc: int) -> range:
        """Return all arcs with the same source state as ``arc``."""
        return range(
            self.first_arcs[self.sources[arc]], self.first_arcs[self.sources[arc] + 1]
        )

    def complete(
        self, rows: np.ndarray, prefixes: Sequence[np.ndarray], seeds: np.ndarray
    ) -> list[np.ndarray]:
        """Sample the arcs that follow the prefix of each text in ``rows``, vectorized over all units of all texts."""
        completed_counts = np.array(
            [np.count_nonzero(self.targets[prefix] == 0) for prefix in prefixes]
        )
        remaining_counts = np.diff(self.unit_offsets)[rows] - completed_counts
        offsets = counts_to_offsets(remaining_counts)
        states = self.entries[
            concat_ranges(self.unit_offsets[rows] + completed_counts, remaining_counts)
        ]
        for first_unit, prefix in zip(offsets.tolist(), prefixes):
            if len(prefix) and self.targets[prefix[-1]]:
                states[first_unit] = self.targets[prefix[-1]]

        # A unit's random draws depend only on its text's seed and its position in that text, not on the batch.
        counters = splitmix64(
            np.repeat(seeds, remaining_counts)
            + concat_ranges(completed_counts, remaining_counts).astype(np.uint64)
        )
        units = np.arange(len(states))
        steps = []
        lengths = np.zeros(len(states), np.int64)
        while len(units):
            counters += HASH_BASE
            arcs = self._draw(
                states, (splitmix64(counters) >> 11).view(np.int64) * 2.0**-53
            )
            steps.append((units, arcs))
            lengths[units] = len(steps)
            states = self.targets[arcs]
            still_active = np.flatnonzero(states)
            units = units[still_active]
            states = states[still_active]
            counters = counters[still_active]
        starts = counts_to_offsets(lengths)
        paths = np.zeros(starts[-1], np.int64)
        for step, (units, arcs) in enumerate(steps):
            paths[starts[units] + step] = arcs
        return np.split(paths, starts[offsets[1:-1]])

    def _draw(self, states: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        arcs = self.first_arcs[states]
        residuals = uniforms - self._shares[arcs]
        active = np.arange(len(arcs))
        while len(still_active := np.flatnonzero(residuals >= 0)):
            active = active[still_active]
            arcs[active] = next_arcs = arcs[active] + 1
            residuals = residuals[still_active] - self._shares[next_arcs]
        return arcs
