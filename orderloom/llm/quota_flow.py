"""Plan a data mix from aggregate counts: compute each source's target and allocate documents' words to meet it.

A *pattern* is a set of sources. It represents all documents that belong to exactly those sources.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

Source = Hashable

# A word's cost is the number of passes already made over its pattern, discretized into this many steps per pass.
STEPS_PER_PASS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` times its size and redistributing excess."""
    targets = dict.fromkeys(sizes, 0.0)
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_total = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining_total * shares[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_total = remaining_total - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def solve_min_cost_flow(
    patterns: Sequence[tuple[Sequence[Source], int]],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> list[dict[Source, int]]:
    """Return the number of words that each ``(sources, size)`` pattern supplies to each of its sources.

    Solves a minimum-cost maximum flow from the patterns to the quotas using successive shortest paths. A pattern's
    capacity is split into arcs of increasing cost, so the cost is convex and repetition is spread as evenly as the
    overlaps allow. All other arcs have zero cost, so the shortest path is any augmenting path from the cheapest arc
    that still has one.
    """
    network = _FlowNetwork([sources for sources, _ in patterns], quotas)
    for step in range(max_repeats * STEPS_PER_PASS):
        for pattern, (_, size) in enumerate(patterns):
            network.push(
                pattern,
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS,
            )
    return [
        {
            source: word_count
            for source in sources
            if (word_count := network.supplied[source][pattern])
        }
        for pattern, (sources, _) in enumerate(patterns)
    ]


class _FlowNetwork:
    def __init__(
        self,
        sources_by_pattern: Sequence[Sequence[Source]],
        quotas: Mapping[Source, int],
    ):
        self.sources_of = sources_by_pattern
        self.missing = dict(quotas)
        self.supplied: dict[Source, Counter[int]] = {
            source: Counter() for source in quotas
        }
        # Sources that no longer have an augmenting path to an unfilled quota.
        self.closed: set[Source] = set()

    def push(self, pattern: int, capacity: int) -> None:
        while capacity and (path := self._path_from(pattern)):
            reverse_arcs = [
                (source, supplier) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            residual_capacities = [
                self.supplied[source][supplier] for source, supplier in reverse_arcs
            ]
            flow = min(capacity, self.missing[last_source], *residual_capacities)
            for source, supplier in reverse_arcs:
                self.supplied[source][supplier] -= flow
            for supplier, source in path:
                self.supplied[source][supplier] += flow
            self.missing[last_source] -= flow
            capacity -= flow

    def _path_from(self, pattern: int) -> list[tuple[int, Source]]:
        """Find an augmenting path of ``(pattern, source)`` arcs by breadth-first search.

        Each arc frees up words from the next arc's pattern, and the last source has an unfilled quota.
        """
        queue = deque(
            [(pattern, source)]
            for source in self.sources_of[pattern]
            if source not in self.closed
        )
        visited = set(self.sources_of[pattern])
        while queue:
            path = queue.popleft()
            if self.missing[last_source := path[-1][1]]:
                return path
            for supplier in +self.supplied[last_source]:
                for source in self.sources_of[supplier]:
                    if source not in visited and source not in self.closed:
                        visited.add(source)
                        queue.append([*path, (supplier, source)])
        self.closed |= visited
        return []
