"""Data mixture allocation: per-source targets and a min-cost flow solver to meet them.

Both operate on aggregates per source and per membership pattern, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]


def capped_targets(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's cap proportionally."""
    targets = dict.fromkeys(caps, 0.0)
    active_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(caps[source], share))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


class _FlowNetwork:
    """Bipartite network routing word counts from patterns to their sources, capped by quota."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.unfilled = dict(quotas)
        self.inflow: dict[Source, dict[Pattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._dead_ends: set[Source] = set()

    def offer(self, pattern: Pattern, supply: int) -> None:
        """Push up to `supply` more words from `pattern`, rerouting existing flow as needed."""
        while supply and (path := self._path_to_room(pattern)):
            last_source = path[-1][1]
            reverse_arcs = [
                (source, origin) for (_, source), (origin, _) in zip(path, path[1:])
            ]
            residual_capacities = [
                self.inflow[source][origin] for source, origin in reverse_arcs
            ]
            bottleneck = min(supply, self.unfilled[last_source], *residual_capacities)
            for origin, source in path:
                self.inflow[source][origin] += bottleneck
            for source, origin in reverse_arcs:
                self.inflow[source][origin] -= bottleneck
            self.unfilled[last_source] -= bottleneck
            supply -= bottleneck

    def _path_to_room(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of a shortest augmenting path, or an empty list if none exists."""
        queue = deque([(start, [])])
        queued = {start}
        visited = set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if self.unfilled[source]:
                    return [*path, (pattern, source)]
            for source in pattern:
                if source not in visited and source not in self._dead_ends:
                    visited.add(source)
                    origins = [
                        p
                        for p, n in self.inflow[source].items()
                        if n and p not in queued
                    ]
                    queued.update(origins)
                    queue.extend(
                        (origin, [*path, (pattern, source)]) for origin in origins
                    )
        self._dead_ends |= visited
        return []


def min_cost_max_flow(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_copies: int,
    steps: int = 16,
) -> dict[Pattern, dict[Source, int]]:
    """Allocate word counts from each pattern to its sources using min-cost max-flow.

    A pattern supplies its size up to `max_copies` times, through `steps` arcs per copy. A word on
    the k-th arc costs k, so the cost is quadratic in a pattern's repetition. All other arcs have
    zero cost, so successive shortest paths reduces to saturating these arcs in order of cost.
    """
    network = _FlowNetwork(quotas)
    for cost in range(1, max_copies * steps + 1):
        for pattern, size in sizes.items():
            network.offer(pattern, size * cost // steps - size * (cost - 1) // steps)
    return {
        pattern: {
            source: n
            for source in pattern
            if (n := network.inflow[source].get(pattern))
        }
        for pattern in sizes
    }
