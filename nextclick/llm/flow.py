"""Minimum-cost flow solver that allocates document groups to their sources' quotas."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Hashable, Mapping, Sequence

# Convex costs are approximated as piecewise linear, with this many equal steps per pass or quota.
COST_STEPS = 8

_START, _END = 0, 1


def solve_min_cost_flow(
    sizes: Sequence[int],
    memberships: Sequence[Sequence[Hashable]],
    quotas: Mapping[Hashable, int],
    max_repeats: int,
) -> list[list[int]]:
    """Return the amount each group allocates to each source it belongs to.

    A group can supply up to ``max_repeats`` times its size, at a marginal cost that increases with
    its utilization. As a result, no text is repeated while unused text is available, and a source's
    groups are used evenly. The marginal cost of filling a quota increases too, so if shared groups
    can't fill all quotas, their sources fall short by roughly the same fraction.
    """
    node_by_source = {
        source: 2 + len(sizes) + index for index, source in enumerate(quotas)
    }
    network = _ResidualNetwork(2 + len(sizes) + len(quotas))
    for source, quota in quotas.items():
        network.add_rising(node_by_source[source], _END, quota, 1)
    group_arcs = []
    for group_node, (size, sources) in enumerate(
        zip(sizes, memberships, strict=True), 2
    ):
        network.add_rising(_START, group_node, size, max_repeats)
        group_arcs.append(
            [
                network.add(group_node, node_by_source[name], max_repeats * size, 0)
                for name in sources
            ]
        )
    network.saturate()
    return [[network.room[arc ^ 1] for arc in arcs] for arcs in group_arcs]


class _ResidualNetwork:
    """A residual network in which arc ``a ^ 1`` is the reverse of arc ``a``."""

    def __init__(self, n_nodes: int) -> None:
        self.leaving: list[list[int]] = [[] for _ in range(n_nodes)]
        self.head: list[int] = []
        self.room: list[int] = []
        self.length: list[int] = []

    def add(self, tail: int, head: int, capacity: int, cost: int) -> int:
        arc = len(self.head)
        self.leaving[tail].append(arc)
        self.leaving[head].append(arc + 1)
        self.head += [head, tail]
        self.room += [capacity, 0]
        # Break ties between equal-cost paths in favour of the one with fewer arcs.
        self.length += [cost * len(self.leaving) + 1, -cost * len(self.leaving) + 1]
        return arc

    def add_rising(self, tail: int, head: int, size: int, n_passes: int) -> None:
        for step in range(n_passes * COST_STEPS):
            capacity = size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            self.add(tail, head, capacity, 2 * step + 1)

    def saturate(self) -> None:
        """Augment flow along successive shortest paths until no augmenting path remains."""
        while (distances := self._distances())[_END] < math.inf:
            admissible_arcs = [
                [
                    arc
                    for arc in arcs
                    if tail_distance + self.length[arc] == distances[self.head[arc]]
                ]
                for tail_distance, arcs in zip(distances, self.leaving)
            ]
            while path := self._path(admissible_arcs):
                bottleneck = min(self.room[arc] for arc in path)
                for arc in path:
                    self.room[arc] -= bottleneck
                    self.room[arc ^ 1] += bottleneck

    def _distances(self) -> list[float]:
        distances = [math.inf] * len(self.leaving)
        distances[_START] = 0
        queue = deque([(_START, 0)])
        while queue:
            node, distance = queue.popleft()
            if distance > distances[node]:
                continue
            for arc in self.leaving[node]:
                head = self.head[arc]
                new_distance = distance + self.length[arc]
                if self.room[arc] and new_distance < distances[head]:
                    distances[head] = new_distance
                    queue.append((head, new_distance))
        return distances

    def _path(self, admissible_arcs: list[list[int]]) -> list[int]:
        """Find an augmenting path by depth-first search, or return an empty list if there is none.

        Saturated arcs and dead ends are removed from ``admissible_arcs`` in place.
        """
        path: list[int] = []
        while (node := self.head[path[-1]] if path else _START) != _END:
            if admissible_arcs[node] and self.room[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            elif admissible_arcs[node]:
                admissible_arcs[node].pop()
            elif path:
                admissible_arcs[self.head[path.pop() ^ 1]].pop()
            else:
                break
        return path
