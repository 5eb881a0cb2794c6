"""Minimum-cost maximum flow using the primal-dual method.

Each phase computes shortest-path distances and then saturates all paths of that cost, so a network with few distinct
costs needs few phases, regardless of the number of nodes.
"""

from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False)
class Arc:
    """An arc of the residual network. `room` is its residual capacity."""

    head: Hashable
    room: int
    cost: int
    reverse: "Arc" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        """The current flow on this arc."""
        return self.reverse.room


class FlowNetwork:
    """A directed network with integer capacities and non-negative costs."""

    def __init__(self):
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> Arc:
        """Add an arc and return it. Its flow can be read after `solve`."""
        arc = Arc(head, capacity, cost)
        reverse = Arc(tail, 0, -cost)
        arc.reverse, reverse.reverse = reverse, arc
        self._arcs[tail].append(arc)
        self._arcs[head].append(reverse)
        return arc

    def solve(self, source: Hashable, sink: Hashable) -> int:
        """Compute a minimum-cost maximum flow and return its value."""
        total_flow = 0
        while sink in (distances := self._distances(source)):
            admissible = {
                node: [
                    arc
                    for arc in reversed(self._arcs[node])
                    if distances.get(arc.head) == (cost + arc.cost, n + 1)
                ]
                for node, (cost, n) in distances.items()
            }
            while path := self._open_path(admissible, source, sink):
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.reverse.room += bottleneck
                total_flow += bottleneck
        return total_flow

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the shortest `(cost, hops)` distance to each node. Counting hops rules out zero-cost cycles."""
        distances = {source: (0, 0)}
        queue = deque([(source, (0, 0))])
        while queue:
            node, (cost, hops) = queue.popleft()
            if distances[node] != (cost, hops):
                continue
            for arc in self._arcs[node]:
                distance = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distances or distance < distances[arc.head]
                ):
                    distances[arc.head] = distance
                    queue.append((arc.head, distance))
        return distances

    @staticmethod
    def _open_path(
        admissible: dict[Hashable, list[Arc]], source: Hashable, sink: Hashable
    ) -> list[Arc]:
        """Return an augmenting path, or an empty list if there is none.

        Saturated arcs and dead ends are removed from `admissible` for the rest of the phase.
        """
        path: list[Arc] = []
        while (node := path[-1].head if path else source) != sink:
            arcs = admissible[node]
            while arcs and not (
                arcs[-1].room and (arcs[-1].head == sink or admissible[arcs[-1].head])
            ):
                arcs.pop()
            if arcs:
                path.append(arcs[-1])
            elif path:
                path.pop()
            else:
                break
        return path
