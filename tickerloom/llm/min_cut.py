"""Minimum-cost binary labelling of a graph via minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def label_by_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimize the sum of unary and pairwise costs.

    A node costs its absolute gain if the gain is positive and its label false, or negative and its label true: these
    are its capacities from the source and to the sink. An edge costs its weight if its endpoints' labels differ. Ties
    are broken in favor of the labelling with the fewest true nodes.
    """
    source, sink = len(gains), len(gains) + 1
    network = _FlowNetwork(len(gains) + 2)
    for node, gain in enumerate(gains):
        network.connect(*((source, node) if gain > 0 else (node, sink)), abs(gain), 0)
    for u, v, weight in edges:
        network.connect(u, v, weight, weight)
    while (levels := network.levels_from(source))[sink] is not None:
        network.saturate(source, sink, levels)
    return [level is not None for level in levels[:source]]


class _FlowNetwork:
    """Residual graph for Dinic's max-flow algorithm. Arcs are stored in pairs, so `arc ^ 1` is the reverse of `arc`."""

    def __init__(self, num_nodes: int):
        self._arcs_of: list[list[int]] = [[] for _ in range(num_nodes)]
        self._heads: list[int] = []
        self._room: list[int] = []

    def connect(
        self, tail: int, head: int, capacity: int, reverse_capacity: int
    ) -> None:
        self._arcs_of[tail].append(len(self._heads))
        self._arcs_of[head].append(len(self._heads) + 1)
        self._heads += head, tail
        self._room += capacity, reverse_capacity

    def levels_from(self, source: int) -> list[int | None]:
        """Return each node's BFS distance from `source` in the residual graph, or None if it is unreachable."""
        levels = [None] * len(self._arcs_of)
        queue = [source]
        levels[source] = 0
        for node in queue:
            for arc in self._arcs_of[node]:
                if self._room[arc] and levels[head := self._heads[arc]] is None:
                    levels[head] = levels[node] + 1
                    queue.append(head)
        return levels

    def saturate(self, source: int, sink: int, levels: list[int | None]) -> None:
        """Push a blocking flow through the level graph. Iterative, because a path may exceed the recursion limit."""
        heads = self._heads
        residual = self._room
        pending_arcs = [list(arcs) for arcs in self._arcs_of]
        path = []
        while pending_arcs[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                flow = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= flow
                    residual[arc ^ 1] += flow
                path.clear()
            elif not pending_arcs[node]:
                pending_arcs[heads[path.pop() ^ 1]].pop()
            elif (
                residual[arc := pending_arcs[node][-1]]
                and levels[heads[arc]] == levels[node] + 1
            ):
                path.append(arc)
            else:
                pending_arcs[node].pop()
