"""Binary labelling of a small graph using a minimum s-t cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence

ResidualGraph = list[dict[int, int]]


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the smallest source side.

    A positive terminal capacity connects the source to the node, and a negative one connects the node to the sink. An
    edge (a, b, capacity) adds to the cost if it crosses the cut. The maximum flow uses shortest augmenting paths.
    """
    supply = list(terminal_capacities)
    residual: ResidualGraph = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    # A node that cannot reach the sink never regains a path to it, so later searches skip it.
    source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, supply, residual, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
            else:
                _augment(start, end, parents, supply, residual)
    return source_side


def _find_augmenting_path(
    start: int, supply: list[int], residual: ResidualGraph, source_side: list[bool]
) -> tuple[dict, int | None]:
    """Return the BFS tree from ``start`` and the nearest node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        if supply[node] < 0:
            return parents, node
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents, None


def _augment(
    start: int, end: int, parents: dict, supply: list[int], residual: ResidualGraph
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
    supply[start] -= flow
    supply[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
