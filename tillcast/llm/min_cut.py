"""Minimum-cost binary labelling of graph nodes, solved as a minimum cut."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Label nodes true or false to minimize forfeited gains plus the weight of cut edges.

    A node with a positive gain is connected to the source with that capacity, and one with a
    negative gain to the sink. Dinic's algorithm finds the maximum flow, and nodes reachable from
    the source in the residual graph are labelled true. Ties resolve to the fewest true nodes.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        sources = [node for node, capacity in enumerate(excess) if capacity > 0]
        level, level_graph, reachable = dict.fromkeys(sources, 0), {}, list(sources)
        for node in reachable:
            level_graph[node] = []
            for v, capacity in residual[node].items():
                if capacity and v not in level:
                    level[v] = level[node] + 1
                    reachable.append(v)
                if capacity and level[v] == level[node] + 1:
                    level_graph[node].append(v)
        if all(excess[node] >= 0 for node in reachable):
            return [node in level for node in range(len(excess))]
        for source in sources:
            _push_flow(source, excess, residual, level_graph)


def _push_flow(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow from a node along the level graph until no excess or augmenting path remains."""
    path = [source]
    while path and excess[source]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[source] -= flow
            excess[node] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
