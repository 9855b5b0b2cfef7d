"""Reference graph algorithms on adjacency dictionaries, used to verify the Spark operators."""

from collections import Counter, defaultdict
from itertools import combinations


def out_lists(edges):
    """Build adjacency lists, preserving duplicate edges. Either endpoint may be None."""
    graph = {vertex: [] for edge in edges for vertex in edge if vertex is not None}
    for src, dst in edges:
        if src is not None and dst is not None:
            graph[src].append(dst)
    return graph


def reverse(graph):
    edges = [(dst, src) for src, targets in graph.items() for dst in [None, *targets]]
    return out_lists(edges)


def neighbors(graph):
    sources = reverse(graph)
    return {vertex: {*graph[vertex], *sources[vertex]} - {vertex} for vertex in graph}


def pagerank(graph, iterations, vertex_count=None, keep_isolated=True):
    count = vertex_count or len(graph)
    sources = reverse(graph)
    ranks = {vertex: 1 / count for vertex in graph}
    retained_vertices = [
        vertex for vertex in graph if keep_isolated or graph[vertex] or sources[vertex]
    ]
    for _ in range(iterations):
        dangling_mass = sum(rank for vertex, rank in ranks.items() if not graph[vertex])
        next_ranks = {
            vertex: (0.15 + 0.85 * dangling_mass) / count
            for vertex in retained_vertices
        }
        for vertex, targets in graph.items():
            for target in targets:
                next_ranks[target] += 0.85 * ranks[vertex] / len(targets)
        ranks = next_ranks
    return ranks


def hits(graph, iterations):
    """Return unnormalized HITS authority and hub scores as exact integers."""
    sources = reverse(graph)
    authorities = hubs = dict.fromkeys(graph, 1)
    for _ in range(iterations):
        authorities, hubs = (
            {v: sum(hubs[u] for u in sources[v]) for v in graph if sources[v]},
            {u: sum(authorities[v] for v in graph[u]) for u in graph if graph[u]},
        )
    return authorities, hubs


def depths(graph, start, within=None):
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for target in graph[vertex]:
            if target not in distances and (within is None or target in within):
                distances[target] = distances[vertex] + 1
                queue.append(target)
    return distances


def dominators(graph, start):
    """Compute dominators by removing each vertex and checking which others become unreachable."""
    reachable = depths(graph, start) if start in graph else {}
    immediate_dominators, dominated_counts = {}, {}
    for vertex in reachable:
        others = reachable.keys() - {vertex}
        dominated = (
            others if vertex == start else others - depths(graph, start, others).keys()
        )
        immediate_dominators.update(dict.fromkeys(dominated, vertex))
        dominated_counts[vertex] = len(dominated)
    return [
        (vertex, immediate_dominators.get(vertex), dominated_counts[vertex])
        for vertex in reachable
    ]


def strong_components(graph):
    sources = reverse(graph)
    unassigned = set(graph)
    components = []
    for vertex in sorted(graph, key=lambda vertex: -len(sources[vertex])):
        if vertex in unassigned:
            components.append(
                set(
                    depths(
                        sources, vertex, within=depths(graph, vertex, within=unassigned)
                    )
                )
            )
            unassigned -= components[-1]
    return components


def core_numbers(graph):
    remaining, coreness, k = neighbors(graph), {}, 0
    while remaining:
        to_remove = [
            vertex for vertex, adjacent in remaining.items() if len(adjacent) <= k
        ]
        for vertex in to_remove:
            coreness[vertex] = k
            for neighbor in remaining.pop(vertex):
                remaining[neighbor].discard(vertex)
        k += not to_remove
    return coreness


def _shared_sources(graph):
    return Counter(
        pair
        for targets in graph.values()
        for pair in combinations(sorted(set(targets)), 2)
    )


def cocited(graph, min_shared):
    graph = {vertex: set(targets) - {vertex} for vertex, targets in graph.items()}
    sources = reverse(graph)
    return [
        (
            a,
            b,
            shared_count,
            shared_count / (len(sources[a]) + len(sources[b]) - shared_count),
        )
        for (a, b), shared_count in _shared_sources(graph).items()
        if shared_count >= min_shared
    ]


def similar_sets(graph, threshold, min_targets):
    target_sets = [(page, set(graph[page])) for page in sorted(graph)]
    target_sets = [
        (page, targets) for page, targets in target_sets if len(targets) >= min_targets
    ]
    scored_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(target_sets, 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def modularity(graph, community):
    undirected = neighbors(graph)
    total_degree = sum(map(len, undirected.values()))
    internal_degree = sum(
        community[a] == community[b] for a in undirected for b in undirected[a]
    )
    volumes = defaultdict(int)
    for vertex, adjacent in undirected.items():
        volumes[community[vertex]] += len(adjacent)
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def betweenness(graph):
    centrality = dict.fromkeys(graph, 0.0)
    targets = {vertex: set(graph[vertex]) for vertex in graph}
    for source in graph:
        depth, path_counts, bfs_order, dependency = (
            {source: 0},
            Counter([source]),
            [source],
            Counter(),
        )
        for vertex in bfs_order:
            for target in targets[vertex]:
                if target not in depth:
                    depth[target] = depth[vertex] + 1
                    bfs_order.append(target)
                path_counts[target] += path_counts[vertex] * (
                    depth[target] > depth[vertex]
                )
        for vertex in bfs_order[:0:-1]:
            successors = (
                target for target in targets[vertex] if depth[target] > depth[vertex]
            )
            dependency[vertex] = sum(
                path_counts[vertex] / path_counts[dst] * (1 + dependency[dst])
                for dst in successors
            )
            centrality[vertex] += dependency[vertex]
    pair_count = max((len(graph) - 1) * (len(graph) - 2), 1)
    return {vertex: value / pair_count for vertex, value in centrality.items()}
