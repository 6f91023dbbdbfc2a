"""Brute-force reference implementations of the graph metrics, based directly on their definitions."""

from collections import Counter, defaultdict

import numpy as np

Edges = list[tuple[str, str]]


def build_adjacency(edges: Edges) -> dict[str, Counter]:
    adjacency: dict[str, Counter] = defaultdict(Counter)
    for sender, recipient in edges:
        adjacency[sender][recipient] += 1
        adjacency[recipient][sender] += 1
    return dict(adjacency)


def weight_matrix(edges: Edges) -> tuple[list[str], np.ndarray]:
    node_index = {node: i for i, node in enumerate(sorted(build_adjacency(edges)))}
    weights = np.zeros((len(node_index), len(node_index)))
    for sender, recipient in edges:
        weights[node_index[sender], node_index[recipient]] += 1
    return list(node_index), weights


def page_rank(edges: Edges) -> dict[str, float]:
    nodes, weights = weight_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    num_nodes = len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * transition_matrix.T,
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def shortest_paths(edges: Edges) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the nodes and the all-pairs matrices of shortest-path distances and counts."""
    nodes, weights = weight_matrix(edges)
    adjacency = (weights + weights.T > 0).astype(float)
    path_counts = frontier = np.eye(len(nodes))
    distances = np.where(path_counts > 0, 0.0, np.inf)
    while frontier.any():
        frontier = frontier @ adjacency * (path_counts == 0)
        distances[frontier > 0] = distances[path_counts > 0].max() + 1
        path_counts = path_counts + frontier
    return nodes, distances, path_counts


def components(edges: Edges) -> dict[str, str]:
    nodes, _, path_counts = shortest_paths(edges)
    return {
        node: nodes[np.flatnonzero(row)[0]] for node, row in zip(nodes, path_counts)
    }


def betweenness(edges: Edges) -> dict[str, float]:
    nodes, distances, path_counts = shortest_paths(edges)
    scores = {}
    for i, node in enumerate(nodes):
        paths_from_node = path_counts[i] * (distances[i] > 0)
        on_shortest_path = np.add.outer(distances[i], distances[i]) == distances
        pair_dependencies = (
            np.outer(paths_from_node, paths_from_node)
            * on_shortest_path
            / np.maximum(path_counts, 1)
        )
        scores[node] = pair_dependencies.sum() / max(
            (len(nodes) - 1) * (len(nodes) - 2), 1
        )
    return scores


def triangles(edges: Edges) -> dict[str, int]:
    adjacency = build_adjacency(edges)
    return {
        node: sum(b in adjacency[a] for a in neighbors for b in neighbors) // 2
        for node, neighbors in adjacency.items()
    }


def core_numbers(edges: Edges) -> dict[str, int]:
    remaining = {
        node: set(neighbors) for node, neighbors in build_adjacency(edges).items()
    }
    k = 0
    core_by_node = {}
    while remaining:
        min_degree_node = min(remaining, key=lambda node: len(remaining[node]))
        core_by_node[min_degree_node] = k = max(k, len(remaining[min_degree_node]))
        for neighbor in remaining.pop(min_degree_node):
            remaining[neighbor].remove(min_degree_node)
    return core_by_node


def modularity(edges: Edges, community_by_node: dict[str, str]) -> float:
    num_internal_edges = sum(
        community_by_node[sender] == community_by_node[recipient]
        for sender, recipient in edges
    )
    community_degrees = Counter(
        community_by_node[node] for edge in edges for node in edge
    )
    return num_internal_edges / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in community_degrees.values()
    )
