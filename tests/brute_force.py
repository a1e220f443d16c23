"""Brute-force reference implementations of the graph and matching operators."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_members_by_label(labels: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members = defaultdict(set)
    for member, label in labels:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def max_matching_size(adjacency: Sequence[Sequence[int]]) -> int:
    """Return the maximum bipartite matching size via augmenting paths. `adjacency[i]` lists left node i's neighbors."""
    right_to_left = {}

    def try_augment(left: int, visited: set) -> bool:
        for right in adjacency[left]:
            if right not in visited:
                visited.add(right)
                if right not in right_to_left or try_augment(
                    right_to_left[right], visited
                ):
                    right_to_left[right] = left
                    return True
        return False

    return sum(try_augment(left, set()) for left in range(len(adjacency)))


def page_rank(
    nodes: Sequence[int], edges: Iterable[tuple], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank by power iteration on the dense transition matrix."""
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[index[source], index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = damping * transitions / transitions.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = scores @ transitions
    return dict(zip(nodes, scores.tolist()))


def modularity(edges: Sequence[tuple], community: Mapping) -> float:
    total_weight = sum(weight for *_, weight in edges)
    community_degrees = Counter()
    for source, target, weight in edges:
        community_degrees[community[source]] += weight
        community_degrees[community[target]] += weight
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if community[source] == community[target]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in community_degrees.values()
    )


def best_modularity_gain(edges: Sequence[tuple], community: Mapping) -> float:
    """Return the largest modularity gain from moving one node or merging two communities."""
    nodes = list(community)
    labels = list(set(community.values()))
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[index[source], index[target]] += weight
    adjacency = (adjacency + adjacency.T) / (2 * adjacency.sum())
    modularity_matrix = adjacency - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )
    np.fill_diagonal(modularity_matrix, 0)
    membership = np.array(
        [[community[node] == label for label in labels] for node in nodes], dtype=float
    )
    affinity = modularity_matrix @ membership
    move_gains = affinity - (affinity * membership).sum(axis=1, keepdims=True)
    return 2 * max(move_gains.max(), np.triu(membership.T @ affinity, 1).max())
