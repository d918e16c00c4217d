"""Brute-force reference implementations of the graph operators."""

from collections import Counter

import numpy as np


def seed_distances(edges: set[tuple], seeds: set[str]) -> list[tuple]:
    visited, hops = {seed: (0, seed) for seed in seeds}, 0
    while True:
        hops += 1
        candidates = [
            (element, visited[owner][1])
            for owner, element in edges
            if visited.get(owner, [None])[0] == hops - 1
        ]
        seed_by_element = dict(sorted(candidates, reverse=True))
        frontier = [
            (owner, (hops, seed_by_element[element]))
            for owner, element in edges
            if owner not in visited and element in seed_by_element
        ]
        if not frontier:
            return sorted(
                (owner, *hops_and_seed) for owner, hops_and_seed in visited.items()
            )
        visited |= dict(sorted(frontier, reverse=True))


def bipartite_core(
    edges: set[tuple], min_owner_degree: int, min_element_degree: int
) -> set[tuple]:
    while True:
        owner_degrees, element_degrees = Counter(owner for owner, _ in edges), Counter(
            element for _, element in edges
        )
        remaining_edges = {
            (o, e)
            for o, e in edges
            if owner_degrees[o] >= min_owner_degree
            and element_degrees[e] >= min_element_degree
        }
        if remaining_edges == edges:
            return remaining_edges
        edges = remaining_edges


def page_rank(transitions: list[tuple]) -> dict[str, float]:
    page_index = {
        page: index
        for index, page in enumerate(
            {page for transition in transitions for page in transition}
        )
    }
    counts = np.zeros((len(page_index), len(page_index)))
    for source, target in transitions:
        counts[page_index[source], page_index[target]] += 1
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    return dict(
        zip(
            page_index,
            np.linalg.solve(
                np.eye(len(page_index)) - 0.85 * transition_matrix.T,
                np.full(len(page_index), 0.15 / len(page_index)),
            ),
        )
    )
