"""In-memory graph algorithms that run on a bounded subgraph within one task; see ``graph`` for the partitioning."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd

_BATCHES_PER_CHUNK = 50


def propose_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each chunk of edges, map every node to the minimum-rank node of its connected component in that chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints = pd.DataFrame(
            {"rank": np.r_[edges.rank_a, edges.rank_b], "node": np.r_[edges.a, edges.b]}
        )
        nodes = endpoints.drop_duplicates("node").sort_values(
            ["rank", "node"], ignore_index=True
        )
        node_index = pd.Index(nodes.node)
        a = node_index.get_indexer(edges.a)
        b = node_index.get_indexer(edges.b)
        leader = np.arange(len(nodes))
        while (leader[a] != leader[b]).any():
            np.minimum.at(
                leader,
                np.maximum(leader[a], leader[b]),
                np.minimum(leader[a], leader[b]),
            )
            while (leader[leader] != leader).any():
                leader = leader[leader]
        yield nodes.iloc[leader].rename(columns={"node": "leader"}).assign(
            node=nodes.node.to_numpy()
        )


def _build_adjacency(
    edges: pd.DataFrame,
) -> dict[tuple[str, str], set[tuple[str, str]]]:
    adjacency = {}
    for owner, element in zip(edges.owner, edges.element):
        adjacency.setdefault(("owner", owner), set()).add(("element", element))
        adjacency.setdefault(("element", element), set()).add(("owner", owner))
    return adjacency


def local_k_core(edges: pd.DataFrame, min_degree: dict[str, int]) -> pd.DataFrame:
    """Return the edges left after repeatedly pruning nodes below ``min_degree``. Requires complete components."""
    adjacency = _build_adjacency(edges)
    pending = list(adjacency)
    while pending:
        node = pending.pop()
        if node in adjacency and len(adjacency[node]) < min_degree[node[0]]:
            for neighbour in adjacency.pop(node):
                adjacency[neighbour].remove(node)
                pending.append(neighbour)
    core_edges = [
        (node_id, neighbour)
        for (side, node_id), neighbours in adjacency.items()
        if side == "owner"
        for _, neighbour in neighbours
    ]
    return pd.DataFrame(core_edges, columns=["owner", "element"])


def local_bfs(edges: pd.DataFrame, hops: int) -> pd.DataFrame:
    """Continue a breadth-first search over complete components, starting from owners that have a ``nearest`` seed."""
    adjacency = _build_adjacency(edges)

    def expand_frontier(frontier: dict) -> dict:
        frontier_neighbours = [
            (seed, adjacency.pop(node)) for node, seed in frontier.items()
        ]
        next_frontier = {}
        for seed, neighbours in frontier_neighbours:
            for neighbour in filter(adjacency.__contains__, neighbours):
                next_frontier[neighbour] = min(seed, next_frontier.get(neighbour, seed))
        return next_frontier

    frontier_edges = edges.dropna(subset="nearest")
    frontier = {
        ("owner", owner): seed
        for owner, seed in zip(frontier_edges.owner, frontier_edges.nearest)
    }
    distances = []
    while frontier := expand_frontier(expand_frontier(frontier)):
        hops += 1
        distances.extend((owner, hops, seed) for (_, owner), seed in frontier.items())
    return pd.DataFrame(distances, columns=["owner", "hops", "nearest"])
