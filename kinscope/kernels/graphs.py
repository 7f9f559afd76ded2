"""Graph algorithms for subgraphs of bounded size, with nodes indexed in id order."""

import numpy as np


def spanning_forest(
    a: np.ndarray, b: np.ndarray, nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest with Boruvka's algorithm from edges sorted best first.

    Returns the indices of the forest's edges and, for each node, the smallest node in its component.
    """
    node_ids = np.arange(nodes)
    root = node_ids
    in_forest = np.zeros(len(a), dtype=bool)
    cross_edges = np.flatnonzero(a != b)
    while len(cross_edges):
        best_edge = np.full(nodes, len(a))
        np.minimum.at(best_edge, root[a[cross_edges]], cross_edges)
        np.minimum.at(best_edge, root[b[cross_edges]], cross_edges)
        components = np.flatnonzero(best_edge < len(a))
        edges = best_edge[components]
        in_forest[edges] = True
        parent = node_ids.copy()
        parent[components] = root[a[edges]] + root[b[edges]] - components
        # When two components point to each other, break the cycle by making the smaller id the root.
        parent = np.where(
            (parent[parent] == node_ids) & (node_ids < parent), node_ids, parent
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        root = parent[root]
        cross_edges = cross_edges[root[a[cross_edges]] != root[b[cross_edges]]]
    min_node = node_ids.copy()
    np.minimum.at(min_node, root, node_ids)
    return np.flatnonzero(in_forest), min_node[root]


def assign_leaders(
    adjacency: np.ndarray, is_pending: np.ndarray | bool = False
) -> np.ndarray:
    """Return each node's cluster leader. A node is a leader unless it is adjacent to an earlier leader.

    Nodes flagged ``is_pending`` may still get a leader outside this subgraph. Unless assigned one
    here, they stay unassigned (-1) and their later neighbors also become pending.
    """
    leaders = np.full(len(adjacency), -1)
    is_pending = np.full(len(adjacency), is_pending)
    for node in range(len(adjacency)):
        if leaders[node] < 0 and is_pending[node]:
            is_pending |= adjacency[node]
        elif leaders[node] < 0:
            leaders[adjacency[node] & (leaders < 0)] = node
            leaders[node] = node
    return leaders


def propagate_labels(
    adjacency: np.ndarray, labels: np.ndarray, votes: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate labels (-1 for unlabeled) breadth-first and return each node's label and hop count.

    A node takes the smallest of the labels that reach it first. Given per-node ``votes``, it takes
    the one with the most votes instead, breaking ties by the smallest label.
    """
    labels = labels.copy()
    hops = np.where(labels >= 0, 0, -1)
    frontier = np.flatnonzero(labels >= 0)
    while len(
        next_frontier := np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    ):
        frontier = frontier[np.argsort(labels[frontier])]
        candidate_labels, starts = np.unique(labels[frontier], return_index=True)
        frontier_edges = adjacency[np.ix_(frontier, next_frontier)]
        if votes is None:
            support = np.logical_or.reduceat(frontier_edges, starts)
        else:
            support = np.add.reduceat(frontier_edges * votes[frontier, None], starts)
        labels[next_frontier] = candidate_labels[support.argmax(axis=0)]
        hops[next_frontier] = hops[frontier[0]] + 1
        frontier = next_frontier
    return labels, hops
