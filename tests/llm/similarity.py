"""Brute-force reference implementation of clustering sets by Jaccard similarity."""

from itertools import combinations

from tests.support.graphs import find_connected_components


def compute_clusters_and_degrees(ids, sets, threshold=0.8):
    """Return each row's id, the minimum id in its cluster, and its degree (similar row count)."""
    nodes = range(len(ids))
    edges = [
        (left, right)
        for left, right in combinations(nodes, 2)
        if len(sets[left] & sets[right]) / len(sets[left] | sets[right]) >= threshold
    ]
    roots = find_connected_components([*edges, *((node,) for node in nodes)])
    min_id_by_root, degrees = {}, [0] * len(ids)
    for node in sorted(
        (node for node in nodes if ids[node] is not None), key=ids.__getitem__
    ):
        min_id_by_root.setdefault(roots[node], ids[node])
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    return [
        (ids[node], min_id_by_root.get(roots[node]), degrees[node]) for node in nodes
    ]
