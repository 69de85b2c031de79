"""Compute connected components by merging sets."""


def find_connected_components(groups):
    """Map each node to the smallest node in its component; nodes in a group are connected."""
    components = {}
    for group in groups:
        merged = set().union(*(components.get(node, {node}) for node in group))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
