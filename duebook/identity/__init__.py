"""Entity resolution: find the customer IDs that belong to the same person.

To avoid pairwise comparisons, each ID is linked to the minimum ID that shares its match key.
This yields the same connected components with an edge count linear in the number of IDs.
"""
